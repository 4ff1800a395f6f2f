"""Exact deduplication of whitespace-normalized text, safe against hash collisions.

Duplicates are aggregated in three stages: per task, per digest and salt, and across salts. Every
stage groups by the full text as well as its digest, so a collision never merges distinct texts.
Even a text that makes up a third of the corpus is shuffled once per task and reaches the final
stage once per salt. The number of salts depends on a digest's row count. Most digests have a single
salt and need no comparison across salts, so nearly all texts are shuffled only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirline.llm.corpus import DOCUMENTS, select_one_per_key, text_or_empty
from weirline.llm.skew import salted_join_to_groups, with_salt_counts
from weirline.plans.lineage import materialize

# Matches any run of whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(docs: DataFrame, digest: DigestFunction = sha256) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and text ``digest``.

    Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated
    as empty. Each group keeps its smallest ID; a null ID is kept only if the group has no other.
    Duplicate rows each count towards the group size, and are all marked as kept if their ID is.
    """
    texts = _with_digest(docs, digest)
    digests = materialize(texts.drop("text"), "digests")
    groups = _group_duplicates(texts, digests)
    # If aggregation found no collisions, join on digests alone to avoid reshuffling the texts.
    if "content" in groups.columns:
        members = salted_join_to_groups(
            texts, groups, "digest", F.col("doc_id")
        ).filter("text = content")
    else:
        members = salted_join_to_groups(digests, groups, "digest", F.col("doc_id"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full, unmodified row per ``exact_duplicates`` group, from those marked as kept."""
    texts = _with_digest(docs, sha256)
    keys_to_keep = _group_duplicates(texts, texts).select(F.struct("keep_id", "digest"))
    key = F.struct(
        F.col("doc_id").alias("keep_id"),
        sha256(_normalize_whitespace()).alias("digest"),
    )
    return select_one_per_key(docs, key, keys_to_keep)


def _normalize_whitespace() -> Column:
    return F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def _with_digest(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    texts = docs.select("doc_id", _normalize_whitespace().alias("text"))
    # A non-nullable digest stops joins from adding a null filter that would recompute it.
    return texts.withColumn("digest", F.coalesce(digest(F.col("text")), F.lit(b"")))


def _group_duplicates(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """Materialize one row per distinct text, including ``content`` only if any digests collide."""
    digest_counts = materialize(
        digests.groupBy("digest").agg(F.count("*").alias("n_rows")), "digest-sizes"
    )
    # Duplicates within a task share a salt, so map-side aggregation shuffles only one of them.
    salted_groups = (
        with_salt_counts(texts, digest_counts, "digest")
        .withColumn("salt", F.spark_partition_id() % F.col("_parts"))
        .groupBy("digest", "salt", "text", "_parts")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    text_if_salted = F.when(F.col("_parts") > 1, F.col("text"))
    groups = materialize(
        _merge_salted_groups(salted_groups, text_if_salted).drop("content"),
        "text-groups",
    )
    if groups.filter("collides").isEmpty():
        return groups
    return materialize(
        _merge_salted_groups(salted_groups, F.col("text")), "text-groups"
    )


def _merge_salted_groups(salted_groups: DataFrame, content: Column) -> DataFrame:
    """Merge per-salt groups with equal content, and flag digests shared by distinct texts."""
    return (
        salted_groups.select(
            "digest", content.alias("content"), "keep_id", "group_size", "_parts"
        )
        .repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.count_if(F.col("_parts") == 1).alias("unsalted"),
        )
        .withColumn("n_rows", F.sum("group_size").over(Window.partitionBy("digest")))
        .withColumn(
            "collides",
            (F.col("unsalted") > 1) | (F.col("n_rows") > F.col("group_size")),
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its group's kept ID and size, and the text's SHA-256."""
    groups = exact_duplicates(DOCUMENTS.load(spark, data_dir, spread=True))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
