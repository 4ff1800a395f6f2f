"""Near-duplicate clustering with SimHash and a deletion-variant index.

When fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one
segment differs by at most one bit. Such segments become equal once that bit is a wildcard, so an
equi-join on all single-wildcard variants finds every candidate. The segments are much longer than
in the usual ``k + 1`` split, so chance collisions are rare.

Fingerprints and segment values are deduplicated before indexing. Each variant therefore has at most
two entries, regardless of skew in the corpus.

Tables that grow with the corpus always use shuffle joins. Spark estimates the size of exploded rows
from their source files, so without a hint it would broadcast millions of variants.
"""

from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirline.llm.batches import map_texts
from weirline.llm.corpus import DOCUMENTS, document_sort_key, select_one_per_key
from weirline.llm.skew import salted_join_to_groups
from weirline.operators.components import connected_components
from weirline.plans.lineage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints are compared pairwise only when at most this many share a segment value.
HOT_BUCKET_THRESHOLD = 256

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. A
    component's id is its smallest document id, which is null only if all its ids are null. Null
    texts and texts without words have fingerprint zero and are matched like any other. Duplicate
    rows are preserved. ``crowd`` is the hot bucket threshold: it selects between two exact
    strategies and never changes the result.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct_fingerprints = materialize(
        _min_and_count_by_key(doc_fingerprints, "fingerprint", "doc_id"),
        "distinct-fingerprints",
    )
    edges = find_near_duplicate_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, crowd
    )
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = labels.join(distinct_fingerprints.hint("merge"), "fingerprint")
    components = materialize(
        _min_and_count_by_key(labelled, "component", "smallest"), "components"
    )
    component_min_ids = salted_join_to_groups(
        labels, components, "component", F.col("fingerprint"), always_shuffle=True
    ).select("fingerprint", F.col("smallest").alias("reached"))
    assignments = distinct_fingerprints.join(
        component_min_ids.hint("merge"), "fingerprint", "left"
    ).select(
        "fingerprint", "n_rows", F.coalesce("reached", "smallest").alias("component_id")
    )
    groups = materialize(assignments, "groups")
    members = salted_join_to_groups(
        doc_fingerprints, groups, "fingerprint", F.col("doc_id"), always_shuffle=True
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each ``near_duplicates`` component."""
    texts = docs.select(document_sort_key().alias("doc_id"), "text")
    groups = near_duplicates(texts, shingle_words, max_distance)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    return select_one_per_key(docs, document_sort_key(), canonical_ids.distinct())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each document's ``doc_id`` and SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        fingerprint_bytes = b"".join(
            _fingerprint(text, shingle_words) for text in encoded
        )
        return [pa.array(np.frombuffer(fingerprint_bytes, np.int64))]

    return map_texts(docs, fingerprint_batch, "fingerprint bigint")


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() handle only ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    hash_bytes = np.fromiter(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLES_PER_BATCH])
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hash_bytes)).tobytes()


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return enough fingerprint pairs within ``max_distance`` to connect all such pairs."""
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {_FINGERPRINT_BITS - 1} bits")
    masks = _segment_masks(max_distance // 2 + 1)
    segments = distinct_fingerprints.withColumn("mask", F.explode(F.array(*masks)))
    segments = segments.withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    buckets = materialize(segments.groupBy("mask", "value").count(), "segments")
    bucket_pairs = materialize(_adjacent_values(buckets, crowd), "adjacent-segments")

    other_segments = segments.withColumnsRenamed(
        {"fingerprint": "other", "value": "other_value"}
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    # A pair can match in several segments. Keep only the first match to avoid duplicate edges.
    matching_masks = (
        F.when(F.bit_count(diff_bits.bitwiseAND(mask)) <= 1, mask) for mask in masks
    )
    verified_pairs = (
        bucket_pairs.filter(~F.col("crowded"))
        .join(segments.hint("merge"), ["mask", "value"])
        .join(other_segments.hint("merge"), ["mask", "other_value"])
        .filter(
            (F.col("value") != F.col("other_value"))
            | (F.col("fingerprint") < F.col("other"))
        )
        .filter(
            (F.bit_count(diff_bits) <= max_distance)
            & (F.col("mask") == F.coalesce(*matching_masks))
        )
    )
    hot_buckets = bucket_pairs.filter("crowded").select(
        "mask", F.explode(F.array("value", "other_value")).alias("value")
    )
    hot_segments = segments.join(
        hot_buckets.hint("merge"), ["mask", "value"], "left_semi"
    )
    hot_edges = _link_by_bit_flips(
        hot_segments.select("fingerprint").distinct(), max_distance
    )
    return verified_pairs.select("fingerprint", "other").unionByName(hot_edges)


def _segment_masks(num_segments: int) -> list[Column]:
    boundaries = [
        _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
    ]
    return [
        F.shiftleft(
            F.shiftrightunsigned(
                F.lit(-1).cast("long"), _FINGERPRINT_BITS - (end - start)
            ),
            start,
        )
        for start, end in pairwise(boundaries)
    ]


def _adjacent_values(buckets: DataFrame, crowd: int) -> DataFrame:
    """Pair segment values that differ by one bit, and pair each shared value with itself."""
    buckets = buckets.withColumn("crowded", F.col("count") > crowd)
    variants = (
        buckets.withColumn(
            "wildcard", F.explode(F.sequence(F.lit(0), F.lit(_FINGERPRINT_BITS - 1)))
        )
        .filter(F.getbit("mask", "wildcard") == 1)
        .withColumn("variant", F.col("value").bitwiseOR(_bit_mask("wildcard")))
    )
    is_set = F.getbit("value", "wildcard") == 1
    join_keys = ["wildcard", "variant"]
    with_bit_set = variants.filter(is_set).select(
        *join_keys, F.col("crowded").alias("other_crowded")
    )
    with_bit_unset = variants.filter(~is_set).select(*join_keys, "mask", "crowded")
    adjacent_pairs = with_bit_unset.join(with_bit_set.hint("merge"), join_keys).select(
        "mask",
        F.col("variant").alias("value"),
        F.col("variant").bitwiseXOR(_bit_mask("wildcard")).alias("other_value"),
        (F.col("crowded") | F.col("other_crowded")).alias("crowded"),
    )
    self_pairs = buckets.filter(F.col("count") > 1).withColumn(
        "other_value", F.col("value")
    )
    return adjacent_pairs.unionByName(self_pairs.drop("count"))


def _link_by_bit_flips(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Build edges between hot-bucket fingerprints in time linear in the number of fingerprints.

    Two fingerprints within ``max_distance`` share a probe value (``point``) when each flips up to
    half of the allowed bits. All fingerprints that share a probe are within ``max_distance`` of its
    representative, so they are connected to the representative instead of pairwise.
    """
    probes = distinct_fingerprints.withColumns(
        {"point": F.col("fingerprint"), "flip": F.lit(-1)}
    )
    for _ in range((max_distance + 1) // 2):
        # Flip bits in ascending order. The position past the last bit is a sentinel for "no flip".
        next_positions = F.sequence(
            F.least(F.col("flip") + 1, F.lit(_FINGERPRINT_BITS)),
            F.lit(_FINGERPRINT_BITS),
        )
        flip_mask = F.when(
            F.col("flip") < _FINGERPRINT_BITS, _bit_mask("flip")
        ).otherwise(0)
        probes = probes.withColumn("flip", F.explode(next_positions))
        probes = probes.withColumn("point", F.col("point").bitwiseXOR(flip_mask))
    num_flips = F.bit_count(F.col("point").bitwiseXOR(F.col("fingerprint")))
    representative = F.min(F.when(num_flips <= max_distance // 2, F.col("fingerprint")))
    edges = probes.select(
        "fingerprint", representative.over(Window.partitionBy("point")).alias("other")
    )
    return edges.filter(F.col("fingerprint") != F.col("other"))


def _bit_mask(position_col: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col(position_col))


def _min_and_count_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    return df.groupBy(key_col).agg(
        F.min(value_col).alias("smallest"), F.count("*").alias("n_rows")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    groups = near_duplicates(DOCUMENTS.load(spark, data_dir, spread=True))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
