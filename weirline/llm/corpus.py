"""Corpus tables and the word and document definitions shared by all operators.

Operators read the ``doc_id`` and ``text`` columns and return their own output columns. When the
rest of a row must be passed through, it is packed into a struct to avoid column name collisions.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.datasets import Dataset

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ("doc_id",),
)
# One row per conversation turn.
CONVERSATIONS = Dataset(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    ("conv_id", "turn"),
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_sort_key() -> Column:
    """Return a key that sorts by ``doc_id``, nulls last, with the text hash as a tiebreaker."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_one_per_key(
    docs: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` per ``key`` value in the single-column ``keys_to_keep``.

    Rows are deduplicated map-side, so each task shuffles only one copy of a duplicated row.
    """
    # Cast up front: an implicit cast would stop the join from reusing the deduplication shuffle.
    key = key.cast(keys_to_keep.schema.toNullable()[0].dataType)
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("document"))
    deduplicated = keyed_docs.dropDuplicates(["key"]).join(
        keys_to_keep.toDF("key"), "key", "left_semi"
    )
    return deduplicated.select("document.*")


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
