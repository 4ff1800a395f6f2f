"""Test exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
    with_edge_case_ids,
    words_in,
)
from weirline.jobs import get_reference_sql
from weirline.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copies,
    exact_duplicates,
    sha256,
)

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\nb",
    "a\n b",
    " a b",
    "a b ",
    "ab",
    "A b",
    "a b",
]
LONG_TEXT = generate_text(1, 200_000)
ROWS = with_edge_case_ids(
    [
        *EDGE_CASE_TEXTS,
        *WHITESPACE_VARIANTS,
        LONG_TEXT,
        f"{LONG_TEXT}.",
        LONG_TEXT,
        *["hot"] * 200,
        "last",
    ]
)


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[tuple(words_in(f"[{text or ''}]"))].append(doc_id)
    groups_with_min_id = (
        (ids, min(set(ids) - {None}, default=None)) for ids in groups.values()
    )
    return [
        (doc_id, min_id, len(ids), doc_id == min_id)
        for ids, min_id in groups_with_min_id
        for doc_id in ids
    ]


def length_only(text):
    """Return a length-based digest to force hash collisions between infrequent texts."""
    return F.length(text).cast("string").cast("binary")


def constant(text):
    """Return a constant digest so that all texts collide, which triggers salting."""
    return length_only(F.left(text, F.lit(0)))


@pytest.mark.parametrize("digest", [sha256, length_only, constant])
def test_compares_full_content_regardless_of_digest(spark, digest):
    actual_df = exact_duplicates(documents(spark, [*ROWS, (None, "hot")]), digest)
    assert_rows(actual_df.drop("digest"), reference_exact_dedup([*ROWS, (None, "hot")]))


def test_keeps_one_unchanged_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    keep_ids = {keep_id for _, keep_id, _, _ in reference_exact_dedup(ROWS)}
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row in ROWS if row[0] in keep_ids},
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_reference_sql(exact_copies)).fetchall()
    actual_df = exact_copies(spark, small_tables)
    assert_native_plan(actual_df)
    assert_rows(actual_df, expected)
