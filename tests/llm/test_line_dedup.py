"""Test line deduplication against a sequential, single-pass reference implementation."""

import random

import pytest

from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
    read_stored_texts,
    with_edge_case_ids,
)
from weirline.llm.line_dedup import deduplicated_lines, remove_repeated_lines


def reference_line_dedup(rows: list[tuple], size: int = 3) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        stripped_lines = enumerate(line.strip(" \t\x0b\x0c\r") for line in lines)
        non_blank_lines = [
            (index, content) for index, content in stripped_lines if content
        ]
        for start in range(len(non_blank_lines) - size + 1):
            indices, window = zip(*non_blank_lines[start : start + size])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            len(lines),
            len(removed_indices),
        )
    return [results[row] for row in rows]


def test_merges_duplicate_windows_into_spans(spark):
    rows = [
        (2, "x\n a\n\nb\nc\nd\ny\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz"),
        (4, "ab\nc\nd"),
    ]
    assert_rows(
        remove_repeated_lines(documents(spark, rows)),
        [
            (1, "a\nb\nc\nd", 4, 0, []),
            (2, "x\ny", 10, 8, [{"start": 1, "end": 6}, {"start": 7, "end": 10}]),
            (3, "a\nb\nz", 3, 0, []),
            (4, "ab\nc\nd", 3, 0, []),
        ],
    )


@pytest.mark.parametrize("size", [1, 3])
def test_handles_edge_case_rows_and_hot_key(spark, size):
    rng = random.Random(size)
    random_texts = [
        "\n".join(rng.choices(["a", "b", "c ", "d", "e", ""], k=12)) for _ in range(40)
    ]
    long_texts = [generate_text(1, 60_000, per_line=2), "same\n" * 20_000]
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, *long_texts, *random_texts, generate_text(5, 50)]
    )
    actual_df = remove_repeated_lines(documents(spark, rows), size)
    assert_rows(actual_df.drop("removed"), reference_line_dedup(rows, size))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_reference(spark, small_tables):
    actual_df = deduplicated_lines(spark, small_tables)
    expected = reference_line_dedup(read_stored_texts(small_tables))
    assert any(num_removed for *_, num_removed in expected)
    assert_native_plan(actual_df)
    assert_rows(actual_df.drop("removed"), expected)
