"""Deduplicate multi-line passages across the corpus.

Each sliding window of three lines is hashed to 128 bits. Only hashes and positions are shuffled to
find each window's first occurrence. The texts are shuffled once, to join with the spans to remove.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.evaluation import let
from weirline.llm.corpus import (
    DOCUMENTS,
    WHITESPACE_CHARS,
    document_sort_key,
    text_or_empty,
)
from weirline.llm.skew import salted_join_to_groups
from weirline.plans.lineage import materialize

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate line windows, keeping the first occurrence of each.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed_lines`` and the ``removed``
    spans.

    Text is split on line feeds, and lines are trimmed for comparison. A window is ``window_lines``
    consecutive lines, skipping blank ones. Occurrences are ordered by ``doc_id``, nulls last, then
    by line number. Every occurrence after the first, even in the same document, is removed along
    with the blank lines inside it. Overlapping or adjacent spans are merged and reported as
    zero-based ``start`` (inclusive) and ``end`` (exclusive) line numbers.

    Each input row produces one output row, even if all of its text is removed. Null text is treated
    as empty, which counts as one blank line. Rows with the same ID and text count as a single
    occurrence and get the same result.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    texts = docs.select(
        document_sort_key().alias("document"), text_or_empty().alias("text")
    )
    duplicate_spans = (
        _find_duplicate_windows(
            materialize(_build_line_windows(texts, window_lines), "line-windows")
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
        .select("document", _merge_spans(F.col("spans")).alias("removed"))
    )
    removed_spans = F.coalesce("removed", F.array())
    lines = F.split("text", "\n")
    num_removed = F.aggregate(
        removed_spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return texts.join(duplicate_spans, "document", "left").select(
        F.col("document.id").alias("doc_id"),
        let(
            lines,
            lambda arr: F.concat_ws("\n", _lines_outside_spans(arr, removed_spans)),
        ).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        num_removed.cast("long").alias("n_removed_lines"),
        removed_spans.alias("removed"),
    )


def _build_line_windows(texts: DataFrame, size: int) -> DataFrame:
    def trim_and_number(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.btrim(line, F.lit(WHITESPACE_CHARS)).alias("content"),
        )

    def build_windows(nonblank_lines: Column) -> Column:
        def hash_window(first_line: Column, i: Column) -> Column:
            contents = F.slice(nonblank_lines, i + 1, size)["content"]
            hashes = (
                F.xxhash64(F.lit(half), contents).alias(half)
                for half in ("high", "low")
            )
            return F.struct(
                F.struct(*hashes).alias("digest"),
                first_line["number"].alias("start"),
                (nonblank_lines[i + size - 1]["number"] + 1).alias("end"),
            )

        num_windows = F.greatest(F.size(nonblank_lines) - size + 1, F.lit(0))
        return F.transform(F.slice(nonblank_lines, 1, num_windows), hash_window)

    lines = F.transform(F.split("text", "\n"), trim_and_number)
    nonblank_lines = F.filter(lines, lambda line: line["content"] != "")
    return texts.select("document", F.inline(let(nonblank_lines, build_windows)))


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = F.struct("document", "start")
    groups = windows.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("n_rows")
    )
    duplicate_groups = materialize(
        groups.filter(F.col("n_rows") > 1), "repeated-windows"
    )
    return salted_join_to_groups(windows, duplicate_groups, "digest", position).filter(
        position != F.col("first")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which must be sorted by start.

    Windows sorted by start are also sorted by end, so only consecutive spans need comparing.
    """

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(lines))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.flatten(gaps)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents and remove three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(DOCUMENTS.load(spark, data_dir, spread=True))
