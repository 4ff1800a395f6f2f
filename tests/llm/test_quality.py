"""Test the quality ledger against pure Python reference metrics. Failing texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    get_executed_plan,
    generate_text,
    read_stored_texts,
    with_edge_case_ids,
    words_in,
)
from weirline.llm.quality import (
    ablations,
    apply_policy,
    build_ledger,
    drop_low_quality,
    rule_mask,
    quality_ledger,
)

CLEAN_TEXT = generate_text(1, 100)
FAILING_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{CLEAN_TEXT} {generate_text(1, 40, per_line=7)}",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "\n".join(
        f"{generate_text(seed, 5)}\nmenu\nhome" for seed in range(9)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "word_length": generate_text(1, 400).replace(" ", ""),
    "few_letters": " ".join(map(str, range(1000, 1050))),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_lines": re.sub("(?m)^", "- ", CLEAN_TEXT),
    "cut_off_lines": CLEAN_TEXT.replace("\n", "... \n"),
}
METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def measure(doc_id: int | None, text: str | None) -> tuple:
    words = words_in(text)
    lines = list(filter(words_in, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    repeat_counts = len(lines) - len(set(lines)), len(repeated_positions)
    return doc_id, len(words), sum(map(len, words)), n_symbols, *repeat_counts


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    small_vocab_texts = [" ".join(rng.choices("ab", k=size)) for size in range(7, 60)]
    long_texts = [
        generate_text(2, 100_000) + " " + generate_text(2, 50),
        "again " * 50_000,
    ]
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            *small_vocab_texts,
            *long_texts,
            "a\na\r\na\n \n ",
            *FAILING_TEXTS.values(),
        ]
    )
    ledger = build_ledger(documents(spark, rows))
    assert_rows(ledger.select(METRIC_COLUMNS), [measure(*row) for row in rows])


def test_trailing_repeat_requires_at_least_eight_words(spark):
    words = [f"w{i}" for i in range(30)]
    rows = [(size, " ".join(words + words[-size:])) for size in range(1, 11)]
    ledger = build_ledger(documents(spark, rows))
    expected = [(size, 2 * size if size >= 8 else 0) for size, _ in rows]
    assert_rows(ledger.select("doc_id", "n_repeat_words"), expected)


def test_each_rule_sets_its_own_bit(spark):
    texts = [CLEAN_TEXT, generate_text(1, 20), None, *FAILING_TEXTS.values()]
    ledger = build_ledger(documents(spark, enumerate(texts)))
    expected_masks = [
        0,
        0,
        rule_mask(["too_short"]),
        *(rule_mask([rule]) for rule in FAILING_TEXTS),
    ]
    assert_rows(ledger.select("doc_id", "failures"), enumerate(expected_masks))


def test_policies_and_ablations_need_only_the_ledger(spark):
    short_mask = rule_mask(["too_short"])
    uppercase_mask = rule_mask(["shouting"])
    entries = [
        (0, 50),
        (short_mask, 3),
        (short_mask | uppercase_mask, 4),
        (uppercase_mask, 30),
        (uppercase_mask, 40),
    ]
    ledger = spark.createDataFrame(entries, "failures bigint, n_words bigint")
    assert [
        apply_policy(ledger, version).filter("kept").count() for version in (1, 2)
    ] == [3, 1]
    assert_rows(
        ablations(ledger, version=1),
        [
            ("too_short", True, 2, 2, 7, short_mask, short_mask | uppercase_mask),
            ("shouting", False, 3, 2, 70, uppercase_mask, short_mask | uppercase_mask),
        ],
    )
    with pytest.raises(ValueError, match="no policy"):
        apply_policy(ledger, 0)


def test_empty_input_returns_no_ablations(spark):
    assert ablations(build_ledger(documents(spark, []))).collect() == []


def test_filter_computes_metrics_once_without_shuffle(spark, small_tables):
    filtered_df = drop_low_quality(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    )
    assert_native_plan(filtered_df)
    assert get_executed_plan(filtered_df).count(
        "p{Lu}"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)


def test_query_matches_brute_force(spark, small_tables):
    metrics = [measure(*row) for row in read_stored_texts(small_tables)]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]
    assert_rows(
        quality_ledger(spark, small_tables).select(*METRIC_COLUMNS, "base_failed"),
        expected,
    )


def test_filter_decisions_match_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    labeled_rows = (
        quality_ledger(spark, f"{data_root}/sf0.01").join(labels, "doc_id").collect()
    )
    assert not any(row.kept for row in labeled_rows if row.base_failed)
    matches = [
        row.kept == bool(row.quality) for row in labeled_rows if not row.base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)
