"""Test temperature mixing: the exponent meets its target and sampled rows match the weights."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
    with_edge_case_ids,
    words_in,
)
from weirline.llm.mixing import (
    SourceSizes,
    mix_sources,
    resample_sources,
    source_mixture,
)

SIZES = SourceSizes({9000: 1, 400: 2, 200: 1})
SOURCES = ["hot"] * 12 + ["a", "a", "b", None]
ROWS = [(i, generate_text(i, 1 + i % 23), SOURCES[i % 16]) for i in range(800)]


def skewed(spark):
    return documents(spark, ROWS, ", source string")


def test_bisection_reaches_target_entropy():
    exponent = SIZES.exponent_for(10_000, target_entropy=1.5, max_epochs=math.inf)
    raw_weights = [size**exponent for size in (9000, 400, 400, 200)]
    weights = [value / sum(raw_weights) for value in raw_weights]
    assert -sum(weight * math.log2(weight) for weight in weights) == pytest.approx(1.5)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = SIZES.exponent_for(10_000, target_entropy=2.0, max_epochs=3)
    raw_weights = [size**exponent for size in (9000, 400, 400, 200)]
    assert 10_000 * raw_weights[-1] / sum(raw_weights) == pytest.approx(3 * 200)


def test_handles_unreachable_targets():
    assert SIZES.exponent_for(10_000, 0.0, 2) == 1
    assert SIZES.exponent_for(10, 9.0, 2) == pytest.approx(0, abs=1e-9)
    with pytest.raises(ValueError, match="passes"):
        SIZES.exponent_for(20_001, None, 2)


def test_each_source_fills_its_quota_with_permuted_blocks(spark):
    samples_by_source = defaultdict(list)
    for row in (
        mix_sources(skewed(spark), budget=9000, max_epochs=2.5)
        .orderBy("offset")
        .collect()
    ):
        samples_by_source[row.source].append(row)
    assert sum(
        samples[0].weight for samples in samples_by_source.values()
    ) == pytest.approx(1)
    for source, samples in samples_by_source.items():
        token_counts = {
            doc_id: len(words_in(text)) + 1
            for doc_id, text, doc_source in ROWS
            if doc_source == source
        }
        offsets = [0, *accumulate(token_counts[row.document.doc_id] for row in samples)]
        assert [row.offset for row in samples] == offsets[:-1]
        assert (
            abs(offsets[-1] - 9000 * samples[0].weight)
            <= max(token_counts.values()) / 2 + 1
        )
        sample_counts, epochs = (
            Counter(row.document.doc_id for row in samples),
            samples[0].quota,
        )
        epochs /= sum(token_counts.values())
        assert epochs <= 2.501 and {
            sample_counts[doc_id] for doc_id in token_counts
        } == {int(epochs), int(epochs) + 1}
    first_order, second_order = (
        [row.block for row in samples_by_source["b"] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(second_order)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_doc_ids(docs, seed):
        return collect_sorted_rows(
            resample_sources(docs, budget=3000, seed=seed).select("doc_id")
        )

    docs = skewed(spark)
    assert (
        sample_doc_ids(docs, 1)
        == sample_doc_ids(docs.repartition(7), 1)
        != sample_doc_ids(docs, 2)
    )


def test_proportional_mixing_preserves_edge_case_rows(spark):
    texts = with_edge_case_ids([*EDGE_CASE_TEXTS, generate_text(1, 100_000)])
    rows = [(*row, SOURCES[-(i % 5)]) for i, row in enumerate(texts)]
    docs = documents(spark, [*rows, rows[0]], ", source string")
    assert_rows(resample_sources(docs, target_entropy=0.0), collect_sorted_rows(docs))


def test_distributes_null_id_rows_across_blocks(spark):
    docs = documents(
        spark, [(None, "ka " * size, "hot") for size in range(400)], ", source string"
    )
    block_sizes = Counter(row.block for row in mix_sources(docs).collect())
    assert block_sizes.total() == 400 and max(block_sizes.values()) < 40


def test_empty_input_or_zero_budget_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], ", source string")).collect() == []
    assert mix_sources(skewed(spark), budget=0).collect() == []


def test_query_preserves_token_total_and_rebalances_sources(spark, data_root):
    mixture_df = source_mixture(spark, f"{data_root}/sf0.01")
    assert_native_plan(mixture_df)
    input_tokens, mixed_tokens = Counter(), Counter()
    for row in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect():
        input_tokens[row.source] += len(words_in(row.text)) + 1
    for sample in mixture_df.collect():
        mixed_tokens[sample.source] += sample.n_tokens
    assert mixed_tokens.total() == pytest.approx(input_tokens.total(), rel=0.02)
    assert (
        min(input_tokens.values())
        < min(mixed_tokens.values())
        < max(mixed_tokens.values())
        < max(input_tokens.values())
    )
