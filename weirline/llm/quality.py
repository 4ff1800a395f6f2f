"""Quality filtering based on a ledger of per-document metrics and rule failure bitmasks.

Each text is read once and evaluated against every rule, whether or not a policy uses that rule. A
policy is a versioned bitmask of rules, so policy changes and rule ablations need only the ledger.
Metrics are computed with built-in functions and require no shuffle.
"""

import operator
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.evaluation import let, once
from weirline.llm.corpus import DOCUMENTS, WHITESPACE_CHARS, text_or_empty, split_words

# Each rule's failure condition, as a SQL expression over the metrics. A rule's index is its bit
# position in stored ledgers, so this mapping is append-only.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_cut_off_lines > 30 * n_lines",
}

PASSAGE_WORDS = 8


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


_BASE_MASK = rule_mask(["too_short", "repeated_passages"])
_NOISE_MASK = rule_mask(
    [
        "symbols",
        "repeated_lines",
        "stuttering",
        "word_length",
        "few_letters",
        "shouting",
    ]
)
_LISTING_MASK = rule_mask(["bullet_lines", "cut_off_lines"])

# Bitmask of the rules enforced by each policy version. Published versions are immutable.
POLICIES = {
    1: _BASE_MASK,
    2: _BASE_MASK | _NOISE_MASK,
    3: _BASE_MASK | _NOISE_MASK | _LISTING_MASK,
}
BASE_POLICY, CURRENT_POLICY = 1, 3


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, metrics for the full text, and ``failures``, a bitmask of failed rules.

    Produces one row per input row, regardless of id. Null text is treated as empty: all its metrics
    are zero and it fails only ``too_short``. A metric exactly at a rule's threshold passes.
    """
    return _evaluate_rules(docs, F.col("doc_id"))


def apply_policy(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Add ``policy_version`` and ``kept``, which is true if every rule in the policy passes."""
    passes_policy = _policy_failures(version) == 0
    return ledger.withColumns({"kept": passes_policy, "policy_version": F.lit(version)})


def drop_low_quality(docs: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns and duplicates."""
    ledger = _evaluate_rules(docs, F.struct("*").alias("document"))
    return apply_policy(ledger, version).filter("kept").select("document.*")


def ablations(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Compute each rule's marginal effect on a policy, omitting rules that no document fails.

    ``failing`` counts the documents that fail the rule. ``decided`` and ``decided_words`` cover
    those that no other rule in the policy rejects, i.e. the data recovered by removing the rule or
    lost by adding it. ``always_with`` and ``ever_with`` are the bitwise AND and OR of the failing
    documents' bitmasks.
    """
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).alias("bit"))
        for r in RULES
    ]
    bit = F.col("bit")
    passes_other_rules = _policy_failures(version).bitwiseAND(F.bitwise_not(bit)) == 0
    return (
        failure_counts.select("*", F.inline(F.array(*rules)))
        .filter(F.col("failures").bitwiseAND(bit) != 0)
        .groupBy("rule", (bit.bitwiseAND(POLICIES[version]) != 0).alias("in_policy"))
        .agg(
            F.sum("documents").alias("failing"),
            F.sum(F.when(passes_other_rules, F.col("documents")).otherwise(0)).alias(
                "decided"
            ),
            F.sum(F.when(passes_other_rules, F.col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            F.bit_and("failures").alias("always_with"),
            F.bit_or("failures").alias("ever_with"),
        )
    )


def _policy_failures(version: int) -> Column:
    if version not in POLICIES:
        raise ValueError(
            f"no policy has version {version}; there are {sorted(POLICIES)}"
        )
    return F.col("failures").bitwiseAND(POLICIES[version])


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    text = text_or_empty()
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE_CHARS)) != ""
    )
    metrics = let(
        split_words(text),
        lambda words: let(lines, lambda ls: _compute_metrics(text, words, ls)),
    )
    failure_bits = (
        F.shiftleft(F.expr(condition).cast("long"), i)
        for i, condition in enumerate(RULES.values())
    )
    metrics_df = docs.select(passthrough_col, once(metrics).alias("measures"))
    flattened_df = metrics_df.select(metrics_df.columns[0], "measures.*")
    return flattened_df.withColumn("failures", reduce(operator.add, failure_bits))


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def ends_with_ellipsis(line: Column) -> Column:
        return F.right(F.btrim(line, F.lit(WHITESPACE_CHARS)), F.lit(3)).rlike(
            r"(\.\.\.|…)\z"
        )

    word_chars = F.length(F.concat_ws("", words))
    metrics = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_passages(words),
        "n_lines": F.size(lines),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_letters": word_chars - count_matches(r"[^\x20\x09-\x0D\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_cut_off_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _words_in_repeated_passages(words: Column) -> Column:
    """Count words in repeated passages, finding candidates by hash and verifying them by text."""

    def make_text_entry(start: Column) -> Column:
        return _make_passage_entry(
            F.concat_ws(" ", F.slice(words, start + 1, PASSAGE_WORDS)), start
        )

    def count_repeated_words(hashes: Column) -> Column:
        candidate_starts = _duplicate_starts(F.transform(hashes, _make_passage_entry))
        verified_starts = _duplicate_starts(
            F.transform(candidate_starts, make_text_entry)
        )
        has_candidates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_candidates, let(F.sort_array(verified_starts), _count_covered_words)
        ).otherwise(0)

    return F.when(
        F.size(words) > PASSAGE_WORDS, let(_passage_hashes(words), count_repeated_words)
    ).otherwise(0)


def _passage_hashes(words: Column) -> Column:
    """Hash each passage by combining shorter n-gram hashes, so overlapping passages share work."""

    def combine_hashes(ngrams: Column, offset: int) -> Column:
        return F.transform(
            ngrams, lambda ngram, i: F.xxhash64(ngram, F.get(ngrams, i + offset))
        )

    hashes, ngram_size = words, 1
    while offset := min(ngram_size, PASSAGE_WORDS - ngram_size):
        hashes = let(hashes, partial(combine_hashes, offset=offset))
        ngram_size = ngram_size + offset
    return F.slice(hashes, 1, F.size(words) - PASSAGE_WORDS + 1)


def _make_passage_entry(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _duplicate_starts(entries: Column) -> Column:
    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["key"].isin(
                F.get(sorted_entries, i - 1)["key"], F.get(sorted_entries, i + 1)["key"]
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    return let(F.sort_array(entries), find_duplicates)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(PASSAGE_WORDS)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ledger entry with its results under the base and current policies."""
    ledger = apply_policy(build_ledger(DOCUMENTS.load(spark, data_dir, spread=True)))
    ledger = ledger.withColumn("base_failed", _policy_failures(BASE_POLICY) != 0)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return ledger.select(
        *leading_cols, *(name for name in ledger.columns if name not in leading_cols)
    )
