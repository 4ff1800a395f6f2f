"""Temperature-based sampling of data sources.

A source's weight is proportional to its token share raised to an exponent: 1 keeps the natural
distribution and 0 makes it uniform. The exponent is found by bisection. Each source then fills its
token quota from blocks of its documents, which are reshuffled every epoch.

Both the blocks per source and the documents per block grow with the square root of the corpus size,
so no task sorts an entire source.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from weirline.llm.corpus import DOCUMENTS, text_or_empty, split_words
from weirline.plans.lineage import materialize

MAX_EPOCHS = 2.0
# Sets the default target entropy by interpolating between the natural (0) and uniform (1) mixtures.
SMOOTHING_FACTOR = 0.75

_BISECTION_STEPS = 40


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes, mapping a token count to the number of sources.

    A corpus of ``n`` tokens has fewer than ``sqrt(2 * n)`` distinct sizes, regardless of the number
    of sources.
    """

    sources_by_size: Mapping[int, int]

    def total(self, exponent: float) -> float:
        """Return the sum of ``size**exponent`` over all sources, used to normalize the weights."""
        return math.fsum(
            count * size**exponent for size, count in self.sources_by_size.items()
        )

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights in bits, which decreases as the exponent grows."""
        total = self.total(exponent)
        weights = (
            (size**exponent / total, count)
            for size, count in self.sources_by_size.items()
        )
        return -math.fsum(
            count * weight * math.log2(weight) for weight, count in weights
        )

    def most_epochs(self, exponent: float, budget: int) -> float:
        """Return the smallest source's epoch count, which decreases as the exponent grows."""
        return (
            budget * min(self.sources_by_size) ** (exponent - 1) / self.total(exponent)
        )

    def exponent_for(
        self, budget: int, target_entropy: float | None, max_epochs: float
    ) -> float:
        """Return the largest exponent meeting the target entropy, raised to fit ``max_epochs``."""
        if budget > max_epochs * self.total(1):
            raise ValueError(
                f"{budget} tokens need more than {max_epochs} passes over the corpus"
            )
        if target_entropy is None:
            target_entropy = SMOOTHING_FACTOR * self.entropy(0) + (
                1 - SMOOTHING_FACTOR
            ) * self.entropy(1)
        return max(
            _bisect(lambda exponent: self.entropy(exponent) < target_entropy),
            _bisect(lambda exponent: self.most_epochs(exponent, budget) <= max_epochs),
        )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Find the smallest value in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def estimate_token_count() -> Column:
    """Estimate the token count as one token per word plus an end-of-document token."""
    return F.size(split_words(text_or_empty())) + 1


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    tokens: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture of ``budget`` tokens, returning one row per document occurrence.

    ``budget`` defaults to the corpus size. The weights reach ``target_entropy`` bits, or get as
    close as possible without any source exceeding ``max_epochs``. ``tokens`` names a column of
    token counts; if omitted, ``estimate_token_count`` is used. Each source meets its ``quota`` to
    within half a document.

    The result has the full input row as ``document``, its ``source``, ``n_tokens``, ``block`` and
    ``epoch``, its ``offset`` in the source's token stream, and the source's ``quota``,
    ``weight`` and ``exponent``. Sorting by ``offset / quota`` interleaves the sources evenly.

    Null is treated as a separate source. Every row counts as a document of at least one token,
    including duplicates and rows with a null id. Rows with the same id and token count are
    interchangeable. Empty input produces empty output.
    """
    if budget is not None and budget < 0:
        raise ValueError("the budget cannot be negative")
    token_count = F.greatest(
        F.col(tokens) if tokens else estimate_token_count(), F.lit(1)
    )
    df = docs.select(
        F.struct("*").alias("document"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("origin"),
        token_count.cast("long").alias("n_tokens"),
    )
    # Hash the token count too, so that rows with duplicate or null ids spread across blocks.
    df = df.withColumn("draw", F.xxhash64(F.lit(seed), "document.doc_id", "n_tokens"))
    df = df.withColumn("block", F.pmod("draw", F.lit(math.isqrt(docs.count()) + 1)))
    blocks = df.groupBy("origin", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    blocks = materialize(blocks, "blocks")

    sources = blocks.groupBy("origin").agg(F.sum("block_tokens").alias("size"))
    sizes = SourceSizes(dict(sources.groupBy("size").count().collect()))
    budget = round(sizes.total(1)) if budget is None else budget
    exponent = (
        sizes.exponent_for(budget, target_entropy, max_epochs)
        if sizes.total(1)
        else 1.0
    )

    block_window = Window.partitionBy("origin", "block").orderBy("draw", "n_tokens")
    return (
        df.withColumn("offset", _exclusive_running_sum("n_tokens", block_window))
        .join(
            _schedule_epochs(blocks, sizes, exponent, budget, seed), ["origin", "block"]
        )
        .withColumn("offset", F.col("block_offset") + F.col("offset"))
        .filter(2 * F.col("offset") + F.col("n_tokens") <= 2 * F.col("quota"))
        .select(
            "document",
            "origin.source",
            "n_tokens",
            "block",
            "epoch",
            "offset",
            "quota",
            "weight",
        )
        .withColumn("exponent", F.lit(exponent))
    )


def resample_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    tokens: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``mix_sources`` samples it."""
    return mix_sources(docs, budget, target_entropy, max_epochs, tokens, seed).select(
        "document.*"
    )


def _schedule_epochs(
    blocks: DataFrame, sizes: SourceSizes, exponent: float, budget: int, seed: int
) -> DataFrame:
    """Return one row per (block, epoch) pair that starts within its source's quota."""
    size = F.col("size")
    quota = F.col("quota")
    epoch = F.col("epoch")
    last_epoch = F.greatest(F.ceil(quota / size) - 1, F.lit(0))
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "origin", "epoch", "block"), "block"
    )
    return (
        blocks.withColumn(
            "size", F.sum("block_tokens").over(Window.partitionBy("origin"))
        )
        .withColumn("weight", F.pow(size, exponent) / sizes.total(exponent))
        .withColumn("quota", F.round(F.col("weight") * budget).cast("long"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "block_offset",
            epoch * size + _exclusive_running_sum("block_tokens", epoch_window),
        )
        .filter(F.col("block_offset") < quota)
    )


def _exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value_col)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document occurrence in a temperature-sampled mixture the size of the corpus."""
    docs = DOCUMENTS.load(spark, data_dir, spread=True)
    token_counts = materialize(
        docs.select("doc_id", "source", estimate_token_count().alias("tokens")), "sizes"
    )
    return (
        mix_sources(token_counts, tokens="tokens")
        .select("document.doc_id", "*")
        .drop("document")
    )
