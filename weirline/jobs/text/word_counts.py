"""Running, sliding-window and approximate word counts."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import TEXT_LINES
from weirline.functions.clock import SECOND
from weirline.functions.text import (
    ascii_words,
    prefix_with_label,
    whitespace_tokens,
    word_tokens,
)
from weirline.operators.running import row_count, with_running_totals
from weirline.operators.windows import TimeWindows
from weirline.plans.blocks import BLOCK, sample_of, with_blocks
from weirline.sinks.console import Console, optional_console_sinks
from weirline.sinks.table import Table, read_table
from weirline.streaming.history import write_window_sums
from weirline.streaming.incremental import assign_line_numbers, update_running_totals
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

_TOKEN_ORDER = ("line_no", "token_pos")


def _tokens(lines: DataFrame) -> DataFrame:
    exploded_tokens = F.posexplode(word_tokens(F.col("line_text"))).alias(
        "token_pos", "word"
    )
    return lines.select("line_no", exploded_tokens)


def count_words_so_far(lines: DataFrame, *, echo: bool = False) -> DataFrame:
    """Tokenize the lines and return every token with its word's running count."""
    # Detect frequent words from a sample to avoid tokenizing all lines twice.
    sample = _tokens(sample_of(lines, ["line_no"]))
    tokens = with_blocks(_tokens(lines), ["word"], _TOKEN_ORDER, sample)
    counts = with_running_totals(
        tokens, ["word"], _TOKEN_ORDER, count_so_far=row_count()
    ).drop(BLOCK)
    if echo:
        Console(prefix_with_label("word", "count_so_far"), _TOKEN_ORDER).write(counts)
    return counts


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running count at every occurrence."""
    return count_words_so_far(TEXT_LINES.load(spark, data_dir, spread=True))


def keep_counting_words(
    lines: DataFrame, target: str, run: Run, *, echo: bool = False
) -> StreamingQuery:
    """Append every token in a stream of lines to a table, with its word's running count.

    Plain-text lines are numbered in arrival order, and by file name within a batch.
    """
    schema = "line_no bigint, token_pos int, word string, count_so_far bigint"
    table = Table.create(lines.sparkSession, target, schema)
    console_sinks = optional_console_sinks(
        echo, prefix_with_label("word", "count_so_far"), _TOKEN_ORDER
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        tokens = batch.keep(_tokens(assign_line_numbers(batch_df, batch)))
        counts = update_running_totals(
            tokens, batch, ["word"], _TOKEN_ORDER, count_so_far=row_count()
        )
        batch.emit(counts, table, *console_sinks)

    return run.each_batch(lines.drop("received_at"), process_batch)


def count_recent_words(
    lines: DataFrame,
    target: str,
    run: Run,
    *,
    size: timedelta = 5 * SECOND,
    slide: timedelta = SECOND,
    max_delay: timedelta | None = None,
    echo: bool = False,
) -> StreamingQuery:
    """Maintain a table of word counts per sliding window of arrival time."""
    word = F.explode(whitespace_tokens(F.col("line_text"))).alias("word")
    return write_window_sums(
        lines.select("received_at", word),
        target,
        run,
        ["word"],
        "received_at",
        TimeWindows(size, slide),
        {"word_count": F.lit(1)},
        max_delay=max_delay,
        also=optional_console_sinks(
            echo, prefix_with_label("word", "word_count"), ["window_start", "word"]
        ),
    )


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts over five-second windows that slide every second."""
    counts = read_table(
        spark, replay(spark, data_dir, TEXT_LINES, count_recent_words, spread=True)
    )
    return counts.select("window_start", "window_end", "word", "word_count")


def track_frequent_words(
    lines: DataFrame, target: str, run: Run, *, share: float = 0.002
) -> StreamingQuery:
    """Maintain a table of heavy hitters: words with a relative frequency of at least ``share``.

    The state is a single fixed-size frequent-items sketch. It overestimates a frequency by less than
    ``share / 5``, so the table includes every word reaching ``share`` and none below ``share / 2``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("the share must lie between 0.0001 and 1")
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    top_k = F.call_function(
        "approx_top_k", F.col("word"), F.lit(k), F.lit(max_items_tracked)
    )
    frequent_words = (
        lines.select(F.explode(ascii_words("line_text")).alias("word"))
        .agg(top_k.alias("leaders"), F.count("*").alias("total_words"))
        .select(F.inline("leaders").alias("word", "count_estimate"), "total_words")
        .filter(F.col("count_estimate") >= F.col("total_words") * (0.75 * share))
    )
    table = Table.create(
        lines.sparkSession, target, frequent_words.schema, keys=["word"]
    )
    return run.each_batch(
        frequent_words,
        lambda batch_df, batch: table.replace(batch_df, batch.token),
        "complete",
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for words that make up about 0.2% or more of all occurrences."""
    return read_table(
        spark, replay(spark, data_dir, TEXT_LINES, track_frequent_words, spread=True)
    )
