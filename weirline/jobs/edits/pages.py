"""Page-level jobs: sizes, rankings, title normalization and window joins."""

import unicodedata
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import PAGE_EDITS
from weirline.functions.clock import MINUTE, SECOND
from weirline.functions.nulls import all_not_null
from weirline.jobs.edits.measures import edit_count
from weirline.operators.folds import floored_balance
from weirline.operators.ranking import top_per_group
from weirline.operators.user_code import scalar_function
from weirline.operators.windows import TimeWindows, aggregate_windows
from weirline.sinks.table import read_table
from weirline.streaming.history import write_window_join
from weirline.streaming.replay import replay
from weirline.streaming.run import Run

PAGE_COLUMNS = ("channel", "title")

# Spark sorts fastest when the leading sort column has high cardinality.
_PAGE_KEY = ("title", "channel")


def replay_page_sizes(edits: DataFrame) -> DataFrame:
    """Compute page sizes by applying byte diffs in arrival order."""
    valid_df = edits.filter(all_not_null("title", "byte_diff"))
    sizes_df = floored_balance(valid_df, _PAGE_KEY, ["seq"], "byte_diff")
    return sizes_df.selectExpr(
        *PAGE_COLUMNS, "changes AS edits", "final AS final_size", "peak AS peak_size"
    )


def fold_page_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's final and peak size; the running size starts and is floored at zero."""
    return replay_page_sizes(PAGE_EDITS.load(spark, data_dir))


def rank_pages(
    edits: DataFrame,
    *,
    size: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * MINUTE,
    top: int = 3,
) -> DataFrame:
    """Return the top pages by edit count per channel and sliding window, breaking ties by title."""
    aggregations = edit_count(), F.count_distinct("editor").alias("editors")
    valid_df = edits.filter(all_not_null("title"))
    activity_df = aggregate_windows(
        valid_df, PAGE_COLUMNS, "ts", TimeWindows(size, slide), *aggregations
    )
    top_pages_df = top_per_group(
        activity_df, ["channel", "window_start"], [F.desc("edits"), "title"], top
    )
    return top_pages_df.select(
        "channel", "window_start", "place", "title", "edits", "editors"
    )


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's three most edited pages per ten-minute window (five-minute slide)."""
    return rank_pages(PAGE_EDITS.load(spark, data_dir))


def canonical_title(title: str | None) -> str | None:
    """Normalize a title's Unicode form, case, underscores and spacing."""
    if title is None:
        return None
    normalized = unicodedata.normalize("NFKC", title).casefold().replace("_", " ")
    return " ".join(filter(None, normalized.split(" ")))


def merge_title_spellings(edits: DataFrame) -> DataFrame:
    """Count edits by canonical title, pre-aggregating so the UDF runs once per distinct title."""
    title_counts_df = edits.groupBy("title").agg(
        edit_count(), F.min("seq").alias("first_seq")
    )
    canonical_title_udf = scalar_function(canonical_title, "string")
    return (
        title_counts_df.withColumn("canonical_title", canonical_title_udf("title"))
        .filter(F.col("canonical_title") != "")
        .groupBy("canonical_title")
        .agg(
            F.sum("edits").alias("edits"),
            F.count("*").alias("spellings"),
            F.min_by("title", "first_seq").alias("first_spelling"),
        )
    )


def custom_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit count, number of spellings and first spelling of each canonical title."""
    return merge_title_spellings(PAGE_EDITS.load(spark, data_dir))


def pair_people_with_bots(
    edits: DataFrame,
    target: str,
    run: Run,
    *,
    size: timedelta = 5 * SECOND,
    slide: timedelta | None = None,
    max_delay: timedelta | None = None,
) -> StreamingQuery:
    """Join human and bot edits on page and event-time window, and append the matching pairs.

    With a ``slide``, windows overlap and a pair is emitted once per window containing both edits.
    """

    def select_join_side(prefix: str, is_bot: bool) -> DataFrame:
        prefixed_cols = [
            F.col("seq").alias(f"{prefix}_seq"),
            F.col("byte_diff").alias(f"{prefix}_diff"),
        ]
        return edits.filter(F.col("is_bot") == is_bot).select(
            *PAGE_COLUMNS, "ts", *prefixed_cols
        )

    human_df = select_join_side("human", False)
    bot_df = select_join_side("bot", True)
    return write_window_join(
        human_df,
        bot_df,
        target,
        run,
        _PAGE_KEY,
        "ts",
        TimeWindows(size, slide),
        max_delay=max_delay,
    )


def window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join human and bot edits of the same page in five-second tumbling windows."""
    joined_df = read_table(
        spark, replay(spark, data_dir, PAGE_EDITS, pair_people_with_bots)
    )
    return joined_df.select(
        "human_seq", "bot_seq", *PAGE_COLUMNS, "window_start", "human_diff", "bot_diff"
    )


def sliding_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join human and bot edits of the same page once per five-second sliding window."""
    job = partial(pair_people_with_bots, slide=SECOND)
    joined_df = read_table(spark, replay(spark, data_dir, PAGE_EDITS, job))
    return joined_df.select(
        "human_seq", "bot_seq", "window_start", *PAGE_COLUMNS, "human_diff", "bot_diff"
    )
