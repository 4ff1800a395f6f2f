"""Per-editor activity metrics and co-editing groups."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import PAGE_EDITS
from weirline.functions.clock import MINUTE, SECOND, floor_time
from weirline.functions.nulls import all_not_null
from weirline.jobs.edits.measures import byte_change
from weirline.operators.components import connected_components
from weirline.operators.count_windows import report_every
from weirline.operators.ranking import first_per_key, top_per_group
from weirline.operators.running import min_of, row_count, with_running_totals, sum_of
from weirline.operators.user_code import Aggregate, aggregate_keyed


def take_first_edits(edits: DataFrame, *, count: int = 5) -> DataFrame:
    """Return the first ``count`` edits in arrival order."""
    return (
        edits.select("seq", "ts", "editor", "title", "byte_diff")
        .orderBy("seq")
        .limit(count)
    )


def first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five edits in arrival order."""
    return take_first_edits(PAGE_EDITS.load(spark, data_dir))


def take_first_edits_per_editor(edits: DataFrame, *, count: int = 2) -> DataFrame:
    """Return each editor's first ``count`` edits in arrival order."""
    first_edits_df = top_per_group(edits, ["editor"], ["seq"], count)
    return first_edits_df.select("editor", "place", "seq", "title", "byte_diff")


def group_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each editor's first two edits."""
    return take_first_edits_per_editor(PAGE_EDITS.load(spark, data_dir))


def thin_out_bursts(edits: DataFrame, *, size: timedelta = 5 * SECOND) -> DataFrame:
    """Keep only the first edit to arrive per editor and event-time window."""
    window_start = floor_time("ts", size).alias("window_start")
    windowed_df = edits.select(
        "editor", window_start, "seq", "ts", "title", "byte_diff"
    )
    return first_per_key(
        windowed_df.filter(all_not_null("ts")), ["editor", "window_start"], ["seq"]
    )


def window_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to each editor's first arrival per five-second event-time window."""
    return thin_out_bursts(PAGE_EDITS.load(spark, data_dir))


def follow_extreme_edits(edits: DataFrame) -> DataFrame:
    """Return each editor's running min and max edits by byte diff; ties go to the earlier edit."""
    diff = F.col("byte_diff")
    aggregations = {
        prefix: min_of(
            F.struct(sort_key.alias("rank"), "seq", "title", diff.alias("diff"))
        )
        for prefix, sort_key in (("min", diff), ("max", -diff.cast("long")))
    }
    output_cols = [
        F.col(prefix)[field].alias(f"{prefix}_{field}")
        for prefix in aggregations
        for field in ("seq", "title", "diff")
    ]
    valid_df = edits.filter(all_not_null("byte_diff"))
    return with_running_totals(valid_df, ["editor"], ["seq"], **aggregations).select(
        "seq", "editor", *output_cols
    )


def rolling_min_by_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each edit, return the editor's edits with the smallest and largest byte diff so far."""
    return follow_extreme_edits(PAGE_EDITS.load(spark, data_dir))


def report_milestones(edits: DataFrame, *, every: int = 10) -> DataFrame:
    """Emit an editor's running totals whenever their edit count reaches a multiple of ``every``."""
    aggregations = {"edits_so_far": row_count(), "net_bytes": sum_of(byte_change())}
    milestones_df = report_every(edits, ["editor"], ["seq"], every, **aggregations)
    return milestones_df.select("editor", "edits_so_far", "seq", "net_bytes")


def global_window_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each editor's running totals at every tenth edit."""
    return report_milestones(PAGE_EDITS.load(spark, data_dir))


def _accumulate_byte_diff(
    sums: tuple[int, int, int], edit: tuple
) -> tuple[int, int, int]:
    count, total, sum_squares = sums
    return count + 1, total + edit.byte_diff, sum_squares + edit.byte_diff**2


def _finalize_variance(sums: tuple[int, int, int]) -> tuple[int, int, float]:
    count, total, sum_squares = sums
    return count, total, (count * sum_squares - total**2) / count**2


# Python integers have arbitrary precision, so the result does not depend on partitioning.
CHANGE_VARIANCE = Aggregate(
    create=lambda: (0, 0, 0),
    add=_accumulate_byte_diff,
    merge=lambda left, right: tuple(map(sum, zip(left, right))),
    result=_finalize_variance,
    schema="edits bigint, net_bytes bigint, diff_variance double",
)


def measure_change_variance(edits: DataFrame) -> DataFrame:
    """Compute the count, sum and population variance of each editor's non-null byte diffs."""
    diffs_df = edits.filter(all_not_null("byte_diff")).select("editor", "byte_diff")
    return aggregate_keyed(diffs_df, ["editor"], CHANGE_VARIANCE)


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact variance of each editor's byte diffs with a mergeable Python aggregate."""
    return measure_change_variance(PAGE_EDITS.load(spark, data_dir))


def group_coeditors(edits: DataFrame) -> DataFrame:
    """Find connected components of human editors, linked by editing a page in the same minute."""
    human_edits_df = edits.filter(
        ~F.col("is_bot") & all_not_null("editor", "title", "ts")
    ).select(
        "channel", "title", floor_time("ts", MINUTE).alias("minute"), "seq", "editor"
    )
    # Edges to one hub editor per page and minute give the same components as all pairwise edges.
    edges_df = with_running_totals(
        human_edits_df,
        ["title", "channel", "minute"],
        ["seq"],
        hub=min_of("editor").overall(),
    )
    components_df = connected_components(edges_df.select("editor", "hub"))
    groups_df = with_running_totals(
        components_df,
        ["component"],
        ["node"],
        group_name=min_of("node").overall(),
        group_size=row_count().overall(),
    )
    return groups_df.select(F.col("node").alias("editor"), "group_name", "group_size")


def coediting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each human editor with the name and size of their co-editing group."""
    return group_coeditors(PAGE_EDITS.load(spark, data_dir))
