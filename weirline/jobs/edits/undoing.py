"""Detect edits that were quickly reverted by another editor.

Joining edits to candidate reverts would be quadratic on heavily contested pages. Instead, both are
sorted by descending event time and two values are forward-filled: the nearest revert, and the
nearest one by a different editor than that revert's. The match is always one of these two.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import PAGE_EDITS
from weirline.functions.clock import MINUTE, millis_between, shifted
from weirline.functions.nulls import all_not_null
from weirline.operators.running import last_of, with_running_totals
from weirline.plans.blocks import with_blocks

_REVERT_MATCH_KEY = ["title", "channel", "change"]
# Edits sort before reverts on timestamp ties, so they only match strictly later reverts.
_REVERSE_TIME_ORDER = ["earliness", "undoes", "seq_earliness"]


def find_undone_edits(edits: DataFrame, *, within: timedelta = MINUTE) -> DataFrame:
    """Match each human edit to the page's next opposite byte diff by another editor, if any."""
    diff = F.col("byte_diff").cast("long")
    role_structs = (
        F.struct(F.lit(is_revert).alias("undoes"), change.alias("change"))
        for is_revert, change in ((False, diff), (True, -diff))
    )
    events_df = (
        edits.filter(all_not_null("ts", "editor", "title", "byte_diff"))
        .select(
            "seq",
            "channel",
            "title",
            "editor",
            "ts",
            "is_bot",
            F.inline(F.array(*role_structs)),
        )
        .filter(
            F.when(F.col("undoes"), F.col("change") != 0).otherwise(~F.col("is_bot"))
        )
        .withColumns(
            {"earliness": -F.unix_micros("ts"), "seq_earliness": F.bitwise_not("seq")}
        )
    )
    revert_candidate = F.when(F.col("undoes"), F.struct("seq", "editor", "ts"))
    other_editor_revert = F.when(
        F.col("nearest.editor") != F.col("editor"), F.col("nearest")
    )
    events_df = with_blocks(events_df, _REVERT_MATCH_KEY, _REVERSE_TIME_ORDER)
    events_df = with_running_totals(
        events_df,
        _REVERT_MATCH_KEY,
        _REVERSE_TIME_ORDER,
        nearest=last_of(revert_candidate).before(),
    )
    events_df = with_running_totals(
        events_df,
        _REVERT_MATCH_KEY,
        _REVERSE_TIME_ORDER,
        other=last_of(F.when(F.col("undoes"), other_editor_revert)),
    )
    first_revert = F.coalesce(other_editor_revert, "other")
    matched_revert = F.when(first_revert["ts"] <= shifted("ts", within), first_revert)
    return events_df.filter(~F.col("undoes")).select(
        "seq",
        "channel",
        "title",
        "editor",
        matched_revert["seq"].alias("undo_seq"),
        matched_revert["editor"].alias("undo_editor"),
        millis_between("ts", matched_revert["ts"]).alias("undo_after_ms"),
    )


def undone_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each human edit with its revert by another editor within one minute, if any."""
    return find_undone_edits(PAGE_EDITS.load(spark, data_dir))
