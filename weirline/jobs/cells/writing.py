"""Write word counts, stream values, accounts and messages to wide-column tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import (
    MESSAGE_ID,
    TEXT_LINES,
    USER_ACCOUNTS,
    USER_MESSAGES,
    WIDE_CELLS,
)
from weirline.functions.binary import long_bytes, to_utf8_bytes
from weirline.functions.nulls import all_not_null
from weirline.functions.text import ascii_words
from weirline.operators.ranking import last_per_key
from weirline.operators.running import row_count, with_distinct_running_totals
from weirline.sinks import Sink, write_to_all
from weirline.sinks.cells import CELL_ID, cell_columns, cell_table
from weirline.sinks.console import optional_console_sinks
from weirline.sinks.table import Table, read_table
from weirline.sources.cells import current_cells
from weirline.storage import get_temp_dir
from weirline.streaming.incremental import assign_line_numbers
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

_ROW_KEY_TIMESTAMP_SQL = (
    "timestamp_millis(bigint(conv(hex(substr(row_key, 1, 8)), 16, -10)))"
)


def _cast_to_string(name: str) -> Column:
    return F.col(name).cast("string")


def store_word_counts(
    lines: DataFrame,
    target: str,
    *,
    family: str = "info_sink",
    qualifier: str = "bar_sink",
    also: Sequence[Sink] = (),
) -> None:
    """Count words and write each count as a decimal string to a cell keyed by the word."""
    counts = (
        lines.select(F.explode(ascii_words("line_text")).alias("word"))
        .groupBy("word")
        .count()
    )
    cell_cols = cell_columns(
        to_utf8_bytes(F.col("word")), family, qualifier, to_utf8_bytes(F.col("count"))
    )
    write_to_all(
        counts.select(*cell_cols), [cell_table(lines.sparkSession, target), *also]
    )


def word_counts_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts as cells and return them with row keys and values cast to strings."""
    target = get_temp_dir(spark, "word-cells")
    store_word_counts(TEXT_LINES.load(spark, data_dir, spread=True), target)
    string_cols = {name: _cast_to_string(name) for name in ("row_key", "cell_value")}
    return read_table(spark, target).withColumns(string_cols)


def store_arrivals(
    lines: DataFrame,
    target: str,
    run: Run,
    *,
    family: str = "info_stream",
    qualifier: str = "test",
    echo: bool = False,
    also: Sequence[Sink] = (),
) -> StreamingQuery:
    """Write each stream value to a cell keyed by ingestion time (epoch ms) and line number."""
    row_key = F.concat(
        long_bytes(F.unix_millis("received_at")), long_bytes(F.col("line_no"))
    )
    cell_cols = cell_columns(
        row_key, family, qualifier, to_utf8_bytes(F.col("line_text"))
    )
    table = cell_table(lines.sparkSession, target, run.by_time(_ROW_KEY_TIMESTAMP_SQL))

    def process_batch(df: DataFrame, batch: Batch) -> None:
        cells = (
            assign_line_numbers(df, batch)
            .filter(all_not_null("line_text"))
            .select(*cell_cols)
        )
        batch.emit(
            cells,
            table,
            *also,
            *optional_console_sinks(echo, _cast_to_string("cell_value")),
        )

    return run.each_batch(lines, process_batch)


def stream_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text stream and return the resulting table of time-keyed cells."""
    return read_table(
        spark, replay(spark, data_dir, TEXT_LINES, store_arrivals)
    ).select(
        F.hex("row_key").alias("row_key_hex"),
        "col_family",
        "qualifier",
        _cast_to_string("cell_value").alias("value_text"),
    )


def build_account_cells(accounts: DataFrame) -> DataFrame:
    """Build ``info:bar`` (user ID) and ``info:age`` cells for the latest account per username."""
    valid_df = accounts.filter(F.col("username") != "").select(
        "username", "user_id", "age"
    )
    row_key = to_utf8_bytes(F.col("username"))
    cells = (
        F.struct(
            *cell_columns(row_key, "info", qualifier, to_utf8_bytes(F.col(source_col)))
        )
        for qualifier, source_col in (("bar", "user_id"), ("age", "age"))
    )
    return last_per_key(valid_df, ["username"], ["user_id"]).select(
        F.inline(F.array(*cells))
    )


def put_accounts(cells: DataFrame, accounts: DataFrame, target: str) -> None:
    """Upsert accounts into the current cells and write the merged table.

    The ``outcome`` column marks each cell as added, replaced or kept.
    """
    existing_df = current_cells(cells).select(
        *CELL_ID, F.col("cell_value").alias("stored")
    )
    updates_df = build_account_cells(accounts).withColumnRenamed("cell_value", "put")
    outcome = (
        F.when(F.isnull("stored"), "added")
        .when(F.isnull("put"), "kept")
        .otherwise("replaced")
    )
    merged_df = existing_df.join(updates_df, list(CELL_ID), "full").select(
        *CELL_ID,
        F.coalesce("put", "stored").alias("cell_value"),
        outcome.alias("outcome"),
    )
    Table.create(cells.sparkSession, target, merged_df.schema, keys=CELL_ID).replace(
        merged_df
    )


def wide_column_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide-column table after upserting all accounts."""
    target = get_temp_dir(spark, "merged-cells")
    put_accounts(
        WIDE_CELLS.load(spark, data_dir), USER_ACCOUNTS.load(spark, data_dir), target
    )
    return read_table(spark, target).select(
        F.hex("row_key").alias("row_key_hex"),
        "col_family",
        "qualifier",
        F.hex("cell_value").alias("value_hex"),
        "outcome",
    )


def archive_messages(
    messages: DataFrame,
    target: str,
    *,
    family: str = "hello",
    qualifier: str = "record",
    also: Sequence[Sink] = (),
) -> None:
    """Write each message value to a cell keyed by partition and a gapless, zero-based index."""
    values_df = messages.filter(all_not_null("msg_value")).select(
        *MESSAGE_ID, "msg_value"
    )
    numbered_df = with_distinct_running_totals(
        values_df, ["partition_no"], ["msg_offset"], place=row_count()
    )
    row_key = to_utf8_bytes(F.concat_ws(":", "partition_no", F.col("place") - 1))
    cells = numbered_df.select(
        *cell_columns(row_key, family, qualifier, F.col("msg_value"))
    )
    write_to_all(cells, [cell_table(messages.sparkSession, target), *also])


def wide_column_sequence_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the user topic and return its cells, with row keys such as ``1:10``."""
    target = get_temp_dir(spark, "message-cells")
    archive_messages(USER_MESSAGES.load(spark, data_dir), target)
    return read_table(spark, target).select(
        _cast_to_string("row_key"),
        "col_family",
        "qualifier",
        F.hex("cell_value").alias("value_hex"),
    )
