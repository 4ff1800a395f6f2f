"""Export, archive, route and deduplicate the page edit stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import PAGE_EDITS
from weirline.functions.clock import utc_date, utc_hour
from weirline.functions.nulls import all_not_null
from weirline.jobs.edits.measures import edit_count, net_bytes
from weirline.operators.routing import union_all
from weirline.sinks.files import write_records
from weirline.sinks.table import read_table
from weirline.sources.files import read_files
from weirline.storage import get_temp_dir
from weirline.streaming.fan_out import fan_out
from weirline.streaming.history import write_deduplicated
from weirline.streaming.replay import replay
from weirline.streaming.run import Run

_EXPORT_FORMATS = ("csv", "json")
_UNKNOWN = "unknown"
_REQUIRED_COLUMNS = ("byte_diff", "editor", "ts")
_OUTPUTS = ("main", "large_removal", "incomplete")


def export_edits(edits: DataFrame, target: str, *, file_format: str = "csv") -> None:
    """Append edits to a directory as CSV or JSON files, preserving all values."""
    write_records(edits, target, file_format)


def import_edits(
    spark: SparkSession, *, folder: str, file_format: str = "csv"
) -> DataFrame:
    """Read exported edits in the given format, ignoring other files in the directory."""
    return read_files(
        spark, folder, file_format, PAGE_EDITS.schema, pattern=f"*.{file_format}"
    )


def read_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export edits as CSV and JSON to one directory, then read each format back by extension."""
    export_dir = get_temp_dir(spark, "exports")
    edits = PAGE_EDITS.load(spark, data_dir, spread=True)
    for file_format in _EXPORT_FORMATS:
        export_edits(edits, export_dir, file_format=file_format)

    def read_export(file_format: str) -> DataFrame:
        imported_df = import_edits(spark, folder=export_dir, file_format=file_format)
        columns = ["seq", "ts", "editor", "title", "byte_diff", "is_bot", "summary"]
        return imported_df.select(F.lit(file_format).alias("file_format"), *columns)

    return union_all(*map(read_export, _EXPORT_FORMATS))


def archive_edits(edits: DataFrame, target: str, run: Run) -> StreamingQuery:
    """Write each edit exactly once to Parquet, partitioned by UTC event date and hour."""
    partition_cols = {
        "event_date": utc_date("ts").cast("string"),
        "event_hour": F.lpad(utc_hour("ts").cast("string"), 2, "0"),
    }
    output_df = edits.withColumns(partition_cols).fillna(_UNKNOWN, list(partition_cols))
    return run.into_files(output_df, target, *partition_cols)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived edits with their ``event_date`` and ``event_hour`` partition columns."""
    schema = f"{PAGE_EDITS.schema}, event_date string, event_hour string"
    return spark.read.schema(schema).parquet(folder)


def stream_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream in hourly partitions and return the totals for each partition."""
    archive_df = read_archive(spark, replay(spark, data_dir, PAGE_EDITS, archive_edits))
    hour = F.nullif("event_hour", F.lit(_UNKNOWN))
    return archive_df.groupBy(F.concat_ws("/", "event_date", hour).alias("bucket")).agg(
        edit_count(),
        net_bytes(),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )


def route_edits(
    edits: DataFrame, target: str, run: Run, *, large_removal: int = 500
) -> StreamingQuery:
    """Route edits to ``main`` or ``incomplete``, copying large removals to a third table."""
    is_complete = all_not_null(*_REQUIRED_COLUMNS)
    missing_cols = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in _REQUIRED_COLUMNS)
    )
    is_large_removal = is_complete & (F.col("byte_diff") <= -large_removal)
    return fan_out(
        edits.select("seq", "title", *_REQUIRED_COLUMNS),
        target,
        run,
        main=lambda df: df.filter(is_complete).select("seq", "editor", "byte_diff"),
        large_removal=lambda df: df.filter(is_large_removal).select(
            "seq", "title", "byte_diff"
        ),
        incomplete=lambda df: df.filter(~is_complete).select(
            "seq", missing_cols.alias("missing")
        ),
    )


def side_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the main output and both side outputs, tagging each row with its output name."""
    target = replay(spark, data_dir, PAGE_EDITS, route_edits)
    combined_df, *side_dfs = (
        read_table(spark, f"{target}/{name}").withColumn("output_name", F.lit(name))
        for name in _OUTPUTS
    )
    for side_df in side_dfs:
        combined_df = combined_df.unionByName(side_df, allowMissingColumns=True)
    return combined_df.select(
        "output_name", "seq", "editor", "title", "byte_diff", "missing"
    )


def pass_first_deliveries(edits: DataFrame, target: str, run: Run) -> StreamingQuery:
    """Append only the first delivery of each revision, keeping all edits without a revision ID."""
    deliveries_df = edits.select(
        "seq", "revision_id", "ts", "received_at", "editor", "byte_diff"
    )
    return write_deduplicated(deliveries_df, target, run, "revision_id", ["seq"])


def first_delivery_of_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits deduplicated by revision ID."""
    target = replay(spark, data_dir, PAGE_EDITS, pass_first_deliveries, order=["seq"])
    return read_table(spark, target)
