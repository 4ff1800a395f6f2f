"""Schema definitions for the jobs' input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weirline.storage import Location

# Parquet splits on row group boundaries, so inputs with fewer bytes per core leave cores idle.
_MIN_BYTES_PER_CORE = 3 << 20


@dataclass(frozen=True)
class Dataset:
    """A table name and schema. ``arrival`` lists the columns that define arrival order."""

    name: str
    schema: str
    arrival: tuple[str, ...]

    def path(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(
        self, spark: SparkSession, data_dir: str, *, spread: bool = False
    ) -> DataFrame:
        """Read the table from ``data_dir``.

        Set ``spread`` to repartition a small table before expensive per-row operations.
        """
        df = spark.read.schema(self.schema).parquet(self.path(data_dir))
        return self.spread(df, data_dir) if spread else df

    def spread(self, df: DataFrame, data_dir: str) -> DataFrame:
        """Repartition a small table across all cores. Large tables are not shuffled."""
        spark = df.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        if (
            Location(spark, self.path(data_dir)).size()
            >= num_cores * _MIN_BYTES_PER_CORE
        ):
            return df
        return df.repartition(num_cores, *self.arrival)


# Topic message log. Rows with the same partition and offset are duplicate deliveries of a message.
MESSAGE_SCHEMA = (
    "msg_offset bigint, partition_no bigint, topic string, msg_ts timestamp, "
    "msg_key binary, msg_value binary"
)
MESSAGE_ID = ("partition_no", "msg_offset")
MESSAGE_ORDER = ("msg_ts", *MESSAGE_ID)

METRIC_MESSAGES = Dataset("metric_messages", MESSAGE_SCHEMA, MESSAGE_ORDER)
PRODUCT_MESSAGES = Dataset("product_messages", MESSAGE_SCHEMA, MESSAGE_ORDER)
USER_MESSAGES = Dataset("user_messages", MESSAGE_SCHEMA, MESSAGE_ORDER)

# Wiki edit events. `ts` is the event time, `received_at` is the ingestion time, and `channel`
# identifies the wiki. A redelivered edit keeps its `revision_id` but gets a new `seq`.
PAGE_EDITS = Dataset(
    "page_edits",
    "seq bigint, revision_id bigint, ts timestamp, received_at timestamp, editor string, "
    "channel string, title string, byte_diff int, is_bot boolean, summary string",
    ("seq",),
)
# Vehicle counts since each sensor's previous reading, relayed by a gateway.
TRAFFIC_COUNTS = Dataset(
    "traffic_counts",
    "seq bigint, sensor_id bigint, gateway_id bigint, ts timestamp, received_at timestamp, "
    "vehicles int",
    ("seq",),
)
# Changelog of each sensor's maximum vehicle count per reading. A null removes the limit.
SENSOR_LIMITS = Dataset(
    "sensor_limits",
    "rule_seq bigint, sensor_id bigint, effective_at timestamp, max_vehicles int",
    ("rule_seq",),
)
# Lines from a text stream.
TEXT_LINES = Dataset(
    "text_lines",
    "line_no bigint, received_at timestamp, line_text string",
    ("line_no",),
)
# Salary records; an employee can have several.
EMPLOYEE_UPDATES = Dataset(
    "employee_updates",
    "seq bigint, employee_id bigint, shop_id bigint, salary int",
    ("seq",),
)
# Offsets committed by consumer groups. Each is the next offset to read.
OFFSET_COMMITS = Dataset(
    "offset_commits",
    "commit_seq bigint, reader_group string, topic string, partition_no bigint, "
    "next_offset bigint, committed_at timestamp",
    ("commit_seq",),
)
# A relational table whose primary key is `user_id`.
USER_ACCOUNTS = Dataset(
    "user_accounts",
    "user_id bigint, username string, age int, create_date date",
    ("user_id",),
)
# All cell versions in a wide-column table.
WIDE_CELLS = Dataset(
    "wide_cells",
    "seq bigint, row_key binary, col_family string, qualifier string, cell_value binary",
    ("seq",),
)
# Versioned alert thresholds per metric field. A null threshold disables the alert.
ALERT_RULES = Dataset(
    "alert_rules",
    "rule_id bigint, metric_name string, field_name string, valid_from timestamp, "
    "threshold double, severity string",
    ("rule_id",),
)

DATASETS = (
    METRIC_MESSAGES,
    PRODUCT_MESSAGES,
    USER_MESSAGES,
    PAGE_EDITS,
    TRAFFIC_COUNTS,
    SENSOR_LIMITS,
    TEXT_LINES,
    EMPLOYEE_UPDATES,
    OFFSET_COMMITS,
    USER_ACCOUNTS,
    WIDE_CELLS,
    ALERT_RULES,
)
