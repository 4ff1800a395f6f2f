"""Raises, rankings and running aggregates over salary records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import EMPLOYEE_UPDATES
from weirline.functions.nulls import all_not_null
from weirline.operators.ranking import top_per_group
from weirline.operators.running import row_count, sum_of
from weirline.sinks.files import write_partitions
from weirline.sinks.table import Table, read_table
from weirline.storage import get_temp_dir
from weirline.streaming.incremental import update_running_totals
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

# Partition by shop ID modulo 62. The largest shop and null IDs each get a dedicated partition.
SHOP_PARTITION_SQL = "CASE WHEN shop_id IS NULL THEN 63 WHEN shop_id = 1 THEN 62 ELSE pmod(shop_id, 62) END"


def raise_salaries(
    updates: DataFrame, *, by: int = 5000, at_least: int = 40_000
) -> DataFrame:
    """Add ``by`` to every salary and keep the records whose new salary reaches ``at_least``."""
    # Filter on the source column to allow predicate pushdown.
    eligible = updates.filter(F.col("salary") >= at_least - by)
    new_salary = F.col("salary").cast("long") + by
    return eligible.select("seq", "employee_id", new_salary.alias("new_salary"))


def raise_and_filter_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a salary of at least 40,000 after a raise of 5,000."""
    return raise_salaries(EMPLOYEE_UPDATES.load(spark, data_dir))


def rank_lowest_salaries(updates: DataFrame, *, count: int = 3) -> DataFrame:
    """Return the ``count`` records with the lowest salaries in each shop."""
    with_salary = updates.filter(all_not_null("salary"))
    lowest = top_per_group(with_salary, ["shop_id"], ["salary", "seq"], count)
    return lowest.select("shop_id", "place", "seq", "employee_id", "salary")


def group_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's three lowest salary records, breaking ties by earliest ``seq``."""
    return rank_lowest_salaries(EMPLOYEE_UPDATES.load(spark, data_dir))


def report_shop_totals(updates: DataFrame, target: str, run: Run) -> StreamingQuery:
    """For every salary record, append its shop's running count, sum and mean to a table."""
    schema = "seq bigint, shop_id bigint, updates bigint, salary_sum bigint, salary_mean double"
    table = Table.create(updates.sparkSession, target, schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        totals = update_running_totals(
            batch_df,
            batch,
            ["shop_id"],
            ["seq"],
            updates=row_count(),
            salary_sum=sum_of("salary"),
        )
        batch.emit(
            totals.withColumn("salary_mean", F.col("salary_sum") / F.col("updates")),
            table,
        )

    with_salary = updates.filter(all_not_null("salary")).select(
        "seq", "shop_id", "salary"
    )
    return run.each_batch(with_salary, process_batch)


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's running count, sum and mean of salaries after every record."""
    target = replay(
        spark, data_dir, EMPLOYEE_UPDATES, report_shop_totals, order=["seq"]
    )
    return read_table(spark, target)


def store_in_partitions(
    updates: DataFrame, target: str, *, rule: str = SHOP_PARTITION_SQL, count: int = 64
) -> None:
    """Write each record to the partition directory selected by the SQL expression ``rule``."""
    write_partitions(updates, target, F.expr(rule), count)


def partition_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records to 64 partitions by shop and read them back with their partition number."""
    output_dir = get_temp_dir(spark, "shop-partitions")
    store_in_partitions(EMPLOYEE_UPDATES.load(spark, data_dir), output_dir)
    return spark.read.schema(f"{EMPLOYEE_UPDATES.schema}, partition_no int").parquet(
        output_dir
    )
