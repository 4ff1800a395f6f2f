"""Replay historical tables through a streaming job for backfills or validation."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import Dataset
from weirline.sources.files import read_files
from weirline.storage import Location, get_temp_dir
from weirline.streaming.run import Run

# Session config key for the minimum number of batches in every replay.
MIN_BATCHES = "spark.weirline.replay.minBatches"


def replay(
    spark: SparkSession,
    data_dir: str,
    datasets: Dataset | Sequence[Dataset],
    job: Callable[..., StreamingQuery],
    *,
    order: Sequence[str] = (),
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    spread: bool = False,
    min_batches: int = 1,
    interval: timedelta | None = None,
) -> str:
    """Run ``job(*streams, target, run)`` over full tables and return the temporary ``target`` path.

    Regardless of size, the tables form a single batch unless more are requested. In that case, each
    table is split independently on the ``order`` columns that it has or that ``derive`` adds, and
    the job is restarted for every batch. See ``Dataset.load`` for ``spread``.
    """
    datasets = [datasets] if isinstance(datasets, Dataset) else datasets
    temp_dir = get_temp_dir(spark, f"replay-{datasets[0].name}")
    target = f"{temp_dir}/target"
    run = Run(f"{temp_dir}/checkpoint", interval)
    num_batches = max(min_batches, int(spark.conf.get(MIN_BATCHES, "1")))
    if num_batches == 1:
        streams = [
            stream_table(spark, data_dir, dataset, spread=spread)
            for dataset in datasets
        ]
        run.drain(job(*streams, target, run))
        return target

    staging_dirs = [f"{temp_dir}/{dataset.name}" for dataset in datasets]
    streams = []
    for dataset, staging_dir in zip(datasets, staging_dirs):
        df = derive(dataset.load(spark, data_dir))
        _write_batches(
            df, [name for name in order if name in df.columns], num_batches, staging_dir
        )
        Location(spark, f"{staging_dir}/inbox").make_folder()
        streams.append(
            read_files(
                spark, f"{staging_dir}/inbox/*", "parquet", dataset.schema, watch=True
            )
        )
    for batch_id in range(num_batches):
        for staging_dir in staging_dirs:
            if (
                batch_dir := Location(spark, f"{staging_dir}/delivery={batch_id}")
            ).exists():
                batch_dir.move_to(Location(spark, f"{staging_dir}/inbox/{batch_id}"))
        run.drain(job(*streams, target, run))
    return target


def stream_table(
    spark: SparkSession, data_dir: str, dataset: Dataset, *, spread: bool = False
) -> DataFrame:
    """Read a table's files in place as a stream."""
    stream = read_files(
        spark, dataset.path(data_dir), "parquet", dataset.schema, watch=True
    )
    return dataset.spread(stream, data_dir) if spread else stream


def _write_batches(
    df: DataFrame, order: Sequence[str], num_batches: int, output_dir: str
) -> None:
    """Write one directory per batch, range-partitioned by ``order`` if given, else round-robin."""
    files_per_batch = df.sparkSession.sparkContext.defaultParallelism
    numbered_df = df.withColumn("_row_id", F.monotonically_increasing_id())
    if order:
        # The row ID lets many rows with the same sort key be split across tasks.
        numbered_df = numbered_df.repartitionByRange(
            num_batches * files_per_batch, *order, "_row_id"
        )
        batch_id = F.floor(F.spark_partition_id() / files_per_batch)
    else:
        batch_id = F.col("_row_id") % num_batches
    batched_df = numbered_df.select(*df.columns, batch_id.alias("delivery"))
    batched_df.write.partitionBy("delivery").parquet(output_dir)
