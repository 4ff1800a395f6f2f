"""Write to multiple sinks from a single read of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirline.sinks.table import Table
from weirline.streaming.run import Batch, Run


def fan_out(
    stream: DataFrame,
    target: str,
    run: Run,
    /,
    **routes: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Apply each route's transform and append the result to the table at ``target/<name>``."""
    tables = {
        name: Table.create(
            stream.sparkSession, f"{target}/{name}", transform(stream).schema
        )
        for name, transform in routes.items()
    }

    def process_batch(df: DataFrame, batch: Batch) -> None:
        cached_df = batch.keep(df)
        for name, transform in routes.items():
            batch.emit(transform(cached_df), tables[name])

    return run.each_batch(stream, process_batch)
