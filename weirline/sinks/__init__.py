"""Output sinks: Parquet tables, files, relational tables, topics and external store clients."""

from collections.abc import Sequence
from contextlib import nullcontext
from typing import Protocol

from pyspark.sql import DataFrame

from weirline.plans.lineage import cached


class Sink(Protocol):
    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Write the DataFrame. A retry after a failure uses the same idempotency ``token``."""


def write_to_all(
    df: DataFrame, sinks: Sequence[Sink], token: str | None = None
) -> None:
    """Write the DataFrame to each sink in order, computing it only once."""
    with cached(df) if len(sinks) > 1 else nullcontext():
        for sink in sinks:
            sink.write(df, token)
