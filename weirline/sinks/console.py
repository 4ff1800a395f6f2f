"""Console sink for inspecting a running job's output."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Console:
    """A sink that prints ``line`` per row (default: the row as JSON), one partition at a time."""

    line: Column | None = None
    order: Sequence[str] = ()

    def write(self, df: DataFrame, token: str | None = None) -> None:
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        sorted_df = df.orderBy(*self.order) if self.order else df
        lines_df = sorted_df.select(row_json if self.line is None else self.line)
        for (text,) in lines_df.toLocalIterator():
            print("null" if text is None else text)


def optional_console_sinks(
    enabled: bool, line: Column | None = None, order: Sequence[str] = ()
) -> list[Console]:
    """Return the console sinks for a job's ``echo`` option, or an empty list if it is disabled."""
    return [Console(line, order)] if enabled else []
