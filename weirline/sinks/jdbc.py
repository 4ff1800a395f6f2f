"""JDBC sink for inserting into a relational table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.plans.lineage import cached
from weirline.sources.jdbc import read_key_range


@dataclass(frozen=True)
class JdbcInsert:
    """A sink for batched inserts, one connection per task. ``options`` are Spark's JDBC options.

    With an integer ``key`` column, rows whose key already exists are skipped, so batch retries are
    idempotent. Without one, a duplicate primary key causes a database error. ``columns`` lists the
    target column names by position, if they differ from the DataFrame's.
    """

    table: str
    options: Mapping[str, str]
    key: str | None = None
    columns: Sequence[str] = ()

    def write(self, df: DataFrame, token: str | None = None) -> None:
        renamed_df = df.toDF(*self.columns) if self.columns else df
        if self.key is None:
            self._insert(renamed_df)
            return
        with cached(renamed_df):
            min_key, max_key = renamed_df.agg(F.min(self.key), F.max(self.key)).first()
            if min_key is not None:
                existing_df = read_key_range(
                    df.sparkSession,
                    self.table,
                    self.options,
                    self.key,
                    min_key,
                    max_key,
                )
                self._insert(
                    renamed_df.join(existing_df.select(self.key), self.key, "left_anti")
                )

    def _insert(self, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self.options, dbtable=self.table).mode(
            "append"
        ).save()
