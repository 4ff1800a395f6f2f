"""Partitioned Parquet tables with idempotent writes: ``bucket=B/write=T/*.parquet``.

In an append-only table, reads include every write to a bucket. In a keyed table, each write is a
full snapshot of the bucket and only the latest is read. In both cases a read is a plain scan, and a
write modifies only the affected buckets. Each bucket is updated atomically. Concurrent writers are
not supported.
"""

import json
import time
from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from weirline.operators.ranking import last_per_key
from weirline.plans.lineage import cached
from weirline.storage import Location, OwnFolder

# Number of the current run's versions to retain per bucket, so that in-flight reads can finish.
KEPT_VERSIONS = 10


class Buckets(NamedTuple):
    """A bucketing spec, where ``rule`` is the SQL expression that computes a row's bucket.

    Set ``scattered`` if rows span many partitions, to rebalance on write and avoid small files.
    """

    rule: str
    scattered: bool = False


SINGLE_BUCKET = Buckets("0")


def new_write_token() -> str:
    """Generate a token that identifies a write. Tokens sort in creation order."""
    return f"{time.time_ns():020d}"


class Table:
    """A handle to an existing table. Use ``create`` to initialize a new one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        if not (layout_file := self._at("_layout.json")).exists():
            raise ValueError(f"there is no table at {path}")
        self._layout = json.loads(layout_file.read_text())
        self.schema = StructType.fromJson(self._layout["schema"])
        self._buckets = Buckets(*self._layout["bucket"])
        self._own_versions: dict[str, list[OwnFolder]] = defaultdict(list)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        keys: Sequence[str] = (),
        bucket: Buckets = SINGLE_BUCKET,
        folders: Sequence[str] = (),
    ) -> "Table":
        """Create the table if it does not exist. Raise if it exists with a different layout.

        For upserts, ``bucket`` must depend only on ``keys``. Each write is further partitioned by
        the ``folders`` columns.
        """
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        base_schema = StructType(
            [StructField(f.name, f.dataType) for f in parsed_schema]
        )
        layout = {"keys": list(keys), "bucket": list(bucket), "folders": list(folders)}
        layout["schema"] = base_schema.toNullable().jsonValue()
        if not (layout_file := Location(spark, f"{path}/_layout.json")).exists():
            layout_file.publish_text(json.dumps(layout))
        if (table := cls(spark, path))._layout != layout:
            raise ValueError(f"the table at {path} has another layout")
        return table

    def buckets(self) -> set[str]:
        """Return every bucket that has ever been written."""
        return set(self._entries("", "bucket"))

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the existing buckets that the rows of ``df`` map to."""
        if not (existing := self.buckets()) or self._buckets == SINGLE_BUCKET:
            return existing
        return existing & {
            bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
        }

    def read(
        self, buckets: Collection[str] | None = None, before: str | None = None
    ) -> DataFrame:
        """Read all or selected buckets, optionally only from writes older than token ``before``."""
        paths = []
        for bucket in self.buckets() if buckets is None else buckets:
            tokens = [
                token
                for token in self._tokens(bucket)
                if before is None or token < before
            ]
            visible_tokens = tokens[-1:] if self._layout["keys"] else tokens
            paths += (
                f"{self.path}/bucket={bucket}/write={token}" for token in visible_tokens
            )
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        read_schema = (
            StructType([*self.schema]).add("bucket", "string").add("write", "string")
        )
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Append the rows, or upsert them if the table has keys."""
        if not self._layout["keys"] or not self.buckets():
            return self.replace(df, token, buckets=())
        with cached(self._fitted(df)) as new_df:
            old_df = self.read(self.touched_by(new_df), token).withColumn(
                "_is_new", F.lit(False)
            )
            all_df = new_df.withColumn("_is_new", F.lit(True)).union(old_df)
            self.replace(
                last_per_key(all_df, self._layout["keys"], ["_is_new"]),
                token,
                buckets=(),
            )

    def replace(
        self,
        df: DataFrame,
        token: str | None = None,
        buckets: Collection[str] | None = None,
    ) -> None:
        """In a keyed table, overwrite the buckets ``df`` maps to, plus ``buckets`` (default: all).

        Retrying with the same ``token`` is idempotent: it only completes the unfinished steps.
        """
        token, partition_cols = token or new_write_token(), [
            "bucket",
            *self._layout["folders"],
        ]
        bucketed_df = self._fitted(df).withColumn("bucket", self._bucket())
        if self._buckets.scattered:
            bucketed_df = bucketed_df.hint("rebalance", *partition_cols)
        if is_retry := (staging_dir := self._at(f"_writes/{token}")).exists():
            # A retried batch of a stateful stream must still be computed to advance its state.
            df.write.format("noop").mode("append").save()
        else:
            staging_dir.publish_parquet(bucketed_df.write.partitionBy(*partition_cols))
        staged_buckets = set(self._entries(f"_writes/{token}", "bucket"))
        affected = staged_buckets.union(self.buckets() if buckets is None else buckets)
        if self._layout["keys"] and any(
            self._tokens(bucket)[-1:] > [token] for bucket in affected
        ):
            raise ValueError(
                f"a job that began later has taken over the table at {self.path}"
            )
        for bucket in affected:
            self._at(bucket_dir := f"bucket={bucket}").make_folder()
            version_dir = self._at(f"{bucket_dir}/write={token}")
            if bucket in staged_buckets:
                self._at(f"_writes/{token}/{bucket_dir}").move_to(version_dir)
            else:
                version_dir.make_folder()
            if self._layout["keys"] and not is_retry:
                (versions := self._own_versions[bucket]).append(OwnFolder(version_dir))
                if len(versions) > KEPT_VERSIONS:
                    versions.pop(0).remove()

    def _at(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _entries(self, folder: str, partition_col: str) -> list[str]:
        entries = (name.partition("=") for name in self._at(folder).names())
        return [value for name, _, value in entries if name == partition_col]

    def _tokens(self, bucket: str) -> list[str]:
        return self._entries(f"bucket={bucket}", "write")

    def _bucket(self) -> Column:
        return F.coalesce(F.expr(self._buckets.rule).cast("string"), F.lit("none"))

    def _fitted(self, df: DataFrame) -> DataFrame:
        selected = df.select(*self.schema.names)
        if selected.schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{selected.schema.simpleString()} does not fit the table {self.path}"
            )
        return selected


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of the table at ``path``."""
    return Table(spark, path).read()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)
