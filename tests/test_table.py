"""Tests for the bucketed Parquet table that jobs append to and upsert into."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from weirline.sinks import table as tables
from weirline.sinks.table import Buckets, Table, read_table
from weirline.storage import Location

SCHEMA = "key int, version int"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(records, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    bucket_spec = Buckets("key div 10", scattered=True)
    return Table.create(spark, str(tmp_path), SCHEMA, keys=["key"], bucket=bucket_spec)


def test_upsert_rewrites_only_affected_buckets(table, rows):
    table.write(rows((1, 5), (2, 5), (-11, 5), (None, 5)))
    unaffected_files = table.read(["-1"]).inputFiles()
    table.write(rows((1, 4), (None, 7), (21, 1)))
    assert_rows(table.read(), [(1, 4), (2, 5), (-11, 5), (None, 7), (21, 1)])
    assert table.read(["-1"]).inputFiles() == unaffected_files
    assert len(table.read().inputFiles()) == len(table.buckets()) == 4


def test_read_does_not_shuffle(table, rows, capsys):
    for version in range(3):
        table.write(rows((1, version)))
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_replace_overwrites_specified_buckets_or_whole_table(table, rows):
    table.write(rows((1, 1), (2, 1), (11, 1), (21, 1)))
    table.replace(rows((1, 2)), buckets=["1"])
    assert_rows(table.read(), [(1, 2), (21, 1)])
    table.replace(rows((31, 3)))
    assert_rows(table.read(), [(31, 3)])


def test_duplicate_write_id_is_skipped_and_earlier_versions_are_readable(table, rows):
    table.write(rows((1, 1)), "run-0")
    table.write(rows((1, 2)), "run-1")
    table.write(rows((1, 3)), "run-1")
    assert_rows(table.read(), [(1, 2)])
    assert_rows(table.read(before="run-1"), [(1, 1)])
    assert_rows(table.read(before="run-0"), [])


def test_failed_write_commits_no_rows(table, rows):
    failing_df = rows((1, 1)).withColumn("key", F.raise_error("no").cast("int"))
    with pytest.raises(SparkRuntimeException):
        table.write(rows((2, 1)).union(failing_df), "run-0")
    assert_rows(table.read(), [])
    table.write(rows((2, 1)), "run-0")
    assert_rows(table.read(), [(2, 1)])


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["appended", "upserted"])
def test_retry_completes_partially_committed_write(spark, tmp_path, rows, keys):
    table = Table.create(spark, str(tmp_path), SCHEMA, keys=keys, bucket=Buckets("key"))
    records = [(1, 1), (2, 1), (3, 1)]
    original_move_to = Location.move_to

    def fail_after_first_bucket(source: Location, target: Location) -> None:
        if list(tmp_path.glob("bucket=*/write=*")):
            raise OSError("the machine is gone")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_after_first_bucket)
        table.write(rows(*records), "run-0")
    table.write(rows(*records), "run-0")
    assert_rows(table.read(), records)


def test_run_prunes_only_its_own_old_versions(
    spark, tmp_path, table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)
    Table(spark, table.path).write(rows((0, 0)), "earlier-run")
    for number in range(1, 5):
        table.write(rows((number, 0)), f"run-{number}")
    versions = {path.name for path in tmp_path.glob("bucket=0/write=*")}
    assert versions == {"write=earlier-run", "write=run-3", "write=run-4"}
    assert table.read().count() == 5


def test_stale_write_is_rejected(table, rows):
    table.write(rows((1, 1)), "run-5")
    with pytest.raises(ValueError, match="taken over"):
        table.write(rows((2, 1), (11, 1), (21, 1)), "run-4")
    assert_rows(table.read(), [(1, 1)])


def test_rejects_layout_mismatch_schema_mismatch_and_missing_table(
    spark, tmp_path, table, rows
):
    with pytest.raises(ValueError, match="another layout"):
        Table.create(spark, table.path, SCHEMA)
    with pytest.raises(ValueError, match="does not fit"):
        table.write(rows().withColumn("version", F.lit("one")))
    with pytest.raises(ValueError, match="no table"):
        read_table(spark, str(tmp_path / "elsewhere"))
