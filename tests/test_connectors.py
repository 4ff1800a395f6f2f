"""Test sources and sinks using file and embedded Derby round trips and mocked store clients.

All addresses, messages and client responses are synthetic.
"""

import json
import re
from dataclasses import replace
from datetime import date, datetime
from itertools import product
from unittest.mock import MagicMock, call

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.feeds import timestamp_at
from weirline.datasets import (
    EMPLOYEE_UPDATES,
    MESSAGE_SCHEMA,
    TEXT_LINES,
    USER_ACCOUNTS,
    USER_MESSAGES,
)
from weirline.jobs.payroll.stores import read_records, record_writer
from weirline.jobs.users.accounts import insert_new_users, read_users
from weirline.sinks.clients import (
    REFUSED_INDEX,
    BulkWriter,
    cell_writer,
    hash_writer,
    legal_index_name,
    search_writer,
)
from weirline.sinks.files import write_records
from weirline.sinks.jdbc import JdbcInsert
from weirline.sinks.table import read_table
from weirline.sinks.topics import KafkaProducer
from weirline.sources.files import read_files
from weirline.sources.locate import Source
from weirline.sources.sharded import ShardReader, read_shards
from weirline.sources.topics import kafka_options
from weirline.storage import get_temp_dir
from weirline.streaming.run import Run

USERS = [
    (3, "DONE", 15, date(2020, 1, 11)),
    (5, " o'é ", -1, None),
    (2**40, "", 55, None),
]
KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)


@pytest.fixture
def database(spark, tmp_path):
    """Return JDBC options for an in-memory database with ``USERS`` in its ``users`` table."""
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute(
        "CREATE TABLE users (id BIGINT PRIMARY KEY, username VARCHAR(100) NOT NULL, "
        "age INT NOT NULL, create_date DATE)"
    )
    connection.close()
    make_users_sink({"url": url}).write(
        spark.createDataFrame(USERS, USER_ACCOUNTS.schema)
    )
    return {"url": url}


def make_users_sink(options: dict, key: str | None = None) -> JdbcInsert:
    return JdbcInsert(
        "users", options, key, columns=["id", "username", "age", "create_date"]
    )


def make_users_source(options: dict) -> Source:
    return Source("users", "jdbc", options, columns={"user_id": "id"})


def test_jdbc_source_reads_all_rows_in_parallel(spark, database):
    users_df = read_users(spark, table=make_users_source(database))
    assert_rows(users_df, USERS)
    assert users_df.select(F.spark_partition_id()).distinct().count() > 1


def test_duplicate_insert_fails_unless_key_is_set(spark, database):
    overlapping_df = spark.createDataFrame(
        [USERS[0], (4, "new", 1, None)], USER_ACCOUNTS.schema
    )
    make_users_sink(database, key="id").write(overlapping_df)
    assert read_users(spark, table=make_users_source(database)).count() == 4
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        make_users_sink(database).write(overlapping_df)


def test_streams_users_from_topic_to_jdbc_table(spark, database, feed_of):
    def make_message(user_id: int) -> tuple:
        user = {
            "id": user_id,
            "username": "sent",
            "age": 9,
            "createDate": 1_578_734_445_368,
        }
        return user_id, 0, "user", timestamp_at(0), None, json.dumps(user).encode()

    options = {
        "accounts": make_users_source(database),
        "also": [make_users_sink(database, key="id")],
    }
    batches = [make_message(3), make_message(80)], [make_message(80), make_message(81)]
    feed_of(MESSAGE_SCHEMA).play(insert_new_users, *batches, **options)
    inserted = [(user_id, "sent", 9, date(2020, 1, 11)) for user_id in (80, 81)]
    assert_rows(read_users(spark, table=make_users_source(database)), USERS + inserted)


def test_rejects_table_with_schema_mismatch(spark, tmp_path):
    path = str(tmp_path / "users")
    spark.sql("SELECT 1 AS user_id, 'x' AS username, '7' AS age").write.parquet(path)
    with pytest.raises(
        ValueError, match="age should be int but is string; create_date .* missing"
    ):
        read_users(spark, table=Source(path))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_round_trip_preserves_special_characters(spark, tmp_path, file_format):
    characters = ["", *'a ,"\\\r\n\t#\x00\x1a\x85\u2028\ufeff\uffff🌵']
    texts = [None, *dict.fromkeys(map("".join, product(characters, repeat=3)))]
    schema = "number int, inner string, last string"
    records = list(zip(range(len(texts)), texts, reversed(texts)))
    write_records(spark.createDataFrame(records, schema), str(tmp_path), file_format)
    assert_rows(read_files(spark, str(tmp_path), file_format, schema), records)


def test_text_source_numbers_lines_in_order_and_supports_streaming(spark, tmp_path):
    input_dir = tmp_path / "texts"
    run_config = Run(str(tmp_path / "checkpoint"))
    input_dir.mkdir()
    (input_dir / "b.txt").write_bytes(b"four;five")
    (input_dir / "a.txt").write_bytes(b"one\r\n\nthree\n")
    lines_df = (
        Source(str(input_dir), "text")
        .read(spark, TEXT_LINES)
        .select("line_no", "line_text")
    )
    assert_rows(lines_df, enumerate(["one", "", "three", "four;five"], 1))

    stream = Source(str(input_dir / "b.txt"), "text", {"lineSep": ";"}).stream(
        spark, TEXT_LINES
    )
    run_config.drain(
        run_config.append(
            stream.filter("received_at is not null"), str(tmp_path / "lines")
        )
    )
    streamed_df = read_table(spark, str(tmp_path / "lines")).select("line_text")
    assert_rows(streamed_df, [("four",), ("five",)])


@pytest.mark.parametrize("arguments", [("",), ("somewhere", "xml")])
def test_source_requires_location_and_supported_format(arguments):
    with pytest.raises(ValueError):
        Source(*arguments)


def test_kafka_start_positions():
    assert kafka_options("t", "latest") == {
        "subscribe": "t",
        "startingOffsets": "latest",
    }
    assert (
        kafka_options("t", {0: 7, 1: -1})["startingOffsets"]
        == '{"t": {"0": 7, "1": -1}}'
    )
    assert (
        kafka_options("t", datetime(1970, 1, 1, 0, 0, 2))["startingTimestamp"] == "2000"
    )
    with pytest.raises(ValueError):
        kafka_options("t", "somewhere")


def mock_streaming_session(df) -> tuple[MagicMock, MagicMock]:
    """Return a mock session whose streams all load ``df``, and its reader's ``options`` mock."""
    session = MagicMock()
    options_mock = session.readStream.format.return_value.options
    options_mock.return_value.load.return_value = df
    return session, options_mock


def test_kafka_source_returns_raw_messages_or_decodes_to_requested_schema(spark):
    value = b'{"seq":1,"pay":9}'
    broker_options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    records_df = spark.createDataFrame(
        [(None, value, "t", 2, 7, timestamp_at(1), 0)], KAFKA_SCHEMA
    )
    session, options_mock = mock_streaming_session(records_df)
    source = Source("t", "kafka", broker_options, columns={"salary": "pay"})
    assert_rows(
        source.stream(session, USER_MESSAGES),
        [(7, 2, "t", timestamp_at(1), None, value)],
    )
    options_mock.assert_called_once_with(
        subscribe="t", startingOffsets="earliest", **broker_options
    )
    assert_rows(source.stream(session, EMPLOYEE_UPDATES), [(1, None, None, 9)])
    replace(source, start="latest").stream(session, USER_MESSAGES)
    options_mock.assert_called_with(
        subscribe="t", startingOffsets="latest", **broker_options
    )


def test_socket_source_parses_host_and_port(spark):
    session, options_mock = mock_streaming_session(
        spark.sql("SELECT 'a line' AS value")
    )
    lines_df = Source("feed.invalid:9000", "socket").stream(session, TEXT_LINES)
    assert lines_df.columns == ["line_text", "_origin", "received_at"]
    options_mock.assert_called_once_with(
        host="feed.invalid", port="9000", numPartitions=1
    )


def test_kafka_producer_passes_options_to_spark():
    df = MagicMock()
    broker_options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    KafkaProducer(broker_options).write(df)
    expected_chain = (
        call.select("topic", "key", "value")
        .write.format("kafka")
        .options(**broker_options)
        .save()
    )
    assert df.mock_calls == expected_chain.call_list()


def test_custom_source_reads_offset_ranges_and_resumes_each_shard(spark, tmp_path):
    offsets_path = tmp_path / "ends.json"
    run_config = Run(str(tmp_path / "checkpoint"))
    reader = ShardReader(
        "shard string, position int",
        ends=lambda: json.loads(offsets_path.read_text()),
        open=str.upper,
        read=lambda handle, start, end: (
            (handle, position) for position in range(start, end)
        ),
        close=lambda handle: (tmp_path / f"closed-{handle}").touch(),
        span=2,
    )
    for end_offsets in ({"a": 3}, {"a": 4, "b": 1}):
        offsets_path.write_text(json.dumps(end_offsets))
        stream = read_shards(spark, "counting", reader, watch=True)
        run_config.drain(run_config.append(stream, str(tmp_path / "read")))
    expected = [("A", 0), ("A", 1), ("A", 2), ("A", 3), ("B", 0)]
    batch_df = read_shards(spark, "counting", reader)
    assert_rows(read_table(spark, str(tmp_path / "read")), expected)
    assert_rows(batch_df, expected)
    assert batch_df.select(F.spark_partition_id()).distinct().count() == 3
    assert len(list(tmp_path.glob("closed-*"))) == 2


def numbers(*sizes: int):
    return (pa.record_batch({"n": list(range(size))}) for size in sizes)


def get_sent_batch_sizes(client: MagicMock) -> list[int]:
    return [send_call.args[0].num_rows for send_call in client.send.mock_calls]


@pytest.fixture
def client():
    return MagicMock()


@pytest.fixture
def writer(client):
    return BulkWriter(
        lambda: client, lambda connection, batch: connection.send(batch), bulk_size=4
    )


def test_bulk_writer_buffers_across_batches_and_flushes_remainder(client, writer):
    writer.send_all(numbers(3, 9, 2))
    assert get_sent_batch_sizes(client) == [4, 4, 4, 2]
    client.close.assert_called_once()


def test_bulk_writer_flushes_and_closes_client_on_input_error(client, writer):
    def yield_then_fail():
        yield from numbers(5)
        raise OSError

    with pytest.raises(OSError):
        writer.send_all(yield_then_fail())
    assert get_sent_batch_sizes(client) == [4, 1]
    client.close.assert_called_once()


def make_bulk_response(*statuses: int) -> dict:
    results = [
        {"status": code} | ({"error": "no"} if code >= 400 else {}) for code in statuses
    ]
    return {
        "errors": max(statuses) >= 400,
        "items": [{"index": result} for result in results],
    }


def test_indexes_documents_by_id_in_batches_of_3000(client):
    client.bulk.return_value = {"errors": False}
    document = {"index_name": "i", "doc_id": "d", "body": "{\n}"}
    documents = pa.RecordBatch.from_pylist([document] * 3001)
    search_writer(lambda: client).send_all([documents])
    operations = [{"index": {"_index": "i", "_id": "d"}}, "{ }"]
    assert client.bulk.mock_calls == [
        call(operations=operations * size) for size in (3000, 1)
    ]

    client.bulk.return_value = make_bulk_response(201, 429)
    with pytest.raises(OSError, match="refused"):
        search_writer(lambda: client).send_all([documents])
    assert client.close.call_count == 2


def test_metric_names_map_to_unique_valid_index_names():
    names = [
        "memory",
        "Memory",
        "cpu/io",
        "cpu io",
        "cpu_io",
        "_x",
        "-",
        "..",
        "内存",
        "a" * 300,
    ]
    indexes = [legal_index_name(name) for name in [*names, REFUSED_INDEX]]
    assert indexes[0] == "memory" and len({*indexes, REFUSED_INDEX}) == len(indexes) + 1
    assert all(re.fullmatch(r"[a-z0-9][a-z0-9_.-]{0,254}", index) for index in indexes)


def test_permanently_rejected_document_goes_to_dead_letter_index(client):
    client.bulk.side_effect = [make_bulk_response(201, 400), make_bulk_response(201)]
    documents = {
        "index_name": ["disk pool", "i"],
        "doc_id": ["a", "b"],
        "body": ["{}", '{"x":1}'],
    }
    search_writer(lambda: client).send_all([pa.record_batch(documents)])
    operations, (action, dead_letter) = (
        bulk_call.kwargs["operations"] for bulk_call in client.bulk.mock_calls
    )
    assert operations[0]["index"]["_index"].startswith("disk_pool.")
    assert action == {"index": {"_index": REFUSED_INDEX, "_id": "b"}}
    assert json.loads(dead_letter) == {
        "index_name": "i",
        "body": '{"x":1}',
        "reason": "no",
    }


@pytest.mark.parametrize(("writers", "bulk_size"), [(1, 1000), (3, 7), (8, 1)])
def test_record_store_write_is_idempotent_after_failure(
    spark, tmp_path, writers, bulk_size
):
    records = [(seq * seq, seq, None, seq % 3) for seq in range(60)]
    df = spark.createDataFrame(records, EMPLOYEE_UPDATES.schema)
    writer = record_writer(tmp_path.as_uri(), writers, bulk_size)

    def send_and_fail(store, batch):
        writer.send(store, batch)
        raise ConnectionError("lost after the bulk was stored")

    with pytest.raises(PythonException, match="lost after"):
        replace(writer, send=send_and_fail).write(df)
    assert not read_records(spark, str(tmp_path)).isEmpty()
    writer.write(df.orderBy("salary"))
    assert_rows(read_records(spark, str(tmp_path)), records)


def test_hash_writer_sets_fields_in_single_call(client):
    entries = {
        "hash_key": ["h", "h"],
        "field": ["1", "2"],
        "field_value": ["450", "-30"],
    }
    hash_writer(lambda: client).send_all([pa.record_batch(entries)])
    client.hset.assert_called_once_with("h", mapping={"1": "450", "2": "-30"})


@pytest.mark.parametrize(
    ("present", "created"), [([], [call("t", {"f": {}})]), ([b"t"], [])]
)
def test_cell_writer_creates_table_if_missing_and_puts_cells(client, present, created):
    client.tables.return_value = present
    cell = {
        "row_key": [b"\xff"],
        "col_family": ["f"],
        "qualifier": ["q"],
        "cell_value": [b"v"],
    }
    cell_writer(lambda: client, "t", ["f"]).send_all([pa.record_batch(cell)])
    assert client.create_table.mock_calls == created
    client.table("t").batch().__enter__().put.assert_called_once_with(
        b"\xff", {b"f:q": b"v"}
    )


def test_temp_dir_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert get_temp_dir(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_temp_dir(cluster_session, "x")
