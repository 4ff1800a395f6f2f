"""Test job side effects and other behavior beyond the main output. All messages are synthetic."""

import json
import os
import time
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_sorted_rows
from tests.feeds import RecordingSink, timestamp_at
from weirline import datasets
from weirline.datasets import MESSAGE_SCHEMA, TEXT_LINES, TRAFFIC_COUNTS
from weirline.functions.clock import DAY, SECOND
from weirline.jobs.cells import writing
from weirline.jobs.cells.reading import find_values_with_prefix
from weirline.jobs.cells.writing import store_word_counts
from weirline.jobs.edits import bots, live
from weirline.jobs.metrics import baselines
from weirline.jobs.metrics.alerts import raise_alerts
from weirline.jobs.metrics.indexing import index_metrics
from weirline.jobs.products.catalog import maintain_catalog
from weirline.jobs.products.events import store_product_events
from weirline.jobs.products.prices import keep_latest_prices
from weirline.jobs.text import word_counts
from weirline.jobs.topics.consume import deliver_json, deliver_text, json_envelopes
from weirline.jobs.topics.positions import list_messages_from, resume_group
from weirline.jobs.topics.rejections import rejections_by_reason
from weirline.jobs.traffic import forecast, monitoring
from weirline.jobs.traffic.changes import report_changes
from weirline.jobs.users.accounts import insert_new_users, merge_users, read_users
from weirline.sinks.quarantine import NOT_AN_OBJECT
from weirline.sinks.table import read_table
from weirline.sources.literals import lines_from_texts
from weirline.sources.locate import Source
from weirline.streaming.history import recall
from weirline.streaming.replay import replay


def message(offset: int, raw: bytes | None = None, **members) -> tuple:
    return (
        offset,
        0,
        "t",
        timestamp_at(offset),
        None,
        json.dumps(members).encode() if members else raw,
    )


def reading(seq: int, sensor_id: int | None, second: float) -> tuple:
    return seq, sensor_id, 0, timestamp_at(second), timestamp_at(second), seq


@pytest.fixture
def topic(feed_of):
    return feed_of(MESSAGE_SCHEMA)


@pytest.fixture
def printed(capsys):
    return lambda: capsys.readouterr().out.splitlines()


def test_word_counts_are_printed_in_input_order(spark, printed):
    word_counts.count_words_so_far(
        lines_from_texts(spark, ["To be, or not", "to be,--"]), echo=True
    )
    assert printed() == ["to : 1", "be : 1", "or : 1", "not : 1", "to : 2", "be : 2"]


def test_streaming_word_counts_resume_after_restart(feed_of, printed):
    batches = [(1, timestamp_at(0), "to be")], [(2, timestamp_at(0), "not to")]
    feed_of(TEXT_LINES.schema).play(
        word_counts.keep_counting_words, *batches, echo=True
    )
    assert printed() == ["to : 1", "be : 1", "not : 1", "to : 2"]


def test_window_counts_are_printed_on_update(feed_of, printed):
    batches = [(1, timestamp_at(0), "a b a")], [(2, timestamp_at(0.5), "b")]
    feed_of(TEXT_LINES.schema).play(
        word_counts.count_recent_words, *batches, size=SECOND, echo=True
    )
    assert printed() == ["a : 2", "b : 1", "b : 2"]


def test_store_word_counts_upserts_cells(spark, tmp_path):
    for text in ("a a b", "a a a"):
        store_word_counts(
            lines_from_texts(spark, [text]), str(tmp_path), family="f", qualifier="q"
        )
    assert_rows(
        read_table(spark, str(tmp_path)),
        [(b"a", "f", "q", b"3"), (b"b", "f", "q", b"1")],
    )


def test_put_accounts_is_idempotent(spark, tmp_path):
    existing_cells = [
        (1, b"ann", "info", "bar", b"old"),
        (2, b"bo", "info", "bar", b"kept"),
    ]
    cells_df = spark.createDataFrame(existing_cells, datasets.WIDE_CELLS.schema)
    accounts_df = spark.createDataFrame(
        [(7, "ann", 30, None)], datasets.USER_ACCOUNTS.schema
    )
    expected = [
        (b"ann", "info", "bar", b"7"),
        (b"ann", "info", "age", b"30"),
        existing_cells[1][1:],
    ]
    for _ in range(2):
        writing.put_accounts(cells_df, accounts_df, str(tmp_path))
        cells_df = (
            read_table(spark, str(tmp_path)).drop("outcome").withColumn("seq", F.lit(0))
        )
        assert_rows(cells_df.drop("seq"), expected)


def test_rearchiving_topic_with_new_messages_creates_no_duplicates(spark, tmp_path):
    for offsets in ((3, 8), (3, 8, 9)):
        messages = [message(offset, b"%d" % offset) for offset in offsets]
        writing.archive_messages(
            spark.createDataFrame(messages, MESSAGE_SCHEMA), str(tmp_path)
        )
    archived_df = read_table(spark, str(tmp_path)).select("row_key", "cell_value")
    assert_rows(archived_df, [(b"0:0", b"3"), (b"0:1", b"8"), (b"0:2", b"9")])


def test_store_arrivals_prints_lines_and_is_idempotent_on_replay(feed_of, printed):
    feed = feed_of(TEXT_LINES.schema)
    feed.play(
        writing.store_arrivals,
        [(1, timestamp_at(0), "a")],
        [(2, timestamp_at(9999), "b")],
        echo=True,
    )
    stored_rows = collect_sorted_rows(feed.table())
    assert printed() == ["a", "b"] and len(stored_rows) == 2
    feed.run = replace(feed.run, checkpoint=f"{feed.run.checkpoint}-new")
    feed.resume(writing.store_arrivals)
    assert_rows(feed.table(), stored_rows)


def test_users_and_scanned_cells_are_printed(spark, tmp_path, printed):
    users_source = Source(str(tmp_path / "users"))
    accounts_df = spark.createDataFrame(
        [(7, "ann", 30, None)], datasets.USER_ACCOUNTS.schema
    )
    accounts_df.write.parquet(users_source.location)
    read_users(spark, table=users_source, echo=True)
    assert printed() == ['{"user_id":7,"username":"ann","age":30,"create_date":null}']
    existing_cells = [
        (1, b"a", "info", "bar", b"yes!"),
        (2, b"b", "info", "bar", b"no"),
    ]
    cells_df = spark.createDataFrame(existing_cells, datasets.WIDE_CELLS.schema)
    find_values_with_prefix(cells_df, prefix="yes", echo=True)
    assert printed() == ["a : yes!"]


def test_only_updated_byte_totals_are_printed(feed_of, printed):
    feed = feed_of("editor string, received_at timestamp, byte_diff int")
    batches = (
        [("ann", timestamp_at(0), 5)],
        [("bo", timestamp_at(0), 1)],
        [("ann", timestamp_at(0.5), -7)],
    )
    feed.play(live.total_bytes_per_editor, *batches, echo=True)
    assert [json.loads(line)["net_bytes"] for line in printed()] == [5, 1, -2]


def test_json_envelopes_parses_each_value_once(spark, small_tables, capsys):
    json_envelopes(datasets.METRIC_MESSAGES.load(spark, small_tables)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    # Key and value each have two parse branches: one for input starting as an object, one for the rest.
    assert plan.count("from_json(") == plan.count(".parseJson(") == 2
    assert "jsonObjectKeys" not in plan


def test_duplicate_messages_are_delivered_once(topic, printed):
    first = message(1, b"one")
    second = message(2, b"\xfftwo")
    topic.play(deliver_text, [first, first], [first, second], echo=True)
    assert printed() == ["one", "\ufffdtwo"]
    assert topic.table().count() == 2


def test_envelopes_can_omit_metadata(topic, printed):
    topic.play(deliver_json, [message(1, b"[1.50]")], metadata=False, echo=True)
    assert printed() == ['{"value":[1.50]}']


def test_each_user_message_is_inserted_or_rejected_once(topic):
    valid = message(1, id=7, username="a", age=1)
    missing_age = message(2, id=8, username="b")
    duplicate_id = message(3, id=7, username="c", age=3)
    topic.play(
        insert_new_users,
        [valid, missing_age],
        [valid, missing_age, duplicate_id, message(4, b"{")],
    )
    assert_rows(topic.table("users").select("user_id", "username"), [(7, "a")])
    assert_rows(
        topic.table("rejected").select("msg_value", "reason"),
        [
            (missing_age[-1], "age is not a 32-bit integer"),
            (duplicate_id[-1], "id is already in the table"),
            (b"{", NOT_AN_OBJECT),
        ],
    )


def test_merge_users_is_idempotent(spark, tmp_path):
    updates = [
        message(2, id=1, username="new", age=2),
        message(1, id=1, username="old", age=1),
    ]
    messages_df = spark.createDataFrame([*updates, message(3, id=-1)], MESSAGE_SCHEMA)
    accounts_df = spark.createDataFrame(
        [(2, "kept", 9, None)], datasets.USER_ACCOUNTS.schema
    )
    for _ in range(2):
        merge_users(messages_df, accounts_df, str(tmp_path))
        accounts_df = read_table(spark, f"{tmp_path}/users").drop("outcome")
        assert_rows(accounts_df, [(1, "new", 2, None), (2, "kept", 9, None)])
        assert read_table(spark, f"{tmp_path}/rejected").count() == 1


def test_stored_users_are_read_once_per_batch(topic, monkeypatch):
    topic.play(insert_new_users, [message(1, id=7, username="a", age=1)])
    rows_read = topic.spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def recall_spy(table, batch, rows):
        return recall(table, batch, rows).mapInArrow(count_rows, table.schema)

    monkeypatch.setattr("weirline.jobs.users.accounts.recall", recall_spy)
    next_batch = [
        message(offset, id=5 + offset, username="b", age=2) for offset in (2, 3)
    ]
    topic.play(insert_new_users, next_batch, also=[RecordingSink()])
    assert rows_read.value == 1


def test_dry_run_rejection_counts_match_quarantined_rows(spark, small_tables):
    accounts_source = Source(datasets.USER_ACCOUNTS.path(small_tables))
    load_jobs = {
        "metrics": (datasets.METRIC_MESSAGES, index_metrics),
        "prices": (datasets.PRODUCT_MESSAGES, keep_latest_prices),
        "users": (
            datasets.USER_MESSAGES,
            partial(insert_new_users, accounts=accounts_source),
        ),
    }
    quarantine_counts = []
    for name, load_job in load_jobs.items():
        rejected_df = read_table(
            spark, f"{replay(spark, small_tables, *load_job)}/rejected"
        )
        counts_df = rejected_df.groupBy("partition_no", "reason").count()
        quarantine_counts += [(name, *row) for row in collect_sorted_rows(counts_df)]
    assert any(
        reason == "id is already in the table" for _, _, reason, _ in quarantine_counts
    )
    assert_rows(
        rejections_by_reason(spark, small_tables).drop("first_ts", "last_ts"),
        quarantine_counts,
    )


def test_index_metrics_writes_one_file_per_index_and_quarantines_invalid_messages(
    topic,
):
    valid_messages = [
        message(offset, name="a/b" if offset else "A/B") for offset in range(3500)
    ]
    topic.play(index_metrics, [*valid_messages, message(3500, name="")])
    grouped_by_file = topic.table("documents").groupBy(
        F.input_file_name().alias("file"), "index_name"
    )
    assert_rows(grouped_by_file.count().drop("file"), [("A/B", 1), ("a/b", 3499)])
    topic.play(index_metrics, valid_messages[:9])
    assert topic.table("documents").count() == 3500
    assert_rows(
        topic.table("rejected").select("reason"), [("name is not a non-empty string",)]
    )


def test_stale_price_is_not_written_to_hash_or_secondary_sinks(topic):
    sink = RecordingSink()
    newer = message(3, id=1, price=450)
    older = message(1, id=1, price=500)
    topic.play(
        keep_latest_prices, [newer], [older, message(2, id=2, price="9")], also=[sink]
    )
    assert_rows(topic.table("hash").select("field", "field_value"), [("1", "450")])
    assert {row for write in sink.writes for row in collect_sorted_rows(write)} == {
        ("redis-sink", "1", "450")
    }
    assert_rows(
        topic.table("rejected").select("reason"), [("price is not a 64-bit integer",)]
    )


def test_deleted_product_is_restored_only_by_newer_message(topic):
    topic.play(
        maintain_catalog, [message(5, id=1, status=-3)], [message(4, id=1, status=1)]
    )
    assert_rows(topic.table().filter("not deleted"), [])
    topic.play(maintain_catalog, [message(6, id=1, status=-2)])
    assert_rows(
        topic.table().filter("not deleted").select("status_name"), [("frozen",)]
    )


def test_invalid_message_raises_in_strict_mode_and_is_quarantined_by_default(
    spark, tmp_path
):
    messages_df = spark.createDataFrame(
        [message(1, id=1), message(2, b"[]")], MESSAGE_SCHEMA
    )
    with pytest.raises(ValueError, match="offset 2"):
        store_product_events(messages_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    store_product_events(messages_df, str(tmp_path))
    rejected_df = read_table(spark, f"{tmp_path}/rejected")
    assert_rows(rejected_df, [("t", 0, 2, timestamp_at(2), b"[]", NOT_AN_OBJECT)])


def test_new_alert_rules_apply_without_a_restart(spark, topic, tmp_path):
    rules_source = Source(str(tmp_path / "rules"))

    def add_rule(rule_id: int, threshold: float) -> None:
        rule = (rule_id, "cpu", "load", timestamp_at(0), threshold, None)
        rule_df = spark.createDataFrame([rule], datasets.ALERT_RULES.schema)
        rule_df.write.mode("append").parquet(rules_source.location)

    def send_metric(offset: int) -> None:
        topic.deliver(
            [message(offset, name="cpu", timestamp=2 * 10**12, fields={"load": 5})]
        )
        # An in-flight trigger may have listed the directory just before the message was written.
        for _ in range(2):
            query.processAllAvailable()

    add_rule(1, 9.0)
    run_config = replace(topic.run, interval=SECOND / 10)
    query = raise_alerts(topic.stream, topic.target, run_config, rules=rules_source)
    try:
        send_metric(1)
        add_rule(2, 4.0)
        send_metric(2)
    finally:
        query.stop()
    assert_rows(topic.table().select("msg_offset", "rule_id"), [(2, 2)])


@pytest.mark.parametrize(
    ("start", "count"), [("earliest", 3), ("latest", 0), (timestamp_at(2), 2)]
)
def test_topic_start_position_is_configurable(spark, start, count):
    messages_df = spark.createDataFrame(map(message, (1, 2, 3)), MESSAGE_SCHEMA)
    assert list_messages_from(messages_df, start=start).count() == count


@pytest.mark.parametrize(("group", "backlog"), [("g", [2, 3]), ("uncommitted", [])])
def test_resumed_consumer_group_receives_no_duplicates(spark, tmp_path, group, backlog):
    commits_df = spark.createDataFrame(
        [(1, "g", "t", 0, 2, timestamp_at(0))], datasets.OFFSET_COMMITS.schema
    )
    sink = RecordingSink()
    for end_offset in (4, 4, 5):
        messages_df = spark.createDataFrame(
            map(message, range(end_offset)), MESSAGE_SCHEMA
        )
        resume_group(messages_df, commits_df, str(tmp_path), group=group, also=[sink])
    offsets = [sorted(write["msg_offset"].to_pylist()) for write in sink.writes]
    assert offsets == [backlog, [], [4]]


@pytest.mark.parametrize("small_batches", [False, True])
def test_reported_changes_match_across_state_backends(feed_of, small_batches):
    feed = feed_of("seq bigint, sensor_id bigint, vehicles int")
    batches = [(2, 7, 15), (1, 7, 5)], [(5, 7, 4), (3, 7, 16), (4, 7, 7)]
    feed.play(report_changes, *batches, small_batches=small_batches)
    assert_rows(feed.table(), [(3, 7, 16, 5, 1), (5, 7, 4, 16, 3)])


def test_inactivity_alert_fires_once_while_sensor_stays_inactive(feed_of):
    feed = feed_of(TRAFFIC_COUNTS.schema)
    feed.play(monitoring.alert_on_silence, [reading(1, 7, 0)], [reading(2, None, 60)])
    assert_rows(feed.table(), [])
    feed.play(
        monitoring.alert_on_silence, [reading(3, None, 60.001)], [reading(4, None, 500)]
    )
    assert_rows(feed.table(), [(7, timestamp_at(0), timestamp_at(60))])


def test_state_store_timers_detect_sensor_inactivity(feed_of):
    feed = feed_of(TRAFFIC_COUNTS.schema)
    first_batch = [reading(1, 7, 0), reading(2, 7, 60), reading(3, 7, 121)]
    feed.play(
        monitoring.alert_on_silence,
        first_batch,
        [reading(4, None, 183)],
        small_batches=True,
    )
    assert_rows(
        feed.table(),
        [
            (7, timestamp_at(60), timestamp_at(120)),
            (7, timestamp_at(121), timestamp_at(181)),
        ],
    )


def test_sensor_state_can_be_queried_by_name_between_batches(spark, feed_of):
    feed = feed_of(TRAFFIC_COUNTS.schema)
    for seq, expected in ((5, (5, 5)), (3, (5, 8))):
        feed.play(monitoring.track_sensor_state, [reading(seq, 7, 0)], name="live")
        assert_rows(
            spark.sql("SELECT last_seq, vehicle_sum FROM global_temp.live"), [expected]
        )


def test_file_source_reads_each_matching_file_once_regardless_of_age(spark, feed_of):
    feed = feed_of(TRAFFIC_COUNTS.schema)
    for seq, days_old in ((1, 0), (2, 30), (3, 0)):
        for filename in (f"{seq}.json", f"{seq}.json.tmp"):
            (feed.inbox / filename).write_text(
                json.dumps({"seq": seq, "gateway_id": 0})
            )
            os.utime(
                feed.inbox / filename,
                (time.time() - days_old * DAY.total_seconds(),) * 2,
            )
        job = monitoring.total_watched_readings
        feed.run.drain(job(spark, feed.target, feed.run, folder=str(feed.inbox)))
    assert_rows(feed.table(), [(0, 3, None, 3)])


def test_waits_for_processing_time_window_when_trigger_starts_before_boundary():
    def make_progress(
        trigger_start: float, num_rows: int, watermark: float
    ) -> SimpleNamespace:
        event_time = {
            "max": timestamp_at(trigger_start + 0.032).isoformat(),
            "watermark": timestamp_at(watermark).isoformat(),
        }
        return SimpleNamespace(
            timestamp=str(timestamp_at(trigger_start)),
            numInputRows=num_rows,
            eventTime=event_time,
        )

    # The rows have timestamp 41.005, so only the last of these batches emits their window.
    pending_progress = [
        make_progress(40.973, 500, 0),
        make_progress(41.5, 1, 41.005),
        make_progress(42.2, 1, 42.0),
    ]
    query = SimpleNamespace(recentProgress=[])
    query.awaitTermination = lambda _: query.recentProgress.append(
        pending_progress.pop(0)
    )
    live.wait_for_idle_windows(query, SECOND)
    assert not pending_progress


@pytest.mark.parametrize(
    ("dataset", "train", "score"),
    [
        (datasets.PAGE_EDITS, bots.classify_later_edits, bots.classify_edits),
        (TRAFFIC_COUNTS, forecast.forecast_later_readings, forecast.forecast_readings),
        (
            datasets.METRIC_MESSAGES,
            baselines.score_later_samples,
            baselines.score_usage,
        ),
    ],
    ids=["bots", "traffic", "usage"],
)
def test_saved_model_reproduces_holdout_scores(
    spark, small_tables, tmp_path, dataset, train, score
):
    df = dataset.load(spark, small_tables)
    model_path = str(tmp_path / "model")
    holdout_scores = set(
        collect_sorted_rows(
            train(df, model_path=model_path, training_ends=timestamp_at(0))
        )
    )
    assert holdout_scores and holdout_scores < set(
        collect_sorted_rows(score(df, model_path=model_path))
    )
