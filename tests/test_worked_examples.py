"""Small tests on synthetic data with hand-computed results. Streams restart for every batch."""

import pytest

from tests.comparing import assert_rows
from tests.feeds import timestamp_at
from weirline.datasets import MESSAGE_SCHEMA, OFFSET_COMMITS, TEXT_LINES, WIDE_CELLS
from weirline.functions.clock import SECOND
from weirline.jobs.cells.tabulating import CellColumn, tabulate_cells
from weirline.jobs.cells.writing import store_arrivals
from weirline.jobs.edits.pages import pair_people_with_bots
from weirline.jobs.edits.undoing import find_undone_edits
from weirline.jobs.text.word_counts import keep_counting_words
from weirline.jobs.topics.consume import follow_topic
from weirline.jobs.topics.windows import count_topic_windows, read_topic_windows
from weirline.jobs.traffic.rolling import follow_sensors
from weirline.jobs.traffic.trimming import report_from_open_windows
from weirline.sinks.table import read_table
from weirline.sources.locate import Source

READING_SCHEMA = "seq bigint, sensor_id bigint, ts timestamp, vehicles int"
EDIT_SCHEMA = (
    "seq bigint, ts timestamp, editor string, channel string, title string, byte_diff int, "
    "is_bot boolean"
)


def readings(first_seq: int, *counts: int, sensor: int = 7) -> list[tuple]:
    return [
        (seq, sensor, timestamp_at(seq), count)
        for seq, count in enumerate(counts, first_seq)
    ]


def make_edit(seq: int, second: float, editor: str, byte_diff: int) -> tuple:
    return seq, timestamp_at(second), editor, "wiki", "page", byte_diff, editor == "bot"


def message(partition: int, offset: int, second: float) -> tuple:
    return offset, partition, "t", timestamp_at(second), None, None


def test_running_aggregates_resume_from_history(spark, feed_of):
    feed = feed_of(READING_SCHEMA)
    history_df = spark.createDataFrame(readings(1, 9, 2), READING_SCHEMA)
    batches = readings(3, 9), readings(4, -3, sensor=8), readings(5, -12)
    feed.play(follow_sensors, *batches, history=history_df)
    assert_rows(
        feed.table(),
        [
            (3, 7, 20, 2, 2, timestamp_at(2), 9, 1, timestamp_at(1), 7),
            (4, 8, -3, -3, 4, timestamp_at(4), -3, 4, timestamp_at(4), -3),
            (5, 7, 8, -12, 5, timestamp_at(5), 9, 1, timestamp_at(1), -2),
        ],
    )


@pytest.mark.parametrize(
    ("trim_first", "covered"),
    [
        (False, [(3, 6), (6, 21), (7, 42), (7, 63)]),
        (True, [(3, 6), (4, 18), (4, 30), (4, 42)]),
    ],
)
def test_window_rows_are_evicted_before_or_after_emitting(feed_of, trim_first, covered):
    feed = feed_of(READING_SCHEMA)
    rows = readings(1, *range(1, 14))
    feed.play(report_from_open_windows, rows[:8], rows[8:], trim_first=trim_first)
    reports_df = feed.table().select("readings", "vehicle_sum", "seq", "sum_so_far")
    running_totals = [(3, 6), (6, 21), (9, 45), (12, 78)]
    assert_rows(
        reports_df,
        [
            (*window_stats, *running_total)
            for window_stats, running_total in zip(covered, running_totals)
        ],
    )


def test_pair_is_emitted_once_per_shared_window(feed_of):
    feed = feed_of(EDIT_SCHEMA)
    batches = [make_edit(1, 10.9, "ann", 5)], [
        make_edit(2, 13.1, "bot", 1),
        make_edit(3, 15, "bot", 1),
    ]
    feed.play(pair_people_with_bots, *batches, slide=SECOND)
    pairs_df = feed.table().select("human_seq", "bot_seq", "window_start")
    assert_rows(pairs_df, [(1, 2, timestamp_at(9)), (1, 2, timestamp_at(10))])


def test_window_stays_open_until_slowest_partition_advances(spark, feed_of):
    feed = feed_of(MESSAGE_SCHEMA)
    feed.play(count_topic_windows, [message(0, 1, 10), message(0, 2, 70)], partitions=2)
    assert_rows(feed.table("closed"), [])
    duplicate_msg = message(0, 2, 70)
    on_time_msg = message(0, 3, 20)
    watermark_msg = message(1, 1, 80)
    late_msg = message(1, 2, 30)
    feed.play(
        count_topic_windows,
        [duplicate_msg, on_time_msg, watermark_msg, late_msg],
        partitions=2,
    )
    assert_rows(feed.table("closed"), [(timestamp_at(0), 2)])
    windows_df = read_topic_windows(spark, feed.target)
    assert_rows(
        windows_df, [(timestamp_at(0), 2, 1, True), (timestamp_at(60), 2, 0, False)]
    )


@pytest.mark.parametrize(
    ("start", "group", "of_backlog"),
    [
        ("earliest", None, [(0, 1), (0, 2), (0, 3), (1, 1)]),
        ("latest", None, []),
        (timestamp_at(20), None, [(0, 2), (0, 3)]),
        ("earliest", "readers", [(0, 3)]),
    ],
)
def test_starting_offsets_apply_only_on_first_run(
    spark, feed_of, tmp_path, start, group, of_backlog
):
    feed = feed_of(MESSAGE_SCHEMA)
    commits = Source(str(tmp_path / "commits"))
    committed_offsets = [
        (1, "readers", "t", 0, 3, timestamp_at(0)),
        (2, "readers", "other", 1, 0, timestamp_at(0)),
    ]
    spark.createDataFrame(committed_offsets, OFFSET_COMMITS.schema).write.parquet(
        commits.location
    )
    group_options = {"group": group, "commits": commits, "name": "t"} if group else {}
    backlog = [
        message(0, 1, 10),
        message(0, 2, 20),
        message(0, 3, 5),
        message(1, 1, 10),
    ]
    for batch in (backlog, [message(1, 2, 0), message(2, 0, 0), backlog[0]]):
        feed.deliver(batch)
        topic = Source(str(feed.inbox), start=start)
        feed.run.drain(
            follow_topic(spark, feed.target, feed.run, topic=topic, **group_options)
        )
    assert_rows(
        feed.table().select("partition_no", "msg_offset"), [*of_backlog, (1, 2), (2, 0)]
    )


@pytest.fixture
def play_text(spark, feed_of):
    def run_job(job):
        feed = feed_of(TEXT_LINES.schema)
        for files in (
            {"b.txt": "or not\n", "a.txt": "to be\n...\n"},
            {"c": ""},
            {"d": "to be"},
        ):
            for name, text in files.items():
                (feed.inbox / name).write_text(text)
            lines_df = Source(str(feed.inbox), "text").stream(spark, TEXT_LINES)
            feed.run.drain(job(lines_df, feed.target, feed.run))
        return feed.table()

    return run_job


def test_text_lines_are_numbered_and_words_are_counted(play_text):
    first_batch_counts = [
        (1, 0, "to", 1),
        (1, 1, "be", 1),
        (3, 0, "or", 1),
        (3, 1, "not", 1),
    ]
    assert_rows(
        play_text(keep_counting_words),
        [*first_batch_counts, (4, 0, "to", 2), (4, 1, "be", 2)],
    )


def test_text_lines_are_stored_as_cells(play_text):
    cells = sorted(play_text(store_arrivals).select("row_key", "cell_value").collect())
    expected = [(1, b"to be"), (2, b"..."), (3, b"or not"), (4, b"to be")]
    assert [(key[-1], value) for key, value in cells] == expected


@pytest.mark.usefixtures("either_plan")
def test_undo_requires_later_opposite_edit_by_different_editor(spark):
    edits = [
        make_edit(1, 0, "ann", 5),
        make_edit(2, 0, "bo", -5),
        make_edit(3, 1, "ann", -5),
    ]
    edits += [
        make_edit(4, 2, "ann", -5),
        make_edit(6, 60, "cy", -5),
        make_edit(5, 60, "bot", -5),
    ]
    edits += [
        make_edit(7, 61.5, "bo", 5),
        make_edit(8, 70, "ann", 0),
        make_edit(9, 71, "bo", 0),
    ]
    result_df = find_undone_edits(spark.createDataFrame(edits, EDIT_SCHEMA))
    undone = [(1, 5, 60_000), (4, 7, 59_500), (6, 7, 1500)]
    not_undone = [(seq, None, None) for seq in (2, 3, 7, 8, 9)]
    assert_rows(
        result_df.select("seq", "undo_seq", "undo_after_ms"), undone + not_undone
    )


def test_cells_are_decoded_using_column_type_mapping(spark, tmp_path):
    cells = [
        (1, b"a", "f", "n", bytes(8)),
        (2, b"a", "f", "n", b"short"),
        (3, b"a", "g", "n", b""),
    ]
    cells += [(4, b"b", "f", "n", b"\xff" * 8), (5, b"b", "f", "t", b"")]
    columns = [
        CellColumn("number", "f", "n", "bigint"),
        CellColumn("text", "f", "t", "string"),
    ]
    tabulate_cells(
        spark.createDataFrame(cells, WIDE_CELLS.schema), str(tmp_path), columns=columns
    )
    assert_rows(
        read_table(spark, str(tmp_path)),
        [("61", None, None, 1, 1), ("62", -1, "", 0, 0)],
    )
