"""Validate queries with no SQL equivalent by brute force, independent decoding or held-out accuracy."""

import json
import re
import time
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import pytest
from pyarrow import parquet

from tests.awkward_tables import EPOCH
from tests.comparing import assert_rows, collect_sorted_rows
from weirline import datasets
from weirline.jobs.cells.reading import scan_cells_by_prefix
from weirline.jobs.edits import bots
from weirline.jobs.edits.live import (
    approx_editors_per_hour,
    periodic_partial_results,
    wall_clock_window_results,
)
from weirline.jobs.edits.pages import custom_scalar_function
from weirline.jobs.products.compression import custom_function_with_setup
from weirline.jobs.text.word_counts import approx_frequent_words
from weirline.jobs.topics.consume import topic_to_json, topic_to_text
from weirline.jobs.traffic import forecast
from weirline.jobs.traffic.late_data import approx_delay_quantiles, final_window_results
from weirline.jobs.users.messages import publish_json_messages

MILLISECOND = timedelta(milliseconds=1)
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


@pytest.fixture(params=["supplied", "awkward"])
def tables(request, data_root) -> str:
    if request.param == "supplied":
        return f"{data_root}/sf0.01"
    request.getfixturevalue("tiny_blocks")
    request.getfixturevalue("three_batches")
    return request.getfixturevalue("awkward_tables")


def stored(data_dir: str, dataset: datasets.Dataset) -> list[dict]:
    """The table's distinct rows in arrival order."""
    rows = parquet.read_table(dataset.path(data_dir)).to_pylist()
    by_arrival = {tuple(row[name] for name in dataset.arrival): row for row in rows}
    return [by_arrival[arrival_key] for arrival_key in sorted(by_arrival)]


def grouped(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def window_start(timestamp, size: timedelta):
    return timestamp - (timestamp - EPOCH) % size


def decode_lenient(data: bytes | None) -> str | None:
    return None if data is None else data.decode(errors="replace")


def classify_payload(data: bytes | None) -> tuple[str, object]:
    if data is None:
        return "absent", None
    try:
        content = json.loads(data.decode())
    except ValueError:
        return "invalid", None
    return JSON_TYPE_NAMES.get(type(content), "number"), content


def test_topic_to_text(spark, tables):
    expected = [
        (
            message["partition_no"],
            message["msg_offset"],
            decode_lenient(message["msg_value"]),
        )
        for message in stored(tables, datasets.METRIC_MESSAGES)
    ]
    assert_rows(topic_to_text(spark, tables), expected)


def test_topic_to_json(spark, tables):
    messages = stored(tables, datasets.METRIC_MESSAGES)
    rows = collect_sorted_rows(topic_to_json(spark, tables))
    actual_by_id = {row[:3]: row[3:] for row in rows}
    assert len(rows) == len(messages)
    for message in messages:
        message_id = message["topic"], message["partition_no"], message["msg_offset"]
        payloads = {
            "key": classify_payload(message["msg_key"]),
            "value": classify_payload(message["msg_value"]),
        }
        *kinds, field_names, envelope = actual_by_id[message_id]
        assert kinds == [kind for kind, _ in payloads.values()]
        assert field_names == (
            ",".join(sorted(payloads["value"][1])) if kinds[1] == "object" else None
        )
        if "invalid" in kinds:
            assert envelope is None
        else:
            payload_fields = {
                name: content
                for name, (kind, content) in payloads.items()
                if kind != "absent"
            }
            metadata = dict(zip(("topic", "partition", "offset"), message_id))
            assert json.loads(envelope) == {**payload_fields, "metadata": metadata}


def test_scan_cells_by_prefix(spark, tables):
    latest_values = {
        cell["row_key"]: cell["cell_value"]
        for cell in stored(tables, datasets.WIDE_CELLS)
        if (cell["col_family"], cell["qualifier"]) == ("info", "bar")
    }
    expected = [
        (key.hex().upper(), decode_lenient(key), decode_lenient(value))
        for key, value in latest_values.items()
        if value.startswith(b"wide_cells")
    ]
    assert expected
    assert_rows(scan_cells_by_prefix(spark, tables), expected)


def test_publish_json_messages(spark, tables):
    accounts = {row["user_id"]: row for row in stored(tables, datasets.USER_ACCOUNTS)}
    for user_id, topic, has_key, payload, *decoded in collect_sorted_rows(
        publish_json_messages(spark, tables)
    ):
        account = accounts.pop(user_id)
        expected_fields = {
            "id": user_id,
            "username": account["username"],
            "age": account["age"],
        }
        if account["create_date"]:
            expected_fields["createDate"] = (
                account["create_date"] - EPOCH.date()
            ) // MILLISECOND
        assert (topic, has_key, json.loads(payload)) == ("user", False, expected_fields)
        assert decoded == [
            *map(expected_fields.get, ("username", "age", "createDate")),
            len(expected_fields),
        ]
    assert not accounts


def test_custom_scalar_function(spark, tables):
    def normalize_title(title: str) -> str:
        return re.sub(
            "[ _]+", " ", unicodedata.normalize("NFKC", title).casefold()
        ).strip(" ")

    titles = [edit["title"] or "" for edit in stored(tables, datasets.PAGE_EDITS)]
    groups = grouped((normalize_title(title), title) for title in titles)
    expected = [
        (key, len(raw_titles), len(set(raw_titles)), raw_titles[0])
        for key, raw_titles in groups.items()
        if key
    ]
    assert_rows(custom_scalar_function(spark, tables), expected)


def test_custom_function_with_setup(spark, tables):
    def compute_payload_stats(value: bytes | None) -> tuple:
        return (
            (None, None, True)
            if value is None
            else (len(value), zlib.adler32(value), False)
        )

    expected = [
        (
            message["partition_no"],
            message["msg_offset"],
            *compute_payload_stats(message["msg_value"]),
        )
        for message in stored(tables, datasets.PRODUCT_MESSAGES)
    ]
    result_df = custom_function_with_setup(spark, tables)
    assert_rows(
        result_df.selectExpr("* except (packed_bytes)", "packed_bytes is null"),
        expected,
    )


def test_final_window_results(spark, tables):
    size = timedelta(seconds=4)
    delay = timedelta(seconds=10)
    on_time_counts = Counter()
    total_counts = Counter()
    watermark = None
    for reading in stored(tables, datasets.TRAFFIC_COUNTS):
        if event_time := reading["ts"]:
            start = window_start(event_time, size)
            window = reading["gateway_id"], start, start + size
            total_counts[window] += 1
            on_time_counts[window] += watermark is None or start + size > watermark
            watermark = max(watermark or event_time - delay, event_time - delay)
    rows = collect_sorted_rows(final_window_results(spark, tables))
    emitted = {row[:3]: row[3] for row in rows}
    assert (
        len(emitted) == len(rows)
        and all(emitted.values())
        and emitted.keys() <= total_counts.keys()
    )
    for window in total_counts:
        if window[2] <= watermark:
            assert (
                on_time_counts[window] <= emitted.get(window, 0) <= total_counts[window]
            )
        else:
            assert window not in emitted


def test_periodic_partial_results(spark, tables):
    daily_diffs = grouped(
        ((edit["channel"], edit["received_at"].date()), edit["byte_diff"] or 0)
        for edit in stored(tables, datasets.PAGE_EDITS)
    )
    result_df = periodic_partial_results(spark, tables)
    expected = [(*key, len(diffs), sum(diffs)) for key, diffs in daily_diffs.items()]
    assert_rows(result_df.drop("reports"), expected)
    counts = collect_sorted_rows(result_df.select("reports", "edits"))
    assert (
        all(1 <= reports <= edits for reports, edits in counts) and max(counts)[0] > 1
    )


def test_wall_clock_window_results(spark, tables):
    started_at = time.time()
    rows = collect_sorted_rows(wall_clock_window_results(spark, tables))
    channel_counts = Counter()
    for channel, start, end, edit_count in rows:
        assert (
            end - start == timedelta(seconds=1)
            and started_at < end.timestamp() <= time.time()
        )
        channel_counts[channel] += edit_count
    assert channel_counts == Counter(
        edit["channel"] for edit in stored(tables, datasets.PAGE_EDITS)
    )


def test_approx_editors_per_hour(spark, tables):
    hourly_editors = grouped(
        (
            (edit["channel"], window_start(edit["ts"], timedelta(hours=1))),
            edit["editor"],
        )
        for edit in stored(tables, datasets.PAGE_EDITS)
        if edit["ts"] and edit["editor"] is not None
    )
    for channel, start, edit_count, estimate in collect_sorted_rows(
        approx_editors_per_hour(spark, tables)
    ):
        editors = hourly_editors.pop((channel, start))
        assert edit_count == len(editors)
        assert estimate == pytest.approx(len(set(editors)), rel=0.05)
    assert not hourly_editors


def test_approx_delay_quantiles(spark, tables):
    delays_by_gateway = grouped(
        (reading["gateway_id"], (reading["received_at"] - reading["ts"]) // MILLISECOND)
        for reading in stored(tables, datasets.TRAFFIC_COUNTS)
        if reading["ts"]
    )
    for gateway, count, *estimates, max_delay in collect_sorted_rows(
        approx_delay_quantiles(spark, tables)
    ):
        delays = sorted(delays_by_gateway.pop(gateway))
        assert (count, max_delay, estimates) == (
            len(delays),
            delays[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not delays_by_gateway


def test_approx_frequent_words(spark, tables):
    lines = (line["line_text"] or "" for line in stored(tables, datasets.TEXT_LINES))
    counts = Counter(
        word for line in lines for word in re.findall("[a-z0-9_]+", line.lower())
    )
    total = counts.total()
    rows = collect_sorted_rows(approx_frequent_words(spark, tables))
    assert {word for word in counts if counts[word] >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert abs(estimate - counts[word]) <= 0.001 * total <= counts[word]


def test_traffic_forecast_covers_readings_after_training_cutoff(spark, tables):
    previous_counts, expected = {}, []
    for reading in stored(tables, datasets.TRAFFIC_COUNTS):
        sensor = reading["sensor_id"]
        vehicles = reading["vehicles"]
        if sensor is not None and vehicles is not None and 0 <= vehicles <= 65534:
            if (
                sensor in previous_counts
                and reading["received_at"] >= forecast.TRAINING_ENDS
            ):
                expected.append(
                    (reading["seq"], sensor, vehicles, previous_counts[sensor], True)
                )
            previous_counts[sensor] = vehicles
    result_df = forecast.traffic_forecast(spark, tables)
    assert_rows(
        result_df.withColumn("predicted", result_df.predicted.between(0, 1e9)), expected
    )


def test_traffic_forecast_beats_naive_baseline_on_held_out_rows(spark, data_root):
    rows = forecast.traffic_forecast(spark, f"{data_root}/sf0.01").collect()
    mae = fmean(abs(row.predicted - row.vehicles) for row in rows)
    assert mae <= 0.9 * fmean(abs(row.previous_vehicles - row.vehicles) for row in rows)


def test_bot_edit_classifier_scores_every_edit_after_training_cutoff(spark, tables):
    edits = stored(tables, datasets.PAGE_EDITS)
    held_out_edits = [
        edit for edit in edits if edit["received_at"] >= bots.TRAINING_CUTOFF
    ]
    result_df = bots.bot_edit_classifier(spark, tables)
    range_check_df = result_df.withColumn(
        "bot_score", result_df.bot_score.between(0, 1)
    )
    assert_rows(
        range_check_df, [(edit["seq"], edit["is_bot"], True) for edit in held_out_edits]
    )


def test_bot_edit_classifier_meets_auc_threshold_on_held_out_rows(spark, data_root):
    rows = bots.bot_edit_classifier(spark, f"{data_root}/sf0.01").collect()
    scores = grouped((row.is_bot, row.bot_score) for row in rows)
    human_scores = sorted(scores[False])
    doubled_ranks = (
        bisect_left(human_scores, score) + bisect_right(human_scores, score)
        for score in scores[True]
    )
    assert fmean(doubled_ranks) / (2 * len(human_scores)) >= 0.75
