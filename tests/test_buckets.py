"""A late batch reads no file of a bucket that it does not touch. All rows here are made up.

The history has an early and a recent part. The recent part's files are spoiled on purpose before a
late row joins the early part, so a job that so much as opened one of them would fail.
"""

import json
from dataclasses import replace

import pytest

from tests.feeds import timestamp_at
from weirline.datasets import MESSAGE_SCHEMA, PAGE_EDITS, TEXT_LINES, TRAFFIC_COUNTS
from weirline.jobs.edits.delivery import pass_first_deliveries
from weirline.jobs.edits.live import total_bytes_per_editor, track_sessions
from weirline.jobs.edits.pages import pair_people_with_bots
from weirline.jobs.metrics.alarms import track_alarms
from weirline.jobs.metrics.indexing import index_metrics
from weirline.jobs.metrics.rollup import roll_up_usage
from weirline.jobs.products.catalog import maintain_catalog
from weirline.jobs.products.prices import keep_latest_prices
from weirline.jobs.text.word_counts import count_recent_words
from weirline.jobs.topics.consume import deliver_json, deliver_text
from weirline.jobs.traffic.monitoring import track_sensor_state
from weirline.jobs.traffic.volumes import count_vehicles
from weirline.jobs.users.accounts import insert_new_users

# The second and the entity of each part, which fall into different buckets of every kind.
EARLY, RECENT = (10, 1), (50_000, 9_000_000)


def line(seq: int, second: int, _: int) -> tuple:
    return seq, timestamp_at(second), "some words"


def edit(seq: int, second: int, entity: int) -> tuple:
    return (
        seq,
        entity + seq,
        timestamp_at(second),
        timestamp_at(second),
        "ann",
        "wiki",
        "page",
        1,
        seq % 2 == 0,
        None,
    )


def reading(seq: int, second: int, entity: int) -> tuple:
    return seq, entity, 0, timestamp_at(second), timestamp_at(second), 1


def message(seq: int, second: int, entity: int) -> tuple:
    """One that is valid as a metric, as a product and as a user."""
    value = {
        "name": "cpu",
        "tags": {"host_ip": str(entity)},
        "fields": {"used_percent": 95},
    }
    value |= {
        "timestamp": second * 1000,
        "id": entity,
        "price": seq,
        "username": "u",
        "age": 1,
    }
    return seq, 0, "t", timestamp_at(second), None, json.dumps(value).encode()


SCHEMAS = {
    line: TEXT_LINES.schema,
    edit: PAGE_EDITS.schema,
    reading: TRAFFIC_COUNTS.schema,
    message: MESSAGE_SCHEMA,
}
JOBS = {
    count_recent_words: line,
    total_bytes_per_editor: edit,
    track_sessions: edit,
    pair_people_with_bots: edit,
    pass_first_deliveries: edit,
    count_vehicles: reading,
    track_sensor_state: reading,
    deliver_text: message,
    deliver_json: message,
    insert_new_users: message,
    index_metrics: message,
    roll_up_usage: message,
    track_alarms: message,
    keep_latest_prices: message,
    maintain_catalog: message,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_late_batch_reads_no_file_of_an_untouched_bucket(feed_of, tmp_path, job):
    def table_files() -> set:
        return set(tmp_path.glob("**/bucket=*/write=*/**/*.parquet"))

    row = JOBS[job]
    feed = feed_of(SCHEMAS[row])
    feed.run = replace(feed.run, key_buckets=64)
    feed.play(job, [row(1, *RECENT), row(2, *RECENT)])
    assert (spoiled := table_files())
    for file in spoiled:
        file.write_bytes(b"not Parquet")
    feed.play(job, [row(3, *EARLY)])
    before = table_files()
    feed.play(job, [row(4, *EARLY)])
    assert table_files() > before > spoiled
