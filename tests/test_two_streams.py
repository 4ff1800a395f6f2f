"""Tests for joining readings to a separate rule stream that may lead or lag them."""

import pytest

from tests.comparing import assert_rows
from tests.feeds import StreamHarness, timestamp_at
from weirline.datasets import SENSOR_LIMITS, TRAFFIC_COUNTS
from weirline.functions.clock import SECOND
from weirline.jobs.traffic.limits import read_breaches, report_breaches

RULES = [
    (1, 7, timestamp_at(0), 10),
    (2, 7, timestamp_at(100), 50),
    (3, 7, timestamp_at(100), 30),
    (4, 8, timestamp_at(160), None),
]
COUNTS = {50: 20, 60: 11, 100: 20, 150: 40, 200: 31}
READINGS = [
    (second, 7, 0, None, timestamp_at(second), count)
    for second, count in COUNTS.items()
]
BREACHES = [(50, 7, 20, 1, 10, 1), (60, 7, 11, 1, 10, 2), (150, 7, 40, 3, 30, 1)]
LAST_BREACH = (200, 7, 31, 3, 30, 2)


@pytest.fixture
def play(spark, tmp_path):
    (tmp_path / "rules").mkdir()
    readings_feed = StreamHarness(spark, tmp_path, TRAFFIC_COUNTS.schema)
    rules_feed = StreamHarness(spark, tmp_path / "rules", SENSOR_LIMITS.schema)

    def run_batches(*batches: tuple[list, list], **options) -> StreamHarness:
        for new_readings, new_rules in batches:
            readings_feed.deliver(new_readings)
            rules_feed.deliver(new_rules)
            job_args = readings_feed.target, readings_feed.run
            readings_feed.run.drain(
                report_breaches(
                    readings_feed.stream, rules_feed.stream, *job_args, **options
                )
            )
        return readings_feed

    return run_batches


@pytest.mark.parametrize(
    "batches",
    [
        [(READINGS, RULES)],
        [([], RULES), (READINGS[:2], []), (READINGS[2:], [])],
        [(READINGS, []), ([], RULES[:2]), ([], RULES[2:])],
    ],
    ids=["together", "rules ahead", "rules behind"],
)
def test_breaches_are_independent_of_batch_boundaries(spark, play, batches):
    feed = play(*batches)
    assert_rows(feed.table("settled"), BREACHES)
    assert_rows(read_breaches(spark, feed.target), [*BREACHES, LAST_BREACH])


def test_max_rule_delay_bounds_wait_for_idle_rule_stream(play):
    feed = play((READINGS[:3], RULES[:1]), max_rule_delay=45 * SECOND)
    assert_rows(feed.table("settled"), BREACHES[:1])
