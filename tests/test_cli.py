"""End-to-end CLI tests, from argument parsing to written output."""

from inspect import signature

import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_matches_sql, assert_rows
from tests.feeds import timestamp_at
from weirline.cli import build_parser, run_command
from weirline.commands import COMMANDS, INPUTS
from weirline.datasets import MESSAGE_SCHEMA, TRAFFIC_COUNTS
from weirline.jobs import get_reference_sql
from weirline.jobs.traffic.volumes import sliding_window


@pytest.fixture
def run(spark):
    return lambda command: run_command(
        spark, build_parser().parse_args(command.split())
    )


def test_streaming_job_runs_resumes_and_exports(spark, run, small_tables, tmp_path):
    readings_path = TRAFFIC_COUNTS.path(small_tables)
    table_path = tmp_path / "table"
    path_args = f"--readings {readings_path} --target {table_path} --checkpoint {tmp_path}/checkpoint"
    for _ in range(2):
        run(f"count-vehicles {path_args} --size 1m --slide 30s --time-bucket 20m")
    assert len(list(table_path.glob("bucket=*"))) >= 12
    run(f"export-table --path {table_path} --output {tmp_path}/export")
    exported = spark.read.parquet(f"{tmp_path}/export").toArrow()
    assert_matches_sql(exported, small_tables, get_reference_sql(sliding_window))


def test_batch_job_reads_text_and_prints_output(run, tmp_path, capsys):
    (tmp_path / "poem.txt").write_text("rose is\na rose")
    run(f"count-words-so-far --lines {tmp_path} --lines-format text --echo")
    assert capsys.readouterr().out.splitlines() == [
        "rose : 1",
        "is : 1",
        "a : 1",
        "rose : 2",
    ]


def test_accepts_inline_text(run, capsys):
    run("count-words-so-far --lines so,so --lines-format inline --echo")
    assert capsys.readouterr().out.splitlines() == ["so : 1", "so : 2"]


def test_topic_job_accepts_start_position(run, feed_of, capsys):
    topic = feed_of(MESSAGE_SCHEMA)
    path_args = f"--messages {topic.inbox} --target {topic.target} --checkpoint {topic.run.checkpoint}"
    for offset, value in enumerate([b"backlog", b"news"]):
        topic.deliver([(offset, 0, "t", timestamp_at(0), None, value)])
        run(f"deliver-text {path_args} --messages-start latest --echo")
    assert capsys.readouterr().out.splitlines() == ["news"]


def test_passes_reader_options_and_parameters_to_job(spark, run, tmp_path):
    (tmp_path / "pay.csv").write_text(
        "seq;employee_id;shop_id;salary\n1;7;;10\n2;8;;9\n"
    )
    source_args = (
        f"--updates {tmp_path}/pay.csv --updates-format csv --updates-option sep=;"
    )
    run(f"raise-salaries {source_args} --by 5 --at-least 15 --output {tmp_path}/raised")
    assert_rows(spark.read.parquet(f"{tmp_path}/raised"), [(1, 7, 15)])


def test_every_command_input_has_a_schema():
    parameters = (
        param for job in COMMANDS for param in signature(job).parameters.values()
    )
    assert {
        param.name for param in parameters if param.annotation is DataFrame
    } == INPUTS.keys()


def test_runs_predefined_query_by_name(run, small_tables, capsys):
    run(f"query --name first_n --data {small_tables}")
    assert "byte_diff" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="first_n"):
        run(f"query --name unknown --data {small_tables}")


@pytest.mark.parametrize(
    ("options", "complaint"),
    [("", "required: --lines"), ("--lines x --size 5", "invalid duration")],
)
def test_rejects_invalid_arguments(capsys, options, complaint):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            f"count-recent-words --target t --checkpoint c {options}".split()
        )
    assert complaint in capsys.readouterr().err
