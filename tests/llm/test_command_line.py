"""Test the command-line interface for corpus operators."""

from tests.comparing import assert_rows
from tests.llm.samples import read_stored_texts
from weirline.llm.__main__ import build_parser, run_command
from weirline.llm.bpe import VOCABULARY_FILE
from weirline.llm.corpus import tokenizer_file


def test_encode_and_decode_commands_round_trip(spark, small_tables, tmp_path):
    vocabulary_option = f"--vocabulary {tokenizer_file(VOCABULARY_FILE)}"
    for command in (
        f"encode --input {small_tables}/documents.parquet --output {tmp_path}/ids {vocabulary_option}",
        f"decode --input {tmp_path}/ids --output {tmp_path}/texts {vocabulary_option}",
    ):
        run_command(spark, build_parser().parse_args(command.split()))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/texts"), read_stored_texts(small_tables)
    )
