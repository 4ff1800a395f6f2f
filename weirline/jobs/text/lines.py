"""Read and write text files, and tokenize lines with a user-defined function."""

from collections.abc import Iterator

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import TEXT_LINES
from weirline.operators.user_code import flat_map
from weirline.sinks.files import write_lines
from weirline.sources.files import read_lines
from weirline.storage import get_temp_dir

_UNICODE_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def export_lines(lines: DataFrame, target: str) -> None:
    """Append the lines to a directory of UTF-8 text files."""
    write_lines(lines, "line_text", target)


def tally_lines(spark: SparkSession, *, folder: str) -> DataFrame:
    """Return each distinct line in a directory of text files with its count and length."""
    return (
        read_lines(spark, folder)
        .groupBy("line_text")
        .agg(F.count("*").alias("copies"))
        .withColumn("chars", F.length("line_text"))
    )


def read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines to text files, read them back and count the occurrences of each line."""
    output_dir = get_temp_dir(spark, "text-files")
    export_lines(TEXT_LINES.load(spark, data_dir), output_dir)
    return tally_lines(spark, folder=output_dir)


def placed_words(line: tuple) -> Iterator[tuple]:
    """Yield each run of Unicode letters, marks and numbers with its ordinal and start offset."""
    for word_no, match in enumerate(
        _UNICODE_WORD_PATTERN.finditer(line.line_text), start=1
    ):
        yield line.line_no, word_no, match.start(), match.group()


def locate_words(lines: DataFrame) -> DataFrame:
    """Tokenize lines in any Unicode script, returning one row per word with its position."""
    non_null_lines = lines.select("line_no", "line_text").filter(
        F.col("line_text").isNotNull()
    )
    return flat_map(
        non_null_lines,
        placed_words,
        "line_no bigint, word_no int, start_pos int, word string",
    )


def custom_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Unicode words in each line, with their positions."""
    return locate_words(TEXT_LINES.load(spark, data_dir, spread=True))
