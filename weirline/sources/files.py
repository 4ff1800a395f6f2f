"""Batch and streaming file readers."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.operators.running import row_count, with_running_totals
from weirline.plans.lineage import materialize

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timeZone": "UTC",
}

# Reader and writer options that let text formats round-trip values losslessly.
FILE_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        # If unset, this defaults to NUL, which is then dropped from quoted values.
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# By default, a stream ignores files over a week older than the newest one, such as restored files.
_UNLIMITED_FILE_AGE = "3650000d"


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    *,
    pattern: str = "*",
    watch: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the files whose names match ``pattern``, failing on records that violate the schema.

    With ``watch``, return a stream that ingests each new file once, regardless of its age. Files
    must be complete by the time their name matches, and must not change afterwards.
    """
    defaults = {
        **FILE_OPTIONS.get(file_format, {}),
        "pathGlobFilter": pattern,
        "mode": "FAILFAST",
    }
    if watch:
        defaults["maxFileAge"] = _UNLIMITED_FILE_AGE
    if file_format == "csv":
        # An unquoted empty field is always null. A unique null marker preserves "" as a string.
        defaults["nullValue"] = uuid.uuid4().hex
    reader = (
        (spark.readStream if watch else spark.read).format(file_format).schema(schema)
    )
    return reader.options(**{**defaults, **(options or {})}).load(
        _as_glob(path) if watch else path
    )


def _as_glob(path: str) -> str:
    """Return a glob matching only ``path``. File streams accept a single file only as a glob."""
    parent, sep, name = path.rstrip("/").rpartition("/")
    return (
        f"{parent}{sep}{{{name}}}"
        if name.strip(".") and not parent.endswith("/")
        else path
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``line_text`` row per line. Lines end with LF, CR or CRLF."""
    return spark.read.text(path).toDF("line_text")


def with_origins(lines: DataFrame) -> DataFrame:
    """Add ``_origin`` (file path and block offset) to lines read directly from text files."""
    return lines.withColumn(
        "_origin", F.struct("_metadata.file_path", "_metadata.file_block_start")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace ``_origin`` with a 1-based ``line_no``, ordered by origin and then by read order."""
    indexed_df = materialize(
        lines.withColumn("_line", F.monotonically_increasing_id()), "lines"
    )
    order_cols = ["_origin", "_line"]
    return with_running_totals(indexed_df, [], order_cols, line_no=row_count()).drop(
        *order_cols
    )
