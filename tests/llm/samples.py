"""Small test corpora. All texts are synthetic."""

import hashlib
import random
import re
from collections.abc import Callable, Iterable
from unittest.mock import patch

from pyarrow import parquet
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

# Column names that operators use internally and must also tolerate in their input.
CONFLICTING_COLUMNS = (
    "value key document digest fingerprint n_rows kept n_words n_tokens block epoch offset spans "
    "measures failures keep_id component_id score origin removed _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  WORDS ",
    "İstanbul ÉCOLE Straße ſ K",
    "no break wide\x1cfile\x85next line",
    "\0 nul ﻿ mark �",
    "漢字かな 🙂👩‍🚀 𝒜𝟗 é",
    "it's they'RE we'll  'd \n\n 12,345.6 ½",
]


def generate_text(seed: int, num_words: int, per_line: int = 10) -> str:
    """Generate words from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vo",
        "ne",
        "dor",
        "pi",
        "al",
        "the",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(list(rows), f"doc_id bigint, text string{extra_schema}")
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def with_edge_case_ids(texts: Iterable[str | None]) -> list[tuple]:
    """Assign ids to the texts, then append a duplicate of the last row and a row with a null id."""
    rows = list(enumerate(texts, start=-2))
    return [*rows, rows[-1], (None, generate_text(99, 30))]


def read_stored_texts(data_dir: str) -> list[tuple]:
    table = parquet.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_planned_broadcasts(job: Callable[[], DataFrame]) -> list[str]:
    """Return each broadcast's child node in the plans of the job's result and Parquet writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        plans.append(get_executed_plan(job()))
    return re.findall(r"BroadcastExchange.*\n\W*(.*)", "".join(plans))


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
