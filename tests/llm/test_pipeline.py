"""Test the pipeline on a synthetic corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    get_planned_broadcasts,
    generate_text,
    sha256,
)
from weirline.plans.lineage import materialize

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"


def test_each_stage_produces_expected_output(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    clean_docs = [
        (i, generate_text(i, 60), None, "big" if i % 5 else None, None)
        for i in range(1, 101)
    ]
    long_doc = (200, generate_text(0, 30_000), "xx", "big", 1)
    null_id_doc = (None, generate_text(300, 60), "xx", None, 1)
    near_duplicate = (201, f"{long_doc[1]} more", "xx", "big", 1)
    duplicates = [
        clean_docs[0],
        null_id_doc,
        (202, clean_docs[1][1].replace(" ", "  "), "xx", "big", 1),
    ]
    low_quality_docs = [
        (-i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "a# b# " * 50])
    ]
    docs = documents(
        spark,
        [
            *clean_docs,
            long_doc,
            null_id_doc,
            near_duplicate,
            *duplicates,
            *low_quality_docs,
        ],
        EXTRA_COLUMNS_DDL,
    )

    columns, rows_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        if "dedup" in name:
            after_join, join, _ = get_executed_plan(result).partition("SortMergeJoin")
            assert join and "Exchange" not in after_join
        docs = materialize(result, name)
        assert docs.columns == columns
        rows_by_stage[name] = Counter(row[:5] for row in docs.collect())
    assert rows_by_stage["quality_rules"] == Counter(
        [*clean_docs, long_doc, null_id_doc, near_duplicate, *duplicates]
    )
    assert rows_by_stage["exact_dedup"] == Counter(
        [*clean_docs, long_doc, null_id_doc, near_duplicate]
    )
    assert rows_by_stage["simhash_near_dedup"] == Counter(
        [*clean_docs, long_doc, null_id_doc]
    )
    mixed_counts = rows_by_stage["source_mixing"]
    assert {mixed_counts[row] for row in clean_docs if row[3] is None} == {2}
    assert {mixed_counts[row] for row in clean_docs if row[3] == "big"} == {0, 1}

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    expected = [(row[0], sha256(row[1])) for row in mixed_counts.elements()]
    assert_rows(encoded_df.select("doc_id", "decoded_sha256"), expected)


def test_near_dedup_broadcasts_only_hot_keys(spark, tmp_path):
    rows = [(i, generate_text(i, 30), None, None, None) for i in range(200)]
    docs = materialize(documents(spark, rows, EXTRA_COLUMNS_DDL), "documents")
    broadcasts = get_planned_broadcasts(
        lambda: corpus_pipeline.simhash_near_dedup(spark, docs, str(tmp_path))
    )
    assert broadcasts and [node for node in broadcasts if "_parts" not in node] == []


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
