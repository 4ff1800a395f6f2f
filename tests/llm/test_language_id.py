"""Test the byte network's gradients, held-out accuracy and predictions for edge-case rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_ids,
)
from weirline.llm.byte_network import WINDOW_SIZE, ByteNetwork
from weirline.llm.corpus import DOCUMENTS
from weirline.llm.language_id import (
    fit_languages,
    is_held_out,
    predict_languages,
    predicted_languages,
)

# Maps generated text to a second synthetic language.
OTHER_LANGUAGE_CHAR_MAP = str.maketrans("aeiouklm", "äyüöэzжw")


def make_labelled_documents(spark, rows):
    return documents(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, generate_text(i, 40), "one") for i in range(90)]
    rows += [
        (i, generate_text(i, 40).translate(OTHER_LANGUAGE_CHAR_MAP), "two")
        for i in range(90, 100)
    ]
    rows += [
        (100, None, "three"),
        (101, "123", "four"),
        (102, "text", None),
        (None, "ka", "one"),
    ]
    return fit_languages(
        make_labelled_documents(spark, rows), max_examples=80, steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, 2, rng)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    windows = rng.integers(257, size=(WINDOW_SIZE, 5))
    labels = np.array([0, 1, 2, 1, 0])

    def compute_perturbed_loss(name: str, delta: np.ndarray) -> float:
        network.weights[name] += delta
        loss = -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()
        network.weights[name] -= delta
        return loss

    for name, gradient in network.gradients(windows, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        if name == "kernel":
            step *= network.weights[name] != 0
        loss_diff = compute_perturbed_loss(name, step) - compute_perturbed_loss(
            name, -step
        )
        assert loss_diff == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_trains_only_on_labelled_rows_containing_letters(model):
    assert model.languages == ("one", "two")


def test_samples_null_id_rows_like_other_rows(spark):
    rows = [(None, generate_text(i, 5), "one" if i % 3 else "two") for i in range(3000)]
    fitted_model = fit_languages(
        make_labelled_documents(spark, rows), max_examples=20, steps=1
    )
    assert fitted_model.languages == ("one", "two")


def test_prediction_uses_full_text(spark, model):
    mixed_language_text = f"{generate_text(1, 50_000)} {generate_text(2, 100_000).translate(OTHER_LANGUAGE_CHAR_MAP)}"
    texts = [
        generate_text(200, 9),
        generate_text(201, 9).translate(OTHER_LANGUAGE_CHAR_MAP).upper(),
        mixed_language_text,
    ]
    predictions = predict_languages(documents(spark, enumerate(texts)), model).collect()
    assert [row.lang_pred for row in predictions] == ["one", "two", "two"]
    assert 0.6 < predictions[2].score < 0.85


def test_prediction_handles_edge_case_rows(spark, model):
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, "12 + 34 🙂", "é"])
    predictions = predict_languages(documents(spark, rows), model).collect()
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.doc_id == doc_id
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_model = fit_languages(make_labelled_documents(spark, []))
    assert_rows(
        predict_languages(documents(spark, [(1, "text")]), empty_model),
        [(1, "und", 0.0)],
    )
    assert predict_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, data_root):
    labels_df = DOCUMENTS.load(spark, f"{data_root}/sf0.01").select("doc_id", "lang")
    predictions = (
        predicted_languages(spark, f"{data_root}/sf0.01")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    corrupted_label = F.when(is_held_out(), "wrong").otherwise(F.col("lang"))
    docs = DOCUMENTS.load(spark, small_tables).withColumn("lang", corrupted_label)
    docs.repartition(3).write.parquet(DOCUMENTS.path(str(tmp_path)))
    baseline, actual = (
        collect_sorted_rows(predicted_languages(spark, str(d)))
        for d in (small_tables, tmp_path)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in baseline]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in baseline], abs=1e-4
    )
