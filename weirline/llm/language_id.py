"""Identify each document's language with a byte-level convolutional network.

The network is trained on a bounded Spark sample, stratified evenly by language. At inference, tasks
split each full text into overlapping windows and classify them in batches, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.llm.batches import map_texts
from weirline.llm.byte_network import (
    KERNEL_WIDTHS,
    WINDOW_SIZE,
    ByteNetwork,
    extract_windows,
)
from weirline.llm.corpus import DOCUMENTS

UNDETERMINED = "und"

# Maximum number of documents in the training sample. Each contributes one excerpt.
MAX_EXAMPLES = 10_000
EXCERPT_CHARS = 1_000
MAX_LANGUAGES = 1_000

_LETTER_PATTERN = r"\p{L}"
# Windows overlap so that each byte starts a receptive field in exactly one window.
_STRIDE = WINDOW_SIZE - max(KERNEL_WIDTHS) + 1
_WINDOWS_PER_BATCH = 96
_SAMPLING_BUCKETS = 1 << 52


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language labels of its output classes."""

    languages: tuple[str, ...]
    network: ByteNetwork


def fit_languages(
    labelled_docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    steps: int = 400,
    filters_per_width: int = 16,
    seed: int = 0,
) -> LanguageModel:
    """Train a ``lang`` classifier on ``text`` excerpts from at most ``max_examples`` documents.

    Rows with no label or no letters are ignored. If none remain, the model has no languages.
    Sampling is deterministic given the IDs, texts and ``seed``, regardless of partitioning. Larger
    sets of languages need more ``steps`` and filters.
    """
    examples = _stratified_sample(
        labelled_docs.filter(F.isnotnull("lang")), max_examples, seed
    )
    languages, class_counts = np.unique(
        [lang for lang, _ in examples], return_counts=True
    )
    rng = np.random.default_rng(seed)
    network = ByteNetwork(len(languages), filters_per_width, rng)
    if examples:
        excerpts = pa.array([excerpt for _, excerpt in examples])
        network.train(_training_batches(excerpts, class_counts, rng), steps)
    return LanguageModel(tuple(languages.tolist()), network)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, predicted from its text alone.

    The score is the language's mean probability over all of the text's windows, weighted by byte
    count. Ties go to the language that sorts first. The result is ``und`` with score 0 if the text
    is null or has no letters, or if the model has no languages. The row count is preserved.
    """
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict(texts: pa.Array) -> list[pa.Array]:
        probs = np.zeros((len(texts), len(labels)))
        if model.languages:
            valid_texts = pc.if_else(
                pc.match_substring_regex(texts, _LETTER_PATTERN), texts, ""
            )
            probs[:, 1:] = _language_probabilities(valid_texts, model)
        return [labels.take(probs.argmax(axis=1)), pa.array(probs.max(axis=1).round(5))]

    return map_texts(docs, predict, "lang_pred string, score double")


def _stratified_sample(
    labelled_docs: DataFrame, max_examples: int, seed: int
) -> list[tuple[str, str]]:
    """Return a sorted sample of (language, excerpt) pairs, roughly balanced across languages."""
    class_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(class_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not class_counts:
        return []
    fractions = {
        lang: max_examples / len(class_counts) / count
        for lang, count in class_counts.items()
    }
    fraction = F.create_map(*map(F.lit, chain.from_iterable(fractions.items())))[
        F.col("lang")
    ]
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_SAMPLING_BUCKETS))
    num_offsets = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    excerpt = F.substring("text", (bucket % num_offsets).cast("int") + 1, EXCERPT_CHARS)
    sampled = labelled_docs.filter(
        (bucket < fraction * _SAMPLING_BUCKETS) & F.col("text").rlike(_LETTER_PATTERN)
    ).select(
        (bucket / fraction).alias("rank"),
        "lang",
        F.make_valid_utf8(excerpt).alias("excerpt"),
    )
    return sorted(
        row[1:]
        for row in sampled.orderBy(*sampled.columns).limit(max_examples).collect()
    )


def _training_batches(
    excerpts: pa.Array, class_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows, truncating some to simulate short texts."""
    data, offsets = _encode_lowercase(excerpts)
    class_offsets = np.cumsum(class_counts) - class_counts
    while True:
        labels = rng.integers(len(class_counts), size=_WINDOWS_PER_BATCH)
        excerpt_indices = class_offsets[labels] + rng.integers(class_counts[labels])
        text_starts = offsets[excerpt_indices]
        text_ends = offsets[excerpt_indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - WINDOW_SIZE, text_starts), endpoint=True
        )
        lengths = rng.integers(WINDOW_SIZE // 8, 3 * WINDOW_SIZE, size=len(labels))
        yield extract_windows(
            data, starts, np.minimum(text_ends, starts + lengths)
        ), labels


def _language_probabilities(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    data, offsets = _encode_lowercase(texts)
    byte_lengths = np.diff(offsets)
    window_counts = -(-byte_lengths // _STRIDE)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    window_indices = (
        np.arange(len(text_indices))
        - (np.cumsum(window_counts) - window_counts)[text_indices]
    )
    starts = offsets[text_indices] + window_indices * _STRIDE
    ends = offsets[text_indices + 1]
    weights = np.minimum(ends - starts, _STRIDE) / byte_lengths[text_indices]
    probs = np.zeros((len(texts), len(model.languages)))
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        window_probs = model.network.probabilities(
            extract_windows(data, starts[batch], ends[batch])
        )
        np.add.at(probs, text_indices[batch], window_probs * weights[batch, None])
    return probs


def _encode_lowercase(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as one contiguous UTF-8 buffer, with their boundary offsets."""
    encoded = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(
        [0, *map(len, encoded)]
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the ``held_out`` rows."""
    model = fit_languages(DOCUMENTS.load(spark, data_dir).filter(~is_held_out()))
    predictions = predict_languages(DOCUMENTS.load(spark, data_dir, spread=True), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
