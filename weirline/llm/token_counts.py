"""Unigram token counting without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi pass tracks only the
best score and token count at each position, so no backtracking is needed. Counts match those of the
``tokenizers`` library's unigram model with its metaspace pre-tokenizer.
"""

import heapq
import json
import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from weirline.llm.batches import map_texts
from weirline.llm.corpus import DOCUMENTS, tokenizer_file

VOCABULARY_FILE = "piece_bpe_32k.model"

# Each task clears its token count cache once it holds this many words.
MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64

_WORD_START = "▁"
_FIRST_SPACE_OF_RUN = re.compile(" (?<=[^ ] )")
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
# Multiples of this sum without rounding error, so ties do not depend on a word's position in a text.
_SCORE_STEP = 2**-16


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per byte. Without it,
    consecutive unknown characters count as one token. With ``space_runs``, a piece may span
    consecutive spaces, as in indented code. Without it, every space starts a new word.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    space_runs: bool = False


def read_vocabulary(path: str | Path) -> UnigramVocabulary:
    """Load pieces and scores from a unigram tokenizer's JSON file or a SentencePiece model.

    Special tokens are excluded, so their literal strings count as ordinary text. Any normalizer
    configured in the file is ignored. SentencePiece BPE models store merge ranks, which are
    converted to log-probabilities, so the resulting counts only approximate that tokenizer's.
    """
    if Path(path).suffix == ".json":
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, special_tokens = spec["model"], {
            token["content"] for token in spec["added_tokens"]
        }
        if model["type"] != "Unigram":
            raise ValueError(f"a {model['type']} tokenizer's file has no scores")
        scores = {
            piece: score
            for piece, score in model["vocab"]
            if piece not in special_tokens
        }
        return UnigramVocabulary(scores, model.get("byte_fallback", False))
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = [
        token_id
        for token_id in ids
        if not any(check(token_id) for check in special_checks)
    ]
    scores = dict(zip(model.id_to_piece(regular_ids), model.get_score(regular_ids)))
    if all(score.is_integer() for score in scores.values()):
        scores = _log_probabilities(scores)
    return UnigramVocabulary(scores, any(map(model.is_byte, ids)), space_runs=True)


def _log_probabilities(priorities: Mapping[str, float]) -> dict[str, float]:
    """Convert merge priorities to log-probabilities using Zipf's law (``p ~ 1 / rank``)."""
    sorted_priorities = sorted(set(priorities.values()), reverse=True)
    ranks = {priority: rank for rank, priority in enumerate(sorted_priorities, start=1)}
    total = math.fsum(1 / ranks[priority] for priority in priorities.values())
    return {
        piece: -round(math.log(ranks[priority] * total) / _SCORE_STEP) * _SCORE_STEP
        for piece, priority in priorities.items()
    }


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the length of the full text's best-scoring segmentation.

    At each position, ties are broken in favor of the longer last piece. Produces one row per input
    row, regardless of id. Null or empty text has zero tokens.
    """
    counter = TokenCountCache(vocabulary)

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(map(counter.count_text, texts.to_pylist()), pa.int64())]

    return map_texts(docs, count_batch, "n_tokens bigint")


class TokenCountCache(dict):
    """Cache of per-word token counts, computed on first lookup."""

    def __init__(
        self, vocabulary: UnigramVocabulary, remembered: int = MAX_CACHED_WORDS
    ):
        super().__init__()
        self._remembered = remembered
        self._byte_fallback = vocabulary.byte_fallback
        self._space_runs = vocabulary.space_runs
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1, False))
        self._automaton.make_automaton()

    def count_text(self, text: str) -> int:
        normalized = text.replace(_WORD_START, " ")
        body = normalized.removeprefix(" ")
        has_space_runs = self._space_runs and "  " in normalized
        words = _FIRST_SPACE_OF_RUN.split(body) if has_space_runs else body.split(" ")
        return sum(map(self.__getitem__, words)) if text else 0

    def __missing__(self, word: str) -> int:
        count = self._viterbi(_WORD_START + word.replace(" ", _WORD_START))
        if len(self) >= self._remembered:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        # Matches are ordered by end position, longest first, and ties keep the earlier match.
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = heapq.merge(
                matches, self._unknown_matches(word), key=itemgetter(0)
            )
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best_scores)
        in_unknown_run = [False] * len(best_scores)
        for last_index, (length, score, n_tokens, fuse_unknown) in matches:
            end = last_index + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                best_scores[end], in_unknown_run[end] = path_score, fuse_unknown
                counts[end] = counts[start] + (
                    0 if fuse_unknown and in_unknown_run[start] else n_tokens
                )
        return counts[-1]

    def _unknown_matches(self, word: str):
        for i, character in enumerate(word):
            if character not in self._alphabet:
                n_tokens = len(character.encode()) if self._byte_fallback else 1
                yield i, (1, self._unknown_score, n_tokens, not self._byte_fallback)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model of the 32,000-piece vocabulary."""
    vocabulary = read_vocabulary(tokenizer_file(VOCABULARY_FILE))
    return count_tokens(DOCUMENTS.load(spark, data_dir, spread=True), vocabulary)
