"""Test Viterbi token counts against the unigram model of the ``tokenizers`` library."""

import inspect
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_texts,
    with_edge_case_ids,
)
from weirline.llm.corpus import tokenizer_file
from weirline.llm.token_counts import (
    VOCABULARY_FILE,
    UnigramVocabulary,
    TokenCountCache,
    count_tokens,
    read_vocabulary,
    unigram_token_counts,
)


def build_reference_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    min_score = min(vocabulary.scores.values())
    fallback_pieces = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if vocabulary.byte_fallback),
    ]
    pieces = [
        *((piece, min_score) for piece in fallback_pieces),
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(split=not vocabulary.space_runs)
    return tokenizer


def reference_token_counts(
    vocabulary: UnigramVocabulary, rows: list[tuple]
) -> list[tuple]:
    tokenizer = build_reference_tokenizer(vocabulary)
    return [(doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(tokenizer_file(VOCABULARY_FILE))


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"▁": -1, "a": -1, "b": -9, "c": -1, "bc": -1, "▁ab": -2}
    assert TokenCountCache(UnigramVocabulary(scores)).count_text("abc") == 3


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_random_vocabularies_with_tied_scores_and_unknown_characters(byte_fallback):
    rng = random.Random(byte_fallback)
    for _ in range(60):
        pieces = sorted(
            {"".join(rng.choices("▁abé", k=rng.randint(1, 3))) for _ in range(25)}
        )
        scores = {piece: rng.choice([-0.1, -0.2, -0.3, -1.0, -2.0]) for piece in pieces}
        vocabulary = UnigramVocabulary(scores, byte_fallback)
        texts = [
            "".join(rng.choices("aabbéé ▁z🙂", k=rng.randrange(14))) for _ in range(60)
        ]
        counts = map(TokenCountCache(vocabulary, remembered=20).count_text, texts)
        assert list(enumerate(counts)) == reference_token_counts(
            vocabulary, list(enumerate(texts))
        )


def test_reads_unigram_file_and_rejects_file_without_scores(tmp_path):
    expected = UnigramVocabulary({"▁": -1.5, "ab": -2.0})
    tokenizer = build_reference_tokenizer(expected)
    tokenizer.add_special_tokens(["<unk>"])
    tokenizer.save(str(tmp_path / "unigram.json"))
    assert read_vocabulary(tmp_path / "unigram.json") == expected
    with pytest.raises(ValueError, match="no scores"):
        read_vocabulary(tokenizer_file("byte_bpe_50k.json"))


def test_per_word_counts_match_single_pass_with_consecutive_spaces(vocabulary):
    rng = random.Random(0)
    parts = [" ", "  ", " " * 7, "▁", "\n", "the", "a", "🫠"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
    counts = map(TokenCountCache(vocabulary).count_text, texts)
    assert list(enumerate(counts)) == reference_token_counts(
        vocabulary, list(enumerate(texts))
    )


def test_merge_rank_counts_approximate_sentencepiece(small_tables, vocabulary):
    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_file(VOCABULARY_FILE)))
    corpus = [text or "" for _, text in read_stored_texts(small_tables)]
    for texts in (corpus, [inspect.getsource(random)]):
        total_tokens = sum(map(TokenCountCache(vocabulary).count_text, texts))
        assert total_tokens == pytest.approx(
            sum(map(len, tokenizer.encode(texts))), rel=0.03
        )


def test_counts_match_reference_on_edge_cases(spark, vocabulary):
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "x" * 100_000]
    )
    counts = count_tokens(documents(spark, rows), vocabulary)
    assert_rows(counts, reference_token_counts(vocabulary, rows))
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_query_matches_reference_tokenizer(spark, small_tables, vocabulary):
    expected = reference_token_counts(vocabulary, read_stored_texts(small_tables))
    assert_rows(unigram_token_counts(spark, small_tables), expected)
