"""Test the BPE trie encoder and the decoder against the ``tokenizers`` library."""

import pickle
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    read_stored_texts,
    with_edge_case_ids,
)
from weirline.llm import bpe
from weirline.llm.bpe_vocabulary import BpeVocabulary
from weirline.llm.corpus import tokenizer_file

FRAGMENTS = [
    *"aeost'. \n\t0=-é漢🙂",
    "'s",
    "'ll",
    "  ",
    "the",
    "ing",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_default_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.TrieEncoder(vocabulary, remembered=500)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(bpe.VOCABULARY_FILE)))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference(encoder, tokenizer, texts: list[str]) -> None:
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encodes_arbitrary_text(encoder, library, texts):
    assert_matches_reference(encoder, library, texts)


def test_encodes_repeated_characters_and_concatenated_tokens(encoder, library):
    rng = random.Random(0)
    repeated = [unit * size for unit in [*"a0.=- \né", "ab"] for size in range(1, 80)]
    concatenated = [
        library.decode(rng.sample(range(50_000), 4)).replace(" ", "")
        for _ in range(3000)
    ]
    assert_matches_reference(encoder, library, repeated + concatenated)


def test_encodes_characters_from_all_unicode_planes(encoder, library):
    code_points = [
        *range(1, 0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x110000, 31),
    ]
    assert_matches_reference(
        encoder, library, [f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points]
    )


def test_round_trips_edge_case_rows(spark, vocabulary, library):
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "x" * 100_000, "a<|endoftext|> b"]
    )
    encoded_df = bpe.encode(documents(spark, rows), vocabulary)
    assert_rows(
        encoded_df,
        [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows],
    )
    assert_rows(
        bpe.decode(encoded_df, vocabulary),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(0)
    id_sequences = [
        rng.choices([*range(90, 260), 50_256, 99_999], k=9) for _ in range(200)
    ]
    rows = [*enumerate(id_sequences), (-1, None), (-2, [None, -5, 64])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    expected = library.decode_batch(id_sequences, skip_special_tokens=False)
    assert_rows(
        bpe.decode(encoded_df, vocabulary), [*enumerate(expected), (-1, ""), (-2, "a")]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary(tokenizer_file("word_bpe_49k.json"))


def test_query_matches_reference(spark, small_tables, library):
    encoded = (
        (*row, reference_token_ids(library, row[1]))
        for row in read_stored_texts(small_tables)
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert_rows(bpe.bpe_round_trip(spark, small_tables), expected)


def test_encoder_memory_stays_bounded_for_long_words(vocabulary, library):
    encoder = bpe.TrieEncoder(vocabulary, remembered=500)
    initial_size = len(pickle.dumps(encoder))
    for extra in range(60):
        assert_matches_reference(encoder, library, ["acgt" * (2500 + extra)])
    assert len(pickle.dumps(encoder)) - initial_size < 250_000
