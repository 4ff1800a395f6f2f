"""Byte-pair encoding (BPE) using depth-first traversal of a word trie, and decoding.

Dropping the last token of an encoding leaves the encoding of a shorter prefix, so a word's encoding
is determined by the last token of each prefix. That token is the only suffix of the prefix that is
compatible with the preceding token (Berglund and van der Merwe, "Formalizing BPE tokenization",
2023). Each task builds a trie of its uncached words and computes one last token per node, so shared
prefixes are encoded only once. No shuffle is required.
"""

from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.llm.batches import map_texts, map_values
from weirline.llm.bpe_vocabulary import BpeVocabulary
from weirline.llm.corpus import DOCUMENTS, tokenizer_file

VOCABULARY_FILE = "byte_bpe_50k.json"

# A task clears its word cache, or its token pair caches, once this size is exceeded.
MAX_CACHED_WORDS = 400_000
# This many characters count as one extra cache entry, so long words cannot exhaust memory.
_CHARS_PER_WORD = 64

# Sentinel that precedes a word's first token.
_START = -1


def encode(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of each text, matching the ``tokenizers`` library.

    No special tokens are added, but any that appear literally in a text are encoded as such. Each
    input row produces one output row regardless of its id; null or empty text yields no tokens.
    """
    encoder = TrieEncoder(vocabulary)
    return map_texts(
        docs, lambda texts: [encoder.encode(texts)], "token_ids array<int>"
    )


def decode(encoded: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids``, including special tokens.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD.
    """
    decode_table = _build_decode_table(vocabulary)
    ids = F.coalesce("token_ids", F.array())
    return map_values(
        encoded,
        ids,
        lambda id_lists: [_decode_tokens(id_lists, decode_table)],
        "text string",
    )


def round_trip(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Encode and decode in one pass, adding checksums for verifying a stored copy.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the comma-separated decimal ids),
    ``decoded_sha256`` (of the decoded text) and ``token_ids``.
    """
    encoder = TrieEncoder(vocabulary)
    decode_table = _build_decode_table(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.encode(texts)
        return [ids, _decode_tokens(ids, decode_table)]

    ids_csv = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return map_texts(
        docs, encode_and_decode, "token_ids array<int>, text string"
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


class TrieEncoder:
    """Encodes batches of texts, reusing a bounded word cache across batches."""

    def __init__(self, vocabulary: BpeVocabulary, remembered: int = MAX_CACHED_WORDS):
        self._vocabulary = vocabulary
        self._remembered = remembered
        self._tokens = {
            vocabulary.spellings[token]: token for token in vocabulary.origins
        }
        self._sizes = list(map(len, vocabulary.spellings))
        self._added = {
            word: _pack_tokens([token]) for word, token in vocabulary.added.items()
        }
        self._encoded, self._held = dict(self._added), 0
        # Caches of token pair compatibility and of the latest token found per (token, next byte).
        self._fitting: dict[int, bool] = {}
        self._guesses: dict[int, int] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._held > self._remembered:
            self._encoded, self._held = dict(self._added), 0
        if len(self._fitting) + len(self._guesses) > self._remembered:
            self._fitting, self._guesses = {}, {}
        words_per_doc = [self._vocabulary.words(text) for text in texts.to_pylist()]
        new_words = set(chain.from_iterable(words_per_doc)).difference(self._encoded)
        self._encoded.update(self._walk(_build_trie(map(str.encode, new_words))))
        self._held += len(new_words) + sum(map(len, new_words)) // _CHARS_PER_WORD
        packed = [
            b"".join(map(self._encoded.__getitem__, words)) for words in words_per_doc
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _walk(self, trie: dict) -> Iterator[tuple[str, bytes]]:
        """Traverse the trie depth first, yielding each word with its packed token ids.

        ``last_tokens[n]`` is the last token of the first ``n`` bytes of the current path. Only one
        token is valid at each position, so a compatible cached candidate avoids the search.
        """
        token_lengths = self._sizes
        get_candidate = self._guesses.get
        is_compatible = self._fitting.get
        last_tokens, stack = [_START], [(0, b"", trie)]
        while stack:
            depth, path, children = stack.pop()
            del last_tokens[depth + 1 :]
            token = last_tokens[depth]
            for byte in path[depth:]:
                token = get_candidate(token << 8 | byte)
                if token is None or not is_compatible(
                    last_tokens[-token_lengths[token]] << 32 | token
                ):
                    token = self._search(path, last_tokens)
                last_tokens.append(token)
            depth = len(path)
            if children is None:
                tokens = []
                while depth:
                    tokens.append(token := last_tokens[depth])
                    depth -= token_lengths[token]
                yield path.decode(), _pack_tokens(tokens[::-1])
                continue
            for label, child in children.items():
                is_leaf = type(child) is bytes
                stack.append(
                    (depth, child, None) if is_leaf else (depth, path + label, child)
                )

    def _search(self, path: bytes, last_tokens: list[int]) -> int:
        """Find the token that ends the path's next prefix and can follow the preceding token."""
        end = len(last_tokens)
        for start in reversed(range(end)):
            if (token := self._tokens.get(path[start:end])) is None:
                continue
            if (pair_key := last_tokens[start] << 32 | token) not in self._fitting:
                self._fitting[pair_key] = start == 0 or self._vocabulary.can_follow(
                    last_tokens[start], token
                )
            if self._fitting[pair_key]:
                # Only cache tokens covered by the key (previous token plus one byte). A longer
                # token may not match another prefix with the same key.
                if end == 1 or end - start <= self._sizes[last_tokens[-1]] + 1:
                    self._guesses[last_tokens[-1] << 8 | path[end - 1]] = token
                return token
        raise ValueError(f"the vocabulary cannot spell {path[:end]!r}")


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a nested-dict byte trie of distinct words, each a leaf once its prefix is unique."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while (
            child := node.setdefault(label := word[depth : depth + 1], word)
        ) is not word:
            depth += 1
            if type(child) is bytes:
                child = node[label] = {child[depth : depth + 1]: child}
            node = child
    return root


def _pack_tokens(tokens: list[int]) -> bytes:
    return array("i", tokens).tobytes()


def _build_decode_table(vocabulary: BpeVocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final empty entry for unknown ids."""
    return pa.array([*vocabulary.spellings, b""])


def _decode_tokens(id_lists: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    unknown_id = len(decode_table) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = decode_table.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
    return pa.array(
        [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> BpeVocabulary:
    """Load the 50,000-token byte-level vocabulary from the tokenizer directory."""
    return BpeVocabulary(tokenizer_file(VOCABULARY_FILE, tokenizer_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = DOCUMENTS.load(spark, data_dir, spread=True)
    return round_trip(docs, load_default_vocabulary()).drop("token_ids")
