"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

import json
import math
import re
from pathlib import Path

import numpy as np
import tokenizers

# Bytes that map to their own code point in tokenizer files. The rest map, in order, from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Byte-level pre-tokenization regex, with placeholders for letters, numbers and whitespace.
_WORD_PATTERN_TEMPLATE = (
    "'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_BASIC_PLANE_END = 0x10000
_SCRIPT_PLANES_END = 0x40000
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


class BpeVocabulary:
    """A tokenizer's tokens, merge rules and pre-tokenization pattern."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        token_to_id: dict[str, int] = config["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}

        unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        code_point_to_byte = dict(enumerate(unprintable, start=0x100))
        self.spellings = [b""] * (
            max([*token_to_id.values(), *self.added.values()]) + 1
        )
        for token_text, token in token_to_id.items():
            self.spellings[token] = token_text.translate(code_point_to_byte).encode(
                "latin-1"
            )
        for content, token in self.added.items():
            self.spellings[token] = content.encode()

        # Maps each token that encoding can produce to (merge rank, left token, right token).
        self.origins = {
            token: (-1, token, token)
            for text, token in token_to_id.items()
            if len(text) == 1
        }
        if len(self.origins) != 256:
            raise ValueError("the vocabulary must have a token for each byte")
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_merge(
                rank, token_to_id[left], token_to_id[right], token_to_id[left + right]
            )

        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._basic_word = _word_pattern(_BASIC_PLANE_END)
        self._any_word = _word_pattern(_SCRIPT_PLANES_END)

    def _add_merge(self, rank: int, left: int, right: int, merged: int) -> None:
        if left not in self.origins or right not in self.origins:
            raise ValueError("a merge uses a token that no earlier merge makes")
        if self.can_follow(left, right):
            self._ranks[left, right] = rank
            self.origins[merged] = (rank, left, right)

    def can_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to exactly those tokens.

        Undoes their merges in reverse order, checking at each step that the pair at the boundary
        has no merge that would have applied earlier. For equal ranks, the leftmost applies first.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self.origins[left]
            right_rank, right_prefix, _ = self.origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text into separately encoded words. Each added token is its own word."""
        # Regex character classes use fast table lookups only within the Basic Multilingual Plane.
        pattern = self._any_word if _NON_BMP_PATTERN.search(text) else self._basic_word
        words = []
        for part in self._added_pattern.split(text):
            words += [part] if part in self.added else pattern.findall(part)
        return words


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _word_pattern(end: int) -> re.Pattern:
    """Compile the pre-tokenization regex for code points below ``end``.

    Regex engines use different Unicode versions, so the letter, number and whitespace classes are
    derived from the ``tokenizers`` library itself.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, end)]))

    def build_char_ranges(unicode_class: str) -> str:
        char_filter = tokenizers.normalizers.Replace(
            tokenizers.Regex(f"[^{unicode_class}]+"), ""
        )
        code_points = np.frombuffer(
            char_filter.normalize_str(all_chars).encode("utf-32-le"), "<i4"
        )
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    return re.compile(
        _WORD_PATTERN_TEMPLATE.format(
            **{
                name: build_char_ranges(char_class)
                for name, char_class in _CHAR_CLASSES.items()
            }
        )
    )
