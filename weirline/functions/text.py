"""Text tokenization helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_words(text: Column | str) -> Column:
    """Lowercase the text and extract tokens of ASCII letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\w+"), 0)


def word_tokens(text: Column) -> Column:
    """Lowercase the text and split it on runs of non-word characters.

    Unlike ``ascii_words``, this emits an empty token if the input is empty or a separator precedes
    the first word.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(r"\w+|\A(?=\z|\W++\w)"), 0)


def whitespace_tokens(text: Column) -> Column:
    """Split the text on each ASCII whitespace character, preserving case and punctuation.

    Trailing empty tokens are dropped, but an empty string yields a single empty token.
    """
    trimmed = F.rtrim(text, F.lit(" \t\n\v\f\r"))
    return F.when((trimmed != "") | (text == ""), F.split(trimmed, r"\s")).otherwise(
        F.array()
    )


def prefix_with_label(label: Column | str, value: Column | str) -> Column:
    """Format a label and value as ``label : value``."""
    return F.concat_ws(" : ", label, value)
