"""Cleaning and tokenization of free text."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, regexp_extract_all, regexp_replace

# Unicode whitespace and the four ASCII separator control characters. Spark's `trim` removes only plain spaces.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_TRAILING_PUNCTUATION_PATTERN = "[.,;]"
_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def _build_trailing_pattern(char_class: str) -> str:
    # The lookbehind anchors each attempt at the start of a run; without it a long interior run takes quadratic time.
    return rf"(?<!{char_class}){char_class}++\z"


def is_filled(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    column = col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}+|{_build_trailing_pattern(_WHITESPACE_PATTERN)}",
        "",
    )


def clean_sponsor_name(name: Column) -> Column:
    """Strip surrounding whitespace, then trailing periods, commas and semicolons.

    The cleaning is deliberately minimal: normalizing case or legal suffixes would merge different organisations.
    Whitespace is stripped only once, so 'Acme .' keeps its space. The result may be empty.
    """
    return regexp_replace(
        strip_white_space(name),
        _build_trailing_pattern(_TRAILING_PUNCTUATION_PATTERN),
        "",
    )


def words(text: Column) -> Column:
    """Tokenize text into maximal runs of Unicode letters and decimal digits, preserving order, case and accents."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def lower_words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into words."""
    return words(lower(text))
