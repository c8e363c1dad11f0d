"""Clean post text and extract words, mentions and hashtags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

from postlens.schema import MISSING_VALUE

# Characters removed by cleaning: everything except letters, numbers, whitespace and #@/:%.,_-
# Java's \w and \s match only ASCII, so the Unicode classes are listed explicitly.
SYMBOLS = r"[^\p{L}\p{N}\p{Z}\t-\r\x1c-\x1f\x85#@/:%.,_-]+"

WORD_CHARACTERS = r"\p{L}\p{N}"

_TAG_HANDLE_OR_LINK = r"(?<!\P{IsWhite_Space})(?:[@#]|http)\P{IsWhite_Space}*"
_MENTION = r"@(?<![A-Za-z0-9_]@)([A-Za-z0-9_]+)"


def strip_symbols(text: Column | str) -> Column:
    """Remove emoji, combining marks and most punctuation, preserving letters in all scripts."""
    return regexp_replace(text, SYMBOLS, "")


def flatten_newlines(text: Column | str) -> Column:
    """Replace each line feed with a space, without trimming or collapsing whitespace."""
    return replace(text, lit("\n"), lit(" "))


def clean_text(text: Column | str) -> Column:
    """Normalize a post's text for storage. This is idempotent."""
    return flatten_newlines(strip_symbols(text))


def has_text(text: Column | str) -> Column:
    """Return true unless the text is null or empty. Whitespace-only text counts as non-empty."""
    return isnotnull(text) & (octet_length(text) > 0)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def fill_missing(value: Column | str) -> Column:
    """Replace nulls with ``N/A``."""
    return coalesce(value, lit(MISSING_VALUE))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving order and duplicates."""
    return _lowercase_all(regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]+"), 0))


def extract_content_words(text: Column | str, min_length: int = 4) -> Column:
    """Extract lowercase words of ``min_length`` or more letters, skipping tags, handles and URLs."""
    stripped_text = regexp_replace(lower(text), _TAG_HANDLE_OR_LINK, "")
    return regexp_extract_all(stripped_text, lit(rf"\p{{L}}{{{min_length},}}"), 0)


def mentions(text: Column | str) -> Column:
    """Extract the distinct mentioned handles in lowercase, ignoring email addresses."""
    return array_distinct(_lowercase_all(regexp_extract_all(text, lit(_MENTION), 1)))


def distinct_hashtags(tags: Column | str) -> Column:
    """Lowercase and deduplicate a post's hashtags, dropping null and empty ones."""
    return array_distinct(_lowercase_all(F.filter(tags, lambda tag: tag != "")))


def _lowercase_all(strings: Column) -> Column:
    return transform(strings, lambda string: lower(string))
