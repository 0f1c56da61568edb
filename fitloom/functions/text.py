"""Tokenization, keyword matching and domain extraction."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

UNKNOWN_DOMAIN = "unknown"

# All Unicode whitespace, for use inside a character class. Java's \s only matches ASCII.
_SPACE = r"\s\p{Z}\x1c-\x1f\x85"
_OUTER_SPACE = rf"\A[{_SPACE}]++|(?<![{_SPACE}])[{_SPACE}]++\z"
_WORD = rf"[^{_SPACE}]+"
_TOKEN = r"[\p{L}\p{N}_]{2,}"
_URL_HOST = rf"https?://(?:www\.)?([^/:{_SPACE}]+)"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split text on whitespace, preserving order. Null or blank text returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(_WORD), 0)


def tokens(text: Column) -> Column:
    """Extract lowercased tokens of two or more letters, numbers or underscores, in order."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(_TOKEN), 0)


def remove_stop_words(terms: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    if not stop_words:
        return terms
    return F.filter(terms, lambda term: ~term.isin(*stop_words))


def contains_any(text: Column, keywords: Collection[str]) -> Column:
    """Return whether any keyword is a substring of the text."""
    has_match = lit(False)
    for keyword in keywords:
        has_match = has_match | text.contains(keyword)
    return has_match


def extract_domain(source: Column) -> Column:
    """Extract the lowercased domain from a URL or hostname, or ``unknown`` if null or blank.

    ``www.`` is stripped only after a scheme, and only lowercase schemes are recognized.
    """
    text = regexp_replace(null_to_empty(source), _OUTER_SPACE, "")
    url_host = when(text.rlike(r"\Ahttps?://"), regexp_extract(text, _URL_HOST, 1))
    host = when(url_host != "", url_host).otherwise(text)
    domain = lower(regexp_extract(host, r"\A[^:/?#]*", 0))
    return when(text == "", UNKNOWN_DOMAIN).otherwise(domain)
