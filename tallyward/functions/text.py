"""Text cleaning for patient names and cash-book descriptions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward import conventions

# All characters with the Unicode White_Space property. Spark's default trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A match key token that is long enough to distinguish names.
TOKEN = "[A-Z]{3,}"

# Java regex flags. Both make \s match Unicode whitespace; the second also ignores case.
_UNICODE = "(?U)"
_IGNORE_CASE = "(?iU)"


def _regex_alternation(phrases: Sequence[str]) -> str:
    return "|".join(re.escape(phrase) for phrase in phrases)


def trim_text(text: Column | str) -> Column:
    """Trim surrounding whitespace, including tabs, line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Upper-case and trim. Nulls become ``NAN`` so that entries without a name still match."""
    return F.coalesce(trim_text(F.upper(text)), F.lit(conventions.MISSING_TEXT))


def match_key(name: Column | str) -> Column:
    """Build a match key from a normalized name, keeping only A-Z and inner whitespace."""
    return trim_text(F.regexp_replace(name, _UNICODE + r"[^A-Z\s]+", ""))


def key_initial(key: Column | str) -> Column:
    """Return the first letter of a match key, or null for an empty key."""
    return F.nullif(F.substring(key, 1, 1), F.lit(""))


def key_tokens(key: Column | str) -> Column:
    """Extract the distinct tokens of three or more letters from a match key."""
    return F.array_distinct(F.regexp_extract_all(key, F.lit(TOKEN), 0))


def strip_honorific(
    name: Column | str, titles: Sequence[str] = conventions.BILLING_TITLES
) -> Column:
    """Remove one honorific, and any whitespace after it, from the very start of a name."""
    return F.regexp_replace(
        name, rf"{_IGNORE_CASE}\A(?:{_regex_alternation(titles)})\s*", ""
    )


def has_keyword(
    text: Column | str, keywords: Sequence[str] = conventions.RECEIPT_KEYWORDS
) -> Column:
    """Return whether the text contains any keyword as a case-insensitive substring."""
    return F.rlike(text, F.lit(_IGNORE_CASE + _regex_alternation(keywords)))


def remove_keywords(
    text: Column | str, keywords: Sequence[str] = conventions.RECEIPT_KEYWORDS
) -> Column:
    """Remove all keywords, any dot after ``a/n`` and the whitespace following them, then trim."""
    pattern = "|".join(
        re.escape(keyword) + (r"\.?" if keyword == conventions.ON_BEHALF_OF else "")
        for keyword in keywords
    )
    return trim_text(F.regexp_replace(text, rf"{_IGNORE_CASE}(?:{pattern})\s*", ""))


def strip_prefixes(
    text: Column | str, prefixes: Sequence[str] = conventions.PAYER_PREFIXES
) -> Column:
    """Remove all leading service names and honorifics (regex patterns) from a payer name.

    Cashiers often omit the space after Ny or Tn, so names that start with those letters lose them.
    """
    prefix_pattern = "|".join(prefixes)
    return F.regexp_replace(
        trim_text(text), rf"{_IGNORE_CASE}\A(?:(?:{prefix_pattern})\s*)++", ""
    )


def payer_name(description: Column | str) -> Column:
    """Extract the payer from a cash-book entry: null for non-receipts, empty for a bare title."""
    remainder = remove_keywords(description)
    return F.when(
        has_keyword(description) & (remainder != ""), strip_prefixes(remainder)
    )
