"""Pure Python reference implementation of the name matching rules, for all-pairs comparison."""

import re
from difflib import SequenceMatcher
from fractions import Fraction


def reference_normalize(name: str | None) -> str:
    return "NAN" if name is None else name.upper().strip()


def reference_match_key(name: str | None) -> str:
    return "".join(
        c for c in reference_normalize(name) if "A" <= c <= "Z" or c.isspace()
    ).strip()


def count_matched_chars(a: str, b: str) -> int:
    return sum(
        block.size for block in SequenceMatcher(None, a, b, False).get_matching_blocks()
    )


def ratio(a: str, b: str) -> Fraction:
    return (
        Fraction(1)
        if a == b
        else Fraction(2 * count_matched_chars(a, b), len(a) + len(b))
    )


def rule_rank(a: str, b: str) -> int | None:
    """Return the first matching rule's rank (0 equal, 1 ratio, 2 token), or None if none match."""
    tokens_a, tokens_b = (set(re.findall("[A-Z]{3,}", key)) for key in (a, b))
    matches = [
        a == b,
        ratio(a, b) > Fraction(4, 5),
        a[:1] == b[:1] and bool(tokens_a & tokens_b),
    ]
    return matches.index(True) if any(matches) else None
