"""Synthetic training examples for the PII tagger.

Annotated PII is itself sensitive and rarely available. The tagger is instead trained on random
surrogates in common formats and on hard negatives that only resemble PII, both inserted into text
sampled from the corpus.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from ipaddress import IPv6Address

from tallyward.llm.span_features import passes_luhn

Example = tuple[str, list[tuple[str, int, int]]]

# Value templates and their typical preceding words. # is a digit, % a nonzero digit and ^ an
# uppercase letter. Names in angle brackets are expanded by _PLACEHOLDER_GENERATORS.
_FORMATS = {
    "email": (
        "<user>@<host>.<tld>|<user>@<host>.<word>.<tld>|<user>@<host>.<tld>|"
        "<user> [at] <host> [dot] <tld>|<user>(at)<host>.<tld>|<user>[at]<host>[dot]<tld>|"
        "<user> (at) <host> (dot) <tld>|<user> @ <host>.<tld>",
        "email:|mail|contact|to|from:",
    ),
    "ip": ("<byte>.<byte>.<byte>.<byte>|<ipv6>", "ip|host|from|address:|server"),
    "card": (
        "################|#### #### #### ####|####-####-####-####|37## ###### #####",
        "card|card:|visa|paid with",
    ),
    "phone": (
        "+% (%##) ###-####|+%# %## #######|+%# %# #### ####|+%-%##-###-####|+%###########|"
        "(%##) ###-####|%##-###-####|%##.###.####|0%## ### ####|0% ## ## ## ##|0%##-####-####",
        "tel:|tel.|phone|call|mobile:|fax",
    ),
    "national_id": ("%##-##-####|%##-##-####|^^ ## ## ## ^", "ssn|SSN:|id"),
    "iban": (
        "^^## #### #### #### #### ##|^^####################",
        "iban|IBAN:|account",
    ),
    "name": ("<title> <Word>|<title> <Word> <Word>", "dear|by|said|with"),
    None: (
        "%|%#|%##|%###|%#####|%#########|%#.##|$%#,###.##|%,###,###|20##-0%-%#|%#/0%/20##|"
        "%#.0%.20##|%#:##|%#:##:##|v%.#.##|%.#.#|%.#.|19##-20##|%##-%##|(19##)|[%#]|%# %# %## %|"
        '<hash>|<word>=<hash>|<word> = "<hash>"|<code>|^^-####|978-#-##-######-#|9##.%.#.4##|'
        "%.#.#.#.#|<word>%#|@<word>|%# @ %.##|%## ### ###|%#############|%.##.###|"
        "<word>[%::%]|<word>::<word>%|<octets>",
        "page|version|order|in|on|price:|no.|ISBN",
    ),
}


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_ipv6(rng: random.Random) -> str:
    """Generate a global or link-local address, compressed or exploded, often with a run of zeros."""
    groups = [rng.choice((0x2001, 0xFE80, rng.randrange(0x2000, 0x4000)))]
    groups += [rng.getrandbits(rng.choice((4, 12, 16, 16))) for _ in range(7)]
    zero_indices = range(rng.randint(1, 4), rng.choice((0, 0, 4, 6, 7, 7)))
    hex_groups = (
        "0" if index in zero_indices else f"{group:x}"
        for index, group in enumerate(groups)
    )
    address = IPv6Address(":".join(hex_groups))
    return rng.choice(
        (str(address), str(address), str(address).upper(), address.exploded)
    )


_PLACEHOLDER_GENERATORS = {
    "#": lambda rng: rng.choice(string.digits),
    "%": lambda rng: rng.choice(string.digits[1:]),
    "^": lambda rng: rng.choice(string.ascii_uppercase),
    "<word>": lambda rng: _random_string(rng, string.ascii_lowercase, 3, 9),
    "<Word>": lambda rng: _random_string(rng, string.ascii_lowercase, 3, 9).title(),
    "<user>": lambda rng: _fill_template(
        rng, "<word>|<word>.<word>|<word>%#|<word>.%#|<word>_<word>"
    ),
    "<host>": lambda rng: _fill_template(rng, "<word>|<word>|<word>#|<word>-<word>"),
    "<tld>": lambda rng: _fill_template(rng, "com|org|net|edu|io|de|fr|es|co.uk"),
    "<title>": lambda rng: _fill_template(
        rng, "Mr.|Mrs.|Ms.|Dr.|Prof.|Sr.|Sra.|Mme|Herr|Frau"
    ),
    "<byte>": lambda rng: str(rng.randrange(rng.choice((10, 256, 256)))),
    "<ipv6>": _random_ipv6,
    "<octets>": lambda rng: rng.randbytes(rng.choice((4, 6, 16))).hex(":"),
    "<hash>": lambda rng: _random_string(rng, "0123456789abcdef", 7, 40),
    "<code>": lambda rng: _random_string(
        rng, string.ascii_uppercase + string.digits, 6, 20
    ),
}
_PLACEHOLDERS = re.compile("|".join(map(re.escape, _PLACEHOLDER_GENERATORS)))


def _fill_template(rng: random.Random, templates: str) -> str:
    return _PLACEHOLDERS.sub(
        lambda match: _PLACEHOLDER_GENERATORS[match[0]](rng),
        rng.choice(templates.split("|")),
    )


def _random_card_number(rng: random.Random, valid: bool) -> str:
    prefix = _fill_template(rng, _FORMATS["card"][0])[:-1]
    candidates = (prefix + digit for digit in string.digits)
    return rng.choice(
        [n for n in candidates if passes_luhn(re.sub(r"\D", "", n)) == valid]
    )


def _generate_surrogate(rng: random.Random, kind: str | None) -> str:
    if kind == "card" or kind is None and rng.random() < 0.2:
        return _random_card_number(rng, valid=kind == "card")
    return _fill_template(rng, _FORMATS[kind][0])


def generate_surrogate_examples(
    corpus_texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield texts with their entity's kind, start and end. About half are hard negatives instead."""
    rng = random.Random(seed)
    kinds = [kind for kind in _FORMATS if kind] + ["email", "phone"]
    for _ in range(count):
        kind = rng.choice(kinds) if rng.random() < 0.5 else None
        words = rng.choice(corpus_texts or [""]).split()
        insert_at = rng.randint(0, len(words))
        context_words = [_fill_template(rng, _FORMATS[kind][1])] * (rng.random() < 0.3)
        prefix = "".join(
            f"{word} "
            for word in words[:insert_at][-rng.randint(1, 4) :] + context_words
        )
        value = _generate_surrogate(rng, kind)
        suffix = " ".join(words[insert_at : insert_at + 4])
        punctuation = rng.choice(["", "", "", ".", ","])
        text = f"{prefix}{value}{punctuation} {suffix if punctuation or kind != 'name' else suffix.lower()}"
        yield text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []
