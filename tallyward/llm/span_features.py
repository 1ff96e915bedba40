"""Candidate segment generation and segment-level features for PII tagging.

A token is a hexadecimal group next to a colon, a run of letters, a run of digits or any other
non-whitespace character. A candidate has at most ``MAX_SEGMENT_TOKENS`` tokens and must contain a
*cue*: a number, an at sign or an honorific. Tokens too far from any cue can only be labelled
"outside", so each text is split into context windows that are decoded independently.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from tallyward.llm.semi_crf import FEATURE_BITS, Batch, Segments
from tallyward.llm.words import counts_to_offsets, group_ids_and_positions, mix64
from tallyward.session import register_module_by_value

MAX_SEGMENT_TOKENS = 18

CUE = r"[0-9@]|[\[({] ?(?:at|AT) ?[\])}]|(?:Mrs?|Ms|Dr|Prof|Sra?)\.|(?:Mme|Herr|Frau) "

_CUES = re.compile(rf"[0-9]+|{CUE}")
_HEX = "[0-9A-Fa-f]"
_HEX_GROUP = re.compile(rf"{_HEX}{{1,4}}")
_HEX_NUMBER = rf"(?<![^\W_])(?={_HEX}{{0,3}}[0-9]){_HEX_GROUP.pattern}(?![^\W_])"
_TOKENS = re.compile(rf"({_HEX_NUMBER}(?=:)|(?<=:){_HEX_NUMBER})|[^\W\d_]+|[0-9]+|\S")

# Matches enough non-whitespace runs on one side of a cue to cover any candidate and its context.
_CONTEXT_PATTERN = re.compile(rf"\S*+(?:\s*+\S++){{0,{MAX_SEGMENT_TOKENS + 2}}}")

register_module_by_value(__name__)

Token = tuple[int, int, bool]


def iter_context_windows(text: str) -> Iterator[list[Token]]:
    """Yield the tokens of each window around the text's cues as ``(start, end, is_cue)``."""
    cue_starts = [match.start() for match in _CUES.finditer(text)]
    reversed_text, windows = text[::-1], []
    for cue_start, next_cue_start in zip(cue_starts, [*cue_starts[1:], len(text)]):
        prev_end = windows[-1][1] if windows else 0
        start = (
            len(text)
            - _CONTEXT_PATTERN.match(
                reversed_text, len(text) - cue_start, len(text) - prev_end
            ).end()
        )
        end = _CONTEXT_PATTERN.match(text, cue_start, next_cue_start).end()
        if windows and not text[prev_end:start].strip():
            windows[-1][1] = end
        else:
            windows.append([start, end])
    is_cue = set(cue_starts).__contains__
    for start, end in windows:
        yield [
            (*token.span(), bool(token[1]) or is_cue(token.start()))
            for token in _TOKENS.finditer(text, start, end)
        ]


def passes_luhn(digits: str) -> bool:
    """Return whether a digit string ends in a valid Luhn check digit."""
    return _luhn_sums(digits)[0] % 10 == 0


def _luhn_sums(digits: str) -> tuple[int, int]:
    """Return the partial Luhn sums for an even and for an odd number of following digits."""
    doubled = digits.translate(str.maketrans("0123456789", "0246813579"))
    terms_by_parity = (
        digits[-1::-2] + doubled[-2::-2],
        doubled[-1::-2] + digits[-2::-2],
    )
    return tuple(sum(map(int, terms)) for terms in terms_by_parity)


def _token_features(token: str) -> tuple[int, ...]:
    """Return a token's word, shape and class hashes, digit count, Luhn sums and Boolean flags."""
    digits, word = token if token.isascii() and token.isdigit() else "", token.lower()
    is_hex_group = bool(_HEX_GROUP.fullmatch(token))
    if digits:
        kind, shape = "9", f"9*{min(len(token), 20)}{'0' * (token[0] == '0' != token)}"
    elif token.isalpha():
        kind, shape = "a", "A" if token[0].isupper() else "a"
    elif is_hex_group:
        kind = shape = word = "9f"
    else:
        kind = shape = token
    hashes = (zlib.crc32(value.encode()) for value in (word, shape, kind))
    exceeds_byte = len(digits) > 3 or int(digits or 0) > 255
    flags = (
        exceeds_byte,
        kind == "a",
        word in ("@", "at"),
        word in (".", "dot"),
        word == ":",
    )
    return (*hashes, len(digits), *_luhn_sums(digits[:20]), *flags, is_hex_group)


class _TokenBatch:
    """Concatenated tokens of many context windows, with prefix sums for per-segment totals."""

    def __init__(self, windows: Sequence[tuple[str, list[Token]]]) -> None:
        self.lengths = np.array([len(tokens) for _, tokens in windows], np.int64)
        window_ids, self.place = group_ids_and_positions(self.lengths)
        self.remaining = self.lengths[window_ids] - self.place - 1
        vocab: dict[str, int] = {}
        token_ids = [
            vocab.setdefault(text[start:end], len(vocab))
            for text, tokens in windows
            for start, end, _ in tokens
        ]
        token_features = np.array(
            [_token_features(token) for token in vocab], np.int64
        ).reshape(-1, 12)[token_ids]
        word, shape, kind, digit_counts, luhn_even, luhn_odd, *flags = token_features.T
        exceeds_byte, is_alpha, is_at, is_dot, is_colon, is_hex_group = flags
        spans = np.array([token for _, tokens in windows for token in tokens], np.int64)
        starts, ends, is_cue = spans.reshape(-1, 3).T

        self.glued = ((starts == np.roll(ends, 1)) & (self.place > 0)).astype(np.int64)
        self.word = np.where(digit_counts, shape, word)
        self.shape = shape
        self.kind = kind
        counts = {
            "cues": is_cue,
            "digits": digit_counts,
            "large": exceeds_byte,
            "letters": is_alpha,
        }
        counts |= {
            "ats": is_at,
            "dots": is_dot,
            "colons": is_colon,
            "glued": self.glued,
        }
        self.address_part = is_colon | is_hex_group
        self.second_colon = is_colon & np.roll(is_colon, 1) & self.glued
        counts |= {
            "address_parts": self.address_part,
            "second_colons": self.second_colon,
        }
        parity = np.cumsum(digit_counts) % 2
        counts |= {
            f"luhn{end_parity}": np.where(parity == end_parity, luhn_even, luhn_odd)
            for end_parity in (0, 1)
        }
        self.running = {
            name: counts_to_offsets(values) for name, values in counts.items()
        }

    def _beside(
        self, values: np.ndarray, tokens: np.ndarray, offset: int
    ) -> np.ndarray:
        in_bounds = (self.place[tokens] >= -offset) & (self.remaining[tokens] >= offset)
        return np.where(in_bounds, values.take(tokens + offset, mode="clip"), 0)

    def _patterns(self, values: np.ndarray, end_tokens: np.ndarray) -> np.ndarray:
        """Hash the values and internal spacing of the segment at each end token and length."""
        tokens = np.maximum(end_tokens[:, None] - np.arange(MAX_SEGMENT_TOKENS), 0)
        spacing = np.pad(self.glued[tokens[:, :-1]], ((0, 0), (1, 0)))
        return np.cumsum(
            mix64(
                (values[tokens] * 2 + spacing) * MAX_SEGMENT_TOKENS
                + np.arange(MAX_SEGMENT_TOKENS)
            ),
            1,
        )

    def segments_ending_at(self, end_tokens: np.ndarray) -> Segments:
        lookback = np.arange(MAX_SEGMENT_TOKENS)
        cue_prefix_sums = self.running["cues"]
        has_cue = (
            cue_prefix_sums[end_tokens + 1][:, None]
            > cue_prefix_sums[np.maximum(end_tokens[:, None] - lookback, 0)]
        )
        end_indices, lookback = np.nonzero(
            has_cue & (lookback <= self.place[end_tokens][:, None])
        )
        last = end_tokens[end_indices]
        first = last - lookback

        totals = {
            name: prefix_sums[last + 1] - prefix_sums[first]
            for name, prefix_sums in self.running.items()
        }
        digit_counts = np.minimum(totals["digits"], 24)
        alpha_counts = np.minimum(totals["letters"], 6)
        space_counts = lookback - totals["glued"] + self.glued[first]
        luhn = (
            np.where(
                self.running["digits"][last + 1] % 2, totals["luhn1"], totals["luhn0"]
            )
            % 10
        )
        shape_hashes, kind_hashes = (
            self._patterns(v, end_tokens)[end_indices, lookback]
            for v in (self.shape, self.kind)
        )
        next_is_adjacent = self._beside(self.glued, last, 1)
        left_kind = self.glued[first] * self._beside(self.kind, first, -1)
        right_kind = next_is_adjacent * self._beside(self.kind, last, 1)
        next_two_adjacent = next_is_adjacent * self._beside(self.glued, last, 2)
        prev_word, second_prev_word = (
            self._beside(self.word, first, offset) for offset in (-1, -2)
        )
        # An IPv6 address has either eight groups or exactly one "::" for omitted groups.
        double_colon_counts = totals["second_colons"] - self.second_colon[first]
        is_complete = np.where(
            double_colon_counts,
            double_colon_counts == 1,
            (totals["colons"] == 7) & (lookback == 14),
        )
        is_ipv6 = (
            is_complete & (space_counts == 0) & (totals["address_parts"] > lookback)
        )
        is_truncated = self.glued[first] * self._beside(self.address_part, first, -1)
        is_truncated |= next_is_adjacent * self._beside(self.address_part, last, 1)
        # The mix of letters and digits in IPv6 groups is arbitrary, so all addresses share a pattern.
        shape_hashes, kind_hashes = (
            pattern * ~(is_ipv6 & (is_truncated == 0))
            for pattern in (shape_hashes, kind_hashes)
        )
        features = [
            (is_ipv6, is_truncated),
            (is_ipv6, is_ipv6 * is_truncated, is_ipv6 * left_kind),
            (shape_hashes,),
            (kind_hashes,),
            (kind_hashes, totals["large"] > 0),
            (kind_hashes, digit_counts),
            (kind_hashes, digit_counts > 14, luhn == 0),
            (space_counts, totals["colons"], totals["dots"] > 0),
            (lookback,),
            (digit_counts, alpha_counts > 0),
            (digit_counts, alpha_counts > 0, luhn == 0),
            (space_counts, totals["ats"], totals["dots"] > 0),
            (space_counts, alpha_counts, digit_counts > 0),
            (self.word[first], self._beside(self.kind, first, 1)),
            (self.word[last], lookback > 0),
            (self.shape[first], self.shape[last]),
            (left_kind, self.kind[first]),
            (right_kind, next_two_adjacent, self.kind[last]),
            (self.shape[last], self._beside(self.shape, last, 1), next_is_adjacent),
            (self._beside(self.shape, first, -1), self.shape[first], self.glued[first]),
            (self._beside(self.kind, last, -1), self.glued[last], self.shape[last]),
            (prev_word,),
            (second_prev_word * (self._beside(self.kind, first, -1) == prev_word),),
        ]
        feature_ids = np.empty((len(last), len(features)), np.int32, order="F")
        for template_index, components in enumerate(features):
            key = np.full(len(last), template_index, np.uint64)
            for component in components:
                key = key * np.uint64(0x9E3779B97F4A7C15) + component.astype(np.uint64)
            feature_ids[:, template_index] = mix64(key) >> np.uint64(64 - FEATURE_BITS)
        return Segments(end_indices, lookback + 1, feature_ids)


def build_batch(windows: Sequence[tuple[str, list[Token]]]) -> Batch:
    """Build a semi-Markov CRF batch from context windows, each paired with its source text."""
    token_batch = _TokenBatch(windows)
    return Batch(token_batch.lengths, token_batch.segments_ending_at)
