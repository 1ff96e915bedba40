"""Blocking signatures shared by any two keys whose similarity ratio exceeds a threshold.

Joining on signatures finds every such pair without a cross join. This is the pigeonhole filter
from partition-based similarity joins (Li, Deng, Wang and Feng, "Pass-Join", 2011), adapted to a
similarity measure that counts matched characters.

Let M be the number of matched characters in each key and d the total unmatched in both. A ratio
above t implies ``d < 2M / g`` for any integer ``g <= t / (1 - t)``; at 80%, g = 4. Pad both keys
identically and split the matched characters into *runs* of g + 1, each starting where the previous
one ends. There are at least M / g runs, so on average a run contains fewer than two unmatched
characters. Take the first run, with zero-based index i, by the end of which fewer than ``2(i + 1)``
unmatched characters have occurred. Then either

* ``2i`` unmatched characters precede the run, and one key may have one more inside it, or
* ``2i + 1`` precede it, and there are none inside.

So if u of the preceding unmatched characters are in key a, the run's position in key b is known
exactly. A signature is a hash of the case, i, u and the run's text. The number of signatures is
quadratic in key length, so long keys, which are rare, are blocked by length only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LONG_KEY_LENGTH = 48
_MAX_STEPS = 4

# Cases in which two keys can share a run: contiguous in key a, with or without a gap in key b; with
# a gap in key a only; or contiguous in both after an odd number of unmatched characters.
_WHOLE_IN_A, _BROKEN_IN_A, _AFTER_ODD = range(3)


def _explode_run_signatures(df: DataFrame, side: str, threshold_pct: int) -> DataFrame:
    stride = min(_MAX_STEPS, threshold_pct // (100 - threshold_pct))
    contiguous = f"left(_window, {stride + 1})"
    gapped = [f"overlay(_window, '', {gap_pos}, 1)" for gap_pos in range(2, stride + 2)]
    if side == "a":
        run_exprs = {
            _WHOLE_IN_A: [contiguous],
            _BROKEN_IN_A: gapped,
            _AFTER_ODD: [contiguous],
        }
    else:
        run_exprs = {
            _WHOLE_IN_A: [contiguous, *gapped],
            _BROKEN_IN_A: [contiguous],
            _AFTER_ODD: [contiguous],
        }

    def build_signatures(*cases: int) -> str:
        struct_exprs = []
        for case in cases:
            unmatched_before = f"2 * _run + {int(case == _AFTER_ODD)}"
            skipped_in_a = (
                "_skipped" if side == "a" else f"{unmatched_before} - _skipped"
            )
            struct_exprs += [
                f"struct(xxhash64({case}, _run, {skipped_in_a}, {run_expr}) AS signature, "
                f"run_first + {stride + (run_expr != contiguous)} AS run_last)"
                for run_expr in run_exprs[case]
            ]
        return f"array({', '.join(struct_exprs)})"

    length_col = f"length_{side}"
    last_run = f"int((least({length_col}, {LONG_KEY_LENGTH}) - 1) div {stride})"
    # Above threshold t, a key of length n has more than n * t / (2 - t) matched characters.
    max_unmatched = (
        f"{length_col} - 1 - {length_col} * {threshold_pct} div {200 - threshold_pct}"
    )
    max_skipped = (
        f"int(least(2 * _run + 1, {max_unmatched}, {length_col} - 1 - {stride} * _run))"
    )
    padded_key = f"'^' || key_{side} || '{'$' * stride}'"
    signatures_expr = f"if(_skipped <= 2 * _run, {build_signatures(*run_exprs)}, {build_signatures(_AFTER_ODD)})"
    return (
        df.selectExpr("*", f"explode(sequence(0, {last_run})) AS _run")
        .selectExpr("*", f"explode(sequence(0, {max_skipped})) AS _skipped")
        .selectExpr("*", f"{stride} * _run + _skipped AS run_first")
        .selectExpr(
            "*", f"substr({padded_key}, run_first + 1, {stride + 2}) AS _window"
        )
        .selectExpr("* EXCEPT (_run, _skipped, _window)", f"inline({signatures_expr})")
    )


def _length_bucket_expr(length_expr: str) -> str:
    return f"floor(log(1.25, {length_expr}))"


def with_signatures(df: DataFrame, side: str, threshold_pct: int) -> DataFrame:
    """Explode each non-empty key into one row per ``signature``. ``side`` is ``a`` or ``b``.

    Reads the columns ``key_<side>`` and ``length_<side>``. The length of key b determines whether
    a pair joins on a run or on a length bucket. ``run_first`` and ``run_last`` are the run's start
    and end positions, with the key starting at position 1. A length bucket spans the whole key.
    """
    if not 50 <= threshold_pct < 100:
        raise ValueError(f"threshold_pct must be from 50 to 99, not {threshold_pct}")
    min_length_b = max_length_b = f"length_{side}"
    if side == "a":
        min_length_b = f"length_a * {threshold_pct} div {200 - threshold_pct}"
        max_length_b = f"length_a * {200 - threshold_pct} div {threshold_pct}"
    short_keys = df.filter(f"length_{side} > 0 AND {min_length_b} <= {LONG_KEY_LENGTH}")
    first_bucket = _length_bucket_expr(
        f"greatest({min_length_b}, {LONG_KEY_LENGTH + 1})"
    )
    length_signatures = df.filter(f"{max_length_b} > {LONG_KEY_LENGTH}").selectExpr(
        "*",
        "0 AS run_first",
        f"explode(sequence({first_bucket}, {_length_bucket_expr(max_length_b)})) AS signature",
        f"length_{side} + 1 AS run_last",
    )
    return _explode_run_signatures(short_keys, side, threshold_pct).union(
        length_signatures
    )
