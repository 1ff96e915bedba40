"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet every source's token target, entropy balancing selects those that
minimize relative entropy to the corpus. Additional constraints preserve each language's token share
and the typical document length, which reweighting sources would otherwise shift. The solution is an
exponential tilt, capped at the maximum number of copies::

    rate = min(max_copies, exp(level[source] + slopes . covariates))

Newton's method solves the convex dual for the Lagrange multipliers. Documents with the same source
and covariates form a *cell* and share a rate, so the solver iterates over cells. The source block
of the Hessian is diagonal: the per-source multipliers stay in the DataFrame, and only a small
covariate matrix is collected to the driver. This scales to any number of sources.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql_text import (
    CUMULATIVE_FRAME,
    to_aliased_columns,
    derive,
    names,
    over,
    strings,
)
from tallyward.llm.frames import indices, pack_columns, unpack_columns
from tallyward.operators.joins import Lookup, join_null_safe
from tallyward.operators.ordering import sort_and_number
from tallyward.session import materialize, get_shuffle_partitions

# Number of top languages, by token count, that get their own constraint. The rest share one.
BALANCED_LANGUAGES = 8

CELLS_PER_TASK = 200_000
NEWTON_STEPS = 50
_STEP_LENGTHS = tuple(2.0**-halvings for halvings in range(12))
_CELL_KEY = ["source", "language", "length_band"]

_log = logging.getLogger(__name__)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    numbered = sort_and_number(sources, [F.col("source").asc_nulls_last()], "place")
    weights = ", ".join(map(_double_literal, cycle))
    return numbered.selectExpr(
        "source", f"array({weights})[int(place % {len(cycle)})] AS weight"
    )


def source_targets(sizes: DataFrame, max_copies: int) -> DataFrame:
    """Add a token ``target`` for each source, given its ``source_size`` and ``weight``.

    Tokens are allocated in proportion to weight, capped at ``max_copies`` times the source size.
    The excess is redistributed until no source exceeds its cap or none has capacity left.
    """
    cap = f"{max_copies} * source_size"
    tokens_per_weight = 0.0
    while True:
        is_capped = f"weight * {_double_literal(tokens_per_weight)} > {cap}"
        remaining_tokens, remaining_weight = sizes.selectExpr(
            f"sum(source_size - if({is_capped}, {cap}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if (
            not remaining_weight
            or remaining_tokens / remaining_weight <= tokens_per_weight
        ):
            return derive(
                sizes,
                target=f"least(weight * {_double_literal(tokens_per_weight)}, double({cap}))",
            )
        tokens_per_weight = remaining_tokens / remaining_weight


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def _dot(coefficients: Sequence[float], columns: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(
            f"{_double_literal(a)} * {b}" for a, b in zip(coefficients, columns)
        )
        + ")"
    )


def _top_languages(df: DataFrame) -> list[str]:
    token_counts = (
        df.filter("lang IS NOT NULL")
        .groupBy("lang")
        .agg(*to_aliased_columns(tokens="sum(size)"))
    )
    return [
        row.lang
        for row in token_counts.orderBy(F.desc("tokens"), "lang").take(
            BALANCED_LANGUAGES
        )
    ]


def _with_cell_keys(df: DataFrame, languages: Sequence[str]) -> DataFrame:
    language_array = f"cast(array({strings(*languages)}) AS array<string>)"
    return derive(
        df,
        language=f"nvl(array_position({language_array}, lang), 0)",
        length_band="length(bin(size))",
    )


class _DualProblem:
    """Newton solver for the entropy balancing dual over a DataFrame of cells.

    A source whose target is zero or at its cap is not ``free``: its rate is fixed. The covariate
    constraints can conflict with the targets, so a ridge penalty on their multipliers makes them
    soft constraints. The targets remain hard constraints.
    """

    def __init__(
        self, cells: DataFrame, n_languages: int, max_copies: int, softness: float
    ) -> None:
        raw_covariates = [
            "length_band / 4",
            *(f"int(language = {n + 1})" for n in range(n_languages)),
        ]
        n_cells, tokens, *weighted_sums = cells.selectExpr(
            "count(*)",
            "sum(tokens)",
            *(f"nvl(sum(tokens * {value}), 0)" for value in raw_covariates),
        ).first()
        self.tokens = tokens or 1
        self.max_copies = max_copies
        self.tasks = n_cells // CELLS_PER_TASK + 1
        self.ridge = softness * self.tokens
        self.covariates = [f"x{index}" for index in range(len(raw_covariates))]
        self.slopes = np.zeros(len(raw_covariates))
        centred = (
            f"{value} - {_double_literal(total / self.tokens)}"
            for value, total in zip(raw_covariates, weighted_sums)
        )
        self.cells = derive(
            cells,
            dict(zip(self.covariates, centred)),
            mean_rate="nvl(try_divide(target, source_size), 0D)",
            free=f"target > 0 AND target < {max_copies} * source_size",
            level="nvl(ln(try_divide(target, source_size)), 0D)",
        )

    def rate(self) -> str:
        uncapped_rate = f"exp(level + {_dot(self.slopes, self.covariates)})"
        return f"if(free, least({uncapped_rate}, {self.max_copies}), mean_rate)"

    def _linearize(self) -> None:
        """Materialize each cell's curvature and the per-source Newton step and covariate means."""
        source_window = over(["source"])

        def normalize_by_curvature(value: str) -> str:
            return f"nvl(try_divide(sum({value}) {source_window}, sum(curvature) {source_window}), 0D)"

        # A capped cell has zero curvature. Use a small positive value to keep the step finite.
        curvature = (
            f"if(free, tokens * rate * if(rate < {self.max_copies}, 1D, 1e-3), 0D)"
        )
        cells = derive(derive(self.cells, rate=self.rate()), curvature=curvature)
        cells = derive(
            cells,
            {
                f"mean_{x}": normalize_by_curvature(f"curvature * {x}")
                for x in self.covariates
            },
            own_step=normalize_by_curvature("tokens * (mean_rate - rate)"),
        )
        self.cells = materialize(cells.coalesce(self.tasks))

    def _direction(self) -> tuple[np.ndarray, float]:
        """Return the slopes' Newton step (via Schur complement) and squared Newton decrement."""
        n_covariates = len(self.covariates)
        pairs = combinations_with_replacement(self.covariates, 2)
        terms = [
            "curvature * own_step * own_step",
            *(f"(tokens * rate + curvature * own_step) * {x}" for x in self.covariates),
            *(f"curvature * ({x} - mean_{x}) * ({y} - mean_{y})" for x, y in pairs),
        ]
        source_decrement, *totals = self.cells.selectExpr(
            *(f"nvl(sum({term}), 0D)" for term in terms)
        ).first()
        gradient = np.array(totals[:n_covariates]) + self.ridge * self.slopes
        upper = np.zeros((n_covariates, n_covariates))
        upper[np.triu_indices(n_covariates)] = totals[n_covariates:]
        hessian = upper + np.triu(upper, 1).T + self.ridge * np.eye(n_covariates)
        step = -np.linalg.solve(hessian, gradient)
        return step, source_decrement - gradient @ step

    def _advance(self, step: np.ndarray) -> None:
        """Line-search the Newton direction and apply the step length that minimizes the dual."""
        level_step = (
            f"(own_step - {_dot(step, [f'mean_{x}' for x in self.covariates])})"
        )
        step_lengths = ", ".join(map(_double_literal, _STEP_LENGTHS))
        trials = derive(
            self.cells.selectExpr("*", f"explode(array({step_lengths})) AS length"),
            level=f"level + length * {level_step}",
            tilt=f"{_dot(self.slopes, self.covariates)} + length * {_dot(step, self.covariates)}",
        )
        log_cap = _double_literal(math.log(self.max_copies))
        integral = f"exp(least(level + tilt, {log_cap})) * (1 + greatest(level + tilt - {log_cap}, 0))"
        term = f"tokens * if(free, {integral} - level * mean_rate, mean_rate * tilt)"
        losses = dict(
            trials.groupBy("length").agg(F.expr(f"sum({term})")).coalesce(1).collect()
        )

        def dual_objective(length: float) -> float:
            return (
                losses[length]
                + self.ridge / 2 * np.square(self.slopes + length * step).sum()
            )

        best_length = min(_STEP_LENGTHS, key=dual_objective)
        self.slopes = self.slopes + best_length * step
        self.cells = derive(
            self.cells, level=f"level + {_double_literal(best_length)} * {level_step}"
        )

    def solve(self) -> DataFrame:
        """Return the cells with their ``rate``, rounded to remove summation-order noise."""
        for _ in range(NEWTON_STEPS):
            self._linearize()
            step, decrement = self._direction()
            if decrement <= 1e-11 * self.tokens:
                break
            self._advance(step)
        else:
            _log.warning(
                "The mixture's rates had not settled after %d Newton steps.",
                NEWTON_STEPS,
            )
        rate = f"round({self.rate()}, 8) AS rate"
        return self.cells.selectExpr(
            *_CELL_KEY, "tokens", "source_size", "target", rate
        )


def _with_draws(df: DataFrame, n_bands: int, seed: int) -> DataFrame:
    """Rank rows for an extra copy using Pareto sampling (Rosen, 1997), lowest ``draw`` first.

    The probability that a draw is below 0.5 equals the fractional part of the rate.
    """
    uniform = (
        f"((shiftrightunsigned(xxhash64({seed}, 'mix', doc_id), 12) + 0.5D) / {2**52})"
    )
    fraction = "(rate - floor(rate))"
    draw = f"{uniform} * (1 - {fraction}) / ({uniform} * (1 - {fraction}) + {fraction} * (1 - {uniform}))"
    draws = derive(df, draw=f"if({fraction} > 0 AND size > 0, {draw}, NULL)")
    return derive(draws, band=f"floor(draw * {n_bands})")


def _sampling_cutoffs(draws: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each source's ``last_band`` and ``last_draw`` cutoffs for receiving an extra copy.

    A histogram locates the band in which the token target is reached, so only that band is sorted.
    """
    shortfalls = cells.groupBy("source").agg(
        *to_aliased_columns(wanted="max(target) - sum(tokens * floor(rate))")
    )
    token_aggs = to_aliased_columns(tokens="sum(size)")
    histogram = (
        draws.filter("band IS NOT NULL").groupBy("source", "band").agg(*token_aggs)
    )
    preceding_tokens = (
        f"sum(tokens) {over(['source'], 'band', CUMULATIVE_FRAME)} - tokens"
    )
    cutoff_bands = Lookup(
        join_null_safe(
            derive(histogram, before=preceding_tokens), shortfalls, ["source"], "inner"
        )
        .filter("before <= wanted")
        .groupBy("source")
        .agg(*to_aliased_columns(band="max(band)", wanted="min(wanted - before)")),
        ["source", "band"],
    )
    cutoff_band_rows = cutoff_bands.join(draws, ["doc_id"], "inner")
    tokens_by_draw = cutoff_band_rows.groupBy("source", "band", "wanted", "draw").agg(
        *token_aggs
    )
    cumulative_midpoint = (
        f"sum(tokens) {over(['source'], 'draw', CUMULATIVE_FRAME)} - tokens / 2"
    )
    return (
        derive(tokens_by_draw, halfway=cumulative_midpoint)
        .groupBy("source")
        .agg(
            *to_aliased_columns(
                last_band="max(band)",
                last_draw="max(if(halfway <= wanted, draw, NULL))",
            )
        )
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    size: str,
    language: str | None = "lang",
    max_copies: int = 3,
    softness: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, ``source_size``, source ``target``, ``rate`` and ``copies``.

    ``docs`` has ``doc_id`` and ``source``, and ``size`` is an SQL expression for the token count.
    ``weights`` has ``source`` and ``weight``. ``copies`` is the rate, rounded down or up so that
    each source's token count is within half a document of its target. Higher ``softness`` relaxes
    the language and length constraints.

    A null source or language is treated like any other value. A source without a positive weight
    gets no copies, and multiple weights for a source are summed. A null size is treated as 0, and
    the row gets no copies. Duplicate rows are each counted and get the same number of copies. Empty
    input returns no rows. Existing columns with the same names as the five added columns are
    overwritten.
    """
    if max_copies < 1 or softness <= 0:
        raise ValueError("Mixing needs at least one copy and a softness above zero.")
    packed = pack_columns(
        docs,
        doc_id="doc_id",
        source="source",
        lang=f"string({names(language) if language else 'NULL'})",
        size=f"greatest(bigint({size}), 0)",
    )
    metadata = materialize(packed.drop("original"))
    languages = _top_languages(metadata)
    metadata = _with_cell_keys(metadata, languages)

    source_weights = weights.groupBy("source").agg(
        *to_aliased_columns(weight="double(sum(weight))")
    )
    cells = derive(
        join_null_safe(
            metadata.groupBy(*_CELL_KEY).agg(*to_aliased_columns(tokens="sum(size)")),
            source_weights,
            ["source"],
        ),
        weight="greatest(weight, 0D)",
        source_size=f"sum(tokens) {over(['source'])}",
    )
    cells = materialize(cells)
    n_partitions = cells.count() // CELLS_PER_TASK + 1
    cells = cells.coalesce(n_partitions)
    sizes = materialize(
        cells.select("source", "source_size", "weight")
        .distinct()
        .coalesce(n_partitions)
    )
    targets = source_targets(sizes, max_copies).select("source", "target")
    cells = materialize(
        join_null_safe(cells, targets, ["source"]).coalesce(n_partitions)
    )
    rates = Lookup(
        _DualProblem(cells, len(languages), max_copies, softness).solve(), _CELL_KEY
    )

    n_bands = 4 * get_shuffle_partitions(docs.sparkSession)
    cutoffs = _sampling_cutoffs(
        _with_draws(rates.join(metadata, ["doc_id"]), n_bands, seed), rates.table
    )
    sampling_rules = Lookup(
        join_null_safe(rates.table, cutoffs, ["source"]).coalesce(n_partitions),
        _CELL_KEY,
    )
    draws = _with_draws(
        sampling_rules.join(_with_cell_keys(packed, languages), ["doc_id"]),
        n_bands,
        seed,
    )
    extra_copy = "if(band < last_band OR draw <= last_draw, 1, 0)"
    added_columns = {name: name for name in ("size", "source_size", "target", "rate")}
    return unpack_columns(
        draws,
        added_columns | {"copies": f"if(size > 0, int(floor(rate)) + {extra_copy}, 0)"},
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: str,
    language: str | None = "lang",
    **options,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``plan_mixture`` assigns."""
    lang = f"string({names(language) if language else 'NULL'})"
    packed = pack_columns(
        docs, doc_id="doc_id", source="source", lang=lang, tokens=size
    )
    plan = plan_mixture(packed, weights, "tokens", **options)
    return unpack_columns(
        plan.selectExpr("original", f"explode({indices('copies')})"), {}
    )
