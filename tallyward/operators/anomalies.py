"""Score audit rows by the rarity of their combination of channels, amounts and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.audit_rules import AMOUNTS
from tallyward.functions.sql_text import case, derive, over, strings

SCORE_COLUMNS = ("anomaly_score", "main_factor", "rarer_share")

_LARGER_AMOUNT = "double(greatest(abs(closing_amt), abs(paid_total)))"
_SMALLER_AMOUNT = "double(least(abs(closing_amt), abs(paid_total)))"

# One more than the log2 ratio of the money type's largest total to one cent.
_ZERO_AMOUNT_LOG_RATIO = 64
_LOG_RATIO = f"nvl(1 + log2(try_divide({_LARGER_AMOUNT}, {_SMALLER_AMOUNT})), {_ZERO_AMOUNT_LOG_RATIO})"

# Binned features of a row: the signs of its four amounts, their size in half orders of magnitude,
# the log2 ratio between bill and payment, and the weekday. Cardinality is at most 81 x 34 x 129 x 8
# regardless of row count, which is small enough for a single task and a broadcast.
_FACETS = {
    "channels": " + ".join(
        f"signum({name}) * {3**digit}" for digit, name in enumerate(AMOUNTS)
    ),
    "amount": f"2 * log10({_LARGER_AMOUNT} + 1)",
    "difference": f"signum(difference) * {_LOG_RATIO}",
    "day": "nvl(weekday(txn_date), -1)",
}

# Pseudocount added to each conditioning group, distributed by the facet's marginal frequencies.
_SMOOTHING_ROWS = 5


def add_anomaly_scores(df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` (surprisal in bits) and ``main_factor`` (the top contributing facet).

    Each facet is conditioned on the preceding ones, so an amount that is typical for transfers can
    still be anomalous at the counter. ``rarer_share`` is the fraction of all rows that score at
    least as high. ``df`` is scanned twice.
    """
    facets = [f"{name}_facet" for name in _FACETS]
    with_facets = derive(
        df, {f"{name}_facet": f"int({sql})" for name, sql in _FACETS.items()}
    )

    def count_over(partition_cols: list[str]) -> str:
        return f"sum(count) {over(partition_cols)}"

    def surprisal_sql(index: int) -> str:
        marginal = f"{count_over([facets[index]])} / all_rows"
        smoothed_count = (
            f"{count_over(facets[: index + 1])} + {_SMOOTHING_ROWS} * {marginal}"
        )
        return f"log2(({count_over(facets[:index])} + {_SMOOTHING_ROWS}) / ({smoothed_count}))"

    surprisals = {
        f"{name}_bits": surprisal_sql(index) for index, name in enumerate(_FACETS)
    }
    # A facet with many common values has a high baseline surprisal, so subtract its mean.
    excess = {
        name: f"{name}_bits - sum(count * {name}_bits) OVER () / all_rows"
        for name in _FACETS
    }
    max_excess = f"greatest({', '.join(excess)})"
    main_factor = case((f"{name} = {max_excess}", strings(name)) for name in excess)
    combination_scores = (
        with_facets.groupBy(*facets)
        .count()
        .transform(derive, all_rows=count_over([]))
        .transform(derive, surprisals)
        .transform(derive, excess, anomaly_score=f"round({' + '.join(surprisals)}, 6)")
        .selectExpr(
            *facets,
            "anomaly_score",
            f"{main_factor} AS main_factor",
            f"sum(count) {over([], 'anomaly_score DESC')} / all_rows AS rarer_share",
        )
    )
    return with_facets.join(F.broadcast(combination_scores), facets).drop(*facets)
