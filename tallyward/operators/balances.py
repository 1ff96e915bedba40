"""Additive ledger aggregates that count every entry exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyward.conventions import CHANNELS, LEDGERS, MONEY_TOTAL
from tallyward.functions.sql_text import to_aliased_columns, derive, over
from tallyward.operators.joins import Lookup
from tallyward.operators.reconciliation import (
    ENTRY_COUNTS,
    IS_BILL,
    IS_PAYMENT,
    visit_key,
)


def _cast_money(sql: str) -> str:
    return f"CAST({sql} AS {MONEY_TOTAL})"


def _sum_amount_where(condition: str) -> str:
    return _cast_money(f"nvl(sum(amount) FILTER (WHERE {condition}), 0)")


_LEDGER_TOTALS = {
    f"{ledger}_total": _sum_amount_where(f"ledger = '{ledger}'") for ledger in LEDGERS
}


def visit_balances(entries: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Compute each visit's balance as its bills minus its aligned payments."""
    totals = to_aliased_columns(
        bills=f"count_if({IS_BILL})",
        payments=f"count_if({IS_PAYMENT})",
        billed=_sum_amount_where(IS_BILL),
        paid=_sum_amount_where(IS_PAYMENT),
    )
    return derive(
        entries.groupBy(*visit_key(scope)).agg(*totals),
        balance=_cast_money("billed - paid"),
    )


def daily_control_totals(entries: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Compute daily billed and received totals, the gap between them, and its running total."""
    daily_totals = entries.groupBy(scope, "txn_date").agg(
        *to_aliased_columns(_LEDGER_TOTALS)
    )
    gaps = derive(daily_totals, gap=_cast_money(" - ".join(_LEDGER_TOTALS)))
    running_sum = (
        f"sum(nvl2(txn_date, gap, NULL)) {over([scope], 'txn_date NULLS FIRST')}"
    )
    return derive(gaps, running_gap=_cast_money(running_sum))


def join_fanout(entries: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Return visits that fan out to multiple audit rows, and how much that overstates the amounts.

    Fan-out is derived from per-ledger counts and totals, without materializing the joined rows.
    """
    sizes = {ledger: f"greatest({ledger}_entries, 1)" for ledger in LEDGERS}

    def excess_sql(*ledgers: str) -> str:
        terms = (
            f"{ledger}_total * (audit_rows div {sizes[ledger]} - 1)"
            for ledger in ledgers
        )
        return _cast_money(" + ".join(terms))

    visits = entries.groupBy(*visit_key(scope)).agg(
        *to_aliased_columns(ENTRY_COUNTS | _LEDGER_TOTALS)
    )
    fanned_out = derive(visits, audit_rows=" * ".join(sizes.values())).filter(
        "audit_rows > 1"
    )
    overstated = derive(
        fanned_out,
        billed_excess=excess_sql("closing"),
        paid_excess=excess_sql(*CHANNELS),
    )
    return overstated.drop(*_LEDGER_TOTALS)


def late_payment_links(balances: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Link each unpaid bill to the nearest date on which the patient paid without a bill.

    Ties resolve to the later date. A patient has one balance per day, so window partition size is
    bounded by the number of days.
    """
    unbilled_payment = (
        "if(paid > 0 AND billed = 0, struct(txn_date AS paid_date, paid), NULL)"
    )
    patient_key = [scope, "patient"]
    earlier_is_nearer = "txn_date - earlier.paid_date < later.paid_date - txn_date"
    return (
        balances.filter("txn_date IS NOT NULL AND (paid = 0 OR billed = 0)")
        .selectExpr(
            "*",
            f"last({unbilled_payment}, true) {over(patient_key, 'txn_date')} AS earlier",
            f"last({unbilled_payment}, true) {over(patient_key, 'txn_date DESC')} AS later",
        )
        .filter("billed > 0 AND paid = 0")
        .selectExpr(
            "*", f"if(later IS NULL OR {earlier_is_nearer}, earlier, later) AS link"
        )
        .selectExpr(
            *visit_key(scope),
            "billed",
            "link.*",
            "datediff(link.paid_date, txn_date) AS lag_days",
        )
    )


def age_open_debts(
    balances: DataFrame, entries: DataFrame, scope: str = "clinic_id"
) -> DataFrame:
    """Apply each patient's credits to their debts in FIFO order and age the outstanding amounts.

    A debt is settled by the first credit whose running total reaches the debt's running total. A
    patient has one balance per day, so window partition size is bounded by the number of days.
    Open debts are aged as of their scope's latest date in ``entries``.
    """
    patient_key = [scope, "patient"]
    debt = "greatest(balance, 0)"
    credit = "greatest(-balance, 0)"
    window = over(patient_key, "txn_date")
    last_days = Lookup(
        entries.groupBy(scope).agg(*to_aliased_columns(last_day="max(txn_date)")),
        [scope],
    )
    debts = (
        balances.filter("txn_date IS NOT NULL AND balance <> 0")
        .transform(
            derive,
            running=_cast_money(
                f"if(balance > 0, sum({debt}) {window}, sum({credit}) {window})"
            ),
            credits=_cast_money(f"sum({credit}) {over(patient_key)}"),
        )
        .transform(
            derive,
            covered_on=f"min(if(balance < 0, txn_date, NULL)) {over(patient_key, 'running DESC')}",
        )
        .filter("balance > 0")
        .transform(
            derive,
            settled_date="nvl2(covered_on, greatest(covered_on, txn_date), NULL)",
        )
    )
    return last_days.join(debts, ["patient", "txn_date"]).selectExpr(
        *visit_key(scope),
        "balance",
        f"{_cast_money('least(balance, greatest(running - credits, 0))')} AS open_amount",
        "settled_date",
        "datediff(nvl(settled_date, last_day), txn_date) AS days_open",
    )


def largest_shortfalls(
    balances: DataFrame, scope: str = "clinic_id", top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` largest unpaid balances per scope and month."""
    month_key = [scope, "month_start"]
    rank = f"row_number() {over(month_key, 'balance DESC, txn_date, patient')} AS shortfall_rank"
    return (
        balances.filter("txn_date IS NOT NULL AND balance > 0")
        .selectExpr("*", "trunc(txn_date, 'month') AS month_start")
        .selectExpr(
            *month_key, rank, "txn_date", "patient", "billed", "paid", "balance"
        )
        .filter(f"shortfall_rank <= {top_n}")
    )


def repeated_payments(payments: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Find positive amounts paid more than once in a visit, within or across channels."""
    channels_sql = ", ".join(
        f"if(bool_or(ledger = '{name}'), '{name}', NULL)" for name in sorted(CHANNELS)
    )
    return (
        payments.filter("amount > 0")
        .groupBy(*visit_key(scope), "amount")
        .agg(
            *to_aliased_columns(
                entries="count(*)", channels=f"array_compact(array({channels_sql}))"
            )
        )
        .filter("entries > 1")
        .selectExpr("*", f"{_cast_money('amount * (entries - 1)')} AS excess")
    )
