"""Audit rules as SQL expressions over rows that combine a bill with its payments.

Requires non-null ``closing_amt``, ``cashbook_amt``, ``transfer_amt`` and ``counter_amt`` columns.
"""

from __future__ import annotations

from tallyward.conventions import (
    CHANNEL_KEYWORDS,
    CHANNEL_METHODS,
    CHANNELS,
    LEDGERS,
    MONEY_BALANCE,
    UNSTATED_METHODS,
)
from tallyward.functions.sql_text import case, strings

AMOUNTS = tuple(f"{ledger}_amt" for ledger in LEDGERS)
MEASURES = (*AMOUNTS, "paid_total", "difference")

# Labels by channel, in order of precedence.
UNRECORDED_LABELS = {
    "transfer": "unrecorded_transfer",
    "counter": "unrecorded_counter",
    "cashbook": "unrecorded_cash",
}
METHOD_MISMATCH_LABELS = {
    "transfer": "claimed_transfer_mismatch",
    "counter": "claimed_counter_mismatch",
    "cashbook": "claimed_cash_mismatch",
}


def has_amount(ledger: str) -> str:
    """Return a SQL predicate for a positive ledger amount, which excludes zeros and refunds."""
    return f"({ledger}_amt > 0)"


def channel_count() -> str:
    """Return SQL that counts the payment channels with a positive amount."""
    return " + ".join(f"int({has_amount(channel)})" for channel in CHANNELS)


def paid_total() -> str:
    """Return SQL that sums the three channel amounts, including refunds."""
    return f"CAST({' + '.join(f'{channel}_amt' for channel in CHANNELS)} AS {MONEY_BALANCE})"


def difference() -> str:
    """Return SQL for the billed amount minus the total paid."""
    return f"CAST(closing_amt - {paid_total()} AS {MONEY_BALANCE})"


def infer_pay_method() -> str:
    """Return SQL for ``pay_method``, inferring it from the paid channel when it is missing."""
    stated_rule = (f"pay_method NOT IN ({strings(*UNSTATED_METHODS)})", "pay_method")
    fallbacks = [
        (has_amount(channel), strings(name))
        for channel, name in CHANNEL_METHODS.items()
    ]
    return case([stated_rule, *fallbacks], otherwise="''")


def mentions_channel(channel: str, method: str = "pay_method") -> str:
    """Return SQL that tests whether a channel keyword is a substring of an upper-cased method."""
    conditions = (
        f"contains({method}, {strings(keyword)})"
        for keyword in CHANNEL_KEYWORDS[channel]
    )
    return f"({' OR '.join(conditions)})"


def audit_label() -> str:
    """Return SQL that assigns one of the 16 audit labels. Amounts must match to the cent.

    Also requires ``pay_method``, ``channel_count``, ``difference``, ``closed_elsewhere`` and
    ``paid_elsewhere``.
    """
    unrecorded_label = case(
        (
            (has_amount(channel), strings(label))
            for channel, label in UNRECORDED_LABELS.items()
        ),
        otherwise="'unrecorded_no_amount'",
    )
    exact_payment_label = case(
        (
            (
                f"{mentions_channel(channel)} AND NOT {has_amount(channel)}",
                strings(label),
            )
            for channel, label in METHOD_MISMATCH_LABELS.items()
        ),
        otherwise="'cleared'",
    )
    return f"""CASE
        WHEN closing_amt <= 0 THEN if(closed_elsewhere, 'closed_other_date', {unrecorded_label})
        WHEN channel_count = 0 THEN if(paid_elsewhere, 'paid_other_date', 'missing_payment')
        WHEN difference < 0 THEN if(channel_count > 1, 'double_input', 'overpaid')
        WHEN difference > 0 THEN if(channel_count > 1, 'split_underpaid', 'underpaid')
        ELSE if(channel_count > 1, 'split_matched', {exact_payment_label})
    END"""
