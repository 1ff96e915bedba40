"""Reconcile bills against payments and assign audit labels.

The four ledgers are unioned into one table of *entries*, with the source in ``ledger``. ``scope``
names the column within which they are reconciled, such as the clinic. A *visit* is one patient on
one day within a scope.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyward.conventions import LEDGERS, MISSING_ACCOUNT, MONEY
from tallyward.functions import audit_rules
from tallyward.functions.audit_rules import MEASURES
from tallyward.functions.cells import parse_date
from tallyward.functions.similarity import DEFAULT_THRESHOLD_PCT
from tallyward.functions.sql_text import to_aliased_columns, derive, over
from tallyward.functions.text import normalize_text
from tallyward.operators.joins import Lookup, repartition_for_compute
from tallyward.operators.matching import align_names
from tallyward.operators.ordering import (
    factorize,
    number_within_groups,
    assign_number_ranges,
)
from tallyward.operators.relational import ensure_column
from tallyward.session import materialize, get_shuffle_partitions, create_small_df

IS_BILL = "(ledger = 'closing')"
IS_PAYMENT = "(ledger <> 'closing')"
ENTRY_COUNTS = {
    f"{ledger}_entries": f"count_if(ledger = '{ledger}')" for ledger in LEDGERS
}

ENTRY_ID_COLUMNS = tuple(f"{ledger}_id" for ledger in LEDGERS)
JOINED_COLUMNS = (
    "txn_date",
    "patient",
    "pay_method",
    "account",
    *MEASURES,
    "channel_count",
)
AUDIT_COLUMNS = (*JOINED_COLUMNS, "audit_label")
OTHER_DATE_FLAGS = ("closed_elsewhere", "paid_elsewhere")

# A visit with more joined rows than this is split into tiles of roughly this size.
TILE_ROWS = 20_000

# Visits with more joined rows than this are repartitioned evenly after row offsets are assigned.
SKEWED_VISIT_ROWS = 1_000

# A patient is treated as skewed if any visit has more joined rows than this. For other patients,
# the number of calendar days bounds the entry count.
BUSY_VISIT_ROWS = 100


def visit_key(scope: str) -> list[str]:
    """Return the columns that identify a visit."""
    return [scope, "txn_date", "patient"]


def union_ledgers(
    ledgers: Mapping[str, DataFrame], scope: str = "clinic_id"
) -> DataFrame:
    """Union cleaned ledgers into one table of entries and normalize the text columns.

    Each ledger requires the scope column, ``entry_id``, ``txn_date``, ``patient`` and ``amount``.
    The closing ledger also requires ``pay_method``; a missing ``account`` column defaults to
    ``UNKNOWN``. Amounts and dates may be strings, with dates in ISO or day-first format.
    """

    def to_entries(name: str, ledger_df: DataFrame) -> DataFrame:
        if ledger_df.schema["txn_date"].dataType == StringType():
            ledger_df = ledger_df.withColumn(
                "txn_date", parse_date("txn_date", day_first=True)
            )
        text_cols = ["pay_method", "account"]
        if name == "closing":
            ledger_df = ensure_column(ledger_df, "account", MISSING_ACCOUNT)
            ledger_df = ledger_df.withColumns(
                {column: normalize_text(column) for column in text_cols}
            )
        else:
            text_cols = [f"string(NULL) AS {column}" for column in text_cols]
        return ledger_df.selectExpr(
            f"'{name}' AS ledger",
            "entry_id",
            scope,
            "try_cast(txn_date AS date) AS txn_date",
            f"try_cast(amount AS {MONEY}) AS amount",
            "string(patient) AS patient",
            *text_cols,
        )

    unioned = reduce(
        DataFrame.union, (to_entries(name, df) for name, df in ledgers.items())
    )
    return unioned.withColumn("patient", normalize_text("patient"))


def select_bills(entries: DataFrame) -> DataFrame:
    """Return the entries of the closing ledger."""
    return entries.filter(IS_BILL)


def select_payments(entries: DataFrame) -> DataFrame:
    """Return the entries of the three payment channels, without the bill-only columns."""
    return entries.filter(IS_PAYMENT).drop("pay_method", "account")


def align_payments(
    entries: DataFrame,
    scope: str = "clinic_id",
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return the payments with each name aligned to the first fuzzy-matched bill of the same day."""
    return align_names(
        select_payments(entries),
        select_bills(entries),
        [scope, "txn_date"],
        threshold_pct,
    )


def align_entries(
    entries: DataFrame,
    scope: str = "clinic_id",
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return all entries with payment names aligned, keeping the originals in ``payment_name``."""
    payments = align_payments(entries, scope, threshold_pct).drop("closing_id")
    return select_bills(entries).unionByName(payments, allowMissingColumns=True)


def compute_other_date_flags(
    entries: DataFrame, scope: str = "clinic_id", **aggregates: str
) -> DataFrame:
    """Flag, per visit, whether the patient has a bill or a payment on any other day.

    Entries count regardless of amount, and a null date differs from every date, including null.
    Entries are aggregated to visits first, so the window sees at most one row per calendar day.
    Additional per-visit ``aggregates`` are computed in the same aggregation.
    """
    event_aggs = {"closed": f"bool_or({IS_BILL})", "paid": f"bool_or({IS_PAYMENT})"}
    flag_exprs = (
        f"count_if({event}) {over([scope, 'patient'])} > int({event} AND txn_date IS NOT NULL)"
        f" AS {event}_elsewhere"
        for event in event_aggs
    )
    visits = entries.groupBy(*visit_key(scope)).agg(
        *to_aliased_columns(event_aggs | aggregates)
    )
    return visits.selectExpr(*visit_key(scope), *aggregates, *flag_exprs)


def _find_skewed_visits(entries: DataFrame, scope: str, max_rows: int) -> DataFrame:
    """Return visits with over ``max_rows`` joined rows, with entry and lane counts per ledger.

    A lane is a salt bucket of one ledger's entries. A tile combines one lane from each ledger.
    """
    sizes = {ledger: f"greatest({ledger}_entries, 1D)" for ledger in LEDGERS}
    # The smallest ledgers may fit in a tile unsplit; the rest share the remaining capacity equally.
    lane_size = f"""greatest(
        pow({TILE_ROWS}, 1 / 4),
        pow({TILE_ROWS} / sizes[0], 1 / 3),
        pow({TILE_ROWS} / sizes[0] / sizes[1], 1 / 2),
        {TILE_ROWS} / sizes[0] / sizes[1] / sizes[2])"""
    lane_counts = (
        f"int(ceil({size} / lane_size)) AS {ledger}_lanes"
        for ledger, size in sizes.items()
    )
    return (
        entries.groupBy(*visit_key(scope))
        .agg(*to_aliased_columns(ENTRY_COUNTS))
        .filter(f"{' * '.join(sizes.values())} > {max_rows}")
        .selectExpr("*", f"sort_array(array({', '.join(sizes.values())})) AS sizes")
        .selectExpr("*", f"{lane_size} AS lane_size")
        .selectExpr(*visit_key(scope), *ENTRY_COUNTS, *lane_counts)
    )


def _replicate_to_tiles(rows: DataFrame, large: Lookup, salt_expr: str) -> DataFrame:
    """Salt each entry into one lane of its ledger and replicate it across the others' lanes."""
    rows = large.join(rows, spread_by=["entry_id"])
    for ledger in LEDGERS:
        num_lanes = f"nvl({ledger}_lanes, 1)"
        salted_lane = f"array(pmod({salt_expr}, {num_lanes}))"
        all_lanes = f"sequence(0, {num_lanes} - 1)"
        target_lanes = f"if(ledger = '{ledger}', {salted_lane}, {all_lanes})"
        rows = rows.selectExpr("*", f"explode({target_lanes}) AS {ledger}_lane")
    return rows


def _rank_in_skewed_visits(entries: DataFrame, large: Lookup, scope: str) -> DataFrame:
    """Precompute the ``_rank_in_tiles`` columns for visits that span multiple tiles."""
    skewed, non_skewed = (
        large.join(entries, ["entry_id"], how) for how in ("left_semi", "left_anti")
    )
    ledger_key = [*visit_key(scope), "ledger"]
    id_window = over([*ledger_key, "entry_id"])
    ranked = derive(
        number_within_groups(skewed, ledger_key, ["entry_id"], "place"),
        lower_ids=f"min(place) {id_window}",
        equal_ids=f"count(*) {id_window}",
    )
    return non_skewed.unionByName(ranked, allowMissingColumns=True)


def _tile_order(tile_key: Sequence[str]) -> list[Column]:
    return [
        F.asc_nulls_last(name) if name == "txn_date" else F.asc(name)
        for name in tile_key
    ]


def _rank_in_tiles(
    rows: DataFrame, tile_key: Sequence[str], has_skew: bool
) -> DataFrame:
    """Range-partition entries by tile and rank them by id within their visit and ledger.

    Adds the zero-based position ``place`` and the entry counts ``lower_ids`` and ``equal_ids``.
    """
    id_window = partial(over, [*tile_key, "ledger"], "entry_id")
    rank_exprs = {
        "place": f"row_number() {id_window()} - 1",
        "lower_ids": f"rank() {id_window()} - 1",
        "equal_ids": f"count(*) {id_window('RANGE CURRENT ROW')}",
    }
    if has_skew:
        rank_exprs = {name: f"nvl({name}, {rank})" for name, rank in rank_exprs.items()}
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *_tile_order(tile_key)
    )
    return derive(partitioned, rank_exprs)


def _with_visit_offsets(
    tiles: DataFrame, tile_key: Sequence[str], has_skew: bool
) -> DataFrame:
    """Add the visit's row offset (``first_row``) and per-ledger cardinalities to aggregated tiles."""
    sizes, is_last_tile = {ledger: f"size({ledger})" for ledger in LEDGERS}, "true"
    if has_skew:
        sizes = {
            ledger: f"nvl({ledger}_entries, {size})" for ledger, size in sizes.items()
        }
        is_last_tile = " AND ".join(
            f"{name}_lane = nvl({name}_lanes, 1) - 1" for name in LEDGERS
        )
    cardinalities = {
        f"{ledger}_choices": f"greatest({size}, 1L)" for ledger, size in sizes.items()
    }
    sorted_arrays = {ledger: f"sort_array({ledger})" for ledger in LEDGERS}
    visit_rows = " * ".join(cardinalities)
    sized = derive(
        derive(tiles, sorted_arrays | cardinalities),
        taken=f"if({is_last_tile}, {visit_rows}, 0)",
    )
    # Only a visit's last tile advances the offset, so all its tiles share the same first_row.
    with_offsets = assign_number_ranges(
        sized, _tile_order(tile_key), "taken", "first_row"
    )
    skewed = materialize(
        repartition_for_compute(
            with_offsets.filter(f"{visit_rows} > {SKEWED_VISIT_ROWS}")
        )
    )
    return with_offsets.filter(f"{visit_rows} <= {SKEWED_VISIT_ROWS}").union(skewed)


def _combination_index_expr() -> str:
    """Build SQL for a combination's zero-based index in its visit, ordered by the four entry ids."""
    lower_count = "0L"
    tie_count = "1L"
    tie_index = "0L"
    for ledger in LEDGERS:
        entry = f"{ledger}_entry"
        lower_ids = f"nvl({entry}.lower_ids, 0)"
        equal_ids = f"nvl({entry}.equal_ids, 1)"
        lower_count = f"({lower_count} * {ledger}_choices + {tie_count} * {lower_ids})"
        tie_count = f"{tie_count} * {equal_ids}"
        tie_index = f"({tie_index} * {equal_ids} + nvl({entry}.place, 0) - {lower_ids})"
    return f"{lower_count} + {tie_index}"


def _entry_list_aggs(id_fields: str) -> dict[str, str]:
    """Build one ``collect_list`` aggregate per ledger, with entries identified by ``id_fields``."""
    fields = dict.fromkeys(LEDGERS, f"{id_fields}, amount")
    fields["closing"] += ", pay_method, account"
    return {
        ledger: f"collect_list(if(ledger = '{ledger}', struct({fields[ledger]}), NULL))"
        for ledger in LEDGERS
    }


def _explode_combinations(
    tiles: DataFrame,
    scope: str,
    ids: Mapping[str, str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Explode the entry arrays of each visit or tile into one joined row per combination."""
    combinations = tiles.selectExpr(
        "*", *(f"explode_outer({ledger}) AS {ledger}_entry" for ledger in LEDGERS)
    ).selectExpr(
        "*",
        "closing_entry.pay_method",
        "closing_entry.account",
        *(f"{expr} AS {name}" for name, expr in ids.items()),
        *(f"nvl({ledger}_entry.amount, 0) AS {ledger}_amt" for ledger in LEDGERS),
    )
    joined = derive(
        with_payment_totals(combinations), pay_method=audit_rules.infer_pay_method()
    )
    return joined.selectExpr(*ids, scope, *JOINED_COLUMNS, *passthrough_cols)


def outer_join_ledgers(
    entries: DataFrame,
    scope: str = "clinic_id",
    per_visit: DataFrame | None = None,
    numbered: bool = False,
    by_patient: bool = False,
) -> DataFrame:
    """Return, for each visit, the Cartesian product of the entries in its non-empty ledgers.

    Equivalent to three chained full outer joins with null-safe date equality, but shuffles once:
    each visit's entries are collected into per-ledger arrays and exploded. Skewed visits are split
    into tiles first to keep the arrays small. Nothing is summed, so the amounts are not additive.

    The columns of ``per_visit`` (at most one row per visit) pass through the same shuffle.
    ``entries`` is read several times, so materialize it first if it is expensive to compute.

    With ``numbered``, a zero-based ``row_id`` replaces the entry ids, ordered by scope, date (nulls
    last), patient and those ids. It is computed from the entries' ranks, so the joined rows, which
    can far outnumber the entries, are never shuffled or materialized.

    ``by_patient`` assumes that the entries are partitioned by scope and patient and that no visit
    is skewed. The join then needs no shuffle and runs ``compute_other_date_flags`` in the same pass.
    """
    ids = {f"{ledger}_id": f"{ledger}_entry.entry_id" for ledger in LEDGERS}
    if by_patient:
        if numbered or per_visit is not None:
            raise ValueError("by_patient goes with neither numbered nor per_visit")
        visits = compute_other_date_flags(
            entries, scope, **_entry_list_aggs("entry_id")
        )
        return _explode_combinations(visits, scope, ids, OTHER_DATE_FLAGS)

    join_key = visit_key(scope)
    skewed = Lookup(_find_skewed_visits(entries, scope, TILE_ROWS), join_key)
    rows, tile_key, passthrough_cols = entries, list(join_key), []
    if numbered and not skewed.is_empty:
        rows = _rank_in_skewed_visits(rows, skewed, scope)
    if per_visit is not None:
        passthrough_cols = [name for name in per_visit.columns if name not in join_key]
        rows = rows.unionByName(per_visit, allowMissingColumns=True)
    if not skewed.is_empty:
        rows = _replicate_to_tiles(
            rows, skewed, "nvl(place, 0)" if numbered else "hash(entry_id)"
        )
        tile_key += [
            f"{ledger}_{suffix}"
            for ledger in LEDGERS
            for suffix in ("lane", "lanes", "entries")
        ]

    list_aggs = _entry_list_aggs(
        "place, lower_ids, equal_ids" if numbered else "entry_id"
    )
    tile_aggs = to_aliased_columns(
        list_aggs | {name: f"max({name})" for name in passthrough_cols}
    )
    shuffled = (
        _rank_in_tiles(rows, tile_key, not skewed.is_empty)
        if numbered
        else repartition_for_compute(rows, tile_key)
    )
    tiles = shuffled.groupBy(*tile_key).agg(*tile_aggs)
    if numbered:
        tiles = _with_visit_offsets(tiles, tile_key, not skewed.is_empty)
        ids = {"row_id": f"first_row + {_combination_index_expr()}"}
    elif not skewed.is_empty:
        # An empty lane must not be mistaken for a ledger with no entries for the visit.
        for ledger in LEDGERS:
            tiles = tiles.filter(f"size({ledger}) > 0 OR nvl({ledger}_lanes, 1) = 1")
    return _explode_combinations(tiles, scope, ids, passthrough_cols)


def with_payment_totals(rows: DataFrame) -> DataFrame:
    """Add ``paid_total``, ``difference`` and ``channel_count`` from the four ledger amounts."""
    return derive(
        rows,
        paid_total=audit_rules.paid_total(),
        difference=audit_rules.difference(),
        channel_count=audit_rules.channel_count(),
    )


def label_entries(
    entries: DataFrame,
    scope: str = "clinic_id",
    numbered: bool = False,
    by_patient: bool = False,
) -> DataFrame:
    """Join entries on their current patient names and add an ``audit_label`` to each row."""
    flags = None
    if not by_patient:
        flags = compute_other_date_flags(entries, scope).filter(
            " OR ".join(OTHER_DATE_FLAGS)
        )
    rows = outer_join_ledgers(entries, scope, flags, numbered, by_patient)
    return derive(
        rows.fillna(False, OTHER_DATE_FLAGS), audit_label=audit_rules.audit_label()
    )


def _split_skewed_patients(
    entries: DataFrame, scope: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the entries of non-skewed patients and of skewed patients (``None`` if there are none).

    Visits are counted by a hash of the name to reduce shuffle size. A collision is harmless: it
    only marks an extra patient as skewed.
    """
    hashed = derive(entries, patient="hash(patient)")
    visits = _find_skewed_visits(hashed, scope, min(BUSY_VISIT_ROWS, TILE_ROWS))
    skewed_patients = Lookup(
        visits.selectExpr(scope, "patient AS _hash").distinct(), [scope, "_hash"]
    )
    if skewed_patients.is_empty:
        return entries, None
    join = partial(
        skewed_patients.join, derive(entries, _hash="hash(patient)"), entries.columns
    )
    return join("left_anti").drop("_hash"), join("left_semi").drop("_hash")


def compute_weighted_labels(entries: DataFrame, scope: str = "clinic_id") -> DataFrame:
    """Label entries like ``label_entries``, with each row representing ``weight`` equivalent rows.

    Intended for aggregation. Entries are shuffled once, by patient and without their ids. Skewed
    patients' entries are partitioned by visit instead, and pre-aggregated by amount and payment
    method to limit join fan-out.
    """
    non_skewed, skewed = _split_skewed_patients(materialize(entries), scope)
    partitioned = derive(
        repartition_for_compute(non_skewed.drop("entry_id"), [scope, "patient"]),
        entry_id="0",
    )
    rows = derive(label_entries(partitioned, scope, by_patient=True), weight="1L").drop(
        *ENTRY_ID_COLUMNS
    )
    if skewed is None:
        return rows
    grouped = skewed.groupBy(
        "ledger", *visit_key(scope), "amount", "pay_method", "account"
    )
    counted = grouped.agg(
        *to_aliased_columns(
            entry_id="struct(min(entry_id) AS first, count(*) AS copies)"
        )
    )
    weight_expr = " * ".join(f"nvl({id_col}.copies, 1)" for id_col in ENTRY_ID_COLUMNS)
    weighted = derive(label_entries(materialize(counted), scope), weight=weight_expr)
    return rows.unionByName(weighted.drop(*ENTRY_ID_COLUMNS))


def audit_entries(
    entries: DataFrame,
    scope: str = "clinic_id",
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
    numbered: bool = False,
) -> DataFrame:
    """Align, join and label entries. Rows keep their entry ids, or get a ``row_id`` if ``numbered``."""
    aligned = align_entries(entries, scope, threshold_pct).drop("payment_name")
    return label_entries(materialize(aligned), scope, numbered)


def build_audit_table(
    entries: DataFrame,
    scope: str = "clinic_id",
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Build the audit table, with a zero-based ``row_id`` that is sequential across all scopes."""
    rows = audit_entries(entries, scope, threshold_pct, numbered=True)
    return rows.select("row_id", scope, *AUDIT_COLUMNS)


def with_target(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each row's ``target`` from a label mapping; unmapped labels get null."""
    return Lookup(labels.select("audit_label", "target"), ["audit_label"]).join(
        rows, ["row_id"]
    )


@dataclass(frozen=True)
class Audit:
    """Numbered audit rows and their label mapping (target, first row and row count per label)."""

    rows: DataFrame
    labels: DataFrame


def _extend_label_mapping(known_labels: Sequence[str], labels: DataFrame) -> DataFrame:
    """Re-index the audit labels (at most 16) so that ``known_labels`` keep their targets."""
    label_stats = {
        label: stats
        for label, _, *stats in sorted(labels.collect(), key=lambda row: row.target)
    }
    indexed_labels = enumerate(dict.fromkeys([*known_labels, *label_stats]))
    rows = [
        (label, target, *label_stats.get(label, (None, 0)))
        for target, label in indexed_labels
    ]
    return create_small_df(labels.sparkSession, rows, labels.schema.toNullable())


def reconcile(
    entries: DataFrame,
    scope: str = "clinic_id",
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
    known_labels: Sequence[str] = (),
) -> Audit:
    """Reconcile ``union_ledgers`` output into rows with a zero-based id, label and numeric target.

    ``known_labels`` lists a previous run's labels in target order; their targets are preserved.
    New labels are assigned the next targets in order of first appearance.
    """
    audit_table = build_audit_table(entries, scope, threshold_pct)
    labels = _extend_label_mapping(known_labels, factorize(audit_table))
    return Audit(with_target(audit_table, labels), labels)
