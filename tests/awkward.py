"""Edge-case test data. All names and amounts are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tallyward.conventions import LEDGERS

DAY = date(2025, 5, 14)
CLOSING_HEADER = [
    "No.",
    "Tanggal",
    "No.Rawat/No.Nota",
    "Nama Pasien",
    "Jenis/Cara Bayar",
    "Akun Closing",
    None,
]
CASHBOOK_HEADER = [
    "No.",
    "Tanggal Transaksi",
    "KETERANGAN",
    "Tanggal Transaksi",
    "CASH",
    None,
]

_WORDS = [
    "Sari",
    "Sarita",
    "Santi",
    "Nur",
    "Dewi",
    "Dwi",
    "Lestari",
    "Kristina",
    "Al",
    "R.",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "123",
    "-",
    "ミウ",
    "nan",
    "Nani",
    "Ñ Al",
    "Straße",
    "Sari\tNur\n",
]
_NOTE = " - sisa dititipkan keluarga di loket depan besok sore"
_AMOUNTS = [
    None,
    "0",
    "-20",
    "40",
    "50",
    "60",
    "100",
    "100",
    "100.01",
    "101",
    "99",
    "5000000000",
]
_METHODS = [
    None,
    "",
    "null",
    " Tunai ",
    "TF bank",
    "TO",
    "SETORAN TUNAI",
    "Umum",
    "None",
    "NAN",
]
_DATE_CELLS = [
    None,
    None,
    "2025-05-14 08:00:00",
    "5/6/2025",
    "14/05/2025",
    "2025-02-30",
    " ",
]
_AMOUNT_CELLS = [
    None,
    None,
    "100",
    "100.6",
    "-50.35",
    "-",
    "gratis",
    " 75 ",
    "1e2",
    "75,000",
]
_PATIENT_CELLS = [
    None,
    "x",
    "X",
    "Ny. x",
    "TN.Budi",
    "By. Ny. Dewi",
    " ",
    "Ny. An. Rina",
    "Dewi",
]
_DESCRIPTIONS = [
    None,
    "Vaksin",
    "a/n Ny.",
    "a/n Nyoman",
    "Obat A/N. Budi",
    "Listrik",
    "a/n Dewi",
]


def _to_decimal(amount: str | None) -> Decimal | None:
    return None if amount is None else Decimal(amount)


def make_entry(
    entry_id, patient, amount, day=DAY, clinic_id=1, pay_method="UMUM"
) -> dict:
    return {
        "entry_id": entry_id,
        "clinic_id": clinic_id,
        "txn_date": day,
        "patient": patient,
        "amount": _to_decimal(amount),
        "pay_method": pay_method,
        "account": "KAS",
        "posted_at": datetime(2025, 5, 14, 23, 59, tzinfo=UTC)
        + timedelta(minutes=entry_id % 2),
    }


def add_typo(text: str, rng: random.Random, letters: str = "aeinrs ") -> str:
    """Return the text with at most one character deleted, inserted or replaced."""
    pos = rng.randrange(len(text) + 1)
    return (
        text[:pos]
        + rng.choice(["", rng.choice(letters)])
        + text[pos + rng.randrange(2) :]
    )


def _random_name(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_NAMES)
    name = rng.choice([" ", " ", "", "\xa0"]).join(
        rng.sample(_WORDS, rng.randint(1, 3))
    )
    return add_typo(name, rng) + (_NOTE if rng.random() < 0.05 else "")


def make_ledgers(rows: int = 70, seed: int = 1) -> dict[str, list[dict]]:
    """Generate ledgers for two clinics with name collisions, typos, duplicates and nulls."""
    rng = random.Random(seed)
    days = [
        DAY,
        DAY,
        DAY,
        DAY + timedelta(1),
        DAY - timedelta(1),
        DAY + timedelta(8),
        None,
    ]
    return {
        f"{ledger}_ledger": [
            make_entry(
                entry_id,
                _random_name(rng),
                rng.choice(_AMOUNTS),
                rng.choice(days),
                rng.choice([7, 7, 7, 8]),
                rng.choice(_METHODS),
            )
            for entry_id in rng.sample(range(-5, 1000), rows)
        ]
        for ledger in LEDGERS
    }


def sheet(
    name: str, rows: list[list], source_file: str = "a.xlsx", row_nos=None
) -> list[dict]:
    key = {"clinic_id": 7, "source_file": source_file, "sheet": name}
    numbered_rows = zip(row_nos or range(1, len(rows) + 1), rows)
    return [key | {"row_no": row_no, "cells": cells} for row_no, cells in numbered_rows]


def sheet_rows(seed: int = 2) -> list[dict]:
    """Generate unordered sheet rows with row number gaps, truncated rows and malformed values."""
    rng = random.Random(seed)
    methods = [None, "Tunai", "Penjualan Apotek 1", "penjualan apotek"]
    accounts = [None, "Kas", "Kas", "2. Piutang BPJS"]
    column_choices = {
        "TO": [_DATE_CELLS, ["1"], _PATIENT_CELLS, *[_AMOUNT_CELLS] * 7],
        "TRANSFERAN": [["1"], _DATE_CELLS, _PATIENT_CELLS, *[_AMOUNT_CELLS] * 8],
        "PendapatanPerAkunClosing": (
            [
                ["1"],
                _DATE_CELLS,
                ["n"],
                _PATIENT_CELLS,
                methods,
                accounts,
                _AMOUNT_CELLS,
            ]
        ),
        "Mei": [
            ["1"],
            _DATE_CELLS,
            _DESCRIPTIONS,
            _DATE_CELLS,
            [None],
            [None, "100", "-", "5.00"],
        ],
    }
    headers = {"PendapatanPerAkunClosing": CLOSING_HEADER, "Mei": CASHBOOK_HEADER}
    rows = []
    for name, choices in column_choices.items():
        body = [
            [*map(rng.choice, choices)][: rng.choice([0, 3, *[99] * 8])]
            for _ in range(40)
        ]
        header = headers.get(name, ["title"])
        rows += sheet(
            name, [header, *body], "gaps", [1, *sorted(rng.sample(range(2, 90), 40))]
        )
        rows += sheet(name, [header, *body[:8]], "short")
        rows += sheet(name, body[:20], "no first row", range(2, 22))
        rows += sheet(name, [header[:-1], ["1"] * 12], "misshapen")
    rows += sheet(
        "Mei", [CASHBOOK_HEADER, [None, None, "Listrik", None, None, "10.5"]], "cents"
    )
    rows += sheet(
        "Catatan", [["Saldo", None, "SALDO", "Saldo", "Saldo.1", None, "Saldo"], []]
    )
    rng.shuffle(rows)
    return rows


def audit_history(rows: int = 120, seed: int = 3) -> list[dict]:
    """Generate audit rows with assorted null markers, duplicates and text needing CSV quoting."""
    rng = random.Random(seed)
    days = [
        None,
        date(2024, 2, 29),
        date(2024, 12, 1),
        date(2024, 12, 28),
        date(2023, 12, 31),
    ]
    base_rows = [
        {
            "clinic_id": rng.choice([7, 8]),
            "txn_date": rng.choice(days),
            "patient": rng.choice(
                [None, "", "NAN", "TIDAK DIKETAHUI", ' Dewi, "Ny."\n\\ ']
            ),
            "pay_method": rng.choice(
                [*_METHODS, "nan", "NONE", "É", "b", "B", "ﬁ", "😀"]
            ),
            "account": rng.choice([None, "", "NAN", "KAS"]),
            **{
                f"{ledger}_amt": _to_decimal(rng.choice(_AMOUNTS)) for ledger in LEDGERS
            },
            "audit_label": rng.choice(
                ["cleared", "underpaid", "claimed_cash_mismatch"]
            ),
        }
        for _ in range(rows // 2)
    ]
    return [
        {"row_id": row_id, **rng.choice(base_rows)}
        for row_id in rng.sample(range(999), rows)
    ]


def make_tables() -> dict[str, list[dict]]:
    return {
        **make_ledgers(),
        "sheet_rows": sheet_rows(),
        "audit_history": audit_history(),
    }
