"""Clinic bookkeeping conventions: sheet layouts, keywords and placeholder values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(18,2)"
MONEY_BALANCE = "decimal(20,2)"
MONEY_TOTAL = "decimal(30,2)"

# The closing ledger records billed amounts; the other three ledgers are the payment channels.
CHANNELS = ("cashbook", "transfer", "counter")
LEDGERS = ("closing", *CHANNELS)


@dataclass(frozen=True)
class SheetLayout:
    """Row and column layout of a ledger sheet.

    A field is identified by its zero-based column index (int) or by its header in row 1 (str).
    """

    sheet_names: tuple[str, ...]
    first_data_row: int
    date: int | str
    texts: Mapping[str, int | str]
    amounts: tuple[int, ...]
    footer_rows: int = 0
    width: int | None = None
    headers: tuple[str, ...] = ()


# The cash book has one sheet per month, named in Indonesian.
MONTH_NAMES = (
    "Januari",
    "Februari",
    "Maret",
    "April",
    "Mei",
    "Juni",
    "Juli",
    "Agustus",
    "September",
    "Oktober",
    "November",
    "Desember",
)

# Medical departments for the amount columns at indexes 3 to 9 of a transfer sheet.
DEPARTMENTS = (
    "Poli OBGYN",
    "Poli DVE",
    "Poli Anak",
    "IGD",
    "Ranap IBU & Bayi",
    "Ranap Anak",
    "Lainnya",
)

# Sheet names, headers and column positions for the four ledger types.
LAYOUTS = {
    "closing": SheetLayout(
        sheet_names=("PendapatanPerAkunClosing",),
        first_data_row=2,
        footer_rows=10,
        headers=(
            "No.",
            "No.Rawat/No.Nota",
            "Tanggal",
            "Nama Pasien",
            "Jenis/Cara Bayar",
            "Akun Closing",
        ),
        date="Tanggal",
        texts={
            "patient": "Nama Pasien",
            "pay_method": "Jenis/Cara Bayar",
            "account": "Akun Closing",
        },
        amounts=(6,),
    ),
    "cashbook": SheetLayout(
        sheet_names=MONTH_NAMES,
        first_data_row=2,
        headers=("Tanggal Transaksi", "KETERANGAN"),
        date="Tanggal Transaksi",
        texts={"description": "KETERANGAN"},
        amounts=(5,),
    ),
    "transfer": SheetLayout(
        sheet_names=("TRANSFERAN",),
        first_data_row=5,
        footer_rows=2,
        width=11,
        date=1,
        texts={"patient": 2},
        amounts=(3, 4, 5, 6, 7, 8, 9),
    ),
    "counter": SheetLayout(
        sheet_names=("TO",),
        first_data_row=6,
        width=10,
        date=0,
        texts={"patient": 2},
        amounts=(9,),
    ),
}
COUNTER_FEE_POSITIONS = (3, 4, 5, 6, 7, 8)

# Billing rows with no same-day patient payment: receivables, placeholders and pharmacy sales.
RECEIVABLE_ACCOUNTS = ("2. Piutang BPJS", "PIUTANG OBAT & BHP")
PLACEHOLDER_PATIENTS = ("x",)
PHARMACY_SALE = "Penjualan Apotek"

# Honorifics that the billing system prepends to a name.
BILLING_TITLES = ("ny.", "an.", "tn.", "nn.")

# Keywords that identify a cash-book entry as a patient receipt; "a/n" means "on behalf of".
ON_BEHALF_OF = "a/n"
RECEIPT_KEYWORDS = (
    "a/n",
    "Rajal Kebidanan",
    "Rajal IGD",
    "Poli Anak",
    "Rajal DVE",
    "Vaksin",
)

# Regex patterns for payer name prefixes in a cash-book entry: a service, "a/n" or an honorific.
PAYER_PREFIXES = (
    "Ranap Naik Kelas",
    "laboratorium",
    "Imunisasi",
    "Ranap Umum",
    "Poli Bedah",
    "Poli Kulit",
    r"a\s*/\s*n\.?",
    r"ny\.?(?=\s|[A-Z]|$)",
    r"tn\.?(?=\s|[A-Z]|$)",
    r"an\.?(?=\s)",
)

# Payment method substrings that indicate a channel, and the method inferred for each channel.
# Both are in order of precedence.
CHANNEL_KEYWORDS = {
    "transfer": ("TRANS", "TF"),
    "counter": ("TO",),
    "cashbook": ("TUNAI", "CASH"),
}
CHANNEL_METHODS = {"transfer": "TRANSFER", "counter": "TO", "cashbook": "TUNAI"}

# Sentinel strings for missing values, used during reconciliation and in the final audit table.
MISSING_TEXT = "NAN"
MISSING_ACCOUNT = "UNKNOWN"
UNSTATED_METHODS = ("", "NAN", "NONE", "NULL")
UNKNOWN = "TIDAK DIKETAHUI"
UNKNOWN_METHODS = ("", "nan", "NAN", "None", "NONE")
