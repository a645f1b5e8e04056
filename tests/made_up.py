"""Small test tables. All card numbers, postings and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import CODED_LEDGER, TABLES, Schema
from tillroll.sources.tables import table_path

FIRST_DAY = date(2023, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# Synthetic dirty labels. The last two sort differently in code point order and UTF-16 order.
_DIRTY_LABELS = [
    "",
    " Purchase",
    "purchase",
    "Return ",
    "Adjustment",
    "Quote",
    "Ａ",
    "\U0001f600",
]

_POS_DEVICES = ["Payment", "Payment", "Loyalty", "", "x\ny"]

# Synthetic manually entered values, both valid and invalid.
_RAW_INPUT_SAMPLES = {
    "date": [
        "2023-3-5",
        "2023-06-10",
        "2024-02-29",
        "1900-1-1",
        "9999-12-31",
        "2023-02-29",
    ]
    + [
        "1899-12-31",
        "2023-13-01",
        "2023-1-0",
        "2023-03-05\n",
        " 2023-03-05",
        "２０２３-03-05",
    ],
    "value": [
        "-12.5",
        "0",
        "-0",
        "007.10",
        "9" * 15,
        "9" * 17,
        "12,50",
        "1e3",
        "5.",
        "+5",
        "5\n",
    ],
    "discount": ["1", "0.3", ".5", "1.234", ""],
    "member": ["7", "010", "10", "brand new", ""],
    "trx_type": ["Purchase", "Redemption", "Activation", " "],
    "device": ["Loyalty Voucher", "Payment", ""],
    "Date": ["2023-3-5"],
    "seq": ["1"],
}


def create_arrow_table(schema: Schema, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows in schema order. Dates, timestamps and amounts may be strings."""
    columns = list(zip(*rows)) or [[] for _ in schema]
    arrays = (
        pa.array(v).cast(_ARROW_TYPES[dtype])
        for v, dtype in zip(columns, schema.values())
    )
    return pa.table(dict(zip(schema, arrays)))


def write_rows(path: Path | str, schema: Schema, rows: list[tuple]) -> str:
    """Write the rows to a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def write_data_dir(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_rows(table_path(str(data_dir), name), schema, tables.get(name, []))
    return str(data_dir)


def parse_postings(text: str) -> list[tuple]:
    """Parse `member date type value [discount]` lines into coded ledger rows, with `seq` from 0."""
    rows = []
    for seq, line in enumerate(text.strip().splitlines()):
        member, day, trx_type, value, discount = [*line.split(), "0"][:5]
        device = "Payment" if trx_type == "Purchase" else "Loyalty Voucher"
        rows.append((seq, member, day, trx_type, device, value, discount))
    return rows


def create_ledger_df(spark: SparkSession, rows: str | list[tuple]) -> DataFrame:
    """Create a coded ledger DataFrame from tuples or from text in the `parse_postings` format."""
    rows = parse_postings(rows) if isinstance(rows, str) else rows
    return spark.createDataFrame(create_arrow_table(CODED_LEDGER, rows))


def make_edge_case_tables(
    seed: int = 1, num_rows: int = 1500
) -> dict[str, list[tuple]]:
    """Generate tables with many nulls, ties, incorrect signs and dirty labels.

    The data is skewed: one card has over a third of the rows, half of them on a single day.
    """
    rng = random.Random(seed)
    cards = [-5, 0, 2**62, *range(100, 220)]
    codes = ["", "010", "10", "1000", "200", *map(str, range(20, 60))]

    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    def make_posting(members, hot_member, voucher_device, trx_types):
        is_hot_member = rng.random() < 0.4
        day = (
            160
            if is_hot_member and rng.random() < 0.5
            else rng.choice(range(0, 600, 10))
        )
        day += rng.choice([0, 0, 0, 0, 0, 1])
        trx_type = rng.choice(_DIRTY_LABELS if rng.random() < 0.05 else trx_types)
        is_voucher = (trx_type not in ("Purchase", "Return")) != (rng.random() < 0.05)
        device = voucher_device if is_voucher else rng.choice(_POS_DEVICES)
        value = Decimal(
            rng.choice(["5", "5", "5", "5", "10", "2.70", "0", "9", "45", "900.01"])
        )
        if (trx_type in ("Redemption", "Return")) != (rng.random() < 0.08):
            value = -value
        discount = rng.choice([0, 0, 0, Decimal("0.30"), 1, -5, -value]) + Decimal(0)
        fields = (FIRST_DAY + timedelta(day), trx_type, device, value, discount)
        return (
            hot_member if is_hot_member else rng.choice(members),
            *map(maybe_null, fields),
        )

    trx_types = ["Purchase"] * 5 + ["Activation", "Redemption", "Redemption"]
    seqs = rng.sample(range(-500, 20 * num_rows), num_rows)
    coded_rows = [
        (seq, *make_posting(codes, "7", "Loyalty Voucher", trx_types)) for seq in seqs
    ]
    raw_rows = []
    for seq in seqs:
        card, *fields = make_posting(
            cards, 7, "Financial Voucher", [*trx_types, "Return", "Return"]
        )
        raw_rows.append((seq, maybe_null(card), *fields))

    entries = []
    for entry_id in rng.sample(range(10 * num_rows), num_rows // 2):
        days = rng.choice([0, 1, 2, 4, 9, 12, 40])
        posted_offset = timedelta(days=days, microseconds=rng.randrange(2))
        fields = make_posting([*codes, "new"], "7", "Loyalty Voucher", trx_types)
        entries.append((entry_id, datetime(2024, 12, 2) + posted_offset, *fields))
    entries += rng.choices(entries, k=num_rows // 10)

    corrections = []
    for correction_id in rng.sample(range(10 * num_rows), num_rows // 4):
        seq = rng.choice([seqs[0], seqs[0], -501, *rng.sample(seqs, 4)])
        field = rng.choice(list(_RAW_INPUT_SAMPLES))
        raw_values = map(
            maybe_null, (seq, field, rng.choice(_RAW_INPUT_SAMPLES[field]), "made up")
        )
        corrections.append((correction_id, *raw_values))

    chain = rng.sample(range(180, 400), 150)
    swaps = [*zip(chain, chain[1:]), *((card, 7) for card in range(100, 160))]
    swaps += [
        (-5, 0),
        (0, -5),
        (-5, 0),
        (170, 170),
        (171, None),
        (None, 999),
        (None, None),
    ]
    ordinals = {card: 3 * n + 2 for n, card in enumerate([7, *cards[::2]])}
    return {
        "raw_ledger": raw_rows,
        "coded_ledger": coded_rows,
        "new_entries": entries,
        "corrections": corrections,
        "member_codes": [
            (card, ordinal, f"{ordinal:03d}") for card, ordinal in ordinals.items()
        ],
        "card_swaps": [(n, old, new, FIRST_DAY) for n, (old, new) in enumerate(swaps)],
    }
