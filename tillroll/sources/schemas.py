"""Table schemas, declared as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from tillroll.functions.money import AMOUNT_TYPE

Schema = Mapping[str, str]

POSTING = {
    "date": "date",
    "trx_type": "string",
    "device": "string",
    "value": AMOUNT_TYPE,
    "discount": AMOUNT_TYPE,
}

# `seq` is the unique arrival order. It is the final tiebreaker, so no result depends on file order.
RAW_LEDGER = {"seq": "bigint", "member": "bigint", **POSTING}
CODED_LEDGER = {"seq": "bigint", "member": "string", **POSTING}

# Till exports have no row key and store the date as a midnight timestamp.
UNKEYED_LEDGER = {"member": "bigint", **POSTING, "date": "timestamp_ntz"}

PREPARED_LEDGER = {
    **CODED_LEDGER,
    "voucher_act": AMOUNT_TYPE,
    "voucher_red": AMOUNT_TYPE,
    "voucher_cumsum": AMOUNT_TYPE,
    "delta_a": "int",
    "delta_p": "int",
    "p_v_red": "boolean",
    "p_v_miss": "boolean",
    "p_v_empty": "boolean",
    "p_discount": "boolean",
}

MEMBER_CODES = {"member": "bigint", "ordinal": "bigint", "code": "string"}

NEW_ENTRIES = {
    "entry_id": "bigint",
    "posted_at": "timestamp_ntz",
    "member": "string",
    **POSTING,
}

CORRECTIONS = {
    "correction_id": "bigint",
    "seq": "bigint",
    "field_name": "string",
    "new_value": "string",
    "reason": "string",
}

CARD_SWAPS = {
    "swap_id": "bigint",
    "old_member": "bigint",
    "new_member": "bigint",
    "swap_date": "date",
}

# The tables in a data directory, each stored as `<name>.parquet`.
TABLES = {
    "raw_ledger": RAW_LEDGER,
    "member_codes": MEMBER_CODES,
    "card_swaps": CARD_SWAPS,
    "coded_ledger": CODED_LEDGER,
    "new_entries": NEW_ENTRIES,
    "corrections": CORRECTIONS,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string accepted by Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
