"""Row filters and label recoding. None shuffles, and filters are pushed down to the Parquet scan."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.functions.postings import (
    DEVICE_RENAMES,
    RETURN,
    has_date_and_value,
    is_purchase,
)


def select_transactions(
    ledger: DataFrame,
    column: str,
    value: Any,
    output_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return rows where `column` equals `value` (null-safe), optionally selecting `output_columns`."""
    return ledger.where(col(column).eqNullSafe(value)).select(
        *(output_columns or ledger.columns)
    )


def exclude_trx_types(
    ledger: DataFrame, labels: Iterable[str] = (RETURN,)
) -> DataFrame:
    """Filter out the given transaction types. Rows with a null type are kept."""
    for label in labels:
        ledger = ledger.where(~col("trx_type").eqNullSafe(label))
    return ledger


def recode_devices(
    ledger: DataFrame, renames: Mapping[str, str] = DEVICE_RENAMES
) -> DataFrame:
    """Rename devices by exact match, leaving all other values unchanged."""
    return ledger.replace(dict(renames), subset=["device"])


def filter_purchases(ledger: DataFrame) -> DataFrame:
    """Return purchases that have a date and a value, including negative values and duplicates."""
    return ledger.where(is_purchase() & has_date_and_value())


def preview_rows(ledger: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` rows by `seq`, using a per-partition top-N instead of a full sort."""
    return ledger.orderBy("seq").limit(limit)
