"""Raw ledger validation rules that downstream jobs rely on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, greatest, isnull, when

from tillroll.functions.postings import (
    ACTIVATION,
    FINANCIAL_VOUCHER,
    LOYALTY,
    PAYMENT,
    PURCHASE,
    REDEMPTION,
    RETURN,
    is_activation,
    is_purchase,
    is_redemption,
)
from tillroll.sources.schemas import RAW_LEDGER


def _rule_violations() -> dict[str, Column]:
    """Map each problem name to a predicate that is true for rows violating the rule.

    A predicate that evaluates to null because of a null field does not count as a violation.
    """
    trx_type = col("trx_type")
    device = col("device")
    value = col("value")
    purchase_mismatch = is_purchase() & (device == FINANCIAL_VOUCHER)
    voucher_mismatch = (is_activation() | is_redemption()) & device.isin(
        PAYMENT, LOYALTY
    )
    return {
        "missing_value": greatest(*(isnull(column) for column in RAW_LEDGER)),
        "unknown_type": ~trx_type.isin(ACTIVATION, PURCHASE, REDEMPTION, RETURN),
        "unknown_device": ~device.isin(PAYMENT, LOYALTY, FINANCIAL_VOUCHER),
        "device_mismatch": purchase_mismatch | voucher_mismatch,
        "wrong_sign": (is_activation() & (value <= 0))
        | (is_redemption() & (value >= 0)),
    }


def with_validation_problems(raw_df: DataFrame) -> DataFrame:
    """Add `problems`, an array naming the rules each row violates (empty for valid rows)."""
    problems = [
        when(violated, name).otherwise("")
        for name, violated in _rule_violations().items()
    ]
    return raw_df.withColumn("problems", array_remove(array(*problems), ""))
