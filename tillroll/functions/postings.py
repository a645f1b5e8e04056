"""Column expressions that classify ledger postings and compute their effect on voucher credit.

Labels are matched exactly, including case and whitespace. The predicates never return null, so
they can be negated safely.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tillroll.functions.money import zero_amount

# Transaction types. Their alphabetical order is also their sort order within a business day.
ACTIVATION = "Activation"
PURCHASE = "Purchase"
REDEMPTION = "Redemption"
RETURN = "Return"

# Device labels. Cleaning renames two of the labels reported by the point-of-sale system.
PAYMENT = "Payment"
LOYALTY = "Loyalty"
FINANCIAL_VOUCHER = "Financial Voucher"
LOYALTY_VOUCHER = "Loyalty Voucher"
DEVICE_RENAMES = {LOYALTY: PAYMENT, FINANCIAL_VOUCHER: LOYALTY_VOUCHER}


def is_activation() -> Column:
    """Return whether the row is a voucher activation."""
    return col("trx_type").eqNullSafe(ACTIVATION)


def is_purchase() -> Column:
    """Return whether the row is a purchase."""
    return col("trx_type").eqNullSafe(PURCHASE)


def is_redemption() -> Column:
    """Return whether the row is a redemption of voucher credit."""
    return col("trx_type").eqNullSafe(REDEMPTION)


def is_return() -> Column:
    """Return whether the row is a product return."""
    return col("trx_type").eqNullSafe(RETURN)


def has_date_and_value() -> Column:
    """Return whether the row has a non-null date and value."""
    return col("date").isNotNull() & col("value").isNotNull()


def is_complete() -> Column:
    """Return whether the row has the fields required for a timeline: date, type and value."""
    return has_date_and_value() & col("trx_type").isNotNull()


def credit_movement() -> Column:
    """Return the signed change in voucher credit, based on device rather than transaction type."""
    return coalesce(when(col("device") == LOYALTY_VOUCHER, col("value")), zero_amount())


def credit_inflow() -> Column:
    """Return the credit movement if it is positive, otherwise 0."""
    return greatest(credit_movement(), zero_amount())


def credit_outflow() -> Column:
    """Return the credit movement if it is negative, otherwise 0. The sign is preserved."""
    return least(credit_movement(), zero_amount())
