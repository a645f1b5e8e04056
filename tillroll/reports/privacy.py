"""Re-identification risk assessment for sharing a pseudonymized ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillroll.functions.periods import month_start
from tillroll.operators.selection import filter_purchases
from tillroll.sources.tables import create_dimension_table


def _quasi_identifiers() -> dict[str, tuple[Column, Column]]:
    """Map each quasi-identifier to the parts of a purchase's date and value that it reveals."""
    null_col = lit(None)
    return {
        "date": (col("date"), null_col),
        "value": (null_col, col("value")),
        "month_value": (month_start(), col("value")),
        "date_value": (col("date"), col("value")),
    }


def reidentification_risk(ledger: DataFrame) -> DataFrame:
    """Measure how often the date or value of a single purchase uniquely identifies its member.

    Purchases with the same quasi-identifier values form an equivalence class. A member is exposed
    if all purchases in a class belong to them.
    """
    purchases_df = filter_purchases(ledger)
    identifier_structs = [
        struct(lit(name).alias("known"), date.alias("date"), value.alias("value"))
        for name, (date, value) in _quasi_identifiers().items()
    ]
    # A class has one member if its min and max member codes match. Both roll up from finer groups.
    sole_member = when(F.min("lowest") == F.max("highest"), F.min("lowest"))
    equivalence_classes_df = (
        purchases_df.groupBy("date", "value")
        .agg(
            count("*").alias("purchases"),
            F.min("member").alias("lowest"),
            F.max("member").alias("highest"),
        )
        .select("purchases", "lowest", "highest", inline(array(*identifier_structs)))
        .groupBy("known", "date", "value")
        .agg(F.sum("purchases").alias("purchases"), sole_member.alias("exposed"))
    )
    metrics_df = equivalence_classes_df.groupBy("known").agg(
        count("*").alias("group_count"),
        F.sum(when(col("exposed").isNotNull(), col("purchases"))).alias(
            "exposed_purchases"
        ),
        count_distinct("exposed").alias("exposed_members"),
    )
    member_count = purchases_df.agg(count_distinct("member")).scalar()
    return (
        create_dimension_table(ledger.sparkSession, "known", _quasi_identifiers())
        .join(metrics_df, "known", "left")
        .fillna(0)
        .withColumn("exposed_share", try_divide("exposed_members", member_count))
    )
