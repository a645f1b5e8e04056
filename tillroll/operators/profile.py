"""Data profiling for a ledger: size, date range, completeness and label frequencies."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

LABEL_COLUMNS = ("trx_type", "device")


def size_and_period(ledger: DataFrame) -> DataFrame:
    """Return one row with the row count, exact count of distinct non-null members and date range."""
    return ledger.agg(
        count("*").alias("row_count"),
        count_distinct("member").alias("members"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def ledger_size(ledger: DataFrame) -> DataFrame:
    """Return one row with `row_count` and `members`."""
    return size_and_period(ledger).select("row_count", "members")


def observation_period(ledger: DataFrame) -> DataFrame:
    """Return one row with `first_date` and `last_date`."""
    return size_and_period(ledger).select("first_date", "last_date")


def value_counts(table: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Count the occurrences of each value in each column, including nulls and empty strings."""
    total_rows = table.agg(count("*")).scalar()
    return (
        table.select(*(col(column).cast("string") for column in columns))
        .unpivot([], list(columns), "column_name", "level")
        .groupBy("column_name", "level")
        .agg(count("*").alias("row_count"))
        .withColumn("share", col("row_count") / total_rows)
    )


def column_profile(table: DataFrame) -> DataFrame:
    """Compute each column's position, data type, and non-null and null counts in a single pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count(name).alias("non_null_count"),
            (count("*") - count(name)).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(table.dtypes)
    ]
    return table.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def profile_tables(
    tables: Mapping[str, DataFrame], profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `profiler` to each table and union the results, labeled by `table_name`."""
    profile_dfs = (
        profiler(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profile_dfs)
