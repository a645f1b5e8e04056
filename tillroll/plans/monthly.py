"""A ledger partitioned by month, with incremental merges of new postings.

The layout is `month=2024-03/load=<id>/`. A merge adds a load partition to each month that receives
rows and never rewrites existing files. Dynamic partition overwrite uses a separate staging
directory for each write, so files left by an interrupted run cannot leak into a later one.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tillroll.functions.money import total
from tillroll.functions.periods import month_label
from tillroll.operators.edits import filter_new_entries
from tillroll.plans.jobs import JobResult, finish_job, validate_disjoint_paths
from tillroll.sources.folders import Folder
from tillroll.sources.schemas import CODED_LEDGER, NEW_ENTRIES, to_ddl
from tillroll.sources.tables import read_table

# Ledger rows are keyed by `seq` and merged entries by `entry_id`; the other key is null.
MONTHLY_LEDGER = {**CODED_LEDGER, **NEW_ENTRIES, "month": "string", "load": "string"}
UNDATED_MONTH = "unknown"

_INITIAL_LOAD = "ledger"
_INITIAL_LOAD_MARKER = "_filled.json"


def read_monthly_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the monthly ledger. Filtering on `month` enables partition pruning."""
    return spark.read.schema(to_ddl(MONTHLY_LEDGER)).parquet(store_dir)


def merge_entries_by_month(
    spark: SparkSession, ledger_path: str, entries_path: str, store_dir: str
) -> JobResult:
    """Merge each entry once into the month of its business day and return monthly totals.

    The ledger at `ledger_path` is only used for the initial load. Entries already in the store are
    skipped, so the merge is idempotent, even after an interrupted run.
    """
    validate_disjoint_paths(spark, [store_dir], [ledger_path, entries_path])
    store = Folder(spark, store_dir)
    if store.read_note(_INITIAL_LOAD_MARKER) is None:
        # The ledger is already roughly ordered by date, so it is written without a shuffle.
        ledger_df = read_table(spark, ledger_path, CODED_LEDGER)
        _write_load(_with_month(ledger_df), store_dir, _INITIAL_LOAD)
        store.write_note(_INITIAL_LOAD_MARKER, {"from": ledger_path})

    entries_df = _with_month(read_table(spark, entries_path, NEW_ENTRIES))
    months = sorted(
        month for (month,) in entries_df.select("month").distinct().collect()
    )
    existing_entries_df = read_monthly_ledger(spark, store_dir).where(
        col("month").isin(months) & (col("load") != _INITIAL_LOAD)
    )
    new_entries_df = filter_new_entries(entries_df, existing_entries_df)
    # Range partitioning spreads a large month across tasks and keeps a small month in one file.
    _write_load(
        new_entries_df.repartitionByRange("month", "entry_id"),
        store_dir,
        uuid.uuid4().hex,
    )

    totals_df = (
        read_monthly_ledger(spark, store_dir)
        .groupBy("month")
        .agg(
            count("*").alias("row_count"),
            count("entry_id").alias("added_rows"),
            count_distinct("member").alias("members"),
            total("value").alias("value_total"),
        )
    )
    return finish_job("merge_entries_by_month", totals_df, months_delivered=months)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", coalesce(month_label(), lit(UNDATED_MONTH)))


def _write_load(df: DataFrame, store_dir: str, load_id: str) -> None:
    writer = df.withColumn("load", lit(load_id)).write.partitionBy("month", "load")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        store_dir
    )
