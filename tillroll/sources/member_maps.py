"""Persisted mappings from card number to member code."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.batches import UpsertTable
from tillroll.sources.schemas import MEMBER_CODES
from tillroll.sources.tables import read_table


def member_map_table(spark: SparkSession, map_dir: str) -> UpsertTable:
    """Return the incrementally updated member map. `is_new` flags members added by the last run."""
    return UpsertTable(
        spark, map_dir, {**MEMBER_CODES, "is_new": "boolean"}, ["member"]
    )


def read_member_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a member map, falling back to a plain Parquet table."""
    map_table = member_map_table(spark, path)
    if map_table.has(0):
        return map_table.read().select(*MEMBER_CODES)
    return read_table(spark, path, MEMBER_CODES)
