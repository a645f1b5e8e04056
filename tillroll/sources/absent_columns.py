"""Detect columns that are missing from some of a table's Parquet files.

Spark infers a directory's schema from one file and reads columns missing from other files as null,
or as the column's default value if it has one. Each column is therefore given a sentinel default
near the limit of its type's range. A filter on the sentinels is pushed down to Parquet, so files
with all the columns are skipped using footer statistics and only invalid files are scanned.
"""

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import DataType, StructType

from tillroll.functions.money import AMOUNT_TYPE
from tillroll.sources.schemas import Schema, to_ddl

# Sentinel SQL literal for each data type. All of these types support Parquet predicate pushdown.
_SENTINELS = {
    "int": "-2147483629",
    "bigint": "-9223372036854775783L",
    "double": "-1.7E308D",
    AMOUNT_TYPE: "-9999999999999997.13BD",
    "date": "DATE '9999-11-23'",
    "string": "'\U0010ffff absent'",
}
_TYPE_MISMATCH = re.compile(
    r"PARQUET_COLUMN_DATA_TYPE_MISMATCH.* reading file (\S+)\. "
)


def with_sentinel_defaults(schema: Schema) -> StructType:
    """Return a read schema in which a missing column defaults to its type's sentinel, if any."""
    struct = DataType.fromDDL(to_ddl(schema))
    for field in struct:
        if sentinel := _SENTINELS.get(schema[field.name]):
            field.metadata = {"EXISTS_DEFAULT": sentinel}
    return struct


def build_sentinel_checks(schema: Schema) -> dict[str, Column]:
    """Return an equals-sentinel predicate for each column whose type has a sentinel."""
    sentinels = {
        name: _SENTINELS[dtype] for name, dtype in schema.items() if dtype in _SENTINELS
    }
    return {name: col(name) == expr(sentinel) for name, sentinel in sentinels.items()}


def find_suspect_files(spark: SparkSession, path: str, schema: Schema) -> Iterator[str]:
    """Yield the files that may be missing a declared column or store it with an incompatible type.

    Columns whose type has no sentinel are scanned to find files in which they are entirely null.
    """
    df = spark.read.schema(with_sentinel_defaults(schema)).parquet(path)
    file_col = col("_metadata.file_path").alias("file")
    checks = build_sentinel_checks(schema)
    suspects_df = df.where(reduce(or_, checks.values(), lit(False))).select(file_col)
    if unchecked_cols := [name for name in schema if name not in checks]:
        has_null_col = reduce(or_, (count(name) == 0 for name in unchecked_cols)).alias(
            "any_empty"
        )
        file_stats_df = df.groupBy(file_col).agg(has_null_col)
        suspects_df = suspects_df.union(file_stats_df.where("any_empty").select("file"))
    try:
        file_path = ""
        while (
            file_path := suspects_df.where(col("file") > file_path)
            .agg(F.min("file"))
            .first()[0]
        ):
            yield unquote(file_path)
    except (Py4JJavaError, PySparkException) as exc:
        if mismatch := _TYPE_MISMATCH.search(str(exc)):
            yield unquote(mismatch[1])
        raise
