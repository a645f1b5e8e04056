"""Read and write Parquet tables, validating reads against a declared schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tillroll.errors import SchemaMismatchError
from tillroll.sources.absent_columns import find_suspect_files
from tillroll.sources.folders import Folder
from tillroll.sources.schemas import TABLES, Schema

# Spark writes this file last, so its presence means the table is complete.
SUCCESS_MARKER = "_SUCCESS"


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the declared columns of a Parquet file or folder, dropping any others.

    Spark would read a missing column as all nulls, so the stored schema is validated first. For a
    multi-file folder, this runs a Spark job over the file footers. Raises `SchemaMismatchError` if
    any file is missing a declared column or stores it with an incompatible type.
    """
    df = _read_with_schema_check(spark, path, schema)
    if len(df._jdf.inputFiles()) > 1:
        for file_path in find_suspect_files(spark, path, schema):
            _read_with_schema_check(spark, file_path, schema)
    return df.select(*schema)


def _read_with_schema_check(
    spark: SparkSession, path: str, schema: Schema
) -> DataFrame:
    """Read a table and validate the schema that Spark infers from one of its files."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"'{name}' is {actual_types[name]}, not {expected}"
            if name in actual_types
            else f"'{name}' is missing"
        )
        for name, expected in schema.items()
        if actual_types.get(name) != expected
    ]
    if errors:
        raise SchemaMismatchError(
            f"{min(df.inputFiles(), default=path)}: {'; '.join(errors)}"
        )
    return df


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet, overwriting previous output, and return the table read back.

    Overwrite mode clears the whole folder, so raise `ValueError` if it contains any other data.
    """
    output_pattern = f"{partition_by}=*" if partition_by else "part-*"
    if Folder(rows.sparkSession, path).holds_other_data_than(output_pattern):
        raise ValueError(
            f"{path} holds more than an earlier output and will not be replaced"
        )
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
    writer.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer prunes from any plan."""
    columns = [
        lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    ]
    return spark.range(1).select(*columns).limit(0)


def create_dimension_table(
    spark: SparkSession, column: str, values: Iterable
) -> DataFrame:
    """Create a one-column table of values that a report must show even if no ledger row matches."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from a data directory using its declared schema."""
    return read_table(spark, table_path(data_dir, name), TABLES[name])
