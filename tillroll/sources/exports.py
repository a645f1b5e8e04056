"""Read ledger files exported by the tills, which have no row key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    replace,
    url_decode,
)

from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import spread_join
from tillroll.sources.schemas import UNKEYED_LEDGER, Schema
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_table

# Spark reads nanosecond timestamps as longs.
_NANOS_PER_DAY = 86_400 * 10**9


def scan_ledger(
    spark: SparkSession,
    path: str,
    schema: Schema = UNKEYED_LEDGER,
    key: str = "position",
) -> DataFrame:
    """Read a folder of exports, truncate `date` to the day and add a surrogate key named `key`.

    Keys are consecutive from 0, ordered by file path and then by row index within the file. They
    depend only on the files, so they are deterministic regardless of how Spark splits the input.
    """
    df = read_table(spark, path, schema).select(
        "*", "_metadata.file_path", "_metadata.row_index"
    )
    return (
        spread_join(df, _compute_file_offsets(df), ["file_path"], spread_by="row_index")
        .withColumn("date", _business_day(schema["date"]))
        .select((col("first_position") + col("row_index")).alias(key), *schema)
    )


def _business_day(stored_type: str) -> Column:
    if stored_type == "bigint":
        return date_from_unix_date(
            floor(col("date").cast("decimal(20,0)") / _NANOS_PER_DAY)
        )
    return col("date").cast("date")


def _compute_file_offsets(df: DataFrame) -> DataFrame:
    # Spark reports percent-encoded paths, which would sort differently from the actual file names.
    decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    row_counts_df = materialize(
        df.groupBy("file_path").count().withColumn("name", decoded_path)
    )
    files = OrderedGroups.of(row_counts_df, keys=[], order=["name"])
    offsets = files.with_columns(
        first_position=files.running_sum("count") - col("count")
    )
    return materialize(offsets.rows.select("file_path", "first_position"))
