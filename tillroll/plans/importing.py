"""Import ledgers exported by other tools into the schema that the jobs expect."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillroll.plans.jobs import JobResult, finish_job, validate_disjoint_paths
from tillroll.sources.exports import scan_ledger
from tillroll.sources.schemas import CODED_LEDGER, RAW_LEDGER, UNKEYED_LEDGER
from tillroll.sources.scratch import discarding_intermediates
from tillroll.sources.tables import write_table


@discarding_intermediates()
def import_ledger(
    spark: SparkSession, exports_path: str, ledger_path: str
) -> JobResult:
    """Convert Parquet files without a row key, such as pandas exports, into a ledger.

    `seq` is assigned from row order, timestamps are truncated to dates and floating-point amounts
    are rounded to the nearest cent. A numeric `member` column produces a raw ledger; a string
    column produces a coded ledger.
    """
    validate_disjoint_paths(spark, [ledger_path], [exports_path])
    source_types = dict(spark.read.parquet(exports_path).dtypes)
    read_schema = {
        name: source_types.get(name, dtype) for name, dtype in UNKEYED_LEDGER.items()
    }
    source_df = scan_ledger(spark, exports_path, read_schema, key="seq")
    target_schema = CODED_LEDGER if read_schema["member"] == "string" else RAW_LEDGER
    ledger_df = write_table(
        source_df.select(
            *(col(name).cast(dtype) for name, dtype in target_schema.items())
        ),
        ledger_path,
    )
    return finish_job("import_ledger", ledger_df, rows_out=ledger_df.count())
