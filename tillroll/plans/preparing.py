"""Feature job that builds the prepared ledger from a clean ledger."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import count_if

from tillroll.functions.discounts import DEFAULT_THRESHOLD
from tillroll.functions.postings import is_complete
from tillroll.operators.features import BalanceRule, prepare_features
from tillroll.operators.skew import count_key_sizes
from tillroll.plans.jobs import JobResult, finish_job, validate_disjoint_paths
from tillroll.sources.schemas import CODED_LEDGER
from tillroll.sources.scratch import discarding_intermediates
from tillroll.sources.tables import read_table, write_table


@discarding_intermediates()
def prepare_ledger(
    spark: SparkSession,
    clean_path: str,
    prepared_path: str,
    threshold: float = DEFAULT_THRESHOLD,
    rule: BalanceRule = BalanceRule.RUNNING_MIN,
) -> JobResult:
    """Compute and write voucher balances, days between events, and voucher and discount flags.

    Each member's rows are stored in timeline order. Rows with a null date, type or value cannot be
    placed in a timeline, so they are excluded and counted in the report.
    """
    validate_disjoint_paths(spark, [prepared_path], [clean_path])
    ledger_df = read_table(spark, clean_path, CODED_LEDGER)
    key_sizes, member_count, incomplete_count = count_key_sizes(
        ledger_df, "member", count_if(~is_complete())
    )
    prepared_df = write_table(
        prepare_features(ledger_df, threshold, rule, key_sizes), prepared_path
    )
    counts = {
        "rows_in": key_sizes.rows,
        "members": member_count,
        "ignored_for_nulls": incomplete_count,
    }
    return finish_job(
        "prepare_ledger", prepared_df, **counts, rows_out=prepared_df.count()
    )
