"""Privacy jobs that publish a generalized ledger for sharing and enforce data retention."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.concurrency import run_concurrently
from tillroll.errors import require_no_violations
from tillroll.operators import privacy
from tillroll.plans.jobs import (
    JobResult,
    finish_job,
    validate_disjoint_paths,
    count_by_value,
)
from tillroll.sources.folders import Folder
from tillroll.sources.schemas import CODED_LEDGER, TABLES
from tillroll.sources.scratch import discarding_intermediates
from tillroll.sources.tables import (
    empty_table,
    load,
    read_table,
    table_path,
    write_table,
)

_FILLED_NOTE = "_filled.json"
_STAGED_NOTE = "_staged.json"


@discarding_intermediates()
def publish_shareable_ledger(
    spark: SparkSession, clean_path: str, shared_path: str, min_members: int = 5
) -> JobResult:
    """Write a copy of a clean ledger in which every posting matches at least `min_members` members.

    Amounts and then dates are generalized until each posting is k-anonymous, and postings that
    still fall short are suppressed. A failed check leaves existing output untouched. A combination
    of several postings can still re-identify a member.
    """
    validate_disjoint_paths(spark, [shared_path], [clean_path])
    ledger_df = read_table(spark, clean_path, CODED_LEDGER)
    generalized_df = privacy.coarsen_until_shared(ledger_df, min_members)
    require_no_violations(
        every_group_is_shared=privacy.find_small_groups(
            generalized_df, min_members
        ).count()
    )
    # Sort the output, because arrival order would leak the original dates.
    shared_df = write_table(
        generalized_df.orderBy(*privacy.RELEASED_AS, "member"), shared_path
    )
    counts_by_level = dict(sorted(count_by_value(shared_df, "level").items()))
    suppressed_count = ledger_df.count() - sum(counts_by_level.values())
    return finish_job(
        "publish_shareable_ledger",
        shared_df,
        released=counts_by_level,
        withheld=suppressed_count,
    )


@discarding_intermediates()
def erase_inactive_accounts(
    spark: SparkSession, data_dir: str, store_dir: str, retention_days: int = 365
) -> JobResult:
    """Delete inactive customers and all their cards from the raw ledger, member map and card swaps.

    The three tables are maintained in `store_dir`; `data_dir` is only used for the initial load.
    Retained rows are fully staged before any table is overwritten, so a restart completes the
    deletion without losing them. Afterwards no file in the store contains an erased card number.
    The result has the `table_name` and `row_key` of every remaining row.
    """
    table_names = list(privacy.CARD_COLUMNS)
    validate_disjoint_paths(
        spark, [store_dir], [table_path(data_dir, name) for name in table_names]
    )
    store = Folder(spark, store_dir)
    staging_dir = f"{store_dir}/staged"

    def read_tables(base_dir: str) -> dict[str, DataFrame]:
        return {name: load(spark, base_dir, name) for name in table_names}

    def write_tables(
        tables: dict[str, DataFrame], base_dir: str
    ) -> dict[str, DataFrame]:
        write_tasks = (
            partial(write_table, tables[name], table_path(base_dir, name))
            for name in table_names
        )
        return dict(zip(table_names, run_concurrently(spark, *write_tasks)))

    if store.read_note(_FILLED_NOTE) is None:
        write_tables(read_tables(data_dir), store_dir)
        store.write_note(_FILLED_NOTE, {"from": data_dir})
    if store.read_note(_STAGED_NOTE) == {"staged": True}:
        staged_tables = read_tables(staging_dir)
    else:
        retained_tables = privacy.drop_inactive_accounts(
            read_tables(store_dir), retention_days
        )
        staged_tables = write_tables(retained_tables, staging_dir)
        store.write_note(_STAGED_NOTE, {"staged": True})
    stored_tables = write_tables(staged_tables, store_dir)
    store.write_note(_STAGED_NOTE, {"staged": False})
    write_tables(
        {name: empty_table(spark, TABLES[name]) for name in table_names}, staging_dir
    )

    row_keys_df = reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("table_name"), df[0].alias("row_key"))
            for name, df in stored_tables.items()
        ),
    )
    return finish_job(
        "erase_inactive_accounts",
        row_keys_df,
        rows_left=count_by_value(row_keys_df, "table_name"),
    )
