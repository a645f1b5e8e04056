"""Generalize postings for k-anonymity and apply data retention to inactive accounts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_sub,
    explode,
    floor,
    isnull,
    lit,
)

from tillroll.functions.money import AMOUNT_TYPE
from tillroll.functions.periods import month_start
from tillroll.functions.postings import has_date_and_value
from tillroll.operators.components import connected_components
from tillroll.operators.skew import spread_join
from tillroll.sources.scratch import materialize

_POSTING = ("date", "trx_type", "device", "value")
RELEASED_AS = (*_POSTING, "level")

# The columns that hold card numbers, by table.
CARD_COLUMNS = {
    "raw_ledger": ("member",),
    "member_codes": ("member",),
    "card_swaps": ("old_member", "new_member"),
}


def coarsen_until_shared(ledger: DataFrame, min_members: int) -> DataFrame:
    """Generalize each posting to the first `level` at which at least `min_members` members share it.

    Level 0 is unchanged, level 1 rounds the value down to tens, and level 2 also truncates the date
    to the month. Each level counts only postings not yet released. Those remaining after the last
    level, or without a date or value, are suppressed. `seq` and `discount` are dropped because they
    would allow re-identification.
    """
    # Amounts that overflow their type when rounded down become null and are also suppressed.
    rounded_value = floor("value", lit(-1)).try_cast(AMOUNT_TYPE)
    remaining_df = ledger.select("seq", "member", *_POSTING)
    released_dfs = []
    for level, generalized_columns in enumerate(
        [{}, {"value": rounded_value}, {"date": month_start()}]
    ):
        remaining_df = remaining_df.withColumns(
            {**generalized_columns, "level": lit(level)}
        ).where(has_date_and_value())
        eligible_groups_df = _count_members_by_posting(remaining_df).where(
            col("members") >= min_members
        )
        joined_df = materialize(
            spread_join(
                remaining_df, materialize(eligible_groups_df), RELEASED_AS, "left"
            )
        )
        released_dfs.append(
            joined_df.dropna(subset="members").select("member", *RELEASED_AS)
        )
        remaining_df = joined_df.where(isnull("members")).drop("members")
    return reduce(DataFrame.union, released_dfs)


def find_small_groups(released: DataFrame, min_members: int) -> DataFrame:
    """Return the groups of released postings with fewer than `min_members` distinct members."""
    return _count_members_by_posting(released).where(col("members") < min_members)


def _count_members_by_posting(df: DataFrame) -> DataFrame:
    return df.groupBy(*RELEASED_AS).agg(count_distinct("member").alias("members"))


def drop_inactive_accounts(
    tables: Mapping[str, DataFrame], retention_days: int
) -> dict[str, DataFrame]:
    """Remove rows that reference an inactive account's cards from each table in `CARD_COLUMNS`.

    Swaps link cards into accounts. An account is active if a posting or swap of any of its cards is
    dated less than `retention_days` before the ledger's last date. If the ledger has no dates, all
    accounts are active. Rows without a card number are kept.
    """
    raw_df = tables["raw_ledger"]
    swaps_df = tables["card_swaps"]
    card_activity_df = (
        raw_df.select(col("member").alias("node"), "date")
        .union(
            swaps_df.select(explode(array(*CARD_COLUMNS["card_swaps"])), "swap_date")
        )
        .union(tables["member_codes"].select("member", lit(None)))
    )
    cards_df = materialize(
        card_activity_df.dropna(subset="node")
        .groupBy("node")
        .agg(F.max("date").alias("date"))
        .join(
            connected_components(swaps_df, *CARD_COLUMNS["card_swaps"]), "node", "left"
        )
        .withColumn("group", coalesce("group", "node"))
    )
    cutoff = raw_df.agg(date_sub(F.max("date"), retention_days)).scalar()
    accounts_df = (
        cards_df.groupBy("group")
        .agg(F.max("date").alias("last"))
        .withColumn("cutoff", cutoff)
    )
    inactive_accounts_df = accounts_df.where(
        "cutoff is not null and (last is null or last <= cutoff)"
    )
    inactive_cards_df = spread_join(
        cards_df, inactive_accounts_df, ["group"], "left_semi", spread_by="node"
    )
    cards_to_drop_df = materialize(inactive_cards_df.select("node"))

    def drop_inactive_rows(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        # Both cards in a swap belong to the same account, so either works as the join key.
        keyed_df = df.withColumn("node", coalesce(*columns))
        return spread_join(
            keyed_df, cards_to_drop_df, ["node"], "left_anti", df.columns[0]
        ).drop("node")

    return {
        name: drop_inactive_rows(tables[name], columns)
        for name, columns in CARD_COLUMNS.items()
    }
