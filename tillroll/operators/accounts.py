"""Resolve replaced card numbers into accounts using the swap graph's connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from tillroll.operators.components import connected_components
from tillroll.operators.skew import spread_join
from tillroll.sources.scratch import materialize


def link_swapped_cards(raw_ledger: DataFrame, swaps: DataFrame) -> DataFrame:
    """Map each card number in either table to its account ID, card count and row count.

    The account ID is the lowest linked card number. Swaps are treated as undirected and
    transitive, regardless of their date.
    """
    ledger_cards = raw_ledger.select("member", lit(1).alias("rows"))
    swapped_cards = swaps.select(explode(array("old_member", "new_member")), lit(0))
    cards = materialize(
        ledger_cards.union(swapped_cards)
        .where(col("member").isNotNull())
        .groupBy("member")
        .agg(F.sum("rows").alias("rows"))
        .join(
            _card_components(swaps).withColumnRenamed("card", "member"),
            "member",
            "left",
        )
        .withColumn("group", coalesce("group", "member"))
    )
    accounts = cards.groupBy("group").agg(
        F.min("member").alias("account"),
        count("*").alias("cards"),
        F.sum("rows").alias("account_rows"),
    )
    linked_cards = spread_join(cards, accounts, ["group"], spread_by="member")
    return linked_cards.select("member", "account", "cards", "account_rows")


def merge_swapped_cards(raw_ledger: DataFrame, swaps: DataFrame) -> DataFrame:
    """Replace each card number in the raw ledger with the lowest card number in its account.

    After cleaning and preparation, each customer has one timeline and one balance across all cards.
    """
    components = materialize(_card_components(swaps))
    account_ids = components.groupBy("group").agg(F.min("card").alias("account"))
    linked_cards = spread_join(components, account_ids, ["group"], spread_by="card")
    account_lookup = materialize(
        linked_cards.select(col("card").alias("member"), "account")
    )
    return (
        spread_join(raw_ledger, account_lookup, ["member"], "left")
        .withColumn("member", coalesce("account", "member"))
        .drop("account")
    )


def _card_components(swaps: DataFrame) -> DataFrame:
    """Map each linked `card` to `group`, the representative card of its connected component."""
    return connected_components(swaps, "old_member", "new_member").withColumnRenamed(
        "node", "card"
    )
