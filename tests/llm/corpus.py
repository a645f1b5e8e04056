"""Synthetic words, texts and DataFrames for the corpus tests."""

import random
from collections.abc import Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

WORDS = ["".join(parts) for parts in product("bdfgklmnprst", "aeiou", "lmnrs", "aeiou")]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *"row digest version kept size node group rank arc order run count value line tokens".split(),
    *"length entropy label host_suffix _salt _slice _lookup_doc_id a.b".split(),
)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def words(
    rng: random.Random, count: int, vocabulary: Sequence[str] = WORDS
) -> list[str]:
    return rng.choices(vocabulary, k=count)


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def apply_random_edits(
    rng: random.Random, items: Sequence[str], num_edits: int, alphabet=WORDS
) -> list[str]:
    """Return a copy of `items` with `num_edits` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(num_edits):
        position = rng.randrange(len(items) + 1)
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + num_removed] = rng.choices(alphabet, k=num_added)
    return items
