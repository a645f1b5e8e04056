"""Apply a user-defined Python rule to each member's ordered values.

A rule takes one member's values as a NumPy array and returns one result per value. Members stream
through Python in Arrow batches, thousands at a time, rather than in one round trip per member.

To split a hot key such as a shared card across tasks, pass `condense` with the rule: a function
that reduces a range of values to a short summary with the same effect on the rows outside that
range. For a running sum, that is just their total. Each slice of a hot member then runs the
unchanged rule on its own values, padded with the summaries of the preceding and following slices.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import fits_broadcast, null_safe_join
from tillroll.operators.timelines import TIMELINE_ORDER, order_with_nulls_last
from tillroll.sources.scratch import materialize

GroupTransform = Callable[[np.ndarray], Sequence]

_PART = "_part"
_SLICE_START = "_starts"
_SUMMARIES = "_digests"


def never_negative_balance(movements: np.ndarray) -> np.ndarray:
    """Return the running sum, offset so that its minimum is not negative. Usable as a `rule`."""
    running_sum = _exact_running_sum(movements)
    return running_sum - min(running_sum.min(), 0)


def dip_and_recovery(movements: np.ndarray) -> list:
    """Condense movements for `never_negative_balance` to two with the same running minimum and total."""
    running_sum = _exact_running_sum(movements)
    return [running_sum.min(), running_sum[-1] - running_sum.min()]


def _exact_running_sum(movements: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum, using Python integers where int64 could silently overflow."""
    is_overflow_safe = (
        movements.dtype != np.int64 or np.abs(movements).sum(dtype=float) < 2**62
    )
    return movements.cumsum(dtype=None if is_overflow_safe else object)


def grouped_transform(
    ledger: DataFrame,
    column: str,
    rule: GroupTransform,
    result_type: str,
    condense: GroupTransform | None = None,
) -> DataFrame:
    """Apply `rule` per member and return `seq`, `member`, `column` and `result` for every row.

    Values are passed in timeline order, with null dates and types last. Their dtype depends only on
    the column's schema: decimals arrive as `Decimal`, and integers and booleans as a typed array if
    the column is non-nullable, otherwise as Python objects with `None`.

    The job fails if the rule returns the wrong number of results, or if `condense` changes them,
    which is checked on the longest timeline of every batch. Without `condense` a rule needs all of
    a member's values at once, so they must fit in one task.
    """
    build_groups = OrderedGroups.of if condense else OrderedGroups.whole
    input_columns = dict.fromkeys(["member", *TIMELINE_ORDER, column])
    timelines = build_groups(
        ledger.select(*input_columns), ["member"], order_with_nulls_last()
    )
    sorted_df = _sort_and_mark_slices(timelines)
    output_columns = list(dict.fromkeys(["seq", "member", column]))
    template_df = sorted_df.select(
        *output_columns, lit(None).cast(result_type).alias("result")
    )
    arrow_type = to_arrow_type(template_df.schema["result"].dataType)
    split_slices = partial(
        _values_by_slice, column=column, nullable=ledger.schema[column].nullable
    )
    if timelines.is_sliced:
        sorted_df = _attach_summaries(
            sorted_df, _digests(timelines.hot_groups(), column, split_slices, condense)
        )

    def apply_rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_slices(batches):
            slice_ids = table[_PART].fill_null(-1).to_numpy()
            slices = split_slices(table)
            results = []
            for start, values in slices.items():
                if slice_ids[start] < 0:
                    results.append(_apply_and_validate(rule, values))
                else:
                    summaries = table[_SUMMARIES][start].as_py()
                    results.append(
                        _apply_with_summaries(rule, values, slice_ids[start], summaries)
                    )
            if condense:
                _validate_condense(rule, condense, max(slices.values(), key=len))
            result_array = _concat_results(results, arrow_type)
            yield from table.select(output_columns).append_column(
                "result", result_array
            ).to_batches()

    sort_only_columns = (name for name in input_columns if name not in output_columns)
    return sorted_df.drop(*sort_only_columns).mapInArrow(apply_rule, template_df.schema)


def _sort_and_mark_slices(timelines: OrderedGroups) -> DataFrame:
    marker_columns = {
        _PART: timelines.slice_number(),
        _SLICE_START: timelines.starts_slice(),
    }
    return timelines.with_columns(**marker_columns).sorted_rows()


def _digests(
    hot: OrderedGroups, column: str, split_slices: Callable, condense: GroupTransform
) -> DataFrame:
    """Return one row per hot member with the condensed values of all their slices."""
    sorted_df = _sort_and_mark_slices(hot).select("member", column, _PART, _SLICE_START)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_slices(batches):
            summaries = [
                list(condense(values)) for values in split_slices(table).values()
            ]
            slice_keys = table.filter(table[_SLICE_START]).select(["member", _PART])
            summary_array = pa.array(summaries, pa.list_(table[column].type))
            yield from slice_keys.append_column("values", summary_array).to_batches()

    dtypes = dict(sorted_df.dtypes)
    schema = f"member {dtypes['member']}, {_PART} int, values array<{dtypes[column]}>"
    return materialize(
        sorted_df.mapInArrow(summarize_batches, schema)
        .groupBy("member")
        .agg(sort_array(collect_list(struct(_PART, "values"))).alias(_SUMMARIES))
    )


def _attach_summaries(df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Join each hot member's summaries to the first row of each of their slices."""
    lookup_df = summaries_df.withColumn(_SLICE_START, lit(True))
    if fits_broadcast(summaries_df):
        joined_df = null_safe_join(
            df, broadcast(lookup_df), ["member", _SLICE_START], "left"
        )
    else:
        per_slice_df = lookup_df.withColumn(_PART, explode(col(_SUMMARIES)[_PART]))
        first_rows_df = null_safe_join(
            df.where(_SLICE_START),
            per_slice_df,
            ["member", _PART, _SLICE_START],
            "left",
        )
        joined_df = (
            first_rows_df.unionByName(
                df.where(~col(_SLICE_START)), allowMissingColumns=True
            )
            .repartition("member", _PART)
            .sortWithinPartitions("member", _PART, *order_with_nulls_last())
        )
    # Spark converts long runs of null arrays to Arrow far more slowly than empty ones.
    return joined_df.withColumn(_SUMMARIES, coalesce(_SUMMARIES, array()))


def _align_batches_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no slice spans a table boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch[_SLICE_START].to_numpy(zero_copy_only=False))
        if len(starts):
            complete_slices = pa.Table.from_batches(
                [*pending, batch.slice(0, starts[-1])]
            )
            if complete_slices.num_rows:
                yield complete_slices
            pending, batch = [], batch.slice(starts[-1])
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _values_by_slice(
    table: pa.Table, column: str, nullable: bool
) -> dict[int, np.ndarray]:
    starts = np.flatnonzero(table[_SLICE_START].to_numpy()).tolist()
    values = _to_numpy(table[column].combine_chunks(), nullable)
    return {start: values[start:end] for start, end in pairwise([*starts, len(values)])}


def _to_numpy(values: pa.Array, nullable: bool) -> np.ndarray:
    if pa.types.is_decimal(values.type):
        # Constructing a `Decimal` is slow and amounts repeat, so convert each distinct value once.
        encoded = values.dictionary_encode(null_encoding="encode")
        return encoded.dictionary.to_numpy(zero_copy_only=False)[
            encoded.indices.to_numpy()
        ]
    if nullable and (
        pa.types.is_integer(values.type) or pa.types.is_boolean(values.type)
    ):
        # Arrow's choice of dtype would depend on whether the batch happens to contain a null.
        return np.array(values.to_pylist(), object)
    return values.to_numpy(zero_copy_only=False)


def _concat_results(results: list[Sequence], arrow_type: pa.DataType) -> pa.Array:
    """Concatenate the results into one Arrow array, using NumPy if all are int64 or all float64."""
    dtypes = {getattr(result, "dtype", None) for result in results}
    if dtypes in ({np.dtype(np.int64)}, {np.dtype(np.float64)}):
        return pa.array(np.concatenate(results)).cast(arrow_type)
    python_results = (
        result.tolist() if isinstance(result, np.ndarray) else result
        for result in results
    )
    return pa.array(list(chain.from_iterable(python_results)), arrow_type)


def _apply_and_validate(rule: GroupTransform, values: np.ndarray) -> Sequence:
    results = rule(values)
    if len(results) != len(values):
        raise ValueError(
            f"the rule returned {len(results)} results for {len(values)} values"
        )
    return results


def _apply_with_context(
    rule: GroupTransform, before: Sequence, values: np.ndarray, after: Sequence
) -> Sequence:
    padded = np.concatenate(
        [np.array(before, values.dtype), values, np.array(after, values.dtype)]
    )
    return _apply_and_validate(rule, padded)[len(before) : len(before) + len(values)]


def _apply_with_summaries(
    rule: GroupTransform, values: np.ndarray, slice_id: int, summaries: list[dict]
) -> Sequence:
    before = [
        value
        for summary in summaries
        if summary[_PART] < slice_id
        for value in summary["values"]
    ]
    after = [
        value
        for summary in summaries
        if summary[_PART] > slice_id
        for value in summary["values"]
    ]
    return _apply_with_context(rule, before, values, after)


def _validate_condense(
    rule: GroupTransform, condense: GroupTransform, values: np.ndarray
) -> None:
    """Raise if condensing the first and last thirds of the values changes the middle third's results."""
    if len(values) < 3:
        return
    before, middle, after = np.array_split(values, 3)
    full_results = np.asarray(_apply_with_context(rule, before, middle, after))
    condensed_results = np.asarray(
        _apply_with_context(rule, condense(before), middle, condense(after))
    )
    mismatch_mask = full_results != condensed_results
    for expected, actual in zip(
        full_results[mismatch_mask].tolist(), condensed_results[mismatch_mask].tolist()
    ):
        is_close = isinstance(expected, float) and np.isclose(
            expected, actual, equal_nan=True
        )
        if expected != actual and not is_close:
            raise ValueError(
                f"`condense` does not fit the rule: it turns {expected} into {actual}"
            )
