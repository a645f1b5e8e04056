r"""Render conversations as training text that is verified to parse back to the original turns.

In the grammar below, roles and texts never contain `### ` or `</turn>`, and roles never `: `:

    conversation := turn*
    turn         := "### " role ": " text "</turn>" newline

A backslash before `\`, `#`, `/` or a space is an escape, and the parser drops it; any other
backslash is literal. Each turn is rendered, parsed and compared with its source at increasing
escape levels until it round-trips, so ordinary text is left unchanged.

This module uses only DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    forall,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tillroll.llm.texts import let, null_to_empty
from tillroll.operators.ordered import OrderedGroups

TURN_START, AFTER_ROLE, TURN_END = "### ", ": ", "</turn>"

_ESCAPE_CHAR = "\\"
_ESCAPE_SEQUENCE_PATTERN = r"\\([\\#/ ])"
_TEXT_DELIMITERS = (TURN_START, TURN_END)
_ROLE_DELIMITERS = (*_TEXT_DELIMITERS, AFTER_ROLE)

# Escape levels: no escaping, escape delimiters, and escape both delimiters and backslashes.
VERBATIM, CONTROLS, EVERYTHING = range(3)


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    The result has `conv_id`, `part` (0-based), `text`, `n_turns`, `escaped_turns` and `loss_spans`:
    the `start` (0-based) and `length`, in code points, of each rendered text of a trained role.
    Conversations are split into parts of up to `turns_per_part` turns so that none is too large for
    a task; concatenating the parts in order gives the full text. Each part is parsed again as a
    whole, and the job fails if it does not match its source.

    A null text or role is treated as empty, and text is never truncated. Turns are ordered by
    `turn`, nulls last, with ties broken by role and text; duplicate rows become repeated turns.
    Rows with a null `conv_id` form one conversation. Empty input returns an empty DataFrame.
    """
    source_df = turns_df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    ordered_groups = OrderedGroups.of(
        source_df, ["conv_id"], [isnull("turn"), "turn", "role", "text"]
    )
    numbered_df = ordered_groups.with_columns(
        place=ordered_groups.row_number() - 1
    ).rows
    turn = struct(
        "place",
        _original_turn().alias("source"),
        _escape_until_round_trip().alias("shown"),
    )
    parts_df = numbered_df.groupBy(
        "conv_id", floor(col("place") / turns_per_part).alias("part")
    ).agg(sort_array(collect_list(turn)).alias("turns"))
    rendered_df = parts_df.withColumn(
        "text", array_join(transform("turns.shown", _render_turn), "")
    )
    round_trips = parse_turns("text").eqNullSafe(col("turns.source"))
    error_message = format_string(
        "conversation %s does not parse back to its turns", "conv_id"
    )
    return rendered_df.select(
        "conv_id",
        "part",
        when(round_trips, col("text"))
        .otherwise(raise_error(error_message))
        .alias("text"),
        size("turns").alias("n_turns"),
        size(array_remove("turns.shown.level", VERBATIM)).alias("escaped_turns"),
        _loss_spans(col("turns"), trained_roles).alias("loss_spans"),
    )


def parse_turns(rendered: Column | str) -> Column:
    """Parse each turn's unescaped `role` and `text`; return null if the input is malformed."""

    def parse_chunks(chunks: Column) -> Column:
        turns = transform(F.slice(chunks, 1, array_size(chunks) - 1), _parse_turn)
        is_terminated = element_at(chunks, -1) == ""
        return let(
            turns,
            lambda parsed: when(is_terminated & forall(parsed, isnotnull), parsed),
        )

    return let(split(rendered, f"{TURN_END}\n"), parse_chunks)


def extract_loss_text(rendered: Column | str, spans: Column | str) -> Column:
    """Unescape the text covered by each span and concatenate it without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(substring(rendered, span["start"] + 1, span["length"]))

    return array_join(transform(spans, extract_span), "")


def _parse_turn(chunk: Column) -> Column:
    def parse_fields(fields: Column) -> Column:
        role = substr(fields[0], lit(len(TURN_START) + 1))
        text = get(fields, 1)
        is_valid = fields[0].startswith(TURN_START) & text.isNotNull()
        for delimiter in _TEXT_DELIMITERS:
            is_valid &= ~role.contains(delimiter) & ~text.contains(delimiter)
        turn = struct(_unescape(role).alias("role"), _unescape(text).alias("text"))
        return when(is_valid, turn)

    return let(split(chunk, AFTER_ROLE, 2), parse_fields)


def _unescape(text: Column) -> Column:
    return regexp_replace(text, _ESCAPE_SEQUENCE_PATTERN, "$1")


def _escape(text: Column, delimiters: Sequence[str], level: int) -> Column:
    if level >= EVERYTHING:
        text = replace(text, lit(_ESCAPE_CHAR), lit(_ESCAPE_CHAR * 2))
    for delimiter in delimiters if level >= CONTROLS else ():
        text = replace(
            text, lit(delimiter), lit(delimiter[0] + _ESCAPE_CHAR + delimiter[1:])
        )
    return text


def _render_turn(shown: Column) -> Column:
    prefix, separator, suffix = map(lit, (TURN_START, AFTER_ROLE, f"{TURN_END}\n"))
    return concat(prefix, shown["role"], separator, shown["text"], suffix)


def _original_turn() -> Column:
    return struct("role", "text")


def _escape_until_round_trip() -> Column:
    """Escape the turn at the lowest `level` that round-trips through the parser."""

    def try_level(level: int) -> Column:
        escaped = struct(
            _escape(col("role"), _ROLE_DELIMITERS, level).alias("role"),
            _escape(col("text"), _TEXT_DELIMITERS, level).alias("text"),
            lit(level).alias("level"),
        )
        return let(
            escaped,
            lambda turn: when(
                parse_turns(_render_turn(turn)) == array(_original_turn()), turn
            ),
        )

    return coalesce(*map(try_level, (VERBATIM, CONTROLS, EVERYTHING)))


def _loss_spans(turns: Column, trained_roles: Sequence[str]) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["at"] + len(TURN_START + AFTER_ROLE) + F.length(turn["shown"]["role"])
        )
        length = F.length(turn["shown"]["text"])
        span = struct(start.alias("start"), length.alias("length"))
        is_trained = turn["source"]["role"].isin(list(trained_roles))
        spans = when(is_trained, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (start + length + len(TURN_END) + 1).alias("at"), spans.alias("spans")
        )

    acc_schema = "struct<at: int, spans: array<struct<start: int, length: int>>>"
    return aggregate(turns, struct(lit(0), array()).cast(acc_schema), accumulate_spans)[
        "spans"
    ]
