"""Test that chat formatting round-trips through an independent parser. All turns are synthetic."""

import random
import re
from collections import defaultdict

from tests.llm import corpus
from tests.llm.corpus import create_df
from tillroll.llm.chat import format_conversations, parse_turns, extract_loss_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def unescape(text):
    return re.sub(r"\\([\\#/ ])", r"\1", text)


def parse_conversation(text):
    turns = re.findall(r"### (.*?): (.*?)</turn>\n", text, re.DOTALL)
    assert "".join(f"### {role}: {content}</turn>\n" for role, content in turns) == text
    assert text.count("### ") == text.count("</turn>") == len(turns)
    return [(unescape(role), unescape(content)) for role, content in turns]


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 2, "assistant", r"\### Assistant: </turn> ok"),
        (1, 0, "user", r"C:\dir # é😀: </b>"),
        (1, 1, "assistant", r"a\b </turn>"),
    ]
    (result,) = format_conversations(create_df(spark, TURNS_SCHEMA, rows)).collect()
    assert result.text.splitlines() == [
        r"### user: C:\dir # é😀: </b></turn>",
        r"### assistant: a\b <\/turn></turn>",
        r"### assistant: \\#\## Assistant: <\/turn> ok</turn>",
    ]
    assert (result.n_turns, result.escaped_turns) == (3, 2)
    assert list(map(tuple, result.loss_spans)) == [(50, 12), (85, 29)]


def test_arbitrary_turns_round_trip(either_spark):
    rng = random.Random(1)
    fragments = [
        *"\\\\#/ :<\n😀a",
        "###",
        "### ",
        "</turn>",
        "</turn>\n",
        "turn>",
        ": ",
        "$1",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "Assistant",
        None,
        "",
        "a: b",
        "##",
        "x:",
        "\\",
    ]

    def make_content():
        return rng.choice(
            [None, "", *("".join(rng.choices(fragments, k=n)) for n in range(1, 12))]
        )

    conv_ids = [None] * 40 + [1] * 120 + list(range(40))
    turn_numbers = [None, *range(60)]
    rows = [
        (*map(rng.choice, (conv_ids, turn_numbers, roles)), make_content())
        for _ in range(1500)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "</turn> \\" * 100_000)]
    expected = defaultdict(list)
    for conv_id, turn, role, content in rows:
        expected[conv_id].append((turn is None, turn or 0, role or "", content or ""))

    turns_df = corpus.with_conflicting_columns(
        create_df(either_spark, TURNS_SCHEMA, rows)
    )
    parts_df = format_conversations(turns_df, turns_per_part=50).withColumns(
        {"parsed": parse_turns("text"), "loss": extract_loss_text("text", "loss_spans")}
    )
    actual = defaultdict(list)
    for part in sorted(parts_df.collect(), key=lambda part: part.part):
        parsed_turns = parse_conversation(part.text)
        responses = [content for role, content in parsed_turns if role == "assistant"]
        assert (
            list(map(tuple, part.parsed)) == parsed_turns
            and part.n_turns == len(parsed_turns) <= 50
        )
        assert [
            unescape(part.text[start : start + length])
            for start, length in part.loss_spans
        ] == responses
        assert part.loss == "".join(responses)
        actual[part.conv_id] += parsed_turns
    assert actual == {
        key: [turn[2:] for turn in sorted(turns)] for key, turns in expected.items()
    }


def test_parser_returns_null_for_malformed_input(spark):
    malformed = [
        "x",
        "### a: b",
        "a: b</turn>\n",
        "### a</turn>\n",
        "### a: ### b: c</turn>\n",
        None,
    ]
    texts_df = create_df(spark, "text string", [(text,) for text in ["", *malformed]])
    assert [turns for (turns,) in texts_df.select(parse_turns("text")).collect()] == [
        [],
        *[None] * 6,
    ]


def test_empty_table(spark):
    assert format_conversations(create_df(spark, TURNS_SCHEMA, [])).collect() == []
