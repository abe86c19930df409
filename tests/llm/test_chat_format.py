"""Round-trip tests for chat formatting, using the Spark parser and a reference parser. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from matchform.llm.chat_format import format_chats, parse_chat
from matchform.llm.queries import compute_chat_digests
from matchform.llm.staging import stage
from matchform.sources.scratch import create_small_df
from tests.helpers import collect_tuples

TEXT_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "Assistant: ",
    "</turn>",
    "\n",
    "<",
    "/",
    "turn>",
    r"<\/turn>",
    r"##\# ",
    " ",
    "😀",
    "$1",
]
ROLES = ["user", "assistant", "system", "Assistant", "a: b</turn>\n", "", None]


def create_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def scan(formatted):
    """Parse a formatted chat into (role, text) turns, one character at a time."""
    turns, pos = [], 0
    while pos < len(formatted):
        assert formatted.startswith("### ", pos)
        label = formatted[pos + 4 : formatted.index(": ", pos)]
        pos, chars = pos + len(label) + 6, []
        while not formatted.startswith("</turn>", pos):
            assert not formatted.startswith("### ", pos)
            pos += formatted[pos : pos + 2] in ("\\\\", "\\#", "\\/")
            chars.append(formatted[pos])
            pos += 1
        turns.append(
            (
                bytes.fromhex(label[5:]).decode() if "-" in label else label.lower(),
                "".join(chars),
            )
        )
        pos += len("</turn>\n")
    return turns


def test_adversarial_and_edge_case_turns_round_trip(spark, only_built_ins):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-3, 12)]),
            rng.choice(ROLES),
            "".join(fragments),
        )
        for fragments in (
            rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 7)) for _ in range(1500)
        )
    ]
    rows += [
        rows[0],
        (70, 0, "assistant", None),
        (71, 0, "assistant", "\\### </turn>x" * 30_000),
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    turns_df = create_turns_df(spark, rows).selectExpr(
        "*", "1 AS head", "2 AS body", "3 AS part", "4 AS turns"
    )
    parts_df = stage(format_chats(turns_df, turns_per_part=4))

    formatted = defaultdict(str)
    for part in parts_df.orderBy("part").collect():
        formatted[part.conv_id] += part.formatted
    assert {conv_id: scan(text) for conv_id, text in formatted.items()} == expected
    for conv_id, *digests in collect_tuples(compute_chat_digests(parts_df)):
        transcript = "".join(f"{role}\n{text}\n" for role, text in expected[conv_id])
        loss_text = "".join(
            text for role, text in expected[conv_id] if role == "assistant"
        )
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        assert digests == [
            len(expected[conv_id]),
            turns_hash,
            len(loss_text),
            loss_hash,
            len(formatted[conv_id]),
        ]


def test_rows_with_same_turn_number_are_split_into_bounded_parts(spark, only_built_ins):
    rows = [
        (1, None, ROLES[n % 2], "again" if n % 3 else f"say {n}") for n in range(20_000)
    ] + [(2, 0, "user", "")]
    parts = (
        format_chats(create_turns_df(spark, rows)).orderBy("conv_id", "part").collect()
    )
    turns = [scan(part.formatted) for part in parts]
    assert max(map(len, turns)) == 256
    assert sum(turns, []) == [*sorted(row[2:] for row in rows[:-1]), ("user", "")]


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", r"C:\temp #1"),
        (1, 1, "assistant", r"### \n</turn>"),
        (1, 2, "user", r"\#"),
    ]
    assert collect_tuples(
        format_chats(create_turns_df(spark, rows)).select("formatted", "loss_spans")
    ) == [
        (
            "### User: C:\\temp #1</turn>\n### Assistant: ##\\# \\n<\\/turn></turn>\n### User: \\\\#</turn>\n",
            [(43, 58)],
        )
    ]


def test_parser_returns_null_for_malformed_turns(spark):
    malformed = "### User: a</turn>\n### User: b ### c</turn>\n### User: unfinished"
    assert spark.range(1).select(parse_chat(F.lit(malformed))).first()[0] == [
        ("user", "a"),
        None,
        None,
    ]


def test_empty_input(spark):
    assert (
        compute_chat_digests(format_chats(create_turns_df(spark, []))).collect() == []
    )
