r"""Rendering conversations as training text that parses back to exactly the turns it was made from.

    text  = turn*
    turn  = "### " label ": " body "</turn>\n"
    label = "System" | "User" | "Assistant" | "Tool" | "Role-" the role's bytes in hex

A body holds neither ``### `` nor ``</turn>``, and in it a backslash before ``\``, ``#`` or ``/`` stands for that
character. Each turn is rendered, parsed again and compared with its source. While they differ, one more kind of
content is escaped, so a text without conflicts stays as it was written. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.expressions import let_column
from matchform.llm.positions import with_global_position
from matchform.llm.staging import stage
from matchform.operators.lookup import WORD_BYTES, lookup_join

HEADER, SEPARATOR, END_TAG = "### ", ": ", "</turn>"
FOOTER = END_TAG + "\n"
NAMED_ROLES = ("system", "user", "assistant", "tool")
CUSTOM_ROLE_PREFIX = "Role-"

CONTROL_ESCAPES = {HEADER: r"##\# ", END_TAG: r"<\/turn>"}

# The replacements to try, in order. The last set always survives the round trip.
ESCAPE_LEVELS = ({}, CONTROL_ESCAPES, {"\\": "\\\\", **CONTROL_ESCAPES})

ROLE_LABEL_PATTERN = "|".join(
    [*(role.title() for role in NAMED_ROLES), f"{CUSTOM_ROLE_PREFIX}[0-9A-F]*"]
)


def unescaped(body: Column) -> Column:
    """The text that a body stands for."""
    return F.regexp_replace(body, r"\\([\\#/])", "$1")


def parse_turn(rendered: Column) -> Column:
    """The role and text of a turn without its footer; null if the grammar does not allow it."""

    def parse(label: Column) -> Column:
        other_role = F.unhex(F.substr(label, F.lit(len(CUSTOM_ROLE_PREFIX) + 1))).cast(
            "string"
        )
        role = F.when(label.startswith(CUSTOM_ROLE_PREFIX), other_role).otherwise(
            F.lower(label)
        )

        def turn(body: Column) -> Column:
            is_valid = (label != "") & ~body.contains(HEADER) & ~body.contains(END_TAG)
            return F.when(
                is_valid, F.struct(role.alias("role"), unescaped(body).alias("text"))
            )

        return let_column(
            F.substr(rendered, F.length(label) + len(HEADER + SEPARATOR) + 1), turn
        )

    return let_column(
        F.regexp_extract(rendered, f"^{HEADER}({ROLE_LABEL_PATTERN}){SEPARATOR}", 1),
        parse,
    )


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), with a null for each part that is no turn."""

    def turns(parts: Column) -> Column:
        parsed = F.transform(F.slice(parts, 1, F.size(parts) - 1), parse_turn)
        return F.when(F.element_at(parts, -1) == "", parsed).otherwise(
            F.concat(parsed, F.array(F.lit(None)))
        )

    return let_column(F.split(formatted, FOOTER), turns)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All that a model is trained to produce from a formatted text, unescaped."""
    bodies = F.transform(
        loss_spans,
        lambda span: F.substring(formatted, span.start + 1, span.end - span.start),
    )
    return F.concat_ws("", F.transform(bodies, unescaped))


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Render rows of conv_id, turn, role and text as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    A part holds at most ``turns_per_part`` turns, so no row and no task has to hold an endless conversation. It is
    named by a range of turn numbers and, where more rows than that share those, by a piece of them. The parts in
    order, joined, are the whole conversation. ``loss_spans`` has the (start, end) of each body of the
    ``trained_role``, in code points of the part. Each finished part is parsed once more, and the job fails rather
    than emit one that differs from its source.

    A null text or role counts as empty, and texts of any length are kept whole. Rows without a turn number come
    last, rows with the same number are ordered by role and text, and a repeated row is a further turn. Rows without
    a ``conv_id`` form one conversation. Other columns are ignored, and no rows give no rows.
    """
    source = turns.selectExpr(
        "conv_id",
        f"coalesce(bigint(turn), {2**63 - 1}L) AS turn",
        "coalesce(role, '') AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    role = F.col("role")
    label = F.when(role.isin(*NAMED_ROLES), F.initcap(role)).otherwise(
        F.concat(F.lit(CUSTOM_ROLE_PREFIX), F.hex(role))
    )
    headed = _assign_parts(source, turns_per_part).withColumn(
        "head", F.concat(F.lit(HEADER), label, F.lit(SEPARATOR))
    )
    parts = (
        headed.withColumn("body", _escape_text())
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("turn", "role", "text", "head", _null_if_unescaped("body"))
                )
            ).alias("turns")
        )
    )
    pieces = F.transform(
        "turns",
        lambda turn: F.concat(
            turn.head, F.coalesce(turn.body, turn.text), F.lit(FOOTER)
        ),
    )
    formatted = let_column(F.concat_ws("", pieces), _verify_round_trip)
    return parts.select(
        "conv_id",
        "part",
        formatted.alias("formatted"),
        _compute_loss_spans(trained_role).alias("loss_spans"),
    )


def _assign_parts(source: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``. Only the rows of ranges that are crowded by tied turn numbers have to be ranked."""
    turns = f"turn DIV {turns_per_part}"
    ranged = source.withColumn("range_id", F.expr(f"xxhash64(conv_id, {turns})"))
    crowded = stage(
        ranged.groupBy("range_id")
        .count()
        .filter(f"count > {turns_per_part}")
        .select("range_id")
    )
    ranked = source.withColumn("position", F.lit(0))
    if n_bytes := WORD_BYTES * crowded.count():
        plain, tied = (
            lookup_join(ranged, crowded, ["range_id"], how, n_bytes)
            for how in ("left_anti", "left_semi")
        )
        ranked = plain.withColumn("position", F.lit(0)).unionByName(
            with_global_position(stage(tied.select(ranged.columns)))
        )
    part = f"struct({turns} AS turns, position DIV {turns_per_part} AS piece) AS part"
    return ranked.selectExpr(*source.columns, part)


def _escape_text() -> Column:
    """The least escaped form of ``text`` that the parser turns back into it."""
    source = F.struct("role", "text")

    def attempt(escapes: dict[str, str]) -> Column:
        escaped = F.col("text")
        for plain, replacement in escapes.items():
            escaped = F.replace(escaped, F.lit(plain), F.lit(replacement))
        return let_column(
            escaped,
            lambda body: F.when(
                let_column(F.concat("head", body), parse_turn) == source, body
            ),
        )

    return F.coalesce(
        *map(attempt, ESCAPE_LEVELS), F.raise_error("A turn could not be escaped")
    )


def _null_if_unescaped(body: str) -> Column:
    """Null where the body is just the text, so that most texts are shuffled once."""
    return F.when(F.col(body) != F.col("text"), F.col(body)).alias(body)


def _verify_round_trip(formatted: Column) -> Column:
    source = F.transform(
        "turns", lambda turn: F.struct(turn.role.alias("role"), turn.text.alias("text"))
    )
    return F.when(parse_chat(formatted) == source, formatted).otherwise(
        F.raise_error("A chat did not parse back")
    )


def _compute_loss_spans(trained_role: str) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = state.length + F.length(turn.head)
        end = start + F.length(F.coalesce(turn.body, turn.text))
        with_span = F.array_append(
            state.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == trained_role, with_span).otherwise(state.spans)
        return F.struct((end + len(FOOTER)).alias("length"), spans.alias("spans"))

    nothing = F.expr(
        "struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return F.aggregate("turns", nothing, advance).spans
