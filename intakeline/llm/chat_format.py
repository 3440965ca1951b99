"""Chat formatting: any known conversation layout into turns, and turns into training text.

The schema of a table is reduced to its nested field paths; the hash of those that
some layout knows selects a declarative mapping, so tables of messages, instructions
or prompts all become the same list of turns.  Other columns don't matter.

Formatted text marks every turn as ``<turn ROLE>TEXT</turn>``.  Inside roles and
texts a backslash is written ``\\s`` and ``<`` is written ``\\l`` (in roles also ``>``
as ``\\g``), so a marker can never come from a text and escaping can be undone.

NULL roles and texts are empty.  Turns are ordered by turn number (NULL first), then
role, then text; repeated rows stay repeated turns.  A conversation's text is one
string, so it must stay under 2 GB.  Only Spark expressions are used.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


class Layout(NamedTuple):
    """``turns`` is a SQL expression for an array of (turn, role, text)."""

    name: str
    paths: tuple[str, ...]
    turns: str
    row_per_turn: bool = False


def _exchange(question: str, answer: str) -> str:
    turn = "named_struct('turn', {}L, 'role', '{}', 'text', {})".format
    return f"array({turn(0, 'user', question)}, {turn(1, 'assistant', answer)})"


_KNOWN_ROLES = "CASE {0} WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE {0} END"

LAYOUTS = (
    Layout("turn rows", ("turn", "role", "text"), "array(struct(CAST(turn AS BIGINT), role, text))", row_per_turn=True),
    Layout("messages", ("messages[].role", "messages[].content"), "transform(messages, (m, i) -> struct(CAST(i AS BIGINT), m.role, m.content))"),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        f"transform(conversations, (m, i) -> struct(CAST(i AS BIGINT), {_KNOWN_ROLES.format('m.from')}, m.value))",
    ),
    Layout("instruction with input", ("instruction", "input", "output"), _exchange("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output")),
    Layout("instruction", ("instruction", "output"), _exchange("instruction", "output")),
    Layout("prompt and completion", ("prompt", "completion"), _exchange("prompt", "completion")),
    Layout("prompt and response", ("prompt", "response"), _exchange("prompt", "response")),
    Layout("question and answer", ("question", "answer"), _exchange("question", "answer")),
)


def field_paths(kind: DataType, at: str = "") -> list[str]:
    """Paths of all leaf fields, with ``[]`` for the elements of a list."""
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return [at]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(x.paths): x for x in LAYOUTS}
_KNOWN_PATHS = {p for x in LAYOUTS for p in x.paths}


def layout_of(schema: StructType, key: str) -> Layout:
    """The layout of a table; when fields of several occur, the one with most fields that are all there."""
    found = [p for p in field_paths(schema) if p in _KNOWN_PATHS and p != key]
    if exact := _BY_FINGERPRINT.get(fingerprint(found)):
        return exact
    inside = [x for x in LAYOUTS if set(x.paths) <= set(found)]
    if not inside:
        raise ValueError(f"no layout for the fields {field_paths(schema)}")
    return max(inside, key=lambda x: len(x.paths))


def canonical_turns(table: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``turns``, an ordered array of (turn, role, text), of each conversation."""
    layout = layout_of(table.schema, key)
    turns = F.expr(layout.turns).cast("array<struct<turn:bigint,role:string,text:string>>")
    rows = table.select(F.col(key), turns.alias("turns"))
    if layout.row_per_turn:
        rows = rows.groupBy(key).agg(F.flatten(F.collect_list("turns")).alias("turns"))
    filled = F.transform(
        F.coalesce("turns", F.array().cast("array<struct<turn:bigint,role:string,text:string>>")),
        lambda t: F.struct(
            t["turn"].alias("turn"), F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
        ),
    )
    return rows.select(key, F.sort_array(filled).alias("turns"))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\\g"), F.lit(">")), F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def format_turns(conversations: DataFrame, key: str = "conv_id", learned_role: str = "assistant") -> DataFrame:
    """``key`` and ``pieces`` of every conversation of ``canonical_turns``.

    The pieces' texts, joined, are the formatted conversation; ``loss`` marks those
    that a model learns to write: the texts of ``learned_role``, without markers.
    """

    def pieces(t: Column) -> Column:
        role = F.replace(escape(t["role"]), F.lit(">"), F.lit("\\g"))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit("<turn "), role, F.lit(">")), F.lit(False)),
            part(escape(t["text"]), t["role"] == learned_role),
            part(F.lit("</turn>\n"), F.lit(False)),
        )

    return conversations.select(key, F.flatten(F.transform("turns", pieces)).alias("pieces"))


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation holds."""
    parts = F.filter(F.split(formatted, "<turn "), lambda p: p != "")

    def turn(p: Column) -> Column:
        role = F.substring_index(p, ">", 1)
        text = F.substr(p, F.length(role) + 2, F.length(p) - F.length(role) - 1 - len("</turn>\n"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def digest_formatted(table: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format a table's conversations and digest what can be read back from the result."""
    formatted = format_turns(canonical_turns(table, key), key).select(
        key,
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        unescape(F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: p["text"]), "")).alias("learned"),
    )
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.withColumn("turns", parse_turns(F.col("formatted"))).select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
