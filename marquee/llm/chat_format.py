"""Chat records of different layouts as canonical turns, and as training text with a loss mask.

A record's layout shows in the nested paths of the fields it fills. Their hash
selects a declarative mapping, which turns the record into (role, text) turns.
Formatting wraps each turn in marks, escapes whatever looks like a mark inside
a text, and keeps apart the pieces that a model is to learn from. Only
DataFrame functions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
START, END = "<s>", "</s>"
# Strings that mark turns here or in other common templates; none survives unescaped in a text.
CONTROL = (START, END, "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
FIRST = "[" + "".join(re.escape(c) for c in sorted({c[0] for c in CONTROL})) + "]"
REST = "|".join(re.escape(c[1:]) for c in CONTROL)


@dataclass(frozen=True)
class Layout:
    """How one layout's fields become turns.

    `turns` lists (role, path) for single fields; `messages` names a list's
    path and its role and text fields; `row` names the role and text fields of
    records that hold one turn each. `optional` fields may be missing.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    row: tuple[str, str] | None = None
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    @property
    def paths(self) -> tuple[str, ...]:
        if self.messages:
            top, role, text = self.messages
            return (f"{top}[].{role}", f"{top}[].{text}")
        return self.row or tuple(p for _, p in self.turns)


SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content"), roles=SPEAKERS),
    Layout("speakers", messages=("conversations", "from", "value"), roles=SPEAKERS),
    Layout("instruction", turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("system", "input")),
    Layout("response", turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("completion", turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout("turn", row=("role", "text"), optional=("role", "text")),
)


def nested_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaves of a type; list elements are marked by []."""
    if isinstance(kind, T.ArrayType):
        return nested_paths(kind.elementType, f"{prefix}[]")
    if isinstance(kind, T.StructType):
        dot = "." if prefix else ""
        return [p for f in kind.fields for p in nested_paths(f.dataType, f"{prefix}{dot}{f.name}")]
    return [prefix]


def top(path: str) -> str:
    return re.split(r"\[|\.", path)[0]


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add `layout` and `turns` (a list of role and text) to records of mixed layouts.

    A record's fingerprint hashes the known paths whose top field it fills.
    Records that fit no layout get no layout and no turns. A missing role or
    text becomes an empty string; fields that no layout names are ignored.
    """
    there = set(nested_paths(records.schema))
    usable = [x for x in layouts if set(x.paths) - set(x.optional) <= there and set(x.paths) & there]
    known = sorted({p for x in usable for p in x.paths} & there)
    present = F.concat_ws("|", *[F.when(F.col(top(p)).isNotNull(), F.lit(p)) for p in known])
    fingerprint = F.xxhash64(present)
    layout, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for x in reversed(usable):
        optional = [p for p in x.paths if p in x.optional and p in there]
        needed = {p for p in x.paths if p not in x.optional}
        filled = [needed | set(some) for n in range(len(optional) + 1) for some in combinations(optional, n)]
        fits = fingerprint.isin(*[F.xxhash64(F.lit("|".join(sorted(s)))) for s in filled])
        layout = F.when(fits, F.lit(x.name)).otherwise(layout)
        turns = F.when(fits, mapped(x, there)).otherwise(turns)
    return records.withColumns({"layout": layout, "turns": turns})


def mapped(layout: Layout, there: set[str]) -> Column:
    """The turns of a record that has this layout."""

    def turn(role: Column, text: Column) -> Column:
        role = F.coalesce(role.cast("string"), F.lit(""))
        for name, canonical in layout.roles.items():
            role = F.when(role == name, F.lit(canonical)).otherwise(role)
        return F.struct(role.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))

    if layout.messages:
        name, role, text = layout.messages
        return F.transform(F.col(name), lambda m: turn(m[role], m[text])).cast(TURNS)
    if layout.row:
        return F.array(turn(*[F.col(p) if p in there else F.lit(None) for p in layout.row])).cast(TURNS)
    single = [F.when(F.col(p).isNotNull(), turn(F.lit(r), F.col(p))) for r, p in layout.turns if p in there]
    return F.filter(F.array(*single), lambda t: t.isNotNull()).cast(TURNS)


def gather_turns(records: DataFrame, key: str, order: str) -> DataFrame:
    """Join records with the same key to one conversation: rows (key, turns), by `order`, then role and text.

    Turns without a position come first; repeated records stay repeated.
    """
    listed = F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), "turns")))
    return records.groupBy(key).agg(F.flatten(F.transform(listed, lambda x: x.turns)).alias("turns"))


def escaped(text: Column) -> Column:
    """Put a backslash after the first character of every control string, also of those that have some already."""
    return F.regexp_replace(text, rf"({FIRST})(\\*)({REST})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo `escaped`: take one backslash back out."""
    return F.regexp_replace(text, rf"({FIRST})\\(\\*)({REST})", "$1$2$3")


def format_chats(chats: DataFrame) -> DataFrame:
    """Add `segments` and `formatted` to conversations with `turns`.

    `formatted` is the training text, `segments` the pieces it consists of, each
    with `loss`: true for what the assistant says, false for marks and others.
    """
    pieces = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(START), F.url_encode(t.role), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                F.struct(escaped(t.text).alias("text"), (t.role == "assistant").alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    chats = chats.withColumn("segments", pieces)
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def parse_chats(formatted: Column) -> Column:
    """The turns that a formatted text holds."""
    parts = F.split(formatted, END)
    bodies = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(
        bodies,
        lambda x: F.struct(
            F.url_decode(F.substring_index(x, "\n", 1).substr(F.lit(len(START) + 1), F.length(x))).alias("role"),
            unescaped(x.substr(F.instr(x, "\n") + 1, F.length(x))).alias("text"),
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, in order, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn and digest what the formatted text holds.

    `rows` has conv_id, turn, role and text. Returns per conversation: conv_id,
    n_turns, turns_sha256 (of role, newline, text and newline per turn, parsed
    back), loss_chars and loss_sha256 (of the text under the loss mask) and
    formatted_chars.
    """
    records = canonical_turns(rows.select("conv_id", "turn", "role", "text"))
    chats = format_chats(gather_turns(records, "conv_id", "turn"))
    read = chats.select(
        "conv_id", "formatted", parse_chats(F.col("formatted")).alias("read"), learned_text(F.col("segments")).alias("learned")
    )
    lines = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
