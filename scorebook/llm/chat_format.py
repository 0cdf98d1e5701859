"""Chat conversations as training text with a loss mask.

A template says which role may follow which and how each turn is marked. The
turns pass through a finite-state machine whose state is the last role, and
each turn gives text segments that either count towards the training loss or
not. Control strings inside a turn's own text are broken up with a backslash,
so the markers stay unambiguous and the turns can be read back exactly.

Everything here is a DataFrame or SQL expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``begin`` + role + ``after_role`` + text + ``end`` is one turn.

    ``follows`` maps each role to the roles it may follow, with ``""`` for the
    start; ``learned`` roles count towards the loss. ``controls`` are further
    strings with a meaning to the tokenizer that no text may contain. No
    control string may hold another one after its first character.
    """

    begin: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "system": ("",), "user": ("", "system", "assistant"), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
                                 "[INST]", "[/INST]")

    def __post_init__(self):
        for a in self.controls:
            if len(a) < 2 or "\\" in a or any(b in a[1:] for b in self.controls):
                raise ValueError(f"control string {a!r} can't be escaped")

    def _at_controls(self, between: str) -> str:
        return "|".join(f"(?<={re.escape(c[0])}){between}(?={re.escape(c[1:])})"
                        for c in self.controls)


def escape_controls(text: Column, template: ChatTemplate) -> Column:
    """``text`` without control strings: backslashes are doubled, and a single one
    goes behind the first character of each control string."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, template._at_controls(""), r"\\")


def unescape_controls(text: Column, template: ChatTemplate) -> Column:
    single = F.regexp_replace(text, template._at_controls(r"\\"), "")
    return F.replace(single, F.lit("\\\\"), F.lit("\\"))


def _allowed(before: Column, role: Column, template: ChatTemplate) -> Column:
    ok = F.lit(False)
    for name, earlier in template.follows.items():
        ok = ok | ((role == name) & before.isin(*earlier))
    return ok


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``segments`` (text, and whether the
    training loss counts it) and whether the turns' order is ``valid``. The
    segments' texts, one after the other, are the training text.

    Turns are ordered by ``turn``, then role and text; repeated rows are repeated
    turns. A null role or text counts as empty, and a line break in a role as a
    space. A conversation in an order that the template doesn't allow is formatted
    all the same and marked as not valid.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]", " ")
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.begin), escape_controls(turn.role, template),
                        F.lit(template.after_role))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape_controls(turn.text, template), turn.role.isin(*template.learned)),
            segment(F.lit(template.end), F.lit(False)))

    def step(state: Column, turn: Column) -> Column:
        return F.struct((state.ok & _allowed(state.role, turn.role, template)).alias("ok"),
                        turn.role.alias("role"))

    start = F.struct(F.lit(True).alias("ok"), F.lit("").alias("role"))
    state = F.aggregate("turns", start, step)
    return (chats.withColumn("state", state)
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    (F.col("state.ok") & F.col("state.role").isin(*template.final)).alias("valid")))


def training_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a training text was made from."""
    def turn(marked: Column) -> Column:
        role = F.substring_index(marked, template.after_role, 1)
        before = F.length(role) + len(template.after_role)
        text = F.substr(marked, before + 1, F.length(marked) - before - len(template.end))
        return F.struct(unescape_controls(role, template).alias("role"),
                        unescape_controls(text, template).alias("text"))

    marked = F.split(formatted, re.escape(template.begin))
    return F.transform(F.slice(marked, 2, F.greatest(F.size(marked) - 1, F.lit(0))), turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of each conversation as read back from its training text.

    ``turns_sha256`` covers role, line break, text, line break of every turn, and
    ``loss_sha256`` all text that the loss counts. Comparing them with digests of
    the source shows that formatting lost nothing.
    """
    def line(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    learned = F.transform(F.filter("segments", lambda s: s.loss),
                          lambda s: unescape_controls(s.text, template))
    read = (format_chats(turns, template)
            .withColumns({"formatted": training_text(), "learned": F.array_join(learned, "")})
            .withColumn("read", read_turns(F.col("formatted"), template)))
    return read.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("read", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
