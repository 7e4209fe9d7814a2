"""Format conversations for training: a state machine over roles, and text segments with loss flags.

A template states how a turn is marked, which roles may follow each other and which roles'
texts are trained on. Turn order is validated, never repaired: a conversation that breaks it
is formatted all the same and carries the place of its first unexpected turn.

Texts cannot forge control strings. A backslash goes before every backslash and between the
two characters that open a control string, and is taken out again on reading.

Null roles and texts count as empty. Turns are taken in ascending order, null turns first and
ties by role, then text; repeated rows are turns of their own. An empty table gives an empty
result. Everything is built from DataFrame expressions; a conversation is one row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers of a turn (both start with ``<|``), the role order as a state machine, and the trained roles.

    ``follows`` maps a state, the last role or "" at the start, to the roles accepted next.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """``text`` without any ``<|``, reversibly."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML, conv: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id as ``conv``, ``formatted``, ``segments`` and ``unexpected_turn``.

    ``segments`` are (text, loss) in order; joined, they give ``formatted``. The state machine's
    first refused turn (from 0) is null when the order is valid.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conv).alias("conv")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def emit(t: Column) -> Column:
        # A line break would end the role, so it is escaped too.
        name = F.replace(escape(t["role"]), F.lit("\n"), F.lit("\\\n"))
        return F.array(
            segment(F.concat(F.lit(template.opening), name, F.lit("\n")), F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(list(template.trained))),
            segment(F.lit(f"{template.closing}\n"), F.lit(False)))

    accepted = [f"{state}\n{role}" for state, roles in template.follows.items() for role in roles]
    steps = F.transform("turns", lambda t, i: F.concat_ws(
        "\n", F.coalesce(F.get(F.col("turns"), i - 1)["role"], F.lit("")), t["role"]).isin(accepted))
    refused = F.array_position(steps, False) - 1
    built = grouped.select("conv", F.flatten(F.transform("turns", emit)).alias("segments"), refused.alias("refused"))
    return built.select(
        "conv", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments",
        F.when(F.col("refused") >= 0, F.col("refused")).alias("unexpected_turn"))


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The (role, text) turns of a formatted conversation."""
    def quoted(s: str) -> str:
        return s.replace("|", r"\|")

    pattern = F.lit(quoted(template.opening) + r"((?:[^\n\\]|\\[\s\S])*+)\n((?:[^<]|<(?!\|))*+)" + quoted(template.closing) + "\n")
    return F.zip_with(
        F.regexp_extract_all(formatted, pattern, F.lit(1)), F.regexp_extract_all(formatted, pattern, F.lit(2)),
        lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the segments."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
