"""Format conversations as training text with a loss mask.

A declarative template names the marks around each turn, the roles whose text
is trained on, and a state machine of which role may follow which. Every mark
starts with ``<``; inside roles and texts each ``<`` is followed by a
backslash and each backslash is doubled, so no mark can occur there and
``unescape`` restores the text exactly.

Turns are ordered by ``turn``, then role and text; repeated rows are repeated
turns. Null roles and texts count as empty. Rows with a null conversation id
form one conversation. Conversations with an unexpected turn order are
formatted all the same and marked not ``valid``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks of a turn (``turn`` role ``says`` text ``end``), roles with loss, and the turn order."""

    turn: str = "<turn>"
    says: str = "<says>"
    end: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: state -> role -> next state; any other role leads to no state.
    order: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final: tuple[str, ...] = ("answered",)


DEFAULT = Template()


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(<)\\|\\(\\)", "$1$2")


def _final_state(turns: Column, template: Template) -> Column:
    """The state after all turns; null once a role was not expected."""
    steps = [(f"{state}>{role}", then) for state, roles in template.order.items() for role, then in roles.items()]
    table = F.create_map(*[F.lit(x) for step in steps for x in step])
    return F.aggregate(turns, F.lit("start"), lambda state, turn: F.coalesce(F.try_element_at(table, F.concat(state, F.lit(">"), turn["role"])), F.lit("")))


def format_conversations(turns: DataFrame, template: Template = DEFAULT) -> DataFrame:
    """(conv_id, segments, valid): text pieces in order, each with a flag saying whether it bears loss."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.turn), escape(turn["role"]), F.lit(template.says))
        return F.array(
            piece(head, F.lit(False)),
            piece(escape(turn["text"]), turn["role"].isin(*template.loss_roles)),
            piece(F.lit(template.end), F.lit(False)),
        )

    return conversations.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        _final_state(F.col("turns"), template).isin(*template.final).alias("valid"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: Template = DEFAULT) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, re.escape(template.end).replace("\\\n", "\n"))
    bodies = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.split(F.substr(p, F.lit(len(template.turn) + 1)), re.escape(template.says)))
    return F.transform(bodies, lambda b: F.struct(unescape(b[0]).alias("role"), unescape(b[1]).alias("text")))


def conversation_digests(turns: DataFrame, template: Template = DEFAULT) -> DataFrame:
    """Format all conversations and describe what can be read back from the result."""
    formatted = format_conversations(turns, template).select("conv_id", "valid", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss"))
    read = formatted.withColumn("turns", read_turns(F.col("formatted"), template))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
