r"""Render canonical turns as training text with a loss mask, and parse them back.

A turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. Roles and texts are escaped by inserting a backslash
between ``<`` and ``|``, even if backslashes already separate them. This prevents injection of ``<|...|>`` control
tokens, is fully reversible, and leaves all other text unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.columns import let, null_to_empty, prefix_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_chats(
    chats: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Replace the ``turns`` column with ``formatted`` and ``loss_spans``, overwriting existing columns of those names.

    Each span holds the ``start`` and ``end`` offsets, in code points, of the text of a turn to train on. A null
    ``turns`` yields nulls and an empty one yields an empty string. Concatenating a conversation's formatted parts in
    order gives the full conversation.
    """

    def to_segment(turn: Column) -> Column:
        header = F.concat(
            F.lit(TURN_START),
            escape(_escape_role(null_to_empty(turn["role"]))),
            F.lit("\n"),
        )
        is_trained = turn["role"].isin(*trained_roles)
        return F.struct(
            header.alias("head"),
            escape(null_to_empty(turn["text"])).alias("body"),
            is_trained.alias("trained"),
        )

    def to_loss_span(segment: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return F.when(
            segment["trained"],
            F.struct(
                (end - F.length(segment["body"])).alias("start"), end.alias("end")
            ),
        )

    rendered_turns = F.transform(
        "turns",
        lambda segment: F.concat(segment["head"], segment["body"], F.lit(TURN_END)),
    )
    turn_ends = prefix_sums(F.transform(rendered_turns, lambda turn: F.length(turn)))
    spans = F.array_compact(F.zip_with("turns", turn_ends, to_loss_span))
    outputs = {"formatted": F.array_join(rendered_turns, ""), "loss_spans": spans}
    return (
        chats.withColumn("turns", F.transform("turns", to_segment))
        .withColumns(outputs)
        .drop("turns")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted text into the ``role`` and ``text`` of each turn."""

    def parse_turn(rendered_turn: Column) -> Column:
        header_end = F.instr(rendered_turn, "\n")
        role = F.substring(
            rendered_turn, len(TURN_START) + 1, header_end - (len(TURN_START) + 1)
        )
        text = F.substr(rendered_turn, header_end + 1)
        return F.struct(
            _unescape_role(unescape(role)).alias("role"), unescape(text).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda s: unescape(
            F.substring(formatted, s["start"] + 1, s["end"] - s["start"])
        ),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(
        F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )


def _unescape_role(role: Column) -> Column:
    return F.replace(
        F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
    )
