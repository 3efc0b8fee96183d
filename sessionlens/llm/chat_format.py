r"""Format conversations for training, with control strings in texts escaped, and read them back.

A conversation becomes ``[INST] user\nHello[/INST]Hi there</s>``: turns of the assistant end
in ``</s>``, all others stand between ``[INST]`` with their role and ``[/INST]``.  The text can
be read back by a deterministic parser, as turns end only at those two strings.

Every turn is rendered and parsed again.  Where the parser doesn't return the same role and
text, control strings in them are escaped by a backslash after their first character
(``[\INST]``; strings that already look so get one more), and the turn is rendered anew.
All of it uses Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_TURN, _END, _ANSWERED, _LINE_END = "[INST] ", "[/INST]", "</s>", "[LF]"
_AFTER_TURN = r"(?<=\[/INST\]|</s>)"
_CONTROL = r"(/?INST\]|/?s>|LF\])"


def escape(text: Column) -> Column:
    """Put a backslash into every control string; control strings never overlap."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _CONTROL, "$1$2$3")


def _rendered(role: Column, text: Column) -> Column:
    """A turn as segments (text, loss); only what the assistant says counts for the loss."""
    def segment(text: Column, loss: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    head = F.concat(F.lit(_TURN), F.replace(role, F.lit("\n"), F.lit(_LINE_END)), F.lit("\n"))
    return F.when(role == ASSISTANT, F.array(segment(text, True), segment(F.lit(_ANSWERED), False))).otherwise(
        F.array(segment(F.concat(head, text, F.lit(_END)), False)))


def formatted_text(segments: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["loss"]), lambda x: unescape(x["text"])), "")


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; text after the last turn gives a null turn."""
    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(_TURN) + 1), F.length(piece) - len(_TURN) - len(_END))
        role = F.substring_index(body, "\n", 1)
        said = F.substring(piece, F.lit(1), F.length(piece) - len(_ANSWERED))
        return (F.when(piece.endswith(_ANSWERED), F.struct(F.lit(ASSISTANT).alias("role"), unescape(said).alias("text")))
                .when(piece.startswith(_TURN) & piece.endswith(_END), F.struct(
                    unescape(F.replace(role, F.lit(_LINE_END), F.lit("\n"))).alias("role"),
                    unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))))

    return F.transform(F.filter(F.split(formatted, _AFTER_TURN, -1), lambda x: x != ""), turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``segments``, an array of (text, loss).

    ``conversations`` has a row per turn (conv_id, turn, role, text).  Turns are ordered by
    ``turn``, a null one first and equal ones by their formatted text; repeated rows are all
    kept.  A null role or text counts as empty, rows with a null conv_id form one conversation,
    an empty table gives no rows, and other columns are ignored.  A turn that can't be read
    back unchanged raises an error.
    """
    source = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.select("conv_id", "turn", source.alias("source"))
    turns = turns.withColumn("plain", _rendered(F.col("source.role"), F.col("source.text")))

    def same(segments: str) -> Column:
        return parsed_turns(formatted_text(F.col(segments))) == F.array("source")

    escaped = _rendered(escape(F.col("source.role")), escape(F.col("source.text")))
    turns = turns.withColumn("tried", F.when(same("plain"), F.col("plain")).otherwise(escaped))
    failed = F.raise_error(F.lit("a turn can't be read back from its formatted text"))
    turns = turns.select("conv_id", F.struct("turn", F.when(same("tried"), F.col("tried")).otherwise(failed).alias("segments"))
                         .alias("turn"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.flatten("turns.segments").alias("segments"))
