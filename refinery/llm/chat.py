"""Chat conversations as training examples, one for each reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_LINE = "<|line|>"  # a line break within a role, since one ends the role


def escaped(text: Column) -> Column:
    """``text`` in which no control string can begin: between ``<`` and ``|`` stands one backslash more than before."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def examples(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text, loss_start, loss_chars): every assistant turn with all turns before it.

    ``turns`` has conv_id, turn, role and text. ``text`` holds the first
    ``n_turns`` turns in the template; only the last reply's own words, from
    ``loss_start`` for ``loss_chars`` code points, are to be learned. Turns that
    follow the last reply, or a conversation without one, form an example that
    teaches nothing, so that no turn is lost. Turns of one number stand in order
    of role and text, and repeated rows each count; a NULL number comes first;
    NULL texts and roles are empty; rows with a NULL conv_id are one
    conversation. An empty table gives no examples.
    """
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", plain("role").alias("role"), plain("text").alias("text"))
    body = F.concat(escaped(F.col("text")), F.lit(END + "\n"))
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(_LINE)), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    reply = F.col("role") == "assistant"
    placed = rows.select(
        "conv_id", reply.alias("reply"), F.length(body).alias("tail"),
        F.row_number().over(order).cast("long").alias("n_turns"),
        F.lead(F.lit(True), 1, False).over(order).alias("more"),
        F.collect_list(F.concat(head, body)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("parts"),
    ).where("reply OR NOT more")
    text = F.array_join("parts", "")
    ends = len(END) + 1
    return placed.select("conv_id", "n_turns", "reply", "tail", text.alias("text")).select(
        "conv_id", "n_turns", "text",
        (F.length("text") - F.when(F.col("reply"), F.col("tail")).otherwise(0)).cast("long").alias("loss_start"),
        F.when(F.col("reply"), F.col("tail") - ends).otherwise(0).cast("long").alias("loss_chars"))


def turns_of(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        said = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        return F.struct(unescaped(F.replace(role, F.lit(_LINE), F.lit("\n"))).alias("role"), unescaped(said).alias("text"))

    return F.transform(parts, turn)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation of ``examples``: its turns and the text to be learned, as read from the formatted texts.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars);
    the first digest is of role, line break, text, line break for each turn.
    """
    learned = unescaped(F.substring("text", F.col("loss_start").cast("int") + 1, F.col("loss_chars").cast("int")))
    whole = formatted.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("whole"),
        F.array_sort(F.collect_list(F.struct("n_turns", learned.alias("text"))))["text"].alias("learned"),
        F.sum(F.length("text")).alias("formatted_chars"),
    ).select("conv_id", turns_of(F.col("whole")).alias("turns"), F.array_join("learned", "").alias("learned"), "formatted_chars")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    each = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(F.array_join(each, "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"), "formatted_chars")
