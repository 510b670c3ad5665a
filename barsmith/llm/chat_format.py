"""Conversations as training text that can be read back turn by turn.

A turn is ``<s>role[INST]text</s>``. The grammar is deterministic: a turn ends
at the first ``</s>``, and its role at the first ``[INST]``. Each turn is
rendered as it is, read back and compared with its source; if they differ,
the control strings in it are escaped. Escaping puts one more backslash behind
the first character of anything that is a control string but for backslashes
there, so reading back takes one away and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TURN = r"(?s)<s>(.*?)\[INST\](.*?)</s>"
_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_CONTROL), F.lit(r"$1\\$2$3"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2$3"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<s>"), role, F.lit("[INST]"), text, F.lit("</s>"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1)).alias("role"), F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2)).alias("text"))
    return F.transform(parts, lambda t: F.struct(_unescape(t["role"]).alias("role"), _unescape(t["text"]).alias("text")))


def masked_text(formatted: Column, mask: Column) -> Column:
    """All text under the mask, as it was before escaping."""
    return F.array_join(F.transform(mask, lambda m: _unescape(F.substring(formatted, m.start + 1, m.length))), "")


def format_conversations(turns: DataFrame, learned_role: str = "assistant", conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation: its id, the formatted text, and loss_mask.

    The mask lists (start, length), in characters of the formatted text, of what
    the learned role says. Turns are ordered by their number, then role and text,
    nulls first; repeated rows are turns of their own. Null roles and texts count
    as empty.
    """
    clean = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    plain, read = clean.withColumn("plain", _render(F.col("role"), F.col("text"))), read_turns(F.col("plain"))
    escaped = plain.withColumn("clash", read != F.array(F.struct("role", "text")))
    shown = [F.when(F.col("clash"), _escape(F.col(c))).otherwise(F.col(c)) for c in ("role", "text")]
    rendered = escaped.select("conv", "turn", "role", "text", shown[0].alias("shown_role"), shown[1].alias("shown")).withColumn("rendered", _render(F.col("shown_role"), F.col("shown")))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    end = F.sum(F.length("rendered").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rendered.withColumn("place", F.row_number().over(order)).withColumn("end", end)
    mask = F.when(F.col("role") == learned_role, F.struct(
        (F.col("end") - F.length("shown") - len("</s>")).cast("int").alias("start"), F.length("shown").alias("length")))
    joined = placed.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("place", "rendered", mask.alias("mask")))).alias("turns"))
    return joined.select(F.col("conv").alias(conv_col), F.array_join("turns.rendered", "").alias("formatted"),
                         F.filter("turns.mask", lambda m: m.isNotNull()).alias("loss_mask"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader gets back from the formatted conversations, as counts and digests."""
    read = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
