"""Format conversations as training text, in windows of a token budget.

Every turn is written as ``[INST]role[/INST]text</s>``.  Control strings inside
roles and texts get one more backslash, which reading takes away again.

Prefix sums of turn tokens cut a conversation at turn borders into windows.  A
later window starts with the system turn and the last few turns before it as
history; the loss mask covers each assistant text once, in the window where it
is new.  A window function computes all of this, so only the turns of one window
are gathered in a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# '<' or '[', any backslashes, then the rest of a control string.
_CONTROL = r"([<\[])(\\*)(/s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/s>|/?INST\])"
_TURN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"


@dataclass(frozen=True)
class Budget:
    """Tokens of a window: ``new`` turns, and ``history`` repeated before them."""

    new: int = 1536
    history: int = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def turn_tokens(text: Column) -> Column:
    """Words and single other signs, plus three for the turn's marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + F.lit(3)


def format_conversations(turns: DataFrame, budget: Budget = Budget(), conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per window: the conversation's id, ``window`` (0, 1, ...), ``formatted``,
    ``repeated`` (how many leading turns stood in an earlier window) and ``loss``, the
    (start, length) spans of ``formatted`` that bear loss, in characters.

    Turns are ordered by number (null first), then role and text; repeated turns are kept.
    Null roles and texts are empty, and rows without a conversation id form one conversation.
    A turn over the budget has a window of its own and is never cut.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    empty = F.lit("")
    t = turns.select(turns[conversation].alias("conv"), turns[turn].alias("turn"),
                     F.coalesce(turns[role], empty).alias("role"), F.coalesce(turns[text], empty).alias("text"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = (t.withColumn("tokens", turn_tokens(F.col("text")).cast("long"))
         .withColumns({"begin": F.sum("tokens").over(so_far) - F.col("tokens"), "n": F.row_number().over(order)})
         .withColumn("bucket", F.floor(F.col("begin") / budget.new)))
    # Turns that begin in one stretch of ``new`` tokens share a window; if the last of them makes
    # it too long, that turn has its own.
    first_in_bucket = F.coalesce(F.lag("bucket").over(order) != F.col("bucket"), F.lit(True))
    bucket_begin = F.min("begin").over(Window.partitionBy("conv", "bucket"))
    beyond = F.col("begin") + F.col("tokens") - bucket_begin > budget.new
    t = t.withColumn("opens", (first_in_bucket | beyond).cast("int"))
    t = t.withColumn("window", F.sum("opens").over(so_far) - 1)
    assistant = F.lower("role") == "assistant"
    head = F.concat(F.lit("[INST]"), escape(F.col("role")), F.lit("[/INST]"))
    t = t.select("conv", "window", "n", "opens", "begin", F.struct(
        F.col("n"), head.alias("head"), escape(F.col("text")).alias("body"), assistant.alias("loss"),
        (F.lower("role") == "system").alias("system")).alias("turn"))
    # History: whole turns that begin at most ``history`` tokens before the window does.
    recent = Window.partitionBy("conv").orderBy("begin").rangeBetween(-budget.history, -1)
    first = F.first("turn").over(Window.partitionBy("conv").orderBy("n"))
    t = t.withColumns({"recent": F.collect_list("turn").over(recent), "first": first})
    system = F.filter(F.array("first"), lambda x: x["system"] & (x["n"] < F.col("n")))
    before = F.when(F.col("opens") == 1, F.array_union(system, F.col("recent")))
    windows = (t.withColumn("before", before).groupBy("conv", "window")
               .agg(F.max("before").alias("before"), F.sort_array(F.collect_list("turn")).alias("own")))
    masked = F.transform("before", lambda x: x.withField("loss", F.lit(False)))
    windows = windows.withColumn("all", F.concat(masked, "own"))
    written = F.transform("all", lambda x: F.concat(x["head"], x["body"], F.lit("</s>")))
    ends = F.aggregate(  # running length after each turn, and the loss spans
        "all", F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda a, x: F.struct(
            (a["at"] + F.length(x["head"]) + F.length(x["body"]) + 4).cast("long").alias("at"),
            F.when(x["loss"] & (F.length(x["body"]) > 0), F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(x["head"])).cast("long").alias("start"),
                F.length(x["body"]).cast("long").alias("length"))))).otherwise(a["spans"]).alias("spans")))
    return windows.select(F.col("conv").alias(conversation), "window", F.concat_ws("", written).alias("formatted"),
                          F.size("before").alias("repeated"), ends["spans"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window as an array of (role, text)."""
    marked = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0))
    return F.transform(marked, lambda x: F.struct(
        unescape(F.regexp_extract(x, _TURN, 1)).alias("role"),
        unescape(F.regexp_extract(x, _TURN, 2)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The unescaped texts under a window's loss mask, in order, with nothing between."""
    return F.concat_ws("", F.transform(loss, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))))
