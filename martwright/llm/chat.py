"""Chats formatted as training windows of bounded length, with a loss mask.

Turns are cut into windows at turn borders, by a running sum of their tokens. A
leading system turn stands at the head of every window. A window also repeats
the last turns of the one before, within a token limit. Only assistant turns
count for the loss, and each of them once: where it is repeated, it is masked.

A turn is written as ``<|role|>``, a line feed, the text, ``<|end|>`` and a line
feed. Control strings inside a text get a backslash after their first character,
and one more if they already have some, so that reading can undo it.

Odd rows: null texts and roles are empty. Turns are ordered by turn number, null
first, then by role and text, so ties and repeated rows keep one fixed order and
are all kept. A turn above the limit has a window of its own. An empty table
gives no windows. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What follows the first character of a control string: of this template and of other common ones.
_CONTROL = r"(?=\||/?s>|<SYS>>|</SYS>>|/?INST\])"
_END = "<|end|>\n"


@dataclass(frozen=True)
class ChatParams:
    """Token limits of a window's new turns and of the turns it repeats; a token is about four bytes."""

    new_tokens: int = 1024
    history_tokens: int = 256


def escape(text: Column) -> Column:
    """Break up control strings inside a text."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def _role_mark(role: Column) -> Column:
    for plain, coded in (("%", "%25"), ("|", "%7C"), ("\n", "%0A")):
        role = F.replace(role, F.lit(plain), F.lit(coded))
    return role


def _role_of(mark: Column) -> Column:
    for plain, coded in (("\n", "%0A"), ("|", "%7C"), ("%", "%25")):
        mark = F.replace(mark, F.lit(coded), F.lit(plain))
    return mark


def format_chats(turns: DataFrame, params: ChatParams = ChatParams()) -> DataFrame:
    """Windows of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, window (from 0), text, repeated (how many leading turns the
    window repeats) and loss (start and length, in characters, of each target).
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("place", F.row_number().over(in_order))
    rows = rows.withColumn("lead", (F.col("place") == 1) & (F.col("role") == "system"))
    rows = rows.withColumn("tokens", F.when(F.col("lead"), 0).otherwise(4 + F.ceil(F.octet_length("text") / 4)))
    large = (F.col("tokens") > params.new_tokens).cast("int")
    rows = rows.withColumn("upto", F.sum("tokens").over(so_far))
    rows = rows.withColumn("breaks", 2 * F.sum(large).over(so_far) - large)  # changes before and after a large turn
    slot = F.struct("breaks", F.floor((F.greatest("upto", F.lit(1)) - 1) / params.new_tokens))
    rows = rows.withColumn("slot", slot)
    rows = rows.withColumn("fresh", (F.col("slot") != F.lag("slot").over(in_order)).cast("int"))
    rows = rows.withColumn("window", F.coalesce(F.sum("fresh").over(so_far), F.lit(0)))
    whole = Window.partitionBy("conv_id")
    rows = rows.withColumn("last_window", F.max("window").over(whole))
    rows = rows.withColumn("window_end", F.max("upto").over(Window.partitionBy("conv_id", "window")))

    near_end = F.col("window_end") - F.col("upto") + F.col("tokens") <= params.history_tokens
    again = ~F.col("lead") & near_end & (F.col("window") < F.col("last_window"))
    windows = (
        F.when(F.col("lead"), F.sequence(F.lit(0).cast("long"), F.col("last_window")))
        .when(again, F.array("window", F.col("window") + 1))
        .otherwise(F.array("window"))
    )
    head = F.concat(F.lit("<|"), _role_mark(F.col("role")), F.lit("|>\n"))
    placed = rows.select(
        "conv_id", "place", "role", F.col("window").alias("own"), head.alias("head"), escape(F.col("text")).alias("body"),
        F.explode(windows).alias("window"),
    )
    placed = placed.withColumn("piece", F.concat("head", "body", F.lit(_END)))
    in_window = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    target = (F.col("role") == "assistant") & (F.col("own") == F.col("window"))
    start = F.sum(F.char_length("piece")).over(in_window) - F.char_length("piece") + F.char_length("head")
    placed = placed.withColumn("span", F.when(target, F.struct(start.alias("start"), F.char_length("body").alias("length"))))
    grouped = placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece", "span"))).alias("parts"),
        F.sum((F.col("own") != F.col("window")).cast("int")).alias("repeated"),
    )
    return grouped.select(
        "conv_id",
        "window",
        F.array_join(F.col("parts.piece"), "").alias("text"),
        "repeated",
        F.filter(F.col("parts.span"), lambda span: span.isNotNull()).alias("loss"),
    )


def read_chats(windows: DataFrame) -> DataFrame:
    """What the formatted windows say: per chat its turns (role, text) in order, and its target texts."""
    pieces = F.split("text", r"<\|end\|>\n", -1)
    own = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    turns = F.transform(
        own,
        lambda piece: F.struct(
            _role_of(F.regexp_extract(piece, r"^<\|([^|]*)\|>", 1)).alias("role"),
            unescape(F.regexp_replace(piece, r"^<\|[^|]*\|>\n", "")).alias("text"),
        ),
    )
    targets = F.transform("loss", lambda span: unescape(F.substr("text", span["start"] + 1, span["length"])))
    parts = windows.select("conv_id", F.struct("window", turns.alias("turns"), targets.alias("targets")).alias("part"))
    chats = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return chats.select(
        "conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.targets").alias("targets")
    )


def chat_digests(windows: DataFrame) -> DataFrame:
    """Per chat, counts and digests of all turns and of the text under the loss mask, read back from the windows."""
    sizes = windows.groupBy("conv_id").agg(F.sum(F.char_length("text")).alias("formatted_chars"))
    spoken = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    targets = F.array_join("targets", "")
    return read_chats(windows).join(sizes, "conv_id").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.char_length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
    )
