"""Formats the best branch of each reply tree as one training conversation.

Messages point to the message they answer. Self-joins that double their reach each time
follow these links: after k joins every message knows its ancestor 2**k steps up, so a
thread of n messages takes log2(n) joins. Each root-to-leaf path is ranked by the mean
score of its messages, then by length; the best path of a tree is written out with role
marks. Control strings inside a text get a backslash that reading removes again.

A null text is empty, a null role is an empty role, a null score counts as 0. A message
whose parent is missing starts a path. Messages that answer each other in a circle lie on
no path. Of repeated (tree, message) keys one message is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of a control string, in any template that models know.
_CONTROL = r"(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Text without control strings: each gets one more backslash after its first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def best_paths(messages: DataFrame) -> DataFrame:
    """``tree``, ``id`` and ``back`` (steps above the leaf) of the messages on each tree's best path."""
    keys = messages.select("tree", F.col("id").alias("up"))
    start = (
        messages.join(keys.withColumnRenamed("tree", "t"), F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("up")), "left")
        .select("tree", "id", "up", F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("steps"))
        .checkpoint()
    )
    reach, jumps = start, []
    for _ in range(math.ceil(math.log2(max(start.count(), 1))) + 1):
        open_ends = reach.where("up is not null")
        if open_ends.isEmpty():
            break
        jumps.append(open_ends.select(F.col("tree").alias("t"), F.col("id").alias("i"), "up"))
        above = reach.select(
            F.col("tree").alias("t"), F.col("id").alias("i"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("steps").alias("further")
        )
        zero = F.lit(0)
        reach = (
            reach.join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col("up") == F.col("i")), "left")
            .select("tree", "id", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", zero)).alias("total"), (F.col("steps") + F.coalesce("further", zero)).alias("steps"))
            .checkpoint()
        )
    answered = start.where("up is not null").select(F.col("tree").alias("t"), F.col("up").alias("i")).distinct()
    leaves = reach.where("up is null").join(answered, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")), "left_anti")
    rank = F.struct(F.col("total") / F.col("steps"), "steps", "id")
    path = leaves.groupBy("tree").agg(F.max_by("id", rank).alias("id")).withColumn("back", F.lit(0).cast("long"))
    # From the longest jump down, every member of the path so far adds the one it leads to.
    for k, jump in reversed(list(enumerate(jumps))):
        here = F.struct("id", "back")
        there = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("id"), (F.col("back") + 2**k).alias("back")))
        path = (
            path.join(jump, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")), "left")
            .select("tree", F.explode(F.array_compact(F.array(here, there))).alias("at"))
            .select("tree", "at.*")
        )
    return path


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``tree``, ``formatted`` and ``loss_spans``: code point ranges of the texts by ``learn_from``.

    ``messages`` has ``tree``, ``id``, ``parent`` (an ``id`` of the tree or null), ``role``,
    ``text`` and ``score``.
    """
    messages = messages.select("tree", "id", "parent", "role", "text", "score").dropDuplicates(["tree", "id"])
    path = best_paths(messages).withColumnsRenamed({"tree": "t", "id": "i"})
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turn = F.struct((-F.col("back")).alias("nth"), head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"), (F.col("role") == learn_from).alias("learn"))
    turns = (
        messages.join(path, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")))
        .groupBy("tree")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    length = lambda x: F.length(x["head"]) + F.length(x["body"]) + len(END)
    step = lambda acc, x: F.struct(
        (acc["at"] + length(x)).alias("at"),
        F.when(x["learn"], F.concat(acc["spans"], F.array(F.struct((acc["at"] + F.length(x["head"])).alias("start"), (acc["at"] + F.length(x["head"]) + F.length(x["body"])).alias("end")))))
        .otherwise(acc["spans"])
        .alias("spans"),
    )
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return turns.select(
        "tree",
        F.array_join(F.transform("turns", lambda x: F.concat(x["head"], x["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", none, step, lambda acc: acc["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs (role, text)."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    head = lambda x: F.substring_index(x, "\n", 1)
    return F.transform(
        pieces,
        lambda x: F.struct(
            F.url_decode(F.substring(head(x), F.lit(len(START) + 1), F.length(x))).alias("role"),
            unescape(F.substring(x, F.length(head(x)) + 2, F.length(x))).alias("text"),
        ),
    )


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
