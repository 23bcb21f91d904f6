"""Conversations from reply trees: the best root-to-leaf paths, each formatted as one chat with a loss mask.

Paths are found by self-joins that double their reach: after k joins every message knows its ancestor 2^k replies up.
The same tables, walked from the longest reach down, list the members of the chosen paths once each. The work grows
with the number of messages and the logarithm of the longest thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without control strings: one backslash more between every ``<`` and ``|`` that meet."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def best_threads(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``tree, thread, position, id``: the messages of the ``per_tree`` best root-to-leaf paths of every tree.

    ``messages`` has ``tree, id, parent, score``, with ids unique within a tree. A message whose parent is null or absent
    starts a thread. Paths rank by their mean score (null counts as 0), then by the smaller leaf id. ``position`` counts
    from 0 at the root. Messages that reply to each other in a circle have no root and are in no path.
    """
    own = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    there = own.select(F.col("tree").alias("t"), F.col("id").alias("i"))
    step = cut(
        own.join(there, F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("i")), "left").select(
            "tree", "id", F.col("i").alias("up"), "total", F.lit(1).alias("depth")
        )
    )
    leaves = step.join(
        step.select(F.col("tree").alias("t"), F.col("up").alias("i")).distinct(),
        F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")),
        "left_anti",
    ).select("tree", "id")

    # Messages whose root is reached are set aside; only the others, and the trees that hold them, go on.
    steps, ended = [], step.filter("up is null")
    size = step.count()
    step = step.filter("up is not null")
    # A path has at most as many messages as there are; beyond that reach only circles are left.
    while 2 ** len(steps) <= size and not step.isEmpty():
        steps.append(step)
        open_trees = step.select(F.col("tree").alias("o")).distinct()
        above = (
            step.unionByName(ended.join(open_trees, F.col("tree").eqNullSafe(F.col("o")), "left_semi"))
            .select(F.col("tree").alias("t"), F.col("id").alias("i"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("deep"))
        )
        further = cut(
            step.join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col("up") == F.col("i"))).select(
                "tree", "id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("depth") + F.col("deep")).alias("depth")
            )
        )
        ended = ended.unionByName(further.filter("up is null"))
        step = further.filter("up is not null")

    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "id")
    whole = ended.join(
        leaves.select(F.col("tree").alias("t"), F.col("id").alias("i")), F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i"))
    )
    chosen = whole.withColumn("thread", F.row_number().over(order)).filter(F.col("thread") <= per_tree)
    members = chosen.select("tree", "thread", "id", (F.col("depth") - 1).alias("position"))
    for level in range(len(steps) - 1, -1, -1):
        jump = steps[level].select(F.col("tree").alias("t"), F.col("id").alias("i"), "up")
        above = members.join(jump, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i"))).select(
            "tree", "thread", F.col("up").alias("id"), (F.col("position") - 2**level).alias("position")
        )
        members = cut(members.unionByName(above))
    return members


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``tree, thread, formatted, loss_spans`` from turns with ``tree, thread, position, role, text``.

    Each turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Control strings inside texts
    are escaped reversibly and roles are URL-encoded, so the chat reads back exactly. ``loss_spans`` are the places
    (start from 0, length, in code points) of the trained role's texts. Null roles and texts are empty.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    text = escaped(F.coalesce("text", F.lit("")))
    upto = F.sum(F.length("head") + F.length("body") + len(END) + 1).over(
        Window.partitionBy("tree", "thread").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    parts = (
        turns.select("tree", "thread", "position", head.alias("head"), text.alias("body"), (F.coalesce("role", F.lit("")) == trained_role).alias("trained"))
        .withColumn("start", upto - F.length("body") - len(END) - 1)
        .withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
        .groupBy("tree", "thread")
        .agg(F.sort_array(F.collect_list(F.struct("position", "piece", "trained", "start", F.length("body").alias("length")))).alias("p"))
    )
    return parts.select(
        "tree",
        "thread",
        F.array_join(F.transform("p", lambda x: x["piece"]), "").alias("formatted"),
        F.transform(F.filter("p", lambda x: x["trained"]), lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))).alias("loss_spans"),
    )


def parsed_turns(formatted: str | Column) -> Column:
    """The turns of a formatted chat, as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            F.url_decode(F.substring_index(p.substr(F.lit(len(START) + 1), F.length(p)), "\n", 1)).alias("role"),
            unescaped(p.substr(F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p))).alias("text"),
        ),
    )


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(spans, lambda s: unescaped(formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int"))))


def chats_from_turns(turns: DataFrame) -> DataFrame:
    """Format plain conversations (``conv_id, turn, role, text``): every turn replies to the one before it.

    One row per conversation, with ``conv_id, formatted, loss_spans``. Turns of equal number follow each other by role and
    text. A null ``conv_id`` is a conversation like any other.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = cut(turns.select("conv_id", F.row_number().over(order).cast("long").alias("id"), "role", "text"))
    messages = numbered.select(
        F.col("conv_id").alias("tree"), "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score")
    )
    threads = best_threads(messages)
    chosen = threads.join(
        numbered.select(F.col("conv_id").alias("t"), F.col("id").alias("i"), "role", "text"), F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i"))
    )
    return format_chats(chosen.select("tree", "thread", "position", "role", "text")).select(F.col("tree").alias("conv_id"), "formatted", "loss_spans")
