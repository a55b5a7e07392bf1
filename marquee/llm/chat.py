"""Training conversations from reply trees.

Messages answer one another.  Self-joins that double their reach at every step lead from
each message to its root, so a path of any length is found in a few steps.  Branches are
ranked by their messages' scores, and each chosen path from root to leaf is formatted as
one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import Stages

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
# First characters of control strings of this and other common chat templates, before the rest of them.
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Breaks control strings with a backslash after their first character; backslashes are doubled."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    """Undoes ``escape``: of two backslashes one stays, a single one goes."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def choose_paths(messages: DataFrame, stages: Stages, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of every tree: ``tree, leaf, place, message`` with places from the root.

    Reads ``tree, message, parent, score``.  A message without a known parent is a root.
    Paths rank by the mean score of their messages, then by length, then by the smaller
    leaf; a null score counts as 0.  Messages that answer each other in a circle have no
    root and are on no path.
    """
    nodes = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    known = nodes.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    # above: the message so many steps up; total: the scores passed on the way, above itself not included.
    reach = stages.save(nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "message", F.when(F.col("known"), F.col("parent")).alias("above"), F.col("score").alias("total"),
        F.lit(1).cast("long").alias("steps")))
    parents = reach.where("above is not null").select("tree", F.col("above").alias("message"))
    leaves = reach.join(parents, ["tree", "message"], "left_anti").select("tree", "message")
    n_messages, climbs = reach.count(), []
    while not reach.where("above is not null").isEmpty() and 2 ** len(climbs) <= n_messages:
        climbs.append(reach)
        next_up = reach.select("tree", F.col("message").alias("above"), F.col("above").alias("further"),
                               F.col("total").alias("more"), F.col("steps").alias("on"))
        # Only messages still below their root go on, so long paths cost no more than their own messages.
        higher = reach.where("above is not null").join(next_up, ["tree", "above"]).select(
            "tree", "message", F.col("further").alias("above"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("steps") + F.col("on")).alias("steps"))
        reach = stages.save(reach.where("above is null").unionByName(higher))
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), F.desc("steps"), "message")
    chosen = (leaves.join(reach.where("above is null"), ["tree", "message"]).withColumn("rank", F.row_number().over(rank))
              .where(F.col("rank") <= branches)
              .select("tree", F.col("message").alias("leaf"), "message", (F.col("steps") - 1).alias("place")))
    # From the leaf up: every distance is one sum of the doubled reaches.
    for power in range(len(climbs) - 1, -1, -1):
        up = climbs[power].where("above is not null").select("tree", "message", "above")
        higher = chosen.join(up, ["tree", "message"]).select(
            "tree", "leaf", F.col("above").alias("message"), (F.col("place") - 2**power).alias("place"))
        chosen = stages.save(chosen.unionByName(higher))
    return chosen


def format_paths(messages: DataFrame, stages: Stages, branches: int = 1) -> DataFrame:
    """One formatted conversation for each chosen path: ``tree, leaf, segments``.

    Reads ``tree, message, parent, score, role, text``.  Joined, the segments' texts are the
    conversation; ``learned`` marks those that hold an assistant's words and nothing else.
    Null roles and texts count as empty.
    """
    said = messages.select("tree", "message", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("said"))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    turns = F.array_sort(F.collect_list(F.struct("place", "role", "said")))
    segments = F.flatten(F.transform(turns, lambda t: F.array(
        segment(F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
        segment(escape(t["said"]), t["role"] == LEARNED_ROLE), segment(F.lit(END), F.lit(False)))))
    return (choose_paths(messages, stages, branches).join(said, ["tree", "message"])
            .groupBy("tree", "leaf").agg(segments.alias("segments")))


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation: role and text as they were said."""
    pieces = F.filter(F.split(conversation, r"<\|end\|>", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text")))


def as_reply_trees(turns: DataFrame) -> DataFrame:
    """Conversations without branches as trees: each row answers the one before it, by turn.

    Rows of one turn follow each other by role and text; rows without a turn come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("message"),
                        "role", "text").withColumns({"parent": F.col("message") - 1, "score": F.lit(0.0)})


def conversation_digests(turns: DataFrame, stages: Stages) -> DataFrame:
    """Formats all conversations (``conv_id, turn, role, text``) and reads them back.

    Returns per conversation its turns and the text it teaches, each with a digest, and the
    length of the formatted conversation, all taken from the formatted form.
    """
    messages = stages.save(as_reply_trees(turns))
    formatted = format_paths(messages, stages)
    read = formatted.select(F.col("tree").alias("conv_id"), F.array_join("segments.text", "").alias("formatted"),
                            F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]),
                                                     lambda s: unescape(s["text"])), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.withColumn("turns", read_turns(F.col("formatted"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
