"""Turning trees of replies into chat-formatted training text, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """No control string is left in the result: a backslash more stands between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def as_tree(turns: DataFrame) -> DataFrame:
    """Linear conversations as a reply tree: each turn answers the one before.

    ``turns`` has conv_id, turn, role and text. Turns with the same number follow
    each other by role and text; a null turn comes first.
    """
    rows = stored(turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("message_id")), "messages")
    before = F.lag("message_id").over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "message_id"))
    return rows.select("message_id", before.alias("parent_id"), "conv_id", "role", "text", F.lit(0.0).alias("score"))


def _ancestors(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Every message's root, depth and summed score, and tables of jumps to ancestors 1, 2, 4, ... steps up.

    Each round joins the table with itself and doubles the steps, so long threads
    take few rounds. Messages that answer each other in a circle have no root
    and are left out; one that answers a missing message is a root.
    """
    known = messages.select(F.col("message_id").alias("up"))
    asked = messages.select("message_id", F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"))
    steps = asked.join(known, "up", "left_semi").select("message_id", "up", "total", F.lit(1).alias("depth"), F.col("up").alias("top"))
    roots = asked.join(known, "up", "left_anti").select("message_id", F.lit(None).cast("bigint").alias("up"), "total", F.lit(1).alias("depth"), F.col("message_id").alias("top"))
    steps, jumps, most = stored(steps.union(roots), "jumps"), [], messages.count()
    while steps.where("up is not null").limit(1).count() and 1 << len(jumps) <= most:
        below = steps.where("up is not null")
        jumps.append(below.select("message_id", "up"))
        above = steps.select(F.col("message_id").alias("up"), F.struct(F.col("up").alias("up"), "total", "depth", "top").alias("above"))
        further = below.join(above, "up").select(
            "message_id", F.col("above.up").alias("up"), (F.col("total") + F.col("above.total")).alias("total"),
            (F.col("depth") + F.col("above.depth")).alias("depth"), F.col("above.top").alias("top"),
        )
        steps = stored(steps.where("up is null").union(further), "jumps")
    return steps.where("up is null"), jumps


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``(leaf_id, message_id, depth)`` of the ``per_tree`` best paths from a root to a leaf in each tree.

    ``messages`` has unique message_id, parent_id (null: none) and score (null: 0).
    Paths rank by their mean score, then by length, then by leaf. Only the chosen
    paths are spelled out, by following the stored jumps from their leaves.
    """
    reached, jumps = _ancestors(messages)
    parents = messages.select(F.col("parent_id").alias("message_id")).distinct()
    order = Window.partitionBy("top").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message_id")
    leaves = reached.join(parents, "message_id", "left_anti").withColumn("rank", F.row_number().over(order))
    paths = leaves.where(F.col("rank") <= per_tree).select(F.col("message_id").alias("leaf_id"), "message_id")
    for jump in reversed(jumps):
        both = F.explode(F.array("message_id", "up")).alias("message_id")
        paths = paths.join(jump, "message_id", "left").select("leaf_id", both).where("message_id is not null")
    return paths.join(reached.select("message_id", "depth"), "message_id").select("leaf_id", "message_id", "depth")


def formatted(messages: DataFrame, per_tree: int = 1, learn_from: str = "assistant") -> DataFrame:
    """``(conv_id, text, loss)``: each chosen path of a reply tree as one conversation.

    ``messages`` also has conv_id, role and text; null roles and texts count as
    empty. Control strings inside a text are escaped, roles are URL-encoded.
    ``loss`` lists the spans of ``text`` (start, length, in characters) with the
    texts to learn from, those of role ``learn_from``. Repeated messages each
    count; an empty table gives no rows; other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    turns = best_paths(messages, per_tree).join(messages.select("message_id", "conv_id", head.alias("head"), escaped(text).alias("body"), (role == learn_from).alias("learn")), "message_id")
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END + "\n")))
    before = Window.partitionBy("leaf_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("span", F.struct(start.cast("int").alias("start"), F.length("body").alias("length")))
    turns = turns.groupBy("leaf_id").agg(F.first("conv_id").alias("conv_id"), F.array_sort(F.collect_list(F.struct("depth", "turn", "span", "learn"))).alias("turns"))
    learnt = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: t["span"])
    return turns.select("conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("text"), learnt.alias("loss"))


def turns_of(text: Column) -> Column:
    """Read a formatted conversation back: an array of role and text."""
    parts = F.split(text, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.struct(
            F.url_decode(F.substring(F.substring_index(p, "\n", 1), F.lit(len(START) + 1), F.length(p))).alias("role"),
            unescaped(F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p))).alias("text"),
        ),
    )


def learnt_text(text: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(text, s["start"] + 1, s["length"]))), "")
