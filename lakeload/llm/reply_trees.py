"""Training conversations from trees of replies.

Messages reply to messages, so a discussion is a tree and every path from its first message to a
last one is a possible conversation. Self-joins enumerate the paths: each round joins the table
of ancestors with itself and so doubles how far up every message sees. Paths are ranked by the
scores of their messages, the best are laid out again by going up in those same steps, and each
becomes one text whose marks can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeload.workspace import cut_lineage

UNESCAPE = r"(?s)\\(.)"


class Template(NamedTuple):
    """A turn is ``opening``, the role, a line break, the text, ``closing`` and a line break.

    Inside roles and texts a backslash stands before every backslash and after the first character
    of every mark, so a text cannot open or close a turn.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"

    def escape(self, text: Column, also: str = "") -> Column:
        marks = "|".join(f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})" for m in self)
        return F.regexp_replace(text, rf"\\|{marks}{also}", r"\\$0")

    def turn(self, role: Column, text: Column) -> tuple[Column, Column, Column]:
        """What comes before the text, the text, and what comes after it."""
        head = F.concat(F.lit(self.opening), self.escape(role, "|\n"), F.lit("\n"))
        return head, self.escape(text), F.lit(f"{self.closing}\n")

    def read(self, formatted: Column) -> Column:
        """The turns of a formatted conversation as an array of (role, text)."""
        parts = F.split(formatted, re.escape(f"{self.closing}\n"))
        head = rf"(?s)^{re.escape(self.opening)}((?:[^\\\n]|\\.)*+)\n"
        role = lambda part: F.regexp_replace(F.regexp_extract(part, head, 1), UNESCAPE, "$1")
        text = lambda part: F.regexp_replace(F.regexp_replace(part, head, ""), UNESCAPE, "$1")
        return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(role(p).alias("role"), text(p).alias("text")))


def _pick(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series(["".join(t[s["start"] : s["end"]] for s in places) for t, places in zip(texts, spans, strict=True)], dtype=object)


def trained_text(formatted: Column, spans: Column) -> Column:
    """The texts that a model is trained on, one after another, as they were before formatting."""
    return F.regexp_replace(F.pandas_udf(_pick, StringType())(formatted, spans), UNESCAPE, "$1")


def in_threads(turns: DataFrame, *, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Conversations without branches as replies: adds ``id`` and ``parent``, the turn before.

    Rows of one turn get one id; NULL turns come first.
    """
    place = F.dense_rank().over(Window.partitionBy(tree).orderBy(turn)).cast("long")
    return turns.withColumn("id", place).withColumn("parent", F.when(place > 1, place - 1))


def ancestors(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Who stands 1, 2, 4, ... replies above each message, and each message's score up to the root.

    ``nodes`` has ``node, above, score``. Finished messages take no part in further joins, so rounds
    end after the logarithm of the longest path. Messages in a circle of replies keep an ``above``.
    """
    exists = nodes.select(F.col("node").alias("above"), F.lit(True).alias("known"))
    checked = nodes.where("above is not null").join(exists, "above", "left")
    level = cut_lineage(
        checked.select("node", F.when(F.col("known"), F.col("above")).alias("above"), "score").unionByName(nodes.where("above is null"))
    )
    levels = []
    for _ in range(level.count().bit_length() + 1):
        climbing = level.where("above is not null")
        if climbing.isEmpty():
            break
        levels.append(climbing.select("node", "above"))
        upper = level.select(F.col("node").alias("above"), F.col("above").alias("higher"), F.col("score").alias("more"))
        higher = climbing.join(upper, "above").select("node", F.col("higher").alias("above"), (F.col("score") + F.col("more")).alias("score"))
        level = cut_lineage(higher.unionByName(level.where("above is null")))
    return levels, level


def best_paths(nodes: DataFrame, paths: int) -> DataFrame:
    """``path, rank, path_score, node, back`` for every message of the best paths of each tree.

    ``path`` is the last message of a path and ``back`` how many replies lie between. Every distance
    is one sum of powers of two, so taking or leaving each step up, longest first, meets every
    message of a path once.
    """
    levels, level = ancestors(nodes)
    finished = level.where("above is null").select("node", "score")
    last = finished.join(levels[0].select(F.col("above").alias("node")).distinct(), "node", "left_anti") if levels else finished
    order = Window.partitionBy("node.tree").orderBy(F.desc("score"), "node")
    ranked = last.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= paths)
    rows = ranked.select(F.col("node").alias("path"), "rank", F.col("score").alias("path_score"), "node", F.lit(0).cast("long").alias("back"))
    for step, jumps in reversed(list(enumerate(levels))):
        higher = F.struct(F.col("above").alias("node"), (F.col("back") + (1 << step)).alias("back"))
        both = F.array(F.struct("node", "back"), F.when(F.col("above").isNotNull(), higher))
        rows = rows.join(jumps, "node", "left").select("path", "rank", "path_score", F.explode(both).alias("at"))
        rows = rows.where("at is not null").select("path", "rank", "path_score", "at.node", "at.back")
    return rows


def format_conversations(
    messages: DataFrame, *, tree: str = "conv_id", score: str | None = None, paths: int = 1,
    trained: Sequence[str] = ("assistant",), template: Template = Template(),
) -> DataFrame:
    """The best ``paths`` paths of every tree of replies, each formatted as one conversation.

    ``messages`` has ``tree``, id, parent, role and text. A path's score is the sum of ``score`` over
    its messages (NULL counts as 0); ties go to the smaller last id. A parent that does not exist
    counts as none; messages that reply to each other in a circle belong to no path. Rows with one
    id, such as repeated ones, share its place and are all formatted there, by role and text. NULL
    roles and texts count as empty. Other columns are ignored.

    Returns ``tree``, last_id, rank, path_score, formatted, and trained: the places (start and end in
    characters) of the texts whose role is in ``trained``.
    """
    if any(len(m) < 2 or m[0] != template[0][0] or m[0] in m[1:] for m in template):
        raise ValueError(f"{template}: the marks must share a first character that occurs in them only there")
    key = lambda name: F.struct(F.col(tree).alias("tree"), F.col(name).alias("id"))
    value = F.coalesce(F.col(score).cast("double"), F.lit(0.0)) if score else F.lit(0.0)
    other = F.col("parent").isNotNull() & ~F.col("parent").eqNullSafe(F.col("id"))
    links = messages.select(key("id").alias("node"), F.when(other, key("parent")).alias("above"), value.alias("score"))
    nodes = cut_lineage(links.groupBy("node").agg(F.min("above").alias("above"), F.max("score").alias("score")))

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    head, body, tail = template.turn(text("role"), text("text"))
    rows = messages.select(key("id").alias("node"), text("role").alias("role"), head.alias("head"), body.alias("body"))
    placed = best_paths(nodes, paths).join(rows, "node")
    order = Window.partitionBy("path").orderBy(F.desc("back"), "role", "body").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    piece = F.concat("head", "body", tail)
    ended = placed.select("path", "rank", "path_score", "role", piece.alias("piece"), F.length("body").alias("size"), F.sum(F.length(piece)).over(order).alias("end"))
    stop = F.col("end") - len(template.closing) - 1
    span = F.struct((stop - F.col("size")).alias("start"), stop.alias("end"))
    whole = ended.groupBy("path").agg(
        F.first("rank").alias("rank"), F.first("path_score").alias("path_score"),
        F.sort_array(F.collect_list(F.struct("end", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("role").isin(*trained), span))).alias("trained"),
    )
    return whole.select(
        F.col("path.tree").alias(tree), F.col("path.id").alias("last_id"), "rank", "path_score",
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"), "trained",
    )
