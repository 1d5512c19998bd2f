"""Reply trees turned into training conversations.

Messages point to the message they answer. Every root-to-leaf path is a possible
conversation; the best ones of each tree, ranked by their mean score, are formatted.
Paths are followed by iterated self-joins that double their reach, so a thread of a
million replies takes twenty rounds, and only ids and scores take part in them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SAYS, END = "<turn>", "<says>", "</turn>"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(rf"{START}((?:[^\\]|\\.)*?){SAYS}((?:[^\\]|\\.)*?){END}", re.DOTALL)


def escape(text: str | None) -> str:
    """The text with a backslash before each backslash and before each mark of the template."""
    text = (text or "").replace("\\", "\\\\")
    for mark in (START, SAYS, END):
        text = text.replace(mark, "\\" + mark)
    return text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str | None, str | None]], trained_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans (code points, end exclusive) that training takes its loss on."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + SAYS, escape(text)
        if role == trained_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """(tree, leaf, node, from_leaf) for each message on the ``paths`` best root-to-leaf paths of each tree.

    ``messages`` has tree, node (unique in its tree), parent (null at a root) and score. Paths
    rank by mean score, then length, then leaf; a null score counts as zero. A message whose
    parent is missing is a root. Messages that answer each other in a circle are on no path.
    """
    links = messages.select("tree", "node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    known = links.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    reach = (
        links.join(known, ["tree", "parent"], "left")
        .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("above"), F.lit(1).cast("long").alias("length"), "total")
        .checkpoint()
    )
    parents = reach.where("above is not null").select("tree", F.col("above").alias("node"))
    leaves = reach.select("tree", "node").join(parents, ["tree", "node"], "left_anti")
    rounds = []
    most = max(1, reach.count()).bit_length()
    while len(rounds) < most and not reach.where("above is not null").isEmpty():
        rounds.append(reach.where("above is not null").select("tree", "node", "above", "length"))
        up = reach.select("tree", F.col("node").alias("above"), F.col("above").alias("next"),
                          F.col("length").alias("more"), F.col("total").alias("extra"))
        climbed = (
            reach.where("above is not null").join(up, ["tree", "above"])
            .select("tree", "node", F.col("next").alias("above"), (F.col("length") + F.col("more")).alias("length"),
                    (F.col("total") + F.col("extra")).alias("total"))
        )
        reach = reach.where("above is null").unionByName(climbed).checkpoint()
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), F.desc("length"), "node")
    ends = reach.where("above is null").join(leaves, ["tree", "node"], "left_semi").withColumn("rank", F.row_number().over(rank))
    path = ends.where(F.col("rank") <= paths).select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("from_leaf"))
    for jump in reversed(rounds):  # each node so far leads to the one half as far above as in the round before
        further = path.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), (F.col("from_leaf") + F.col("length")).alias("from_leaf"))
        path = path.unionByName(further).checkpoint()  # else each round would double the plan
    return path


def format_conversations(messages: DataFrame, paths: int = 1, trained_role: str = "assistant") -> DataFrame:
    """(tree, leaf, formatted, loss_spans) for the best paths of each tree of ``messages``.

    ``messages`` has the columns of ``best_paths``, role and text; null roles and texts count as
    empty. A conversation is put together in one task, as it becomes one string.
    """
    said = best_paths(messages, paths).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    whole = said.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct((-F.col("from_leaf")).alias("at"), "role", "text"))).alias("turns"))
    kind = messages.schema["tree"].dataType.simpleString(), messages.schema["node"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns], trained_role) for turns in batch.column("turns").to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in made],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("leaf"), pa.array([f for f, _ in made], pa.string()), spans],
                names=["tree", "leaf", "formatted", "loss_spans"])

    return whole.mapInArrow(run, f"tree {kind[0]}, leaf {kind[1]}, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations as a reader gets them, to compare with what went in.

    n_turns and turns_sha256 are of the parsed turns, loss_chars and loss_sha256 of the unescaped
    text under the loss mask.
    """
    kind = conversations.schema["tree"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = parse_turns(text)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((len(turns), _sha256(told), len(loss), _sha256(loss), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["tree", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.select("tree", "formatted", "loss_spans").mapInArrow(
        run, f"tree {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def threads(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees: each turn answers the one before.

    Turns of equal number stand in the order of role and text; repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text", F.lit(1.0).alias("score")
    ).withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))
