"""A dataset's manifest as a hash tree, with a proof for every row.

Each group of rows has a tree of its own over their digests, and the groups' roots have one
above them. Nodes are labelled by level and place. They are hashed in the order of labels: a
priority queue holds the digests sent ahead to parents until their turn comes. A sweep back
in reversed order hands each node its parent's proof, to which it adds its siblings.

No task holds a whole tree. It takes a stretch of neighbouring nodes, whose queue is short,
and between tasks Spark's sorted shuffle carries the messages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.operators.sequence import with_sequence_id
from starline.session import freeze

Run = tuple[int, int, list[str]]


@dataclass(frozen=True)
class Shape:
    """The children of a node, and the levels of the tree that a task takes at a time."""

    arity: int = 16
    levels: int = 3

    @property
    def stretch(self) -> int:
        """How many neighbouring nodes a task takes."""
        return self.arity**self.levels

    def levels_over(self, size: int) -> int:
        """How many levels a task adds in a tree that has ``size`` nodes in a row: all, or until one node remains."""
        levels = 0
        while size > 1 and levels < self.levels:
            size = -(-size // self.arity)
            levels += 1
        return levels


def digest(values: Sequence[Column]) -> Column:
    """The SHA-256 of a row's values as lowercase hex: each as its UTF-8 length, a colon and its text, or a dash for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; it differs from the true one if the row was changed."""
    levels = F.filter(F.split(proof, "/"), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda node, level: F.sha2(F.replace(level, F.lit("*"), node), 256))


def siblings(proof: Column) -> Column:
    """The digests in a proof, one after the other."""
    return F.translate(proof, "*/", "")


def hashed_forward(digests: list[str], arity: int, levels: int) -> tuple[list[Run], str]:
    """The runs of siblings (level, parent, digests) in the order of their parents' labels, and the last node's digest."""
    queue = [(1, place // arity, place, node) for place, node in enumerate(digests)]  # sorted, and so a heap
    runs = []
    while queue[0][0] <= levels:
        level, parent = queue[0][:2]
        run = []
        while queue and queue[0][:2] == (level, parent):
            run.append(heappop(queue)[3])
        runs.append((level, parent, run))
        heappush(queue, (level + 1, parent // arity, parent, hashlib.sha256("".join(run).encode()).hexdigest()))
    return runs, queue[0][3]


def proofs_backward(runs: list[Run], arity: int, levels: int, above: str) -> list[str]:
    """The proof of each of the first nodes, given that of the last one.

    A proof has for each level the siblings in order, an asterisk where the node stands, and a slash.
    """
    sent = {(levels, 0): above}
    for level, parent, run in reversed(runs):
        rest = sent.pop((level, parent))
        for k in range(len(run)):
            sent[level - 1, parent * arity + k] = f"{''.join(run[:k])}*{''.join(run[k + 1 :])}/{rest}"
    return [sent[0, place] for place in range(len(sent))]


def _stretch(shape: Shape) -> Column:
    return F.floor(F.col("__place") / shape.stretch).cast("long").alias("__stretch")


def _raised(nodes: DataFrame, shape: Shape) -> DataFrame:
    """The nodes that remain of each stretch, as the next nodes of their trees."""

    def hashed(key: tuple, rows: pa.Table) -> pa.Table:
        size = rows["__size"][0].as_py()
        _, top = hashed_forward(rows.sort_by("__place")["__digest"].to_pylist(), shape.arity, shape.levels_over(size))
        return pa.table({"__tree": [key[0].as_py()], "__place": [key[1].as_py()], "__size": [-(-size // shape.stretch)], "__digest": [top]})

    rows = nodes.select("__tree", "__place", "__size", "__digest")
    return rows.groupBy("__tree", _stretch(shape)).applyInArrow(hashed, "__tree long, __place long, __size long, __digest string")


def _lowered(nodes: DataFrame, above: DataFrame, shape: Shape) -> DataFrame:
    """The nodes with their proofs, and what else the nodes ``above`` them know (__subroot)."""

    def handed(rows: pa.Table, parents: pa.Table) -> pa.Table:
        rows = rows.sort_by("__place")
        levels = shape.levels_over(rows["__size"][0].as_py())
        runs, _ = hashed_forward(rows["__digest"].to_pylist(), shape.arity, levels)
        proofs = proofs_backward(runs, shape.arity, levels, parents["__proof"][0].as_py())
        subroot = pa.array([parents["__subroot"][0].as_py()] * rows.num_rows, pa.string())
        return rows.append_column("__proof", pa.array(proofs, pa.string())).append_column("__subroot", subroot)

    schema = nodes.withColumns({"__proof": F.lit(None).cast("string"), "__subroot": F.lit(None).cast("string")}).schema
    parents = above.select("__tree", F.col("__place").alias("__stretch"), "__proof", "__subroot")
    return nodes.groupBy("__tree", _stretch(shape)).cogroup(parents.groupBy("__tree", "__stretch")).applyInArrow(handed, schema)


def _rounds(nodes: DataFrame, shape: Shape) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each round from the leaves up, and the root of every tree."""
    rounds, largest = [nodes], nodes.agg(F.max("__size")).first()[0] or 1
    while True:
        top = freeze(_raised(rounds[-1], shape))
        if largest <= shape.stretch:
            return rounds, top
        rounds.append(top)
        largest = -(-largest // shape.stretch)


def with_proofs(leaves: DataFrame, group_column: str = "source", id_column: str = "doc_id", leaf_column: str = "leaf", shape: Shape = Shape()) -> DataFrame:
    """Add to each row its group's root (subroot), the root of all groups (root) and its proof.

    Within a group rows stand in the order of ids; while more than one node remains, every 16
    successive ones, or those that are left at the end, become the hash of their digests. The
    groups' roots, in the order of groups, are joined likewise. Null groups and ids come first and
    count like others; rows that share an id stand in the order of their digests. Columns named
    subroot, root or proof are replaced. An empty table gives an empty result.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    columns = [F.col(f"`{c}`") for c in leaves.columns]
    group, leaf = F.col(f"`{group_column}`"), F.col(f"`{leaf_column}`")
    placed = with_sequence_id(leaves, "__at", [group, F.col(f"`{id_column}`"), leaf], start=0)
    # A tree is named by the place of its first leaf among all, so that trees sort as their groups do.
    trees = placed.groupBy(group.alias("__group")).agg(F.min("__at").alias("__tree"), F.count("*").alias("__size"))
    joined = placed.join(trees, group.eqNullSafe(F.col("__group")))
    nodes = joined.select(*columns, "__tree", (F.col("__at") - F.col("__tree")).alias("__place"), "__size", leaf.alias("__digest"))
    rounds, subroots = _rounds(nodes, shape)

    count = subroots.count()
    numbered = with_sequence_id(subroots.select(F.col("__tree").alias("__of"), "__digest"), "__place", ["__of"], start=0)
    upper = numbered.select("__of", F.lit(0).cast("long").alias("__tree"), "__place", F.lit(count).cast("long").alias("__size"), "__digest")
    upper_rounds, root = _rounds(upper, shape)

    above = root.select("__tree", "__place", F.lit("").alias("__proof"), F.lit(None).cast("string").alias("__subroot"))
    for some in reversed(upper_rounds):
        above = _lowered(some, above, shape)
    above = above.select(F.col("__of").alias("__tree"), F.lit(0).cast("long").alias("__place"), "__proof", F.col("__digest").alias("__subroot"))
    for some in reversed(rounds):
        above = _lowered(some, above, shape)
    top = root.first()
    return above.select(*columns, F.col("__subroot").alias("subroot"), F.lit(top and top["__digest"]).cast("string").alias("root"), F.col("__proof").alias("proof"))
