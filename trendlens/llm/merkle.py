"""A Merkle manifest of a dataset: one digest that vouches for every document, and
for each document the short proof that it belongs to the dataset.

Every document is a leaf. The leaves of a group (a language, say) stand in order,
and every eight neighbouring nodes become one node above them until one is left,
the group's root. The roots of the groups give the root of the dataset likewise.

A tree is cut into aligned subtrees of 4,096 leaves, which are built in parallel;
their roots are the leaves of the next, much smaller tree. The nodes of a subtree
are stored in van Emde Boas order: the tree is split at half its height, the upper
part is laid out first and then each lower part, all of them split the same way.
Nodes that a walk from leaf to root needs thus lie close together whatever the
size of a cache line or page, and the place of a node is found by arithmetic alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.corpus import stored

FAN_OUT = 8
# Levels of a subtree above its leaves.
LEVELS = 4
DIGEST = 64
# Rows that one partition can number, as monotonically_increasing_id defines it.
_PARTITION_BITS = 33


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's columns. Each enters with its length in bytes, and null as
    a dash, so no two different rows give the same input."""
    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def digest(*parts: bytes) -> bytes:
    return hashlib.sha256(b"".join(parts)).hexdigest().encode()


def tree_size(height: int) -> int:
    """Nodes of a full tree with ``height`` levels."""
    return (FAN_OUT**height - 1) // (FAN_OUT - 1)


def address(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the ``index``-th nodes at ``depth`` below the root, in the van Emde
    Boas order of a full tree with ``height`` levels."""
    if height == 1:
        return np.zeros_like(index)
    upper = height // 2
    if depth < upper:
        return address(upper, depth, index)
    width = FAN_OUT ** (depth - upper)
    return (
        tree_size(upper) + index // width * tree_size(height - upper)
        + address(height - upper, depth - upper, index % width)
    )


class Subtree:
    """An aligned subtree of ``count`` leaves with ``levels`` levels above them."""

    def __init__(self, count: int, levels: int, nodes: bytes | None = None):
        self.levels = levels
        self.counts = [-(-count // FAN_OUT ** (levels - depth)) for depth in range(levels + 1)]
        size = tree_size(levels + 1)
        self.nodes = np.zeros(size, f"S{DIGEST}") if nodes is None else np.frombuffer(nodes, f"S{DIGEST}")

    def level(self, depth: int) -> np.ndarray:
        return self.nodes[address(self.levels + 1, depth, np.arange(self.counts[depth]))]

    def runs(self, depth: int) -> list[bytes]:
        """The nodes at a depth, joined for each parent."""
        text, step = b"".join(self.level(depth).tolist()), FAN_OUT * DIGEST
        return [text[i: i + step] for i in range(0, len(text), step)]

    def fill(self, leaves: list[str]) -> None:
        found = np.array(leaves, f"S{DIGEST}")
        for depth in range(self.levels, -1, -1):
            self.nodes[address(self.levels + 1, depth, np.arange(len(found)))] = found
            found = np.array([digest(run) for run in self.runs(depth)], f"S{DIGEST}") if depth else found

    def siblings(self) -> Iterator[list[bytes]]:
        """For each leaf and each level up to the root, the nodes on its left and on
        its right under the same parent."""
        runs = [self.runs(depth) for depth in range(self.levels, 0, -1)]
        for leaf in range(self.counts[-1]):
            path, at = [], leaf
            for level in runs:
                at, place = divmod(at, FAN_OUT)
                run = level[at]
                path += [run[: place * DIGEST], run[(place + 1) * DIGEST:]]
            yield path


def _levels(size: int) -> int:
    """Levels of a subtree in a tree of ``size`` leaves; fewer if one node is left sooner."""
    return next((n for n in range(LEVELS) if FAN_OUT**n >= size), LEVELS)


BLOCK = "tree string, position bigint, size bigint, node string, nodes binary"


def _build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    size = int(rows["size"].iloc[0])
    subtree = Subtree(len(rows), _levels(size))
    subtree.fill(rows.sort_values("position")["node"].tolist())
    above = -(-size // FAN_OUT**LEVELS)
    return pd.DataFrame(
        [(*key, above, subtree.nodes[0].decode(), subtree.nodes.tobytes())], columns=["tree", "position", "size", "node", "nodes"]
    )


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree``, from 0, and its ``size``.

    Rows are sorted by range, so a large tree spreads over many partitions; only
    the row counts per tree and partition are summed up in order.
    """
    placed = stored(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", _PARTITION_BITS)),
        "merkle",
    )
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first")).select(
        "tree", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(tree).alias("size"),
    )
    return placed.join(parts, ["tree", "_part"]).withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _block() -> Column:
    return F.expr(f"position div {FAN_OUT**LEVELS}").alias("block")


def grow(leaves: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """The subtrees over numbered ``leaves`` (tree, position, size, node), then those
    over their roots, and so on until each tree has one root; as pairs of the leaves
    and the subtrees of each storey."""
    storeys = []
    while True:
        members = leaves.select("tree", "position", "size", "node")
        subtrees = stored(members.groupBy("tree", _block()).applyInPandas(_build, BLOCK), "merkle")
        storeys.append((leaves, subtrees))
        if (subtrees.agg(F.max("size")).first()[0] or 1) == 1:
            return storeys
        leaves = subtrees


ABOVE = "tree string, position bigint, path array<string>"
PROOF = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def _paths(rows: pd.DataFrame, above: pd.DataFrame) -> Iterator[tuple]:
    """The rows of a subtree in order, each with its siblings up to the last root."""
    rows, up = rows.sort_values("position"), above.iloc[0]
    subtree = Subtree(len(rows), _levels(int(rows["size"].iloc[0])), up["nodes"])
    rest = [part.encode() for part in up["path"]]
    for row, path in zip(rows.itertuples(index=False), subtree.siblings()):
        yield row, path + rest


def _extend(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    found = [(r.tree, r.position, [part.decode() for part in path]) for r, path in _paths(rows, above)]
    return pd.DataFrame(found, columns=["tree", "position", "path"])


def fold(leaf: bytes, path: list[bytes]) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for i in range(0, len(path), 2):
        leaf = digest(path[i], leaf, path[i + 1])
    return leaf


def _prove(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    up = above.iloc[0]
    found = [
        (r.doc_id, r.node, up["subroot"], up["root"], digest(*path).decode(), fold(r.claimed.encode(), path).decode())
        for r, path in _paths(rows, above)
    ]
    return pd.DataFrame(found, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def _downwards(storey: tuple[DataFrame, DataFrame], above: DataFrame, step, schema: str) -> DataFrame:
    """Carries the paths of a storey's subtrees on to the leaves under them."""
    leaves, subtrees = storey
    keyed = subtrees.select("tree", F.col("position").alias("block"), "nodes").join(
        above.withColumnRenamed("position", "block"), ["tree", "block"]
    )
    return leaves.drop("nodes").withColumn("block", _block()).groupBy("tree", "block").cogroup(
        keyed.groupBy("tree", "block")
    ).applyInPandas(step, schema)


def prove(leaves: DataFrame) -> DataFrame:
    """One row per leaf: doc_id, leaf, subroot, root, ``proof_sha256`` (the digest of
    all siblings on its way to the root, level by level) and ``folded_root``, the root
    that the ``claimed`` digest leads to with these siblings. It equals ``root`` only
    if the claimed document is the original.

    ``leaves`` needs doc_id, grp (its group), leaf and claimed. Groups stand in the
    order of their names, null first; the leaves of a group in that of doc_id, null
    first and repeated ids by their digest. An empty table gives an empty result.
    """
    kind = leaves.schema["doc_id"].dataType
    tree = F.when(F.col("grp").isNull(), "").otherwise(F.concat(F.lit("="), "grp"))
    rows = stored(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"), "claimed"), "merkle")
    documents = numbered(rows, ["doc_id", "node"]).withColumn("doc_id", F.col("doc_id").cast("string"))
    lower = grow(documents)
    subroots = lower[-1][1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    upper = grow(numbered(subroots, ["name"]))
    root = upper[-1][1].first()

    above = upper[-1][1].select("tree", "position", F.array().cast("array<string>").alias("path"))
    for storey in reversed(upper):
        above = _downwards((storey[0].select("tree", "position", "size"), storey[1]), above, _extend, ABOVE)
    names = upper[0][0].select("position", "name", F.col("node").alias("subroot"))
    above = stored(
        above.join(names, "position").select(
            F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("position"), "path", "subroot",
            F.lit(root and root["node"]).cast("string").alias("root"),
        ),
        "merkle",
    )
    ends = above.select("tree", "subroot", "root")
    paths = above.select("tree", "position", "path")
    for storey in reversed(lower[1:]):
        paths = _downwards((storey[0].select("tree", "position", "size"), storey[1]), paths, _extend, ABOVE)
    return _downwards(lower[0], paths.join(ends, "tree"), _prove, PROOF).withColumn("doc_id", F.col("doc_id").cast(kind))
