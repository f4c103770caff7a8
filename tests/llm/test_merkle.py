"""The layout of subtrees and the proofs of small trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm import merkle


@pytest.mark.parametrize("height", [1, 2, 3, 4, 5])
def test_layout_fills_every_place_once_and_keeps_subtrees_together(height):
    levels = [merkle.address(height, depth, np.arange(8**depth)) for depth in range(height)]
    assert sorted(np.concatenate(levels)) == list(range(merkle.tree_size(height)))
    assert levels[0][0] == 0
    if height == 4:  # halves of two levels: a node of the third level lies beside its children
        assert (levels[3].reshape(-1, 8) - levels[2][:, None] == np.arange(1, 9)).all()


@pytest.mark.parametrize("count", [1, 2, 8, 9, 64, 65, 600])
def test_siblings_lead_to_the_root(count):
    leaves = [merkle.digest(b"%d" % i).decode() for i in range(count)]
    tree = merkle.Subtree(count, merkle._levels(count))
    tree.fill(leaves)
    again = merkle.Subtree(count, tree.levels, tree.nodes.tobytes())
    paths = list(again.siblings())
    assert len(paths) == count and {merkle.fold(leaf.encode(), p) for leaf, p in zip(leaves, paths)} == {tree.nodes[0]}
    assert merkle.fold(b"0" * 64, paths[0]) != tree.nodes[0]


def test_any_changed_column_is_noticed(odd_docs, no_docs):
    def leaves(docs):
        leaf = merkle.record_digest("doc_id", "text", "source", "row")
        claimed = merkle.record_digest("doc_id", "text", F.when(F.col("doc_id") == 4, "forged").otherwise(F.col("source")), "row")
        return docs.select("doc_id", F.col("lang").alias("grp"), leaf.alias("leaf"), claimed.alias("claimed"))

    rows = merkle.prove(leaves(odd_docs)).collect()
    assert len(rows) == odd_docs.count() and len({r.root for r in rows}) == 1
    assert {r.doc_id for r in rows if r.folded_root != r.root} == {4}
    assert merkle.prove(leaves(no_docs)).count() == 0
