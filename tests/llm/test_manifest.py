"""Hash trees against a plain recursion over lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from flowlens.llm.manifest import fold, manifest, row_digest, siblings


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _plain_tree(nodes):
    """The root, and for each node the siblings up to it."""
    proofs, members = [""] * len(nodes), [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for start in runs:
            run = range(start, min(start + 3, len(nodes)))
            for k in run:
                for leaf in members[k]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != k)
        members = [sum(members[k:k + 3], []) for k in runs]
        nodes = [_hash(*nodes[k:k + 3]) for k in runs]
    return nodes[0], proofs


SIZES = {None: 1, "": 2, "a": 3, "b": 4, "hot": 500, "é": 82, "z": 81, "zz": 28}


@pytest.mark.parametrize("levels", [2, 8])
def test_equals_a_plain_tree(spark, levels):
    rows = [(1000 * g + 3 * k, name, f"text {k % 7}") for g, (name, n) in enumerate(SIZES.items()) for k in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(6)
    leaf = row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    proven = manifest(table.select("*", leaf.alias("leaf")), "source", ["doc_id"], levels=levels)
    found = {r.doc_id: r for r in proven.select(
        "*", siblings(F.col("witness")).alias("proof"), fold(F.col("leaf"), F.col("witness")).alias("folded")).collect()}

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    leaves = {}
    for doc_id, source, text in rows:
        leaves.setdefault(source, []).append((doc_id, _hash(field(doc_id), field(source), field(text))))
    trees = {source: _plain_tree([digest for _, digest in nodes]) for source, nodes in leaves.items()}
    names = sorted(SIZES, key=lambda s: (s is not None, (s or "").encode()))
    root, above = _plain_tree([trees[s][0] for s in names])
    assert len(found) == len(rows)
    for place, source in enumerate(names):
        subroot, proofs = trees[source]
        for (doc_id, digest), proof in zip(leaves[source], proofs):
            row = found[doc_id]
            assert (row.leaf, row.subroot, row.root, row.folded) == (digest, subroot, root, root)
            assert row.proof == proof + above[place]


def test_small_and_odd_tables(spark):
    schema = "doc_id long, source string, leaf string"
    assert manifest(spark.createDataFrame([], schema), "source", ["doc_id"]).isEmpty()
    one = manifest(spark.createDataFrame([(1, None, "aa")], schema), "source", ["doc_id"]).first()
    assert (one.witness, one.subroot, one.root) == ([], "aa", "aa")
    repeated = manifest(spark.createDataFrame([(None, "s", "aa")] * 4, schema), "source", ["doc_id"])
    assert repeated.count() == 4
    assert repeated.select(fold(F.col("leaf"), F.col("witness")) == F.col("root")).distinct().first()[0]


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = spark.createDataFrame([(k, "s", f"{k:064x}") for k in range(10)], "doc_id long, source string, leaf string")
    changed = manifest(rows, "source", ["doc_id"]).select(fold(F.sha2("leaf", 256), F.col("witness")) == F.col("root"))
    assert not any(r[0] for r in changed.collect())
