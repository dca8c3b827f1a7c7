"""The manifest's roots and siblings against a plain tree built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tunelake.llm import merkle
from tunelake.session import scratch_dir

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, later string, tree int, `index` string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i : i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def path(tree, i):
    steps = []
    for nodes in tree[:-1]:
        start = i // 16 * 16
        steps.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 16])))
        i //= 16
    return steps


def expected(rows):
    """(doc_id, leaf, subroot, root, siblings, folded root) of every row."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: levels([leaf(r) for r in ordered[s]]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    for at, s in enumerate(sources):
        for i, row in enumerate(ordered[s]):
            steps = path(trees[s], i) + path(top, at)
            node = leaf((*row[:4], row[5]))
            for left, right in steps:
                node = sha(left + node + right)
            yield row[0], leaf(row), trees[s][-1][0], top[-1][0], "".join(a + b for a, b in steps), node


def proofs(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.prove_documents(docs, scratch_dir(spark, "manifest"), "later")
    return found.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("steps")), "folded_root")


def test_proofs_equal_a_plain_tree(spark):
    """One source fills more than a block; others are tiny; nulls, repeats and changed texts are among the rows."""
    rows = [(i, "large", "en", i, f"text {i}", f"text {i}" if i % 7 else "changed", 1, "x") for i in range(4200)]
    rows += [(i, f"s{i % 20}", None, None, "é" * i, "é" * i, None, None) for i in range(40)]
    rows += [(1, None, "en", 3, None, None, 0, ""), (2, None, "en", 3, None, "", 0, ""), (None, "", "", 0, "", None, 0, ""),
             (5, "twice", "en", 1, "a", "a", 0, ""), (5, "twice", "en", 1, "a", "a", 0, ""), (5, "twice", "en", 1, "b", "b", 0, "")]
    assert sorted(map(tuple, proofs(spark, rows).collect()), key=str) == sorted(expected(rows), key=str)


@pytest.mark.parametrize("count", [0, 1])
def test_tiny_tables(spark, count):
    """A lone document is the root itself; an empty table gives no rows."""
    rows = [(1, "s", "en", 1, "a", "a", 1, "x")][:count]
    assert [tuple(r) for r in proofs(spark, rows).collect()] == list(expected(rows))


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 257, 300])
def test_places_find_every_node(leaves):
    """The worked-out places name each node of the log once, and the siblings there fold to its end."""
    top = merkle.levels_above(leaves)
    log = merkle.append_nodes([sha(str(i)) for i in range(leaves)], top)
    tree = levels([sha(str(i)) for i in range(leaves)])
    found = {merkle.place(k, i, leaves, top): node for k, nodes in enumerate(tree) for i, node in enumerate(nodes)}
    assert [found[i] for i in range(len(log))] == log and len(found) == len(log)
    assert [[(s["left"], s["right"]) for s in steps] for steps in merkle.sibling_steps(log, leaves, top)] == [path(tree, i) for i in range(leaves)]
