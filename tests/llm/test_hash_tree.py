"""Row proofs against a tree built by hand over a few invented rows."""

import hashlib
import random

from pyspark.sql import functions as F

from rowsieve.llm.hash_tree import folded, prove_rows

SCHEMA = "doc_id long, source string, text string, root string, proof string, seen string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def up(nodes: list[str]) -> list[list[str]]:
    """All levels above ``nodes``, the lowest first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def beside(levels: list[list[str]], at: int) -> str:
    out = ""
    for level in levels[:-1]:
        run = at - at % 3
        out += "".join(x for i, x in enumerate(level[run : run + 3], run) if i != at)
        at //= 3
    return out


def test_proofs(spark):
    random.seed(4)
    groups = [None, "", "b", "é", "z", *("many" for _ in range(60))]
    rows = [(i, random.choice(groups), random.choice([None, "", "one\ntwo", "é\n", "plain"]), "clash", "clash", None) for i in random.sample(range(-50, 400), 180)]
    rows += rows[:4]  # repeated rows
    rows = [(*r[:5], r[2].replace("\n", "") if r[0] % 2 and r[2] else r[2]) for r in rows]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r: sha(value(r[0]) + value(r[1]) + value(r[2])) for r in rows}
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: up([leaf[r] for r in sorted((r for r in rows if r[1] == s), key=lambda r: r[0])]) for s in names}
    top = up([trees[s][-1][0] for s in names])

    found = prove_rows(docs, ("doc_id", "source", "text"), "source", "doc_id", seen={"text": "seen"}, height=2)
    flat = F.concat_ws("", F.transform("proof", lambda x: F.concat(x["left"], x["right"])))
    found = found.select("doc_id", "leaf", "subroot", "root", flat.alias("beside"), folded(F.col("seen_leaf"), F.col("proof")).alias("to"), folded(F.col("leaf"), F.col("proof")).alias("back")).collect()
    assert len(found) == len(rows) and all(r.back == r.root == top[-1][0] for r in found)
    by_id = {r[0]: r for r in rows}
    for r in found:
        row = by_id[r.doc_id]
        tree, name = trees[row[1]], names.index(row[1])
        assert (r.leaf, r.subroot) == (leaf[row], tree[-1][0])
        assert r.beside in {beside(tree, i) + beside(top, name) for i, x in enumerate(tree[0]) if x == r.leaf}
        assert (r.to == r.root) == (row[2] == row[5])


def test_few_rows(spark):
    columns = ("doc_id", "source", "text")
    assert prove_rows(spark.createDataFrame([], SCHEMA), columns, "source", "doc_id").count() == 0
    one = prove_rows(spark.createDataFrame([(5, None, None, None, None, None)], SCHEMA), columns, "source", "doc_id").first()
    assert one.leaf == one.subroot == one.root == sha("1:5--") and one.proof == []
