"""A hash tree over the rows of a dataset, and a proof for every row.

Rows are leaves. Leaves of one group, in order, and then the groups' roots form
trees in which three consecutive nodes have one parent, the SHA-256 of their
digests. Whoever knows only the root can check any single row with its proof,
the digests beside the row's path.

Trees are stored as records from a digest to its children, in segments of a few
levels. A row's place in its group, written in base three, says which child to
take at each step down from the root; the other children are its proof. Rows with
the same path so far go down together, so a step never serves more rows than one
segment has leaves, however large a group is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.llm.staging import stage

FAN = 3
#: Levels in one stored segment: 3 ** 7 = 2187 leaves.
HEIGHT = 7
PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
PROOF_SQL = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (hex) of the values in turn: ``-`` for null, else byte length, colon and text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to beside the digests of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``rank`` in its ``tree`` by ``order``, from 0, and the tree's ``size``.

    Nodes are dealt by ranges of tree and order, so a large tree takes many tasks;
    only one row for each tree and range is added up in order.
    """
    sorted_nodes = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stage(sorted_nodes.withColumn("place", F.monotonically_increasing_id()), "placed").withColumn("part", F.shiftright("place", 33))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    runs = runs.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return placed.join(runs, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "part", "shift")


class HashTrees:
    """Trees over ``nodes`` (tree, rank, size, digest), stored in segments of ``height`` levels."""

    def __init__(self, nodes: DataFrame, height: int = HEIGHT):
        self.span = FAN**height
        self.segments: list[DataFrame] = []
        span = self.span

        def fold(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("rank")
            digests, size, levels, children = rows["digest"].to_pylist(), rows["size"][0].as_py(), 0, {}
            while levels < height if size > span else len(digests) > 1:
                runs = [digests[i : i + FAN] for i in range(0, len(digests), FAN)]
                digests = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
                children.update(zip(digests, runs, strict=True))
                levels += 1
            made = {"tree": [rows["tree"][0].as_py()], "rank": [rows["chunk"][0].as_py()], "size": [-(-size // span)], "digest": digests, "levels": [levels]}
            types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int32())
            table = pa.table({k: pa.array(v, t) for (k, v), t in zip(made.items(), types, strict=True)})
            return table.append_column("children", pa.array([list(children.items())], pa.map_(pa.string(), pa.list_(pa.string()))))

        most = None
        while most is None or most > 1:
            chunks = nodes.select("tree", "rank", "size", "digest", F.floor(F.col("rank") / span).alias("chunk")).groupBy("tree", "chunk")
            nodes = stage(chunks.applyInArrow(fold, "tree string, rank long, size long, digest string, levels int, children map<string,array<string>>"), "segments")
            self.segments.append(nodes)
            most = nodes.agg(F.max("size")).first()[0] or 0
        #: One row for each tree: tree, digest.
        self.roots = nodes.select("tree", "digest")

    def prove(self, wanted: DataFrame, start: DataFrame) -> DataFrame:
        """Add ``proof`` and ``subroot`` to the rows of ``wanted`` (tree, rank, ...).

        ``start`` says for each tree (tree, digest, subroot, proof) where the way
        down begins and what lies beside the way to there.
        """
        span = self.span
        paths = start.select("tree", F.lit(0).cast("long").alias("rank"), "digest", "subroot", "proof")

        def walk(rows: pa.Table, segment: pa.Table) -> pa.Table:
            digest, levels, subroot, above = (segment[c][0].as_py() for c in ("digest", "levels", "subroot", "proof"))
            children = dict(segment["children"][0].as_py())
            found, left, right, ends = [], [], [], [0]
            for rank in rows["rank"].to_pylist():
                node, place, beside = digest, rank % span, []
                for level in reversed(range(levels)):
                    digit = place // FAN**level % FAN
                    run = children[node]
                    beside.append(("".join(run[:digit]), "".join(run[digit + 1 :])))
                    node = run[digit]
                found.append(node)
                for a, b in reversed(beside):
                    left.append(a)
                    right.append(b)
                for step in above:
                    left.append(step["left"])
                    right.append(step["right"])
                ends.append(len(left))
            steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
            more = {"digest": pa.array(found, pa.string()), "subroot": pa.array([subroot] * len(rows), pa.string()), "proof": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)}
            kept = [c for c in rows.column_names if c not in (*more, "chunk")]
            return pa.table({**{c: rows[c] for c in kept}, **more})

        for level in reversed(range(len(self.segments))):
            asked = wanted if level == 0 else wanted.select("tree", F.floor(F.col("rank") / span**level).alias("rank")).distinct()
            stored = self.segments[level].select("digest", "levels", "children").dropDuplicates(["digest"])
            here = stored.join(paths, "digest").withColumn("chunk", F.col("rank"))
            asked = asked.withColumn("chunk", F.floor(F.col("rank") / span))
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in asked.schema if f.name not in ("digest", "subroot", "proof", "chunk"))
            paths = asked.groupBy("tree", "chunk").cogroup(here.groupBy("tree", "chunk")).applyInArrow(walk, f"{fields}, digest string, subroot string, proof {PROOF_SQL}")
        return paths


def prove_rows(docs: DataFrame, columns: tuple[str, ...], group: str, order: str, seen: dict[str, str] | None = None, height: int = HEIGHT) -> DataFrame:
    """A proof for every row of ``docs``: ``order``, leaf, seen_leaf, subroot, root, proof.

    A leaf is the ``row_digest`` of ``columns``. Leaves of equal ``group`` (null is a
    group too) ascend by the integer column ``order``, rows that tie there by digest;
    groups ascend by their text's bytes, null first. ``seen`` names, for some of the columns, others that hold
    what a reader received; ``seen_leaf`` is the digest with these. ``folded(seen_leaf,
    proof)`` equals ``root`` only where nothing has changed.

    Repeated rows are leaves of their own. Other columns don't count. An empty
    table has no root and gives no rows.
    """
    seen = seen or {}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0")).alias("tree"),
        F.col(order).cast("long").alias("row_order"),
        row_digest(*columns).alias("digest"),
        row_digest(*[seen.get(c, c) for c in columns]).alias("seen_leaf"),
    )
    leaves = stage(numbered(stage(leaves, "leaves"), "row_order", "digest"), "leaves")
    groups = HashTrees(leaves, height)
    roots = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    roots = stage(numbered(roots, "name"), "roots")
    top = HashTrees(roots, height)
    root = top.roots.first()
    root = F.lit(root["digest"] if root else None).cast("string")
    start = top.prove(roots, top.roots.select("tree", "digest", F.col("digest").alias("subroot"), F.array().cast(PROOF_SQL).alias("proof")))
    start = start.select(F.col("name").alias("tree"), "digest", F.col("digest").alias("subroot"), "proof")
    found = groups.prove(leaves, start)
    return found.select(F.col("row_order").alias(order), F.col("digest").alias("leaf"), "seen_leaf", "subroot", root.alias("root"), "proof")
