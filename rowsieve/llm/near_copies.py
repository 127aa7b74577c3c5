"""Near copies: texts whose sets of word groups are alike, by a forest of signature tries.

Each tree orders all texts by eight of their signature's values. Texts that share
a prefix in some tree are candidates; it is as long as it can be while two texts
that are just alike enough still meet with the chance asked for. Each is first held
against the least of those that share its prefix, and those that are not close to
it against each other. Candidates are then compared exactly.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rowsieve.llm.blocks import ASK_SCHEMA, NO_ID, Question, answer, answers_of, slices, text_arrays, with_answers
from rowsieve.llm.components import components
from rowsieve.llm.rolling import Windows, Words, mix
from rowsieve.llm.staging import id_and_text, stage

TREES, DEPTH = 24, 8
PORTION = 200_000  # texts whose prefixes share a bucket
TOGETHER = 1000  # texts compared with each other in one task
SLACK = 0.2  # how much less alike than asked for candidates may seem by their signatures
CLOSE = 0.9  # whatever is linked to a text this close to another seems alike enough to that one too
FACTORS = np.random.default_rng(77).integers(1, 2**31, (TREES * DEPTH, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def word_groups(offsets: np.ndarray, data: np.ndarray, words: int) -> list[np.ndarray]:
    """The distinct hashed groups of ``words`` consecutive words of each text; a shorter text is one group."""
    found = Words(data, offsets)
    window = Windows(found.hashes(data))
    first, last = found.first[:-1], found.first[1:]
    groups = window.every(words)
    return [np.unique(groups[a : b - words + 1]) if b - a >= words else window(np.array([a]), np.array([b]))[: b - a] for a, b in zip(first, last, strict=True)]


def signatures(groups: list[np.ndarray]) -> np.ndarray:
    """The least value of each hash function over each text's groups, 16 bits of it."""
    sizes = np.array([len(g) for g in groups])
    out = np.zeros((len(groups), TREES * DEPTH), dtype=np.uint16)
    some = np.flatnonzero(sizes)
    if len(some):
        flat = (np.concatenate(groups) >> np.uint64(32)).astype(np.uint32)
        first = (np.cumsum(sizes) - sizes)[some]
        value = np.empty_like(flat)
        for k, (shift, factor) in enumerate(FACTORS):
            np.multiply(np.bitwise_xor(flat, shift, out=value), factor, out=value)
            least = np.minimum.reduceat(value, first)
            out[some, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def _describe(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_arrays(batch["text"])
            for a, b in slices(offsets):
                groups = word_groups(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]], words)
                one, two = (np.array([mix(g ^ np.uint64(k)).sum(dtype=np.uint64) for g in groups], dtype=np.uint64).view(np.int64) for k in (1, 2))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][a:b], "one": one, "two": two, "signature": [s.tobytes() for s in signatures(groups)]})

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pydict({"block": [number], "ids": [batch["id"].to_numpy().tobytes()], "signatures": [b"".join(batch["signature"].to_pylist())]})
            number += 1


def prefix_depth(alike: float, recall: float) -> int:
    """The most values in a prefix by which two texts of similarity ``alike`` meet in some tree with chance ``recall``."""
    return next(d for d in range(DEPTH, -1, -1) if 1 - (1 - alike**d) ** TREES >= recall)


def _candidates(blocks: DataFrame, depth: int, buckets: int) -> DataFrame:
    """(a, b, keys): a text, the first one with which it shares a prefix of ``depth`` values in some tree, and those prefixes."""

    def asked(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Question, np.ndarray]]:
        for i in range(batch.num_rows):
            ids = np.frombuffer(batch["ids"][i].as_py(), dtype=np.int64)
            values = np.frombuffer(batch["signatures"][i].as_py(), dtype=np.uint16).reshape(len(ids), TREES, DEPTH).astype(np.uint64)
            key = np.tile(np.arange(TREES, dtype=np.uint64), (len(ids), 1))
            for d in range(depth):
                key = mix(key * np.uint64(0x10001) + values[:, :, d] + np.uint64(1))
            key = key.ravel()
            q = Question(key, mix(key + np.uint64(1)), buckets)
            first = np.full(len(q.keys), np.iinfo(np.int64).max)
            np.minimum.at(first, q.where, np.repeat(ids, TREES))
            yield i, ids, q, first, key

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, q, first, _ in asked(batch):
                yield q.rows(batch["block"][i].as_py(), lambda a, b, f=first: f[a:b].tobytes())

    def least(rows: pa.Table, keys: np.ndarray) -> np.ndarray:
        own = np.frombuffer(b"".join(rows["more"].to_pylist()), dtype=np.int64)
        order = np.lexsort((own, keys))
        start = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
        out = np.empty_like(own)
        out[order] = own[order][start][np.cumsum(start) - 1]
        return out

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, ids, q, _, key in asked(batch):
                first = q.answered(answers_of(batch, i), np.int64)[q.where].reshape(-1, TREES)
                order = np.argsort(first, axis=1)
                first, key = (np.take_along_axis(x, order, axis=1) for x in (first, key.reshape(-1, TREES)))
                other = first != ids[:, None]
                new = other.copy()
                new[:, 1:] &= first[:, 1:] != first[:, :-1]
                start = np.append(np.flatnonzero(new[other]), other.sum()).astype(np.int32)
                keys = pa.ListArray.from_arrays(start, key[other].view(np.int64))
                yield pa.RecordBatch.from_pydict({"a": np.repeat(ids, new.sum(axis=1)), "b": first[new], "keys": keys})

    return with_answers(blocks, answer(blocks.mapInArrow(ask, ASK_SCHEMA), least)).mapInArrow(pairs, "a long, b long, keys array<long>")


def _in_parts(members: DataFrame, group: str) -> DataFrame:
    """Deal the rows (group, id, ...) out for comparison within each group: (left, right) is a pair of parts, and a task of its own."""
    sizes = stage(members.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(group, F.ceil(F.col("n") / TOGETHER).alias("parts")), "groups")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = members.join(sizes, group).withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select(*members.columns, "part", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"))


def _roots(linked: np.ndarray) -> np.ndarray:
    """The least index that each one reaches through links."""
    root = np.arange(len(linked))
    while True:
        low = np.minimum(root, np.where(linked, root, len(root)).min(axis=1, initial=len(root)))
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _meet(alike: float) -> Callable:
    """(a, b): texts tied by signatures whose share of equal values is ``alike`` or more."""

    def run(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        values = np.frombuffer(b"".join(rows["signature"].to_pylist()), dtype=np.uint16).reshape(len(ids), -1).T
        same = np.zeros((len(ids), len(ids)), dtype=np.uint8)
        for v in values:
            same += v[:, None] == v
        root = _roots(same >= alike * len(values))
        tied = root != np.arange(len(ids))
        return pa.table({"a": ids[tied], "b": ids[root[tied]]})

    return run


@F.pandas_udf(DoubleType())
def _alike(one: pd.Series, two: pd.Series) -> pd.Series:
    """The share of equal signature values."""
    a, b = (np.frombuffer(b"".join(x), dtype=np.uint16).reshape(len(x), -1) for x in (one, two))
    return pd.Series((a == b).mean(axis=1))


def _compare(words: int, alike: float) -> Callable:
    """Exact comparison of the texts of one group, or of two parts of a large one."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        groups = []
        for batch in rows.select(["text"]).to_batches():
            offsets, data = text_arrays(batch["text"])
            for a, b in slices(offsets):
                groups += word_groups(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]], words)
        ids, part, sizes = rows["id"].to_numpy(), rows["part"].to_numpy(), np.array([len(g) for g in groups])
        _, column, count = np.unique(np.concatenate(groups), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ids)), sizes)
        shared = count[column] > 1
        column, row = np.unique(column[shared], return_inverse=True)[1], row[shared]
        common, width = np.zeros((len(ids), len(ids)), dtype=np.float32), 4096
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        for at in range(0, int(column.max(initial=-1)) + 1, width):
            a, b = np.searchsorted(column, [at, at + width])
            has = np.zeros((len(ids), min(width, int(column[-1]) + 1 - at)), dtype=np.float32)
            has[row[a:b], column[a:b] - at] = 1
            common += has @ has.T
        linked = common >= alike * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(linked, False)
        if rows["left"][0].as_py() != rows["right"][0].as_py():
            linked &= part[:, None] != part
        return pa.table({"id": ids, "links": linked.sum(axis=1), "root": ids[_roots(linked)]})

    return run


def find_near_copies(docs: DataFrame, words: int = 5, alike: float = 0.8, recall: float = 0.9995, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts that are linked by near copies.

    Two texts are linked if the Jaccard similarity of their sets of ``words``
    consecutive words is ``alike`` or more; ``recall`` is the chance that two just
    that similar share a prefix, whatever else the corpus holds. A text of fewer words is one group of
    all its words. Texts with the same set are copies and stand for one text;
    those without any word (null or empty) are copies too.

    Returns for each row: doc_id, class_id (smallest id of its group of linked
    texts), copy_of (smallest id with the same set) and n_links (other texts it is
    linked to, each with its copies counted once). Rows without an id form one group.
    """
    source = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.coalesce("doc_id", F.lit(int(NO_ID))))
    rows = stage(source.mapInArrow(_describe(words), "doc_id long, one long, two long, signature binary"), "signatures")
    texts = stage(rows.groupBy("one", "two").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "texts")
    blocks = stage(texts.select("id", "signature").mapInArrow(_pack, "block long, ids binary, signatures binary"), "forest")
    buckets = 1 + texts.count() // PORTION
    one, two = (texts.select(F.col("id").alias(k), F.col("signature").alias(f"of_{k}")) for k in "ab")
    pairs = _candidates(blocks, prefix_depth(alike, recall), buckets).join(one, "a").join(two, "b")
    pairs = stage(pairs.select("a", "b", "keys", _alike("of_a", "of_b").alias("alike")), "pairs")
    apart = _in_parts(pairs.where(F.col("alike") < CLOSE).select(F.explode("keys").alias("key"), F.col("a").alias("id")), "key")
    met = apart.join(texts.select("id", "signature"), "id").groupBy("key", "left", "right").applyInArrow(_meet(alike - SLACK), "a long, b long")
    groups = components(pairs.where(F.col("alike") >= alike - SLACK).select("a", "b").unionByName(met))
    members = _in_parts(groups, "root")
    compared = members.join(source.withColumnRenamed("doc_id", "id"), "id").groupBy("root", "left", "right").applyInArrow(_compare(words, alike), "id long, links long, root long")
    compared = stage(compared, "compared")
    links = compared.groupBy("id").agg(F.sum("links").alias("n_links"))
    classes = components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = stage(texts.drop("signature").join(links, "id", "left").join(classes, "id", "left"), "classes")
    real = lambda c: F.when(c != int(NO_ID), c)
    return rows.drop("signature").join(known, ["one", "two"]).select(real(F.col("doc_id")).alias("doc_id"), real(F.coalesce("root", "id")).alias("class_id"), real(F.col("id")).alias("copy_of"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
