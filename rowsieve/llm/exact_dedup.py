"""Exact copies, found through an index of the texts seen so far.

The index is a minimal perfect hash for each shard: as many slots as distinct
digests, each holding the full digest and the id of the row that stays. A
lookup compares the whole digest, so a text that is not in the index is never
taken for a copy. Texts the index does not know are grouped among themselves.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.blocks import ASK_SCHEMA, NO_ID, Question, answer, answers_of, with_answers
from rowsieve.llm.rolling import mix
from rowsieve.llm.staging import id_and_text, stage

SHARD = 1_000_000
INDEX = -1  # the block number of index rows among the questions


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of white space is one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256))


@dataclass
class PerfectHash:
    """Slots 0 to n-1 for n keys (pairs of 64-bit numbers).

    In each level a key that is alone on its bit gets that bit's rank as its
    slot; the others try the next level.
    """

    levels: list[np.ndarray]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            at = cls._place(left, len(levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            levels.append(alone)
            left = left[~alone[at]]
        return cls(levels)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] + keys[:, 1] * np.uint64(2 * level + 1)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; any slot or -1 for a key that was not given to ``build``."""
        out, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, alone in enumerate(self.levels):
            at = self._place(keys[left], level, len(alone))
            rank = np.cumsum(alone)
            found = alone[at]
            out[left[found]] = base + rank[at[found]] - 1
            base, left = base + rank[-1], left[~found]
        return out


def build_index(winners: DataFrame, shards: int) -> DataFrame:
    """Index of ``winners`` (distinct digest, keep_id): one row for each shard."""

    def build(rows: pa.Table) -> pa.Table:
        digests = np.frombuffer(b"".join(rows["digest"].to_pylist()), dtype=np.uint64).reshape(-1, 4)
        hashed = PerfectHash.build(digests[:, :2])
        slots = np.argsort(hashed(digests[:, :2]))
        index = pickle.dumps((hashed, digests[slots], rows["keep_id"].to_numpy()[slots]))
        return pa.table({"block": [INDEX], "bucket": rows["shard"][:1], "size": [0], "keys": [b""], "more": [index]}, schema=pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("more", pa.binary())]))

    shard = F.pmod(_first_number("digest"), F.lit(shards))
    return winners.withColumn("shard", shard).groupBy("shard").applyInArrow(build, ASK_SCHEMA)


def _first_number(digest: str) -> Column:
    """The number in bytes 17 to 20 of the digest, as ``_spread`` has it."""
    return F.conv(F.hex(F.substring(F.col(digest), 17, 4)), 16, 10).cast("long")


def _spread(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, 2]).view(">u4")[::2].astype(np.uint64)


def _lookup(rows: pa.Table, keys: np.ndarray) -> np.ndarray:
    """The id that stays for each asked digest; one more than NO_ID if the index does not hold it."""
    asked = np.frombuffer(b"".join(m for b, m in zip(rows["block"].to_pylist(), rows["more"].to_pylist(), strict=True) if b != INDEX), dtype=np.uint64).reshape(-1, 4)
    out = np.full(len(asked), NO_ID + 1)
    if rows["block"][0].as_py() == INDEX and len(asked):
        hashed, digests, keep = pickle.loads(rows["more"][0].as_py())
        slot = hashed(asked[:, :2])
        same = (slot >= 0) & (digests[slot] == asked).all(axis=1)
        out[same] = keep[slot[same]]
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([batch["doc_id"].to_numpy().tobytes()]), pa.array([b"".join(batch["digest"].to_pylist())])], ["block", "ids", "digests"])
            number += 1


def _unpack(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for i in range(batch.num_rows):
        yield i, np.frombuffer(batch["ids"][i].as_py(), dtype=np.int64), np.frombuffer(batch["digests"][i].as_py(), dtype=np.uint64).reshape(-1, 4)


def _rows(ids: np.ndarray, digests: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    ends = pa.py_buffer(np.arange(0, 32 * len(ids) + 1, 32, dtype=np.int32).tobytes())
    return pa.RecordBatch.from_pydict({"doc_id": ids, "digest": pa.Array.from_buffers(pa.binary(), len(ids), [None, ends, pa.py_buffer(digests.tobytes())]), **more})


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row, which of all rows with its text stays: the one with the smallest id.

    Texts are equal when identical after each run of white space has become one
    space; null counts as empty. The lower half of the ids counts as history and
    makes up the index. All rows are looked up in it, and texts that it does not
    hold are grouped among themselves.

    Returns doc_id, keep_id, group_size (rows with the text), kept, digest. Rows
    without an id count as the smallest; rows that repeat id and text are all kept.
    """
    source = id_and_text(docs, id_col, text_col).select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id"), text_digest(F.col("text")).alias("digest"))
    blocks = stage(source.mapInArrow(_pack, "block long, ids binary, digests binary"), "digests")

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, digests in _unpack(batch):
                yield _rows(ids, digests)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, digests in _unpack(batch):
                q = Question(digests[:, 0], _spread(digests), shards)
                yield q.rows(batch["block"][i].as_py(), lambda a, b, d=digests[q.pick]: d[a:b].tobytes())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, ids, digests in _unpack(batch):
                q = Question(digests[:, 0], _spread(digests), shards)
                yield _rows(ids, digests, keep_id=q.answered(answers_of(batch, i), np.int64)[q.where])

    rows = blocks.mapInArrow(plain, "doc_id long, digest binary")
    n, middle = rows.agg(F.count(F.lit(1)), F.percentile_approx("doc_id", 0.5)).first()
    shards = 1 + n // SHARD
    history = rows.where(F.col("doc_id") <= F.lit(middle)).groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
    asked = blocks.mapInArrow(ask, ASK_SCHEMA).unionByName(build_index(history, shards))
    found = stage(with_answers(blocks, answer(asked, _lookup)).mapInArrow(look_up, "doc_id long, digest binary, keep_id long"), "looked-up")
    known = F.col("keep_id") != int(NO_ID + 1)
    fresh = found.where(~known).drop("keep_id")
    first = stage(fresh.groupBy("digest").agg(F.min("doc_id").alias("keep_id")), "fresh")
    out = found.where(known).unionByName(fresh.join(first, "digest"))
    sizes = stage(out.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size")), "sizes")
    real = lambda c: F.when(F.col(c) != int(NO_ID), F.col(c)).alias(c)
    return out.join(sizes, "digest").select(real("doc_id"), real("keep_id"), "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")
