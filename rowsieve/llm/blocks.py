"""Documents packed into blocks, and questions that blocks ask each other.

Finding repeats among billions of text windows needs every window's hash to meet
its equals. A row per window would cost far more than the text itself. Here a
block of documents (about 1 MB of text, one row) sorts its distinct hashes into
buckets and sends one array for each; a bucket answers with one bit or number for
each hash. A hash that a third of all documents hold is sent once by each block,
so no bucket grows with it, and texts stay in their blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.staging import id_and_text, stage

BLOCK_BYTES = 1 << 20
BUCKET_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).min
BLOCK_SCHEMA = "block long, ids binary, sizes binary, raw long, text binary"
ASK_SCHEMA = "block long, bucket long, size long, keys binary, more binary"
ANSWER_SCHEMA = "block long, bucket long, answer binary"


@dataclass
class Block:
    """number orders blocks; ids: doc ids; offsets: where each document starts in data (UTF-8 bytes)."""

    number: int
    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def squeeze(data: bytes) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True)


def expand(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, codec="zstd", asbytes=True) if size else b""


def text_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, UTF-8 bytes) of a string column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data


def slices(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut documents into runs of at most ``most`` bytes; a longer document has a run of its own."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, to
        at = to


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 24
    waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def made() -> pa.RecordBatch:
        nonlocal number, waiting
        ids, sizes, data = (np.concatenate(x) for x in zip(*waiting, strict=True))
        row = [[number], [ids.tobytes()], [sizes.tobytes()], [len(data)], [squeeze(data.tobytes()) if len(data) else b""]]
        number, waiting = number + 1, []
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary()), strict=True)], ["block", "ids", "sizes", "raw", "text"])

    for batch in batches:
        ids = batch["doc_id"].fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
        offsets, data = text_arrays(batch["text"])
        for a, b in slices(offsets):
            if waiting and sum(len(x[2]) for x in waiting) + offsets[b] - offsets[a] > BLOCK_BYTES:
                yield made()
            waiting.append((ids[a:b], np.diff(offsets[a : b + 1]), data[offsets[a] : offsets[b]]))
    if waiting:
        yield made()


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ordered: bool = False) -> tuple[DataFrame, int]:
    """Stage ``docs`` as blocks; with ``ordered``, block numbers follow the ids.

    Returns the blocks and how many buckets suit the amount of text.
    """
    docs = id_and_text(docs, id_col, text_col)
    if ordered:
        docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = stage(docs.mapInArrow(_pack, BLOCK_SCHEMA), "blocks")
    return blocks, 1 + (blocks.agg(F.sum("raw")).first()[0] or 0) // BUCKET_BYTES


def unpack(batch: pa.RecordBatch) -> Iterator[tuple[Block, int]]:
    """The blocks of a batch, each with its row."""
    for i in range(batch.num_rows):
        number, ids, sizes, raw, text = (batch[c][i].as_py() for c in ("block", "ids", "sizes", "raw", "text"))
        offsets = np.concatenate([[0], np.cumsum(np.frombuffer(sizes, dtype=np.int64))]).astype(np.int64)
        yield Block(number, np.frombuffer(ids, dtype=np.int64), offsets, np.frombuffer(expand(text, raw), dtype=np.uint8)), i


def doc_ids(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)


class Question:
    """Distinct keys of one block, sorted by bucket; a key's bucket is ``spread`` modulo their number.

    where: for each given key, its place among the distinct ones; count: how often each was given.
    """

    def __init__(self, keys: np.ndarray, spread: np.ndarray, buckets: int):
        bucket = (spread % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((keys, bucket)) if buckets > 1 else np.argsort(keys, kind="stable")
        k, b = keys[order], bucket[order]
        new = np.ones(len(k), dtype=bool)
        new[1:] = (k[1:] != k[:-1]) | (b[1:] != b[:-1])
        self.pick = order[new]
        self.keys, self.bucket = k[new], b[new]
        self.where = np.empty(len(k), dtype=np.int64)
        self.where[order] = np.cumsum(new) - 1
        self.count = np.bincount(self.where, minlength=len(self.keys))
        self.cuts = np.searchsorted(self.bucket, np.arange(buckets + 1))

    def rows(self, block: int, more: Callable[[int, int], bytes], base: int = 0) -> pa.RecordBatch:
        """One row for each bucket in use; ``more(a, b)`` gives what goes with keys a to b; ``base`` shifts bucket numbers."""
        used = np.flatnonzero(np.diff(self.cuts))
        spans = [(self.cuts[i], self.cuts[i + 1]) for i in used]
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * len(used), pa.int64()), pa.array(used + base, pa.int64()), pa.array([int(b - a) for a, b in spans], pa.int64()), pa.array([self.keys[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([more(a, b) for a, b in spans], pa.binary())],
            ["block", "bucket", "size", "keys", "more"],
        )

    def answered(self, answers: dict[int, bytes], dtype: type, base: int = 0) -> np.ndarray:
        """The answer for each distinct key, from what each bucket returned."""
        used = np.flatnonzero(np.diff(self.cuts))
        parts = [np.frombuffer(answers[int(i) + base], dtype=dtype) for i in used]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=dtype)


def answer(asked: DataFrame, reply: Callable[[pa.Table, np.ndarray], np.ndarray]) -> DataFrame:
    """Answer each bucket's questions with ``reply(rows, keys)``, one value a key.

    Rows come in the order of their blocks. A bucket holds about as many keys as
    one portion of the corpus, however many blocks there are.
    """

    def bucket(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        sizes = rows["size"].to_numpy()
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), dtype=np.uint64)
        out = reply(rows, keys)
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "answer": pa.array([out[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})

    return asked.groupBy("bucket").applyInArrow(bucket, ANSWER_SCHEMA)


def repeated(rows: pa.Table, keys: np.ndarray) -> np.ndarray:
    """1 for a key that another block holds too, or one block twice (as ``more`` says)."""
    order = np.argsort(keys, kind="stable")
    k = keys[order]
    same = np.zeros(len(k) + 1, dtype=bool)
    same[1:-1] = k[1:] == k[:-1]
    out = np.frombuffer(b"".join(rows["more"].to_pylist()), dtype=np.uint8).copy()
    out[order] |= same[1:] | same[:-1]
    return out


def earlier(rows: pa.Table, keys: np.ndarray) -> np.ndarray:
    """1 for a key that an earlier block holds too."""
    order = np.argsort(keys, kind="stable")
    k = keys[order]
    out = np.zeros(len(k), dtype=np.uint8)
    out[order[1:]] = k[1:] == k[:-1]
    return out


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks with the column ``answers``: bucket and answer of all that each asked."""
    own = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "answer")).alias("answers"))
    return blocks.join(own, "block", "left")


def answers_of(batch: pa.RecordBatch, row: int) -> dict[int, bytes]:
    return {x["bucket"]: x["answer"] for x in batch["answers"][row].as_py() or []}
