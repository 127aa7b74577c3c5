"""Removal of word sequences that already occurred earlier in the corpus.

Difference-cover anchors: for two places in the corpus, whatever their positions,
some shift below the period puts both on positions of the cover. Hashing short
word groups at cover positions only is therefore enough to notice each long
match. Windows that hold a repeated anchor are then compared in full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.blocks import ASK_SCHEMA, Block, Question, answer, answers_of, doc_ids, earlier, pack, repeated, unpack, with_answers
from rowsieve.llm.rolling import BASES, Windows, Words
from rowsieve.llm.staging import stage

#: By period: positions whose differences take every value modulo the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
MASKS = 1 << 40
OUT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


class _View:
    """A block's words, anchors and windows for matches of ``length`` words."""

    def __init__(self, block: Block, length: int):
        self.words = w = Words(block.data, block.offsets)
        values = w.hashes(block.data)
        self.one, self.two = Windows(values, BASES[0]), Windows(values, BASES[1])
        self.length, self.period = length, max(v for v in COVERS if v <= max(1, 2 * length // 3))
        self.gram = length - self.period + 1
        at = np.arange(len(w.start))
        self.left = w.first[w.doc + 1] - at  # words from here to the document's end
        on = np.isin((at - w.first[w.doc]) % self.period, COVERS[self.period])
        self.anchors = np.flatnonzero(on & (self.left >= self.gram))

    def ask(self, at: np.ndarray, length: int, buckets: int) -> Question:
        return Question(self.one(at, at + length), self.two(at, at + length), buckets)

    def holding(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of the windows in which one of the ``repeated`` anchors lies."""
        seen = np.zeros(len(self.left) + self.period + 1, dtype=np.int64)
        seen[repeated + 1] = 1
        seen = np.cumsum(seen)
        return np.flatnonzero((seen[self.period : -1] > seen[: -self.period - 1]) & (self.left >= self.length))


def remove_repeated_passages(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop each word inside a run of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document. Runs are judged on the texts as given. Words are what white space
    separates; kept words are joined by one space. Null texts count as empty and
    rows that share an id are ordered by their text. Two runs are taken as equal
    when a 64-bit hash and the bucket of a second one agree.

    Returns doc_id, n_words, n_removed, text: a row for each given one.
    """
    blocks, buckets = pack(docs, id_col, text_col, ordered=True)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in unpack(batch):
                view = _View(block, length)
                q = view.ask(view.anchors, view.gram, buckets)
                twice = (q.count > 1).astype(np.uint8)
                yield q.rows(block.number, lambda a, b, t=twice: t[a:b].tobytes())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, i in unpack(batch):
                view = _View(block, length)
                q = view.ask(view.anchors, view.gram, buckets)
                again = q.answered(answers_of(batch, i), np.uint8)[q.where] > 0
                starts = view.holding(view.anchors[again])
                yield view.ask(starts, length, buckets).rows(block.number, lambda a, b: b"")
                mask = np.zeros(len(view.left), dtype=np.uint8)
                mask[starts] = 1
                yield pa.RecordBatch.from_pylist([{"block": block.number, "bucket": MASKS, "size": 0, "keys": b"", "more": np.packbits(mask).tobytes()}], schema=pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("more", pa.binary())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, i in unpack(batch):
                view, answers = _View(block, length), answers_of(batch, i)
                n = len(view.left)
                starts = np.flatnonzero(np.unpackbits(np.frombuffer(answers[MASKS], dtype=np.uint8))[:n])
                q = view.ask(starts, length, buckets)
                again = np.ones(len(starts), dtype=bool)
                again[q.pick] = False  # the first of each kind within the block
                again |= q.answered(answers, np.uint8)[q.where] > 0
                yield _without(block, view.words, starts[again], length)

    found = answer(blocks.mapInArrow(anchors, ASK_SCHEMA), repeated)
    asked = stage(with_answers(blocks, found).mapInArrow(windows, ASK_SCHEMA), "windows")
    masks = asked.where(F.col("bucket") == MASKS).select("block", "bucket", F.col("more").alias("answer"))
    found = answer(asked.where(F.col("bucket") < MASKS), earlier).unionByName(masks)
    return with_answers(blocks, found).mapInArrow(cut, OUT_SCHEMA)


def _without(block: Block, words: Words, starts: np.ndarray, length: int) -> pa.RecordBatch:
    n, docs = len(words.start), len(block.ids)
    edge = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    kept = np.cumsum(edge[:-1]) == 0
    at = np.flatnonzero(kept)
    doc = words.doc[at]
    last = np.ones(len(at), dtype=bool)
    last[:-1] = doc[1:] != doc[:-1]
    # The byte after a word that others follow is white space: it becomes the one space between them.
    edge = np.zeros(len(block.data) + 2, dtype=np.int8)
    np.add.at(edge, words.start[at], 1)
    np.add.at(edge, words.end[at] + ~last, -1)
    inside = np.cumsum(edge[:-2], dtype=np.int8) > 0
    data = block.data.copy()
    data[words.end[at[~last]]] = 0x20
    offsets = np.concatenate([[0], np.cumsum(inside)])[block.offsets]
    text = pa.LargeStringArray.from_buffers(docs, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data[inside].tobytes())).cast(pa.string())
    total = np.diff(words.first)
    return pa.RecordBatch.from_arrays([doc_ids(block.ids), pa.array(total, pa.int64()), pa.array(total - np.bincount(doc, minlength=docs), pa.int64()), text], ["doc_id", "n_words", "n_removed", "text"])
