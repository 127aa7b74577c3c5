"""Removal of lines that a document shares, in order, with an earlier one.

A document is aligned by patience diff with the first holder of each line it
shares: lines that both hold once, in the same order, are anchors, and equal lines
around them join in. Where there is no anchor, the longest common subsequence counts.
What is aligned goes from the later document, however many
others hold it too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.blocks import ANSWER_SCHEMA, ASK_SCHEMA, Block, Question, answer, answers_of, doc_ids, pack, unpack, with_answers
from rowsieve.llm.rolling import BASES, BYTE_VALUES, SPACE, Windows
from rowsieve.llm.staging import stage

PLACES = 1 << 20  # documents in a block, at most
OUT_SCHEMA = "doc_id long, n_lines long, n_removed long, text string"


class _Lines:
    """A block's lines: start and end (without the line feed), hash, document; blank ones are marked."""

    def __init__(self, block: Block):
        data, docs = block.data, len(block.ids)
        feeds = np.flatnonzero(data == 0x0A)
        # A feed ends a line; the last line of a document ends with it.
        doc = np.sort(np.concatenate([np.arange(docs), np.searchsorted(block.offsets, feeds, side="right") - 1]), kind="stable")
        self.doc, self.first = doc, np.searchsorted(doc, np.arange(docs + 1))
        last = np.zeros(len(doc), dtype=bool)
        last[self.first[1:] - 1] = True
        self.end = np.empty(len(doc), dtype=np.int64)
        self.end[last], self.end[~last] = block.offsets[1:], feeds
        self.start = np.empty(len(doc), dtype=np.int64)
        self.start[self.first[:-1]] = block.offsets[:-1]
        inner = np.ones(len(doc), dtype=bool)
        inner[self.first[:-1]] = False
        self.start[inner] = feeds + 1
        values = BYTE_VALUES[data]
        self.hash, self.two = (Windows(values, base)(self.start, self.end) for base in BASES)
        ink = np.concatenate([[0], np.cumsum(~SPACE[data])])
        self.blank = ink[self.end] == ink[self.start]


def _common_lengths(x: list[int], y: list[int]) -> np.ndarray:
    """The length of the longest common subsequence of ``x`` and each prefix of ``y``, by one bit for each of ``y``."""
    places = defaultdict(list)
    for j, line in enumerate(y):
        places[line].append(j)

    @lru_cache(maxsize=1000)
    def mask(line: int) -> int:
        bits = np.zeros(len(y), dtype=bool)
        bits[places[line]] = True
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    every = (1 << len(y)) - 1
    row = every
    for line in x:
        if line in places:
            hit = row & mask(line)
            row = ((row + hit) | (row - hit)) & every
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(y) // 8 + 1, "little"), dtype=np.uint8), bitorder="little")[: len(y)]
    return np.concatenate([[0], np.cumsum(bits == 0)])


def longest_common(later: list[int], earlier: list[int]) -> list[int]:
    """Places in ``later`` of a longest common subsequence, found by halves in linear memory."""
    both = set(later) & set(earlier)
    where = [i for i, x in enumerate(later) if x in both]
    x, y = [later[i] for i in where], [v for v in earlier if v in both]
    out, todo = [], [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        if b - a == 1 and x[a] in y[c:d]:
            out.append(where[a])
        if b - a > 1 and c < d:
            half = (a + b) // 2
            cut = c + int(np.argmax(_common_lengths(x[a:half], y[c:d]) + _common_lengths(x[half:b][::-1], y[c:d][::-1])[::-1]))
            todo += [(a, half, c, cut), (half, b, cut, d)]
    return out


def aligned(later: list[int], earlier: list[int]) -> list[int]:
    """Places in ``later`` that a patience diff matches with lines of ``earlier``."""
    out, todo = [], [(0, len(later), 0, len(earlier))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and later[a] == earlier[c]:
            out.append(a)
            a, c = a + 1, c + 1
        while a < b and c < d and later[b - 1] == earlier[d - 1]:
            b, d = b - 1, d - 1
            out.append(b)
        if a == b or c == d:
            continue
        ours, theirs = Counter(later[a:b]), Counter(earlier[c:d])
        where = {x: i for i, x in enumerate(earlier[c:d], c) if theirs[x] == 1}
        once = [(i, where[x]) for i, x in enumerate(later[a:b], a) if ours[x] == 1 and x in where]
        # The longest run of these in the same order on both sides.
        ends, top, before = [], [], {}
        for k, (_, j) in enumerate(once):
            at = bisect_left(ends, j)
            before[k] = top[at - 1] if at else None
            ends[at : at + 1], top[at : at + 1] = [j], [k]
        k, anchors = top[-1] if top else None, []
        while k is not None:
            anchors.append(once[k])
            k = before[k]
        if anchors:
            anchors.reverse()
            for (i, j), (p, q) in zip(anchors, [*anchors[1:], (b, d)], strict=True):
                todo.append((i, p, j, q))
            todo.append((a, anchors[0][0], c, anchors[0][1]))
        else:
            out += [a + i for i in longest_common(later[a:b], earlier[c:d])]
    return out


def _first(rows: pa.Table, keys: np.ndarray) -> np.ndarray:
    own = np.frombuffer(b"".join(rows["more"].to_pylist()), dtype=np.int64)
    _, first, where = np.unique(keys, return_index=True, return_inverse=True)  # rows come in the order of blocks
    return own[first][where]


def remove_aligned_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from each document the lines aligned with an earlier one.

    It is aligned with the first document that holds each of its lines. Earlier means
    a smaller id; rows that share one are ordered by their text. Blank lines bring no
    documents together.

    Returns doc_id, n_lines, n_removed, text (kept lines) for each row; null counts
    as empty, and an empty text is one blank line.
    """
    blocks, buckets = pack(docs, id_col, text_col, ordered=True)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in unpack(batch):
                lines = _Lines(block)
                q = Question(lines.hash, lines.two, buckets)
                own = np.full(len(q.keys), np.iinfo(np.int64).max)
                np.minimum.at(own, q.where, block.number * PLACES + lines.doc)
                yield q.rows(block.number, lambda a, b, o=own: o[a:b].tobytes())

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, i in unpack(batch):
                lines = _Lines(block)
                q = Question(lines.hash, lines.two, buckets)
                found = q.answered(answers_of(batch, i), np.int64)[q.where]
                at = block.number * PLACES + lines.doc
                shared = (found < at) & ~lines.blank
                cuts = lines.first
                yield pa.RecordBatch.from_pydict({"at": block.number * PLACES + np.arange(len(block.ids)), "lines": [lines.hash[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], "others": [np.unique(found[a:b][shared[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)]}, schema=pa.schema([("at", pa.int64()), ("lines", pa.binary()), ("others", pa.list_(pa.int64()))]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.array(aligned(*(np.frombuffer(x, dtype=np.uint64).tolist() for x in pair)), dtype=np.int64).tobytes() for pair in zip(batch["lines"].to_pylist(), batch["theirs"].to_pylist(), strict=True)]
            at = batch["at"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(at // PLACES), pa.array(at % PLACES), pa.array(out, pa.binary())], ["block", "bucket", "answer"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, i in unpack(batch):
                lines = _Lines(block)
                gone = np.zeros(len(lines.doc), dtype=bool)
                for x in batch["answers"][i].as_py() or []:
                    gone[lines.first[x["bucket"]] + np.frombuffer(x["answer"], dtype=np.int64)] = True
                data, texts = block.data.tobytes(), []
                for a, b in zip(lines.first, lines.first[1:], strict=False):
                    texts.append(b"\n".join(data[s:e] for s, e in zip(lines.start[a:b][~gone[a:b]], lines.end[a:b][~gone[a:b]], strict=True)).decode())
                yield pa.RecordBatch.from_arrays([doc_ids(block.ids), pa.array(np.diff(lines.first)), pa.array(np.bincount(lines.doc[gone], minlength=len(block.ids))), pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_removed", "text"])

    found = answer(blocks.mapInArrow(ask, ASK_SCHEMA), _first)
    own = stage(with_answers(blocks, found).mapInArrow(partners, "at long, lines binary, others array<long>"), "lines")
    pairs = own.where(F.size("others") > 0).select("at", "lines", F.explode("others").alias("other"))
    theirs = own.select(F.col("at").alias("other"), F.col("lines").alias("theirs"))
    matched = pairs.join(theirs, "other").select("at", "lines", "theirs").mapInArrow(align, ANSWER_SCHEMA)
    return with_answers(blocks, matched).mapInArrow(cut, OUT_SCHEMA)
