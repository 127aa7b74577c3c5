"""Removal of byte strings that occur more than once, anywhere in a corpus.

A string of ``length`` bytes that repeats must repeat the anchor in it, the group
of bytes with the smallest hash. Window starts that share an anchor form runs of
up to 64, and all windows of a run share a core of bytes. Only runs whose core
repeats are looked at further: their strings are sorted by a suffix array with
common prefixes, built column by column over all strings of a bucket at once. As
the core is the same for all windows of a run, it enters as a single symbol, so
127 columns do for strings of 263 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowsieve.llm.blocks import ASK_SCHEMA, Block, Question, answer, answers_of, doc_ids, earlier, expand, pack, repeated, squeeze, unpack, with_answers
from rowsieve.llm.rolling import BYTE_VALUES, Windows, mix
from rowsieve.llm.staging import stage

#: Bucket numbers of the second question start here: for runs, and for single windows.
RUNS, SINGLE = 1 << 40, 1 << 41
NOTHING = 0xFF  # a byte that UTF-8 never has
OUT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"


class _View:
    """A block's runs of window starts: from ``first`` to ``last``, around the core from ``core`` on."""

    def __init__(self, block: Block, length: int):
        self.data, self.length = block.data, length
        span = 1 << min(7, (2 * length // 3).bit_length() - 1)  # each window holds so many anchors to choose from
        self.most = span // 2
        n = len(block.data)
        self.hash = Windows(BYTE_VALUES[block.data])
        best = np.full(n + 1, ~np.uint64(0))
        groups = self.hash.every(length - span + 1)
        best[: len(groups)] = groups & np.uint64(0xFFFFFFFF00000000) | np.arange(len(groups), dtype=np.uint64)
        del groups
        step = 1
        while step < span:  # the leftmost smallest of the next ``span``
            np.minimum(best[:-step], best[step:], out=best[:-step])
            step *= 2
        anchor = (best[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        at = np.arange(n)
        inner = (anchor - at) // self.most
        code = 2 * anchor + inner
        sizes = np.diff(block.offsets)
        for end, size in zip(block.offsets[1:], sizes, strict=True):
            code[max(end - length + 1, end - size) : end] = -1  # no window fits here
        change = np.ones(n + 1, dtype=bool)
        change[1:-1] = code[1:] != code[:-1]
        edge = np.zeros(n + 1, dtype=bool)
        edge[block.offsets] = True
        starts = np.flatnonzero(change | edge)
        first, last = starts[:-1], starts[1:] - 1
        ok = code[first] >= 0
        self.first, self.last = first[ok], last[ok]
        self.core = (anchor - inner * self.most)[self.first]
        self.end = self.core + length - self.most + 1
        self.key = self.hash(self.core, self.end)

    def ask(self, buckets: int) -> Question:
        return Question(self.key, mix(self.key + np.uint64(1)), buckets)

    def ask_runs(self, runs: np.ndarray, buckets: int) -> Question:
        """The runs' distinct strings; those of one core share a bucket."""
        whole = self.hash(self.first[runs], self.last[runs] + self.length) + (self.core - self.first)[runs].astype(np.uint64)
        return Question(whole, mix(self.key[runs] + np.uint64(1)), buckets)

    def ask_windows(self, runs: np.ndarray, buckets: int) -> tuple[Question, np.ndarray]:
        at = spread_out(self.first[runs], self.last[runs] + 1)
        keys = self.hash(at, at + self.length)
        return Question(keys, mix(keys + np.uint64(1)), buckets), at

    def around(self, runs: np.ndarray) -> np.ndarray:
        """For each run the bytes before and after its core, as far as its windows reach."""
        side = np.arange(self.most - 1)
        before = self.core[runs][:, None] - (self.most - 1) + side
        after = self.end[runs][:, None] + side
        out = np.full((len(runs), 2 * self.most - 2), NOTHING, dtype=np.uint8)
        for part, where, ok in ((out[:, : self.most - 1], before, before >= self.first[runs][:, None]), (out[:, self.most - 1 :], after, after < (self.last[runs] + self.length)[:, None])):
            part[ok] = self.data[where[ok]]
        return out


def spread_out(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges from ``start`` up to ``end``."""
    sizes = end - start
    return np.repeat(end - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def others(n: int, pick: np.ndarray) -> np.ndarray:
    """Which of ``n`` places are not in ``pick``."""
    out = np.ones(n, dtype=bool)
    out[pick] = False
    return out


def repeated_windows(around: np.ndarray, core: np.ndarray, age: np.ndarray | None = None) -> np.ndarray:
    """Which windows of each string occur in another one too, as bits: bit b starts b bytes before the core.

    With ``age``, only those that occur in one of a smaller age.

    Each round puts one more symbol in front of every string's suffix. Sorting the
    suffixes stably by that symbol (the transform's column) keeps them in suffix
    order; the common prefix of two neighbours is one more than the least common
    prefix between their old places.
    """
    n, side = len(core), around.shape[1] // 2
    order, common, out = np.arange(n), np.zeros(n, dtype=np.uint8), np.zeros(n, dtype=np.uint64)
    columns = np.ascontiguousarray(around.T)
    for c in range(2 * side, -1, -1):
        before = (core if c == side else columns[c - (c > side)])[order]
        move = np.argsort(before, kind="stable")
        order, symbol = order[move], before[move]
        same = np.flatnonzero(symbol[1:] == symbol[:-1])
        longer = np.zeros(n, dtype=np.uint8)
        longer[same + 1] = least(common, move[same] + 1, move[same + 1] + 1) + np.uint8(1)
        common = longer
        if c <= side:
            whole = np.zeros(n + 1, dtype=bool)
            whole[:-1] = common > side
            found = whole[1:] | whole[:-1]
            if age is not None:
                first = ~whole[:-1]  # of each run of equal windows
                found &= age[order] > np.minimum.reduceat(age[order], np.flatnonzero(first))[np.cumsum(first) - 1]
            out[order[found]] |= np.uint64(1 << (side - c))
    return out


def least(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest value in each range from ``start`` up to ``end``, none of them empty."""
    level = np.frexp(end - start)[1] - 1
    out, table = np.empty(len(start), dtype=values.dtype), values
    for k in range(int(level.max(initial=-1)) + 1):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[start[at]], table[end[at] - (1 << k)])
        table = np.minimum(table[: -(1 << k)], table[1 << k :])
    return out


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", wide: int = 10_000, keep_first: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts elsewhere.

    Elsewhere means any other place, in the same document too; overlaps count.
    With ``keep_first``, only earlier places count (smaller ids, or before it in the
    same document), so that the first copy of everything stays.
    Strings are judged on the texts as given (UTF-8, null as empty) and never
    cross documents. ``length`` is 3 at least. A core held by over ``wide``
    blocks is not gathered: its windows are spread by their own hashes, with the
    same result.

    Returns a row for each given one: doc_id, n_bytes, n_removed, spans (maximal
    removed ranges of bytes) and kept (the other bytes; a cut may split a
    character).
    """
    blocks, buckets = pack(docs, id_col, text_col, ordered=keep_first)
    everything = ~np.uint64(0)

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, _View, dict[int, bytes], np.ndarray, np.ndarray]]:
        for batch in batches:
            for block, i in unpack(batch):
                view, answers = _View(block, length), answers_of(batch, i)
                q = view.ask(buckets)
                kind = q.answered(answers, np.uint8)[q.where]
                yield block, view, answers, np.flatnonzero(kind == 1), np.flatnonzero(kind == 2)

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in unpack(batch):
                q = _View(block, length).ask(buckets)
                twice = (q.count > 1).astype(np.uint8)
                yield q.rows(block.number, lambda a, b, t=twice: t[a:b].tobytes())

    def core_kind(rows: pa.Table, keys: np.ndarray) -> np.ndarray:
        """0: once in the corpus; 1: repeated; 2: repeated in over ``wide`` blocks."""
        _, where, count = np.unique(keys, return_inverse=True, return_counts=True)
        return np.where(count[where] > wide, 2, repeated(rows, keys)).astype(np.uint8)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, view, _, runs, single in views(batches):
            q = view.ask_runs(runs, buckets)
            own, twice = runs[q.pick], (q.count > 1).astype(np.uint8)
            yield q.rows(block.number, lambda a, b, v=view, r=own, t=twice: squeeze(v.key[r[a:b]].tobytes() + v.first[r[a:b]].tobytes() + t[a:b].tobytes() + v.around(r[a:b]).tobytes()), RUNS)
            q, _ = view.ask_windows(single, buckets)
            twice = (q.count > 1).astype(np.uint8)
            yield q.rows(block.number, lambda a, b, t=twice: t[a:b].tobytes(), SINGLE)

    def string_kind(rows: pa.Table, keys: np.ndarray) -> np.ndarray:
        if rows["bucket"][0].as_py() >= SINGLE:
            return earlier(rows, keys) if keep_first else repeated(rows, keys)
        core, place, twice, around = [], [], [], []
        width = 2 * (1 << min(7, (2 * length // 3).bit_length() - 1)) // 2 - 2
        for size, more in zip(rows["size"].to_pylist(), rows["more"].to_pylist(), strict=True):
            more = expand(more, size * (17 + width))
            core.append(np.frombuffer(more, dtype=np.uint64, count=size))
            place.append(np.frombuffer(more, dtype=np.int64, count=size, offset=8 * size))
            twice.append(np.frombuffer(more, dtype=np.uint8, count=size, offset=16 * size))
            around.append(np.frombuffer(more, dtype=np.uint8, offset=17 * size).reshape(size, width))
        _, pick, where, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        if keep_first:
            age = np.empty(len(keys), dtype=np.int64)
            age[np.lexsort((np.concatenate(place), np.repeat(np.arange(len(place)), [len(x) for x in place])))] = np.arange(len(keys))
            found = repeated_windows(np.concatenate(around)[pick], np.concatenate(core)[pick], age[pick])[where]
            found[others(len(keys), pick)] = everything
            return found
        found = repeated_windows(np.concatenate(around)[pick], np.concatenate(core)[pick])
        found[(count > 1) | (np.bincount(where, np.concatenate(twice)) > 0)] = everything
        return found[where]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, view, answers, runs, single in views(batches):
            q = view.ask_runs(runs, buckets)
            bits = q.answered(answers, np.uint64, RUNS)[q.where]
            if keep_first:
                bits[others(len(runs), q.pick)] = everything
            first, end = view.first[runs], view.last[runs] + 1
            at, each = spread_out(first, end), np.repeat(np.arange(len(runs)), end - first)
            found = at[(bits[each] >> (view.core[runs][each] - at).astype(np.uint64)) & np.uint64(1) > 0]
            q, at = view.ask_windows(single, buckets)
            again = q.answered(answers, np.uint8, SINGLE)[q.where] > 0
            if keep_first:
                again[others(len(at), q.pick)] = True
            yield _without(block, np.concatenate([found, at[again]]), length)

    kinds = stage(answer(blocks.mapInArrow(cores, ASK_SCHEMA), core_kind), "cores")
    found = answer(with_answers(blocks, kinds).mapInArrow(strings, ASK_SCHEMA), string_kind)
    return with_answers(blocks, kinds.unionByName(found)).mapInArrow(cut, OUT_SCHEMA)


def _without(block: Block, starts: np.ndarray, length: int) -> pa.RecordBatch:
    n, docs, offsets = len(block.data), len(block.ids), block.offsets
    edge = np.zeros(n + 1, dtype=np.int32)
    edge[starts] += 1
    np.add.at(edge, starts + length, -1)
    gone = np.zeros(n + 1, dtype=bool)
    gone[:-1] = np.cumsum(edge[:-1]) > 0
    kept = np.concatenate([[0], np.cumsum(~gone[:-1])])[offsets]
    begins, ends = gone.copy(), gone.copy()
    begins[1:] &= ~gone[:-1]
    begins[offsets] |= gone[offsets]
    ends[:-1] &= ~gone[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] |= gone[last]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    doc = np.searchsorted(offsets, begins, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(begins - offsets[doc], pa.int64()), pa.array(ends - offsets[doc], pa.int64())], ["start", "end"])
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, offsets), pa.int32()), spans)
    data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), docs, [None, pa.py_buffer(kept.astype(np.int64).tobytes()), pa.py_buffer(block.data[~gone[:-1]].tobytes())])
    size = np.diff(offsets)
    return pa.RecordBatch.from_arrays([doc_ids(block.ids), pa.array(size), pa.array(size - np.diff(kept)), spans, data.cast(pa.binary())], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])
