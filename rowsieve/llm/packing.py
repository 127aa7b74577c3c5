"""Packing of tokenized documents into training sequences of one length.

Each document is cut into full sequences and a rest. The rests are packed by
their histogram: lengths are placed longest first, each into the emptiest pack
that has room, and packs of the same make-up are counted, not listed. Only the
histogram reaches the driver, whatever the number of documents. Ranks of equal
lengths then say which document goes where.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.llm.staging import id_and_text, stage
from rowsieve.llm.tokens import encoder

PIECE_SCHEMA = "part long, nth long, doc_id long, start long, length long, doc_tokens long, ids binary"
OUT_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def shortest_pack_first(histogram: dict[int, int], size: int) -> dict[tuple[int, ...], int]:
    """Patterns (the lengths in a pack) with their counts, for ``histogram[length]`` pieces."""
    by_room: dict[int, list[list]] = defaultdict(list)  # room left: [pattern, count]
    for length in sorted(histogram, reverse=True):
        left, placed = histogram[length], []
        while left:
            room = max((r for r, packs in by_room.items() if packs and r >= length), default=None)
            if room is None:
                most = size // length  # of this length in a new pack
                for n, count in ((most, left // most), (left % most, 1)):
                    if n and count:
                        placed.append((size - n * length, [(length,) * n, count]))
                break
            pattern, count = by_room[room].pop()
            used = min(count, left)
            if count > used:
                by_room[room].append([pattern, count - used])
            placed.append((room - length, [(*pattern, length), used]))
            left -= used
            if room - length >= length:  # a further piece of this length may fit
                by_room[room - length].append(placed.pop()[1])
        for room, pack in placed:
            by_room[room].append(pack)
    out: dict[tuple[int, ...], int] = defaultdict(int)
    for packs in by_room.values():
        for pattern, count in packs:
            out[pattern] += count
    return dict(out)


@dataclass
class Layout:
    """Where the pieces of each length go, by rank among their equals.

    places: length: [(first rank, end rank, sequence of the first or None, offset)];
    without a sequence, the offset is that of the first piece in the stream of
    pieces that are cut to fill gaps. gaps: (start in the stream, count, room,
    sequence of the first, offset).
    """

    places: dict[int, list[tuple[int, int, int | None, int]]] = field(default_factory=lambda: defaultdict(list))
    gaps: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    @classmethod
    def plan(cls, histogram: dict[int, int], size: int, least: int) -> Layout:
        """Pack, then take the emptiest packs apart to fill all gaps of ``least`` tokens or more."""
        packs = sorted(([sum(p), p, n] for p, n in shortest_pack_first(histogram, size).items()), key=lambda x: (x[0], x[1]))
        room = lambda total: size - total if size - total >= least else 0
        free = sum(room(total) * n for total, _, n in packs)
        apart, need = [], 0
        for pack in packs:
            total, pattern, n = pack
            take = min(n, (free - need) // (total + room(total)))
            if take <= 0:
                break
            apart.append((pattern, take))
            need, free, pack[2] = need + take * total, free - take * room(total), n - take
        out, rank, sequence, stream = cls(), defaultdict(int), 0, 0

        def place(length: int, n: int, at: int | None, offset: int) -> None:
            out.places[length].append((rank[length], rank[length] + n, at, offset))
            rank[length] += n

        for total, pattern, n in packs:
            if n:
                offset = 0
                for length in pattern:
                    place(length, n, sequence, offset)
                    offset += length
                if room(total):
                    out.gaps.append((stream, n, room(total), sequence, total))
                    stream += n * room(total)
                sequence += n
        stream = 0
        for pattern, n in apart:
            for length in pattern:
                place(length, n, None, stream)
                stream += n * length
        return out

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence or -1, offset) of each piece."""
        sequence, offset = np.full(len(length), -1), np.zeros(len(length), dtype=np.int64)
        for size in np.unique(length):
            at = np.flatnonzero(length == size)
            first, _, start, where = (np.array([-1 if v is None else v for v in x]) for x in zip(*self.places[int(size)], strict=True))
            k = np.searchsorted(first, rank[at], side="right") - 1
            nth, cut = rank[at] - first[k], start[k] < 0
            sequence[at] = np.where(cut, -1, start[k] + nth)
            offset[at] = where[k] + np.where(cut, nth * size, 0)
        return sequence, offset

    def fill(self, start: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Cuts of a piece that lies at ``start`` of the stream: (from, length, sequence, offset)."""
        done, k = 0, int(np.searchsorted([g[0] for g in self.gaps], start, side="right")) - 1
        while done < length:
            first, count, room, sequence, offset = self.gaps[k]
            nth, inside = divmod(start + done - first, room)
            if nth >= count:
                k += 1
                continue
            n = min(length - done, room - inside)
            yield done, n, sequence + nth, offset + inside
            done += n


def pack_sequences(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0, least: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens.

    tokenizer: path of a byte-level tokenizer.json, read on the driver.
    end_id: follows each document's ids; a null or empty text has this id alone.
    least: gaps of fewer tokens are left as padding, so that no tinier pieces arise.

    Returns a row for each piece: doc_id, start (ids of its document before it),
    length, ids (little-endian, 16 bits each where all of a piece fit, else 32),
    doc_tokens, sequence_id and offset. Rows that share an id are packed as
    documents of their own.
    """
    description = Path(tokenizer).read_text()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(description), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text in zip(batch["doc_id"][a : a + 500].to_pylist(), batch["text"][a : a + 500].to_pylist(), strict=True):
                    ids = np.append(encode(text or ""), end_id).astype("<u4")
                    for start in range(0, len(ids), size):
                        piece = ids[start : start + size].tobytes()
                        n = len(piece) // 4
                        rows.append((part, seen[n], doc_id, start, n, len(ids), narrow(piece)))
                        seen[n] += 1
                yield to_batch(rows, PIECE_SCHEMA)

    pieces = stage(id_and_text(docs, id_col, text_col).mapInArrow(cut, PIECE_SCHEMA), "pieces")
    counts = stage(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "lengths")
    layout = Layout.plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size, least)
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(counts.select("length", "part", F.coalesce(earlier, F.lit(0)).alias("before")), ["length", "part"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["before"].to_numpy() + batch["nth"].to_numpy()
            sequence, offset = layout.find(batch["length"].to_numpy(), rank)
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            placed = pa.RecordBatch.from_arrays([*(batch[c] for c in names[:5]), pa.array(sequence), pa.array(offset)], names)
            yield placed.filter(pa.array(sequence >= 0))
            rows = []
            for r in placed.filter(pa.array(sequence < 0)).to_pylist():
                width = len(r["ids"]) // r["length"]
                for start, n, to, at in layout.fill(r["offset"], r["length"]):
                    rows.append((r["doc_id"], r["start"] + start, n, r["ids"][width * start : width * (start + n)], r["doc_tokens"], to, at))
            yield to_batch(rows, OUT_SCHEMA)

    return ranked.mapInArrow(assign, OUT_SCHEMA)


def narrow(ids: bytes) -> bytes:
    """32-bit ids in 16 bits each if all fit."""
    wide = np.frombuffer(ids, dtype="<u4")
    return wide.astype("<u2").tobytes() if wide.max(initial=0) < 1 << 16 else ids


def widen(ids: bytes, length: int) -> bytes:
    """The ``length`` ids of a piece in 32 bits each."""
    return np.frombuffer(ids, dtype="<u2").astype("<u4").tobytes() if len(ids) == 2 * length else ids


def to_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a batch with the columns of ``schema``, each ``long`` or ``binary``."""
    names, kinds = zip(*(x.split() for x in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == "binary" else pa.int64()) for c, k in zip(columns, kinds, strict=True)], list(names))
