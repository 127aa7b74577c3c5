"""Encoding text as pieces and back, as a weighted finite-state transducer.

The normaliser writes a mark for each space and one before the text. The pieces
and the byte fallback then make up a transducer from characters to ids, whose
states are positions in a word together with the last piece. The ids of a word are
those on the lightest path. In a model with probabilities, a piece weighs its
negative score. In a merging model, two pieces may follow each other only if
merging their joint text leaves them apart: all other arcs weigh infinity, which
leaves exactly the path that merging would give.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from rowsieve.llm.staging import id_and_text

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
MOST_WORDS, MOST_PAIRS = 400_000, 1_000_000
OUT_SCHEMA = "doc_id long, ids array<int>, decoded string"


class PieceTransducer:
    """Compiled from a model file's content; ``encode`` and ``decode`` are inverse to each other."""

    def __init__(self, model: bytes):
        spec = sentencepiece.SentencePieceProcessor(model_proto=model)
        if spec.normalize("ﬁ  Å") not in (f"{MARK}ﬁ{MARK * 2}Å", f"ﬁ{MARK * 2}Å"):
            raise ValueError("the model's normaliser does more than mark spaces")
        self.prefix = spec.normalize("x")[:-1]
        n = range(spec.get_piece_size())
        self.bytes = {int(spec.id_to_piece(i)[3:5], 16): i for i in n if spec.is_byte(i)}
        special = lambda i: spec.is_byte(i) or spec.is_control(i) or spec.is_unknown(i) or spec.is_unused(i)
        self.id = {spec.id_to_piece(i): i for i in n if not special(i)}
        self.score = {p: spec.get_score(i) for p, i in self.id.items()}
        self.merging = all(s == int(s) for s in self.score.values())
        self.begins = {p[:n] for p in self.id for n in range(1, len(p) + 1)}
        if any(MARK in p.lstrip(MARK) for p in self.id):
            raise ValueError("a piece spans words")
        self.text = [p if p in self.id else "" for p in map(spec.id_to_piece, n)]
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.words: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], float] = {}

    def _merged(self, text: str) -> list[str]:
        """What merging leaves of ``text``: always the pair with the best score, the leftmost of equal ones."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.score.get(parts[i] + parts[i + 1], -inf), -i))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def weight(self, last: str, piece: str) -> float:
        """The weight of the arc for ``piece`` from a state reached by ``last``."""
        if not self.merging:
            return -self.score.get(piece, -100.0)
        found = self.pairs.get((last, piece))
        if found is None:
            if len(self.pairs) > MOST_PAIRS:
                self.pairs.clear()
            found = 0.0 if self._merged(last + piece) == ([last, piece] if last else [piece]) else inf
            self.pairs[last, piece] = found
        return found

    def _arcs(self, word: str, at: int) -> list[str]:
        """The pieces that ``word`` holds from ``at`` on, shortest first; a character that is no piece counts as one."""
        out, begins, pieces = [word[at]], self.begins, self.id
        for end in range(at + 2, len(word) + 1):
            part = word[at:end]
            if part not in begins:
                break
            if part in pieces:
                out.append(part)
        return out

    def _open_path(self, word: str) -> list[str]:
        """The path in a merging model: as arcs weigh nothing or infinity, the first one that reaches the end."""
        n, at, last, path, shut = len(word), 0, "", [], set()
        arcs, weight, known = self._arcs, self.weight, self.pairs
        left = [arcs(word, 0)]
        while at < n:
            here = left[-1]
            if not here:  # no way from here to the end
                shut.add(at)
                left.pop()
                at -= len(path.pop())
                last = path[-1] if path else ""
                continue
            piece = here.pop()
            open_ = known.get((last, piece))
            if (weight(last, piece) if open_ is None else open_) == 0 and at + len(piece) not in shut:
                path.append(piece)
                last = piece
                at += len(piece)
                if at < n:
                    left.append(arcs(word, at))
        return path

    def _lightest_path(self, word: str) -> list[str]:
        n = len(word)
        cost, last = [0.0] + [inf] * n, [""] * (n + 1)
        for i in range(n):
            for piece in self._arcs(word, i):
                total = cost[i] + self.weight(last[i], piece)
                if total < cost[i + len(piece)]:
                    cost[i + len(piece)], last[i + len(piece)] = total, piece
        out, at = [], n
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def _word(self, word: str) -> tuple[int, ...]:
        """The ids on the lightest path through the word's composition with the transducer."""
        path = self._open_path(word) if self.merging else self._lightest_path(word)
        return tuple(chain.from_iterable((self.id[p],) if p in self.id else (self.bytes[b] for b in p.encode()) for p in path))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        words = WORD.findall(self.prefix + text.replace(" ", MARK))
        known = self.words
        if len(known) > MOST_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self._word(word)
        return list(chain.from_iterable(map(known.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no whole character become the replacement character."""
        if self.byte_of.keys().isdisjoint(ids):
            text = "".join(map(self.text.__getitem__, ids))
        else:
            text = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.text[i].encode() for i in ids).decode("utf-8", "replace")
        return text.removeprefix(self.prefix).replace(MARK, " ")


@lru_cache(maxsize=1)
def transducer(model: bytes) -> PieceTransducer:
    """One transducer for each process."""
    return PieceTransducer(model)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of each text, and the text they decode to.

    model: path of a piece model, read on the driver. Null and empty texts have no
    ids. Decoding gives the text back, except that a text's own marks (▁) become
    spaces. Returns doc_id, ids, decoded.
    """
    content = Path(model).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = transducer(content)
        for batch in batches:
            for a in range(0, batch.num_rows, 250):
                ids = [pieces.encode(t or "") for t in batch["text"][a : a + 250].to_pylist()]
                cuts = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = pa.array(np.fromiter(chain.from_iterable(ids), np.int32, cuts[-1]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a : a + 250], pa.ListArray.from_arrays(pa.array(cuts), flat), pa.array(list(map(pieces.decode, ids)), pa.string())], ["doc_id", "ids", "decoded"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, OUT_SCHEMA)
