"""Scoring of documents by a recurrent language model learned from the corpus.

Word counts cover every training text. They are gathered through the blocks of
documents, so that no table of all words is ever in one place. The network begins
in one task on a few blocks. Then it learns every training text from start to end,
everywhere at once, with the weights averaged after each round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm import recurrent_lm as lm
from rowsieve.llm.blocks import ASK_SCHEMA, Block, Question, answer, answers_of, doc_ids, pack, unpack, with_answers
from rowsieve.llm.rolling import BASES, BYTE_VALUES, Windows, Words, mix
from rowsieve.llm.staging import stage

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
END = np.uint64(0x5851F42D4C957F2D)  # the key of the token that ends each document
FIRST_STEPS = 400  # of the first training at least, in as many passes as that takes
FIRST_PART = 256  # tokens of a text that the first training takes at a time
OUT_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _Tokens:
    """A block's tokens: keys, and the shape of each; first: where each document's begin."""

    def __init__(self, block: Block, learn: Callable[[int], bool]):
        data = LOWER[block.data]
        words = Words(data, block.offsets)
        n, docs = len(words.start), len(block.ids)
        place = np.arange(n) + words.doc
        self.first = words.first + np.arange(docs + 1)
        self.key, self.two = np.full(n + docs, END), np.full(n + docs, mix(np.array([END]))[0])
        values = BYTE_VALUES[data]
        self.key[place] = Windows(values, BASES[0])(words.start, words.end)
        self.two[place] = Windows(values, BASES[1])(words.start, words.end)
        tail = np.zeros(n, dtype=np.uint64)
        for back in (1, 2, 3):
            at = words.end - back
            tail = tail * np.uint64(256) + np.where(at >= words.start, data[np.maximum(at, 0)], 0).astype(np.uint64)
        self.shape = np.zeros(n + docs, dtype=np.int64)
        self.shape[place] = mix(tail) % np.uint64(lm.SHAPES)
        self.learnt = np.array([learn(int(i)) for i in block.ids], dtype=bool)
        self.doc = np.repeat(np.arange(docs), np.diff(self.first))

    def ask(self, buckets: int) -> Question:
        return Question(self.key, self.two, buckets)


def score_texts(docs: DataFrame, learn: Callable[[int], bool], rounds: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each whole text, under a unigram model and a recurrent one.

    Tokens are words (A to Z in lower case) between white space, then one end.
    learn: says by id which texts teach; rows without an id never do.
    rounds: how often the network learns all tokens of these texts.

    Returns doc_id, n_tokens, n_known (tokens that occur in training texts),
    train_tokens, base_score and score. Null and empty texts consist of the end.
    """
    blocks, buckets = pack(docs, id_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in unpack(batch):
                tokens = _Tokens(block, learn)
                q = tokens.ask(buckets)
                own = np.bincount(q.where, tokens.learnt[tokens.doc], minlength=len(q.keys)).astype(np.uint32)
                yield q.rows(block.number, lambda a, b, n=own: n[a:b].tobytes())

    def total(rows: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Twice the count of each key, and one more for the first block that has it."""
        own = np.frombuffer(b"".join(rows["more"].to_pylist()), dtype=np.uint32)
        _, first, where = np.unique(keys, return_index=True, return_inverse=True)
        n = 2 * np.bincount(where, own).astype(np.uint64)[where]
        n[first] += np.uint64(1)
        return n

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's most frequent words among those it is first to have, and sums over all of these by shape."""
        for batch in batches:
            for block, i in unpack(batch):
                tokens = _Tokens(block, learn)
                q = tokens.ask(buckets)
                n = q.answered(answers_of(batch, i), np.uint64)
                shape, n = tokens.shape[q.pick], np.where(n & np.uint64(1), n >> np.uint64(1), 0).astype(np.int64)
                top = np.argsort(-n, kind="stable")[: lm.HEAD]
                top = top[n[top] > 0]
                sums, kinds = (np.bincount(shape, x, minlength=lm.SHAPES).astype(np.int64) for x in (n, n > 0))
                yield pa.RecordBatch.from_pydict({"key": np.concatenate([q.keys[top].view(np.int64), np.zeros(lm.SHAPES, np.int64)]), "shape": np.concatenate([shape[top], np.arange(lm.SHAPES)]), "n": np.concatenate([n[top], sums]), "kinds": np.concatenate([np.zeros(len(top), np.int64), kinds])})

    counts = stage(answer(blocks.mapInArrow(count, ASK_SCHEMA), total), "counts")
    known = with_answers(blocks, counts)
    found = stage(known.mapInArrow(gathered, "key long, shape long, n long, kinds long"), "frequent")
    head = found.where("key != 0").orderBy(F.desc("n"), "key").limit(lm.HEAD).collect()
    sums = np.zeros((lm.SHAPES, 2))
    for r in found.where("key = 0").groupBy("shape").agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds")).collect():
        sums[r["shape"]] = r["n"], r["kinds"]
    n_all, kinds_all = int(sums[:, 0].sum()), int(sums[:, 1].sum())
    for r in head:
        sums[r["shape"]] -= r["n"], 1
    keys = np.array([r["key"] for r in head], dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys = np.append(keys[order], ~np.uint64(0))
    order = np.append(order, 0)
    rest = np.log(sums.sum(axis=1) + 1)  # of each shape: all counts, one for each kind, one for what is new

    def symbols(tokens: _Tokens) -> np.ndarray:
        """Each token as the network sees it: a frequent word or a shape."""
        at = np.searchsorted(keys, tokens.key)
        return np.where(keys[at] == tokens.key, order[at], lm.HEAD + tokens.shape)

    def taught(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """The symbols of each text that teaches."""
        for batch in batches:
            for block, _ in unpack(batch):
                tokens = _Tokens(block, learn)
                words = symbols(tokens)
                for d in np.flatnonzero(tokens.learnt):
                    yield words[tokens.first[d] : tokens.first[d + 1]]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = lm.Trainer(lm.new_weights(), 0.01)
        parts = [text[k : k + FIRST_PART] for text in taught(batches) for k in range(0, len(text), FIRST_PART)]
        while parts and trainer.steps < FIRST_STEPS:
            for k in range(0, len(parts), 64):
                trainer.learn(parts[k : k + 64])
        if parts:
            yield pa.RecordBatch.from_pydict({"part": [0], "n": [float(len(parts))], "weights": [lm.to_bytes(trainer.w)]})

    def train(weights: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer = lm.Trainer(lm.from_bytes(weights), 0.003)
            if n := trainer.learn_whole(taught(batches)):
                yield pa.RecordBatch.from_pydict({"part": [hash(n) % 64], "n": [float(n)], "weights": [lm.to_bytes(trainer.w)]})

        return run

    def mean(rows: pa.Table) -> pa.Table:
        """The weighted mean of models; one of them at a time is a numpy array."""
        n = rows["n"].to_numpy()
        out = sum(np.frombuffer(w.as_py(), dtype=np.float32) * np.float32(k / n.sum()) for w, k in zip(rows["weights"], n, strict=True))
        return pa.table({"part": rows["part"][:1], "n": [float(n.sum())], "weights": [out.astype(np.float32).tobytes()]})

    schema = "part long, n double, weights binary"
    weights = lm.to_bytes(lm.new_weights())
    if keys[0] != ~np.uint64(0):
        first = blocks.orderBy("block").limit(4).coalesce(1).mapInArrow(begin, schema).collect()
        weights = bytes(first[0]["weights"]) if first else weights
        for _ in range(rounds):
            parts = blocks.mapInArrow(train(weights), schema).groupBy("part").applyInArrow(mean, schema).toArrow()
            weights = mean(parts)["weights"][0].as_py() if parts.num_rows else weights

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lm.from_bytes(weights)
        for batch in batches:
            for block, i in unpack(batch):
                tokens = _Tokens(block, learn)
                q = tokens.ask(buckets)
                n = (q.answered(answers_of(batch, i), np.uint64) >> np.uint64(1)).astype(np.int64)[q.where]
                words = symbols(tokens)
                chance = lm.score(model, words, tokens.first)
                rare = words >= lm.HEAD
                chance[rare] += np.log(n[rare] + 1) - rest[words[rare] - lm.HEAD]
                by = lambda x, d=tokens.doc, m=len(block.ids): np.bincount(d, x, minlength=m)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids(block.ids), pa.array(np.diff(tokens.first)), pa.array(by(n > 0).astype(np.int64)), pa.array([n_all] * len(block.ids), pa.int64()), pa.array(by(np.log10((n + 1) / (n_all + kinds_all + 1)))), pa.array(by(chance) / np.log(10))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return known.mapInArrow(scored, OUT_SCHEMA)
