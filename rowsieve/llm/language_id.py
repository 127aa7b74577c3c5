"""Language identification by rank-order profiles.

A language's profile is its most frequent letter groups in order of frequency.
A text gets the language whose profile has the text's own most frequent groups
at the most similar ranks (the least out-of-place distance).
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rowsieve.llm.blocks import slices, text_arrays
from rowsieve.llm.rolling import mix

LONGEST = 3  # letters in a group; three code points fill 63 bits
UNKNOWN = "und"
SLICE = 1 << 19  # bytes of text whose groups are sorted together


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _groups(data: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups of 1 to 3 letters (with word edges as 0) in texts of so many bytes, and the text each is from."""
    # Each text is decoded alone with its edge, so that lower-casing cannot shift the boundaries.
    ends = np.cumsum(sizes)
    texts = [data[e - s : e].decode("utf-8", "replace").lower() for e, s in zip(ends.tolist(), sizes.tolist(), strict=True)]
    points = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    doc = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    points = np.where(_letters()[points], points, 0).astype(np.uint64)
    keep = np.ones(len(points), dtype=bool)
    keep[1:] = (points[1:] > 0) | (points[:-1] > 0)
    points, doc = points[keep], doc[keep]
    out, of = [points[points > 0]], [doc[points > 0]]
    two = points[:-1] << np.uint64(21) | points[1:]
    three = two[:-1] << np.uint64(21) | points[2:]
    same = doc[1:] == doc[:-1]
    out.append(two[same])
    of.append(doc[1:][same])
    inside = (doc[2:] == doc[:-2]) & (points[1:-1] > 0)
    out.append(three[inside])
    of.append(doc[2:][inside])
    return np.concatenate(out), np.concatenate(of)


def learn_profiles(docs: DataFrame, size: int = 300, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``size`` most frequent letter groups of each language, over all given texts.

    Returns lang, letters (the group as one number), place (from 0). Rows without
    a text or language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            groups, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return groups, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            offsets, data = text_arrays(batch["text"])
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for a, b in slices(offsets, SLICE):
                groups, of = _groups(data[offsets[a] : offsets[b]].tobytes(), np.diff(offsets[a : b + 1]))
                for lang in set(langs[a:b]):
                    parts = seen.setdefault(lang, [])
                    parts.append(np.unique(groups[(langs[a:b] == lang)[of]], return_counts=True))
                    if len(parts) == 16:
                        parts[:] = [merged(parts)]
        for lang, parts in seen.items():
            groups, n = merged(parts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "letters": groups.astype(np.int64), "n": n})

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    counts = rows.mapInArrow(count, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "letters"))
    return counts.select("lang", "letters", (place - 1).alias("place")).where(F.col("place") < size)


def identify_language(docs: DataFrame, profiles: DataFrame, size: int = 300, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score to ``docs``, replacing columns of these names.

    score is 1 less the distance to the nearest profile as a share of the
    greatest possible one. Without letters (or text) the language is ``und`` and
    the score 0; so is it when there are no profiles. Ties go to the
    alphabetically first language. ``profiles`` has at most ``size`` rows for each
    language; it is read by the driver and sent to all tasks.
    """
    known = profiles.collect()
    langs = sorted({r["lang"] for r in known})
    letters = np.unique(np.array([r["letters"] for r in known], dtype=np.uint64))
    keys = mix(letters) >> np.uint64(22)
    order = np.argsort(keys)
    place = np.full((len(letters) + 1, len(langs)), -1)
    back = np.argsort(order)
    for r in known:
        place[back[np.searchsorted(letters, np.uint64(r["letters"]))], langs.index(r["lang"])] = r["place"]
    keys = np.append(keys[order], ~np.uint64(0))

    def nearest(data: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        groups, of = _groups(data, sizes)
        best, score = np.full(len(sizes), -1), np.zeros(len(sizes))
        if not len(groups) or not langs:
            return best, score
        # Counts by text and group, with 42 bits of the group's hash.
        both = np.sort(of.astype(np.uint64) << np.uint64(42) | mix(groups) >> np.uint64(22))
        start = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
        n, both = np.diff(np.append(start, len(both))), both[start]
        doc = (both >> np.uint64(42)).astype(np.int64)
        ranked = np.lexsort((-n, doc))
        doc, key = doc[ranked], (both & np.uint64((1 << 42) - 1))[ranked]
        rank = np.arange(len(doc)) - np.searchsorted(doc, doc)
        top = rank < size
        doc, key, rank = doc[top], key[top], rank[top]
        at = np.searchsorted(keys, key)
        at[keys[at] != key] = len(letters)
        theirs = place[at]
        away = np.where(theirs < 0, size, np.abs(theirs - rank[:, None]))
        first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        total = np.add.reduceat(away, first) / (size * np.diff(np.append(first, len(doc))))[:, None]
        best[doc[first]], score[doc[first]] = total.argmin(axis=1), 1 - total.min(axis=1)
        return best, score

    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = StructType([*docs.select(names).schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_arrays(batch.column(names.index(text_col)))
            found = [nearest(data[offsets[a] : offsets[b]].tobytes(), np.diff(offsets[a : b + 1])) for a, b in slices(offsets, SLICE)]
            best, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0))
            chosen = pa.array([*langs, UNKNOWN]).take(pa.array(np.where(best < 0, len(langs), best)))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(names))), chosen, pa.array(score)], [*names, "lang_pred", "score"])

    return docs.select(names).mapInArrow(predict, schema)


def held_out(id_col: Column, modulus: int, remainder: int = 2) -> Column:
    """Whether a row is kept from training: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % modulus == remainder, F.lit(False))
