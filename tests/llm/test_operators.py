"""Each corpus operator against a plain version of itself, over a few invented texts."""

import collections
import hashlib
import os
import re
import struct
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowsieve.llm import recurrent_lm
from rowsieve.llm.exact_dedup import PerfectHash, find_copies
from rowsieve.llm.language_id import identify_language, learn_profiles
from rowsieve.llm.line_dedup import aligned, longest_common, remove_aligned_lines
from rowsieve.llm.lm_scoring import score_texts
from rowsieve.llm.near_copies import TREES, find_near_copies, prefix_depth
from rowsieve.llm.neighbours import nearest
from rowsieve.llm.packing import Layout, pack_sequences, widen
from rowsieve.llm.pieces import encode_pieces
from rowsieve.llm.queries import ids_crc32
from rowsieve.llm.substring_dedup import remove_repeated_passages
from rowsieve.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, lang string, block string, size int, answers string"
WORD = r"[^\x20\x09-\x0D]+"


def invented() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = np.random.default_rng(11)
    words = {"aa": ["lora", "mira", "tola", "sira", "vela", "nora"], "bb": ["kruk", "zwot", "brug", "dwik", "grop", "trik"]}
    say = lambda lang, n: " ".join(w + str(rng.integers(30)) * (k % 3 == 0) for k, w in enumerate(rng.choice(words[lang], n)))
    shared = say("aa", 60)
    texts = [(say(lang, int(n)), lang) for lang in words for n in rng.integers(1, 150, 12)]
    texts += [(f"{say('aa', 20)}\n{shared}\n{say('aa', 15)}", "aa") for _ in range(5)]
    texts += [(texts[0][0], "aa"), (texts[0][0].replace(" ", " \t"), "aa"), (texts[20][0] + " end", "bb")]
    texts += [("", None), (None, "aa"), (" \n ", "bb"), ("?! 12", "aa"), ("é日本😀 <|endoftext|>", None), ("x  y   z \n\n q", "aa"), (say("bb", 9000), "bb")]
    return [(3 * i % 101, t, lang, "b", 1, None) for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(rows):
    return {r[0]: r[1] or "" for r in sorted(rows)}


def test_packing_places_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {d: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for d, t in texts.items()}
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_sequences(docs, path, size=64, least=2).withColumn("ids_crc32", ids_crc32("ids", "length")).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert (r.doc_tokens, r.ids_crc32) == (len(ids[r.doc_id]), zlib.crc32(struct.pack(f"<{r.length}I", *part)))
        assert widen(bytes(r.ids), r.length) == struct.pack(f"<{r.length}I", *part)
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    gapless = lambda spans: all(a + n == b for (a, n), (b, _) in zip(sorted(spans), sorted(spans)[1:], strict=False)) and min(spans)[0] == 0
    assert all(gapless(x) for x in [*pieces.values(), *sequences.values()])
    assert {d: sum(n for _, n in x) for d, x in pieces.items()} == {d: len(x) for d, x in ids.items()}
    used = [sum(n for _, n in x) for x in sequences.values()]
    assert max(used) <= 64 and sum(used) >= 0.97 * 64 * (len(used) - 1)


def test_one_hot_length_packs_without_waste():
    layout = Layout.plan({600: 100_000}, 1024, 8)
    sequences = sum(n for _, n, *_ in layout.gaps)
    assert sequences <= 600 * 100_000 / 1024 + 2


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    assert sorted(PerfectHash.build(keys)(keys)) == list(range(5000))


def test_exact_copies(docs, texts):
    digest = {d: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t).encode()).digest() for d, t in texts.items()}
    groups = collections.defaultdict(list)
    for d, x in digest.items():
        groups[x].append(d)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in find_copies(docs).collect()}
    assert found == {d: (min(groups[x]), len(groups[x]), d == min(groups[x]), x) for d, x in digest.items()}


def test_pieces_equal_the_model_and_decode_to_the_text(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in encode_pieces(docs, path).collect():
        assert (list(r.ids), r.decoded) == (model.encode(texts[r.doc_id]), texts[r.doc_id])


def test_languages_are_told_apart(docs, rows):
    found = {r.doc_id: r for r in identify_language(docs, learn_profiles(docs.where("doc_id % 2 = 0"))).collect()}
    for d, text, lang, *_ in rows:
        if not any(c.isalpha() for c in text or ""):
            assert (found[d].lang_pred, found[d].score) == ("und", 0)
        elif d % 2 and lang and len(text) > 60:
            assert found[d].lang_pred == lang


def test_near_copies(docs, texts):
    shingles = {d: frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for d, t in texts.items() for w in [re.findall(WORD, t)]}
    first = {}
    for d, s in shingles.items():
        first.setdefault(s, d)
    links = {(a, b) for s, a in first.items() for u, b in first.items() if a != b and len(s & u) >= 0.8 * len(s | u)}
    found = {r.doc_id: r for r in find_near_copies(docs).collect()}
    assert {d: (r.copy_of, r.n_links) for d, r in found.items()} == {d: (first[s], sum(a == first[s] for a, _ in links)) for d, s in shingles.items()}
    assert all(found[a].class_id == found[b].class_id for a, b in links) and links


@pytest.mark.parametrize("alike", [0.95, 0.8, 0.5, 0.1])
def test_texts_at_the_threshold_meet(alike):
    assert 1 - (1 - alike ** prefix_depth(alike, 0.9995)) ** TREES >= 0.9995


def test_near_copies_at_the_threshold_are_found_beside_closer_ones(spark):
    # 90 groups of five words each; the second of a pair ends in ten other words, so 80 of 100 are shared.
    rows = [(2 * k + j, " ".join([f"w{k}x{i}" for i in range(94 - 10 * j)] + [f"v{k}x{i}" for i in range(10 * j)])) for k in range(400) for j in (0, 1)]
    rows += [(1000 + i, " ".join([*(f"c{n}" for n in range(60)), f"end{i}"])) for i in range(3000)]
    found = find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("doc_id < 1000 and n_links = 0").count() == 0


def test_near_copies_meet_behind_texts_that_are_like_neither(spark):
    # Made-up texts: 1500 that share some 40% of their words with the last two, which share 90% with each other.
    common, rng = np.array([f"c{n}" for n in range(150)]), np.random.default_rng(4)
    rows = [(i, " ".join([*rng.choice(common, 80, replace=False), *(f"w{i}x{n}" for n in range(30))])) for i in range(1500)]
    rows += [(2000 + i, " ".join([*common, *(f"end{i}x{n}" for n in range(8))])) for i in (0, 1)]
    found = {r.doc_id: (r.class_id, r.n_links) for r in find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=1).collect()}
    assert found == {**{i: (i, 0) for i in range(1500)}, 2000: (2000, 1), 2001: (2000, 1)}


@pytest.mark.parametrize(("length", "wide"), [(200, 10_000), (40, 10_000), (40, 0)])
def test_repeated_strings(docs, texts, length, wide):
    count = collections.Counter(t[i : i + length] for t in map(str.encode, texts.values()) for i in range(len(t) - length + 1))
    found = {r.doc_id: r for r in remove_repeated_strings(docs, length, wide=wide).collect()}
    for d, text in texts.items():
        t = text.encode()
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = True
        assert bytes(found[d].kept) == bytes(b for b, g in zip(t, gone, strict=True) if not g)
        assert sum(s.end - s.start for s in found[d].spans) == found[d].n_removed == gone.sum()


def test_repeated_passages(docs, texts):
    found, seen = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}, set()
    for d, text in texts.items():
        words = re.findall(WORD, text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            if tuple(words[i : i + 20]) in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(tuple(words[i : i + 20]))
        assert found[d] == (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))


def test_aligned_lines(spark):
    assert sorted(aligned([9, 1, 2, 2, 3, 8], [1, 2, 7, 2, 3])) == [1, 2, 3, 4]
    rows = [(1, "a b\nnote\nc d\ne f"), (2, "new\na b\nnote\nc d"), (3, "note\nother"), (4, None), (5, "a b\nnote\nc d\ne f")]
    found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in remove_aligned_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == (4, 0, rows[0][1]) and found[2] == (4, 3, "new") and found[4] == (1, 0, "") and found[5] == (4, 4, "")


def test_lines_that_repeat_on_both_sides_are_aligned():
    assert sorted(aligned([7, 1, 2, 1, 2, 8], [5, 1, 2, 1, 2, 6])) == [1, 2, 3, 4]
    rng = np.random.default_rng(5)
    for _ in range(200):
        x, y = (rng.integers(0, 5, rng.integers(0, 20)).tolist() for _ in range(2))
        best = np.zeros((len(x) + 1, len(y) + 1), dtype=int)
        for i, j in np.ndindex(len(x), len(y)):
            best[i + 1, j + 1] = best[i, j] + 1 if x[i] == y[j] else max(best[i, j + 1], best[i + 1, j])
        found, rest = sorted(longest_common(x, y)), iter(y)
        assert len(set(found)) == len(found) == best[-1, -1] and all(x[i] in rest for i in found)


def test_widely_shared_lines_go_beside_a_rare_one(spark):
    passage = "\n".join(f"common {k}" for k in range(10))
    rows = [(0, "only two hold this"), *((i, f"own {i}\n{passage}") for i in range(1, 150)), (200, f"only two hold this\n{passage}\nlast")]
    found = {r.doc_id: (r.n_removed, r.text) for r in remove_aligned_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[200] == (11, "last") and found[149] == (10, "own 149") and found[1][0] == 0


def test_scores_beat_word_counts(docs, texts):
    learn = lambda i: i % 5 != 2
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {d: [*re.findall(WORD, t.translate(upper)), None] for d, t in texts.items()}
    count = collections.Counter(w for d, t in tokens.items() if learn(d) for w in t)
    total = sum(count.values())
    found = {r.doc_id: r for r in score_texts(docs, learn).collect()}
    for d, t in tokens.items():
        r = found[d]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(count[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in t))
        assert r.score < 0
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())


def test_training_reads_whole_texts_in_order(monkeypatch):
    texts = [np.arange(n) + 1000 * k for k, n in enumerate([1, 700, 32, 33, 5, 64, 200])]
    seen = []

    def gradient(w, words, state):
        seen.extend((int(row[1]), int(h[0]), row[row >= 0][1:].tolist()) for row, h in zip(words, state.T, strict=True))
        return {k: np.zeros_like(v) for k, v in w.items()}, state + 1

    monkeypatch.setattr(recurrent_lm, "gradient", gradient)
    trainer = recurrent_lm.Trainer(recurrent_lm.new_weights())
    assert trainer.learn_whole(iter(texts), together=3) == sum(map(len, texts))
    assert sorted(w for *_, words in seen for w in words) == sorted(np.concatenate(texts).tolist())
    assert all(state == first % 1000 // recurrent_lm.WINDOW for first, state, _ in seen)  # carried on through each text


def test_gradient_matches_differences():
    w = {k: v.astype(float) for k, v in recurrent_lm.new_weights(3).items()}
    words = np.random.default_rng(0).integers(0, recurrent_lm.START, (4, 6))
    state = np.zeros((recurrent_lm.HIDDEN, 4))

    def loss(w):
        h, out = state, []
        for t in range(5):
            h = recurrent_lm.step(w, w["x"][words[:, t]].T, h)[0]
            out.append(-recurrent_lm.log_chance(w, h, words[:, t + 1]))
        return np.mean(out)

    gradient, _ = recurrent_lm.gradient(w, words, state)
    for k, g in gradient.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        more, less = ({**w, k: w[k].copy()} for _ in range(2))
        more[k][at] += 1e-5
        less[k][at] -= 1e-5
        assert g[at] == pytest.approx((loss(more) - loss(less)) / 2e-5, rel=1e-3)


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 8))
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    found = collections.defaultdict(list)
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 300, 20):
        product = vectors @ vectors[q]
        product[q] = -np.inf
        hits += len(set(np.argsort(-product, kind="stable")[:20].tolist()) & set(found[q]))
    assert len(found) == 15 and hits >= 0.9 * 300


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (pack_sequences(docs, path), find_copies(docs), identify_language(docs, learn_profiles(docs)), find_near_copies(docs), remove_repeated_strings(docs), remove_repeated_passages(docs), remove_aligned_lines(docs), score_texts(docs, bool)):
        assert result.count() == 0
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0
