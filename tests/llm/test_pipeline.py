"""The corpus pipeline over a few invented documents."""

import numpy as np
import pytest

import corpus_pipeline
from rowsieve.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score int, own_0 string"


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """What each stage keeps, of rows with repeated and missing ids, copies and a shared passage."""
    rng = np.random.default_rng(7)
    words = {"aa": ["lora", "mira", "tola", "sira", "vela", "nora"], "bb": ["kruk", "zwot", "brug", "dwik", "grop", "trik"]}
    say = lambda lang, n: " ".join(w + "xyzw"[rng.integers(4)] + "abcdefgh"[rng.integers(8)] for w in rng.choice(words[lang], n))
    passage = say("aa", 80) + " é"
    texts = [say(lang, 120) for lang in words for _ in range(12)]
    texts += [f"{say('aa', 90)} {passage} {say('aa', 90)}" for _ in range(3)]
    texts += [texts[3], texts[4] + " trik", None, "", "?! 12"]
    rows = [(i, t, "bb" if 12 <= i < 24 else "aa", "s", len(t or ""), "clash", 5, None) for i, t in enumerate(texts)]
    rows += [rows[0], (rows[1][0], say("aa", 100), *rows[1][2:]), (None, say("bb", 100), None, None, None, None, None, None)]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {"rows": rows, "passage": passage}
    for name, apply in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(apply(spark, docs, str(folder)), name)
        found[name] = docs.collect()
    found["run"] = corpus_pipeline.run(spark, str(folder)).count()
    return found


def test_every_stage_keeps_what_it_should(kept):
    rows = [tuple(r) for r in kept["rows"]]
    known = [r for r in rows if any(c.isalpha() for c in r[1] or "")]
    by = lambda r: (str(r[0]), r[1])
    assert sorted(map(tuple, kept["language"]), key=by) == sorted(known, key=by)
    distinct = {r[1]: r for r in reversed(known)}
    assert sorted(map(tuple, kept["exact_copies"]), key=by) == sorted(distinct.values(), key=by)
    gone = set(distinct) - {r.text for r in kept["near_copies"]}
    assert len(gone) == 1 and gone < {rows[4][1], rows[4][1] + " trik"}
    assert {tuple(r) for r in kept["near_copies"]} == {r for t, r in distinct.items() if t not in gone}
    assert kept["run"] == len(kept["packing"]) > 0


def test_one_copy_of_a_shared_passage_stays(kept):
    before, after = ([r for r in kept[k]] for k in ("near_copies", "repeated_strings"))
    assert len(before) == len(after)
    holding = [r for r in before if kept["passage"] in r.text]
    assert len(holding) == 3 and sum(kept["passage"] in r.text for r in after) == 1
    changed = {r.text for r in before} - {r.text for r in after}
    assert len(changed) == 2 and changed < {r.text for r in holding}
    assert all(r.n_chars == len(r.text) for r in after if r.text in {x.text for x in after} - {x.text for x in before})


def test_no_documents_and_no_labels(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    docs = spark.createDataFrame([(1, "abc", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


@pytest.mark.parametrize("wide", [10_000, 0])
def test_only_later_copies_go(spark, wide):
    rng = np.random.default_rng(3)
    parts = ["".join(rng.choice(list("abc"), n)) for n in (60, 90, 45, 200)]
    texts = ["".join(parts[k] for k in rng.integers(0, 4, n)) for n in rng.integers(0, 6, 40)]
    seen, expected = set(), {}
    for d, text in enumerate(texts):
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 39):
            if text[i : i + 40] in seen:
                gone[i : i + 40] = True
            seen.add(text[i : i + 40])
        expected[d] = "".join(c for c, g in zip(text, gone, strict=True) if not g)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: bytes(r.kept).decode() for r in remove_repeated_strings(docs, 40, wide=wide, keep_first=True).collect()} == expected
