"""Stages of the corpus pipeline on small rows made up for the tests."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.choice([3, 4, 5, 6, 7]))) for _ in range(n))


def test_shared_passage_of_51_words_is_cut(spark):
    shared = _words(0, 51)
    rows = [(i, f"{_words(i, 60)} {shared} {_words(i + 50, 60)}", "en", "web", 0) for i in (1, 2)]
    out = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert len(shared) < 400 and len(out) == 2
    assert all(shared not in r["text"] and r["n_chars"] <= len(rows[0][1]) - len(shared) + 5 for r in out)


def test_near_copies_go_by_text_whatever_their_ids(spark):
    a, b, c, d = (_words(i, 80) for i in range(4))
    rows = [(1, a), (2, a + " more"), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a), (None, None), (9, "")]
    docs = spark.createDataFrame([(i, text, "en", "web", 0) for i, text in rows], COLUMNS)
    out = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    assert sorted(out, key=str) == sorted([(1, a), (2, b), (3, c), (None, d), (None, None), (9, "")], key=str)
