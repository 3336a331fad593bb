"""The manifest against a tree built by hand, on rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from claimslake.llm import dataset_manifest as dm

ROWS = "doc_id long, lang string, text string, node int, at string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes: list) -> tuple:
    """Root and each leaf's siblings as (on the left, digest)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            paths[leaf].append((place % 2 == 1, nodes[place ^ 1] if place ^ 1 < len(nodes) else ""))
        at = [place // 2 for place in at]
        nodes = [_hash("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def _attested(spark, rows):
    docs = spark.createDataFrame(rows, ROWS)
    leaf = dm.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    out = dm.attest(docs, "lang", "doc_id", leaf, text=F.col("text"))
    return out.withColumn("top", dm.climb(F.col("leaf"), F.col("path"))).withColumn("proof", dm.proof_digest(F.col("path"))).collect()


def test_equals_a_tree_built_by_hand(spark):
    ids = [-5, -1, 0, 3, 63, 64, 65, 4000, 70_000, 2**40, 2**62] + list(range(100_000, 100_600))
    groups = {"a": ids, "é": [7], None: [9, 1, 2**50], "b": list(range(0, 5000, 17))}
    rows = [(i, lang, None if i % 5 == 0 else f"text {i}", 1, "x") for lang, members in groups.items() for i in members]

    def leaf(i, lang, text):
        return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text)))

    want, subroots = {}, {}
    for lang in groups:
        members = sorted(r[:3] for r in rows if r[1] == lang) if lang else sorted((r[:3] for r in rows if r[1] is None), key=lambda r: r[0])
        subroots[lang], paths = _tree([leaf(*m) for m in members])
        want |= {(lang, m[0]): p for m, p in zip(members, paths)}
    order = [None, "a", "b", "é"]
    root, above = _tree([subroots[lang] for lang in order])
    got = _attested(spark, rows)
    assert len(got) == len(rows)
    lang_of = {leaf(*r[:3]): r[1] for r in rows}
    for r in got:
        lang = lang_of[r["leaf"]]
        siblings = want[lang, r["doc_id"]] + above[order.index(lang)]
        assert (r["subroot"], r["root"], r["top"]) == (subroots[lang], root, root)
        assert r["proof"] == _hash("".join(s for _, s in siblings))


def test_repeated_ids_and_rows_without_one(spark):
    rows = [(1, "a", "same", 1, ""), (1, "a", "same", 2, ""), (2, "a", "one", 1, ""), (2, "a", "other", 1, ""), (None, "a", None, 1, ""), (3, "a", "", 1, "")]
    got = _attested(spark, rows)
    assert len(got) == 6
    proven = [(r["doc_id"], r["text"]) for r in got if r["top"] == r["root"]]
    assert proven.count((1, "same")) == 2 and (None, None) in proven and (3, "") in proven
    assert sum(i == 2 for i, _ in proven) == 1  # two different rows claim this id


@pytest.mark.parametrize("rows", [[], [(5, None, None, None, None)]])
def test_tiny_tables(spark, rows):
    got = _attested(spark, rows)
    assert [(r["subroot"], r["root"], r["path"].count(None) == len(r["path"])) for r in got] == [(r["leaf"], r["leaf"], True) for r in got]
    assert len(got) == len(rows)
