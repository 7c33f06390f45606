"""Similar documents and shared passages against brute force, on invented rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from bidlens.llm.repeated_passages import repeated_passages
from bidlens.llm.similarity_join import drop_similar, similar_documents

SCHEMA = "doc_id long, text string, node string"


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, short, empty, null and very long texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    prose = lambda n: [word() for _ in range(n)]
    base, passage, out = prose(200), prose(70), [None, "", " \n ", "one two", "one two", "one  two", "loop " * 300, "loop " * 300]
    for _ in range(60):
        near = list(base)
        for _ in range(rng.randint(0, 8)):
            near[rng.randrange(len(near))] = word()
        out.append(" ".join(near))
    out += [" ".join(base)] * 20
    out += [" ".join(prose(rng.randint(0, 60)) + passage[:rng.randint(45, 70)] + prose(30)) for _ in range(30)]
    out += [" ".join(prose(30_000)), " ".join(prose(49)), " ".join(passage[:50])]
    return [(i, t, "x") for i, t in enumerate(out)]


def words(text):
    return (text or "").split()


def test_links_and_classes_equal_brute_force(spark, rows):
    grams = {}
    for i, text, _ in rows:
        w = words(text)
        grams[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links, parent = defaultdict(set), {i: i for i in grams}
    for a in grams:
        for b in grams:
            if a < b and grams[a] and grams[b] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                links[a].add(b)
                links[b].add(a)
    for _ in grams:
        for a in grams:
            parent[a] = min([parent[a], *(parent[b] for b in links[a])])
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {i: (parent[i], len(links[i])) for i in grams}
    kept = drop_similar(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "node"]
    assert {r["doc_id"] for r in kept.collect()} == {*parent.values()}


def test_passages_equal_brute_force(spark, rows):
    holders, expected, found = defaultdict(set), defaultdict(set), defaultdict(set)
    for i, text, _ in rows:
        w = words(text)
        for k in range(len(w) - 49):
            holders[tuple(w[k:k + 50])].add(i)
    for i, text, _ in rows:
        w = words(text)
        for k in range(len(w) - 49):
            if len(holders[tuple(w[k:k + 50])]) > 1:
                expected[i] |= set(range(k, k + 50))
    for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect():
        found[r["doc_id"]] |= set(range(r["first_word"], r["first_word"] + r["n_words"]))
    assert found == expected


def test_passages_around_a_very_common_line(spark):
    """Pairs of texts share five words before a line that thousands of texts hold."""
    line = " ".join(f"line{k}" for k in range(45))
    before = lambda i: " ".join(f"before{i % 20 if i < 40 else i}x{k}" for k in range(5))
    rows = [(i, f"start{i} {before(i)} {line} " + " ".join(f"after{i}x{k}" for k in range(9)), "x") for i in range(12_000)]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(i, 1, 50) for i in range(40)]


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", "x"), (2, None, "x"), (None, None, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert similar_documents(df).count() == 5
    assert drop_similar(df).where("text is not null").count() == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_documents(empty).count() == repeated_passages(empty).count() == drop_similar(empty).count() == 0
