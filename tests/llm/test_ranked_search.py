"""Ranked search equals SQL on whole tables and a plain count on small invented rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import duckdb
import pytest

from bidlens.llm import queries, ranked_search
from bidlens.llm.ranked_search import rank_documents

DOCUMENTS = [(1, "Alpha beta, ALPHA-beta gamma"), (2, None), (3, ""), (4, " ... "), (5, "alpha É é 42 x" * 300), (6, "ALPHA beta"),
             (7, "alpha beta"), (8, "alphabet betas"), (9, "É\x1cé\x7fé"), (10, "gamma " * 5), (11, "alpha\nbeta")]
ITEMS = [("a", "alpha beta beta"), ("b", None), ("c", "nowhere to be found"), ("d", "é É gamma 42"), ("a", "alpha beta beta"), ("e", "")]


def plain_ranking(documents, items, top):
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: Counter(split(t)) for i, t in documents if split(t)}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, total, out = len(counts), sum(lengths.values()), []
    for item, text in set(items):
        scores = {}
        for i, own in counts.items():
            m = 75 + 25 * lengths[i] * n // total
            for term in split(text):
                if tf := own[term]:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in counts.values()) + 1)))
                    scores[i] = scores.get(i, 0) + w * (10**9 * tf // (1000 * tf + 12 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("items_per_block, waiting", [(20_000, 200_000), (2, 1)])
def test_equals_a_plain_count(spark, monkeypatch, items_per_block, waiting):
    monkeypatch.setattr(ranked_search, "ITEMS_PER_BLOCK", items_per_block)
    monkeypatch.setattr(ranked_search, "_WAITING", waiting)
    docs = spark.createDataFrame([(i, t, "other") for i, t in DOCUMENTS], "doc_id long, text string, item string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    for top in (2, 20):
        assert sorted(map(tuple, rank_documents(docs, items, top).collect())) == plain_ranking(DOCUMENTS, ITEMS, top)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_equals_sql(spark, part):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], part)
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    assert sorted(map(tuple, queries.ranked_documents(spark, folder).collect())) == sorted(con.execute(queries.RANKED_DOCUMENTS_SQL).fetchall())
