"""Text scores: token counts against plain Python, and bit predictions that form a distribution."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from bidlens.llm import bit_mixing, language_model, queries
from bidlens.llm.bit_mixing import END, GATES, ORDERS, BitCode, BitMixer, count_bits, log_odds
from bidlens.llm.language_model import score_texts
from pyspark.sql import functions as F

TEXT = b" ".join(b"the cat sat on the mat %d and then the cats ate it" % k for k in range(60)) + bytes([END])


def fitted(texts, slots=1 << 12):
    pairs = np.zeros((256, 256), np.int64)
    for t in texts:
        np.add.at(pairs, (np.frombuffer(bytes([END]) + t[:-1], np.uint8), np.frombuffer(t, np.uint8)), 1)
    code, counts = BitCode(pairs), np.zeros((len(ORDERS), 2 * slots), np.int32)
    count_bits(code, texts, counts)
    return BitMixer(code, np.stack([log_odds(c.reshape(-1, 2)) for c in counts]), np.full((GATES, len(ORDERS)), 0.03))


@pytest.mark.parametrize("start", [b"", b"the c", b"quite \xc3", TEXT[:700]])
def test_next_bytes_form_a_distribution(start):
    model = fitted([TEXT])
    chances = [2 ** -float(model.costs([start + bytes([b])])[-1]) for b in range(256)]
    assert sum(chances) == pytest.approx(1, abs=1e-4)
    if start == b"the c":
        assert max(range(256), key=chances.__getitem__) == ord("a")


def test_costs_depend_only_on_the_own_text_before(monkeypatch):
    model = fitted([TEXT])
    alone = model.costs([TEXT])
    assert model.costs([b"other words" * 40, TEXT, b"x"])[440:-1] == pytest.approx(alone, abs=1e-4)
    assert model.costs([TEXT[:900]]) == pytest.approx(alone[:900], abs=1e-4)
    monkeypatch.setattr(bit_mixing, "CHUNK", 2 * bit_mixing.BLOCK)
    assert model.costs([b"ab", TEXT, b"x"])[2:-1] == pytest.approx(alone, abs=1e-4)
    assert alone[len(TEXT) // 2:].mean() < alone[:200].mean()     # the mix adapts to a repetitive text


def plain_scores(rows, trained):
    tokens = {i: [*(t or "").encode().lower().split(), b"\0"] for i, t in rows}
    counts = Counter(w for i, own in tokens.items() if trained(i) for w in own)
    total, types = sum(counts.values()), len(counts)
    return {i: (len(own), sum(w in counts for w in own), total, pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in own)))
            for i, own in tokens.items()}


@pytest.mark.parametrize("frequent", [0, 1 << 18])
def test_odd_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rows = [(1, "One two two"), (2, "ONE\t\x0btwo É"), (3, None), (4, ""), (5, " \n "), (6, "é É three " * 40_000), (7, "One two two"), (8, "new")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, bits double").repartition(3)
    for train, trained in ((F.col("doc_id") < 7, lambda i: i < 7), (F.lit(False), lambda i: False)):
        result = {r[0]: r for r in score_texts(docs, train).collect()}
        assert {i: (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for i, r in result.items()} == plain_scores(rows, trained)
        assert all(r["score"] <= 0 for r in result.values()) and result[1]["score"] == pytest.approx(result[7]["score"])
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_documents_are_likelier_than_by_single_tokens(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{folder}/documents.parquet')").fetchall()
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    result = queries.text_probabilities(spark, folder).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in result} == plain_scores(rows, lambda i: not held(i))
    assert all(r["held_out"] == held(r["doc_id"]) for r in result)
    assert sum(r["score"] - r["base_score"] for r in result if r["held_out"]) > 20_000
