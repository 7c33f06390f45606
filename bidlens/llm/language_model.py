"""Score texts by how probable they are, with models learned from part of them.

Two models are learned from the training texts, A-Z in lower case:

* tokens, that is words (runs without ASCII white space) and an end for each
  text, by how often they occur, with 1 added to each count;
* bytes, by mixed predictions of single bits (:mod:`bidlens.llm.bit_mixing`).

Both score the same events: which token comes next, if training texts hold it, or
else that it is a new one.  So the bits of new words are not scored, though the
mix learns from them; ``bits_per_byte`` counts them too.

The counts of tokens form a table that is joined, as their number grows with the
texts; only those of frequent tokens, ``FREQUENT`` at most, are shipped to the
tasks.  The bit predictors count all training texts but one in ``TUNING``; these
set the weights of the predictors.  Their tables grow with the bytes of the
training texts, up to ``MOST_SLOTS`` for each predictor, which bounds what is shipped.

A null text is empty: it has only its end.  Repeated rows are scored one by one.
Without training texts every token has probability 1 and every byte 8 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.bit_mixing import END, GATES, ORDERS, SCALE, BitCode, BitMixer, count_bits, log_odds
from bidlens.llm.groups import in_runs, map_runs
from bidlens.llm.shingles import hashed_words
from bidlens.session import checkpoint_table

FREQUENT = 1 << 18
TUNING = 32
FEWEST_SLOTS, MOST_SLOTS = 1 << 16, 1 << 23
BYTES_PER_SLOT = 256
_TUNING_STEPS = 2
_HELD = 100 * SCALE ** 2    # keeps weights in place that few bits speak for
_PARTS = 16             # in which the counts of one predictor are added up
_TOGETHER = 1 << 20     # bytes of short texts handled at once


def _plain(text: str | None) -> bytes:
    """The tokens of a text with a space between them; its end is a byte that UTF-8 does not use."""
    return b" ".join([*(text or "").encode().lower().split(), bytes([END])])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut into parts of bounded size, or of one text, with their plain texts."""
    for batch in batches:
        start, size, own = 0, 0, []
        for k, text in enumerate(batch["text"]):
            plain = _plain(text.as_py())
            if own and size + len(plain) > _TOGETHER:
                yield batch.slice(start, len(own)), own
                start, size, own = k, 0, []
            own.append(plain)
            size += len(plain)
        if own:
            yield batch.slice(start, len(own)), own


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of tokens (kind 0) and of pairs of bytes (kind 1)."""
    pairs = np.zeros(1 << 16, np.int64)
    for _, texts in _groups(batches):
        data = np.frombuffer(bytes([END]) + b"".join(texts), np.uint8).astype(np.uint16)
        pairs += np.bincount(data[:-1] << 8 | data[1:], minlength=len(pairs))
        found, counts = np.unique(hashed_words(b" ".join(texts))[0], return_counts=True)
        yield pa.record_batch({"kind": np.zeros(len(found), np.int32), "key": found.view(np.int64), "count": counts})
    seen = np.flatnonzero(pairs)
    yield pa.record_batch({"kind": np.ones(len(seen), np.int32), "key": seen, "count": pairs[seen]})


def _fit_tables(train: DataFrame, code: BitCode, slots: int) -> np.ndarray:
    """The log-odds of all predictors, from counts summed by Spark in parts."""
    shipped, size = train.sparkSession.sparkContext.broadcast(code), 2 * slots // _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ORDERS), 2 * slots), np.int32)
        for _, texts in _groups(batches):
            count_bits(shipped.value, texts, counts)
        if counts.any():
            for part, own in enumerate(counts.reshape(-1, size)):
                yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": [pa.compress(own, "zstd", asbytes=True)]})

    def add(part, blobs):
        total = np.zeros(size, np.int64)
        for (blob,) in blobs:
            total += np.frombuffer(pa.decompress(blob, size * 4, "zstd"), np.int32)
        return [(part, log_odds(total.reshape(-1, 2)).tobytes())]

    counted = in_runs(train.select("text").mapInArrow(count, "part int, counts binary"), "part", [])
    tables = np.zeros((len(ORDERS) * _PARTS, size // 2), np.int8)
    for part, odds in map_runs(counted, add, "part int, odds binary").collect():
        tables[part] = np.frombuffer(odds, np.int8)
    return tables.reshape(len(ORDERS), slots)


def _tune(examples: DataFrame, code: BitCode, tables: np.ndarray) -> BitMixer:
    """The mixer whose weights fit the texts best, by Newton steps over all of them."""
    model = BitMixer(code, tables, np.full((GATES, len(ORDERS)), 0.3 / SCALE))
    for _ in range(_TUNING_STEPS):
        shipped = examples.sparkSession.sparkContext.broadcast(model)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, texts in _groups(batches):
                slope, curve = shipped.value.step_sums(texts)
                yield pa.record_batch({"slope": [slope.ravel()], "curve": [curve.ravel()]})

        names = ("slope", "curve")
        added = examples.select("text").mapInArrow(sums, "slope array<double>, curve array<double>").agg(
            *[F.array(*[F.coalesce(F.sum(F.col(c)[k]), F.lit(0.0)) for k in range(GATES * len(ORDERS) ** (1 + (c == "curve")))]).alias(c)
              for c in names]).first()
        slope, curve = (np.array(added[c]).reshape(GATES, len(ORDERS), -1) for c in names)
        step = np.linalg.solve(curve + _HELD * np.eye(len(ORDERS)), slope)[:, :, 0]
        model = BitMixer(code, tables, model.weights - step)
    return model


def score_texts(docs: DataFrame, train: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text by both models, which learn from the rows where ``train`` is true.

    Columns: the id, ``trained``, ``n_tokens``, ``n_known`` (tokens that training
    texts hold), ``train_tokens``, ``base_score`` (tokens), ``score`` (bytes) and
    ``bits_per_byte``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("trained"))
    learned = rows.where("trained").select("text")
    counts = checkpoint_table(learned.mapInArrow(_count_tokens, "kind int, key long, count long").groupBy("kind", "key")
                              .agg(F.sum("count").alias("count")), spark, "token-counts")
    tokens = counts.where("kind = 0").select("key", "count")
    total, types, once = tokens.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1)).first()
    unknown = (once + 1) / (total + 2)      # the share of new tokens in new texts is about that of tokens seen once

    pairs = np.zeros(1 << 16, np.int64)
    for key, count in counts.where("kind = 1").select("key", "count").collect():
        pairs[key] = count
    code = BitCode(pairs.reshape(256, 256))
    slots = 1 << round(math.log2(min(MOST_SLOTS, max(FEWEST_SLOTS, pairs.sum() / BYTES_PER_SLOT))))
    tuning = F.pmod(F.xxhash64("text"), F.lit(TUNING)) == 0
    model = _tune(learned.where(tuning), code, _fit_tables(learned.where(~tuning), code, slots))

    # the power of two that few enough tokens reach
    reached, frequent = 0, 1 << 62
    for power, n in tokens.groupBy(F.floor(F.log2("count")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect():
        reached += n
        if reached > FREQUENT:
            break
        frequent = 1 << power
    held = tokens.where(F.col("count") >= frequent).orderBy("key").toArrow()
    # a last entry that no token has, so that the list is never empty
    keys, logs = np.append(held["key"].to_numpy(), np.iinfo(np.int64).max), np.log10(np.append(held["count"].to_numpy(), 0) + 1)
    shipped = spark.sparkContext.broadcast((model, keys, logs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, keys, logs = shipped.value
        for batch, texts in _groups(batches):
            hashes, first = hashed_words(b" ".join(texts))
            until = np.searchsorted(first, np.cumsum([len(t) + 1 for t in texts]))
            sizes = np.diff(until, prepend=0)
            costs = mixer.costs(texts)
            bits = np.add.reduceat(costs, first - np.repeat(np.arange(len(texts)), sizes))
            found, starts = hashes.view(np.int64), until - sizes
            place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            hit = keys[place] == found
            of_text = lambda values: np.add.reduceat(np.where(hit, values, 0), starts)
            rare = np.append(0, np.cumsum(~hit))[np.append(starts, len(found))].astype(np.int32)
            yield pa.record_batch({
                "row": batch["row"], "id": batch["id"], "trained": batch["trained"], "n_tokens": sizes, "known": of_text(1), "logs": of_text(logs[place]),
                "bits": of_text(bits), "bits_per_byte": np.add.reduceat(bits, starts) / [len(t) for t in texts],
                "rare": pa.ListArray.from_arrays(rare, pa.StructArray.from_arrays([found[~hit], bits[~hit]], ["key", "bits"]))})

    id_type = docs.schema[id].dataType.simpleString()
    scored = checkpoint_table(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        score, f"row long, id {id_type}, trained boolean, n_tokens long, known long, logs double, bits double, bits_per_byte double, "
               "rare array<struct<key: long, bits: double>>"), spark, "scored-texts")
    rare = (scored.select("row", F.inline("rare")).join(tokens.where(F.col("count") < frequent), "key")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"), F.sum("bits").alias("more_bits")))
    known = F.col("known") + F.coalesce("more", F.lit(0))
    bits = F.col("bits") + F.coalesce("more_bits", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id), "trained", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + types + 1)).alias("base_score"),
        (known * math.log10(1 - unknown) + (F.col("n_tokens") - known) * math.log10(unknown) - bits * math.log10(2)).alias("score"), "bits_per_byte")
