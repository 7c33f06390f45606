"""Find passages that documents share, with a sparse suffix array.

A suffix is a text from one of its words on.  Only suffixes at anchors are kept:
of each ``WINDOW`` positions in a row, the one whose next ``min_words - WINDOW + 1``
words have the least hash.  Copies of a passage have their anchors at the same
places, so a window of ``min_words`` words can only be shared if the words at its anchor are.

Suffixes are sorted by a hash of those words, which brings equal starts together
as well as their order would, and by text.  So a start stands in several texts
if two neighbours have it.  Rows are sorted in ranges over many tasks, and the
rows at the borders are compared too, so a passage may stand in any number of texts.

Matches at anchors are then extended to the left: the suffixes that start up to
``WINDOW - 1`` words earlier are sorted by their first ``min_words`` words and
compared in the same way.  They are extended to the right by joining matches
that overlap or touch.

Equal texts are compared once; each copy of ``min_words`` words or more is one
span.  Repeats within one document do not count.  Texts with fewer words, null
included, have no spans.  Words are runs without ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.rows import map_rows
from bidlens.llm.shingles import gram_hashes, word_hashes
from bidlens.session import checkpoint_table

WINDOW = 16


def anchors(keys: np.ndarray) -> np.ndarray:
    """For each run of ``WINDOW`` keys the position of its least one; of equal keys the first."""
    if len(keys) < WINDOW:
        return np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(keys, WINDOW)
    return runs.argmin(1) + np.arange(len(runs))


def shared_starts(suffixes: DataFrame, start: str) -> DataFrame:
    """The values of ``start`` that suffixes of different texts (``node``) have, found by comparing sorted neighbours."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            starts, nodes = (batch[c].to_numpy() for c in (start, "node"))
            if not len(starts):
                continue
            if last is None:
                yield pa.record_batch({start: starts[:1], "node": nodes[:1], "border": [True]})
            else:
                starts, nodes = np.append(last[0], starts), np.append(last[1], nodes)
            found = np.unique(starts[1:][(starts[1:] == starts[:-1]) & (nodes[1:] != nodes[:-1])])
            yield pa.record_batch({start: found, "node": np.zeros(len(found), np.int64), "border": np.zeros(len(found), bool)})
            last = starts[-1:], nodes[-1:]
        if last:
            yield pa.record_batch({start: last[0], "node": last[1], "border": [True]})

    ordered = suffixes.select(start, "node").repartitionByRange(start, "node").sortWithinPartitions(start, "node")
    found = checkpoint_table(ordered.mapInArrow(compare, f"{start} long, node long, border boolean"), suffixes.sparkSession, "neighbours")
    across = found.where("border").groupBy(start).agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    return found.where("NOT border").select(start).union(across.select(start)).distinct()


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """A row for each repeated span: the id, ``first_word`` (from 0) and ``n_words``."""
    spark, prefix = docs.sparkSession, min_words - WINDOW + 1
    id_type = docs.schema[id].dataType.simpleString()
    keyed = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text, F.md5(text)).alias("node"))

    def starts(i, t, node):
        words = word_hashes(t)
        if len(words) < min_words:
            return []
        keys = gram_hashes(words, prefix)
        return [(i, node, len(words), np.unique(keys[anchors(keys)]).view(np.int64).tolist())]

    found = checkpoint_table(map_rows(keyed, lambda: starts, f"id {id_type}, node long, words long, keys array<long>"), spark, "anchors")
    classes = found.groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.max("words").alias("words"))
    anchored = found.select("node", F.explode("keys").alias("key"))
    kept = anchored.join(shared_starts(anchored, "key"), "key").groupBy("node").agg(F.collect_set("key").alias("keys"))
    wanted = classes.join(kept, "node").select(F.col("node").alias("own"), "first", "keys")
    texts = keyed.join(wanted, (F.col("node") == F.col("own")) & F.col("id").eqNullSafe(F.col("first"))).select("node", "text", "keys")

    def candidates(node, t, wanted_keys):
        words = word_hashes(t)
        keys = gram_hashes(words, prefix)
        starts = np.flatnonzero(np.isin(keys[anchors(keys)], np.array(wanted_keys, np.int64).view(np.uint64)))
        return [(node, starts, gram_hashes(words, min_words)[starts].view(np.int64))]

    # both tables are stored, so that the join can split a window of very many texts over tasks
    windows = checkpoint_table(map_rows(texts, lambda: candidates, "node long, starts array<long>, windows array<long>"), spark, "windows")
    windows = windows.select("node", F.inline(F.arrays_zip(F.col("starts").alias("start"), F.col("windows").alias("window"))))
    repeated = checkpoint_table(shared_starts(windows, "window"), spark, "repeated-windows")
    starts = windows.join(repeated, "window", "left_semi").select("node", "start")

    # overlapping and touching windows of a text become one span
    in_text = Window.partitionBy("node").orderBy("start")
    apart = F.col("start") - F.lag("start").over(in_text) > min_words
    merged = (starts.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("node", "span").agg(F.min("start").alias("first_word"), (F.max("start") - F.min("start") + min_words).alias("n_words")))
    single = classes.where("copies = 1").join(merged, "node").select(F.col("first").alias(id), "first_word", "n_words")
    copies = found.select("id", "node").join(classes.where("copies > 1").select("node", "words"), "node")
    return single.union(copies.select(F.col("id").alias(id), F.lit(0).cast("long"), "words"))
