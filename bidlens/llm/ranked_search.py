"""Rank all documents for each of a set of search items by the terms they share.

No index of the documents is built.  The distinct terms of the items form one
Aho-Corasick automaton, where each term stands between two guards, so that it
only matches whole terms.  The automaton is broadcast and reads every text
once; what it finds maps back to the items through lists of the items that hold
each term.  Items are taken in blocks of bounded size, each compared with all
documents, so neither the automaton nor the driver's share grows with their number.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
only A-Z are lower-cased.  With ``N`` documents that hold a term, ``L`` terms in
all of them, ``n`` terms in one document, ``df`` documents that hold a term and
``tf`` occurrences in the document, a document scores for each term of the item,
repeats included, in whole numbers rounded down::

    floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * (1000000000 * tf / (1000 * tf + 12 * m)),  m = 75 + 25 * n * N / L

Null and empty texts hold no term: such items find nothing, such documents are
never found.  Each row of the documents counts, repeated rows included.  Items
with the same id and text are one item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bidlens.llm.rows import map_rows
from bidlens.session import checkpoint_table

ITEMS_PER_BLOCK = 20_000
BYTES_PER_BLOCK = 32 << 20
_CELLS = 1 << 21        # scores held at once in a task
_WAITING = 200_000      # candidates gathered before the best are kept

_GUARD = b" "
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else _GUARD[0] for b in range(256)).lower()


def _guarded(text: str | None) -> bytes:
    """The text with a guard for every other character, at both ends too."""
    return _GUARD + (text or "").encode().translate(_LETTERS) + _GUARD


def terms(text: str | None) -> list[bytes]:
    return _guarded(text).split()


def _automaton(vocabulary: list[bytes]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, term in enumerate(vocabulary):
        found.add_word((_GUARD + term + _GUARD).decode("latin-1"), number)
    found.make_automaton()
    return found


class ItemPostings:
    """Which items of a block hold each term, and how often."""

    def __init__(self, held: list[Counter], vocabulary: list[bytes]):
        number = {term: k for k, term in enumerate(vocabulary)}
        rows = np.array([(number[t], i, times) for i, own in enumerate(held) for t, times in own.items()], np.int64).reshape(-1, 3)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        self.items, self.times, self.n_items = rows[:, 1], rows[:, 2], len(held)
        self.lengths = np.bincount(rows[:, 0], minlength=len(vocabulary))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def scores(self, documents: np.ndarray, found: np.ndarray, values: np.ndarray, n_documents: int) -> np.ndarray:
        """Sums of ``values`` by document and item, for terms ``found`` in ``documents``."""
        lengths = self.lengths[found]
        place = np.arange(lengths.sum()) + np.repeat(self.starts[found] - (np.cumsum(lengths) - lengths), lengths)
        sums = np.zeros(n_documents * self.n_items, np.int64)
        np.add.at(sums, np.repeat(documents, lengths) * self.n_items + self.items[place], np.repeat(values, lengths) * self.times[place])
        return sums.reshape(n_documents, self.n_items)


def _best(rows: pa.Table, top: int) -> pa.Table:
    """The ``top`` highest rows of each item; of equal scores those of the least ids."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    items = rows["item"].to_numpy()
    first = np.flatnonzero(np.diff(items, prepend=-1))
    rank = np.arange(len(items)) - np.repeat(first, np.diff(first, append=len(items)))
    return rows.filter(pa.array(rank < top))


def _rank_block(found: DataFrame, held: list[Counter], vocabulary: list[bytes], top: int) -> DataFrame:
    """The best documents of each partition for each item: ``item`` (its number in the block), ``id`` and ``score``."""
    total, length = found.agg(F.count("*"), F.sum("n")).first()
    holders = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holders.get(k, 0) + 1))) for k in range(len(vocabulary))], np.int64)
    shipped = found.sparkSession.sparkContext.broadcast((ItemPostings(held, vocabulary), weights))
    out = T.StructType([T.StructField("item", T.LongType()), found.schema["id"], T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings, weight = shipped.value
        least = np.ones(postings.n_items, np.int64)
        kept, waiting, size = arrow.empty_table(), [], max(1, _CELLS // max(1, postings.n_items))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                m = np.array([75 + 25 * n * total // length for n in part["n"].to_pylist()], np.int64)
                documents = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy())
                term, tf = part["terms"].flatten().to_numpy(), part["times"].flatten().to_numpy()
                values = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[documents]))
                scores = postings.scores(documents, term, values, len(part))
                at, item = np.nonzero(scores >= least)
                waiting.append(pa.table([pa.array(item), part["id"].take(pa.array(at)), pa.array(scores[at, item])], schema=arrow))
                if sum(map(len, waiting)) >= _WAITING:
                    kept, waiting = _best(pa.concat_tables([kept, *waiting]), top), []
                    full = np.bincount(kept["item"].to_numpy(), minlength=len(least)) == top
                    lowest = np.full(len(least), np.iinfo(np.int64).max)
                    np.minimum.at(lowest, kept["item"].to_numpy(), kept["score"].to_numpy())
                    least = np.where(full, lowest, 1)
        yield from _best(pa.concat_tables([kept, *waiting]), top).combine_chunks().to_batches()

    return found.where(F.size("terms") > 0).select("id", "n", "terms", "times").mapInArrow(run, out)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item.

    Columns: the item's id, ``rank`` from 1, the document's id and ``score``;
    equal scores rank by ascending document id.
    """
    spark = docs.sparkSession
    items = checkpoint_table(items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).distinct(), spark, "search-items")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // ITEMS_PER_BLOCK), -(-size // BYTES_PER_BLOCK))
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"id {docs.schema[id].dataType.simpleString()}, n long, terms array<int>, times array<long>"

    def ranked(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        held = [Counter(terms(t)) for t in own["text"].to_pylist()]
        vocabulary = sorted(set().union(*held))
        shipped = spark.sparkContext.broadcast(_automaton(vocabulary) if vocabulary else None)

        def make():
            search = shipped.value

            def scan(i, t):
                data = _guarded(t)
                n = len(data.split())
                if not n:
                    return []
                times = Counter(map(itemgetter(1), search.iter(data.decode("latin-1")))) if search else {}
                return [(i, n, [*times], [*times.values()])]
            return scan

        found = checkpoint_table(map_rows(texts, make, schema), spark, "found-terms")
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(own)), pa.int64()), "name": own["item"]}))
        return _rank_block(found, held, vocabulary, top).join(F.broadcast(names), "item").withColumn("block", F.lit(block))

    best = reduce(DataFrame.union, map(ranked, range(blocks)))
    highest = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (best.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= top)
            .select(F.col("name").alias(item_id), "rank", F.col("id").alias(id), "score"))
