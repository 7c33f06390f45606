"""Connected components, and processing of sorted groups in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bidlens.llm.rows import SLICE
from bidlens.session import checkpoint_table


def map_groups(df: DataFrame, keys: list[str], work: Callable[[pa.Table], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each combination of ``keys``; it yields output rows.

    Rows are brought together by key and sorted, and groups are cut from the
    stream, which costs far less for many small groups than one call each.
    A group is held in memory, so callers bound its size.
    """
    out = T._parse_datatype_string(schema)
    arrow = to_arrow_schema(out)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, waiting_key, made = [], None, []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            changed = None
            for k in keys:
                column = table[k].combine_chunks()
                differs = pc.not_equal(column.slice(1), column.slice(0, len(column) - 1))
                changed = differs if changed is None else pc.or_(changed, differs)
            borders = [0, *(i + 1 for i in pc.indices_nonzero(changed).to_pylist()), len(table)] if len(table) else []
            for start, end in zip(borders, borders[1:]):
                part = table.slice(start, end - start)
                key = tuple(part[k][0].as_py() for k in keys)
                if waiting and key != waiting_key:
                    made += work(pa.concat_tables(waiting).combine_chunks())
                    waiting = []
                    if len(made) >= 5000:
                        yield batch_of(made)
                        made = []
                waiting.append(part)
                waiting_key = key
        if waiting:
            made += work(pa.concat_tables(waiting).combine_chunks())
        if made:
            yield batch_of(made)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, out)


def in_runs(df: DataFrame, key: str, order: list) -> DataFrame:
    """``df`` with the rows of each ``key`` together in one partition, sorted by ``order``."""
    return df.repartition(key).sortWithinPartitions(key, *order)


def map_runs(df: DataFrame, work: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to each run of rows with equal first column; it yields output rows.

    ``work`` gets that value and an iterator over the other columns, which
    reads rows as they come, so a run may have any length.
    """
    out = T._parse_datatype_string(schema)
    arrow = to_arrow_schema(out)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                yield from zip(*(c.to_pylist() for c in batch.slice(start, SLICE).columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (row for key, own in groupby(rows(batches), itemgetter(0)) for row in work(key, (r[1:] for r in own)))
        while part := list(islice(made, SLICE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, out)


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The connected component of every node of ``edges``: ``node`` and ``component``, its least node.

    Alternates large-star and small-star steps, which join every node to the
    least node of its component in a logarithmic number of rounds.  Each round
    is written to the shared folder, so that a lost executor costs one round.
    """
    spark = edges.sparkSession
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    pairs = checkpoint_table(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), spark, "edges")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # stored, so that the join can split the edges of a node with very many neighbours over tasks
        least = checkpoint_table(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), spark, "least")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        pairs = checkpoint_table(small, spark, "edges")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
