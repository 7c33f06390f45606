"""Remove lines that many documents share, such as menus and licence lines.

Lines are compared by key: ASCII white space stripped at both ends, A-Z in
lower case.  Keys are hashed, distinct keys of each document are counted over
the corpus with map-side sums, and documents lose every line whose key is
found in ``min_documents`` of them.  The list of frequent keys may be of any
size: it is joined, never collected.

Null or empty text is one empty line.  Empty keys are never dropped.  Each
row counts as one document, repeated rows and null ids included.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.rows import map_rows
from bidlens.session import checkpoint_table


def line_keys(text: str | None) -> list[int]:
    """A signed 64-bit hash for each line of ``text``; 0 for a line with an empty key."""
    # bytes.lower and bytes.strip change exactly A-Z and ASCII white space
    return [_key(line.strip()) for line in (text or "").encode().lower().split(b"\n")]


def _key(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line) - (1 << 63) if line else 0


def frequent_lines(docs: DataFrame, text: str, min_documents: int) -> DataFrame:
    """Keys (``__line``) found in at least ``min_documents`` rows of ``docs``."""
    keys = map_rows(docs.select(text), lambda: lambda t: ((k,) for k in {*line_keys(t)} - {0}), "__line long")
    return keys.groupBy("__line").count().where(F.col("count") >= min_documents).select("__line")


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without shared lines, plus ``n_lines`` (before) and ``n_dropped``.

    Other columns are kept; columns already named so are replaced.
    """
    # stored, so that the join below can split the documents of a very common line over tasks
    frequent = checkpoint_table(frequent_lines(docs, text, min_documents), docs.sparkSession, "frequent-lines")
    found = map_rows(docs.select(id, text), lambda: lambda i, t: ((i, k) for k in {*line_keys(t)} - {0}),
                     f"__id {docs.schema[id].dataType.simpleString()}, __line long")
    shared = found.join(frequent, "__line").groupBy("__id").agg(F.collect_set("__line").alias("__shared"))

    @F.udf("struct<text: string, lines: long, dropped: long>", useArrow=True)
    def keep(text, shared):
        lines = (text or "").split("\n")
        if shared is None or not len(shared):
            return text or "", len(lines), 0
        shared = {*shared}
        kept = [line for line, key in zip(lines, line_keys(text), strict=True) if key not in shared]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.join(shared, docs[id].eqNullSafe(shared["__id"]), "left").withColumn("__kept", keep(docs[text], "__shared"))
    return joined.select(*[F.col("__kept.text").alias(c) if c == text else docs[c] for c in columns],
                         F.col("__kept.lines").alias("n_lines"), F.col("__kept.dropped").alias("n_dropped"))
