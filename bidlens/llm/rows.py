"""Run a Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE = 256


def map_rows(df: DataFrame, make: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """Apply a row function to every row of ``df``; it yields output rows.

    ``make`` is called once per task and returns the row function, which gets
    the row's values as positional arguments.  Rows are converted a few
    hundred at a time, so memory follows the longest texts, not the batch.
    """
    out = T._parse_datatype_string(schema)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                made = [row for values in zip(*(c.to_pylist() for c in part.columns), strict=True)
                        for row in call(*values)]
                if made:
                    columns = list(zip(*made, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, out)


def keep_rows(df: DataFrame, make: Callable[[], Callable[[str | None], bool]], text: str) -> DataFrame:
    """Rows of ``df`` whose text passes a Python test; ``make`` builds it once in each worker."""
    made = []

    @F.udf("boolean", useArrow=True)
    def keep(value):
        if not made:
            made.append(make())
        return made[0](value)

    return df.where(keep(df[text]))
