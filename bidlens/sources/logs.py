"""Readers for raw tracking-log files.

Log folders hold one entry per export: a file, or a folder of part files, in
CSV (plain or gzip) or Parquet.  A folder scan keeps only entries whose name
contains a marker, tells their format by their first bytes, reads them with
the declared schema and unions them by column name, keeping repeated rows.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bidlens.schema import TRACKING_LOG
from bidlens.session import new_output_path

FILES_AT_ONCE = 32

# Options that make CSV text round-trip exactly: quoted empty strings stay
# empty, unquoted empty fields are null, white space is kept, quotes are
# doubled, timestamps keep their microseconds and records may span lines.
CSV_EXACT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# On reading, only an unquoted empty field is null: no text equals this value.
CSV_READ_OPTIONS = CSV_EXACT_OPTIONS | {"nullValue": "\0"}


def read_table(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Load a file or folder of any format; CSV columns stay strings."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.load(path)


def read_typed_csv(spark: SparkSession, path: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """CSV with a declared schema, or inferred types when none is given.

    With a schema, ``enforceSchema`` is off so a file whose header does not
    match the schema raises instead of silently shifting columns.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("enforceSchema", "false").csv(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath, jvm, conf


def list_log_files(spark: SparkSession, folder: str, contains: str = "") -> list[str]:
    """Data files of the entries of ``folder`` whose name contains ``contains``.

    An entry is a file or a folder of part files.  Names that start with ``_``
    or ``.`` are left out, and so are empty files.
    """
    fs, top, _, _ = _hadoop_fs(spark, folder)

    def files(path, marker: str) -> list[str]:
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if marker not in name or name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                out += files(status.getPath(), "")
            elif status.getLen():
                out.append(status.getPath().toString())
        return out

    return sorted(files(top, contains)) if fs.exists(top) else []


def _csv_or_parquet(spark: SparkSession, path: str) -> tuple[str, tuple[str, ...] | None]:
    """The file to read and its CSV header, or no header for Parquet.

    Reads only the start of the file.  Spark knows gzip files by names that end
    in ``.gz``, so one under another name is copied.
    """
    if path.endswith(".parquet"):
        return path, None
    fs, source, jvm, conf = _hadoop_fs(spark, path)
    stream = fs.open(source)
    try:
        start = bytes(max(0, stream.read()) for _ in range(4))
        if start == b"PAR1":
            return path, None
        stream.seek(0)
        gzip = start[:2] == b"\x1f\x8b"
        codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
        codec = codecs.getCodecByName("gzip") if gzip else codecs.getCodec(source)
        text = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine() or ""
    finally:
        stream.close()
    if gzip and not path.endswith(".gz"):
        target_fs, target, _, _ = _hadoop_fs(spark, f"{new_output_path(spark, 'gzip-log')}/{source.getName()}.gz")
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, source, target_fs, target, False, conf)
        path = target.toString()
    return path, tuple(c.strip().strip('"') for c in line.lstrip("\ufeff").split(","))


def scan_log_dir(spark: SparkSession, folder: str, contains: str = "",
                 schema: T.StructType = TRACKING_LOG) -> DataFrame:
    """Read every log of ``folder`` whose name contains ``contains``, whatever its form.

    Logs are unioned by column name, never by position, and repeated rows are
    kept.  The start of each file, many at a time, tells its form without a Spark job.
    CSV files are grouped by header, so that each group is one parallel
    scan with the schema in that header's order.  Without any such log the
    scan fails: an empty result would hide a wrong folder or marker.
    """
    files = list_log_files(spark, folder, contains)
    if not files:
        raise FileNotFoundError(f"no log in {folder} has a name with {contains!r}")
    parquet, by_header = [], defaultdict(list)
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        for path, header in pool.map(lambda file: _csv_or_parquet(spark, file), files):
            (parquet if header is None else by_header[header]).append(path)
    fields = {f.name: f for f in schema.fields}
    parts = [spark.read.schema(schema).parquet(*parquet)] if parquet else []
    for header, paths in by_header.items():
        unknown = [c for c in header if c not in fields]
        if unknown:
            raise ValueError(f"log files {paths[:3]} have unknown columns {unknown}")
        file_schema = T.StructType([fields[c] for c in header])
        parts.append(spark.read.options(**CSV_READ_OPTIONS).schema(file_schema)
                     .option("enforceSchema", "false").csv(paths))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return union.select(*[c for c in schema.fieldNames() if c in union.columns])
