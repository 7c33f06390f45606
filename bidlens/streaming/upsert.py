"""Incremental merge of tracking-row batches into a stored auctions table.

The store is a folder with versioned state tables (``state/v<N>``) and a
commit log (``commits/<batch_id>``, written last, naming the version).  A
batch merges its per-auction counts into the latest committed state and
writes the next version; only then is the commit recorded.  A restart reads
the commit log, so an applied batch id is skipped, and a batch interrupted
before its commit is simply applied again (its half-written version is
never referenced).  Each version is a full rewrite of the state: Parquet
cannot replace rows in place, and random auction ids touch every file.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from bidlens.streaming.state import auctions_from_state, batch_state, merge_states


class AuctionStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(conf)

    def _commits(self) -> dict[str, int]:
        folder = self._Path(f"{self.path}/commits")
        if not self._fs.exists(folder):
            return {}
        out = {}
        for status in self._fs.listStatus(folder):
            stream = self._fs.open(status.getPath())
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            record = json.loads(text)
            out[record["batch_id"]] = record["version"]
        return out

    def applied_batches(self) -> set[str]:
        return set(self._commits())

    def latest_version(self) -> int:
        commits = self._commits()
        return max(commits.values()) if commits else 0

    def state(self) -> DataFrame | None:
        v = self.latest_version()
        if v == 0:
            return None
        return self.spark.read.parquet(f"{self.path}/state/v{v}")

    def apply(self, batch_id: str, rows: DataFrame) -> bool:
        """Merge one batch; returns False when the batch id was already applied."""
        if batch_id in self.applied_batches():
            return False
        version = self.latest_version() + 1
        new = batch_state(rows)
        old = self.state()
        merged = new if old is None else merge_states(old, new)
        target = f"{self.path}/state/v{version}"
        merged.write.mode("overwrite").parquet(target)
        self._write_commit(batch_id, version)
        return True

    def _write_commit(self, batch_id: str, version: int) -> None:
        out = self._fs.create(self._Path(f"{self.path}/commits/{batch_id}"), True)
        try:
            out.write(bytearray(json.dumps({"batch_id": batch_id, "version": version}).encode()))
        finally:
            out.close()

    def auctions(self) -> DataFrame:
        st = self.state()
        if st is None:
            raise ValueError("no batch applied yet")
        return auctions_from_state(st)


def upsert_batches(spark: SparkSession, store_path: str, batches) -> DataFrame:
    """Apply ``(batch_id, rows)`` pairs in order and return the stored auctions table."""
    store = AuctionStore(spark, store_path)
    for batch_id, rows in batches:
        store.apply(str(batch_id), rows)
    return store.auctions()
