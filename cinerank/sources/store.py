"""A versioned table store on plain Parquet.

Parquet has no MERGE and a job must never overwrite the table it reads, so every write
goes to a new version folder and is made current only after it completed:

    <root>/data/v-<version>-<token>/   the rows of one version (Spark's commit protocol)
    <root>/_log/                       one small Parquet row per completed version

A version exists for readers only once its log row is committed, and the log row is
written after the data write returned. A job that dies mid-write leaves an unlogged
folder that no reader sees; the previous version stays current and readable. Versions
may carry a stable name (a stream batch id), so replaying the same write is harmless:
the newest log row of a name wins and its content is the same.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("meta", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


# How many files a task may write at once before it sorts its rows by file.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _catalog_name(path: str) -> str:
    return "version_" + path.rsplit("-", 1)[1]


@dataclass(frozen=True)
class Version:
    version: int
    path: str
    meta: dict


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(self.log_path)
        except AnalysisException:
            return None

    def versions(self) -> list[Version]:
        """Committed versions, oldest first (the log holds one row per commit)."""
        log = self._log()
        if log is None:
            return []
        rows = log.orderBy("version", "committed_at").collect()
        latest: dict[int, Version] = {}
        for r in rows:
            latest[r["version"]] = Version(r["version"], r["path"], json.loads(r["meta"] or "{}"))
        return [latest[v] for v in sorted(latest)]

    def _newest(self, below: int | None = None) -> Version | None:
        """The newest commit (optionally numbered below ``below``), found by Spark."""
        log = self._log()
        if log is None:
            return None
        if below is not None:
            log = log.where(F.col("version") < below)
        rows = log.orderBy(F.col("version").desc(), F.col("committed_at").desc()).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        return Version(r["version"], r["path"], json.loads(r["meta"] or "{}"))

    def current(self) -> Version | None:
        return self._newest()

    def latest_before(self, version: int) -> Version | None:
        """The newest committed version numbered below ``version`` (for replayed batches)."""
        return self._newest(below=version)

    def read(self, version: Version | None = None) -> DataFrame | None:
        v = version or self.current()
        if v is None:
            return None
        if "_buckets" in v.meta:
            return self._read_buckets(v)
        schema = v.meta.get("_schema")
        reader = self.spark.read
        if schema:
            # The writer recorded its schema, so no job is spent inferring it.
            reader = reader.schema(T.StructType.fromJson(json.loads(schema)))
        return reader.parquet(v.path)

    def _read_buckets(self, v: Version) -> DataFrame:
        # Spark knows the buckets of a table only from its catalog, which may end with the session.
        name = _catalog_name(v.path)
        if not self.spark.catalog.tableExists(name):
            n, keys = v.meta["_buckets"]
            schema = T.StructType.fromJson(json.loads(v.meta["_schema"]))
            columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in schema)
            path = v.path.replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                           f"CLUSTERED BY ({', '.join(keys)}) INTO {n} BUCKETS LOCATION '{path}'")
        return self.spark.read.table(name)

    def reserve(self, version: int | None = None) -> tuple[int, str]:
        """A fresh folder for the next (or the given) version; nothing is visible yet."""
        if version is None:
            cur = self.current()
            version = 0 if cur is None else cur.version + 1
        return version, f"{self.root}/data/v-{version:010d}-{uuid.uuid4().hex[:12]}"

    def commit(self, version: int, path: str, meta: dict | None = None, again: bool = False) -> Version:
        """Make a completely written folder the newest version (one more log row).

        A version that another writer committed meanwhile is not replaced, unless ``again`` says
        that this may be the same write once more, as when a stream repeats a batch.
        """
        entry = self.spark.createDataFrame(
            [(version, path, json.dumps(meta or {}, sort_keys=True))],
            "version long, path string, meta string",
        ).withColumn("committed_at", F.current_timestamp())
        name = f"{version:010d}" + (f"-{uuid.uuid4().hex[:12]}" if again else "")
        try:
            entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.log_path}/{name}")
        except AnalysisException as error:
            raise RuntimeError(f"version {version} of {self.root} was committed by another writer "
                               "meanwhile; run the job again to build on it") from error
        return Version(version, path, meta or {})

    def write(self, df: DataFrame, version: int | None = None, meta: dict | None = None,
              partition_by: list[str] | None = None) -> Version:
        """Write ``df`` as a new version, then commit it to the log."""
        again = version is not None
        version, path = self.reserve(version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.commit(version, path, {**(meta or {}), "_schema": df.schema.json()}, again)

    def write_buckets(self, df: DataFrame, keys: list[str]) -> Version:
        """Write ``df`` as a new version in hash buckets: joins on ``keys`` need not shuffle it.

        It gets as many buckets as a shuffle has partitions. Rows that were just grouped by ``keys`` are
        in that order already, so each task writes its few buckets side by side, without a sort.
        """
        version, path = self.reserve()
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writers = self.spark.conf.get(OPEN_FILES)
        self.spark.conf.set(OPEN_FILES, "8")
        try:
            df.write.option("path", path).bucketBy(n, *keys).saveAsTable(_catalog_name(path))
        finally:
            self.spark.conf.set(OPEN_FILES, writers)
        return self.commit(version, path, {"_buckets": [n, keys], "_schema": df.schema.json()})


class BatchLog:
    """An append-only table with one part per stream batch; replays never duplicate rows.

    Every attempt of batch b writes its rows to a fresh folder and then commits a log row
    (b, folder). Readers take, for every batch, the newest committed folder, so a batch
    written twice (after a failure) counts once and nothing is ever deleted.

    A long-running stream adds a part per batch; ``compact(through)`` folds the parts of
    batches up to ``through`` into one folder, committed in its own log. Readers then take
    the newest compaction below the batch they need plus the parts after it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = VersionedTable(spark, f"{self.root}")
        self._compactions = VersionedTable(spark, f"{self.root}/_compacted")

    def write(self, df: DataFrame, batch_id: int) -> None:
        version, path = self._commits.reserve(batch_id)
        df.withColumn("batch_id", F.lit(batch_id).cast("long")) \
          .write.mode("errorifexists").parquet(path)
        self._commits.commit(version, path, {"batch": batch_id}, again=True)

    def _compaction(self, below: int | None) -> Version | None:
        if below is None:
            return self._compactions.current()
        return self._compactions.latest_before(below)

    def paths(self, below: int | None = None) -> list[str]:
        """Folders holding every committed batch numbered below ``below`` (or all)."""
        log = self._commits._log()
        if log is None:
            return []
        done = self._compaction(below)
        if done is not None:
            log = log.where(F.col("version") > done.version)
        if below is not None:
            log = log.where(F.col("version") < below)
        latest = (log.groupBy("version")
                  .agg(F.max_by("path", "committed_at").alias("path")))
        parts = [r["path"] for r in latest.collect()]
        return ([done.path] if done is not None else []) + parts

    def read(self, below: int | None = None) -> DataFrame | None:
        """Rows of every committed batch (numbered below ``below`` when given)."""
        paths = self.paths(below)
        return self.spark.read.parquet(*paths) if paths else None

    def compact(self, through: int) -> None:
        """Fold the committed parts of batches up to ``through`` into one folder."""
        rows = self.read(below=through + 1)
        if rows is not None:
            self._compactions.write(rows, version=through, meta={"through": through})
