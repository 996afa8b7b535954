"""Session settings and the shared work folder.

Jobs that persist tables (rating versions, models, quarantines, stream progress) write
under a root folder. On a cluster that root must be shared storage, so it is taken from
the session setting ``spark.checkpoint.dir``; callers that run locally set it first.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Session setting naming a sub-folder for this deployment's state (tests use a fresh one).
NAMESPACE_CONF = "cinerank.namespace"
# Version of the on-disk layout of stores and stream state; a change starts fresh state.
STATE_LAYOUT = "11"


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are tuned for; merge them into a session builder."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(master: str = "local[*]", app: str = "cinerank",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in recommended_conf(shuffle_partitions).items():
        builder = builder.config(k, v)
    builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> str:
    """Send this package's code to the executors of a running session; returns the archive's path."""
    package = Path(__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='cinerank-')}/cinerank", "zip",
                                  package.parent, package.name)
    spark.sparkContext.addPyFile(archive)
    return archive


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Spark takes that setting only when a session starts. Where it is unset, the folder given
    to ``SparkContext.setCheckpointDir`` serves; without either, no job can persist anything.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder when the session is built, or call "
            "SparkContext.setCheckpointDir")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the checkpoint root; ``fresh`` adds a unique suffix for one run."""
    namespace = spark.conf.get(NAMESPACE_CONF, None) or f"layout-{STATE_LAYOUT}"
    path = "/".join([checkpoint_root(spark), "cinerank", namespace, *parts])
    if fresh:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path


def task_slots(spark: SparkSession) -> int:
    """How many partitions heavy work on small rows is dealt over."""
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))
