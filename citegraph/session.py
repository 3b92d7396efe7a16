"""Session settings, the shared work folder and lineage cuts.

Iterative jobs (PageRank, cycle trimming, depth) must cut their lineage,
and streaming jobs need a durable place for progress and output. Both go
under the folder named by ``spark.checkpoint.dir``, which on a cluster
must be shared storage (HDFS, S3, ...), so work survives lost executors.
Only when the setting is absent *and* Spark runs in local mode does the
library pick a private temporary folder itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should start the session with. AQE re-plans joins
# at run time, splits skewed join partitions (one cited id can hold a tenth
# of all citation rows) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_local_root: dict[int, str] = {}


def _configured_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    try:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir``; in local mode without it, creates one
    private temporary folder per session.
    """
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    key = id(sc)
    if key not in _local_root:
        _local_root[key] = tempfile.mkdtemp(prefix="citegraph-")
    return _local_root[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Fresh, unique folder path under the work root (not created here)."""
    return f"{work_root(spark)}/citegraph/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it (memory, spilling to disk).

    For tables with short lineage that several later stages read: a lost
    block is recomputed from the inputs. Iterative state, whose lineage
    grows every round, goes through :func:`cut_lineage` instead.
    """
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    held.count()
    return held


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in reliable checkpoint storage and return it.

    ``df`` is persisted while the checkpoint is written, so it is computed
    once. The result does not remember how ``df`` was partitioned.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except Exception:
        return 200
