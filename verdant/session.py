"""Session helpers: the shared work folder and lineage cuts.

Jobs that write side tables (quarantine, trial tables, predictions) or cut
lineage with ``checkpoint()`` need a folder every executor can reach.  That
folder is the session's checkpoint directory (``spark.checkpoint.dir``).  On a
cluster it must be set by the caller; only a local session without one gets a
fresh private folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder, making sure checkpoints go there too."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent(current)
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="verdant-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def _parent(checkpoint_subdir: str) -> str:
    # SparkContext.setCheckpointDir adds a random sub-folder; tables go beside it.
    return checkpoint_subdir.rstrip("/").rsplit("/", 1)[0]


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder.

    Used before loops that scan the same prepared table many times (tuning
    grids, gradient steps): each pass reads the checkpoint instead of
    replaying parsing and de-duplication, and a lost executor costs a re-read,
    not a recomputation of the whole lineage.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


MIB = 1 << 20


def scale_settings(shuffled_bytes: int, total_cores: int, partition_bytes: int = 128 * MIB) -> dict[str, str]:
    """Session settings for jobs whose largest shuffle moves ``shuffled_bytes``, on ``total_cores`` cores.

    Input splits and shuffle partitions aim at ``partition_bytes`` each (so a
    task's data fits comfortably in executor memory), with at least two tasks
    per core; adaptive execution coalesces small partitions and splits skewed
    ones at run time.  Pass the result to ``SparkSession.builder.config``.
    """
    partitions = max(2 * total_cores, -(-shuffled_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.session.timeZone": "UTC",
    }
