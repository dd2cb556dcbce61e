"""Session settings and shared storage locations.

The library never creates a session at import time; callers pass one in.
`tuned_builder` gives the settings the jobs are designed around (adaptive
execution with skew splitting, RocksDB streaming state, UTC), `scale_settings` sizes partitions for a given input,
and `work_dir` hands out
fresh folders under the cluster's shared checkpoint location for jobs that
must write intermediate tables or checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job in the library relies on. Adaptive execution re-plans
# joins from runtime sizes (a broadcast is chosen only when the measured side
# is under the threshold, otherwise a sort-merge join is kept) and splits
# skewed shuffle partitions, which the hub airports produce.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Running counts per code or per (carrier, airport) can hold many keys;
    # RocksDB keeps streaming state off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

MB = 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Partition sizing for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    Scan splits stay near ``target_partition_bytes`` (smaller only when that
    would leave cores idle), and the initial shuffle partition count is large
    enough that each holds about that much, at least three waves of tasks;
    adaptive execution then coalesces small partitions and splits skewed ones.
    """
    per_core = max(input_bytes // max(total_cores, 1), 1)
    split = max(16 * MB, min(target_partition_bytes, per_core))
    shuffle = max(3 * total_cores, input_bytes // target_partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
    }


def tuned_builder(master: str | None = None, shuffle_partitions: int | None = None, extra: dict[str, str] | None = None):
    """A SparkSession builder carrying the library's recommended settings."""
    builder = SparkSession.builder.appName("aeroframe")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set on the
    SparkContext with ``setCheckpointDir``). On a cluster one of them must be
    present, because executors read what other executors wrote. Only a
    local-mode session without either gets a private temporary folder, kept
    for the life of that application.
    """
    sc = spark.sparkContext
    root = (
        spark.conf.get(CHECKPOINT_CONF, None)
        or sc.getConf().get(CHECKPOINT_CONF, None)
        or _LOCAL_ROOTS.get(sc.applicationId)
        or sc.getCheckpointDir()
    )
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for "
                "checkpoints and intermediate tables"
            )
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="aeroframe-ckpt-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared checkpoint root."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
