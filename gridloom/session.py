"""Spark session configuration, the shared work folder, and reliable checkpointing that tolerates executor loss."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession

from gridloom.functions.columns import Expression, to_aliased_columns

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_BYTES_SETTING = "spark.gridloom.bytesPerTask"
_DEFAULT_TASK_BYTES = 32 << 20
_MAX_TASK_WAVES = 64

_SQL_DEFAULTS = {
    # Rasters need far more computation per stored byte than ordinary tables, so split small inputs into
    # more partitions than Spark would by default.
    "spark.sql.files.openCostInBytes": str(128 << 10),
    # Rows can be megabytes each. Small Arrow batches limit memory use in Python workers and their socket buffers.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
}
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets are faster than loopback TCP, which can also deadlock when the buffers fill in both directions.
# Clusters must opt in explicitly because the socket directory needs a short path.
_SINGLE_MACHINE_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for raster jobs. Omit ``master`` when using ``spark-submit``."""
    is_local = (
        master.startswith("local")
        if master
        else "PYSPARK_GATEWAY_PORT" not in os.environ
    )
    defaults = _SESSION_SETTINGS | (_SINGLE_MACHINE_SETTINGS if is_local else {})
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default SQL settings for raster workloads without overriding any that are already set."""
    for name, value in _SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the full URI of this application's folder under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, where it defaults to a temporary folder deleted when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlsplit(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="gridloom-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_columns(frame: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that readers can prune large columns."""
    path = new_work_folder(frame.sparkSession, prefix)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context, unless already cached. Lost partitions are recomputed."""
    already_cached = frame.is_cached
    try:
        yield frame if already_cached else frame.persist()
    finally:
        if not already_cached:
            frame.unpersist()


def observe_metrics(
    frame: DataFrame, metrics: Mapping[str, Expression]
) -> tuple[DataFrame, Observation]:
    """Attach an Observation that computes ``metrics`` during the next action on the returned DataFrame."""
    observation = Observation()
    return frame.observe(observation, *to_aliased_columns(metrics)), observation


def materialize_with_metrics(
    frame: DataFrame, **metrics: Expression
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    frame, observation = observe_metrics(frame, metrics)
    return materialize(frame), observation.get


def estimate_task_count(spark: SparkSession, n_bytes: int = 0) -> int:
    """Estimate the task count for a CPU-bound stage, whose cost adaptive query execution would misjudge from size.

    The count scales with the stored input size, up to ``_MAX_TASK_WAVES`` tasks per core. The cap limits the
    overhead of empty tasks when most of the input is pruned.
    """
    cores = spark.sparkContext.defaultParallelism
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    tasks_by_size = min(-(-n_bytes // bytes_per_task), _MAX_TASK_WAVES * cores)
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
        cores,
        tasks_by_size,
    )


def estimate_tasks_for_frame(frame: DataFrame) -> int:
    """Return :func:`estimate_task_count` for the input files, or any input checkpoint's partition count if larger."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = 0
    n_partitions = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        node_name = leaf.nodeName()
        if node_name == "LogicalRelation":
            n_bytes += leaf.relation().sizeInBytes()
        elif node_name == "LogicalRDD":
            n_partitions = max(n_partitions, leaf.rdd().getNumPartitions())
    return max(estimate_task_count(frame.sparkSession, n_bytes), n_partitions)
