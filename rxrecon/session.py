"""Session helpers: a configured SparkSession and a shared scratch folder for job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library relies on. Adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes, splits skewed partitions and broadcasts a side only when
# its measured size is under the threshold, so no join here forces a broadcast by hint.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Stored intermediate results are deleted once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


# For clusters where the pharmacy dimension is too large to broadcast: aggregations after the
# pharmacy join reuse its partitioning on npi (claims grouped by npi and ndc), and adaptive
# execution then leaves a hot pharmacy's join partition unsplit unless forced. Pass these in
# ``conf`` there; locally they only add re-planning time.
LARGE_DIMENSION_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def build_session(master: str | None = None, app_name: str = "rxrecon", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach. When neither the setting
    nor the context's checkpoint folder is there, a local session registers a fresh temporary
    folder, and a cluster raises an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rxrecon-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run's state or output."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}rxrecon-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    For rows that a job reads several times: later passes and lost executors read them back
    instead of parsing and joining the raw files again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
