"""Session helpers: a configured SparkSession and the shared work area for durable intermediates.

Jobs that write (loads, landings, stream checkpoints) keep their files under
the folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. Only a local session that names none (a laptop, a test) gets a fresh
local folder; on a cluster the setting is required.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starloom", conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one is set only when none is named."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise RuntimeError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        named = tempfile.mkdtemp(prefix="starloom-checkpoints-")
    spark.sparkContext.setCheckpointDir(named)
    return spark.sparkContext.getCheckpointDir() or named


def work_area(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under the checkpoint folder for one job's durable files."""
    return f"{checkpoint_dir(spark).rstrip('/')}/starloom/{label}-{uuid.uuid4().hex[:12]}"
