"""Session-level helpers: where checkpoints and job outputs live.

Checkpoints and written tables must sit on storage every executor can reach.
The folder comes from the session (``spark.checkpoint.dir``); a private
folder is created only when that setting is absent and Spark runs in local
mode, as in tests.  Job outputs go below ``kitchenload.output.dir`` when it is
set, otherwise below the checkpoint folder.  Every job run writes into a fresh
sub-folder, so no earlier output is ever overwritten or removed.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "kitchenload.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kitchenload-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...)"
    )


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/kitchenload-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"
