"""Spark session defaults and the shared work folder.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach.  That folder is the cluster's ``spark.checkpoint.dir``; a fresh
local one is chosen only when the session names none (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The state of streams grows with every comment id ever seen: keep it in RocksDB
# on local disk, checkpointing only the changes of each batch.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The JVM runs longer methods uncompiled, which wide rows of scores would lead to.
CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
#: Executors may still be joining when a stream starts.
MIN_STATE_PARTITIONS = 8

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    **STATE_CONF,
    **CODEGEN_CONF,
}


def build_session(master: str | None = None, app_name: str = "voxpop", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream that keeps state, with the state store it needs whatever the session's settings are.

    A micro-batch is small however much the stream has read, so its state gets no
    more partitions than the cluster has cores: every one costs a task, and a
    commit, in every micro-batch.  A query copies the session's settings when it
    starts; the session gets its own back.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))
    needed = STATE_CONF | CODEGEN_CONF | {"spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key, None) for key in needed}
    try:
        for key, value in needed.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, local
    mode gets a new local folder; a cluster must name one that all can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        root = configured
    elif not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    else:
        root = tempfile.mkdtemp(prefix="voxpop-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named sub-folder of the shared folder for one run."""
    root = checkpoint_root(spark)
    return _join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)
