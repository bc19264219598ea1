"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are written for.  UTC keeps epoch conversions stable;
#: AQE coalesces the small shuffles of keyed jobs and splits skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


#: Settings for long-running streaming jobs: the RocksDB state store keeps
#: per-key state and record identities on local disk instead of the JVM heap,
#: and changelog checkpointing uploads only what changed in each batch.  A
#: checkpoint remembers its provider, so choose these before the first run.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_streaming_conf(spark: SparkSession) -> None:
    """Set the state store options for continuous jobs (see ``STREAMING_CONF``)."""
    for key, value in STREAMING_CONF.items():
        spark.conf.set(key, value)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options that the jobs assume (time zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` or from the SparkContext's
    checkpoint directory, which is set from it when missing.  Jobs that write
    intermediate tables or streaming checkpoints put them under this folder so
    that they survive the loss of any executor.  Only a local session without
    either setting gets a temporary folder; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("no shared checkpoint folder: set spark.checkpoint.dir for the session")
        # A single-machine session has no shared storage to name; a private
        # temporary folder serves as its checkpoint root.
        root = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
