"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs that write (report datasets, refreshed tables, streaming sinks and their checkpoints)
put their files under the shared folder named by ``spark.checkpoint.dir``, which every executor
of a cluster can reach. A local session without that setting gets a private temporary folder;
a cluster session without it is refused, since a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally if it is missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) on a cluster"
            )
        root = tempfile.mkdtemp(prefix="mdrecon-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root; never reused."""
    return f"{shared_root(spark)}/mdrecon/{job}-{uuid.uuid4().hex}"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf
                  ) -> SparkSession:
    """A session with the settings these jobs are written for: AQE with skew-join splitting, UTC
    session time, streaming state on disk (RocksDB) and no web UI. ``shuffle_partitions`` defaults
    to 8 on a local master and to the cluster's own setting elsewhere."""
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master)
        .appName("mdrecon")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
