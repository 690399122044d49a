"""Session settings and the shared working folder of a job.

Jobs that write (ledgers, stock versions, stream checkpoints) put their files under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can reach. The
library never invents a machine-local folder on its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is tuned for; a cluster profile may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let Spark delete the files of checkpoints once the data that used them is gone, so the
    # shared folder does not fill up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, checkpoint_dir: str | None = None, app: str = "cardledger") -> SparkSession:
    """A local session for tests and small runs, with the UI off and the recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    The session's setting is used as it is. Only a local session without one (a test or a
    laptop run) gets a fresh temporary folder; a cluster session without one raises,
    because writing jobs need a folder every executor can reach.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; writing jobs need a shared folder for their output"
            )
        folder = tempfile.mkdtemp(prefix="cardledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by ``keys`` to as many partitions as the session's shuffles have, none merged with others."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def ship_by_value(*modules) -> None:
    """Send the Python functions of ``modules`` to tasks by value, not by module name.

    Tasks that run Python (page extraction, the CSV export source) then work on executors
    where this package is not installed. Installing the package on the cluster (or passing
    it with ``--py-files``) makes this unnecessary; registering is harmless either way.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
