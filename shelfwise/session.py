"""Session helpers: building a session and finding the shared scratch folder.

Jobs that cut lineage or stage intermediate tables write below the folder
the cluster names in ``spark.checkpoint.dir``.  That folder is read from the
session; jobs never invent one of their own, so on a cluster intermediate
data always lands on shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Applications whose executors already have this package's code.
_SHARED_WITH: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the setting must be present (a folder every executor can
    reach).  A local-mode session without one, where every task runs on
    this machine, gets a fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def share_package(spark: SparkSession) -> None:
    """Sends this package's code to the executors, once for each application.

    Python workers import the package to run its helpers.  Without this they
    would find it only where it is installed on every machine or named in
    PYTHONPATH.  A remote (Spark Connect) session needs it installed.
    """
    context = _context(spark)
    if context is None or context.applicationId in _SHARED_WITH:
        return
    home = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="shelfwise-code-"), "shelfwise.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(home):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(home)))
    context.addPyFile(archive)
    _SHARED_WITH.add(context.applicationId)


def local_session(app: str = "shelfwise", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development: AQE on, UI off, UTC, Arrow on.

    ``checkpoint_dir`` is applied only when the session has none yet.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it
    back: one pass that computes the rows, a durable copy that survives lost
    executors, and a plan that starts from the written table."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
