"""Session helpers: the shared checkpoint folder used to cut long lineages."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context at the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder; on a cluster the
    setting is required, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="reviewlake-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output inside the shared checkpoint folder.

    Used when a writing job is run without an explicit destination.
    """
    import uuid

    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/outputs/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder as Parquet and read again.

    It cuts the lineage like a checkpoint, but compressed and by column, which
    suits large tables that later steps read in part.
    """
    folder = output_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _file_system(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    files, at = _file_system(spark, path)
    return files.exists(at)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file or of all files below a folder, in any store that Spark can read."""
    files, at = _file_system(spark, path)
    return files.getContentSummary(at).getLength()


def shared_folder(spark: SparkSession, name: str, key: str) -> str:
    """A folder below the shared checkpoint folder that every session finds again by name and key."""
    import hashlib

    ensure_checkpoint_dir(spark)
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{name}-{hashlib.md5(key.encode()).hexdigest()}"


def kept_models(spark: SparkSession, name: str, *tables: str) -> str:
    """The shared folder for models of one kind fitted to the present state of some tables.

    A table that is replaced or grows gets another folder, so a model is never
    used for data that it was not fitted to.
    """
    states = []
    for table in tables:
        files, at = _file_system(spark, table)
        states.append(f"{at}|{files.getFileStatus(at).getModificationTime()}|{files.getContentSummary(at).getLength()}")
    return shared_folder(spark, f"models/{name}", "|".join(states))


def latest_version(spark: SparkSession, folder: str, last_part: str) -> str | None:
    """The newest complete version below ``folder``; ``last_part`` is what a fit writes last."""
    if not path_exists(spark, folder):
        return None
    files, at = _file_system(spark, folder)
    versions = sorted((str(s.getPath()) for s in files.listStatus(at)), reverse=True)
    return next((v for v in versions if path_exists(spark, f"{v}/{last_part}/_SUCCESS")), None)


def new_version(folder: str) -> str:
    """A fresh folder for another version; earlier ones stay for jobs that read them."""
    import time

    return f"{folder}/{time.time_ns():020d}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` would.

    Jobs that run Python inside tasks (per-partition and per-group model
    fits) call this once per application; the package is zipped on the
    driver and distributed by Spark with the tasks.
    """
    import os
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="reviewlake-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "reviewlake"), "zip", root_dir=os.path.dirname(package_dir),
        base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)
