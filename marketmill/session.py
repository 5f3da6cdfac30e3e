"""Session helpers: shipping the package to executors and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``marketmill`` importable by Python workers (once per Spark application).

    Executor-side code (the HTML element finder) lives in this package, so its modules
    must reach every worker. The package is zipped on the driver and added with
    ``addPyFile`` (``addArtifacts`` on a Spark Connect session); Spark distributes it to
    the executors.
    """
    try:
        app_id = spark.sparkContext.applicationId
    except Exception:
        app_id = f"connect-{id(spark)}"
    if app_id in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="marketmill-py-"), "marketmill.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    if app_id.startswith("connect-"):
        spark.addArtifacts(archive, pyfile=True)
    else:
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app_id)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder for tables and stream state.

    The location comes from ``spark.checkpoint.dir`` of the session (a shared file system
    on a cluster). Only a local-mode session without that setting gets a private folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="marketmill-")
        spark.conf.set("spark.checkpoint.dir", base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts) if parts else base


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder, named for its purpose."""
    return work_dir(spark, "marketmill", f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared work folder, and read back.

    Steps that read it several times do not compute it again, and a lost executor takes
    nothing of it away. Spark also learns its true size, so a small result of a large
    table is broadcast to its next join instead of the large table being shuffled.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared work folder if it is not set yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = work_dir(spark, "marketmill", "checkpoints")
    sc.setCheckpointDir(folder)
    return folder
