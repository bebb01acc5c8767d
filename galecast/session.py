"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# Archives that Spark serves to executors for as long as this process lives.
_ARCHIVES: list[tempfile.TemporaryDirectory] = []


def build_session(master: str | None = None, app_name: str = "galecast",
                  conf: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and skew-join handling on."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write stage tables and streaming progress under it, so an executor
    or driver restart finds them again. When the session names none, a
    folder under the SQL warehouse is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # Unset: keep state beside the session's table warehouse, which a
        # cluster places on shared storage.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at ``spark.checkpoint.dir`` and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's own output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors once per session, so task functions can import it.

    Does what ``--py-files`` does at submission, so it also serves sessions that
    were started without it.
    """
    context = spark.sparkContext
    name = __name__.partition(".")[0]
    if f"{name}.zip" in context._python_includes:
        return
    folder = tempfile.TemporaryDirectory()
    _ARCHIVES.append(folder)
    archive = Path(folder.name, f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for file in sorted(Path(__file__).parent.rglob("*.py")):
            z.write(file, file.relative_to(Path(__file__).parents[1]))
    context.addPyFile(str(archive))
