"""Where jobs keep the tables and checkpoints they create.

Jobs that store intermediate or result tables write them under the shared
folder the cluster names in ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory), each run in a fresh, uniquely named sub-folder.
On a cluster nothing is written to a machine-local folder; a local session
without that setting uses a fresh temporary one.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, taken from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session shares one disk, so a fresh local folder
        # serves; it is registered so later jobs of the session reuse it.
        root = tempfile.mkdtemp(prefix="salesmesh-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir to a folder "
            "every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, unique folder path for one run of job ``name`` (not created yet)."""
    base = (root or shared_root(spark)).rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/{name}-{stamp}-{uuid.uuid4().hex[:10]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs with pandas functions call this once; the package is zipped on the
    driver and distributed with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(package)
    target = os.path.join(tempfile.mkdtemp(prefix="salesmesh-pkg-"), "salesmesh.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
