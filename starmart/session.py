"""Session settings and the shared storage location of a warehouse.

Published tables and lineage cuts live under one shared folder.  On a cluster
that folder is the one named by ``spark.checkpoint.dir`` (or, for published
tables, ``spark.starmart.warehouse.dir`` when set).  Only a local session with
neither setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import SparkSession

# The package archive sent to each application's workers.
_SHARED: dict[str, str] = {}

WAREHOUSE_CONF = "spark.starmart.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings for running the warehouse jobs at scale: adaptive execution with
# partition coalescing and skew splitting, and UTC as the session zone so that
# every rendered time and calendar day is a UTC one.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "starmart", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Render times and calendar days in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh one only locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def share_package(spark: SparkSession) -> SparkSession:
    """Send this package to the session's Python workers, once per application.

    Jobs that run Python code on executors then need no installation there.
    """
    sc = spark.sparkContext
    if _SHARED.get(sc.applicationId) is None:
        package = Path(__file__).resolve().parent
        target = Path(tempfile.mkdtemp(prefix="starmart-package-")) / f"{package.name}.zip"
        with zipfile.ZipFile(target, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.write(module, module.relative_to(package.parent))
        sc.addPyFile(str(target))
        _SHARED[sc.applicationId] = str(target)
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder under which published tables are written."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_dir(spark)}/warehouse"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, under the warehouse root."""
    return f"{warehouse_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def together(*steps: Callable[[], object]) -> list:
    """Run steps that don't depend on each other at the same time, so that small jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [step.result() for step in [pool.submit(step) for step in steps]]
