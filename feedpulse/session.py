"""Session settings and the shared work folder.

All times in this library are UTC.  ``spark.sql.session.timeZone`` must be UTC
so that casts between ``TIMESTAMP`` and ``TIMESTAMP_NTZ`` keep the wall time
of the instant in UTC; :func:`ensure_utc` pins it.

Jobs that persist intermediate tables (canonical rows, build targets, stream
checkpoints) write below the folder named by ``spark.checkpoint.dir``, which on
a cluster must be shared storage.  Only when the setting is absent and Spark
runs in local mode does :func:`work_root` create a local folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_RUN_DIRS: dict[str, str] = {}


def build_session(app_name: str = "feedpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings this library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and let JSON objects repeat a key (idempotent)."""
    for name, value in (("spark.sql.session.timeZone", "UTC"), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(name) != value:
            spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for persisted intermediate tables of this session.

    Read from ``spark.checkpoint.dir``; when unset in local mode, a fresh
    local folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so persisted tables survive executor loss")
    with _LOCK:
        root = sc.getCheckpointDir()
        if not root:
            root = tempfile.mkdtemp(prefix="feedpulse-")
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_dir(spark: SparkSession) -> str:
    """A folder that belongs to this Spark application only."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        if app not in _RUN_DIRS:
            _RUN_DIRS[app] = f"{work_root(spark)}/feedpulse-run-{app}-{uuid.uuid4().hex[:8]}"
        return _RUN_DIRS[app]


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below :func:`run_dir` for one persisted table."""
    return f"{run_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Workers import the package for the few steps that run Python in tasks.
    When it is not installed on the executors, a zip of it is added to the
    context, which distributes it like ``--py-files``.
    """
    import importlib.util
    import zipfile

    app = spark.sparkContext.applicationId
    with _LOCK:
        if app in _SHIPPED:
            return
        _SHIPPED.add(app)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    spec = importlib.util.find_spec("feedpulse")
    if spec is None or not pkg_dir:
        return
    target = os.path.join(tempfile.mkdtemp(prefix="feedpulse-pyfiles-"), "feedpulse.zip")
    root = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(target)
