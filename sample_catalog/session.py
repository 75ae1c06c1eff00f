"""Session helpers: the shared work folder and a local session for tests.

Jobs that cut lineage or write intermediate tables put them under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage that
survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder of the session.

    It is ``spark.checkpoint.dir``; the SparkContext checkpoint folder is set to
    it if not set yet, so ``DataFrame.checkpoint()`` writes there too.  Only a
    local-mode session without the setting gets a fresh temporary folder (kept
    for the application); a cluster session without it is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_WORK.get(sc.applicationId)
    if not path:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
            )
        # one machine runs every task, so a fresh local folder is shared by all of them
        import tempfile

        path = tempfile.mkdtemp(prefix="sample-catalog-work-")
        _LOCAL_WORK[sc.applicationId] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for a table written by a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def local_session(master: str = "local[8]", partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "sample_catalog") -> SparkSession:
    """Build or fetch a local session with adaptive execution on and the UI off.

    ``checkpoint_dir`` is applied only when the session has none, as on a
    developer machine; on a cluster the configured shared folder wins.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        _LOCAL_WORK.setdefault(spark.sparkContext.applicationId, checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


TASK_CELLS = 4_000_000  # values that one task of a shuffle gets: 100,000 records of 40 columns


def session_for_cells(spark: SparkSession, n_cells: int) -> SparkSession:
    """A session like ``spark`` with enough shuffle partitions for tables of ``n_cells`` values.

    A task that joins whole rows sorts its share of them in memory, so the number of
    partitions has to grow with the table.  It is never less than in ``spark``, whose own
    settings stay as they are.
    """
    name = "spark.sql.shuffle.partitions"
    sized = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            sized.conf.set(key, value)
    sized.conf.set(name, max(int(spark.conf.get(name)), -(-n_cells // TASK_CELLS)))
    return sized


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    Zips the package once per application into the work folder and adds it
    with ``addPyFile``.  Jobs that run Python on executors call this first.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = work_dir(spark)
    local = base[len("file:"):] if base.startswith("file:") else base
    if "://" in local:
        import tempfile

        local = tempfile.mkdtemp(prefix="catalog-pkg-")
    os.makedirs(local, exist_ok=True)
    target = os.path.join(local, f"sample_catalog-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
