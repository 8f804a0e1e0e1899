"""Spark session helpers shared by the command line, the jobs and the tests."""

from __future__ import annotations

import atexit
import contextlib
import os
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

# Settings every lacuna job relies on: UTC so clock-hour truncation is stable, AQE so joins
# and shuffles are re-planned at run time, and skew handling for hot subjects or items.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lacuna",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, creating a local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder that survives executor loss;
    it is read from the session and never overridden. A local scratch folder is made only for
    single-machine sessions that left it unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="lacuna-ckpt-")
    sc.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root, for tables of one run.

    Spark's writers create it, so the root may be in any store that the cluster shares.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``lacuna`` importable in Python workers that run its Arrow tasks.

    Installed packages need nothing. Otherwise the package folder is zipped once per
    SparkContext and added with ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import importlib.util
    import zipfile

    here = os.path.dirname(os.path.abspath(__file__))
    spec = importlib.util.find_spec("lacuna")
    installed = spec is not None and spec.origin and "site-packages" in spec.origin
    if not installed:
        folder = tempfile.mkdtemp(prefix="lacuna-pkg-")
        archive = os.path.join(folder, "lacuna.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _, files in os.walk(here):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(here)))
        sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str = "table", free: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Used where a derived table is read by several jobs, so the raw tables are not scanned
    again, later reads skip unused columns, and a lost executor recovers from the written
    copy. The folder is removed when the program ends. With ``free``, Spark deletes the shuffle
    files of this write as soon as it is done, not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    if free:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if free:
            spark.conf.set(FREE_SHUFFLES, before)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    atexit.register(_remove, target, target.getFileSystem(spark._jsc.hadoopConfiguration()))
    return spark.read.schema(df.schema).parquet(path)


def _remove(path, filesystem) -> None:
    """Delete a folder that ``materialize`` wrote, if its store can still be reached."""
    with contextlib.suppress(Py4JError, OSError):
        filesystem.delete(path, True)
