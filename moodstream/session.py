"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution, Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app: str = "moodstream", shuffle_partitions: int | None = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``master`` or ``shuffle_partitions`` those of the submitted job stay.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is ``spark.checkpoint.dir``. Only when the session has
    none and runs on this machine alone is a fresh local folder created and set.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="moodstream-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work root for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    return _file_system(spark, path, "exists")


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    _file_system(spark, path, "delete", True)


def _file_system(spark: SparkSession, path: str, call: str, *args):
    """Call the file system that Spark uses for ``path``, whether local or shared."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return getattr(place.getFileSystem(spark._jsc.hadoopConfiguration()), call)(place, *args)


def fresh_name(prefix: str) -> str:
    """A new catalog table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ship_with_udfs(*module_names: str) -> None:
    """Send these modules' code with pickled Python functions.

    Python workers then need no installed copy of this package (useful for
    local runs and notebooks; on a cluster the package can also be shipped
    with ``--py-files``).
    """
    import importlib

    from pyspark import cloudpickle
    for name in module_names:
        cloudpickle.register_pickle_by_value(importlib.import_module(name))
