"""Session settings and the shared work folder.

Jobs that write tables or checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
folder of its own under the system temporary directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings a job relies on; applied by ``build_session`` and checked by ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",  # whole PDF files go to Python workers
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "rulewatch", **conf: str) -> SparkSession:
    """Build a session with the settings the jobs expect (used by the command line and tests).

    Without ``master``, the one given to ``spark-submit`` counts, or Spark's own default.
    """
    builder = SparkSession.builder.master(master) if master else SparkSession.builder
    builder = (builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local session without it gets a private
    temporary folder, which is then recorded in the session for later calls.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="rulewatch-")
    spark.conf.set("spark.checkpoint.dir", value)
    spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd-checkpoints"))
    return value


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, root: str) -> str:
    """The lasting folder of a job that reads the tables in ``root``.

    The same job over the same tables gets the same folder in every run, so refreshes replace
    their last result and streams go on from their checkpoint.
    """
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


# The folder of each application's package zip; removed when this process ends.
_SHIPPED: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    A zip of the package is added with ``addPyFile``: the application hands it to every
    executor itself, so no shared folder or particular file system is needed.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = _SHIPPED[sc.applicationId] = tempfile.TemporaryDirectory(prefix="rulewatch-package-")
    target = os.path.join(os.path.realpath(folder.name), f"rulewatch-{sc.applicationId}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for parent, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(parent, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)


def write_parallelism(spark: SparkSession) -> int:
    """Tasks to use for a partitioned write: the shuffle partition setting.

    An explicit count keeps adaptive execution from coalescing a small result into one
    task that would then write every partition folder serially.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
