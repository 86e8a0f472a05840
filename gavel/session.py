"""Session defaults and the shared folder for checkpoints and job tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast of sides that turn out small, skew-join splitting, partition
# coalescing) and dynamic partition overwrite for keyed table rewrites.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app: str = "gavel", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime settings the jobs depend on in an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, DEFAULT_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local folder: on a cluster that folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers, once per application.

    Zips the package's sources in memory, writes the archive to a folder
    under the shared checkpoint root and registers it with ``addPyFile``;
    Spark serves it to every executor, including ones started after an
    executor loss.
    """
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = f"{job_folder(spark, 'pyfiles')}/gavel.zip"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(archive)
    out = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(jpath, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df, name: str = "frozen", partition_by: list[str] | None = None, made: list | None = None):
    """Cut the lineage of ``df`` by writing it once as a Parquet table in the shared checkpoint folder.

    The result reads that table back: later actions and writes never
    recompute ``df`` from its sources, even after an executor loss or after
    those sources are overwritten.  Unlike ``Dataset.checkpoint`` on an
    unpersisted plan, the input is computed exactly once.  ``partition_by``
    lays the table out so later filters on those columns read only their
    folders.  ``made`` collects the folder for ``discard`` once nothing reads it.
    The write's shuffle files go as soon as it ends, so a job of many steps holds
    those of one step at a time.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    if made is not None:
        made.append(path)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        writer.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def discard(spark: SparkSession, folders: list[str]) -> None:
    """Remove scratch folders that ``materialize`` made in this run.

    Only folders recorded by ``materialize`` are passed here, after the last
    DataFrame reading them has been used.
    """
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)
    folders.clear()
