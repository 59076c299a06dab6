"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall clock for windows and AQE so that
# join strategies and partition counts follow runtime sizes.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; jobs publish their outputs and checkpoints there"
        )
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tillwise/{job}/{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def local_session(app: str = "tillwise", cores: int | str = "*", scratch: str | None = None) -> SparkSession:
    """A local session for trying the jobs on one machine.

    ``scratch`` becomes ``spark.checkpoint.dir`` when the environment does not
    name one already.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", os.environ.get("TILLWISE_SHUFFLE_PARTITIONS", "8"))
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.conf.get(CHECKPOINT_DIR_KEY, None) and not spark.sparkContext.getCheckpointDir():
        if not scratch:
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; pass a shared scratch folder")
        spark.sparkContext.setCheckpointDir(scratch)
    ensure_checkpoint_dir(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Pandas UDFs run the package's per-value helpers on executors; the package
    is zipped in memory, written into the shared folder and added with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{shared_dir(spark)}/tillwise/code/tillwise-{uuid.uuid4().hex[:8]}.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


# Folders that one task of a table's writer keeps open before it sorts its rows by folder.
OPEN_FOLDERS = 8
# Times as whole numbers, which pack far smaller than the default's 12 bytes.
_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FOLDERS),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


@contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Session settings for writing tables; a stream started within the block keeps them."""
    before = {key: spark.conf.get(key) for key in _WRITE_SETTINGS}
    for key, value in _WRITE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def write_table(df, path: str, partition_by: list[str] | tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as parquet files for later steps, with few bytes and no needless sort.

    Zstandard takes about 60% of the default codec's space, and version 2 pages
    keep numbers and texts as differences from the row before.  With few folders
    per task, rows go straight to their folder instead of being sorted, and
    spilled, by it first.
    """
    with write_settings(df.sparkSession):
        df.write.mode(mode).options(**WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)


def stored(df, label: str = "stored"):
    """Write ``df`` as a parquet table in the shared folder and read it back.

    Cuts the lineage in one pass over the data (an eager ``checkpoint`` runs
    its input twice: once to count, once to write).  A lost executor then
    recomputes from the stored files, never from the original inputs.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tillwise/stored/{label}-{uuid.uuid4().hex[:12]}"
    write_table(df, path)
    if getattr(_SCOPE, "paths", None) is not None:
        _SCOPE.paths.append(path)
    return spark.read.parquet(path)


_SCOPE = threading.local()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the tables that ``stored`` wrote within it.

    For steps whose results are written elsewhere before the block ends.
    """
    outer, _SCOPE.paths = getattr(_SCOPE, "paths", None), []
    try:
        yield
    finally:
        for path in _SCOPE.paths:
            discard(spark, path)
        _SCOPE.paths = outer


# Target size of one partition when a job chooses its own partition count.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# The optimizer's estimates are this large, at least, for rows that don't come from files.
UNKNOWN_BYTES = 2**53


def partitions_for(df, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Partitions so that each holds about ``target_bytes`` of ``df``.

    Uses the optimizer's size estimate of the plan (file sizes for scans) and
    never goes below ``spark.sql.shuffle.partitions``, which also serves rows
    of unknown size.
    """
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return floor
    if size >= UNKNOWN_BYTES:
        return floor
    return max(floor, -(-size // target_bytes))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as its path object."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def write_hidden(df, folder: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` inside ``folder`` under a new name that readers ignore; returns its path."""
    pending = f"{folder.rstrip('/')}/_pending-{uuid.uuid4().hex}"
    write_table(df, pending, partition_by)
    return pending


def reveal(spark: SparkSession, pending: str, final: str) -> None:
    """Give a hidden folder its final name in one step."""
    fs, source = file_system(spark, pending)
    if not fs.rename(source, file_system(spark, final)[1]):
        raise RuntimeError(f"could not publish {pending} as {final}")


def discard(spark: SparkSession, pending: str) -> None:
    """Remove a folder that ``write_hidden`` or ``stored`` has just made."""
    fs, hpath = file_system(spark, pending)
    fs.delete(hpath, True)
