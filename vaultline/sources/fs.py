"""Small file-system helpers over Hadoop's FileSystem, so paths may be local,
HDFS or object stores alike. Only metadata (names, existence) reaches the driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def url(spark: SparkSession, path: str) -> str:
    """The full address of ``path``, with its file system."""
    p, fs = _fs(spark, path)
    return fs.makeQualified(p).toUri().toString().rstrip("/")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write job into ``path`` committed (``_SUCCESS`` exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, making the folder of its new place."""
    p, fs = _fs(spark, source)
    new, _ = _fs(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(p, new):
        raise OSError(f"could not move {source} to {target}")


def remove_file(spark: SparkSession, path: str) -> None:
    """Remove one file; nothing happens if it is gone already."""
    p, fs = _fs(spark, path)
    fs.delete(p, False)


def date_by_name(spark: SparkSession, path: str) -> None:
    """Give the files of a folder modification times one second apart, in the order of their names."""
    p, fs = _fs(spark, path)
    files = sorted((s for s in fs.listStatus(p) if s.isFile()), key=lambda s: s.getPath().getName())
    newest = max((s.getModificationTime() for s in files), default=0)
    for age, file in enumerate(reversed(files)):
        fs.setTimes(file.getPath(), newest - 1000 * age, -1)
