"""Driver-side file-system checks through Hadoop's FileSystem, so any cluster store works."""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below a folder."""
    fs, hpath = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def move_if_free(spark: SparkSession, source: str, target: str) -> bool:
    """Give the file ``source`` the name ``target`` in one step; False if that exists.

    A local disk's renaming would replace the target, so there the file gets a
    second name instead, which fails if it is taken.
    """
    fs, hpath = _fs(spark, source)
    _, htarget = _fs(spark, target)
    if fs.getUri().getScheme() == "file":
        try:
            os.link(hpath.toUri().getPath(), htarget.toUri().getPath())
        except FileExistsError:
            return False
        return True
    return rename_if_free(spark, hpath, htarget)


def rename_if_free(spark: SparkSession, source, target) -> bool:
    """Rename a file of a store whose renaming is atomic and can refuse to replace."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(source, target, gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def committed_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folders of ``path`` named ``prefix*`` whose Spark job committed (``_SUCCESS`` present)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(prefix):
            if fs.exists(child.suffix("/_SUCCESS")):
                out.append(child.toString())
    return sorted(out)
