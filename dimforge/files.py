"""Single files and folders in whatever store a path names, through Spark's own file systems."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    system, where = _locate(spark, path)
    return system.exists(where)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if there is one already. Of several writers, HDFS lets exactly one succeed."""
    system, where = _locate(spark, path)
    try:
        system.create(where, False).close()
    except Py4JJavaError as exc:
        if exc.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder. Callers pass only paths that they created themselves in the same run."""
    system, where = _locate(spark, path)
    system.delete(where, True)


def names(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds; nothing if it does not exist."""
    system, where = _locate(spark, path)
    return [entry.getPath().getName() for entry in system.listStatus(where)] if system.exists(where) else []
