"""Questions to the file system that Spark itself reads from, whatever its scheme."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as the JVM knows them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = hadoop_path(spark, path)
    return files.exists(found)


def is_file(spark: SparkSession, path: str) -> bool:
    found, files = hadoop_path(spark, path)
    return files.exists(found) and files.getFileStatus(found).isFile()
