"""Single files in any store that Spark can reach, through Hadoop's file interface."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession

BUFFER = 4 << 20


def _opened(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, where = _opened(spark, path)
    return fs.exists(where)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file."""
    fs, where = _opened(spark, path)
    out = fs.create(where, False)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def join_files(spark: SparkSession, start: bytes, parts: Sequence[str], path: str) -> None:
    """One new file of the bytes ``start`` and those of all ``parts``, in their order.

    A store that can join files (such as HDFS) does so without moving a byte.  For any
    other the parts are copied one after another, through a buffer of fixed size.
    """
    write_bytes(spark, path, start)
    if not parts:
        return
    fs, where = _opened(spark, path)
    sources = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        sources[i] = spark._jvm.org.apache.hadoop.fs.Path(part)
    try:
        fs.concat(where, sources)
        return
    except UnsupportedOperationException:
        pass
    out = fs.create(where, True)  # the file made above
    try:
        out.write(bytearray(start))
        for source in sources:
            content = fs.open(source)
            try:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(content, out, BUFFER, False)
            finally:
                content.close()
    finally:
        out.close()
