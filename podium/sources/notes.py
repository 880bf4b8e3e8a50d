"""Small notes beside tables and checkpoints, written whole or not at all.

A note is one short text in a file of the cluster's shared storage. It is replaced by renaming a complete
new file over it, so a reader sees the old text or the new one, and a failed writer leaves the old one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    return own, own.getFileSystem(spark._jsc.hadoopConfiguration())


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a note; None if there is none."""
    own, files = _hadoop(spark, path)
    if not files.exists(own):
        return None
    stream = files.open(own)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Replaces a note, or creates it."""
    own, files = _hadoop(spark, path)
    new, _ = _hadoop(spark, f"{path}.{uuid.uuid4().hex}")
    stream = files.create(new)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    jvm = spark._jvm
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration()).rename(files.makeQualified(new), files.makeQualified(own), overwrite)
