"""Tables kept as versions: a new version is written in full, then readers are switched to it.

Each version is a folder of Parquet tables and a numbered pointer file that names it. The pointer
is created last and only if its number is still free, so readers never see half a version, and of two writers that started from
the same version one is refused. This is as safe as the file system's own exclusive create (HDFS has one; a local disk only
keeps well-behaved processes apart). Older versions stay readable.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class VersionConflict(RuntimeError):
    """Another writer has published a version since the one that this writer started from."""


def _files(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, root: str) -> dict | None:
    """The newest version's ``number``, ``folder`` and facts, or None before the first."""
    pattern, files = _files(spark, f"{root}/versions/*.json")
    found = sorted(str(f.getPath()) for f in files.globStatus(pattern) or [])
    if not found:
        return None
    row = spark.read.text(found[-1]).first()
    if row is None:
        raise VersionConflict(f"{found[-1]} was begun and not finished; remove it if its writer is gone")
    return json.loads(row[0])


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], after: dict | None, **facts) -> dict:
    """Write ``tables`` as the version that follows ``after`` and switch readers to it.

    Raises ``VersionConflict`` if that version exists already. ``facts`` are kept beside the version.
    """
    folder = f"{root}/data/{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    version = {"number": after["number"] + 1 if after else 1, "folder": folder, **facts}
    pointer, files = _files(spark, f"{root}/versions/{version['number']:012d}.json")
    try:
        out = files.create(pointer, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in str(error.java_exception.getClass().getName()):
            raise VersionConflict(f"version {version['number']} of {root} was published by another writer") from error
        raise
    try:
        out.write(bytearray(json.dumps(version).encode()))
    finally:
        out.close()
    return version


def read_version(spark: SparkSession, version: dict, table: str) -> DataFrame:
    """One table of a version."""
    return spark.read.parquet(f"{version['folder']}/{table}")
