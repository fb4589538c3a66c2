"""Partitioned Parquet tables whose updates appear all at once.

An update writes the partitions it changes to a new version folder and then publishes
them with one small file, which names the folder of every current partition. Readers go
by the newest such file, so they see the table before an update or after it, wherever a
job stops; a version that was never published is never read. Partitions that an update
leaves alone stay where they are. One writer at a time is assumed.

Publications are numbered and kept in folders of ``FOLDER_SIZE``, so finding the newest means
listing the folders and the last one, however many updates a table has seen. A publication
can carry notes, such as what has been loaded so far, which change with the table or not at all.

Nothing is overwritten. A version that no newer publication names is free to be removed
once its last reader is done; a long-running writer does that for its own (``discard``).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PUBLISHED = "_published"
FOLDER_SIZE = 1000
UNFINISHED = ".tmp"


def _files(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path for it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _names(spark: SparkSession, path: str) -> list[str]:
    """What lies in the folder ``path``, in order; nothing if it isn't there."""
    files, folder = _files(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def newest_publication(spark: SparkSession, path: str) -> dict:
    """``number``, ``partitions`` (the version that holds each) and ``notes`` of the newest
    publication; number 0 when nothing is published at ``path``."""
    for folder in reversed(_names(spark, f"{path}/{PUBLISHED}")):
        done = [name for name in _names(spark, f"{path}/{PUBLISHED}/{folder}") if not name.endswith(UNFINISHED)]
        if done:
            files, newest = _files(spark, f"{path}/{PUBLISHED}/{folder}/{done[-1]}")
            stream = files.open(newest)
            try:
                return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
    return {"number": 0, "partitions": {}, "notes": {}}


def published(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The number of the newest publication and the version that holds each partition."""
    newest = newest_publication(spark, path)
    return newest["number"], newest["partitions"]


def announce(spark: SparkSession, path: str, number: int, partitions: dict[str, str], notes: dict | None = None) -> None:
    """Publish ``partitions`` as the whole table. The file gets its name once it is complete."""
    name = f"{path}/{PUBLISHED}/{number // FOLDER_SIZE:012d}/{number:015d}"
    files, unfinished = _files(spark, f"{name}-{uuid.uuid4().hex}{UNFINISHED}")
    stream = files.create(unfinished)
    stream.write(json.dumps({"number": number, "partitions": partitions, "notes": notes or {}}).encode())
    stream.close()
    if not files.rename(unfinished, _files(spark, name)[1]):
        raise FileExistsError(f"{name} was published by another writer")


def write_version(df: DataFrame, path: str, column: str) -> dict[str, str]:
    """Write ``df`` as a new, unpublished version partitioned by ``column``; returns the
    version of each partition in it."""
    version = f"v{uuid.uuid4().hex}"
    folder = f"{path}/version={version}"
    df.write.partitionBy(column).parquet(folder)
    marked = f"{column}="
    return {name.removeprefix(marked): version for name in _names(df.sparkSession, folder) if name.startswith(marked)}


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, only: Iterable[str] | None = None
) -> DataFrame:
    """The current partitions (those in ``only``, when given); none read as an empty table."""
    _, partitions = published(spark, path)
    wanted = partitions if only is None else partitions.keys() & set(only)
    paths = [f"{path}/version={partitions[p]}/{column}={p}" for p in sorted(wanted)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths).select(schema.names)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has written itself."""
    files, folder = _files(spark, path)
    files.delete(folder, True)


def discard(spark: SparkSession, path: str, own: list[str], keep: int = 10) -> list[str]:
    """Remove superseded versions among ``own``, which the calling run has written itself,
    but for the last ``keep`` that readers may still use. Returns those that are left."""
    current = set(published(spark, path)[1].values())
    old = [v for v in own[:-keep] if v not in current]
    for version in old:
        remove_folder(spark, f"{path}/version={version}")
    return [v for v in own if v not in old]
