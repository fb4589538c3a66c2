"""Count the tokens of every document in flat token files.

Token files are ids end to end with an end-of-document id after each document and no
index. Blocks of a file are searched for that id on their own, and a prefix scan over
the blocks joins the documents that were cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adshelf.llm.common import broadcast_if_small, stored

BLOCK_TOKENS = 4 << 20


def count_document_tokens(spark: SparkSession, folder: str, end: int, dtype: str = "<u2") -> DataFrame:
    """``file``, ``doc_no`` (from 0), ``start`` and ``tokens`` of every document.

    ``tokens`` leaves out the end-of-document id, so an empty document has 0. Ids after
    the last end are an unfinished document, which is listed with ``finished`` false.
    Empty files have no documents. ``folder`` may be in any store that pyarrow reads;
    a task reads only its own blocks, so files may have any size.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("size"))
    blocks = files.filter("size > 0").select(
        "path", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(BLOCK_TOKENS))).alias("at")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, at in zip(*(batch.column(c).to_pylist() for c in ("path", "size", "at"))):
                store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path[5:7] != "//" else path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(BLOCK_TOKENS, size - at) * width, at * width), dtype)
                ends = pa.array([np.flatnonzero(ids == end) + at], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([size]), pa.array([at]), ends], ["path", "size", "at", "ends"]
                )

    n_tasks = spark.sparkContext.defaultParallelism
    found = blocks.repartition(n_tasks, "path", "at").mapInArrow(
        search, "path string, size long, at long, ends array<long>"
    )
    found = stored(found, "document-ends")
    # The scan goes over one short row a block; the ends themselves stay where they are.
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.select("path", "at", F.array_max("ends").alias("last"), F.size("ends").alias("n")).select(
        F.col("path").alias("of_path"),
        F.col("at").alias("of_at"),
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open_since"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs_before"),
    )
    same = (F.col("path") == F.col("of_path")) & (F.col("at") == F.col("of_at"))
    joined = found.join(broadcast_if_small(stored(blocks, "blocks")), same)
    joined = joined.withColumn("is_last", F.col("at") + BLOCK_TOKENS >= F.col("size"))
    # The file's end closes an unfinished document.
    last_end = F.coalesce(F.get("ends", F.size("ends") - 1) + 1, F.col("open_since"))
    unfinished = F.col("is_last") & (last_end < F.col("size"))
    closed = joined.withColumn("ends", F.when(unfinished, F.concat("ends", F.array("size"))).otherwise(F.col("ends")))
    start = F.when(F.col("i") == 0, F.col("open_since")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return closed.select("*", F.posexplode("ends").alias("i", "end")).select(
        F.col("path").alias("file"),
        (F.col("docs_before") + F.col("i")).alias("doc_no"),
        start.alias("start"),
        (F.col("end") - start).alias("tokens"),
        (F.col("end") < F.col("size")).alias("finished"),
    )
