"""Structured Streaming versions of the log, scoring, request and loading jobs.

Each job reads its log as a stream of appended Parquet files, keeps running state
in Spark's state store under a checkpoint folder (so a restarted query resumes
from its last committed offsets and state, without losing or repeating rows),
and publishes a keyed result table after every micro-batch through
``foreachBatch``. No watermark is set: late rows count like any other and no day
is ever closed, so state holds one row per key (per product, per advertiser-day,
per day-endpoint-advertiser), which grows with the key space, not with the rows.

The ``*_job`` functions take ``(spark, tables_dir)``, stream the table files of
that folder to the end (``availableNow``) and return the published table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adshelf.functions import click_flag
from adshelf.operators.activity import drop_null_keys, filter_active
from adshelf.operators.scoring import top_k
from adshelf.operators.staged import load_rows, parse_staged_scores, refused_batches, rejected_staged_rows
from adshelf.operators.staged import rejection_reason
from adshelf.schemas import ADS_VIEWS, DEFAULT_K, LOOKUP_REQUESTS, PRODUCT, PRODUCT_VIEWS, STAGED_SCORES
from adshelf.session import checkpoint_root, new_work_dir
from adshelf.sources.store import read_store, store_notes, upsert, write_store
from adshelf.sources.tables import read_table
from adshelf.sources.versions import discard
from adshelf.streaming.tables import merge_by_key, read_keyed

LIST_KEY = "advertiser_id string, product_id string"


# The store's note of the staged batches that it holds.
APPLIED = "applied_batches"


def read_stream(
    spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet", files_per_trigger: int = 1000
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` whose names match
    ``file_glob``, taken in arrival order, at most ``files_per_trigger`` files per
    micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema, files_per_trigger: int = 1000) -> DataFrame:
    """A stream of a whole table of the folder ``tables_dir``, stored as one Parquet file
    or as a folder of part files. Only a pattern as path covers both layouts."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")
    )


def run_until_caught_up(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], mode: str):
    """Process everything available now, micro-batch by micro-batch, and stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start_continuous(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    mode: str,
    interval: str = "1 minute",
):
    """Start a long-running query that processes new data every ``interval`` and
    returns its handle (``stop()`` it, or ``awaitTermination()`` on it)."""
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(processingTime=interval)
        .start()
    )


def keyed_sink(spark: SparkSession, path: str, keys: list[str]):
    """A ``foreachBatch`` function merging each micro-batch's rows into ``path`` by key."""
    own: list[str] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                own.append(merge_by_key(spark, batch, path, keys))
                own[:] = discard(spark, path, own)
        finally:
            batch.unpersist()

    return on_batch


# ------------------------------------------------------------------ operators


def stream_active_rows(
    spark: SparkSession, log: DataFrame, advertiser_ids: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Continuously append the active advertisers' rows of a log stream to a
    Parquet folder. The file sink's commit log gives exactly-once output across
    restarts. Returns the rows written so far (after catching up)."""
    query = (
        filter_active(log, advertiser_ids)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(log.schema).parquet(output)


def running_ctr(active_ads: DataFrame) -> DataFrame:
    """Running ad rows and clicks per product of a stream of active ad rows."""
    return (
        drop_null_keys(active_ads)
        .groupBy(*PRODUCT)
        .agg(F.count(F.lit(1)).alias("ad_rows"), F.sum(click_flag("type")).cast("long").alias("clicks"))
        .withColumn("ctr", F.col("clicks") / F.col("ad_rows"))
    )


def running_views(active_views: DataFrame) -> DataFrame:
    """Running view counts per product of a stream of active view rows."""
    return drop_null_keys(active_views).groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("view_count"))


def running_daily_activity(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Running per advertiser-day counts over both log streams."""
    tagged = ads.select(
        "advertiser_id",
        "date",
        F.col("type").eqNullSafe("impression").cast("long").alias("impressions"),
        F.col("type").eqNullSafe("click").cast("long").alias("clicks"),
        F.lit(1).cast("long").alias("ad_rows"),
        F.lit(0).cast("long").alias("views"),
    ).unionByName(
        views.select(
            "advertiser_id",
            "date",
            F.lit(0).cast("long").alias("impressions"),
            F.lit(0).cast("long").alias("clicks"),
            F.lit(0).cast("long").alias("ad_rows"),
            F.lit(1).cast("long").alias("views"),
        )
    )
    return (
        tagged.where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id", "date")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum(F.col("ad_rows") - F.col("impressions") - F.col("clicks")).alias("other_ad_rows"),
            F.sum("views").alias("views"),
        )
    )


def maintain_top_k(
    spark: SparkSession,
    running: DataFrame,
    score: str,
    counts_path: str,
    top_path: str,
    checkpoint: str,
    k: int = DEFAULT_K,
) -> None:
    """Keep per-product running scores and each advertiser's top-k list current.

    Each micro-batch merges the updated product scores into a table bucketed by
    advertiser, then re-ranks only the advertisers it touched, reading only the
    buckets that hold them, and replaces their lists.
    """
    counts_schema = running.schema
    own: dict[str, list[str]] = {counts_path: [], top_path: []}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                refresh(batch)
        finally:
            batch.unpersist()

    def refresh(batch: DataFrame) -> None:
        own[counts_path].append(merge_by_key(spark, batch, counts_path, PRODUCT, bucket_keys=["advertiser_id"]))
        touched = batch.select("advertiser_id").distinct()
        counts = read_keyed(spark, counts_path, counts_schema, touched).join(touched, "advertiser_id", "left_semi")
        lists = top_k(counts.select(*PRODUCT, score), score, k, position="position").select(*PRODUCT, score, "position")
        own[top_path].append(merge_by_key(spark, lists, top_path, ["advertiser_id"]))
        for path in own:
            own[path] = discard(spark, path, own[path])

    run_until_caught_up(running, checkpoint, on_batch, "update")


def running_request_volume(reqs: DataFrame) -> DataFrame:
    """Running request counts per (day, endpoint, advertiser); distinct advertisers
    per day and endpoint are counted from these keys, since a streaming aggregate
    cannot count distinct values itself."""
    return reqs.groupBy(F.to_date("requested_at").alias("day"), "endpoint", "advertiser_id").agg(
        F.count(F.lit(1)).alias("requests")
    )


def volume_from_keys(keys: DataFrame) -> DataFrame:
    """request_volume rows from the per-(day, endpoint, advertiser) counts."""
    return keys.groupBy("day", "endpoint").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.count("advertiser_id").cast("long").alias("advertisers"),
    )


def stream_load_batches(
    spark: SparkSession, staged: DataFrame, store_path: str, checkpoint: str, work: str, finished: bool = True
) -> DataFrame:
    """Load staged batches into the store as their rows arrive.

    With ``finished`` the available input is all there is: batches may be spread over
    its files in any order, and all are applied once every file is read. Otherwise more
    rows will follow in batch_id order, so a batch is complete once a later one has
    started to arrive, and the last one is held for the next call.

    Each micro-batch's rows go to a pending table (one folder per micro-batch and batch,
    so a replayed micro-batch rewrites its own folders instead of adding rows again, and
    applying a batch reads no other);
    complete batches that are not yet applied are then applied together,
    in batch_id order (later batches win per key), and refused batches contribute
    nothing. The ids of all applied batches are published together with the store, so no
    batch is applied twice, wherever a run stops. Rejected rows and refusals go to side
    tables with a folder for each batch, which a repeated attempt replaces.
    """
    pending = f"{work}/pending"

    def unapplied_ids() -> list[int]:
        try:
            seen = spark.read.schema(STAGED_SCORES).parquet(pending).select("batch_id").distinct().collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted({r.batch_id for r in seen} - set(store_notes(spark, store_path).get(APPLIED, [])))

    def replace_by_batch(rows: DataFrame, name: str) -> None:
        by_batch = rows.withColumn("batch", F.col("batch_id")).write.partitionBy("batch")
        by_batch.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{work}/{name}")

    def apply(batch_ids: list[int]) -> None:
        if not batch_ids:
            return
        rows = spark.read.schema(STAGED_SCORES).parquet(pending).where(F.col("batch_id").isin(batch_ids))
        replace_by_batch(rejected_staged_rows(rows).withColumn("reason", rejection_reason()), "rejected")
        parsed = parse_staged_scores(rows).checkpoint(eager=True)
        replace_by_batch(refused_batches(parsed), "refused_batches")
        applied = store_notes(spark, store_path).get(APPLIED, [])
        upsert(spark, store_path, load_rows(parsed), notes={APPLIED: sorted([*applied, *batch_ids])})

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("micro_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("micro_batch", "batch_id")
            .parquet(pending)
        )
        if not finished:
            apply(unapplied_ids()[:-1])

    run_until_caught_up(staged, checkpoint, on_batch, "append")
    if finished:
        apply(unapplied_ids())
    return read_store(spark, store_path)


# ----------------------------------------------------------------------- jobs


def _work(spark: SparkSession, name: str) -> str:
    checkpoint_root(spark)
    return new_work_dir(spark, name)


def stream_active_ads_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ad log through the active-advertiser filter into a Parquet folder."""
    work = _work(spark, "stream_active_ads_views")
    ads = table_stream(spark, tables_dir, "ads_views", ADS_VIEWS)
    active = read_table(spark, tables_dir, "advertiser_ids")
    return stream_active_rows(spark, ads, active, f"{work}/active_ads_views", f"{work}/checkpoint")


def stream_ctr_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running ad rows, clicks and CTR per product of active advertisers, published per micro-batch."""
    work = _work(spark, "stream_ctr_by_product")
    ads = table_stream(spark, tables_dir, "ads_views", ADS_VIEWS)
    running = running_ctr(filter_active(ads, read_table(spark, tables_dir, "advertiser_ids")))
    out = f"{work}/ctr_by_product"
    run_until_caught_up(running, f"{work}/checkpoint", keyed_sink(spark, out, PRODUCT), "update")
    return read_keyed(spark, out, running.schema)


def stream_views_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running view counts per product of active advertisers, published per micro-batch."""
    work = _work(spark, "stream_views_by_product")
    views = table_stream(spark, tables_dir, "product_views", PRODUCT_VIEWS)
    running = running_views(filter_active(views, read_table(spark, tables_dir, "advertiser_ids")))
    out = f"{work}/views_by_product"
    run_until_caught_up(running, f"{work}/checkpoint", keyed_sink(spark, out, PRODUCT), "update")
    return read_keyed(spark, out, running.schema)


def stream_top_ctr_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Continuously maintained top-k CTR list per active advertiser, with positions."""
    work = _work(spark, "stream_top_ctr")
    ads = table_stream(spark, tables_dir, "ads_views", ADS_VIEWS)
    running = running_ctr(filter_active(ads, read_table(spark, tables_dir, "advertiser_ids")))
    top = f"{work}/top_ctr"
    maintain_top_k(spark, running, "ctr", f"{work}/counts", top, f"{work}/checkpoint", k)
    return read_keyed(spark, top, StructType.fromDDL(f"{LIST_KEY}, ctr double, position int"))


def stream_top_product_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Continuously maintained top-k most viewed products per active advertiser, with positions."""
    work = _work(spark, "stream_top_product")
    views = table_stream(spark, tables_dir, "product_views", PRODUCT_VIEWS)
    running = running_views(filter_active(views, read_table(spark, tables_dir, "advertiser_ids")))
    top = f"{work}/top_product"
    maintain_top_k(spark, running, "view_count", f"{work}/counts", top, f"{work}/checkpoint", k)
    return read_keyed(spark, top, StructType.fromDDL(f"{LIST_KEY}, view_count long, position int"))


def stream_advertiser_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser and event day counts over both log streams, updated in place by key."""
    work = _work(spark, "stream_advertiser_daily_activity")
    ads = table_stream(spark, tables_dir, "ads_views", ADS_VIEWS)
    views = table_stream(spark, tables_dir, "product_views", PRODUCT_VIEWS)
    running = running_daily_activity(ads, views)
    out = f"{work}/advertiser_daily_activity"
    keys = ["advertiser_id", "date"]
    run_until_caught_up(running, f"{work}/checkpoint", keyed_sink(spark, out, keys), "update")
    return read_keyed(spark, out, running.schema)


def stream_request_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live requests per day and endpoint, with distinct advertisers, from the request log stream."""
    work = _work(spark, "stream_request_volume")
    reqs = table_stream(spark, tables_dir, "lookup_requests", LOOKUP_REQUESTS)
    running = running_request_volume(reqs)
    keys_path = f"{work}/request_keys"
    keys = ["day", "endpoint", "advertiser_id"]
    run_until_caught_up(running, f"{work}/checkpoint", keyed_sink(spark, keys_path, keys), "update")
    return volume_from_keys(read_keyed(spark, keys_path, running.schema))


def stream_load_staged_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load staged batches into a copy of the store as their files arrive."""
    work = _work(spark, "stream_load_staged_scores")
    store = write_store(read_table(spark, tables_dir, "recommendations"), f"{work}/store")
    staged = table_stream(spark, tables_dir, "staged_scores", STAGED_SCORES)
    return stream_load_batches(spark, staged, store, f"{work}/checkpoint", work)
