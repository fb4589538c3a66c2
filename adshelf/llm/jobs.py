"""Ready-to-run corpus jobs: each takes the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.llm.common import broadcast_if_small, read_corpus, stored
from adshelf.llm.embedding_links import link_embeddings
from adshelf.llm.filter_audit import audit_filters, text_failures
from adshelf.llm.language import detect_language, train
from adshelf.llm.leaks import find_leaks
from adshelf.llm.lines import drop_site_lines
from adshelf.llm.near_duplicates import near_duplicate_groups
from adshelf.llm.packing import pack_documents
from adshelf.llm.quality import quality_rules
from adshelf.llm.repeats import drop_repeated_passages
from adshelf.llm.secrets import scan_secrets
from adshelf.llm.shards import balanced_shards
from adshelf.llm.vectors import usable
from adshelf.llm.whitening import fit_whitening, identity_error, whiten

N_SHARDS = 40


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of the strong matches."""
    found = scan_secrets(read_corpus(spark, tables_dir).select("doc_id", "text"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def site_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines its source repeats."""
    return drop_site_lines(read_corpus(spark, tables_dir))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, 40 shards of nearly equal bytes."""
    shards = balanced_shards(read_corpus(spark, tables_dir), N_SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text", "lang", "source")
    return quality_rules(docs, carry=["doc_id"])


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are removed."""
    left = drop_repeated_passages(read_corpus(spark, tables_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_groups(read_corpus(spark, tables_dir))


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items of which each document holds a passage; clean documents have no row."""
    docs, benchmark = read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark")
    found = find_leaks(docs.select("doc_id", "text"), benchmark)
    return found.select("doc.doc_id", F.col("item").alias("item_id"), "edits")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out third."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = detect_language(docs.select("doc_id", "text"), train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_corpus(spark, tables_dir).select("doc_id", "text"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order they could run in, and
    how many documents labelled as good or toxic go with it (by any of their labels)."""
    judged = text_failures(read_corpus(spark, tables_dir))
    labels = read_corpus(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("of"))
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labels = stored(labels.filter("good OR toxic"), "labels")
    judged = judged.join(broadcast_if_small(labels), F.col("doc_id") == F.col("of"), "left")
    letters = {"short": "A", "repetitive": "B", "shouting": "C", "symbols": "D", "copied": "E"}
    return audit_filters(judged, letters, "source", ["good", "toxic"])


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight components of most variance of every usable embedding, one per row.

    Entries are cut to whole numbers of 1/1024 first, so that sums and deviations are exact.
    A deviation beyond 64 bits is NULL.
    """
    rows = read_corpus(spark, tables_dir, "embeddings").filter(usable("embedding"))
    entry = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    rows = rows.select("vec_id", entry.alias("x"))
    fit = fit_whitening(rows, "x", 8)
    apart = F.zip_with("x", F.lit(fit.sums.tolist()), lambda x, total: x * fit.n - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    whitened = stored(whiten(rows.withColumn("deviation", deviation), "x", fit).drop("x"), "whitened")
    explained = F.lit((fit.values / (fit.total or 1)).tolist())
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def embedding_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links of every embedding to those of its label with a cosine of 0.93 or more."""
    return link_embeddings(read_corpus(spark, tables_dir, "embeddings"))
