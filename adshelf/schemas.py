"""Declared schemas, key columns and model names for every table the engine touches.

Every table is read with one of these schemas and bound by column name, so a file
whose columns come in another order, or carry extra columns, still lands correctly,
and IDs such as ``001234`` always stay text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Longest advertiser_id, product_id or model the store accepts (VARCHAR(20) in the
# relational table the lists are published to).
MAX_ID_LENGTH = 20

# Model names as stored in the ``model`` column.
TOP_CTR = "top_ctr"
TOP_PRODUCT = "top_product"
MODELS = (TOP_CTR, TOP_PRODUCT)

# Default list length, rounding and history window of the service.
DEFAULT_K = 20
METRIC_DECIMALS = 5
HISTORY_DAYS = 7

# The primary key of the recommendations store.
KEY = ["advertiser_id", "product_id", "model", "date"]
# A product is identified by this pair: catalogs are per advertiser.
PRODUCT = ["advertiser_id", "product_id"]
# One stored list.
LIST = ["advertiser_id", "model", "date"]


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ADVERTISER_IDS = _struct(("advertiser_id", StringType()))

ADS_VIEWS = _struct(
    ("advertiser_id", StringType()),
    ("product_id", StringType()),
    ("type", StringType()),
    ("date", DateType()),
)

PRODUCT_VIEWS = _struct(
    ("advertiser_id", StringType()),
    ("product_id", StringType()),
    ("date", DateType()),
)

RECOMMENDATIONS = _struct(
    ("advertiser_id", StringType()),
    ("product_id", StringType()),
    ("metric", DoubleType()),
    ("date", DateType()),
    ("model", StringType()),
)

STAGED_SCORES = _struct(
    ("row_seq", LongType()),
    ("batch_id", LongType()),
    ("advertiser_id", StringType()),
    ("product_id", StringType()),
    ("metric", StringType()),
    ("date", StringType()),
    ("model", StringType()),
)

LOOKUP_REQUESTS = _struct(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("endpoint", StringType()),
    ("advertiser_id", StringType()),
    ("model", StringType()),
)

TOP_CTR_LIST = _struct(
    ("advertiser_id", StringType()),
    ("product_id", StringType()),
    ("ctr", DoubleType()),
    ("date", DateType()),
    ("model", StringType()),
)

TOP_PRODUCT_LIST = _struct(
    ("advertiser_id", StringType()),
    ("product_id", StringType()),
    ("view_count", LongType()),
    ("date", DateType()),
    ("model", StringType()),
)

QUARANTINE = _struct(
    ("log", StringType()),
    ("advertiser_id", StringType()),
    ("product_id", StringType()),
    ("type", StringType()),
    ("date", DateType()),
    ("reason", StringType()),
)

REJECTED_STAGED = _struct(
    ("row_seq", LongType()),
    ("batch_id", LongType()),
    ("bad_metric", BooleanType()),
    ("bad_date", BooleanType()),
)

MISSING_LIST_ALERTS = _struct(
    ("advertiser_id", StringType()),
    ("model", StringType()),
    ("day", DateType()),
    ("noticed", DateType()),
)

STORE_CHANGES = _struct(
    ("batch_id", LongType()),
    ("advertiser_id", StringType()),
    ("product_id", StringType()),
    ("model", StringType()),
    ("date", DateType()),
    ("change", StringType()),
    ("old_metric", DoubleType()),
    ("new_metric", DoubleType()),
)

# Schemas of the tables that are read by name.
TABLES = {
    "advertiser_ids": ADVERTISER_IDS,
    "ads_views": ADS_VIEWS,
    "product_views": PRODUCT_VIEWS,
    "recommendations": RECOMMENDATIONS,
    "staged_scores": STAGED_SCORES,
    "lookup_requests": LOOKUP_REQUESTS,
}
