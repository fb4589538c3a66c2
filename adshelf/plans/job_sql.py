"""Reference SQL for the jobs in ``adshelf.plans.jobs``.

Each constant states, in plain SQL over the input tables registered as views
under their own names, what the job of the same name returns, including how the
job derives its parameters from the tables. The statements are written for
DuckDB and used by the test suite as an independent statement of each result;
they are not used to compute anything. Rounding to five places is written as
``printf('%.5f', x)`` read back as a double, which rounds the exact binary value
with exact halves to even, like the jobs.
"""

# NaN test that also catches NaN bit patterns DuckDB's isnan() misses in Parquet.
def _nan(x: str) -> str:
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan')"


# Active advertisers: listed in advertiser_ids (exact text).
_ACTIVE = "advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)"
_CLICK = "CASE WHEN type = 'click' THEN 1 ELSE 0 END"

# The next label of the daily schedule and the newest stored date.
_LATEST = "(SELECT max(date) FROM recommendations)"
_RUN_DATE = f"CAST({_LATEST} + 1 AS DATE)"

FILTER_ACTIVE_ADS_VIEWS_SQL = f"SELECT * FROM ads_views WHERE {_ACTIVE}"

FILTER_ACTIVE_PRODUCT_VIEWS_SQL = f"SELECT * FROM product_views WHERE {_ACTIVE}"

CTR_BY_PRODUCT_SQL = f"""
SELECT advertiser_id, product_id, CAST(COUNT(*) AS BIGINT) AS ad_rows,
       CAST(SUM({_CLICK}) AS BIGINT) AS clicks,
       SUM({_CLICK}) / COUNT(*) AS ctr
FROM ads_views
WHERE {_ACTIVE} AND product_id IS NOT NULL
GROUP BY advertiser_id, product_id
"""

VIEWS_BY_PRODUCT_SQL = f"""
SELECT advertiser_id, product_id, CAST(COUNT(*) AS BIGINT) AS view_count
FROM product_views
WHERE {_ACTIVE} AND product_id IS NOT NULL
GROUP BY advertiser_id, product_id
"""

DAILY_CTR_BY_PRODUCT_SQL = f"""
SELECT advertiser_id, product_id, date, CAST(COUNT(*) AS BIGINT) AS ad_rows,
       CAST(SUM({_CLICK}) AS BIGINT) AS clicks,
       SUM({_CLICK}) / COUNT(*) AS ctr
FROM ads_views
WHERE {_ACTIVE} AND product_id IS NOT NULL
GROUP BY advertiser_id, product_id, date
"""

DAILY_VIEWS_BY_PRODUCT_SQL = f"""
SELECT advertiser_id, product_id, date, CAST(COUNT(*) AS BIGINT) AS views
FROM product_views
WHERE {_ACTIVE} AND product_id IS NOT NULL
GROUP BY advertiser_id, product_id, date
"""

COMPUTE_TOP_CTR_SQL = f"""
WITH scores AS ({CTR_BY_PRODUCT_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id) AS pos
  FROM scores
)
SELECT advertiser_id, product_id, ctr, {_RUN_DATE} AS date, 'top_ctr' AS model
FROM ranked WHERE pos <= 20
"""

COMPUTE_TOP_PRODUCT_SQL = f"""
WITH scores AS ({VIEWS_BY_PRODUCT_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY view_count DESC, product_id) AS pos
  FROM scores
)
SELECT advertiser_id, product_id, view_count, {_RUN_DATE} AS date, 'top_product' AS model
FROM ranked WHERE pos <= 20
"""

# Both models' lists of one run, storable rows only, metric rounded, no date yet.
_RUN_LISTS = f"""
ads AS (
  SELECT * FROM ads_views
  WHERE {_ACTIVE} AND product_id IS NOT NULL AND length(product_id) <= 20 AND length(advertiser_id) <= 20
),
views AS (
  SELECT * FROM product_views
  WHERE {_ACTIVE} AND product_id IS NOT NULL AND length(product_id) <= 20 AND length(advertiser_id) <= 20
),
ctr AS (
  SELECT advertiser_id, product_id, SUM({_CLICK}) / COUNT(*) AS score FROM ads GROUP BY 1, 2
),
vc AS (
  SELECT advertiser_id, product_id, CAST(COUNT(*) AS DOUBLE) AS score FROM views GROUP BY 1, 2
),
ranked AS (
  SELECT *, 'top_ctr' AS model,
         row_number() OVER (PARTITION BY advertiser_id ORDER BY score DESC, product_id) AS pos FROM ctr
  UNION ALL
  SELECT *, 'top_product' AS model,
         row_number() OVER (PARTITION BY advertiser_id ORDER BY score DESC, product_id) AS pos FROM vc
),
lists AS (
  SELECT advertiser_id, product_id, CAST(printf('%.5f', score) AS DOUBLE) AS metric, model
  FROM ranked WHERE pos <= 20
)
"""

# Upsert of `new` into the store: new rows plus every stored row whose key is not new.
_UPSERT = """
SELECT advertiser_id, product_id, metric, date, model FROM new
UNION ALL
SELECT r.advertiser_id, r.product_id, r.metric, r.date, r.model
FROM recommendations r
WHERE NOT EXISTS (
  SELECT 1 FROM new n
  WHERE n.advertiser_id = r.advertiser_id AND n.product_id = r.product_id
    AND n.model = r.model AND n.date = r.date
)
"""

DAILY_RECOMMENDATIONS_SQL = f"""
WITH {_RUN_LISTS},
new AS (SELECT advertiser_id, product_id, metric, {_RUN_DATE} AS date, model FROM lists)
{_UPSERT}
"""

# Labels: the day before the newest stored date to two days after it.
BACKFILL_RECOMMENDATIONS_SQL = f"""
WITH {_RUN_LISTS},
labels AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(CAST({_LATEST} - 1 AS TIMESTAMP), CAST({_LATEST} + 2 AS TIMESTAMP), INTERVAL 1 DAY) t(d)
),
new AS (
  SELECT l.advertiser_id, l.product_id, l.metric, d.date, l.model FROM lists l, labels d
)
{_UPSERT}
"""

# Labels: two days before the newest stored date to two days after it; only
# labels without any stored row are run.
CATCH_UP_RUNS_SQL = f"""
WITH {_RUN_LISTS},
labels AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(CAST({_LATEST} - 2 AS TIMESTAMP), CAST({_LATEST} + 2 AS TIMESTAMP), INTERVAL 1 DAY) t(d)
  WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT date FROM recommendations)
),
new AS (
  SELECT l.advertiser_id, l.product_id, l.metric, d.date, l.model FROM lists l, labels d
)
{_UPSERT}
"""

_PARSED = r"""
parsed AS (
  SELECT row_seq, batch_id, advertiser_id, product_id, model,
         CASE WHEN regexp_matches(metric, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(metric AS DOUBLE) END AS m,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
              THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS d
  FROM staged_scores
),
good AS (
  SELECT row_seq, batch_id, advertiser_id, product_id,
         CAST(printf('%.5f', m) AS DOUBLE) AS metric, d AS date, model
  FROM parsed
  WHERE m IS NOT NULL AND isfinite(m) AND d IS NOT NULL
)
"""

PARSE_STAGED_SCORES_SQL = f"WITH {_PARSED} SELECT * FROM good"

REJECTED_STAGED_ROWS_SQL = f"""
WITH {_PARSED}
SELECT row_seq, batch_id,
       (m IS NULL OR NOT isfinite(m)) AS bad_metric,
       d IS NULL AS bad_date
FROM parsed
WHERE m IS NULL OR NOT isfinite(m) OR d IS NULL
"""

_REFUSED = """
refused AS (
  SELECT batch_id,
         CAST(SUM(CASE WHEN advertiser_id IS NULL OR product_id IS NULL OR model IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS null_keys,
         CAST(SUM(CASE WHEN length(advertiser_id) > 20 OR length(product_id) > 20 OR length(model) > 20
                  THEN 1 ELSE 0 END) AS BIGINT) AS long_keys
  FROM good GROUP BY batch_id
  HAVING SUM(CASE WHEN advertiser_id IS NULL OR product_id IS NULL OR model IS NULL THEN 1 ELSE 0 END)
       + SUM(CASE WHEN length(advertiser_id) > 20 OR length(product_id) > 20 OR length(model) > 20
             THEN 1 ELSE 0 END) > 0
)
"""

REFUSED_BATCHES_SQL = f"WITH {_PARSED}, {_REFUSED} SELECT * FROM refused"

# Rows each applied batch carries: one per key, the larger row_seq.
_BATCH_ROWS = """
batch_rows AS (
  SELECT * FROM (
    SELECT g.*, row_number() OVER (
      PARTITION BY batch_id, advertiser_id, product_id, model, date ORDER BY row_seq DESC) AS pick
    FROM good g WHERE batch_id NOT IN (SELECT batch_id FROM refused)
  ) WHERE pick = 1
)
"""

LOAD_STAGED_SCORES_SQL = f"""
WITH {_PARSED}, {_REFUSED}, {_BATCH_ROWS},
new AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (
      PARTITION BY advertiser_id, product_id, model, date ORDER BY batch_id DESC) AS last_batch
    FROM batch_rows b
  ) WHERE last_batch = 1
)
{_UPSERT}
"""

STAGED_VS_STORE_DIFF_SQL = f"""
WITH {_PARSED}, {_REFUSED}, {_BATCH_ROWS},
cmp AS (
  SELECT b.batch_id, r.metric AS stored, b.metric,
         (r.advertiser_id IS NOT NULL) AS present
  FROM batch_rows b
  LEFT JOIN recommendations r
    ON r.advertiser_id = b.advertiser_id AND r.product_id = b.product_id
   AND r.model = b.model AND r.date = b.date
)
SELECT batch_id,
       CAST(SUM(CASE WHEN NOT present THEN 1 ELSE 0 END) AS BIGINT) AS inserts,
       CAST(SUM(CASE WHEN present AND (stored IS NULL OR {_nan('stored')} OR stored <> metric) THEN 1 ELSE 0 END)
            AS BIGINT) AS updates,
       CAST(SUM(CASE WHEN present AND NOT {_nan('stored')} AND stored = metric THEN 1 ELSE 0 END) AS BIGINT)
         AS unchanged
FROM cmp GROUP BY batch_id
"""

EXPORT_STORE_CHANGES_SQL = f"""
WITH {_PARSED}, {_REFUSED}, {_BATCH_ROWS},
states AS (
  SELECT 0 AS batch_id, advertiser_id, product_id, model, date, metric FROM recommendations
  UNION ALL
  SELECT batch_id, advertiser_id, product_id, model, date, metric FROM batch_rows
), steps AS (
  SELECT *, lag(metric) OVER w AS old_metric, row_number() OVER w AS step FROM states
  WINDOW w AS (PARTITION BY advertiser_id, product_id, model, date ORDER BY batch_id)
)
SELECT batch_id, advertiser_id, product_id, model, date,
       CASE WHEN step = 1 THEN 'insert' ELSE 'update' END AS change, old_metric, metric AS new_metric
FROM steps
WHERE batch_id > 0 AND (step = 1 OR old_metric IS NULL OR {_nan('old_metric')} OR old_metric <> metric)
"""

# ---------------------------------------------------------------------- logs

ADVERTISER_CTR_SQL = f"""
SELECT advertiser_id, CAST(COUNT(*) AS BIGINT) AS ad_rows, CAST(SUM({_CLICK}) AS BIGINT) AS clicks,
       SUM({_CLICK}) / COUNT(*) AS ctr
FROM ads_views WHERE {_ACTIVE}
GROUP BY advertiser_id
"""

ADVERTISER_DAILY_ACTIVITY_SQL = """
WITH a AS (
  SELECT advertiser_id, date,
         SUM(CASE WHEN type = 'impression' THEN 1 ELSE 0 END) AS impressions,
         SUM(CASE WHEN type = 'click' THEN 1 ELSE 0 END) AS clicks,
         SUM(CASE WHEN type = 'impression' OR type = 'click' THEN 0 ELSE 1 END) AS other_ad_rows
  FROM ads_views WHERE advertiser_id IS NOT NULL GROUP BY 1, 2
),
v AS (
  SELECT advertiser_id, date, COUNT(*) AS views
  FROM product_views WHERE advertiser_id IS NOT NULL GROUP BY 1, 2
)
SELECT COALESCE(a.advertiser_id, v.advertiser_id) AS advertiser_id,
       COALESCE(a.date, v.date) AS date,
       CAST(COALESCE(a.impressions, 0) AS BIGINT) AS impressions,
       CAST(COALESCE(a.clicks, 0) AS BIGINT) AS clicks,
       CAST(COALESCE(a.other_ad_rows, 0) AS BIGINT) AS other_ad_rows,
       CAST(COALESCE(v.views, 0) AS BIGINT) AS views
FROM a FULL OUTER JOIN v
  ON a.advertiser_id = v.advertiser_id AND a.date IS NOT DISTINCT FROM v.date
"""

PRODUCT_ENGAGEMENT_SQL = f"""
WITH a AS (
  SELECT advertiser_id, product_id, COUNT(*) AS ad_rows, SUM({_CLICK}) AS clicks
  FROM ads_views WHERE {_ACTIVE} AND product_id IS NOT NULL GROUP BY 1, 2
),
v AS (
  SELECT advertiser_id, product_id, COUNT(*) AS views
  FROM product_views WHERE {_ACTIVE} AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT COALESCE(a.advertiser_id, v.advertiser_id) AS advertiser_id,
       COALESCE(a.product_id, v.product_id) AS product_id,
       CAST(COALESCE(a.ad_rows, 0) AS BIGINT) AS ad_rows,
       CAST(COALESCE(a.clicks, 0) AS BIGINT) AS clicks,
       CAST(COALESCE(v.views, 0) AS BIGINT) AS views,
       CASE WHEN COALESCE(a.ad_rows, 0) > 0 THEN a.clicks / a.ad_rows END AS ctr
FROM a FULL OUTER JOIN v ON a.advertiser_id = v.advertiser_id AND a.product_id = v.product_id
"""

CATALOG_SIZE_SQL = f"""
WITH a AS (SELECT DISTINCT advertiser_id, product_id FROM ads_views WHERE {_ACTIVE} AND product_id IS NOT NULL),
v AS (SELECT DISTINCT advertiser_id, product_id FROM product_views WHERE {_ACTIVE} AND product_id IS NOT NULL),
both_logs AS (SELECT * FROM a UNION SELECT * FROM v)
SELECT b.advertiser_id,
       CAST(COUNT(*) AS BIGINT) AS products,
       CAST((SELECT COUNT(*) FROM a WHERE a.advertiser_id = b.advertiser_id) AS BIGINT) AS advertised,
       CAST((SELECT COUNT(*) FROM v WHERE v.advertiser_id = b.advertiser_id) AS BIGINT) AS viewed
FROM both_logs b GROUP BY b.advertiser_id
"""

INACTIVE_ADVERTISER_ACTIVITY_SQL = f"""
WITH ids AS (
  SELECT advertiser_id FROM ads_views WHERE advertiser_id IS NOT NULL
  UNION SELECT advertiser_id FROM product_views WHERE advertiser_id IS NOT NULL
)
SELECT i.advertiser_id,
       CAST((SELECT COUNT(*) FROM ads_views a WHERE a.advertiser_id = i.advertiser_id) AS BIGINT) AS ad_rows,
       CAST((SELECT COUNT(*) FROM ads_views a WHERE a.advertiser_id = i.advertiser_id AND a.type = 'click')
            AS BIGINT) AS clicks,
       CAST((SELECT COUNT(*) FROM product_views v WHERE v.advertiser_id = i.advertiser_id) AS BIGINT) AS view_rows
FROM ids i
WHERE i.advertiser_id NOT IN (SELECT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)
"""

_QUALITY_CHECKS = r"""
SELECT '{log}' AS log, c."check", CAST(c.rows AS BIGINT) AS rows FROM (
  SELECT
    COUNT(*) AS rows_all,
    COUNT(*) FILTER (WHERE advertiser_id IS NULL) AS null_advertiser,
    COUNT(*) FILTER (WHERE product_id IS NULL) AS null_product,
    COUNT(*) FILTER (WHERE date IS NULL) AS null_date,
    COUNT(*) FILTER (WHERE length(advertiser_id) > 20 OR length(product_id) > 20) AS long_id,
    COUNT(*) FILTER (WHERE regexp_matches(advertiser_id, '^\s|\s$') OR regexp_matches(product_id, '^\s|\s$'))
      AS untrimmed_id,
    COUNT(*) FILTER (WHERE advertiser_id IS NOT NULL
                     AND advertiser_id NOT IN (SELECT advertiser_id FROM advertiser_ids
                                               WHERE advertiser_id IS NOT NULL)) AS inactive,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {log})) AS repeated,
    {odd_type} AS odd_type
  FROM {log}
) s,
LATERAL (VALUES ('rows', s.rows_all), ('null_advertiser', s.null_advertiser), ('null_product', s.null_product),
                ('null_date', s.null_date), ('long_id', s.long_id), ('untrimmed_id', s.untrimmed_id),
                ('inactive', s.inactive), ('repeated', s.repeated), ('odd_type', s.odd_type)) c("check", rows)
WHERE c."check" <> 'odd_type' OR '{log}' = 'ads_views'
"""

LOG_QUALITY_REPORT_SQL = (
    _QUALITY_CHECKS.format(
        log="ads_views",
        odd_type="COUNT(*) FILTER (WHERE type IS NULL OR type NOT IN ('click', 'impression'))",
    )
    + " UNION ALL "
    + _QUALITY_CHECKS.format(log="product_views", odd_type="0")
)

QUARANTINE_LOG_ROWS_SQL = """
SELECT 'ads_views' AS log, advertiser_id, product_id, type, date,
       CASE WHEN advertiser_id IS NULL OR product_id IS NULL THEN 'null_key' ELSE 'long_key' END AS reason
FROM ads_views
WHERE advertiser_id IS NULL OR product_id IS NULL OR length(advertiser_id) > 20 OR length(product_id) > 20
UNION ALL
SELECT 'product_views' AS log, advertiser_id, product_id, CAST(NULL AS VARCHAR) AS type, date,
       CASE WHEN advertiser_id IS NULL OR product_id IS NULL THEN 'null_key' ELSE 'long_key' END AS reason
FROM product_views
WHERE advertiser_id IS NULL OR product_id IS NULL OR length(advertiser_id) > 20 OR length(product_id) > 20
"""

INGEST_ADS_VIEWS_SQL = """
SELECT * FROM ads_views
WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL
  AND length(advertiser_id) <= 20 AND length(product_id) <= 20
"""

INGEST_PRODUCT_VIEWS_SQL = """
SELECT * FROM product_views
WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL
  AND length(advertiser_id) <= 20 AND length(product_id) <= 20
"""

COMPACT_ADS_VIEWS_SQL = "SELECT * FROM ads_views"

# --------------------------------------------------------------------- store

ADVERTISER_COUNT_SQL = "SELECT CAST(COUNT(DISTINCT advertiser_id) AS BIGINT) AS advertiser_count FROM recommendations"

MODEL_PAIRS_SQL = """
SELECT r1.advertiser_id, r1.product_id, r1.date, r1.model AS model_1, r2.model AS model_2,
       r1.metric AS metric_1, r2.metric AS metric_2
FROM recommendations r1
JOIN recommendations r2
  ON r1.advertiser_id = r2.advertiser_id AND r1.product_id = r2.product_id
 AND r1.date = r2.date AND r1.model <> r2.model
"""

_MATCHES = """
matches AS (
  SELECT r1.advertiser_id, CAST(COUNT(*) AS BIGINT) AS match_count
  FROM recommendations r1
  JOIN recommendations r2
    ON r1.advertiser_id = r2.advertiser_id AND r1.product_id = r2.product_id
   AND r1.date = r2.date AND r1.model <> r2.model
  GROUP BY r1.advertiser_id
)
"""

MATCH_COUNTS_SQL = f"""
WITH {_MATCHES}
SELECT advertiser_id, match_count,
       CAST(row_number() OVER (ORDER BY match_count DESC, advertiser_id) AS INTEGER) AS position
FROM matches
"""

RECOMMENDATION_STATS_SQL = f"""
WITH {_MATCHES}
SELECT (SELECT CAST(COUNT(DISTINCT advertiser_id) AS BIGINT) FROM recommendations) AS advertiser_count,
       COALESCE((SELECT list({{'advertiser_id': advertiser_id, 'match_count': match_count}}
                             ORDER BY match_count DESC, advertiser_id) FROM matches), []) AS matching_stats
"""

OVERLAP_BY_DATE_SQL = """
SELECT advertiser_id, date, CAST(COUNT(*) AS BIGINT) AS shared FROM (
  SELECT advertiser_id, date, product_id FROM recommendations
  GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT model) >= 2
) GROUP BY 1, 2
"""

SHARED_PRODUCTS_SQL = """
SELECT c.advertiser_id, c.date, c.product_id, c.metric AS ctr, v.metric AS views
FROM recommendations c
JOIN recommendations v
  ON c.advertiser_id = v.advertiser_id AND c.date = v.date AND c.product_id = v.product_id
WHERE c.model = 'top_ctr' AND v.model = 'top_product'
"""

DISTINCT_RUN_DATES_SQL = "SELECT DISTINCT date FROM recommendations"

RANKED_RECOMMENDATIONS_SQL = f"""
SELECT *, CAST(row_number() OVER (
  PARTITION BY advertiser_id, model, date
  ORDER BY (metric IS NULL OR {_nan('metric')}), metric DESC, product_id) AS INTEGER) AS position
FROM recommendations
"""

OVERSIZED_LISTS_SQL = """
SELECT advertiser_id, model, date, CAST(COUNT(*) AS BIGINT) AS rows
FROM recommendations GROUP BY 1, 2, 3 HAVING COUNT(*) > 20
"""

STORE_SUMMARY_BY_DATE_SQL = f"""
SELECT date, model, CAST(COUNT(DISTINCT advertiser_id) AS BIGINT) AS advertisers,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE metric IS NULL OR {_nan('metric')}) AS BIGINT) AS nan_metrics
FROM recommendations GROUP BY 1, 2
"""

STORE_INTEGRITY_CHECK_SQL = f"""
SELECT * FROM (
  SELECT advertiser_id, product_id, model, date, metric,
    CASE
      WHEN metric IS NULL OR {_nan('metric')} THEN 'missing_metric'
      WHEN model NOT IN ('top_ctr', 'top_product') THEN 'unknown_model'
      WHEN model = 'top_ctr' AND (metric < 0 OR metric > 1) THEN 'ctr_out_of_range'
      WHEN model = 'top_product' AND (metric < 0 OR metric <> floor(metric)) THEN 'bad_count'
      WHEN length(advertiser_id) > 20 OR length(product_id) > 20 OR length(model) > 20 THEN 'long_key'
    END AS problem
  FROM recommendations
) WHERE problem IS NOT NULL
"""

ADVERTISER_RUN_COVERAGE_SQL = """
SELECT advertiser_id, model, min(date) AS first_date, max(date) AS last_date,
       CAST(COUNT(DISTINCT date) AS BIGINT) AS dates,
       CAST(date_diff('day', min(date), max(date)) + 1 - COUNT(DISTINCT date) AS BIGINT) AS gaps
FROM recommendations GROUP BY 1, 2
"""

LIST_CHANGES_SQL = """
WITH lists AS (
  SELECT advertiser_id, model, date,
         lag(date) OVER (PARTITION BY advertiser_id, model ORDER BY date) AS prev_date
  FROM (SELECT DISTINCT advertiser_id, model, date FROM recommendations)
)
SELECT l.advertiser_id, l.model, l.date, l.prev_date,
  CAST((SELECT COUNT(*) FROM recommendations c
        WHERE c.advertiser_id = l.advertiser_id AND c.model = l.model AND c.date = l.date
          AND c.product_id NOT IN (SELECT p.product_id FROM recommendations p
                                   WHERE p.advertiser_id = l.advertiser_id AND p.model = l.model
                                     AND p.date = l.prev_date)) AS BIGINT) AS added,
  CAST((SELECT COUNT(*) FROM recommendations p
        WHERE p.advertiser_id = l.advertiser_id AND p.model = l.model AND p.date = l.prev_date
          AND p.product_id NOT IN (SELECT c.product_id FROM recommendations c
                                   WHERE c.advertiser_id = l.advertiser_id AND c.model = l.model
                                     AND c.date = l.date)) AS BIGINT) AS removed,
  CAST((SELECT COUNT(*) FROM recommendations c
        WHERE c.advertiser_id = l.advertiser_id AND c.model = l.model AND c.date = l.date
          AND c.product_id IN (SELECT p.product_id FROM recommendations p
                               WHERE p.advertiser_id = l.advertiser_id AND p.model = l.model
                                 AND p.date = l.prev_date)) AS BIGINT) AS kept
FROM lists l WHERE l.prev_date IS NOT NULL
"""

LIST_RANK_CHANGES_SQL = f"""
WITH ranked AS ({RANKED_RECOMMENDATIONS_SQL}),
lists AS (
  SELECT advertiser_id, model, date,
         lag(date) OVER (PARTITION BY advertiser_id, model ORDER BY date) AS prev_date
  FROM (SELECT DISTINCT advertiser_id, model, date FROM recommendations)
)
SELECT l.advertiser_id, l.model, l.date, l.prev_date, c.product_id, c.position,
       p.position AS prev_position, p.position - c.position AS moved
FROM lists l
JOIN ranked c ON c.advertiser_id = l.advertiser_id AND c.model = l.model AND c.date = l.date
JOIN ranked p ON p.advertiser_id = l.advertiser_id AND p.model = l.model AND p.date = l.prev_date
             AND p.product_id = c.product_id
"""

MISSING_LISTS_SQL = f"""
SELECT a.advertiser_id, m.model
FROM (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) a,
     (VALUES ('top_ctr'), ('top_product')) m(model)
WHERE NOT EXISTS (
  SELECT 1 FROM recommendations r
  WHERE r.advertiser_id = a.advertiser_id AND r.model = m.model AND r.date = {_LATEST}
)
"""

_BUSIEST = """
(SELECT advertiser_id FROM recommendations GROUP BY advertiser_id
 ORDER BY COUNT(*) DESC, advertiser_id LIMIT 1)
"""

RECOMMENDATIONS_FOR_SQL = f"""
SELECT product_id, metric, date FROM recommendations
WHERE advertiser_id = {_BUSIEST} AND model = 'top_ctr' AND date = {_LATEST}
"""

RECOMMENDATION_HISTORY_SQL = f"""
SELECT product_id, metric, date, model FROM recommendations
WHERE advertiser_id = {_BUSIEST} AND date >= CAST({_LATEST} - 8 AS DATE)
"""

# ------------------------------------------------------------------- requests

REQUEST_VOLUME_SQL = """
SELECT CAST(requested_at AS DATE) AS day, endpoint, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(DISTINCT advertiser_id) AS BIGINT) AS advertisers
FROM lookup_requests GROUP BY 1, 2
"""

TOP_REQUESTED_ADVERTISERS_SQL = """
SELECT advertiser_id, requests, CAST(row_number() OVER (ORDER BY requests DESC, advertiser_id) AS INTEGER)
       AS position
FROM (
  SELECT advertiser_id, CAST(COUNT(*) AS BIGINT) AS requests FROM lookup_requests
  WHERE advertiser_id IS NOT NULL GROUP BY 1
  ORDER BY requests DESC, advertiser_id LIMIT 10
)
"""

REQUEST_RETRIES_SQL = """
WITH ordered AS (
  SELECT request_id, requested_at, endpoint, advertiser_id, model,
         lag(requested_at) OVER w AS prev_at,
         row_number() OVER w AS seq
  FROM lookup_requests
  WINDOW w AS (PARTITION BY endpoint, advertiser_id, model ORDER BY requested_at, request_id)
),
flagged AS (
  SELECT *, COALESCE(requested_at - prev_at <= INTERVAL 5 SECOND, false) AS retry FROM ordered
),
chained AS (
  SELECT *, SUM(CASE WHEN retry THEN 0 ELSE 1 END) OVER (
    PARTITION BY endpoint, advertiser_id, model ORDER BY seq) AS chain
  FROM flagged
)
SELECT c.request_id, s.request_id AS first_request_id
FROM chained c
JOIN chained s
  ON s.endpoint = c.endpoint AND s.advertiser_id IS NOT DISTINCT FROM c.advertiser_id
 AND s.model IS NOT DISTINCT FROM c.model AND s.chain = c.chain AND NOT s.retry
WHERE c.retry
"""

BULK_LOOKUP_SQL = """
SELECT q.request_id, r.product_id, r.metric, r.date
FROM lookup_requests q
JOIN recommendations r
  ON r.advertiser_id = q.advertiser_id AND r.model = q.model AND r.date = CAST(q.requested_at AS DATE)
WHERE q.endpoint = 'recommendations'
"""

BULK_HISTORY_SQL = """
SELECT q.request_id, r.product_id, r.metric, r.date, r.model
FROM lookup_requests q
JOIN recommendations r
  ON r.advertiser_id = q.advertiser_id AND r.date >= CAST(CAST(q.requested_at AS DATE) - 7 AS DATE)
WHERE q.endpoint = 'history'
"""

UNANSWERED_REQUESTS_SQL = """
SELECT request_id, requested_at, endpoint, advertiser_id, model
FROM lookup_requests q
WHERE (q.endpoint = 'recommendations' AND NOT EXISTS (
         SELECT 1 FROM recommendations r
         WHERE r.advertiser_id = q.advertiser_id AND r.model = q.model
           AND r.date = CAST(q.requested_at AS DATE)))
   OR (q.endpoint = 'history' AND NOT EXISTS (
         SELECT 1 FROM recommendations r
         WHERE r.advertiser_id = q.advertiser_id
           AND r.date >= CAST(CAST(q.requested_at AS DATE) - 7 AS DATE)))
"""

LOOKUP_HIT_RATE_SQL = """
SELECT CAST(q.requested_at AS DATE) AS day, q.model, CAST(COUNT(*) AS BIGINT) AS lookups,
       CAST(COUNT(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM recommendations r
         WHERE r.advertiser_id = q.advertiser_id AND r.model = q.model
           AND r.date = CAST(q.requested_at AS DATE))) AS BIGINT) AS answered,
       COUNT(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM recommendations r
         WHERE r.advertiser_id = q.advertiser_id AND r.model = q.model
           AND r.date = CAST(q.requested_at AS DATE))) / COUNT(*) AS hit_rate
FROM lookup_requests q
WHERE q.endpoint = 'recommendations'
GROUP BY 1, 2
"""

REQUEST_LIST_AGE_SQL = """
SELECT q.request_id, q.advertiser_id, q.model, CAST(q.requested_at AS DATE) AS day,
       max(r.date) AS newest_list,
       CAST(date_diff('day', max(r.date), CAST(q.requested_at AS DATE)) AS BIGINT) AS age_days
FROM lookup_requests q
LEFT JOIN (SELECT DISTINCT advertiser_id, model, date FROM recommendations) r
  ON r.advertiser_id = q.advertiser_id AND r.model = q.model AND r.date <= CAST(q.requested_at AS DATE)
WHERE q.endpoint = 'recommendations'
GROUP BY q.request_id, q.advertiser_id, q.model, CAST(q.requested_at AS DATE)
"""

LIST_FRESHNESS_SQL = f"""
SELECT a.advertiser_id, m.model, max(r.date) AS last_date,
       CAST(date_diff('day', max(r.date), {_LATEST}) AS BIGINT) AS days_behind
FROM (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) a
CROSS JOIN (VALUES ('top_ctr'), ('top_product')) m(model)
LEFT JOIN recommendations r ON r.advertiser_id = a.advertiser_id AND r.model = m.model
GROUP BY a.advertiser_id, m.model
"""

# ------------------------------------------------------------- list outcomes

SILENT_FEEDS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-03-03', DATE '2025-04-01', INTERVAL 1 DAY)) AS DATE) AS day),
logs AS (
  SELECT 'ads_views' AS log, advertiser_id, date FROM ads_views
  UNION ALL SELECT 'product_views', advertiser_id, date FROM product_views
),
silent AS (
  SELECT l.log, a.advertiser_id, d.day,
         d.day - CAST(row_number() OVER (PARTITION BY l.log, a.advertiser_id ORDER BY d.day) AS INTEGER) AS run
  FROM (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) a
  CROSS JOIN days d CROSS JOIN (VALUES ('ads_views'), ('product_views')) l(log)
  WHERE NOT EXISTS (
    SELECT 1 FROM logs x WHERE x.log = l.log AND x.advertiser_id = a.advertiser_id AND x.date = d.day)
)
SELECT log, advertiser_id, min(day) AS from_day, max(day) AS to_day, CAST(COUNT(*) AS BIGINT) AS days
FROM silent GROUP BY log, advertiser_id, run
"""

STORED_LIST_OUTCOMES_SQL = """
WITH logs AS (
  SELECT advertiser_id, product_id, date, 1 AS ad, CASE WHEN type = 'click' THEN 1 ELSE 0 END AS click, 0 AS seen
  FROM ads_views
  UNION ALL SELECT advertiser_id, product_id, date, 0, 0, 1 FROM product_views
),
whole AS (
  SELECT advertiser_id, date, SUM(ad) AS ad_rows, SUM(click) AS clicks, SUM(seen) AS views FROM logs GROUP BY 1, 2
),
own AS (
  SELECT r.advertiser_id, r.model, r.date, SUM(ad) AS ad_rows, SUM(click) AS clicks, SUM(seen) AS views
  FROM recommendations r JOIN logs l USING (advertiser_id, product_id, date) GROUP BY 1, 2, 3
),
lists AS (
  SELECT advertiser_id, model, date, COUNT(*) AS products FROM recommendations GROUP BY 1, 2, 3
)
SELECT l.advertiser_id, l.model, l.date, CAST(l.products AS BIGINT) AS products,
       CAST(COALESCE(o.ad_rows, 0) AS BIGINT) AS ad_rows, CAST(COALESCE(o.clicks, 0) AS BIGINT) AS clicks,
       CAST(COALESCE(o.views, 0) AS BIGINT) AS views,
       CAST(COALESCE(w.ad_rows, 0) AS BIGINT) AS all_ad_rows, CAST(COALESCE(w.clicks, 0) AS BIGINT) AS all_clicks,
       CAST(COALESCE(w.views, 0) AS BIGINT) AS all_views,
       o.clicks / NULLIF(o.ad_rows, 0) AS ctr, w.clicks / NULLIF(w.ad_rows, 0) AS all_ctr
FROM lists l
LEFT JOIN own o USING (advertiser_id, model, date)
LEFT JOIN whole w USING (advertiser_id, date)
"""

BACKTEST_MODELS_SQL = """
WITH ads AS (
  SELECT * FROM ads_views WHERE date IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)
    AND length(advertiser_id) <= 20 AND length(product_id) <= 20
),
seen AS (
  SELECT * FROM product_views WHERE date IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)
    AND length(advertiser_id) <= 20 AND length(product_id) <= 20
),
days AS (SELECT date AS day FROM ads UNION SELECT date FROM seen),
scores AS (
  SELECT d.day, 'top_ctr' AS model, advertiser_id, product_id,
         COUNT(*) FILTER (WHERE type = 'click') / COUNT(*) AS score
  FROM days d JOIN ads ON ads.date < d.day GROUP BY ALL
  UNION ALL
  SELECT d.day, 'top_product', advertiser_id, product_id, COUNT(*)
  FROM days d JOIN seen ON seen.date < d.day GROUP BY ALL
),
lists AS (
  SELECT * FROM scores
  QUALIFY row_number() OVER (PARTITION BY day, model, advertiser_id ORDER BY score DESC, product_id) <= 20
)
SELECT d.day AS date, m.model,
  (SELECT COUNT(DISTINCT advertiser_id) FROM lists l WHERE l.day = d.day AND l.model = m.model) AS lists,
  (SELECT COUNT(*) FROM ads WHERE date = d.day AND type = 'click') AS clicks,
  (SELECT COUNT(*) FROM ads JOIN lists l USING (advertiser_id, product_id)
   WHERE ads.date = d.day AND type = 'click' AND l.day = d.day AND l.model = m.model) AS listed_clicks,
  (SELECT COUNT(*) FROM seen WHERE date = d.day) AS views,
  (SELECT COUNT(*) FROM seen JOIN lists l USING (advertiser_id, product_id)
   WHERE seen.date = d.day AND l.day = d.day AND l.model = m.model) AS listed_views
FROM days d CROSS JOIN (VALUES ('top_ctr'), ('top_product')) m(model)
"""

# ------------------------------------------------------------------ streaming
# A streamed job's final result equals its batch counterpart's.

STREAM_VIEWS_BY_PRODUCT_SQL = VIEWS_BY_PRODUCT_SQL

STREAM_TOP_CTR_SQL = f"""
WITH scores AS ({CTR_BY_PRODUCT_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id) AS pos FROM scores
)
SELECT advertiser_id, product_id, ctr, CAST(pos AS INTEGER) AS position FROM ranked WHERE pos <= 20
"""

STREAM_TOP_PRODUCT_SQL = f"""
WITH scores AS ({VIEWS_BY_PRODUCT_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY view_count DESC, product_id) AS pos
  FROM scores
)
SELECT advertiser_id, product_id, view_count, CAST(pos AS INTEGER) AS position FROM ranked WHERE pos <= 20
"""

CTR_CONFIDENCE_SQL = f"""
WITH products AS ({CTR_BY_PRODUCT_SQL}),
rates AS (SELECT *, SUM(clicks) OVER own / SUM(ad_rows) OVER own AS m FROM products WINDOW own AS (PARTITION BY advertiser_id)),
sums AS (
    SELECT advertiser_id, any_value(m) AS m, COUNT(*) - 1 AS others, SUM(ad_rows) AS all_rows,
           SUM(ad_rows * pow(ctr - m, 2)) AS q, SUM(CAST(ad_rows AS DOUBLE) * ad_rows) AS row_squares
    FROM rates GROUP BY advertiser_id
),
spread AS (
    SELECT advertiser_id, m,
           greatest(0, least(1, coalesce((q / nullif(m * (1 - m), 0) - others)
                                         / nullif(all_rows - row_squares / all_rows - others, 0), 0))) AS r
    FROM sums
),
expected AS (
    SELECT advertiser_id, product_id, ad_rows, clicks, (r * clicks + (1 - r) * m) / (r * ad_rows + 1 - r) AS e,
           r / (r * ad_rows + 1 - r) AS u
    FROM products JOIN spread USING (advertiser_id)
)
SELECT advertiser_id, product_id, ad_rows, clicks, e AS expected_ctr,
       CASE WHEN e = 0 THEN 0 ELSE e * e / (e + 1.645 * 1.645 * u / 2
            + 1.645 * sqrt(greatest(e * (1 - e), 0) * u + 1.645 * 1.645 * u * u / 4)) END AS low_ctr
FROM expected
"""

SUGGEST_ID_REPAIRS_SQL = """
WITH active AS (
    SELECT DISTINCT advertiser_id AS active_id, translate(advertiser_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS meant
    FROM advertiser_ids WHERE advertiser_id IS NOT NULL
),
unknown AS (
    SELECT advertiser_id AS unknown_id, CAST(SUM(a) AS BIGINT) AS ad_rows, CAST(SUM(v) AS BIGINT) AS view_rows,
           translate(advertiser_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS written
    FROM (SELECT advertiser_id, 1 AS a, 0 AS v FROM ads_views UNION ALL SELECT advertiser_id, 0, 1 FROM product_views)
    WHERE advertiser_id IS NOT NULL AND advertiser_id NOT IN (SELECT active_id FROM active)
    GROUP BY advertiser_id
)
SELECT unknown_id, active_id, CAST(written <> meant AS INTEGER) AS edits,
       COUNT(*) OVER (PARTITION BY unknown_id) AS candidates, ad_rows, view_rows
FROM unknown JOIN active ON levenshtein(written, meant) <= 1
"""

REQUEST_SESSIONS_SQL = """
WITH asked AS (
    SELECT *, lag(requested_at) OVER (PARTITION BY advertiser_id ORDER BY requested_at, request_id) AS before
    FROM lookup_requests WHERE advertiser_id IS NOT NULL
),
numbered AS (
    SELECT *, COUNT(*) FILTER (before IS NULL OR requested_at > before + INTERVAL 5 MINUTES)
              OVER (PARTITION BY advertiser_id ORDER BY requested_at, request_id) AS session
    FROM asked
)
SELECT advertiser_id, MIN(requested_at) AS started_at, MAX(requested_at) AS ended_at, COUNT(*) AS requests,
       COUNT(DISTINCT (endpoint, coalesce(model, chr(0)), CAST(requested_at AS DATE))) AS answers
FROM numbered GROUP BY advertiser_id, session
"""

COMPARE_MODELS_SQL = f"""
WITH outcomes AS ({STORED_LIST_OUTCOMES_SQL}),
own AS (
    SELECT advertiser_id,
           coalesce(SUM(ad_rows) FILTER (model = 'top_ctr'), 0) AS a1, coalesce(SUM(clicks) FILTER (model = 'top_ctr'), 0) AS c1,
           coalesce(SUM(ad_rows) FILTER (model = 'top_product'), 0) AS a2, coalesce(SUM(clicks) FILTER (model = 'top_product'), 0) AS c2
    FROM outcomes WHERE model IN ('top_ctr', 'top_product') GROUP BY advertiser_id
),
whole AS (
    SELECT COUNT(*) AS g, SUM(a1) AS all_1, SUM(a2) AS all_2,
           SUM(c1) / nullif(SUM(a1), 0) AS ctr_1, SUM(c2) / nullif(SUM(a2), 0) AS ctr_2 FROM own
),
spread AS (SELECT SUM(pow((c1 - ctr_1 * a1) / all_1 - (c2 - ctr_2 * a2) / all_2, 2)) AS s FROM own, whole)
SELECT g AS advertisers, ctr_1, ctr_2, ctr_1 - ctr_2 AS difference,
       ctr_1 - ctr_2 - 1.96 * sqrt(g / nullif(g - 1, 0) * s) AS low,
       ctr_1 - ctr_2 + 1.96 * sqrt(g / nullif(g - 1, 0) * s) AS high
FROM whole, spread
"""

WEEKLY_ADVERTISER_REPORT_SQL = """
WITH logs AS (
    SELECT advertiser_id, product_id, date, 1 AS ad, CASE WHEN type = 'click' THEN 1 ELSE 0 END AS click, 0 AS seen FROM ads_views
    UNION ALL SELECT advertiser_id, product_id, date, 0, 0, 1 FROM product_views
),
this AS (SELECT * FROM logs WHERE date BETWEEN DATE '2025-03-17' AND DATE '2025-03-23'),
traffic AS (SELECT advertiser_id, SUM(ad) AS a, SUM(click) AS c, SUM(seen) AS v FROM this GROUP BY 1),
earlier AS (
    SELECT advertiser_id, SUM(ad) AS a, SUM(click) AS c, SUM(seen) AS v
    FROM logs WHERE date BETWEEN DATE '2025-03-10' AND DATE '2025-03-16' GROUP BY 1
),
listed AS (
    SELECT advertiser_id, SUM(click) AS n FROM this
    WHERE (advertiser_id, product_id, date) IN (SELECT (advertiser_id, product_id, date) FROM recommendations) GROUP BY 1
),
fresh AS (
    SELECT advertiser_id, COUNT(DISTINCT product_id) AS n FROM this t
    WHERE NOT EXISTS (SELECT 1 FROM logs l WHERE l.advertiser_id = t.advertiser_id AND l.product_id = t.product_id
                      AND l.date < DATE '2025-03-17') GROUP BY 1
),
lists AS (
    SELECT advertiser_id, COUNT(DISTINCT (model, date)) AS n FROM recommendations
    WHERE date BETWEEN DATE '2025-03-17' AND DATE '2025-03-23' GROUP BY 1
),
asked AS (
    SELECT q.advertiser_id, COUNT(*) AS n,
           COUNT(*) FILTER (EXISTS (SELECT 1 FROM recommendations r WHERE r.advertiser_id = q.advertiser_id
                            AND r.model = q.model AND r.date = CAST(q.requested_at AS DATE))) AS answered
    FROM lookup_requests q
    WHERE endpoint = 'recommendations' AND CAST(requested_at AS DATE) BETWEEN DATE '2025-03-17' AND DATE '2025-03-23' GROUP BY 1
)
SELECT i.advertiser_id, CAST(coalesce(t.a, 0) AS BIGINT) AS ad_rows, CAST(coalesce(t.c, 0) AS BIGINT) AS clicks,
       CAST(coalesce(t.v, 0) AS BIGINT) AS views, CAST(coalesce(e.a, 0) AS BIGINT) AS prev_ad_rows,
       CAST(coalesce(e.c, 0) AS BIGINT) AS prev_clicks, CAST(coalesce(e.v, 0) AS BIGINT) AS prev_views,
       CAST(coalesce(listed.n, 0) AS BIGINT) AS listed_clicks, coalesce(fresh.n, 0) AS new_products,
       coalesce(lists.n, 0) AS lists, coalesce(asked.n, 0) AS lookups, coalesce(asked.answered, 0) AS answered
FROM (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) i
LEFT JOIN traffic t USING (advertiser_id) LEFT JOIN earlier e USING (advertiser_id)
LEFT JOIN listed USING (advertiser_id) LEFT JOIN fresh USING (advertiser_id)
LEFT JOIN lists USING (advertiser_id) LEFT JOIN asked USING (advertiser_id)
"""
