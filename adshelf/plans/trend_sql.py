"""Reference SQL (DuckDB) for reports whose sums of doubles or estimates are compared within a
tolerance. Like ``job_sql``, it computes nothing in the library."""

TRENDING_PRODUCTS_SQL = """
WITH pairs AS (
    SELECT advertiser_id, product_id, CAST(COUNT(*) AS BIGINT) AS views,
           SUM(pow(0.5, date_diff('day', date, DATE '2025-04-01') / 7.0)) AS heat
    FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2025-04-01'
    GROUP BY advertiser_id, product_id
)
SELECT *, (heat / SUM(heat) OVER own) / (views / SUM(views) OVER own) AS lift
FROM pairs
WINDOW own AS (PARTITION BY advertiser_id)
"""

# The exact counts that rolling_catalog_size estimates.
EXACT_ROLLING_CATALOG_SIZE_SQL = """
WITH shown AS (
    SELECT DISTINCT advertiser_id, product_id, date
    FROM (SELECT advertiser_id, product_id, date FROM ads_views
          UNION ALL SELECT advertiser_id, product_id, date FROM product_views)
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date IS NOT NULL
)
SELECT d.advertiser_id, d.date,
       CAST(COUNT(DISTINCT s.product_id) FILTER (s.date > d.date - 7) AS DOUBLE) AS products_7d,
       CAST(COUNT(DISTINCT s.product_id) AS DOUBLE) AS products_28d
FROM (SELECT DISTINCT advertiser_id, date FROM shown) d
JOIN shown s ON s.advertiser_id = d.advertiser_id AND s.date > d.date - 28 AND s.date <= d.date
GROUP BY d.advertiser_id, d.date
"""
