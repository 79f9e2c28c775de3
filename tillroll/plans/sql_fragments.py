"""SQL (DuckDB dialect) stating what the jobs compute, over the stored tables
registered as views under their names. Used to check the Spark jobs."""

from __future__ import annotations

from tillroll.functions.constants import NON_PRODUCT_CODES

COMPLETE_LINES = """
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
FROM invoice_lines
WHERE invoice IS NOT NULL AND stockcode IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoicedate IS NOT NULL AND price IS NOT NULL
  AND customer_id IS NOT NULL AND country IS NOT NULL
"""

SALES_FACT = f"""
SELECT invoice, CAST(invoicedate AS DATE) AS sale_date, customer_id, stockcode AS stock_code,
       quantity, price AS unit_price
FROM ({COMPLETE_LINES}) complete_lines
"""

VALID_SALES = f"""
SELECT invoice, sale_date, customer_id, stock_code, quantity, unit_price,
       quantity * unit_price AS amount, CAST(date_trunc('month', sale_date) AS DATE) AS month
FROM ({SALES_FACT}) fact
WHERE quantity > 0 AND unit_price > 0
"""

NON_PRODUCT_LIST = ", ".join("'" + c.replace("'", "''") + "'" for c in NON_PRODUCT_CODES)

MONTHLY_UNITS = f"""
SELECT stock_code, month, CAST(sum(quantity) AS BIGINT) AS units
FROM ({VALID_SALES}) v GROUP BY stock_code, month
"""

MONTHLY_SPEND = f"""
SELECT customer_id, month, sum(amount) AS amount
FROM ({VALID_SALES}) v GROUP BY customer_id, month
"""

CUSTOMER_RFM = f"""
SELECT customer_id,
       CAST(greatest(1, datediff('day', max(sale_date), (SELECT max(sale_date) + 1 FROM ({VALID_SALES}) r))) AS INT) AS recency,
       CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
       sum(amount) AS monetary
FROM ({VALID_SALES}) v GROUP BY customer_id
"""

LATEST_SEGMENT_MODEL = """
SELECT * FROM segment_models ORDER BY trained_at DESC, version DESC LIMIT 1
"""

PREVIOUS_SEGMENT_MODEL = """
SELECT * FROM segment_models ORDER BY trained_at DESC, version DESC LIMIT 1 OFFSET 1
"""


def assigned_points(model_sql: str) -> str:
    """Every customer's RFM, z-scores and nearest centroid under the one
    stored model that ``model_sql`` selects."""
    return f"""
WITH model AS ({model_sql}),
cents AS (
  SELECT DISTINCT c.version, c.cluster_id, c.recency_z, c.frequency_z, c.monetary_z
  FROM segment_centroids c JOIN model m ON c.version = m.version
),
z AS (
  SELECT r.*,
    (CAST(recency AS DOUBLE) - m.feature_means[1]) / CASE WHEN m.feature_stds[1] = 0 THEN 1 ELSE m.feature_stds[1] END AS rz,
    (CAST(frequency AS DOUBLE) - m.feature_means[2]) / CASE WHEN m.feature_stds[2] = 0 THEN 1 ELSE m.feature_stds[2] END AS fz,
    (monetary - m.feature_means[3]) / CASE WHEN m.feature_stds[3] = 0 THEN 1 ELSE m.feature_stds[3] END AS mz
  FROM ({CUSTOMER_RFM}) r CROSS JOIN model m
)
SELECT customer_id, recency, frequency, monetary, cluster_id, rz, fz, mz FROM (
  SELECT z.*, c.cluster_id,
    sqrt((rz - c.recency_z) * (rz - c.recency_z) + (fz - c.frequency_z) * (fz - c.frequency_z)
         + (mz - c.monetary_z) * (mz - c.monetary_z)) AS d
  FROM z CROSS JOIN cents c
) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY d, cluster_id) = 1
"""


ASSIGNED_POINTS = assigned_points(LATEST_SEGMENT_MODEL)


def silhouette_of(points_sql: str) -> str:
    """Mean plain-Euclidean silhouette of (customer_id, cluster_id, rz, fz, mz)."""
    return f"""
WITH p AS ({points_sql}),
sizes AS (SELECT cluster_id, count(*) AS sz FROM p GROUP BY cluster_id),
pair AS (
  SELECT a.customer_id, a.cluster_id AS ca, b.cluster_id AS cb,
    sqrt((a.rz - b.rz) * (a.rz - b.rz) + (a.fz - b.fz) * (a.fz - b.fz) + (a.mz - b.mz) * (a.mz - b.mz)) AS dist
  FROM p a JOIN p b ON a.customer_id <> b.customer_id
),
per AS (SELECT customer_id, ca, cb, sum(dist) AS s FROM pair GROUP BY ALL),
pt AS (
  SELECT p.customer_id, p.cluster_id,
    max(CASE WHEN per.cb = p.cluster_id THEN per.s / (own.sz - 1) END) AS a,
    min(CASE WHEN per.cb <> p.cluster_id THEN per.s / oth.sz END) AS b,
    max(own.sz) AS own_sz
  FROM p JOIN sizes own ON own.cluster_id = p.cluster_id
  LEFT JOIN per ON per.customer_id = p.customer_id
  LEFT JOIN sizes oth ON oth.cluster_id = per.cb
  GROUP BY p.customer_id, p.cluster_id
),
s AS (
  SELECT CASE WHEN own_sz <= 1 THEN 0.0 WHEN greatest(coalesce(a, 0), b) = 0 THEN 0.0
              ELSE (b - coalesce(a, 0)) / greatest(coalesce(a, 0), b) END AS s
  FROM pt
)
SELECT CASE WHEN (SELECT count(*) FROM sizes) >= 2 THEN (SELECT avg(s) FROM s) END AS silhouette,
       CAST((SELECT count(*) FROM p) AS BIGINT) AS points
"""
