"""Customer segmentation jobs: RFM, scoring with the stored model, and
training a new model version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.constants import RFM_FEATURES
from tillroll.operators import segments as G
from tillroll.operators import star
from tillroll.operators.sales import valid_sales as _valid_sales
from tillroll.operators.segment_history import segment_history as replay_segments
from tillroll.plans import customer_layout, star_jobs
from tillroll.plans import inputs as I
from tillroll.plans.sql_fragments import (
    ASSIGNED_POINTS,
    CUSTOMER_RFM,
    LATEST_SEGMENT_MODEL,
    PREVIOUS_SEGMENT_MODEL,
    VALID_SALES,
    assigned_points,
    silhouette_of,
)
from tillroll.session import new_work_dir
from tillroll.sources import model_store
from tillroll.sources.stage import materialize


def _valid_and_customers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = I.clean_lines(spark, data_dir)
    return _valid_sales(star.fact_sales(lines, with_line_id=False)), star.dim_customer(lines)


def rfm(spark: SparkSession, data_dir: str, star_dir: str | None = None) -> DataFrame:
    """Recency, frequency and monetary value of every customer. With ``star_dir``, from the
    stored star's sales by customer."""
    if star_dir:
        aggregates = materialize(customer_layout.customer_aggregates(spark, star_dir))
        return G.rfm_of(aggregates, G.reference_date_of(aggregates))
    return G.rfm(I.valid(spark, data_dir))


def rfm_after_load(spark: SparkSession, data_dir: str, star_dir: str | None = None) -> DataFrame:
    """RFM of every customer after the later export is loaded into the stored star. Old sales
    lie by customer already, and only the new ones are dealt out."""
    star_dir = star_dir or new_work_dir(spark, "star")
    star_jobs.ensure_star(spark, data_dir, star_dir)
    customer_layout.sales_by_customer(spark, star_dir)
    star_jobs.load_batch(I.clean_lines(spark, data_dir, I.LATE_LINES), star_dir)
    return rfm(spark, data_dir, star_dir)


def customer_profile(spark: SparkSession, data_dir: str, star_dir: str | None = None) -> DataFrame:
    """Purchase profile per customer; ``star_dir`` as for ``rfm``."""
    if star_dir:
        aggregates = materialize(customer_layout.customer_aggregates(spark, star_dir))
        return G.profile_of(aggregates, star_jobs.read_star(spark, star_dir).customers, G.reference_date_of(aggregates))
    valid, customers = _valid_and_customers(spark, data_dir)
    return G.customer_profile(valid, customers)


def describe_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of R, F and M."""
    return G.describe_columns(rfm(spark, data_dir), RFM_FEATURES)


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of R, F and M with the moments of all customers."""
    r = rfm(spark, data_dir)
    return G.standardize(r, G.fit_scaler(r))


def kmeans_rfm(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """k-means clusters of the standardized RFM features, with centroids."""
    z = standardize_rfm(spark, data_dir)
    assigned, cents = G.fit_kmeans(z, k, seed)
    return G.with_centroids(assigned, cents)


def select_k(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Silhouette per k = 2..9 and the chosen k."""
    z = standardize_rfm(spark, data_dir)
    table, _ = G.select_k(z, range(2, 10), seed)
    return table


def train_segment_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, seed: int = 42,
    trained_at: dt.datetime | None = None,
) -> DataFrame:
    """Fit scaler and k-means for k = 2..9, keep the best silhouette and
    store it as a new model version. Returns the stored version's centroid
    rows in the same layout as ``latest_segment_model``."""
    from tillroll.session import new_work_dir

    aggregates = G.materialized_aggregates(I.valid(spark, data_dir))
    ref = G.reference_date_of(aggregates)
    r = G.rfm_of(aggregates, ref)
    scaler = G.fit_scaler(r)
    z = G.standardize(r, scaler)
    _, scores = G.select_k(z, range(2, 10), seed)
    best = None
    for s in scores:
        if min(s["cluster_sizes"]) == 0:  # fewer clusters than asked for
            continue
        if s["silhouette"] is not None and (best is None or s["silhouette"] > best["silhouette"]):
            best = s
    if best is None:
        raise ValueError("no k could be scored: too few distinct customers")
    model_dir = model_dir or new_work_dir(spark, "segment-models")
    version = model_store.save_segment_model(
        spark, model_dir, scaler, best, reference_date=ref, n_customers=r.count(),
        trained_at=trained_at,
    )
    models, cents = model_store.read_segment_tables(spark, model_dir)
    return G.latest_model_rows(models.filter(F.col("version") == version), cents)


def retrain_and_segment(spark: SparkSession, data_dir: str, model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Train on all customers, store the model as a new version, and segment
    every customer from the stored version.

    ``model_dir`` keeps the versions; without one they go to a fresh folder.
    One row per customer with its recency, frequency, monetary value, cluster and
    cluster name.
    """
    from tillroll.session import new_work_dir

    model_dir = model_dir or new_work_dir(spark, "segment-models")
    version = train_segment_model(spark, data_dir, model_dir, seed).first()["version"]
    model = G.load_segment_model(*model_store.read_segment_tables(spark, model_dir), version)
    assigned = materialize(G.assign_clusters(rfm(spark, data_dir), model), "assigned")
    quantiles = G.rfm_quantiles(assigned)
    names = G.label_clusters(G.cluster_profile(assigned, quantiles), assigned, quantiles)
    return assigned.join(F.broadcast(names), "cluster_id").select(*assigned.columns, "cluster_name")  # one name per cluster


def _stored_model(spark: SparkSession, data_dir: str) -> G.SegmentModel | None:
    return G.load_segment_model(I.table(spark, data_dir, "segment_models"), I.table(spark, data_dir, "segment_centroids"))


def _model(spark: SparkSession, data_dir: str) -> G.SegmentModel:
    model = _stored_model(spark, data_dir)
    if model is None:
        raise LookupError("no segmentation model is stored")
    return model


def latest_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler and centroids of the latest stored version."""
    return G.latest_model_rows(I.table(spark, data_dir, "segment_models"), I.table(spark, data_dir, "segment_centroids"))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centroid for every customer."""
    return G.assign_clusters(rfm(spark, data_dir), _model(spark, data_dir))


def _assigned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _model(spark, data_dir)
    assigned = G.assign_clusters(rfm(spark, data_dir), model)
    return G.scaled_points(assigned, model.scaler)


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of the current assignment."""
    return G.silhouette(_assigned_points(spark, data_dir))


def sampled_silhouette(spark: SparkSession, data_dir: str, max_points: int = 2000) -> DataFrame:
    """Silhouette over a repeatable sample of customers."""
    return G.sampled_silhouette(_assigned_points(spark, data_dir), max_points)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: size, means and medians of R, F and M."""
    return G.cluster_profile(assign_clusters(spark, data_dir))


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names from means against quantiles over all customers."""
    assigned = materialize(assign_clusters(spark, data_dir), "assigned")
    quantiles = G.rfm_quantiles(assigned)
    return G.label_clusters(G.cluster_profile(assigned, quantiles), assigned, quantiles)


def segment_migration(
    spark: SparkSession, data_dir: str, from_version: str | None = None, to_version: str | None = None
) -> DataFrame:
    """How customers move between segment names from one stored model version
    to another (by default the previous and the latest), on current RFM.

    Both models score every customer in one projection; each version's
    clusters are named by the same rules as the published segments.
    """
    models = I.table(spark, data_dir, "segment_models")
    centroids = I.table(spark, data_dir, "segment_centroids")
    if from_version is None or to_version is None:
        latest = G.stored_versions(models, 2)
        if len(latest) < 2:
            raise LookupError("two stored segmentation model versions are needed")
        to_version = to_version or latest[0]
        from_version = from_version or latest[1]
    before = G.load_segment_model(models, centroids, from_version)
    after = G.load_segment_model(models, centroids, to_version)
    if before is None or after is None:
        raise LookupError(f"no stored segmentation model {from_version if before is None else to_version}")
    # Customer-grain, read four times (two namings, the pair counts): kept.
    both = materialize(G.assign_under_two(rfm(spark, data_dir), before, after), "two-models")
    names = []
    for side in ("from_cluster", "to_cluster"):
        assigned = both.select("customer_id", "recency", "frequency", "monetary", F.col(side).alias("cluster_id"))
        quantiles = G.rfm_quantiles(assigned)
        names.append(G.label_clusters(G.cluster_profile(assigned, quantiles), assigned, quantiles))
    return G.segment_migration(both, names[0], names[1], before.version, after.version)


def segments_of(valid: DataFrame, customers: DataFrame, model: G.SegmentModel, as_of) -> DataFrame:
    """The 15-column segment table from valid sales and a stored model."""
    # One customer-grain aggregation feeds RFM, the profile and the
    # reference date; the assignment is used three times, so it is kept.
    aggregates = G.materialized_aggregates(valid)
    ref = G.reference_date_of(aggregates)
    assigned = materialize(G.assign_clusters(G.rfm_of(aggregates, ref), model))
    profile = G.profile_of(aggregates, customers, ref)
    quantiles = G.rfm_quantiles(assigned)
    labels = G.label_clusters(G.cluster_profile(assigned, quantiles), assigned, quantiles)
    return G.customer_segments(assigned, profile, labels, as_of)


def score_customer_segments(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Segment every customer with the stored model; no rows if none is stored."""
    model = _stored_model(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], G.NO_SEGMENTS)
    valid, customers = _valid_and_customers(spark, data_dir)
    return segments_of(valid, customers, model, as_of or dt.date.today())


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the latest model's clusters at every past month end, and moves
    between them."""
    return replay_segments(I.valid(spark, data_dir), _stored_model(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per segment name."""
    return G.segment_distribution(score_customer_segments(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per-cluster summary table."""
    as_of = as_of or dt.date.today()
    return G.cluster_summary(score_customer_segments(spark, data_dir, as_of), as_of)


def cluster_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures per cluster and metric."""
    return G.cluster_box_stats(assign_clusters(spark, data_dir))


# ---------------------------------------------------------------- SQL statements of the jobs

RFM_OF_BOTH_EXPORTS_SQL = """
WITH lines AS (SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM late_invoice_lines),
customers AS (
  SELECT customer_id, max(CAST(invoicedate AS DATE)) AS last_day, count(DISTINCT invoice) AS frequency,
    sum(quantity * price) AS monetary
  FROM lines
  WHERE quantity > 0 AND price > 0 AND invoicedate IS NOT NULL AND invoice IS NOT NULL AND stockcode IS NOT NULL
    AND description IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
  GROUP BY customer_id
)
SELECT customer_id, CAST(greatest(1, (SELECT max(last_day) FROM customers) + 1 - last_day) AS INT) AS recency,
  CAST(frequency AS BIGINT) AS frequency, monetary
FROM customers
"""

CUSTOMER_RFM_SQL = CUSTOMER_RFM

RFM_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, CAST(count({f}) AS BIGINT) AS count, avg(CAST({f} AS DOUBLE)) AS mean,
  stddev_samp(CAST({f} AS DOUBLE)) AS std, CAST(min({f}) AS DOUBLE) AS min,
  CAST(quantile_cont(CAST({f} AS DOUBLE), 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(CAST({f} AS DOUBLE), 0.5) AS DOUBLE) AS p50,
  CAST(quantile_cont(CAST({f} AS DOUBLE), 0.75) AS DOUBLE) AS p75, CAST(max({f}) AS DOUBLE) AS max
FROM ({CUSTOMER_RFM}) r"""
    for f in RFM_FEATURES
)

RFM_Z_SCORES_SQL = "SELECT customer_id, " + ", ".join(
    f"""(CAST({f} AS DOUBLE) - avg(CAST({f} AS DOUBLE)) OVER ()) /
  CASE WHEN stddev_pop(CAST({f} AS DOUBLE)) OVER () = 0 THEN 1 ELSE stddev_pop(CAST({f} AS DOUBLE)) OVER () END AS {f}_z"""
    for f in RFM_FEATURES
) + f" FROM ({CUSTOMER_RFM}) r"

LATEST_MODEL_CENTROIDS_SQL = f"""
SELECT DISTINCT c.version, CAST(c.cluster_id AS INT) AS cluster_id, c.recency_z, c.frequency_z, c.monetary_z,
  m.feature_means, m.feature_stds
FROM segment_centroids c JOIN ({LATEST_SEGMENT_MODEL}) m ON c.version = m.version
"""

NEAREST_CENTROID_SQL = f"""
SELECT customer_id, recency, frequency, monetary, CAST(cluster_id AS INT) AS cluster_id FROM ({ASSIGNED_POINTS}) a
"""

def cluster_profile_sql(assigned_sql: str) -> str:
    """Per cluster of an assignment: size, rounded means and medians."""
    return """
SELECT CAST(cluster_id AS INT) AS cluster_id, CAST(count(*) AS BIGINT) AS customers,
""" + ",\n".join(
        f"round_even(avg(CAST({f} AS DOUBLE)), 2) AS mean_{f}, round_even(CAST(quantile_cont(CAST({f} AS DOUBLE), 0.5) AS DOUBLE), 2) AS median_{f}"
        for f in RFM_FEATURES
    ) + f"""
FROM ({assigned_sql}) a GROUP BY cluster_id
"""


def cluster_names_sql(assigned_sql: str) -> str:
    """Name of each cluster of an assignment: its rounded means against
    quantiles over all customers, first matching rule wins."""
    return f"""
WITH a AS ({assigned_sql}),
q AS (
  SELECT quantile_cont(monetary, 0.8) AS m80, quantile_cont(monetary, 0.3) AS m30,
    quantile_cont(CAST(frequency AS DOUBLE), 0.5) AS f50,
    quantile_cont(CAST(recency AS DOUBLE), 0.8) AS r80, quantile_cont(CAST(recency AS DOUBLE), 0.3) AS r30
  FROM a
),
p AS ({cluster_profile_sql(assigned_sql)})
SELECT p.cluster_id, CASE
  WHEN p.mean_monetary > q.m80 AND p.mean_frequency > q.f50 THEN 'VIP'
  WHEN p.mean_recency > q.r80 THEN 'Lost'
  WHEN p.mean_recency < q.r30 AND p.mean_frequency > q.f50 THEN 'Active'
  WHEN p.mean_monetary < q.m30 THEN 'Low value'
  ELSE 'Regular' END AS cluster_name
FROM p CROSS JOIN q
"""


CLUSTER_PROFILE_SQL = cluster_profile_sql(ASSIGNED_POINTS)

CLUSTER_NAMES_SQL = cluster_names_sql(ASSIGNED_POINTS)

CLUSTER_BOX_STATS_SQL = f"""
WITH a AS ({ASSIGNED_POINTS}),
long AS (
  SELECT cluster_id, 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM a
  UNION ALL SELECT cluster_id, 'frequency', CAST(frequency AS DOUBLE) FROM a
  UNION ALL SELECT cluster_id, 'monetary', monetary FROM a
),
q AS (
  SELECT cluster_id, metric, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY ALL
)
SELECT CAST(q.cluster_id AS INT) AS cluster_id, q.metric, q.q1, q.median, q.q3,
  min(CASE WHEN l.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.v END) AS lower_whisker,
  max(CASE WHEN l.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.v END) AS upper_whisker,
  CAST(sum(CASE WHEN l.v < q.q1 - 1.5 * (q.q3 - q.q1) OR l.v > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 ELSE 0 END) AS BIGINT) AS outliers
FROM q JOIN long l ON l.cluster_id = q.cluster_id AND l.metric = q.metric
GROUP BY q.cluster_id, q.metric, q.q1, q.median, q.q3
"""

EXACT_SILHOUETTE_SQL = f"""
SELECT s.silhouette, s.points, CAST((SELECT count(DISTINCT cluster_id) FROM ({ASSIGNED_POINTS}) a) AS INT) AS clusters
FROM ({silhouette_of(f"SELECT customer_id, cluster_id, rz, fz, mz FROM ({ASSIGNED_POINTS}) a")}) s
"""

SAMPLED_SILHOUETTE_SQL = f"""
WITH sample AS (
  SELECT customer_id, cluster_id, rz, fz, mz FROM ({ASSIGNED_POINTS}) a
  ORDER BY md5(CAST(customer_id AS VARCHAR)), customer_id LIMIT 2000
)
SELECT s.silhouette, s.points, (SELECT count(*) FROM ({ASSIGNED_POINTS}) a) > 2000 AS sampled
FROM ({silhouette_of("SELECT * FROM sample")}) s
"""

NAMED_SEGMENTS_SQL = f"""
SELECT a.customer_id, a.cluster_id, coalesce(n.cluster_name, 'Cluster ' || CAST(a.cluster_id AS VARCHAR)) AS cluster_name,
  a.recency, a.frequency, round_even(a.monetary, 2) AS total_amount
FROM ({ASSIGNED_POINTS}) a LEFT JOIN ({CLUSTER_NAMES_SQL}) n ON a.cluster_id = n.cluster_id
"""

SEGMENT_SHARES_SQL = f"""
SELECT cluster_name, CAST(count(*) AS BIGINT) AS customers,
  round_even(count(*) * 100.0 / sum(count(*)) OVER (), 1) AS pct
FROM ({NAMED_SEGMENTS_SQL}) s GROUP BY cluster_name
"""

SEGMENT_MIGRATION_SQL = f"""
WITH a AS ({assigned_points(PREVIOUS_SEGMENT_MODEL)}),
b AS ({ASSIGNED_POINTS}),
na AS ({cluster_names_sql(assigned_points(PREVIOUS_SEGMENT_MODEL))}),
nb AS ({CLUSTER_NAMES_SQL}),
pairs AS (
  SELECT coalesce(na.cluster_name, 'Cluster ' || CAST(a.cluster_id AS VARCHAR)) AS from_segment,
    coalesce(nb.cluster_name, 'Cluster ' || CAST(b.cluster_id AS VARCHAR)) AS to_segment
  FROM a JOIN b ON a.customer_id = b.customer_id
  LEFT JOIN na ON na.cluster_id = a.cluster_id LEFT JOIN nb ON nb.cluster_id = b.cluster_id
)
SELECT (SELECT version FROM ({PREVIOUS_SEGMENT_MODEL}) v) AS from_version,
  (SELECT version FROM ({LATEST_SEGMENT_MODEL}) v) AS to_version,
  from_segment, to_segment, CAST(count(*) AS BIGINT) AS customers,
  round_even(count(*) * 100.0 / sum(count(*)) OVER (), 1) AS pct,
  from_segment <> to_segment AS changed
FROM pairs GROUP BY from_segment, to_segment
"""

CLUSTER_SUMMARY_SQL = f"""
WITH v AS ({VALID_SALES}),
ref AS (SELECT max(sale_date) + 1 AS d FROM v),
prof AS (
  SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS total_orders,
    CAST(datediff('day', min(sale_date), (SELECT d FROM ref)) AS INT) AS tenure_days
  FROM v GROUP BY customer_id
),
seg AS (SELECT s.*, p.total_orders, p.tenure_days FROM ({NAMED_SEGMENTS_SQL}) s JOIN prof p ON s.customer_id = p.customer_id)
SELECT CAST(cluster_id AS INT) AS cluster_id, any_value(cluster_name) AS cluster_name, CAST(count(*) AS BIGINT) AS customers,
  round_even(avg(CAST(recency AS DOUBLE)), 2) AS avg_recency, round_even(avg(CAST(frequency AS DOUBLE)), 2) AS avg_frequency,
  round_even(avg(total_amount), 2) AS avg_amount, round_even(sum(total_amount), 2) AS total_amount,
  round_even(avg(CAST(total_orders AS DOUBLE)), 2) AS avg_orders, round_even(avg(CAST(tenure_days AS DOUBLE)), 2) AS avg_tenure_days,
  current_date AS updated_on,
  round_even(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS customer_pct
FROM seg GROUP BY cluster_id
"""
