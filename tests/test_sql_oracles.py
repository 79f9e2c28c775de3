"""Each job against the SQL statement of what it computes, over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duckdb_over, rows_of_spark, rows_of_sql
from tillroll.plans import basket_jobs as BJ
from tillroll.plans import forecast_jobs as FJ
from tillroll.plans import sales_jobs as SJ
from tillroll.plans import scoring_run as RUN
from tillroll.plans import segment_jobs as GJ
from tillroll.plans import star_jobs as TJ

CASES = [
    ("clean_raw_lines", SJ.clean_raw_lines, SJ.COMPLETE_RAW_LINES_SQL),
    ("valid_sales", SJ.valid_sales, SJ.VALID_SALES_SQL),
    ("product_lines", SJ.product_lines, SJ.PRODUCT_LINES_SQL),
    ("top_products", SJ.top_products, SJ.TOP_PRODUCTS_BY_UNITS_SQL),
    ("top_customers", SJ.top_customers, SJ.TOP_CUSTOMERS_BY_SPEND_SQL),
    ("top_items", SJ.top_items, SJ.TOP_ITEMS_BY_LINES_SQL),
    ("dim_date", TJ.dim_date, TJ.CALENDAR_DATES_SQL),
    ("check_star_keys", TJ.check_star_keys, TJ.STAR_KEY_CHECKS_SQL),
    ("audit_star_load", TJ.audit_star_load, TJ.LOAD_AUDIT_SQL),
    ("match_returns", SJ.match_returns, SJ.RETURNS_WITH_PURCHASES_SQL),
    ("kpi_trend", RUN.kpi_trend, RUN.KPI_CHANGES_SQL),
    ("recommend_products", lambda spark, folder: BJ.recommend_products(spark, folder).drop("description"),
     BJ.SUGGESTED_PRODUCTS_SQL),
    ("fill_months", FJ.fill_months, FJ.GAP_FILLED_UNITS_SQL),
    ("trailing_mean", FJ.trailing_mean, FJ.TRAILING_MEAN_UNITS_SQL),
    ("product_fallback_forecast", FJ.product_fallback_forecast, FJ.PRODUCT_FALLBACK_UNITS_SQL),
    ("customer_fallback_forecast", FJ.customer_fallback_forecast, FJ.CUSTOMER_FALLBACK_SPEND_SQL),
    ("select_models", FJ.select_models, FJ.LATEST_RUN_BEST_MODEL_SQL),
    ("fallback_backtest", FJ.fallback_backtest, FJ.FALLBACK_BACKTEST_SQL),
    ("multi_line_baskets", BJ.multi_line_baskets, BJ.MULTI_LINE_BASKETS_SQL),
    ("top_item_baskets", BJ.top_item_baskets, BJ.TOP_ITEM_BASKETS_SQL),
    ("basket_stats", BJ.basket_stats, BJ.BASKET_SIZES_SQL),
    ("frequent_itemsets", BJ.frequent_itemsets, BJ.FREQUENT_ITEMSETS_SQL),
    ("association_rules", BJ.association_rules, BJ.ASSOCIATION_RULES_SQL),
    ("top_rules", BJ.top_rules, BJ.TOP_RULES_SQL),
    ("rule_mining_summary", BJ.rule_mining_summary, BJ.RULE_MINING_SUMMARY_SQL),
    ("rfm", GJ.rfm, GJ.CUSTOMER_RFM_SQL),
    ("describe_rfm", GJ.describe_rfm, GJ.RFM_SUMMARY_SQL),
    ("standardize_rfm", GJ.standardize_rfm, GJ.RFM_Z_SCORES_SQL),
    ("latest_segment_model", GJ.latest_segment_model, GJ.LATEST_MODEL_CENTROIDS_SQL),
    ("assign_clusters", GJ.assign_clusters, GJ.NEAREST_CENTROID_SQL),
    ("cluster_profile", GJ.cluster_profile, GJ.CLUSTER_PROFILE_SQL),
    ("label_clusters", GJ.label_clusters, GJ.CLUSTER_NAMES_SQL),
    ("cluster_box_stats", GJ.cluster_box_stats, GJ.CLUSTER_BOX_STATS_SQL),
    ("segment_migration", GJ.segment_migration, GJ.SEGMENT_MIGRATION_SQL),
    ("silhouette", GJ.silhouette, GJ.EXACT_SILHOUETTE_SQL),
    ("sampled_silhouette", GJ.sampled_silhouette, GJ.SAMPLED_SILHOUETTE_SQL),
    ("segment_distribution", GJ.segment_distribution, GJ.SEGMENT_SHARES_SQL),
    ("cluster_summary", GJ.cluster_summary, GJ.CLUSTER_SUMMARY_SQL),
    ("export_segment_csv", RUN.export_segment_csv, RUN.EXPORTED_SEGMENT_ROWS_SQL),
    ("cluster_monthly_sales", RUN.cluster_monthly_sales, RUN.CLUSTER_MONTHLY_SALES_SQL),
    ("customer_forecast_vs_actual", RUN.customer_forecast_vs_actual, RUN.CUSTOMER_FORECAST_ACCURACY_SQL),
]


@pytest.fixture(scope="module")
def con(sf01):
    return duckdb_over(sf01)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf01, con, name, job, sql):
    got = rows_of_spark(job(spark, sf01))
    want = rows_of_sql(con, sql)
    assert_same_rows(got, want)


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in ("rfm", "assign_clusters", "multi_line_baskets", "top_item_baskets", "fill_months", "segment_migration", "association_rules", "audit_star_load", "match_returns", "kpi_trend")], ids=lambda c: c if isinstance(c, str) else "")
def test_job_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    """The copy with nulls, repeated rows and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_sql(duckdb_over(odd), sql))
