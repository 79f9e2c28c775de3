"""Market-basket jobs over the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import basket as B
from tillroll.operators import sales as S
from tillroll.operators import star
from tillroll.plans import inputs as I
from tillroll.plans.sales_jobs import PRODUCT_LINES_SQL, TOP_ITEMS_BY_LINES_SQL
from tillroll.plans.sql_fragments import NON_PRODUCT_LIST, VALID_SALES

MIN_SUPPORT = 0.01
MIN_LIFT = 1.0


def multi_line_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item set of every invoice with at least two valid lines."""
    return B.multi_line_baskets(I.valid(spark, data_dir))


def top_item_baskets(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Baskets over the n most common real products."""
    lines = S.product_lines(I.fact(spark, data_dir))
    return B.top_item_baskets(lines, S.top_items(lines, n))


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size summary of the multi-line baskets."""
    return B.basket_stats(multi_line_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Itemsets in at least ``min_support`` of the multi-line baskets."""
    sets, _ = B.frequent_itemsets(multi_line_baskets(spark, data_dir), min_support)
    return sets


def association_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_lift: float = MIN_LIFT) -> DataFrame:
    """Every rule with lift >= min_lift and all standard metrics."""
    sets, n = B.frequent_itemsets(multi_line_baskets(spark, data_dir), min_support)
    return B.association_rules(sets, n, min_lift)


def top_rules(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n strongest rules."""
    return B.top_rules(association_rules(spark, data_dir), n)


def describe_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with product descriptions of both sides."""
    lines = I.clean_lines(spark, data_dir)
    baskets = B.multi_line_baskets(S.valid_sales(star.fact_sales(lines, with_line_id=False)))
    sets, n = B.frequent_itemsets(baskets, MIN_SUPPORT)
    rules = B.association_rules(sets, n, MIN_LIFT)
    described = B.describe_rules(rules, star.dim_product(lines))
    return described.select(
        "antecedents", "consequents", "antecedent_descriptions", "consequent_descriptions",
        "support", "confidence", "lift",
    )


def rule_mining_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters and counts of one mining run."""
    _, summary = B.mine_rules(multi_line_baskets(spark, data_dir), MIN_SUPPORT, MIN_LIFT)
    return summary


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the mined rules suggest to every customer, best first."""
    lines = I.clean_lines(spark, data_dir)
    valid = S.valid_sales(star.fact_sales(lines, with_line_id=False))
    return B.recommend_products(association_rules(spark, data_dir), valid, star.dim_product(lines))


def explore_top_item_rules(spark: SparkSession, data_dir: str, n_items: int = 100, n: int = 15) -> DataFrame:
    """Best rules over baskets of the most common products, described."""
    lines = I.clean_lines(spark, data_dir)
    fact = star.fact_sales(lines, with_line_id=False)
    plines = S.product_lines(fact)
    baskets = B.top_item_baskets(plines, S.top_items(plines, n_items))
    sets, n_baskets = B.frequent_itemsets(baskets, MIN_SUPPORT)
    rules = B.association_rules(sets, n_baskets, MIN_LIFT)
    top = B.ranked_rules(rules, n)
    described = B.describe_rules(top, star.dim_product(lines))
    return described.select(
        "rank", "antecedents", "consequents", "antecedent_descriptions", "consequent_descriptions",
        "support", "confidence", "lift",
    )


# ---------------------------------------------------------------- SQL statements of the jobs

MULTI_LINE_BASKETS_SQL = f"""
SELECT invoice, list_sort(list_distinct(list(stock_code))) AS items
FROM ({VALID_SALES}) v GROUP BY invoice HAVING count(*) >= 2
"""

TOP_ITEM_BASKETS_SQL = f"""
SELECT invoice, list_sort(list(stock_code)) AS items FROM (
  SELECT p.invoice, p.stock_code
  FROM ({PRODUCT_LINES_SQL}) p JOIN ({TOP_ITEMS_BY_LINES_SQL}) t ON p.stock_code = t.stock_code
  GROUP BY p.invoice, p.stock_code HAVING sum(p.quantity) >= 1
) GROUP BY invoice
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE
b AS ({MULTI_LINE_BASKETS_SQL}),
nb AS (SELECT count(*) AS n FROM b),
bi AS (SELECT invoice, unnest(items) AS item FROM b),
lv(invoice, items) AS (
  SELECT invoice, [item] FROM bi
  QUALIFY count(*) OVER (PARTITION BY item) * 100 >= (SELECT n FROM nb)
  UNION ALL
  SELECT l.invoice, list_append(l.items, x.item)
  FROM lv l JOIN bi x ON x.invoice = l.invoice AND x.item > l.items[-1]
  QUALIFY count(*) OVER (PARTITION BY list_append(l.items, x.item)) * 100 >= (SELECT n FROM nb)
)
SELECT items, CAST(len(items) AS INT) AS size, CAST(count(*) AS BIGINT) AS count,
  CAST(count(*) AS DOUBLE) / (SELECT n FROM nb) AS support
FROM lv GROUP BY items
"""

ASSOCIATION_RULES_SQL = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL}),
nb AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM ({MULTI_LINE_BASKETS_SQL}) b),
masks AS (
  SELECT items, count AS c_s, unnest(range(1, (1 << len(items)) - 1)) AS mask FROM f WHERE size >= 2
),
splits AS (
  SELECT c_s,
    list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedents,
    list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequents
  FROM masks
),
r AS (
  SELECT s.antecedents, s.consequents, CAST(s.c_s AS DOUBLE) AS c_s, CAST(a.count AS DOUBLE) AS c_a,
    CAST(c.count AS DOUBLE) AS c_c, nb.n
  FROM splits s JOIN f a ON a.items = s.antecedents JOIN f c ON c.items = s.consequents CROSS JOIN nb
  WHERE CAST(s.c_s AS HUGEINT) * CAST(nb.n AS HUGEINT) >= CAST(a.count AS HUGEINT) * CAST(c.count AS HUGEINT)
),
m AS (
  SELECT antecedents, consequents, c_a / n AS antecedent_support, c_c / n AS consequent_support,
    c_s / n AS support, c_s / c_a AS confidence, (c_s * n) / (c_a * c_c) AS lift
  FROM r
)
SELECT antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift,
  support - antecedent_support * consequent_support AS leverage,
  CASE WHEN confidence = 1.0 THEN CAST('inf' AS DOUBLE)
       ELSE (1.0 - consequent_support) / (1.0 - confidence) END AS conviction,
  CASE WHEN greatest(support * (1.0 - antecedent_support), antecedent_support * (consequent_support - support)) = 0 THEN 0.0
       ELSE (support - antecedent_support * consequent_support)
            / greatest(support * (1.0 - antecedent_support), antecedent_support * (consequent_support - support)) END AS zhang
FROM m
"""

SUGGESTED_PRODUCTS_SQL = f"""
WITH r AS ({ASSOCIATION_RULES_SQL}),
owned AS (SELECT customer_id, list(DISTINCT stock_code) AS codes FROM ({VALID_SALES}) v GROUP BY customer_id),
offered AS (
  SELECT o.customer_id, unnest(r.consequents) AS stock_code, o.codes, r.lift, r.confidence
  FROM owned o JOIN r ON list_has_all(o.codes, r.antecedents)
),
best AS (
  SELECT customer_id, stock_code, lift, confidence FROM offered
  WHERE NOT list_contains(codes, stock_code) AND stock_code NOT IN ({NON_PRODUCT_LIST})
  QUALIFY row_number() OVER (PARTITION BY customer_id, stock_code ORDER BY lift DESC, confidence DESC) = 1
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY lift DESC, confidence DESC, stock_code) AS INT)
  AS position, stock_code, lift, confidence
FROM best
"""

TOP_RULES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedents, consequents) AS INT) AS rank,
  antecedents, consequents, support, confidence, lift
FROM ({ASSOCIATION_RULES_SQL}) r
QUALIFY rank <= 15
"""

RULE_MINING_SUMMARY_SQL = f"""
WITH c AS (
  SELECT (SELECT count(*) FROM ({MULTI_LINE_BASKETS_SQL}) b) AS baskets,
    (SELECT count(*) FROM ({FREQUENT_ITEMSETS_SQL}) f) AS itemsets,
    (SELECT count(*) FROM ({ASSOCIATION_RULES_SQL}) r) AS rules
)
SELECT CAST(0.01 AS DOUBLE) AS min_support, CAST(1.0 AS DOUBLE) AS min_lift, CAST(baskets AS BIGINT) AS baskets,
  CAST(itemsets AS BIGINT) AS itemsets,
  CAST(CASE WHEN baskets < 100 OR itemsets < 2 THEN 0 ELSE rules END AS BIGINT) AS rules
FROM c
"""

BASKET_SIZES_SQL = f"""
WITH b AS ({MULTI_LINE_BASKETS_SQL})
SELECT CAST(count(*) AS BIGINT) AS baskets,
  CAST((SELECT count(DISTINCT i) FROM (SELECT unnest(items) AS i FROM b) u) AS BIGINT) AS distinct_items,
  CAST(sum(len(items)) AS BIGINT) AS memberships,
  sum(len(items)) / count(*) AS mean_size
FROM b
"""
