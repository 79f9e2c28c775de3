"""Association rules that are stored, and follow the sales of a stored star.

Three tables of a results folder belong together and change in one switch:

* ``rule_itemsets``: the itemset ledger (see ``operators.itemset_ledger``);
* ``mined_rules``: every rule with its unrounded metrics;
* ``rule_run``: one row that says what both were mined from, i.e. the parameters
  and the load batches of the star.

Rules are reused while the star holds the same batches and the parameters are the same. A
batch that came since is counted into the ledger. Anything else is mined anew.

The best rules are published in ``association_rules``; ``association_rules_source`` says for which sales.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import basket as B
from tillroll.operators import sales as S
from tillroll.operators import star
from tillroll.operators.itemset_ledger import Ledger, changed_baskets, new_ledger, update_ledger
from tillroll.plans import inputs as I
from tillroll.plans import star_jobs
from tillroll.plans.basket_jobs import MIN_LIFT, MIN_SUPPORT
from tillroll.session import new_work_dir
from tillroll.sources import sinks
from tillroll.sources.stage import materialize

ITEMSETS = "rule_itemsets"
MINED_RULES = "mined_rules"
RULE_RUN = "rule_run"
PUBLISHED_RULES = "association_rules"
PUBLISHED_SOURCE = "association_rules_source"
RUN_SCHEMA = "batches array<string>, min_support double, min_lift double, baskets bigint, unseen bigint"
MIN_BASKETS = 100


def _stored_run(spark: SparkSession, results_dir: str, min_support: float, min_lift: float):
    """The stored run if it used these parameters."""
    run = sinks.read_current(spark, f"{results_dir}/{RULE_RUN}")
    row = run.first() if run is not None else None
    return row if row and (row["min_support"], row["min_lift"]) == (min_support, min_lift) else None


def _ledger(spark: SparkSession, star_dir: str, results_dir: str, run, batches: list[str], min_support: float) -> Ledger:
    """The itemset ledger of the star as it is now."""
    fact = star_jobs.read_star(spark, star_dir).fact

    def all_baskets() -> DataFrame:
        return B.multi_line_baskets(S.valid_sales(fact))

    known = set(run["batches"]) if run else set()
    parts = star_jobs.fact_of_batches(spark, star_dir, set(batches) - known) if known and known <= set(batches) else None
    if parts is None:
        return new_ledger(all_baskets(), min_support)
    stored = Ledger(sinks.read_current(spark, f"{results_dir}/{ITEMSETS}"), run["baskets"], run["unseen"])
    added, earlier = map(S.valid_sales, parts)
    return update_ledger(stored, changed_baskets(earlier, added), all_baskets, min_support)


def rules_of_star(
    spark: SparkSession, star_dir: str, results_dir: str, min_support: float = MIN_SUPPORT, min_lift: float = MIN_LIFT,
) -> DataFrame:
    """All rules of a stored star. The stored ones if its sales have not changed since;
    otherwise they are brought up to date and replaced, in one step at the end."""
    results_dir = results_dir.rstrip("/")
    batches = star_jobs.loaded_batches(spark, star_dir)
    run = _stored_run(spark, results_dir, min_support, min_lift)
    if run and sorted(run["batches"]) == batches:
        return sinks.read_current(spark, f"{results_dir}/{MINED_RULES}")
    ledger = _ledger(spark, star_dir, results_dir, run, batches, min_support)
    itemsets = materialize(ledger.frequent(min_support), "itemsets")
    rules = B.association_rules(itemsets, ledger.baskets, min_lift)
    enough = ledger.baskets >= MIN_BASKETS and itemsets.count() >= 2
    rules = materialize(rules if enough else rules.limit(0), "rules")
    new = {
        ITEMSETS: ledger.sets, MINED_RULES: rules,
        RULE_RUN: spark.createDataFrame([(batches, min_support, min_lift, ledger.baskets, ledger.unseen)], RUN_SCHEMA),
    }
    return _replace(spark, results_dir, new)[MINED_RULES]


def _replace(spark: SparkSession, results_dir: str, new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace tables of a results folder in one switch."""
    staged = {name: sinks.stage_version(df, f"{results_dir}/{name}") for name, df in new.items()}
    sinks.switch_versions(spark, results_dir, staged)
    return {name: spark.read.schema(new[name].schema).parquet(path) for name, path in staged.items()}


def mine_rules_of(valid: DataFrame) -> DataFrame:
    """All rules of valid sales, mined from all their baskets."""
    return B.mine_rules(B.multi_line_baskets(valid), MIN_SUPPORT, MIN_LIFT)[0]


def rules_to_publish(
    spark: SparkSession, results_dir: str, sales: list[str] | None, as_of: dt.date, mine: Callable[[], DataFrame],
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The 100 best rules, and the tables to replace for them.

    ``sales`` names the batches they come from. Published rules of the same batches are reused
    as they are, with nothing to replace. Else, or without ``sales``, ``mine`` gives all
    rules, and the best take the place of the published ones.
    """
    source = sinks.read_current(spark, f"{results_dir}/{PUBLISHED_SOURCE}")
    if sales and source is not None and source.first()["sales"] == sorted(sales):
        return sinks.read_current(spark, f"{results_dir}/{PUBLISHED_RULES}"), {}
    rules = materialize(B.rule_table(mine(), as_of), "rules")
    return rules, {PUBLISHED_RULES: rules, PUBLISHED_SOURCE: spark.createDataFrame([(sorted(sales or []),)], "sales array<string>")}


def mine_association_rules(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, results_dir: str | None = None,
) -> DataFrame:
    """The 100 best rules of the export's multi-line invoices.

    With a results folder, rules published there for the same export are
    reused; new ones take their place."""
    lines = I.clean_lines(spark, data_dir)
    valid = S.valid_sales(star.fact_sales(lines, with_line_id=False))
    as_of = as_of or dt.date.today()
    if results_dir is None:
        return B.rule_table(mine_rules_of(valid), as_of)
    results_dir = results_dir.rstrip("/")
    rules, new = rules_to_publish(
        spark, results_dir, [star_jobs.batch_id_of(lines)], as_of, lambda: mine_rules_of(valid))
    return _replace(spark, results_dir, new)[PUBLISHED_RULES] if new else rules


def compare_rules(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per rule of either table: ``new``, ``gone`` or ``kept``, with the metrics in both."""
    sides, metrics = ["antecedents", "consequents"], ["support", "confidence", "lift"]
    before = old.select(*sides, *(F.col(m).alias(f"old_{m}") for m in metrics))
    status = F.when(F.col("old_lift").isNull(), "new").when(F.col("lift").isNull(), "gone").otherwise("kept")
    return before.join(new.select(*sides, *metrics), sides, "full").select(
        *sides, status.alias("status"), *(f"old_{m}" for m in metrics), *metrics)


def refresh_rules_after_load(
    spark: SparkSession, data_dir: str, star_dir: str | None = None, results_dir: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Load the later export into the stored star, bring the stored and the published
    rules up to date, and tell which rules appeared, disappeared or stayed.

    A star or rules that are missing are first built from the full export.
    """
    star_dir, results_dir = star_dir or new_work_dir(spark, "star"), results_dir or new_work_dir(spark, "results")
    as_of = as_of or dt.date.today()
    star_jobs.ensure_star(spark, data_dir, star_dir)
    old = rules_of_star(spark, star_dir, results_dir)
    star_jobs.load_batch(I.clean_lines(spark, data_dir, I.LATE_LINES), star_dir)
    new = rules_of_star(spark, star_dir, results_dir)
    _, tables = rules_to_publish(spark, results_dir, star_jobs.loaded_batches(spark, star_dir), as_of, lambda: new)
    if tables:
        _replace(spark, results_dir, tables)
    return compare_rules(old, new)
