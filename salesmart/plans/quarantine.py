"""A refresh that sets rows breaking a staging rule aside instead of stopping.

Each staged table is stored once with the rules that every row breaks.  The
marts are built from the rows that break none; the others go to a quarantine
table per staged table, where someone can look into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.joins import bounded_broadcast, skew_split_left_join
from salesmart.operators.quality import Rule, breaks, check_unique
from salesmart.plans import checks, refresh
from salesmart.plans.model import SalesModel
from salesmart.sources import sinks

BROKEN = "broken_rules"


def mark_broken_rules(df: DataFrame, rules: list[Rule], passed: dict[str, DataFrame]) -> DataFrame:
    """``df`` plus ``broken_rules``, the names of the rules that each row breaks.

    All rows that share a value of a unique column break it.  A relationship
    is broken when none of the parent's rows in ``passed`` has the value.
    """
    marked, broken = df, []
    for number, rule in enumerate(rules):
        mark, column = f"_rule_{number}", F.col(rule.column)
        if rule.rule == "unique":
            repeated = check_unique(df, [rule.column]).select(rule.column, F.lit(True).alias(mark))
            marked, fails = marked.join(bounded_broadcast(repeated), rule.column, "left"), F.col(mark)
        elif rule.rule == "relationship":
            parents = (passed[rule.parent].where(F.col(rule.parent_key).isNotNull())
                       .select(F.col(rule.parent_key).alias(rule.column), F.lit(True).alias(mark)).distinct())
            marked = skew_split_left_join(marked, parents, rule.column)
            fails = column.isNotNull() & F.col(mark).isNull()
        else:
            fails = breaks(rule)
        broken.append(F.when(fails, F.lit(f"{rule.rule} {rule.column}")))
    return marked.select(*df.columns, F.array_compact(F.array(*broken)).alias(BROKEN))


def quarantined_refresh(model: SalesModel, target: str) -> DataFrame:
    """Publish every mart from the staged rows that keep all rules.

    Returns ``table_name, row_count, quarantined_rows`` for the staged tables
    and the marts.  Orders are judged after customers and lines after orders,
    so the lines of a quarantined order follow it.
    """
    spark, passed, rows = model.spark, {}, []
    kept = F.size(BROKEN) == 0
    for name, table in checks.staging_tables(model).items():
        rules = [rule for rule in checks.STAGING_RULES if rule.table == name]
        stored = sinks.publish_table(mark_broken_rules(table, rules, passed), f"{target}/staged", name)
        sinks.publish_table(stored.where(~kept), f"{target}/quarantine", name)
        passed[name] = stored.where(kept).drop(BROKEN)
        rows.append((name, *stored.agg(F.count_if(kept), F.count_if(~kept)).first()))
    paths, _ = refresh.build_marts(model.with_staged(passed), target, publish=True)
    rows += [(name, count, 0) for name, count in refresh.mart_row_counts(spark, paths).items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, quarantined_rows bigint")
