"""Queries for frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from coplay.operators import itemsets
from coplay.operators.rules import association_rules, audit_rules, format_rules
from coplay.operators.split import training_rows_anti
from coplay.plans.models import publish_rules
from coplay.queries import sql
from coplay.settings import MIN_CONFIDENCE, MIN_SUPPORT
from coplay.sources.dataset import Dataset
from coplay.sources.text import read_rules_csv
from coplay.sources.warehouse import Warehouse, define_view

# Longer itemsets are far more numerous, so they are mined with a higher minimum support.
LONG_ITEMSET_MIN_SUPPORT = 0.002
LONG_ITEMSET_MAX_LENGTH = 4


def _itemset_level_ctes(length: int) -> str:
    return f"""
        held{length} AS (
            SELECT user_id, list_append(members, item_id) AS members FROM held{length - 1} JOIN common USING (user_id)
            WHERE item_id > members[-1]
            QUALIFY count(*) OVER (PARTITION BY held{length - 1}.members, item_id) >= 0.002 * (FROM total))"""


_WITH_LONG_ITEMSETS = f"""{sql.WITH_MODELS},
    total AS (SELECT count(DISTINCT user_id) FROM baskets),
    common AS (FROM baskets QUALIFY count(*) OVER (PARTITION BY item_id) >= 0.002 * (FROM total)),
    held1 AS (SELECT user_id, [item_id] AS members FROM common),
    {_itemset_level_ctes(2)}, {_itemset_level_ctes(3)}, {_itemset_level_ctes(4)},
    sets AS (
        SELECT members, count(*) AS freq, count(*) / (FROM total) AS support
        FROM (FROM held1 UNION ALL FROM held2 UNION ALL FROM held3 UNION ALL FROM held4) GROUP BY members)"""


def _format_itemsets(itemsets_df: DataFrame) -> DataFrame:
    itemset_col = itemsets.format_itemset("items").alias("itemset")
    return itemsets_df.select(
        itemset_col, array_size("items").alias("n_items"), "freq", "support"
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets of one or two songs that meet the default minimum support."""
    return _format_itemsets(itemsets.frequent_itemsets(Dataset(spark, data_dir).plays))


FREQUENT_ITEMSETS_SQL = f"""{sql.WITH_MODELS}, total AS (SELECT count(DISTINCT user_id) FROM baskets)
    SELECT *, freq / (FROM total) AS support
    FROM (SELECT item_id AS itemset, 1 AS n_items, count(*) AS freq FROM baskets GROUP BY ALL
          UNION ALL SELECT a || '&' || b, 2, c FROM basket_pairs WHERE a < b)
    WHERE freq >= 0.00001 * (FROM total)"""


def frequent_itemsets_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets of up to four songs with at least 0.2% support."""
    return _format_itemsets(
        itemsets.frequent_itemsets(
            Dataset(spark, data_dir).plays,
            LONG_ITEMSET_MIN_SUPPORT,
            LONG_ITEMSET_MAX_LENGTH,
        )
    )


FREQUENT_ITEMSETS_LONG_SQL = f"""{_WITH_LONG_ITEMSETS}
    SELECT array_to_string(members, '&') AS itemset, CAST(len(members) AS INT) AS n_items, freq, support FROM sets"""


def mine_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine and publish song-to-song rules with support, confidence and lift, excluding holdout users."""
    dataset = Dataset(spark, data_dir)
    training = training_rows_anti(dataset.plays, dataset.panel)
    return publish_rules(Warehouse.fresh(spark), training, min_support, min_confidence)


MINE_ASSOCIATION_RULES_SQL = f"""{sql.WITH_TRIAL}
    SELECT antecedent, consequent, antecedent || ' => ' || consequent AS rule, support, confidence, lift
    FROM ({sql.rules()})"""


def rules_long_antecedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules with two or three songs in the antecedent, for recommendations that use more than one seed."""
    plays = Dataset(spark, data_dir).plays
    return association_rules(
        plays,
        LONG_ITEMSET_MIN_SUPPORT,
        min_length=3,
        max_length=LONG_ITEMSET_MAX_LENGTH,
    )


RULES_LONG_ANTECEDENTS_SQL = f"""{_WITH_LONG_ITEMSETS}
    SELECT array_to_string(a.members, '&') AS antecedent, consequent, s.support, s.freq / a.freq AS confidence,
           (s.freq / a.freq) / b.support AS lift
    FROM (SELECT *, unnest(members) AS consequent FROM sets WHERE len(members) >= 3) s
    JOIN sets a ON a.members = [x FOR x IN s.members IF x <> consequent]
    JOIN sets b ON b.members = [consequent]
    WHERE s.freq >= 0.2 * a.freq"""


def rule_display_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the imported rules as the ``imported_rule_display`` view, with formatted text and typed metrics."""
    rules = read_rules_csv(spark, Dataset(spark, data_dir).rule_files())
    return define_view(format_rules(rules), "imported_rule_display")


RULE_DISPLAY_VIEW_SQL = f"""{sql.WITH_DELIVERIES}
    SELECT antecedent || ' => ' || consequent AS rule, support, confidence, lift FROM imported_rules"""


def audit_imported_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate externally mined rules against the current plays."""
    dataset = Dataset(spark, data_dir)
    return audit_rules(read_rules_csv(spark, dataset.rule_files()), dataset.plays)


AUDIT_IMPORTED_RULES_SQL = f"""{sql.WITH_MODELS},
    claims AS (
        SELECT antecedent, consequent, max(confidence) AS claimed_confidence FROM imported_rules
        WHERE antecedent IS NOT NULL AND consequent IS NOT NULL GROUP BY ALL)
    SELECT claims.*, coalesce(item_users, 0) AS antecedent_users,
           CASE WHEN antecedent = consequent THEN antecedent_users ELSE coalesce(c, 0) END AS both_users,
           both_users / nullif(antecedent_users, 0) AS measured_confidence,
           antecedent_users > 0 AND both_users >= 0.2 * antecedent_users AS holds
    FROM claims LEFT JOIN items ON item_id = antecedent LEFT JOIN basket_pairs ON a = antecedent AND b = consequent"""
