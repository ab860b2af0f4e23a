"""First tier: ordered keyword rules, then sign correction.

The rules are compiled into one CASE WHEN chain over the upper-cased
description, ordered by (priority, keyword position): the first branch that
hits is the lowest-priority rule with an occurring keyword, and within it the
first listed keyword that occurs. The chain runs inside whole-stage codegen
with no shuffle and no join; CASE WHEN stops at the first hit. Rule tables
with more keywords than `keyword_index.CHAIN_LIMIT` use an Aho-Corasick
automaton instead, and tables too large to compile are joined (see
`keyword_join`), with the same first-match result.

The match result is built once as a struct. Filtering on it directly would
let the optimizer push the filter below the projection and evaluate the
chain twice, so callers persist the categorized lines before filtering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.constants import (
    BY_RULES, EXPENSE, HIGH, LOW, OTHER_EXPENSE, OTHER_INCOME, REVENUE, UNCATEGORIZED,
)
from ledgerline.operators import keyword_index, keyword_join
from ledgerline.operators.config import Chart, Keyword, keyword_frame

CATEGORIZED_COLUMNS = [
    "line_id", "ledger_id", "date", "description", "amount",
    "account", "account_type", "confidence", "matched_keyword", "categorized_by",
]


MATCH_FIELDS = ("account string, account_type string, confidence string, matched_keyword string, "
                "rule_priority int, keyword_position int")


def _miss() -> Column:
    return F.struct(
        F.lit(UNCATEGORIZED).alias("account"),
        F.lit(None).cast("string").alias("account_type"),
        F.lit(LOW).alias("confidence"),
        F.lit(None).cast("string").alias("matched_keyword"),
        F.lit(None).cast("int").alias("rule_priority"),
        F.lit(None).cast("int").alias("keyword_position"),
    )


def rule_match(upper_text: Column, keywords: list[Keyword]) -> Column:
    """struct(account, account_type, confidence, matched_keyword, rule_priority, keyword_position).

    `upper_text` is the upper-cased (full Unicode) description, computed
    once by the caller; keywords are upper-cased too, so case never matters.
    A null description, or no occurring keyword, gives the Uncategorized miss.
    """
    if len(keywords) > keyword_index.CHAIN_LIMIT:
        entries = [(k.account, k.account_type, HIGH, k.keyword_upper, k.priority, k.position) for k in keywords]
        return F.coalesce(keyword_index.first_hit(upper_text, [k.keyword_upper for k in keywords], entries, MATCH_FIELDS),
                          _miss())
    hits = [F.struct(
        F.lit(k.account).alias("account"),
        F.lit(k.account_type).cast("string").alias("account_type"),
        F.lit(HIGH).alias("confidence"),
        F.lit(k.keyword_upper).alias("matched_keyword"),
        F.lit(k.priority).cast("int").alias("rule_priority"),
        F.lit(k.position).cast("int").alias("keyword_position"),
    ) for k in keywords]
    if not keywords:
        return _miss()
    return keyword_index.first_of_few(upper_text, [k.keyword_upper for k in keywords], hits, _miss())


def _rule_entries(keywords: DataFrame) -> DataFrame:
    """Rule keywords in the columns that the lookup by join takes."""
    return keywords.select(
        F.col("keyword_upper").alias("keyword"), F.struct("priority", "position").alias("place"),
        F.struct("account", "account_type", F.lit(HIGH).alias("confidence"), F.col("keyword_upper").alias("matched_keyword"),
                 F.col("priority").cast("int").alias("rule_priority"),
                 F.col("position").cast("int").alias("keyword_position")).alias("entry"))


def match_rules(clean: DataFrame, keywords: list[Keyword] | DataFrame) -> DataFrame:
    """Clean lines with their first-match rule fields, before any sign check."""
    upper = clean.withColumn("_upper", F.upper(F.col("description")))
    if isinstance(keywords, DataFrame):
        found = keyword_join.with_first_keyword(upper, "_upper", _rule_entries(keywords), "_hit")
        return found.withColumn("_m", F.coalesce("_hit", _miss())).select(*clean.columns, "_m.*")
    return upper.withColumn("_m", rule_match(F.col("_upper"), keywords)).select(*clean.columns, "_m.*")


def sign_corrected(account: Column, amount: Column, chart: Chart) -> tuple[Column, Column]:
    """(is_wrong_sign, corrected account) for accounts whose chart type contradicts the sign.

    A revenue chart account with money out becomes Other Expense; an expense
    chart account with money in or zero becomes Other Income. Other
    accounts, and null amounts, are never moved.
    """
    to_expense = account.isin(*chart.revenue) & (amount < 0) if chart.revenue else F.lit(False)
    to_income = account.isin(*chart.expense) & (amount >= 0) if chart.expense else F.lit(False)
    to_expense = F.coalesce(to_expense, F.lit(False))
    to_income = F.coalesce(to_income, F.lit(False))
    moved = F.when(to_expense, F.lit(OTHER_EXPENSE)).when(to_income, F.lit(OTHER_INCOME))
    return to_expense | to_income, moved


def correct_rule_signs(matched: DataFrame, chart: Chart) -> DataFrame:
    """Apply the sign check to rule hits: moved hits take the default account and 'low'.

    Keeps the matched keyword and the provenance; keeps `rule_account` with
    the rule's own account for auditing.
    """
    wrong, moved = sign_corrected(F.col("account"), F.col("amount"), chart)
    return matched.withColumn("_wrong", wrong).withColumns({
        "rule_account": F.col("account"),
        "sign_corrected": F.col("_wrong"),
        "account": F.when(F.col("_wrong"), moved).otherwise(F.col("account")),
        "account_type": F.when(F.col("_wrong"), F.when(moved == OTHER_EXPENSE, F.lit(EXPENSE))
                                                 .otherwise(F.lit(REVENUE)))
                         .otherwise(F.col("account_type")),
        "confidence": F.when(F.col("_wrong"), F.lit(LOW)).otherwise(F.col("confidence")),
    }).drop("_wrong")


def categorize(clean: DataFrame, keywords: list[Keyword] | DataFrame, chart: Chart,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Rules then sign correction; every row is labelled 'Rules'.

    Besides the categorized columns, keeps rule_priority, keyword_position,
    rule_account and sign_corrected for the rule audits, and any `carry`
    columns of the input.
    """
    out = correct_rule_signs(match_rules(clean, keywords), chart)
    return out.withColumn("categorized_by", F.lit(BY_RULES)).select(
        *CATEGORIZED_COLUMNS, "rule_priority", "keyword_position", "rule_account", "sign_corrected", *carry)


def split_pending(categorized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pending, settled): lines still Uncategorized go to the second tier."""
    pending = categorized.filter(F.col("account") == UNCATEGORIZED)
    settled = categorized.filter(F.col("account") != UNCATEGORIZED)
    return pending, settled


def default_by_sign(amount: Column) -> tuple[Column, Column]:
    """(account, account_type): Other Income for money in or zero, else Other Expense."""
    income = amount >= 0
    return (F.when(income, F.lit(OTHER_INCOME)).otherwise(F.lit(OTHER_EXPENSE)),
            F.when(income, F.lit(REVENUE)).otherwise(F.lit(EXPENSE)))


def sign_defaults(pending: DataFrame, confidence: str = LOW) -> DataFrame:
    """Each pending line with the default account of its sign and a fixed confidence."""
    account, account_type = default_by_sign(F.col("amount"))
    return pending.select("line_id", "amount", account.alias("account"),
                          account_type.alias("account_type"), F.lit(confidence).alias("confidence"))


def rule_hit_counts(categorized: DataFrame, keywords: list[Keyword] | DataFrame) -> DataFrame:
    """Per rule keyword: lines it categorized and how many sign correction moved.

    Keywords that never win still appear, with zero counts.
    """
    all_keywords = keyword_frame(keywords, categorized.sparkSession).select("priority", "position", "keyword")
    hits = (categorized.filter(F.col("rule_priority").isNotNull())
            .groupBy(F.col("rule_priority").alias("priority"), F.col("keyword_position").alias("position"))
            .agg(F.count(F.lit(1)).alias("hits"), F.count_if(F.col("sign_corrected")).alias("sign_corrected")))
    return (all_keywords.join(hits, ["priority", "position"], "left")
            .select("priority", "position", "keyword",
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                    F.coalesce("sign_corrected", F.lit(0)).cast("bigint").alias("sign_corrected")))


def shadowed_keywords(keywords: list[Keyword] | DataFrame, spark) -> DataFrame:
    """Keywords that can never be reported because an earlier keyword occurs inside them.

    Earlier means a lower priority, or an earlier position in the same rule.
    Every substring of a keyword is listed and joined on equality with the
    keywords, so containment is found by an equi-join, not by pairing every
    keyword with every other.
    """
    kw = keyword_frame(keywords, spark).select("priority", "position", "keyword", F.col("keyword_upper").alias("ku"))
    substrings = F.expr(
        "array_union(array(''), CASE WHEN length(ku) > 0 THEN flatten(transform(sequence(1, length(ku)), "
        "i -> transform(sequence(1, length(ku) - i + 1), n -> substring(ku, i, n)))) ELSE array() END)")
    a = kw.withColumn("part", F.explode(substrings)).alias("a")
    b = kw.alias("b")
    earlier = (F.col("b.priority") < F.col("a.priority")) | (
        (F.col("b.priority") == F.col("a.priority")) & (F.col("b.position") < F.col("a.position")))
    pairs = a.join(b, (F.col("a.part") == F.col("b.ku")) & earlier)
    return (pairs.groupBy(F.col("a.priority").alias("priority"), F.col("a.position").alias("position"),
                          F.col("a.keyword").alias("keyword"))
            .agg(F.min(F.struct(F.col("b.priority"), F.col("b.position"), F.col("b.keyword"))).alias("s"))
            .select("priority", "position", "keyword",
                    F.col("s.priority").alias("shadowed_by_priority"),
                    F.col("s.position").alias("shadowed_by_position"),
                    F.col("s.keyword").alias("shadowed_by")))
