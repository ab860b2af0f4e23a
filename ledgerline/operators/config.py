"""Reading the configuration tables: the chart, the keyword rules and the merchant table.

They usually hold a few dozen rows. Such tables are read on the driver and
compiled into a column expression (or, for long keyword lists, an automaton
shipped with the function). Keyword and merchant tables of more than
`MOST_COMPILED` rows stay tables and are joined with the lines instead (see
`keyword_join`), with the same result. Callers may choose the way with `lookup`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.constants import ASSET, EXPENSE, REVENUE

MOST_COMPILED = 200_000
COMPILED, JOINED = "compiled", "joined"


def _compiled_rows(table: DataFrame, lookup: str | None) -> list | None:
    """The table's rows, or None if it is to be joined: when asked for, or when it has too many rows."""
    if lookup not in (None, COMPILED, JOINED):
        raise ValueError(f"lookup must be {COMPILED!r} or {JOINED!r}, not {lookup!r}")
    rows = [] if lookup == JOINED else table.limit(MOST_COMPILED + 1).collect()
    if lookup == COMPILED and len(rows) > MOST_COMPILED:
        raise ValueError(f"more than {MOST_COMPILED} rows can't be compiled; use lookup={JOINED!r}")
    return None if lookup == JOINED or len(rows) > MOST_COMPILED else rows


@dataclass(frozen=True)
class Chart:
    """Account names of the chart, by type."""

    revenue: tuple[str, ...]
    expense: tuple[str, ...]
    asset: tuple[str, ...]
    accounts: tuple[tuple[str, str, int], ...]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(a for a, _, _ in self.accounts)


def read_chart(chart: DataFrame) -> Chart:
    rows = _compiled_rows(chart.select("account", "account_type", "position"), COMPILED)
    rows = sorted(rows, key=lambda r: (r["position"], r["account"]))
    by_type = {REVENUE: [], EXPENSE: [], ASSET: []}
    for r in rows:
        by_type.setdefault(r["account_type"], []).append(r["account"])
    return Chart(tuple(by_type[REVENUE]), tuple(by_type[EXPENSE]), tuple(by_type[ASSET]),
                 tuple((r["account"], r["account_type"], r["position"]) for r in rows))


@dataclass(frozen=True)
class Keyword:
    priority: int
    position: int
    keyword: str
    keyword_upper: str
    account: str
    account_type: str | None


def rule_keyword_table(rules: DataFrame) -> DataFrame:
    """One row per rule keyword, in the columns of `Keyword`.

    Keywords are upper-cased by Spark, the same function that upper-cases
    the descriptions they are compared with.
    """
    flat = rules.select(
        "priority", F.posexplode("keywords").alias("pos", "keyword"), "account", "account_type"
    ).filter(F.col("keyword").isNotNull())
    return flat.select("priority", (F.col("pos") + 1).alias("position"), "keyword",
                       F.upper("keyword").alias("keyword_upper"), "account", "account_type")


def read_rule_keywords(rules: DataFrame, lookup: str | None = None) -> list[Keyword] | DataFrame:
    """Rule keywords in matching order, by priority, then position in the rule; or their table, to be joined."""
    table = rule_keyword_table(rules)
    rows = _compiled_rows(table, lookup)
    if rows is None:
        return table
    return sorted((Keyword(r["priority"], r["position"], r["keyword"], r["keyword_upper"],
                           r["account"], r["account_type"]) for r in rows),
                  key=lambda k: (k.priority, k.position))


def keyword_frame(keywords: list[Keyword] | DataFrame, spark: SparkSession) -> DataFrame:
    """Rule keywords as a table, whichever way they were read."""
    if isinstance(keywords, DataFrame):
        return keywords
    return spark.createDataFrame(
        [(k.priority, k.position, k.keyword, k.keyword_upper, k.account, k.account_type) for k in keywords],
        "priority int, position int, keyword string, keyword_upper string, account string, account_type string")


@dataclass(frozen=True)
class Merchant:
    priority: int
    keyword: str
    keyword_upper: str
    account: str


def read_merchants(merchants: DataFrame, lookup: str | None = None) -> list[Merchant] | DataFrame:
    """Merchant entries in matching order (lowest priority first), or their table, to be joined."""
    table = merchants.filter(F.col("keyword").isNotNull()).select(
        "priority", "keyword", F.upper("keyword").alias("keyword_upper"), "account")
    rows = _compiled_rows(table, lookup)
    if rows is None:
        return table
    return sorted((Merchant(r["priority"], r["keyword"], r["keyword_upper"], r["account"]) for r in rows),
                  key=lambda m: m.priority)


def merchant_frame(merchants: list[Merchant] | DataFrame, spark: SparkSession) -> DataFrame:
    """Merchant entries as a table, whichever way they were read."""
    if isinstance(merchants, DataFrame):
        return merchants
    return spark.createDataFrame([(m.priority, m.keyword, m.keyword_upper, m.account) for m in merchants],
                                 "priority int, keyword string, keyword_upper string, account string")
