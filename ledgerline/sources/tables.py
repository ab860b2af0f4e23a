"""Reading the books' input tables from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "bank_lines", "ledgers", "export_files", "corrections", "model_calls",
    "chart_accounts", "keyword_rules", "merchant_map", "column_roles",
    "account_lines", "opening_balances", "hand_entries", "recoded_files", "balance_accounts",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table, stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class BookInputs:
    """Lazily read input tables of one book-keeping service.

    Most tables grow with the business; chart_accounts, keyword_rules,
    merchant_map, column_roles and balance_accounts are small configuration
    tables.
    """

    spark: SparkSession
    base_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def bank_lines(self) -> DataFrame:
        return self._read("bank_lines")

    @cached_property
    def ledgers(self) -> DataFrame:
        return self._read("ledgers")

    @cached_property
    def export_files(self) -> DataFrame:
        return self._read("export_files")

    @cached_property
    def corrections(self) -> DataFrame:
        return self._read("corrections")

    @cached_property
    def model_calls(self) -> DataFrame:
        return self._read("model_calls")

    @cached_property
    def chart(self) -> DataFrame:
        return self._read("chart_accounts")

    @cached_property
    def rules(self) -> DataFrame:
        return self._read("keyword_rules")

    @cached_property
    def merchants(self) -> DataFrame:
        return self._read("merchant_map")

    @cached_property
    def column_roles(self) -> DataFrame:
        return self._read("column_roles")

    @cached_property
    def account_lines(self) -> DataFrame:
        return self._read("account_lines")

    @cached_property
    def opening_balances(self) -> DataFrame:
        return self._read("opening_balances")

    @cached_property
    def hand_entries(self) -> DataFrame:
        return self._read("hand_entries")

    @cached_property
    def recoded_files(self) -> DataFrame:
        return self._read("recoded_files")

    @cached_property
    def balance_accounts(self) -> DataFrame:
        return self._read("balance_accounts")


def load_inputs(spark: SparkSession, base_dir: str) -> BookInputs:
    return BookInputs(spark, base_dir)
