"""The books of a bank-feed service as a chain of persisted stages.

`BookRun` wires the operators into the close flow:

    bank_lines --clean--> clean lines --rules--> categorized
        --second tier--> settled --corrections--> final --post--> journal
        --sum--> trial balance, profit and loss

Each stage is computed at most once per run and written as a Parquet table
under the run's folder, then read back. Later stages and all reports read
the written table: the rule and merchant chains never run twice, lineage is
cut at every stage (a lost executor recomputes one stage, not the flow),
and every report of a run agrees on the same categorized lines.

Stages a job never reads twice are not written: when only the final lines
are wanted, rules, merchants and corrections run in the stage that writes
them. The categorized table is always written before anything filters on
its account (the pending lines), since a filter on the match result would be
pushed below it and repeat the match.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleaning, journal, overrides, reports, review, rules, second_tier
from ledgerline.operators.config import read_chart, read_merchants, read_rule_keywords
from ledgerline.sources import csv_export
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import BookInputs, load_inputs


class BookRun:
    """One run of the books over a folder of input tables.

    The second tier uses the merchant table unless a language-model `client`
    (`client(prompt) -> (status, text)`) is given, in which case pending lines
    are batched, scored with it and settled from its replies. Without
    `use_second_tier`, lines that no rule matches wait for a reviewer.

    Keyword and merchant tables are compiled while they are small and joined
    beyond; `lookup` ("compiled" or "joined") fixes the way.

    The lines come from the bank feed and the corrections table, unless the
    caller gives clean `lines` and `corrections` of its own. Their line_id may
    have any type that can be compared.
    """

    def __init__(self, spark: SparkSession, inputs: BookInputs, store: TableStore, client=None,
                 use_second_tier: bool = True, lines: DataFrame | None = None,
                 corrections: DataFrame | None = None, lookup: str | None = None):
        self.spark = spark
        self.inputs = inputs
        self.store = store
        self.client = client
        self.use_second_tier = use_second_tier
        self.lines = lines
        self.lookup = lookup
        self.corrections = inputs.corrections if corrections is None else corrections

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str, label: str, client=None,
             use_second_tier: bool = True, lookup: str | None = None) -> BookRun:
        """A run over `tables_dir` writing into a fresh folder of the work root."""
        return cls(spark, load_inputs(spark, tables_dir), TableStore.fresh(spark, label), client, use_second_tier,
                   lookup=lookup)

    # configuration -----------------------------------------------------
    @cached_property
    def chart(self):
        return read_chart(self.inputs.chart)

    @cached_property
    def keywords(self):
        return read_rule_keywords(self.inputs.rules, self.lookup)

    @cached_property
    def merchants(self):
        return read_merchants(self.inputs.merchants, self.lookup)

    # cleaning ----------------------------------------------------------
    @cached_property
    def cleaned(self) -> DataFrame:
        """One row per distinct line with typed fields and fault flags (persisted)."""
        df = cleaning.cleaned_distinct_lines(self.inputs.bank_lines, self.inputs.ledgers)
        return self.store.save(df, "cleaned_lines")

    @cached_property
    def clean(self) -> DataFrame:
        """Clean transactions: line_id, ledger_id, date, description, amount.

        A filter over the persisted cleaned table: nothing is recomputed.
        """
        return cleaning.kept_lines(self.cleaned) if self.lines is None else self.lines

    @cached_property
    def quarantine(self) -> DataFrame:
        """Lines cleaning rejects, with the fields that failed."""
        return self.store.save(cleaning.rejected_lines(self.cleaned), "quarantine")

    @cached_property
    def quality(self) -> DataFrame:
        return self.store.save(cleaning.import_quality(self.cleaned), "import_quality")

    def ingest(self) -> DataFrame:
        """Write clean lines, quarantine and quality counts; return the clean lines."""
        clean = self.store.save(self.clean, "clean_lines")
        _ = self.quarantine, self.quality
        return clean

    # categorization ------------------------------------------------------
    @cached_property
    def categorized(self) -> DataFrame:
        df = rules.categorize(self.clean, self.keywords, self.chart)
        return self.store.save(df, "categorized")

    @cached_property
    def pending(self) -> DataFrame:
        return rules.split_pending(self.categorized)[0].select(*cleaning.CLEAN_COLUMNS)

    def _categorized_for_next_stage(self) -> DataFrame:
        """The written categorized table if this run wrote it, else its expression."""
        if "categorized" in self.__dict__:
            return self.categorized
        return rules.categorize(self.clean, self.keywords, self.chart)

    def _resolved_expression(self) -> DataFrame:
        if not self.use_second_tier:
            return self._categorized_for_next_stage()
        if self.client is None:
            return second_tier.resolve_pending(self._categorized_for_next_stage(), self.merchants, self.chart)
        from ledgerline.plans.model_rounds import settle_with_model
        model_store = TableStore(self.spark, self.store.path("model"))
        return settle_with_model(self.categorized, self.pending, self.chart, self.client, model_store)

    @cached_property
    def resolved(self) -> DataFrame:
        """Rule misses settled by the merchant table, or by the model client (persisted)."""
        return self.store.save(self._resolved_expression(), "resolved")

    @cached_property
    def final(self) -> DataFrame:
        """Settled lines with reviewers' winning corrections merged (persisted)."""
        settled = self.resolved if "resolved" in self.__dict__ else self._resolved_expression()
        df = overrides.apply_overrides(settled, self.corrections, self.chart)
        return self.store.save(df, "final")

    @cached_property
    def rejected_corrections(self) -> DataFrame:
        df = overrides.invalid_corrections(self.inputs.corrections, self.chart, self.inputs.bank_lines)
        return self.store.save(df, "rejected_corrections")

    # journal and reports -------------------------------------------------
    @cached_property
    def journal(self) -> DataFrame:
        return self.store.save(journal.post_journal(self.final), "journal")

    @cached_property
    def journal_sums(self) -> DataFrame:
        """The journal summed per account (persisted), for runs that report on it more than once."""
        return self.store.save(journal.account_sums(self.journal), "journal_sums")

    @cached_property
    def final_sums(self) -> DataFrame:
        """The final lines summed per account (persisted), for runs that report on them more than once."""
        return self.store.save(reports.account_amounts(self.final), "final_sums")

    @cached_property
    def trial_balance(self) -> DataFrame:
        posted = self.journal_sums if "journal_sums" in self.__dict__ else self.journal
        return self.store.save(journal.trial_balance(posted), "trial_balance")

    def _profit_and_loss_rows(self) -> DataFrame:
        """The written sums of the final lines if this run wrote them, else the lines."""
        return self.final_sums if "final_sums" in self.__dict__ else self.final

    @cached_property
    def pnl_lines(self) -> DataFrame:
        return self.store.save(reports.pnl_by_account(self._profit_and_loss_rows()), "pnl_lines")

    @cached_property
    def pnl_totals(self) -> DataFrame:
        return self.store.save(reports.pnl_totals(self._profit_and_loss_rows()), "pnl_totals")

    @cached_property
    def review_list(self) -> DataFrame:
        return self.store.save(review.review_queue(review.flag_for_review(self.final)), "review_list")

    @cached_property
    def export_path(self) -> str:
        """The folder of the six-column CSV export, written on first use."""
        path = self.store.path("export_csv")
        csv_export.write_export(self.final, path)
        return path

    def write_all(self) -> None:
        """Write the journal and every report, review list and export of the final lines."""
        _ = self.trial_balance, self.pnl_lines, self.pnl_totals, self.review_list, self.export_path

    def rules_only_journal(self) -> DataFrame:
        """Journal of the rule hits alone; pending lines post nothing."""
        return journal.post_journal(self.categorized)

    def second_tier_journal(self) -> DataFrame:
        """Journal after the merchant second tier, before corrections."""
        return journal.post_journal(self.resolved)
