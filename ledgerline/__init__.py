"""ledgerline: bank feeds to categorized books, as Spark DataFrame jobs.

The package turns raw bank export lines into clean typed transactions,
assigns each one an account (ordered keyword rules, then a second tier
driven by a merchant table or a language model's logged replies, then
reviewers' corrections), posts a double-entry journal and reports trial
balances, profit-and-loss statements and data-quality figures.

Layout:
  functions/  column expressions (tokens, numbers, dates, text, money, JSON)
  sources/    table loading, landed export files, CSV export
  operators/  DataFrame -> DataFrame steps (cleaning, rules, second tier,
              overrides, journal, reports, audits, model log, review)
  plans/      composed flows that persist their stages as tables
  streaming/  Structured Streaming versions of the incremental flows
  jobs.py     one function per named query, taking (spark, tables_dir)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
