"""Exporting categorized lines as a UTF-8 CSV folder, and reading it back.

Spark writes one part file per task, each with its own header row. Quotes
are escaped by doubling them, fields holding the delimiter, a quote or a
line break are quoted, and leading and trailing spaces are kept (Spark trims
them by default when writing). Reading back uses multi-line mode so quoted
line breaks stay inside their field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_COLUMNS = ["Date", "Description", "Amount", "Account", "Confidence", "CategorizedBy"]
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def export_rows(final: DataFrame) -> DataFrame:
    """The six export columns: ISO date, verbatim description, amount with four places."""
    return final.select(
        F.date_format("date", "yyyy-MM-dd").alias("Date"),
        F.col("description").alias("Description"),
        F.col("amount").cast("decimal(20,4)").cast("string").alias("Amount"),
        F.col("account").alias("Account"),
        F.col("confidence").alias("Confidence"),
        F.col("categorized_by").alias("CategorizedBy"),
    )


def write_export(final: DataFrame, path: str) -> None:
    (export_rows(final).write.options(**_CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .mode("errorifexists").csv(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    return (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .schema(schema).csv(path))
