"""Landed export files: delimiter sniffing, record splitting, mapping, loading, CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.sources import csv_export
from ledgerline.sources.store import TableStore

ROLES = [("Date", "date"), ("Transaction Date", "date"), ("Description", "description"), ("Details", "description"),
         ("Amount", "amount"), ("Debit", "debit"), ("Money Out", "debit"), ("Credit", "credit"),
         ("Money In", "credit"), ("Balance", "ignore")]

# Made-up export files.
FILES = {
    1: b"Date,Description,Amount\n01/02/2024,Coffee,-4.50\n02/02/2024,\"Smith, J\",100\n",
    2: b"Details\tTransaction Date\tAmount\r\nRent\t3/2/2024\t-900\r\n",
    3: b"date;description;money out;money in;balance\n5.2.2024;Fuel;12,5;;100\n6.2.2024;Refund;;7;107\n",
    4: b"Date|Description|Debit|Credit\n7/2/2024|\"He said \"\"hi\"\"\"|3|\n8/2/2024|\"two\nlines\"||2\n",
    5: b"",
    6: b"Date,Description,Amount\n",
    7: b"just one field\nand another\n",
    8: b"Posted,Memo,Whatever\n1/1/2024,x,1\n",
}


@pytest.fixture(scope="module")
def export_files(spark):
    rows = [(fid, 100, f"landing/{fid}.csv", dt.datetime(2024, 3, 1), content) for fid, content in FILES.items()]
    return spark.createDataFrame(rows, "file_id bigint, ledger_id bigint, path string, received_at timestamp, "
                                       "content binary")


@pytest.fixture(scope="module")
def roles(spark):
    return spark.createDataFrame(ROLES, "header string, role string")


@pytest.fixture(scope="module")
def ledgers(spark):
    return spark.createDataFrame([(100, "day-first")], "ledger_id bigint, date_order string")


def _random_file(seed: int, delimiter: str) -> bytes:
    """Made-up text in which quotes open, close and stand anywhere."""
    rng = random.Random(seed)
    return "".join(rng.choice(['"', '""', "\n", "\r\n", "\r", delimiter, " ", "é", "xy", f'{delimiter}"', f'"{delimiter}', '"\n'])
                   for _ in range(rng.randint(1, 120))).encode()


def test_export_round_trip(spark, scratch_dir):
    # Made-up descriptions with delimiters, quotes, a newline, padding and non-Latin text.
    rows = [(1, 1, dt.date(2024, 1, 2), 'Cafe, "Bistro"\nline two', Decimal("-12.5"), "Meals", "high", "x", "Rules"),
            (2, 1, dt.date(2024, 1, 3), "  padded  ", Decimal("0"), "Other Income", "low", None, "AI"),
            (3, 1, dt.date(2024, 1, 4), "商店 支払い", Decimal("2500"), "Sales Revenue", "manual", None, "Manual")]
    final = spark.createDataFrame(rows, "line_id bigint, ledger_id bigint, date date, description string, "
                                        "amount decimal(20,4), account string, confidence string, "
                                        "matched_keyword string, categorized_by string")
    path = f"{scratch_dir}/export"
    csv_export.write_export(final, path)
    back = sorted(tuple(r) for r in csv_export.read_export(spark, path).collect())
    assert back == sorted([("2024-01-02", 'Cafe, "Bistro"\nline two', "-12.5000", "Meals", "high", "Rules"),
                           ("2024-01-03", "  padded  ", "0.0000", "Other Income", "low", "AI"),
                           ("2024-01-04", "商店 支払い", "2500.0000", "Sales Revenue", "manual", "Manual")])


def test_landing_jobs_on_tables(spark, small_dir):
    profiles = jobs.detect_delimiters_job(spark, small_dir)
    files = spark.read.parquet(f"{small_dir}/export_files.parquet")
    assert profiles.count() == files.count()
    loaded = jobs.load_landing_files_job(spark, small_dir)
    assert loaded.filter(F.col("date").isNull() | F.col("amount").isNull()).count() == 0
    assert loaded.select("file_id", "record_no").distinct().count() == loaded.count()


def test_close_landing_files_balances_against_loaded_rows(spark, small_dir):
    from ledgerline.functions.money import round_cents
    tb = jobs.close_landing_files_job(spark, small_dir).cache()
    per_ledger = {r[0]: (r[1], r[2]) for r in tb.groupBy("ledger_id").agg(F.sum("debit"), F.sum("credit")).collect()}
    assert per_ledger and all(d == c for d, c in per_ledger.values())
    loaded = jobs.load_landing_files_job(spark, small_dir)
    sums = {r[0]: r[1] for r in loaded.groupBy("ledger_id").agg(round_cents(F.sum("amount"))).collect()}
    bank = {r["ledger_id"]: r["balance"] for r in tb.filter(F.col("account") == "Bank").collect()}
    assert bank == {k: v for k, v in sums.items() if k in bank} and set(bank) == set(sums)


class _CutShort(TableStore):
    """A store whose process dies just before it records the loaded files."""

    def append(self, df, name):
        if name == "loaded_files":
            raise KeyboardInterrupt
        super().append(df, name)


def test_jobs_called_twice_on_a_folder_return_the_same_table(spark, small_dir, scratch_dir):
    for job in (jobs.ingest_bank_lines, jobs.load_landing_files_job, jobs.stream_import_quality_job):
        folder = f"{scratch_dir}/{job.__name__}"
        first, again = (sorted(map(str, job(spark, small_dir, folder).collect())) for _ in range(2))
        assert first and first == again


def test_landed_rows_go_through_the_full_books(spark, small_dir):
    from ledgerline.constants import BY_MANUAL, UNCATEGORIZED
    rows = jobs.load_landing_files_job(spark, small_dir).cache()
    one = rows.orderBy("file_id", "record_no").first()
    corrections = spark.createDataFrame(  # made up for the test: the later valid one wins
        [(one["file_id"], one["record_no"], 1, "Bank", "a", 1), (one["file_id"], one["record_no"], 2, "bank", "a", 2)],
        "file_id long, record_no int, correction_id long, new_account string, reviewer string, made_at int")
    booked = jobs.book_landed_rows(spark, small_dir, rows, corrections).cache()
    same = ["file_id", "record_no", "ledger_id", "date", "description", "amount"]
    assert booked.select(same).exceptAll(rows.select(same)).isEmpty() and booked.count() == rows.count()
    assert booked.where(F.col("account") == UNCATEGORIZED).isEmpty()
    changed = booked.where(F.col("categorized_by") == BY_MANUAL).collect()
    assert [(r["file_id"], r["record_no"], r["account"], r["review_status"]) for r in changed] == [
        (one["file_id"], one["record_no"], "Bank", "ok")]
