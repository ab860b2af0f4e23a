"""Column functions: tokens, numbers, dates, text, money, strict JSON replies."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    dollar_text, is_missing_token, known_text, normalize_description, parse_number, plain_amount_text,
)
from ledgerline.functions import replies
from ledgerline.functions.dates import parse_date_columns


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


NUMBER_CASES = [
    ("+5", Decimal("5")), ("1e3", Decimal("1000")), ("12.5", Decimal("12.5")), (" 12.50 ", Decimal("12.5")),
    ("-18.75", Decimal("-18.75")), (".5", Decimal("0.5")), ("5.", Decimal("5")), ("1.5E-2", Decimal("0.015")),
    ("12.34565", Decimal("12.3457")), ("-0.00005", Decimal("-0.0001")), ("0.00", Decimal("0")),
    ("1,200.00", None), ("$5", None), ("(5)", None), ("", None), ("   ", None), ("NaN", None),
    ("N/A", None), ("-", None), ("1e", None), ("12.5.1", None), (None, None), ("٣", None),
]


def test_parse_number(spark):
    df = _one_col(spark, [c[0] for c in NUMBER_CASES]).select("i", parse_number(F.col("v")).alias("n"))
    got = {r["i"]: r["n"] for r in df.collect()}
    for i, (_, want) in enumerate(NUMBER_CASES):
        assert (got[i] is None and want is None) or got[i] == want, NUMBER_CASES[i]


DAY_FIRST = [
    ("2024-01-02", dt.date(2024, 1, 2), "yyyy-M-d"), ("2024/1/5", dt.date(2024, 1, 5), "yyyy/M/d"),
    ("03/04/2024", dt.date(2024, 4, 3), "d/M/yyyy"), ("3-4-2024", dt.date(2024, 4, 3), "d-M-yyyy"),
    ("03.04.2024", dt.date(2024, 4, 3), "d.M.yyyy"), ("5 Jan 2024", dt.date(2024, 1, 5), "d MMM yyyy"),
    ("5 JAN 2024", dt.date(2024, 1, 5), "d MMM yyyy"), ("3/4/24", dt.date(2024, 4, 3), "d/M/yy"),
    ("2024-01-02 10:00:00", dt.date(2024, 1, 2), "yyyy-M-d H:mm:ss"),
    ("1/2/2024 13:45", dt.date(2024, 2, 1), "d/M/yyyy H:mm"),
    ("31/02/2024", None, None), ("04/13/2024", None, None), ("2024-01-02 25:00:00", None, None),
    ("20245-01-02", None, None), ("2024-01-02x", None, None), ("NA", None, None), ("", None, None),
    ("tomorrow", None, None), (None, None, None), ("5 Janu 2024", None, None),
]
MONTH_FIRST = [
    ("04/13/2024", dt.date(2024, 4, 13), "M/d/yyyy"), ("4/13/24", dt.date(2024, 4, 13), "M/d/yy"),
    ("2024-04-13", dt.date(2024, 4, 13), "yyyy-M-d"), ("2024-4-13 1:02:03", dt.date(2024, 4, 13), "yyyy-M-d H:mm:ss"),
    ("13/04/2024", None, None), ("13.04.2024", None, None),
]


@pytest.mark.parametrize("order,cases", [("day-first", DAY_FIRST), ("month-first", MONTH_FIRST), (None, DAY_FIRST)])
def test_parse_dates_by_order(spark, order, cases):
    df = spark.createDataFrame([(i, c[0], order) for i, c in enumerate(cases)], "i int, t string, o string")
    out = parse_date_columns(df, known_text(F.col("t")), F.col("o")).collect()
    got = {r["i"]: (r["date"], r["date_fmt"]) for r in out}
    for i, (_, date, fmt) in enumerate(cases):
        assert got[i] == (date, fmt), cases[i]


def test_missing_tokens_are_whole_field_matches(spark):
    values = ["NA", "N/A", "n/a", "<NA>", "#N/A N/A", "null", "None", "-nan", "1.#QNAN", "", " NA", "na", "Nan", None]
    df = _one_col(spark, values).select("i", is_missing_token(F.col("v")).alias("m"), known_text(F.col("v")).alias("k"))
    got = {r["i"]: (r["m"], r["k"]) for r in df.collect()}
    for i, v in enumerate(values):
        missing = v in {"NA", "N/A", "n/a", "<NA>", "#N/A N/A", "null", "None", "-nan", "1.#QNAN", ""}
        assert got[i] == ((None, None) if v is None else (missing, None if missing else v)), v


def test_normalize_description(spark):
    # Made-up memo texts with tabs, a newline, non-breaking and ideographic spaces.
    values = ["  Coffee\tshop  #1 \n", "straße", "Ｃafé　bar", "a  b", None]
    df = _one_col(spark, values).select("i", normalize_description(F.col("v")).alias("n"))
    got = {r["i"]: r["n"] for r in df.collect()}
    assert [got[i] for i in range(len(values))] == [" ".join(v.upper().split()) if v else None for v in values]


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal("1234.5"),), (Decimal("-1234.5"),), (Decimal("0"),), (Decimal("0.005"),),
                                (Decimal("1234567.891"),)], "x decimal(28,4)")
    got = [r[0] for r in df.select(dollar_text(F.col("x"))).collect()]
    assert got == ["$1,234.50", "$-1,234.50", "$0.00", "$0.00", "$1,234,567.89"]


def test_plain_amount_text(spark):
    df = spark.createDataFrame([(Decimal("-18.75"),), (Decimal("2500"),), (Decimal("0"),), (Decimal("0.0001"),)],
                               "x decimal(20,4)")
    assert [r[0] for r in df.select(plain_amount_text(F.col("x"))).collect()] == ["-18.75", "2500.0", "0.0", "0.0001"]


# Model replies, made up for the test: code fences, prose, refusals, odd shapes.
REPLIES = [
    '{"results": [{"description_index": 1, "account": "Rent", "confidence": "high"}]}',
    ' {"results": []} ', "{}", "[]", '{"results": null}', '{"results": [1, {"a": 2}]}',
    '```json\n{"results": []}\n```', '{"results": []}\n\nHope this helps!', "Sorry, I cannot help with that.",
    "{'results': []}", '{"results": []} {"results": []}', '{"results": []}]', "", None, "NaN",
    '{"results": [{"description_index": "1", "account": 5}, {"description_index": 2.0, "account": "Rent"},'
    ' {"description_index": 2.5}, {"description_index": 1e0, "confidence": null}, ["x"]]}',
    '{"results": [{"description_index": 1, "account": "Rent"}], "extra": {"nested": [1, 2, {"k": "v"}]}}',
    '{"results": {"description_index": 1}}', '{"a": 1,}',
]


def _strict(text):
    def reject(name):
        raise ValueError(name)
    try:
        return True, json.loads(text, parse_constant=reject)
    except (TypeError, ValueError):
        return False, None


def _int_index(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return int(v) if float(v).is_integer() else None


def test_reply_reading_matches_python_json(spark):
    df = _one_col(spark, REPLIES)
    v = replies.reply_value(F.col("v"))
    out = df.select("i", v.isNotNull().alias("strict"), replies.is_object(v).alias("obj"),
                    replies.has_usable_shape(v).alias("usable"),
                    F.transform(replies.results_of(v), lambda e: F.struct(
                        replies.integer_field(e, "$.description_index").alias("idx"),
                        replies.string_field(e, "$.account").alias("account"),
                        replies.string_field(e, "$.confidence").alias("confidence"))).alias("elems"))
    got = {r["i"]: r for r in out.collect()}
    for i, text in enumerate(REPLIES):
        ok, value = _strict(text)
        is_obj = ok and isinstance(value, dict)
        results = value.get("results") if is_obj else None
        usable = is_obj and ("results" not in value or (isinstance(results, list)
                                                        and all(isinstance(e, dict) for e in results)))
        row = got[i]
        assert (row["strict"], row["obj"], row["usable"]) == (ok, is_obj, usable), text
        if is_obj and isinstance(results, list):
            want = [((_int_index(e.get("description_index")),
                      e.get("account") if isinstance(e.get("account"), str) else None,
                      e.get("confidence") if isinstance(e.get("confidence"), str) else None)
                     if isinstance(e, dict) else (None, None, None)) for e in results]
            assert [tuple(x) for x in row["elems"]] == want, text


def test_utc_date_ignores_the_session_time_zone(spark):
    from ledgerline.functions.dates import utc_date
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        rows = spark.sql("select timestamp_seconds(86399) t union all select timestamp_seconds(86400) union all "
                         "select timestamp_seconds(-1)").select(utc_date("t").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(row[0] for row in rows) == ["1969-12-31", "1970-01-01", "1970-01-02"]
