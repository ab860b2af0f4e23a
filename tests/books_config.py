"""A small default configuration and sample feed for golden-case tests.

The chart, rules and merchant table below are a typical starter
configuration for a small business's books; the sample feed is 25 invented
transactions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Chart of accounts: (account, type, display position).
CHART = [
    ("Sales Revenue", "REVENUE", 1), ("Service Income", "REVENUE", 2), ("Other Income", "REVENUE", 3),
    ("Travel", "EXPENSE", 4), ("Meals & Entertainment", "EXPENSE", 5), ("Office Supplies", "EXPENSE", 6),
    ("Rent", "EXPENSE", 7), ("Utilities", "EXPENSE", 8), ("Wages", "EXPENSE", 9), ("Bank Fees", "EXPENSE", 10),
    ("Software & Subscriptions", "EXPENSE", 11), ("Marketing", "EXPENSE", 12), ("Professional Fees", "EXPENSE", 13),
    ("Other Expense", "EXPENSE", 14), ("Bank", "ASSET", 15),
]

# Keyword rules: (priority, keywords in order, account, type).
RULES = [
    (1, ["STRIPE", "PAYPAL", "PAYOUT"], "Other Income", "REVENUE"),
    (2, ["CLIENT PAYMENT"], "Service Income", "REVENUE"),
    (3, ["INVOICE"], "Service Income", "REVENUE"),
    (4, ["SALE", "PRODUCT SALE"], "Sales Revenue", "REVENUE"),
    (5, ["TRANSFER", "CREDIT", "REFUND"], "Other Income", "REVENUE"),
    (6, ["DELOITTE", "KPMG", "PRICEWATERHOUSE", "AUDITOR", "ACCOUNTANT"], "Professional Fees", "EXPENSE"),
    (7, ["GOOGLE ADS", "FACEBOOK ADS", "ADVERTISING", "PPC"], "Marketing", "EXPENSE"),
    (8, ["MARKETING"], "Marketing", "EXPENSE"),
    (9, ["ADOBE", "MICROSOFT", "APPLE", "AWS"], "Software & Subscriptions", "EXPENSE"),
    (10, ["SOFTWARE"], "Software & Subscriptions", "EXPENSE"),
    (11, ["UBER", "LYFT", "TAXI", "RIDESHARE"], "Travel", "EXPENSE"),
    (12, ["MYKI", "OPAL", "TRANSPORT CARD"], "Travel", "EXPENSE"),
    (13, ["OFFICEWORKS", "STAPLES", "OFFICE DEPOT"], "Office Supplies", "EXPENSE"),
    (14, ["MEALS", "ENTERTAINMENT", "RESTAURANT", "EATING"], "Meals & Entertainment", "EXPENSE"),
    (15, ["RENT", "LEASE", "PREMISES"], "Rent", "EXPENSE"),
    (16, ["ELECTRICITY", "GAS", "WATER", "TELSTRA", "OPTUS", "VODAFONE"], "Utilities", "EXPENSE"),
    (17, ["UTILITIES"], "Utilities", "EXPENSE"),
    (18, ["SALARY", "WAGE", "PAYROLL"], "Wages", "EXPENSE"),
    (19, ["BANK FEES", "BANK CHARGE", "ATM FEE"], "Bank Fees", "EXPENSE"),
]

# Merchant table: (priority, keyword, account).
MERCHANTS = [
    (1, "WOOLWORTHS", "Other Expense"), (2, "COLES SUPERMARKET", "Other Expense"),
    (3, "NETFLIX SUBSCRIPTION", "Other Expense"), (4, "WHSMITH", "Other Expense"), (5, "WW", "Other Expense"),
    (6, "YUM BOX", "Meals & Entertainment"), (7, "RANDOM MERCHANT XYZ", "Travel"),
    (8, "UNKNOWN VENDOR ABC", "Office Supplies"), (9, "TRANSFER", "Other Income"),
    (10, "CREDIT", "Other Income"), (11, "REFUND", "Other Income"),
]

# A 25-line sample feed (invented): (line_id, date, description, amount).
SAMPLE = [
    (2, "2024-01-01", "STRIPE PAYOUT", "2500.00"), (3, "2024-01-02", "CLIENT PAYMENT - ACME Corp", "1500.00"),
    (4, "2024-01-03", "INVOICE #1234 - Consulting", "3200.00"), (5, "2024-01-05", "PayPal Transfer", "850.00"),
    (6, "2024-01-08", "Product Sale - Online Store", "425.50"), (7, "2024-01-04", "UBER *EATS", "-18.75"),
    (8, "2024-01-04", "UBER *TRIP", "-24.50"), (9, "2024-01-06", "WOOLWORTHS", "-87.30"),
    (10, "2024-01-07", "COLES SUPERMARKET", "-125.60"), (11, "2024-01-09", "AWS", "-142.99"),
    (12, "2024-01-10", "OFFICEWORKS", "-56.45"), (13, "2024-01-11", "SALARY PAYMENT", "-4200.00"),
    (14, "2024-01-12", "BANK FEES - Monthly", "-15.00"), (15, "2024-01-13", "Netflix Subscription", "-15.99"),
    (16, "2024-01-14", "Adobe Creative Cloud", "-52.99"), (17, "2024-01-15", "GOOGLE ADS", "-180.00"),
    (18, "2024-01-16", "Myki Top-up", "-50.00"), (19, "2024-01-17", "Officeworks", "-32.50"),
    (20, "2024-01-18", "Telstra Bill Payment", "-85.00"), (21, "2024-01-19", "Accounting Software Subscription", "-39.00"),
    (22, "2024-01-20", "Deloitte Consulting Fee", "-2500.00"), (23, "2024-01-21", "Office Rent February", "-1800.00"),
    (24, "2024-01-22", "Electricity Bill", "-125.40"), (25, "2024-01-23", "Random Merchant XYZ", "-45.00"),
    (26, "2024-01-24", "Unknown Vendor ABC", "-78.25"),
]


def chart_df(spark):
    return spark.createDataFrame(CHART, "account string, account_type string, position int")


def rules_df(spark):
    return spark.createDataFrame(RULES, "priority int, keywords array<string>, account string, account_type string")


def merchants_df(spark):
    return spark.createDataFrame(MERCHANTS, "priority int, keyword string, account string")


def clean_df(spark, rows, ledger_id=1):
    """Clean lines from (line_id, date text or None, description, amount text or None)."""
    data = [(lid, ledger_id, dt.date.fromisoformat(d) if d else None, desc,
             Decimal(a) if a is not None else None) for lid, d, desc, a in rows]
    return spark.createDataFrame(data, "line_id bigint, ledger_id bigint, date date, description string, "
                                       "amount decimal(20,4)")
