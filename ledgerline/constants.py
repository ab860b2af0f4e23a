"""Fixed labels and value lists shared by every step of the books."""

# Account placeholders and defaults of the chart.
UNCATEGORIZED = "Uncategorized"
OTHER_INCOME = "Other Income"
OTHER_EXPENSE = "Other Expense"
BANK = "Bank"

# Account types.
REVENUE = "REVENUE"
EXPENSE = "EXPENSE"
ASSET = "ASSET"

# Confidence levels and provenance labels.
HIGH = "high"
MEDIUM = "medium"
LOW = "low"
MANUAL = "manual"
BY_RULES = "Rules"
BY_AI = "AI"
BY_MANUAL = "Manual"

# Text tokens that mean "missing" when a whole field equals one of them
# (the default missing-value markers of common CSV readers).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Ordered date formats tried per line, by the ledger's date order.
# Each entry is the format's name as reported, a regular expression that the
# whole text must match (fixing digit counts), and the Spark pattern that
# validates the calendar date.
DAY_FIRST_FORMATS = (
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    ("yyyy/M/d", r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    ("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    ("d-M-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    ("d.M.yyyy", r"^\d{1,2}\.\d{1,2}\.\d{4}$", "d.M.yyyy"),
    ("d MMM yyyy", r"^\d{1,2} [A-Za-z]{3} \d{4}$", "d MMM yyyy"),
    ("d/M/yy", r"^\d{1,2}/\d{1,2}/\d{2}$", "d/M/yy"),
    ("yyyy-M-d H:mm:ss", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}$", "yyyy-M-d H:mm:ss"),
    ("d/M/yyyy H:mm", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$", "d/M/yyyy H:mm"),
)
MONTH_FIRST_FORMATS = (
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    ("M/d/yy", r"^\d{1,2}/\d{1,2}/\d{2}$", "M/d/yy"),
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    ("yyyy-M-d H:mm:ss", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}$", "yyyy-M-d H:mm:ss"),
)
MONTH_FIRST = "month-first"
DAY_FIRST = "day-first"

# Money is exact: line amounts are decimal(20,4); sums widen to (30,4) and
# rounded report figures are decimal(28,2).
AMOUNT_TYPE = "decimal(20,4)"
SUM_TYPE = "decimal(30,4)"
CENTS_TYPE = "decimal(28,2)"
