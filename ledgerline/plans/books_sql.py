"""Reference SQL (DuckDB dialect) for the books flow, used by the tests.

Each constant is a statement over the input tables registered as views under
their names. It states what a job returns in plain SQL, written
independently of the DataFrame code: dates are split by regular expression
and rebuilt with make_date, first-match lookups are a join ranked with
row_number rather than a CASE chain. Money is compared as exact decimals;
half-even rounding is spelled out because DuckDB rounds half away from zero.
"""

from __future__ import annotations


def bround2(x: str) -> str:
    """Half-even rounding of a decimal expression to two places, as DECIMAL(28,2)."""
    return (f"CAST(CASE WHEN abs(({x}) * 100 - trunc(({x}) * 100)) = 0.5 "
            f"THEN (trunc(({x}) * 100) + CASE WHEN CAST(trunc(({x}) * 100) AS HUGEINT) % 2 = 0 THEN 0 "
            f"ELSE sign({x}) END) / 100 ELSE round(({x}), 2) END AS DECIMAL(28,2))")


MISSING = ("('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', "
           "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')")
NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"


def number(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{NUMBER}') "
            f"THEN TRY_CAST(regexp_extract({col}, '{NUMBER}', 1) AS DECIMAL(20,4)) END")


def bad_text(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} NOT IN {MISSING} AND NOT regexp_matches({col}, '{NUMBER}'))"


_MONTHS = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"


def _ymd(rx: str, y: str, m: str, d: str, time_ok: str = "true") -> str:
    """A parsed date from regex groups; y, m, d, time_ok are expressions over g."""
    return (f"(SELECT CASE WHEN g IS NOT NULL AND {time_ok} AND {y} >= 1 THEN TRY(make_date({y}, {m}, {d})) END "
            f"FROM (SELECT CASE WHEN regexp_matches(t, '{rx}') THEN regexp_extract(t, '{rx}', "
            f"['a','b','c','h','mi','s']) END AS g))")


def _formats() -> dict:
    n = "CAST(g.{} AS INTEGER)"
    a, b, c = n.format("a"), n.format("b"), n.format("c")
    hms = "(CAST(g.h AS INTEGER) < 24 AND CAST(g.mi AS INTEGER) < 60 AND CAST(g.s AS INTEGER) < 60)"
    hm = "(CAST(g.h AS INTEGER) < 24 AND CAST(g.mi AS INTEGER) < 60)"
    mon = f"list_position({_MONTHS}, upper(g.b))"
    return {
        "yyyy-M-d": _ymd(r"^(\d{4})-(\d{1,2})-(\d{1,2})()()()$", a, b, c),
        "yyyy/M/d": _ymd(r"^(\d{4})/(\d{1,2})/(\d{1,2})()()()$", a, b, c),
        "d/M/yyyy": _ymd(r"^(\d{1,2})/(\d{1,2})/(\d{4})()()()$", c, b, a),
        "d-M-yyyy": _ymd(r"^(\d{1,2})-(\d{1,2})-(\d{4})()()()$", c, b, a),
        "d.M.yyyy": _ymd(r"^(\d{1,2})\.(\d{1,2})\.(\d{4})()()()$", c, b, a),
        "d MMM yyyy": _ymd(r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4})()()()$", c, mon, a),
        "d/M/yy": _ymd(r"^(\d{1,2})/(\d{1,2})/(\d{2})()()()$", f"2000 + {c}", b, a),
        "yyyy-M-d H:mm:ss": _ymd(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$", a, b, c, hms),
        "d/M/yyyy H:mm": _ymd(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})()$", c, b, a, hm),
        "M/d/yyyy": _ymd(r"^(\d{1,2})/(\d{1,2})/(\d{4})()()()$", c, a, b),
        "M/d/yy": _ymd(r"^(\d{1,2})/(\d{1,2})/(\d{2})()()()$", f"2000 + {c}", a, b),
    }


DAY_FIRST = ["yyyy-M-d", "yyyy/M/d", "d/M/yyyy", "d-M-yyyy", "d.M.yyyy", "d MMM yyyy", "d/M/yy",
             "yyyy-M-d H:mm:ss", "d/M/yyyy H:mm"]
MONTH_FIRST = ["M/d/yyyy", "M/d/yy", "yyyy-M-d", "yyyy-M-d H:mm:ss"]


def _date_struct() -> str:
    f = _formats()

    def chain(names):
        parts = [f"WHEN {f[k]} IS NOT NULL THEN {{'date': {f[k]}, 'fmt': '{k}'}}" for k in names]
        return "CASE " + " ".join(parts) + " END"
    return (f"CASE WHEN date_order = 'month-first' THEN {chain(MONTH_FIRST)} ELSE {chain(DAY_FIRST)} END")


# Distinct lines with cleaned fields and fault flags.
CLEANED_LINES = f"""
SELECT *,
       ds.date AS date, ds.fmt AS fmt,
       ds.date IS NULL AS missing_date,
       clean_description IS NULL AS missing_description,
       clean_amount IS NULL AS missing_amount
FROM (
  SELECT l.*, lg.date_order,
         (SELECT {_date_struct()} FROM (SELECT CASE WHEN l.date_text NOT IN {MISSING} THEN l.date_text END AS t)) AS ds,
         CASE WHEN l.description NOT IN {MISSING} THEN l.description END AS clean_description,
         CASE WHEN l.layout = 'debit_credit'
              THEN TRY_CAST(coalesce({number('l.credit_text')}, 0) - coalesce({number('l.debit_text')}, 0) AS DECIMAL(20,4))
              ELSE {number('l.amount_text')} END AS clean_amount,
         coalesce({bad_text('l.amount_text')} OR {bad_text('l.debit_text')} OR {bad_text('l.credit_text')}, false)
           AS bad_amount_text
  FROM (SELECT * FROM bank_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1) l
  LEFT JOIN ledgers lg USING (ledger_id)
)
"""

CLEAN_LINES = f"""
SELECT line_id, ledger_id, date, clean_description AS description, clean_amount AS amount
FROM ({CLEANED_LINES}) WHERE NOT (missing_date OR missing_description OR missing_amount)
"""

# First matching rule keyword per clean line: a join ranked by (priority, position).
RULE_MATCH = f"""
WITH kw AS (
  SELECT priority, account, account_type, unnest(keywords) AS keyword,
         generate_subscripts(keywords, 1) AS position
  FROM keyword_rules
), clean AS ({CLEAN_LINES}),
hits AS (
  SELECT c.line_id, kw.priority, kw.position, kw.keyword, kw.account, kw.account_type,
         row_number() OVER (PARTITION BY c.line_id ORDER BY kw.priority, kw.position) AS rn
  FROM clean c JOIN kw ON kw.keyword IS NOT NULL AND contains(upper(c.description), upper(kw.keyword))
)
SELECT c.*, coalesce(h.account, 'Uncategorized') AS rule_account,
       h.account_type AS rule_type, upper(h.keyword) AS matched_keyword,
       h.priority AS rule_priority, h.position AS keyword_position
FROM clean c LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h USING (line_id)
"""

CATEGORIZED = f"""
WITH m AS ({RULE_MATCH}),
rev AS (SELECT account FROM chart_accounts WHERE account_type = 'REVENUE'),
exp AS (SELECT account FROM chart_accounts WHERE account_type = 'EXPENSE'),
flag AS (
  SELECT m.*,
         (rule_account IN (SELECT account FROM rev) AND amount < 0) AS to_exp,
         (rule_account IN (SELECT account FROM exp) AND amount >= 0) AS to_inc
  FROM m
)
SELECT line_id, ledger_id, date, description, amount,
       CASE WHEN to_exp THEN 'Other Expense' WHEN to_inc THEN 'Other Income' ELSE rule_account END AS account,
       CASE WHEN to_exp THEN 'EXPENSE' WHEN to_inc THEN 'REVENUE' ELSE rule_type END AS account_type,
       CASE WHEN to_exp OR to_inc THEN 'low' WHEN rule_priority IS NULL THEN 'low' ELSE 'high' END AS confidence,
       matched_keyword, 'Rules' AS categorized_by,
       rule_priority, keyword_position, rule_account, (to_exp OR to_inc) AS sign_corrected
FROM flag
"""

_SETTLE = """
  SELECT p.*,
         CASE WHEN ans IN (SELECT account FROM chart_accounts WHERE account_type = 'REVENUE') AND amount < 0
                THEN 'Other Expense'
              WHEN ans IN (SELECT account FROM chart_accounts WHERE account_type = 'EXPENSE') AND amount >= 0
                THEN 'Other Income'
              ELSE ans END AS settled_account
  FROM answers p
"""

RESOLVED = f"""
WITH cat AS ({CATEGORIZED}),
mm AS (
  SELECT c.line_id, m.account, row_number() OVER (PARTITION BY c.line_id ORDER BY m.priority) AS rn
  FROM cat c JOIN merchant_map m
    ON c.account = 'Uncategorized' AND contains(upper(c.description), upper(m.keyword))
),
answers AS (
  SELECT c.*, coalesce(mm.account, CASE WHEN c.amount >= 0 THEN 'Other Income' ELSE 'Other Expense' END) AS ans,
         CASE WHEN mm.account IS NOT NULL THEN 'medium' ELSE 'low' END AS ans_conf
  FROM cat c LEFT JOIN (SELECT * FROM mm WHERE rn = 1) mm USING (line_id)
),
settled AS ({_SETTLE})
SELECT line_id, ledger_id, date, description, amount,
       CASE WHEN account = 'Uncategorized' THEN settled_account ELSE account END AS account,
       CASE WHEN account = 'Uncategorized'
            THEN CASE WHEN settled_account IN (SELECT account FROM chart_accounts WHERE account_type = 'REVENUE')
                      THEN 'REVENUE' ELSE 'EXPENSE' END
            ELSE account_type END AS account_type,
       CASE WHEN account = 'Uncategorized' THEN ans_conf ELSE confidence END AS confidence,
       CASE WHEN account = 'Uncategorized' THEN 'AI' ELSE matched_keyword END AS matched_keyword,
       CASE WHEN account = 'Uncategorized' THEN 'AI' ELSE categorized_by END AS categorized_by
FROM settled
"""

WINNING_CORRECTIONS = """
SELECT line_id, new_account, correction_id FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY made_at DESC, correction_id DESC) AS rn
  FROM corrections WHERE new_account IN (SELECT account FROM chart_accounts)
) WHERE rn = 1
"""

FINAL = f"""
WITH r AS ({RESOLVED}), w AS ({WINNING_CORRECTIONS})
SELECT r.line_id, r.ledger_id, r.date, r.description, r.amount,
       CASE WHEN chg THEN w.new_account ELSE r.account END AS account,
       CASE WHEN chg THEN CASE WHEN w.new_account IN (SELECT account FROM chart_accounts WHERE account_type = 'REVENUE')
                               THEN 'REVENUE' ELSE 'EXPENSE' END
            ELSE r.account_type END AS account_type,
       CASE WHEN chg THEN 'manual' ELSE r.confidence END AS confidence,
       r.matched_keyword,
       CASE WHEN chg THEN 'Manual' ELSE r.categorized_by END AS categorized_by
FROM (SELECT r.*, w.new_account, coalesce(w.new_account <> r.account, false) AS chg
      FROM r LEFT JOIN w USING (line_id)) r
LEFT JOIN w USING (line_id)
"""


def journal_of(source: str) -> str:
    """Two journal lines per row of `source` whose account is not Uncategorized."""
    return f"""
SELECT line_id, 1 AS side, ledger_id, date, description,
       CASE WHEN amount < 0 THEN account ELSE 'Bank' END AS account,
       CAST(abs(amount) AS DECIMAL(20,4)) AS debit, CAST(0 AS DECIMAL(20,4)) AS credit, 'Debit' AS entry_type
FROM ({source}) WHERE account <> 'Uncategorized'
UNION ALL
SELECT line_id, 2 AS side, ledger_id, date, description,
       CASE WHEN amount < 0 THEN 'Bank' ELSE account END AS account,
       CAST(0 AS DECIMAL(20,4)) AS debit, CAST(abs(amount) AS DECIMAL(20,4)) AS credit, 'Credit' AS entry_type
FROM ({source}) WHERE account <> 'Uncategorized'
"""


def balances_of(journal: str) -> str:
    return f"""
SELECT ledger_id, account, {bround2('d')} AS debit, {bround2('c')} AS credit, {bround2('d - c')} AS balance
FROM (SELECT ledger_id, account, sum(debit) AS d, sum(credit) AS c FROM ({journal}) GROUP BY ALL)
"""


RULES_ONLY_TRIAL_BALANCE = balances_of(journal_of(f"SELECT * FROM ({CATEGORIZED})"))
SECOND_TIER_TRIAL_BALANCE = balances_of(journal_of(RESOLVED))
JOURNAL = journal_of(FINAL)
TRIAL_BALANCE = balances_of(JOURNAL)
COMPARE_STAGES = (f"SELECT 'rules' AS stage, * FROM ({RULES_ONLY_TRIAL_BALANCE}) UNION ALL "
                  f"SELECT 'second_tier' AS stage, * FROM ({balances_of(journal_of(RESOLVED))})")

INGEST_BANK_LINES = CLEAN_LINES
PARSE_DATES = f"SELECT line_id, date_text, date, fmt FROM ({CLEANED_LINES})"
COERCE_AMOUNT = (f"SELECT line_id, amount_text, {number('amount_text')} AS amount FROM bank_lines "
                 "WHERE layout = 'amount' QUALIFY row_number() OVER (PARTITION BY line_id) = 1")
NET_DEBIT_CREDIT = (f"SELECT line_id, {number('debit_text')} AS debit, {number('credit_text')} AS credit, "
                    f"CAST(coalesce({number('credit_text')}, 0) - coalesce({number('debit_text')}, 0) AS DECIMAL(20,4)) "
                    "AS amount FROM bank_lines WHERE layout = 'debit_credit' "
                    "QUALIFY row_number() OVER (PARTITION BY line_id) = 1")
DROP_INCOMPLETE = (f"SELECT line_id, ledger_id, missing_date, missing_description, missing_amount "
                   f"FROM ({CLEANED_LINES}) WHERE missing_date OR missing_description OR missing_amount")
IMPORT_QUALITY = f"""
SELECT ledger_id, count(*) AS lines, count_if(missing_date) AS missing_date,
       count_if(missing_description) AS missing_description, count_if(missing_amount) AS missing_amount,
       count_if(missing_date OR missing_description OR missing_amount) AS skipped,
       count(*) - count_if(missing_date OR missing_description OR missing_amount) AS kept,
       count_if(bad_amount_text) AS bad_amount_text
FROM ({CLEANED_LINES}) GROUP BY ledger_id
"""
CATEGORIZE = (f"SELECT line_id, ledger_id, date, description, amount, account, account_type, confidence, "
              f"matched_keyword, categorized_by FROM ({CATEGORIZED})")
SPLIT_PENDING = (f"SELECT line_id, ledger_id, date, description, amount FROM ({CATEGORIZED}) "
                 "WHERE account = 'Uncategorized'")
MODEL_BACKLOG = f"""
SELECT ledger_id, count(*) AS lines, CAST(sum(length(description)) AS BIGINT) AS characters
FROM ({SPLIT_PENDING})
WHERE line_id NOT IN (SELECT id FROM (SELECT unnest(line_ids) AS id FROM model_calls) WHERE id IS NOT NULL)
GROUP BY ledger_id
"""
RESOLVE_PENDING = RESOLVED
APPLY_OVERRIDES = FINAL
POST_JOURNAL = JOURNAL
CLOSE_BOOKS = TRIAL_BALANCE

# Rules and second tier ----------------------------------------------------------------

MATCH_RULES = f"""
SELECT line_id, rule_account AS account, rule_type AS account_type,
       CASE WHEN rule_priority IS NULL THEN 'low' ELSE 'high' END AS confidence, matched_keyword
FROM ({RULE_MATCH})
"""
CORRECT_RULE_SIGNS = (f"SELECT line_id, ledger_id, amount, matched_keyword, rule_account, account, account_type "
                      f"FROM ({CATEGORIZED}) WHERE sign_corrected")
DEFAULT_BY_SIGN = (f"SELECT line_id, amount, CASE WHEN amount >= 0 THEN 'Other Income' ELSE 'Other Expense' END "
                   f"AS account, CASE WHEN amount >= 0 THEN 'REVENUE' ELSE 'EXPENSE' END AS account_type, "
                   f"'low' AS confidence FROM ({SPLIT_PENDING})")
MERCHANT_MATCH = f"""
WITH p AS ({SPLIT_PENDING}),
hits AS (
  SELECT p.line_id, m.priority, m.keyword, m.account,
         row_number() OVER (PARTITION BY p.line_id ORDER BY m.priority) AS rn
  FROM p JOIN merchant_map m ON contains(upper(p.description), upper(m.keyword))
)
SELECT p.line_id, p.amount, h.priority AS merchant_priority, h.keyword AS merchant_keyword,
       coalesce(h.account, CASE WHEN p.amount >= 0 THEN 'Other Income' ELSE 'Other Expense' END) AS account,
       CASE WHEN h.account IS NULL THEN 'low' ELSE 'medium' END AS confidence
FROM p LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h USING (line_id)
"""
MATCH_MERCHANTS = f"SELECT line_id, merchant_keyword, account, confidence FROM ({MERCHANT_MATCH})"
MERCHANT_HIT_COUNTS = f"""
SELECT m.priority, m.keyword, m.account, count(h.line_id) AS hits,
       CAST(coalesce(sum(h.amount), 0) AS DECIMAL(30,4)) AS amount_total
FROM merchant_map m LEFT JOIN ({MERCHANT_MATCH}) h ON h.merchant_priority = m.priority
GROUP BY ALL
"""
RULE_HIT_COUNTS = f"""
WITH kw AS (SELECT priority, unnest(keywords) AS keyword, generate_subscripts(keywords, 1) AS position
            FROM keyword_rules),
c AS ({CATEGORIZED})
SELECT kw.priority, kw.position, kw.keyword, count(c.line_id) AS hits,
       count(*) FILTER (WHERE c.sign_corrected) AS sign_corrected
FROM kw LEFT JOIN c ON c.rule_priority = kw.priority AND c.keyword_position = kw.position
WHERE kw.keyword IS NOT NULL
GROUP BY ALL
"""

# Corrections -------------------------------------------------------------------------

INVALID_CORRECTIONS = """
SELECT correction_id, line_id, new_account, reviewer,
       CASE WHEN new_account IS NULL OR new_account = '' THEN 'blank'
            WHEN new_account NOT IN (SELECT account FROM chart_accounts) THEN 'not_in_chart'
            ELSE 'unknown_line' END AS reason
FROM corrections
WHERE new_account IS NULL OR new_account = ''
   OR new_account NOT IN (SELECT account FROM chart_accounts)
   OR line_id NOT IN (SELECT line_id FROM bank_lines)
"""
RESOLVE_ACCOUNT_TYPE = """
SELECT new_account AS account,
       CASE WHEN new_account IN (SELECT account FROM chart_accounts WHERE account_type = 'REVENUE')
            THEN 'REVENUE' ELSE 'EXPENSE' END AS account_type,
       new_account IN (SELECT account FROM chart_accounts) AS in_chart, count(*) AS uses
FROM corrections WHERE new_account IS NOT NULL GROUP BY new_account
"""
REVIEWER_ACTIVITY = f"""
WITH inv AS ({INVALID_CORRECTIONS}),
win AS (SELECT w.correction_id FROM ({WINNING_CORRECTIONS}) w
        WHERE w.line_id IN (SELECT line_id FROM bank_lines))
SELECT reviewer, count(*) AS corrections,
       count_if(correction_id IN (SELECT correction_id FROM inv)) AS invalid,
       count(DISTINCT line_id) AS lines,
       count_if(correction_id IN (SELECT correction_id FROM win)) AS winning,
       min(made_at) AS first_at, max(made_at) AS last_at
FROM corrections GROUP BY reviewer
"""

# Journal and reports -------------------------------------------------------------------

JOURNAL_LISTING = f"""
SELECT line_id, side, ledger_id, date, description, account,
       CASE WHEN debit = 0 THEN NULL ELSE debit END AS debit,
       CASE WHEN credit = 0 THEN NULL ELSE credit END AS credit
FROM ({JOURNAL}) WHERE debit > 0 OR credit > 0
"""
BALANCE_CHECK = f"""
SELECT ledger_id, CAST(sum(debit) AS DECIMAL(30,4)) AS total_debit, CAST(sum(credit) AS DECIMAL(30,4)) AS total_credit,
       CAST(abs(sum(debit) - sum(credit)) AS DECIMAL(30,4)) AS difference,
       abs(sum(debit) - sum(credit)) < 0.01 AS balanced
FROM ({JOURNAL}) GROUP BY ledger_id
"""
MONTHLY_TRIAL_BALANCE = f"""
SELECT ledger_id, month, account, {bround2('d')} AS debit, {bround2('c')} AS credit, {bround2('d - c')} AS balance
FROM (SELECT ledger_id, CAST(date_trunc('month', date) AS DATE) AS month, account, sum(debit) AS d, sum(credit) AS c
      FROM ({JOURNAL}) GROUP BY ALL)
"""
PNL_BY_ACCOUNT = f"""
SELECT ledger_id, account_type, account, CAST(sum(amount) AS DECIMAL(30,4)) AS signed_amount,
       CAST(abs(sum(amount)) AS DECIMAL(30,4)) AS amount
FROM ({FINAL}) WHERE account_type IN ('REVENUE', 'EXPENSE') GROUP BY ALL
"""
PNL_TOTALS = f"""
WITH l AS ({PNL_BY_ACCOUNT}), led AS (SELECT DISTINCT ledger_id FROM ({FINAL})),
t AS (
  SELECT led.ledger_id,
         CAST(coalesce(sum(CASE WHEN l.account_type = 'REVENUE' THEN l.amount END), 0) AS DECIMAL(30,4)) AS revenue,
         CAST(coalesce(sum(CASE WHEN l.account_type = 'EXPENSE' THEN l.amount END), 0) AS DECIMAL(30,4)) AS expenses
  FROM led LEFT JOIN l USING (ledger_id) GROUP BY led.ledger_id
)
SELECT ledger_id, revenue, expenses, CAST(revenue - expenses AS DECIMAL(30,4)) AS net,
       CASE WHEN revenue - expenses >= 0 THEN 'Profit' ELSE 'Loss' END AS result
FROM t
"""
HEADLINE_METRICS = f"""
WITH t AS (
  SELECT ledger_id,
         CAST(coalesce(sum(CASE WHEN account_type = 'REVENUE' THEN amount END), 0) AS DECIMAL(30,4)) AS revenue,
         CAST(abs(coalesce(sum(CASE WHEN account_type = 'EXPENSE' THEN amount END), 0)) AS DECIMAL(30,4)) AS expenses
  FROM ({FINAL}) GROUP BY ledger_id
)
SELECT ledger_id, revenue, expenses, CAST(revenue - expenses AS DECIMAL(30,4)) AS net,
       CASE WHEN revenue - expenses >= 0 THEN 'Profit' ELSE 'Loss' END AS result
FROM t
"""
PNL_SUMMARY = f"""
SELECT ledger_id, 'Revenue' AS category, revenue AS amount FROM ({PNL_TOTALS})
UNION ALL SELECT ledger_id, 'Expenses', CAST(-expenses AS DECIMAL(30,4)) FROM ({PNL_TOTALS})
UNION ALL SELECT ledger_id, 'Net Profit', net FROM ({PNL_TOTALS})
"""
MONTHLY_PNL = f"""
WITH f AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM ({FINAL})),
acct AS (SELECT ledger_id, month, account_type, account, abs(sum(amount)) AS amount
         FROM f WHERE account_type IN ('REVENUE', 'EXPENSE') GROUP BY ALL),
t AS (
  SELECT m.ledger_id, m.month,
         CAST(coalesce(sum(CASE WHEN a.account_type = 'REVENUE' THEN a.amount END), 0) AS DECIMAL(30,4)) AS revenue,
         CAST(coalesce(sum(CASE WHEN a.account_type = 'EXPENSE' THEN a.amount END), 0) AS DECIMAL(30,4)) AS expenses
  FROM (SELECT DISTINCT ledger_id, month FROM f) m LEFT JOIN acct a USING (ledger_id, month)
  GROUP BY m.ledger_id, m.month
)
SELECT ledger_id, month, revenue, expenses, CAST(revenue - expenses AS DECIMAL(30,4)) AS net,
       CASE WHEN revenue - expenses >= 0 THEN 'Profit' ELSE 'Loss' END AS result
FROM t
"""
COVERAGE = f"""
WITH c AS (SELECT ledger_id, count(*) AS total, count_if(account <> 'Uncategorized') AS rules_categorized
           FROM ({CATEGORIZED}) GROUP BY ledger_id),
f AS (SELECT ledger_id, count_if(categorized_by = 'Rules') AS by_rules, count_if(categorized_by = 'AI') AS by_ai,
             count_if(categorized_by = 'Manual') AS manual, count_if(account = 'Uncategorized') AS uncategorized
      FROM ({FINAL}) GROUP BY ledger_id)
SELECT ledger_id, total, rules_categorized, total - rules_categorized AS pending_after_rules,
       by_rules, by_ai, manual, uncategorized,
       CAST(CASE WHEN abs(rules_categorized * 1000.0 / total - trunc(rules_categorized * 1000.0 / total)) = 0.5
                 THEN (trunc(rules_categorized * 1000.0 / total)
                       + CASE WHEN CAST(trunc(rules_categorized * 1000.0 / total) AS BIGINT) % 2 = 0 THEN 0 ELSE 1 END)
                      / 10
                 ELSE round(rules_categorized * 100.0 / total, 1) END AS DECIMAL(4,1)) AS pct_rules
FROM c JOIN f USING (ledger_id)
"""
BANK_BALANCE_CHECK = f"""
WITH tb AS ({TRIAL_BALANCE}),
b AS (SELECT ledger_id, CAST(coalesce(sum(CASE WHEN account = 'Bank' THEN balance END), 0) AS DECIMAL(28,2)) AS bank_balance
      FROM tb GROUP BY ledger_id),
s AS (SELECT ledger_id, sum(amount) AS total FROM ({FINAL})
      WHERE account NOT IN ('Uncategorized', 'Bank') GROUP BY ledger_id)
SELECT b.ledger_id, b.bank_balance, {bround2('coalesce(s.total, 0)')} AS settled_sum,
       CAST(b.bank_balance - {bround2('coalesce(s.total, 0)')} AS DECIMAL(28,2)) AS difference
FROM b LEFT JOIN s USING (ledger_id)
"""
UNUSED_ACCOUNTS = f"""
WITH tb AS ({TRIAL_BALANCE})
SELECT l.ledger_id, c.account, c.account_type
FROM (SELECT DISTINCT ledger_id FROM tb) l CROSS JOIN chart_accounts c
WHERE NOT EXISTS (SELECT 1 FROM tb WHERE tb.ledger_id = l.ledger_id AND tb.account = c.account)
"""
LEDGER_ACTIVITY = f"""
WITH c AS ({CLEAN_LINES})
SELECT l.ledger_id, l.ledger_name, count(c.line_id) AS lines, min(c.date) AS first_date, max(c.date) AS last_date,
       CAST(coalesce(sum(CASE WHEN c.amount > 0 THEN c.amount END), 0) AS DECIMAL(30,4)) AS money_in,
       CAST(coalesce(sum(CASE WHEN c.amount < 0 THEN -c.amount END), 0) AS DECIMAL(30,4)) AS money_out,
       CAST(coalesce(sum(CASE WHEN c.amount > 0 THEN c.amount END), 0)
            - coalesce(sum(CASE WHEN c.amount < 0 THEN -c.amount END), 0) AS DECIMAL(30,4)) AS net
FROM ledgers l LEFT JOIN c USING (ledger_id) GROUP BY l.ledger_id, l.ledger_name
"""

# Audits and review ---------------------------------------------------------------------

REDELIVERED_LINES = ("SELECT line_id, any_value(ledger_id) AS ledger_id, count(*) AS copies "
                     "FROM bank_lines GROUP BY line_id HAVING count(*) > 1")
PREVIEW = """
SELECT line_id, source_file, line_no, date_text, description, amount_text, debit_text, credit_text
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no, line_id) AS rn
      FROM (SELECT * FROM bank_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1))
WHERE rn <= 5
"""
NORMALIZE_EXPORT = f"""
SELECT b.line_id, c.ledger_id, c.date, c.description, c.amount
FROM bank_lines b JOIN ({CLEAN_LINES}) c USING (line_id)
"""
_NORM = r"trim(regexp_replace(upper({0}), '[\s\x{{00A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}\x{{0085}}\x{{001C}}-\x{{001F}}\x{{000B}}]+', ' ', 'g'))"


def normalized(col: str) -> str:
    # DuckDB's upper() maps characters one to one; full Unicode upper-casing
    # turns the sharp s into "SS", so that one special case is spelled out.
    return _NORM.format(f"replace({col}, 'ß', 'ss')")


POSSIBLE_DUPLICATE_TRANSACTIONS = f"""
SELECT ledger_id, date, amount, {normalized('description')} AS description, count(*) AS lines,
       list_sort(list(line_id)) AS line_ids
FROM ({CLEAN_LINES}) GROUP BY ALL HAVING count(*) >= 2
"""
LATE_LINES = f"""
SELECT c.line_id, c.ledger_id, c.date, r.received_at,
       CAST(CAST(r.received_at AT TIME ZONE 'UTC' AS DATE) - c.date AS INTEGER) AS days_late
FROM ({CLEAN_LINES}) c JOIN (SELECT DISTINCT line_id, received_at FROM bank_lines) r USING (line_id)
WHERE CAST(r.received_at AT TIME ZONE 'UTC' AS DATE) - c.date > 30
"""
DATE_FORMAT_PROFILE = f"SELECT ledger_id, fmt, count(*) AS lines FROM ({CLEANED_LINES}) GROUP BY ALL"
AMOUNT_PARSE_FAILURES = f"""
WITH d AS (SELECT * FROM bank_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
cells AS (
  SELECT ledger_id, 'amount_text' AS field, amount_text AS text FROM d
  UNION ALL SELECT ledger_id, 'debit_text', debit_text FROM d
  UNION ALL SELECT ledger_id, 'credit_text', credit_text FROM d
)
SELECT ledger_id, field, text, count(*) AS cells FROM cells WHERE {bad_text('text')} GROUP BY ALL
"""
TOP_UNCATEGORIZED_DESCRIPTIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, description) AS INTEGER) AS rank, * FROM (
  SELECT {normalized('description')} AS description, count(*) AS lines, count(DISTINCT ledger_id) AS ledgers,
         CAST(sum(amount) AS DECIMAL(30,4)) AS amount_total
  FROM ({SPLIT_PENDING}) WHERE description IS NOT NULL GROUP BY 1
) QUALIFY rank <= 100
"""
RULE_CANDIDATES = f"""
WITH texts AS (
  SELECT {normalized('description')} AS description, w.new_account
  FROM ({SPLIT_PENDING}) p LEFT JOIN ({WINNING_CORRECTIONS}) w USING (line_id)
), votes AS (
  SELECT description, new_account AS account, count(*) AS votes FROM texts
  WHERE description <> '' AND new_account IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY description ORDER BY votes DESC, account) = 1
)
SELECT description, count(*) AS lines, count(new_account) AS reviewed, account, account_type, votes
FROM texts JOIN votes USING (description) JOIN chart_accounts USING (account)
GROUP BY description, account, account_type, votes
"""
TRY_RULE_CANDIDATES = f"""
WITH hits AS (
  SELECT p.line_id, p.ledger_id, p.amount, c.account FROM ({SPLIT_PENDING}) p
  JOIN ({RULE_CANDIDATES}) c ON contains(upper(p.description), upper(c.description))
  QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY c.lines DESC, c.description) = 1
)
SELECT ledger_id, CASE WHEN account_type = 'REVENUE' AND amount < 0 THEN 'Other Expense'
                       WHEN account_type = 'EXPENSE' AND amount >= 0 THEN 'Other Income' ELSE account END AS account,
       count(*) AS lines, sum(amount) AS amount_total
FROM hits JOIN chart_accounts USING (account) GROUP BY 1, 2
"""
RUNNING_BANK_BALANCE = f"""
SELECT line_id, ledger_id, date, amount,
       CAST(sum(CASE WHEN account = 'Bank' THEN 0 ELSE amount END)
            OVER (PARTITION BY ledger_id ORDER BY date, line_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(30,4))
         AS bank_running
FROM ({FINAL})
"""
FLAG_FOR_REVIEW = f"""
SELECT line_id, ledger_id, account, confidence,
       CASE WHEN categorized_by IN ('AI', 'Manual') THEN categorized_by ELSE 'Rules' END AS method,
       CASE coalesce(confidence, 'low') WHEN 'low' THEN 'review' WHEN 'medium' THEN 'check' ELSE 'ok' END
         AS review_status
FROM ({FINAL})
"""
REVIEW_QUEUE = f"""
SELECT ledger_id, CAST(rank AS INTEGER) AS rank, line_id, date, description, amount, account, confidence FROM (
  SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY abs(amount) DESC, line_id) AS rank
  FROM ({FINAL}) WHERE coalesce(confidence, 'low') = 'low'
) WHERE rank <= 50
"""

# Report layouts ---------------------------------------------------------------------------


def dollars(x: str) -> str:
    return f"('$' || CASE WHEN ({x}) < 0 THEN '-' ELSE '' END || format('{{:,.2f}}', abs({x})))"


TRIAL_BALANCE_REPORT = f"""
WITH tb AS ({TRIAL_BALANCE}),
rows AS (
  SELECT ledger_id, 0 AS section, account, debit, credit, balance FROM tb
  UNION ALL
  SELECT ledger_id, 1, 'TOTALS', sum(debit), sum(credit), sum(balance) FROM tb GROUP BY ledger_id
)
SELECT ledger_id, CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY section, account) AS INTEGER) AS line,
       account, {dollars('debit')} AS debit, {dollars('credit')} AS credit, {dollars('balance')} AS balance
FROM rows
"""
PNL_STATEMENT = f"""
WITH l AS ({PNL_BY_ACCOUNT}), t AS ({PNL_TOTALS}),
rows AS (
  SELECT ledger_id, CASE WHEN account_type = 'REVENUE' THEN 0 ELSE 2 END AS part,
         CASE WHEN account_type = 'REVENUE' THEN 'revenue' ELSE 'expenses' END AS section,
         account AS label, amount FROM l
  UNION ALL SELECT ledger_id, 1, 'revenue', 'TOTAL REVENUE', revenue FROM t
  UNION ALL SELECT ledger_id, 3, 'expenses', 'TOTAL EXPENSES', expenses FROM t
  UNION ALL SELECT ledger_id, 4, 'net', CASE WHEN net >= 0 THEN 'NET PROFIT' ELSE 'NET LOSS' END,
                   CAST(abs(net) AS DECIMAL(30,4)) FROM t
)
SELECT ledger_id, CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY part, label) AS INTEGER) AS line,
       section, label, amount
FROM rows
"""

POST_CORRECTIONS = f"""
WITH valid AS (
  SELECT c.*, r.ledger_id, r.amount, r.account FROM corrections c JOIN ({RESOLVED}) r USING (line_id)
  WHERE new_account IN (SELECT account FROM chart_accounts)
), moves AS (
  SELECT *, coalesce(lag(new_account) OVER (PARTITION BY line_id ORDER BY made_at, correction_id), account) AS old FROM valid
)
SELECT correction_id, line_id, ledger_id, made_at AS posted_at, new_account AS account,
       CASE WHEN amount < 0 THEN -amount ELSE 0 END AS debit, CASE WHEN amount < 0 THEN 0 ELSE amount END AS credit
FROM moves WHERE old <> new_account
UNION ALL
SELECT correction_id, line_id, ledger_id, made_at, old, CASE WHEN amount < 0 THEN 0 ELSE amount END,
       CASE WHEN amount < 0 THEN -amount ELSE 0 END
FROM moves WHERE old <> new_account
"""
BALANCE_SHEET = f"""
WITH types AS (
  SELECT account, account_type FROM chart_accounts UNION ALL
  SELECT account, account_type FROM balance_accounts WHERE account NOT IN (SELECT account FROM chart_accounts)
), entries AS (
  SELECT * FROM hand_entries WHERE debit_account IN (SELECT account FROM types) AND credit_account IN (SELECT account FROM types)
), moves AS (
  SELECT ledger_id, date_trunc('month', date) AS month, account, debit - credit AS net FROM ({JOURNAL}) UNION ALL
  SELECT ledger_id, date_trunc('month', entry_date), debit_account, amount FROM entries UNION ALL
  SELECT ledger_id, date_trunc('month', entry_date), credit_account, -amount FROM entries
), months AS (SELECT DISTINCT ledger_id, month FROM moves),
openings AS (
  SELECT o.ledger_id, account, balance AS net FROM opening_balances o JOIN types USING (account)
  WHERE account_type IN ('ASSET', 'LIABILITY', 'EQUITY')
), all_moves AS (SELECT * FROM moves UNION ALL SELECT ledger_id, DATE '0001-01-01', account, net FROM openings),
so_far AS (
  SELECT m.ledger_id, m.month, a.account, t.account_type, sum(net) AS net
  FROM months m JOIN all_moves a ON a.ledger_id = m.ledger_id AND a.month <= m.month LEFT JOIN types t ON t.account = a.account
  GROUP BY ALL
)
SELECT ledger_id, CAST(month AS DATE) AS month, account_type, account,
       CASE WHEN account_type = 'ASSET' THEN net ELSE -net END AS balance
FROM so_far WHERE account_type IN ('ASSET', 'LIABILITY', 'EQUITY')
UNION ALL
SELECT ledger_id, CAST(month AS DATE), 'EQUITY', 'Current Earnings',
       coalesce(-sum(net) FILTER (WHERE coalesce(account_type, '') NOT IN ('ASSET', 'LIABILITY', 'EQUITY')), 0)
FROM so_far GROUP BY ledger_id, month
UNION ALL
SELECT ledger_id, CAST(month AS DATE), 'EQUITY', 'Opening Difference',
       coalesce((SELECT sum(net) FROM openings o WHERE o.ledger_id = m.ledger_id), 0)
FROM months m
"""
INFER_DATE_ORDER = f"""
WITH tried AS (
  SELECT ledger_id, source_file, line_id, date_order,
         (SELECT {_date_struct()} FROM (SELECT CASE WHEN l.date_text NOT IN {MISSING} THEN l.date_text END AS t)).date AS date
  FROM (SELECT * FROM bank_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1) l,
       (VALUES ('day-first'), ('month-first')) o(date_order)
), lines AS (
  SELECT ledger_id, source_file, line_id, max(date) FILTER (WHERE date_order = 'day-first') AS d,
         max(date) FILTER (WHERE date_order = 'month-first') AS m FROM tried GROUP BY ALL
)
SELECT ledger_id, source_file, count(*) AS lines, count(d) AS day_first, count(m) AS month_first,
       CASE WHEN count(d) > count(m) THEN 'day-first' WHEN count(d) < count(m) THEN 'month-first'
            WHEN count(*) FILTER (WHERE d IS DISTINCT FROM m) = 0 THEN 'either' ELSE 'undecided' END AS date_order
FROM lines GROUP BY 1, 2
"""
