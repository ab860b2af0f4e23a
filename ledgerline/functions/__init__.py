"""Column expressions used by the operators. All run inside the JVM."""

from ledgerline.functions.dates import parse_date_columns
from ledgerline.functions.money import dollar_text, plain_amount_text, round_cents
from ledgerline.functions.numbers import is_number_text, parse_number
from ledgerline.functions.text import is_missing_token, known_text, normalize_description

__all__ = [
    "dollar_text",
    "is_missing_token",
    "is_number_text",
    "known_text",
    "normalize_description",
    "parse_date_columns",
    "parse_number",
    "plain_amount_text",
    "round_cents",
]
