"""Secrets in texts: known credential forms, and strings too random to be words.

Assignments to password-like names, cloud access keys and long hexadecimal
strings are found by pattern. Every other long unbroken string takes a battery
of randomness tests over the alphabet that its characters imply: a chi-squared
test of even use, a runs test and a serial correlation test. Their joint
deviation is small for random strings. Fixed limits for each alphabet and
length (see `random_strings`) say how small it must be, so a text gets the same
verdict whatever else the corpus holds. Strings of letters alone are taken for
words.

Defined results for odd input: a null or empty text has no spans; each row is
judged by itself, so repeated rows give repeated results; further columns are
kept out of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.random_strings import LONGEST, SHORTEST, limits
from ledgerline.llm.selection import sized
from ledgerline.llm.spans import SPAN, add_matches, covered
from ledgerline.sources.store import TableStore

ASSIGNMENT = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ASSIGNED = r"^(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{12,}$"
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
LONG_STRING = r"[A-Za-z0-9+/_=-]{16,}"

_DIGITS, _SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = {  # what a string may be written in, narrowest first
    "hex": _DIGITS + "abcdef",
    "capital hex": _DIGITS + "ABCDEF",
    "small": _DIGITS + _SMALL,
    "capital": _DIGITS + _SMALL.upper(),
    "base64": _DIGITS + _SMALL + _SMALL.upper() + "+/_=-",
}


def _by_alphabet(string: Column, values: dict[str, str | list[float]]) -> Column:
    """The value for the narrowest alphabet that has all signs of the string."""
    return F.coalesce(*[F.when(string.rlike(f"^[{signs}]+$"), F.lit(values[name])) for name, signs in ALPHABETS.items()])


def _deviation(string: Column) -> Column:
    """Sum of the squared deviations of the three tests, for a string of at least 16 characters."""
    alphabet = _by_alphabet(string, ALPHABETS)

    def judged(pair: Column) -> Column:
        values, size = pair["values"], pair["size"]
        n = F.size(values).cast("double")
        squares = F.aggregate(F.array_distinct(values), F.lit(0.0), lambda total, v: total + F.pow(
            F.size(F.filter(values, lambda other: other == v)).cast("double"), F.lit(2.0)))
        even = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1))
        following = F.slice(values, 2, F.size(values) - 1)
        pairs = F.zip_with(F.slice(values, 1, F.size(values) - 1), following, lambda a, b: F.struct(
            ((2 * a >= size) != (2 * b >= size)).cast("double").alias("turn"),
            ((a - (size - 1) / 2) * (b - (size - 1) / 2)).alias("product")))
        sums = F.aggregate(pairs, F.struct(F.lit(0.0).alias("turn"), F.lit(0.0).alias("product")), lambda s, p: F.struct(
            (s["turn"] + p["turn"]).alias("turn"), (s["product"] + p["product"]).alias("product")))
        runs = (sums["turn"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        serial = sums["product"] / (F.sqrt(n - 1) * (size * size - 1) / 12)
        return F.pow(even, F.lit(2.0)) + F.pow(runs, F.lit(2.0)) + F.pow(serial, F.lit(2.0))

    values = F.transform(F.split(string, ""), lambda sign: (F.instr(alphabet, sign) - 1).cast("double"))
    return F.transform(F.array(F.struct(values.alias("values"), F.length(alphabet).cast("double").alias("size"))),
                       judged)[0]


def _ranked(kind: str, rank: int):
    return lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                              m["end"].alias("end"))


def secret_spans(documents: DataFrame, false_share: float = 0.05, missed_share: float = 0.01, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: `id`, `spans`, an array of (kind, start, end) sorted by start, and `text_hash`.

    Kinds are assign, access, hex and random. At most `false_share` of ordinary
    names pass as random; where random strings stand out clearly from these, at
    most `missed_share` of them are missed. `text_hash` is the text's 64-bit
    hash, which tells rows with equal ids apart.
    """
    store = TableStore.fresh(documents.sparkSession, "secret-spans")
    frame = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    for name, pattern in (("assign", ASSIGNMENT), ("access", ACCESS_KEY), ("hex", HEXADECIMAL), ("long", LONG_STRING)):
        frame = add_matches(frame, name, "text", pattern)
    frame = frame.withColumn("assign", F.filter("assign", lambda m: m["found"].rlike(ASSIGNED)))
    letters = r"^[A-Za-z]+$"
    allowed = {name: limits(signs, missed_share, false_share) for name, signs in ALPHABETS.items()}

    def looks_random(found: Column) -> Column:
        length = F.least(F.char_length(found), F.lit(LONGEST)) - SHORTEST
        return ~found.rlike(letters) & (_deviation(found) <= F.get(_by_alphabet(found, allowed), length))

    tested = F.transform("long", lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), looks_random(m["found"]).alias("random")))
    mixed = F.filter("long", lambda m: m["found"].rlike("[A-Za-z]"))
    known = F.concat(*[F.transform(kind, _ranked(kind, rank)) for rank, kind in enumerate(("assign", "access", "hex"))])
    frame = frame.withColumn("long", mixed).select("id", F.xxhash64("text").alias("text_hash"), known.alias("known"), tested.alias("tested"))
    frame = store.save(frame, "strings")

    passing = F.filter("tested", lambda t: t["random"] & ~F.exists(
        "known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    frame = frame.withColumn("known", F.concat("known", F.transform(passing, _ranked("random", 3))))
    return frame.select("id", F.transform(F.sort_array("known"), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).cast(f"array<{SPAN}>").alias("spans"), "text_hash")


def hide_secrets(documents: DataFrame, label: str = "[secret]", id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, with every secret in their texts replaced by `label`."""
    found = secret_spans(documents, id_column=id_column, text_column=text_column)
    found = found.where(F.size("spans") > 0).dropDuplicates(["id", "text_hash"])
    rows = documents.select(F.struct("*").alias("row"))
    text = F.col(f"row.{text_column}")
    same = F.col(f"row.{id_column}").eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_hash"))
    hidden = F.when(F.col("spans").isNotNull(), covered(text, F.col("spans"), label)).otherwise(text)
    return rows.join(sized(found), same, "left").select(F.col("row").withField(text_column, hidden).alias("row")).select("row.*")
