"""Personal data in texts, found by cues and settled by small local parsers.

One pass of an Aho-Corasick automaton marks the cues of a text: at-signs, plus
signs, digits, `://` and the word IBAN. From each cue a parser expands to the
boundaries of the address or number and validates it: e-mail addresses, IPv4
addresses, payment cards (Luhn), phone numbers, account numbers (ISO 13616
check digits) and logins inside URLs.

Defined results for odd input: a null or empty text has no spans; each row is
judged by itself, so repeated rows give repeated results; further columns are
kept out of the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.spans import SPAN_FIELDS

KINDS = ("email", "ip", "card", "phone", "iban", "login")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[ :#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_IBAN_LENGTHS = {country: int(length) for length, countries in (entry.split(":") for entry in """
15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA
23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM
28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,MU,YE 31:MT,SC 32:LC 33:RU""".split())
                 for country in countries.split(",")}
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@")


def _automaton() -> ahocorasick.Automaton:
    cues = ahocorasick.Automaton()
    for cue, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), ("IBAN", "iban"), ("iban", "iban"),
                      *((digit, "digit") for digit in "0123456789")]:
        cues.add_word(cue, kind)
    cues.make_automaton()
    return cues


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_iban(number: str) -> bool:
    return int("".join(str(int(sign, 36)) for sign in number[4:] + number[:4])) % 97 == 1


def own_part(run: str) -> str:
    """The account number at the start of a run of capitals, digits and spaces: as long as its country's numbers are.

    It is empty if the run doesn't part there, and the whole run if the country has no fixed length.
    """
    length = _IBAN_LENGTHS.get(run[:2])
    if length is None:
        return run
    places = [at for at, sign in enumerate(run) if sign != " "]
    if len(places) < length or run[places[length - 1] + 1:][:1].strip():
        return ""
    return run[:places[length - 1] + 1]


def find_personal_data(text: str, cues: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every span, sorted."""
    found = []
    free = dict.fromkeys(KINDS, 0)  # where the next match of each kind may begin

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            found.append((start, KINDS.index(kind), end))

    for at, cue in cues.iter(text):
        if cue == "digit":
            if at >= free["ip"]:
                match = _IP.match(text, at)
                if match:
                    take("ip", at, match.end(), all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
                                                    for part in match[0].split(".")))
                else:  # no match can begin later in these digits either
                    free["ip"] = _DIGITS.match(text, at).end()
            if at >= free["card"]:
                match = _CARD.match(text, at)
                if match:
                    digits = match[0].replace(" ", "").replace("-", "")
                    take("card", at, match.end(), 14 <= len(digits) <= 19 and passes_luhn(digits))
        elif cue == "at":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            match = _DOMAIN.match(text, at + 1) if start < at else None
            if match:
                take("email", start, match.end())
            else:
                free["email"] = max(free["email"], at)
        elif cue == "plus":
            match = _PHONE.match(text, at) if at >= free["phone"] else None
            if match:
                take("phone", at, match.end(), 10 <= sum(sign.isdigit() for sign in match[0]) <= 15)
        elif cue == "scheme":
            match = _LOGIN.match(text, at + 1)
            if match:
                take("login", at + 1, match.end() - 1)
        else:
            match = _IBAN.match(text, at + 1)
            number = own_part(match[1]) if match else ""
            if number and passes_iban(number.replace(" ", "")):
                take("iban", match.start(1), match.start(1) + len(number))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cues = _automaton()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        spans = [[{"kind": KINDS[kind], "start": start, "end": end}
                  for start, kind, end in find_personal_data(text.as_py() or "", cues)] for text in batch.column("text")]
        yield pa.record_batch({"id": batch.column("id"), "spans": pa.array(spans, pa.list_(span))})


def personal_data_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: `id` and `spans`, an array of (kind, start, end) in code points, sorted by start."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([texts.schema["id"], T.StructField("spans", T.ArrayType(T.StructType.fromDDL(SPAN_FIELDS)))])
    return texts.mapInArrow(_scan, schema)
