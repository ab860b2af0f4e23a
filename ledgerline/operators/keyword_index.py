"""First-match keyword lookup for large keyword tables.

Small tables compile to a CASE WHEN chain (see `rules` and `second_tier`),
which stays in whole-stage codegen. A chain's cost grows with its length:
each row tests every keyword until a hit, and thousands of branches no
longer fit one generated method. Past `CHAIN_LIMIT` keywords the lookup
switches to an Aho-Corasick automaton, which finds every occurring keyword
in one pass over the text whatever the table's size. It runs as an
Arrow-batched pandas UDF; the automaton is built once per Python worker from
the (bounded) keyword list shipped with the function.

The UDF returns the fields of the first entry, in matching order, whose keyword
occurs. The entries travel with the function, so the plan has the same size
for any table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHAIN_LIMIT = 256


def first_of_few(upper_text: Column, keywords_upper: list[str], entries: list[Column], miss: Column) -> Column:
    """The constant entry of the first keyword (in list order) in `upper_text`, or `miss`, by a CASE WHEN chain.

    The chain only finds the entry's place in a constant array. With entries
    built in its branches, the generated method would be too long for the JVM
    to compile and be interpreted for every row.
    """
    place = F
    for i, keyword in enumerate(keywords_upper):
        place = place.when(upper_text.contains(keyword), F.lit(i))
    return F.get(F.array(*entries, miss), place.otherwise(F.lit(len(entries))))


def first_hit(upper_text: Column, keywords_upper: list[str], entries: list[tuple], schema: str) -> Column:
    """The entry, as a struct of `schema`, of the first keyword (in list order) in `upper_text`, or null.

    The first field of an entry is never null.
    """
    keys = list(keywords_upper)
    empty_at = next((i for i, k in enumerate(keys) if k == ""), None)
    names = T.StructType.fromDDL(schema).names
    cache: dict = {}

    def automaton():
        if "a" not in cache:
            import ahocorasick
            auto = ahocorasick.Automaton()
            for i, k in enumerate(keys):
                if k and not auto.exists(k):
                    auto.add_word(k, i)
            auto.make_automaton()
            cache["a"] = auto
        return cache["a"]

    def best_entry(text: str | None) -> tuple:
        if text is None:
            return (None,) * len(names)
        hits = [i for _, i in automaton().iter(text)] if any(keys) else []
        if empty_at is not None:
            hits.append(empty_at)
        return entries[min(hits)] if hits else (None,) * len(names)

    @F.pandas_udf(schema)
    def lookup(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_entry(text) for text in texts], columns=names, dtype=object)

    found = lookup(upper_text)
    return F.when(found[names[0]].isNotNull(), found)
