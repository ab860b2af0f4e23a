"""How far a string may deviate from randomness and still be reported as random.

The limits come from two fixed simulations with the tests of `secrets`: of
strings drawn evenly from an alphabet, and of ordinary names, which join common
words and numbers the way file names, page addresses and identifiers do. They
depend on a string's alphabet and length only, never on the texts at hand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHORTEST, LONGEST = 16, 96  # longer strings are measured by the limit of the longest
DRAWN = 2000  # strings of each kind and length

_WORDS = """the and for are but not you all any can had her was one our out day get has him his how man new now old see
two way who did its let put say she too use time year people take good some could them other than then look only come over
think also back after work first well even want because these give most about which their there would make like into
house river market report summer history music travel garden kitchen school project update system server client
message window button image photo video order price product account release version document function request response
handler manager default config index number string value table column filter search result user name date
und der die das nicht mit auf ein eine von haus strasse zeitung stadt jahr leben arbeit wasser
les des une dans pour avec est sur pas maison ville jour monde temps homme femme
los las una con por para casa ciudad tiempo mundo vida trabajo noche""".split()


def deviations(values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the squared deviations of the three tests, for each row of places in an alphabet of `size` signs."""
    rows, n = values.shape
    counts = np.bincount((values + np.arange(rows)[:, None] * size).ravel(), minlength=rows * size).reshape(rows, size)
    even = (size / n * (counts ** 2).sum(axis=1) - n - (size - 1)) / np.sqrt(2 * (size - 1))
    high, centred = 2 * values >= size, values - (size - 1) / 2
    runs = ((high[:, 1:] != high[:, :-1]).sum(axis=1) - (n - 1) / 2) / (np.sqrt(n - 1) / 2)
    serial = (centred[:, 1:] * centred[:, :-1]).sum(axis=1) / (np.sqrt(n - 1) * (size * size - 1) / 12)
    return even ** 2 + runs ** 2 + serial ** 2


def _names(alphabet: str, rng: np.random.RandomState) -> np.ndarray:
    """Places in the alphabet of the signs of ordinary names, one name of the greatest length a row."""
    marks = [mark for mark in "-_/" if mark in alphabet]
    places = np.full(128, -1)
    places[[ord(sign) for sign in alphabet]] = np.arange(len(alphabet))
    names = []
    for _ in range(DRAWN):
        mark = marks[rng.randint(len(marks))] if marks and rng.randint(4) else ""
        parts = [_WORDS[at] for at in rng.randint(len(_WORDS), size=LONGEST)]
        parts[rng.randint(3)] = str(rng.randint(10 ** rng.randint(1, 5)))
        if marks and not mark:
            parts = [part.capitalize() for part in parts]
        name = mark.join(parts)[:LONGEST]
        names.append(places[np.frombuffer((name if "a" in alphabet else name.upper()).encode(), dtype=np.uint8)])
    return np.array(names)


@lru_cache
def limits(alphabet: str, missed_share: float, false_share: float) -> list[float]:
    """The largest deviation to report, for each length from SHORTEST to LONGEST.

    At most `missed_share` of random strings deviate more, unless more than
    `false_share` of ordinary names would deviate less: then the limit is lower.
    """
    rng = np.random.RandomState(1)  # its numbers are the same in every version of numpy
    drawn = rng.randint(len(alphabet), size=(DRAWN, LONGEST))
    names = _names(alphabet, rng) if "z" in alphabet.lower() else None
    found = []
    for length in range(SHORTEST, LONGEST + 1):
        limit = np.quantile(deviations(drawn[:, :length], len(alphabet)), 1 - missed_share)
        if names is not None:
            limit = min(limit, np.quantile(deviations(names[:, :length], len(alphabet)), false_share))
        found.append(float(limit))
    return found
