"""Packing tokenized documents into fixed windows for training.

Each document is tokenized, closed with an end id and cut into full windows
and one remainder. A plan made from the number of pieces of each length says
which lengths share a window; the pieces of a length are numbered across the
cluster and the number decides a piece's window and offset.

Defined results for odd input: a null or empty text is the end id alone; rows
with equal ids are separate documents; an empty table gives no pieces; further
columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.packing_plan import plan_windows
from ledgerline.sources.store import TableStore

REMEMBERED = 400_000  # words of at most 32 characters whose ids a worker keeps (about 80 MB)
SPREAD = 64           # parts in which the pieces of one length are numbered

# words, cut before the marks that follow their ASCII letters
_WORD = re.compile(r"[A-Za-z]++(?![^\s!#$%&*+,\-./:;=?|])|\S+")
# how the split pattern of a tokenizer ends that takes letters, digits and marks apart and drops white space
_APART = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _takes_words_apart(definition: str) -> bool:
    """Whether a tokenizer lower-cases texts and encodes words, and the marks after them, each by themselves."""
    steps = json.loads(definition)
    lowers = '"Lowercase"' in json.dumps(steps["normalizer"])
    splits = [step for step in (steps["pre_tokenizer"] or {}).get("pretokenizers", []) if step["type"] == "Split"]
    return lowers and any(step["invert"] and step["behavior"] == "Removed"
                          and step["pattern"].get("Regex", "").endswith(_APART) for step in splits)


class WordTokenizer:
    """Ids of texts. Where the tokenizer takes words apart, each is encoded once, otherwise whole texts are."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = _takes_words_apart(definition)
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", done.ids).tobytes()
                for done in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if not self._by_word or any(sign in text for sign in "\x1c\x1d\x1e\x1f"):  # white space here, not for the tokenizer
            return self._encode([text])[0]
        if text.isascii() and "<|" not in text:  # special tokens are told by case
            text = text.lower()
        known, words = self._known, _WORD.findall(text)
        found = list(map(known.get, words))
        if None in found:
            missing = list({word for word, ids in zip(words, found) if ids is None})
            new = dict(zip(missing, self._encode(missing)))
            if len(known) < REMEMBERED:
                known.update((word, ids) for word, ids in new.items() if len(word) <= 32)
            found = [new[word] if ids is None else ids for word, ids in zip(words, found)]
        return b"".join(found)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, which later tasks of the same worker use again."""
    return WordTokenizer(definition)


def _cut(definition: str, end_id: int, window: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            of, starts, lengths, checks, totals = [], [], [], [], []
            for number, text in enumerate(batch.column("text")):
                ids = tokenizer.ids(text.as_py() or "") + end
                for start in range(0, len(ids), 4 * window):
                    piece = ids[start:start + 4 * window]
                    of.append(number)
                    starts.append(start // 4)
                    lengths.append(len(piece) // 4)
                    checks.append(zlib.crc32(piece))
                    totals.append(len(ids) // 4)
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(of, pa.int64())), "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(checks, pa.int64()),
                "doc_tokens": pa.array(totals, pa.int64())})
    return cut


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in parts so that a frequent length isn't one task's work."""
    part = F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(SPREAD))
    pieces = pieces.withColumn("part", part)
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("id", "start")
    return (pieces.withColumn("number", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["length", "part"])  # at most SPREAD rows for each length
            .withColumn("number", F.col("number") + F.col("before")).drop("part", "before"))


def _place(plan: list[tuple[tuple[int, ...], int]], window: int):
    """Window and offset of the piece with a given length and number."""
    first, taken, rows = 0, np.zeros(window + 1, dtype=np.int64), []
    for mix, times in plan:
        offset = 0
        for length in mix:
            rows.append((length, taken[length], first, offset))
            taken[length] += times
            offset += length
        first += times
    length, start, sequence, offset = (np.array(column, dtype=np.int64) for column in zip(*rows))
    order = np.lexsort((start, length))
    keys = (length[order] << 48) + start[order]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            row = order[np.searchsorted(keys, (lengths << 48) + numbers, side="right") - 1]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "number"}
            yield pa.record_batch(columns | {"sequence_id": sequence[row] + numbers - start[row], "offset": offset[row]})
    return place


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: `id`, `start`, `length`, `ids_crc32`, `doc_tokens`, `sequence_id` and `offset`.

    `tokenizer_file` is read here and its definition sent to the executors.
    `ids_crc32` is the checksum of the piece's ids as little-endian unsigned
    32-bit numbers; the pieces of a document, by `start`, hold all its ids.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    longs = [T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32", "doc_tokens")]
    pieces = TableStore.fresh(documents.sparkSession, "packing").save(
        texts.mapInArrow(_cut(definition, end_id, window), T.StructType([texts.schema["id"], *longs])), "pieces")
    counts = np.zeros(window + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row for each length up to the window's
        counts[row["length"]] = row["count"]
    placed = T.StructType([texts.schema["id"], *longs,
                           *[T.StructField(name, T.LongType()) for name in ("sequence_id", "offset")]])
    if not counts.any():
        return documents.sparkSession.createDataFrame([], placed)
    numbered = _numbered(pieces).select("id", "start", "length", "ids_crc32", "doc_tokens", "number")
    return numbered.mapInArrow(_place(plan_windows(counts, window), window), placed)
