"""Encoding texts into the pieces of a SentencePiece merge model, and decoding them.

Merging neighbours until nothing more can be merged has one result. It is also
the only row of pieces in which every two neighbours, merged anew by
themselves, come out as the same two pieces. So a text is read from the left:
an automaton gives the longest piece that begins at each place, the longest one
that gets on with its neighbour is taken, and where none does the last piece is
taken back and its place marked, so that no place is tried twice.

Texts are cut where no piece of the model can reach across, before white space,
and a worker keeps the ids of a bounded number of words.

Defined results for odd input: a null or empty text has no ids; null ids give a
null text; rows with equal ids are separate; further columns are ignored by
`encode_texts` and kept by `decode_texts`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.word_batches import parts_by_size

SPACE = "▁"  # how the model writes a space
REMEMBERED_WORDS = 400_000  # words of at most 32 characters whose ids a worker keeps, about 80 MB
REMEMBERED_PAIRS = 200_000
_NEVER = -float("inf")


class PieceTexts:
    """The texts that a model's ids stand for."""

    def __init__(self, model: bytes):
        reader = SentencePieceProcessor(model_proto=model)
        texts = []
        for number in range(reader.get_piece_size()):
            piece = reader.id_to_piece(number)
            if reader.is_byte(number):
                texts.append(bytes([int(piece[3:5], 16)]))
            elif reader.is_control(number) or reader.is_unknown(number):
                texts.append(b"" if reader.is_control(number) else " ⁇ ".encode())
            else:
                texts.append(piece.replace(SPACE, " ").encode())
        self._texts = pa.array(texts, pa.binary())
        self._adds_space = reader.normalize("a").startswith(SPACE)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """The texts of lists of ids; a missing list gives a missing text."""
        pieces = self._texts.take(ids.flatten())
        ends = np.frombuffer(pieces.buffers()[1], dtype=np.int32)[:len(pieces) + 1] if len(pieces) else np.zeros(1, int)
        joined = pieces.buffers()[2].to_pybytes() if len(pieces) else b""
        lengths = pc.list_value_length(ids).to_pylist()
        texts, at = [], 0
        for length in lengths:
            if length is None:
                texts.append(None)
                continue
            text = joined[ends[at]:ends[at + length]].decode("utf-8", errors="replace")
            texts.append(text[1:] if self._adds_space and text.startswith(" ") else text)
            at += length
        return texts


class PieceModel:
    """A merge model with byte pieces, which gives the ids of texts."""

    def __init__(self, model: bytes):
        reader = SentencePieceProcessor(model_proto=model)
        self._normalize = reader.normalize
        self._ids, self._scores, self._bytes = {}, {}, {}
        for number in range(reader.get_piece_size()):
            piece = reader.id_to_piece(number)
            if reader.is_byte(number):
                self._bytes[int(piece[3:5], 16)] = np.int32(number).tobytes()
            elif not reader.is_control(number) and not reader.is_unknown(number):
                self._ids[piece] = np.int32(number).tobytes()
                self._scores[piece] = reader.get_score(number)
        if len(self._bytes) < 256:
            raise ValueError("the model needs a piece for every byte")
        self._words = re.compile(self._word_pattern())
        self._unknown = re.compile(f"([^{re.escape(''.join(piece for piece in self._ids if len(piece) == 1))}]+)")
        self._edges = {piece: edges for piece in self._ids if (edges := self._merges_at_edges(piece))}
        # for every piece the longest other piece that it begins with
        self._shorter = {piece: next((piece[:end] for end in range(len(piece) - 1, 0, -1) if piece[:end] in self._edges), "")
                         for piece in self._edges}
        self._pieces = ahocorasick.Automaton()
        for piece in self._edges:
            self._pieces.add_word(piece, piece)
        self._pieces.make_automaton()
        self._fitting = lru_cache(REMEMBERED_PAIRS)(self._longest_fitting)
        self._known: dict[str, bytes] = {}

    def _word_pattern(self) -> str:
        """A pattern that cuts texts where no piece reaches across: before spaces, line ends, and marks after a word."""
        pairs = {one + two for piece in self._ids for one, two in zip(piece, piece[1:])}
        if any(pair[1] == SPACE != pair[0] for pair in pairs):
            return "(?s).+"
        marks = "".join(mark for mark in punctuation if not any(letter + mark in pairs for letter in ascii_letters))
        line_end = "" if "\n" in self._ids else "\n"
        return (f"{SPACE}*[A-Za-z]++(?![^{SPACE}{line_end}{re.escape(marks)}])|{SPACE}*[^{SPACE}{line_end}]+|{SPACE}+"
                + (line_end and "|\n+"))

    def _merges(self, text: str):
        """Merge neighbours, the best score first and the leftmost of equal ones; gives the parts before each merge."""
        parts = list(text)
        while True:
            scores = [self._scores.get(one + two, _NEVER) for one, two in zip(parts, parts[1:])]
            best = max(scores, default=_NEVER)
            at = scores.index(best) if best > _NEVER else -1  # the leftmost of equal ones
            yield parts, at, best
            if at < 0:
                return
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _merges_at_edges(self, piece: str) -> tuple[list, list] | None:
        """The first and the last parts that a piece has in turn, each with the score at which it is merged away.

        A merge that waits for a later one counts with that one's score. None
        if merging doesn't lead to the piece.
        """
        first, last, reached = [], [], float("inf")
        for parts, at, score in self._merges(piece):
            reached = min(reached, score)
            if at in (0, -1):
                first.append((parts[0], reached))
            if at in (len(parts) - 2, -1):
                last.append((parts[-1], reached))
        return (first, last) if parts == [piece] else None

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbours, merged anew, come out as they are: no merge across their border comes first."""
        ends, starts = self._edges[left][1], self._edges[right][0]
        i = j = 0
        while True:
            (one, until), (two, till) = ends[i], starts[j]
            across = self._scores.get(one + two, _NEVER)
            if across > until and across > till:
                return False
            if across > _NEVER and across in (until, till):  # equal scores: the order of all places decides
                return next(parts for parts, at, _ in self._merges(left + right) if at < 0) == [left, right]
            if until == till == _NEVER:
                return True
            if until >= till:
                i += 1
            else:
                j += 1

    def _longest_fitting(self, left: str, piece: str) -> str:
        """`piece`, or the longest one it begins with, that stays apart from its left neighbour; empty if none does."""
        while piece and left and not self._stay_apart(left, piece):
            piece = self._shorter[piece]
        return piece

    def _split(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all pieces."""
        longest, fitting = self._pieces.iter_long, self._fitting
        size, failed = len(text), bytearray(len(text) + 1)
        taken, at, last = [], 0, ""
        while at < size:
            piece = fitting(last, next(longest(text, at))[1])
            while not piece or failed[at + len(piece)]:
                if piece:
                    piece = fitting(last, self._shorter[piece])
                else:
                    failed[at] = 1
                    piece = taken.pop()
                    at -= len(piece)
                    last = taken[-1] if taken else ""
            taken.append(piece)
            at, last = at + len(piece), piece
        return taken

    def _word_ids(self, word: str) -> bytes:
        return b"".join(b"".join(map(self._bytes.__getitem__, run.encode()) if place % 2
                                 else map(self._ids.__getitem__, self._split(run)))
                        for place, run in enumerate(self._unknown.split(word)))  # every second run has no pieces

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit numbers."""
        known = self._known
        words = self._words.findall(self._normalize(text))
        found = list(map(known.get, words))
        for place, ids in enumerate(found):
            if ids is None:
                word = words[place]
                found[place] = ids = known.get(word) or self._word_ids(word)
                if len(word) <= 32 and len(known) < REMEMBERED_WORDS:
                    known[word] = ids
        return b"".join(found)


@lru_cache(maxsize=1)
def _piece_model(model: bytes) -> PieceModel:
    """The worker's model, which later tasks of the same worker use again."""
    return PieceModel(model)


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: `id` and its piece `ids`, without ids for its begin and end.

    `model_file` is read here and the model sent to the executors.
    """
    model = _read(model_file)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_model(model)
        for batch in batches:
            for part in parts_by_size(batch, "text"):
                ids = [pieces.encode(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *[len(one) // 4 for one in ids]])
                values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32), pa.int32())
                yield pa.record_batch({"id": part.column("id"),
                                       "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)})
    return texts.mapInArrow(encode, T.StructType([texts.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_texts(encoded: DataFrame, model_file: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """The rows of `encoded` with the text that their ids stand for, in a new column `text_column`."""
    model = _read(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTexts(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = pa.array(pieces.decode(part.column(ids_column)), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts],
                                                 names=[*part.schema.names, text_column])
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField(text_column, T.StringType())]))
