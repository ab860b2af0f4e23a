"""Export files whose text was encoded more than once.

A faulty conversion takes the UTF-8 bytes of a file for Windows-1252 text and
encodes that as UTF-8 again. It can be undone exactly: every character then
stands for one Windows-1252 byte and the bytes are valid UTF-8, which hardly
any sound text with non-ASCII characters is. Files are judged whole.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Windows-1252; bytes it leaves unassigned stand for the control characters of the same number.
_CHARACTERS = "".join(bytes([byte]).decode("cp1252", errors="ignore") or chr(byte) for byte in range(256))
_BYTES = codecs.charmap_build(_CHARACTERS)


def restore(content: bytes) -> tuple[bytes, int | None]:
    """The content as it was before further encodings, and how many were undone; None if it isn't UTF-8."""
    undone = 0
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return content, None
    while not text.isascii():
        try:
            earlier, _ = codecs.charmap_encode(text, "strict", _BYTES)
            text = earlier.decode("utf-8")
        except UnicodeError:
            break
        content, undone = earlier, undone + 1
    return content, undone


def restored_files(files: DataFrame) -> DataFrame:
    """The files with their content restored, and `undone`, the encodings undone (null: not UTF-8)."""
    def restore_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [restore(bytes(content)) for content in batch["content"]]
            yield batch.assign(content=[content for content, _ in found],
                               undone=pd.array([undone for _, undone in found], dtype="Int32"))

    kept = files.select("file_id", "ledger_id", F.coalesce("content", F.lit(b"")).alias("content"))
    return kept.mapInPandas(restore_all, T.StructType([*kept.schema.fields, T.StructField("undone", T.IntegerType())]))
