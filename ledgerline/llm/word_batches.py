"""Words of many texts found in one pass, for functions that read Arrow batches.

The texts of a part are joined with a separator that no word holds, one
regular expression finds all words, and the texts' offsets tell which word
belongs to which text. Parts are cut by size, so memory follows the length
of the texts and not their number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 4_000_000
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def parts_by_size(batch: pa.RecordBatch, column: str, part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts hold about `part_bytes`; a longer text is a part by itself."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // part_bytes
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(bounds, bounds[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def words_of(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """All words, A-Z in lower case, as UTF-8, and for each the number of its text; a null text has none."""
    contents = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    found = [(word.start(), word.group()) for word in _WORD.finditer(b"\n".join(contents).lower())]
    ends = np.cumsum([len(content) + 1 for content in contents])
    starts = np.fromiter((start for start, _ in found), np.int64, len(found))
    return [word for _, word in found], np.searchsorted(ends, starts, side="right")
