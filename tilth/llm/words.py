"""Words of many texts at once, by Arrow's string kernels.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z become
lower case, other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What lies between words once A-Z are in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text that are split at a time.
BYTES_AT_A_TIME = 4_000_000


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the index of the text that each is in.

    Null and empty texts have no words.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN)
    words, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    # A text that begins or ends between words has an empty part there.
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), owner.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)


def portions(rows: pa.RecordBatch, texts: pa.Array, most: int = BYTES_AT_A_TIME) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The rows and their texts in slices of about ``most`` bytes."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield rows.slice(start, end - start), texts.slice(start, end - start)
