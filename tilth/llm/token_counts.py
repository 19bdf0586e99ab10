"""Token counts per section of a document from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document, and
counts that don't add up.  Here the whole text is encoded once; each token's
byte span is then matched with the sections' spans, and a token that crosses a
border is allotted by a stated rule, so the sections always sum to the document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.session import read_table, ship_package

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest piece handed to the encoder at once.
PIECE = 100_000

_ENCODERS: dict[int, tuple] = {}


def _encoder(ranks: str):
    """The encoder of a rank file's text, and each token's length in bytes."""
    key = hash(ranks)
    if key not in _ENCODERS:
        import tiktoken

        by_bytes = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        sizes = np.zeros(max(by_bytes.values()) + 1, dtype=np.int64)
        for token, rank in by_bytes.items():
            sizes[rank] = len(token)
        _ENCODERS[key] = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=by_bytes, special_tokens={}), sizes
    return _ENCODERS[key]


def allot(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "most") -> np.ndarray:
    """Section of each token, both given by where they end in the same text.

    ``first`` gives a token to the section of its first byte, ``most`` to the one
    with most of its bytes, the earlier on a tie.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    section = np.searchsorted(section_ends, starts, side="right")
    if rule == "first":
        return section
    if rule != "most":
        raise ValueError(f"unknown rule {rule!r}")
    best = np.minimum(section_ends[section], token_ends) - starts
    for i in np.flatnonzero(section_ends[section] < token_ends):
        last = int(np.searchsorted(section_ends, token_ends[i], side="left"))
        for k in range(int(section[i]) + 1, last + 1):
            own = min(section_ends[k], token_ends[i]) - section_ends[k - 1]
            if own > best[i]:
                best[i], section[i] = own, k
    return section


def line_ends(data: bytes) -> np.ndarray:
    """Where each line ends in UTF-8 bytes, its line feed included."""
    ends = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def section_token_counts(docs: DataFrame, ranks: str, rule: str = "most", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every line of every document.

    Returns ``id_col``, ``section`` (line number from 1), ``start_byte``,
    ``end_byte`` and ``n_tokens``.  A null or empty text is one empty section
    without tokens; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows, sections, starts, ends, counts = [], [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    data = text.encode()
                    bounds = line_ends(data)
                    tokens = np.array(_encode_whole(encoding, text), dtype=np.int64)
                    if len(tokens):
                        n = np.bincount(allot(np.cumsum(sizes[tokens]), bounds, rule), minlength=len(bounds))
                    else:
                        n = np.zeros(len(bounds), dtype=np.int64)
                    rows.append(np.full(len(bounds), i))
                    sections.append(np.arange(1, len(bounds) + 1))
                    starts.append(np.concatenate([[0], bounds[:-1]]))
                    ends.append(bounds)
                    counts.append(n)
                made = [pa.array(np.concatenate(x).astype(t)) for x, t in ((sections, np.int32), (starts, np.int64), (ends, np.int64), (counts, np.int64))]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.concatenate(rows))), *made], ["id", "section", "start_byte", "end_byte", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"id {kind}, section int, start_byte long, end_byte long, n_tokens long").withColumnRenamed("id", id_col)


def _encode_whole(encoding, text: str) -> list[int]:
    """Tokens of a text of any length.  Very long texts are cut where the
    split pattern always begins anew: before a blank that follows a letter."""
    if len(text) <= PIECE:
        return encoding.encode_ordinary(text)
    tokens: list[int] = []
    start = 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and not (text[end] == " " and text[end - 1].isalpha() and text[end + 1 : end + 2].isalpha()):
            end += 1
        tokens += encoding.encode_ordinary(text[start:end])
        start = end
    return tokens


def document_section_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens per line of every document; the rank file defaults to the one in
    ``$TOKENIZER_DIR``."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, encoding="ascii") as f:
        return section_token_counts(read_table(spark, data_dir, "documents"), f.read())
