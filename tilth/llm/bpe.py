"""Byte-pair encoding and decoding with a published word-level vocabulary.

Most words need no merge loop.  A greedy longest match proposes the tokens of
every word that a task has not met before; one vectorised test over all
adjacent token pairs tells which proposals the merge rules would really give;
only the words that fail it are merged step by step, all of them side by side.
Results are those of the merge rules in every case.

The test rests on the order of merges.  Two neighbouring tokens stay apart if,
at every moment of their own build-up, no pair across their border comes
earlier in the merge list than the merge that consumes one of its two halves.
If that holds at every border of a word, the proposal is the encoding.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.session import read_table, ship_package

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
#: Words whose tokens a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000
#: Longest words that are merged side by side.
SIDE_BY_SIDE = 64
#: Rows handled at a time inside an Arrow batch.
ROWS_AT_A_TIME = 250

NEVER = np.int64(1 << 40)

ENCODED = "n_tokens long, token_ids array<int>"
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"

def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes words with a vocabulary in the JSON format of the tokenizers
    library: merges with a word-end mark, lower case, white space dropped."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = {i: t for t, i in (self.ids | self.special).items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(split["pattern"]["Regex"])
        self.letters = _byte_letters()

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([self.ids[m[side]] for m in merges], dtype=np.int64) for side in (0, 1))
        made = np.array([self.ids[a + b] for a, b in merges], dtype=np.int64)
        size = max(*self.ids.values(), *self.special.values()) + 1
        self.rank = np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        order = np.arange(len(merges))
        self.rank[made], self.left[made], self.right[made] = order, left, right
        self.made = made
        self.merge_rank = {(a, b): (r, m) for a, b, r, m in zip(left.tolist(), right.tolist(), order.tolist(), made.tolist(), strict=True)}
        keys = left << 32 | right
        by_key = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[by_key], order[by_key]
        self.proposable = self._reachable_tokens(left, right, made)
        self.longest: dict[str, int] = {}
        for t in self.proposable:
            self.longest[t[:3]] = max(len(t), self.longest.get(t[:3], 3))
        self.spelled_ids = np.array([str(i) for i in range(size)], dtype=object)
        self.spelled_texts = np.array([self.texts.get(i, "") for i in range(size)], dtype=object)
        # The first letters of a word, and its last one, as tokens.
        self.letter_ids = np.array([[self.ids.get(chr(c) + end, -1) for c in range(0x200)] for end in ("", WORD_END)])
        self.forget()

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbouring tokens, whether the merge rules leave
        the border between them alone (up to the merge ``until``, if given)."""
        a, b = a.astype(np.int64), b.astype(np.int64)
        a_ends = np.full(len(a), NEVER) if until is None else until.copy()
        b_ends = a_ends - 1
        fits = np.ones(len(a), dtype=bool)
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            across = self._pair_rank(x, y)
            # Of equal merges the leftmost comes first: the one inside the left
            # token before the one across, and that before the right token's.
            joined = (across < a_ends[open_]) & (across <= b_ends[open_])
            fits[open_[joined]] = False
            rx, ry = self.rank[x], self.rank[y]
            go_on = ~joined & ((rx >= 0) | (ry >= 0))
            open_, x, y, rx, ry = open_[go_on], x[go_on], y[go_on], rx[go_on], ry[go_on]
            undo_left = rx > ry
            i, j = open_[undo_left], open_[~undo_left]
            a_ends[i], a[i] = rx[undo_left], self.right[x[undo_left]]
            b_ends[j], b[j] = ry[~undo_left], self.left[y[~undo_left]]
        return fits

    def _reachable_tokens(self, left: np.ndarray, right: np.ndarray, made: np.ndarray) -> dict[str, int]:
        """Tokens that the merge rules give for their own text."""
        fits = self.compatible(left, right, until=np.arange(len(made)))
        reached = np.ones(len(self.rank), dtype=bool)
        for a, b, m, fit in zip(left.tolist(), right.tolist(), made.tolist(), fits.tolist(), strict=True):
            reached[m] = fit and reached[a] and reached[b]
        return {t: i for t, i in self.ids.items() if reached[i]}

    def propose(self, word: str) -> list[int]:
        """Longest match first, from left to right; ``word`` in byte letters."""
        tokens, at, n = [], 0, len(word)
        known, longest = self.proposable.get, self.longest.get
        whole = word + WORD_END
        while at < n:
            if (last := known(whole[at:])) is not None:
                tokens.append(last)
                break
            end = min(n - 1, at + longest(word[at : at + 3], 2))
            while (token := known(word[at:end])) is None:
                end -= 1
            tokens.append(token)
            at = end
        return tokens

    def merge(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply the merge rules step by step, to many words side by side.

        ``words`` are in byte letters and have about the same length.  Each step does
        the next merge of every word; words without one are given out, as their
        places in the list and their tokens, one row each.
        """
        sizes = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        column = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        tokens = np.full((len(words), sizes.max()), -1, dtype=np.int64)
        last = column == np.repeat(sizes, sizes) - 1
        tokens[np.repeat(np.arange(len(words)), sizes), column] = self.letter_ids[last.astype(np.int8), letters]
        ranks, place = self._pair_rank(tokens[:, :-1], tokens[:, 1:]), np.arange(len(words))
        while len(place):
            if not ranks.shape[1]:
                yield place, tokens
                return
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(place)), at]
            more = best < NEVER
            if not more.all():
                yield place[~more], tokens[~more]
                place, tokens, ranks, at, best = (x[more] for x in (place, tokens, ranks, at, best))
            # The pair becomes one token; what follows moves up by one.
            row, columns = np.arange(len(place)), np.arange(tokens.shape[1] - 1)
            tokens = np.take_along_axis(tokens, columns + (columns > at[:, None]), axis=1)
            tokens[row, at] = self.made[best]
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < ranks.shape[1])
            ranks[before, at[before] - 1] = self._pair_rank(tokens[before, at[before] - 1], tokens[before, at[before]])
            ranks[after, at[after]] = self._pair_rank(tokens[after, at[after]], tokens[after, at[after] + 1])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of words in byte letters: propose, test, and merge the rest.

        Returns all tokens, and where those of each word begin and how many they are.
        """
        proposals = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, proposals), dtype=np.int64, count=len(words))
        flat = np.fromiter(chain.from_iterable(proposals), dtype=np.int64, count=int(sizes.sum()))
        first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = owner[1:] == owner[:-1]
        fits = self.compatible(flat[:-1][inside], flat[1:][inside])
        failed = np.unique(owner[1:][inside][~fits])
        found, end = [flat], len(flat)

        def put(place: np.ndarray, tokens: np.ndarray) -> None:
            nonlocal end
            real = tokens >= 0
            sizes[place] = real.sum(axis=1)
            first[place] = end + np.cumsum(sizes[place]) - sizes[place]
            found.append(tokens[real])
            end += len(found[-1])

        lengths = np.array([len(words[i]) for i in failed.tolist()], dtype=np.int64)
        for i in failed[lengths > SIDE_BY_SIDE].tolist():
            put(np.array([i]), np.array([self.merge_long(words[i])]))
        widths = [0, *(w for w in (6, 8, 10, 13, 17, 24, 36) if w < SIDE_BY_SIDE), SIDE_BY_SIDE]
        for low, high in zip(widths, widths[1:]):
            alike = failed[(lengths > low) & (lengths <= high)]
            if len(alike):
                for place, tokens in self.merge([words[i] for i in alike.tolist()]):
                    put(alike[place], tokens)
        return np.concatenate(found).astype(np.int32), first, sizes

    def merge_long(self, word: str) -> list[int]:
        """The same as :meth:`merge` for one word of any length, with a heap of
        pairs over a linked list instead of a scan for each merge."""
        import heapq

        tokens = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + WORD_END]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        ranks, end = self.merge_rank, len(tokens)
        heap = [(*ranks[p], i, *p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in ranks]
        heapq.heapify(heap)
        while heap:
            _, made, i, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j == end or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = made, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < end and (pair := (tokens[k], tokens[after[k]])) in ranks:
                    heapq.heappush(heap, (*ranks[pair], k, *pair))
        return [t for t in tokens if t >= 0]

    def forget(self) -> None:
        """Drop all remembered words but the special tokens."""
        self.known = {text: i for i, text in enumerate(self.special)}
        self.tokens = np.array(list(self.special.values()), dtype=np.int32)
        self.first, self.sizes = np.arange(len(self.special)), np.ones(len(self.special), dtype=np.int64)

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not remembered yet."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = [w for w in words if w not in self.known]
        if new:
            plain = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters) for w in new]
            tokens, first, sizes = self.encode_words(plain)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.first, self.sizes = np.r_[self.first, first + len(self.tokens)], np.r_[self.sizes, sizes]
            self.tokens = np.r_[self.tokens, tokens]

    def split(self, text: str) -> list[str]:
        """The text's words in lower case, without white space, special tokens as they are."""
        parts = self.special_pattern.split(text) if self.special_pattern and "<|" in text else [text]
        words = []
        for i, part in enumerate(parts):
            if i % 2:
                words.append(part)
                continue
            # One capital sigma has two small forms in running text; the
            # vocabulary's lower case always takes the first.
            plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            words += self.word_pattern.findall(plain.lower())
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self.split(t) for t in texts]
        words = list(chain.from_iterable(split))
        self.learn(set(words))
        at = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        sizes = self.sizes[at]
        ends = np.r_[0, np.cumsum(sizes)]
        tokens = self.tokens[np.repeat(self.first[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.cumsum([0, *map(len, split)])]
        return [tokens[a:b] for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts with their word-end marks, joined by spaces."""
        return " ".join(self.spelled_texts[ids].tolist())


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def _ids(codec: BytePairCodec, ids: np.ndarray) -> dict:
    return {"n_tokens": len(ids), "token_ids": ids}


def _digests(codec: BytePairCodec, ids: np.ndarray) -> dict:
    return {"n_tokens": len(ids), "ids_sha256": _digest(" ".join(codec.spelled_ids[ids].tolist())), "decoded_sha256": _digest(codec.decode(ids))}


_CODECS: dict[str, BytePairCodec] = {}


def _codec(definition: str) -> BytePairCodec:
    """One codec per Python worker, so its tables are built once."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = BytePairCodec(definition)
    return _CODECS[key]


def _encoded(docs: DataFrame, definition: str, text_col: str, carry: list[str], columns: str, row) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    source = docs.select(*[F.col(f"`{c}`") for c in carry], F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("__text"))
    kept = source.drop("__text").schema
    names = [c.split()[0] for c in columns.split(", ")]
    for c in names:
        if c in carry:
            raise ValueError(f"the input's column {c} would clash with a result column; rename it first")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                found = [row(codec, ids) for ids in codec.encode(part.column(part.num_columns - 1).to_pylist())]
                made = [pa.array([f[n] for f in found], type=_ARROW[n]) for n in names]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], [*part.schema.names[:-1], *names])
        codec.forget()  # the worker may serve other jobs next

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), columns])
    return source.mapInArrow(encode, schema)


_ARROW = {"n_tokens": pa.int64(), "token_ids": pa.list_(pa.int32()), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, read once on the machine that plans the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Token ids of every document's whole text.

    Returns the columns named in ``carry`` (all but the text, if None) with
    ``n_tokens`` and ``token_ids``.  A null text counts as empty and has no
    tokens; repeated rows stay repeated; an empty table gives an empty table.
    """
    carry = [c for c in docs.columns if c != text_col] if carry is None else carry
    return _encoded(docs, vocabulary, text_col, carry, ENCODED, _ids)


def decode_documents(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Append the text that the tokens spell, joined by spaces with their
    word-end marks, as the vocabulary's own decoder gives it.  Null ids give null.
    Ids that the vocabulary lacks are passed over.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def spell(ids):
        import pandas as pd

        texts = _codec(shared.value).texts
        return pd.Series([None if x is None else " ".join(texts[i] for i in x if i in texts) for x in ids], dtype=object)

    return encoded.withColumn(text_col, spell(F.col(f"`{ids_col}`")))


def document_token_digests(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; one row each with its token count and
    the digests of its ids and of the decoded text.

    ``vocabulary_path`` defaults to the word vocabulary in ``$TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = read_table(spark, data_dir, "documents")
    return _encoded(docs, read_vocabulary(path), "text", ["doc_id"], DIGESTS, _digests)
