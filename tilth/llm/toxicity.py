"""Toxicity scores that see through disguised words.

Writers hide insults behind digits, symbols, spacing and repeated letters.  Each
disguised word spans a small lattice of letters it may stand for; the likeliest
path under a character language model of the corpus restores it.  The restored
words are then scored with evidence learned from labelled documents: how surely
a word, or the beginning of a word, occurs in toxic documents only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.labelled import fold, labelled_rows
from tilth.session import fresh_dir, read_table, ship_package

#: Labelled documents that the evidence is learned from, at most.
TRAINING_DOCUMENTS = 7_000
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2

#: Letters that a sign may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "¡": "i", "(": "c", "ß": "b",
}
#: Signs that may also be mere separators inside a word.
SEPARATORS = "!$|+.-_*~'`^:,/\\#%&()"
#: Between glued words: any separator, or only those that stand for no letter.
GLUE = [re.compile(rf"[{re.escape(''.join(signs))}]+") for signs in (SEPARATORS, sorted(set(SEPARATORS) - set(DISGUISES)))]
#: Lengths of the word beginnings that carry evidence besides whole words.
BEGINNINGS = range(4, 10)
#: Standard errors by which evidence must stay sure; lets rare words carry little.
CAUTION = 4.0
REMEMBERED_WORDS = 150_000

WORD = re.compile(r"[^\W\d_]+")
#: A letter or a sign for one, and what may lie between two of them.  A bar is a
#: sign as well as a gap: it counts as a gap here, and may lead or end the run.
UNIT = rf"(?:[^\W_]|[{re.escape(''.join(c for c in DISGUISES if not c.isalnum() and c != '|'))}])"
GAP = r"(?:[ .\-*~]{1,3}(?:[|_][ .\-*~]{0,3})*|(?:[|_][ .\-*~]{0,3})+)"
SPACED = re.compile(rf"(?<!\w)(?:\|[ .\-*~]{{1,3}}){{0,2}}(?:{UNIT}{GAP}){{2,}}{UNIT}(?!\w)(?:[ .\-*~]{{1,3}}\|(?!\w)){{0,2}}")
LETTERS = 28
OTHER, BORDER, SKIP = 26, 27, 255


def _byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte of lower- or upper-case text: a-z, another letter
    (counted at its first byte), or a border between words."""
    classes = np.full(256, BORDER, dtype=np.uint8)
    for i in range(26):
        classes[ord("a") + i] = classes[ord("A") + i] = i
    classes[0x80:0xC0], classes[0xC0:] = SKIP, OTHER
    return classes


BYTE_CLASSES = _byte_classes()


def letter_counts(texts: Iterable[str]) -> np.ndarray:
    """How often each run of three letter classes occurs."""
    total = np.zeros(LETTERS**3, dtype=np.int64)
    for text in texts:
        letters = BYTE_CLASSES[np.frombuffer(f"  {text}  ".encode("utf-8", "surrogatepass"), dtype=np.uint8)]
        letters = letters[letters != SKIP].astype(np.int32)
        total += np.bincount(letters[:-2] * LETTERS**2 + letters[1:-1] * LETTERS + letters[2:], minlength=LETTERS**3)
    return total


def corpus_letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """:func:`letter_counts` over every whole text; each task sends one small table."""
    ship_package(docs.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                total += letter_counts(["\n".join(x for x in batch.column(0).slice(start, 200).to_pylist() if x)])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["run", "n"])

    counts = docs.select(F.col(text_col)).mapInArrow(count, "run int, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(LETTERS**3, dtype=np.int64)
    total[counts["run"].to_numpy(dtype=int)] = counts["n"].to_numpy()
    return total


class ToxicityModel:
    """Letter model, evidence of words and word beginnings, and the calibration
    that turns a document's strongest evidence into a probability."""

    def __init__(self, letters: np.ndarray, evidence: dict[str, float]):
        self.letters = letters
        self.evidence = evidence
        self.weights = np.zeros(2)
        self._ready()

    def _ready(self) -> None:
        words = [w for w in self.evidence if len(w) > 3]
        known = letter_counts(words) * (0.02 * self.letters.sum() / max(1, 4 * len(words)))
        runs = (self.letters + known + 0.05).reshape(LETTERS, LETTERS, LETTERS)
        self.costs = -np.log(runs / runs.sum(axis=2, keepdims=True))
        self.longest = max(map(len, self.evidence), default=0)
        self.words: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return {"letters": self.letters, "evidence": self.evidence, "weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._ready()

    def restore(self, token: str) -> list[str]:
        """The likeliest letters behind each run of a sign in a disguised token
        (lower case): each sign is a letter it may stand for or nothing, each run
        of a letter one or two of it."""
        costs, paths = self.costs, {(BORDER, BORDER): (0.0, None)}
        for run in re.finditer(r"(.)\1*", token):
            sign, n = run[1], len(run[0])
            letters = sign if sign.isalpha() and sign not in DISGUISES else DISGUISES.get(sign, "") + sign * sign.isalpha()
            ways = [(c * k, 0.4 * (k != n) + 0.7 * (c != sign)) for c in letters for k in ({n} if n < 3 else {1, 2})]
            if sign in SEPARATORS or not ways:
                ways.append(("", 1.0 if sign not in DISGUISES else 6.0))
            reached: dict = {}
            for (a, b), (cost, before) in paths.items():
                for added, extra in ways:
                    x, y, total = a, b, cost + extra
                    for c in added:
                        z = ord(c) - 97 if "a" <= c <= "z" else OTHER
                        total += costs[x, y, z]
                        x, y = y, z
                    if (x, y) not in reached or total < reached[x, y][0]:
                        reached[x, y] = (total, (before, added))
            paths = reached
        end = min(paths, key=lambda at: paths[at][0] + costs[at][BORDER])
        step, letters = paths[end][1], []
        while step:
            step, added = step
            letters.append(added)
        return letters[::-1]

    def of_hidden(self, token: str, anywhere: bool = False) -> float:
        """Strongest evidence in a disguised token.  A word may begin at its start
        and after each separator, or ``anywhere``."""
        letters = self.restore(token)
        starts, at = {0}, 0
        for run, added in zip(re.finditer(r"(.)\1*", token), letters, strict=True):
            if anywhere:
                starts.update(range(at, at + len(added)))
            at += len(added)
            if run[1] in SEPARATORS:
                starts.add(at)
        word = "".join(letters)
        # One letter more than the longest known word tells a whole word from a beginning.
        return max(self.of_word(word[i : i + self.longest + 1]) for i in starts)

    def of_word(self, word: str) -> float:
        known = self.evidence.get
        return max(known(word, 0.0), *(known(word[:k], 0.0) for k in BEGINNINGS))

    def of_token(self, token: str) -> float:
        """Strongest evidence in a piece of text between white space (lower case)."""
        found = max(map(self.of_word, WORD.findall(token)), default=0.0)
        if token.isalpha() and not re.search(r"(.)\1\1", token):
            return found
        core = re.sub(r"^([^\w$@!|+€£]+)|(?<=\w)(\W)\2+$|[^\w$@!|+€£]+$", "", token)
        for part in {core}.union(*(glue.split(core) for glue in GLUE)):
            if len(part) >= 3 and any(c.isalpha() for c in part) and not (part.isalpha() and not re.search(r"(.)\1\1", part)):
                found = max(found, self.of_hidden(part))
        return found

    def strongest(self, text: str) -> float:
        """Strongest evidence in a whole text."""
        text = text.lower()
        tokens = set(text.split())
        if new := [t for t in tokens if t not in self.words]:
            if len(self.words) + len(new) > REMEMBERED_WORDS:
                self.words, new = {}, list(tokens)
            self.words.update((t, self.of_token(t)) for t in new)
        found = max(map(self.words.__getitem__, tokens), default=0.0)
        for spaced in set(SPACED.findall(text)):
            signs = re.sub(r"[ .\-_*~]+", "", spaced)
            for joined in {signs, signs.replace("|", "")}:
                if len(joined) > 3:
                    # Letters may precede the hidden word ("a s t u p i d"): try each start.
                    found = max(found, self.of_hidden(joined, anywhere=True))
        return found

    def score(self, text: str) -> float:
        z = self.weights[0] + self.weights[1] * self.strongest(text)
        return float(1 / (1 + np.exp(-z)))


def terms(text: str) -> set[str]:
    """Words of a text and their beginnings."""
    return {t for w in set(WORD.findall(text.lower())) for t in (w, *(w[:k] for k in BEGINNINGS if k < len(w)))}


def learn_evidence(sample: DataFrame) -> dict[str, float]:
    """Evidence of each word and word beginning from rows of ``text`` and ``label``.

    It is the lower confidence bound of the share of toxic documents among those
    with the word, less what chance gives.  Only terms above chance are returned.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents: Counter = Counter()
            toxic: Counter = Counter()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                found = terms(text.as_py())
                documents.update(found)
                if label.as_py():
                    toxic.update(found)
            columns = [pa.array(list(documents), pa.string()), pa.array(list(documents.values()), pa.int64()), pa.array([toxic[t] for t in documents], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["term", "n", "hits"])

    base = sample.agg(F.avg("label")).first()[0] or 0.0
    counts = sample.select("text", "label").mapInArrow(count, "term string, n long, hits long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    n, share, z2 = F.col("n"), F.col("hits") / F.col("n"), CAUTION**2
    sure = (share + z2 / (2 * n) - CAUTION * F.sqrt(share * (1 - share) / n + z2 / (4 * n * n))) / (1 + z2 / n)
    found = counts.where("hits >= 3").select("term", sure.alias("sure")).where(F.col("sure") > base).orderBy("term").collect()
    return {r["term"]: (r["sure"] - base) / (1 - base) for r in found}


def learn(letters: np.ndarray, sample: DataFrame) -> ToxicityModel:
    """Learn evidence and calibration from rows of ``text`` and 0/1 ``label``.

    The texts stay in the tasks: words are counted and documents are rated there.
    Without documents of both labels every text gets the same score.
    """
    ship_package(sample.sparkSession)
    model = ToxicityModel(letters, learn_evidence(sample))
    shared = sample.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def strongest(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.strongest(t) for t in texts], dtype=float)

    rated = sample.select("label", strongest("text").alias("strongest")).toPandas().sort_values(["label", "strongest"])
    shared.destroy()
    labels = rated["label"].to_numpy(dtype=float)
    if 0 < labels.sum() < len(labels):
        model.weights = _logistic(rated["strongest"].to_numpy(), labels)
    else:
        model.weights = np.array([4.0 if labels.any() else -4.0, 0.0])
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Intercept and slope of a logistic regression on one feature, by Newton steps."""
    design, w = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + ridge * w
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Count the letters of the whole corpus and learn from at most ``most``
    labelled documents outside the held-out fold."""
    place = fresh_dir(docs.sparkSession, "toxicity-sample")
    labelled_rows(docs, labels, label_col, FOLDS, HELD_OUT, most).write.parquet(place)
    return learn(corpus_letter_counts(docs), docs.sparkSession.read.parquet(place))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Append each document's probability of being toxic.

    Null and empty texts hold no evidence and get the score of a clean document.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t or "") for t in texts], dtype=float)

    return docs.withColumn(score_col, score(F.col(text_col)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: fold membership, score and decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity_scores(docs, model, score_col="score").select(
        "doc_id",
        (F.coalesce(fold("doc_id", FOLDS), F.lit(-1)) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity stays below the threshold, columns unchanged."""
    scored = toxicity_scores(docs, fit_toxicity(docs, labels), score_col="__toxicity")
    return scored.where(F.col("__toxicity") < THRESHOLD).drop("__toxicity")
