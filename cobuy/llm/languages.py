"""Language identification in two steps: the family first, then the language within it.

Texts are vectors of hashed three-byte sequences. Both steps use linear support
vector machines, one for each pair of classes. They are fitted on the driver
on a bounded sample: ``SAMPLE`` labelled texts of each language.
"""

from itertools import combinations
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.batches import pieces
from cobuy.operators.joins import maybe_broadcast
from cobuy.sources.workspace import work_root

SAMPLE = 400
FEATURES = 4096
UNKNOWN = "und"

# ISO 639-1 codes by family; a code not listed is a family of its own.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd gv kw",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indic": "bn gu hi mr ne or pa sd si ur",
    "iranian": "fa ku ps tg",
    "romance": "ca co es fr gl it oc pt ro sc",
    "semitic": "am ar he mt ti",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az ba kk ky tk tr tt ug uz",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Letters and non-ASCII bytes stay, A-Z as a-z; all else is a gap.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def features(text: bytes | None) -> np.ndarray:
    """The text as a vector of length 1: square roots of its counts, and a constant."""
    b = np.frombuffer((text or b"").translate(_FOLD), np.uint8).astype(np.uint32)
    codes = b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]
    codes = codes[codes != 0x202020]
    counts = np.sqrt(np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES))
    counts = counts / max(1.0, float(np.linalg.norm(counts)))
    return np.append(counts, 1.0).astype(np.float32)


def _machine(x: np.ndarray, y: np.ndarray, steps: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; both classes weigh the same."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slope = -2 * (share * y * np.maximum(0, 1 - y * (x @ ahead))) @ x + ridge * ahead
        new = ahead - 0.25 * slope
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


class PairwiseVote:
    """One machine for each pair of classes; a class is as likely as its pairs say together."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((len(self.pairs), x.shape[1]), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            rows = np.isin(labels, [self.classes[a], self.classes[b]])
            self.weights[k] = _machine(x[rows], np.where(labels[rows] == self.classes[a], 1, -1).astype(np.float32))

    def best(self, x: np.ndarray) -> tuple[str, float]:
        odds = np.zeros(len(self.classes))
        for (a, b), margin in zip(self.pairs, self.weights @ x):
            odds[a] -= np.logaddexp(0, -4 * margin)
            odds[b] -= np.logaddexp(0, 4 * margin)
        shares = np.exp(odds - odds.max())
        return self.classes[int(odds.argmax())], float(shares.max() / shares.sum())


class LanguageModel:
    """Predicts a family, then a language within it."""

    def __init__(self, x: np.ndarray, labels: list[str]):
        families = np.array([_FAMILY.get(label, label) for label in labels])
        self.family = PairwiseVote(x, families)
        self.within = {f: PairwiseVote(x[families == f], np.array(labels)[families == f]) for f in self.family.classes}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.within or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = features(text.encode())
        family, sure = self.family.best(x)
        language, surer = self.within[family].best(x)
        return language, sure * surer


def fit_languages(docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Fit a model on the ``usable`` rows that have a language, ``SAMPLE`` of each at most.

    The sample holds the rows with the smallest hashes of their ids. A
    language's number of rows tells below which hash they surely lie, so only
    a few rows of a large language are ranked.
    """
    known = docs.where(usable & F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    share = F.least(F.lit(1.0), (2 * SAMPLE + 100) / F.count(F.lit(1)))
    bounds = known.groupBy("lang").agg((share * 2.0**64 - 2.0**63).alias("bound"))
    low = known.join(maybe_broadcast(bounds), "lang").where(F.xxhash64("id").cast("double") <= F.col("bound"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = low.withColumn("place", place).where(F.col("place") <= SAMPLE).select("id", "lang")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = pa.array([features(t).tobytes() for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["lang"], found], names=["lang", "x"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # The sample has a bounded number of rows, so it may be broadcast.
    rows = (texts.join(F.broadcast(chosen), "id").select("lang", "text")
            .mapInArrow(vectors, "lang string, x binary").collect())
    rows.sort()
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows]).reshape(-1, FEATURES + 1)
    return LanguageModel(x, [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """(doc, lang_pred, score) for every row; ``doc`` holds the row's own columns, whatever their names.

    Texts that are null or have no letter, and all texts when there was nothing
    to learn from, get ``und`` and score 0.
    """
    work_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    place = [c.lower() for c in docs.columns].index(text_col.lower())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [shared.value.predict(t) for t in batch["doc"].field(place).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc", "lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("doc"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc {kind}, lang_pred string, score double")
