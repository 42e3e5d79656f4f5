"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, report, or other.
Transducers rewrite a clause's symbols one after another: the first, read from
the clause's end, marks insults and threats with a target after them ("kill
you"); the others, composed and read from its beginning, mark those with a
target before them ("you idiot"), those that are negated and those in reported
speech. The rewritten symbols' weights add up to the clause's weight. A text is
judged by its few heaviest clauses, so a long text isn't worse for its length.

Insults are word stems: a short general list, and stems that labelled toxic
texts have and others lack. Labels also turn the clause weights into a score.
"""

import re
from collections import Counter
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.batches import pieces
from cobuy.sources.workspace import work_root

# Learned from at most this many labelled texts.
SAMPLE = 12_000
STEM = (4, 8)
# How many words a target, a negation or a word of reporting reaches.
REACH = {"target": 3, "negation": 3, "report": 12}

INSULTS = "idiot moron imbecile scum stupid worthless pathetic disgusting loser vermin bastard asshole".split()
THREATS = "kill hurt destroy murder strangle stab".split()
TARGETS = "you your yours u he she they du dich ihr tu te toi vous usted ustedes".split()
NEGATIONS = "not no never isn't aren't don't won't nicht kein keine pas jamais nunca".split()
REPORTS = "said says called calls wrote quoted sagte schrieb disait dijo".split()
WEIGHTS = {"insult": 1.0, "insult aimed": 2.0, "threat": 0.1, "threat aimed": 2.0}
# So many clauses speak for a text.
CLAUSES = 3
# What is left of a weight when the clause denies or reports the words.
SOFTENED = {"negated": 0.5, "reported": 0.5}

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")


def _mark(trigger: str, label: str):
    """A transducer that adds ``label`` to insults and threats within the trigger's ``REACH``."""

    def step(state: int, symbol: str) -> tuple[int, str]:
        if symbol == trigger:
            return REACH[trigger], symbol
        if state and symbol.startswith(("insult", "threat")):
            return state, symbol if label in symbol else f"{symbol} {label}"
        return max(0, state - 1), symbol

    return step


_AIM = _mark("target", "aimed")
_STEPS = (_AIM, _mark("negation", "negated"), _mark("report", "reported"))


def aimed(symbols: list[str]) -> list[str]:
    """Mark insults and threats that have a target after them."""
    out, state = [], 0
    for symbol in reversed(symbols):
        state, symbol = _AIM(state, symbol)
        out.append(symbol)
    return out[::-1]


@lru_cache(maxsize=None)
def composed(states: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], float]:
    """One step of all transducers in turn: the next states and the weight given out."""
    after = []
    for step, state in zip(_STEPS, states):
        state, symbol = step(state, symbol)
        after.append(state)
    kind, *marks = symbol.split()
    weight = WEIGHTS.get(f"{kind} aimed" if "aimed" in marks else kind, 0.0)
    for mark, left in SOFTENED.items():
        weight *= left if mark in marks else 1.0
    return tuple(after), weight


class ToxicityGrammar:
    """Scores texts by their matched clauses."""

    def __init__(self, stems: list[str]):
        self.stems = set(stems)
        self.lengths = sorted({len(s) for s in self.stems})
        self.symbols = {w: kind for kind, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS),
                                                    ("report", REPORTS)) for w in words}
        self.slope, self.offset = 4.0, -2.0

    def _symbol(self, word: str) -> str:
        if any(word[:n] in self.stems for n in self.lengths):
            return "insult"
        return self.symbols.get(word, "other")

    def evidence(self, text: str | None) -> float:
        """The weights of the heaviest clauses together, on a logarithmic scale."""
        text = (text or "").lower()
        known = {w: self._symbol(w) for w in set(_WORD.findall(text))}
        if not {"insult", "threat"} & set(known.values()):
            return 0.0
        weights = []
        for clause in _CLAUSE.split(text):
            symbols = [known.get(word, "other") for word in _WORD.findall(clause)]
            if "insult" in symbols or "threat" in symbols:
                states, total = (0,) * len(_STEPS), 0.0
                for symbol in aimed(symbols):
                    states, weight = composed(states, symbol)
                    total += weight
                weights.append(total)
        return float(np.log1p(sum(sorted(weights)[-CLAUSES:])))

    def score(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.offset + self.slope * evidence))))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit slope and offset to labels by Newton's method; a weak prior holds them near their defaults."""
        x = np.stack([evidence, np.ones(len(evidence))], axis=1)
        prior = w = np.array([self.slope, self.offset])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - toxic) + 0.1 * (w - prior)
            w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        if np.isfinite(w).all() and w[0] > 0:
            self.slope, self.offset = map(float, w)


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts have a word that starts with each stem."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = set(_WORD.findall((text or "").lower()))
            counts[toxic].update({w[:n] for w in words for n in range(STEM[0], min(STEM[1], len(w)) + 1)})
        stems = list(counts[1]) + [s for s in counts[0] if s not in counts[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), pa.array([counts[1][s] for s in stems], pa.int64()),
             pa.array([counts[0][s] for s in stems], pa.int64())], names=["stem", "toxic", "other"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 toxic_col: str = "toxic") -> ToxicityGrammar:
    """Learn stems and the score's scale from labelled texts, ``SAMPLE`` at most.

    A stem is learned when one in 200 toxic texts has it, at 30 times the rate
    of other texts. Without labels the general list and default scale remain.
    """
    spark = docs.sparkSession
    work_root(spark)
    chosen = (labels.where(F.col(toxic_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(SAMPLE))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "toxic").checkpoint()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counted = (sample.mapInArrow(_stem_counts, "stem string, toxic long, other long").groupBy("stem")
               .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    often = (F.col("toxic") >= max(3, toxic / 200)) & (
        F.col("toxic") * (other + 1) >= 30 * (F.col("other") + 0.1) * (toxic + 1))
    stems: set[str] = set(INSULTS)
    for row in sorted(counted.where(often).select("stem").collect(), key=lambda r: (len(r["stem"]), r["stem"])):
        if not any(row["stem"][:n] in stems for n in range(STEM[0], len(row["stem"]))):
            stems.add(row["stem"])
    grammar = ToxicityGrammar(sorted(stems))
    if toxic and other:
        shared = spark.sparkContext.broadcast(grammar)

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                found = [shared.value.evidence(t) for t in batch["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch["toxic"]], names=["e", "toxic"])

        rows = sample.mapInArrow(weigh, "e double, toxic int").collect()
        grammar.calibrate(np.array([r["e"] for r in rows]), np.array([r["toxic"] for r in rows]))
    return grammar


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row; null and empty texts score as a text without any match."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            scores = [shared.value.score(shared.value.evidence(t)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
