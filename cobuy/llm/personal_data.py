"""Personal data in texts: wide candidates, scored by boosted trees, beside fixed formats.

``FORMATS`` are always found. Besides, several wide ``GENERATORS`` propose
spans, which may overlap, and boosted trees judge each by its layout and
context. They learn from the corpus itself. Examples are the phones, cards and
emails found by format, written in the other ways people write them: without
the sign that gives them away. Counter-examples are the other candidates, but
not those after a contact word or laid out in groups as an example is: they may
well be personal data. Half of the documents fit the trees, the other half sets
the threshold, so that at least ``PRECISION`` of what is above it are examples.

Everything runs as column expressions. Candidates are counted by format, which
leaves a small table whatever the corpus; the trees are fitted to that table
and become one expression.
"""

import math
from functools import reduce
from typing import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.sources.workspace import work_root

PRECISION = 0.9
TREES = 12
RATE = 0.5

# The start of each pattern skips places inside a run that was tried from its start: long runs then take linear time.
_NAME, _PART = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]++"
EMAIL = rf"(?:\G|(?<!{_NAME})){_NAME}++@{_PART}(?:\.{_PART})++"
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9])++"
# Within longer runs of numbers: one number without spaces, and one phone number of three, three and four digits.
UNSPACED = r"(?<![0-9])[0-9]++(?:[./-][0-9]++)*+"
GROUPED = r"(?<![0-9])(?:\+?[0-9]{1,3}[\x20.-])?\(?[0-9]{3}\)?[\x20./-]{0,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
_AT, _DOT = (rf"(?:\x20?[\[({{]\x20?{word}\x20?[\])}}]\x20?|\x20{word}\x20)" for word in ("(?i:at)", "(?i:dot)"))
SPELLED = rf"(?:\G|(?<!{_NAME})){_NAME}++(?:{_DOT}{_NAME}++){{0,3}}{_AT}{_PART}(?:(?:{_DOT}|\.){_PART})++"

_BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_SPANS = "array<struct<start:int,kind:int,end:int,text:string,before:string,after:string>>"
CONTACT_WORDS = r"(?i)\b(call|phone|tel|mobile|fax|card|account|iban|ssn|passport|anruf|telefon|carte|compte|tarjeta|cuenta|e-?mail|contact)\W*$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit of card numbers, for up to 20 digits."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    value = lambda text, place: F.ascii(F.substring(text, place, 1)) - 48
    total = reduce(lambda a, b: a + b, [value(padded if place % 2 == 0 else doubled, place) for place in range(1, 21)])
    return total % 10 == 0


# Kinds in the order in which spans at the same place are listed: name, what a text must have, pattern, check.
FORMATS: list[tuple[str, str, str, Callable[[Column], Column]]] = [
    ("email", "@", EMAIL, lambda t: F.lit(True)),
    ("ip", r"\.", ADDRESS, lambda t: t.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")),
    ("card", "[0-9]", CARD, lambda t: F.length(_digits(t)).between(12, 19) & passes_luhn(_digits(t))),
    ("phone", r"\+", PHONE, lambda t: F.length(_digits(t)).between(9, 15)),
]
_number = lambda t: F.length(_digits(t)) >= 7
# What the trees choose from.
GENERATORS: list[tuple[str, str, str, Callable[[Column], Column]]] = [
    ("number", "[0-9]", NUMBER, _number),
    ("number", "[0-9]", UNSPACED, _number),
    ("number", "[0-9]", GROUPED, _number),
    ("spelled_email", r"(?i)[\x20\[({]at[\x20\])}]", SPELLED, lambda t: F.lit(True)),
]
KINDS = [name for name, *_ in FORMATS] + ["number", "spelled_email"]


BLOCK = 100


def find_spans(text: Column, kind: int, sign: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """All valid matches of a pattern with their places in code points, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern)
    pairs = F.arrays_zip(matches, gaps, F.slice(gaps, 2, F.size(gaps))).cast("array<struct<m:string,gap:string,after:string>>")
    state = f"struct<at:int,spans:{_SPANS}>"

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["m"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["m"].alias("text"),
                        F.right(pair["gap"], F.lit(20)).alias("before"), F.left(pair["after"], F.lit(2)).alias("after"))
        found = F.when(pair["m"].isNotNull() & valid(pair["m"]), F.array(span)).otherwise(F.array())
        return F.struct(end.alias("at"), F.concat(done["spans"], found.cast(_SPANS)).alias("spans")).cast(state)

    # An array is copied whenever it grows, so spans are gathered block by block.
    blocks = lambda pairs: F.transform(F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(BLOCK)),
                                       lambda k: F.slice(pairs, k, BLOCK))
    whole = f"struct<at:int,spans:array<{_SPANS}>>"

    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(_SPANS).alias("spans")).cast(state)
        added = F.aggregate(block, start, step)
        # The inner array binds the block's spans, which are read twice.
        return F.transform(F.array(added), lambda a: F.struct(
            a["at"].alias("at"), F.array_append(done["spans"], a["spans"]).alias("spans")).cast(whole))[0]

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans")).cast(whole)
    # The outer array binds the matches, which every block reads, so that the text is searched once.
    found = F.transform(F.array(pairs), lambda p: F.aggregate(blocks(p), start, add_block, lambda done: F.flatten(done["spans"])))[0]
    return F.when(text.rlike(sign), found).otherwise(F.array().cast(_SPANS))


FEATURES = ["spelled", "digits", "groups", "first", "last", "checked", "contact", "glued"]
LAYOUT = len(FEATURES) - 2  # so many features tell the layout, the others the context


def _profile(span: Column) -> list[Column]:
    """Layout and context of a candidate as small whole numbers, so that profiles are few."""
    text, digits = span["text"], _digits(span["text"])
    # 1: only "at" is spelled out, 2: also dots, or in brackets.
    spelled = F.when(~text.rlike(r"\p{L}"), 0).when(text.rlike(r"(?i)[\[({]|\x20dot\x20"), 2).otherwise(1)
    number = lambda value, most: F.when(spelled == 0, F.least(value, F.lit(most))).otherwise(0)
    return [spelled, number(F.length(digits), 21), number(F.regexp_count(text, F.lit("[0-9]+")), 6),
            number(F.length(F.regexp_extract(text, "[0-9]+", 0)), 9),
            number(F.length(F.regexp_extract(text, "(?<![0-9])([0-9]++)[^0-9]*+$", 1)), 9),
            number((F.length(digits).between(12, 19) & passes_luhn(digits)).cast("int"), 1),
            span["before"].rlike(CONTACT_WORDS).cast("int"),
            (span["before"].rlike(r"(?:[\p{L}\p{N}_=]|[0-9][./-])$") | span["after"].rlike(r"^(?:[\p{L}\p{N}_]|[./-][0-9])")).cast("int")]


def _rewritten(span: Column) -> Column:
    """A span of a fixed format in the other ways to write the same, without the sign that gives it away."""
    text, kind = span["text"], span["kind"]
    home = F.regexp_replace(text, r"^\+(?:[0-9]{1,3}[\x20.-]+|[0-9]{1,3}(?=\()|[17]|[2-9][0-9])", "")
    texts = (F.when(kind == KINDS.index("phone"), F.array(
        F.substring(text, 2, 1000), home, F.concat(F.lit("0"), home), F.concat(F.lit("00"), F.substring(text, 2, 1000))))
        .when(kind == KINDS.index("card"), F.array(text, F.regexp_replace(_digits(text), "([0-9]{4})(?=[0-9])", "$1.")))
        .when(kind == KINDS.index("email"), F.array(
            F.regexp_replace(text, "@", " at "), F.regexp_replace(F.regexp_replace(text, "@", " at "), r"\.", " dot ")))
        .otherwise(F.array().cast("array<string>")))
    return F.transform(texts, lambda t: F.struct(t.alias("text"), span["before"].alias("before"), span["after"].alias("after")))


class BoostedTrees:
    """Trees of depth two for counted profiles, fitted by gradient boosting on the logistic loss."""

    def __init__(self, x: np.ndarray, yes: np.ndarray, no: np.ndarray):
        self.trees: list[tuple] = []
        self.base = math.log((yes.sum() + 0.5) / (no.sum() + 0.5))
        total = np.full(len(x), self.base)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-total))
            slope, curve = yes * (1 - p) - no * p, (yes + no) * p * (1 - p)
            self.trees.append(self._grow(x, slope, curve, 2))
            total = total + self._values(self.trees[-1], x)

    def _grow(self, x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> tuple:
        gain = lambda rows: slope[rows].sum() ** 2 / (curve[rows].sum() + 1)
        cuts = [(gain(x[:, f] <= c) + gain(x[:, f] > c), f, int(c))
                for f in range(x.shape[1]) for c in np.unique(x[:, f])[:-1]] if depth else []
        if not cuts:
            return (float(RATE * slope.sum() / (curve.sum() + 1)),)
        _, feature, cut = max(cuts)
        low = x[:, feature] <= cut
        return feature, cut, *(self._grow(x[rows], slope[rows], curve[rows], depth - 1) for rows in (low, ~low))

    def _values(self, tree: tuple, x: np.ndarray) -> np.ndarray:
        if len(tree) == 1:
            return np.full(len(x), tree[0])
        feature, cut, low, high = tree
        return np.where(x[:, feature] <= cut, self._values(low, x), self._values(high, x))

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum(self._values(tree, x) for tree in self.trees)

    def expression(self, features: list[Column]) -> Column:
        """The score as a column expression."""

        def branch(tree: tuple) -> Column:
            if len(tree) == 1:
                return F.lit(tree[0])
            feature, cut, low, high = tree
            return F.when(features[feature] <= cut, branch(low)).otherwise(branch(high))

        return reduce(lambda a, b: a + b, map(branch, self.trees), F.lit(self.base))


def _apart(span: Column) -> Column:
    """Whether a candidate overlaps no span of a fixed format."""
    return ~F.exists("base", lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"]))


def _without_overlaps(spans: Column) -> Column:
    """Of overlapping spans the first, and of those that start together the longest."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    return F.aggregate(ordered, F.array().cast(_SPANS), lambda done, span: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > span["start"]), done).otherwise(F.array_append(done, span)))


def _selector(found: DataFrame) -> Callable[[Column], Column]:
    """Whether to add a candidate, learned from all documents."""
    half = F.pmod(F.xxhash64("id"), F.lit(2)).alias("half")
    examples = found.select(half, F.lit(1).alias("yes"), F.explode(F.flatten(F.transform("base", _rewritten))).alias("span"))
    others = found.select(half, F.lit(0).alias("yes"), F.explode(F.transform(F.filter("wide", _apart), lambda s: F.struct(
        s["text"].alias("text"), s["before"].alias("before"), s["after"].alias("after")))).alias("span"))
    profiles = (examples.unionByName(others)
                .select("half", "yes", *[c.cast("int").alias(n) for c, n in zip(_profile(F.col("span")), FEATURES)])
                .groupBy("half", *FEATURES).agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no")).collect())
    width = len(FEATURES) + 1
    table = np.array([[r[n] for n in ("half", *FEATURES, "yes", "no")] for r in sorted(profiles)], float).reshape(-1, width + 2)
    table[table[:, width - 2] == 1, -1] = 0
    # One run of digits, or a lone "at", tells too little to be taken for an example.
    known = {tuple(row[1 : LAYOUT + 1]) for row in table if row[width] and (row[1] == 2 or row[3] > 1)}
    table[[tuple(row[1 : LAYOUT + 1]) in known for row in table], -1] = 0
    table = table[table[:, width:].sum(axis=1) > 0]
    fit, held = table[table[:, 0] == 0], table[table[:, 0] == 1]
    if not len(fit) or not len(held):
        return lambda span: F.lit(False)
    trees = BoostedTrees(fit[:, 1:width], fit[:, width], fit[:, width + 1])
    scores = trees.scores(held[:, 1:width])
    order = np.argsort(-scores, kind="stable")
    yes, every = np.cumsum(held[order, width]), np.cumsum(held[order, width:].sum(axis=1))
    last = np.append(scores[order][1:] < scores[order][:-1], True)  # all profiles of one score fall on one side
    good = np.flatnonzero(last & (yes >= PRECISION * every))
    if not len(good):
        return lambda span: F.lit(False)
    least = float(scores[order][good[-1]]) - 1e-9
    # The inner array binds the profile, which many branches read.
    score = lambda profile: trees.expression([profile[k] for k in range(len(FEATURES))])
    return lambda span: F.transform(F.array(F.array(*_profile(span))), score)[0] >= least


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every text.

    Returns (id, base, spans): ``base`` has the spans of the fixed formats,
    ``spans`` also those that the trees add (kinds ``number`` and
    ``spelled_email``), each an array of (start, kind, end, text, before, after)
    by start and kind; ``kind`` is a place in ``KINDS``. Spans of different
    kinds may overlap, but an added one overlaps no other. Null and empty texts
    have none. Without examples in the corpus nothing is added.
    """
    work_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.array_sort(F.concat(*[find_spans(text, k, sign, pattern, valid)
                                   for k, (_, sign, pattern, valid) in enumerate(FORMATS)]))
    wide = F.array_distinct(F.concat(*[find_spans(text, KINDS.index(name), sign, pattern, valid)
                                       for name, sign, pattern, valid in GENERATORS]))
    found = docs.select(F.col(id_col).alias("id"), base.alias("base"), wide.alias("wide")).checkpoint()
    chosen = _selector(found)
    added = _without_overlaps(F.filter("wide", lambda span: _apart(span) & chosen(span)))
    return found.select(F.col("id").alias(id_col), "base", F.array_sort(F.concat("base", added)).alias("spans"))


def span_list(spans: str) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
