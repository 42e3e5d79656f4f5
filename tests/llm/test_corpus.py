"""Mixing, sharding, benchmark passages, and the pipeline of stages."""

import random
from array import array
from collections import Counter, defaultdict

import corpus_pipeline
import pytest
from cobuy.llm import decontamination
from cobuy.llm.decontamination import benchmark_hits
from cobuy.llm.mixing import mix_plan, mixed
from cobuy.llm.sharding import balanced, into_shards, pack
from pyspark.sql import functions as F


def test_mix_reaches_targets_and_repeats_whole_documents(make_docs):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randrange(1, 60), draw.choice("aaaaabcd") if i % 50 else None) for i in range(2000)]
    rows += [(5000, None, "a"), (5001, "", "e"), (7, rows[7][1], rows[7][2])]
    docs = make_docs(rows)
    plan = mix_plan(docs)
    taken, targets, sizes = Counter(), {}, Counter()
    for r in plan.collect():
        assert 0 <= r.copies <= 2 and r.doc["size"] == "x"
        taken[r.doc.source] += r["size"] * r.copies
        sizes[r.doc.source] += r["size"]
        targets[r.doc.source] = r.target
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6
    assert all(targets[s] <= 2 * sizes[s] + 1e-9 for s in sizes)
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] + 60 for s in sizes)
    assert targets["e"] == 0
    out = mixed(plan)
    assert out.columns == docs.columns
    assert Counter(r.doc_id for r in out.collect()) == Counter(
        {r.doc.doc_id: n for r, n in ((r, sum(q.copies for q in plan.where(F.col("doc.doc_id") == 7).collect())
                                       if r.doc.doc_id == 7 else r.copies) for r in plan.collect()) if n})
    assert mixed(mix_plan(docs.where("doc_id < 0"))).count() == 0


def test_best_fit_decreasing():
    assert pack([7, 6, 4, 3, 2], 10) == [0, 1, 1, 0, 2]
    assert pack([5] * 2000, 10) == [k // 2 for k in range(2000)]
    sizes = [random.Random(2).randrange(1, 1000) for _ in range(3000)]
    filled = Counter()
    for size, shard in zip(sizes, balanced(sizes, 40)):
        filled[shard] += size
    assert len(filled) == 40 and max(filled.values()) - min(filled.values()) < 0.02 * max(filled.values())
    assert balanced([], 3) == [] and sorted(balanced([9, 1, 1], 3)) == [0, 1, 2]


def test_shards_are_even_gapless_and_keep_equal_texts(make_docs):
    draw = random.Random(3)
    rows = [(i, "x" * draw.randrange(200)) for i in range(3000)] + [(9000 + i, "hot text") for i in range(2000)]
    rows += [(i, None) for i in (20_000, 20_001, 20_001)]
    dealt = into_shards(make_docs(rows), F.coalesce(F.length("text"), F.lit(0)) + 16, F.col("text"), F.col("doc_id"), 10).collect()
    filled, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in dealt:
        filled[r.shard] += len(r.doc.text or "") + 16
        slots[r.shard].append(r.slot)
        groups[r.doc.text].add(r.shard)
    assert len(dealt) == len(rows) and set(filled) == set(range(10))
    assert max(filled.values()) < 1.02 * min(filled.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for text, s in groups.items() if text != "hot text")
    assert into_shards(make_docs(rows).where("doc_id < 0"), F.lit(1), F.col("text"), F.col("doc_id"), 10).count() == 0


@pytest.mark.parametrize("words", [200_000, 100])
def test_benchmark_passages_match_brute_force(make_docs, spark, monkeypatch, words):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", words)  # 100: several automata, one after another
    draw = random.Random(4)
    word = lambda: draw.choice("abc") + draw.choice("de")
    items = [(k, " ".join(word() for _ in range(draw.choice((2, 9, 10, 25, 40))))) for k in range(12)]
    items += [(50, items[4][1].upper()), (51, ""), (52, None), (None, "zz")]
    rows = [(k, " ".join([word() for _ in range(40)] + items[k % 12][1].split() + ["unseen,"] * 3)) for k in range(40)]
    rows += [(100, None), (101, ""), (102, "?! --"), (103, items[3][1].replace(" ", " - ")), (104, "unseen zz unseen")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for name, text in items:
        words = (text or "").lower().split()
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].update([] if name is None else [str(name)])
    for r in benchmark_hits(make_docs(rows), benchmark, carry=("doc_id", "text")).collect():
        words = "".join(c if c.isalnum() else " " for c in (r.doc.text or "").lower()).split()
        hit, found = set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(words), len(hit), found), r.doc
        left = "".join(c if c.isalnum() else " " for c in (r.clean_text or "").lower()).split()
        assert left == [w for k, w in enumerate(words) if k not in hit]
        if not hit:
            assert r.clean_text == r.doc.text


def test_documents_without_language_labels_stay(make_docs, spark):
    docs = make_docs([(1, "a clean text"), (2, "\u6c34"), (3, "12 -- 3!"), (4, ""), (5, None)]).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 2}


def test_pipeline_stages(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("shard", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        if name == "shards":
            assert docs.columns == [c for c in before.columns if c != "shard"] + ["shard", "slot"]
            assert docs.count() == before.count()
        else:
            assert docs.dtypes == before.dtypes and docs.count() > 0
        if name == "language":
            assert before.where("text rlike '\\\\p{L}'").count() == docs.count()


def test_automaton_takes_few_bytes_per_word():
    draw = random.Random(5)
    items = [(str(k), [b"w%d" % int(draw.paretovariate(0.7)) for _ in range(80)]) for k in range(500)]
    flat = [part for part in vars(decontamination.ItemAutomaton(items)).values() if isinstance(part, array)]
    assert sum(len(part) * part.itemsize for part in flat) < 80 * 500 * 80
