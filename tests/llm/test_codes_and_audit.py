"""Token files, source comparison and vector codes against plain versions, on rows made up for the test."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cobuy.llm import source_audit, token_files
from cobuy.llm.queries import END_ID, TOKENIZER, source_term_audit, token_ids, vector_codes
from cobuy.llm.source_audit import source_divergence
from cobuy.llm.term_transducer import TermTransducer
from cobuy.llm.token_files import DOCUMENT, decode_segment, encode_segment, read_token_files, write_token_files
from cobuy.llm.vector_codes import compress_vectors
from cobuy.sources.workspace import new_run_dir


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}"


@pytest.mark.parametrize("count", [1, 32, 33, 40_000, 131_072, 300_001])
def test_segments_round_trip(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.3, count), 50_000).astype("<u4")
    documents = np.array([(-5, 1, count - 1), (0, 0, 1)], DOCUMENT)
    coded = encode_segment(documents, ids)
    found, back, length = decode_segment(memoryview(coded + b"\nmore"))
    assert length == len(coded) and (found == documents).all() and (back == ids).all()
    damaged = bytearray(coded)
    damaged[-(len(damaged) // 4)] ^= 1
    if count > 10_000:
        with pytest.raises(ValueError):
            decode_segment(memoryview(bytes(damaged)))


def test_word_by_word_tokens_equal_whole_texts(tokenizer):
    draw = random.Random(1)
    signs = ["a", "b's", "  ", " ", "\n", "\t", "é", "1", "'s", "'", " ", "　", "\x1c", "\x85", "水", "!", "Ġ", "😀"]
    texts = ["", " ", *("".join(draw.choices(signs, k=40)) for _ in range(2000))]
    with open(tokenizer, encoding="utf-8") as file:
        encoder = token_files.WordTokens(file.read())
    assert encoder.by_word
    for text, found in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(found, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_hold_every_document(spark, make_docs, tokenizer, monkeypatch):
    draw = random.Random(2)
    rows = [(k, " ".join(draw.choices(["ab", "c d", "über"], k=draw.randrange(50)))) for k in draw.sample(range(1000), 300)]
    rows += [(2000, None), (-3, ""), (None, "no id"), (7, "twice"), (7, "twice"), (3000, "long " * 100_000)]
    folder = new_run_dir(spark, "tokens")
    write_token_files(make_docs(rows), folder, tokenizer, 2)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(tokenizer)
    expected = Counter((k, np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for k, t in rows)
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found)]).tolist()[:-1]
    assert [r.doc_id for r in found] == sorted((k for k, _ in rows), key=lambda k: -math.inf if k is None else k)
    write_token_files(make_docs(rows).where("doc_id > 5000"), folder + "-empty", tokenizer, 2)
    assert read_token_files(spark, folder + "-empty").count() == 0


def test_token_id_job(spark, data_root, tokenizer):
    whole, start = Tokenizer.from_file(tokenizer), 0
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_ids(spark, f"{data_root}/sf0.001").collect()}
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    for doc, text in docs:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert found[doc] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(found) == len(docs)


def test_transducer_gives_ordinals():
    draw = random.Random(3)
    words = sorted({bytes(draw.choices(b"abc\xc3", k=draw.randrange(1, 7))) for _ in range(500)})
    asked = words + [bytes(draw.choices(b"abcd", k=draw.randrange(1, 9))) for _ in range(500)]
    ends = np.cumsum([len(w) for w in asked])
    places = np.frombuffer(b"".join(asked), np.uint8), ends - [len(w) for w in asked], ends
    built = TermTransducer(words)
    assert built.ordinals(*places).tolist() == [words.index(w) if w in words else -1 for w in asked]
    assert len(TermTransducer([b"abing", b"bing", b"cding"]).final) == 7  # the ending is stored once
    assert set(TermTransducer([]).ordinals(*places).tolist()) == {-1}


def _divergence(rows, least, top=50):
    having, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        having[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)

    def shares(count, kept):
        total = sum(count[t] for t in kept)
        return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

    for lang, found in having.items():
        kept = [t for t, n in found.items() if n >= least]
        own = {s: shares(c, kept) for (other, s), c in counts.items() if other == lang}
        usual = shares(sum((c for (other, _), c in counts.items() if other == lang), Counter()), kept)
        for s, p in own.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s)
            terms = sorted((usual[t] - p[t], t.encode()) for t in kept if counts[lang, s][t] and p[t] > usual[t])[:top]
            out |= {(lang, s, part, item.decode(), -value, k + 1) for part, ranked in (("pair", pairs), ("term", terms))
                    for k, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("piece", [1_000_000, 40])
def test_source_divergence(spark, monkeypatch, piece):
    monkeypatch.setattr(source_audit, "PIECE_TERMS", piece)  # 40: several transducers
    draw = random.Random(4)
    words = ["Ab", "aB", "é", "É", "水", "x1y", "b-c"] + ["".join(draw.choices("abcd", k=3)) for _ in range(90)]
    rows = [(draw.choice(["en", "de", None]), draw.choice("aaaabc") + draw.choice(["", "é"]),
             " ".join(draw.choices(words, weights=range(1, 98), k=draw.randrange(60)))) for _ in range(600)]
    rows += [("en", None, None), ("en", "a", "x\0y \0" * 50), ("fr", "a", "rare"), ("fr", "b", "")] + [("en", "hot", "ab ab zz")] * 40
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as ordinal")
    found = source_divergence(docs, min_docs=20).collect()
    assert {tuple(r) for r in found} == _divergence(rows, 20) and len(found) == len(set(found))
    assert source_divergence(docs.where("lang = 'none'")).count() == 0


def test_source_audit_job(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("lang", "source", "text").collect()
    assert {tuple(r) for r in source_term_audit(spark, f"{data_root}/sf0.001").collect()} == _divergence(rows, 30)


def _codes(rows, parts, entries):
    """Codes, errors and codebooks by comparing every part with every entry in each of two rounds."""
    kept = sorted((k, [math.floor(256 * x) for x in v]) for k, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((x - y) ** 2 for x, y in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(2):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[near(v[p], book)[1]].append(v[p])
            for k, own in members.items():
                book[k] = [sum(x) // len(own) for x in zip(*own)]
    found = [[near(v[p], books[p]) for p in range(parts)] for v in cut]
    return {k: (bytes(e for _, e in f).hex(), min(2**63 - 1, sum(d for d, _ in f))) for (k, _), f in zip(kept, found)}, books


@pytest.mark.parametrize("large", [[0.25], [-1e7, 3e6]])
def test_vector_codes_match_full_comparison(spark, large):
    draw = random.Random(5)
    rows = [(k, [draw.choice(large) if draw.random() < 0.1 else draw.randrange(-9, 9) / 64 for _ in range(32)]) for k in range(300)]
    rows += [(400 + k, rows[3][1]) for k in range(100)]  # many equal vectors
    odd = [(-1, None), (-2, [None] * 32), (-3, [math.nan] * 32), (-4, [math.inf] * 32)]
    vectors = spark.createDataFrame([(k, v, "x") for k, v in rows + odd], "vec_id long, embedding array<double>, label string")
    codes, books = compress_vectors(vectors, entries=20)
    expected, expected_books = _codes(rows, 16, 20)
    assert books.tolist() == expected_books
    assert {r.vec_id: (r.code.hex(), r.error) for r in codes.collect()} == expected


def test_uneven_and_no_vectors(spark):
    rows = [(1, [], None), (2, [1.0] * 3, 1), (3, [1.0] * 3 + [0.0] * 14, 1), (4, [1e300], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.code, r.error) for r in compress_vectors(vectors)[0].collect()}
    assert set(found) == {1, 2, 3, 4} and found[2] == found[3] and all(e == 0 for _, e in found.values())
    assert compress_vectors(vectors.where("vec_id < 0"))[0].count() == 0


def test_vector_code_job(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    expected, books = _codes([(r.vec_id, r.embedding) for r in table], 16, 64)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    labels, total = {r.vec_id: r.label for r in table}, Counter()
    for k, (_, error) in expected.items():
        total[labels[k]] += error
    found = {r.vec_id: tuple(r)[1:] for r in vector_codes(spark, f"{data_root}/odd").collect()}
    assert found == {k: (code, error, total[labels[k]], digest) for k, (code, error) in expected.items()}
