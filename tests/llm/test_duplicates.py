"""Near duplicates and repeated passages against brute force on texts made up for the test."""

import random

from cobuy.llm import near_duplicates as near
from cobuy.llm.near_duplicates import near_duplicates
from cobuy.llm.substrings import without_repeats


def _texts(seed):
    """Made-up texts: copies, near copies, shared passages, repeated rows and odd ones."""
    draw = random.Random(seed)
    word = lambda: draw.choice("ab cd Ef gh ij kl mn op qr st".split()) + str(draw.randrange(60))
    shared = [word() for _ in range(20)]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "é " * 30, "x" * 300_000, "lone " * 40]
    for _ in range(12):
        words = [word() for _ in range(draw.randrange(5, 150))]
        texts += [" ".join(words)] * draw.randrange(1, 4)
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = word()
            texts.append("\n".join(words))
        texts.append(" ".join(words[:30] + shared + words[30:]))
    order = list(range(len(texts)))
    draw.shuffle(order)
    return [(5 * i + 1, texts[k]) for i, k in enumerate(order)]


def _components(rows, words, percent):
    sets = {}
    for doc, text in rows:
        found = (text or "").encode().lower().split()
        sets[doc] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_near_duplicates_match_all_pairs(make_docs):
    for seed, words in ((1, 4), (2, 5)):
        rows = _texts(seed)
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(make_docs(rows), words=words).collect()}
        assert got == _components(rows, words, 80)


def test_split_lists_and_groups_lose_no_link(make_docs, monkeypatch):
    monkeypatch.setattr(near, "LIST_PART", 2)
    monkeypatch.setattr(near, "GROUP_PART", 100)
    rows = _texts(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(make_docs(rows), words=4).collect()}
    assert got == _components(rows, 4, 80)


def test_rows_without_id_are_kept(make_docs):
    rows = near_duplicates(make_docs([(None, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f")])).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(None, None, True), (3, 2, False), (2, 2, True)}


def test_repeated_passages_match_brute_force(make_docs):
    for seed, block in ((4, 1 << 22), (5, 3000)):
        rows = _texts(seed)
        first = {}
        split = {doc: (text or "").encode().split() for doc, text in rows}
        for doc, words in sorted(split.items()):
            for k in range(len(words) - 12):
                first.setdefault(tuple(words[k : k + 13]), doc)
        expected = {}
        for doc, words in split.items():
            cut = set()
            for k in range(len(words) - 12):
                if first[tuple(words[k : k + 13])] < doc:
                    cut.update(range(k, k + 13))
            kept = b" ".join(w for k, w in enumerate(words) if k not in cut).decode()
            expected[doc] = (len(words), len(cut), kept)
        got = without_repeats(make_docs(rows), block_bytes=block, bucket_bytes=3 * block).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected


def test_empty_tables(make_docs):
    empty = make_docs([(1, "a")]).where("doc_id < 0")
    assert near_duplicates(empty).count() == 0
    assert without_repeats(empty).count() == 0


def test_near_copies_of_one_text_need_few_links(make_docs, monkeypatch):
    draw = random.Random(6)
    base = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    rows = []
    for k in range(2000):
        words = list(base)
        for _ in range(draw.randrange(1, 4)):
            words[draw.randrange(200)] = f"x{draw.randrange(10**6)}"
        rows.append((k, " ".join(words)))
    links, grouped = [], near.linked_groups

    def count(found):
        found = found.checkpoint()
        links.append(found.distinct().count())
        return grouped(found)

    monkeypatch.setattr(near, "linked_groups", count)
    assert {r.component_id for r in near_duplicates(make_docs(rows)).collect()} == {0}
    assert links[0] < 3 * 2000 and links[1] < 2000 + 100
