"""Lossless text transfer, basket files, recommendations per customer and side-by-side evaluation."""

import csv
import datetime as dt
import random
from collections import Counter
from pathlib import Path

import pytest
from cobuy.plans.preparation import basket_files
from cobuy.sources.delimited import import_rows
from cobuy.sources.sinks import export_rows

ODD_TEXTS = [None, "", "NULL", "\\NULL", "null", "a\tb", "a|b", "line\nbreak", "\r\n", "\\", "\\\\n", "\\n", "\\\t\\", '"quoted"', '"', "'",
             " spaces ", "\t", "é 水 😀", "\0", "\x01", " ", "\x85", "s", "\\s", "\\e", "#x", "a,b"]


@pytest.mark.parametrize("sep", ["\t", "|", ",", "-"])
def test_rows_survive_the_way_through_text(spark, scratch, sep):
    draw = random.Random(1)
    texts = ODD_TEXTS + ["".join(draw.choices("\\\\\n\r\tNULse01 |-", k=draw.randrange(1, 9))) for _ in range(500)]
    rows = [(a, draw.choice(texts), draw.choice([None, 0, -5]), draw.choice([None, dt.date(2026, 1, 2)]), 0.1 + k, k % 2 == 0)
            for k, a in enumerate(texts * 2)]
    table = spark.createDataFrame(rows, "a string, b string, n long, day date, x double, yes boolean").repartition(5)
    export_rows(table, f"{scratch}/text", sep)
    files = [f.read_bytes() for f in Path(f"{scratch}/text").glob("part-*")]
    assert len(files) == 5 and all(f.startswith(sep.join(table.columns).encode() + b"\n") for f in files)
    assert sum(f.count(b"\n") - 1 for f in files) == len(rows)
    back = import_rows(spark, f"{scratch}/text", table.schema, sep)
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_one_column_and_bad_files(spark, scratch):
    table = spark.createDataFrame([(t,) for t in ODD_TEXTS], "a string")
    export_rows(table, f"{scratch}/one")
    back = import_rows(spark, f"{scratch}/one", table.schema)
    assert Counter(r.a for r in back.collect()) == Counter(ODD_TEXTS)
    with pytest.raises(Exception, match="wrong number of fields"):
        import_rows(spark, f"{scratch}/one", table.schema.add("b", "string")).collect()
    for sep in ("\\", "N", "\n", "::"):
        with pytest.raises(ValueError):
            export_rows(table, f"{scratch}/none", sep)


def test_basket_files_keep_transactions_together(spark, scratch):
    draw = random.Random(2)
    rows = [(f"t{draw.randrange(60)}", "DE", draw.choice([None, "N ", "a,b", 'q"']), f"c{draw.randrange(3)}", draw.randrange(9),
             draw.choice([None, 50000, 120000]), dt.date(2026, 4, 29) + dt.timedelta(draw.randrange(4))) for _ in range(500)]
    lines = spark.createDataFrame(rows, "tx_stamp string, store_country string, store_region string, guest_id string, "
                                        "producthash int, hhmmss int, trans_date date").repartition(7)
    stored = basket_files(lines, "2026-05-01", scratch).collect()
    first = {}
    for r in rows:
        first[r[0]] = min(first.get(r[0], r[6]), r[6])
    label = {None: "night", 50000: "morning", 120000: "lunch"}
    expected = {("test" if first[t] >= dt.date(2026, 5, 1) else "train", t, c, region, guest, str(item), label[time])
                for t, c, region, guest, item, time, _ in rows}
    assert {tuple(r) for r in stored} == expected and len(stored) == len(expected)
    written, closed = [], set()
    for part in ("train", "test"):
        for name in Path(f"{scratch}/text/part={part}").glob("part-*"):
            with open(name, encoding="utf-8", newline="") as file:
                found = [(part, *fields) for fields in csv.reader(file)]
            written += found
            runs = [f[1] for k, f in enumerate(found) if not k or found[k - 1][1] != f[1]]
            assert len(runs) == len(set(runs)) and not closed & set(runs)
            closed |= set(runs)
    assert Counter((p, t, c, region or None, guest, item, daypart) for p, t, c, region, guest, item, _, daypart in written) == Counter(expected)
    assert {f[6] for f in written} == {""}
