"""Streams over small landing files that the tests write, stopped, replayed and resumed."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cobuy import streaming
from cobuy.operators.graph import cooccurrence, item_vectors, similarity_graph
from cobuy.streaming import batches
from cobuy.streaming.batches import BatchStore
from cobuy.streaming.pairs import new_pairs
from compare import normalized, spark_rows

LOG = "country string, region string, daypart string, actor_id string, item_id string"
SALES = ("store_country string, store_region string, guest_id string, tx_stamp string, prod_num string, line_qty int, "
         "trans_date date, hhmmss int, loaded_at timestamp")


def _replay_last_batch(root):
    """Forget that the last batch finished, as after a stop between its output and its commit."""
    commits = f"{root}/_checkpoint/commits"
    last = str(max(int(f) for f in os.listdir(commits) if f.isdigit()))
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def _log_rows(draw, n):
    rows = [(draw.choice(["DE", "FR"]), draw.choice(["N", None]), "night", str(min(draw.randrange(40), draw.randrange(40))),
             draw.choice(["", *map(str, range(12))])) for _ in range(n)]
    return rows + rows[:5] + [("DE", "N", "night", None, "1"), ("DE", "N", "night", "1", None)]


def test_graph_equals_rebuild_after_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FAN", 2)
    draw, landing, out, seen = random.Random(1), f"{tmp_path}/landing", f"{tmp_path}/out", []
    for batch in range(5):
        rows = _log_rows(draw, 60)
        if batch == 2:
            rows = [("DE", "N", "night", "new", "3")]  # a new customer of one item changes that item's scores alone
        seen += rows
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(landing)
        if batch == 3:
            _replay_last_batch(out)
        schema = spark.read.parquet(landing).schema
        streaming.start_customer_graph(spark, landing, schema, out, min_intersection=1, heavy_items=4).awaitTermination()
        table = spark.createDataFrame(seen, LOG)
        whole = similarity_graph(table, item="item_id", actor="actor_id", min_intersection=1)
        got = streaming.customer_graph_result(spark, out).select(*whole.columns)
        assert normalized(spark_rows(got)) == normalized(spark_rows(whole))
    counts = cooccurrence(item_vectors(table, item="item_id", actor="actor_id"))
    got = streaming.pair_counts_result(spark, out).select(*counts.columns)
    assert normalized(spark_rows(got)) == normalized(spark_rows(counts))
    changed = spark.read.parquet(f"{out}/edges/2-2")
    assert changed.count() > 0 and changed.where("item_a <> '3' and item_b <> '3'").count() == 0


def test_new_pairs_leave_known_pairs_alone(spark):
    side = lambda items: spark.createDataFrame([("s", "hot", f"{k:03}") for k in items], "seg string, actor string, item string")
    pairs = new_pairs(side(range(0, 100, 4)), side(k for k in range(100) if k % 4), ["seg"], heavy_items=10)
    got = sorted((int(r.item_a), int(r.item_b)) for r in pairs.collect())
    assert got == [(a, b) for a in range(100) for b in range(a + 1, 100) if a % 4 == 0 or b % 4 == 0]


def test_new_pairs_have_one_row_for_all_actors(spark):
    side = lambda items: spark.createDataFrame([(None, f"actor {k}", i) for k in range(50) for i in items], "seg string, actor string, item string")
    pairs = new_pairs(side("ad"), side("bc"), ["seg"], heavy_items=2).collect()
    assert sorted((r.item_a, r.item_b, r.shared) for r in pairs) == [(*p, 50) for p in ("ab", "ac", "ad", "bd", "cd")]


def test_few_folders_hold_many_batches(spark, tmp_path):
    store = BatchStore(spark, f"{tmp_path}/store", "n long", lambda rows: rows.agg(F.sum("n").alias("n")))
    assert store.all().count() == 0 and store.batches() == 0
    for batch in range(18):
        store.add(spark.range(batch, batch + 1).toDF("n"), batch)
    assert [f.split("/")[-1] for f in store.folders(18)] == ["0-7", "8-15", "16-16", "17-17"]
    assert sorted(r.n for r in store.all().collect()) == [16, 17, sum(range(8)), sum(range(8, 16))]
    assert len(store.folders(511)) == 21 and len(store.folders(512)) == 1
    assert store.before(3).agg(F.sum("n")).first()[0] == 3
    os.remove(f"{tmp_path}/store/17-17/_SUCCESS")
    assert store.batches() == 17


@pytest.mark.parametrize("split", ["1000", "1000000"])
def test_feed_lines_are_numbered_across_splits(spark, tmp_path, split):
    # Made-up feed lines, some of them malformed.
    draw, expected, bad = random.Random(2), set(), set()
    for name in "ab":
        lines = [draw.choice([f"DE,N,{k},7,{k},night", f"DE,N,{k},7,{k},night,more\r", "", "short,line", f"DE,N,{k},é,x,night"])
                 for k in range(400)]
        os.makedirs(f"{tmp_path}/landing", exist_ok=True)
        with open(f"{tmp_path}/landing/{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + "\n" * (name == "a"))
        good = lambda line: line.startswith("DE") and "é" not in line
        expected |= {(name, k + 1, str(k)) for k, line in enumerate(lines) if good(line)}
        bad |= {(name, k + 1, line) for k, line in enumerate(lines) if line and not good(line)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        streaming.start_feed_ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/out", max_files_per_trigger=2).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(r.path[-5], r.line_no, r.actor) for r in streaming.feed_ingest_result(spark, f"{tmp_path}/out").collect()} == expected
    assert {(r.path[-5], r.line_no, r.line) for r in streaming.feed_ingest_rejects(spark, f"{tmp_path}/out").collect()} == bad


def test_results_are_empty_before_any_file_lands(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    os.makedirs(landing)
    log, sales = spark.createDataFrame([], LOG).schema, spark.createDataFrame([], SALES).schema
    served = spark.createDataFrame([], "tx_id string, status int, reply string, served_at timestamp").schema
    products = spark.createDataFrame([], "sku string, producthash int")
    jobs = {
        "prepare": lambda out: streaming.start_prepare(spark, landing, sales, products, out),
        "daily_totals": lambda out: streaming.start_daily_totals(spark, landing, sales, out),
        "feed_ingest": lambda out: streaming.start_feed_ingest(spark, landing, out),
        "pair_counts": lambda out: streaming.start_pair_counts(spark, landing, log, out),
        "customer_graph": lambda out: streaming.start_customer_graph(spark, landing, log, out),
        "service_monitor": lambda out: streaming.start_service_monitor(spark, landing, served, out),
    }
    for name, start in jobs.items():
        start(f"{tmp_path}/{name}").awaitTermination()
        if name in ("prepare", "daily_totals"):
            getattr(streaming, f"close_{name}")(spark, f"{tmp_path}/{name}")
        found = getattr(streaming, f"{name}_result")(spark, f"{tmp_path}/{name}")
        assert found.count() == 0 and len(found.columns) > 4
