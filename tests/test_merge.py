"""The late-lines merge equals a full preparation and is safe to rerun or resume."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cobuy.operators import prepare as prep
from cobuy.plans import inputs, preparation
from cobuy.plans.preparation import late_lines_merge, merge_late_lines
from compare import normalized, spark_rows

C1, C2 = "2026-05-01T00:00:00Z", "2026-06-15T00:00:00Z"


def test_merge_equals_full_preparation_and_is_idempotent(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    table = os.path.join(scratch, "prepared")
    merged = late_lines_merge(spark, d, C1, C2, table_path=table)
    sales, products = inputs.sales(spark, d), inputs.products(spark, d)
    full = prep.prepare(sales.where(F.col("loaded_at") < F.lit(C2).cast("timestamp")), products, days=None)
    want = normalized(spark_rows(full))
    assert normalized(spark_rows(merged)) == want
    # A rerun of a recorded range adds nothing.
    merge_late_lines(spark, sales, products, table, C1, C2)
    assert normalized(spark_rows(spark.read.parquet(table).select(*full.columns))) == want
    # A run whose ledger entry was lost (stopped after rewriting partitions) adds nothing either.
    shutil.rmtree(table + "_merged_ranges")
    merge_late_lines(spark, sales, products, table, C1, C2)
    assert normalized(spark_rows(spark.read.parquet(table).select(*full.columns))) == want


def test_merge_stopped_while_replacing_days_is_finished_from_staging(spark, data_root, scratch, monkeypatch):
    d = f"{data_root}/sf0.001"
    table = os.path.join(scratch, "prepared")
    publish = preparation._publish

    def stop_midway(*args):
        # Dynamic overwrite removes a day's folder before it moves the new one into place.
        staged = os.path.join(table + "_staging", os.listdir(table + "_staging")[0])
        for day in sorted(set(os.listdir(staged)) & set(os.listdir(table)))[::2]:
            if day.startswith("day="):
                shutil.rmtree(os.path.join(table, day))
        raise RuntimeError("stopped")

    monkeypatch.setattr(preparation, "_publish", stop_midway)
    with pytest.raises(RuntimeError):
        late_lines_merge(spark, d, C1, C2, table_path=table)
    monkeypatch.setattr(preparation, "_publish", publish)
    merged = late_lines_merge(spark, d, C1, C2, table_path=table)
    full = prep.prepare(inputs.sales(spark, d).where(F.col("loaded_at") < F.lit(C2).cast("timestamp")),
                        inputs.products(spark, d), days=None)
    assert normalized(spark_rows(merged)) == normalized(spark_rows(full))


def test_ranges_must_adjoin(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    table = os.path.join(scratch, "prepared")
    late_lines_merge(spark, d, C1, C1, table_path=table)
    middle = "2026-05-20T00:00:00Z"
    with pytest.raises(ValueError):
        late_lines_merge(spark, d, middle, C2, table_path=table)
    late_lines_merge(spark, d, C1, middle, table_path=table)
    merged = late_lines_merge(spark, d, middle, C2, table_path=table)
    full = prep.prepare(inputs.sales(spark, d).where(F.col("loaded_at") < F.lit(C2).cast("timestamp")),
                        inputs.products(spark, d), days=None)
    assert normalized(spark_rows(merged)) == normalized(spark_rows(full))
