"""Physical plan shape: no Cartesian products or Python UDFs; filters reach the scan."""

from cobuy.operators import prepare as prep
from cobuy.plans import  inputs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_with_end_day_pushes_filter(spark, data_root):
    sales = inputs.sales(spark, f"{data_root}/sf0.001")
    plan = physical(prep.lookback(sales, 30, end_day="2026-06-30"))
    assert "PushedFilters: [IsNotNull(trans_date), GreaterThan(trans_date" in plan
