"""Plan shape: no Python in the hot path, no Cartesian products, filters and
column pruning reach the Parquet scans."""

import pytest
from wardlake.plans import reports

QUERIES = [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
           and getattr(getattr(reports, n), "__module__", "") == reports.__name__]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udf_or_product(spark, data_dir, name):
    df = getattr(reports, name)(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_primary_filter_and_pruning_reach_scan(spark, data_dir):
    df = reports.claims_cost_summary(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(is_primary), EqualTo(is_primary,true)" in plan
    # the diagnoses scan reads only the four columns the mart needs
    assert "ReadSchema: struct<encounter_id:bigint,icd10_code:string,description:string,is_primary:string>" in plan
