"""Physical plans: built-in jobs stay in the JVM, filters and projections reach the scan."""

import pytest

from eventflow.jobs import baskets, devices, texts, visits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [visits.hourly_visits_sql, visits.interval_pairs,
                                 devices.smallest_per_window, devices.tumbling_sums,
                                 texts.word_count, baskets.product_tokens_sql])
def test_built_in_jobs_have_no_python_nodes(spark, small, job):
    plan = _plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_filter_and_projection_reach_the_scan(spark, small):
    plan = _plan(baskets.small_entries(spark, small))
    assert "LessThan(amount,3000)" in plan
    assert "ReadSchema: struct<entry_id:bigint,user_id:bigint,product:string,amount:int>" in plan


def test_first_delivery_is_cut_before_the_exchange(spark, small):
    plan = _plan(visits.visits(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_interval_join_is_keyed_on_user_and_time_bucket(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(visits.interval_pairs(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin [user_name" in plan and "_tb" in plan


def test_table_function_expands_rows_in_place(spark, small):
    assert "Join" not in _plan(baskets.product_tokens_sql(spark, small))
