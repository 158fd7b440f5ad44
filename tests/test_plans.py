"""Plan properties that matter at scale: pruning, co-partitioning, no cartesian products."""

import re

from stagecast.plans import jobs
from conftest import data_dir


def formatted(df) -> str:
    """The formatted plan text, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_is_pushed_into_the_scan(spark):
    plan = formatted(jobs.table_scan(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(day_of_data_capture", plan)
    assert re.search(r"LessThanOrEqual\(day_of_data_capture", plan)


def test_decode_parses_after_one_session_exchange_and_prunes_columns(spark):
    plan = executed(jobs.hit_features(spark, data_dir("sf0.001")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 1 and "client_id" in exchanges[0] and "session_id" in exchanges[0]
    assert "MapInArrow" not in plan and "BatchEvalPython" not in plan


def test_per_session_grouping_reuses_the_join_partitioning(spark):
    plan = executed(jobs.hits_per_session(spark, data_dir("sf0.01")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 2


def test_scoring_has_no_cartesian_product_and_python_only_in_scoring(spark):
    df = jobs.predictions(spark, data_dir("sf0.001"))
    plan = executed(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("MapInArrow") >= 1


def test_projection_reads_only_needed_columns(spark):
    df = jobs.session_count(spark, data_dir("sf0.001"))
    plan = formatted(df)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("json" not in s for s in schemas)


def test_complete_sessions_dont_read_products(spark):
    assert "product_info" not in formatted(jobs.complete_sessions(spark, data_dir("sf0.001")))
