"""Plan-level properties: results do not depend on input partitioning or on
whether dimensions are broadcast, and plans carry no Python UDF."""

from __future__ import annotations

from civicmart import jobs
from civicmart.config import WarehouseSettings
from civicmart.plans import facts
from civicmart.plans.stage import stage_requests
from tests.conftest import data_dir

def test_stage_ids_do_not_depend_on_input_partitioning(spark):
    feed = jobs.raw_tables(spark, data_dir("odd")).feed
    a = stage_requests(feed, num_partitions=3)
    b = stage_requests(feed.repartition(11, "source"), num_partitions=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

def test_fact_without_broadcast_equals_broadcast(spark):
    folder = data_dir("odd")
    wh = jobs.warehouse_for(spark, folder)
    s = WarehouseSettings()
    hinted = facts.fact_requests(wh.stage, wh.dim_location, wh.dim_request_detail, wh.dim_source,
                                 s.first_open, s.end_open)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = facts.fact_requests(wh.stage, wh.dim_location, wh.dim_request_detail, wh.dim_source,
                                       s.first_open, s.end_open)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert shuffled.exceptAll(hinted).count() == 0 and hinted.exceptAll(shuffled).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

def test_places_are_looked_up_without_moving_facts(spark):
    wh, s = jobs.warehouse_for(spark, data_dir("sf0.001")), WarehouseSettings()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = facts.fact_requests(wh.stage, wh.dim_location, wh.dim_request_detail, wh.dim_source, s.first_open, s.end_open)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert any("BroadcastHashJoin" in line and "lk_street1" in line for line in plan.splitlines())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

def test_reports_have_no_python_udf(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.sla_compliance_by_department, jobs.top_reasons_by_neighborhood, jobs.repeat_requests_same_location,
                jobs.feed_column_profile, jobs.stage_load):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
