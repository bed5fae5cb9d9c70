"""Physical plans: pushdown, pruning, and no Python on the hot path."""

from __future__ import annotations

from countyscope import jobs
from countyscope.plans import staging
from countyscope.sources.tables import RawSources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_pushes_the_value_type_and_prunes_columns(spark, small_dir):
    df = staging.stage_health(RawSources(spark, small_dir).places)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(data_value_type), EqualTo(data_value_type,Crude prevalence)]" in plan
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line)
    read = schema_line.split("ReadSchema: ")[1]
    assert "geolocation" not in read and "measure:" not in read and "extracted_at" not in read


def test_report_runs_without_python(spark, small_dir):
    plan = executed_plan(jobs.state_summary(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_warehouse_checks_run_without_python(spark, small_dir):
    for job in (jobs.check_unique, jobs.check_foreign_key, jobs.check_not_null, jobs.check_width):
        plan = executed_plan(job(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES)


def test_report_reads_the_health_extract_once(spark, small_dir):
    plan = executed_plan(jobs.state_summary(spark, small_dir))
    assert "places_extract" not in plan
