"""Plan shape: pruned scans, pushed filters, pre-aggregation, no Python workers."""

import contextlib
import io

from talentflow.plans import report_jobs
from talentflow.plans.feeds import Feeds


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_plan(spark, sf001):
    plan = _plan(report_jobs.quarterly_hires_job(spark, sf001))
    assert "GreaterThanOrEqual(hire_datetime" in plan and "LessThan(hire_datetime" in plan
    assert "ReadSchema: struct<hire_datetime:timestamp_ntz,department_id:bigint,job_id:bigint>" in plan
    assert "BroadcastHashJoin" in plan
    assert "partial_count" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_feed_plans_stay_in_the_jvm(spark, sf001):
    feeds = Feeds.read(spark, sf001, checkpoint=False)
    for df in (feeds.records, feeds.hire_records(), feeds.latest_hires()):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
