"""Plan shape of every batch job: built-in expressions only, no Cartesian products, no nested-loop joins."""

import pytest

from loglens.plans import reports, staged

JOBS = {name: getattr(reports, name) for name in dir(reports)
        if not name.startswith("_") and callable(getattr(reports, name))
        and getattr(getattr(reports, name), "__module__", "") == reports.__name__}
JOBS.update({name: getattr(staged, name) for name in (
    "chronological_prefix", "threat_score_by_lookback", "replay_threat_score")})


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    python_nodes = [n for n in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
                    if n in plan]
    assert python_nodes == []
