"""Plan checks: core jobs run entirely in the JVM, and scans read only the columns they need."""

import pytest

from veritable.plans import cleaning, history, payments, profiling, rules

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [profiling.table_health, profiling.file_health, profiling.row_duplicate_stats, profiling.duplicate_columns,
            profiling.repeated_values, profiling.column_cardinality, profiling.missing_by_column,
            cleaning.drop_duplicate_rows, cleaning.normalize_text, payments.payment_summary,
            payments.payments_by_client, history.dataset_details, history.history_by_month, rules.value_patterns,
            rules.consistency_issues]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(payments.payment_summary(spark, sf001))
    assert "ReadSchema: struct<amount:string,payment_status:string>" in plan
    plan = _plan(history.confidence_trend(spark, sf001))
    assert "GreaterThanOrEqual(created_at" in plan
