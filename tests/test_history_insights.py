"""History lookups and model-answer parsing on small frames built by the tests."""

import datetime as dt
import json

import pytest

from veritable.operators import history as hist
from veritable.operators import insights as ins

T0 = dt.datetime(2025, 1, 1)


def test_first_insight_breaks_ties_by_id(spark):
    rows = [(5, 1, "later id", None, None, 0.5, T0), (3, 1, "first", None, None, 0.9, T0),
            (1, 1, "newer", None, None, 0.1, T0 + dt.timedelta(days=1))]
    insights = spark.createDataFrame(rows, "id long, dataset_id long, issue_summary string, business_impact string, "
                                           "suggested_fixes string, confidence_score double, created_at timestamp")
    assert hist.first_insight(insights).first().issue_summary == "first"


def test_recent_folders_limit_before_filter(spark):
    rows = [(i, f"d{i}", T0 + dt.timedelta(hours=i), i % 3 == 0) for i in range(1, 11)]
    datasets = spark.createDataFrame(rows, "id long, name string, upload_time timestamp, is_folder boolean")
    got = sorted(r.id for r in hist.recent_folders(datasets, limit=4).collect())
    assert got == [9]


# Model answers invented for the test.
@pytest.mark.parametrize("text,parsed,confidence,summary", [
    ('{"summary": "ok", "confidence": 0.8, "domain": "finance"}', True, 0.8, "ok"),
    ('Here you go: {"summary": "ok"} thanks', True, 0.5, "ok"),
    ('{"summary": "ok", "confidence": "0.85"}', True, 0.85, "ok"),
    ('{"summary": 3, "confidence": "85%"}', True, None, None),
    ('{"summary": "cut', False, 0.7, '{"summary": "cut'),
    ('{"summary": } broken }', False, 0.5, '{"summary": } broken }'),
    ("no json at all", False, 0.7, "no json at all"),
    (None, False, 0.7, ""),
    ("x" * 250, False, 0.7, "x" * 200 + "..."),
])
def test_parse_insights_fallbacks(spark, text, parsed, confidence, summary):
    df = spark.createDataFrame([(1, 1, "analysis", text, T0)],
                               "response_id long, dataset_id long, prompt_kind string, response_text string, "
                               "received_at timestamp")
    r = ins.parse_insights(df).first()
    assert (r.parsed, r.confidence, r.summary) == (parsed, confidence, summary)


def test_insight_items_shapes(spark):
    impact = json.dumps({"b": ["x", {"k": 1, "a": 2}], "a": "plain", "e": [], "n": 3})
    rows = [(1, 7, impact, json.dumps(["l1", "l2"])), (2, 7, "plain text", None), (3, 7, None, '"just a string"')]
    df = spark.createDataFrame(rows, "id long, dataset_id long, business_impact string, suggested_fixes string")
    got = sorted((r.insight_id, r.source, r.category or "", r.position, r.text) for r in ins.insight_items(df).collect())
    assert got == sorted([
        (1, "impact", "b", 1, "x"), (1, "impact", "b", 2, '{"k":1,"a":2}'), (1, "impact", "a", 1, "plain"),
        (1, "impact", "n", 1, "3"), (1, "fixes", "", 1, '["l1", "l2"]'),
        (2, "impact", "", 1, "plain text"), (3, "fixes", "", 1, '"just a string"')])
