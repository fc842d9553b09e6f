"""Jobs without reference SQL, checked on the real tables against brute-force Python answers
or against their stated error bounds."""

import json
import math
import os
import re
from collections import Counter

import pandas as pd
import pytest

from veritable.plans import insights as insight_jobs
from veritable.plans import profiling, records, rules


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("table folder missing")
    return path


def _parse(text):
    """Brute-force reading of one model answer by the rules the job follows."""
    t = text or ""
    if "{" in t and "}" in t:
        cand = t[t.index("{"): t.rindex("}") + 1] if t.rindex("}") >= t.index("{") else ""
        try:
            obj = json.loads(cand, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            ok = isinstance(obj, dict)
        except (ValueError, RecursionError):
            ok = False
        if ok:
            conf = obj.get("confidence", 0.5) if "confidence" in obj else 0.5
            if isinstance(conf, bool) or conf is None:
                conf = None
            elif isinstance(conf, (int, float)):
                conf = float(conf)
            elif isinstance(conf, str) and re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*", conf):
                conf = float(conf)
            else:
                conf = None
            s = obj.get("summary")
            d = obj.get("domain")
            return True, s if isinstance(s, str) else None, d if isinstance(d, str) else None, conf, obj
        fallback = 0.5
    else:
        fallback = 0.7
    summary = t[:200] + "..." if len(t) > 200 else t
    return False, summary, None, fallback, None


def test_parse_insights_brute_force(spark, tables):
    raw = pd.read_parquet(os.path.join(tables, "model_responses.parquet")).drop_duplicates("response_id")
    got = {r.response_id: r for r in insight_jobs.parse_insights(spark, tables).collect()}
    assert len(got) == len(raw)
    for row in raw.itertuples():
        parsed, summary, domain, conf, _ = _parse(row.response_text)
        g = got[row.response_id]
        assert (g.parsed, g.summary, g.domain) == (parsed, summary, domain), row.response_id
        assert (g.confidence is None and conf is None) or math.isclose(g.confidence, conf), row.response_id


def _compact(v):
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _items(text):
    if text is None:
        return []
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [(None, 1, text)]
    out = []
    for k, v in obj.items():
        if isinstance(v, list):
            out += [(k, i + 1, _compact(x)) for i, x in enumerate(v)]
        else:
            out.append((k, 1, _compact(v)))
    return out


def test_insight_items_brute_force(spark, tables):
    raw = pd.read_parquet(os.path.join(tables, "ai_insights.parquet"))
    expected = Counter()
    for row in raw.itertuples():
        for source, field in (("impact", row.business_impact), ("fixes", row.suggested_fixes)):
            for cat, pos, text in _items(None if pd.isna(field) else field):
                expected[(row.id, source, cat, pos, text)] += 1
    got = Counter((r.insight_id, r.source, r.category, r.position, r.text)
                  for r in insight_jobs.insight_items(spark, tables).collect())
    assert got == expected


def test_record_insights_brute_force(spark, tables):
    raw = pd.read_parquet(os.path.join(tables, "model_responses.parquet")).drop_duplicates("response_id")
    raw = raw[raw.prompt_kind == "analysis"]
    got = {r.response_id: r for r in records.record_insights(spark, tables).collect()}
    assert set(got) == set(raw.response_id)
    for row in raw.itertuples():
        parsed, summary, _, conf, obj = _parse(row.response_text)
        g = got[row.response_id]
        assert g.issue_summary == summary
        for key, value in (("business_impact", g.business_impact), ("suggestions", g.suggested_fixes)):
            want = None if not parsed or obj.get(key) is None else _compact(obj[key])
            assert value == want, (row.response_id, key)


def test_approx_cardinality_bounds(spark, tables):
    ledger = pd.read_parquet(os.path.join(tables, "transactions.parquet"))
    got = {r.column_name: r.approx_distinct for r in profiling.approx_column_cardinality(spark, tables).collect()}
    for c in ledger.columns:
        exact = ledger[c].dropna().nunique()
        if exact < 100:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_approx_repeated_values_bounds(spark, tables):
    ledger = pd.read_parquet(os.path.join(tables, "transactions.parquet"))
    n = len(ledger)
    got = {(r.column_name, r.value): r.approx_count for r in rules.approx_repeated_values(spark, tables).collect()}
    for c in ledger.columns:
        if ledger[c].dtype != object:
            continue
        counts = ledger[c].dropna().value_counts()
        for value, count in counts.items():
            if count >= 0.01 * n:
                assert (c, value) in got, (c, value)
                assert abs(got[(c, value)] - count) <= 0.001 * n
            elif count < 0.009 * n:
                assert (c, value) not in got, (c, value)


def test_approx_quantile_rank_bounds(spark, tables):
    staff = pd.read_parquet(os.path.join(tables, "employees.parquet"))
    for r in rules.approx_numeric_quantiles(spark, tables).collect():
        values = sorted(staff[r.column_name].dropna())
        n = len(values)
        if not n:
            assert r.value is None
            continue
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and any(abs(k - r.p * n) <= 0.01 * n + 1 for k in ranks), (r.column_name, r.p)
