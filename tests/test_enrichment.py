"""Two-step enrichment with a stub completion function standing in for a hosted model."""

import json

from veritable.operators import enrichment as en


def fake_model(prompt: str) -> str:
    # Made-up answers for the test, shaped like a model's replies.
    if "Name the business domain" in prompt:
        if "BROKEN" in prompt:
            raise TimeoutError("no answer")
        return 'Sure: {"domain": "finance", "sub_domain": "ledger", "confidence": 0.9, ' \
               '"key_indicators": ["amount"], "critical_fields": ["status"]}'
    return json.dumps({"summary": "gaps in status", "business_impact": {"financial": "totals drift"},
                       "suggestions": {"high_priority": ["fix status"]}, "confidence": "0.75"})


def test_enrichment_parses_both_steps_and_isolates_failures(spark):
    digests = spark.createDataFrame([(1, '{"metadata": {"rows": 3}}'), (2, "BROKEN digest")],
                                    "dataset_id long, digest string")
    answers = en.enrich_digests(digests, fake_model).cache()
    domains = {r.key: (r.domain, r.confidence, r.key_indicators) for r in en.domain_answers(answers).collect()}
    assert domains == {"1": ("finance", 0.9, ["amount"]), "2": ("Unknown", 0.0, None)}
    insights = {r.key: r for r in en.assessment_insights(answers).collect()}
    assert insights["1"].issue_summary == "gaps in status" and insights["1"].confidence_score == 0.75
    assert insights["1"].business_impact == '{"financial":"totals drift"}'
    assert insights["2"].confidence_score == 0.0
