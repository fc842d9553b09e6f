"""Commentary enrichment: ask a language model about each dataset digest, in two steps.

Step 1 names the business domain; step 2 asks for a domain-aware quality assessment. Prompts
are assembled with Spark string functions; the model is any caller-supplied function
``complete(prompt) -> str`` called inside Python workers, one dataset per call, so the calls
spread over all executors. A failed call yields domain ``Unknown`` and confidence 0 for that
dataset only. Answers are parsed with the same rules as stored answers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritable.operators.insights import object_value_text, parse_answer

DOMAIN_PROMPT = (
    "Here is a compact description of a table: its size, sample rows, per-column types, distinct counts and "
    "sample values, and its quality issues.\n\n%s\n\n"
    "Name the business domain this table belongs to. Reply with one JSON object with the keys domain, "
    "sub_domain, confidence (0 to 1), key_indicators (list), critical_fields (list) and expected_patterns "
    "(object)."
)
ASSESSMENT_PROMPT = (
    "A table from the domain described by %s has this description:\n\n%s\n\n"
    "Assess its data quality for that domain. Reply with one JSON object with the keys summary, "
    "domain_insights (critical_issues, compliance_concerns, data_patterns), business_impact (operational, "
    "financial, compliance, stakeholder), suggestions (high_priority, medium_priority, low_priority, "
    "validation_rules), domain_specific_metrics and confidence (0 to 1)."
)
FAILED_DOMAIN = '{"domain": "Unknown", "confidence": 0}'

ANSWER_SCHEMA = "key string, domain_answer string, assessment_answer string, error string"


def domain_prompt(digest: Column) -> Column:
    return F.format_string(DOMAIN_PROMPT, digest)


def _ask(complete: Callable[[str], str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, prompt, digest in zip(batch["key"], batch["prompt"], batch["digest"]):
                try:
                    domain = complete(prompt)
                    assessment = complete(ASSESSMENT_PROMPT % (domain, digest))
                    out.append((key, domain, assessment, None))
                except Exception as exc:  # one failed dataset must not stop the others
                    out.append((key, FAILED_DOMAIN, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["key", "domain_answer", "assessment_answer", "error"])
    return run


def enrich_digests(digests: DataFrame, complete: Callable[[str], str], key: str = "dataset_id",
                   digest: str = "digest") -> DataFrame:
    """Raw model answers per dataset: ``key``, ``domain_answer``, ``assessment_answer``, ``error``."""
    prompts = digests.select(F.col(key).cast("string").alias("key"), domain_prompt(F.col(digest)).alias("prompt"),
                             F.col(digest).alias("digest"))
    return prompts.mapInPandas(_ask(complete), ANSWER_SCHEMA)


def domain_answers(answers: DataFrame) -> DataFrame:
    """Domain, sub-domain, indicators, critical fields and confidence from step-1 answers."""
    p = parse_answer(F.col("domain_answer"))
    obj = p["object"]
    return answers.select(
        "key", F.coalesce(p["domain"], F.lit("Unknown")).alias("domain"),
        object_value_text(obj, "sub_domain").alias("sub_domain"),
        F.from_json(object_value_text(obj, "key_indicators"), "array<string>").alias("key_indicators"),
        F.from_json(object_value_text(obj, "critical_fields"), "array<string>").alias("critical_fields"),
        F.when(F.col("error").isNull(), p["confidence"]).otherwise(F.lit(0.0)).alias("confidence"))


def assessment_insights(answers: DataFrame) -> DataFrame:
    """Insight rows from step-2 answers: summary, impact, fixes (as JSON text) and confidence."""
    p = parse_answer(F.col("assessment_answer"))
    return answers.select(
        "key", p["summary"].alias("issue_summary"),
        object_value_text(p["object"], "business_impact").alias("business_impact"),
        object_value_text(p["object"], "suggestions").alias("suggested_fixes"),
        F.when(F.col("error").isNull(), p["confidence"]).otherwise(F.lit(0.0)).alias("confidence_score"))
