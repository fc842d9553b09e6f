"""Commentary data: parsing model answers, flattening stored insights, building digests.

JSON is handled with Spark's own parsers: ``try_parse_json`` (variant) decides validity
and value types, and ``from_json(..., map<string,string>)`` keeps keys in source order
and nested values as compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_BRACES_CONFIDENCE = 0.7
BAD_JSON_CONFIDENCE = 0.5
MISSING_CONFIDENCE = 0.5
SUMMARY_CHARS = 200
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def json_candidate(text: Column) -> Column:
    """Text from the first '{' to the last '}' inclusive; NULL without both braces."""
    first = F.instr(text, "{")
    last = F.length(text) - F.instr(F.reverse(text), "}") + 1
    has_both = (first > 0) & (F.instr(text, "}") > 0)
    return F.when(has_both, F.when(last >= first, F.substring(text, first, last - first + 1)).otherwise(F.lit("")))


def strict_json(text: Column) -> Column:
    """The text as a variant if it is exactly one JSON value, else NULL.

    Spark's parser ignores what follows the first value. What closes a list early does not close an object
    early, so text that is valid inside both, and is one item of the list, has nothing after its value.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    one = named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(one, F.try_variant_get(listed, "$[0]", "variant"))


def parse_answer(text: Column) -> dict[str, Column]:
    """Columns ``parsed``, ``summary``, ``domain``, ``confidence`` and ``object`` for one answer."""
    t = F.coalesce(text, F.lit(""))
    cand = json_candidate(t)
    v = strict_json(cand)
    parsed = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")

    def text_field(name: str) -> Column:
        field = F.variant_get(v, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(v, f"$.{name}", "string"))

    conf_field = F.try_variant_get(v, "$.confidence", "variant")
    conf_type = F.schema_of_variant(conf_field)
    conf_text = F.try_variant_get(v, "$.confidence", "string")
    numeric = conf_type.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    conf = (F.when(conf_field.isNull(), F.lit(MISSING_CONFIDENCE))
            .when(numeric, F.try_variant_get(v, "$.confidence", "double"))
            .when((conf_type == "STRING") & conf_text.rlike(DECIMAL_TEXT), F.trim(conf_text).try_cast("double")))
    fallback_summary = F.when(F.length(t) > SUMMARY_CHARS, F.concat(F.substring(t, 1, SUMMARY_CHARS), F.lit("..."))) \
        .otherwise(t)
    return {
        "parsed": F.coalesce(parsed, F.lit(False)),
        "summary": F.when(parsed, text_field("summary")).otherwise(fallback_summary),
        "domain": F.when(parsed, text_field("domain")),
        "confidence": F.when(parsed, conf).when(cand.isNull(), F.lit(NO_BRACES_CONFIDENCE))
        .otherwise(F.lit(BAD_JSON_CONFIDENCE)).cast("double"),
        "object": F.when(parsed, cand),
    }


def parse_insights(responses: DataFrame) -> DataFrame:
    """One row per response id: parsed flag, summary, domain and confidence with fixed fallbacks."""
    once = responses.dropDuplicates(["response_id"])
    p = parse_answer(F.col("response_text"))
    return once.select("response_id", "dataset_id", "prompt_kind", p["parsed"].alias("parsed"),
                       p["summary"].alias("summary"), p["domain"].alias("domain"),
                       p["confidence"].alias("confidence"))


def object_value_text(obj: Column, key: str) -> Column:
    """A top-level value of a JSON object as text: strings plain, other values compact JSON."""
    return F.element_at(F.from_json(obj, "map<string,string>"), F.lit(key))


def insight_rows(responses: DataFrame) -> DataFrame:
    """Insight rows from analysis answers: summary, impact, fixes and confidence per response."""
    once = responses.where(F.col("prompt_kind") == "analysis").dropDuplicates(["response_id"])
    p = parse_answer(F.col("response_text"))
    parsed = once.select("response_id", "dataset_id", "received_at", p["summary"].alias("issue_summary"),
                         p["confidence"].alias("confidence_score"), p["object"].alias("_obj"))
    return parsed.select("response_id", "dataset_id", "issue_summary",
                         object_value_text(F.col("_obj"), "business_impact").alias("business_impact"),
                         object_value_text(F.col("_obj"), "suggestions").alias("suggested_fixes"),
                         "confidence_score", F.col("received_at").alias("created_at"))


def _field_items(text: Column) -> Column:
    """Items of one stored field as ``array<struct<category, position, text>>``."""
    raw = F.from_json(text, "map<string,string>")
    typed = F.from_json(text, "map<string,variant>")
    entries = F.map_entries(raw)

    def per_key(e: Column) -> Column:
        kind = F.schema_of_variant(F.element_at(typed, e["key"]))
        as_list = F.from_json(e["value"], "array<string>")
        listed = F.transform(as_list, lambda x, i: F.struct(
            e["key"].alias("category"), (i + 1).alias("position"), F.coalesce(x, F.lit("null")).alias("text")))
        single = F.array(F.struct(e["key"].alias("category"), F.lit(1).alias("position"),
                                  F.coalesce(e["value"], F.lit("null")).alias("text")))
        return F.when(kind.startswith("ARRAY"), listed).otherwise(single)

    as_object = F.flatten(F.transform(entries, per_key))
    as_text = F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit(1).alias("position"),
                               text.alias("text")))
    valid = strict_json(text).isNotNull() & raw.isNotNull()
    return F.when(text.isNull(), F.array()).when(valid, as_object).otherwise(as_text)


def insight_items(insights: DataFrame) -> DataFrame:
    """One row per category and item of each insight's business impact and suggested fixes."""
    items = insights.select(
        F.col("id").alias("insight_id"), "dataset_id",
        F.array(F.struct(F.lit("impact").alias("source"), _field_items(F.col("business_impact")).alias("items")),
                F.struct(F.lit("fixes").alias("source"), _field_items(F.col("suggested_fixes")).alias("items")))
        .alias("_fields"))
    per_source = items.select("insight_id", "dataset_id", F.inline("_fields"))
    return per_source.select("insight_id", "dataset_id", "source", F.inline("items")) \
        .select("insight_id", "dataset_id", "source", "category", F.col("position").cast("int").alias("position"),
                "text")
