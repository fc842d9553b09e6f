"""Insight jobs over stored model answers and stored insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritable.operators import insights as ins
from veritable.session import read_table


def parse_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.parse_insights(read_table(spark, tables_dir, "model_responses"))


def insight_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.insight_items(read_table(spark, tables_dir, "ai_insights"))
