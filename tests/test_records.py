"""Idempotent history appends: a rerun adds nothing, new keys are added once."""

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from veritable.operators.records import append_new, read_if_exists


def test_append_new_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="veritable-hist-") + "/t"
    t = dt.datetime(2025, 1, 1)
    first = spark.createDataFrame([(1, "a", t), (2, "b", t)], "id long, v string, at timestamp") \
        .withColumn("day", F.to_date("at"))
    assert append_new(first, path, ["id"], partition_by=["day"]) == 2
    assert append_new(first, path, ["id"], partition_by=["day"]) == 0
    more = spark.createDataFrame([(2, "changed", t), (3, "c", t)], "id long, v string, at timestamp") \
        .withColumn("day", F.to_date("at"))
    assert append_new(more, path, ["id"], partition_by=["day"]) == 1
    stored = sorted((r.id, r.v) for r in spark.read.parquet(path).collect())
    assert stored == [(1, "a"), (2, "b"), (3, "c")]


def test_only_a_missing_table_counts_as_none(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    assert read_if_exists(spark, str(tmp_path / "empty")) is None
    # Names that differ only in case are an error of the stored table, not a missing one.
    pq.write_table(pa.table({"id": [1], "ID": [2]}), tmp_path / "clash.parquet")
    with pytest.raises(AnalysisException):
        read_if_exists(spark, str(tmp_path / "clash.parquet"))
