"""Column naming, missing-value and type-class rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def type_class(dtype: T.DataType) -> str:
    """numeric, categorical, datetime or other, by Spark type."""
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "categorical"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    return "other"


def missing(name: str, dtype: T.DataType) -> Column:
    """True when a cell is missing: NULL, or NaN in a floating column."""
    c = col(name)
    if is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_as_null(name: str, dtype: T.DataType) -> Column:
    """The column with NaN mapped to NULL, so NaN and NULL count as the same missing value."""
    c = col(name)
    if is_float(dtype):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    return c


def without_nan(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Map NaN to NULL in every floating column (keeps names, order and types)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if not any(is_float(t) for t in fields.values()):
        return df
    keep = set(columns) if columns is not None else set(fields)
    return df.select([
        nan_as_null(n, t).alias(n) if (n in keep and is_float(t)) else col(n)
        for n, t in fields.items()
    ])


def as_text(name: str, dtype: T.DataType) -> Column:
    """A cell as text for comparisons across types; complex values as JSON."""
    c = col(name)
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return c
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def simple_type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def pct(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator x 100 as double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round a double half up at ``scale`` decimals using its shortest decimal text."""
    return F.round(c.cast("decimal(38,12)"), scale).cast("double")
