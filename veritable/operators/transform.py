"""Schema projections: clean column names, flatten nested structs, serialise complex cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.functions.columns import col


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip outer white space from every column name; names that then collide get ``_2``, ``_3``..."""
    seen: dict[str, int] = {}
    names = []
    for name in df.columns:
        base = name.strip()
        n = seen.get(base, 0) + 1
        seen[base] = n
        candidate = base if n == 1 else f"{base}_{n}"
        while candidate in seen and candidate != base:
            n += 1
            candidate = f"{base}_{n}"
        seen.setdefault(candidate, 1)
        names.append(candidate)
    return df.toDF(*names)


def _leaves(dtype: T.StructType, prefix: list[str]):
    for f in dtype.fields:
        path = prefix + [f.name]
        if isinstance(f.dataType, T.StructType) and f.dataType.fields:
            yield from _leaves(f.dataType, path)
        else:
            yield path


def flatten_nested(df: DataFrame) -> DataFrame:
    """Nested struct fields become top-level ``a.b.c`` columns (arrays are not exploded)."""
    cols = []
    for path in _leaves(df.schema, []):
        c = col(path[0])
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(".".join(path)))
    return df.select(cols)


def stringify_complex(df: DataFrame) -> DataFrame:
    """Array, map and struct cells become compact JSON text (NULL fields kept)."""
    def one(f: T.StructField):
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.to_json(col(f.name), {"ignoreNullFields": "false"}).alias(f.name)
        return col(f.name)
    return df.select([one(f) for f in df.schema.fields])
