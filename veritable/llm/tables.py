"""Reading only the columns an operator needs, under its own names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` (long) and ``text`` (null becomes empty) of a table; its other columns are left out."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


def vectors(table: DataFrame, *others: str) -> DataFrame:
    """``vec_id``, ``vector`` (null where it is unusable) and the named other columns of a table of embeddings.

    A vector is unusable when it is null or zero, or holds a null, NaN or infinite component. Single
    precision is kept as it is; any other numbers become double.
    """
    vector = table["embedding"]
    if dict(table.dtypes)["embedding"] != "array<float>":
        vector = vector.cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0)
    return table.select(table["vec_id"].cast("long").alias("vec_id"), F.when(usable, vector).alias("vector"),
                        *[table[name] for name in others])
