"""Format MLlib vectors as strings in the JVM, without a Python UDF."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat_ws,
    transform,
    unwrap_udt,
    when,
)


def vector_summary(vector_col: str) -> tuple[Column, Column]:
    """Summarize a count vector as ``n_features`` and non-zero ``features``, e.g. ``3:1,17:2``."""
    vector = unwrap_udt(vector_col)

    def format_entry(count: Column, position: Column) -> Column:
        # A dense vector stores neither its indices nor its size.
        index = coalesce(vector["indices"][position], position)
        return when(count != 0, concat_ws(":", index, count.cast("long")))

    return (
        coalesce(vector["size"], array_size(vector["values"])).alias("n_features"),
        array_join(transform(vector["values"], format_entry), ",").alias("features"),
    )
