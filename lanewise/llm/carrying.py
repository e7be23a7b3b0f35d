"""Pass all document columns through an operator without name collisions with its output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

PAYLOAD_COLUMNS = ("text", "others")


def packed(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and an ``others`` struct of every column except ``text``."""
    others = struct(*quote_columns(documents.drop("text").columns)).alias("others")
    return documents.select("doc_id", "text", others)


def unpack_payload(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Restore the columns of ``documents``, in order, from :data:`PAYLOAD_COLUMNS` in ``df``."""
    return df.select("text", "others.*").select(*quote_columns(documents.columns))


def quote_columns(names: list[str]) -> list[Column]:
    """Return quoted column references, so names with dots or backticks resolve literally."""
    return [col("`" + name.replace("`", "``") + "`") for name in names]
