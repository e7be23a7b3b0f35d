"""A log of processed stream rows, partitioned by date so a batch reads only the affected days."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lanewise.sources.paths import SharedPath
from lanewise.sources.sinks import replace_partitions


class DatePartitionedLog:
    """A Parquet table partitioned by the date column ``day`` of its ``schema``, then by ``batch``.

    Unlike watermarked state, rows are never evicted, so data can arrive arbitrarily late.
    """

    def __init__(self, folder: SharedPath, schema: StructType) -> None:
        self._folder = folder
        self._schema = StructType(list(schema)).add("batch", "long")

    def append(self, df: DataFrame, batch_id: int, order: Iterable[str] = ()) -> None:
        """Append a batch in files sorted by ``order``. A replay overwrites its own partitions."""
        sorted_df = df.hint("rebalance", "day").sortWithinPartitions("day", *order)
        with_batch_id = sorted_df.withColumn("batch", lit(batch_id))
        replace_partitions(with_batch_id, self._folder, "day", "batch")

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the rows for ``days``, with their ``batch``, without listing other partitions."""
        partition_paths = [self._folder / f"day={day}" for day in set(days)]
        existing_paths = [str(path) for path in partition_paths if path.exists()]
        if not existing_paths:
            return self._folder.read_folders(self._schema, [])
        reader = self._folder.spark.read.schema(self._schema).option(
            "basePath", str(self._folder)
        )
        return reader.parquet(*existing_paths)


def distinct_values(df: DataFrame, column: str = "day") -> list:
    """Collect the distinct values of a low-cardinality column, such as a batch's days or hours."""
    return [value for (value,) in df.select(column).distinct().collect()]
