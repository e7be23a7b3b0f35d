"""Helpers for running NumPy and Arrow code in Spark tasks on chunks of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lanewise
from lanewise.sources.workspace import new_folder

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


class OutputSchema:
    """Output schema of a task function, used to convert its columns to an Arrow table."""

    def __init__(
        self, spark: SparkSession, columns: str, kept: StructType | None = None
    ) -> None:
        """Prepend the passthrough fields in ``kept``, except those that ``columns`` redefines."""
        ship_library(spark)
        computed = StructType.fromDDL(columns)
        passthrough = [
            field for field in kept or [] if field.name.lower() not in computed.names
        ]
        self.schema = StructType([*passthrough, *computed])
        self._kept = [field.name for field in passthrough]
        use_large_types = (
            spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
        )
        self._arrow_schema = to_arrow_schema(
            self.schema, prefers_large_types=use_large_types
        )

    def table(self, columns: Columns, source: pa.Table | None = None) -> pa.Table:
        """Combine passthrough columns from ``source`` with ``columns`` and cast to the schema."""
        table = pa.table({**{name: source[name] for name in self._kept}, **columns})
        return table.select(self.schema.names).cast(self._arrow_schema)


def map_column(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Table], Columns],
    columns: str,
    keep: Sequence[str],
    extra_inputs: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compute`` in chunks and return the ``keep`` columns plus the computed ``columns``.

    Each chunk contains about a megabyte of ``column``, along with the ``extra_inputs`` columns.
    """
    output = OutputSchema(df.sparkSession, columns, df.select(*keep).schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, column, CHUNK_BYTES):
            yield from output.table(compute(chunk), chunk).to_batches()

    return df.select(*dict.fromkeys([*keep, column, *extra_inputs])).mapInArrow(
        process_partition, output.schema
    )


def map_groups(
    groups: GroupedData, compute: Callable[[pa.Table], Columns], columns: str
) -> DataFrame:
    """Apply ``compute`` to each group. The caller must ensure that each group fits in memory."""
    output = OutputSchema(groups.session, columns)
    return groups.applyInArrow(
        lambda group: output.table(compute(group)), output.schema
    )


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, chunk_size: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables, each ending at the row where ``column`` reaches ``chunk_size``."""
    buffer, remaining = [], chunk_size
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy() + np.int64(_ROW_OVERHEAD_BYTES)
        )
        start, consumed = 0, 0
        while start < len(batch):
            end = min(
                np.searchsorted(cumulative_sizes, consumed + remaining) + 1, len(batch)
            )
            buffer.append(batch.slice(start, end - start))
            remaining -= cumulative_sizes[end - 1] - consumed
            start, consumed = end, cumulative_sizes[end - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], chunk_size
    if buffer:
        yield pa.Table.from_batches(buffer)


def ship_library(spark: SparkSession) -> None:
    """Distribute the library once per application so executors do not need it installed.

    If the library was imported from an archive, assume it was already distributed at submit time.
    """
    context = spark.sparkContext
    root = Path(lanewise.__file__).parent
    if context in _contexts_with_library or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in root.rglob("*.py"):
            archive.writestr(
                file.relative_to(root.parent).as_posix(), file.read_bytes()
            )
    folder = new_folder(spark, "code")
    archive_path = folder / f"lanewise-{uuid.uuid4().hex}.zip"
    archive_path.write_bytes(buffer.getvalue())
    folder.expire_at_exit()
    context.addPyFile(str(archive_path))
    _contexts_with_library.add(context)
