"""Upserts into a partitioned Parquet table with one row per key."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    raise_error,
)
from pyspark.sql.types import StructType

from lanewise.sources.paths import SharedPath
from lanewise.sources.sinks import replace_partitions
from lanewise.sources.workspace import MAX_BROADCAST_ROWS, ScratchFolder

CombineFn = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A table in ``folder``, range-partitioned into blocks of ``block_width`` integer keys.

    Each block has two copies, ``data/block=B/copy=0`` and ``copy=1``, and the latest manifest in
    ``merges`` records which is active. A merge writes the affected blocks to their inactive copies
    and then commits a new manifest. Merges are therefore atomic, readers are unaffected while one
    runs, and storage never exceeds twice the table size. Concurrent writers are not supported. The
    manifests also store the block width, so it is fixed when the table is created.
    """

    def __init__(
        self, folder: SharedPath, schema: StructType, key: str, block_width: int
    ) -> None:
        self.schema = schema
        self._data = folder / "data"
        self._merges = folder / "merges"
        self._key = key
        self._first_width = block_width

    def read(self) -> DataFrame:
        """Return all rows as of the last committed merge."""
        return self.snapshot()[1]

    def snapshot(self) -> tuple[str | None, DataFrame]:
        """Return the name of the last committed merge, if any, and all rows as of that merge."""
        manifest = self._last_note()
        return manifest["merge"], self._read_blocks(manifest["copies"])

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, which must have one row per key. No-op if it exists."""
        if self._note_count() == 0:
            # A static overwrite also removes any files left by an incomplete attempt.
            writer = self._placed(df, []).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(str(self._data), "overwrite", ["block", "copy"])
            self._add_note(
                "create", dict.fromkeys(self._data.partition_values("block"), 0)
            )

    def merge(self, name: str, changes: DataFrame, combine: CombineFn) -> None:
        """Upsert ``changes``. No-op if the last merge had this ``name``, so a retry is idempotent.

        ``combine`` must reduce its input to one row per key. It receives the changes and the
        existing rows with matching keys. Other rows in the affected blocks are copied unchanged,
        using a broadcast join for small change sets. A null key fails the merge before the table
        is modified.
        """
        manifest = self._last_note()
        if manifest["merge"] == name:
            return
        with ScratchFolder(changes.sparkSession) as scratch:
            output = incoming = scratch.replace_parquet(combine(changes))
            block_counts = dict(incoming.groupBy(self._block()).count().collect())
            active_copies = {
                block: copy
                for block, copy in manifest["copies"].items()
                if block in block_counts
            }
            if active_copies:
                existing, keys = self._read_blocks(active_copies), incoming.select(
                    self._key
                )
                if sum(block_counts.values()) <= MAX_BROADCAST_ROWS:
                    keys = broadcast(keys)
                merged = combine(
                    existing.join(keys, self._key, "left_semi").unionByName(incoming)
                )
                output = existing.join(keys, self._key, "left_anti").unionByName(merged)
            target_copies = {
                block: 1 - active_copies.get(block, 1) for block in block_counts
            }
            partitioned = self._placed(
                output, [block for block, copy in target_copies.items() if copy == 1]
            )
            replace_partitions(partitioned, self._data, "block", "copy")
        self._add_note(name, manifest["copies"] | target_copies)

    def bytes_to_rewrite(self, changes: DataFrame) -> int:
        """Return the size in bytes of the stored blocks that merging ``changes`` would rewrite."""
        affected_blocks = {
            block for (block,) in changes.select(self._block()).distinct().collect()
        }
        active_copies = self._last_note()["copies"].items()
        return sum(
            (self._data / _partition_path(*entry)).size()
            for entry in active_copies
            if entry[0] in affected_blocks
        )

    def _block(self) -> Column:
        key = coalesce(
            self._key, raise_error(f"{self._key} must not be null").cast("long")
        )
        block_id = call_function("div", key, lit(self._last_note()["block_width"]))
        return block_id.cast("string").alias("block")

    def _read_blocks(self, copies: dict[str, int]) -> DataFrame:
        return self._data.read_folders(
            self.schema, [_partition_path(*entry) for entry in copies.items()]
        )

    def _placed(self, df: DataFrame, copy_1_blocks: list[str]) -> DataFrame:
        rebalanced = df.select(*self.schema.names, self._block()).hint(
            "rebalance", "block"
        )
        return rebalanced.withColumn(
            "copy", col("block").isin(copy_1_blocks).cast("int")
        )

    def _note_count(self) -> int:
        return self._merges.count("*.json")

    def _last_note(self) -> dict:
        version = self._note_count()
        if version == 0:
            return {"merge": None, "copies": {}, "block_width": self._first_width}
        return json.loads((self._merges / f"{version}.json").read_text())

    def _add_note(self, name: str, copies: dict[str, int]) -> None:
        manifest = self._last_note() | {"merge": name, "copies": copies}
        (self._merges / f"{self._note_count() + 1}.json").publish_text(
            json.dumps(manifest)
        )


def _partition_path(block: str, copy: int) -> str:
    return f"block={block}/copy={copy}"
