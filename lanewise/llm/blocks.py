"""Size-bounded blocks of a corpus, and corpus-wide counts of the keys extracted from them.

One row per word or byte is too expensive for operators that process all of them, so they work on
whole blocks and shuffle packed arrays. Blocks are split by size alone, which avoids data skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from lanewise.llm.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
)
from lanewise.llm.staging import Store
from lanewise.llm.tasks import Columns, OutputSchema, map_groups, pieces

BLOCK_BYTES = 8 << 20
# Above this many blocks (half a terabyte), a block has too few keys per counter to justify a row.
MAX_DIRECT_BLOCKS = 65_536

_REQUEST_SCHEMA = "block long, counter int, keys binary, n binary"
_RESPONSE_SCHEMA = "block long, counter int, n binary"
_MAX_COUNT = np.iinfo(np.uint32).max


class KeyedBlock(Protocol):
    """Data an operator extracts from a block. Must include uniformly distributed 64-bit ``keys``."""

    keys: np.ndarray


Found = TypeVar("Found", bound=KeyedBlock)


@dataclass(frozen=True)
class DocumentBlocks:
    """Materialized rows of a ``block`` ID and its compressed ``documents``, sorted by ``doc_id``."""

    rows: DataFrame
    kept: StructType

    @classmethod
    def of(
        cls, documents: DataFrame, keep: Sequence[str], size: int, store: Store
    ) -> DocumentBlocks:
        """Split ``doc_id``, ``text`` and the ``keep`` columns into blocks of about ``size`` bytes."""
        output = OutputSchema(documents.sparkSession, "documents binary")

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in pieces(batches, "text", size):
                serialized = _serialize_documents(chunk.sort_by("doc_id"))
                yield from output.table({"documents": [serialized]}).to_batches()

        selected_df = documents.select(*dict.fromkeys([*keep, "doc_id", "text"]))
        serialized_df = selected_df.mapInArrow(serialize_blocks, output.schema)
        blocks_df = serialized_df.withColumn("block", monotonically_increasing_id())
        return cls(store(blocks_df), documents.select(*keep).schema)

    def map_with(
        self,
        side_input: DataFrame,
        compute: Callable[[pa.Table, pa.Table], Columns],
        columns: str,
        per_document: bool = False,
    ) -> DataFrame:
        """Apply ``compute`` to each block's documents and its matching rows of ``side_input``.

        Output rows start with ``block``. If ``per_document`` is set, ``compute`` must return one
        row per document, and the rows start with the passthrough (``kept``) columns instead.
        """
        spark = self.rows.sparkSession
        if per_document:
            output = OutputSchema(spark, columns, self.kept)
        else:
            output = OutputSchema(spark, f"block long, {columns}")

        def process_block(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            documents = _deserialize_documents(block["documents"][0])
            result = compute(documents, side_rows)
            block_ids = pa.repeat(block["block"][0], len(next(iter(result.values()))))
            return output.table(
                result if per_document else {"block": block_ids, **result}, documents
            )

        cogrouped = self.rows.groupBy("block").cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(process_block, output.schema)

    def map_with_counts(
        self,
        extract: Callable[[pa.Table], Found],
        compute: Callable[[Found, np.ndarray], Columns],
        columns: str,
    ) -> DataFrame:
        """Call ``compute`` with each block's ``extract`` result and its keys' corpus-wide counts.

        Keys are partitioned across counters (reducers), as many as there are blocks. Each block
        sends each distinct key once, as four bytes, and receives the totals, so a hot key costs
        only one entry per block. Keys that collide on both counter and bytes (a few in ten
        thousand) are counted together: a count is never an underestimate, and is the same
        wherever the key occurs.

        Above :data:`MAX_DIRECT_BLOCKS` blocks, requests are pre-aggregated by relays. The counts
        are unchanged, but each block's fan-out drops to the square root of the number of blocks.
        """
        n_counters = self.rows.count()
        band_size = math.isqrt(n_counters) if n_counters > MAX_DIRECT_BLOCKS else 1
        request_output = OutputSchema(self.rows.sparkSession, _REQUEST_SCHEMA)

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, serialized in zip(
                    batch["block"], batch["documents"], strict=True
                ):
                    slots = _to_partitioned_keys(
                        extract(_deserialize_documents(serialized)).keys, n_counters
                    )
                    requests = _build_requests(
                        block_id, *np.unique(slots, return_counts=True), band_size
                    )
                    yield from request_output.table(requests).to_batches()

        def compute_with_counts(documents: pa.Table, responses: pa.Table) -> Columns:
            extracted = extract(documents)
            _, inverse = np.unique(
                _to_partitioned_keys(extracted.keys, n_counters), return_inverse=True
            )
            return compute(
                extracted, _decode_counts(responses.sort_by("counter"))[inverse]
            )

        requests = self.rows.mapInArrow(emit_requests, request_output.schema)
        responses = (
            _aggregate_via_relays(requests, band_size)
            if band_size > 1
            else _answered(requests)
        )
        return self.map_with(responses, compute_with_counts, columns)


def _to_partitioned_keys(keys: np.ndarray, n_counters: int) -> np.ndarray:
    """Replace the high 32 bits of each key with its counter ID, keeping the low 32 bits."""
    return ((keys >> 32) * n_counters >> 32 << 32) | (keys & 0xFFFFFFFF)


def _build_requests(
    sender: pa.Scalar, slots: np.ndarray, counts: np.ndarray, band_size: int = 1
) -> Columns:
    """Build one request row per band of ``band_size`` counters.

    ``slots`` holds sorted partitioned keys. If ``band_size`` is 1, only their low 32 bits are sent.
    """
    destinations = (slots >> 32) // band_size
    starts = np.flatnonzero(run_start_mask(destinations))
    offsets = np.append(starts, len(slots))
    return {
        "block": pa.repeat(sender, len(starts)),
        "counter": destinations[starts],
        "keys": binary_column(
            slots if band_size > 1 else slots.astype(np.uint32), offsets
        ),
        "n": binary_column(counts.astype(np.uint32), offsets),
    }


def _answered(requests: DataFrame) -> DataFrame:
    """Return the total key counts for each request addressed to a single counter."""

    def aggregate_counts(group: pa.Table) -> Columns:
        _, inverse, totals = _sum_by_key(group, np.uint32)
        return _build_responses(group, totals[inverse])

    return map_groups(requests.groupBy("counter"), aggregate_counts, _RESPONSE_SCHEMA)


def _aggregate_via_relays(requests: DataFrame, band_size: int) -> DataFrame:
    """Return the total key counts for each request addressed to a band of ``band_size`` counters.

    Each relay receives one band's requests from ``1 / band_size`` of the blocks, about one block's
    worth of keys. It pre-aggregates them, queries the counters as a block would, and distributes
    the totals back to the requesting blocks.
    """
    output = OutputSchema(requests.sparkSession, _RESPONSE_SCHEMA)

    def combine_requests(group: pa.Table) -> Columns:
        slots, _, totals = _sum_by_key(group, np.uint64)
        return _build_requests(group["relay"][0], slots, totals)

    def distribute_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        _, inverse, _ = _sum_by_key(group, np.uint64)
        return output.table(
            _build_responses(
                group, _decode_counts(responses.sort_by("counter"))[inverse]
            )
        )

    relay_id = col("counter").cast("long") * band_size + pmod(
        xxhash64("block"), lit(band_size)
    )
    relay_groups = requests.withColumn("relay", relay_id).groupBy("relay")
    responses = _answered(map_groups(relay_groups, combine_requests, _REQUEST_SCHEMA))
    return relay_groups.cogroup(responses.groupBy("block")).applyInArrow(
        distribute_responses, output.schema
    )


def _sum_by_key(
    requests: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys in ``requests``, the inverse indices, and the total count per key."""
    keys = np.frombuffer(flatten_bytes(requests["keys"])[0], key_type)
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.minimum(np.bincount(inverse, _decode_counts(requests)), _MAX_COUNT)
    return distinct_keys, inverse, totals.astype(np.uint32)


def _build_responses(requests: pa.Table, totals: np.ndarray) -> Columns:
    lengths = pc.binary_length(requests["n"]).to_numpy() // totals.itemsize
    packed_totals = binary_column(totals, lengths_to_offsets(lengths))
    return {
        "block": requests["block"],
        "counter": requests["counter"],
        "n": packed_totals,
    }


def _decode_counts(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(flatten_bytes(rows["n"])[0], np.uint32)


def _serialize_documents(documents: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
        writer.write_table(documents)
    return sink.getvalue().to_pybytes()


def _deserialize_documents(serialized: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(serialized.as_py()).read_all()
