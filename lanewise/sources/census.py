"""Field profiling for raw JSON payloads, to detect schema drift (new fields and changed types).

Traversing documents of unknown schema and depth needs recursion, which SQL expressions lack. Each
task therefore traverses its payloads in Python and emits partial counts for Spark to aggregate.
"""

import json
import sys
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.planning import ensure_parallelism

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_MAX_BUFFERED_FIELDS = 100_000


def profile_fields(df: DataFrame) -> DataFrame:
    """Count the values, and the payloads that contain them, per field path and JSON type.

    Paths are dot-separated keys from the root, without array indices. Payloads that are not a
    single JSON object are skipped.
    """
    partial_counts = ensure_parallelism(df.select("payload")).mapInArrow(
        _count_fields, "path string, json_type string, n_values long, n_payloads long"
    )
    return partial_counts.groupBy("path", "json_type").agg(
        F.sum("n_values").alias("n_values"), F.sum("n_payloads").alias("n_payloads")
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    value_counts = Counter()
    payload_counts = Counter()
    for batch in batches:
        for payload in batch["payload"].drop_null():
            field_counts = _count_document_fields(_parse_json_object(payload.as_py()))
            value_counts.update(field_counts)
            payload_counts.update(field_counts.keys())
            if len(value_counts) >= _MAX_BUFFERED_FIELDS:
                yield _to_record_batch(value_counts, payload_counts)
                value_counts = Counter()
                payload_counts = Counter()
    if value_counts:
        yield _to_record_batch(value_counts, payload_counts)


def _parse_json_object(payload: str) -> dict:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    # Parse integers as floats: only the JSON type matters, and Python rejects very long integers.
    decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
    try:
        document = _decode_deeply_nested(decoder, payload)
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}


def _decode_deeply_nested(decoder: json.JSONDecoder, payload: str) -> object:
    """Decode ``payload``, falling back to the pure-Python scanner if it is nested too deeply.

    The fast scanner is limited by the C stack, whereas Python's recursion limit can be raised.
    """
    with suppress(RecursionError):
        return decoder.decode(payload)
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * len(payload))
    try:
        return decoder.decode(payload)
    finally:
        sys.setrecursionlimit(original_limit)


def _count_document_fields(document: dict) -> Counter:
    """Count (path, type) pairs. Objects at the same path are batched, as most share a schema."""
    field_counts = Counter()
    stack = [("", [document])]
    while stack:
        prefix, values = stack.pop()
        objects = [value for value in values if isinstance(value, dict)]
        elements = [
            element for value in values if isinstance(value, list) for element in value
        ]
        if elements:
            stack.append((prefix, elements))
        schema_counts = Counter(
            (tuple(obj), tuple(map(type, obj.values()))) for obj in objects
        )
        nested_keys = set()
        for (keys, value_types), count in schema_counts.items():
            for key, value_type in zip(keys, value_types, strict=True):
                field_counts[prefix + key, _JSON_TYPES[value_type]] += count
                if value_type in (dict, list):
                    nested_keys.add(key)
        for key in nested_keys:
            stack.append(
                (f"{prefix}{key}.", [obj[key] for obj in objects if key in obj])
            )
    return field_counts


def _to_record_batch(value_counts: Counter, payload_counts: Counter) -> pa.RecordBatch:
    # JSON keys can contain unpaired surrogates, which UTF-8 cannot encode.
    paths = [path.encode(errors="replace").decode() for path, _ in value_counts]
    return pa.record_batch(
        {
            "path": paths,
            "json_type": [json_type for _, json_type in value_counts],
            "n_values": list(value_counts.values()),
            "n_payloads": [payload_counts[field] for field in value_counts],
        }
    )
