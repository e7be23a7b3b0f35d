"""Pure-Python reference implementation of payload decoding, one document at a time."""

import json

from pyspark.sql.types import ArrayType, BooleanType, StructType

from lanewise.sources.responses import RESPONSE_KINDS
from tests.support.records import read_stored_rows


class PayloadRejectedError(Exception):
    """Raised when a payload fails validation. The message is the rejection reason."""


def parse_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    if payload is None or not payload.strip(" \t\r\n"):
        raise PayloadRejectedError("empty")
    try:
        document = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        raise PayloadRejectedError("not_json") from None
    if not isinstance(document, dict):
        raise PayloadRejectedError("not_json")
    return document


def to_long(value):
    """Truncate a JSON number to an integer. Return None for non-numbers or on 64-bit overflow."""
    is_number = isinstance(value, int | float) and not isinstance(value, bool)
    return int(value) if is_number and abs(value) < 2**63 else None


def cast_to_schema(value, schema, is_nullable, field_name=""):
    if value is None and is_nullable(field_name):
        return None
    if isinstance(schema, StructType) and isinstance(value, dict):
        return {
            f.name: cast_to_schema(value.get(f.name), f.dataType, is_nullable, f.name)
            for f in schema
        }
    if isinstance(schema, ArrayType) and isinstance(value, list):
        return [
            cast_to_schema(element, schema.elementType, is_nullable)
            for element in value
        ]
    if isinstance(schema, BooleanType) and isinstance(value, bool):
        return value
    if schema.typeName() == "long" and type(value) in (int, float):
        return to_long(value)
    raise PayloadRejectedError("wrong_shape")


def decode_responses(data_dir, kind):
    """Return valid responses with their ``result`` and rejected responses with their ``reason``."""
    schema, optional_fields = RESPONSE_KINDS[kind]
    valid, rejected = [], []
    for row in read_stored_rows(data_dir, f"{kind}_responses"):
        try:
            valid.append(
                row
                | cast_to_schema(
                    parse_json_object(row["payload"]),
                    schema,
                    optional_fields.__contains__,
                )
            )
        except PayloadRejectedError as error:
            rejected.append(row | {"reason": str(error)})
    return valid, rejected


def read_feed_deliveries(data_dir):
    """Return every match record from valid feed pages, oldest version first."""
    deliveries = [
        match | {"fetched_at": page["fetched_at"], "response_id": page["response_id"]}
        for page in decode_responses(data_dir, "sequence")[0]
        for match in page["result"]["matches"]
    ]
    return sorted(
        deliveries, key=lambda match: (match["fetched_at"], match["response_id"])
    )


def select_fields(row, names):
    return {name: row[name] for name in names}
