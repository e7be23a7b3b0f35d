"""Test the JSON readers against a pure-Python decoder on valid and malformed payloads."""

import json
import random
from collections import Counter

import pytest

from lanewise import schemas
from lanewise.plans import ingest, quality
from lanewise.sources.census import profile_fields
from lanewise.sources.responses import RESPONSE_KINDS, parse_responses
from lanewise.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.decoding import (
    PayloadRejectedError,
    decode_responses,
    parse_json_object,
    select_fields,
    cast_to_schema,
    to_long,
)
from tests.support.records import read_stored_rows, write_tables

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def posexplode_outer(records, schema):
    return list(enumerate(records)) or [(-1, dict.fromkeys(schema.names))]


@pytest.mark.parametrize(
    ("kind", "job", "player_shape"),
    [
        ("sequence", ingest.decode_sequence_pages, schemas.PLAYER),
        ("history", ingest.decode_history_pages, schemas.SUMMARY_PLAYER),
    ],
    ids=["sequence", "history"],
)
def test_pages_explode_to_one_row_per_player(
    spark, data_dir, tmp_path, kind, job, player_shape
):
    valid, rejected = decode_responses(data_dir, kind)

    result = job(spark, data_dir, tmp_path)

    expected = [
        page
        | page["result"]
        | match
        | player
        | {"match_no": match_no, "player_no": player_no}
        for page in valid
        for match_no, match in enumerate(page["result"]["matches"])
        for player_no, player in posexplode_outer(match["players"], player_shape)
    ]
    columns = result.columns
    assert_same_rows(
        collect_rows(result), [select_fields(row, columns) for row in expected]
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/{kind}_rejects")), rejected
    )


def test_details_explode_to_one_row_per_upgrade(spark, data_dir, tmp_path):
    valid, rejected = decode_responses(data_dir, "detail")

    result = ingest.decode_match_details(spark, data_dir, tmp_path)

    matches = [
        select_fields(row, ["response_id", "fetched_at"]) | row["result"]
        for row in valid
    ]
    expected = [
        match
        | player
        | {
            "player_no": player_no,
            "upgrade_no": upgrade_no,
            "player_level": player["level"],
        }
        | {
            "ability": upgrade["ability"],
            "upgrade_time": upgrade["time"],
            "upgrade_level": upgrade["level"],
        }
        for match in matches
        for player_no, player in posexplode_outer(
            match["players"], schemas.DETAIL_PLAYER
        )
        for upgrade_no, upgrade in posexplode_outer(
            player["ability_upgrades"] or [], schemas.UPGRADE
        )
    ]
    columns = result.columns
    assert_same_rows(
        collect_rows(result), [select_fields(row, columns) for row in expected]
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/detail_matches")), matches
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/detail_rejects")), rejected
    )


def test_all_invalid_responses_are_quarantined_unchanged(spark, data_dir, tmp_path):
    expected = [
        row | {"source": kind}
        for kind in RESPONSE_KINDS
        for row in decode_responses(data_dir, kind)[1]
    ]

    result = quality.rejected_responses(spark, data_dir, tmp_path)

    assert {row["reason"] for row in expected} == {"empty", "not_json", "wrong_shape"}
    assert_same_rows(
        collect_rows(result), [select_fields(row, result.columns) for row in expected]
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/quarantined_responses")), expected
    )


def test_archive_ingest_keeps_valid_lines_and_is_idempotent(spark, data_dir, tmp_path):
    matches, rejected_ids = [], set()
    for line in read_stored_rows(data_dir, "archive_lines"):
        try:
            document = parse_json_object(line["payload"])
            parsed = cast_to_schema(
                document, schemas.ARCHIVE_LINE, lambda name: name != "matches"
            )
        except PayloadRejectedError:
            rejected_ids.add(line["line_id"])
            continue
        for match_no, match in enumerate(parsed["matches"]):
            position = {"line_id": line["line_id"], "match_no": match_no}
            matches.append(position | (match or dict.fromkeys(schemas.MATCH.names)))

    ingest.ingest_match_archive(spark, data_dir, tmp_path)
    result = ingest.ingest_match_archive(spark, data_dir, tmp_path)

    def add_totals(match):
        players = match["players"] or []
        kills = [
            player["kills"]
            for player in players
            if player and player["kills"] is not None
        ]
        return match | {
            "n_players": len(players),
            "total_kills": sum(kills) if kills else None,
        }

    assert_same_rows(
        collect_rows(result),
        [select_fields(add_totals(match), result.columns) for match in matches],
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/ingested_matches")), matches
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/unreadable_lines")
    assert sorted(row["line_id"] for row in collect_rows(rejected_df)) == sorted(
        rejected_ids
    )


@pytest.mark.parametrize(
    ("kind", "job"),
    [("heroes", ingest.load_hero_catalogue), ("items", ingest.load_item_catalogue)],
)
def test_catalogues_explode_to_one_row_per_entry(spark, data_dir, tmp_path, kind, job):
    expected, unreadable = [], []
    for file in read_stored_rows(data_dir, "catalogue_files"):
        if file["kind"] != kind:
            continue
        try:
            entries = parse_json_object(file["payload"])["result"].get(kind)
        except PayloadRejectedError:
            entries = None
        if not isinstance(entries, list):
            unreadable.append(file)
            continue
        for entry_no, entry in enumerate(entries):
            fields = entry if isinstance(entry, dict) else {}
            row = file | {"entry_no": entry_no, "n_items": len(entries)}
            row |= dict.fromkeys(["hero_id", "item_id"], to_long(fields.get("id")))
            for name in ("name", "localized_name"):
                row[name] = fields[name] if isinstance(fields.get(name), str) else None
            expected.append(row)

    result = job(spark, data_dir, tmp_path)

    assert_same_rows(
        collect_rows(result), [select_fields(row, result.columns) for row in expected]
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/unreadable_{kind}_files")),
        unreadable,
    )


def test_field_profile_counts_fields_at_any_depth(spark, data_dir):
    def iter_fields(value, path):
        if isinstance(value, list):
            for element in value:
                yield from iter_fields(element, path)
        elif isinstance(value, dict):
            for key, child in value.items():
                yield ".".join([*path, key]), JSON_TYPES.get(type(child), "number")
                yield from iter_fields(child, [*path, key])

    value_counts = Counter()
    payload_counts = Counter()
    for table in quality.PAYLOAD_TABLES:
        for row in read_stored_rows(data_dir, table):
            try:
                fields = [
                    (table, *field)
                    for field in iter_fields(parse_json_object(row["payload"]), [])
                ]
            except PayloadRejectedError:
                continue
            value_counts.update(fields)
            payload_counts.update(set(fields))

    result = quality.payload_field_census(spark, data_dir)

    assert sorted(result.collect()) == sorted(
        (*key, value_counts[key], payload_counts[key]) for key in value_counts
    )


def test_field_profile_handles_long_numbers_and_deeply_nested_arrays(spark):
    nested = '{"deep":' + "[" * 50_000 + '{"end":null}' + "]" * 50_000 + "}"
    payloads = [
        '{"long":' + "7" * 5000 + "}",
        nested,
        nested[:-2] + "}",
        nested.replace("null", "NaN"),
    ]

    profile_df = profile_fields(
        spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    )

    assert sorted(profile_df.collect()) == [
        ("deep", "array", 1, 1),
        ("deep.end", "null", 1, 1),
        ("long", "number", 1, 1),
    ]


def test_invalid_paging_counters_are_reported_by_fault_type(spark, tmp_path):
    def make_page(response_id, n_matches, *counters):
        result = dict(zip(schemas.PAGING_COUNTERS, counters, strict=True), status=1)
        result["matches"] = [
            dict.fromkeys(schemas.SUMMARY.names, 0) | {"players": []}
        ] * n_matches
        return {"response_id": response_id, "payload": json.dumps({"result": result})}

    pages = [
        make_page(1, 2, 2, 9, 7),
        make_page(2, 2, 3, 9, 0),
        make_page(3, 2, 1, 9, 8),
        make_page(4, 0, 0, 0, -1),
    ]
    data_dir = write_tables(tmp_path, history_responses=[*pages, {"response_id": 5}])

    faults_df = quality.history_paging_faults(spark, data_dir).select(
        "response_id", "fault"
    )

    expected = [
        (2, "miscounted"),
        (3, "exceeds_total"),
        (3, "miscounted"),
        (4, "negative"),
    ]
    assert sorted(faults_df.collect()) == expected


def test_parser_matches_reference_decoder_on_fuzzed_payloads(spark, tmp_path):
    rng = random.Random(11)
    player = {"account_id": 7, "player_slot": 1.0, "hero_id": 2e1}
    summary = dict.fromkeys(schemas.SUMMARY.names, 5) | {
        "players": [player],
        "note": {"a": ["é\\"]},
    }
    counters = dict.fromkeys(("status", *schemas.PAGING_COUNTERS), 1)
    valid_payload = json.dumps({"result": counters | {"matches": [summary]}})

    def fuzz_payload():
        """Return the synthetic page with up to three characters replaced at a random offset."""
        offset = rng.randrange(len(valid_payload) + 1)
        replacement = rng.choice(
            [*'{}[]",:.-+eE0 \\/\t\x00', "", "null", '"players":1,']
        )
        return (
            valid_payload[:offset]
            + replacement
            + valid_payload[offset + rng.randrange(4) :]
        )

    pages = [{"response_id": i, "payload": fuzz_payload()} for i in range(5000)]
    data_dir = write_tables(tmp_path, history_responses=pages)

    parsed = collect_rows(
        parse_responses(read_table(spark, data_dir, "history_responses"), "history")
    )

    valid, rejected = decode_responses(data_dir, "history")
    expected = {
        row["response_id"]: row.get("reason") or row["result"]
        for row in valid + rejected
    }
    actual = {
        row["response_id"]: row["reason"] or row["document"]["result"] for row in parsed
    }
    assert actual == expected
