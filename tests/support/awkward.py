"""Synthetic tables covering the edge cases allowed in the input data.

Values are sampled from small ranges to make ties, duplicates and hot keys common. Nullable fields
are often null, versions of a match can differ in any field, and some ids exceed double precision.
"""

import json
import random
from datetime import date

from pyspark.sql.types import ArrayType

from lanewise import schemas
from tests.support.records import MONDAY, SLOTS, at, served

HOUR = 3600
DAY = 24 * HOUR
HERO_NAMES = {
    1: 'Comma, "Quote"',
    2: " padded ",
    3: "Twin",
    5: "Twin",
    8: "ünïcode",
    10: "back\\slash",
    11: "lower",
    113: "Beyond The Row Count",
    120: "Never Picked",
}
ITEM_IDS = (2, 3, 9, 10, 11, 40, 300)
MATCH_IDS = [*range(4_000_000_000, 4_120_000_000, 500_000), 7, 2**53 + 1, 2**62 + 3]

_FIELD_VALUES = {
    "match_id": MATCH_IDS,
    "match_seq_num": [*range(-3, 400), 2**21 - 1, 2**21, 2**21 + 2, 2**42, 2**60 + 1],
    # The third week is omitted, and some matches start exactly at midnight.
    "start_time": [
        MONDAY + day * DAY + second
        for day in (-1, 0, 1, 6, 7, 9, 21, 22)
        for second in (0, 1, 600, HOUR, HOUR + 601, 3 * HOUR, DAY - 1)
    ],
    "radiant_win": [True, False],
    "duration": [-5, 0, 599, 600, 1800, 3599, 3600, 2 * DAY],
    "cluster": [1, 1, 1, 2, 3],
    "leagueid": [0, 0, 7, 7, 9],
    "radiant_team_id": range(6),
    "dire_team_id": range(6),
    "account_id": [4294967295] * 20 + [77] * 40 + [2**55 + 1] * 3 + list(range(1, 140)),
    "hero_id": [0, 4, 999] + [hero for hero in HERO_NAMES if hero != 120] * 6,
    **dict.fromkeys(schemas.ITEM_SLOTS, [0, 0, 5, *ITEM_IDS[:-1]]),
    "gold_per_min": [-70_000, 200, 200, 350, 400, 600, 65_535, 65_536],
    "xp_per_min": range(250, 700, 50),
    "last_hits": range(0, 300, 20),
    "ability": [9, 10, 100],
    "time": [-30, 60, 60, 120, 500, 70_000],
}


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    tables = {
        "match_archive": _random_versions(rng, schemas.MATCH, 420),
        "match_details": _random_versions(rng, schemas.DETAIL, 60),
        "match_summaries": _random_versions(rng, schemas.SUMMARY, 200),
        "heroes": [
            {"id": id_, "name": f"hero_{id_}", "localized_name": name}
            for id_, name in reversed(HERO_NAMES.items())
        ],
        "shop_items": [{"id": id_, "name": f"item_{id_}"} for id_ in ITEM_IDS],
        "sequence_responses": _responses(rng, schemas.SEQUENCE_PAGE),
        "history_responses": _responses(rng, schemas.HISTORY_PAGE),
        "detail_responses": _responses(rng, schemas.DETAIL_RESPONSE),
        "archive_lines": [
            {
                "line_id": line_id,
                "file_name": f"archive_{line_id % 3}.json",
                "payload": payload,
            }
            for line_id, payload in enumerate(_make_payloads(rng, schemas.ARCHIVE_LINE))
            if "\n" not in (payload or "")
        ],
        "catalogue_files": _make_catalogue_files(),
    }
    tables["match_summaries"] += _make_matching_summaries(rng, tables["match_archive"])
    return tables


def _record(rng, schema, null_rate):
    record = {}
    for field in schema:
        if rng.random() < null_rate and field.name not in schemas.MATCH.names[:3]:
            record[field.name] = None
        elif field.name == "result":
            record[field.name] = _record(rng, field.dataType, null_rate)
        elif isinstance(field.dataType, ArrayType):
            record[field.name] = _random_records(rng, field, null_rate)
        else:
            record[field.name] = rng.choice(_FIELD_VALUES.get(field.name, range(4)))
    return record


def _random_records(rng, field, null_rate):
    lengths = {"matches": [0, 1, 2, 4], "ability_upgrades": [0, 3, 7, 9]}
    length = rng.choice(lengths.get(field.name, [0, 1, 5, 7, 10, 10, 10, 10, 13, 31]))
    records = [
        _record(rng, field.dataType.elementType, null_rate) for _ in range(length)
    ]
    for index, record in enumerate(records):
        if record.get("player_slot") is not None:
            record["player_slot"] = (
                SLOTS[index] if index < 10 else rng.choice([*SLOTS, 127, -1])
            )
    rng.shuffle(records)
    return [None if rng.random() < null_rate / 2 else record for record in records]


def _random_versions(rng, schema, count):
    rows = {}
    for _ in range(count):
        row = _record(rng, schema, null_rate=rng.choice([0, 0, 0.03, 0.2]))
        delay = rng.choice([-2 * DAY, 60, HOUR, 5 * HOUR, DAY, DAY + 0.5, 10 * DAY])
        row["fetched_at"] = at(row["start_time"] + delay)
        rows[row["match_id"], row["fetched_at"]] = row
    distinct = list(rows.values())
    versions = (
        distinct + rng.choices(distinct, k=count // 10) + distinct[:1] * (count // 10)
    )
    rng.shuffle(versions)
    return versions


def _make_matching_summaries(rng, archive):
    """Build summaries matching archive rows, fetched within about six hours or much later."""
    summaries = {}
    for row in rng.sample(archive, 150):
        offset = rng.choice([-6 * HOUR, 6 * HOUR, 6 * HOUR + 0.25, 17, 60 * DAY])
        fetched_at = at(row["fetched_at"].timestamp() + offset)
        teams = {"radiant_team_id": rng.randrange(6), "dire_team_id": rng.randrange(6)}
        summaries[row["match_id"], fetched_at] = (
            served(row) | teams | {"fetched_at": fetched_at}
        )
    return list(summaries.values())


def _responses(rng, schema):
    fetch_times = [at(start + HOUR) for start in _FIELD_VALUES["start_time"][::8]]
    return [
        {
            "response_id": response_id,
            "fetched_at": rng.choice(fetch_times),
            "payload": payload,
        }
        for response_id, payload in enumerate(_make_payloads(rng, schema))
    ]


def _make_payloads(rng, schema):
    """Generate valid, reformatted and deliberately corrupted JSON payloads."""

    def random_json(null_rate=0):
        return json.dumps(_record(rng, schema, null_rate), separators=(",", ":"))

    payloads = [
        None,
        "",
        " \t\r",
        " ",
        "<html>busy</html>",
        "null",
        "7",
        "[]",
        "{}",
        '"{}"',
    ]
    payloads += [
        '{"result":null}',
        '{"result":[]}',
        '{"result":{"status":9}}',
        '{"matches":{}}',
    ]
    payloads += [
        random_json(null_rate) for null_rate in [0] * 25 + [0.004] * 20 + [0.2] * 5
    ]
    for mutate in _PAYLOAD_MUTATIONS:
        payloads += [mutate(random_json()) for _ in range(3)]
    return payloads + payloads[15:20]


def _replace_first(old, new):
    return lambda text: text.replace(old, new, 1)


def _replace_hero_id(value):
    return _replace_first('"hero_id":', f'"hero_id":{value},"was":')


_PAYLOAD_MUTATIONS = [
    lambda text: text[: len(text) // 2],
    lambda text: text + " trailing",
    lambda text: text + text,
    lambda text: text + "," + text,
    lambda text: text + "}",
    lambda text: text + "]}",
    lambda text: text + ',{"seal":0}]}',
    lambda text: f"[{text}]",
    lambda text: f" \t{text}\r",
    lambda text: json.dumps(json.loads(text), indent=1, sort_keys=True),
    lambda text: text.replace('"', "'"),
    lambda text: text[:-1] + ",}",
    *map(
        _replace_hero_id,
        ["7.0", "7.9", "-7.9", "4.0012E9", "1e-3", "9007199254740993", "1e30"],
    ),
    *map(
        _replace_hero_id,
        ['"7"', '""', '"NaN"', "NaN", "Infinity", "true", "[7]", "{}", "null", "07"],
    ),
    _replace_first('"hero_id":', '"hero_id":"overridden","hero_id":'),
    _replace_first('"player_slot":', '"player_slot":1,"player_slot":"last","was":'),
    _replace_first('"players":', '"players":5,"players":'),
    _replace_first('"players":', '"players":"[]","was":'),
    _replace_first('"players":[{', '"players":[null,{'),
    _replace_first('"players":[{', '"players":[3,{'),
    _replace_first('"matches":[{', '"matches":[null,{'),
    _replace_first('"radiant_win":', '"radiant_win":1,"was":'),
    _replace_first('"radiant_win":', '"radiant_win":"true","was":'),
    _replace_first('"account_id":', '"was":'),
    _replace_first('"hero_id":', '"HERO_ID":'),
    _replace_first('"gold":', '"gold":"none","was":'),
    _replace_first(
        "{", '{"seal":"x","fault":1,"values":[],"ä.b":[[{"":{"k":null,"k":[1]}}]],'
    ),
]


def _make_catalogue_files():
    # Synthetic downloads: type mismatches, duplicate ids and keys, an API error and corrupt files.
    entries = (
        '[{"id":1,"name":"a","localized_name":" A \\"\\u00e9\\" "},{"id":2.9,"name":7},'
        '{"id":"3","name":null,"localized_name":["x"]},null,4,{"id":1,"name":"again"},'
        '{"id":0,"id":1.13E2,"name":"","extra":{}},{"ID":5,"id":true},{"id":8},{"id":5}]'
    )
    templates = [
        '{"result":{"KIND":[{"id":1,"name":"old"}]}}',
        '{"result":{"KIND":[]}}',
        f' {{"result":{{"status":"ok","KIND":{entries},"count":1}}}} ',
        '{"result":{"status":9}}',
        '{"result":{"KIND":"[]"}}',
        '{"result":{"KIND":[{"id":1}]}} trailing',
        '{"result":{"KIND":[{"id":1}',
        None,
    ]
    return [
        {
            "file_name": f"{kind}_{index}.json",
            "kind": kind,
            "issued_on": date(2024, 1, 1 + (index + 1) // 2),
            "payload": template and template.replace("KIND", kind.lower()),
        }
        for kind in ("heroes", "items", "Heroes")
        for index, template in enumerate(templates)
    ]
