"""Schemas for the stored tables and the source API's JSON responses."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _long_fields(*names: str) -> list[StructField]:
    return [StructField(name, LongType()) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _array_field(name: str, element_type: StructType) -> StructField:
    return StructField(name, ArrayType(element_type))


def _response_schema(*fields: StructField) -> StructType:
    return StructType([StructField("result", StructType(list(fields)))])


# The field names below follow the source API's wire format.
ITEM_SLOTS = ("item_0", "item_1", "item_2", "item_3", "item_4", "item_5")

# The only optional fields in a match feed page.
OPTIONAL_PLAYER_FIELDS = frozenset(
    {"account_id", "leaver_status", "gold", "gold_spent", "hero_damage", "tower_damage"}
)

_PARTICIPANT_FIELDS = _long_fields("account_id", "player_slot", "hero_id")
_PERFORMANCE_FIELDS = _long_fields(
    *ITEM_SLOTS,
    "kills",
    "deaths",
    "assists",
    "leaver_status",
    "last_hits",
    "denies",
    "gold_per_min",
    "xp_per_min",
    "level",
    "gold",
    "gold_spent",
    "hero_damage",
)
_IDENTITY_FIELDS = _long_fields("match_id", "match_seq_num", "start_time")
_OUTCOME_FIELDS = [
    StructField("radiant_win", BooleanType()),
    *_long_fields(
        "duration",
        "pre_game_duration",
        "tower_status_radiant",
        "tower_status_dire",
        "barracks_status_radiant",
        "barracks_status_dire",
        "cluster",
        "first_blood_time",
        "lobby_type",
        "human_players",
        "leagueid",
        "positive_votes",
        "negative_votes",
        "game_mode",
        "flags",
        "radiant_score",
        "dire_score",
    ),
]
_FETCHED_AT = StructField("fetched_at", TimestampType())

UPGRADE = StructType(_long_fields("ability", "time", "level"))
PLAYER = StructType(
    [*_PARTICIPANT_FIELDS, *_PERFORMANCE_FIELDS, *_long_fields("tower_damage")]
)
DETAIL_PLAYER = StructType(
    [
        *_PARTICIPANT_FIELDS,
        *_PERFORMANCE_FIELDS,
        _array_field("ability_upgrades", UPGRADE),
    ]
)
SUMMARY_PLAYER = StructType(_PARTICIPANT_FIELDS)

MATCH = StructType(
    [*_IDENTITY_FIELDS, *_OUTCOME_FIELDS, _array_field("players", PLAYER)]
)
DETAIL = StructType(
    [*_IDENTITY_FIELDS, *_OUTCOME_FIELDS, _array_field("players", DETAIL_PLAYER)]
)
SUMMARY = StructType(
    [
        *_IDENTITY_FIELDS,
        *_long_fields("lobby_type", "radiant_team_id", "dire_team_id"),
        _array_field("players", SUMMARY_PLAYER),
    ]
)

HERO = StructType([*_long_fields("id"), *_string_fields("name", "localized_name")])
ITEM = StructType([*_long_fields("id"), *_string_fields("name")])

# Schema of the entries under ``result.<kind>`` for each kind of catalogue file.
CATALOGUE_ENTRIES = {"heroes": HERO, "items": ITEM}

PAGING_COUNTERS = ("num_results", "total_results", "results_remaining")

ARCHIVE_LINE = StructType([_array_field("matches", MATCH)])
SEQUENCE_PAGE = _response_schema(
    *_long_fields("status"), _array_field("matches", MATCH)
)
HISTORY_PAGE = _response_schema(
    *_long_fields("status", *PAGING_COUNTERS), _array_field("matches", SUMMARY)
)
DETAIL_RESPONSE = _response_schema(*DETAIL)

_RAW_RESPONSES = StructType(
    [*_long_fields("response_id"), _FETCHED_AT, *_string_fields("payload")]
)

TABLES = {
    "match_archive": StructType([*MATCH, _FETCHED_AT]),
    "match_details": StructType([*DETAIL, _FETCHED_AT]),
    "match_summaries": StructType([*SUMMARY, _FETCHED_AT]),
    "sequence_responses": _RAW_RESPONSES,
    "history_responses": _RAW_RESPONSES,
    "detail_responses": _RAW_RESPONSES,
    "archive_lines": StructType(
        [*_long_fields("line_id"), *_string_fields("file_name", "payload")]
    ),
    "heroes": HERO,
    "shop_items": ITEM,
    "catalogue_files": StructType(
        [
            *_string_fields("file_name", "kind"),
            StructField("issued_on", DateType()),
            *_string_fields("payload"),
        ]
    ),
}
