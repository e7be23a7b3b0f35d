"""Builders for synthetic match records and their DataFrames and Parquet tables."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lanewise import schemas

# Monday 2024-02-05, 00:00 UTC.
MONDAY = 1707091200
SLOTS = (0, 1, 2, 3, 4, 128, 129, 130, 131, 132)


def at(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def player(slot, hero=1, account=None, **fields):
    """Build a player record with all required fields populated."""
    id_fields = {"player_slot": slot, "hero_id": hero, "account_id": account}
    return dict.fromkeys(schemas.PLAYER.names, 0) | id_fields | fields


def match(match_id, players=(), radiant_win=True, start=MONDAY, fetched=None, **fields):
    """Build a fully populated archive row. The fetch time defaults to an hour after ``start``."""
    base_fields = {
        "match_id": match_id,
        "match_seq_num": match_id,
        "start_time": start,
        "radiant_win": radiant_win,
        "players": None if players is None else list(players),
        "fetched_at": at(start + 3600 if fetched is None else fetched),
    }
    return dict.fromkeys(schemas.MATCH.names, 0) | base_fields | fields


def make_match(match_id, radiant_heroes, dire_heroes, radiant_win=True, **fields):
    """Build a match from the Radiant and Dire hero ids."""
    players = [player(slot, hero) for slot, hero in enumerate(radiant_heroes)]
    players += [player(128 + slot, hero) for slot, hero in enumerate(dire_heroes)]
    return match(match_id, players, radiant_win, **fields)


def served(row):
    """Convert a stored row to the source API format by dropping ``fetched_at``."""
    return {name: value for name, value in row.items() if name != "fetched_at"}


def make_feed_page(response_id, *matches):
    """Build a match feed response row, fetched a day plus ``response_id`` seconds after ``MONDAY``."""
    payload = json.dumps(
        {"result": {"status": 1, "matches": list(map(served, matches))}}
    )
    fetched_at = at(MONDAY + 86400 + response_id)
    return {"response_id": response_id, "fetched_at": fetched_at, "payload": payload}


def make_catalogue(*ids):
    return [
        {"id": id_, "name": f"entry_{id_}", "localized_name": f"Entry {id_}"}
        for id_ in ids
    ]


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table_name]))


def make_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def write_tables(data_dir, **tables):
    """Write each table as a single Parquet file and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), Path(data_dir) / f"{table_name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir, table_name, rows):
    """Append a Parquet file to a table directory, simulating a crawler write."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def read_stored_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
