"""Daily picks and wins per hero, updated incrementally with late-arriving and corrected matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    inline,
    max_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from lanewise.functions.lists import explode_rows
from lanewise.functions.players import has_won, select_player_fields
from lanewise.functions.times import start_date, utc_week
from lanewise.sources.paths import SharedPath
from lanewise.sources.sinks import replace_partitions
from lanewise.sources.workspace import split_by

_VERSION_SCHEMA = """struct<
    fetched_at: timestamp, start_date: date, radiant_win: boolean,
    players: array<struct<player_slot: long, hero_id: long>>
>"""
_CHANGES_SCHEMA = f"match_id long, new {_VERSION_SCHEMA}, old {_VERSION_SCHEMA}"
_TOTALS_SCHEMA = "start_date date, hero_id long, picks long, decided long, wins long"
_COUNT_COLUMNS = ("picks", "decided", "wins")


class DailyHeroTotals:
    """Totals over the latest version of every match loaded so far, stored in ``folder``.

    A batch is first *recorded*: its new match versions, each paired with the one it replaces, are
    written to its subfolder of ``versions``, and the count deltas to its subfolder of ``changes``.
    It is then *published*: the affected date partitions of ``totals`` are recomputed. Both steps
    are idempotent, and each writes a marker file on completion.
    """

    def __init__(self, folder: SharedPath) -> None:
        self._versions = folder / "versions"
        self._changes = folder / "changes"
        self._totals = folder / "totals"
        self._recorded = folder / "recorded"
        self._published = folder / "published"

    def apply(self, name: str, matches: DataFrame) -> None:
        """Apply a batch of archive rows, unless one with this ``name`` was already applied."""
        if not (self._recorded / name).exists():
            self._record(name, matches)
        for batch_name in sorted(
            set(self._recorded.names()) - set(self._published.names())
        ):
            self._publish(batch_name)

    def apply_weekly(self, archive: DataFrame) -> None:
        """Apply an archive as one batch per UTC week of ``fetched_at``, oldest first.

        A batch is named by its week, row count and latest fetch time, so unchanged weeks are
        skipped and weeks with new rows are reloaded.
        """
        df = archive.withColumn("week", utc_week(unix_seconds("fetched_at")))
        weeks = df.groupBy("week").agg(count("*"), F.max(unix_micros("fetched_at")))
        names = {
            str(week): f"{week}_{n_rows}_{max_ts}"
            for week, n_rows, max_ts in weeks.collect()
        }
        pending = [
            week
            for week, name in names.items()
            if not (self._published / name).exists()
        ]
        pending_rows = df.filter(col("week").isin(pending)).select(
            "week", "match_id", "fetched_at", "start_time", "radiant_win", _picks()
        )
        for week, batch in split_by(pending_rows, "week").items():
            self.apply(names[week], batch)

    def read(self) -> DataFrame:
        """Return one row per start date and hero with at least one pick."""
        totals = self._totals.read_parquet_or_empty(_TOTALS_SCHEMA)
        # Zero rows are stored so a partition is overwritten even if all its matches change date.
        return totals.filter(col("picks") > 0).select(
            "start_date", "hero_id", *_COUNT_COLUMNS
        )

    def _record(self, name: str, matches: DataFrame) -> None:
        history = self._versions.read_folders(_CHANGES_SCHEMA, self._recorded.names())
        version_changes = (self._versions / name).replace_parquet(
            _detect_changes(matches, history)
        )
        (self._changes / name).replace_parquet(_changes(version_changes))
        (self._recorded / name).write_text()

    def _publish(self, name: str) -> None:
        totals = (
            self._changes.read_folders(_TOTALS_SCHEMA, self._recorded.names())
            .join(
                (self._changes / name).read_parquet(_TOTALS_SCHEMA),
                "start_date",
                "left_semi",
            )
            .repartition("start_date")
            .groupBy("start_date", "hero_id")
            .agg(*[F.sum(column).alias(column) for column in _COUNT_COLUMNS])
        )
        replace_partitions(totals, self._totals, "start_date")
        (self._published / name).write_text()


def _picks() -> Column:
    return select_player_fields("player_slot", "hero_id")


def _detect_changes(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``new`` and, if any, ``old`` version of each match a batch inserts or updates.

    Match ids increase over time, so ``history`` is pruned to the batch's id range.
    """
    version = struct("fetched_at", start_date(), "radiant_win", _picks())
    min_id, max_id = matches.agg(F.min("match_id"), F.max("match_id")).first()
    pruned = history.filter(col("match_id").between(min_id, max_id))
    latest = (
        matches.select("match_id", version.alias("new"))
        .unionByName(
            pruned.select("match_id", col("new").alias("old")), allowMissingColumns=True
        )
        .groupBy("match_id")
        .agg(
            *[
                max_by(column, f"{column}.fetched_at").alias(column)
                for column in ("new", "old")
            ]
        )
    )
    return latest.filter(
        col("old").isNull() | (col("new.fetched_at") > col("old.fetched_at"))
    )


def _changes(version_changes: DataFrame) -> DataFrame:
    """Return the count deltas (new minus old) per date and hero, omitting all-zero rows."""

    def net_count(condition: Column) -> Column:
        return F.sum(when(condition, col("sign")).otherwise(0))

    return (
        version_changes.select(
            explode_rows(("sign", "version"), (1, "new"), (-1, "old"))
        )
        .select(
            "sign",
            "version.start_date",
            "version.radiant_win",
            inline("version.players"),
        )
        .dropna(subset="hero_id")
        .groupBy("start_date", "hero_id")
        .agg(
            F.sum("sign").alias("picks"),
            net_count(has_won().isNotNull()).alias("decided"),
            net_count(has_won()).alias("wins"),
        )
        .filter(greatest(*map(F.abs, _COUNT_COLUMNS)) > 0)
    )
