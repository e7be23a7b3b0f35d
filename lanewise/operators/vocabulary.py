"""Catalogue ids for membership checks and index lookups in column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    lit,
    sort_array,
)

from lanewise.functions.lists import array_literal

# Catalogues list the game's heroes or items and do not grow with the number of matches.
MAX_CATALOGUE_SIZE = 10_000
MAX_CATALOGUE_SIZE_SETTING = "spark.lanewise.maxCatalogueSize"
UNKNOWN_INDEX = -1


@dataclass(frozen=True)
class Vocabulary:
    """Distinct ids in ascending order. An id's position is its index in feature vectors."""

    ids: tuple[int, ...]

    @classmethod
    def of(cls, catalogue: DataFrame, *extra_ids: int) -> Vocabulary:
        """Build a vocabulary from a catalogue's non-null ``id`` values and ``extra_ids``.

        The ids are embedded in query plans, so catalogues over the session's limit are rejected.
        """
        limit = int(
            catalogue.sparkSession.conf.get(
                MAX_CATALOGUE_SIZE_SETTING, str(MAX_CATALOGUE_SIZE)
            )
        )
        rows = catalogue.select("id").dropna().take(limit + 1)
        if len(rows) > limit:
            raise ValueError(
                f"a catalogue may hold at most {limit} ids; raise {MAX_CATALOGUE_SIZE_SETTING}"
            )
        return cls(tuple(sorted({row.id for row in rows}.union(extra_ids))))

    def __len__(self) -> int:
        return len(self.ids)

    def as_array(self) -> Column:
        """Return all ids as an array literal."""
        return array_literal(self.ids, "array<long>")

    def contains(self, value: Column) -> Column:
        """Check whether ``value`` is in the vocabulary."""
        return value.isin(*self.ids)

    def index_of(self, value: Column) -> Column:
        """Return the index of ``value``, or :data:`UNKNOWN_INDEX` if null or out of vocabulary."""
        return coalesce(
            array_position(self.as_array(), value) - 1, lit(UNKNOWN_INDEX)
        ).cast("int")

    def known_set(self, values: Column) -> Column:
        """Return the distinct in-vocabulary ids of an array, in ascending order."""
        return sort_array(array_distinct(F.filter(values, self.contains)))
