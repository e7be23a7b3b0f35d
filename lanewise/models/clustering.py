"""K-means clustering of player performances, using unscaled statistics as features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, get, lit

from lanewise.functions.lists import array_literal
from lanewise.models.centres import nearest_centre, run_kmeans
from lanewise.models.training import fit_concurrently
from lanewise.sources.workspace import materialize, create_small_dataframe

# Default hyperparameters for role clustering.
KMEANS_SEED = 1
KMEANS_INIT_MODE = "random"
MAX_ITERATIONS = 100
TOLERANCE = 1e-4
# Up to this many distinct points, iterating in MLlib is cheaper than calling into Python.
MAX_MLLIB_POINTS = 1_000_000

# Clusters are numbered by this coordinate of their centres, so the numbering is interpretable.
RANKING_STAT = "gold_per_min"


def squared_distance(stats: Sequence[str], centre: Sequence[str | float]) -> Column:
    """Return the squared Euclidean distance from a row's ``stats`` to literals or other columns."""
    diffs = [
        f"({stat} - double({coordinate}))"
        for stat, coordinate in zip(stats, centre, strict=True)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def stat_vector(stats: Sequence[str]) -> Column:
    """Assemble a row's ``stats`` into the dense vector column ``features``."""
    return array_to_vector(array(*stats).cast("array<double>")).alias("features")


def centre_schema(stats: Sequence[str]) -> str:
    """Return the DDL schema of the ``centre_<stat>`` output columns."""
    return ", ".join(f"centre_{stat} double" for stat in stats)


@dataclass(frozen=True)
class Points:
    """Materialized performances: all ``rows`` for reporting, and ``distinct`` points for fitting.

    Duplicates become weights, so random initialization cannot sample a point twice. Otherwise MLlib
    could find too few centres, or fail if all sampled points were identical.
    """

    rows: DataFrame
    distinct: DataFrame
    stats: tuple[str, ...]

    @classmethod
    def of(cls, performances: DataFrame, stats: Sequence[str]) -> Points:
        """Materialize the rows and their distinct points. All ``stats`` must be non-null."""
        df = materialize(performances)
        return cls(df, materialize(df.groupBy(*stats).count()), tuple(stats))

    def cluster(self, k: int, start: str = KMEANS_INIT_MODE) -> Clusters:
        """Find ``k`` centres, or one per distinct point if there are fewer."""
        return self.cluster_each([k], start)[0]

    def cluster_each(
        self, k_values: Iterable[int], start: str = KMEANS_INIT_MODE
    ) -> list[Clusters]:
        """Fit one clustering for each number of centres in ``k_values``.

        Large inputs use the same initialization and iterations as small inputs do in MLlib, but run
        on packed blocks, with all clusterings sharing each pass over the data.
        """
        n_points = self.distinct.count()
        spark = self.rows.sparkSession
        k_values = [min(k, n_points) for k in k_values]
        blockwise_ks = [k for k in k_values if k > 1 and n_points > MAX_MLLIB_POINTS]
        if not blockwise_ks:
            return fit_concurrently(
                spark, lambda k: self._fit(k, start, MAX_ITERATIONS), k_values
            )
        initial_centres = fit_concurrently(
            spark, lambda k: self._first_centres(k, start), blockwise_ks
        )
        final_centres = run_kmeans(
            self.distinct, initial_centres, MAX_ITERATIONS, TOLERANCE
        )
        clusters_by_k = {
            k: Clusters(self, centres.tolist())
            for k, centres in zip(blockwise_ks, final_centres, strict=True)
        }
        return [
            clusters_by_k.get(k) or self._fit(k, start, MAX_ITERATIONS)
            for k in k_values
        ]

    def _fit(self, k: int, start: str, iterations: int) -> Clusters:
        if k == 0:
            return Clusters(self, [])
        if k == 1:
            return Clusters(self, [list(self.rows.agg(*map(avg, self.stats)).first())])
        kmeans = KMeans(
            k=k, initMode=start, seed=KMEANS_SEED, maxIter=iterations, tol=TOLERANCE
        )
        weighted_df = self.distinct.select(stat_vector(self.stats), "count")
        model = kmeans.setWeightCol("count").fit(weighted_df)
        return Clusters(
            self, [centre.tolist() for centre in model.clusterCenters()], model
        )

    def _first_centres(self, k: int, start: str) -> list[list[float]]:
        """Return MLlib's initial centres. Random initialization skips the conversion to vectors."""
        if start != "random":
            return self._fit(k, start, iterations=0).centres
        # Sample in the JVM: Python's ``takeSample`` would convert every row and pick other ones.
        jvm_random = self.rows.sparkSession._jvm.org.apache.spark.util.random
        points = self.distinct.select([col(stat).cast("double") for stat in self.stats])
        seed = jvm_random.XORShiftRandom(KMEANS_SEED).nextInt()
        sampled_rows = points._jdf.javaRDD().takeSample(False, k, seed)
        return [
            [row.getDouble(axis) for axis in range(len(self.stats))]
            for row in sampled_rows
        ]


class Clusters:
    """The centres found for some points, numbered from 0 by rising gold per minute."""

    def __init__(
        self,
        points: Points,
        centres: list[list[float]],
        model: KMeansModel | None = None,
    ) -> None:
        axis = points.stats.index(RANKING_STAT)
        sort_order = sorted(range(len(centres)), key=lambda index: centres[index][axis])
        self.points = points
        self.centres = [centres[index] for index in sort_order]
        self._group_numbers = [sort_order.index(index) for index in range(len(centres))]
        self._as_found = centres
        self._model = model

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``group_no`` of each row's nearest centre and its ``squared_error``."""
        stats = self.points.stats
        assigned_df = df.withColumn("group_no", lit(0))
        group_numbers = array_literal(self._group_numbers, "array<int>")
        if self._model is not None:
            predictions = self._model.transform(df.select("*", stat_vector(stats)))
            group_no = group_numbers[col("prediction")]
            assigned_df = predictions.select(*df.columns, group_no.alias("group_no"))
        elif len(self.centres) > 1:
            group_no = group_numbers[nearest_centre(stats, self._as_found)]
            assigned_df = df.withColumn("group_no", group_no)
        error = squared_distance(stats, [f"centre_{stat}" for stat in stats])
        with_centres_df = assigned_df.select("*", *self.centre_columns())
        return with_centres_df.select(
            *assigned_df.columns, error.alias("squared_error")
        )

    def centre_columns(self) -> list[Column]:
        """Return the centre of a row's ``group_no`` as one ``centre_<stat>`` column per stat."""
        centre = get(array_literal(self.centres, "array<array<double>>"), "group_no")
        return [
            centre[axis].alias(f"centre_{stat}")
            for axis, stat in enumerate(self.points.stats)
        ]

    def tally(self, *keys: str) -> DataFrame:
        """Aggregate ``n_points`` and total ``squared_error`` by ``keys`` and ``group_no``."""
        grouped = self.assign(self.points.rows).groupBy(*keys, "group_no")
        error = F.sum("squared_error").alias("squared_error")
        return grouped.agg(count("*").alias("n_points"), error)

    def summary(self, tally_df: DataFrame | None = None) -> DataFrame:
        """Return one row per centre, with its point count and sum of squared errors.

        Pass a materialized :meth:`tally`, grouped by any keys, to avoid rescanning the points.
        """
        grouped = (self.tally() if tally_df is None else tally_df).groupBy("group_no")
        totals = grouped.agg(F.sum("n_points"), F.sum("squared_error")).collect()
        totals_by_group = {group_no: (size, error) for group_no, size, error in totals}
        total_points = sum(size for size, _ in totals_by_group.values())
        return create_small_dataframe(
            self.points.rows.sparkSession,
            [
                (
                    group_no,
                    total_points,
                    *totals_by_group.get(group_no, (0, 0.0)),
                    *centre,
                )
                for group_no, centre in enumerate(self.centres)
            ],
            "group_no int, all_points long, n_points long, squared_error double, "
            + centre_schema(self.points.stats),
        )
