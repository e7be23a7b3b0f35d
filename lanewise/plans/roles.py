"""Jobs that identify player roles by clustering performances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import analyses
from lanewise.functions.players import EXTRA_ROLE_STATS, ROLE_STATS
from lanewise.models import roles
from lanewise.sources.sinks import JobOutput
from lanewise.sources.tables import read_table, read_tables


def hero_roles_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Report how often each hero is played as support, ganker and carry.

    Writes percentages to the ``hero_roles`` CSV report and centres to ``role_centres.json``.
    """
    matches, heroes = read_tables(spark, data_dir, "match_archive", "heroes")
    return analyses.build_role_report(
        matches, heroes, JobOutput(spark, output_dir, overwrite)
    )


def winner_hero_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build the role report for winning players only."""
    matches, heroes = read_tables(spark, data_dir, "match_archive", "heroes")
    output = JobOutput(spark, output_dir, overwrite)
    return analyses.build_role_report(matches, heroes, output, winners_only=True)


def hero_roles_nine_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build the role report from the six base features plus gold, tower damage and hero damage."""
    matches, heroes = read_tables(spark, data_dir, "match_archive", "heroes")
    output = JobOutput(spark, output_dir, overwrite)
    return analyses.build_role_report(
        matches, heroes, output, stats=ROLE_STATS + EXTRA_ROLE_STATS
    )


def hero_count_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Compute each hero's cluster distribution with k = hero count, to compare play styles.

    Writes all cluster centres and sizes to ``cluster_centres.json``.
    """
    matches, heroes = read_tables(spark, data_dir, "match_archive", "heroes")
    return analyses.build_hero_cluster_report(
        matches, heroes, JobOutput(spark, output_dir, overwrite)
    )


def role_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role's cluster centre, player count and squared error."""
    return roles.with_role_names(
        roles.fit_role_clusters(_read_performances(spark, data_dir)).summary()
    )


def player_role_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each performance with its assigned role and distance to the cluster centre."""
    return roles.get_role_assignments(
        roles.fit_role_clusters(_read_performances(spark, data_dir))
    )


def refine_role_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the role clusters, warm-starting from known centres to keep role labels stable."""
    return roles.refine_centres(_read_performances(spark, data_dir))


def role_count_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Cluster performances for k = 2 to 8 to help select the number of roles.

    Writes the total squared error for each k to ``error_by_role_count.json``.
    """
    output = JobOutput(spark, output_dir, overwrite)
    centres = roles.compare_role_counts(_read_performances(spark, data_dir))
    errors = (
        centres.groupBy("k")
        .agg(F.sum("squared_error").alias("squared_error"))
        .orderBy("k")
    )
    output.report("error_by_role_count", errors)
    return centres


def team_role_mixes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Count each team's supports, gankers and carries, and write the result to ``team_mixes``.

    Writes the team count and win rate per composition to ``mix_records``, and the cluster centres
    to ``role_centres.json``.
    """
    output = JobOutput(spark, output_dir, overwrite)
    players = roles.get_latest_performances(
        read_table(spark, data_dir, "match_archive")
    )
    clustering = roles.fit_role_clusters(players)
    compositions = output.table("team_mixes", roles.team_mixes(clustering))
    output.table("mix_records", roles.mix_records(compositions))
    output.report("role_centres", roles.with_role_names(clustering.summary()))
    return compositions


def _read_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.extract_performances(read_table(spark, data_dir, "match_archive"))
