"""Score lineups from the match summary stream with a trained win model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lanewise.functions.times import fetch_date
from lanewise.models.classifiers import naive_bayes
from lanewise.models.matchups import MatchupModel
from lanewise.operators.lineups import drafts
from lanewise.sources.paths import SharedPath
from lanewise.sources.sinks import output_folder
from lanewise.sources.tables import read_tables
from lanewise.sources.workspace import cached
from lanewise.streaming.day_log import DatePartitionedLog, distinct_values
from lanewise.streaming.runtime import run_available_now, for_each_batch, stream_table

_FETCH_KEYS = ["match_id", "fetched_at"]
_SCORES_SCHEMA = (
    "match_id long, fetched_at timestamp, radiant_win_probability double, day date"
)


def stream_win_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream summaries into ``win_scoring``, predicting Radiant's win probability for each fetch.

    The first run trains naive Bayes on the archive and saves it. Later runs reuse that model, so
    all scores in the table stay comparable.
    """
    folder = output_folder(spark, output_dir) / "win_scoring"
    model_path = folder / "win_model"
    if not MatchupModel.is_saved(model_path):
        matches, heroes = read_tables(spark, data_dir, "match_archive", "heroes")
        training_df = drafts(
            matches.dropna(subset="radiant_win"), "match_id", "radiant_win"
        )
        MatchupModel.fit(training_df, heroes, naive_bayes()).save(
            model_path, overwrite=True
        )
    summaries = stream_table(spark, data_dir, "match_summaries")
    run_available_now(writer(summaries, MatchupModel.load(model_path), folder))
    return (
        (folder / "scores").read_parquet_or_empty(_SCORES_SCHEMA).drop("day", "batch")
    )


def writer(
    summaries: DataFrame, model: MatchupModel, folder: SharedPath
) -> DataStreamWriter:
    """Build a writer that appends one score per summary fetch to ``folder/scores``.

    Only summaries with players on both sides are scored. Duplicates can arrive arbitrarily late, so
    rows are deduplicated against the output table to avoid unbounded streaming state. Only the
    partitions for the batch's fetch dates are read.
    """
    log = DatePartitionedLog(folder / "scores", StructType.fromDDL(_SCORES_SCHEMA))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.dropDuplicates(_FETCH_KEYS)) as deduped_df:
            existing_df = log.read(distinct_values(deduped_df)).filter(
                col("batch") < batch_id
            )
            unseen_df = deduped_df.join(existing_df, _FETCH_KEYS, "left_anti")
            log.append(model.score_drafts(unseen_df), batch_id)

    return for_each_batch(
        drafts(summaries, *_FETCH_KEYS, fetch_date().alias("day")), folder, score_batch
    )
