"""Labelled sparse feature vectors for training the win models.

An example has a ``label``, 1 for a win and 0 for a loss, and a vector of counts in ``features``. An
id's index is its position in the vocabulary, and out-of-vocabulary ids are ignored. In a matchup,
the first team occupies the first half of the vector and the second team the second half.
"""

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    col,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)

from lanewise.functions.lists import explode_rows
from lanewise.functions.players import NO_ITEM, explode_players, has_won, inventory
from lanewise.operators.lineups import (
    to_pooled_team,
    labelled_teams,
    paired_lineups,
    team_size,
)
from lanewise.operators.planning import ensure_parallelism
from lanewise.operators.vocabulary import UNKNOWN_INDEX, Vocabulary
from lanewise.schemas import ITEM_SLOTS

_OPPOSING = "vs"


def item_vocabulary(items: DataFrame) -> Vocabulary:
    """Build a vocabulary of the catalogue's item ids plus the empty-slot id."""
    return Vocabulary.of(items, NO_ITEM)


def item_examples(matches: DataFrame, items: Vocabulary) -> DataFrame:
    """Build one example per player with a known result, with item counts as features."""
    players = matches.select(
        "match_id", "radiant_win", explode_players("player_slot", *ITEM_SLOTS)
    )
    labelled_df = ensure_parallelism(players.filter(has_won().isNotNull())).select(
        "match_id",
        "player_slot",
        has_won().cast("int").alias("label"),
        inventory().cast("array<string>").alias("tokens"),
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, items.ids)), "tokens", "features"
    )
    return vectorizer.transform(labelled_df).drop("tokens")


def team_examples(matches: DataFrame, heroes: Vocabulary) -> DataFrame:
    """Build one example per match and pooled ``team``, with hero counts as features."""
    return _with_hero_counts(labelled_teams(matches), heroes, "team")


def pooled_matchup_examples(
    matches: DataFrame, heroes: Vocabulary, radiant_wins_only: bool = False
) -> DataFrame:
    """Build a winners-first and a losers-first example per match, with its pooled ``n_players``."""
    matchups = paired_lineups(matches, radiant_wins_only).select(
        "match_id",
        explode_rows(
            ("label", "first", "second"),
            (1, "winners", "losers"),
            (0, "losers", "winners"),
        ),
    )
    with_size_df = matchups.withColumn(
        "n_players", team_size("first") + team_size("second")
    )
    return _with_hero_counts(with_size_df, heroes, "first", "second").drop(
        "first", "second"
    )


def mirrored_examples(drafts: DataFrame, heroes: Vocabulary) -> DataFrame:
    """Build two examples per (``radiant``, ``dire``, ``radiant_win``) row, one per team order."""
    radiant_label = col("radiant_win").cast("int")
    both_orders = explode_rows(
        ("label", "first", "second"),
        (radiant_label, "radiant", "dire"),
        (1 - radiant_label, "dire", "radiant"),
    )
    examples = with_matchup_features(
        drafts.select("*", both_orders), heroes, "first", "second"
    )
    return examples.drop("radiant", "dire", "first", "second")


def with_matchup_features(
    df: DataFrame, heroes: Vocabulary, team_col: str, opponent_col: str
) -> DataFrame:
    """Add matchup ``features`` from the hero arrays in ``team_col`` and ``opponent_col``."""
    if not heroes.ids:
        return _with_hero_counts(
            df, heroes, to_pooled_team(team_col), to_pooled_team(opponent_col)
        )
    # Treat hero ids as tokens so CountVectorizer builds sparse vectors with no dense intermediate.
    opponent_tokens = transform(
        opponent_col, lambda hero: concat(lit(_OPPOSING), hero.cast("string"))
    )
    tokens = concat(col(team_col).cast("array<string>"), opponent_tokens)
    vocabulary = [
        f"{prefix}{hero}" for prefix in ("", _OPPOSING) for hero in heroes.ids
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "hero_tokens", "features"
    )
    return vectorizer.transform(df.withColumn("hero_tokens", tokens)).drop(
        "hero_tokens"
    )


def _with_hero_counts(
    df: DataFrame, heroes: Vocabulary, *teams: Column | str
) -> DataFrame:
    """Add ``features``: the concatenated hero count vectors of the pooled ``teams``."""

    def to_indexed_count(entry: Column) -> Column:
        index = heroes.index_of(entry["hero_id"])
        count = entry["count"].cast("double")
        return struct(index.alias("index"), count.alias("count"))

    def zero_pad(counts: Column, length: Column | int) -> Column:
        return concat(counts, array_repeat(lit(0.0), length - array_size(counts)))

    def to_dense_counts(team: Column) -> Column:
        """Build a dense count array, iterating over the team rather than the whole vocabulary."""
        known_entries = F.filter(
            transform(team, to_indexed_count),
            lambda entry: entry["index"] != UNKNOWN_INDEX,
        )
        return aggregate(
            sort_array(known_entries),
            array().cast("array<double>"),
            lambda acc, entry: concat(
                zero_pad(acc, entry["index"]), array(entry["count"])
            ),
            lambda acc: zero_pad(acc, len(heroes)),
        )

    dense = array_to_vector(flatten(transform(array(*teams), to_dense_counts)))
    if not heroes.ids:
        return df.withColumn("features", dense)
    # The size hint saves the assembler from reading a row. The assembler outputs sparse vectors.
    size = len(teams) * len(heroes)
    size_hint = VectorSizeHint(inputCol="dense", size=size, handleInvalid="optimistic")
    assembler = VectorAssembler(inputCols=["dense"], outputCol="features")
    return assembler.transform(size_hint.transform(df.withColumn("dense", dense))).drop(
        "dense"
    )
