"""How likely a shot was to score, learned from all recorded shots."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckflow.sources.sinks import materialize

SHOT_KINDS = ("shot-on-goal", "missed-shot", "goal")
#: Distance of the goal line from centre ice, in feet.
GOAL_LINE = 89
#: Games are split into so many parts; a game's shots are rated by what the others show.
FOLDS = 5
#: So many shots weigh as much as the assumption that all kinds of shot are alike.
PRIOR_SHOTS = 200
_WIDTH = 1 << 12

_FIELDS = {
    "eventId": "event_id", "typeDescKey": "kind", "situationCode": "situation", "details.scoringPlayerId": "scorer_id",
    "details.shootingPlayerId": "shooter_id", "details.shotType": "shot_type", "details.xCoord": "x", "details.yCoord": "y",
}
_FEATURES = ["distance", "angle", "shot_type", "situation"]


def shot_plays(play_docs: DataFrame) -> DataFrame:
    """Play documents with nothing but their shots: game_id, seq and `shots`, an array in the
    order listed. Only the fields that rate a shot are read."""
    fields = F.arrays_zip(*[F.col(f"plays.{field}").alias(name) for field, name in _FIELDS.items()])
    return play_docs.select("game_id", "seq", F.filter(fields, lambda play: play["kind"].isin(*SHOT_KINDS)).alias("shots"))


def _described(plays: DataFrame) -> DataFrame:
    """One row per shot with the features that rate it; of a game's shots with one event
    number the last listed counts."""
    listed = plays.select("game_id", F.posexplode("shots").alias("place", "shot")).where("shot.event_id is not null")
    last = listed.groupBy("game_id", F.col("shot.event_id").alias("event_id")).agg(F.max_by("shot", "place").alias("shot"))
    is_goal = F.col("shot.kind") == "goal"
    ahead, aside = F.abs(F.lit(GOAL_LINE) - F.abs("shot.x")), F.abs("shot.y")
    distance = F.least(F.floor(F.hypot(ahead, aside) / 10), F.lit(9))
    angle = F.floor(F.degrees(F.atan2(aside, ahead)) / 30)
    text = lambda c: F.coalesce(c.cast("string"), F.lit("unknown"))
    return last.select(
        "game_id",
        "event_id",
        F.when(is_goal, F.col("shot.scorer_id")).otherwise(F.col("shot.shooter_id")).alias("player_id"),
        is_goal.alias("is_goal"),
        text(distance).alias("distance"),
        text(angle).alias("angle"),
        text(F.col("shot.shot_type")).alias("shot_type"),
        text(F.col("shot.situation")).alias("situation"),
        F.pmod(F.xxhash64("game_id"), F.lit(FOLDS)).cast("int").alias("fold"),
    )


def expected_goals(plays: DataFrame) -> DataFrame:
    """(game_id, event_id, player_id, is_goal, xg): every shot with its chance to score by
    distance, angle, type of shot and players on the ice. `plays` holds one document per
    game (see `shot_plays`).

    Shots are counted by kind first, so a model learns from a small table of kinds however
    many shots there are. A game is rated by a model that has not seen it, so its own goals
    never raise its chances. Kinds without many shots stay near the overall share of goals.
    """
    shots = _described(plays)
    spark = shots.sparkSession
    counts = shots.groupBy("fold", *_FEATURES, F.col("is_goal").cast("double").alias("label")).agg(F.count("*").cast("double").alias("n"))
    counts = materialize(spark, FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=_WIDTH).transform(counts), "shots")
    totals = {r.fold: (r.n, r.goals) for r in counts.groupBy("fold").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("goals")).collect()}
    kinds = counts.select("fold", *_FEATURES, "features").dropDuplicates(["fold", *_FEATURES])

    def rated(fold: int) -> DataFrame:
        others = counts.where(F.col("fold") != fold).select("features", "label", "n")
        seen, goals = (sum(t[i] for f, t in totals.items() if f != fold) for i in (0, 1))
        # One more shot of no kind, half a goal if there is nothing else, keeps chances between 0 and 1.
        share, none = (goals + 0.5) / (seen + 1), Vectors.sparse(_WIDTH, [])
        one = spark.createDataFrame([(none, 1.0, share), (none, 0.0, 1 - share)], others.schema)
        model = LogisticRegression(weightCol="n", regParam=PRIOR_SHOTS / (seen + 1), maxIter=50).fit(others.union(one))
        chance = vector_to_array("probability")[1].alias("xg")
        return model.transform(kinds.where(F.col("fold") == fold)).select("fold", *_FEATURES, chance)

    none = kinds.select("fold", *_FEATURES, F.lit(0.0).alias("xg")).where("false")
    chances = reduce(DataFrame.union, [rated(fold) for fold in sorted(totals)], none)
    return shots.join(chances, ["fold", *_FEATURES]).select("game_id", "event_id", "player_id", "is_goal", "xg")
