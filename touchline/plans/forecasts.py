"""Forecasts of match results from team ratings."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("home_win", "draw", "away_win")
RATING_STEP = 10
WIDEST_GAP = 800


def rating_gap() -> F.Column:
    """Home rating minus away rating in steps, within limits; 0 if a rating is unknown."""
    gap = F.round((F.col("home_team_elo") - F.col("away_team_elo")) / RATING_STEP) * RATING_STEP
    return F.greatest(F.lit(-WIDEST_GAP), F.least(F.lit(WIDEST_GAP), F.coalesce(F.nanvl(gap, F.lit(0.0)), F.lit(0.0)))) / 100


def forecast_fixture_results(bronze_fixtures: DataFrame, bronze_matches: DataFrame, season: str = "2025-2026",
                             learn_from: str = "2024-2025") -> DataFrame:
    """Chances of a home win, a draw and an away win for every fixture of ``season``.

    A logistic regression on the rating gap learns from the scored matches of
    ``learn_from`` alone.  Matches are counted per gap and outcome first, so
    it fits a table of a few hundred rows at any number of matches, and the
    same matches give the same chances.  One made-up match of every outcome
    between equal teams keeps all chances above zero.
    """
    margin = F.col("home_score") - F.col("away_score")
    outcome = F.when(margin > 0, 0.0).when(margin == 0, 1.0).when(margin < 0, 2.0)
    played = (bronze_matches.where(F.col("season") == learn_from)
              .select(rating_gap().alias("gap"), outcome.alias("outcome")).where("outcome is not null"))
    prior = bronze_matches.sparkSession.createDataFrame([(0.0, float(k)) for k in range(3)], "gap double, outcome double")
    counted = (played.unionByName(prior).groupBy("gap", "outcome").agg(F.count(F.lit(1)).cast("double").alias("n"))
               .coalesce(1).sortWithinPartitions("gap", "outcome"))
    model = LogisticRegression(featuresCol="features", labelCol="outcome", weightCol="n", family="multinomial",
                               regParam=0.001).fit(counted.withColumn("features", array_to_vector(F.array("gap"))))
    fixtures = bronze_fixtures.where(F.col("season") == season).select(
        "match_id", "competition", F.col("gameweek").cast("int").alias("gameweek"),
        array_to_vector(F.array(rating_gap())).alias("features"))
    chances = model.transform(fixtures).withColumn("chances", vector_to_array("probability"))
    return chances.select("match_id", "competition", "gameweek", *(
        F.col("chances")[k].alias(name) for k, name in enumerate(OUTCOMES)))
