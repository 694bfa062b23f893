"""Analyses over the warehouse: standings, records, splits, movers, spells.

Every function takes warehouse models (or raw feeds where the analysis is
about landings) and returns a DataFrame.  Per-team and per-player windows
partition by the team or player, so each window group stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import folder_gameweek
from touchline.operators.aggregates import result_aggs
from touchline.operators.joins import point_in_time_join
from touchline.operators.reshape import unpivot_sides
from touchline.operators.windows import collapse_runs, rank_by_value, rank_standings
from touchline.plans.ingest import latest_batches
from touchline.plans.intermediate import UNPIVOT_SIDED


def scored(unpivoted: DataFrame) -> DataFrame:
    """Side rows of matches whose two scores are both known."""
    return unpivoted.where(F.col("score").isNotNull() & F.col("opponent_score").isNotNull())


def league_table_by_gameweek(bronze_matches: DataFrame, unpivoted: DataFrame, stg_teams: DataFrame,
                             team_competitions: DataFrame) -> DataFrame:
    """Cumulative standings after every gameweek in which a competition played.

    Per (team, season, gameweek) totals are computed once, then running sums
    over each team's gameweeks give the table after every gameweek; a week
    without a match adds nothing.  Position ranks within (competition,
    season, gameweek) by points, goal difference and goals for.
    """
    weekly = unpivoted.groupBy("team_code", "season", "gameweek").agg(
        *result_aggs(played="played", wins=None, draws=None, losses=None))
    gameweeks = bronze_matches.select("competition", "season", "gameweek").distinct()
    teams = (stg_teams.select("team_code", "season").distinct()
             .join(team_competitions, ["team_code", "season"], "inner"))
    spine = teams.join(gameweeks, ["competition", "season"], "inner")
    df = spine.join(weekly, ["team_code", "season", "gameweek"], "left")
    w = (Window.partitionBy("team_code", "season", "competition").orderBy("gameweek")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = df.select(
        "competition", "season", "gameweek", "team_code",
        F.coalesce(F.sum("played").over(w), F.lit(0)).cast("bigint").alias("played"),
        F.coalesce(F.sum("points").over(w), F.lit(0)).cast("bigint").alias("points"),
        F.sum("goals_for").over(w).alias("goals_for"),
        F.sum("goals_against").over(w).alias("goals_against"),
    ).withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    ranked = rank_standings(cum, ["competition", "season", "gameweek"],
                            ["points", "goal_difference", "goals_for"], "position")
    return ranked.select("competition", "season", "gameweek", "team_code", "played", "points",
                         "goal_difference", "goals_for", "position")


def head_to_head_records(unpivoted: DataFrame) -> DataFrame:
    """Record of every ordered pair of teams that met in a season (scored matches)."""
    return (scored(unpivoted)
            .groupBy("season", "team_code", F.col("opponent_team_code").alias("opponent_code"))
            .agg(*result_aggs(played="matches", points=None)))


def home_away_split(stg_matches: DataFrame) -> DataFrame:
    """Points, goals and expected goals per team and season, home and away."""
    sided = {k: UNPIVOT_SIDED[k] for k in ("team_code", "score", "expected_goals_xg")}
    mirrored = {"opponent_score": "score", "opponent_expected_goals_xg": "expected_goals_xg"}
    sides = unpivot_sides(stg_matches, ["season"], sided, mirrored)
    return (scored(sides).groupBy("team_code", "season", "is_home").agg(
        *result_aggs(played="matches", wins=None, draws=None, losses=None),
        F.sum("expected_goals_xg").alias("xg_for"),
        F.sum("opponent_expected_goals_xg").alias("xg_against"),
    ).select("team_code", "season", "is_home", "matches", "points", "goals_for", "goals_against",
             "xg_for", "xg_against"))


def match_competitions(bronze_matches: DataFrame) -> DataFrame:
    """The competition in which each team played its season's matches."""
    sides = [bronze_matches.select(F.col(side).alias("team_code"), "season", "competition")
             for side in ("home_team", "away_team")]
    return sides[0].unionByName(sides[1]).groupBy("team_code", "season").agg(F.min("competition").alias("competition"))


def team_xg_overperformance(unpivoted: DataFrame, team_competitions: DataFrame) -> DataFrame:
    """Goals minus expected goals per team and season, ranked within its competition."""
    rows = scored(unpivoted).where(F.col("expected_goals_xg").isNotNull())
    agg = rows.groupBy("team_code", "season").agg(
        F.sum("score").alias("goals"), F.sum("expected_goals_xg").alias("xg"))
    agg = agg.withColumn("diff", F.col("goals") - F.col("xg"))
    agg = agg.join(team_competitions, ["team_code", "season"], "left")
    ranked = rank_standings(agg, ["competition", "season"], ["diff"], "rank_in_competition")
    return ranked.select("team_code", "season", "competition", "goals", "xg", "diff", "rank_in_competition")


def top_scorers(fact_player_match: DataFrame, bronze_matches: DataFrame, top: int = 10) -> DataFrame:
    """The leading scorers per competition and season; ties at the cut are kept.

    Goals are summed per player over all their versions, then ranked with
    gaps; ``rank <= top`` keeps every player tied at the cut.
    """
    comp = bronze_matches.select("match_id", "competition")
    goals = (fact_player_match.join(comp, "match_id", "left")
             .groupBy("competition", "season", "player_id").agg(F.sum("goals").alias("goals"))
             .where(F.col("goals") > 0))
    w = Window.partitionBy("competition", "season").orderBy(F.col("goals").desc())
    return (goals.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
            .select("competition", "season", "player_id", "goals", "rank"))


def player_transfer_log(history: DataFrame) -> DataFrame:
    """Every change of team between consecutive periods of a player's season."""
    w = Window.partitionBy("player_id", "season").orderBy("gameweek_effective_from")
    df = history.select("player_id", "season", "gameweek_effective_from", "team_code",
                        F.lag("team_code").over(w).alias("from_team"))
    return (df.where(F.col("from_team").isNotNull() & (F.col("from_team") != F.col("team_code")))
            .select("player_id", "season", F.col("gameweek_effective_from").alias("gameweek"),
                    "from_team", F.col("team_code").alias("to_team")))


def player_availability_timeline(stg_playerstats: DataFrame) -> DataFrame:
    """Spells of unchanged decoded status per player and season."""
    spells = collapse_runs(stg_playerstats.select("id", "season", "gameweek", "status_detailed"),
                           ["id", "season"], "gameweek", "status_detailed")
    return spells.select("id", "season", F.col("first").alias("first_gameweek"),
                         F.col("last").alias("last_gameweek"), "status_detailed")


def double_gameweek_teams(bronze_matches: DataFrame, unpivoted: DataFrame, stg_teams: DataFrame,
                          team_competitions: DataFrame, last_gameweek: int = 38) -> DataFrame:
    """Teams with more than one match, or none, in a gameweek their competition played."""
    gameweeks = (bronze_matches.where(F.col("gameweek").between(1, last_gameweek))
                 .select("competition", "season", "gameweek").distinct())
    teams = (stg_teams.select("team_code", "season").distinct()
             .join(team_competitions, ["team_code", "season"], "inner"))
    counts = unpivoted.groupBy("team_code", "season", "gameweek").agg(F.count(F.lit(1)).alias("matches"))
    df = (teams.join(gameweeks, ["competition", "season"], "inner")
          .join(counts, ["team_code", "season", "gameweek"], "left")
          .withColumn("matches", F.coalesce("matches", F.lit(0)).cast("bigint")))
    return df.where(F.col("matches") != 1).select("team_code", "season", "gameweek", "matches")


def price_movers(stg_playerstats: DataFrame) -> DataFrame:
    """Price change from the first to the last priced gameweek of a season."""
    priced = stg_playerstats.where(F.col("now_cost").isNotNull())
    agg = priced.groupBy("id", "season").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("now_cost", "gameweek").alias("first_cost"),
        F.max_by("now_cost", "gameweek").alias("last_cost"))
    return (agg.where(F.col("_n") >= 2)
            .withColumn("change", F.col("last_cost") - F.col("first_cost"))
            .where(F.col("change") != 0)
            .select("id", "season", "first_cost", "last_cost", "change"))


def fixture_difficulty(bronze_fixtures: DataFrame, stg_teams: DataFrame, season: str = "2025-2026") -> DataFrame:
    """Mean opponent strength of each team's unplayed fixtures in a season."""
    strength = (stg_teams.where(F.col("season") == season)
                .groupBy("team_code").agg(F.min(F.col("strength").try_cast("int")).alias("opp_strength")))
    unplayed = bronze_fixtures.where((F.col("season") == season) & (F.col("finished") == F.lit(False)))
    sides = unplayed.select(F.inline(F.array(
        F.struct(F.col("home_team").cast("bigint").alias("team_code"),
                 F.col("away_team").cast("bigint").alias("opponent")),
        F.struct(F.col("away_team").cast("bigint").alias("team_code"),
                 F.col("home_team").cast("bigint").alias("opponent")))))
    joined = sides.join(strength.withColumnRenamed("team_code", "opponent"), "opponent", "left")
    return joined.groupBy("team_code").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.avg("opp_strength").alias("mean_opponent_strength"))


def match_result_corrections(match_results: DataFrame) -> DataFrame:
    """Matches whose scores or processed flags changed between landings.

    A version is one landing of a match; if a landing holds several rows for
    the match, the smallest in column order stands for it (a struct ``min``,
    so it is a partial aggregate, not a sort of the group).
    """
    key = ["match_id", "landed_at"]
    rest = [c for c in match_results.columns if c not in key]
    versions = (match_results.groupBy(*key).agg(F.min(F.struct(*rest)).alias("v"))
                .select(*key, "v.home_score", "v.away_score", "v.stats_processed", "v.player_stats_processed"))
    w = Window.partitionBy("match_id").orderBy("landed_at")
    tracked = ["home_score", "away_score", "stats_processed", "player_stats_processed"]
    lagged = versions.select(*key, *tracked, *[F.lag(c).over(w).alias(f"old_{c}") for c in tracked],
                             F.row_number().over(w).alias("_rn"))
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return (lagged.where((F.col("_rn") > 1) & changed)
            .select("match_id", "landed_at", "old_home_score", F.col("home_score").alias("new_home_score"),
                    "old_away_score", F.col("away_score").alias("new_away_score")))


def approx_distinct_players(playermatchstats: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ count of distinct players per competition and season."""
    return (playermatchstats.groupBy("competition", "season")
            .agg(F.approx_count_distinct("player_id", rsd).cast("bigint").alias("players")))


def approx_minutes_quantiles(playermatchstats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of minutes per appearance."""
    rows = playermatchstats.where(F.col("minutes_played").isNotNull())
    return (rows.groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("minutes_played", [0.5, 0.9], accuracy).alias("_q"))
        .select("competition", "season", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                F.col("_q")[1].cast("bigint").alias("p90")))


def team_recent_form(bronze_matches: DataFrame, last: int = 5) -> DataFrame:
    """Points and goal difference over each team's last scored matches after every gameweek.

    A team has a row for every gameweek its competition played, from its own
    first scored match on.  A postponed match counts from its gameweek on, at
    the place of its kickoff time.  Windows cover one team's season.
    """
    keys = ["competition", "season", "team_code"]
    sides = unpivot_sides(bronze_matches, ["competition", "season", "gameweek", "match_id", "kickoff_time"],
                          {k: UNPIVOT_SIDED[k] for k in ("team_code", "score")}, {"opponent_score": "score"})
    margin = F.col("score") - F.col("opponent_score")
    points = F.when(margin > 0, 3).when(margin == 0, 1).otherwise(0)
    played = scored(sides).select(*keys, "gameweek", F.struct(
        "kickoff_time", "match_id", points.alias("points"), margin.alias("margin")).alias("match"))
    gameweeks = bronze_matches.select("competition", "season", "gameweek").distinct()
    spine = (played.groupBy(*keys).agg(F.min("gameweek").alias("first"))
             .join(gameweeks, ["competition", "season"]).where("gameweek >= first")
             .select(*keys, "gameweek", F.lit(None).cast(played.schema["match"].dataType).alias("match")))
    weekly = played.unionByName(spine).groupBy(*keys, "gameweek").agg(F.collect_list("match").alias("matches"))
    so_far = Window.partitionBy(*keys).orderBy("gameweek").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = weekly.withColumn("recent", F.slice(
        F.sort_array(F.flatten(F.collect_list("matches").over(so_far)), asc=False), 1, last))

    def total(field: str) -> Column:
        return F.aggregate(F.col("recent")[field].cast("array<bigint>"), F.lit(0).cast("bigint"), lambda x, y: x + y)

    return recent.select("competition", "season", F.col("gameweek").cast("bigint").alias("gameweek"), "team_code",
                         F.size("recent").cast("bigint").alias("matches"), total("points").alias("points"),
                         total("margin").alias("goal_difference"))


def latest_values(playerstats: DataFrame, history: DataFrame, *more: str) -> DataFrame:
    """Points and price of every player's latest snapshot of a season, and the position held then.

    ``more`` names further columns of ``playerstats`` to take from that snapshot.
    """
    latest = playerstats.groupBy("id", "season").agg(
        F.max("gameweek").cast("bigint").alias("gameweek"),
        F.max_by(F.struct("total_points", "now_cost", *more), "gameweek").alias("at"))
    rows = latest.select("id", "season", "gameweek", F.col("at.total_points").cast("bigint").alias("total_points"),
                         F.col("at.now_cost").cast("double").alias("now_cost"), *(f"at.{c}" for c in more))
    return point_in_time_join(rows, history, {"id": "player_id", "season": "season"}, "gameweek",
                              "gameweek_effective_from", "gameweek_effective_to", {"position": "position"})


def player_value_per_million(stg_playerstats: DataFrame, history: DataFrame) -> DataFrame:
    """Season points per million of price, ranked within each season and position."""
    value = F.col("total_points") / F.when(F.col("now_cost") != 0, F.col("now_cost"))
    rows = latest_values(stg_playerstats, history).withColumn("points_per_million", value)
    return rank_by_value(rows, ["season", "position"], "points_per_million", "rank_in_position").select(
        "id", "season", "gameweek", "position", "total_points", "now_cost", "points_per_million", "rank_in_position")


def fixture_result_reconciliation(bronze_fixtures: DataFrame, bronze_matches: DataFrame,
                                  season: str = "2025-2026") -> DataFrame:
    """Where a season's fixture list and match feed disagree: one row per match and issue."""
    compared = ["gameweek", "home_team", "away_team", "home_score", "away_score"]

    def side(df: DataFrame, name: str, *more: str) -> DataFrame:
        return df.where(F.col("season") == season).select("match_id", F.struct(
            *(F.col(c).cast("double").alias(c) for c in compared), *more).alias(name))

    both = side(bronze_fixtures, "fixture", "finished").join(side(bronze_matches, "match"), "match_id", "full")
    none = F.lit(None).cast("double")

    def issue(name: str, when: Column, fixture: Column = none, match: Column = none) -> Column:
        return F.when(when, F.struct(F.lit(name).alias("issue"), fixture.alias("fixture_value"), match.alias("match_value")))

    in_both = F.col("fixture").isNotNull() & F.col("match").isNotNull()
    issues = [issue("missing result", F.col("match").isNull() & F.col("fixture.finished")),
              issue("missing fixture", F.col("fixture").isNull())]
    issues += [issue(c, in_both & ~F.col(f"fixture.{c}").eqNullSafe(F.col(f"match.{c}")),
                     F.col(f"fixture.{c}"), F.col(f"match.{c}")) for c in compared]
    return both.select("match_id", F.inline(F.array_compact(F.array(*issues))))


def goalkeeper_shot_stopping(playermatchstats: DataFrame, details: DataFrame, history: DataFrame) -> DataFrame:
    """Season record of every goalkeeper, ranked by goals prevented within the competition.

    ``details`` are landed rows with the shot-quality measures.  A row of
    either feed counts if its player was a goalkeeper in the gameweek of its
    folder; the feeds are summed apart, so neither needs the other's row.
    """
    keys = ["competition", "season", "player_id"]

    def in_goal(rows: DataFrame) -> DataFrame:
        return point_in_time_join(rows, history, {"player_id": "player_id", "season": "season"}, "gameweek",
                                  "gameweek_effective_from", "gameweek_effective_to",
                                  {"position": "held"}).where("held = 'Goalkeeper'")

    stats = in_goal(playermatchstats.select(*keys, "gameweek", "saves", "goals_conceded")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("saves").cast("bigint").alias("saves"),
        F.sum("goals_conceded").cast("bigint").alias("goals_conceded"))
    shots = latest_batches(details).dropDuplicates().select(
        *keys, folder_gameweek("gw_folder").alias("gameweek"), "xgot_faced", "goals_prevented")
    shots = in_goal(shots).groupBy(*keys).agg(
        *(F.round(F.sum(c), 2).alias(c) for c in ("xgot_faced", "goals_prevented")))
    ranks = Window.partitionBy("competition", "season").orderBy(F.desc_nulls_last("goals_prevented"))
    return stats.join(shots, keys, "left").select(
        *keys, "matches", "saves", "goals_conceded", "xgot_faced", "goals_prevented",
        F.rank().over(ranks).alias("rank_in_competition"))
