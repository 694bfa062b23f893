"""The warehouse as one lazily composed set of models.

``Warehouse`` takes a way to obtain bronze tables and exposes every staging,
intermediate, dimension, fact and mart model as a property.  Each model is
built once per instance and reused, so a job that asks for several marts
shares one logical plan for the layers beneath them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from touchline.plans import dimensions as dims
from touchline.plans import facts, intermediate, marts, staging
from touchline.plans.ingest import IngestResult, ingest_dataset, resolve
from touchline.session import stage
from touchline.sources.contracts import contract
from touchline.sources.feeds import read_feed


class Bronze:
    """Bronze tables, either resolved from landed feeds or given directly."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._loader = loader
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_feeds(cls, spark: SparkSession, source_dir: str, loaded_at: Column | None = None,
                   stage_tables: bool = True, landed: Callable[[str], Column] | None = None) -> "Bronze":
        """Bronze as the state after applying every landed batch in order.

        ``landed`` gives, for a dataset, the condition on its landed rows that
        had arrived at some earlier state; by default all have.

        With ``stage_tables`` each dataset's bronze is written once to the
        shared folder and every model reads that table.
        """
        results: dict[str, IngestResult] = {}

        def load(dataset: str) -> DataFrame:
            if dataset not in results:
                # Datasets with the shared-match-id check read their clean
                # rows three times (status, id check, bronze): write them once.
                reread = contract(dataset).unique_match_id
                results[dataset] = ingest_dataset(spark, source_dir, dataset, loaded_at, materialize=reread,
                                                  landed=landed(dataset) if landed else None)
            res = results[dataset]
            bronze = res.bronze.select(*res.contract.bronze_columns())
            return stage(bronze, f"bronze-{dataset}") if stage_tables else bronze

        return cls(load)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Bronze":
        return cls(lambda name: tables[name])

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, source_dir: str | None = None) -> "Bronze":
        """Bronze tables stored as partitioned Parquet folders under ``root``.

        A dataset not loaded yet is an empty table with the types of its feed
        in ``source_dir``, if that is given.
        """
        from touchline.sources.sinks import bronze_exists, read_bronze

        def load(name: str) -> DataFrame:
            if source_dir is None or bronze_exists(spark, root, name):
                return read_bronze(spark, root, name)
            none = resolve(read_feed(spark, source_dir, name).limit(0), contract(name), materialize=False)
            return none.bronze.select(*none.contract.bronze_columns())

        return cls(load)

    @classmethod
    def from_histories(cls, histories: dict[str, DataFrame], spark: SparkSession, source_dir: str) -> "Bronze":
        """Bronze as it stands now from stored histories; a dataset without one is resolved from its landed feed."""
        from touchline.plans.history import held_now

        feeds = cls.from_feeds(spark, source_dir)
        return cls(lambda name: held_now(histories[name]) if name in histories else feeds.table(name))

    def table(self, dataset: str) -> DataFrame:
        if dataset not in self._tables:
            self._tables[dataset] = self._loader(dataset)
        return self._tables[dataset]


class Warehouse:
    """Every model of the warehouse, built lazily from bronze.

    With ``materialize`` the shared layers — history, the team, player and
    match dimensions and the facts, which several marts read — are written
    once as tables in the shared folder, as a warehouse stores them, instead
    of being re-derived inside every plan that reads them.
    """

    def __init__(self, bronze: Bronze, materialize: bool = True):
        self.bronze = bronze
        self.materialize = materialize

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        return stage(df, name)

    # staging
    @cached_property
    def stg_matches(self) -> DataFrame:
        return staging.stg_matches(self.bronze.table("matches"))

    @cached_property
    def stg_players(self) -> DataFrame:
        return staging.stg_players(self.bronze.table("players"))

    @cached_property
    def stg_teams(self) -> DataFrame:
        return staging.stg_teams(self.bronze.table("teams"))

    @cached_property
    def team_competitions(self) -> DataFrame:
        return staging.team_competitions(self.bronze.table("teams"))

    @cached_property
    def stg_playermatchstats(self) -> DataFrame:
        return staging.stg_playermatchstats(self.bronze.table("playermatchstats"))

    @cached_property
    def stg_playerstats(self) -> DataFrame:
        return staging.stg_playerstats(self.bronze.table("playerstats"))

    @cached_property
    def stg_fixtures(self) -> DataFrame:
        return staging.stg_fixtures(self.bronze.table("fixtures"))

    @cached_property
    def stg_player_gameweek_stats(self) -> DataFrame:
        return staging.stg_player_gameweek_stats(self.bronze.table("player_gameweek_stats"))

    # intermediate
    @cached_property
    def int_season_spine(self) -> DataFrame:
        return intermediate.int_season_spine(self.stg_matches)

    @cached_property
    def int_gameweek_spine(self) -> DataFrame:
        return intermediate.int_gameweek_spine(self.stg_matches)

    @cached_property
    def int_team_season_spine(self) -> DataFrame:
        return intermediate.int_team_season_spine(self.stg_teams)

    @cached_property
    def int_match_team_unpivoted(self) -> DataFrame:
        return intermediate.int_match_team_unpivoted(self.stg_matches)

    @cached_property
    def int_player_team_history(self) -> DataFrame:
        return self._keep(intermediate.int_player_team_history(self.stg_players), "int_player_team_history")

    # dimensions
    @cached_property
    def dim_season(self) -> DataFrame:
        return dims.dim_season(self.int_season_spine)

    @cached_property
    def dim_gameweek(self) -> DataFrame:
        return dims.dim_gameweek(self.int_gameweek_spine, self.dim_season)

    @cached_property
    def dim_team(self) -> DataFrame:
        return self._keep(dims.dim_team(self.int_team_season_spine, self.dim_season), "dim_team")

    @cached_property
    def dim_player(self) -> DataFrame:
        return self._keep(dims.dim_player(self.int_player_team_history, self.dim_team), "dim_player")

    @cached_property
    def dim_match(self) -> DataFrame:
        return self._keep(dims.dim_match(self.stg_matches, self.dim_team, self.dim_gameweek, self.dim_season), "dim_match")

    # facts (full builds)
    @cached_property
    def fact_match_team_performance(self) -> DataFrame:
        return self._keep(facts.fact_match_team_performance(self.int_match_team_unpivoted, self.dim_team), "fact_match_team_performance")

    @cached_property
    def fact_player_match_performance(self) -> DataFrame:
        return self._keep(facts.fact_player_match_performance(self.stg_playermatchstats, self.dim_match, self.dim_player), "fact_player_match_performance")

    @cached_property
    def fact_player_gameweek_snapshot(self) -> DataFrame:
        return self._keep(facts.fact_player_gameweek_snapshot(self.stg_playerstats, self.dim_gameweek, self.dim_player), "fact_player_gameweek_snapshot")

    # marts
    @cached_property
    def mart_team_gameweek_summary(self) -> DataFrame:
        return marts.mart_team_gameweek_summary(self.fact_match_team_performance, self.dim_team)

    @cached_property
    def mart_team_season_summary(self) -> DataFrame:
        return marts.mart_team_season_summary(self.mart_team_gameweek_summary, self.team_competitions)

    @cached_property
    def mart_player_form(self) -> DataFrame:
        return marts.mart_player_form(self.fact_player_match_performance, self.dim_player)

    @cached_property
    def mart_player_season_summary(self) -> DataFrame:
        return marts.mart_player_season_summary(self.fact_player_match_performance, self.dim_player,
                                                self.dim_team)

    MODELS = (
        "stg_matches", "stg_players", "stg_teams", "stg_playermatchstats", "stg_playerstats",
        "stg_fixtures", "stg_player_gameweek_stats", "int_season_spine", "int_gameweek_spine",
        "int_team_season_spine", "int_match_team_unpivoted", "int_player_team_history", "dim_season",
        "dim_gameweek", "dim_team", "dim_player", "dim_match", "fact_match_team_performance",
        "fact_player_match_performance", "fact_player_gameweek_snapshot", "mart_team_gameweek_summary",
        "mart_team_season_summary", "mart_player_form", "mart_player_season_summary",
    )

    def model(self, name: str) -> DataFrame:
        if name not in self.MODELS:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)


def warehouse_from_feeds(spark: SparkSession, source_dir: str, loaded_at: Column | None = None,
                         materialize: bool = False, stage_bronze: bool = True) -> Warehouse:
    """All models over bronze resolved from the landed feeds.

    Bronze is written once per dataset; the models above it stay lazy by
    default, since one query reads each of them once or twice and AQE reuses
    identical shuffles within a plan.  ``materialize`` writes the shared
    layers too, for jobs that read many models.
    """
    return Warehouse(Bronze.from_feeds(spark, source_dir, loaded_at, stage_bronze), materialize=materialize)
