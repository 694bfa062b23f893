"""Dataset contracts for the seven football feeds.

A contract names a feed's columns in table order, which of them belong only
to the later schema version, which may be null, how the gameweek is found,
and which key a newly landed batch replaces in bronze.  Nothing here touches
data; the ingest plans read these descriptions and build Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Seasons and the schema version each one lands with.  Version 2 adds the
# tracking and season-total columns.
SEASON_VERSION = {"2024-2025": 1, "2025-2026": 2}

# How each dataset lands in each configured season: one file per gameweek
# folder, or one season-long file that only counts in folder GW1.
PER_GAMEWEEK = "per_gameweek"
SINGLE_FILE = "single_file"
SEASON_CONFIG = {
    "2024-2025": {
        "matches": PER_GAMEWEEK,
        "playermatchstats": PER_GAMEWEEK,
        "players": SINGLE_FILE,
        "playerstats": SINGLE_FILE,
        "teams": SINGLE_FILE,
    },
    "2025-2026": {
        "matches": PER_GAMEWEEK,
        "playermatchstats": PER_GAMEWEEK,
        "players": PER_GAMEWEEK,
        "playerstats": PER_GAMEWEEK,
        "teams": PER_GAMEWEEK,
        "player_gameweek_stats": PER_GAMEWEEK,
        "fixtures": PER_GAMEWEEK,
    },
}

# The columns every landed feed row carries, taken from its file's path.
LANDING_COLUMNS = ("competition", "season", "gw_folder", "landed_at")
BATCH_KEY = LANDING_COLUMNS

# Allowed values that bronze enforces for a whole batch.
PLAYER_POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Forward", "Unknown")
PLAYER_STATUSES = ("a", "d", "i", "n", "s", "u")
TEAM_STRENGTHS = ("1", "2", "3", "4", "5")

# Replace-key styles: a batch replaces its (competition, season, gameweek)
# partition, or the whole (competition, season).
REPLACE_GAMEWEEK = "gameweek"
REPLACE_SEASON = "season"


@dataclass(frozen=True)
class FeedContract:
    """Everything the cleaning and load steps need to know about one dataset."""

    dataset: str
    table: str
    columns: tuple[str, ...]
    later_columns: frozenset[str] = frozenset()
    optional: frozenset[str] = frozenset()
    optional_later: frozenset[str] = frozenset()
    renames: dict[str, str] = field(default_factory=dict)
    gameweek_from_folder: bool = True
    gameweek_type: str = "int"
    drop_columns: tuple[str, ...] = ()
    replace: str = REPLACE_GAMEWEEK
    unique_match_id: bool = False
    timestamp_columns: tuple[str, ...] = ()

    def version_columns(self, version: int) -> list[str]:
        """Feed columns that exist in the given schema version, in table order."""
        if version >= 2:
            return list(self.columns)
        return [c for c in self.columns if c not in self.later_columns]

    def required(self, version: int) -> list[str]:
        """Columns that must be non-null in the given schema version."""
        skip = set(self.optional)
        if version >= 2:
            skip |= self.optional_later
        return [c for c in self.version_columns(version) if c not in skip]

    def bronze_columns(self) -> list[str]:
        """Bronze table column order: feed columns, then load columns."""
        tail = ["competition", "season"]
        if self.gameweek_from_folder:
            tail.append("gameweek")
        return list(self.columns) + tail + ["ingested_at"]

    def configured(self, season: str) -> str | None:
        return SEASON_CONFIG.get(season, {}).get(self.dataset)


MATCH_COLUMNS = (
    "match_id", "gameweek", "kickoff_time", "home_team", "home_team_elo",
    "home_score", "away_score", "away_team", "away_team_elo", "finished",
    "match_url", "home_possession", "away_possession",
    "home_expected_goals_xg", "away_expected_goals_xg", "home_total_shots",
    "away_total_shots", "home_shots_on_target", "away_shots_on_target",
    "home_big_chances", "away_big_chances", "home_accurate_passes",
    "away_accurate_passes", "home_tackles_won_pct", "away_tackles_won_pct",
    "home_duels_won", "away_duels_won", "home_yellow_cards",
    "away_yellow_cards", "home_red_cards", "away_red_cards", "fotmob_id",
    "stats_processed", "player_stats_processed", "tournament",
    "home_distance_covered", "away_distance_covered", "home_top_speed",
    "away_top_speed",
)

MATCHES = FeedContract(
    dataset="matches",
    table="match_results",
    columns=MATCH_COLUMNS,
    later_columns=frozenset({
        "tournament", "home_distance_covered", "away_distance_covered",
        "home_top_speed", "away_top_speed",
    }),
    optional=frozenset({"home_tackles_won_pct", "away_tackles_won_pct"}),
    optional_later=frozenset({
        "home_distance_covered", "away_distance_covered",
        "home_top_speed", "away_top_speed",
    }),
    gameweek_from_folder=False,
    unique_match_id=True,
    timestamp_columns=("kickoff_time",),
)

PLAYERMATCHSTATS_COLUMNS = (
    "player_id", "match_id", "minutes_played", "goals", "assists",
    "total_shots", "xg", "xa", "xgot", "shots_on_target",
    "successful_dribbles", "big_chances_missed", "touches_opposition_box",
    "touches", "accurate_passes", "chances_created", "accurate_crosses",
    "tackles_won", "interceptions", "recoveries", "blocks", "clearances",
    "duels_won", "duels_lost", "ground_duels_won", "aerial_duels_won",
    "was_fouled", "fouls_committed", "saves", "goals_conceded", "tackles",
    "accurate_passes_percent", "start_min", "finish_min",
    "team_goals_conceded", "penalties_scored", "penalties_missed",
    "dispossessed", "corners", "top_speed", "distance_covered",
    "defensive_contributions",
)

PLAYERMATCHSTATS = FeedContract(
    dataset="playermatchstats",
    table="playermatchstats",
    columns=PLAYERMATCHSTATS_COLUMNS,
    later_columns=frozenset({
        "dispossessed", "corners", "top_speed", "distance_covered",
        "defensive_contributions",
    }),
)

PLAYERS = FeedContract(
    dataset="players",
    table="players",
    columns=(
        "player_code", "player_id", "first_name", "second_name", "web_name",
        "team_code", "position",
    ),
)

PLAYERSTATS_COLUMNS = (
    "id", "status", "gameweek", "chance_of_playing_next_round", "now_cost",
    "cost_change_event", "selected_by_percent", "total_points",
    "event_points", "form", "bonus", "bps", "expected_goals",
    "expected_assists", "influence", "creativity", "threat", "ict_index",
    "transfers_in", "transfers_out", "first_name", "second_name", "web_name",
    "news", "minutes", "goals_scored", "assists", "clean_sheets", "starts",
)

PLAYERSTATS = FeedContract(
    dataset="playerstats",
    table="playerstats",
    columns=PLAYERSTATS_COLUMNS,
    later_columns=frozenset({
        "first_name", "second_name", "web_name", "news", "minutes",
        "goals_scored", "assists", "clean_sheets", "starts",
    }),
    optional=frozenset({"chance_of_playing_next_round", "threat", "news"}),
    renames={"gw": "gameweek"},
    gameweek_from_folder=False,
)

TEAMS = FeedContract(
    dataset="teams",
    table="teams",
    columns=(
        "code", "id", "name", "short_name", "strength",
        "strength_overall_home", "strength_overall_away",
        "strength_attack_home", "strength_attack_away",
        "strength_defence_home", "strength_defence_away", "pulse_id",
        "fotmob_name",
    ),
    later_columns=frozenset({"fotmob_name"}),
    gameweek_from_folder=False,
    replace=REPLACE_SEASON,
)

PLAYER_GAMEWEEK_STATS = FeedContract(
    dataset="player_gameweek_stats",
    table="player_gameweek_stats",
    columns=(
        "id", "first_name", "second_name", "web_name", "status", "news",
        "now_cost", "total_points", "event_points", "minutes", "goals_scored",
        "assists", "clean_sheets", "goals_conceded", "bonus", "bps",
        "influence", "creativity", "threat", "ict_index", "expected_goals",
        "expected_assists",
    ),
    optional=frozenset({"news"}),
)

FIXTURES = FeedContract(
    dataset="fixtures",
    table="fixtures",
    columns=(
        "kickoff_time", "home_team", "home_team_elo", "away_team",
        "away_team_elo", "finished", "match_id", "tournament", "fotmob_id",
        "stats_processed", "player_stats_processed", "home_score",
        "away_score", "home_possession", "away_possession",
        "home_expected_goals_xg", "away_expected_goals_xg",
        "home_total_shots", "away_total_shots",
    ),
    optional=frozenset({
        "home_score", "away_score", "home_possession", "away_possession",
        "home_expected_goals_xg", "away_expected_goals_xg",
        "home_total_shots", "away_total_shots",
    }),
    drop_columns=("gameweek",),
    unique_match_id=True,
)

CONTRACTS = {
    c.dataset: c
    for c in (
        MATCHES, PLAYERMATCHSTATS, PLAYERS, PLAYERSTATS, TEAMS,
        PLAYER_GAMEWEEK_STATS, FIXTURES,
    )
}

DATASETS = tuple(CONTRACTS)


def contract(dataset: str) -> FeedContract:
    """Look up a dataset's contract; an unknown name is an error."""
    try:
        return CONTRACTS[dataset]
    except KeyError:
        raise KeyError(f"unknown dataset {dataset!r}") from None
