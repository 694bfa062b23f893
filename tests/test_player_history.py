"""Player versions from made-up snapshots, with the periods worked out by hand."""

from touchline.plans.intermediate import int_player_team_history

SNAPSHOTS = ("player_id long, season string, gameweek int, first_name string, second_name string, "
             "official_fpl_display_name string, official_fpl_position string, official_fpl_team_code long")


def periods(spark, snapshots):
    rows = [(player, season, week, "A", "B", "B", position, team) for player, season, week, position, team in snapshots]
    found = int_player_team_history(spark.createDataFrame(rows, SNAPSHOTS)).collect()
    return sorted((r.player_id, r.season, r.gameweek_effective_from, r.gameweek_effective_to, r.position, r.team_code, r.is_current)
                  for r in found)


def test_a_return_to_the_old_team_is_a_version_of_its_own(spark):
    snapshots = [(1, "S1", week, "Forward", team) for week, team in ((1, 7), (2, 7), (3, 8), (5, 7), (6, 7))]
    assert periods(spark, snapshots) == [
        (1, "S1", 1, 2, "Forward", 7, False), (1, "S1", 3, 3, "Forward", 8, False), (1, "S1", 5, 38, "Forward", 7, True)]


def test_positions_count_and_missed_weeks_do_not(spark):
    snapshots = [(1, "S1", 1, "Forward", 7), (1, "S1", 9, "Forward", 7), (1, "S1", 10, "Defender", 7)]
    assert periods(spark, snapshots) == [(1, "S1", 1, 9, "Forward", 7, False), (1, "S1", 10, 38, "Defender", 7, True)]


def test_only_the_last_version_of_the_last_season_is_current(spark):
    snapshots = [(1, "S1", 4, "Forward", 7), (1, "S2", 1, "Forward", 7), (2, "S1", 2, "Goalkeeper", 9)]
    assert periods(spark, snapshots) == [
        (1, "S1", 4, 38, "Forward", 7, False), (1, "S2", 1, 38, "Forward", 7, True), (2, "S1", 2, 38, "Goalkeeper", 9, True)]
