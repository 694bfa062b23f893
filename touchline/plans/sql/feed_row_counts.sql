-- Rows and non-null first-column values per feed table and landed partition.
SELECT 'match_results' AS table_name, competition, season, gw_folder, count(*) AS "rows", count(match_id) AS key_non_null FROM match_results GROUP BY ALL
UNION ALL SELECT 'playermatchstats', competition, season, gw_folder, count(*), count(player_id) FROM playermatchstats GROUP BY ALL
UNION ALL SELECT 'players', competition, season, gw_folder, count(*), count(player_code) FROM players GROUP BY ALL
UNION ALL SELECT 'playerstats', competition, season, gw_folder, count(*), count(id) FROM playerstats GROUP BY ALL
UNION ALL SELECT 'teams', competition, season, gw_folder, count(*), count(code) FROM teams GROUP BY ALL
UNION ALL SELECT 'player_gameweek_stats', competition, season, gw_folder, count(*), count(id) FROM player_gameweek_stats GROUP BY ALL
UNION ALL SELECT 'fixtures', competition, season, gw_folder, count(*), count(gameweek) FROM fixtures GROUP BY ALL
