-- Exact repeated rows per feed table and landed file.
WITH per_file AS (
    SELECT 'match_results' AS table_name, competition, season, gw_folder, landed_at, count(*) - count(DISTINCT match_results) AS repeated FROM match_results GROUP BY ALL
    UNION ALL SELECT 'playermatchstats', competition, season, gw_folder, landed_at, count(*) - count(DISTINCT playermatchstats) FROM playermatchstats GROUP BY ALL
    UNION ALL SELECT 'players', competition, season, gw_folder, landed_at, count(*) - count(DISTINCT players) FROM players GROUP BY ALL
    UNION ALL SELECT 'playerstats', competition, season, gw_folder, landed_at, count(*) - count(DISTINCT playerstats) FROM playerstats GROUP BY ALL
    UNION ALL SELECT 'teams', competition, season, gw_folder, landed_at, count(*) - count(DISTINCT teams) FROM teams GROUP BY ALL
    UNION ALL SELECT 'player_gameweek_stats', competition, season, gw_folder, landed_at, count(*) - count(DISTINCT player_gameweek_stats) FROM player_gameweek_stats GROUP BY ALL
    UNION ALL SELECT 'fixtures', competition, season, gw_folder, landed_at, count(*) - count(DISTINCT fixtures) FROM fixtures GROUP BY ALL
)
SELECT * FROM per_file WHERE repeated > 0
