-- Every dataset partition seen in the landed files or the listed feeds, with its eligibility.
WITH seen AS (
    SELECT dataset, competition, season, gw_folder FROM landed_files
    UNION SELECT 'teams', competition, season, gw_folder FROM teams
    UNION SELECT 'players', competition, season, gw_folder FROM players
    UNION SELECT 'playerstats', competition, season, gw_folder FROM playerstats
    UNION SELECT 'player_gameweek_stats', competition, season, gw_folder FROM player_gameweek_stats
    UNION SELECT 'fixtures', competition, season, gw_folder FROM fixtures
)
SELECT dataset, competition, season, gw_folder,
       CASE
           WHEN season = '2024-2025' AND dataset IN ('matches', 'playermatchstats') THEN true
           WHEN season = '2024-2025' AND dataset IN ('players', 'playerstats', 'teams') THEN gw_folder = 'GW1'
           WHEN season = '2025-2026' AND dataset IN ('matches', 'playermatchstats', 'players', 'playerstats',
                                                     'teams', 'player_gameweek_stats', 'fixtures') THEN true
           ELSE false
       END AS eligible
FROM seen
