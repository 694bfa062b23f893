-- Spells of unchanged decoded availability status per player and season,
-- from staged game-data snapshots.
WITH feed AS (
    SELECT DISTINCT * FROM playerstats
    WHERE (season = '2024-2025' AND gw_folder = 'GW1') OR season = '2025-2026'
),
landed AS (
    SELECT *, CAST(regexp_extract(gw_folder, '^GW(\d+)$', 1) AS INTEGER) AS g,
           CASE WHEN season = '2024-2025' THEN
                id IS NOT NULL AND status IS NOT NULL AND gw IS NOT NULL AND now_cost IS NOT NULL
                AND cost_change_event IS NOT NULL AND selected_by_percent IS NOT NULL AND total_points IS NOT NULL
                AND event_points IS NOT NULL AND form IS NOT NULL AND bonus IS NOT NULL AND bps IS NOT NULL
                AND expected_goals IS NOT NULL AND expected_assists IS NOT NULL AND influence IS NOT NULL
                AND creativity IS NOT NULL AND ict_index IS NOT NULL AND transfers_in IS NOT NULL
                AND transfers_out IS NOT NULL
           ELSE
                id IS NOT NULL AND status IS NOT NULL AND gw IS NOT NULL AND now_cost IS NOT NULL
                AND cost_change_event IS NOT NULL AND selected_by_percent IS NOT NULL AND total_points IS NOT NULL
                AND event_points IS NOT NULL AND form IS NOT NULL AND bonus IS NOT NULL AND bps IS NOT NULL
                AND expected_goals IS NOT NULL AND expected_assists IS NOT NULL AND influence IS NOT NULL
                AND creativity IS NOT NULL AND ict_index IS NOT NULL AND transfers_in IS NOT NULL
                AND transfers_out IS NOT NULL AND first_name IS NOT NULL AND second_name IS NOT NULL
                AND web_name IS NOT NULL AND minutes IS NOT NULL AND goals_scored IS NOT NULL
                AND assists IS NOT NULL AND clean_sheets IS NOT NULL AND starts IS NOT NULL
           END AS ok
    FROM feed
),
batches AS (
    SELECT competition, season, gw_folder, landed_at, max(g) AS g,
           bool_or(ok AND (status NOT IN ('a', 'd', 'i', 'n', 's', 'u') OR threat IS NULL)) AS failed
    FROM landed GROUP BY competition, season, gw_folder, landed_at
),
survivors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY competition, season, g
                                     ORDER BY landed_at DESC, gw_folder DESC) AS rn
        FROM batches WHERE NOT failed)
    WHERE rn = 1
),
bronze AS (
    SELECT l.* FROM landed l JOIN survivors s USING (competition, season, gw_folder, landed_at) WHERE l.ok
),
staged AS (
    SELECT id, season, gw AS gameweek, now_cost,
           CASE status WHEN 'a' THEN 'Available' WHEN 'd' THEN 'Doubtful' WHEN 'i' THEN 'Injured'
                       WHEN 'n' THEN 'Not Available' WHEN 's' THEN 'Suspended' WHEN 'u' THEN 'Unavailable'
                       ELSE 'Unknown' END AS status_detailed
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id, season, gw
            ORDER BY status NULLS LAST, chance_of_playing_next_round NULLS LAST, now_cost NULLS LAST,
                     cost_change_event NULLS LAST, selected_by_percent NULLS LAST, total_points NULLS LAST,
                     event_points NULLS LAST, form NULLS LAST, bonus NULLS LAST, bps NULLS LAST,
                     expected_goals NULLS LAST, expected_assists NULLS LAST, influence NULLS LAST,
                     creativity NULLS LAST, threat NULLS LAST, ict_index NULLS LAST, transfers_in NULLS LAST,
                     transfers_out NULLS LAST,
                     CASE WHEN season = '2024-2025' THEN NULL ELSE first_name END NULLS LAST,
                     CASE WHEN season = '2024-2025' THEN NULL ELSE second_name END NULLS LAST,
                     CASE WHEN season = '2024-2025' THEN NULL ELSE web_name END NULLS LAST,
                     CASE WHEN season = '2024-2025' THEN NULL ELSE news END NULLS LAST,
                     CASE WHEN season = '2024-2025' THEN NULL ELSE minutes END NULLS LAST,
                     CASE WHEN season = '2024-2025' THEN NULL ELSE goals_scored END NULLS LAST,
                     CASE WHEN season = '2024-2025' THEN NULL ELSE assists END NULLS LAST,
                     CASE WHEN season = '2024-2025' THEN NULL ELSE clean_sheets END NULLS LAST,
                     CASE WHEN season = '2024-2025' THEN NULL ELSE starts END NULLS LAST,
                     competition NULLS LAST) AS rn
        FROM bronze)
    WHERE rn = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY id, season ORDER BY gameweek)
              - row_number() OVER (PARTITION BY id, season, status_detailed ORDER BY gameweek) AS island
    FROM staged
)
SELECT id, season, min(gameweek) AS first_gameweek, max(gameweek) AS last_gameweek, status_detailed
FROM islands GROUP BY id, season, status_detailed, island
