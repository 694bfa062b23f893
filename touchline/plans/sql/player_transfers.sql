-- Every change of team between consecutive history periods of a player's season.
WITH history AS (
    WITH feed AS (
        SELECT DISTINCT * FROM players
        WHERE (season = '2024-2025' AND gw_folder = 'GW1') OR season = '2025-2026'
    ),
    landed AS (
        SELECT *, CAST(regexp_extract(gw_folder, '^GW(\d+)$', 1) AS INTEGER) AS g,
               (player_code IS NOT NULL AND player_id IS NOT NULL AND first_name IS NOT NULL
                AND second_name IS NOT NULL AND web_name IS NOT NULL AND team_code IS NOT NULL
                AND "position" IS NOT NULL) AS ok
        FROM feed
    ),
    batches AS (
        SELECT competition, season, gw_folder, landed_at, max(g) AS g,
               bool_or(ok AND "position" NOT IN ('Goalkeeper', 'Defender', 'Midfielder', 'Forward', 'Unknown')) AS failed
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
        SELECT l.* FROM landed l
        JOIN survivors s USING (competition, season, gw_folder, landed_at)
        WHERE l.ok
    ),
    staged AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (
                PARTITION BY player_id, season, g
                ORDER BY player_code NULLS LAST, first_name NULLS LAST, second_name NULLS LAST,
                         web_name NULLS LAST, team_code NULLS LAST, "position" NULLS LAST, competition NULLS LAST) AS rn
            FROM bronze)
        WHERE rn = 1
    ),
    snaps AS (
        SELECT player_id, season, g AS gameweek, first_name, second_name, web_name AS display_name,
               CASE WHEN "position" = 'Unknown' THEN 'Manager' ELSE "position" END AS pos, team_code
        FROM staged
    ),
    flagged AS (
        SELECT *,
               CASE WHEN lag(team_code) OVER w <> team_code THEN 1
                    WHEN lag(pos) OVER w <> pos THEN 1 ELSE 0 END AS chg
        FROM snaps WINDOW w AS (PARTITION BY player_id, season ORDER BY gameweek)
    ),
    runs AS (
        SELECT *, sum(chg) OVER (PARTITION BY player_id, season ORDER BY gameweek
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
        FROM flagged
    ),
    periods AS (
        SELECT player_id, season, run_id, min(first_name) AS first_name, min(second_name) AS second_name,
               min(display_name) AS display_name, min(pos) AS "position", min(team_code) AS team_code,
               min(gameweek) AS gameweek_effective_from, max(gameweek) AS last_gameweek
        FROM runs GROUP BY player_id, season, run_id
    )
    SELECT player_id, first_name, second_name, display_name, "position", team_code, season,
           gameweek_effective_from,
           CASE WHEN row_number() OVER (PARTITION BY player_id, season ORDER BY gameweek_effective_from DESC) = 1
                THEN 38 ELSE last_gameweek END AS gameweek_effective_to,
           row_number() OVER (PARTITION BY player_id ORDER BY season DESC, gameweek_effective_from DESC) = 1
               AS is_current
    FROM periods
),
ordered AS (
    SELECT player_id, season, gameweek_effective_from, team_code,
           lag(team_code) OVER (PARTITION BY player_id, season ORDER BY gameweek_effective_from) AS from_team
    FROM history
)
SELECT player_id, season, gameweek_effective_from AS gameweek, from_team, team_code AS to_team
FROM ordered
WHERE from_team IS NOT NULL AND from_team <> team_code
