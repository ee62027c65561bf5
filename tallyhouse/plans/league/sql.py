"""Reference DuckDB queries that give the expected output of the league jobs in tests."""

WON_EXPR = "coalesce(home_team_wins = (team_id = home_team_id)::INT, false)"

LATEST_LINES_CTE = """
final_lines AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details
    ORDER BY loaded_at DESC NULLS LAST, pts DESC NULLS LAST, player_name DESC NULLS LAST,
             team_city DESC NULLS LAST, remark DESC NULLS LAST
),
final_games AS (
    SELECT DISTINCT ON (game_id) * FROM games
    ORDER BY home_team_wins DESC NULLS LAST, season DESC NULLS LAST, home_team_id DESC NULLS LAST
)"""

GAME_DETAILS_DUPLICATE_REPORT = """
SELECT DISTINCT game_id, team_id, player_id, count(*) OVER (PARTITION BY game_id, team_id, player_id) AS count_dups
FROM game_details QUALIFY count_dups >= 2"""

LATEST_BOX_SCORES = f"WITH {LATEST_LINES_CTE} SELECT * FROM final_lines"

_LINE_GAME_JOIN = f"""
SELECT player_id, player_name, team_id, team_city, season, d.game_id, ifnull(pts, 0) AS player_pts,
       {WON_EXPR}::INT AS win, loaded_at
FROM game_details d LEFT JOIN games g ON d.game_id = g.game_id"""

GAME_OUTCOMES = f"SELECT * EXCLUDE (loaded_at) FROM ({_LINE_GAME_JOIN})"


def _summary_sql(having: str) -> str:
    grains = {
        "player_pts_by_team": "player_id, player_name, team_id, team_city",
        "player_pts_by_season": "player_id, player_name, season",
        "team": "team_id, team_city",
    }
    union_sql = " UNION ALL BY NAME ".join(
        f"""
        SELECT {columns}, sum(player_pts)::BIGINT AS total_pts_by_player,
               count(DISTINCT game_id) FILTER (win = 1) AS total_wins_by_team, '{level}' AS aggregation_level
        FROM pairs GROUP BY {columns} HAVING {having}"""
        for level, columns in grains.items()
    )
    dimension_exprs = ", ".join(
        f"ifnull({column}::VARCHAR, '(Overall)') AS {column}"
        for column in ("player_id", "player_name", "team_id", "team_city", "season")
    )
    return f"""
    WITH pairs AS ({_LINE_GAME_JOIN})
    SELECT {dimension_exprs}, total_pts_by_player, total_wins_by_team, aggregation_level FROM ({union_sql})"""


def _leaderboard_sql(level: str, columns: str) -> str:
    return f"SELECT {columns} FROM ({POINTS_WINS_ROLLUP}) WHERE aggregation_level = '{level}' ORDER BY 2 DESC"


POINTS_WINS_ROLLUP = _summary_sql("true")

POINTS_WINS_MERGE = _summary_sql(
    "bool_or(loaded_at IS NULL OR loaded_at >= '2020-01-01')"
)

LEADERBOARD_TEAM_WINS = _leaderboard_sql("team", "team_city, total_wins_by_team")

LEADERBOARD_PLAYER_TEAM = _leaderboard_sql(
    "player_pts_by_team", "player_name, total_pts_by_player, team_city"
)

LEADERBOARD_PLAYER_SEASON = _leaderboard_sql(
    "player_pts_by_season", "player_name, total_pts_by_player, season"
)

_TOTALS_AGG = "sum(ifnull(pts, 0))::BIGINT AS total_pts, count(DISTINCT game_id) FILTER (won) AS total_wins"

POINTS_WINS_DEDUPLICATED = f"""
WITH {LATEST_LINES_CTE},
pairs AS (SELECT *, {WON_EXPR} AS won FROM final_lines LEFT JOIN final_games USING (game_id))
SELECT 'player_pts_by_team' AS aggregation_level, player_id, team_id, NULL::INT AS season, {_TOTALS_AGG}
FROM pairs GROUP BY player_id, team_id
UNION ALL SELECT 'player_pts_by_season', player_id, NULL, season, {_TOTALS_AGG} FROM pairs GROUP BY player_id, season
UNION ALL SELECT 'team', NULL, team_id, NULL, {_TOTALS_AGG} FROM pairs GROUP BY team_id"""


def player_states_sql(end_season: str) -> str:
    """Build the query for each player's lifecycle state in every season up to and including ``end_season``."""
    return f"""
    WITH active AS (SELECT DISTINCT player_name, season FROM player_seasons WHERE season IS NOT NULL),
    grid AS (
        SELECT player_name, unnest(generate_series(min(season), {end_season}))::INT AS current_season
        FROM active GROUP BY player_name
    )
    SELECT grid.player_name, min(season) AS first_active_season, max(season) AS last_active_season,
           CASE current_season
               WHEN min(season) THEN 'New'
               WHEN max(season)
                   THEN if(bool_or(season = current_season - 1), 'Continued Playing', 'Returned from Retirement')
               WHEN max(season) + 1 THEN 'Retired'
               ELSE 'Stayed Retired' END AS season_state,
           current_season
    FROM grid JOIN active ON active.player_name = grid.player_name AND season <= current_season
    GROUP BY grid.player_name, current_season"""


PLAYER_STATE_BACKFILL = player_states_sql(
    "(SELECT max(season) + 1 FROM player_seasons)"
)

PLAYER_STATE_SEASON_LOAD = (
    f"SELECT * FROM ({player_states_sql('2022')}) WHERE current_season = 2022"
)

_PREVIOUS_SNAPSHOT_JOIN = """
players now ASOF LEFT JOIN players earlier
    ON now.player_name = earlier.player_name AND now.current_season > earlier.current_season"""

PLAYER_STATE_FROM_SNAPSHOTS = f"""
WITH rules (now_active, earlier_active, state) AS (
    VALUES (true, NULL, 'New'), (true, true, 'Continued Playing'), (true, false, 'Returned from Retirement'),
           (false, true, 'Retired')
)
SELECT now.* RENAME (is_active AS t_is_active), earlier.is_active AS y_is_active,
       ifnull(state, 'Stayed Retired') AS state_change
FROM {_PREVIOUS_SNAPSHOT_JOIN}
LEFT JOIN rules ON now.is_active = now_active AND earlier.is_active IS NOT DISTINCT FROM earlier_active"""

PLAYER_STATE_CROSSCHECK = f"""
SELECT * FROM (SELECT player_name, state_change AS season_state, current_season FROM ({PLAYER_STATE_FROM_SNAPSHOTS}))
ANTI JOIN ({PLAYER_STATE_BACKFILL}) USING (player_name, season_state, current_season)"""

PLAYER_COHORT_SURVIVAL = f"""
SELECT first_active_season AS cohort_season, current_season AS season, count(*) AS cohort_size,
       count(*) FILTER (last_active_season = current_season) AS active_players,
       count(*) FILTER (season_state = 'Returned from Retirement') AS returned_players,
       count(*) FILTER (final_season >= current_season) AS surviving_players,
       surviving_players / cohort_size AS survival_rate
FROM (
    SELECT *, max(last_active_season) OVER (PARTITION BY player_name) AS final_season
    FROM ({player_states_sql("(SELECT max(season) FROM player_seasons)")})
)
GROUP BY first_active_season, current_season"""


def _player_runs_sql(predicate: str) -> str:
    return f"""
    SELECT player_name, scoring_class, is_active, min(current_season) AS start_season, max(current_season) AS end_season
    FROM (
        SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY current_season)
                - row_number() OVER (PARTITION BY player_name, scoring_class, is_active ORDER BY current_season) AS run
        FROM players WHERE {predicate}
    )
    GROUP BY player_name, scoring_class, is_active, run"""


PLAYERS_SCD_BACKFILL = f"""
SELECT *, (SELECT max(current_season) FROM players) AS current_season FROM ({_player_runs_sql("true")})"""

PLAYERS_CHANGE_STREAKS = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY start_season) - 1 AS number
    FROM ({_player_runs_sql("true")})
)
SELECT now.player_name, now.current_season, now.scoring_class, now.is_active,
       earlier.scoring_class AS previous_scoring_class, earlier.is_active AS previous_is_active,
       (number > 0 AND now.current_season = start_season)::INT AS change_indicator, number AS streak_identifier
FROM {_PREVIOUS_SNAPSHOT_JOIN}
JOIN runs ON runs.player_name = now.player_name AND now.current_season BETWEEN start_season AND end_season"""

PLAYERS_SCD_CLASSIFY = f"""
WITH h AS ({_player_runs_sql("current_season <= 2021")}), s AS (SELECT * FROM players WHERE current_season = 2022)
SELECT h.player_name,
       CASE WHEN end_season < 2021 THEN 'historical'
            WHEN s.player_name IS NULL THEN 'missing'
            WHEN h.scoring_class IS DISTINCT FROM s.scoring_class
              OR h.is_active IS DISTINCT FROM s.is_active THEN 'changed'
            ELSE 'unchanged' END AS status,
       start_season, end_season, h.scoring_class AS old_class, h.is_active AS old_active,
       s.scoring_class AS new_class, s.is_active AS new_active
FROM h LEFT JOIN s ON h.player_name = s.player_name AND end_season = current_season - 1
UNION ALL
SELECT player_name, 'new', NULL, NULL, NULL, NULL, scoring_class, is_active
FROM s WHERE player_name NOT IN (SELECT player_name FROM h WHERE end_season = 2021)"""

PLAYERS_SCD_INCREMENT = f"""SELECT *, 2022 AS current_season FROM ({_player_runs_sql("current_season <= 2022")})"""

PLAYERS_SCD_AUDIT = f"""
SELECT player_name, start_season, end_season,
       lag(end_season) OVER (PARTITION BY player_name ORDER BY start_season) AS previous_end, 'gap' AS defect
FROM ({PLAYERS_SCD_BACKFILL}) QUALIFY start_season <> previous_end + 1"""

PLAYERS_SNAPSHOT_FILL = """
WITH due AS (
    SELECT player_name,
           unnest(generate_series(min(current_season), (SELECT max(current_season) FROM players)))::INT AS season
    FROM players GROUP BY player_name
)
SELECT due.player_name, season AS current_season, scoring_class,
       EXISTS (FROM player_seasons s WHERE s.player_name = due.player_name AND s.season = due.season) AS is_active,
       p.current_season AS carried_from
FROM due ASOF JOIN players p ON due.player_name = p.player_name AND season >= p.current_season
WHERE season <> p.current_season"""

_PLAYER_CAREERS_TEMPLATE = """
WITH records AS (
    SELECT DISTINCT ON (player_name, season) player_name, season, gp, CASE WHEN isfinite(pts) THEN pts END AS points
    FROM player_seasons WHERE player_name IS NOT NULL AND season IS NOT NULL
    ORDER BY gp DESC NULLS LAST, points DESC NULLS LAST
),
due AS (
    SELECT player_name, unnest(generate_series(min(season), {through}))::INT AS current_season
    FROM records GROUP BY player_name
),
so_far AS (
    SELECT player_name, current_season, max(season) AS last_season,
           list(struct_pack(season, gp, pts := points) ORDER BY season) AS seasons,
           arg_max(round(points::VARCHAR::DECIMAL(24, 12), 2), season) FILTER (points IS NOT NULL) AS level
    FROM due JOIN records USING (player_name) WHERE season <= current_season GROUP BY player_name, current_season
)
SELECT player_name, seasons,
       ['bad', 'average', 'good', 'star'][1 + (level > 10)::INT + (level > 15)::INT + (level > 20)::INT]
           AS scoring_class,
       last_season = current_season AS is_active, current_season - last_season AS idle_seasons, current_season
FROM so_far"""

PLAYER_CAREERS_BACKFILL = _PLAYER_CAREERS_TEMPLATE.format(
    through="(SELECT max(season) FROM player_seasons)"
)

PLAYER_CAREERS_SEASON_LOAD = (
    f"{_PLAYER_CAREERS_TEMPLATE.format(through=2022)} WHERE current_season = 2022"
)

_PLAYER_GAMES_CTE = """
listed AS (SELECT game_id, max(season) AS season, max(game_date) AS game_date FROM games GROUP BY game_id),
played AS (
    SELECT player_id, game_id, season, game_date, max(pts) AS pts, max(team_id) AS team_id
    FROM game_details JOIN listed USING (game_id) WHERE player_id IS NOT NULL GROUP BY ALL
)"""

POINTS_QUANTILES = f"""
WITH {_PLAYER_GAMES_CTE},
sorted AS (
    SELECT season, count(*) AS line_count, list(pts ORDER BY pts) AS points
    FROM game_details JOIN listed USING (game_id) WHERE pts IS NOT NULL AND season IS NOT NULL GROUP BY season
)
SELECT season, line_count, points[(line_count * 50 + 99) // 100] AS p50,
       points[(line_count * 90 + 99) // 100] AS p90, points[(line_count * 99 + 99) // 100] AS p99
FROM sorted"""

SEASON_TOP_SCORERS = f"""
WITH {_PLAYER_GAMES_CTE}
SELECT season, player_id, sum(pts)::BIGINT AS total_pts, count(*) AS games_played,
       (rank() OVER (PARTITION BY season ORDER BY sum(pts) DESC))::INT AS place
FROM played WHERE pts IS NOT NULL AND season IS NOT NULL
GROUP BY season, player_id QUALIFY place <= 10"""


def _game_runs_sql(value_expr: str) -> str:
    return f"""
    WITH {_PLAYER_GAMES_CTE},
    numbered AS (
        SELECT *, {value_expr} AS value, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS number,
               row_number() OVER (PARTITION BY player_id, {value_expr} ORDER BY game_date, game_id) AS number_with_value
        FROM played WHERE ({value_expr}) IS NOT NULL AND game_date IS NOT NULL
    )
    SELECT player_id, value, min(number) AS number, min(game_date) AS start_date, max(game_date) AS end_date,
           count(*) AS game_count
    FROM numbered GROUP BY player_id, value, number - number_with_value"""


PLAYER_SCORING_STREAKS = f"""
SELECT player_id, max(if(value, game_count, 0))::INT AS longest_streak,
       first(start_date ORDER BY game_count DESC, number) FILTER (value) AS start_date,
       first(end_date ORDER BY game_count DESC, number) FILTER (value) AS end_date
FROM ({_game_runs_sql("pts > 10")}) GROUP BY player_id"""

PLAYER_TEAM_STINTS = f"""
SELECT player_id, (row_number() OVER (PARTITION BY player_id ORDER BY number))::INT AS stint, value AS team_id,
       start_date, end_date, game_count
FROM ({_game_runs_sql("team_id")})"""

TEAM_BEST_STRETCH = """
WITH decided AS (SELECT * FROM games WHERE game_id IS NOT NULL AND game_date IS NOT NULL AND home_team_wins IN (0, 1)),
results AS (
    SELECT home_team_id AS team_id, game_date, game_id, home_team_wins AS won FROM decided
    UNION SELECT visitor_team_id, game_date, game_id, 1 - home_team_wins FROM decided
),
stretches AS (
    SELECT *, sum(won) OVER (PARTITION BY team_id ORDER BY game_date, game_id, won ROWS 89 PRECEDING) AS wins
    FROM results WHERE team_id IS NOT NULL
)
SELECT team_id, count(*) AS results, max(wins)::INT AS most_wins,
       first(game_date ORDER BY wins DESC, game_date, game_id) AS end_date,
       first(game_id ORDER BY wins DESC, game_date, game_id) AS end_game_id
FROM stretches GROUP BY team_id"""
