"""DuckDB reference queries that the tests use to validate the audit and rebuild results."""

from tallyhouse.plans.films.sql import ACTORS_CUMULATIVE_BACKFILL, ACTORS_SCD_BACKFILL
from tallyhouse.plans.league.sql import PLAYER_STATE_BACKFILL, POINTS_WINS_ROLLUP
from tallyhouse.plans.web.sql import HOSTS_BACKFILL, USER_DEVICES_BACKFILL

PLAYER_SEASONS_KEY_VIOLATIONS = """
SELECT player_name, season, count(*) AS row_count,
       if(player_name IS NULL OR season IS NULL, 'null_key', 'duplicate_key') AS violation
FROM player_seasons GROUP BY player_name, season HAVING row_count > 1 OR violation = 'null_key'"""

SCORING_CLASS_VIOLATIONS = """
SELECT player_name, current_season, scoring_class FROM players
WHERE scoring_class NOT IN ('star', 'good', 'average', 'bad')"""

PLAYERS_SNAPSHOT_GAPS = """
WITH expected AS (
    SELECT player_name, (SELECT max(current_season) FROM players) AS latest,
           unnest(generate_series(min(current_season), (SELECT max(current_season) FROM players)))::INT AS season
    FROM players GROUP BY player_name
),
absent AS (
    SELECT *, season - row_number() OVER (PARTITION BY player_name ORDER BY season) AS gap
    FROM expected e ANTI JOIN players p ON e.player_name = p.player_name AND season = current_season
)
SELECT player_name, min(season) AS gap_start, max(season) AS gap_end, count(*)::INT AS missing_seasons,
       bool_or(season = latest) AS is_open
FROM absent GROUP BY player_name, gap"""

PLAYER_ACTIVITY_RECONCILE = """
WITH a AS (SELECT player_name, current_season AS season FROM players WHERE is_active),
b AS (SELECT player_name, season FROM player_seasons)
SELECT *, 'players' AS only_in FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT *, 'player_seasons' FROM (FROM b EXCEPT FROM a)"""

SOURCE_ORPHAN_KEYS = """
SELECT 'event_without_device' AS check_name, device_id AS key_value, count(*) AS row_count
FROM web_events ANTI JOIN devices USING (device_id) WHERE device_id IS NOT NULL GROUP BY device_id
UNION ALL SELECT 'detail_without_game', game_id, count(*)
FROM game_details ANTI JOIN games USING (game_id) WHERE game_id IS NOT NULL GROUP BY game_id
UNION ALL SELECT 'game_without_details', game_id, count(*)
FROM games ANTI JOIN game_details USING (game_id) WHERE game_id IS NOT NULL GROUP BY game_id"""

WAREHOUSE_REBUILD = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count,
           min({period_col})::VARCHAR AS first_period, max({period_col})::VARCHAR AS last_period
    FROM ({query})"""
    for table_name, period_col, query in (
        ("actors", "current_year", ACTORS_CUMULATIVE_BACKFILL),
        ("actors_history_scd", "end_date", ACTORS_SCD_BACKFILL),
        ("user_devices_cumulated", "today_date", USER_DEVICES_BACKFILL),
        ("hosts_cumulated", "today_date", HOSTS_BACKFILL),
        ("player_state_change", "current_season", PLAYER_STATE_BACKFILL),
        ("player_points_team_wins", "NULL", POINTS_WINS_ROLLUP),
    )
)
