"""DuckDB reference queries that give the tests each stream's expected output once all input is processed."""

from tallyhouse.plans.films.sql import ACTOR_YEARS_CTE
from tallyhouse.plans.league.sql import (
    LATEST_LINES_CTE,
    PLAYERS_SCD_BACKFILL,
    WON_EXPR,
    player_states_sql,
)
from tallyhouse.plans.web.sql import HITS_CTE, host_snapshots_sql

CURRENT_ACTOR_CLASSES = f"""
WITH {ACTOR_YEARS_CTE}
SELECT actorid, count(*) AS credits, max(year) AS last_active_year,
       max(year) FILTER (year_class IS NOT NULL) AS last_rated_year,
       arg_max(year_class, year) FILTER (year_class IS NOT NULL) AS quality_class
FROM credits JOIN years USING (actorid, year) GROUP BY actorid"""

CURRENT_USER_DEVICES = f"""
WITH {HITS_CTE}
SELECT user_id, browser_type, list(day ORDER BY day DESC) AS device_activity_datelist, max(day) AS last_active_date
FROM browser_days GROUP BY user_id, browser_type"""

PUBLISHED_HOST_SNAPSHOTS = host_snapshots_sql("today_date < last_day")

HOST_HOURLY_TRAFFIC = f"""
WITH {HITS_CTE}
SELECT host, date_trunc('hour', event_ts) AS hour_start, count(*) AS hits, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT user_id, device_id, host, url, event_ts FROM hits WHERE host IS NOT NULL)
GROUP BY host, hour_start"""

USER_SESSIONS = f"""
WITH {HITS_CTE},
pauses AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
    FROM (SELECT DISTINCT user_id, event_ts FROM hits WHERE user_id IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (PARTITION BY user_id ORDER BY event_ts) AS number
    FROM pauses
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS event_times
FROM numbered GROUP BY user_id, number"""

TEAM_SEASON_TOTALS = f"""
WITH {LATEST_LINES_CTE}
SELECT team_id, season, sum(ifnull(pts, 0))::BIGINT AS total_pts, count(DISTINCT game_id) AS game_count,
       count(DISTINCT game_id) FILTER ({WON_EXPR}) AS total_wins
FROM final_lines LEFT JOIN final_games USING (game_id)
WHERE game_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY team_id, season"""

_LATEST_SEASON = "(SELECT max(season) FROM player_seasons)"

CURRENT_PLAYER_STATES = f"SELECT * FROM ({player_states_sql(_LATEST_SEASON)}) WHERE current_season = {_LATEST_SEASON}"

PLAYER_CLASS_INTERVALS = f"""
SELECT * EXCLUDE (current_season), end_season = current_season AS is_open FROM ({PLAYERS_SCD_BACKFILL})"""
