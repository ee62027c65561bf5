"""DuckDB reference queries that the tests use as expected results for the web jobs.

The queries favor readability over performance: they join every entity to every day.
"""

HITS_CTE = r"""
hits AS (
    SELECT * REPLACE (user_id::VARCHAR AS user_id), try_cast(event_time AS TIMESTAMP) AS event_ts, event_ts::DATE AS day
    FROM web_events
    WHERE regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
      AND year(event_ts) >= 1
),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM hits),
calendar AS (SELECT first_day + unnest(generate_series(-1, last_day - first_day + 1))::INT AS today_date, * FROM span),
host_days AS (SELECT DISTINCT host, day FROM hits WHERE host IS NOT NULL),
user_days AS (SELECT DISTINCT user_id, day FROM hits WHERE user_id IS NOT NULL),
browser_days AS (
    SELECT DISTINCT user_id, browser_type, day FROM hits JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL AND browser_type IS NOT NULL
)"""

USER_STATES = f"""
WITH {HITS_CTE}
SELECT user_id, today_date,
       CASE WHEN min(day) = today_date THEN 'new'
            WHEN max(day) = today_date THEN if(bool_or(day = today_date - 1), 'retained', 'resurrected')
            ELSE if(max(day) = today_date - 1, 'churned', 'stale') END AS state
FROM user_days JOIN calendar ON day <= today_date AND today_date <= last_day
GROUP BY user_id, today_date"""


def _user_snapshots_sql(
    date_predicate: str, activity_relation: str = "browser_days"
) -> str:
    return f"""
    WITH {HITS_CTE}
    SELECT user_id, list(day ORDER BY day DESC) AS device_activity_datelist, today_date, browser_type
    FROM {activity_relation} JOIN calendar ON day <= today_date
    WHERE {date_predicate}
    GROUP BY user_id, browser_type, today_date"""


def host_snapshots_sql(date_predicate: str) -> str:
    """Build the query for host date lists on the snapshot dates that match ``date_predicate``."""
    return f"""
    WITH {HITS_CTE}
    SELECT host, list(day ORDER BY day DESC) AS host_activity_datelist, today_date
    FROM host_days JOIN calendar ON day <= today_date
    WHERE {date_predicate}
    GROUP BY host, today_date"""


WEB_EVENTS_INGEST = f"""
WITH {HITS_CTE} SELECT user_id, device_id, host, url, event_ts, day AS event_date, received_at FROM hits"""

EVENT_DATE_SPINE = f"""
WITH {HITS_CTE}
SELECT today_date AS series_date, count(day) AS event_count
FROM calendar LEFT JOIN hits ON day = today_date
WHERE today_date <= last_day
GROUP BY today_date"""

EVENT_LATENESS_PROFILE = f"""
WITH {HITS_CTE},
delays AS (SELECT day, if(received_at::DATE > day, received_at::DATE - day, 0)::INT AS days_late FROM hits)
SELECT DISTINCT day AS event_date, days_late, count(*) OVER (PARTITION BY day, days_late) AS hits,
       cume_dist() OVER (PARTITION BY day ORDER BY days_late) AS complete_share
FROM delays"""

USER_DAILY_ACTIVITY = f"WITH {HITS_CTE} SELECT user_id, browser_type, day AS activity_date FROM browser_days"

USER_DEVICES_BACKFILL = _user_snapshots_sql("true")

IDLE_USER_ERASURE = f"""
WITH {HITS_CTE},
idle AS (SELECT user_id AS idle_id FROM user_days, span GROUP BY user_id, last_day HAVING last_day - max(day) > 32),
stored_rows AS (
    SELECT 'accepted_events' AS table_name, day, user_id FROM hits
    UNION ALL SELECT 'user_devices_cumulated', today_date, user_id FROM ({USER_DEVICES_BACKFILL})
)
SELECT table_name, day, count(idle_id) AS rows_erased,
       count(*) FILTER (idle_id IS NULL OR table_name = 'accepted_events') AS rows_left,
       count(DISTINCT user_id) FILTER (idle_id IS NULL) AS users_left
FROM stored_rows LEFT JOIN idle ON user_id = idle_id
GROUP BY table_name, day"""

USER_DEVICES_DAILY_LOAD = _user_snapshots_sql("today_date = '2023-01-10'")

USER_DEVICES_CATCH_UP = _user_snapshots_sql(
    "today_date BETWEEN last_day - 6 AND last_day"
)

_ON_TIME_ACTIVITY = """(
    SELECT DISTINCT user_id, browser_type, day FROM hits JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL AND browser_type IS NOT NULL AND coalesce(received_at::DATE <= day, true)
)"""

USER_DEVICES_LATE_REPAIR = f"""
SELECT new.*, if(old.device_activity_datelist IS NULL, 'insert', 'update') AS change
FROM ({_user_snapshots_sql("today_date <= last_day")}) new
LEFT JOIN ({_user_snapshots_sql("today_date <= last_day", _ON_TIME_ACTIVITY)}) old USING (user_id, browser_type, today_date)
WHERE new.device_activity_datelist IS DISTINCT FROM old.device_activity_datelist"""

USER_DEVICES_DATELIST_INT = f"""
SELECT user_id, browser_type, today_date, device_activity_datelist,
       string_agg(listed, '' ORDER BY age) FILTER (age > 0) AS datelist_int_binary,
       count(*) FILTER (age > 0 AND listed = 1) AS cnt_active_dates,
       sum(listed << (32 - age))::BIGINT AS datelist_int
FROM (
    SELECT *, list_contains(device_activity_datelist, today_date - age::INT)::BIGINT AS listed
    FROM (SELECT *, unnest(range(33)) AS age FROM ({USER_DEVICES_DAILY_LOAD}))
)
GROUP BY ALL"""

USER_ACTIVITY_MATRIX = f"""
WITH {HITS_CTE}
SELECT user_id, browser_type, today_date AS series_date,
       max(if(day = today_date AND age <= 32, 1::BIGINT << (32 - age), 0)) AS placeholder_int_value
FROM (SELECT *, DATE '2023-01-10' - day AS age FROM browser_days) JOIN calendar ON today_date <= last_day
WHERE age >= 0
GROUP BY ALL"""

HOSTS_BACKFILL = host_snapshots_sql("true")

HOSTS_DAILY_LOAD = host_snapshots_sql("today_date = '2023-01-10'")

HOST_SILENT_SPELLS = f"""
WITH {HITS_CTE},
seen AS (
    SELECT host, today_date, last_day, max(day) AS last_seen
    FROM host_days JOIN calendar ON day <= today_date AND today_date <= last_day GROUP BY ALL
)
SELECT host, min(today_date) AS start_date, max(today_date) AS end_date, count(*)::INT AS silent_days,
       bool_or(today_date = last_day) AS is_open
FROM seen WHERE last_seen < today_date
GROUP BY host, last_seen"""


def _host_months_sql(date_predicate: str) -> str:
    return f"""
    WITH {HITS_CTE},
    loaded AS (SELECT * FROM hits WHERE host IS NOT NULL AND {date_predicate}),
    months AS (SELECT DISTINCT host, date_trunc('month', day)::DATE AS month_start FROM loaded),
    grid AS (SELECT *, month_start + unnest(range(dayofmonth(last_day(month_start))))::INT AS day FROM months),
    daily AS (
        SELECT host, month_start, day, count(event_ts) AS hit_count, count(DISTINCT user_id) AS visitors
        FROM grid LEFT JOIN loaded USING (host, day) GROUP BY ALL
    )
    SELECT host, month_start, list(hit_count ORDER BY day) AS hit_array,
           list(visitors ORDER BY day) AS unique_visitors_array
    FROM daily GROUP BY ALL"""


HOST_MONTHLY_ACTIVITY = _host_months_sql("true")

HOST_MONTHLY_DAILY_LOAD = _host_months_sql("day <= '2023-01-10'")

TRAFFIC_ROLLUP = """
WITH seen AS (
    SELECT host, user_id, (SELECT max(browser_type) FROM devices d WHERE d.device_id = e.device_id) AS browser_type
    FROM web_events e
)
SELECT 'host_browser' AS aggregation_level, host, browser_type, count(*) AS hits, count(DISTINCT user_id) AS users
FROM seen GROUP BY host, browser_type
UNION ALL SELECT 'host', host, NULL, count(*), count(DISTINCT user_id) FROM seen GROUP BY host
UNION ALL SELECT 'browser', NULL, browser_type, count(*), count(DISTINCT user_id) FROM seen GROUP BY browser_type
UNION ALL SELECT 'overall', NULL, NULL, count(*), count(DISTINCT user_id) FROM seen HAVING count(*) > 0"""

USER_ACTIVITY_FLAGS = f"""
WITH {HITS_CTE}
SELECT user_id, sum(if(age < 32, 1::BIGINT << (31 - age), 0))::BIGINT AS activity_int,
       lpad(bin(activity_int), 32, '0') AS activity_bits, (count(*) FILTER (age < 32))::INT AS active_days,
       bool_or(age = 0) AS is_daily_active, bool_or(age < 7) AS is_weekly_active,
       bool_or(age < 30) AS is_monthly_active, bool_or(age BETWEEN 7 AND 13) AS was_active_previous_week
FROM (SELECT user_id, (SELECT last_day FROM span) - day AS age FROM user_days)
GROUP BY user_id"""

USER_BITMASK_HISTORY = f"""
WITH {HITS_CTE}
SELECT user_id, today_date,
       sum(if(today_date - day <= 32, 1::BIGINT << (32 - (today_date - day)), 0))::BIGINT AS datelist_int
FROM user_days JOIN calendar ON day <= today_date
GROUP BY user_id, today_date"""

USER_BITMASK_DAILY_LOAD = (
    f"SELECT * FROM ({USER_BITMASK_HISTORY}) WHERE today_date = '2023-01-10'"
)

ACTIVE_USERS_ROLLING = f"""
WITH {HITS_CTE}
SELECT today_date, count(DISTINCT user_id) FILTER (day = today_date) AS dau,
       count(DISTINCT user_id) FILTER (day > today_date - 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM calendar LEFT JOIN user_days ON day BETWEEN today_date - 29 AND today_date
WHERE today_date BETWEEN first_day AND last_day
GROUP BY today_date"""

USER_GROWTH_ACCOUNTING = f"""
WITH {HITS_CTE}
SELECT today_date, count(*) FILTER (state = 'new') AS new_users,
       count(*) FILTER (state = 'retained') AS retained_users,
       count(*) FILTER (state = 'resurrected') AS resurrected_users,
       count(*) FILTER (state = 'churned') AS churned_users, count(*) FILTER (state = 'stale') AS stale_users
FROM calendar LEFT JOIN ({USER_STATES}) USING (today_date)
WHERE today_date BETWEEN first_day AND last_day
GROUP BY today_date"""

USER_COHORT_RETENTION = f"""
SELECT cohort_date, (today_date - cohort_date)::INT AS day_offset, count(*) AS cohort_size,
       count(*) FILTER (state NOT IN ('churned', 'stale')) AS active_users, active_users / cohort_size AS retention
FROM (SELECT *, min(today_date) OVER (PARTITION BY user_id) AS cohort_date FROM ({USER_STATES}))
GROUP BY cohort_date, today_date"""

USER_ACTIVITY_STREAKS = f"""
WITH {HITS_CTE},
numbered AS (SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS streak FROM user_days),
streaks AS (
    SELECT user_id, min(day) AS since, max(day) AS until, count(*)::INT AS days FROM numbered GROUP BY user_id, streak
)
SELECT user_id, sum(days)::INT AS active_days, max(days) AS longest_streak,
       first(since ORDER BY days DESC, since) AS longest_start,
       max(if(until = (SELECT last_day FROM span), days, 0)) AS current_streak
FROM streaks GROUP BY user_id"""

EXACT_BROWSER_ACTIVE_USERS = f"""
WITH {HITS_CTE}
SELECT browser_type, today_date, count(DISTINCT user_id) FILTER (day = today_date) AS dau,
       count(DISTINCT user_id) FILTER (day > today_date - 7) AS wau,
       count(DISTINCT user_id) FILTER (day > today_date - 30) AS mau
FROM browser_days JOIN calendar ON day <= today_date AND today_date <= last_day
GROUP BY browser_type, today_date"""

HEAVY_HITTERS = """
SELECT column_name, key_value, count(*) AS estimated_hits
FROM (
    SELECT unnest(['user_id', 'device_id', 'host', 'url']) AS column_name,
           unnest([user_id::VARCHAR, device_id::VARCHAR, host, url]) AS key_value
    FROM web_events
)
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM web_events)"""
