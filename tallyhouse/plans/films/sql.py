"""DuckDB reference queries that give the expected output of the film jobs in tests.

The queries favour readability over performance: they join every actor to every year.
"""

_ACTOR_YEARS_TEMPLATE = """
credits AS (SELECT * FROM actor_films WHERE actorid IS NOT NULL AND year IS NOT NULL AND ({keep})),
sums AS (
    SELECT actorid, year, max(actor) AS actor, count(*) FILTER (isfinite(rating)) AS rated,
           sum((CASE WHEN isfinite(rating) THEN rating::VARCHAR::DECIMAL(24, 12) END * 1000000000000)::HUGEINT) AS total
    FROM credits GROUP BY actorid, year
),
means AS (
    SELECT *, sign(total) * ((2 * abs(total) + rated * 10000000000) // (rated * 20000000000)) / 100 AS avg_rating
    FROM sums
),
years AS (
    SELECT actorid, year, actor, avg_rating,
           ['bad', 'average', 'good', 'star'][1 + (avg_rating > 6)::INT + (avg_rating > 7)::INT + (avg_rating > 8)::INT]
               AS year_class
    FROM means
)"""
ACTOR_YEARS_CTE = _ACTOR_YEARS_TEMPLATE.format(keep="true")

_LATEST_YEAR = "(SELECT max(year) FROM actor_films)"
_FILMS_AGG = """list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid}
    ORDER BY year DESC, filmid DESC NULLS FIRST, film DESC NULLS FIRST,
             votes DESC NULLS FIRST, rating DESC NULLS FIRST)"""


def _actor_states_sql(end_year: str, predicate: str = "true") -> str:
    return f"""
    WITH {_ACTOR_YEARS_TEMPLATE.format(keep=predicate)},
    grid AS (
        SELECT actorid, unnest(generate_series(min(year), {end_year}))::INT AS current_year FROM years GROUP BY actorid
    )
    SELECT grid.actorid,
           arg_max(actor, year) FILTER (actor IS NOT NULL) AS actor,
           arg_max(year_class, year) FILTER (year_class IS NOT NULL) AS quality_class,
           bool_or(year = current_year) AS is_active,
           current_year
    FROM grid JOIN years ON years.actorid = grid.actorid AND year <= current_year
    GROUP BY grid.actorid, current_year"""


def _actor_snapshots_sql(end_year: str) -> str:
    return f"""
    SELECT s.actorid, s.actor, {_FILMS_AGG} AS films, quality_class, is_active, current_year
    FROM ({_actor_states_sql(end_year)}) s JOIN actor_films f ON f.actorid = s.actorid AND year <= current_year
    GROUP BY s.actorid, s.actor, quality_class, is_active, current_year"""


def _actor_history_sql(as_of: str, predicate: str = "true") -> str:
    return f"""
    SELECT actorid, last(actor ORDER BY current_year) AS actor, quality_class, is_active,
           min(current_year) AS start_date, max(current_year) AS end_date, {as_of} AS current_year
    FROM (
        SELECT *, current_year
                - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS run
        FROM ({_actor_states_sql(as_of, predicate)})
    )
    GROUP BY actorid, quality_class, is_active, run"""


ACTOR_YEAR_ROLLUP = f"""
WITH {ACTOR_YEARS_CTE}
SELECT actorid, year, years.actor, {_FILMS_AGG} AS films, avg_rating, year_class
FROM years JOIN credits USING (actorid, year)
GROUP BY actorid, year, years.actor, avg_rating, year_class"""

ACTORS_CUMULATIVE_BACKFILL = _actor_snapshots_sql(f"{_LATEST_YEAR} + 1")

ACTORS_YEARLY_LOAD = (
    f"SELECT * FROM ({_actor_snapshots_sql('2022')}) WHERE current_year = 2022"
)

ACTORS_LATE_REPAIR = f"""
WITH arrivals AS (
    SELECT actorid, min(year) FILTER (year(loaded_on) >= 2022) AS first_late,
           min(year) FILTER (loaded_on IS NULL OR year(loaded_on) < 2022) AS first_known
    FROM actor_films GROUP BY actorid
)
SELECT s.*, CASE WHEN current_year >= first_known THEN 'update' ELSE 'insert' END AS change
FROM ({_actor_snapshots_sql("2021")}) s JOIN arrivals ON arrivals.actorid = s.actorid AND current_year >= first_late"""

ACTORS_SCD_BACKFILL = _actor_history_sql(_LATEST_YEAR)

ACTORS_SCD_INCREMENT = f"{_actor_history_sql('2022')} ORDER BY start_date, actorid"

ACTORS_SCD_RESTATEMENT = f"""
WITH old AS (
    SELECT actorid, start_date, end_date, quality_class, is_active
    FROM ({_actor_history_sql("2021", "loaded_on IS NULL OR year(loaded_on) < 2022")})
),
new AS (SELECT actorid, start_date, end_date, quality_class, is_active FROM ({_actor_history_sql("2021")}))
SELECT *, 'insert' AS change FROM new ANTI JOIN old USING (actorid, start_date)
UNION ALL SELECT *, 'delete' FROM old ANTI JOIN new USING (actorid, start_date)
UNION ALL SELECT *, 'update' FROM (FROM new EXCEPT FROM old) SEMI JOIN old USING (actorid, start_date)"""

CREDITS_POINT_IN_TIME = f"""
SELECT f.actorid, filmid, year, quality_class AS prior_class, is_active AS prior_active, start_date AS state_since
FROM actor_films f
LEFT JOIN ({ACTORS_SCD_BACKFILL}) h ON h.actorid = f.actorid AND year - 1 BETWEEN start_date AND end_date
WHERE f.actorid IS NOT NULL AND year IS NOT NULL"""

QUALITY_CLASS_TRANSITIONS = f"""
WITH states AS ({_actor_states_sql(_LATEST_YEAR)})
SELECT b.current_year, a.quality_class AS from_class, b.quality_class AS to_class, count(*) AS actors,
       count(*) / sum(count(*)) OVER (PARTITION BY b.current_year, a.quality_class) AS share
FROM states a JOIN states b ON a.actorid = b.actorid AND a.current_year + 1 = b.current_year
GROUP BY b.current_year, a.quality_class, b.quality_class"""

ACTOR_CAREER_SUMMARY = """
WITH credits AS (SELECT * FROM actor_films WHERE actorid IS NOT NULL AND year IS NOT NULL),
followed AS (SELECT DISTINCT actorid, year + 1 AS year, true AS continues FROM credits)
SELECT actorid, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year)::INT AS active_years,
       (count(DISTINCT year) FILTER (continues IS NULL) - 1)::INT AS comebacks, count(*) AS credits,
       sum(rating::DOUBLE * votes) FILTER (isfinite(rating) AND votes > 0)
           / sum(votes) FILTER (isfinite(rating) AND votes > 0) AS weighted_rating,
       first(filmid ORDER BY rating DESC, votes DESC NULLS LAST, filmid DESC NULLS LAST)
           FILTER (isfinite(rating)) AS best_filmid
FROM credits LEFT JOIN followed USING (actorid, year)
GROUP BY actorid"""

ACTOR_NAME_CONFLICTS = """
WITH named AS (SELECT DISTINCT actorid, actor, year FROM actor_films WHERE actorid IS NOT NULL AND actor IS NOT NULL)
SELECT a.actorid, a.actor,
       count(*) OVER (PARTITION BY a.actorid) AS names_for_id,
       count(*) OVER (PARTITION BY a.actor) AS ids_for_name,
       count(DISTINCT b.year) AS clashing_years
FROM named a LEFT JOIN named b ON a.actorid = b.actorid AND a.year = b.year AND a.actor <> b.actor
GROUP BY a.actorid, a.actor
QUALIFY names_for_id > 1 OR ids_for_name > 1"""
