"""Reference DuckDB SQL for the readings queries, used by the tests to compute expected results."""

from tabloom.functions.text import MISSING_MARKERS


def null_if_missing_sql(col_name: str) -> str:
    """Return SQL that replaces missing-value markers in a string column with null."""
    return f"CASE WHEN {col_name} NOT IN {MISSING_MARKERS} THEN {col_name} END"


def percentile_sql(values: str, p: float) -> str:
    """Return SQL for the linearly interpolated percentile of a sorted list."""
    position = f"((len({values}) - 1) * {p})"
    lower, upper = (
        f"{values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} - floor({position})))"


def rank_extremes_sql(table: str, mean_col: str, by: str = "") -> str:
    """Return a subquery for the five hottest and coldest rows of ``table``, with ``kind`` and ``place``."""
    return f"""(
    SELECT *, row_number() OVER (
        PARTITION BY {by} kind
        ORDER BY round({mean_col}, 9) * if(kind = 'hottest', -1, 1) NULLS LAST, day
    )::INT AS place
    FROM (SELECT *, unnest(['hottest', 'coldest']) AS kind FROM {table})
    QUALIFY place <= 5
)"""


PARSE_TEMP_SQL = r"""
    CASE WHEN regexp_full_match(temp, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
          AND (abs(try_cast(temp AS DOUBLE)) < 1e18
               OR abs(try_cast(temp AS DOUBLE)) = 1e18 AND regexp_matches(temp, '^[^1-9]*9'))
         THEN try_cast(temp AS DOUBLE) END"""

BAND_BOUNDS_SQL = (
    f"{percentile_sql('temps', 0.05)} AS p05, {percentile_sql('temps', 0.95)} AS p95"
)

_WHITESPACE_PATTERN = r"[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+"
_TIMESTAMP_PATTERN = r"\d\d?-\d\d?-\d{4} \d\d?:\d\d?"

READINGS_CTES = f"""
cells AS (
    SELECT {null_if_missing_sql("id")} AS id, {null_if_missing_sql("room_id")} AS room_id, {null_if_missing_sql("noted_date")} AS noted_date,
           {null_if_missing_sql("temp")} AS temp, {null_if_missing_sql("out_in")} AS out_in, received_at
    FROM sensor_readings
),
parsed AS (
    SELECT *, {PARSE_TEMP_SQL} AS number,
           CASE WHEN regexp_full_match(noted_date, '{_TIMESTAMP_PATTERN}') AND noted_date NOT LIKE '%-0000 %'
                THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS noted_at
    FROM cells
),
typed AS (
    SELECT id, room_id, noted_at, noted_at::DATE AS day, number AS temp,
           lower(regexp_replace(out_in, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')) AS label, received_at,
           ['good', 'bad_time', 'bad_temp', 'bad_both'][
               1 + (noted_at IS NULL AND noted_date IS NOT NULL)::INT
                 + 2 * (number IS NULL AND parsed.temp IS NOT NULL)::INT] AS status,
           parsed.temp AS written_temp
    FROM parsed
),
good AS (SELECT * FROM typed WHERE status = 'good'),
indoor AS (SELECT * FROM good WHERE label = 'in' AND temp IS NOT NULL),
band AS (SELECT {BAND_BOUNDS_SQL} FROM (SELECT list(temp ORDER BY temp) AS temps FROM indoor)),
clean AS (
    SELECT * FROM indoor WHERE temp BETWEEN (SELECT p05 FROM band) AND (SELECT p95 FROM band)
),
daily AS (
    SELECT day, count(*) AS readings, count(temp) AS temps, avg(temp) AS mean_temp
    FROM good WHERE day IS NOT NULL GROUP BY day
)"""

READINGS_TYPED = f"WITH {READINGS_CTES} SELECT * EXCLUDE (written_temp) FROM typed"

DAILY_MEAN_TEMPERATURE = f"WITH {READINGS_CTES} SELECT * FROM daily"

DAILY_EXTREMES = f"""
WITH {READINGS_CTES}
SELECT kind, place, day, mean_temp AS temp FROM {rank_extremes_sql("daily", "mean_temp")}
"""

CLEAN_INDOOR_READINGS = f"""
WITH {READINGS_CTES}
SELECT id, room_id, day::VARCHAR AS noted_date, temp, label AS out_in FROM clean
"""

INDOOR_PERCENTILE_BOUNDS = f"""
WITH {READINGS_CTES}
SELECT (SELECT count(*) FROM indoor) AS temps, p05, p95,
       (SELECT count(*) FROM indoor WHERE temp < p05) AS below,
       (SELECT count(*) FROM indoor WHERE temp > p95) AS above
FROM band
"""

CLEANING_FUNNEL = f"""
WITH {READINGS_CTES},
stages AS (
    SELECT room_id,
           CASE WHEN status <> 'good' THEN 1
                WHEN label IS DISTINCT FROM 'in' THEN 2
                WHEN temp IS NULL THEN 3
                WHEN temp < (SELECT p05 FROM band) THEN 4
                WHEN temp > (SELECT p95 FROM band) THEN 5
                ELSE 6 END AS stage
    FROM typed
)
SELECT room_id, count(*) AS total,
       count(*) FILTER (stage = 1) AS bad, count(*) FILTER (stage = 2) AS not_indoor,
       count(*) FILTER (stage = 3) AS no_temp, count(*) FILTER (stage = 4) AS below,
       count(*) FILTER (stage = 5) AS above, count(*) FILTER (stage = 6) AS kept
FROM stages GROUP BY room_id
"""

ROOM_DAILY_EXTREMES = f"""
WITH {READINGS_CTES},
means AS (
    SELECT room_id, day, count(*) AS readings, avg(temp) AS mean_temp
    FROM indoor WHERE room_id IS NOT NULL AND day IS NOT NULL GROUP BY room_id, day
)
SELECT room_id, kind, place, day, readings, mean_temp
FROM {rank_extremes_sql("means", "mean_temp", by="room_id,")}
"""

MONTHLY_CLEAN_EXTREMES = f"""
WITH {READINGS_CTES},
means AS (
    SELECT date_trunc('month', day)::DATE AS month, day, count(*) AS readings,
           avg(temp) AS mean_temp
    FROM clean WHERE day IS NOT NULL GROUP BY day
)
SELECT month, kind, place, day, readings, mean_temp
FROM {rank_extremes_sql("means", "mean_temp", by="month,")}
"""

ROOM_PERCENTILE_TRIM = f"""
WITH {READINGS_CTES},
bands AS (
    SELECT room_id, {BAND_BOUNDS_SQL}
    FROM (SELECT room_id, list(temp ORDER BY temp) AS temps FROM indoor GROUP BY room_id)
)
SELECT id, room_id, day, temp, p05, p95
FROM indoor JOIN bands USING (room_id) WHERE temp BETWEEN p05 AND p95
"""

ROLLING_PERCENTILE_TRIM = f"""
WITH {READINGS_CTES},
windows AS (
    SELECT days.day, list(temp ORDER BY temp) AS temps
    FROM (SELECT DISTINCT day FROM indoor) AS days
    JOIN indoor ON indoor.day BETWEEN days.day - 29 AND days.day
    GROUP BY days.day
),
bands AS (SELECT day, {BAND_BOUNDS_SQL} FROM windows)
SELECT day, p05, p95, count(*) AS readings,
       count(*) FILTER (temp BETWEEN p05 AND p95) AS kept,
       avg(temp) FILTER (temp BETWEEN p05 AND p95) AS mean_kept
FROM indoor JOIN bands USING (day) GROUP BY day, p05, p95
"""

INDOOR_OUTDOOR_DAILY_MEANS = f"""
WITH {READINGS_CTES}
SELECT room_id, day,
       count(*) FILTER (label = 'in') AS indoor_readings,
       count(*) FILTER (label = 'out') AS outdoor_readings,
       avg(temp) FILTER (label = 'in') AS indoor_mean,
       avg(temp) FILTER (label = 'out') AS outdoor_mean
FROM good
WHERE label IN ('in', 'out') AND room_id IS NOT NULL AND day IS NOT NULL AND temp IS NOT NULL
GROUP BY room_id, day
"""

LATEST_READING_VERSIONS = f"""
WITH {READINGS_CTES}
SELECT id, room_id, noted_at, temp, label, received_at, count(*) OVER (PARTITION BY id) AS versions
FROM good WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY received_at DESC, temp DESC NULLS LAST, noted_at DESC NULLS LAST,
             room_id DESC NULLS LAST, label DESC NULLS LAST
)
"""

SENSOR_OUTAGES = f"""
WITH {READINGS_CTES},
pairs AS (
    SELECT room_id, lag(noted_at) OVER (PARTITION BY room_id ORDER BY noted_at) AS last_before,
           noted_at AS first_after
    FROM good WHERE room_id IS NOT NULL AND noted_at IS NOT NULL AND temp IS NOT NULL
)
SELECT *, date_diff('minute', last_before, first_after) AS gap_minutes
FROM pairs WHERE gap_minutes > 1440
"""

BAD_CELL_SHAPES = f"""
WITH {READINGS_CTES},
invalid AS (
    SELECT 'noted_date' AS cell, noted_date AS text, room_id, received_at
    FROM parsed WHERE noted_at IS NULL
    UNION ALL
    SELECT 'temp', temp, room_id, received_at FROM parsed WHERE number IS NULL
)
SELECT cell, regexp_replace(text, '[0-9]+', '9', 'g') AS shape, count(*) AS readings,
       count(DISTINCT room_id) AS rooms, min(text) AS example,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM invalid WHERE text IS NOT NULL GROUP BY cell, shape
"""

LOOKBACK_COVERAGE = f"""
WITH {READINGS_CTES},
lags AS (SELECT day, received_at::DATE - day AS days_late FROM good WHERE day IS NOT NULL)
SELECT days_back::INT AS days_back,
       (SELECT count(*) FROM lags) - count(day) AS caught,
       count(day) AS missed,
       count(DISTINCT day) AS days_affected,
       count(day) / nullif((SELECT count(*) FROM lags), 0) AS missed_share
FROM range(15) AS lookbacks(days_back) LEFT JOIN lags ON days_late > days_back
GROUP BY days_back
"""
