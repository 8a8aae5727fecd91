"""Reference DuckDB SQL for the streaming queries, used by the tests to compute expected final results."""

from tabloom.queries.defaults import HISTORY_END
from tabloom.queries.loads_sql import COLUMNS, RUN_HISTORY_CTES
from tabloom.queries.readings_sql import (
    BAND_BOUNDS_SQL,
    READINGS_CTES,
    rank_extremes_sql,
)

STREAM_DAILY_EXTREMES = f"""
WITH {READINGS_CTES}
SELECT kind, place, day, temps, mean_temp FROM {rank_extremes_sql("daily", "mean_temp")}
"""

STREAM_CLEAN_READINGS = f"""
WITH {READINGS_CTES},
history AS (
    SELECT list(temp ORDER BY temp) AS temps FROM indoor WHERE received_at < '{HISTORY_END}'
),
calibrated AS (SELECT {BAND_BOUNDS_SQL} FROM history)
SELECT id, room_id, day AS noted_date, temp, label AS out_in
FROM indoor WHERE temp BETWEEN (SELECT p05 FROM calibrated) AND (SELECT p95 FROM calibrated)
"""

STREAM_READING_DEDUP = f"""
WITH {READINGS_CTES}
SELECT DISTINCT id, room_id, noted_at, temp, label
FROM good WHERE id IS NOT NULL AND noted_at IS NOT NULL
"""

STREAM_ROOM_HOURLY = f"""
WITH {READINGS_CTES}
SELECT room_id, date_trunc('hour', noted_at) AS hour_start, count(*) AS readings,
       avg(temp) AS mean_temp, min(temp) AS min_temp, max(temp) AS max_temp
FROM indoor WHERE room_id IS NOT NULL AND received_at::DATE - day <= 3
GROUP BY room_id, hour_start
"""

STREAM_WINDOW_LOAD = f"""
WITH {RUN_HISTORY_CTES}
SELECT run_id, {COLUMNS} FROM inserted WHERE deleted_by IS NULL
"""
