"""Reference DuckDB SQL for the load queries, used by the tests to compute expected results."""

from tabloom.functions.times import lookback_cutoff
from tabloom.queries.defaults import AS_OF, BACKFILL_FIRST, BACKFILL_LAST
from tabloom.queries.readings_sql import (
    PARSE_TEMP_SQL,
    READINGS_CTES,
    null_if_missing_sql,
)

COLUMNS = "id, room_id, noted_date, temp, out_in"

_CUTOFF = f"DATE '{lookback_cutoff(AS_OF)}'"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def decimal(raw_col: str, parsed_col: str) -> str:
    """Return SQL that casts a numeric string to the target table's decimal type."""
    return f"""
    CASE WHEN abs({parsed_col}) < 1e-11 THEN 0::DECIMAL(38, 10)
         WHEN {parsed_col} IS NOT NULL THEN try_cast({raw_col} AS DECIMAL(38, 10)) END"""


def typed_feed_sql(table: str) -> str:
    """Return a subquery that casts a raw feed to the target schema and flags invalid rows as ``bad``."""
    column_exprs = ", ".join(
        f"{null_if_missing_sql(name)} AS {name}" for name in COLUMNS.split(", ")
    )
    return f"""(
    SELECT * EXCLUDE (day, number) REPLACE (day AS noted_date, {decimal("temp", "number")} AS temp),
           (day IS NULL AND texts.noted_date IS NOT NULL)
               OR (number IS NULL AND texts.temp IS NOT NULL) AS bad
    FROM (
        SELECT *, {PARSE_TEMP_SQL} AS number,
               CASE WHEN regexp_full_match(noted_date, '{_DATE_PATTERN}') AND noted_date NOT LIKE '0000%'
                    THEN try_cast(noted_date AS DATE) END AS day
        FROM (
            SELECT * REPLACE ({column_exprs}) FROM {table}
        )
    ) AS texts
)"""


_FEED_CTE = f"feed AS {typed_feed_sql('clean_feed')}"
_FEED_IS_VALID = "NOT EXISTS (SELECT 1 FROM feed WHERE bad)"


def _replace_window_sql(predicate: str) -> str:
    return f"""
WITH {_FEED_CTE}
SELECT {COLUMNS} FROM stored_readings WHERE ({predicate} AND {_FEED_IS_VALID}) IS NOT TRUE
UNION ALL
SELECT {COLUMNS} FROM feed WHERE {predicate} AND {_FEED_IS_VALID}
"""


FULL_LOAD = _replace_window_sql("true")

INCREMENTAL_LOAD = _replace_window_sql(f"noted_date >= {_CUTOFF}")

BACKFILL_DATE_RANGE = _replace_window_sql(
    f"noted_date BETWEEN '{BACKFILL_FIRST}' AND '{BACKFILL_LAST}'"
)

PURGE_RECENT_DAYS = f"""
SELECT {COLUMNS} FROM stored_readings WHERE noted_date IS NULL OR noted_date < {_CUTOFF}
"""

UPSERT_LOAD = f"""
WITH {_FEED_CTE},
winners AS (
    SELECT {COLUMNS} FROM feed WHERE id IS NOT NULL AND {_FEED_IS_VALID}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY noted_date DESC NULLS LAST, temp DESC NULLS LAST, room_id DESC NULLS LAST,
                 out_in DESC NULLS LAST
    )
)
SELECT * FROM winners
UNION ALL
SELECT {COLUMNS} FROM stored_readings ANTI JOIN winners USING (id)
"""

APPEND_LOAD = f"""
WITH batches AS {typed_feed_sql("run_batches")}
SELECT {COLUMNS} FROM stored_readings
UNION ALL
SELECT {COLUMNS} FROM batches WHERE run_id NOT IN (SELECT run_id FROM batches WHERE bad)
"""

READINGS_TO_TABLE_REBUILD = f"""
WITH {READINGS_CTES}
SELECT id, room_id, day AS noted_date, {decimal("written_temp", "clean.temp")} AS temp,
       label AS out_in
FROM clean
"""

DAILY_SUMMARY_REFRESH = f"""
SELECT room_id, noted_date AS day, count(*) AS readings, avg(temp::DOUBLE) AS mean_temp,
       min(temp)::DOUBLE AS min_temp, max(temp)::DOUBLE AS max_temp
FROM ({INCREMENTAL_LOAD}) WHERE noted_date IS NOT NULL GROUP BY room_id, noted_date
"""

DATABASE_LOAD = f"""
SELECT noted_date, count(*) AS row_count, count(DISTINCT id) AS ids,
       count(DISTINCT room_id) AS rooms, sum(temp) AS temp_sum
FROM ({INCREMENTAL_LOAD}) GROUP BY noted_date
"""

# Track each inserted row along with the later run that deletes it, if any.
RUN_HISTORY_CTES = f"""
batches AS {typed_feed_sql("run_batches")},
runs AS (
    SELECT run_id, CASE WHEN load_mode <> 'full' THEN run_date - 3 END AS cutoff,
           run_id NOT IN (SELECT run_id FROM batches WHERE bad) AS loads
    FROM load_runs
),
inserted AS (
    SELECT run_id, {COLUMNS},
           (SELECT min(later.run_id) FROM runs AS later
            WHERE later.loads AND later.run_id > batches.run_id
              AND (later.cutoff IS NULL OR noted_date >= later.cutoff)) AS deleted_by
    FROM batches JOIN runs USING (run_id)
    WHERE loads AND (cutoff IS NULL OR noted_date >= cutoff)
)"""

_PRESENT_AFTER_RUN = (
    "inserted.run_id <= runs.run_id AND (deleted_by <= runs.run_id) IS NOT TRUE"
)

LOAD_RUN_REPLAY = f"""
WITH {RUN_HISTORY_CTES}
SELECT run_id, if(loads, 'loaded', 'refused') AS status, cutoff,
       (SELECT count(*) FROM inserted WHERE deleted_by = runs.run_id) AS rows_deleted,
       (SELECT count(*) FROM inserted WHERE inserted.run_id = runs.run_id) AS rows_inserted,
       (SELECT count(*) FROM inserted WHERE {_PRESENT_AFTER_RUN}) AS rows_after,
       (SELECT sum(temp) FROM inserted WHERE {_PRESENT_AFTER_RUN}) AS temp_sum_after
FROM runs
"""

_DIFF_CTES = f"""
inserts AS (SELECT * FROM sound EXCEPT ALL SELECT {COLUMNS} FROM stored_readings),
deletes AS (SELECT {COLUMNS} FROM stored_readings EXCEPT ALL SELECT * FROM sound)"""

_DAILY_RECONCILIATION = f"""
{_DIFF_CTES},
sides AS (
    SELECT noted_date, 1 AS side FROM sound
    UNION ALL SELECT noted_date, 2 FROM stored_readings
    UNION ALL SELECT noted_date, 3 FROM inserts
    UNION ALL SELECT noted_date, 4 FROM deletes
)
SELECT noted_date,
       count(*) FILTER (side = 1) AS feed_rows, count(*) FILTER (side = 2) AS stored_rows,
       count(*) FILTER (side = 3) AS only_in_feed, count(*) FILTER (side = 4) AS only_in_stored,
       max(side) <= 2 AS in_sync
FROM sides GROUP BY noted_date"""

LOAD_RECONCILIATION = f"""
WITH {_FEED_CTE}, sound AS (SELECT {COLUMNS} FROM feed WHERE NOT bad), {_DAILY_RECONCILIATION}
"""

TABLE_RESTORE_CHECK = f"""
WITH feed AS {typed_feed_sql("(SELECT COLUMNS(*)::VARCHAR FROM stored_readings)")},
sound AS (SELECT {COLUMNS} FROM feed WHERE {_FEED_IS_VALID}), {_DAILY_RECONCILIATION}
"""

INCREMENTAL_LOAD_PREVIEW = f"""
WITH {_FEED_CTE}, sound AS (SELECT {COLUMNS} FROM feed), {_DIFF_CTES}
SELECT *, count(*) AS copies
FROM (SELECT *, 'insert' AS change FROM inserts UNION ALL SELECT *, 'delete' FROM deletes)
WHERE noted_date >= {_CUTOFF} AND {_FEED_IS_VALID}
GROUP BY ALL
"""


def _csv_cell_sql(col_name: str) -> str:
    return rf"""
    CASE WHEN regexp_matches({col_name}, '[,"\r\n]') THEN '"' || replace({col_name}, '"', '""') || '"'
         ELSE {col_name} END"""


TABLE_CSV_EXPORT = f"""
SELECT concat({_csv_cell_sql("id")}, ',', {_csv_cell_sql("room_id")}, ',', noted_date, ',',
              rtrim(rtrim(temp::VARCHAR, '0'), '.'), ',', {_csv_cell_sql("out_in")}) AS csv_record
FROM stored_readings
"""
