"""DuckDB batch queries that define the expected output of the streaming jobs in tests."""

from __future__ import annotations

from playmart.plans.duckdb_sql import CURRENT_USERS
from playmart.sources.duckdb_sql import ALL_LOG_RECORDS

FILE_TOTALS = f"""
WITH {ALL_LOG_RECORDS}
SELECT file_path, count(*) FILTER (outcome = 'loaded') AS loaded,
    count(*) FILTER (outcome <> 'loaded') AS quarantined,
    min(ts) FILTER (outcome = 'loaded') AS min_ts, max(ts) FILTER (outcome = 'loaded') AS max_ts
FROM log_records GROUP BY file_path"""

DISTINCT_EVENTS = "SELECT DISTINCT * FROM staging_events"

LIVE_USERS = f"""
SELECT latest.* EXCLUDE (as_of_ts), min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events
FROM ({CURRENT_USERS}) AS latest JOIN staging_events AS e USING (user_id)
WHERE e.first_name || e.last_name || e.gender IS NOT NULL
GROUP BY ALL"""

HOURLY_COUNTS = """
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, level, count(*) AS events,
    count(*) FILTER (page = 'Play') AS listens, count(*) FILTER (status >= 400) AS errors
FROM staging_events WHERE ts IS NOT NULL GROUP BY 1, 2"""

TRENDING_SONGS = """
WITH counted AS (
    SELECT time_bucket(INTERVAL 6 HOUR, epoch_ms(ts)) - to_hours(hours_back) AS window_start,
        song, artist, count(*) AS listens
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM staging_events)
    WHERE page = 'Play' AND song || artist IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY listens DESC, song, artist))::int
        AS place,
    song, artist, listens
FROM counted QUALIFY place <= 5"""

VISITS = """
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS opens
    FROM staging_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
    count(*) FILTER (page = 'Play') AS listens
FROM numbered GROUP BY user_id, visit"""

ADVERT_UPGRADES = """
WITH moments AS (
    SELECT DISTINCT user_id, ts, page FROM staging_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT bought.user_id, bought.ts AS upgrade_ts, seen.ts AS advert_ts
FROM moments AS bought
LEFT JOIN (FROM moments WHERE page = 'Advert') AS seen
    ON seen.user_id = bought.user_id AND seen.ts BETWEEN bought.ts - 1800000 AND bought.ts
WHERE bought.page = 'UpgradeDone'
"""
