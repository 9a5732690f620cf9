"""Independent DuckDB reference queries that give the tests each load job's expected output.

Generated ``songplay_id`` values are unspecified, so the expected results omit them.
"""

from __future__ import annotations

from playmart.schema import ARTISTS, SONGS, STAR_TABLES, USERS
from playmart.sources.duckdb_sql import (
    ALL_LOG_RECORDS,
    CATALOG_COLUMNS,
    EVENT_COLUMNS,
    SERVER_LOG_RECORDS,
    SONG_RECORDS,
    UPLOADED_LOG_RECORDS,
)

PLAY_COLUMNS = (
    "start_time, user_id, level, song_id, artist_id, session_id, location, user_agent"
)
_PLAY_ORDER = ", ".join(f"{name} NULLS FIRST" for name in PLAY_COLUMNS.split(", "))


def _time_dimension_sql(events: str) -> str:
    return f"""
    SELECT start_time, hour(start_time)::int AS hour, day(start_time)::int AS day,
        weekofyear(start_time)::int AS week, month(start_time)::int AS month,
        year(start_time)::int AS year, dayofweek(start_time)::varchar AS weekday
    FROM (SELECT DISTINCT epoch_ms(ts - ts % 1000) AS start_time FROM {events})"""


def _event_song_join_sql(events: str, catalog: str) -> str:
    return f"""
    SELECT e.*, s.song_id, s.artist_id, s.year AS release_year,
        epoch_ms(ts - ts % 1000) AS start_time, epoch_ms(ts)::date AS play_date
    FROM {events} AS e JOIN {catalog} AS s ON s.title = e.song AND s.artist_name = e.artist"""


def _plays_sql(events: str, catalog: str) -> str:
    return f"""{_event_song_join_sql(events, catalog)}
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
        AND song_id IS NOT NULL AND artist_id IS NOT NULL"""


def _candidates_sql(events: str, catalog: str) -> str:
    return f"""
songplays_candidates AS (SELECT 0 AS songplay_id, * FROM ({_event_song_join_sql(events, catalog)})),
users_candidates AS (
    SELECT DISTINCT {", ".join(USERS.columns)} FROM {events} WHERE user_id IS NOT NULL
),
songs_candidates AS (
    SELECT DISTINCT {", ".join(SONGS.columns)} FROM {catalog} WHERE song_id IS NOT NULL
),
artists_candidates ({", ".join(ARTISTS.columns)}) AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM {catalog} WHERE artist_id IS NOT NULL
),
time_candidates AS ({_time_dimension_sql(events)})"""


_IS_COMPLETE = {
    table.name: " AND ".join(f'"{name}" IS NOT NULL' for name in table.required)
    for table in STAR_TABLES
}

CANDIDATES = _candidates_sql("staging_events", "staging_songs")

STAR = CANDIDATES + "".join(
    f',\n"{name}" AS (FROM {name}_candidates WHERE {is_complete})'
    for name, is_complete in _IS_COMPLETE.items()
)

_CANDIDATE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, {step_no} AS step_no, count(*) AS candidate_rows,
        count(*) FILTER (NOT ({is_complete})) AS bad_rows
    FROM {name}_candidates"""
    for step_no, (name, is_complete) in enumerate(_IS_COMPLETE.items(), start=3)
)

_LOG_ERROR_COUNT = """(SELECT count(*) FILTER (outcome <> 'loaded') FROM log_records)
    + (SELECT (count(*) <> 18)::int FROM log_paths)"""
_SONG_ERROR_COUNT = "(SELECT count(*) FILTER (outcome <> 'loaded') FROM song_records)"

_LOAD_RUN_CTES = f"""{SERVER_LOG_RECORDS}, {SONG_RECORDS},
{_candidates_sql("delivered_events", "delivered_songs")},
checks AS (
    {_CANDIDATE_COUNTS}
    UNION ALL SELECT 'staging_events', 1, count(*), {_LOG_ERROR_COUNT} FROM log_records
    UNION ALL SELECT 'staging_songs', 2, count(*), {_SONG_ERROR_COUNT} FROM song_records
),
steps AS (
    SELECT table_name, step_no,
        CASE sign(step_no - failed_step)
            WHEN 0 THEN 'failed' WHEN 1 THEN 'skipped' ELSE 'loaded' END AS status,
        if(status = 'loaded', candidate_rows, 0) AS row_count
    FROM (SELECT *, min(step_no) FILTER (bad_rows > 0) OVER () AS failed_step FROM checks)
)"""

LOADED_STAR = _LOAD_RUN_CTES + "".join(f""",
"{name}" AS (
    FROM {name}_candidates WHERE (SELECT status FROM steps WHERE table_name = '{name}') = 'loaded'
)""" for name in _IS_COMPLETE)

EMPTY_TABLES = f"""
SELECT table_name, replace(names, ' ', '') AS column_names, key_column, 0::bigint AS row_count
FROM (VALUES
    ('staging_events', '{EVENT_COLUMNS}', NULL),
    ('staging_songs', '{CATALOG_COLUMNS}', NULL),
    ('songplays', 'songplay_id, {PLAY_COLUMNS}', 'songplay_id'),
    ('users', 'user_id, first_name, last_name, gender, level', 'user_id'),
    ('songs', 'song_id, title, artist_id, year, duration', 'song_id'),
    ('artists', 'artist_id, name, location, latitude, longitude', 'artist_id'),
    ('time', 'start_time, hour, day, week, month, year, weekday', 'start_time')
) AS declared (table_name, names, key_column)"""

STEP_OUTCOMES = f"WITH {_LOAD_RUN_CTES} FROM steps"

RERUN_COUNTS = f"""
WITH {_LOAD_RUN_CTES}
SELECT 'overwrite' AS run_mode, table_name, row_count AS first_count, row_count AS second_count
FROM steps
UNION ALL
SELECT 'append', table_name, row_count, row_count * if(table_name = 'songplays', 5, 2) FROM steps"""

RESUMED_STEPS = f"""
WITH {_LOAD_RUN_CTES}
SELECT table_name, row_count,
    CASE WHEN status = 'loaded' THEN if(step_no < 3, 1, 2) END AS completed_in
FROM steps"""

STAGED_LOG = (
    f"WITH {SERVER_LOG_RECORDS} FROM delivered_events WHERE {_LOG_ERROR_COUNT} = 0"
)

STAGED_SONG_FILES = (
    f"WITH {SONG_RECORDS} FROM delivered_songs WHERE {_SONG_ERROR_COUNT} = 0"
)

FILE_OUTCOMES = f"""
WITH {UPLOADED_LOG_RECORDS}
SELECT file_path, count(outcome) AS records, count(*) FILTER (outcome <> 'loaded') AS bad_records,
    min(line_no) FILTER (outcome <> 'loaded') AS first_bad_line,
    if(bad_records > 0, 'refused', 'loaded') AS status,
    if(bad_records > 0, 0, records) AS stored_rows
FROM retry_lines LEFT JOIN log_records USING (file_path, line_no)
GROUP BY file_path"""

LINE_OUTCOMES = f"""
WITH {UPLOADED_LOG_RECORDS}
SELECT file_path, line_no, outcome, bad_column, if(outcome = 'loaded', ts, NULL) AS ts,
    if(outcome = 'loaded', user_id, NULL) AS user_id
FROM log_records"""

PLAYS = f"WITH {STAR} SELECT {PLAY_COLUMNS} FROM songplays"
USER_VERSIONS = f"WITH {STAR} FROM users"
SONG_VERSIONS = f"WITH {STAR} FROM songs"
ARTIST_VERSIONS = f"WITH {STAR} FROM artists"
TIME_DIMENSION = f'WITH {STAR} FROM "time"'

NUMBERED_PLAYS = f"""
WITH {STAR}
SELECT row_number() OVER (ORDER BY {_PLAY_ORDER}) - 1 AS songplay_id, {PLAY_COLUMNS}
FROM songplays"""

STAR_COUNTS = f"""
WITH {CANDIDATES}
SELECT table_name, candidate_rows - bad_rows AS row_count FROM ({_CANDIDATE_COUNTS})"""

GUARDED_INSERTS = f"""
WITH {CANDIDATES}
SELECT table_name, candidate_rows, bad_rows, if(bad_rows > 0, 'refused', 'loaded') AS status,
    if(bad_rows > 0, 0, candidate_rows) AS stored_rows
FROM ({_CANDIDATE_COUNTS})"""


def _latest_users_sql(events: str) -> str:
    return f"""
    SELECT user_id, first_name, last_name, gender, level, ts AS as_of_ts
    FROM {events} WHERE {_IS_COMPLETE["users"]}
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY
        ts DESC NULLS LAST, level DESC NULLS LAST, first_name DESC, last_name DESC, gender DESC)"""


def _deduplicated_songs_sql(catalog: str) -> str:
    return f"""
    SELECT song_id, title, artist_id, year, duration FROM {catalog} WHERE {_IS_COMPLETE["songs"]}
    QUALIFY 1 = row_number() OVER (PARTITION BY song_id ORDER BY
        year DESC, duration DESC NULLS LAST, title DESC, artist_id DESC)"""


def _most_frequent_artist_versions_sql(catalog: str) -> str:
    return f"""
    SELECT * EXCLUDE (credits), count(*) OVER (PARTITION BY artist_id) AS versions
    FROM (
        SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, count(*)
        FROM {catalog} GROUP BY ALL
    ) AS counted (artist_id, name, location, latitude, longitude, credits)
    WHERE {_IS_COMPLETE["artists"]}
    QUALIFY 1 = row_number() OVER (PARTITION BY artist_id ORDER BY
        credits DESC, name, location NULLS LAST, latitude NULLS LAST, longitude NULLS LAST)"""


def _merge_action_sql(key: str, *compare_columns: str) -> str:
    has_changed = " OR ".join(
        f"merged.{name} IS DISTINCT FROM held.{name}" for name in compare_columns
    )
    return f"""
SELECT merged.*, CASE WHEN held.{key} IS NULL THEN 'inserted' WHEN {has_changed} THEN 'updated'
    ELSE 'unchanged' END AS action
FROM merged LEFT JOIN held ON merged.{key} = held.{key}"""


CURRENT_USERS = _latest_users_sql("staging_events")
CURRENT_ARTISTS = _most_frequent_artist_versions_sql("staging_songs")

LEVEL_PERIODS = """
WITH moments AS (
    SELECT user_id, ts, max(level) AS level FROM staging_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY user_id, ts
),
changes AS (
    FROM moments QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER w)::int AS version, level, ts AS valid_from_ts,
    lead(ts) OVER w AS valid_to_ts, lead(ts) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY ts)"""

MERGED_USERS = f"""
WITH {SERVER_LOG_RECORDS},
held AS ({CURRENT_USERS}),
merged AS ({_latest_users_sql("(FROM staging_events UNION ALL FROM delivered_events)")})
{_merge_action_sql("user_id", "first_name", "last_name", "gender", "level")}"""

MERGED_SONGS = f"""
WITH {SONG_RECORDS},
held AS ({_deduplicated_songs_sql("staging_songs")}),
sent AS ({_deduplicated_songs_sql("delivered_songs")}),
merged AS (FROM sent UNION ALL FROM held ANTI JOIN sent USING (song_id))
{_merge_action_sql("song_id", "title", "artist_id", "year", "duration")}"""

MERGED_ARTISTS = f"""
WITH {SONG_RECORDS},
held AS (SELECT * EXCLUDE (versions) FROM ({CURRENT_ARTISTS})),
sent AS (SELECT * EXCLUDE (versions) FROM ({_most_frequent_artist_versions_sql("delivered_songs")})),
merged AS (
    FROM held ANTI JOIN sent USING (artist_id)
    UNION ALL FROM sent ANTI JOIN held USING (artist_id)
    UNION ALL
    SELECT artist_id, sent.name, coalesce(nullif(sent.location, ''), held.location),
        if(sent.latitude IS NULL OR sent.longitude IS NULL, held.latitude, sent.latitude),
        if(sent.latitude IS NULL OR sent.longitude IS NULL, held.longitude, sent.longitude)
    FROM held JOIN sent USING (artist_id)
)
{_merge_action_sql("artist_id", "name", "location", "latitude", "longitude")}"""

_NEW_PLAYS = f"""{SERVER_LOG_RECORDS},
unseen AS (
    FROM delivered_events AS sent ANTI JOIN staging_events AS held ON sent IS NOT DISTINCT FROM held
),
new_plays AS ({_plays_sql("unseen", "staging_songs")})"""

APPENDED_PLAYS = f"WITH {_NEW_PLAYS} SELECT {PLAY_COLUMNS} FROM new_plays"

NEW_TIME_ROWS = f"""
WITH {SERVER_LOG_RECORDS}
FROM ({_time_dimension_sql("delivered_events")} EXCEPT {_time_dimension_sql("staging_events")})
WHERE start_time IS NOT NULL"""

BACKFILLED_PLAYS = f"""
WITH {SONG_RECORDS},
waiting AS (FROM staging_events ANTI JOIN staging_songs ON title = song AND artist_name = artist)
SELECT {PLAY_COLUMNS} FROM ({_plays_sql("waiting", "delivered_songs")})"""

REFRESHED_DAILY_PLAYS = f"""
WITH {STAR}, {_NEW_PLAYS}
SELECT play_date, count(*) AS plays, count(DISTINCT user_id) AS listeners,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'rewritten' ELSE 'kept' END
        AS action
FROM (
    SELECT play_date, user_id, false AS is_new FROM songplays
    UNION ALL SELECT play_date, user_id, true FROM new_plays
)
GROUP BY play_date"""

UPDATED_COUNTS = f"""
WITH {_NEW_PLAYS}, {SONG_RECORDS},
all_events AS (FROM staging_events UNION ALL FROM unseen),
all_songs AS (
    FROM staging_songs UNION ALL
    FROM delivered_songs AS sent ANTI JOIN staging_songs AS held ON sent IS NOT DISTINCT FROM held
),
earlier AS (
    FROM ({STAR_COUNTS})
    UNION ALL SELECT 'staging_events', count(*) FROM staging_events
    UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
),
{_candidates_sql("all_events", "all_songs")},
rebuilt AS (
    SELECT table_name, candidate_rows - bad_rows AS row_count FROM ({_CANDIDATE_COUNTS})
    UNION ALL SELECT 'staging_events', count(*) FROM all_events
    UNION ALL SELECT 'staging_songs', count(*) FROM all_songs
)
SELECT table_name, rebuilt.row_count - earlier.row_count AS added_rows, rebuilt.row_count
FROM rebuilt JOIN earlier USING (table_name)"""

WIDE_PLAYS = f"""
WITH {STAR}
SELECT start_time, year(start_time)::int AS year, month(start_time)::int AS month, user_id,
    u.first_name, u.last_name, p.level, song_id, song AS title, release_year, artist_id,
    a.name AS artist_name, a.location AS artist_location
FROM songplays AS p
LEFT JOIN ({CURRENT_USERS}) AS u USING (user_id)
LEFT JOIN ({CURRENT_ARTISTS}) AS a USING (artist_id)"""

_STAR_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}', count(*) FILTER (complete),
        count({"*" if table.generated_key else f"DISTINCT {table.key}"}) FILTER (complete),
        count(*) FILTER (NOT complete)
    FROM (SELECT *, {_IS_COMPLETE[table.name]} AS complete FROM {table.name}_candidates)"""
    for table in STAR_TABLES
    if table.name != "time"
)

STREAMED_TOTALS = f"""
WITH {ALL_LOG_RECORDS}, {SONG_RECORDS}, {_candidates_sql("delivered_events", "delivered_songs")}
SELECT 'staging_events' AS table_name, count(*) FILTER (outcome = 'loaded') AS row_count,
    NULL::bigint AS key_count, count(*) FILTER (outcome <> 'loaded') AS set_aside
FROM log_records
UNION ALL
SELECT 'staging_songs', count(*) FILTER (outcome = 'loaded'), NULL,
    count(*) FILTER (outcome <> 'loaded')
FROM song_records
UNION ALL
SELECT 'time', count(DISTINCT ts - ts % 1000), count(DISTINCT ts - ts % 1000), count(*) - count(ts)
FROM delivered_events
UNION ALL {_STAR_TOTALS}"""

_ERASED_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, listed.user_id, count(t.user_id) AS rows_before,
        0::bigint AS rows_after
    FROM listed LEFT JOIN {name} AS t USING (user_id) GROUP BY listed.user_id
    UNION ALL SELECT '{name}', NULL, count(*), count(*)
    FROM {name} ANTI JOIN listed USING (user_id)"""
    for name in ("staging_events", "songplays", "users")
)

ERASURE_COUNTS = f"""
WITH {STAR}, listed AS (SELECT DISTINCT user_id FROM erasure_requests WHERE user_id IS NOT NULL)
{_ERASED_ROWS}
UNION ALL SELECT 'staging_songs', NULL, count(*), count(*) FROM staging_songs
UNION ALL SELECT 'songs', NULL, count(*), count(*) FROM songs
UNION ALL SELECT 'artists', NULL, count(*), count(*) FROM artists
UNION ALL SELECT 'time', NULL, (SELECT count(*) FROM "time"), count(DISTINCT ts - ts % 1000)
FROM staging_events ANTI JOIN listed USING (user_id)"""
