"""Independent DuckDB reference queries that the tests use to verify the data quality checks."""

from __future__ import annotations

from playmart.plans.duckdb_sql import CANDIDATES, STAR
from playmart.schema import ARTISTS, SONGS, STAGING_TABLES, STAR_TABLES, USERS
from playmart.sources.duckdb_sql import EVENT_COLUMNS, SERVER_LOG_RECORDS

REQUIRED_COLUMN_NULLS = f"WITH {CANDIDATES}" + " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS candidate_rows,
    count(*) - count("{name}") AS null_rows
FROM {table.name}_candidates""" for table in STAR_TABLES for name in table.required)

DUPLICATE_KEYS = f"WITH {STAR}" + " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, {table.key}::varchar AS key_value, count(*) AS row_count
FROM {table.name} GROUP BY {table.key} HAVING count(*) > 1"""
    for table in (USERS, SONGS, ARTISTS)
)

ORPHAN_PLAYS = f"WITH {STAR}" + " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, {table.key}::varchar AS key_value, count(*) AS plays
FROM songplays ANTI JOIN {table.name} USING ({table.key}) GROUP BY {table.key}"""
    for table in (USERS, SONGS, ARTISTS)
)

JOIN_FANOUT = f"""
WITH {STAR},
factors AS (
    SELECT user_id, (SELECT count(*) FROM users WHERE user_id = p.user_id)
        * (SELECT count(*) FROM songs WHERE song_id = p.song_id)
        * (SELECT count(*) FROM artists WHERE artist_id = p.artist_id) AS factor
    FROM songplays AS p
)
SELECT user_id, count(*) AS plays, sum(factor)::bigint AS joined_rows,
    count(*) FILTER (factor = 0) AS lost_plays, count(*) FILTER (factor > 1) AS multiplied_plays
FROM factors GROUP BY user_id"""

RECONCILED_PLAYS = """
WITH song_events AS (
    SELECT row_number() OVER () AS event, * FROM staging_events WHERE song || artist IS NOT NULL
)
SELECT epoch_ms(ts - ts % 1000)::date AS event_date, count(DISTINCT event) AS song_events,
    count(*) - count(title) AS unmatched_events, count(title) AS matches,
    count(song_id || artist_id) FILTER (ts IS NOT NULL AND user_id IS NOT NULL) AS stored_plays,
    matches - stored_plays AS rejected_plays, 0::bigint AS unaccounted
FROM song_events LEFT JOIN staging_songs ON title = song AND artist_name = artist GROUP BY 1"""


def _text_stats_sql(name: str, sql_type: str) -> str:
    if sql_type != "string":
        return "NULL::bigint AS empty_count, NULL::int AS max_chars"
    return f"count(*) FILTER ({name} = '') AS empty_count, max(length({name}))::int AS max_chars"


COLUMN_PROFILES = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
    {_text_stats_sql(name, sql_type)}
FROM {table.name}"""
    for table in STAGING_TABLES
    for name, sql_type in table.columns.items()
)

LOG_KEYS = f"""
WITH {SERVER_LOG_RECORDS},
members AS (
    SELECT file_path, unnest(json_keys(object)) AS json_key,
        lower(json_type(unnest(object -> '$.*'))) AS kind
    FROM log_records_objects
)
SELECT json_key,
    CASE WHEN kind = 'varchar' THEN 'string'
         WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
    count(*) AS records, min(file_path) AS first_file,
    EXISTS (FROM log_paths WHERE starts_with(json_path, '$[''' || json_key || ''']')) AS mapped
FROM members GROUP BY 1, 2"""

LATE_ARRIVALS = rf"""
WITH {SERVER_LOG_RECORDS},
arrivals AS (
    SELECT ts,
        try_strptime(regexp_extract(file_path, '(^|/)(\d{{4}}/\d\d/\d\d)/[^/]*$', 2), '%Y/%m/%d')
            ::date AS arrival_date,
        row_number() OVER (PARTITION BY {EVENT_COLUMNS} ORDER BY file_path, line_no) AS copy_no
    FROM log_records WHERE outcome = 'loaded'
)
SELECT arrival_date, (arrival_date - epoch_ms(ts)::date)::int AS days_late, count(*) AS records,
    count(*) FILTER (copy_no > 1) AS repeats
FROM arrivals GROUP BY 1, 2"""

_SONG_EVENTS = (
    "song_events AS (FROM staging_events WHERE song IS NOT NULL AND artist IS NOT NULL)"
)

DAILY_MATCH_RATES = f"""
WITH {_SONG_EVENTS},
counted AS (
    SELECT ts, (SELECT count(*) FROM staging_songs WHERE title = song AND artist_name = artist) AS n
    FROM song_events
)
SELECT epoch_ms(ts)::date AS event_date, count(*) AS events, count(*) FILTER (n = 0) AS unmatched,
    count(*) FILTER (n = 1) AS matched_once, count(*) FILTER (n > 1) AS matched_many,
    sum(n)::bigint AS pairs, avg((n > 0)::int) AS match_rate
FROM counted GROUP BY 1"""

MISSING_SONGS = f"""
WITH {_SONG_EVENTS}
SELECT song, artist, count(*) AS events, count(DISTINCT user_id) AS listeners, max(ts) AS last_ts,
    EXISTS (FROM staging_songs WHERE artist_name = artist) AS artist_known
FROM song_events ANTI JOIN staging_songs ON title = song AND artist_name = artist
GROUP BY song, artist"""

NEAREST_SONG_PER_LISTEN = """
WITH listens AS (
    SELECT row_number() OVER () AS listen, *
    FROM (SELECT DISTINCT * FROM staging_events)
    WHERE page = 'Play' AND ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT ts, user_id, session_id, level, song_id, artist_id,
    count(DISTINCT song_id) OVER (PARTITION BY listen) AS candidates
FROM listens JOIN staging_songs ON title = song AND artist_name = artist
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY listen ORDER BY
    if(isfinite(duration - length), abs(duration - length), NULL) NULLS LAST, song_id, artist_id)"""


def _normalize_text_sql(text: str) -> str:
    return rf"trim(regexp_replace(lower(nfc_normalize({text})), '[ \t\r\n]+', ' ', 'g'), ' ')"


NORMALIZED_MATCHES = f"""
WITH {_SONG_EVENTS},
matches AS (
    SELECT *,
        (SELECT min(song_id) FROM staging_songs
         WHERE title = song AND artist_name = artist
        ) AS same,
        (SELECT min(song_id) FROM staging_songs
         WHERE {_normalize_text_sql("title")} = {_normalize_text_sql("song")} AND {_normalize_text_sql("artist_name")} = {_normalize_text_sql("artist")}
        ) AS alike
    FROM (SELECT song, artist, count(*) AS events FROM song_events GROUP BY ALL)
)
SELECT song, artist, events,
    CASE WHEN same IS NOT NULL THEN 'exact' WHEN alike IS NOT NULL THEN 'normalized' ELSE 'none' END
        AS match_kind,
    coalesce(same, alike) AS song_id
FROM matches"""
