"""Brute-force DuckDB versions of the discovery queries, used as test references on small data."""

from __future__ import annotations

from playmart.plans.duckdb_sql import STAR

NEXT_SONGS = """
WITH steps AS (
    SELECT song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist
    FROM (
        SELECT DISTINCT user_id, session_id, ts, song, artist
        FROM staging_events WHERE page = 'Play'
    )
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, session_id ORDER BY ts, song, artist)
),
counted AS (
    SELECT *, count(*) AS transitions FROM steps
    WHERE song <> next_song OR artist <> next_artist GROUP BY ALL
)
SELECT song, artist,
    (row_number() OVER (w ORDER BY transitions DESC, next_song, next_artist))::int AS place,
    next_song, next_artist, transitions, transitions / sum(transitions) OVER w AS probability
FROM counted WINDOW w AS (PARTITION BY song, artist) QUALIFY place <= 3"""

SIMILAR_ARTISTS = f"""
WITH {STAR},
heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM (SELECT DISTINCT artist_id, user_id, session_id FROM songplays)
    WHERE session_id IS NOT NULL
),
pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id, count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard AS a JOIN heard AS b USING (user_id, session_id) WHERE a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions HAVING count(*) >= 2
)
SELECT artist_id,
    (row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, other_artist_id))::int
        AS place,
    other_artist_id, shared_sessions, similarity
FROM pairs QUALIFY place <= 5"""

SIMILAR_LISTENERS = """
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS songs
    FROM (SELECT DISTINCT user_id, song, artist FROM staging_events WHERE page = 'Play')
    WHERE COLUMNS(*) IS NOT NULL QUALIFY songs >= 8
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_songs,
    count(*) / (a.songs + b.songs - count(*)) AS similarity
FROM heard AS a JOIN heard AS b USING (song, artist) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.songs, b.songs HAVING similarity >= 0.5"""

IDENTITY_GROUPS = """
WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(trim(lower(artist_name), ' '), '') AS name
    FROM staging_songs WHERE artist_id IS NOT NULL
),
reach (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT reach.artist_id, b.artist_id
    FROM reach JOIN credits AS a ON a.artist_id = reached JOIN credits AS b USING (name)
)
SELECT artist_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY artist_id"""

_RANK_ITERATIONS = "".join(f""",
scores_{i + 1} AS MATERIALIZED (
    SELECT artist_id, (0.15 + 0.85 * (
            SELECT coalesce(sum(score), 0) FROM scores_{i} ANTI JOIN flows USING (artist_id)
        )) / (SELECT count(*) FROM scores_0) + 0.85 * coalesce(received, 0) AS score
    FROM scores_0 LEFT JOIN (
        SELECT next_id AS artist_id, sum(score * part) AS received
        FROM scores_{i} JOIN flows USING (artist_id) GROUP BY next_id
    ) USING (artist_id)
)""" for i in range(20))

FLOW_SCORES = f"""
WITH {STAR},
steps AS (
    SELECT artist_id,
        lead(artist_id) OVER (PARTITION BY user_id, session_id ORDER BY ts, artist_id) AS next_id
    FROM (SELECT DISTINCT user_id, session_id, ts, artist_id FROM songplays)
    WHERE session_id IS NOT NULL
),
flows AS MATERIALIZED (
    SELECT artist_id, next_id, count(*) / sum(count(*)) OVER (PARTITION BY artist_id) AS part
    FROM steps WHERE artist_id <> next_id GROUP BY artist_id, next_id
),
scores_0 AS MATERIALIZED (
    SELECT artist_id, 1 / count(*) OVER () AS score FROM steps GROUP BY artist_id
){_RANK_ITERATIONS}
FROM scores_20"""
