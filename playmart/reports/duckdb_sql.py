"""Independent DuckDB reference queries that provide expected results for the report tests."""

from __future__ import annotations

from playmart.plans.duckdb_sql import LOADED_STAR, NUMBERED_PLAYS, STAR

_LEVEL_COUNTS = "SELECT level, count(*) AS plays FROM songplays GROUP BY ALL"
_NAMED_PLAYS = """songplays AS p
    JOIN artists AS a USING (artist_id)
    JOIN (SELECT song_id, title FROM songs) AS s USING (song_id)"""
_LISTENER_RANKING = f"""
SELECT u.first_name, u.last_name, count(*) AS songs_listened
FROM {_NAMED_PLAYS} JOIN users AS u USING (user_id)
GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10"""
_SONG_RANKING = f"""
SELECT title AS song_title, name AS artist_name, count(*) AS plays FROM {_NAMED_PLAYS}
GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10"""

FIRST_PLAYS = f"{NUMBERED_PLAYS} ORDER BY songplay_id LIMIT 10"
PLAYS_BY_LEVEL = f"WITH {STAR} {_LEVEL_COUNTS}"
TOP_LISTENERS = f"WITH {STAR} {_LISTENER_RANKING}"
TOP_SONGS = f"WITH {STAR} {_SONG_RANKING}"

PLAYS_ON_FIFTH = f"""
WITH {STAR}
SELECT u.first_name || u.last_name AS "user", title AS song, name AS artist, day, month, year
FROM {_NAMED_PLAYS} JOIN users AS u USING (user_id) JOIN "time" USING (start_time)
WHERE day = 5 ORDER BY ALL LIMIT 10"""

NOVEMBER_THURSDAY_PLAYS = f"""
WITH {STAR}
SELECT start_time, user_id, first_name || last_name AS "user", song, artist
FROM songplays WHERE strftime(play_date, '%Y-%m %a') = '2018-11 Thu'"""

ACCEPTANCE_METRICS = f"""
WITH {LOADED_STAR}
SELECT 'counts' AS section,
    list_position(['songplays', 'artists', 'songs', 'users', 'time'], table_name)::int AS place,
    table_name AS label, NULL::varchar AS detail, row_count AS n
FROM steps WHERE step_no > 2
UNION ALL
SELECT 'levels', (row_number() OVER (ORDER BY level NULLS FIRST))::int, level, NULL, plays
FROM ({_LEVEL_COUNTS})
UNION ALL
SELECT 'listeners',
    (row_number() OVER (ORDER BY songs_listened DESC, first_name, last_name))::int, *
FROM ({_LISTENER_RANKING})
UNION ALL
SELECT 'songs', (row_number() OVER (ORDER BY plays DESC, song_title, artist_name))::int, *
FROM ({_SONG_RANKING})"""

PLAYS_BY_WEEKDAY_AND_HOUR = f"""
WITH {STAR}
SELECT weekday, hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplays JOIN "time" USING (start_time) GROUP BY ALL"""

SONGS_BY_YEAR = f"""
WITH {STAR}
SELECT year, count(*) AS song_rows, count(DISTINCT song_id) AS songs,
    count(DISTINCT artist_id) AS artists, avg(duration) AS mean_duration
FROM songs GROUP BY year"""

WEEKLY_CHART = f"""
WITH {STAR},
ranked AS (
    SELECT *,
        (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::int AS place
    FROM (
        SELECT date_trunc('week', play_date)::date AS week_start, song_id, count(*) AS plays,
            count(DISTINCT user_id) AS listeners
        FROM songplays GROUP BY ALL
    )
)
SELECT this.week_start, this.place, this.song_id, this.plays, this.listeners,
    earlier.place AS previous_place
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.song_id = this.song_id AND earlier.week_start = this.week_start - 7
WHERE this.place <= 10"""

TOP_ARTISTS_BY_LOCATION = f"""
WITH {STAR}
SELECT location,
    (row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist_id))::int AS place,
    artist_id, plays, plays / sum(plays) OVER (PARTITION BY location) AS share
FROM (
    SELECT location, artist_id, count(*) AS plays FROM songplays WHERE location <> '' GROUP BY ALL
)
QUALIFY place <= 3"""

PLAYS_CUBE = f"""
WITH {STAR}
SELECT grouping(month_start, weekday, level)::int AS rolled_up, month_start, weekday, level,
    count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (
    SELECT date_trunc('month', play_date)::date AS month_start,
        dayofweek(play_date)::varchar AS weekday, level, user_id
    FROM songplays
)
GROUP BY CUBE (month_start, weekday, level) HAVING count(*) > 0"""

ARTIST_MONTHS = f"""
WITH {STAR},
months AS (
    SELECT month_start, artist_id, count(*) AS plays,
        count(*) FILTER (level = 'paid') AS paid_plays,
        count(DISTINCT user_id) AS listeners,
        count(DISTINCT user_id) FILTER (first_date >= month_start) AS new_listeners
    FROM (
        SELECT *, date_trunc('month', play_date)::date AS month_start,
            min(play_date) OVER (PARTITION BY artist_id, user_id) AS first_date
        FROM songplays
    )
    GROUP BY month_start, artist_id
)
SELECT this.*, this.plays / sum(this.plays) OVER (PARTITION BY this.month_start) AS share,
    coalesce(earlier.plays, 0) AS previous_plays
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.artist_id = this.artist_id
    AND earlier.month_start = this.month_start - INTERVAL 1 MONTH"""

_USER_EVENTS = """user_events AS (
    SELECT *, epoch_ms(ts)::date AS event_date FROM staging_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)"""

MONTHLY_SUBSCRIBERS = f"""
WITH {_USER_EVENTS},
last_levels AS (
    SELECT date_trunc('month', event_date)::date AS month_start, level
    FROM user_events WHERE level IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, month_start ORDER BY ts DESC, level DESC)
)
SELECT month_start, level, count(*) AS subscribers,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
FROM last_levels GROUP BY month_start, level"""

ROLLING_ACTIVE_USERS = f"""
WITH {_USER_EVENTS},
active AS (
    SELECT DISTINCT user_id, event_date, min(event_date) OVER (PARTITION BY user_id) AS first_date
    FROM user_events
)
SELECT activity_date, count(DISTINCT user_id) FILTER (event_date = activity_date) AS active_1d,
    count(DISTINCT user_id) FILTER (event_date > activity_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d,
    count(DISTINCT user_id) FILTER (first_date = activity_date) AS new_users
FROM (SELECT DISTINCT event_date AS activity_date FROM active)
JOIN active ON event_date BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date"""

COHORT_RETENTION = f"""
WITH {_USER_EVENTS},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (
        SELECT user_id, date_trunc('week', epoch_ms(min(registration)))::date AS cohort_week
        FROM staging_events WHERE user_id IS NOT NULL GROUP BY user_id
    )
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::int AS weeks_since,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM cohorts JOIN user_events USING (user_id) WHERE event_date >= cohort_week
GROUP BY cohort_week, weeks_since, cohort_users"""

UPGRADE_FUNNEL = f"""
WITH {_USER_EVENTS},
listened AS (
    SELECT user_id, min(ts) AS listen_ts FROM user_events WHERE page = 'Play' AND level = 'free'
    GROUP BY user_id
),
offered AS (
    SELECT *, (
        SELECT min(ts) FROM user_events
        WHERE user_id = u.user_id AND page = 'UpgradeOffer' AND ts > listen_ts) AS offer_ts
    FROM listened AS u
),
paid AS (
    SELECT *, (
        SELECT min(ts) FROM user_events
        WHERE user_id = u.user_id AND page = 'UpgradeDone' AND ts > offer_ts) AS paid_ts
    FROM offered AS u
)
SELECT date_trunc('week', epoch_ms(listen_ts))::date AS week_start, count(*) AS free_listeners,
    count(offer_ts) AS saw_offer, count(paid_ts) AS upgraded,
    avg(paid_ts - listen_ts) / 3600000 AS mean_hours
FROM paid GROUP BY 1"""

_SESSION_EVENTS = """session_events AS (
    SELECT DISTINCT * FROM staging_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
)"""

SESSION_SUMMARIES = f"""
WITH {_SESSION_EVENTS}
SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
    count(*) FILTER (page = 'Play') AS listens,
    count(DISTINCT (song, artist)) FILTER (page = 'Play' AND song || artist IS NOT NULL) AS songs,
    first(level ORDER BY ts DESC, level DESC) FILTER (level IS NOT NULL) AS last_level
FROM session_events GROUP BY user_id, session_id"""

SKIP_RATES = f"""
WITH {_SESSION_EVENTS},
ended AS (
    SELECT *, min(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts
        RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS end_ts
    FROM session_events
)
SELECT song, artist, count(*) AS listens, count(*) FILTER (end_ts - ts < 500 * length) AS skips,
    skips / listens AS skip_rate
FROM ended
WHERE page = 'Play' AND song || artist IS NOT NULL AND length > 0 AND isfinite(length)
    AND end_ts IS NOT NULL
GROUP BY song, artist"""

DAILY_PEAKS = """
WITH listens AS (
    SELECT ts, ts + floor(length)::bigint * 1000 AS end_ts
    FROM (SELECT DISTINCT * FROM staging_events)
    WHERE page = 'Play' AND ts IS NOT NULL AND length BETWEEN 1 AND 86400
),
loads AS (
    SELECT *, sum(delta) OVER (ORDER BY ts) AS playing
    FROM (SELECT ts, 1 AS delta FROM listens UNION ALL SELECT end_ts, -1 FROM listens)
)
SELECT epoch_ms(ts)::date AS listen_date, count(*) AS listens, max(playing)::bigint AS peak,
    first(ts ORDER BY playing DESC, ts) AS peak_ts
FROM loads WHERE delta = 1 GROUP BY 1"""

CLIENT_HEALTH = r"""
WITH parsed AS (
    SELECT *, regexp_extract(
        user_agent, '^"?([A-Za-z]+)/([0-9.]+) \(([A-Za-z]+); ([A-Za-z]+) [0-9.]+\)',
        ['app', 'version', 'device', 'system']) AS part
    FROM staging_events
),
clients AS (
    SELECT nullif(part.app, '') AS app, nullif(part.version, '') AS app_version,
        nullif(part.device, '') AS device, nullif(part.system, '') AS system_name,
        count(*) AS events, count(*) FILTER (page = 'Play') AS listens,
        count(DISTINCT user_id) AS users, count(*) FILTER (status >= 400) AS errors
    FROM parsed GROUP BY ALL
)
SELECT *, errors / events AS error_rate,
    (sum(errors) OVER () - errors) / nullif(sum(events) OVER () - events, 0) AS others_error_rate
FROM clients"""

ACCOUNT_OVERLAPS = """
WITH stays AS (
    SELECT user_id, location, min(ts) AS since, max(ts) AS until FROM staging_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND location <> ''
    GROUP BY user_id, session_id, location
),
periods AS (
    SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) - ts AS ms
    FROM (SELECT user_id, since AS ts FROM stays UNION SELECT user_id, until FROM stays)
),
loads AS (
    SELECT user_id, ts, ms, count(DISTINCT location) AS locations,
        count(DISTINCT location) FILTER (since <= ts AND ts < until) AS running
    FROM periods JOIN stays USING (user_id) GROUP BY ALL
)
SELECT user_id, locations, coalesce(sum(ms) FILTER (running >= 1), 0)::bigint AS active_ms,
    coalesce(sum(ms) FILTER (running >= 2), 0)::bigint AS overlap_ms,
    max(running) AS peak_locations, min(ts) FILTER (running >= 2) AS first_overlap_ts
FROM loads WHERE locations >= 2 GROUP BY user_id, locations"""

LISTENER_RECAPS = """
WITH heard AS (
    SELECT DISTINCT *, epoch_ms(ts)::date AS day FROM staging_events
    WHERE page = 'Play' AND user_id IS NOT NULL AND ts IS NOT NULL AND song || artist IS NOT NULL
),
totals AS (
    SELECT user_id, count(*) AS listens,
        sum(if(length BETWEEN 1 AND 86400, floor(length), 0))::bigint AS seconds
    FROM heard GROUP BY user_id
),
fans AS (
    SELECT user_id, artist, count(*) AS n,
        rank() OVER (PARTITION BY artist ORDER BY count(*) DESC) AS place
    FROM heard GROUP BY user_id, artist
),
favourites AS (
    SELECT user_id, list(artist ORDER BY n DESC, artist)[:5] AS top_artists,
        first(place ORDER BY n DESC, artist) AS fan_place
    FROM fans GROUP BY user_id
),
best_songs AS (
    SELECT user_id, song AS top_song, artist AS top_song_artist FROM heard GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, song, artist) = 1
),
runs AS (
    SELECT user_id, day, day - (dense_rank() OVER (PARTITION BY user_id ORDER BY day))::int AS run
    FROM heard
),
streaks AS (
    SELECT user_id, max(n)::int AS longest_streak
    FROM (SELECT user_id, count(DISTINCT day) AS n FROM runs GROUP BY user_id, run) GROUP BY user_id
)
SELECT user_id, listens, seconds, top_artists, top_song, top_song_artist, longest_streak, fan_place,
    (rank() OVER (ORDER BY listens) - 1) / count(*) OVER () AS ahead_of
FROM totals JOIN favourites USING (user_id) JOIN best_songs USING (user_id)
    JOIN streaks USING (user_id)"""
