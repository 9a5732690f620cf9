"""Definitions of the two staging tables, five star schema tables, and tables for invalid rows."""

from __future__ import annotations

from playmart.warehouse.table import Table

STAGING_EVENTS = Table(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "first_name": "string",
        "gender": "string",
        "session_item": "int",
        "last_name": "string",
        "length": "double",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "bigint",
        "session_id": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "user_agent": "string",
        "user_id": "bigint",
    },
    keeps_arrival_order=True,
)

STAGING_SONGS = Table(
    "staging_songs",
    {
        "num_songs": "int",
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_longitude": "double",
        "artist_location": "string",
        "artist_name": "string",
        "song_id": "string",
        "title": "string",
        "duration": "double",
        "year": "int",
    },
    keeps_arrival_order=True,
)

SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    required=("songplay_id", "start_time", "user_id", "song_id", "artist_id"),
    key="songplay_id",
    generated_key=True,
    distributed_by="start_time",
    sorted_by="start_time",
)

USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    required=("user_id", "first_name", "last_name", "gender"),
    key="user_id",
    sorted_by="user_id",
    replicated=True,
)

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    required=("song_id", "title", "artist_id", "year"),
    key="song_id",
    sorted_by="year",
    replicated=True,
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    required=("artist_id", "name"),
    key="artist_id",
    replicated=True,
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "string",
    },
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    key="start_time",
    distributed_by="start_time",
    sorted_by="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES

# Lineage for line-by-line loads: the source file and line number of each event.
TRACED_EVENTS = Table(
    "traced_events",
    {"file_path": "string", "line_no": "bigint", "ts": "bigint", "user_id": "bigint"},
    keeps_arrival_order=True,
)

# Raw records that failed parsing or casting, stored unchanged with the failure reason.
QUARANTINE = Table(
    "quarantine",
    {
        "file_path": "string",
        "line_no": "bigint",
        "text": "string",
        "outcome": "string",
        "bad_column": "string",
    },
)

# A stream that ingests both record types quarantines song files separately from log lines.
SONG_QUARANTINE = Table("song_quarantine", QUARANTINE.columns)

# Rows rejected from a star schema table for missing a required value, serialized as JSON.
REJECTS = Table(
    "rejects",
    {"table_name": "string", "missing_columns": "array<string>", "record": "string"},
)

# The page value that identifies a song play event.
PLAY_PAGE = "Play"

# session_id is not unique across users, so sessions need a composite key.
SESSION_KEY = ("user_id", "session_id")
