"""Synthetic dataset of six events and five song records, small enough to verify results by hand."""

from __future__ import annotations

import json
from pathlib import Path

from tests.support import LOG_MAPPING, log_key

_SONG_FIELDS = (
    "song_id title artist_id artist_name artist_location artist_latitude artist_longitude year "
    "duration"
).split()
SONGS = [
    {"num_songs": 1, **dict(zip(_SONG_FIELDS, row))}
    for row in [
        ("SO1", "Dawn", "AR1", "Alder", "Oslo", 59.5, 10.5, 2001, 200.5),
        ("SO2", "Dusk", "AR1", "Alder", None, None, None, 0, 180.0),
        ("SO3", "Dawn", "AR2", "Birch", "Lima", -12.0, -77.0, 1999, 95.25),
        ("SO3", "Dawn", "AR2", "Birch", "Lima", -12.0, -77.0, 1999, 95.25),
        (None, "Hum", None, "Cedar", None, None, None, 0, 60.0),
    ]
]

_EVENT_FIELDS = (
    "ts user_id first_name last_name gender level song artist session_id".split()
)
EVENTS = [
    {"location": "Oslo", "user_agent": "agent/1", **dict(zip(_EVENT_FIELDS, row))}
    for row in [
        (1541376000123, 1, "Ana", "Lee", "F", "paid", "Dawn", "Alder", 11),
        (1541376000999, 2, "Bo", "Kim", "M", "paid", "Dawn", "Birch", 20),
        (1541030400000, 1, "Ana", "Lee", "F", "free", "Dusk", "Alder", 10),
        (1541289600000, None, None, None, None, "free", None, None, 90),
        (1546214400000, 2, "Bo", "Kim", "M", "paid", "dawn", "Alder", 21),
        (1541030460000, 3, "Ana", "Lee", "F", "free", "Dawn", "Alder", 30),
    ]
]

ROW_COUNTS = {
    "staging_events": 6,
    "staging_songs": 5,
    "songplays": 5,
    "users": 4,
    "songs": 3,
    "artists": 3,
    "time": 5,
}


def write_json_folders(root: Path, events=EVENTS, songs=SONGS) -> tuple[str, str, str]:
    """Write raw JSON to nested folders; return the log folder, mapping file and song folder paths."""
    files = {"mapping.json": json.dumps({"jsonpaths": LOG_MAPPING}, indent=4)}
    lines = [
        json.dumps({log_key(field): event[field] for field in event})
        for event in events
    ]
    files["logs/2018/11/a.json"] = "\n".join(lines[:2]) + "\n\n"
    files["logs/2018/12/01/b.json"] = "\r\n".join(lines[2:])
    for index, song in enumerate(songs):
        files[f"songs/A/{index % 2}/{index}.json"] = json.dumps(song, indent=2)
    for relative_path, text in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_text(text, encoding="utf-8")
    return str(root / "logs"), str(root / "mapping.json"), str(root / "songs")
