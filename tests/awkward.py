"""Generator for a small dataset that is dense with edge cases.

All names and the deliberately malformed JSON here are synthetic test data. Values come from tiny
sets, so that ties, duplicates, nulls and boundary values frequently occur together.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

from tests.support import epoch_ms, log_key, write_data_folder

_TITLES = [
    "Dawn",
    "dawn",
    "Dawn ",
    "Dwan",
    "Dusk",
    "Café",
    "Café",
    "",
    "🎵",
    'A "b",\\c',
]
_NAMES = [
    "Alder",
    "ALDER",
    " Alder",
    "Birch",
    "Birch  Trio",
    "Birch Trio",
    "Ясень",
    "",
    "￮",
]
_TIMESTAMPS = [
    "1969-12-20T23:59:59.500",
    "2018-11-01",
    "2018-11-04T23:45",
    "2018-11-05",
    "2018-11-08T23:59:59",
    "2018-11-12T06:00",
    "2018-11-30T23:30",
    "2018-12-03",
    "2018-12-31T23:59:59",
    "2019-01-05T12:00",
    "2019-01-20",
    "2019-03-05",
]
_OFFSETS_MS = [
    -1,
    0,
    0,
    1,
    999,
    1_000,
    100_000,
    200_000,
    1_800_000,
    1_800_001,
    3_600_000,
]
_PAGES = ["Play"] * 7 + [
    "Like",
    "Advert",
    "Advert",
    "UpgradeOffer",
    "UpgradeDone",
    "play",
]
_LENGTHS = [
    200.0,
    200.0,
    200.9,
    190.0,
    1.0,
    0.5,
    0.0,
    -1.0,
    86_400.0,
    math.nan,
    math.inf,
]
_MALFORMED_RECORDS = [
    '{"ts": 1541030400000',
    '{"ts": 1}{"ts": 2}',
    '{"ts": 1},{"ts": 2}',
    '[{"ts": 1}]',
    "upload interrupted",
    "null",
    '{"userId": "abc", "ts": 1.5}',
    '{"sessionItem": 2147483648, "year": 2147483648}',
    '{"length": {"min": 3}, "status": true, "duration": "long"}',
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int, null_share: float):
        self.random = random.Random(seed)
        self.null_share = null_share

    def pick(self, values):
        return (
            None
            if self.random.random() < self.null_share
            else self.random.choice(values)
        )

    def event(self) -> dict:
        base_ts = epoch_ms(self.random.choice(_TIMESTAMPS))
        return {
            "artist": self.pick(_NAMES + ["Alder"] * 4 + ["Unknown"]),
            "auth": self.pick(["in"]),
            "first_name": self.pick(["Ana", "Ana", "Bo", ""]),
            "gender": self.pick(["F", "F", "M"]),
            "session_item": self.pick([0, 1]),
            "last_name": self.pick(["Lee", "Lee", "𝒦im", "￮"]),
            "length": self.pick(_LENGTHS),
            "level": self.pick(["free", "free", "paid", "paid", "Paid", ""]),
            "location": self.pick(["Oslo", "Lima", "oslo", ""]),
            "method": self.pick(["PUT"]),
            "page": self.pick(_PAGES),
            "registration": self.pick([None] * 6 + [base_ts]),
            "session_id": self.pick([1, 2, 2**40]),
            "song": self.pick(_TITLES + ["Dawn"] * 3 + ["Noon"]),
            "status": self.pick([200, 399, 400, 503]),
            "ts": self.pick([base_ts + offset for offset in _OFFSETS_MS]),
            "user_agent": self.pick(["agent/1", '"agent/2"']),
            "user_id": self.pick([1] * 12 + [-3, 2**40, *range(10, 30)]),
        }

    def song(self, extra: int = 0) -> dict:
        return {
            "num_songs": 1,
            "artist_id": self.pick([f"AR{number}" for number in range(14 + extra)]),
            "artist_latitude": self.pick([None, 59.5, 0.0, -0.0, math.nan]),
            "artist_longitude": self.pick([None, 10.5]),
            "artist_location": self.pick([None, "", "Oslo"]),
            "artist_name": self.pick(_NAMES + ["Alder"]),
            "song_id": self.pick([f"SO{number}" for number in range(40 + extra)]),
            "title": self.pick(_TITLES + ["Noon"] * extra),
            "duration": self.pick([180.0, 200.0, 220.0, math.nan]),
            "year": self.pick([0, 1999, 2001]),
        }

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        self.random.shuffle(rows)
        return rows

    def spell(self, record: dict, key_fn=str, indent: int | None = None) -> str:
        """Serialize the record as JSON, choosing randomly among equivalent representations."""
        fields = [("unknown", {"ts": [1, None]})] if self.random.random() < 0.2 else []
        for name, value in record.items():
            if isinstance(value, float) and not math.isfinite(value):
                value = ""
            elif isinstance(value, (int, float)):
                value = self.random.choice([value, str(value), float(value)])
            if value is not None or self.random.random() < 0.5:
                fields.append((key_fn(name), value))
        self.random.shuffle(fields)
        return json.dumps(
            dict(fields), ensure_ascii=self.random.random() < 0.5, indent=indent
        )

    def lines(self, texts: list[str], files: list[str]) -> list[tuple]:
        self.random.shuffle(texts)
        return [
            (files[i % len(files)], i // len(files) + 1, text)
            for i, text in enumerate(texts)
        ]


def write_edge_case_dataset(
    folder: Path, seed: int = 0, damaged_delivery: bool = True
) -> str:
    """Write all six tables. Without ``damaged_delivery`` the log and song files load cleanly."""
    staging_gen = _EdgeCaseGenerator(seed, null_share=0.08)
    delivery_gen = _EdgeCaseGenerator(
        seed + 1, null_share=0.08 if damaged_delivery else 0
    )
    events = staging_gen.with_repeats([staging_gen.event() for _ in range(900)])
    events += [
        {**staging_gen.event(), "user_id": 99, "gender": None} for _ in range(20)
    ]
    catalog = staging_gen.with_repeats([staging_gen.song() for _ in range(70)])

    replayed_events = [
        event
        for event in events[:150]
        if damaged_delivery or None not in event.values()
    ]
    delivered_events = delivery_gen.with_repeats(
        [delivery_gen.event() for _ in range(150)] + replayed_events
    )
    delivered_events += [
        {**delivery_gen.event(), "ts": epoch_ms("2019-02-02") + i * 700}
        for i in range(20)
    ]
    delivered_events += [{**delivery_gen.event(), "user_id": 500}]
    malformed_records = _MALFORMED_RECORDS if damaged_delivery else []
    log_lines = (
        [delivery_gen.spell(event, log_key) for event in delivered_events]
        + ["", " \t"]
        + malformed_records
    )
    retry_lines = (
        [staging_gen.spell(staging_gen.event(), log_key) for _ in range(60)]
        + _MALFORMED_RECORDS
        + ["", "{}"]
    )
    songs = delivery_gen.with_repeats([delivery_gen.song(extra=3) for _ in range(40)])
    song_payloads = [
        delivery_gen.spell(song, indent=delivery_gen.random.choice([None, 2]))
        for song in songs
    ]

    days = ["2019/02/01", "2019/02/02", "2019/02/30", "2018/11/01", "latest"]
    return write_data_folder(
        folder,
        staging_events=events,
        staging_songs=catalog,
        erasure_requests=enumerate([1, 1, 99, None, 500]),
        log_lines=delivery_gen.lines(
            log_lines, [f"activity/{day}/node.json" for day in days]
        ),
        retry_lines=[
            *staging_gen.lines(
                retry_lines, [f"retry/2019/02/01/{number}.json" for number in range(16)]
            ),
            ("retry/2019/02/01/blank.json", 1, " "),
        ],
        song_files=[
            (f"catalog/A/B/{i}.json", text)
            for i, text in enumerate([*song_payloads, "\n", *malformed_records])
        ],
    )
