"""A small synthetic dataset with many ties, boundary values, nulls, duplicates and deliberately malformed strings.

The fetch times span the end of daylight saving time in New York and the play history spans its start, so code that
depends on the session time zone produces different results in that zone.
"""

import json
import random
from datetime import date, datetime, timezone

from tests.builders import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    make_artist_credit,
    item,
    to_local_time,
)

FIRST_FETCH = datetime(2024, 11, 3, 6, tzinfo=timezone.utc)
LISTENERS = [1, 1, 1, 2, 3, 4, -5, 2**40]
NAMES = [
    "Ava",
    "ava",
    "Ava ",
    "",
    "B\u00f6",
    "Bo\u0308",
    '"quoted"\nline',
    "\U0001f3b5",
    "\uff21",
]
LONG_NAME = "long " * 8000
BAD_IDS = [None, "x" * 23]
BAD_TIMES = [
    None,
    "",
    "unknown",
    "2024-11-03T05:00:00",
    "2024-13-41T25:00:00Z",
    "2024-11-03T05:00:00Z\n",
]
DATES = ["2019-05-17", "1999", "2005-03", "0001", "1582-10-10", "9999-12-31"]
BAD_DATES = [
    None,
    "",
    "0000",
    "1999-13",
    "2023-02-29",
    "17/05/2019",
    "1999\n",
    " 1999",
    "1999-5",
]
BAD_BODIES = [
    None,
    "",
    " \t\r\n",
    "<html>no answer</html>",
    "[]",
    '[{"items": []}]',
    "null",
    '{"items": [',
    '{"items": []} trailing',
    '{"items": []}{"items": []}',
    '{"items": []}, 1',
    '{"items": []}]',
    "{'items': []}",
    '{"Items": []}',
    '{"items": null, "error": null}',
    '{"items": "[]"}',
    '{"items": {}, "error": false}',
    '{"error": {"status": 429}}',
    '\n {"error": "ignored", "items": []}\r\n',
    '{"items": [1, "x", null, [], {"track": 7}, {"played_at": 5, "track": {"Id": 1.5, "a.b": [], "\\u00e9": {}}}]}',
]


def ids(prefix: str, count: int) -> list[str]:
    """Generate IDs, including some that differ only by case or a trailing space."""
    return [f"{prefix}{i}" for i in range(count)] + [
        f"{prefix.upper()}0",
        f"{prefix}0 ",
        prefix * 22,
        "",
    ]


TRACKS = ids("t", 60)
ALBUMS = ids("b", 24)
ARTISTS = ids("a", 20)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    gen = RandomDataGenerator(seed)
    recent_plays = {
        (listener, gen.time_near(fetched_at))
        for listener, fetched_at in gen.fetches(150)
        for _ in range(6)
    }
    burst_plays = {
        (listener, FIRST_FETCH + i * MINUTE)
        for listener in (49, 50, 51, 62, 130)
        for i in range(listener)
    }
    plays = sorted(recent_plays | burst_plays)
    responses = [
        (listener, fetched_at, gen.body(fetched_at))
        for listener, fetched_at in gen.fetches(90)
    ]
    responses += [(50 + i, FIRST_FETCH, body) for i, body in enumerate(BAD_BODIES)]
    return {
        "play_pages": gen.redelivered(
            [(listener, time, gen.items(time)) for listener, time in gen.fetches(150)]
        ),
        "raw_responses": gen.redelivered(responses),
        "play_log": gen.redelivered(gen.numbered(gen.deliveries(plays))),
        "staged_plays": gen.numbered(gen.staged_plays()),
        "staged_albums": gen.numbered([gen.staged_album() for _ in range(70)]),
        "staged_artists": gen.numbered(
            [gen.artist(gen.mostly(gen.choice(ARTISTS), BAD_IDS)) for _ in range(70)]
        ),
        "stored_plays": gen.stored_plays(plays),
        "stored_albums": [gen.stored_album(album_id) for album_id in ALBUMS[::2]],
        "stored_artists": [gen.artist(artist_id) for artist_id in ARTISTS[::2]],
    }


class RandomDataGenerator(random.Random):
    """Generates random fields and rows. ``edge_case_rate`` is the probability of an invalid or unusual value."""

    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def some_id(self, choices: list[str], edge_case_rate: float) -> str | None:
        return self.mostly(
            choices[int(len(choices) * self.random() ** 3)], BAD_IDS, edge_case_rate
        )

    def some_name(self, edge_case_rate: float) -> str | None:
        return self.mostly(self.choice(NAMES), [None], edge_case_rate)

    def time_near(self, fetched_at: datetime) -> datetime:
        half_hours_before = self.mostly(self.randrange(-2, 60), [48])
        return (
            fetched_at
            - half_hours_before * 30 * MINUTE
            + self.choice([0, 0, -1, 1]) * MICROSECOND
        )

    def fetches(self, count: int) -> list[tuple[int, datetime]]:
        hours = [*range(0, 30, 3), 51, 54, 90]
        times = [
            FIRST_FETCH + hour * HOUR + offset * MICROSECOND
            for hour in hours
            for offset in (0, -1)
        ]
        return sorted(
            {(self.choice(LISTENERS), self.choice(times)) for _ in range(count)}
        )

    def redelivered(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        return [
            (row_id, *row)
            for row_id, row in zip(self.sample(range(-99, 9999), len(rows)), rows)
        ]

    def item(self, played_at: datetime, edge_case_rate: float) -> dict | None:
        tz = timezone(self.choice([0, 0, -420, 330]) * MINUTE)
        primary = make_artist_credit(
            self.some_id(ARTISTS, edge_case_rate), self.some_name(edge_case_rate)
        )
        guests = [
            make_artist_credit(f"guest{self.randrange(40)}", self.some_name(0.2))
            for _ in range(self.randrange(1, 4))
        ]
        credits = self.mostly(
            [primary],
            [[primary, None, make_artist_credit(None, "?"), *guests, primary], guests],
            0.04,
        )
        play_item = item(
            self.mostly(
                played_at.astimezone(tz).isoformat().replace("+00:00", "Z"),
                BAD_TIMES,
                edge_case_rate,
            ),
            self.some_id(TRACKS, edge_case_rate),
            self.some_name(edge_case_rate),
            self.mostly(
                self.randrange(100), [None, 32767, 32768, -32769], edge_case_rate
            ),
            self.some_id(ALBUMS, edge_case_rate),
            self.mostly(
                "Mornings", [None, "mornings", "Mornings (Deluxe)"], 15 * edge_case_rate
            ),
            self.mostly(
                self.mostly("2019-05-17", DATES), BAD_DATES, 3 * edge_case_rate
            ),
            self.mostly(12, [None, 40000], 3 * edge_case_rate),
            self.mostly(
                credits,
                [None, [], [None], [{**primary, "external_urls": {"app": "x"}}]],
                edge_case_rate,
            ),
            self.some_name(3 * edge_case_rate),
        )
        return self.mostly(
            play_item, [None, {**play_item, "track": None}], edge_case_rate
        )

    def items(self, fetched_at: datetime) -> list | None:
        if self.random() < 0.15:
            return [
                self.item(fetched_at - i * MINUTE, 0)
                for i in range(self.choice([49, 50, 51]))
            ]
        return self.mostly(
            [
                self.item(self.time_near(fetched_at), 0.01)
                for _ in range(self.randrange(9))
            ],
            [None],
        )

    def body(self, fetched_at: datetime) -> str:
        payload = json.dumps(
            {"next": None, "items": self.items(fetched_at)},
            indent=self.choice([None, 1]),
        )
        return payload.replace(
            '"total_tracks": 12',
            '"total_tracks": ' + self.mostly("12", ["true", "12.5", '"12"']),
        )

    def deliveries(self, plays: list[tuple[int, datetime]]) -> list[tuple]:
        rows = [(2, FIRST_FETCH + 400 * DAY, FIRST_FETCH - 3 * DAY, "t0", "a0")]
        for listener, played_at in plays:
            for _ in range(self.choice([1, 2, 3])):
                received_at = played_at + self.mostly(
                    0 * DAY, [9 * HOUR, DAY, DAY + MICROSECOND, -3 * DAY], 0.5
                )
                track_and_artist_ids = self.some_id(TRACKS, 0.2), self.some_id(
                    ARTISTS, 0.1
                )
                rows.append(
                    (
                        listener,
                        self.mostly(played_at, [None], 0.02),
                        received_at,
                        *track_and_artist_ids,
                    )
                )
        return rows

    def play_fields(self, edge_case_rate: float) -> tuple:
        popularity = self.mostly(self.randrange(4), [None, -7], edge_case_rate)
        return (
            self.some_name(edge_case_rate),
            popularity,
            *(
                self.some_id(choices, edge_case_rate)
                for choices in (TRACKS, ALBUMS, ARTISTS)
            ),
        )

    def staged_plays(self) -> list[tuple]:
        batches = self.fetches(40) + [
            (100 + i // 2, FIRST_FETCH + i % 2 * HOUR) for i in range(60)
        ]
        rows = [
            (
                listener,
                time,
                self.mostly(to_local_time(self.time_near(time)), [None], 0.03),
                *self.play_fields(0.01),
            )
            for listener, time in batches
            for _ in range(self.randrange(1, 4))
        ]
        local_fetch_time = to_local_time(FIRST_FETCH)
        return [
            *rows,
            *self.sample(rows, 3),
            *(
                (99, FIRST_FETCH, local_fetch_time - i * MINUTE, *self.play_fields(0))
                for i in range(50)
            ),
            (99, FIRST_FETCH + HOUR, local_fetch_time, LONG_NAME, 1, "t", "b", "a"),
            (98, FIRST_FETCH, local_fetch_time, "Dawn", 2**40, "t", "b", "a"),
        ]

    def stored_plays(self, recent_plays: list[tuple[int, datetime]]) -> list[tuple]:
        loaded_plays = [
            play
            for play in recent_plays
            if play[1] < FIRST_FETCH + DAY and self.random() < 0.4
        ]
        keys = {
            (listener, to_local_time(played_at)) for listener, played_at in loaded_plays
        }
        for day in [
            "2023-12-31",
            "2024-01-01",
            "2024-01-08",
            "2024-03-09",
            "2024-03-10",
        ]:
            for listener in self.sample(range(1, 12), 7):
                time = datetime.fromisoformat(day) + self.choice([0, 1, 22]) * HOUR
                for _ in range(self.randrange(1, 60)):
                    time += self.choice(
                        [
                            3 * MINUTE,
                            3 * MINUTE,
                            30 * MINUTE - MICROSECOND,
                            30 * MINUTE,
                            MICROSECOND,
                        ]
                    )
                    keys.add((listener, time))
        rows, fields = [], self.play_fields(0)
        for listener, time in sorted(keys):
            fields = self.mostly(self.play_fields(0.05), [fields], 0.3)
            rows.append(
                (
                    listener,
                    time,
                    *fields,
                    self.mostly(time + self.randrange(-2, 90) * HOUR, [None], 0.02),
                )
            )
        return self.sample(rows, len(rows))

    def staged_album(self) -> tuple:
        return (
            self.mostly(self.choice(ALBUMS), BAD_IDS),
            self.mostly("Mornings", [None, LONG_NAME, *NAMES], 0.3),
            self.mostly(self.mostly("2024", DATES, 0.3), BAD_DATES, 0.2),
            self.mostly(3, [None, 2**40]),
        )

    def stored_album(self, album_id: str) -> tuple:
        edge_case_dates = [
            None,
            date.min,
            date(2023, 12, 30),
            date(2023, 12, 31),
            date(2024, 1, 14),
            date(2030, 1, 1),
        ]
        release_date = self.mostly(date(2024, 1, 1), edge_case_dates, 0.5)
        return (
            album_id,
            self.mostly("Mornings", [None], 0.2),
            release_date,
            self.mostly(3, [None, 0], 0.2),
        )

    def artist(self, artist_id: str | None) -> tuple:
        return (
            artist_id,
            self.choice([None, LONG_NAME, *NAMES]),
            self.mostly("url", [None]),
        )
