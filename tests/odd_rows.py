"""Edge-case source tables. All names, IDs and malformed timestamps are synthetic.

Values are sampled from small pools so that nulls, ties, duplicate keys and orphaned foreign keys occur
in many combinations. Sampling is skewed toward the first value of each pool to create a hot key.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAN, INFINITY = float("nan"), float("inf")
NAMES = [
    "Ann Ode",
    "ann ode",
    "Ann Ode ",
    "",
    "Zoë Lu",
    "Zoë Lu",
    "(Overall)",
    "～",
    "\U0001f3ac",
    "Bo",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2023-02-30 10:15:00",
    "2023-01-05 24:00:00",
    "2023-01-05 23:59:60",
    "0000-01-01 00:00:00",
    "2023-01-05",
    "2023-01-05T10:00:00",
    "2023-1-5 1:00:00",
    " 2023-01-05 10:00:00",
    "2023-01-05 10:00:00\n",
    "2023-01-05 10:00:00.",
    "2023-01-05 10:00:00.1234567",
    "2023-01-05 10:00:00+01:00",
    "٢023-01-05 10:00:00",
]


class _RandomRowGenerator(random.Random):
    def pick(self, pool):
        """Return None with probability 1/12, the first value with probability 1/3, otherwise a uniform sample."""
        draw = self.random()
        return None if draw < 1 / 12 else pool[0] if draw > 2 / 3 else self.choice(pool)

    def rows(self, count, *pools):
        """Generate ``count`` rows with one value from each pool, plus 10% exact duplicates."""
        rows = [tuple(map(self.pick, pools)) for _ in range(count)]
        return rows + self.choices(rows, k=count // 10)


def _generate_actor_films(rng):
    actor_ids = [f"a{i}" for i in range(30)] + ["", "A1"]
    years = [2022, *range(2010, 2024)]
    ratings = [
        8.0,
        7.0,
        6.0,
        8.01,
        8.004,
        7.01,
        6.01,
        5.9,
        9.9,
        0.0,
        -3.335,
        NAN,
        INFINITY,
        -INFINITY,
    ]
    film_ids = [f"f{i}" for i in range(150)]
    load_dates = [
        date(2020, 5, 5),
        date(2021, 12, 31),
        date(2022, 1, 1),
        date(2023, 7, 7),
    ]
    rows = rng.rows(
        260,
        actor_ids,
        NAMES,
        years,
        film_ids,
        NAMES,
        [5, 0, -1, 2**31 - 1],
        ratings,
        load_dates,
    )
    return rows + [
        (None, "Nobody", 2025, "f0", None, 1, 9.0, None),
        ("loner", None, 2015, None, None, None, None, None),
        ("undated", "Bo", None, "solo", None, 1, 9.0, None),
        ("newcomer", "Bo", 2022, "f1", "", 1, 8.005, date(2022, 2, 2)),
        ("latecomer", "Bo", 2012, "f2", "", 1, 7.005, date(2023, 2, 2)),
    ]


def _generate_web_events(rng):
    user_ids = [
        Decimal(10**20 - 1),
        Decimal(10**20 - 2),
        Decimal(-7),
        *map(Decimal, range(25)),
    ]
    days = [
        date(2023, 1, 10) + timedelta(offset)
        for offset in (0, -70, -33, -32, -31, -9, -3, -2, -1, 1, 2, 5, 9, 10, 12)
    ]
    times = [
        "00:00:00",
        "23:59:59.999999",
        "00:30:00.0",
        "01:00:00.000001",
        "00:30:00",
        "12:00:00.5",
        "23:45:00",
    ]
    rows = []
    for user_id, device_id, host, day, time, url, delay_days in rng.rows(
        500,
        user_ids,
        [2**62, *range(40)],
        NAMES,
        days,
        times,
        ["/", "", "/a"],
        [0, 0, 1, 40, -1],
    ):
        event_time = f"{day} {time}" if day and time else rng.choice(INVALID_TIMESTAMPS)
        received_at = (
            None
            if delay_days is None
            else datetime.combine(day or days[0], datetime.min.time())
            + timedelta(delay_days)
        )
        rows.append((user_id, device_id, host, event_time, url, received_at))
    return rows + [(None, None, None, "2023-01-24 08:00:00", None, None)]


def _players(rng):
    scoring_classes = ["good", "star", "Star", "good ", ""]
    seasons = [[], [{"season": 2020, "gp": None, "pts": 1.5}, None]]
    return [
        (
            name,
            "6-1",
            None,
            "",
            "2001",
            "1",
            "2",
            *map(rng.pick, (seasons, scoring_classes, [True, False])),
            year,
        )
        for name in [*NAMES, *"CDEFGHIJKL"]
        for year in range(rng.randrange(2014, 2023), 2024)
        if rng.random() < 0.8
    ]


def generate_edge_case_tables(seed=7):
    rng = _RandomRowGenerator(seed)
    game_ids = [2**40, *range(150)]
    team_ids = [2**33, 1, 2]
    player_ids = [2**35, *range(8)]
    game_dates = [date(2020, 1, 31) + timedelta(offset) for offset in range(0, 400, 17)]
    new_year = datetime(2020, 1, 1)
    load_times = [
        new_year - timedelta(200),
        new_year - timedelta(microseconds=1),
        new_year,
        new_year + timedelta(366),
    ]
    return {
        "actor_films": _generate_actor_films(rng),
        "web_events": _generate_web_events(rng),
        "devices": rng.rows(70, [2**62, *range(45)], ["Lynx", "lynx", "", "Moth"]),
        "games": rng.rows(
            330,
            game_ids,
            [2020, 2019, 2021],
            team_ids,
            [1, 0, 0, 0, 2],
            team_ids[::-1],
            game_dates,
        ),
        "game_details": rng.rows(
            500,
            game_ids,
            team_ids,
            NAMES[3:7],
            player_ids,
            NAMES,
            [11, 10, 0, -4, 30, 2**31 - 1],
            ["", "rest"],
            load_times,
        ),
        "player_seasons": [
            *rng.rows(
                90,
                [*NAMES, *"CDEFG"],
                [2022, *range(2014, 2024)],
                [25, 38, -1],
                [0, 80],
                [5.0, NAN, -2.0],
            ),
            (None, 2025, 30, 1, 1.0),
        ],
        "players": _players(rng),
    }
