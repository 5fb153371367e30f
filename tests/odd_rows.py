"""Small test tables with many edge cases. All data, including malformed lines, is synthetic.

Keys are skewed: a third of the ratings go to one business and a third come from one user. Some IDs
differ only in case or whitespace, timestamps collide or fall into a daylight saving gap, and every
nullable column contains nulls.
"""

import json
import math
import random
from datetime import datetime, timedelta

EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    " a",
    "a ",
    "é",
    "￿",
    "😀",
    '"q"',
    "#x",
    "b\\n",
    "null",
]
USERS = EDGE_CASE_IDS + [f"u{i}" for i in range(30)]
BUSINESSES = EDGE_CASE_IDS + [f"b{i}" for i in range(25)]

_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 3, 15),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 0, 0, 0, 1),
    datetime(2024, 2, 29, 23, 30),
]
_LISTS = [None, "", " ", "None", "a", "a,b", "a, b", "a, , b, ", ",", ", , ", "é, é,é"]
_ATTRIBUTES = [
    None,
    {},
    {"a": None},
    {"a": "False", "A": "", "p": '{"lot": true, "street": 1}'},
]
_COUNTERS = [
    None,
    {},
    {"compliment": 1, "compliments": 2, "compliment_x": None},
    {"Compliment_old": 5, "x_compliment": 7, "compliment_hot": -3, "badges": 9},
]
_TIME_SLOTS = [
    None,
    {},
    {"Mon-9": None},
    {"Mon-9": 2, "Fri-20": 3_000_000_000, "Sat-1": None},
]
_SCORES = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 1.0, 3.0, 5.0, 9.5, 1e-7]
_LABELS = [
    "4",
    " 4.0 ",
    "3.5",
    "0",
    "-1",
    "+2",
    "",
    "N/A",
    "NaN",
    '"4.0"',
    "4.",
    ".5",
    "1e1",
    "４",
]
_MALFORMED_JSON = [
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    '"{}"',
    "{",
    '{"a":1} x',
    '{"a":1}{}',
    "{'a':1}",
]
_WRONG_TYPE_VALUES = [
    "7",
    1.0,
    1.5,
    True,
    [],
    {},
    {"k": 1.0},
    {"k": "1"},
    2**31,
    2**63,
    7,
]


def edge_case_rows(seed=1):
    """Generate rows for all ten tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def random_user():
        return "u0" if rng.random() < 1 / 3 else choice(USERS)

    def random_business():
        return "b0" if rng.random() < 1 / 3 else choice(BUSINESSES)

    def random_stars():
        return float(rng.randint(1, 5))

    def random_count():
        return maybe_null(rng.randint(0, 50))

    def random_timestamp():
        timestamp = datetime(2023, 10, 1) + timedelta(hours=rng.randint(0, 4_000))
        return choice(_TIMESTAMPS) if rng.random() < 0.5 else timestamp

    def random_score():
        return choice(_SCORES) if rng.random() < 0.5 else rng.uniform(0, 6)

    def random_coordinates():
        latitude, longitude = choice(
            [(10.0, 20.0), (10.0, 20.0), (0.0, 179.998), (89.998, 0.0)]
        )
        return maybe_null(latitude + rng.uniform(0, 0.003)), maybe_null(
            longitude + rng.uniform(0, 0.003)
        )

    def sample_ids(count):
        return sorted(rng.sample(range(-5_000, 5_000), count))

    served_scores = [
        (
            request_id,
            choice(
                [
                    random_user(),
                    f"once{request_id}",
                    f"once{request_id}",
                    "with,comma",
                    "line\nbreak",
                ]
            ),
            random_business(),
            choice(
                [
                    "control",
                    "candidate",
                    "control",
                    "candidate",
                    "Control",
                    "unassigned",
                    None,
                ]
            ),
            random_score(),
            random_score(),
            maybe_null(random_stars()),
            random_timestamp(),
        )
        for request_id in sample_ids(300)
    ]
    tips = [
        (
            maybe_null(random_business()),
            maybe_null(random_user()),
            random_count(),
            "text",
            random_timestamp(),
        )
        for _ in range(80)
    ]
    tables = {
        "ratings": [
            (key, random_user(), random_business(), random_stars(), random_timestamp())
            for key in sample_ids(900)
        ],
        "score_pairs": [
            (
                key,
                choice([random_user(), random_user(), "new"]),
                choice([random_business(), random_business(), "new"]),
            )
            + (maybe_null(random_stars()), random_timestamp())
            for key in sample_ids(200)
        ],
        "businesses": [
            (
                key,
                "name",
                "city",
                *random_coordinates(),
                maybe_null(random_stars() - 0.5),
                random_count(),
            )
            + (choice([1, 1, 1, 0, 2, None]), choice(_ATTRIBUTES), choice(_LISTS))
            for key in [*BUSINESSES[:4], *BUSINESSES[7:], "unrated"]
        ],
        "user_profiles": [
            (
                key,
                random_count(),
                maybe_null(rng.uniform(1, 5)),
                3,
                random_count(),
                random_count(),
                random_count(),
                choice(_LISTS),
            )
            + (
                choice(
                    [
                        None,
                        "",
                        "2011-05",
                        "2031",
                        "201",
                        " 2011",
                        "unknown",
                        "２０１１",
                        "-201",
                    ]
                ),
            )
            + (choice(_COUNTERS),)
            for key in [*USERS[:4], *USERS[7:], "silent"]
        ],
        "photos": [
            (f"p{i % 50}", maybe_null(random_business()), None) for i in range(60)
        ],
        "tips": tips + tips[:10],
        "checkins": [
            (maybe_null(random_business()), choice(_TIME_SLOTS)) for _ in range(50)
        ],
        "served_scores": served_scores + served_scores[::7],
    }

    def make_csv_lines(header):
        def make_line():
            fields = [
                random_user(),
                random_business(),
                choice([str(random_stars()), str(random_stars()), choice(_LABELS)]),
                "more",
            ]
            return ",".join(fields[: choice([0, 1, 2, 3, 3, 3, 3, 3, 4])])

        return [
            header,
            *(header if rng.random() < 0.03 else make_line() for _ in range(150)),
        ]

    def make_json_line(record):
        if rng.random() < 0.1:
            return choice(_MALFORMED_JSON)
        fields = [item for item in record.items() if rng.random() > 0.1] + [
            ("Stars", "other")
        ]
        rng.shuffle(fields)
        corrupted = {
            k: choice(_WRONG_TYPE_VALUES) if rng.random() < 0.05 else v
            for k, v in fields
        }
        return json.dumps(corrupted, ensure_ascii=rng.random() < 0.5)

    record_factories = {
        "business": lambda: {
            "business_id": maybe_null(choice(BUSINESSES)),
            "stars": choice([None, 4, 3.5]),
            "review_count": random_count(),
            "is_open": choice([0, 1, None]),
            "categories": choice(_LISTS),
            "attributes": choice(
                [*_ATTRIBUTES, {"nested": {"a": [1, 2]}, "off": False}]
            ),
        },
        "user": lambda: {
            "user_id": maybe_null(choice(USERS)),
            "average_stars": maybe_null(rng.uniform(1, 5)),
            "friends": choice(_LISTS),
            **{
                name: random_count()
                for name in ("review_count", "fans", "useful", "funny", "cool")
            },
            **(choice(_COUNTERS) or {}),
        },
        "photo": lambda: {
            "business_id": maybe_null(random_business()),
            "user_id": 5,
            "time": "noon",
        },
        "tip": lambda: {
            "business_id": maybe_null(random_business()),
            "user_id": maybe_null(random_user()),
        },
        "checkin": lambda: {
            "business_id": maybe_null(random_business()),
            "time": choice(_TIME_SLOTS),
        },
    }
    csv_files = {
        ("train", "a.csv"): make_csv_lines("user_id,business_id,stars"),
        ("train", "_hidden é/50% +.csv"): make_csv_lines("u0,b0,4.0"),
        ("train", ""): make_csv_lines(""),
        ("train", "header only"): ["user,business,rating"],
        ("pairs", "a.csv"): make_csv_lines("user, business"),
        ("unknown", "a.csv"): ["x", "y"],
    }
    json_files = {
        (feed, name): [make_json_line(make_record()) for _ in range(30)]
        for feed, make_record in record_factories.items()
        for name in ("one.json", "two.json")
    }
    for table, files in (("csv_lines", csv_files), ("json_lines", json_files)):
        lines = [
            (feed, name, text)
            for (feed, name), texts in files.items()
            for text in texts
        ]
        tables[table] = [
            (key, *line) for key, line in zip(sample_ids(len(lines)), lines)
        ]
        rng.shuffle(tables[table])
    return tables
