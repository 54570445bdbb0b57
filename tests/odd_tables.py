"""Small synthetic tables covering every kind of dirty data and skew the jobs must handle."""

import random
from datetime import datetime, timedelta, timezone

from tests.support import HEADER

NAN, INF = float("nan"), float("inf")

# U+FF21 sorts before U+1F35C by UTF-8 bytes, and after it by UTF-16 code units.
EDGE_CASE_IDS = [
    "",
    " x",
    "x ",
    "X",
    "a,b",
    "#NAME?",
    "my_user_id",
    "Ａ",
    "\U0001f35c",
    "o'clock",
    "long" * 300,
]
USERS = [f"u{number}" for number in range(40)] + EDGE_CASE_IDS
ITEMS = [f"i{number}" for number in range(35)] + EDGE_CASE_IDS
EDGE_CASE_RATINGS = [-1.0, 0.0, 0.5, 3.1, 4.5, 10.0]
INVALID_ROWS = [
    (None, "i1", 3.0),
    ("u1", None, 3.0),
    *[("u1", "i1", rating) for rating in (None, NAN, INF, -INF)],
]

# Deliberately irregular CSV lines, both valid and invalid.
EDGE_CASE_LINES = [
    *[
        "u1,i2,4,,",
        ",i1,3",
        "u7, i1, 4 ",
        "u2,i3,+4",
        "u2,i4,3.",
        "u2,i5,.5",
        "u2,i6,4e0",
        "u3,i1,\t2",
    ],
    *[
        "",
        ",,,",
        "u3,i1,",
        "u6,i1,2,extra",
        '"u,5",i1,2',
        "u1;i1;3",
        'u4,i1,"5"',
        "u8,i1,NaN",
        "u8,i1,1e999",
    ],
    *["u8,i1,4d", "u8,i1,0x1p2", "u8,i1, ", "u8,i1,4,,x", HEADER],
]


def build() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    test = _generate_ratings(rng, 200, newcomers=True)
    scores = [
        (user, item, rng.choice([0.0, 4.0, rng.uniform(-1, 7)]))
        for user, item, _ in test
        if rng.random() < 0.8
    ]
    return {
        "train_ratings": _generate_ratings(rng, 700) + INVALID_ROWS,
        "test_ratings": test + INVALID_ROWS,
        "outside_scores": [
            *scores,
            *INVALID_ROWS,
            ("two\nlines", "i1", 1.0),
            ("nobody", "nothing", 2.0),
        ],
        "train_lines": _assign_line_numbers(rng, _generate_lines(rng, 500)),
        "test_lines": _assign_line_numbers(
            rng, _generate_lines(rng, 100, newcomers=True)
        ),
        "panel_lines": _assign_line_numbers(rng, _generate_lines(rng, 120)),
        "upload_lines": _generate_uploads(rng),
        "rating_feed": _generate_feed(rng),
        "user_vectors": _generate_vectors(rng, USERS[2:]),
        "item_vectors": _generate_vectors(
            rng, [*ITEMS[2:], *[f"unrated{number}" for number in range(60)]]
        ),
    }


def _generate_ratings(
    rng: random.Random, count: int, newcomers: bool = False
) -> list[tuple]:
    """Generate random ratings plus one hot user, three hot items, users with constant ratings and duplicate rows."""

    def random_rating() -> float:
        return (
            rng.choice(EDGE_CASE_RATINGS)
            if rng.random() < 0.1
            else float(rng.randint(1, 5))
        )

    users, items = (
        [*ids, "new1", "new2"] if newcomers else ids for ids in (USERS, ITEMS)
    )
    rows = [
        (rng.choice(users), rng.choice(items), random_rating()) for _ in range(count)
    ]
    rows += [("guest", rng.choice(items), random_rating()) for _ in range(count // 4)]
    rows += [
        (rng.choice(users), f"landmark{rng.randrange(3)}", random_rating())
        for _ in range(count // 4)
    ]
    rows += [
        (user, item, rating)
        for user, rating in (("fan", 5.0), ("tenths", 3.1))
        for item in ITEMS[:9]
    ]
    return rows + [("u2", "i2", 4.0)] * 30 + [("new1", "new2", 5.0)] * newcomers


def _generate_lines(
    rng: random.Random, count: int, newcomers: bool = False
) -> list[str]:
    records = [
        f"{user},{item},{rating}"
        for user, item, rating in _generate_ratings(rng, count, newcomers)
    ]
    return [HEADER, "u1,i1,5", *records, *EDGE_CASE_LINES, "u1,i1,5"]


def _assign_line_numbers(rng: random.Random, lines: list[str]) -> list[tuple]:
    """Assign non-consecutive line numbers and return the rows in random order."""
    return rng.sample(
        [(5 + 3 * index, line) for index, line in enumerate(lines)], len(lines)
    )


def _generate_uploads(rng: random.Random) -> list[tuple]:
    clean_lines = ["User,Place,Score", "u1,i1,4", "User,Place,Score", "u1,i1,4", ",,2"]
    files = {
        "clean.csv": clean_lines,
        "the same again.csv": clean_lines,
        "_é+%20:=/x.csv": clean_lines,
        "": clean_lines,
        "dirty.csv": _generate_lines(rng, 40),
        "headless.csv": ["u1,i1,1", "u2,i2,2", "u1,i1,1"],
        "header_only.csv": [HEADER],
        "empty_header.csv": ["", "u1,i1,1", ""],
        "other_header.csv": ["User,Place,Score", HEADER],
    }
    return [
        (name, *row)
        for name, lines in files.items()
        for row in _assign_line_numbers(rng, lines)
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    """Generate events across three months, with tied and null timestamps, late arrivals, withdrawals and duplicates."""
    start = datetime(2024, 2, 27, tzinfo=timezone.utc)
    rows = _generate_ratings(rng, 120, newcomers=True) + INVALID_ROWS
    events = []
    for event_id, (user, item, rating) in enumerate(rng.sample(rows, len(rows))):
        received_at = start + timedelta(hours=rng.randrange(40 * 24))
        rated_at = rng.choice(
            [None, start, received_at, received_at - timedelta(days=rng.randrange(60))]
        )
        withdrawn = rng.random() < 0.15
        events.append(
            (
                event_id,
                user,
                item,
                None if withdrawn else rating,
                withdrawn,
                rated_at,
                received_at,
            )
        )
    return events + events[:20]


def _generate_vectors(rng: random.Random, ids: list[str]) -> list[tuple]:
    edge_cases = [
        None,
        [],
        [1.0, 2.0],
        [1.0, 2.0, 3.0, 4.0],
        [1.0, NAN, 1.0],
        [1.0, None, 1.0],
        [0.0] * 3,
        [1e-12, 0.0, 0.0],
    ]
    edge_cases += [[2.0, 2.0, 1.0]] * 4
    random_vectors = [
        [round(rng.gauss(0.8, 0.7), 2) for _ in range(3)]
        for _ in ids[len(edge_cases) :]
    ]
    return [*zip(ids, edge_cases + random_vectors), ("guest", [1.0, 1.0, 1.0])]
