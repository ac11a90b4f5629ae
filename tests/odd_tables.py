"""Edge-case input tables. All IDs, records and malformed lines are synthetic test data."""

import json
import random
from datetime import datetime, timedelta

from tests.support import numbered

NAN, INF = float("nan"), float("inf")
EDGE_CASE_IDS = [None, "", " ", "U1", "u1 ", "a,b", 'say "hi"', "back\\slash", "#1"]
EDGE_CASE_IDS += ["é", "\U0001f600"]
USERS = [f"u{i}" for i in range(70)] + EDGE_CASE_IDS
BUSINESSES = [f"b{i}" for i in range(30)] + EDGE_CASE_IDS + ["～"]
STARS = [1.0, 2.0, 3.0, 4.0, 5.0] * 12 + [2.5, 3.3, 4.7, None, NAN, INF, 0.0, 5.5]
STAR_TEXTS = ["4", "5.0", "1", "2.0", "3"] * 6 + [
    " 4.0 ",
    "3.5",
    "",
    "NaN",
    "4,5",
    "0",
    "7.5",
]
STAR_TEXTS += ["4.", ".5", "+4", "-3", "4e0", "\t4", "4\r", "٤", "04", "4d"]
ATTRIBUTE_VALUES = ["True", "False", "1", "2", "2.5", "-3"]
ATTRIBUTE_VALUES += [None, "", "true", "True ", " 3", "$$", "1e2", "3\n"]
DATES = [
    "2015-03-07",
    "2020-02-29",
    "2031-05-01",
    "1500-01-01",
    "2015-02-30",
    "2016-3-7",
    "",
    None,
]
DATES += ["0000-00-00", "2013-06-09 17:42:05", " 2015-03-07", "2015-03-07\n"]
JSON_VALUES = [3, 4.25, -1, 1e3, "7", "-2.5", "n/a", " 4", "1e2"]
JSON_VALUES += [None, True, False, "True", [1], {}]
MALFORMED_JSON = [
    "",
    "  ",
    "null",
    "[]",
    "7",
    '"text"',
    '[{"user_id": "u1", "business_id": "b1"}]',
]
MALFORMED_JSON += [
    template.replace("IDS", '"user_id": "u1", "business_id": "b1"')
    for template in (
        "{IDS",
        "{IDS} x",
        "{IDS}{IDS}",
        "{IDS},{IDS}",
        "{IDS}]}",
        '{IDS, "x": [1}',
    )
]


def generate_edge_case_tables(seed=7):
    """Generate rows for every input table. Line numbers exceed 32 bits and are out of order."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_business():
        return choice(BUSINESSES[:6] if rng.random() < 0.45 else BUSINESSES)

    def random_count():
        return choice([None, 0, 1, 5, 40, 2**40])

    def random_attributes():
        parking = choice(
            [
                None,
                {"lot": choice(ATTRIBUTE_VALUES), "street": choice(ATTRIBUTE_VALUES)},
            ]
        )
        scalar_fields = {
            name: choice(ATTRIBUTE_VALUES)
            for name in ("price_range", "takes_cards", "takeout", "wifi")
        }
        return None if rng.random() < 0.2 else {**scalar_fields, "parking": parking}

    def random_timestamp():
        return choice(
            [None] + [datetime(2024, 12, 1) + timedelta(hours=rng.randrange(96))] * 9
        )

    ratings = [(choice(USERS), random_business(), choice(STARS)) for _ in range(1100)]
    ratings += [(user, "constant", 3.3) for user in USERS[:45]]
    ratings += [(user, f"copy{i}", 4.0) for user in USERS[:3] for i in range(4)]
    ratings += [
        (f"c{i + offset}", f"chain{i * 5 % 9}", 2.0)
        for i in range(9)
        for offset in range(3)
    ]
    targets = BUSINESSES + ["constant", "copy0", "chain3", "unseen"]
    tables_to_number = {
        "ratings": ratings,
        "test_pairs": [
            (
                choice(USERS + ["new", "c0"]),
                choice([random_business(), choice(targets)]),
                choice(STARS),
            )
            for _ in range(400)
        ],
        "user_profiles": [
            (user, choice(STARS[-15:]), random_count(), random_count(), choice(DATES))
            for user in ["idle", *rng.choices(USERS, k=150)]
        ],
        "businesses": [
            (
                choice(BUSINESSES),
                choice(STARS[-15:]),
                random_count(),
                random_attributes(),
            )
            for _ in range(90)
        ],
        "user_feed": [
            (choice(USERS + ["idle", "new", "New"] * 5), random_timestamp())
            for _ in range(300)
        ],
        "rating_lines": _generate_csv_lines(rng, ["user_id,business_id,stars"] * 3),
        "pair_lines": _generate_csv_lines(
            rng, ["user_id,business_id", "user_id,business_id,stars", "u1,b1", ""]
        ),
        "json_lines": _generate_json_lines(rng),
    }
    tables = {
        name: rng.sample(numbered(rows, 2**33), len(rows))
        for name, rows in tables_to_number.items()
    }
    reviews = [
        (
            choice(USERS),
            random_business(),
            random_count(),
            random_count(),
            random_count(),
        )
        for _ in range(90)
    ]
    tables["reviews"] = reviews * 2
    tables["tips"] = [(choice(USERS + ["new"]), choice(targets)) for _ in range(80)]
    tables["photos"] = [(random_business(),) for _ in range(40)]
    return tables


def _generate_csv_lines(rng, headers):
    lines = []
    for file_index, header in enumerate(headers):
        body = [
            header,
            "",
            ",",
            "lonely",
            "u1,b1",
            "user_id,business_id,stars",
            '"u1","b1",4',
        ]
        for _ in range(70):
            ids = f"{rng.choice(USERS + ['new']) or ''},{rng.choice(BUSINESSES + ['fresh']) or ''}"
            body.append(
                ids if rng.random() < 0.2 else f"{ids},{rng.choice(STAR_TEXTS)}"
            )
        lines += [
            (f"file-{file_index}.csv", line)
            for line in [header, *rng.sample(body, len(body))]
        ]
    return lines


def _generate_json_lines(rng):
    def random_fields(**choices):
        return {
            name: rng.choice(values)
            for name, values in choices.items()
            if rng.random() < 0.9
        }

    numeric_fields = (
        "average_stars",
        "review_count",
        "fans",
        "stars",
        "useful",
        "funny",
        "cool",
        "Stars",
    )
    leaf_values = JSON_VALUES + ATTRIBUTE_VALUES
    lines = []
    for kind in ("user", "business", "review", "tip", "photo", "User"):
        lines += [(kind, line) for line in MALFORMED_JSON]
        for _ in range(60):
            parking = [
                None,
                "{'lot': True}",
                [True],
                random_fields(lot=leaf_values),
                random_fields(lot=leaf_values),
            ]
            attributes = random_fields(
                price_range=leaf_values, takes_cards=leaf_values, parking=parking
            )
            record = random_fields(
                extra=[{"user_id": "nested", "business_id": "nested"}],
                user_id=USERS[40:] + [5, "newcomer"] * 3,
                business_id=BUSINESSES + [True, "opening"] * 3,
                member_since=DATES + [20150307],
                attributes=[None, "None", attributes, attributes, attributes],
                **dict.fromkeys(numeric_fields, JSON_VALUES),
            )
            lines.append((kind, json.dumps(record, ensure_ascii=rng.random() < 0.5)))
    return lines
