"""Small test datasets. All ids, names and malformed lines are synthetic."""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_WHOLE = pa.int64()
_REAL = pa.float64()
_RATING_SCHEMA = {"user_id": _TEXT, "business_id": _TEXT, "stars": _REAL}
_LINE_SCHEMA = {"line_no": _WHOLE, "file_name": _TEXT, "raw_line": _TEXT}
_TABLE_SCHEMAS = {
    "ratings_train": _RATING_SCHEMA,
    "ratings_val": _RATING_SCHEMA,
    "ratings_test": {"line_no": _WHOLE, **_RATING_SCHEMA},
    "businesses": {
        "line_no": _WHOLE,
        "business_id": _TEXT,
        "city": _TEXT,
        "state_code": _TEXT,
        "latitude": _REAL,
        "longitude": _REAL,
        "stars": _REAL,
        "review_count": _WHOLE,
        "is_open": pa.int32(),
        "attributes": pa.map_(_TEXT, _TEXT),
        "categories": _TEXT,
    },
    "user_accounts": {
        "line_no": _WHOLE,
        "user_id": _TEXT,
        "average_stars": _REAL,
        "review_count": _WHOLE,
        "member_since": _TEXT,
        "fans": _WHOLE,
    },
    "checkins": {
        "line_no": _WHOLE,
        "business_id": _TEXT,
        "slots": pa.map_(_TEXT, _WHOLE),
    },
    "photos": {"business_id": _TEXT},
    "tips": {"business_id": _TEXT, "tipped_at": pa.timestamp("us")},
    "csv_lines": _LINE_SCHEMA,
    "json_lines": _LINE_SCHEMA,
}

EDGE_CASE_IDS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "Ünï星😀",
    "null",
    "user_id",
    "B1",
    "U1",
]
_CITIES = [
    None,
    "",
    " \u00a0",
    "UNKNOWN",
    "alba",
    "Alba ",
    "Café",
    "Cafe\u0301",
    "😀",
    "\uffee",
]
_CATEGORY_LISTS = [
    None,
    "",
    " \t\u2003",
    ", ",
    "Food,Bars",
    "Food,  Bars",
    "Food, ",
    "\u00a0Food\t, food",
    "Food, Food, Food",
    "Bread, Buns & Pies",
    "it's, `quoted`, a.b",
    ",,",
    "Spa\u2028",
]
_POSITIONS = [
    (None, None),
    (None, 3.0),
    (3.0, None),
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.001, -0.001),
    (-0.001, 0.001),
    (90.0, 0.0),
    (90.0, 120.0),
    (89.999, -60.0),
    (-90.0, 5.0),
    (5.0, 180.0),
    (5.0, -180.0),
    (5.001, -179.998),
    (5.0, 179.997),
    (95.0, 10.0),
    (10.0, 200.0),
]
_ATTRIBUTE_VALUES = {
    "RestaurantsPriceRange2": [
        "1",
        "4",
        "007",
        "3.5",
        "None",
        "",
        None,
        "3\n",
        "-1",
        "1234567890",
    ],
    "HasTV": ["True", "False", "true", "1", "True ", None],
    "hastv": ["True"],
    "Mood": [
        "{'cosy': True, 'posh': False, 'cosy': False}",
        "{}",
        "{'a b': True, 'x':True}",
    ],
    "Mood.posh": ["True", "7"],
    "Wireless": ["free", "Free", "٣", " {'x': True}"],
}
_SIGN_UP_DATES = [
    None,
    "",
    "n/a",
    "2010-1-5",
    "2013-02-30",
    "2013/02/01",
    "2012-02-29",
    "2019-10",
    "0000-01-01",
    "1500-03-01",
    "1582-10-10",
    " 2015-01-01",
    "2015-01-01\n",
    "2015-01-01 10:00",
    "2020-12-31",
]
_MALFORMED_CSV_LINES = [
    "",
    " \u3000",
    "u1",
    "u1;b1;4",
    "u1,b1",
    "u1,b1,",
    "u1,b1, ",
    ",,3",
    ",",
    "u1,b1,n/a",
    "u1,b1,NaN",
    "u1,b1,4.",
    "u1,b1,.5",
    "u1,b1,1e0",
    "u1,b1,+4",
    "u1,b1,-2.5",
    "u1,b1,٤",
    "u1,b1,1234567890",
    "\u00a0u1, b1,\t4.0\u2003",
    '"u1","b1",4',
    "u1,b1,4,app,x",
    "u1,b1,,4",
    '"u,1",b1,4',
    "u1,b1,4d",
]
_MALFORMED_JSON_LINES = [
    "",
    "\u2003 ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "{",
    "[%]",
    "%%",
    "% %",
    "%,",
    "%,%",
    "%]",
    "%}",
    "% x",
    '%,{"end":0}]',
    " \t% ",
    "\u00a0%",
    "{'business_id': 'b1'}",
]
_EDGE_CASE_JSON_MEMBERS = [
    '"extra": NaN',
    '"extra": 01',
    '"extra": [1,]',
    '"extra": "tab\there"',
    '"extra": "\\q"',
    '"extra": {"business_id": 5, "city": "Inner"}',
    '"end": 1',
    '"CITY": "Shouted"',
    '"city": 5',
    '"city": null',
    '"c\\u0069ty": "Esc\\u00e9\\n\\ud83d\\ude00"',
    '"is_open": null',
    '"is_open": true',
    '"is_open": 1.0',
    '"is_open": "1"',
    '"is_open": 3000000000',
    '"categories": null',
    '"categories": ["Food"]',
    '"latitude": "1.5", "longitude": 2',
    '"latitude": 1e-3, "longitude": -2E0',
    '"attributes": "none"',
    '"attributes": []',
    '"attributes": {"HasTV": true, "RestaurantsPriceRange2": 3}',
    '"attributes": {"HasTV": "true", "RestaurantsPriceRange2": 3.0}',
    '"attributes": {"HasTV": 1, "RestaurantsPriceRange2": 1e0, "x": {"HasTV": true}}',
    '"attributes": {"HasTV": null, "RestaurantsPriceRange2": -1}',
    '"fans": "3"',
    '"fans": 2.0',
    '"fans": -4',
    '"fans": 99999999999999999999',
    '"member_since": 2010',
    '"time": null',
    '"time": [1]',
    '"time": {}',
    '"time": {"a": 2, "b": null, "c": "3", "d": 1.0, "e": true}',
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write rows as Parquet tables. Missing columns are null; `line_no` defaults to row number."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        numbered_rows = [
            {"line_no": line_no} | row for line_no, row in enumerate(rows, start=1)
        ]
        table = pa.Table.from_pylist(numbered_rows, pa.schema(_TABLE_SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write raw input files from a mapping of file name to lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def rating(user_id: str, business_id: str, stars: float | None) -> dict:
    return {"user_id": user_id, "business_id": business_id, "stars": stars}


def write_minimal_dataset(folder: Path) -> str:
    """Write one row per table, with every optional field null and most raw input files empty."""
    business = {"business_id": "b", "stars": 3.5, "review_count": 0}
    user = {"user_id": "u", "average_stars": 4.0, "review_count": 1}
    return write_tables(
        folder,
        ratings_train=[rating("u", "b", 4.0)],
        ratings_val=[rating("v", "c", 2.0)],
        ratings_test=[rating("u", "d", None)],
        businesses=[business],
        user_accounts=[user],
        checkins=[{"business_id": "e"}],
        photos=[{}],
        tips=[{}],
        csv_lines=_as_line_rows({"train.csv": ["header", "u,b,4"]}),
        json_lines=_as_line_rows(
            {"business.json": [json.dumps(business)], "user.json": [json.dumps(user)]}
        ),
    )


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write a few hundred edge-case rows, skewed so that a third share one id, city or location."""
    gen = _EdgeCaseRowGenerator(random.Random(seed))
    shuffled, make_rows = gen.in_any_order, gen.many
    return write_tables(
        folder,
        ratings_train=make_rows(gen.rating, 900) + [rating("u3", "b3", 5.0)] * 450,
        ratings_val=make_rows(gen.rating, 200),
        ratings_test=shuffled(
            make_rows(gen.rating, 200)
            + [rating(id_, id_, None) for id_ in EDGE_CASE_IDS]
        ),
        businesses=shuffled(make_rows(gen.business, 220)),
        user_accounts=shuffled(make_rows(gen.account, 120)),
        checkins=shuffled(make_rows(gen.checkin, 80)),
        photos=make_rows(gen.photo, 100),
        tips=make_rows(gen.tip, 150),
        csv_lines=shuffled(_as_line_rows(gen.csv_files())),
        json_lines=shuffled(_as_line_rows(gen.json_files())),
    )


def write_predictable_dataset(folder: Path, seed: int = 1) -> str:
    """Write edge-case rows whose ratings correlate with the user's and business's average stars.

    There are enough ratings that tree growth is limited by maximum depth, not minimum leaf size.
    """
    rng = random.Random(seed)
    gen = _EdgeCaseRowGenerator(rng)
    businesses = gen.many(gen.business, 400)
    accounts = gen.many(gen.account, 200)
    business_avg = {row["business_id"]: row["stars"] for row in businesses}
    user_avg = {row["user_id"]: row["average_stars"] for row in accounts}

    def make_predictable_rating() -> dict:
        row = gen.rating()
        expected = (
            user_avg.get(row["user_id"], 3) + business_avg.get(row["business_id"], 3)
        ) / 2
        return row | {"stars": min(5.0, max(1.0, rng.gauss(expected, 0.3)))}

    return write_tables(
        folder,
        ratings_train=gen.many(make_predictable_rating, 20_000),
        ratings_val=gen.many(make_predictable_rating, 500),
        ratings_test=gen.many(make_predictable_rating, 500)
        + [rating(id_, id_, None) for id_ in EDGE_CASE_IDS],
        businesses=businesses,
        user_accounts=accounts,
        checkins=gen.many(gen.checkin, 80),
        photos=gen.many(gen.photo, 100),
        tips=gen.many(gen.tip, 150),
    )


def _as_line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "raw_line": line} for name in files for line in files[name]
    ]


class _EdgeCaseRowGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._pick = rng.choice

    @staticmethod
    def many(factory, count: int) -> list:
        return [factory() for _ in range(count)]

    def in_any_order(self, rows: list[dict]) -> list[dict]:
        """Assign widely spaced `line_no` values starting below zero, then shuffle the rows."""
        numbered_rows = [
            row | {"line_no": (index - 5) * 2**31} for index, row in enumerate(rows)
        ]
        return self._chance.sample(numbered_rows, len(numbered_rows))

    def _id(self, prefix: str, count: int) -> str:
        random_id = self._pick([f"{prefix}{n}" for n in range(count)] + EDGE_CASE_IDS)
        return self._pick([f"{prefix}0", random_id, random_id])

    def rating(self) -> dict:
        return rating(
            self._id("u", 45), self._id("b", 90), self._pick([1.0, 2.0, 3.5, 4.0, 5.0])
        )

    def business(self) -> dict:
        pick, uniform = self._pick, self._chance.uniform
        nearby_coords = (48 + uniform(-0.006, 0.006), -11 + uniform(-0.009, 0.009))
        latitude, longitude = pick([(48.0, -11.0), nearby_coords, pick(_POSITIONS)])
        categories = ", ".join(
            ["Food", *(f"Kind {pick(range(40))}" for _ in range(pick(range(4))))]
        )
        keys = self._chance.sample(list(_ATTRIBUTE_VALUES), pick(range(5)))
        attributes = {key: pick(_ATTRIBUTE_VALUES[key]) for key in keys}
        return {
            "business_id": self._id("b", 80),
            "city": pick(["Alba", "Brio", pick(_CITIES)]),
            "state_code": pick([None, "", "N", "S"]),
            "latitude": latitude,
            "longitude": longitude,
            "stars": pick(range(2, 11)) / 2,
            "review_count": pick([0, 0, -3, 7, 7, 120, 2**33]),
            "is_open": pick([None, 0, 1, 1, 1, 1, 2]),
            "attributes": pick([None, attributes, attributes]),
            "categories": pick([categories, categories, pick(_CATEGORY_LISTS)]),
        }

    def account(self) -> dict:
        return {
            "user_id": self._id("u", 40),
            "average_stars": self._pick([1.0, 2.0, 3.17, 4.0, 4.93]),
            "review_count": self._pick(range(50)),
            "member_since": self._pick(_SIGN_UP_DATES),
            "fans": self._pick([None, -1, 0, 12]),
        }

    def checkin(self) -> dict:
        slots = [
            None,
            {},
            {"Mon-1": None},
            {"Mon-1": self._pick(range(9)), "Fri-18": 2**32},
        ]
        return {"business_id": self._id("b", 95), "slots": self._pick(slots)}

    def photo(self) -> dict:
        return {"business_id": self._pick([None, *[self._id("b", 95)] * 9])}

    def tip(self) -> dict:
        near_new_year = datetime.datetime(2022, 1, 1) + datetime.timedelta(
            seconds=self._pick([-1, 0, 3600, -86400 * 200, 86400 * 59])
        )
        return self.photo() | {"tipped_at": self._pick([None, *[near_new_year] * 9])}

    def csv_files(self) -> dict[str, list[str]]:
        def make_lines(header: str, count: int) -> list[str]:
            ids = ((self._pick(range(45)), self._pick(range(90))) for _ in range(count))
            valid_lines = [
                f"u{user},b{business},{self._pick('12345')}.0" for user, business in ids
            ]
            body = [
                *valid_lines,
                *_MALFORMED_CSV_LINES,
                header,
                f"{header} ",
                "user,business,rating",
            ]
            return [header, *self._chance.sample(body, len(body))]

        return {
            "train.csv": make_lines("user,business,rating", 150),
            "val.csv": make_lines("u1,b1,-2.5", 30),
            "test.csv": make_lines("", 40),
            "Train.csv": make_lines("ignored", 3),
        }

    def json_files(self) -> dict[str, list[str]]:
        def make_lines(factory, required: dict) -> list[str]:
            id_key = next(iter(required))
            lines = [
                json.dumps(factory(), default=str, ensure_ascii=n % 2 == 0)
                for n in range(40)
            ]
            lines += [
                line.replace("%", json.dumps(required))
                for line in _MALFORMED_JSON_LINES
            ]
            for index, member in enumerate(_EDGE_CASE_JSON_MEMBERS):
                record = required | {id_key: f"{id_key[0]}{index + 20}"}
                lines.append(f"{json.dumps(record)[:-1]}, {member}}}")
            for key in required:
                lines += [
                    json.dumps(required | {key: bad})
                    for bad in (None, "4", 4, 4.0, True)
                ]
                lines.append(
                    json.dumps({k: v for k, v in required.items() if k != key})
                )
            return self._chance.sample(lines, len(lines))

        def make_raw_checkin() -> dict:
            record = self.checkin()
            return {"business_id": record["business_id"], "time": record["slots"]}

        business_id = {"business_id": "b1"}
        user_id = {"user_id": "u1"}
        return {
            "business.json": make_lines(
                self.business, business_id | {"stars": 4.5, "review_count": 2}
            ),
            "user.json": make_lines(
                self.account, user_id | {"average_stars": 3, "review_count": 2}
            ),
            "checkin.json": make_lines(make_raw_checkin, business_id),
            "photo.json": make_lines(self.photo, business_id),
            "tip.json": make_lines(self.tip, business_id),
            "tip_old.json": make_lines(self.tip, business_id),
        }
