"""Small edge-case tables for tests. All rows, including the malformed ones, are synthetic.

Products, authors and timestamps are sampled from small pools, so ties, duplicates and hot keys
are common.
"""

import json
import random
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.schema import CATALOG_SCHEMA, FEED_SCHEMA, REVIEW_SCHEMA
from tests.builders import (
    DAY,
    FEED_START,
    MINUTE,
    delivery,
    json_line,
    millis,
    product,
    review,
)

NAN, INFINITY = float("nan"), float("inf")

RATINGS = [5.0] * 8 + [4.0, 4.5, 3.5, 3.0, 3.0, 2.0, 1.0, 1.0, None, NAN, 0.0, 6.0]
VOTES = [0, 0, 0, None, None, 1, 2, -3, 40, 3_000_000_000]
TITLES = ["Fine", "", None, "null", ' say "hi", \\ ', "#1"]
TEXTS = [
    *[None, "", "   ", "\t\n", "\u00a0", "😀é", "null", "true", '"', "ends in \\"],
    *[' "Quoted", with\r\nbreaks\nand a \\" ', "The LID is great<br />Große Tasse, 好"],
    *["lone\rreturn", "\ufeffmarked", "line\u2028separator", "zero\0byte"],
    *["x" * length for length in (49, 50, 199, 200, 499, 500, 999, 1000)],
    *["The lid is great.", "The lid was awful!"] * 6,
]
TIMES = [
    *[0, -999, -1500, 1_588_615_855, millis("2024-01-01") - 1, millis("2024-01-01")],
    *[millis("2023-03-05") + offset for offset in (0, 0, 1, 999, DAY - 1)] * 4,
    *[millis("2023-03-05") + days * DAY for days in (-365, -29, -28, 1, 400)],
]
ASINS = ["HOT"] * 8 + ["A", "a", "B", "C", "D", "É", "😀", "Ａ", "F1", "unlisted"]
FAMILIES = {"HOT": ["F1"], "A": ["F1", "F2"], "a": ["F2"], "B": ["F3"], "F1": ["F4"]}
USER_IDS = [None, "", "busy", "busy", "busy", "Busy", *[f"u{i}" for i in range(12)]]


def _random_review(rng: random.Random, timestamps: list[int]) -> dict:
    asin = rng.choice(ASINS)
    image = {"url": "a.jpg", "kind": None}
    return review(
        asin=asin,
        parent_asin=rng.choice(FAMILIES.get(asin, [asin])),
        user_id=rng.choice(USER_IDS),
        rating=rng.choice(RATINGS),
        title=rng.choice(TITLES),
        text=rng.choice(TEXTS),
        images=rng.choice(
            [[], [], None, [image], [image, {"url": None, "kind": "photo"}]]
        ),
        timestamp=rng.choice(timestamps),
        helpful_vote=rng.choice(VOTES),
        verified_purchase=rng.choice([True, True, False, None]),
    )


def _raw_reviews() -> list[dict]:
    rng = random.Random(1)
    reviews = [_random_review(rng, TIMES) for _ in range(900)]
    image_a = {"url": "1.jpg", "kind": "photo"}
    image_b = {"url": "2.jpg", "kind": "photo"}
    near_duplicates = [
        *[review(helpful_vote=votes) for votes in (None, 0)],
        *[review(timestamp=millis(day)) for day in ("1582-10-10", "2300-01-01")],
        *[
            review(images=images)
            for images in (None, [image_a, image_b], [image_b, image_a])
        ],
        *[
            review(title=title, user_id=user_id)
            for title, user_id in ((None, "x"), ("x", None))
        ],
    ]
    return reviews + reviews[:60] + [review(asin="B")] * 300 + near_duplicates


def _review_feed() -> list[dict]:
    rng = random.Random(2)
    offsets = [
        0,
        30 * MINUTE,
        60 * MINUTE,
        90 * MINUTE + 1,
        DAY - 1,
        3 * DAY,
        -200 * DAY,
    ]
    delays = [-MINUTE, 0, MINUTE, MINUTE, 2 * DAY, 7 * DAY, 7 * DAY + 1]
    timestamps = [FEED_START + offset for offset in offsets]
    deliveries = [
        delivery(
            i, rng.randint(1, 12), rng.choice(delays), **_random_review(rng, timestamps)
        )
        for i in range(700)
    ]
    return deliveries + deliveries[:40]


def _product_metadata() -> list[dict]:
    return [
        *[
            product("HOT", price=price, category=f"At {price}")
            for price in (None, 9.0, NAN, 3.0)
        ],
        *[product("A", brand="ACME ")] * 2,
        product("a", brand=" acme", price=10.0),
        product("B", brand="", price=-1.0),
        *[product("C", category=category) for category in (None, "Toys", "Home")],
        product("D", title=None, brand=None, category=None, price=2.5),
        product("É", category="Toys", price=INFINITY),
        product(None),
        *[product(f"quiet{i}", price=1.0 + i % 5) for i in range(12)],
    ]


def _json_lines() -> dict[str, list[str]]:
    reordered = json.dumps(dict(reversed(review().items())), separators=(" , ", " : "))
    rng = random.Random(3)
    reviews = [_random_review(rng, TIMES) for _ in range(60)]
    return {
        "drawn.jsonl": [
            json.dumps(record) for record in reviews if record["rating"] is not NAN
        ],
        "odd name+%20[1].JSONL": [
            json_line(),
            reordered,
            json_line(rating=4, extra={"a": [1.5]}),
        ],
        "broken.jsonl": [
            *["", " \t", "null", "[]", "12", f"[{json_line()}]", json_line()[:-9]],
            *[
                json_line() + " x",
                json_line() * 2,
                f"{json_line()},{json_line()}",
                "{'asin': 'A'}",
            ],
        ],
        "mistyped.jsonl": [
            *[
                json_line(rating="5"),
                json_line(timestamp="1"),
                json_line(helpful_vote=1.5),
            ],
            *[
                json_line(verified_purchase="true"),
                json_line(images="[]"),
                json_line(rating=""),
            ],
            *[
                json_line(asin=7),
                json_line(text=True),
                json_line(title=["a"]),
                json_line(text={}),
            ],
            *[json_line(asin="7", text="true", title="[a]"), json_line(rating="NaN")],
        ],
        "incomplete.jsonl": [
            "{}",
            json_line(timestamp=None),
            '{"ASIN": "A", "timestamp": 1}',
        ],
        "unfinished.jsonl.tmp": [json_line(asin="Z"), "", "{"],
    }


def _csv_files() -> dict[str, list[str]]:
    return {
        "full.csv": [
            "\ufeffParent_ASIN,ASIN, Overall ,Helpful_Vote,Verified_Purchase,Text,Year,Month",
            *['F,A,5,2.0,True,"Line one,\n""two"" \\",2020,5'] * 2,
            'F,A,n/a,"1,204",TRUE , null ,2020.0,13',
            "F,,-1,,yes,,,",
            'F,A,4,1,true,"",2021,1',
            "#F,A,3,1,true,starts like a comment,2021,1",
            "F,A,4,1,true,a cell too many,2021,1,",
            "F,A,4,1,true,a cell too few,2021",
            'F,A,4,1,true,"never closed,2021,1',
            "F,B,1,0,false,after the open quote,2021,1",
        ],
        "summary.csv": [
            "product,rating,overall,review_length,text",
            "P,2,5,7,abc",
            ",,,,",
        ],
        "bare.csv": ["title,year", "Nothing else,2019"],
        "header only.csv": ["asin,rating"],
    }


def _metadata_files() -> dict[tuple[str, str], list[str]]:
    line = json.dumps(product("A"))
    return {
        ("all three", "product_metadata.jsonl"): [
            *[line, line, line[:-4], "", "[]", "{}"],
            json.dumps(product(None, brand="", price="12.5")),
        ],
        ("all three", "product_metadata.json"): [json.dumps(product("passed over"))],
        ("all three", "product_metadata.csv"): ["asin", "passed over"],
        ("json", "product_metadata.json"): [json.dumps(product("B", price=3))],
        ("csv", "product_metadata.csv"): [
            "price,asin,title,category,brand",
            *['9.5,C," A ""big"", red one ",Toys,', "twelve,D,null,,Acme", "1,short"],
            '1,E,Cut off,Toys,"Ac',
        ],
        ("none", "Product_Metadata.csv"): ["asin", "passed over"],
    }


def _untyped_reviews() -> list[dict]:
    numbers = [" 4 ", "4,5", "five", "NaN", "-2.50", "1e3", ".5", "5\n", "", None, "7"]
    timestamps = [
        *[
            "2020-05-04",
            " 2020-05-04 18:10:55 ",
            "2020-12-31T23:59:59Z",
            "2020-05-04T18:10:55",
        ],
        *[
            "1588615855070",
            "-1500",
            "2021-02-29",
            "2020-05-04 25:00:00",
            "yesterday",
            "",
            None,
        ],
        "9" * 30,
    ]
    flags = ["true", "True", "TRUE ", "yes", "1", "", None]
    columns = {
        "rating": numbers,
        "helpful_vote": numbers[::-1],
        "timestamp": timestamps,
    }
    columns |= {"verified_purchase": flags, "text": TEXTS, "user_id": USER_IDS}
    columns |= {"asin": ASINS, "parent_asin": ASINS}
    return [
        {"row_id": i}
        | {name: values[i % len(values)] for name, values in columns.items()}
        for i in range(40)
    ]


def _tables() -> dict[str, pyarrow.Table]:
    to_table = pyarrow.Table.from_pylist
    return {
        "raw_reviews": to_table(_raw_reviews(), to_arrow_schema(REVIEW_SCHEMA)),
        "review_feed": to_table(_review_feed(), to_arrow_schema(FEED_SCHEMA)),
        "product_metadata": to_table(
            _product_metadata(), to_arrow_schema(CATALOG_SCHEMA)
        ),
        "untyped_reviews": to_table(_untyped_reviews()),
        "review_lines": to_table(
            [
                {"file_name": name, "line_no": line_no, "line": line}
                for name, lines in _json_lines().items()
                for line_no, line in enumerate(lines, start=1)
            ]
        ),
        "review_csv_records": to_table(
            [
                {"file_name": name, "record_no": record_no, "record_text": record}
                for name, records in _csv_files().items()
                for record_no, record in enumerate(records)
            ]
        ),
        "metadata_lines": to_table(
            [
                {"folder": folder, "file_name": name, "line_no": line_no, "line": line}
                for (folder, name), lines in _metadata_files().items()
                for line_no, line in enumerate(lines, start=1)
            ]
        ),
    }


def write_tables(folder: Path, with_rows: bool = True) -> str:
    """Write all seven tables to ``folder`` as Parquet and return its path."""
    for name, table in _tables().items():
        pyarrow.parquet.write_table(
            table if with_rows else table[:0], folder / f"{name}.parquet"
        )
    return str(folder)
