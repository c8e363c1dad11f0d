"""Generate a small test archive consisting mostly of edge cases. All data is synthetic."""

import csv
import io
import math
import random

import pyarrow.parquet as pq

from postlens.schema import POST_COLUMNS
from postlens.sources.archive import SCHEMAS
from tests.helpers import make_arrow_table, at, response

LARGE_ID = 1_790_000_000_000_000_000
COMPANIES = ["quibrex", "quibrex", "quibrex", "tavenor", "007", "año & co/x=1: 50%"]
IDS = [None, 0, 5, 2**63 - 1, *range(LARGE_ID, LARGE_ID + 70)]
USERS = [None, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, LARGE_ID]
HANDLES = [
    None,
    "",
    "ana",
    "Ana",
    " ana",
    "bo",
    "OndrelaNews",
    "xONDRELAx",
    "ondrelanews2",
]
LANGUAGES = [None, "", "es", "ES", "en", " ", "hi", "HI", "tl", "in", "id"]
LOCATION_STRINGS = [
    None,
    "",
    " ",
    "N/A",
    'say "hi" * now',
    "a\nb",
    "a\r\nb",
    "c:\\d\\",
    '"',
    '\\"',
    "#1",
]
TAGS = [None, [], [None], [""], ["IA", "ia", None], ["Año", "ano"], ["x"]]
TEXT_FRAGMENTS = [
    *(
        "bueno",
        "BUENO",
        "malo",
        "Malo,malo",
        "meh",
        "año",
        "AÑO",
        "ano",
        "x²",
        "さわ",
        "palabra",
    ),
    *(
        "@ana",
        "@Ana@bo",
        "a@mail.example",
        "@@bo",
        "ñ@bo_1",
        "#malo",
        "http://t.example/malo",
    ),
    *(
        "QUIBREX",
        "#tavenor",
        "100%",
        "(.*)",
        "\U0001f600",
        "e\u0301",
        "\U00020000" * 4,
        '"',
        "*",
    ),
]
WHITESPACE = [" ", " ", "  ", "\t", "\n", "\r", "\xa0", "\u3000", "\x1f", "\x85", ""]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "hace 2 h",
        "2023-02-30 08:00:00+00:00",
        "2024-05-01 10:00:00",
        "2024-05-01",
    ),
    *(
        "2024-03-01 01:00:00+02:00",
        "2024-05-01 23:30:00-05:00",
        "2024-05-01 10:00:00+00:00",
    ),
    *(
        "2024-05-01 10:00:00Z",
        " 2024-05-01 10:00:00+00:00",
        "2024-05-01 10:00:00+00:00\n",
    ),
]
NUMERIC_STRINGS = [
    "",
    "N/A",
    "0",
    "007",
    "120.0",
    "120.5",
    "1.26e+18",
    "-3",
    " 4",
    "9" * 19,
    "5\n",
    "٣",
]
RESPONSES = [
    *(None, [], [None], [[]], response(0.5, 0.5), [[None, None, None]]),
    *(
        response(None, 0.5, 0.5),
        response(math.nan, 0.0, 0.0),
        response(0.0, 0.0, math.inf),
    ),
    *(
        response(0.25, 0.1, 0.65),
        response(0.8125, 0.0625, 0.125),
        response(0.5, 0.0, 0.5),
    ),
    *(
        response(0.85, 0.1, 0.05),
        response(9.0, 0.0, 1.0, math.nan) + response(0.0, 0.0, 1.0),
    ),
    *[response(0.1, 0.1, 0.8)] * 8,
]


def write_archive(output_dir, seed=0, size=400):
    """Write all twelve tables as Parquet. With ``size=0``, only the lookup tables have rows."""
    for name, rows in _generate_tables(random.Random(seed), size).items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng, size):
    choice = rng.choice

    def generate_post_attribute_rows(values):
        return [
            (3 * n - 50, choice(COMPANIES), choice(IDS), choice(values))
            for n in range(size)
        ]

    sentiment_labels = [None, "positivo", "Positivo", "Neutral", "Negativo", "Negativo"]
    pages = [
        _random_page(rng, crawl_index, n)
        for crawl_index in range(6)
        for n in rng.sample(range(99), size // 20)
    ]
    return {
        "posts": [{**_random_post(rng), "row_no": 2 * n - 9} for n in range(size)],
        "search_pages": pages + pages[::7],
        "csv_records": [(5 * n, *_random_csv_record(rng)) for n in range(size)],
        "model_outputs": generate_post_attribute_rows(RESPONSES),
        "post_locations": generate_post_attribute_rows([None, 1, 1, 2, 3, 4, 99]),
        "post_topics": generate_post_attribute_rows([None, 1, 1, 2, 3, 99]),
        "hand_labels": [
            (choice(IDS), choice(COMPANIES), choice(sentiment_labels))
            for _ in range(size)
        ],
        "known_users": [
            (1, "ANA", None),
            (2, None, at()),
            (3, "bo", at(days=999)),
            (9, "", None),
        ],
        "companies": [
            ("quibrex", "QuiBrex", 1),
            ("007", "(.*)", None),
            (COMPANIES[-1], "año", 2),
            ("silent", "", 3),
        ],
        "locations": [
            (1, "Villa", "A"),
            (2, "Villa", "B"),
            (3, "N/A", None),
            (4, "Sur", None),
        ],
        "topics": [(1, "empleo"), (2, "empleo"), (3, "N/A"), (4, "nube")],
        "model_terms": [
            ("bueno", 60, 0, 0),
            ("malo", 0, 0, 25),
            ("año", 1, 2, 0),
            ("x²", 0, 9, 1),
        ],
    }


def _text(rng):
    words = "".join(
        rng.choice(TEXT_FRAGMENTS) + rng.choice(WHITESPACE)
        for _ in range(rng.randrange(1, 7))
    )
    return rng.choices(
        [None, "", " ", "\U0001f600", words * 900, words], [2, 2, 2, 2, 1, 40]
    )[0]


def _random_post(rng):
    choice = rng.choice
    created_at = at(
        days=choice([-62, 0, 0, 0, 0, 1, 9, 30, 60, 61]),
        minutes=choice([690, 705, 720, 750, 780, 795]),
        microseconds=choice([0, 0, 0, 1, -1]),
    )
    return {
        **{
            name: choice([None, 0, 1, 7, 2**40])
            for name in POST_COLUMNS
            if name.endswith("_count")
        },
        "company": choice(COMPANIES),
        "user_id": choice(USERS),
        "username": choice(HANDLES),
        "id": choice(IDS),
        "created_at_datetime": choice([None, *[created_at] * 9]),
        "text": _text(rng),
        "lang": choice(LANGUAGES),
        "location": choice(LOCATION_STRINGS),
        "hashtags": choice(TAGS),
        "in_reply_to": choice([None] * 9 + IDS),
        "quote": choice([None, "", '<Post id="1">']),
    }


def _random_page(rng, crawl_index, page_no):
    def random_entry():
        post = _random_post(rng)
        user = {**post, "id": post["user_id"], "screen_name": post["username"]}
        overrides = {
            "user": rng.choice([None, user, user]),
            "created_at_datetime": rng.choice(TIMESTAMP_STRINGS),
        }
        return rng.choices([None, {}, {**post, **overrides}], [1, 1, 12])[0]

    entries = rng.choice([None, [], [random_entry() for _ in range(9)]])
    return (
        f"crawl-{crawl_index}",
        COMPANIES[crawl_index],
        page_no,
        at(microseconds=rng.randrange(3)),
        entries,
    )


def _random_csv_record(rng):
    choice = rng.choice
    values = {
        **{name: choice(NUMERIC_STRINGS) for name in POST_COLUMNS},
        "username": choice(HANDLES),
        "id": choice([choice(NUMERIC_STRINGS), choice(IDS), choice(IDS)]),
        "created_at_datetime": choice(TIMESTAMP_STRINGS),
        "text": _text(rng),
        "lang": choice(["N/A", *LANGUAGES]),
        "location": choice(LOCATION_STRINGS),
        "hashtags": choice(
            ["", "N/A", "[]", "['a']", "['a', 'año', 'a']", "['a','b']", "['cut"]
        ),
        "quote": choice(["N/A", *LOCATION_STRINGS]),
    }
    full_row = list(values.values())
    fields = choice(
        [
            *[full_row] * 9,
            full_row[:2],
            full_row[:14],
            [*full_row, ""],
            full_row[10:],
            POST_COLUMNS,
        ]
    )
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="*", lineterminator="\r\n").writerow(fields)
    dataset = choice(["quibrex", "quibrex", "quibrex", "quibrex2", "007", "ensayo"])
    return f"raw/{dataset}/{rng.randrange(2)}.csv", buffer.getvalue().removesuffix(
        "\r\n"
    )
