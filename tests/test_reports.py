"""Test reports against hand-computed results for a synthetic archive of seven posts rows.

Post 1 has two rows and two scores. Post 2 replies to it, and the unscored post 3 replies to post 2.
Post 5 is from the company's official account, has a null timestamp, and replies to a missing post.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest

from postlens.queries import available_queries, reports
from postlens.sources.archive import SCHEMAS
from tests.helpers import (
    make_arrow_table,
    at,
    sort_rows,
    with_row_numbers,
    response,
    collect_sorted_rows,
)

MAY = {"created_at_datetime": at()}
JUNE = {"created_at_datetime": at(days=31)}
SCORES = [
    (1, (0, 0, 1)),
    (1, (0.75, 0.25, 0)),
    (2, (0, 0.25, 0.75)),
    (3, ()),
    (5, (0.75, 0.25, 0)),
]
INPUT_TABLES = {
    "posts": with_row_numbers(
        [
            {"id": 1, "user_id": 7, "view_count": 999, **MAY},
            {"id": 1, "user_id": 7, "view_count": 10, "favorite_count": 5, **MAY},
            {"id": 2, "user_id": 8, "in_reply_to": 1, "retweet_count": 5, **MAY},
            {"id": 3, "in_reply_to": 2, "view_count": 4, **JUNE},
            {"id": 5, "user_id": 9, "in_reply_to": 99, "favorite_count": 100},
            {"id": None, "user_id": 7, **MAY},
            {"company": "zeta", "id": 1, "user_id": 7, "view_count": 1, **MAY},
        ]
    ),
    "model_outputs": with_row_numbers(
        {"id": post_id, "raw": response(*scores)} for post_id, scores in SCORES
    ),
    "topics": [(1, "pay"), (2, "tech")],
    "post_topics": [
        (1, "acme", 1, 2),
        (2, "acme", 2, 1),
        (3, "acme", 3, 2),
        (4, "acme", 5, 77),
    ],
    "locations": [(1, "Córdoba", "Spain"), (2, "Córdoba", None)],
    "post_locations": [
        (1, "acme", 1, 2),
        (2, "acme", 1, 1),
        (3, "acme", 2, 2),
        (4, "acme", 3, 77),
    ],
    "known_users": [(7, "ana")],
    "companies": [("acme", "Acme", 9), ("zeta", "Zeta")],
    "hand_labels": [
        (1, "acme", "Positivo"),
        (2, "acme", "Negativo"),
        (5, "acme", "Positivo"),
    ],
}
EXPECTED = {
    "post_summary": [
        ("acme", date(2024, 5, 1), 2, 2, 1, 0, 5, 5, 10, 0),
        ("acme", date(2024, 6, 1), 1, 0, 1, 0, 0, 0, 4, 0),
        ("zeta", date(2024, 5, 1), 1, 1, 0, 0, 0, 0, 1, 0),
    ],
    "topic_summary": [
        ("acme", "N/A", 1, 1, 1.0, 0.25),
        ("acme", "pay", 1, 1, -0.5, 0.25),
        ("acme", "tech", 2, 1, 1.0, 0.5),
        ("zeta", "N/A", 1, 0, None, 1.0),
    ],
    "location_summary": [
        ("acme", "Spain", "Córdoba", 1, 0, 1, 0, 0),
        ("acme", "N/A", "Córdoba", 1, 0, 0, 1, 0),
        ("acme", "N/A", "N/A", 2, 0, 1, 0, 1),
        ("zeta", "N/A", "N/A", 1, 0, 0, 0, 1),
    ],
    "company_rollup": [
        ("acme", 4, 3, 14, 0, 2, 1, 0.5),
        ("zeta", 1, 1, 1, 0, 0, 0, None),
        ("ALL", 5, 3, 15, 0, 2, 1, 0.5),
    ],
    "rising_topics": [
        ("acme", "2024-05", 1, 1, "pay", 1, 0, 1),
        ("acme", "2024-05", 2, 2, "tech", 1, 0, 1),
    ],
    "top_authors": [
        ("acme", 1, 7, 1, 5, 1),
        ("acme", 2, 8, 1, 5, -0.5),
        ("zeta", 1, 7, 1, 0, None),
    ],
    "relation_audit": [
        ("acme", "author", 1, 1, 2),
        ("acme", "parent", 2, 1, 1),
        ("acme", "location", 2, 1, 1),
        ("acme", "topic", 3, 0, 1),
        ("acme", "sentiment", 3, 0, 1),
        ("zeta", "author", 1, 0, 0),
        *(
            ("zeta", name, 0, 1, 0)
            for name in ("parent", "location", "topic", "sentiment")
        ),
    ],
    "thread_sentiment": [("acme", 1, 3, 2, 2, 1.0, -0.5)],
    "tune_label_thresholds": [(0.75, 0.3, -0.3, 2, 1, 0, 1)],
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("worked")
    for name, rows in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), archive_dir / f"{name}.parquet"
        )
    return str(archive_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, archive, name):
    assert collect_sorted_rows(available_queries()[name](spark, archive)) == sort_rows(
        EXPECTED[name]
    )


def test_cube_counts_each_post_in_sixteen_grouping_sets(spark, archive):
    cells = collect_sorted_rows(reports.dashboard_cube(spark, archive))
    assert sum(cell[4] for cell in cells) == 16 * 5
    assert set(cells) >= {
        ("ALL", "ALL", "ALL", "ALL", 5, 3, 0.5),
        ("ALL", "2024-05", "ALL", "ALL", 3, 2, 0.25),
        ("ALL", "ALL", "tech", "N/A", 1, 0, None),
        ("acme", "N/A", "N/A", "Neutral", 1, 1, 1.0),
    }
