"""Reports match hand-computed results on a small synthetic dataset.

There are three businesses in one state. `pizza` occurs in two of them, and `sushi`, `oven` and `soup` in one each.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nearkin.plans import profiles, text
from nearkin.streaming.reviews import stream_weekly_top_terms
from tests.compare import assert_rows_equal

COMMON, RARE = math.log(3 / 2), math.log(3)
TABLES = {
    "businesses": (
        ("business_id", "state", "city"),
        [("a", "NV", "Ely"), ("b", "NV", " ELY"), ("c", "NV", "Elko")],
    ),
    "reviews": (
        ("review_id", "business_id", "date", "text"),
        [
            ("r1", "a", "2019-05-01", "The pizza"),
            ("r2", "a", "2021-05-01", "pizzas, sushi"),
            ("r3", "b", "2020-05-01", "pizzas ovens"),
            ("r4", "c", "2020-05-01", "soup"),
        ],
    ),
    "review_lines": (
        ("line_id", "received_at", "line"),
        [
            (
                day,
                datetime(2024, 1, day, tzinfo=timezone.utc),
                json.dumps({"business_id": "a", "text": review_text}),
            )
            for day, review_text in [(10, "pizza pizzas unheard"), (12, "soup")]
        ],
    ),
    "stop_lines": (("line_no", "line"), [(0, "the")]),
    "stem_lines": (
        ("line_no", "line"),
        [(0, "pizzas pizza"), (1, "ovens oven"), (2, "soups soup")],
    ),
}


@pytest.fixture(scope="module")
def tiny_site(tmp_path_factory):
    site_dir = tmp_path_factory.mktemp("tiny")
    for name, (columns, rows) in TABLES.items():
        pq.write_table(
            pa.table(list(zip(*rows)), names=columns), site_dir / f"{name}.parquet"
        )
    return str(site_dir)


def test_business_text_drift(spark, tiny_site):
    expected = [("NV", "a", 2021, 2019, COMMON / math.hypot(COMMON, RARE))]
    assert_rows_equal(profiles.business_text_drift(spark, tiny_site), expected)


def test_representative_reviews(spark, tiny_site):
    score = (
        (2 * COMMON**2 + RARE**2)
        / math.hypot(COMMON, RARE)
        / math.hypot(2 * COMMON, RARE)
    )
    expected = [
        ("NV", "a", "r2", score, 2),
        ("NV", "b", "r3", 1.0, 1),
        ("NV", "c", "r4", 1.0, 1),
    ]
    assert_rows_equal(profiles.representative_reviews(spark, tiny_site), expected)


def test_city_keywords(spark, tiny_site):
    term_freqs = [
        ("ely", 1, "pizza", 0.6),
        ("ely", 2, "oven", 0.2),
        ("ely", 3, "sushi", 0.2),
        ("elko", 1, "soup", 1.0),
    ]
    assert_rows_equal(
        profiles.city_keywords(spark, tiny_site),
        [("NV", *row, term_freq * math.log(2)) for *row, term_freq in term_freqs],
    )


def test_stem_usage(spark, tiny_site):
    usage = [
        ("pizza", ["pizzas"], 1, 2),
        ("oven", ["ovens"], 1, 1),
        ("soup", ["soups"], 0, 0),
    ]
    assert_rows_equal(
        text.stem_usage(spark, tiny_site), [(*row, False, False) for row in usage]
    )


def test_weekly_top_terms(spark, tiny_site):
    top_terms = [(day, "pizza", 2, 2 * COMMON) for day in (4, 5)] + [
        (day, "soup", 1, RARE) for day in range(6, 13)
    ]
    expected = [
        ("NV", date(2024, 1, day), 1, *top_term) for day, *top_term in top_terms
    ]
    assert_rows_equal(stream_weekly_top_terms(spark, tiny_site, n=1), expected)
