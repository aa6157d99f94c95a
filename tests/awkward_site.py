"""Site tables extended with edge-case rows. All added rows, including the corrupt lines, are synthetic test data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2024, 2, 1, 12, tzinfo=timezone.utc)


def _review(
    review_id: str,
    user_id: str | None,
    business_id: str | None,
    text: str | None,
    **overrides,
) -> dict:
    row = {
        "review_id": review_id,
        "user_id": user_id,
        "business_id": business_id,
        "text": text,
    }
    return {"stars": "5", "date": "2020-05-05", **row, **overrides}


def _lines(lines: list[dict | str | None]) -> list[dict]:
    """Build raw line records in pairs that share a timestamp, with the pairs in reverse chronological order."""
    texts = [json.dumps(line) if isinstance(line, dict) else line for line in lines]
    return [
        {"line_id": i, "received_at": NOON - timedelta(hours=i // 2), "line": text}
        for i, text in enumerate(texts)
    ]


def _requests(rows: list[tuple]) -> list[dict]:
    columns = ["request_id", "requested_at", "user_id", "state", "business_id"]
    return [
        dict(zip(columns, (request_id, NOON + timedelta(seconds=offset), *rest)))
        for request_id, offset, *rest in rows
    ]


EXTRA_ROWS = {
    "businesses": [
        {
            "business_id": "two-states",
            "state": "QV",
            "city": " Edge Town ",
            "stars": "2",
        },
        {
            "business_id": "two-states",
            "state": "ZK",
            "city": "edge town",
            "stars": "4.55",
            "review_count": "2\n",
        },
        {
            "business_id": "two-cities",
            "state": "QV",
            "city": "EDGE TOWN",
            "stars": "4.0",
            "review_count": "0000000002",
        },
        {
            "business_id": "two-cities",
            "state": "QV",
            "city": "Elsewhere",
            "stars": "1.0",
            "review_count": "002",
        },
        {"business_id": "twin-a", "state": "QV", "city": "Edge Town", "stars": "5"},
        {"business_id": "twin-a", "state": "QV", "city": "Edge Town", "stars": "5"},
        {"business_id": "twin-B", "state": "QV", "city": "Edge Town", "stars": "3.0"},
        {"business_id": "silent", "state": "QV", "city": "Edge Town"},
        {"business_id": "unreviewed", "state": "QV", "city": "  "},
        {"business_id": "", "state": "QV", "city": "Edge Town"},
        {"business_id": "stateless", "city": "Edge Town"},
        {"business_id": "only-silent", "state": "a/b=c%", "city": "Edge Town"},
        {"business_id": "only-unreviewed", "state": "007"},
    ],
    "reviews": [
        *[
            _review(
                "copied",
                "fan",
                "two-states",
                "Pizzas, PIZZA and naïve café\x0bwi-fi don't",
            )
        ]
        * 3,
        _review(
            "dotted",
            "fan",
            "two-cities",
            "İstanbul pizza oven a\U0001d4b6b a寿b\fovens",
            date="2021-02-29",
        ),
        _review(
            "later",
            "fan",
            "two-cities",
            "ovens ovens pasta",
            stars="5\n",
            date="2023-01-01",
        ),
        _review(
            "earlier", "critic", "two-cities", "sushi", stars="1", date="2015-01-01"
        ),
        _review(
            "twin-1",
            "critic",
            "twin-a",
            "pizza pasta rolls",
            stars="2",
            date="2020-5-5",
        ),
        _review("twin-2", "", "twin-B", "rolls PASTA pizza", date="2020-05-05\n"),
        _review("null-text", "fan", "silent", None, stars=None, date=None),
        _review("no-terms", "critic", "silent", "and 123 ..."),
        _review("blank-id", None, "", "sushi rolls pizza"),
        _review("no-state", "fan", "stateless", "pizza"),
        _review("no-business", "fan", None, "pizza"),
        _review("quiet", "fan", "only-silent", ""),
    ],
    "reviewers": [
        {"user_id": "fan"},
        {"user_id": "fan"},
        {"user_id": "", "name": "", "review_count": "1"},
    ],
    "stop_lines": [
        {"line_no": -1, "line": "and"},
        {"line_no": -2, "line": "don't"},
        {"line_no": -3, "line": "Pasta"},
    ],
    "stem_lines": [
        {"line_no": -1, "line": "Pizzas, -> pizza (plural)"},
        {"line_no": -2, "line": "pizzas pie"},
        {"line_no": -3, "line": "rolls and"},
        {"line_no": -4, "line": "ovens pizzas"},
        {"line_no": -5, "line": "sushi"},
    ],
    "review_lines": _lines(
        [
            _review("copied", "fan", "newcomer", "moved pizza"),
            _review("copied", "fan", "newcomer", "moved pizza pasta"),
            _review("copied", "fan", "twin-a", "an older edit"),
            _review("no-terms", "critic", "silent", "and 123 ..."),
            {"review_id": "earlier"},
            _review("fresh", "fan", "twin-a", None, date="2024-01-24"),
            _review("fresher", "critic", "two-states", "sushi", date="2024-01-25"),
            {"business_id": "twin-a", "text": "pizza without an id"},
            {"review_id": "nested", "text": ["pizza"]},
            '{"review_id":"one"}{"review_id":"two"}',
            None,
        ]
    ),
    "business_lines": _lines(
        [
            {"business_id": "newcomer", "state": "QV", "category": ""},
            {
                "business_id": "two-states",
                "state": "QV",
                "city": " Edge Town ",
                "stars": 2,
                "category": 7,
            },
            {
                "business_id": "twin-a",
                "state": "QV",
                "city": "Edge Town",
                "stars": 5,
                "category": ["Pizza"],
            },
            {
                "business_id": "two-cities",
                "state": "QV",
                "city": "Elsewhere",
                "stars": 1.0,
                "review_count": "002",
            },
            {"business_id": "silent-newcomer", "state": "QV"},
            {"business_id": "twin-a", "state": "ZK", "category": "Pizza"},
            {"state": "QV"},
        ]
    ),
    "rec_requests": _requests(
        [
            (1, 0, "fan", "QV", "twin-a"),
            (1, 0, "fan", "QV", "twin-a"),
            (2, 3600, "fan", "QV", "twin-a"),
            (3, 5401, "fan", "QV", "silent"),
            (4, 0, None, "QV", ""),
            (5, 0, "", "QV", None),
            (6, 0, "fan", "ZK", "two-states"),
            (7, 0, "fan", "007", "only-unreviewed"),
            (8, 0, "critic", "QV", "unreviewed"),
            (9, 0, "critic", "QV", "stateless"),
            (99_000_000_000, 1800, "fan", "QV", "two-cities"),
        ]
    ),
    "searches": [
        {
            "search_id": 1,
            "searched_at": NOON,
            "state": "QV",
            "phrase": "PIZZAS pizza sushi unheard",
        },
        {"search_id": 2, "searched_at": NOON, "state": "QV", "phrase": "sushi pizza"},
        {"search_id": 3, "searched_at": NOON, "state": "QV", "phrase": "sushi pizza"},
        {"search_id": 4, "searched_at": NOON, "state": "QV"},
        {"search_id": 5, "searched_at": NOON, "phrase": "pizza"},
    ],
    "documents": [{"doc_id": -1}, {"doc_id": -2, "text": "123"}],
    "embeddings": [
        {"vec_id": -1, "label": 0},
        {"vec_id": -2, "label": 1, "embedding": [0.0] * 64},
        {"vec_id": -3, "label": 2, "embedding": [1.0] * 63},
        {"vec_id": -4, "label": 3, "embedding": [1.0] * 63 + [float("nan")]},
        {"vec_id": -5, "label": 4, "embedding": [1.0] * 63 + [float("-inf")]},
        {"vec_id": -6, "label": 5, "embedding": [1.0] * 63 + [None]},
        {"vec_id": -7, "label": 6, "embedding": [1e-12] * 64},
        {"vec_id": -8, "embedding": [0.25] * 64},
    ],
}


def write_edge_case_site(source_dir: str, target_dir: Path) -> None:
    """Copy the tables from `source_dir` to `target_dir`, appending the edge-case rows."""
    for name, rows in EXTRA_ROWS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
