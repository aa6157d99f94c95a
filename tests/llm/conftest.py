"""Corpus fixtures for the report and pipeline tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with 1,000 documents and their related tables, plus synthetic edge-case rows."""
    folder = tmp_path_factory.mktemp("corpus")
    urls = [
        None,
        "example.com/en/",
        "HTTP://WWW.Example.COM/en/",
        "http://example.net?/fr/",
    ]
    extra_rows = {
        "documents": [
            {"doc_id": 10_000 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS[:-2])
        ],
        "pages": [{"page_id": -i, "url": url} for i, url in enumerate(urls, 1)],
        "embeddings": [
            {"vec_id": -i, "embedding": [9.0] * 63 + [i], "label": 0} for i in (1, 2, 3)
        ],
        "benchmark": [
            {"item_id": 100 + i, "text": text}
            for i, text in enumerate([None, "?", "ONE, two"])
        ],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(
            os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")
        )
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="session")
def stored_docs(corpus_dir: str) -> dict[int, dict]:
    """Return the documents in `corpus_dir`, keyed by doc_id."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
