"""Jobs succeed on empty tables and on identical texts that produce an all-zero TF-IDF matrix."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nearkin.plans import documents, evaluation, latent, quality, search
from nearkin.streaming import reviews
from tests.compare import assert_rows_equal


def write_modified_site(site, output_dir, transform):
    for table_path in Path(site).glob("*.parquet"):
        pq.write_table(
            transform(pq.read_table(table_path)), output_dir / table_path.name
        )
    return str(output_dir)


@pytest.fixture
def empty_site(site, tmp_path):
    return write_modified_site(site, tmp_path, lambda table: table.slice(0, 0))


@pytest.fixture
def monotonous_site(site, tmp_path):
    def with_constant_text(table):
        if "text" not in table.column_names:
            return table
        return table.drop_columns("text").append_column(
            "text", pa.repeat("same words", len(table))
        )

    return write_modified_site(site, tmp_path, with_constant_text)


def test_reports_return_zero_counts_for_empty_tables(spark, empty_site):
    assert_rows_equal(
        quality.validate_reviews(spark, empty_site).drop("problem"), [(0, 0)] * 8
    )
    assert_rows_equal(
        documents.approx_corpus_counts(spark, empty_site), [("all", "", 0, 0, 0, 0)]
    )
    assert_rows_equal(
        evaluation.next_review_hit_rate(spark, empty_site),
        [(n, 0, 0, 0, None, None) for n in (1, 5, 10)],
    )


@pytest.mark.parametrize("job", [reviews.stream_review_upsert])
def test_job_returns_no_rows_for_empty_tables(spark, empty_site, job):
    assert job(spark, empty_site).isEmpty()


def test_all_zero_matrix_yields_null_vectors_and_no_matches(
    spark, monotonous_site, model
):
    assert_rows_equal(
        latent.latent_business_vectors(spark, monotonous_site),
        [(doc_id, None, None, None) for doc_id in model.ids],
    )
    assert search.latent_search(spark, monotonous_site).isEmpty()
