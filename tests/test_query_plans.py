"""Physical plans include the optimizations needed to scale to large datasets."""

from __future__ import annotations

import re

import pytest

from nearkin.plans import documents, markets, recommend, steps, vocabulary


@pytest.fixture
def plan_of(all_plans, capsys):
    """Provide a function that returns a DataFrame's formatted physical plan.

    It first asserts that no plan in the job has a Cartesian product, nested loop join or scalar Python UDF.
    """

    def explain(df):
        assert not re.findall("CartesianProduct|NestedLoop|EvalPython", all_plans(df))
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_preprocessing_prunes_columns_and_avoids_hash_partitioning(
    spark, site, plan_of
):
    plan = plan_of(steps.preprocess_reviews(spark, site))
    assert "ReadSchema: struct<business_id:string,text:string>" in plan
    assert "hashpartitioning" not in plan


def test_state_filter_is_pushed_down_to_scan(spark, site, plan_of):
    assert "EqualTo(state,QV)" in plan_of(
        steps.businesses_in_state(spark, site, state="QV")
    )


def test_state_vocabulary_uses_partial_aggregation_and_local_top_n(
    spark, site, plan_of
):
    plan = plan_of(vocabulary.state_vocabulary(spark, site))
    assert (
        "partial_count" in plan
        and "_shortlist" in plan
        and "SinglePartition" not in plan
    )


@pytest.mark.parametrize(
    "job", [recommend.similar_businesses, markets.city_competitors]
)
def test_top_n_limit_is_applied_before_shuffle(spark, site, plan_of, job):
    assert (
        "row_number(), " in (plan := plan_of(job(spark, site))) and ", Partial" in plan
    )


@pytest.mark.parametrize("job", [steps.index_documents, documents.business_documents])
def test_row_numbering_uses_range_partitions(spark, site, plan_of, job):
    plan = plan_of(job(spark, site))
    assert "_range" in plan and "SinglePartition" not in plan


def test_main_job_avoids_grouped_map_udfs(spark, site, all_plans):
    plans = all_plans(recommend.similar_businesses(spark, site))
    assert "MapInArrow" in plans and "GroupsIn" not in plans


def test_main_job_scans_reviews_once(spark, site, all_plans):
    assert (
        all_plans(recommend.similar_businesses(spark, site)).count("/reviews.parquet")
        == 1
    )


def test_main_job_triggers_bounded_number_of_spark_jobs(spark, small_site, count_jobs):
    assert (
        count_jobs(lambda: recommend.similar_businesses(spark, small_site).collect())
        <= 35
    )
