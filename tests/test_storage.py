"""Tests for persisted job output and recovery from interrupted runs."""

from __future__ import annotations

import json
import shutil
from hashlib import sha256
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from nearkin import LatentModel, write_recommendations
from nearkin.plans import documents, ingest, ingest_sql, latent, recommend
from nearkin.plans.site import Site
from nearkin.plans.site_sql import terms_sql
from nearkin.sources.increments import TOMBSTONE_COLUMN, IncrementalStore
from nearkin.sources.sinks import read_stored, overwrite_partition, write_table
from nearkin.sources.versions import VersionStore
from nearkin.sources.workspace import output_folder, shared_folder
from tests.compare import assert_matches_sql, assert_rows_equal, query_site


def test_edge_case_partition_values_do_not_collide(spark, tmp_path):
    states = ["QV", "qv", "QV ", "", "007", "a/b=c%", "x" * 400]
    df = spark.createDataFrame(list(enumerate(states)), "id int, state string")
    assert_rows_equal(
        write_table(df, str(tmp_path), split_by="state"), enumerate(states)
    )
    assert len(
        {partition_dir.name.lower() for partition_dir in tmp_path.glob("part=*")}
    ) == len(states)
    assert_rows_equal(read_stored(spark, str(tmp_path), only=""), [(3, "")])
    assert_rows_equal(
        overwrite_partition(df.limit(0), str(tmp_path), "QV"),
        list(enumerate(states))[1:],
    )


def test_single_partition_read_and_overwrite_skip_other_partitions(
    spark, site, tmp_path
):
    stored_df = documents.reviews_by_state(spark, site, output=str(tmp_path))
    all_rows = stored_df.collect()
    table_path = tmp_path / "reviews-by-state"
    other_files = [
        file
        for file in table_path.glob("part=*/*.parquet")
        if not file.parent.name.startswith("part=ZK_")
    ]
    assert_rows_equal(
        documents.reviews_by_state(spark, site, output=str(tmp_path), state="ZK"),
        all_rows,
    )
    assert other_files
    for file in other_files:
        assert file.exists()
        # Corrupt the file so the read fails if its partition is not pruned.
        file.write_text("not Parquet")
    partition_df = read_stored(spark, str(table_path), stored_df.schema, only="ZK")
    assert_rows_equal(partition_df, [row for row in all_rows if row["state"] == "ZK"])


@pytest.mark.parametrize("format", ["parquet", "json", "csv"])
def test_recommendations_are_replaced_only_in_overwrite_mode(spark, tmp_path, format):
    rows = [(1, "b1", 1.0), (2, "b2", -0.1234567890123)]
    path = f"{tmp_path}/lists"
    ranked_df = spark.createDataFrame(
        rows, "rank int, business_id string, score double"
    )
    assert_rows_equal(write_recommendations(ranked_df, path, format), rows, 0.0)
    with pytest.raises(AnalysisException, match="already exists"):
        write_recommendations(ranked_df, path, format)
    assert_rows_equal(
        write_recommendations(ranked_df.filter("rank = 1"), path, format, "overwrite"),
        rows[:1],
    )


def test_output_defaults_to_checkpoint_or_warehouse_dir_and_rejects_local_path_on_cluster(
    spark,
):
    assert output_folder(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    mock_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}, sparkContext=mock_context
    )
    assert (
        [shared_folder(mock_session)]
        == checkpoint_dirs
        == ["hdfs:///warehouse/nearkin-checkpoints"]
    )
    mock_session.conf["spark.sql.warehouse.dir"] = "file:/home/spark-warehouse"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_session)


def test_incremental_store_reads_full_snapshot_before_and_after_compaction(
    spark, tmp_path
):
    store, expected = IncrementalStore(
        VersionStore(spark, str(tmp_path)), {"t": ["key"]}, compact_every=3
    ), {1: "a"}
    store.publish(
        {"t": spark.createDataFrame(expected.items(), "key int, value string")}
    )
    for changes in [
        {2: "b", 3: "c"},
        {1: None, 2: "B"},
        {1: "again", 3: None},
        {2: None, 9: None},
    ]:
        changes_df = spark.createDataFrame(changes.items(), "key int, value string")
        version = store.publish(
            {"t": changes_df.withColumn(TOMBSTONE_COLUMN, changes_df["value"].isNull())}
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows_equal(store.read(version, "t"), expected.items())
    assert version.facts["last_whole"] == 4 and version.table("t").count() == 2


def test_malformed_lines_are_quarantined_unchanged_or_raise_in_strict_mode(
    spark, site, tmp_path
):
    with pytest.raises(PySparkException, match="bad JSON line"):
        ingest.ingest_reviews(spark, site, output=str(tmp_path), strict=True)
    assert VersionStore(spark, str(tmp_path)).latest() is None

    ingest.ingest_reviews(spark, site, output=str(tmp_path))
    malformed_rows = query_site(
        site,
        "SELECT line_id, line FROM review_lines NATURAL JOIN decoded_reviews WHERE NOT is_good",
    )
    quarantine_df = VersionStore(spark, str(tmp_path)).latest().table("quarantine")
    assert_rows_equal(
        quarantine_df.drop("reason"), [row.values() for row in malformed_rows]
    )


@pytest.mark.parametrize(
    ("name", "upsert", "sql"),
    [
        ("reviews", ingest.upsert_reviews, ingest_sql.UPSERT_REVIEWS),
        ("businesses", ingest.upsert_businesses, ingest_sql.UPSERT_BUSINESSES),
    ],
    ids=["reviews", "businesses"],
)
def test_upsert_recovers_from_interruption_and_is_idempotent(
    spark, site, tmp_path, stop_before_publishing, name, upsert, sql
):
    store = VersionStore(spark, str(tmp_path))
    with stop_before_publishing(store.folder(2)):
        upsert(spark, site, output=store.path)
    assert store.numbers() == [1] and not store.latest().table(name).isEmpty()

    merged_df = upsert(spark, site, output=store.path)
    assert_matches_sql(merged_df, site, sql)
    assert (
        store.latest().table(name).count()
        == merged_df.filter("change NOT IN ('kept', 'absent')").count()
    )
    rerun_df = upsert(spark, site, output=store.path)
    assert store.latest().table(name).isEmpty()
    assert_rows_equal(
        rerun_df.filter("change IN ('kept', 'absent')").drop("change"),
        merged_df.drop("change").collect(),
    )


def test_incremental_term_counts_are_idempotent_and_match_full_recount(
    spark, site, tmp_path
):
    ingest.incremental_term_counts(spark, site, output=str(tmp_path))
    assert ingest.incremental_term_counts(spark, site, output=str(tmp_path)).isEmpty()
    terms_subquery = terms_sql("merged_reviews")
    recount_sql = f"SELECT business_id, term, count(*) FROM {terms_subquery} WHERE business_id IS NOT NULL GROUP BY ALL"
    counts_store = ingest.open_incremental_store(spark, str(tmp_path), "counts")
    stored_df = counts_store.read(counts_store.store.latest(), "counts")
    assert_rows_equal(
        stored_df, [row.values() for row in query_site(site, recount_sql)]
    )


def test_interrupted_fit_leaves_no_loadable_model(
    spark, site, k, tmp_path, stop_before_publishing
):
    with stop_before_publishing(f"{tmp_path}/v000001"):
        latent.fit_latent_model(spark, site, k=k, output=str(tmp_path))
    with pytest.raises(FileNotFoundError):
        LatentModel.load(spark, str(tmp_path))


def test_stored_model_rejects_mismatched_parameters(spark, site, tmp_path):
    VersionStore(spark, str(tmp_path)).publish({}, {"state": "QV", "k": 5})
    with pytest.raises(ValueError, match="k=5, not 6"):
        Site(spark, site).stored_model(str(tmp_path), "QV", k=6)


def test_resumed_run_reprocesses_only_incomplete_states(
    spark, site, tables, tmp_path, stop_before_publishing
):
    with stop_before_publishing(
        f"{tmp_path}/ZK_x{sha256(b'ZK').hexdigest()[:24]}/v000001"
    ):
        recommend.similar_businesses_every_state(spark, site, output=str(tmp_path))
    committed_files = {
        file
        for manifest in tmp_path.rglob("manifest.json")
        for file in manifest.parent.rglob("*")
    }
    assert len(list(tmp_path.rglob("manifest.json"))) == len(tables.states()) - 1

    expected = [
        (state, rank, seed_id, business_id, score)
        for state in tables.states()
        for seed_id in [tables.most_reviewed(tables.listed(state))]
        for rank, business_id, score in tables.model(state, 200).like(seed_id)
    ]
    assert_rows_equal(
        recommend.similar_businesses_every_state(spark, site, output=str(tmp_path)),
        expected,
        1e-7,
    )
    assert committed_files <= set(tmp_path.rglob("*"))
    committed_states = [
        json.loads(manifest.read_text())["facts"]["state"]
        for manifest in tmp_path.rglob("manifest.json")
    ]
    assert sorted(committed_states) == sorted(tables.states())
    with pytest.raises(ValueError, match="n=10, not 3"):
        recommend.similar_businesses_every_state(spark, site, output=str(tmp_path), n=3)
