"""Five-stage pipeline that turns raw documents into token ids for training. Each stage reads the previous one's output.

Every stage takes (spark, docs, sf_dir). All but the last preserve the `documents` schema: doc_id, text, lang, source,
n_chars and any extra columns, which pass through unchanged regardless of their names.
Every stage accepts an empty table, and no stage truncates text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from nearkin.llm.language import UNDETERMINED, fit_language_model, identify_languages
from nearkin.llm.mixing import mix_rows
from nearkin.llm.personal_data import detect_pii, redact_spans
from nearkin.llm.reports import (
    MIX_MAX_COPIES,
    MIX_VOLUME,
    PIECE_MODEL,
    resolve_tokenizer_path,
    round_robin_weights,
)
from nearkin.llm.sentence_pieces import encode_texts
from nearkin.llm.simhash import drop_near_duplicates
from nearkin.sources.files import exists
from nearkin.sources.tables import read_table, repartition_small_scan
from nearkin.sources.workspace import output_folder

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and keep documents that score at least `MIN_LANGUAGE_SCORE`.

    Texts that are null or contain no letters are dropped, as are all rows if none is labelled. Unlabelled documents
    are classified like any other. Retained rows are unchanged, and duplicates are preserved.
    """
    docs = repartition_small_scan(docs)
    predictions = identify_languages(
        _with_row_struct(docs, "text"), fit_language_model(docs)
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_identified).select("row.*")


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster connected by a SimHash Hamming distance of at most 4.

    Duplicate rows collapse to one, null ids sort last, and all texts without words form a single cluster.
    """
    return drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=4, max_distance=4
    )


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a type placeholder such as `[EMAIL]`, and recompute `n_chars` for redacted texts.

    No rows are dropped. Rows without PII or without text are unchanged.
    """
    detected = detect_pii(
        _with_row_struct(repartition_small_scan(docs), "doc_id", "text")
    )
    redacted = detected.select(
        "row", "spans", redact_spans(col("row.text"), col("spans")).alias("text")
    )
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("row.n_chars"))
    return _expand_row_struct(
        redacted,
        col("row").withField("text", col("text")).withField("n_chars", n_chars),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, gets its target share of words.

    A document appears at most twice and keeps its id. Duplicate rows count separately and get the same copy count.
    """
    return mix_rows(
        repartition_small_scan(docs),
        round_robin_weights(docs),
        volume=MIX_VOLUME,
        max_copies=MIX_MAX_COPIES,
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, lang, source, token_ids, n_tokens, is_lossless) for every row, including BOS and EOS ids.

    `is_lossless` is true if the ids decode to exactly the original text. Null text is encoded as an empty string.
    """
    encoded = encode_texts(
        repartition_small_scan(docs),
        resolve_tokenizer_path(PIECE_MODEL),
        round_trip=True,
    )
    is_lossless = col("decoded") == coalesce("text", lit(""))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        is_lossless.alias("is_lossless"),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("pii", redact_pii),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `<sf_dir>/documents.parquet` and return the final result.

    Each stage is checkpointed as Parquet in a new folder under `output` (default: the shared folder) and read back by
    the next stage, so losing an executor never recomputes an earlier stage. A rerun with the same `output` skips
    completed stages, so use a different `output` for different input documents.
    """
    output_dir = output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = _resolve_stage_path(spark, f"{output_dir}/{stage_number}-{name}")
        if not exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _resolve_stage_path(spark: SparkSession, base_path: str) -> str:
    """Return a stage's output path. Incomplete output is left in place, and each retry gets a numeric suffix."""
    path, attempt = base_path, 1
    while exists(spark, path) and not exists(spark, f"{path}/_SUCCESS"):
        attempt += 1
        path = f"{base_path}.{attempt}"
    return path


def _with_row_struct(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's input columns plus a `row` struct that keeps the original columns from being overwritten."""
    return docs.select(struct("*").alias("row"), *input_columns)


def _expand_row_struct(df: DataFrame, row: Column) -> DataFrame:
    return df.select(row.alias("row")).select("row.*")
