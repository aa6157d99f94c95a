"""Reports that run each corpus operator on a full table and return compact, comparable rows.

Every report takes a SparkSession and a directory of Parquet tables: `documents`, `pages`, `embeddings`, `benchmark`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnull,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from nearkin.llm.alignment import align_texts, count_pairs
from nearkin.llm.columns import null_to_empty, utf8_size
from nearkin.llm.decontamination import decontaminate
from nearkin.llm.embedding_dedup import find_embedding_groups
from nearkin.llm.language import fit_language_model, identify_languages
from nearkin.llm.lexical_search import search_items
from nearkin.llm.mixing import assign_copies
from nearkin.llm.personal_data import IDENTIFIER_KIND, FORMATS, detect_pii
from nearkin.llm.quality import REPETITIVE, TOO_SHORT, apply_rules
from nearkin.llm.sentence_pieces import encode_texts
from nearkin.llm.sharding import write_shards
from nearkin.llm.simhash import find_simhash_groups
from nearkin.llm.token_counts import count_tokens
from nearkin.llm.url_filter import ALLOW, BLOCK, build_index, filter_urls
from nearkin.operators.ranking import running_offsets
from nearkin.sources.tables import read_table, repartition_small_scan
from nearkin.sources.workspace import output_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Source mix settings: round-robin weights, target word count as a multiple of the corpus size, and maximum copies.
MIX_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_MAX_COPIES = 2.0
# URL filter rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def round_robin_weights(
    docs: DataFrame, weights: tuple[float, ...] = MIX_WEIGHTS
) -> DataFrame:
    """Return (source, weight), assigning weights round-robin to sources sorted by code point, nulls last."""
    sort_key = struct(isnull("source").alias("is_null"), "source").alias("place")
    sources = docs.select("source").distinct().select(lit(0).alias("corpus"), sort_key)
    weight_index = (col("turn") % len(weights)).cast("int")
    numbered = running_offsets(sources, "corpus", "place", lit(1), "turn")
    return numbered.select(
        "place.source", lit(list(weights))[weight_index].alias("weight")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash (4-word shingles) and its group's smallest id at Hamming distance 4."""
    groups = find_simhash_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count, including BOS/EOS, and hashes of its ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_texts(
        _read_documents(spark, data_dir), model_path, packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = TOO_SHORT.rejects(col) | REPETITIVE.rejects(col)
    evaluated = apply_rules(_read_documents(spark, data_dir), report=metrics)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, along with its source's size and target."""
    docs = _read_documents(spark, data_dir)
    mixed = assign_copies(
        docs, round_robin_weights(docs), volume=MIX_VOLUME, max_copies=MIX_MAX_COPIES
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40, output: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards balanced by row count, and report the written records.

    A record's size is its UTF-8 text length plus 16 bytes. The `rows` sharding strategy (column `law`) makes no
    guarantee about a record's assignment when a shard is added, so `grown_shard` is null.
    """
    shards = write_shards(
        _read_documents(spark, data_dir), output_path(spark, output, "shards"), n_shards
    )
    return shards.select(
        "doc_id",
        (utf8_size("text") + 16).alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% marked `held_out`."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = _read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's length in bytes and byte-level BPE tokens, and whether it exceeds `limit` tokens."""
    counted = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counted.select(
        "doc_id", utf8_size("text").alias("n_bytes"), "n_tokens", over_limit
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a hash of the spans that match a known format."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, FORMATS),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != IDENTIFIER_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's verdict under `URL_RULES`. Pages that match no rule are allowed."""
    index = build_index(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Report each vector's same-label near-duplicate count and group representative, flagging the representatives."""
    return find_embedding_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine, label_column="label"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 10-grams or whole shorter items, and the items matched."""
    matches = decontaminate(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        min_words=10,
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_search(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top `n` documents by BM25 score for each benchmark item."""
    return search_items(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), n
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report how each document's byte-level BPE and SentencePiece tokens align, using corpus-wide pair counts."""
    docs = _read_documents(spark, data_dir)
    counts = count_pairs(
        docs,
        *(
            resolve_tokenizer_path(name, tokenizer_dir)
            for name in (BYTE_TOKENIZER, PIECE_MODEL)
        ),
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    metrics = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return align_texts(docs, counts).select("doc_id", *metrics, digest)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))
