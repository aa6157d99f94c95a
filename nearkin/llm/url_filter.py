"""Filter URLs against very large allowlists and blocklists using a sorted hash index.

Tasks sort the rules by their 64-bit xxHash and write them as index files. Each executor fetches the files once and its
workers memory-map them, so they share one copy and read only the pages they need. Each batch of URLs is looked up by
vectorized binary search, and every hit is verified against the stored string, so a hash collision can never affect a
verdict. The URLs themselves are not shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    substring_index,
    translate,
    xxhash64,
)

from nearkin.llm.columns import null_to_empty
from nearkin.llm.frames import with_struct_fields
from nearkin.sources.files import file_size
from nearkin.sources.workspace import materialize_as_table, output_folder

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Must match the seed of Spark's xxhash64, which computes the stored digests.
HASH_SEED = 42
# Target size of an index file, which is sorted in a single task, and the limit on total index size on an executor's disk.
SEGMENT_BYTES = 32 << 20
MAX_INDEX_BYTES = 16 << 30
ENTRY_OVERHEAD = 32


@dataclass(frozen=True)
class UrlIndex:
    """The index files that Spark distributes to executors, one per segment, and the length of the longest host.

    Keys are hash-partitioned into segments by digest modulo `n_segments`. Each rule is keyed by its host and path and
    stores a `verdict`. Each host is also a key on its own and stores the `path_lengths` of its rules.
    """

    files: list[str]
    n_segments: int
    longest_host: int

    def find(self, keys: Sequence[str]) -> Iterator[tuple[int, dict[str, Any]]]:
        """Yield (position in `keys`, entry) for each key found in the index."""
        hashes = (xxhash.xxh64_intdigest(key.encode(), HASH_SEED) for key in keys)
        digests = np.fromiter(hashes, np.uint64).view(np.int64)
        key_array = pa.array(keys, pa.string())
        segment_ids = digests % self.n_segments
        for filename in self.files:
            with pa.memory_map(SparkFiles.get(filename)) as mapped_file:
                segment = pa.ipc.open_stream(mapped_file).read_next_batch()
                positions = np.flatnonzero(
                    segment_ids == segment["digest"][0].as_py() % self.n_segments
                )
                key_indices, entry_indices = probe(
                    segment, digests[positions], key_array.take(positions)
                )
                yield from zip(
                    positions[key_indices], segment.take(entry_indices).to_pylist()
                )

    def longest_rules(
        self, hosts: Sequence[str], paths: Sequence[str]
    ) -> list[dict[str, Any] | None]:
        """Return the entry of each URL's longest matching rule, probing only the path lengths indexed per domain."""
        domains = [
            (url_idx, domain)
            for url_idx, host in enumerate(hosts)
            for domain in _domain_suffixes(host, self.longest_host)
        ]
        candidates = []
        for position, entry in self.find([domain for _, domain in domains]):
            url_idx, domain = domains[position]
            lengths = (
                length
                for length in entry["path_lengths"]
                if length <= len(paths[url_idx])
            )
            candidates += [
                (
                    (len(domain) + length, len(domain)),
                    url_idx,
                    domain + paths[url_idx][:length],
                )
                for length in lengths
            ]
        best_matches = [None] * len(hosts)
        for position, entry in sorted(
            self.find([key for *_, key in candidates]),
            key=lambda hit: candidates[hit[0]][0],
        ):
            best_matches[candidates[position][1]] = entry
        return best_matches


def filter_urls(
    pages: DataFrame, index: UrlIndex, *, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's `host` and `path`, its longest matching `rule`, and that rule's `verdict` or the default.

    The host runs from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased, and the path runs from
    there up to `?` or `#`. A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    Ties between rules of equal length go to the one with the longer host.

    A URL that is null or has no `://` gets an empty host and path, and no rule. Long URLs need no more probes than
    short ones. Rows are evaluated independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the same names as the added ones are replaced.
    """

    @arrow_udf("host string, path string, rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            entries = index.longest_rules(hosts.to_pylist(), paths.to_pylist())
            rules = pa.array(
                [entry["key"] if entry else None for entry in entries], pa.string()
            )
            verdicts = pa.array(
                [entry["verdict"] if entry else default for entry in entries],
                pa.string(),
            )
            yield pa.StructArray.from_arrays(
                [hosts, paths, rules, verdicts], ["host", "path", "rule", "verdict"]
            )

    host, path = (
        regexp_extract(null_to_empty(url_column), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return with_struct_fields(pages, match_rules(_lower_ascii(host), path))


def build_index(rules: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> UrlIndex:
    """Build an index of (host, path, verdict) rows in the shared folder, where executors added later can fetch it.

    A null path is treated as empty and matches every path. Rules that cannot match any URL or have no verdict are
    dropped. Conflicting verdicts for a rule resolve to the last in alphabetical order, so `block` overrides `allow`.
    """
    rules = rules.select(
        _lower_ascii(col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    rules = rules.filter(
        col("host").rlike(r"^[^/]+\z") & col("path").rlike(r"^(/|\z)")
    ).dropna(subset="verdict")
    keys = rules.select(concat("host", "path").alias("key"), "verdict").unionByName(
        rules.select(col("host").alias("key"), F.length("path").alias("path_length")),
        allowMissingColumns=True,
    )
    entries = materialize_as_table(
        keys.groupBy(xxhash64("key").alias("digest"), "key").agg(
            F.max("verdict").alias("verdict"),
            collect_set("path_length").alias("path_lengths"),
        )
    )
    n_bytes, longest_host = entries.agg(
        F.sum(octet_length("key") + ENTRY_OVERHEAD),
        F.max(F.length(substring_index("key", "/", 1))),
    ).first()
    if not n_bytes:
        return UrlIndex([], 1, 0)
    if n_bytes > MAX_INDEX_BYTES:
        raise ValueError(
            f"the rules take {n_bytes} bytes, which is too much for every executor to hold"
        )

    n_segments = math.ceil(n_bytes / segment_bytes)
    segments = entries.withColumn("segment", pmod("digest", lit(n_segments))).groupBy(
        "segment"
    )
    return UrlIndex(
        _distribute_files(segments.applyInArrow(_serialize_segment, "content binary")),
        n_segments,
        longest_host,
    )


def probe(
    segment: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys found in a segment and the indices of their matching entries.

    To handle hash collisions, every entry with a key's digest is checked and only an exact string match is returned.
    """
    stored_digests = segment["digest"].to_numpy(zero_copy_only=True)
    starts = np.searchsorted(stored_digests, digests, "left")
    counts = np.searchsorted(stored_digests, digests, "right") - starts
    key_indices = np.repeat(np.arange(len(digests)), counts)
    entry_indices = np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    ) + np.arange(len(key_indices))
    is_match = np.asarray(
        pc.equal(keys.take(key_indices), segment["key"].take(entry_indices)), bool
    )
    return key_indices[is_match], entry_indices[is_match]


def _serialize_segment(entries: pa.Table) -> pa.Table:
    """Sort a segment's entries by digest and serialize them as an uncompressed Arrow stream."""
    sorted_entries = entries.drop_columns("segment").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, sorted_entries.schema) as writer:
        writer.write_table(sorted_entries)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _distribute_files(contents: DataFrame) -> list[str]:
    """Write each `content` value to a file in the shared folder and return the files' `SparkFiles` names."""
    spark = contents.sparkSession
    folder = output_folder(spark, None, "url-index")
    # The text writer preserves raw bytes, and the newline it appends falls after the end of the Arrow stream.
    contents.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder, "none")
    uris = [
        uri for uri in spark.read.text(folder).inputFiles() if file_size(spark, uri)
    ]
    for uri in uris:
        spark.sparkContext.addFile(uri)
    return [uri.rpartition("/")[2] for uri in uris]


def _domain_suffixes(host: str, max_length: int) -> list[str]:
    """Return the host and its parent domains, excluding any longer than `max_length` characters."""
    labels = f".{host}"[-max_length - 1 :].split(".")
    return [".".join(labels[start:]) for start in range(1, len(labels))]


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
