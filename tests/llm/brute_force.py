"""Plain Python reference implementations of the corpus operators, written for clarity rather than speed."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, 1))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(items: Sequence, are_linked: Callable) -> list[set[int]]:
    """Return each item's connected component as a set of item indices."""
    components = [{index} for index in range(len(items))]
    for i in range(len(items)):
        for j in range(i):
            if components[i] is not components[j] and are_linked(items[i], items[j]):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return components


def min_group_id(ids: Sequence, group: set[int]) -> int | None:
    return min({ids[index] for index in group} - {None}, default=None)


def compute_base_metrics(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_target_sizes(
    sizes: dict, weights: dict, volume: float, max_copies: float
) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source]
            for source in sizes.keys() - capped.keys()
            if weights.get(source)
        }
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in targets
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0.0) | capped | targets
        capped |= newly_capped


def cosine_similarity(a: Sequence | None, b: Sequence | None) -> float:
    """Return the cosine similarity, or NaN unless both vectors are non-null, non-zero, finite and of equal dimension."""
    both_valid = all(
        v and any(v) and all(x is not None and math.isfinite(x) for x in v)
        for v in (a, b)
    )
    if not both_valid or len(a) != len(b):
        return math.nan
    a_norm, b_norm = math.hypot(*a), math.hypot(*b)
    return sum(x / a_norm * (y / b_norm) for x, y in zip(a, b))


def terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def build_ngram_index(
    items: Sequence[tuple], min_words: int = 10, min_coverage: float = 1.0
) -> dict[tuple, set]:
    """Map word n-grams to item ids from (id, text) rows, where n is each item's minimum match length."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := terms(text):
            size = min(min_words, math.ceil(min_coverage * len(words)))
            for start in range(len(words) - size + 1):
                ngram_index[tuple(words[start : start + size])].add(item_id)
    return ngram_index


def find_contamination(
    text: str | None, ngram_index: dict[tuple, set]
) -> tuple[set[int], set]:
    """Return the word positions covered by indexed n-grams and the ids of the matching items."""
    words = terms(text)
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return hit_positions, item_ids


def rank_by_bm25(
    docs: Sequence[tuple], items: Sequence[tuple], n: int = 20
) -> list[tuple]:
    """Return (item_id, rank, doc_id, score) for each item's top n documents. Both inputs are (id, text) rows."""
    doc_stats = [
        (doc_id, Counter(words), len(words))
        for doc_id, text in docs
        if (words := terms(text))
    ]
    doc_freqs = Counter(term for _, tf, _ in doc_stats for term in tf)
    total_length = sum(length for _, _, length in doc_stats)

    def score(query_terms: list[str], tf: Counter, length: int) -> int:
        length_norm = 100 - 25 + 25 * length * len(doc_stats) // total_length
        idfs = [
            math.floor(
                1000 * math.log((2 * len(doc_stats) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        ]
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
            for idf, term in zip(idfs, query_terms)
        )

    rows = []
    for item_id, text in items:
        query_terms = terms(text)
        scored = sorted(
            (-score(query_terms, tf, length), doc_id is None, doc_id)
            for doc_id, tf, length in doc_stats
        )
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scored[:n], 1)
            if neg_score
        ]
    return rows


def align_tokens(
    text: str | None, a: Tokenizer, b: SentencePieceProcessor
) -> tuple[list, list, list, list]:
    """Return both tokenizers' ids for the full text, the serialized alignment groups, and each link's id pair."""
    a.encode_special_tokens = True
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text or "")
    pieces = [(b.is_byte(i), b.id_to_piece(i)) for i in b_ids]
    b_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], [], [], []
    a_index_by_byte = [index for index, i in enumerate(a_ids) for _ in a.id_to_token(i)]
    b_index_by_byte = [index for index, piece in enumerate(b_bytes) for _ in piece]
    links = sorted(set(zip(a_index_by_byte, b_index_by_byte, strict=True)))
    groups = []
    for i, j in links:
        if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
    serialized_groups = [
        "|".join(",".join(side.values()) for side in group) for group in groups
    ]
    return a_ids, b_ids, serialized_groups, [(a_ids[i], b_ids[j]) for i, j in links]


def compute_alignment_stats(
    docs: Sequence[tuple], a: Tokenizer, b: SentencePieceProcessor
) -> tuple[list[tuple], Counter]:
    """Return (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) per (id, text) row, plus the pair counts."""
    alignments = [align_tokens(text, a, b) for _, text in docs]
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    rows = []
    for (doc_id, _), alignment in zip(docs, alignments):
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in alignment[3])
        rows.append(
            (
                doc_id,
                *map(len, alignment),
                n_best,
                sum(counts[pair] for pair in alignment[3]),
                ";".join(alignment[2]),
            )
        )
    return rows, counts


def classify_url(url, rules):
    """Check a URL against every rule and return (host, path, rule, verdict) for the longest match."""
    address = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, rest = address.partition("/")
    host, path = host.encode().lower().decode(), slash + rest
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )
