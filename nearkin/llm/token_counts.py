"""Count byte-level BPE tokens, with a fast path for strings that encode to a single token.

Most pre-tokens are in the vocabulary, but that does not guarantee a single token because the merges may segment
them differently. Each vocabulary string is therefore encoded once before the job, and those that yield one token
are counted with a set lookup. Only the remaining pre-tokens go through BPE merging.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from nearkin.llm.workers import WordCache, WorkerLocal, map_texts, read_vocabulary

# Characters with the Unicode White_Space property. A pre-token never extends from non-whitespace into whitespace.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_WORD_PATTERN = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, using the tokenizer in a `tokenizers` JSON file.

    No special tokens are added and there is no padding or truncation. A special token in the text counts as one
    token. Null or empty text has 0 tokens. Rows are counted independently, so duplicates and nulls in other columns
    are preserved, and empty input gives empty output. An existing `n_tokens` column is replaced. Each worker's
    cache is bounded in bytes, regardless of word length.
    """
    tokenizer_json = read_vocabulary(docs.sparkSession, tokenizer_path).decode()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    require_byte_level(tokenizer)
    counters = WorkerLocal(
        docs.sparkSession,
        TokenCounter,
        tokenizer_json,
        find_single_token_strings(tokenizer),
    )

    def count(texts: list[str]) -> pa.Array:
        return pa.array(map(counters.get().count, texts), pa.int64())

    return docs.withColumn("n_tokens", map_texts(count, "bigint", text_column))


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that the BPE merges encode as exactly one token."""
    tokenize = tokenizer.model.tokenize
    return frozenset(
        string
        for string in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(string)) == 1
    )


class TokenCounter:
    """Per-worker token counter, built from a tokenizer's JSON and the result of `find_single_token_strings`."""

    def __init__(self, tokenizer_json: str, single_token_strings: frozenset[str]):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._whole = single_token_strings
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._words = WordCache(self._count_word)

    def count(self, text: str) -> int:
        segments = self._added.split(text)
        n_regular = sum(
            sum(map(self._words.__getitem__, SPACED_WORD_PATTERN.findall(segment)))
            for segment in segments
        )
        return n_regular + len(segments) - 1

    def _count_word(self, word: str) -> int:
        return sum(
            1 if part in self._whole else len(self._merge(part))
            for part, _ in self._pre_tokenize(word)
        )


def require_byte_level(tokenizer: Tokenizer) -> None:
    """Raise ValueError unless the tokenizer is byte-level BPE and gives the same result when run word by word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_supported = (
        isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE tokenizers that leave the text as it is are supported"
        )
