"""Helpers for batching, tokenizing and hashing text in Arrow UDFs."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# Working memory scales with this batch size, regardless of the size of Spark's Arrow batches.
_BATCH_BYTES = 2 << 20
_ASCII_NON_ALNUM_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Matches a character from a script written without spaces, or a non-ASCII separator such as punctuation.
_CJK_OR_SEPARATOR_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pM\pN]"
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class TokenizedTexts(NamedTuple):
    """A batch of texts as a flat array of word ids or hashes. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def map_text_batches(
    batch_fn: Callable[[list[bytes]], Iterable], result_type: str, column: str = "text"
) -> Column:
    """Apply ``batch_fn`` to batches of whole texts in an Arrow UDF. It must return one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_arrow_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value for batch in batch_texts(texts) for value in batch_fn(batch)],
            arrow_type,
        )

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF again in a filter.
    return F.arrow_udf(process_arrow_batch, spark_type).asNondeterministic()(
        utf8_bytes(column)
    )


def batch_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts in order, in batches of a few megabytes. A text is never split across batches."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text.as_py())
        batch_bytes += len(batch[-1])
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def split_words(texts: pa.Array) -> tuple[list[bytes], TokenizedTexts]:
    """Split on ASCII whitespace. Return the distinct words, and each text as indices into that list."""
    tokens = pc.ascii_split_whitespace(texts)
    flat_tokens = tokens.flatten().cast(pa.large_binary())
    is_word = pc.greater(pc.binary_length(flat_tokens), 0)
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = tokens.offsets.to_numpy()
    encoded = flat_tokens.dictionary_encode()
    words = TokenizedTexts(
        encoded.indices.filter(is_word).to_numpy(),
        offsets - empty_indices.searchsorted(offsets),
    )
    return encoded.dictionary.to_numpy(zero_copy_only=False).tolist(), words


def split_normalized_words(texts: list[bytes]) -> tuple[list[bytes], TokenizedTexts]:
    """Like ``split_words``, but extract alphanumeric runs, ignoring case, Unicode form, punctuation and spacing."""
    normalized = (
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
        for text in texts
    )
    cleaned = pa.array(
        [text.encode().translate(_ASCII_NON_ALNUM_TO_SPACES) for text in normalized],
        pa.large_string(),
    )
    return split_words(
        pc.replace_substring_regex(cleaned, _CJK_OR_SEPARATOR_PATTERN, r" \1 ")
    )


def hash_normalized_words(texts: list[bytes]) -> TokenizedTexts:
    """Return a 64-bit hash for each word produced by ``split_normalized_words``."""
    distinct_words, words = split_normalized_words(texts)
    return TokenizedTexts(hash_words(distinct_words)[words.values], words.bounds)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash for each n-gram of ``ngram_size`` consecutive words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_ngrams]
        )
    return ngram_hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
