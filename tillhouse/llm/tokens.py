"""Encode whole texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.texts import split_words

TOKEN_TYPE = np.dtype("<u4")

_ID_BYTES = TOKEN_TYPE.itemsize
_CACHED_WORDS, _LONGEST_CACHED_WORD = 500_000, 40
_WORDS_PER_CALL = 200
# Uncached words are encoded in one call, joined by a separator that rarely occurs in real text.
_WORD_SEPARATOR = b" \x01 "
_PROBE_TEXT = " It's a  Test,\tof 12 words;\nand\r\n\x0b\x0c \N{COMBINING ACUTE ACCENT}marks É !\n"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_encoder(
    spark: SparkSession, vocabulary_file: str
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file (a few megabytes) and return a function that tasks call to get its encoder.

    Python workers reuse broadcast values across tasks, so each worker builds one encoder and fills one cache.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes UTF-8 texts as token ids packed into ``TOKEN_TYPE`` bytes, without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. In that case each
    distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._divider = self._whole([_WORD_SEPARATOR])[0]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = [_PROBE_TEXT.encode()]
        self.drops_white_space = self._by_word(probe) == self._whole(probe) and all(
            token.content.split() == [token.content] for token in added_tokens
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return self._by_word(texts) if self.drops_white_space else self._whole(texts)

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        # The batch API skips offset tracking. Passing one text per call keeps the work on this thread.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            np.array(
                encode([text.decode(errors="replace")])[0].ids, TOKEN_TYPE
            ).tobytes()
            for text in texts
        ]

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        distinct_words, words = split_words(
            pa.array(texts, pa.large_binary()).view(pa.large_string())
        )
        ids = list(map(self._known.get, distinct_words))
        for uncached_indices in batched(
            (index for index, cached in enumerate(ids) if cached is None),
            _WORDS_PER_CALL,
        ):
            uncached_words = [distinct_words[index] for index in uncached_indices]
            for index, word, encoded in zip(
                uncached_indices, uncached_words, self._each(uncached_words)
            ):
                ids[index] = encoded
                # Frequent words are cached early, so an eviction policy would gain little.
                if (
                    len(self._known) < _CACHED_WORDS
                    and len(word) <= _LONGEST_CACHED_WORD
                ):
                    self._known[word] = encoded
        ids_per_text = pa.LargeListArray.from_arrays(
            words.bounds, pa.array(ids, pa.large_binary()).take(words.values)
        )
        return pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _each(self, words: list[bytes]) -> list[bytes]:
        parts = (
            self._whole([_WORD_SEPARATOR.join(words)])[0].split(self._divider)
            if len(self._divider) == _ID_BYTES
            else []
        )
        is_valid_split = len(parts) == len(words) and not any(
            len(part) % _ID_BYTES for part in parts
        )
        return parts if is_valid_split else self._whole(words)
