"""Text encoding with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

import json
import os
import string
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from caretrail.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from caretrail.llm.documents import text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
BLOCK_BYTES = 1 << 21
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 256

# Character class of each UTF-8 byte. The four lead bytes cover all non-ASCII whitespace.
_OTHER, _ALPHANUMERIC, _PUNCTUATION, _MAYBE_SPACE, _SPACE = range(5)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_KINDS[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_KINDS[[*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE


def broadcast_vocabulary(
    spark: SparkSession, path: str | os.PathLike | None
) -> Broadcast:
    """Broadcast a tokenizer file to the executors, defaulting to the one in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Pass a tokenizer, or set TOKENIZER_DIR to find {DEFAULT_VOCABULARY}"
            )
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def valid_utf8_text() -> Column:
    """Return ``text`` as valid UTF-8 bytes. Nulls become empty and invalid sequences U+FFFD."""
    return make_valid_utf8(text_or_empty()).cast("binary").alias("text")


class Encoder:
    """Batch encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled, and special-token strings are encoded as ordinary text.

    A byte-level vocabulary never merges across pre-tokenizer boundaries. Texts are therefore split
    at the boundaries that can be determined from their bytes alone, and only words missing from
    this worker's cache are tokenized. With other vocabularies, texts are tokenized whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._bytes_per_id = np.zeros(self.n_ids, np.int64)
        self._bytes_per_id[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = [self._ids_of(text.decode()) for text in texts.to_pylist()]
            return np.fromiter(chain(*ids), "<u4"), lengths_to_offsets(
                list(map(len, ids))
            )
        data, offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        unique_word_ids = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, packed_offsets = flatten_bytes(unique_word_ids.take(words.indices))
        return (
            ids.view("<u4"),
            packed_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def _look_up(self, words: list[bytes]) -> pa.Array:
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        encoded_words = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded_words) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            batch = [words[index] for index in indices]
            for index, word, ids in zip(
                indices, batch, self._encode_words(batch), strict=True
            ):
                encoded_words[index] = ids
                if len(word) <= MAX_CACHED_WORD_BYTES:
                    self._known[word] = ids
        return pa.array(encoded_words, pa.large_binary())

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids = np.array(self._ids_of([word.decode() for word in words]), "<u4")
        word_offsets = lengths_to_offsets(list(map(len, words)))
        offsets = 4 * np.searchsorted(
            lengths_to_offsets(self._bytes_per_id[ids]), word_offsets
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    def _ids_of(self, text: str | list[str]) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return encoding.ids


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return this worker's encoder, which is reused across tasks along with its word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level pattern always splits, including text boundaries.

    The last whitespace character before a visible character in the same text is split from its
    run. A plain space attaches to the next word, and any other whitespace becomes its own word.
    There is always a split between a letter or digit and the punctuation that follows it.
    """
    byte_kinds = _BYTE_KINDS[data]
    current_kinds = byte_kinds[:-1]
    next_kinds = byte_kinds[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_last_space = (
        (current_kinds == _SPACE) & (next_kinds < _MAYBE_SPACE) & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] |= is_last_space & (data[:-1] != ord(" "))
    is_boundary[1:-1] |= (current_kinds == _ALPHANUMERIC) & (next_kinds == _PUNCTUATION)
    return np.flatnonzero(is_boundary)
