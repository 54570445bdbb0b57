"""Encode documents as token ids using a vocabulary file from the `tokenizers` library."""

import os
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tasteweave.llm.workers import ship_package, slice_by_size, expand_counts

_BYTES_PER_BATCH = 1 << 22
_WORDS_PER_BATCH = 256
_MAX_CACHED_WORDS = 1_200_000
_SLOT_BITS = 22
_MAX_CACHED_WORD_LENGTH = 40
_SEPARATOR = " \x01 "
_WORD_WITH_PUNCTUATION = r"^\pL*[A-Za-zÀ-ÖØ-öø-ÿ][.,;:!?]$"
_PROBE_TEXT = " It's  A\tProbe,\n\nof 12 kinds.\r\nOF\x0bgap! \x0c. É? é; \u0301x: "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id."""

    definition: str
    end_id: int = 1

    @classmethod
    def load(
        cls, name: str = "word_bpe_49k.json", folder: str | None = None, end_id: int = 1
    ) -> "Vocabulary":
        """Load a tokenizer file from `folder` (default: $TOKENIZER_DIR). The file is only needed on the driver."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        return _get_encoder(self).id_type

    def encode(self, spark: SparkSession, text: Column) -> Column:
        """Encode the full text as packed `id_type` token ids followed by `end_id`. Null text is treated as empty."""
        ship_package(spark)
        broadcast_vocabulary = spark.sparkContext.broadcast(self)

        def token_ids(texts: pa.Array) -> pa.Array:
            encoder, texts = _get_encoder(broadcast_vocabulary.value), texts.fill_null(
                ""
            )
            batches = slice_by_size(
                pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
            )
            return pa.concat_arrays(
                [encoder.documents(texts[batch]) for batch in batches]
            )

        return arrow_udf(token_ids, "binary")(text)


class _WordCache:
    """Compact, array-backed cache of token ids for the first words seen, which tend to include the frequent ones.

    The cache is direct-mapped by word hash, with no eviction: a word whose slot is occupied is not cached.
    """

    def __init__(self):
        self._factors = np.random.default_rng(0).integers(
            0, 1 << 64, _MAX_CACHED_WORD_LENGTH, np.uint64
        )
        self._entry_in_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def ids_of(
        self, words: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        encoded = words.cast(pa.string()).dictionary_encode()
        words = encoded.dictionary
        slots = self._slots(encoded.dictionary)
        entries = self._entry_in_slot[slots]
        is_miss = pc.not_equal(self._words.take(entries), words)
        new_words = words.filter(is_miss)
        new_ids = tokenize(new_words)
        self._remember(new_words, new_ids, slots[np.asarray(is_miss)])
        return pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids).take(
            encoded.indices
        )

    def _slots(self, words: pa.Array) -> np.ndarray:
        prefixes = pc.binary_slice(words.cast(pa.binary()), 0, _MAX_CACHED_WORD_LENGTH)
        word_indices, offsets = expand_counts(pc.binary_length(prefixes).to_numpy())
        hashes = np.zeros(len(words), np.uint64)
        np.add.at(
            hashes,
            word_indices,
            self._factors[offsets]
            * np.frombuffer(prefixes.buffers()[2] or b"", np.uint8, len(offsets)),
        )
        return (hashes >> (64 - _SLOT_BITS)).view(np.int64)

    def _remember(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        is_short = pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        to_cache = np.flatnonzero(is_short & (self._entry_in_slot[slots] == 0))[
            : _MAX_CACHED_WORDS - len(self._words)
        ]
        if len(to_cache):
            self._entry_in_slot[slots[to_cache]] = len(self._words) + np.arange(
                len(to_cache)
            )
            self._words = pa.concat_arrays([self._words, words.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])


class _Encoder:
    """Encodes texts as token ids, using cached per-word lookups when the result is equivalent.

    If a tokenizer drops whitespace, lowercases and splits before punctuation, a text's ids are the concatenated
    ids of its words, which are much faster to look up. Tokenizers that fail this check on a probe text fall
    back to full-text encoding.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(vocabulary.end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end = np.array([vocabulary.end_id], self.id_type).tobytes()
        self._separator_ids = self._ids(_SEPARATOR)
        self._memory = _WordCache()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *added_tokens, *map(str.upper, added_tokens)])
        self._works_by_word = self._by_word(probe) == self._whole(probe)

    def documents(self, texts: pa.Array) -> pa.Array:
        ids = self._by_word(texts) if self._works_by_word else self._whole(texts)
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        """Encode word by word, lowercasing alphabetic words and splitting off trailing punctuation to reduce cache misses."""
        words = pc.ascii_split_whitespace(texts)
        encoded = words.values.dictionary_encode()
        has_punctuation = pc.match_substring_regex(
            encoded.dictionary, _WORD_WITH_PUNCTUATION
        )
        punctuation = pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(encoded.dictionary, -1), ""
        )
        stems = pc.if_else(
            has_punctuation,
            pc.utf8_slice_codeunits(encoded.dictionary, 0, -1),
            encoded.dictionary,
        )
        stems = pc.if_else(pc.utf8_is_alpha(stems), pc.ascii_lower(stems), stems)
        stem_ids, punctuation_ids = (
            self._memory.ids_of(parts, self._tokenize) for parts in (stems, punctuation)
        )
        word_ids = pc.binary_join_element_wise(stem_ids, punctuation_ids, b"")
        return pc.binary_join(
            type(words).from_arrays(words.offsets, word_ids.take(encoded.indices)), b""
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words. Those containing only a-z skip normalization and pre-tokenization and go straight to the model."""
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        tokenize = self._tokenizer.model.tokenize
        format_char = "H" if self.id_type.itemsize == 2 else "I"
        plain_tokens = (tokenize(word) for word in words.filter(is_plain).to_pylist())
        plain_ids = (
            struct.pack(f"<{len(tokens)}{format_char}", *[token.id for token in tokens])
            for tokens in plain_tokens
        )
        other_words = words.filter(pc.invert(is_plain)).to_pylist()
        batches = (
            other_words[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(other_words), _WORDS_PER_BATCH)
        )
        other_ids = (ids for batch in batches for ids in self._tokenize_together(batch))
        return pa.array(
            [next(plain_ids if flag else other_ids) for flag in is_plain.to_pylist()],
            pa.binary(),
        )

    def _tokenize_together(self, words: list[str]) -> list[bytes]:
        """Tokenize words in one call (twice as fast), falling back to per-word calls if any contains the separator token."""
        ids = self._ids(_SEPARATOR.join(words))
        boundaries = np.flatnonzero(ids[:, None] == self._separator_ids).tolist()
        if len(self._separator_ids) != 1 or len(boundaries) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        id_bytes, width = ids.tobytes(), ids.itemsize
        return [
            id_bytes[(left + 1) * width : right * width]
            for left, right in pairwise([-1, *boundaries, len(ids)])
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    """Return a cached encoder, reused across all tasks on a Python worker."""
    return _Encoder(vocabulary)
