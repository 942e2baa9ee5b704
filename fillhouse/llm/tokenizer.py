"""Batch tokenization with a pretrained tokenizer."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import filterfalse, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fillhouse.llm.batches import broadcast_model
from fillhouse.llm.words import Words, to_python_strings

# Token IDs are serialized as binary values of packed little-endian uint32s.
TOKEN_ID = np.dtype("<u4")

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,;:!?")]*#$%&'
_MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 512


class TextEncoder:
    """Encode text with a `tokenizers` file that is read on the driver and broadcast to the executors.

    Set `by_word` for a lowercasing BPE tokenizer that uses an end-of-word suffix, drops whitespace and splits letters
    from punctuation. Each distinct word is then encoded once, which produces the same IDs many times faster.
    No special tokens are added.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False):
        self._shared = broadcast_model(
            spark, _Vocabulary(Path(path).read_text(encoding="utf-8"), by_word)
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token IDs of each text, without truncation."""
        return self._shared.value.encode(texts)


@dataclass
class _Vocabulary:
    """Tokenizer definition that is loaded once per worker process and reused across tasks."""

    definition: str
    by_word: bool

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.BinaryArray]:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return (
            _WordCache(tokenizer).encode
            if self.by_word
            else partial(_encode_whole, tokenizer)
        )


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.BinaryArray:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False)
        for text in to_python_strings(texts)
    )
    return pa.array(
        [np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in encodings],
        pa.binary(),
    )


class _WordCache:
    """Bounded cache of token IDs, keyed by word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._known = tokenizer, {}
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode texts, lowercasing alphabetic words and splitting off trailing punctuation for more cache hits."""
        words = Words.of(texts)
        stems = pc.ascii_rtrim(words.vocabulary, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words.vocabulary, _LETTERS)
        is_splittable = pc.equal(
            pc.binary_join_element_wise(stems, suffixes, ""), words.vocabulary
        )
        normalized = pc.binary_join_element_wise(pc.ascii_lower(stems), suffixes, " ")
        parts = Words.of(pc.if_else(is_splittable, normalized, words.vocabulary))
        return _concat_token_ids(
            words,
            _concat_token_ids(
                parts, self._look_up(to_python_strings(parts.vocabulary))
            ),
        )

    def _look_up(self, words: list[str]) -> pa.BinaryArray:
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        cache_misses = [word for word in words if word not in self._known]
        alpha_words = [word for word in cache_misses if word.isalpha()]
        for start in range(0, len(alpha_words), _WORDS_PER_CALL):
            self._learn(alpha_words[start : start + _WORDS_PER_CALL])
        for word in filterfalse(str.isalpha, cache_misses):
            self._learn([word])
        return pa.array([self._known[word] for word in words], pa.binary())

    def _learn(self, words: list[str]) -> None:
        """Encode `words` in one call, split the IDs at end-of-word tokens and cache them.

        Falls back to one call per word if a word produces several end-of-word tokens.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID)
        if len(words) == 1:
            self._known[words[0]] = ids.tobytes()
        elif len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(words):
            packed_ids = ids.tobytes()
            offsets = [0, *((word_ends + 1) * TOKEN_ID.itemsize).tolist()]
            self._known.update(
                zip(words, (packed_ids[start:end] for start, end in pairwise(offsets)))
            )
        else:
            for word in words:
                self._learn([word])


def _concat_token_ids(words: Words, ids: pa.BinaryArray) -> pa.BinaryArray:
    """Concatenate the token IDs of each text's words, given `ids` per vocabulary entry."""
    return pc.binary_join(
        pa.ListArray.from_arrays(
            pa.array(words.bounds, pa.int32()), ids.take(words.codes)
        ),
        b"",
    )
