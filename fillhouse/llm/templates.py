"""Normalize texts into templates: lowercased tokens with typed placeholders for numbers, names and units."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

from fillhouse.llm.batches import Columns, map_blocks
from fillhouse.llm.words import (
    Words,
    extend_hash,
    hash_strings,
    segment_offsets,
    to_python_strings,
    window_hashes,
)

# A slot holds the hash of the token behind a placeholder, with its type in the lowest bits. Other tokens have slot 0.
NUMBER, NAME, UNIT = 1, 2, 3
TYPE_BITS = 3

# English number words and their values.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
_ONES, _TENS = range(1, 10), range(20, 100, 10)
_NUMBER_VALUES = [*range(20), *_TENS, 100, 10**3, 10**6, 10**9, 12]
# Units of currency, length, weight, volume, time and proportion: symbols first, then names with a plural form.
_UNIT_SYMBOLS = "$ € £ ¥ usd eur mm cm km ft mph kph mg kg lb lbs oz ml sec min hr hrs % ° percent".split()
_UNIT_NAMES = """
    dollar cent euro pound yen rupee millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    yard mile gram kilogram ton tonne ounce liter litre milliliter gallon pint quart second minute hour day week
    month year degree
""".split()
_PLURALS = {f"{name}s": name for name in _UNIT_NAMES} | {
    "inches": "inch",
    "feet": "foot",
}
_UNITS = {unit: unit for unit in [*_UNIT_SYMBOLS, *_PLURALS.values()]} | _PLURALS
# Gendered English pronouns, which can change when a name is substituted.
_PRONOUNS = "he him his himself she her hers herself".split()
_CANONICAL_FORMS = (
    _UNITS
    | dict(zip(_NUMBER_WORDS, map(str, _NUMBER_VALUES)))
    | dict.fromkeys(_PRONOUNS, "<pronoun>")
)
# Words that often start an English question or sentence and should not be treated as names.
_SENTENCE_STARTERS = """
    a an the this that these those there it they we you i their each every all if in on at for after before then
    and but so how what when where which who why is are was were do does did find calculate compute determine
    solve suppose let given
""".split()

_TOKEN = r"\p{L}[\p{L}\p{M}]*|\p{Nd}+(?:[.,/]\p{Nd}+)*|[$€£¥%°]"
_FILTER_BITS = 1 << 25


@dataclass(frozen=True)
class HashFilter:
    """A 4 MB Bloom filter over 64-bit hashes, with no false negatives and a low false positive rate."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "HashFilter":
        """Build a filter from `column`. The bits are aggregated in Spark; only the filter itself is collected."""
        probes = (
            shiftright(column, shift).bitwiseAND(_FILTER_BITS - 1) for shift in (0, 32)
        )
        nonzero_cells = (
            df.select(explode(array(*probes)).alias("bit"))
            .groupBy(expr("bit div 64").alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        cells = np.zeros(_FILTER_BITS // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        probes = (
            (hashes.view(np.int64) >> shift) & (_FILTER_BITS - 1) for shift in (0, 32)
        )
        first, second = (self.cells[bit >> 6] >> (bit & 63) for bit in probes)
        return (first & second & 1).astype(bool)


@dataclass(frozen=True)
class Canonicaliser:
    """Converts texts to template n-grams, using a benchmark's capitalization to detect names.

    A word is a name if it never appears in lowercase in the benchmark and is capitalized there or in the input text.
    A copy of a benchmark passage therefore has the same template regardless of case and punctuation changes.
    """

    lower_case: HashFilter
    capitalised: HashFilter

    @classmethod
    def for_benchmark(cls, texts: DataFrame) -> "Canonicaliser":
        def extract_word_casing(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                vocab = tokenize(batch["text"]).vocabulary
                yield {
                    "word": hash_strings(_fold_case(vocab)).view(np.int64),
                    "capital": _is_capitalized(vocab),
                }

        words = map_blocks(texts, extract_word_casing, "word long, capital boolean")
        return cls(
            HashFilter.of(words.filter("not capital"), "word"),
            HashFilter.of(words.filter("capital"), "word"),
        )

    def windows(
        self,
        tokens: Words,
        widths: Sequence[int],
        bloom_filter: HashFilter | None = None,
    ) -> Iterator[Columns]:
        """For each width, yield the `text` index, `position`, `template` hash and `slots` of the n-grams.

        If `bloom_filter` is given, only templates that pass it are included. An n-gram that is more than two thirds
        placeholders is too generic, so its hash also includes the slot values.
        """
        token_hashes, slots = self._canonical(tokens.vocabulary)
        symbols = np.where(slots > 0, slots & np.uint64(TYPE_BITS), token_hashes)[
            tokens.codes
        ]
        slot_cumsum = segment_offsets((slots > 0)[tokens.codes])
        for width in widths:
            starts, templates = window_hashes(symbols, tokens.bounds, width)
            generic = np.flatnonzero(
                3 * (slot_cumsum[starts + width] - slot_cumsum[starts]) > 2 * width
            )
            for step in range(width):
                templates[generic] = extend_hash(
                    templates[generic], slots[tokens.codes[starts[generic] + step]]
                )
            if bloom_filter is not None:
                passes_filter = bloom_filter.admits(templates)
                starts = starts[passes_filter]
                templates = templates[passes_filter]
            text_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
            slot_values = (
                slots[tokens.codes[starts[:, None] + np.arange(width)]]
                .view(np.int64)
                .ravel()
            )
            yield {
                "text": text_indices,
                "position": starts - tokens.bounds[text_indices],
                "template": templates.view(np.int64),
                "slots": pa.ListArray.from_arrays(
                    np.arange(len(starts) + 1, dtype=np.int32) * width, slot_values
                ),
            }

    def _canonical(self, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the canonical hash and the slot of each token.

        Plural units map to their singular, number words to digits, and gendered pronouns to a single token.
        """
        folded = _fold_case(vocab)
        token_hashes = hash_strings(folded)

        def is_in(words: list[str]) -> np.ndarray:
            return np.asarray(pc.is_in(folded, pa.array(words)))

        is_number = is_in(_NUMBER_WORDS) | np.asarray(
            pc.utf8_is_decimal(pc.utf8_slice_codeunits(vocab, 0, 1))
        )
        is_common_word = is_in(_SENTENCE_STARTERS + _PRONOUNS) | self.lower_case.admits(
            token_hashes
        )
        is_name = ~is_common_word & (
            _is_capitalized(vocab) | self.capitalised.admits(token_hashes)
        )
        is_unit = is_in(list(_UNITS))
        has_canonical_form = is_in(list(_CANONICAL_FORMS))
        canonical_forms = [
            _CANONICAL_FORMS[word]
            for word in to_python_strings(folded.filter(has_canonical_form))
        ]
        token_hashes[has_canonical_form] = hash_strings(
            pa.array(canonical_forms, pa.string())
        )
        slot_types = np.select(
            [is_number, is_unit, is_name], [NUMBER, UNIT, NAME]
        ).astype(np.uint64)
        return token_hashes, np.where(
            slot_types > 0,
            token_hashes & ~np.uint64(TYPE_BITS) | slot_types,
            np.uint64(0),
        )


def tokenize(texts: pa.Array) -> Words:
    """Split texts into words, numbers and unit symbols, dropping other punctuation."""
    return _join_compound_numbers(Words.of(texts).matches(_TOKEN))


def _join_compound_numbers(tokens: Words) -> Words:
    """Merge compound numbers such as "twenty-five" into one token so they align with numbers written in digits."""
    indices = pc.index_in(pc.ascii_lower(tokens.vocabulary), pa.array(_NUMBER_WORDS))
    values = pa.array(_NUMBER_VALUES).take(indices).fill_null(0).to_numpy()
    tens = np.flatnonzero(np.isin(values, _TENS)[tokens.codes[:-1]])
    tens = tens[
        np.isin(values[tokens.codes[tens + 1]], _ONES)
        & ~np.isin(tens + 1, tokens.bounds)
    ]
    if not len(tens):
        return tokens
    codes = tokens.codes.copy()
    codes[tens] = len(tokens.vocabulary) + values[codes[tens]] + values[codes[tens + 1]]
    vocabulary = pa.concat_arrays(
        [tokens.vocabulary, pa.array(map(str, range(100)), tokens.vocabulary.type)]
    )
    return Words(
        vocabulary,
        np.delete(codes, tens + 1),
        tokens.bounds - np.searchsorted(tens, tokens.bounds),
    )


def _fold_case(tokens: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.utf8_lower(tokens), "ß", "ss")


def _is_capitalized(tokens: pa.Array) -> np.ndarray:
    return np.asarray(pc.utf8_is_upper(pc.utf8_slice_codeunits(tokens, 0, 1)))
