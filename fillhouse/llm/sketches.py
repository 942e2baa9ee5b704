"""Word shingling, bottom-k MinHash sketches from a single hash function, and overlap bounds for similar sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, least, lit, when, xxhash64

from fillhouse.llm.batches import Columns
from fillhouse.llm.words import (
    Words,
    hash_strings,
    segment_offsets,
    concat_ranges,
    segment_sums,
    window_hashes,
    window_starts,
)

# Probability that either sketch filter rejects a pair whose similarity is exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-9

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than one shingle is
    treated as a single shingle. A sketch holds the `sketch_size` smallest hashes of a set, in sorted order.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )
        if not self._least_runs(self.run_length):
            raise ValueError(
                f"Sketches of {self.sketch_size} values would miss links at {self.threshold}."
            )

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def run_length(self) -> int:
        """Consecutive sketch values per inverted index key: the largest count, up to 3, leaving 40% of runs intact."""
        return max(
            (
                length
                for length in (2, 3)
                if length * (1 - self.ratio) <= Fraction(3, 5)
            ),
            default=1,
        )

    def reached(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Check whether sets of these sizes sharing `overlap` members meet the threshold, using exact arithmetic."""
        return (
            overlap * self.ratio.denominator
            >= (size + other_size - overlap) * self.ratio.numerator
        )

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.vocabulary)[words.codes]
        starts, shingles = window_hashes(word_hashes, words.bounds, self.shingle_words)
        for (start, end), span in zip(
            pairwise(np.searchsorted(starts, words.bounds)), pairwise(words.bounds)
        ):
            if start < end:
                sorted_hashes = np.sort(shingles[start:end])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
            else:
                short_shingle = word_hashes[slice(*span)]
                yield np.array(
                    (
                        [xxhash.xxh3_64_intdigest(short_shingle.tobytes())]
                        if len(short_shingle)
                        else []
                    ),
                    np.uint64,
                )

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the `size`, 128-bit `fingerprint` (null if empty) and `sketch` of each text's shingle set."""
        sets = list(self.hashed_sets(texts))
        bottom_k = [members[: self.sketch_size] for members in sets]
        leading_bits = (np.concatenate(bottom_k) >> np.uint64(33)).astype(np.int32)
        return {
            "size": [len(members) for members in sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None
                for members in sets
            ],
            "sketch": pa.ListArray.from_arrays(
                segment_offsets(list(map(len, bottom_k))).astype(np.int32), leading_bits
            ),
        }

    def run_at(self, sketch: Column, index: Column) -> Column:
        """Hash `run_length` consecutive sketch values starting at `index`, wrapping around at the end."""
        return xxhash64(
            *(
                sketch[(index + step) % F.size(sketch)]
                for step in range(self.run_length)
            )
        )

    def runs_needed(self, size: Column) -> Column:
        """Return a lower bound on the number of runs that a set of this size shares with any near duplicate.

        The bound is guaranteed if both sketches contain their full sets: a member of only one set breaks at most
        `run_length` runs of the union. Otherwise it fails with probability at most `FALSE_NEGATIVE_RATE`.
        """
        intact_ratio = 1 - self.run_length * (1 - self.ratio)
        min_runs = ceil(size * intact_ratio.numerator / intact_ratio.denominator)
        fits_in_sketch = size <= int(self.ratio * self.sketch_size)
        return when(fits_in_sketch, min_runs).otherwise(
            least(min_runs, lit(self._least_runs(self.run_length)))
        )

    def links(self, batch: pa.RecordBatch) -> pa.Table:
        """Return edges (`a`, `b`) connecting the components of near-duplicate rows, one per component merged away.

        Each row has a `component` and the `size`, `sketch` and `text` of a shingle set. Rows are sorted by size and
        compared with later rows that pass the Jaccard length filter and are not already in the same component.
        """
        batch = batch.sort_by("size")
        sizes = batch["size"].to_numpy()
        old_labels = batch["component"].to_numpy()
        values, ranks = np.unique(
            batch["sketch"].flatten().to_numpy(), return_inverse=True
        )
        sketches = _Sets(
            ranks, segment_offsets(batch["sketch"].value_lengths()), len(values)
        )
        full_sets = None
        ends = np.searchsorted(
            sizes * self.ratio.numerator, sizes * self.ratio.denominator, "right"
        )
        labels = old_labels
        for row, end in enumerate(ends):
            candidates = row + np.flatnonzero(labels[row:end] != labels[row])
            if len(candidates) and len(
                candidates := self._plausible(sketches, row, candidates)
            ):
                full_sets = full_sets or self._exact_sets(batch["text"])
                matches = candidates[
                    self.reached(
                        full_sets.overlaps(row, candidates),
                        sizes[row],
                        sizes[candidates],
                    )
                ]
                labels = np.where(np.isin(labels, labels[matches]), labels[row], labels)
        edges = np.unique(
            np.stack([old_labels, labels])[:, old_labels != labels], axis=1
        )
        return pa.table({"a": edges[0], "b": edges[1]})

    def _plausible(
        self, sketches: "_Sets", row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Keep the `candidates` whose similarity to `row`, estimated from the union sketch, may meet the threshold."""
        overlaps = sketches.overlaps(row, candidates)
        union_sizes = np.minimum(
            sketches.sizes[row] + sketches.sizes[candidates] - overlaps,
            self.sketch_size,
        )
        min_overlaps = union_sizes * self._least_matches / self.sketch_size
        candidates = candidates[overlaps >= min_overlaps]
        min_overlaps = min_overlaps[overlaps >= min_overlaps]
        values, is_shared, offsets = sketches.compare(row, candidates)
        # A value's rank in the union counts the smaller values in this row's sketch plus those only in the candidate's.
        unshared_cumsum = segment_offsets(~is_shared)
        union_ranks = unshared_cumsum[:-1] - np.repeat(
            unshared_cumsum[offsets[:-1]], np.diff(offsets)
        )
        union_ranks += np.searchsorted(sketches.members_of(row), values)
        return candidates[
            segment_sums(is_shared & (union_ranks < self.sketch_size), offsets)
            >= min_overlaps
        ]

    def _exact_sets(self, texts: pa.Array) -> "_Sets":
        """Build full shingle sets by dictionary encoding, not hashing. Texts shorter than a shingle get empty sets."""
        words = Words.of(pc.ascii_lower(texts))
        starts = window_starts(words.bounds, self.shingle_words)
        shingle_ids = np.int64(0)
        for step in range(self.shingle_words):
            prefix_keys = pa.array(
                shingle_ids * len(words.vocabulary)
                + words.codes[starts + step].astype(np.int64)
            )
            shingle_ids = (
                prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        text_indices, members = np.divmod(
            np.sort(pc.unique(words.owners()[starts] << 32 | shingle_ids)), 1 << 32
        )
        return _Sets(
            members,
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            len(shingle_ids),
        )

    @cached_property
    def _least_matches(self) -> int:
        return self._least_runs(1)

    def _least_runs(self, length: int) -> int:
        """Return a lower bound on the runs of `length` shared values in a union sketch at the threshold.

        The bound fails with probability at most `FALSE_NEGATIVE_RATE`.
        """
        probs = np.zeros(
            (length, self.sketch_size + 1)
        )  # Indexed by current streak length and run count
        probs[0, 0] = 1
        for _ in range(self.sketch_size):
            p_match = probs * self.threshold
            p_mismatch = probs.sum(axis=0) * (1 - self.threshold)
            probs = np.vstack([p_mismatch, p_match[:-1]])
            probs[-1, 1:] += p_match[-1, :-1]
        return int(np.searchsorted(np.cumsum(probs.sum(axis=0)), FALSE_NEGATIVE_RATE))


class _Sets:
    """Sorted sets of integers below `universe_size`, stored as a flat array with offsets."""

    def __init__(self, members: np.ndarray, offsets: np.ndarray, universe_size: int):
        self.sizes = np.diff(offsets)
        self._members = members
        self._bounds = offsets
        self._marked = np.zeros(universe_size, bool)

    def members_of(self, row: int) -> np.ndarray:
        return self._members[self._bounds[row] : self._bounds[row + 1]]

    def compare(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated members of `candidates`, a mask of those also in `row`, and per-candidate offsets."""
        candidate_members = self._members[
            concat_ranges(self._bounds[candidates], self.sizes[candidates])
        ]
        self._marked[self.members_of(row)] = True
        is_shared = self._marked[candidate_members]
        self._marked[self.members_of(row)] = False
        return candidate_members, is_shared, segment_offsets(self.sizes[candidates])

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return segment_sums(*self.compare(row, candidates)[1:])
