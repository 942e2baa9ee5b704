"""Dictionary-encoded words for a batch of texts, so expensive operations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts, where text i consists of the words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split each text into words on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        return cls.of_lists(
            pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        encoded = lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            segment_offsets(lists.value_lengths().fill_null(0)),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `values`, given per vocabulary entry, over the words of each text."""
        return segment_sums(np.asarray(values)[self.codes], self.bounds)

    def matches(self, pattern: str) -> "Words":
        """Return the texts with each word replaced by its regex matches.

        `pattern` must have no capturing groups and must match a run of letters in full, excluding trailing periods
        and commas, because words of that form skip the regex search.
        """
        stems = pc.ascii_rtrim(self.vocabulary, ".,")
        non_alpha = pc.invert(pc.utf8_is_alpha(stems))
        matches = regex.findall(
            f"{pattern}|\n",
            "".join(
                f"{word}\n"
                for word in to_python_strings(self.vocabulary.filter(non_alpha))
            ),
        )
        parts = Words.of(
            pc.replace_with_mask(
                stems,
                non_alpha,
                pa.array(" ".join(matches).split("\n")[:-1], stems.type),
            )
        )
        counts = parts.lengths[self.codes]
        indices = concat_ranges(parts.bounds[self.codes], counts)
        return Words(
            parts.vocabulary, parts.codes[indices], segment_offsets(counts)[self.bounds]
        )


def to_python_strings(values: pa.Array) -> list:
    """Convert an Arrow string or binary array to a Python list."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_strings(values.cast(pa.binary()))),
        np.uint64,
        len(values),
    )


def extend_hash(state: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return each sequence's hash after appending one more element."""
    state = (state + next_values) * _ODD_MULTIPLIER
    state ^= state >> np.uint64(29)
    return state


def window_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every sliding window of `width` values within a single segment."""
    num_windows = max(len(values) - width + 1, 0)
    state = np.full(num_windows, width << 32, np.uint64)
    for step in range(width):
        state = extend_hash(state, values[step : step + num_windows])
    starts = window_starts(offsets, width)
    return starts, state[starts]


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def segment_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = segment_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `offsets`, as int64 or float64."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums
