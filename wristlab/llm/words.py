"""Word splitting and word numbering shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def ascii_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z lower-cased; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class WordNumbers(dict):
    """Numbers words in order of first sight; `fresh` lists those numbered since it was last emptied."""

    def __init__(self):
        super().__init__()
        self.fresh = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def numbers(self, words) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


class Growing:
    """A numpy array that grows at the end at amortised constant cost."""

    def __init__(self, dtype, width: int | None = None):
        self._tail = () if width is None else (width,)
        self._data, self._size = np.empty((1024, *self._tail), dtype), 0

    def extend(self, values) -> None:
        values = np.asarray(values, self._data.dtype).reshape(-1, *self._tail)
        end = self._size + len(values)
        if end > len(self._data):
            grown = np.empty((max(end, 2 * len(self._data)), *self._tail), self._data.dtype)
            grown[:self._size] = self._data[:self._size]
            self._data = grown
        self._data[self._size:end] = values
        self._size = end

    def __len__(self):
        return self._size

    @property
    def values(self) -> np.ndarray:
        return self._data[:self._size]


def number_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space and number their distinct words.

    Returns the word numbers of all texts one after the other, the number of
    words of each text (none for null) and the distinct words.  A-Z are
    lower-cased if `lower`.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts, pa.array([""], texts.type)])[:-1]  # a copy, as ascii_lower misreads slices
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    sizes, coded = pc.list_value_length(split).to_numpy(zero_copy_only=False), split.flatten().dictionary_encode()
    numbers, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    blank = pc.index(words, pa.scalar("", pa.large_string())).as_py()
    if blank >= 0:  # white space at either end of a text leaves an empty word
        full = numbers != blank
        owner = np.repeat(np.arange(len(sizes)), sizes)
        numbers, sizes = numbers[full], np.bincount(owner[full], minlength=len(sizes))
    return numbers, sizes.astype(np.int64), words


def text_blocks(texts: pa.Array, chars: int = 4_000_000) -> list[tuple[int, int]]:
    """Ranges of whole texts that hold about `chars` characters each, which bounds the memory of work on them."""
    ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.searchsorted(ends, np.arange(chars, ends[-1] if len(ends) else 0, chars), "right")
    cuts = np.unique([0, *cuts, len(texts)]).tolist()
    return list(zip(cuts, cuts[1:]))


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges start .. start + size, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments of `values` (rows); an empty segment sums to zero."""
    out = np.zeros((len(lengths), *values.shape[1:]))
    full = np.flatnonzero(lengths)
    if len(full):
        starts = (np.cumsum(lengths) - lengths)[full]
        out[full] = np.add.reduceat(values, starts, axis=0, dtype=np.float64)
    return out
