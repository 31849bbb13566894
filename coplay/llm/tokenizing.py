"""Token ids for batches of texts, inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coplay.llm.batches import BATCH_BYTES

ID_TYPE = np.dtype("<u4")

_WORDS_AT_ONCE = 256
_MOST_REMEMBERED = 1_000_000
_LONGEST_REMEMBERED = 40

_SEPARATOR = "\0"
_PROBE = " It's 42,  naïve\tWords!\n\n. end "


class Encoder:
    """Gives the ids of a ``tokenizers`` definition, without special tokens, as little-endian 32-bit numbers.

    If the tokenizer drops white space and never looks across it, each distinct word is tokenized once
    and remembered. That gives the same ids several times faster. The words are held in Arrow arrays,
    which take a fraction of the memory of Python objects.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        word_by_word = np.concatenate([self._ids(word) for word in _PROBE.split()])
        self._by_word = len(self._separator) == 1 and np.array_equal(
            self._ids(_PROBE), word_by_word
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each of the non-null texts."""
        if not self._by_word:
            yield from (self._ids(text.as_py()).tobytes() for text in texts)
            return
        lengths = pc.binary_length(texts).to_numpy()
        portion = (np.cumsum(lengths, dtype=np.int64) - lengths) // BATCH_BYTES
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(portion)) + 1), len(texts)]
        ):
            words = pc.ascii_split_whitespace(texts[start:end])
            coded = words.flatten().dictionary_encode()
            ids = self._look_up(coded.dictionary.cast(pa.string()))
            yield from pc.binary_join(
                pa.ListArray.from_arrays(words.offsets, ids.take(coded.indices)), b""
            ).tolist()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each of the distinct words."""
        places = pc.index_in(self._known_words, words)
        known = places.drop_null().to_numpy()
        missing = np.delete(np.arange(len(words)), known)
        new_words = words.take(missing)
        calls = (
            new_words[start : start + _WORDS_AT_ONCE]
            for start in range(0, len(missing), _WORDS_AT_ONCE)
        )
        encoded = (
            self._encode_words(call.to_numpy(zero_copy_only=False).tolist())
            for call in calls
        )
        ids = pa.concat_arrays(
            [self._known_ids.filter(places.is_valid()), *map(pa.array, encoded)]
        )
        self._remember(new_words, ids[len(known) :])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([known, missing])] = np.arange(len(words))
        return ids.take(order)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Frequent words are met early, so once the memory is full it stays as it is."""
        if room := _MOST_REMEMBERED - len(self._known_words):
            short = pc.less_equal(pc.binary_length(words), _LONGEST_REMEMBERED)
            self._known_words = pa.concat_arrays(
                [self._known_words, words.filter(short)[:room]]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, ids.filter(short)[:room]]
            )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """One call serves all the words, unless one of them has the separator's id among its own."""
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        cuts = np.flatnonzero(ids == self._separator[0]).tolist()
        if len(cuts) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        data, width = ids.tobytes(), ID_TYPE.itemsize
        return [
            data[width * (before + 1) : width * after]
            for before, after in pairwise([-1, *cuts, len(ids)])
        ]
