"""Token ids of whole texts, computed with the tokenizers library.

A tokenizer that drops white space encodes a text as the ids of its words one after the
other. For those, each distinct word is encoded once per Python worker and kept in a
bounded cache, and a batch of texts becomes one gather from the cache. Any other
tokenizer encodes each text as it is.
"""

from __future__ import annotations

import os
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ferrox.llm.workers import kept

PROBES = ("One two,  three's\n\tfour.", " é\r\n(five) six!! ", "a\x0bb\x0cc", "d%% e&,# 7** f.&")
MARKS = ".,;:!?#%&*"
SLICE_BYTES = 4 << 20
LEARN_WORDS = 4000  # new words sent to the tokenizer at once; what it returns takes many times their size


class TextEncoder:
    """Encodes texts with one tokenizer file; remembers about ``cache_words`` words."""

    def __init__(self, path: str, cache_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cache_words = cache_words
        self.by_word = all(map(self._joins_words, PROBES))
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.slots: dict[str, int] = {}
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.pool = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _direct(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joins_words(self, text: str) -> bool:
        """Whether the ids of ``text`` are those of its words, and of their stems and marks, in turn."""
        words = text.split()
        pieces = np.array([x.to_pylist() for x in stems_and_marks(pa.array(words))]).T.ravel().tolist()
        return self._direct([text])[0] == sum(self._direct(words), []) == sum(self._direct(pieces), [])

    def _remember(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first, last = len(self.slots), len(self.slots) + len(words)
        while last > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.starts[first:last] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first:last] = lengths
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        self.slots.update(zip(words, range(first, last)))

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Words of letters only go through the tokenizer as one text:
        each ends at the next token that ends a word."""
        plain = [w for w in words if w.isalpha()]
        ids = np.array(self._direct([" ".join(plain)])[0], np.int64)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(plain):
            self._remember(plain, ids, np.diff(ends, prepend=0))
            words = [w for w in words if not w.isalpha()]
        found = self._direct(words)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self._remember(words, np.array([i for x in found for i in x], np.int64), lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in order, and how many belong to each; a null text
        has none."""
        texts = pc.fill_null(texts, "")
        encode = self._encode_words if self.by_word else self._encode_whole
        found = [encode(part) for part in slices(texts)]
        return (np.concatenate([x for x, _ in found] or [np.zeros(0, np.uint32)]),
                np.concatenate([x for _, x in found] or [np.zeros(0, np.int64)]))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._direct(texts.to_pylist())
        return np.array([i for x in ids for i in x], np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        stems, marks = stems_and_marks(words.dictionary)
        coded = pa.concat_arrays([stems, marks]).dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known, used = len(self.slots), self.used
        slots = np.fromiter(map(self.slots.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(slots < 0)
        new = [pieces[i] for i in missing]
        for start in range(0, len(new), LEARN_WORDS):
            self._learn(new[start:start + LEARN_WORDS])
        slots[missing] = np.fromiter(map(self.slots.__getitem__, new), np.int64, len(new))
        slots = slots[coded.indices.to_numpy()].reshape(2, -1).T.ravel()
        lengths = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.pool[np.repeat(self.starts[slots] - ends[:-1], lengths) + np.arange(ends[-1])]
        by_word = pa.ListArray.from_arrays(pa.array(ends[::2].astype(np.int32)), pa.array(ids))
        if len(self.slots) > self.cache_words:  # full: later slices don't get this one's new words
            for word in new:
                del self.slots[word]
            self.used = used
            assert len(self.slots) == known
        found = by_word.take(words.indices)
        return found.flatten().to_numpy(), np.diff(found.offsets.to_numpy()[split.offsets.to_numpy()]).astype(np.int64)


def stems_and_marks(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each word without the MARKS that follow its last letter or digit, and those marks. They
    are tokens of their own: "end," is "end" and ","."""
    stems = pc.ascii_rtrim(words, MARKS)
    sizes, kept_sizes = pc.binary_length(words).to_numpy(), pc.binary_length(stems).to_numpy()
    marked = np.flatnonzero(kept_sizes < sizes)
    marked = marked[pc.utf8_is_alnum(pc.utf8_slice_codeunits(stems.take(pa.array(marked)), -1)).to_numpy(
        zero_copy_only=False)]
    mask = np.zeros(len(words), bool)
    mask[marked] = True
    lengths = np.where(mask, sizes - kept_sizes, 0)
    ends = np.cumsum(lengths)
    # The marks are the last bytes of their words.
    at = np.repeat(np.cumsum(sizes)[marked] - ends[marked], lengths[marked]) + np.arange(lengths.sum())
    data = np.frombuffer(pa.concat_arrays([words, words[:0]]).buffers()[2] or b"", np.uint8)
    marks = pa.StringArray.from_buffers(len(words), pa.py_buffer(np.append(0, ends).astype(np.int32)),
                                        pa.py_buffer(data[at]))
    return pc.if_else(pa.array(mask), stems, words), marks.cast(words.type)


def slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """Consecutive parts of ``texts`` of about ``limit`` bytes, so that what is derived
    from a part stays small; a longer text is a part of its own."""
    if not len(texts):
        return
    block = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start)


def runs(batch: pa.RecordBatch, *columns: str):
    """Consecutive parts of ``batch`` whose rows are equal in integer ``columns``."""
    changes = np.zeros(max(0, len(batch) - 1), bool)
    for column in columns:
        changes |= np.diff(batch.column(column).to_numpy()) != 0
    cuts = [0, *(np.flatnonzero(changes) + 1), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            yield batch.slice(start, end - start)


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for the tokenizer file; tasks that follow reuse its cache."""
    return kept(("encoder", path), lambda: TextEncoder(path))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
