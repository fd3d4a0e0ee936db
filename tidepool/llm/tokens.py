"""Token ids of whole texts from a tokenizer file, at the speed of a word lookup.

The vocabulary file splits texts at white space before anything else, so a text's
ids are those of its words in a row.  Most words of a corpus recur: their ids are
kept in one array, and only new words go through the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidepool.llm.tables import kept
from tidepool.llm.words import Words, hashed_words

TOKENIZER = "word_bpe_49k.json"
#: Letters, then symbols that the split pattern never joins to letters.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:|*#$%&]*)")
_SLOTS = 1 << 22
_PARTS = 400_000


class Ids(NamedTuple):
    first: int          # index of the slice's first text in its batch
    ids: np.ndarray     # ids of the slice's texts in a row, 2 bytes each
    bounds: np.ndarray  # where each text's ids start, and the end


class TextEncoder:
    """Encodes batches of texts and remembers the ids of up to two million words."""

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(source)
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids of this vocabulary do not fit in two bytes")
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(_SLOTS, dtype=np.uint64)  # open addressing; 0 marks a free slot
        self._entry = np.zeros(_SLOTS, dtype=np.int32)
        self._starts = np.zeros(1, dtype=np.int64)  # of each entry's ids in _pool, and the end
        self._pool = np.zeros(0, dtype=np.uint16)
        self._parts: dict[str, bytes] = {}

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Entry of each word, -1 if it is new."""
        found = np.full(len(hashes), -1, dtype=np.int64)
        open_, slots = np.arange(len(hashes)), (hashes % np.uint64(_SLOTS)).astype(np.int64)
        while len(open_):
            there = self._hashes[slots]
            hit = there == hashes[open_]
            found[open_[hit]] = self._entry[slots[hit]]
            on = ~hit & (there != 0)
            open_, slots = open_[on], (slots[on] + 1) % _SLOTS
        return found

    def _insert(self, hashes: np.ndarray) -> None:
        """Give distinct new words the next entries."""
        entries = np.arange(len(hashes)) + len(self._starts) - 1
        slots = (hashes % np.uint64(_SLOTS)).astype(np.int64)
        while len(slots):
            free = np.flatnonzero(self._hashes[slots] == 0)
            mine, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self._hashes[mine], self._entry[mine] = hashes[placed], entries[placed]
            on = np.ones(len(slots), dtype=bool)
            on[placed] = False
            hashes, entries, slots = hashes[on], entries[on], (slots[on] + 1) % _SLOTS

    def _encoded(self, words: list[str]) -> list[bytes]:
        """Ids of new words; equal letters in another case or before other symbols are encoded once."""
        if len(self._parts) > _PARTS:
            self._parts.clear()
        plain = [_PLAIN.fullmatch(w) for w in words]
        heads = [m[1].lower() if m else "" for m in plain]
        parts = list({p for m, h in zip(plain, heads) if m for p in (h, m[2]) if p and p not in self._parts})
        if parts:  # the tokenizer numbers the runs of letters or symbols, and each part is one run
            found = self._tokenizer.encode("\n".join(parts), add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u2").tobytes()
            ends = np.searchsorted(found.word_ids, np.arange(len(parts) + 1)) * 2
            self._parts.update((p, ids[a:b]) for p, a, b in zip(parts, ends[:-1].tolist(), ends[1:].tolist()))
        other = iter(self._tokenizer.encode_batch([w for w, m in zip(words, plain) if not m], add_special_tokens=False))
        self._parts[""] = b""
        return [self._parts[h] + self._parts[m[2]] if m else np.array(next(other).ids, dtype="<u2").tobytes()
                for m, h in zip(plain, heads)]

    def _learn(self, words: Words, new: np.ndarray) -> None:
        """Remember new words; ``new`` has one position of each in ``words``."""
        spans = zip(words.starts[new].tolist(), words.ends[new].tolist())
        ids = self._encoded([words.data[a:b].tobytes().decode() for a, b in spans])
        self._insert(words.hashes[new])
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 2
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
        self._pool = np.concatenate([self._pool, np.frombuffer(b"".join(ids), dtype="<u2")])

    def _ids(self, words: Words, at: int, to: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a range of words in a row, and how many each word has."""
        hashes = words.hashes[at:to]
        entries = self._find(hashes)
        if (entries < 0).any():
            missing = np.flatnonzero(entries < 0)
            new = missing[np.unique(hashes[missing], return_index=True)[1]]
            if len(self._starts) + len(new) > _SLOTS // 2:
                missing, new = np.arange(len(entries)), np.unique(hashes, return_index=True)[1]
                self._forget()
            self._learn(words, new + at)
            entries[missing] = self._find(hashes[missing])
        starts = self._starts[entries]
        lengths = self._starts[entries + 1] - starts
        ends = np.cumsum(lengths)
        return self._pool[np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths)], lengths

    def encode(self, texts: pa.Array, end: int) -> Iterator[Ids]:
        """Ids of all texts, slice by slice, each text's followed by ``end``; a null counts as empty."""
        for words in hashed_words(texts):
            words.hashes[words.hashes == 0] = 1
            step = _SLOTS // 8  # a text with more words takes several steps, and the table has room for each
            ids, lengths = map(np.concatenate, zip(*(self._ids(words, at, at + step) for at in range(0, max(len(words.hashes), 1), step))))
            bounds = np.r_[0, np.cumsum(lengths)][words.word_bounds]
            yield Ids(words.first, np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds)))


def encoder(source: str) -> TextEncoder:
    """The encoder for a tokenizer file's content; a Python worker keeps it between tasks of the same job."""
    return kept(source, lambda: TextEncoder(source))


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file, which tasks receive along with their function.

    Without a path it is the 49,408-word vocabulary in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()
