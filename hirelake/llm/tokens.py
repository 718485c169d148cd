"""Token ids and counts by the `tokenizers` library, with a memory of chunks.

Both encoders cut a text where its tokenizer cuts it in any case, encode each
distinct chunk once with the library, and put the results together. The ids
are the library's own for the whole text; special tokens written inside a
text are treated as it treats them by default.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Callable, Iterable

from hirelake.llm.words import encoded

# Chunks that a worker remembers; beyond that it starts afresh.
MEMORY = 1_500_000

# A single space between two other characters: the byte-level tokenizer always
# begins a new piece there, the space included.
_BETWEEN = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")

_STOPS = (".", ",")


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str, plain: bool = False):
    """The tokenizer of a .json file, without truncation or padding. plain:
    special tokens written inside a text are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain
    return tokenizer


class Memory(dict):
    """What `keep` makes of each chunk's ids, by chunk. What it makes of two
    lists of ids must add up to what it makes of both together.

    letters: turns a chunk of ASCII letters into the form in which the
    tokenizer's model gets it. Nothing else happens to such chunks, so they
    go to the model directly, in half the time.
    plain: as for load_tokenizer. size: how many chunks it remembers.
    """

    # Characters after which a stop always begins a new piece.
    before_stop = staticmethod(str.isalnum)

    def __init__(
        self, path: str, keep: Callable[[list[int]], object], letters: Callable[[str], str] = str, plain: bool = False, size: int = MEMORY
    ):
        super().__init__()
        self._path, self._keep, self._letters, self._plain, self._size = path, keep, letters, plain, size

    def recall(self, texts: list[list[str]]) -> list[list]:
        """The entries of each text's chunks, in order; new ones are encoded."""
        found = [list(map(self.get, chunks)) for chunks in texts]
        gaps = [[i for i, entry in enumerate(entries) if entry is None] for entries in found]
        new = self._new_entries({chunks[i] for chunks, gap in zip(texts, gaps, strict=True) for i in gap})
        for chunks, entries, gap in zip(texts, found, gaps, strict=True):
            for i in gap:
                entries[i] = new[chunks[i]]
        return found

    def _new_entries(self, chunks: set[str]) -> dict[str, object]:
        """Entries of chunks that the memory lacks.

        A full stop or comma after a letter or digit always begins a new piece,
        so such a chunk is put together from the entries of both parts.
        """
        parts = {c: c[:-1] if c[-1:] in _STOPS and self.before_stop(c[-2:-1]) else c for c in chunks}
        if len(self) + len(parts) > self._size:
            self.clear()
        # set.difference would go through the whole memory each time.
        self._encode([c for c in set(parts.values()).union(_STOPS) if c not in self])
        return {c: self[base] if base == c else self[base] + self[c[-1]] for c, base in parts.items()}

    def _encode(self, chunks: list[str]) -> None:
        tokenizer = load_tokenizer(self._path, self._plain)
        model, others = tokenizer.model, []
        for chunk in chunks:
            word = chunk.removeprefix(" ")
            if word.isascii() and word.isalpha():
                self[chunk] = self._keep([t.id for t in model.tokenize(self._letters(chunk))])
            else:
                others.append(chunk)
        for at in range(0, len(others), 10_000):
            part = others[at : at + 10_000]
            found = tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.update((c, self._keep(e.ids)) for c, e in zip(part, found, strict=True))


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def marked_space(chunk: str) -> str:
    """A chunk in the byte-level alphabet, which writes a space as a G with a dot."""
    return chunk.replace(" ", "\u0120")


@functools.lru_cache(maxsize=2)
def _id_memory(path: str) -> Memory:
    return Memory(path, packed_ids, str.lower)


@functools.lru_cache(maxsize=2)
def _count_memory(path: str) -> Memory:
    return Memory(path, len, marked_space)


def _plain(text: str) -> str:
    """A-Z in lower case, as the tokenizer has them too, unless that could
    turn other text into a special token."""
    return text if "<|" in text else encoded(text, lower=True).decode("utf-8", "surrogatepass")


def word_level_ids(texts: Iterable[str | None], path: str) -> list[bytes]:
    """Ids of each text, as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and case, such as word_bpe_49k.json: no
    token reaches over a separator, so words are encoded one by one.
    """
    split = [_plain(x or "").replace("\t", " ").replace("\n", " ").split(" ") for x in texts]
    return list(map(b"".join, _id_memory(path).recall(split)))


def spaced_chunks(text: str) -> list[str]:
    """The text, cut before every single space between two other characters."""
    first, *words = _BETWEEN.split(text)
    return [first, *map(" ".__add__, words)]


def byte_level_counts(texts: Iterable[str | None], path: str) -> list[int]:
    """Number of tokens of each text, for byte-level tokenizers that attach a
    space to the word after it, such as byte_bpe_50k.json."""
    return list(map(sum, _count_memory(path).recall([spaced_chunks(x or "") for x in texts])))
