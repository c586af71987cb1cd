"""Token ids of whole texts, with each word encoded once.

The byte-pair encoders used here split a text into pieces before they merge
characters. A piece never spans the end of a word and the white space after it,
nor a letter or digit and a full stop or comma after it. So a text's ids are
those of its chunks between such places, and a bounded cache of chunk ids makes
repeated words cheap. The ids equal those of
``Tokenizer.encode(text, add_special_tokens=False)``.

A new word of plain letters is always one piece, so it goes straight to the
tokenizer's merges, past the normalizing and splitting that take most of the time
of a short text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np

#: White space other than space and line feed: texts that hold any are encoded whole.
_OTHER_SPACE = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]
_UNEVEN_SPACE = ("  ", " \n", "\n ", "\n\n")
_CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: Marks a chunk that stands for itself; other chunks follow a space or start with a line feed.
_AS_IS = "\r"
#: Letters that are normalized one by one, whatever stands next to them.
_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
_WORD = re.compile(f" ?[{_LETTERS}]+")
CACHE_CHUNKS = 600_000
CACHED_CHARS = 64


def split_chunks(text: str) -> list[str]:
    """Cut ``text`` after each word; see :func:`chunk_text` for what a chunk stands for."""
    if not text:
        return []
    if any(map(text.__contains__, _OTHER_SPACE)):
        return [_AS_IS + text]
    if any(map(text.__contains__, _UNEVEN_SPACE)) or text[0] in " \n" or text[-1] in " \n":
        return [_AS_IS + c for c in _CHUNK.findall(text)]
    chunks = text.replace("\n", " \n").split(" ")
    chunks[0] = _AS_IS + chunks[0]
    return chunks


def chunk_text(chunk: str) -> str:
    """The characters that a chunk stands for."""
    if chunk[0] == _AS_IS:
        return chunk[1:]
    return chunk if chunk[0] == "\n" else " " + chunk


def letter_pieces(tokenizer) -> dict[int, str]:
    """What ``tokenizer`` hands to its merges for each plain letter, and for a space before a word."""
    def piece(text: str) -> str:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        return "".join(p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))
    return {ord(c): piece(c) for c in _LETTERS} | {ord(" "): piece(" a").removesuffix(piece("a"))}


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Null counts as the empty text, which has no ids.
    """

    def __init__(self, tokenizer_path: str, cache_chunks: int = CACHE_CHUNKS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._merges, self._pieces = self._tokenizer.model, letter_pieces(self._tokenizer)
        self._limit = cache_chunks
        self._ids: dict[str, bytes] = {}
        self._ends = dict(zip(".,", self._encode_each([".", ","]), strict=True))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        if len(self._ids) > self._limit:  # those met first are the most common ones
            self._ids = dict(islice(self._ids.items(), self._limit // 2))
        pieces = [split_chunks(text or "") for text in texts]
        fresh = self._encode_new(set().union(*pieces).difference(self._ids))
        self._ids.update(fresh)
        out = [b"".join(map(self._ids.__getitem__, chunks)) for chunks in pieces]
        for chunk in fresh:
            if len(chunk) > CACHED_CHARS:
                del self._ids[chunk]
        return out

    def _encode_new(self, chunks: set[str]) -> dict[str, bytes]:
        """Ids of unseen chunks; those that end a clause take the ids of their word."""
        stems = {c: c[:-1] for c in chunks  # U+0130 lower-cases to a letter and a mark
                 if len(c) > 2 and c[-1] in self._ends and c[-2].isalnum() and c[-2] != "\u0130"}
        wanted = list({s for s in stems.values() if s not in self._ids} | (chunks - stems.keys()))
        fresh = dict(zip(wanted, self._encode_each(list(map(chunk_text, wanted))), strict=True))
        for chunk, stem in stems.items():
            fresh[chunk] = (fresh.get(stem) or self._ids[stem]) + self._ends[chunk[-1]]
        return fresh

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        merged, pieces = self._merges.tokenize, self._pieces
        ids = [[t.id for t in merged(text.translate(pieces))] if _WORD.fullmatch(text) else None for text in texts]
        others = iter(self._tokenizer.encode_batch_fast(
            [text for text, i in zip(texts, ids, strict=True) if i is None], add_special_tokens=False))
        ids = [next(others).ids if i is None else i for i in ids]
        flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = [0, *(4 * np.cumsum([len(i) for i in ids])).tolist()]
        return [flat[a:b] for a, b in zip(ends, ends[1:], strict=False)]


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_path: str) -> ChunkEncoder:
    """The encoder that all tasks of one worker process share."""
    return ChunkEncoder(tokenizer_path)
