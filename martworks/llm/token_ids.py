"""Fast encoding of texts with a tokenizer of the ``tokenizers`` library.

Byte-level tokenizers never join a token across a space or line break that a
visible character follows, so texts are cut before it, each different piece is
encoded once, and the ids are joined again.  The result is that of encoding the whole text.
Arrow cuts the texts, numbers the pieces and joins the ids, so Python sees a piece once a batch.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martworks.llm.columns import give_back

_BLANK = re.compile(r"(?!\n?\S)")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Every byte-level tokenizer takes a run of these apart from a word before it.
_MARKS = "!#$%&*+,./:;=?@^|~-"
_WORD = re.compile(f"\n?[{_LETTERS}]+")
#: Pieces that a task remembers: those used since the last turn, and as many older ones.
_REMEMBERED = 400_000
#: Pieces that the process keeps between tasks, some 50 MB.
_KEPT = 300_000


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer's file; by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class _Marks(dict):
    """Ids of runs of marks, as bytes."""

    def __init__(self, encode):
        super().__init__({"": b""})
        self.encode = encode

    def __missing__(self, marks: str) -> bytes:
        found = self[marks] = self.encode(marks)
        return found


class _Pieces(dict):
    """Ids of pieces that follow a space, as bytes; encoded when first asked for.
    Words go straight to the tokenizer's model, once each, whatever marks follow
    them; everything else goes through all of the tokenizer.  A piece that starts
    with a line break stands for itself, without a space.  One without a visible
    character at its start belongs to the piece before it, and has None."""

    def __init__(self, tokenizer):
        super().__init__()
        from tokenizers.pre_tokenizers import ByteLevel

        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        signs = ["\ufffe"] * 256  # the model's sign for each byte of a letter
        for c in filter(re.compile(f"[{_LETTERS} ]").match, map(chr, range(256))):
            for byte, sign in zip(c.encode(), as_bytes(c)[0][0]):
                signs[byte] = sign
        self.tokenizer, self.model, self.signs = tokenizer, tokenizer.model, "".join(signs)
        self.space = signs[ord(" ")]
        self.marks, self.older = _Marks(self.whole), {}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        return self._ids(charmap_decode(word.encode(), "strict", self.signs)[0])

    def _ids(self, word: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def turn(self) -> None:
        """Forget the pieces not used since the last turn."""
        self.older = dict(self)
        self.clear()

    def shrink(self) -> None:
        """Keep the pieces that this task met first, which are frequent ones, and then older ones."""
        self.older = dict(islice((self | self.older).items(), _KEPT))
        self.clear()

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            word = piece.rstrip(_MARKS)
            if word.isascii() and word.isalpha():  # most of them
                found = self._ids(self.space + piece) if word == piece else self[word] + self.marks[piece[len(word):]]
            elif _BLANK.match(piece):
                return None
            elif not _WORD.fullmatch(word):
                found = self.whole(piece if piece.startswith("\n") else " " + piece)
            elif len(word) < len(piece):
                found = self[word] + self.marks[piece[len(word):]]
            elif piece.startswith("\n"):
                found = self.marks["\n"] + self._word(piece[1:])
            else:
                found = self._word(" " + piece)
        self[piece] = found
        return found


class Encoder:
    """Encodes texts; tasks get theirs from :func:`encoding`."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.size = self.tokenizer.get_vocab_size()
        self.pieces = _Pieces(self.tokenizer)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: list[str | None], end: int) -> list[np.ndarray]:
        """Ids of each text (a null is empty) with ``end`` after them."""
        if len(self.pieces) > _REMEMBERED:
            self.pieces.turn()
        # An added token also ends the white space before it, so texts with one are not cut.
        uncut = {i: self.pieces.whole(t) for i, t in enumerate(texts) if t and any(a in t for a in self.added)}
        texts = [None if i in uncut else t for i, t in enumerate(texts)] if uncut else texts
        cut = pc.split_pattern(pc.replace_substring(pc.fill_null(pa.array(texts, pa.large_string()), ""), "\n", " \n"), " ")
        coded, starts = cut.values.dictionary_encode(), cut.offsets.to_numpy()
        pieces, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        ids = list(map(self.pieces.__getitem__, pieces))
        # The first piece of a text follows no space, and blank pieces belong to the one before them.
        blank = pa.array(ids, pa.large_binary()).is_null().to_numpy(zero_copy_only=False)[at]
        first = np.zeros(len(at) + 1, dtype=bool)
        first[starts] = True
        blank &= ~first[:-1]
        whole = np.flatnonzero(first[:-1] | ~blank & np.append(blank[1:], False))
        stops = np.flatnonzero(np.append(~blank, True))
        stops = stops[np.searchsorted(stops, whole, side="right")]
        joined = []
        for i, stop in zip(whole.tolist(), stops.tolist()):
            piece = pieces[at[i]] + "".join(p if p.startswith("\n") else " " + p for p in map(pieces.__getitem__, at[i + 1:stop]))
            joined.append(self.pieces.whole(piece) if first[i] else self.pieces[piece])
        at[whole] = np.arange(len(ids), len(ids) + len(joined))
        ids += [*joined, b"", array("I", [end]).tobytes()]
        at[blank] = len(ids) - 2
        at = np.insert(at, starts[1:], len(ids) - 1)
        found = pa.array(ids, pa.large_binary()).take(pa.array(at))
        flat = np.frombuffer(found.buffers()[2], dtype="<u4")
        ends = np.frombuffer(found.buffers()[1], dtype=np.int64)[starts + np.arange(len(starts))] // 4
        out = [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]
        for i, raw in uncut.items():
            out[i] = np.append(np.frombuffer(raw, dtype="<u4"), out[i])
        return out


@lru_cache(maxsize=1)
def _shared(definition: str) -> Encoder:
    return Encoder(definition)


@contextmanager
def encoding(definition: str) -> Iterator[Encoder]:
    """The encoder of a task, at whose end most of what it remembers is dropped."""
    own = _shared(definition)
    try:
        yield own
    finally:
        own.pieces.shrink()
        give_back()
