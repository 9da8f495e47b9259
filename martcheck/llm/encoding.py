"""Encoding whole texts with the tokenizers library, remembering the ids of frequent words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

_WORDS_HELD = 150_000
# A run of white space with a space inside: only there a space does not begin a new token.
_SPACE_IN_RUN = re.compile(r"\s \s|\s $")
_SAFE_BREAK = re.compile(r"(?<=\S)(?= )|(?<=\s)(?= \S)")
# Pieces of plain words, marks and line ends are broken further, so that a word is learnt once.
_WORD, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", "[.,;:!?|]+"
_PLAIN_PARTS = re.compile(rf" ?{_WORD}| ?{_MARKS}|\n(?=\S)")


def _byte_letters() -> dict[int, str]:
    """Translates each byte, as the character of that number, to the letter that stands for it in the
    vocabularies: printable characters stand for themselves, the others for those from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {**{b: chr(b) for b in printable}, **{b: chr(256 + i) for i, b in enumerate(others)}}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of the tokenizer file ``name`` in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Ids of whole texts, as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    The tokenizers this serves never join characters before a space with what follows it, so the ids
    of a text are those of its space-separated pieces, each with the space before it. Only new pieces go
    through the tokenizer. Most of them never come again, so their ids are held for a while only, and move to a
    second dictionary when they do; both are of bounded size. Texts
    with a space inside a longer run of white space are broken where the run ends instead.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self.forget()

        self._letters = _byte_letters()
        self._model = self._tokenizer.model
        self._folds = self._encode(["A"]) == self._encode(["a"])
        self._keeps_space = self._encode([" a"]) != self._encode(["a"])
        probes = ["Word", " Word", " straße", "É", " onheretion"]
        if [*map(self._word, probes)] != self._encode(probes):
            self._model = None

    def forget(self) -> None:
        """Let go of all ids, as a process that goes on to other work should."""
        self._held: dict[str, bytes] = {}
        self._recent: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _word(self, word: str) -> bytes:
        """The ids of one plain word straight from the tokenizer's model."""
        word = word if self._keeps_space else word.lstrip(" ")
        word = word.lower() if self._folds else word
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._letters)
        elif word[0] == " ":
            word = self._letters[32] + word[1:]
        return np.array([t.id for t in self._model.tokenize(word)], "<u4").tobytes()

    def _ids(self, pieces: list[str]) -> dict[str, bytes]:
        words = [p for p in pieces if p[-1:].isalpha()] if self._model else []
        found = dict(zip(words, map(self._word, words)))
        others = [p for p in pieces if p not in found]
        return found | dict(zip(others, self._encode(others)))

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of ``pieces``, those of several words put together from the words."""
        parts = {p: _PLAIN_PARTS.findall(p) for p in pieces}
        whole = [p for p, words in parts.items() if not words or "".join(words) != p]
        found = dict(zip(whole, self._encode(whole)))
        parts = {p: words for p, words in parts.items() if p not in found}
        words = set().union(*parts.values())
        known = {w: self._held[w] for w in words if w in self._held}
        found |= self._ids([w for w in words if w not in known])
        known |= found
        for piece, words in parts.items():
            if len(words) > 1:
                found[piece] = b"".join([known[w] for w in words])
        return found

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers; none for NULL."""
        texts = [text or "" for text in texts]
        broken = []
        for text in texts:
            if _SPACE_IN_RUN.search(text):
                broken.append(_SAFE_BREAK.split(text))
            else:
                first, *rest = text.split(" ")
                broken.append([first, *[" " + piece for piece in rest]])
        pieces = set().union(*broken)
        known = {p: self._held[p] for p in pieces if p in self._held}
        again = {p: self._recent[p] for p in pieces if p in self._recent and p not in known}
        new = self._learn({p for p in pieces if p not in known and p not in again})
        for held, more in ((self._held, again), (self._recent, new)):
            if len(held) > _WORDS_HELD:
                held.clear()
            held.update(more)
        known |= again | new
        return [b"".join(map(known.__getitem__, pieces)) for pieces in broken]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for the tokenizer file at ``path``, loaded once per Python process."""
    return TextEncoder(path)
