"""Token ids of whole texts, encoding each distinct word once.

Byte-pair merges never cross the pieces that a tokenizer's split pattern makes,
and for the vocabularies used here a single space between two visible characters
always starts a new piece.  A text can therefore be encoded word by word, and
since words repeat, a table of the words seen so far does most of the work.
"""

from __future__ import annotations

import os
import re

import numpy as np

END_ID = 0
MAX_REMEMBERED_WORDS = 600_000
MAX_REMEMBERED_CHARS = 48

_SPACES_IN_A_ROW = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Marks that end a word; after a letter or digit they are a piece of their own.
_END_MARKS = ".,;:!?"
_encoders: dict[tuple[str, bool], "WordEncoder"] = {}


class _Words(dict):
    """Ids by word.  A new word is put together from known parts where the tokenizer would cut it anyway."""

    def __init__(self, tokenizer, keeps_space: bool):
        self.tokenizer, self.keeps_space = tokenizer, keeps_space

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_END_MARKS)
        if self.keeps_space and "\n" in word and word != "\n" and not _SPACES_IN_A_ROW.search(word):
            ids = self["\n"].join([self[part] for part in word.split("\n")])
        elif core != word and core[-1:].isalnum():
            ids = self[core] + self[word[len(core):]]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= MAX_REMEMBERED_CHARS:
            if len(self) >= MAX_REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer would.

    `keeps_space`: the vocabulary glues a space to the word after it.  Otherwise
    the tokenizer drops white space and line ends separate words like spaces do.
    A special token written out in a text gets its own id.
    """

    def __init__(self, path: str, keeps_space: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.keeps_space = keeps_space
        self.known = _Words(Tokenizer.from_file(path), keeps_space)

    def encode(self, text: str) -> bytes:
        if self.keeps_space:
            # Longer white space stays inside the word around it, which is then encoded as it is.
            first, *rest = _SINGLE_SPACE.split(text) if _SPACES_IN_A_ROW.search(text) else text.split(" ")
            words = [first, *[" " + w for w in rest]]
        else:
            words = text.replace("\n", " ").split(" ")
        return b"".join(map(self.known.__getitem__, words))


def encoder(path: str, keeps_space: bool) -> WordEncoder:
    """The process's encoder for a tokenizer file; a worker that runs many tasks loads it once."""
    key = (path, keeps_space)
    if key not in _encoders:
        _encoders[key] = WordEncoder(path, keeps_space)
    return _encoders[key]
