"""Fast exact token ids of a byte-level BPE tokenizer file.

Words repeat, so the ids of each word with its leading space are kept, and a
text is looked up word by word. Texts with other white space than single spaces
and line ends between words, or with special tokens, go to the tokenizer whole.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np

# Characters of words whose ids a worker keeps, about 20 bytes of memory each;
# frequent words come early, so later ones are encoded each time once it is full.
KEPT_CHARACTERS = 1_500_000

# How the byte-level tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_symbol() -> dict[str, int]:
    """The vocabulary writes printable bytes as themselves and the others as the
    code points from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds(dict):
    """Maps a word, or a line end and a word, to its ids as little-endian 32-bit
    integers; to None where the word can't be encoded on its own."""

    def __init__(self, encode, special: list[str]):
        super().__init__()
        self.encode, self.special = encode, special
        self.room = KEPT_CHARACTERS

    def ids(self, text: str) -> bytes | None:
        word = text.lstrip(" ").removeprefix("\n")
        if word.split() != [word] or any(s in word for s in self.special):
            return None
        return np.array(self.encode(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        found = self.ids(word if word[:1] == "\n" else " " + word)
        if self.room >= len(word):
            self.room -= len(word) + 1
            self[word] = found
        return found


class TextEncoder:
    """Encodes texts with the tokenizer whose JSON definition is given."""

    def __init__(self, definition: str):
        import tiktoken

        self.definition = definition
        spec, symbols = json.loads(definition), _byte_of_symbol()
        special = [t["content"] for t in spec.get("added_tokens", [])]
        ranks = {bytes(symbols[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.words = WordIds(
            tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, special
        )

    @cached_property
    def whole(self):
        """The tokenizer itself; many tasks never meet a text that needs it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        first, *rest = text.replace("\n", " \n").split(" ")
        try:
            return b"".join([self.words.ids(first), *map(self.words.__getitem__, rest)])
        except TypeError:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
