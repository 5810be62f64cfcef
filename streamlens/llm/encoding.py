"""Token ids or token spans of whole texts, remembered word by word.

A tokenizer that drops white space never lets a token cross it, so a text's tokens are those of its
words in a row.  Most words of a corpus repeat; each worker encodes a word once and joins the rest
from memory.  `WordEncoder` checks both properties on the tokenizer it gets and encodes whole texts
where they do not hold.
"""

from __future__ import annotations

import functools
import os
from array import array
from unicodedata import is_normalized

import numpy as np

REMEMBERED = 1_000_000  # words a worker keeps, about 180 MB
PROBES = ["Word", "word.", "Ménagé,", "a.,", "Straße", "x"]


@functools.lru_cache(maxsize=4)
def word_encoder(path: str, spans: bool = False) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    return WordEncoder(path, spans)


class WordEncoder(dict):
    """Maps a word to its tokens' ids (unsigned 32-bit) or spans (pairs of 32-bit), as bytes."""

    def __init__(self, path: str, spans: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.spans = spans
        self.new: list[str] = []
        self.whole = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.whole.model)  # for lower-case words of letters alone
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        ids = lambda text: self.whole.encode(text, add_special_tokens=False).ids
        self.by_word = not ids(" \n ") and ids(" ab \ncd") == ids("ab") + ids("cd")
        self.by_letters = False
        if self.by_word:
            slow = self._packed(self.whole, PROBES)
            self.by_letters = True
            self.by_letters = slow == self.encode(PROBES)
            self.clear()

    def __missing__(self, word: str) -> None:
        self.new.append(word)

    def _packed(self, tokenizer, texts: list[str]) -> list[bytes]:
        if self.spans:
            return [np.array(e.offsets, dtype="<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode new words; those of letters skip the parts of the tokenizer that would not change them.

        A full stop or comma behind the letters is a token of its own.
        """
        ended, plain, rest = [], set(), []
        for w in words:
            base = w[:-1] if w[-1:] in (".", ",") else w
            if not (self.by_letters and base.isalpha() and (base.isascii() or max(base) < "\u2000" and is_normalized("NFC", base))
                    and base == base.lower()):
                rest.append(w)
                continue
            if base is not w:
                ended.append((w, base))
            if base not in self.keys():
                plain.add(base)
        plain = list(plain)
        self.update(zip(plain, self._packed(self.letters, plain)))
        self.update(zip(rest, self._packed(self.whole, rest)))
        if ended:
            signs = dict(zip(".,", self._packed(self.whole, [".", ","])))
            for w, base in ended:
                end = signs[w[-1]]
                self[w] = self[base] + (np.array([len(base), len(w)], "<u4").tobytes() if self.spans else end)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids (or, with `spans`, character spans) as bytes."""
        if not self.by_word:
            return self._packed(self.whole, texts)
        if self.by_letters:
            texts = list(map(_lowered, texts))
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self) > REMEMBERED:
            self.clear()
        self.new = []
        parts, missing = [], []
        for ws in words:
            before = len(self.new)
            parts.append(list(map(self.__getitem__, ws)))
            missing.append(len(self.new) - before)
        self._learn(set(self.new))
        new = iter(self.new)
        for ps, n in zip(parts, missing):
            at = -1
            for _ in range(n):
                at = ps.index(None, at + 1)
                ps[at] = self[next(new)]
        if not self.spans:
            return list(map(b"".join, parts))
        out = []
        for ws, ps in zip(words, parts):
            starts = np.cumsum([0] + [len(w) + 1 for w in ws[:-1]], dtype=np.int64)
            spans = np.frombuffer(b"".join(ps), "<u4").reshape(-1, 2)
            out.append((spans + np.repeat(starts, [len(p) // 8 for p in ps])[:, None]).astype("<u4").tobytes())
        return out


def _lowered(text: str) -> str:
    """The text in lower case where the tokenizer would make the same of it.

    It composes signs before it lowers them one by one.  Left as they are: what Python lowers otherwise,
    special tokens, and texts with a mark that only joins its letter once that is lowered.
    """
    low = text.lower()
    return text if "Σ" in text or "İ" in text or "<|" in text or not (low.isascii() or is_normalized("NFC", low)) else low


def in_pieces(texts: list[str | None], chars: int = 1_000_000):
    """Slices of a list of texts (null: empty) that hold about so many characters, for bounded memory."""
    piece, size = [], 0
    for t in texts:
        piece.append(t or "")
        size += len(t or "")
        if size >= chars:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece
