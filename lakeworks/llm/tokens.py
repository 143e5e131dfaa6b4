"""Token ids of whole texts, with the ids of each word computed once per process."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word of Latin letters with ASCII marks behind it.  Left out are the
# apostrophe, which starts contractions, and "<", which starts special tokens.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")
MAX_WORDS = 400_000


class WordIds(dict):
    """Word to packed little-endian 32-bit ids, filled as words are met.

    Plain words are put together from their letters and marks, which are kept
    once for all spellings with other marks or capitals.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        # A word can skip the tokenizer's own splitting when the tokenizer only
        # lower-cases it and cuts it before the marks; try that on a few words.
        letters = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
        self.bytes_of = {}
        self.pieces: dict[str, bytes] = {}
        self.plain = False
        if tokenizer.pre_tokenizer is not None:
            for c in letters:
                split = tokenizer.pre_tokenizer.pre_tokenize_str(c)
                self.bytes_of[ord(c)] = split[0][0] if split else c
            self.plain = all(self._plain(PLAIN_WORD.fullmatch(w)) == self.whole(w)
                             for w in ("The", "ÉTÉ...", "straßes,%%%", "x!", "naïve"))

    def whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            ids = [t.id for t in self.tokenize(piece)]
            found = self.pieces[piece] = array("I", ids).tobytes()
        return found

    def _plain(self, match: re.Match) -> bytes:
        word = self._piece(match[1].lower().translate(self.bytes_of))
        return word + self._piece(match[2]) if match[2] else word

    def __missing__(self, word: str) -> bytes:
        if len(self) + len(self.pieces) >= MAX_WORDS:
            self.clear()
            self.pieces.clear()
        match = PLAIN_WORD.fullmatch(word) if self.plain else None
        if match:
            return self._plain(match)
        ids = self[word] = self.whole(word)
        return ids


class TextTokenizer:
    """Ids of the tokenizer file's ``encode`` without special tokens.

    Tokenizers that drop white space encode a text word by word, and the
    same words return all the time: a batch of texts is split and its words
    are numbered by Arrow, and only words not met before reach the
    tokenizer.  Texts of other tokenizers are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.words = WordIds(Tokenizer.from_file(path))
        whole = self.words.whole
        self.by_word = (whole("a b") == whole("a") + whole("b")
                        and whole(" It's\n\n 12 b. ") == whole("It's") + whole("12") + whole("b."))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """One array of 32-bit ids for each text, in order; null gives no ids."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            for text in texts:
                yield np.frombuffer(self.words.whole(text.as_py()), "<u4")
            return
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ends = split.offsets.to_numpy() - split.offsets[0].as_py()
        codes = words.indices.to_numpy()
        packed = [self.words[w] for w in words.dictionary.to_pylist()]
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        starts = np.cumsum(lengths) - lengths
        ids = np.frombuffer(b"".join(packed), "<u4")
        for first, end in zip(ends[:-1], ends[1:]):
            own = codes[first:end]
            n = lengths[own]
            ahead = np.cumsum(n) - n
            yield ids[np.repeat(starts[own] - ahead, n) + np.arange(n.sum())]


@lru_cache(maxsize=2)
def text_tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of ``path``, loaded once per process."""
    return TextTokenizer(path)
