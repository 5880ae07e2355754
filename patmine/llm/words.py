"""Encoding with a word tokenizer: lower case, white space dropped, merges within words.

Such a tokenizer gives a text the ids of its words and signs, one after the
other.  Each is therefore encoded once per Python worker and looked up
afterwards.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

WORDS_KEPT = 120_000
"""Words after which the cache starts a new generation: the bound on its memory."""

PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
"""Texts whose lower case and word bounds need no Unicode rules."""
PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
"""What the tokenizer merges within, in a lower-case plain text."""
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
"""``str.split`` cuts at these too, but they are no white space to the tokenizer."""
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
"""The tokenizer's white space: characters with the Unicode property White_Space."""


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        steps = json.loads(self.tokenizer.to_str())
        self.special = [x["content"] for x in steps["added_tokens"]]
        # The same merges without the steps before them, for pieces of plain texts.
        self.merges = Tokenizer.from_str(json.dumps(steps | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _pieces(self, text: str) -> tuple[bool, list[str]]:
        """Whether ``text`` is plain, and the parts that can be encoded apart."""
        if any(x in text for x in self.special) or not PLAIN.fullmatch(text):
            return False, [text] if any(x in text for x in SEPARATORS) else text.split()
        return True, PIECES.findall(text.lower())

    def _learn(self, new: set[str], plain: bool) -> None:
        self.recent.update((x, self.older[x]) for x in new if x in self.older)
        new = [x for x in new if x not in self.recent]
        given, coder = ([_visible(x) for x in new], self.merges) if plain else (new, self.tokenizer)
        found = coder.encode_batch_fast(given, add_special_tokens=False)
        self.recent.update((x, struct.pack(f"<{len(ids)}I", *ids)) for x, ids in zip(new, (y.ids for y in found)))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.recent) > WORDS_KEPT:
            self.older, self.recent = self.recent, {}
        split = [self._pieces(text) for text in texts]
        for kind in (True, False):
            new = {x for x in set().union(*(parts for plain, parts in split if plain == kind)) if x not in self.recent}
            if new:
                self._learn(new, kind)
        ids = self.recent.__getitem__
        return [b"".join(map(ids, parts)) for _, parts in split]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([struct.unpack(f"<{len(x) // 4}I", x) for x in ids], skip_special_tokens=False)


@functools.cache
def _byte_letters() -> dict[int, int]:
    """The printable stand-ins of byte-level vocabularies, by byte value."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return dict(zip((b for b in range(256) if b not in plain), range(256, 512)))


def _visible(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(_byte_letters())


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return WordEncoder(path)
