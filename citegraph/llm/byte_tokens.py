"""Token ids of byte-level BPE vocabularies, and the bytes each id stands for."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

#: How the vocabulary's own splitter cuts a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves, and the others as letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


LETTERS = _byte_of_letter()


class ByteTokens:
    """A byte-level vocabulary in a ``tokenizers`` file, read once a process by :func:`byte_tokens`.

    Ids are those the ``tokenizers`` library gives, at a sixth of its time:
    ids of merged tokens stand in order of their merges, so they serve as ranks.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {
            bytes(LETTERS[x] for x in token): i for token, i in model["vocab"].items() if token not in self.special
        }
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if merged != sorted(merged) or (merged and merged[0] < 256):
            raise ValueError(f"{path} is no byte-level vocabulary with ids in order of merges")
        self.bytes_of = [b""] * (1 + max([*ranks.values(), *self.special.values()]))
        for token, i in ranks.items():
            self.bytes_of[i] = token
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.plain = self._encoding.encode_ordinary

    def encode(self, text: str) -> list[int]:
        """Ids of a text in which the names of special tokens stand for these."""
        if any(name in text for name in self.special):
            return self._encoding.encode(text, allowed_special="all")
        return self.plain(text)


@lru_cache(maxsize=4)
def byte_tokens(path: str) -> ByteTokens:
    return ByteTokens(path)
