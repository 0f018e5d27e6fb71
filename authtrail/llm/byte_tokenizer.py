"""Token ids of a byte-level BPE vocabulary, read from a file of the tokenizers library.

The merging is done by tiktoken, which gives the same ids several times faster:
its rule, merge the pair whose result has the lowest id, is the file's rule as
long as ids follow the order of the merges, and that is checked on loading.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The split pattern of byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class ByteTokenizer:
    """A byte-level BPE vocabulary; holds only the text of its file, so that it can be sent to tasks."""

    source: str

    @staticmethod
    def load(path: str) -> ByteTokenizer:
        with open(path, encoding="utf-8") as f:
            tokenizer = ByteTokenizer(f.read())
        tokenizer.check(path)
        return tokenizer

    def check(self, path: str) -> None:
        """Stop at files whose ids could differ from those computed here."""
        parts = json.loads(self.source)
        model, split = parts["model"], parts["pre_tokenizer"]
        byte_level = split and split["type"] == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        if model["type"] != "BPE" or parts["normalizer"] or not byte_level:
            raise ValueError(f"{path}: only byte-level BPE vocabularies without normalisation are supported")
        merged = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        made = [model["vocab"][m.replace(" ", "")] for m in merged]
        if made != sorted(made):
            raise ValueError(f"{path}: ids must follow the order of the merges")

    @cached_property
    def special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in json.loads(self.source)["added_tokens"]}

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """What every id stands for; special tokens stand for their own text."""
        alphabet = byte_alphabet()
        vocab = json.loads(self.source)["model"]["vocab"]
        out = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for entry, i in vocab.items():
            out[i] = entry.encode() if entry in self.special else bytes(map(alphabet.__getitem__, entry))
        for entry, i in self.special.items():
            out[i] = entry.encode()
        return out

    @cached_property
    def _fast(self):
        import tiktoken

        ranks = {b: i for i, b in enumerate(self.token_bytes) if b and i not in self.special.values()}
        return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    @cached_property
    def _exact(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.source)

    def encode(self, text: str, special: bool) -> np.ndarray:
        """The ids of a text. ``special``: strings of special tokens become those tokens, else they are plain text."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            # The fast pattern search gives up on runs of a million blanks or so.
            self._exact.encode_special_tokens = not special
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)
