"""Byte-level BPE encoding of whole texts of any length.

In these vocabularies no token reaches from a character that isn't white space
into a following white-space character. A long text is therefore cut at such a
place about every half million characters and each block encoded alone, which
gives the ids of the whole text in bounded memory.

Ids are made by tiktoken from the tokenizer's own vocabulary. That needs a
vocabulary whose ids are in the order of its merges, as byte-level BPE files
usually have. tiktoken fails on runs of a million white-space characters, so
blocks too long for it, which only such texts have, go to the tokenizer itself.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np

# The characters with the Unicode property White_Space.
WHITE = "\t-\r \u0085   -     　"
_EDGE = re.compile(f"[^{WHITE}](?=[{WHITE}])")
BLOCK = 1 << 19
LONGEST_FOR_TIKTOKEN = 900_000

# How byte-level BPE splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BlockEncoder:
    """Turns texts into token ids, a block at a time."""

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        # Vocabularies spell a byte as its character if that is visible, others from U+0100 on.
        visible = [b for b in range(256) if chr(b).isprintable() and b != 32]
        spelled = {chr(b): b for b in visible}
        spelled |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
        special = set(tokenizer.get_added_tokens_decoder())
        vocabulary = tokenizer.get_vocab(with_added_tokens=False).items()
        ranks = {bytes(map(spelled.__getitem__, token)): i for token, i in vocabulary if i not in special}
        tokenizer.encode_special_tokens = True
        self.tokenizer = tokenizer
        self.quick = tiktoken.Encoding("ids", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def __call__(self, text: str) -> Iterator[tuple[str, np.ndarray]]:
        """The text's blocks and their ids, unsigned 32-bit numbers; an empty text has no block."""
        lo = 0
        while lo < len(text):
            edge = _EDGE.search(text, lo + BLOCK) if lo + BLOCK < len(text) else None
            hi = edge.end() if edge else len(text)
            block = text[lo:hi]
            if len(block) <= LONGEST_FOR_TIKTOKEN:
                ids = self.quick.encode_ordinary(block)
            else:
                ids = self.tokenizer.encode(block, add_special_tokens=False).ids
            yield block, np.array(ids, "<u4")
            lo = hi

    def spans(self, block: str, ids: np.ndarray) -> np.ndarray:
        """First and last character (exclusive) of each token of a block. Tokens that
        share the bytes of one character all span that character."""
        ends = np.cumsum(self.sizes[ids])
        starts = ends - self.sizes[ids]
        if not block.isascii():
            character = np.cumsum((np.frombuffer(block.encode(), np.uint8) & 0xC0) != 0x80) - 1
            starts, ends = character[starts], character[ends - 1] + 1
        return np.stack([starts, ends], axis=1)


@functools.cache
def encoder(tokenizer_file: str) -> BlockEncoder:
    """One encoder for each tokenizer in a Python worker."""
    return BlockEncoder(tokenizer_file)
