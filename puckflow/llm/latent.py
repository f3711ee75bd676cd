"""Document vectors for the quality vote: latent semantic analysis of how a text
is written (short runs of letter case, digits, white space and punctuation, and
words that repeat the word before them) and of its words, all hashed into a
fixed number of terms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from puckflow.llm.hashing import utf8, word_hashes

FORM_TERMS = 3072
WORD_TERMS = 960
REPEAT_TERMS = 64
TERMS = FORM_TERMS + WORD_TERMS + REPEAT_TERMS

_FORM = np.arange(256)
_FORM[ord("a") : ord("z") + 1] = ord("a")
_FORM[ord("A") : ord("Z") + 1] = ord("A")
_FORM[ord("0") : ord("9") + 1] = ord("0")
_FORM[128:] = ord("a")


def term_counts(texts: pa.Array) -> np.ndarray:
    """A row of TERMS counts per text; nulls and empty texts have zeros."""
    n = len(texts)
    data, offsets = utf8(texts)
    counts = np.zeros((n, TERMS), np.float32)
    form = _FORM[data]
    if len(form) >= 4:
        run = (form[:-3] * 257 + form[1:-2]) * 257 + form[2:-1]
        run = (run * 257 + form[3:]) * 2654435761 % (1 << 32) % FORM_TERMS
        row = np.repeat(np.arange(n), np.diff(offsets))[: len(run)]
        inside = np.arange(len(run)) + 4 <= offsets[row + 1]
        seen = np.bincount(row[inside] * FORM_TERMS + run[inside], minlength=n * FORM_TERMS)
        counts[:, :FORM_TERMS] = seen.reshape(n, FORM_TERMS)
    words, at = word_hashes(texts)
    row = np.repeat(np.arange(n), np.diff(at))
    repeat = np.zeros(len(words), bool)
    repeat[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    for first, size, use in ((FORM_TERMS, WORD_TERMS, ~repeat), (FORM_TERMS + WORD_TERMS, REPEAT_TERMS, repeat)):
        term = row[use] * size + (words[use] % np.uint64(size)).astype(np.int64)
        counts[:, first : first + size] = np.bincount(term, minlength=n * size).reshape(n, size)
    return counts


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Damped counts times each term's rarity, in rows of length 1 (or 0)."""
    x = np.log1p(counts) * rarity
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(length > 0, length, 1)


def fit_axes(counts: np.ndarray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Each term's rarity, and the main latent axes of the given documents as columns."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    x = weighted(counts, rarity)
    # Subspace iteration: repeated products pull random directions towards the main axes.
    axes = np.random.default_rng(0).standard_normal((x.shape[1], dimensions)).astype(np.float32)
    for _ in range(12):
        axes = np.linalg.qr(x.T @ (x @ axes))[0]
    return rarity, axes


def project(counts: np.ndarray, rarity: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Latent vectors of length 1 (0 for texts without terms)."""
    x = weighted(counts, rarity) @ axes
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(length > 0, length, 1)
