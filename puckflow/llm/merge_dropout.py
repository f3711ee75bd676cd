"""SentencePiece BPE with seeded merge dropout, and its lossless inverse.

Words are built up from characters by merges, best piece first. Each possible
merge is skipped with a given probability, decided by a hash of the seed, the
document and the word's place in it. Each occurrence of a word is thus cut by
draws of its own, and alike again with the same seed. Whatever was skipped, the
pieces spell the text.

What is drawn is how many merges are done before the next one is skipped. The
result depends only on the word and the numbers of the skipped merges, so it is
made once for all occurrences that have both in common.

The agendas of many words are worked off together with numpy: each step does
the best merge left in every word. Long words are done one at a time. Both ways give
the same pieces. A character that the model doesn't know is a word of its own.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckflow.llm.hashing import mix, slices

SPACE = "▁"
_LITERAL = "<literal>"  # stands for a SPACE character that the text itself holds
MOST_CACHED = 600_000
LONGEST_TOGETHER = 40
BLOCK = 1 << 19
_NEVER = np.iinfo(np.int64).max
_STEPS = 1 << 8  # more than the merges that a word done together can have offered


def _runs(texts: list[str], word: re.Pattern) -> Iterator[list[tuple[int, list[str]]]]:
    """The words of the texts as (number of the text, words), some `BLOCK` characters at a time."""
    run, size = [], 0
    for row, text in enumerate(texts):
        text, lo = " " + text if text else "", 0
        while lo < len(text):
            hi = text.find(" ", lo + BLOCK)
            while hi > 0 and text[hi - 1] == " ":
                hi = text.find(" ", hi + 1)
            hi = hi if hi > 0 else len(text)
            run.append((row, word.findall(text, lo, hi)))
            size, lo = size + hi - lo, hi
            if size >= BLOCK:
                yield run
                run, size = [], 0
    if run:
        yield run


class MergeEncoder:
    """Encodes words with one model, seed and dropout."""

    def __init__(self, model_file: str, seed: int, dropout: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.pieces = {model.id_to_piece(i): (-model.get_score(i), i) for i in plain}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.spelled = {i: piece.replace(SPACE, " ").encode() for piece, (_, i) in self.pieces.items()}
        self.spelled |= {i: bytes([value]) for value, i in self.byte_ids.items()}
        self.seed, self.dropout = mix(np.array([seed % (1 << 64)], np.uint64), 1), dropout
        self.forget()

        # Every way to put two pieces together: the pair, its place in the order of merges, the result.
        self.width = model.get_piece_size() + 1
        order = {cost: i for i, cost in enumerate(sorted({cost for cost, _ in self.pieces.values()}))}
        merges = sorted(
            (self.pieces[piece[:k]][1] * self.width + self.pieces[piece[k:]][1], order[cost], i, len(piece))
            for piece, (cost, i) in self.pieces.items()
            for k in range(1, len(piece))
            if piece[:k] in self.pieces and piece[k:] in self.pieces
        )
        self.pairs, self.order, self.merged, self.sizes = np.array([*merges, (_NEVER, 0, 0, 0)], np.int64).T.copy()
        self.characters = np.full(0x110000, -1, np.int64)
        for piece, (_, i) in self.pieces.items():
            if len(piece) == 1 and piece != SPACE:
                self.characters[ord(piece)] = i
        # No piece holds a character that the model doesn't know, so texts are cut there too.
        known = "".join(re.escape(chr(i)) for i in np.flatnonzero(self.characters >= 0) if i != ord(" "))
        self.word_pattern = re.compile(f" *[{known}]+| +|[^ ]")
        self.characters[ord(" ")] = self.pieces[SPACE][1] if SPACE in self.pieces else -1

    def forget(self) -> None:
        """Drop all results. Each has a number; `places` finds it by the word if nothing
        was skipped, `after_skip` by the result without the last skip and that skip."""
        self.places: dict[str, int] = {}
        self.after_skip: dict[int, int] = {}
        self.made: list[tuple[str, tuple[int, ...]]] = []
        self.ids: list[bytes] = []
        self.steps = np.zeros(1 << 16, np.int64)

    def gaps(self, keys: np.ndarray, turn) -> np.ndarray:
        """How many merges are done between skip number `turn` of each word and the one before."""
        if not self.dropout:
            return np.full(np.broadcast(keys, turn).shape, 1 << 40)
        draw = mix(keys + np.asarray(turn, np.uint64) * np.uint64(0x9E3779B97F4A7C15), 2)
        chance = ((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
        with np.errstate(divide="ignore"):
            return np.minimum(np.log(chance) / np.log1p(-self.dropout), 1 << 40).astype(np.int64)

    def skips(self, key: np.ndarray) -> Iterator[int]:
        """The numbers of all merges that one occurrence of a word skips."""
        turn, last = 0, -1
        while True:
            for gap in self.gaps(key, np.arange(turn, turn + 64)).tolist():
                last += 1 + gap
                yield last
            turn += 64

    def word(self, word: str, skips: Iterator[int]) -> tuple[list[int], int]:
        """The ids of a word with the spaces before it, and how many merges were possible;
        those with the ascending numbers `skips` are not done."""
        parts = [SPACE if c == " " else _LITERAL if c == SPACE else c for c in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        pieces, agenda, step, skip = self.pieces, [], 0, next(skips, -1)

        def offer(left: int, right: int) -> None:
            found = pieces.get(both := parts[left] + parts[right])
            if found:
                heapq.heappush(agenda, (found[0], left, right, both))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while agenda:
            _, left, right, both = heapq.heappop(agenda)
            if not parts[left] or not parts[right] or parts[left] + parts[right] != both or after[left] != right:
                continue
            step += 1
            if step - 1 == skip:
                skip = next(skips, -1)
                continue
            parts[left], parts[right], after[left] = both, "", after[right]
            if after[left] < len(parts):
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        ids: list[int] = []
        for part in filter(None, parts):
            if part in pieces:
                ids.append(pieces[part][1])
            else:
                ids += [self.byte_ids[x] for x in (SPACE if part == _LITERAL else part).encode()]
        return ids, step

    def words(self, words: list[str], skips: list[tuple[int, ...]]) -> list[tuple[bytes, int]]:
        """The same for many words, with ids as little-endian 32-bit numbers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        alone = (sizes > LONGEST_TOGETHER) | (np.minimum.reduceat(letters, np.cumsum(sizes) - sizes) < 0)
        made: list = [None] * len(words)
        for i in np.flatnonzero(alone).tolist():
            ids, steps = self.word(words[i], iter(skips[i]))
            made[i] = np.array(ids, "<i4").tobytes(), steps
        together = np.flatnonzero(~alone).tolist()
        if not together:
            return made
        skipped: dict[int, list[int]] = {}
        for k, i in enumerate(together):
            for step in skips[i]:
                skipped.setdefault(step, []).append(k)

        # One row per character; the last row stands for what lies outside a word.
        piece, sizes = np.append(letters[np.repeat(~alone, sizes)], self.width - 1), sizes[~alone]
        none, first = len(piece) - 1, np.cumsum(sizes) - sizes
        after, before = np.arange(1, none + 2), np.arange(-1, none)
        after[first - 1], before[first], after[none] = none, none, none
        agenda, result = np.full(none + 1, _NEVER), np.zeros(none + 1, np.int64)

        def offer(left: np.ndarray) -> None:
            right = after[left]
            pair = piece[left] * self.width + piece[right]
            k = np.searchsorted(self.pairs, pair)
            agenda[left] = np.where(self.pairs[k] == pair, self.order[k] << 32 | left, _NEVER)
            result[left] = self.merged[k]

        offer(np.arange(none))
        steps, step = np.zeros(len(first), np.int64), 0
        while (best := np.minimum.reduceat(agenda[:none], first)).min() < _NEVER:
            going = best < _NEVER
            steps += going
            if step in skipped:
                passed = np.array(skipped[step])
                passed = passed[going[passed]]
                agenda[best[passed] & 0xFFFFFFFF] = _NEVER
                going[passed] = False
            step += 1
            left = best[going] & 0xFFFFFFFF
            right = after[left]
            piece[left], piece[right], agenda[right] = result[left], -1, _NEVER
            after[left] = after[right]
            before[after[left]] = left
            offer(left)
            offer(before[left])
        kept = piece[:none] >= 0
        ids, ends = piece[:none][kept].astype("<i4").tobytes(), 4 * np.cumsum(np.add.reduceat(kept, first, dtype=np.int64))
        ends = ends.tolist()
        for i, lo, hi, n in zip(together, [0, *ends], ends, steps.tolist()):
            made[i] = ids[lo:hi], n
        return made

    def _add(self, words: list[str], skips: list[tuple[int, ...]]) -> range:
        """Make and number new results."""
        first = len(self.made)
        found = self.words(words, skips) if words else []
        self.made += zip(words, skips)
        self.ids += [ids for ids, _ in found]
        while len(self.made) > len(self.steps):
            self.steps = np.append(self.steps, np.zeros_like(self.steps))
        self.steps[first : len(self.made)] = [n for _, n in found]
        return range(first, len(self.made))

    def _results(self, words: list[str], keys: np.ndarray) -> list[bytes]:
        """The ids of each occurrence of a word, given the keys of their draws."""
        if len(self.made) > MOST_CACHED:
            self.forget()
        new = [x for x in set(words).difference(self.places) if len(x) <= LONGEST_TOGETHER]
        self.places.update(zip(new, self._add(new, [()] * len(new))))
        place = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        left, last, turn = np.flatnonzero(place >= 0), -1, 0
        while len(left):
            last = last + 1 + self.gaps(keys[left], turn)
            some = last < self.steps[place[left]]
            left, last, turn = left[some], last[some], turn + 1
            codes, which = np.unique(place[left] * _STEPS + last, return_inverse=True)
            codes = codes.tolist()
            new = [x for x in codes if x not in self.after_skip]
            before = [self.made[x // _STEPS] for x in new]
            added = self._add([x[0] for x in before], [x[1] + (code % _STEPS,) for x, code in zip(before, new)])
            self.after_skip.update(zip(new, added))
            place[left] = np.array([self.after_skip[x] for x in codes], np.int64)[which]
        found = list(map(self.ids.__getitem__, place.tolist())) if self.ids else [b""] * len(words)
        for i in np.flatnonzero(place < 0).tolist():
            found[i] = np.array(self.word(words[i], self.skips(keys[i : i + 1]))[0], "<i4").tobytes()
        return found

    def encode(self, texts: list[str], keys: np.ndarray | None = None) -> list[np.ndarray]:
        """Ids of each whole text, whose draws follow from its key; an empty text has none."""
        found, done = [[] for _ in texts], [0] * len(texts)
        keys = mix((np.zeros(len(texts), np.uint64) if keys is None else keys) ^ self.seed, 3)
        for run in _runs(texts, self.word_pattern):
            own = []
            for row, words in run:
                own.append(mix(keys[row] + np.arange(done[row], done[row] + len(words), dtype=np.uint64), 4))
                done[row] += len(words)
            ids, lo = self._results([word for _, words in run for word in words], np.concatenate(own)), 0
            for row, words in run:
                found[row].append(b"".join(ids[lo : lo + len(words)]))
                lo += len(words)
        return [np.frombuffer(b"".join(parts), "<i4") for parts in found]

    def decode(self, ids) -> str:
        """The text that ids were made from."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode()[1:]


@functools.cache
def merge_encoder(model_file: str, seed: int, dropout: float) -> MergeEncoder:
    """One encoder for each setting in a Python worker."""
    return MergeEncoder(model_file, seed, dropout)


def encode_documents(
    docs: DataFrame,
    model_file: str,
    seed: int = 0,
    dropout: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
    check: bool = False,
) -> DataFrame:
    """Encode every whole text; returns `id_col` and `ids`, an array of piece ids,
    and with `check` also `lossless`, whether the ids decode to the same text.

    Every occurrence of a word is segmented by draws of its own, which follow from
    the seed, the document's id and the word's place in the text. Null and empty texts have no ids.
    Repeated rows are encoded alike, as often as they occur; other columns are
    ignored. The model must be a BPE model with byte pieces and no changes to
    characters; then `decode_documents` gives back each text exactly.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = merge_encoder(model_file, seed, dropout)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [x or "" for x in part.column("text").to_pylist()]
                found = own.encode(texts, part.column("key").to_numpy().view(np.uint64))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                columns = [part.column(0), ids]
                if check:
                    columns.append(pa.array([own.decode(x.tolist()) == text for x, text in zip(found, texts)]))
                yield pa.record_batch(columns, names=[id_col, "ids", "lossless"][: len(columns)])

    key = F.xxhash64(F.col(id_col).cast("bigint"))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), key.alias("key"))
    return rows.mapInArrow(encode, f"{id_col} bigint, ids array<int>" + ", lossless boolean" * check)


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """Turn `ids` back into `text`; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = merge_encoder(model_file, 0, 0.0)
        for batch in batches:
            texts = [own.decode(x.as_py() or []) for x in batch.column("ids")]
            yield pa.record_batch([batch.column(id_col), pa.array(texts, pa.string())], names=[id_col, "text"])

    return encoded.select(id_col, "ids").mapInArrow(decode, f"{id_col} bigint, text string")
