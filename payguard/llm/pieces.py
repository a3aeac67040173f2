"""SentencePiece encoding and decoding over Arrow batches.

A text becomes the sequence of pieces with the highest sum of log scores: Viterbi
over a unigram model whose pieces lie in a double-array trie of UTF-8 bytes. A
space is the marker U+2581 in front of the next piece, one more marker starts the
text, and bytes that no piece covers become byte pieces. So decoding gives back
every text exactly.

No piece goes on past a space, so the best path of a text is made of the best
paths of its words. Distinct words are encoded together, step by step in numpy, and
each worker remembers those it has seen. Texts are read and returned in slices, and
new words encoded in blocks, so working memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from payguard.llm.words import gathered, range_hashes, slices

MARKER = "▁".encode()
#: Log score of a byte piece, below that of every other piece.
BYTE_SCORE = -30.0
#: Words that a worker remembers before it starts anew.
REMEMBERED = 400_000
#: Bytes of new words that are encoded together; one longer word is a block of its own.
BLOCK = 1 << 16


class PieceModel:
    """Pieces, log scores and the trie of a model file's content."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(content)
        kinds = model.SentencePiece
        self.byte_ids = np.zeros(256, np.int32)
        spelled = [b""] * len(model.pieces)
        self.scores = np.zeros(len(model.pieces))
        usable = []
        for number, piece in enumerate(model.pieces):
            if piece.type == kinds.BYTE:
                value = int(piece.piece, 16) if piece.piece.startswith("0x") else int(piece.piece[1:-1], 16)
                self.byte_ids[value], spelled[number] = number, bytes([value])
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED) and "▁" not in piece.piece[1:]:
                spelled[number], self.scores[number] = piece.piece.encode(), piece.score
                usable.append(number)
        if model.trainer_spec.model_type != model.trainer_spec.UNIGRAM:
            # a byte-pair model has ranks for scores; by Zipf's law a piece's chance falls as 1 / rank
            ranks = np.argsort(np.argsort(-self.scores[usable], kind="stable"))
            self.scores[usable] = -np.log(ranks + 1.0) - np.log(np.log(len(usable) + 1.0))
        self.leads = np.array([s.startswith(MARKER) for s in spelled])
        self._build({spelled[n]: n for n in usable})
        plain = [b" " + s[len(MARKER) :] if lead else s for s, lead in zip(spelled, self.leads, strict=True)]
        self.lengths = np.array([len(s) for s in plain])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(plain), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._known, self._slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._start, self._count, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _build(self, pieces: dict[bytes, int]) -> None:
        """The double array: the child of node s by byte b is ``base[s] + b`` where ``check`` there is s."""
        children: list[dict[int, int]] = [{}]
        ends = {}
        for piece, number in pieces.items():
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = number
        size = 1024 + len(children) + sum(max(below) - min(below) + 1 for below in children if below)
        self._base, self._check, self._piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        place, top = {0: 0}, 256
        for node, below in enumerate(children):
            here = place[node]
            self._piece[here] = ends.get(node, -1)
            if below:
                self._base[here] = base = top - min(below)
                top = base + max(below) + 1
                for byte, child in below.items():
                    self._check[base + byte], place[child] = here, base + byte

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the words ``data[offsets[i]:offsets[i + 1]]``, and how many each has.

        Every word has one place more than bytes, for the scores before its first and
        after its last byte. All words take the step to their next byte together.
        """
        word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        stop, first = offsets[1:][word], offsets[:-1][word]
        start, node, depth = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        found = [(start, start + 1, self.byte_ids[data], np.full(len(data), BYTE_SCORE))]
        while len(start):
            after = self._base[node] + data[start + depth]
            good = self._check[after] == node
            start, node, depth = start[good], after[good], depth + 1
            ids = self._piece[node]
            ends = (ids >= 0) & ((start == first[start]) | ~self.leads[ids])
            found.append((start[ends], start[ends] + depth, ids[ends], self.scores[ids[ends]]))
            more = start + depth < stop[start]
            start, node = start[more], node[more]
        begin, end, ids, score = (np.concatenate(x) for x in zip(*found, strict=True))
        step, of = end - first[begin], word[begin]
        begin, end = begin + of, end + of
        order = np.argsort(step * (len(data) + len(offsets)) + end, kind="stable")
        begin, end, ids, score, step = begin[order], end[order], ids[order], score[order], step[order]
        places = len(data) + len(offsets)
        total, back, chosen = np.zeros(places), np.zeros(places, np.int64), np.zeros(places, np.int32)
        fresh = np.flatnonzero(np.diff(end, prepend=-1))
        cuts = np.searchsorted(step[fresh], np.arange(1, step[-1] + 2))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            groups = fresh[a:b]
            low, high = groups[0], fresh[b] if b < len(fresh) else len(end)
            reached = total[begin[low:high]] + score[low:high]
            top = np.maximum.reduceat(reached, groups - low)
            winner = low + np.flatnonzero(reached == np.repeat(top, np.diff(groups, append=high)))
            at = end[winner]  # of equal scores the last one written stays, the one with the longest last piece
            total[end[groups]], back[at], chosen[at] = top, begin[winner], ids[winner]
        words = np.arange(len(offsets) - 1)
        at, home, path = offsets[1:] + words, offsets[:-1] + words, []
        while len(words):
            path.append((words, chosen[at]))
            at = back[at]
            on = at > home[words]
            words, at = words[on], at[on]
        owner, pieces = (np.concatenate(x[::-1]) for x in zip(*path, strict=True))
        return pieces[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(offsets) - 1)

    def _slots(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the pieces of each word are kept; new words are encoded first."""
        if len(self._known) > REMEMBERED:
            self._forget()
        hashes, some, which = np.unique(range_hashes(data, start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self._known, hashes)
        fresh = np.ones(len(hashes), bool)
        inside = at < len(self._known)
        fresh[inside] = self._known[at[inside]] != hashes[inside]
        if fresh.any():
            words = [MARKER + data[a:b].tobytes() for a, b in zip(start[some[fresh]].tolist(), end[some[fresh]].tolist(), strict=True)]
            offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])])
            joined = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(b"".join(words)))
            paths = [self._best_paths(block, offsets) for _, _, block, offsets in slices(joined, BLOCK)]
            ids, count = (np.concatenate(x) for x in zip(*paths, strict=True))
            self._slot = np.insert(self._slot, at[fresh], len(self._count) + np.arange(len(words)))
            self._known = np.insert(self._known, at[fresh], hashes[fresh])
            self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(count) - count])
            self._count, self._ids = np.concatenate([self._count, count]), np.concatenate([self._ids, ids])
        return self._slot[np.searchsorted(self._known, hashes)][which]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of every text; an empty text has none and null stays null."""
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *self.encoded(texts)])

    def encoded(self, texts: pa.Array) -> Iterator[pa.Array]:
        """What ``encode`` returns, in runs of rows whose texts have about ``words.SLICE`` bytes."""
        for row, to, data, offsets in slices(texts):
            spaces = np.flatnonzero(data == 32)
            begins = offsets[:-1][np.diff(offsets) > 0]
            start = np.sort(np.concatenate([begins, spaces + 1]), kind="stable")
            of = np.searchsorted(offsets, np.sort(np.concatenate([begins, spaces]), kind="stable"), "right") - 1
            stops = offsets[1:][np.diff(offsets) > 0]
            end = np.sort(np.concatenate([spaces, stops]), kind="stable")
            slots = self._slots(data, start, end) if len(start) else np.zeros(0, np.int64)
            count = self._count[slots]
            ids = self._ids[gathered(self._start[slots], count)]
            after = np.cumsum(np.bincount(of, weights=count, minlength=to - row)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(np.insert(after, 0, 0)), pa.array(ids), mask=texts.slice(row, to - row).is_null())

    def decode(self, pieces: pa.Array, rows: int = 500) -> pa.Array:
        """The texts that ``encode`` was given, ``rows`` at a time."""
        return pa.concat_arrays([self._decode(pieces.slice(k, rows)) for k in range(0, max(1, len(pieces)), rows)])

    def _decode(self, pieces: pa.Array) -> pa.Array:
        ids = pieces.flatten().to_numpy(zero_copy_only=False)
        count = np.array(pieces.value_lengths().fill_null(0))
        size = self.lengths[ids]
        after = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(count)])]
        letters = self.letters[gathered(self.starts[ids], size)]
        shown = np.ones(len(letters), bool)
        shown[after[:-1][count > 0]] = False  # the marker in front of the text
        offsets = (after - np.concatenate([[0], np.cumsum(count > 0)])).astype(np.int32)
        whole = pa.StringArray.from_buffers(len(pieces), pa.py_buffer(offsets), pa.py_buffer(letters[shown]))
        return pc.if_else(pieces.is_valid(), whole, None)


@lru_cache(maxsize=2)
def _model(content: bytes) -> PieceModel:
    return PieceModel(content)


def read_model(path: str) -> bytes:
    """The content of a model file, which the functions below send to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, model: bytes) -> Column:
    """Piece ids of ``text``."""

    @F.arrow_udf("array<int>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _model(model).encoded(texts)

    return pieces(text)


def encode_checked(text: Column, model: bytes) -> Column:
    """A struct of the piece ids of ``text`` and whether they decode to it."""

    @F.arrow_udf("struct<ids: array<int>, same: boolean>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            row = 0
            for ids in _model(model).encoded(texts):
                same = pc.fill_null(pc.equal(_model(model).decode(ids), texts.slice(row, len(ids))), True)
                row += len(ids)
                yield pa.StructArray.from_arrays([ids, same], ["ids", "same"])

    return pieces(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of piece ids."""

    @F.arrow_udf("string")
    def text(pieces: pa.Array) -> pa.Array:
        return _model(model).decode(pieces)

    return text(ids)
