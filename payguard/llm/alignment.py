"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte the
text is cut into a group, and every token of one side is linked with every token of
the other side of its group. The groups of all texts of a batch are found together:
one state vector holds a pair of pointers per text, every step moves the pointer whose
token ends first, or both and then closes a group, and finished texts leave the vector.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payguard.llm.tables import stored
from payguard.llm.words import gathered, slices

#: Bytes of text aligned together, and tokens after which a long text continues in a pointer pair of its own.
SLICE, LANE = 1 << 21, 512
#: Linked id pairs, of 16 bytes each, that are sent to all tasks; more are joined by a shuffle.
SENT_PAIRS = 2_000_000
#: How the byte-level tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RESULT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


class Spelling:
    """The bytes of every token of a vocabulary, and its id as decimal text."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.size = len(tokens)
        self.length = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.length) - self.length
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.decimal = np.array([str(i) for i in range(self.size)], "S8").view("<u8")

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens one after another."""
        return self.letters[gathered(self.start[ids], self.length[ids])]


class Groups(NamedTuple):
    """Tokens of texts in order, and the first and last-but-one token of each side of every group.

    Text ``rows[i]`` has the groups ``first[i]`` to ``first[i + 1] - 1``.
    """

    rows: np.ndarray
    first: np.ndarray
    a: np.ndarray
    b: np.ndarray
    a_from: np.ndarray
    a_to: np.ndarray
    b_from: np.ndarray
    b_to: np.ndarray


def byte_level_tokens(content: bytes) -> list[bytes]:
    """The tokens of a byte-level BPE file by id, special tokens left out.

    Such files write each byte as one character: printable ones as themselves, the
    others as the characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    file = json.loads(content)
    special = {token["content"] for token in file.get("added_tokens", ())}
    vocabulary = {i: token for token, i in file["model"]["vocab"].items() if token not in special}
    merged = [file["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in file["model"]["merges"]]
    if merged != sorted(merged) or sorted(vocabulary) != list(range(len(vocabulary))):
        raise ValueError("the ids of the byte-level vocabulary must follow the order of its merges")
    return [bytes(byte_of[c] for c in vocabulary[i]) for i in range(len(vocabulary))]


def piece_tokens(processor) -> list[bytes]:
    """The pieces of a SentencePiece model by id: U+2581 is a space, a byte piece is its byte."""
    return [
        bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace("▁", " ").encode()
        for i in range(processor.get_piece_size())
    ]


def lockstep(a_end: np.ndarray, b_end: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> np.ndarray:
    """Columns ``a_from, a_to, b_from, b_to`` of every group, in order.

    ``a_end`` and ``b_end`` are where the tokens end in the joined texts, ``a_first`` and
    ``b_first`` the first tokens of each text and the number of tokens.
    """
    marks = np.arange(LANE - 1, len(a_end), LANE)
    there = np.searchsorted(b_end, a_end[marks])
    common = b_end[there] == a_end[marks]
    a = np.unique(np.concatenate([a_first, marks[common] + 1]))
    b = np.unique(np.concatenate([b_first, there[common] + 1]))
    state = np.stack([a[:-1], b[:-1], a[:-1], b[:-1], a[1:]])  # both pointers, where their groups began, where to stop
    closed = []
    while state.shape[1]:
        left, right = a_end[state[0]], b_end[state[1]]
        state[0] += left <= right
        state[1] += right <= left
        cut = left == right
        group = state[:4, cut]
        closed.append(group[[2, 0, 3, 1]])
        state[2:4, cut] = group[:2]
        going = state[0] < state[4]
        if not going.all():
            state = state[:, going]
    groups = np.concatenate(closed, axis=1) if closed else np.zeros((4, 0), np.int64)
    return groups[:, np.argsort(groups[0])]


class Aligner:
    """Two tokenizers: byte-level BPE as A, SentencePiece as B."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        import sentencepiece
        import tiktoken

        tokens = byte_level_tokens(byte_level)
        self._a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a, self.b = Spelling(tokens), Spelling(piece_tokens(self._b))

    def groups(self, texts: pa.Array) -> Iterator[Groups]:
        """Groups of all texts that both tokenizers spell out exactly, a slice of texts at a time."""
        for row, to, _, offsets in slices(texts, SLICE):
            rows = np.flatnonzero(np.diff(offsets)) + row
            some = texts.take(pa.array(rows)).to_pylist()
            a = [np.array(self._a.encode_ordinary(" " + text), np.int64) for text in some]
            b = [np.array(ids, np.int64) for ids in self._b.encode(some, num_threads=1)]
            exact = np.array([self._same(" " + t, x, y) for t, x, y in zip(some, a, b, strict=True)], bool)
            rows, a, b = rows[exact], [x for x, e in zip(a, exact, strict=True) if e], [y for y, e in zip(b, exact, strict=True) if e]
            a_first, b_first = (np.cumsum([0, *map(len, x)]) for x in (a, b))
            a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
            found = lockstep(np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b]), a_first, b_first)
            yield Groups(rows, np.searchsorted(found[0], a_first), a, b, *found)

    def _same(self, text: str, a: np.ndarray, b: np.ndarray) -> bool:
        want = text.encode()
        return self.a.joined(a).tobytes() == want and self.b.joined(b).tobytes() == want

    def _digests(self, g: Groups) -> list[str]:
        """SHA-256 of each text's groups, written like ``a1,a2|b1;a3|b2,b3``."""
        cells = np.zeros(len(g.a) + len(g.b), np.uint64)
        marks = np.full(len(cells), ord(","), np.uint64)
        marks[g.a_to + g.b_from - 1], marks[g.a_to + g.b_to - 1] = ord("|"), ord(";")
        cells[np.arange(len(g.a)) + np.repeat(g.b_from, g.a_to - g.a_from)] = self.a.decimal[g.a]
        cells[np.arange(len(g.b)) + np.repeat(g.a_to, g.b_to - g.b_from)] = self.b.decimal[g.b]
        letters = (cells | marks << np.uint64(56)).astype("<u8").view(np.uint8).reshape(-1, 8)
        shown = letters != 0
        ends = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])
        written = letters[shown]
        last = np.concatenate([[0], g.a_to + g.b_to])[g.first]
        return [hashlib.sha256(written[ends[x] : ends[y] - 1]).hexdigest() for x, y in zip(last[:-1], last[1:], strict=True)]

    def _linked(self, g: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, id pair and number of links of the distinct pairs of each text.

        Ids that repeat within a group are counted first, so a long group without common
        ends makes no more rows than it has different ids.
        """

        def counted(ids: np.ndarray, start: np.ndarray, stop: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
            keys, times = np.unique(np.repeat(np.arange(len(start)), stop - start) * size + ids, return_counts=True)
            return np.searchsorted(keys, np.arange(len(start) + 1) * size), keys % size, times

        first_a, a, times_a = counted(g.a, g.a_from, g.a_to, self.a.size)
        first_b, b, times_b = counted(g.b, g.b_from, g.b_to, self.b.size)
        of = np.repeat(np.arange(len(g.a_from)), np.diff(first_a))  # the group of every counted A id
        partners = np.diff(first_b)[of]
        left, right = np.repeat(np.arange(len(a)), partners), gathered(first_b[of], partners)
        text = np.repeat(np.arange(len(g.rows)), np.diff(g.first))[of[left]]
        keys = (text * self.a.size + a[left]) * self.b.size + b[right]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        fresh = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        times = np.add.reduceat((times_a[left] * times_b[right])[order], fresh) if len(fresh) else np.zeros(0, np.int64)
        text, pair = np.divmod(keys[fresh], self.a.size * self.b.size)
        return text, pair, times

    def summaries(self, texts: pa.Array) -> pa.StructArray:
        """``RESULT`` of every text; a pair is A id times the size of B plus B id."""
        n = len(texts)
        totals = np.zeros((4, n), np.int64)
        digests, count = np.full(n, "", object), np.zeros(n, np.int64)
        pairs, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for g in self.groups(texts):
            if not len(g.rows):
                continue
            sizes = np.stack([g.a_to - g.a_from, g.b_to - g.b_from, np.ones(len(g.a_to), np.int64), (g.a_to - g.a_from) * (g.b_to - g.b_from)])
            totals[:, g.rows] = np.add.reduceat(sizes, g.first[:-1], axis=1)
            digests[g.rows] = self._digests(g)
            text, pair, many = self._linked(g)
            count[g.rows] = np.bincount(text, minlength=len(g.rows))
            pairs.append(pair)
            times.append(many)
        offsets = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(kind))) for x, kind in ((pairs, np.int64), (times, np.int32))]
        names = [field.split()[0] for field in RESULT.split(", ")]
        return pa.StructArray.from_arrays([*map(pa.array, totals), pa.array(digests, pa.string()), *lists], names)


@lru_cache(maxsize=2)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def token_groups(text: Column, byte_level: bytes, pieces: bytes) -> Column:
    """The groups of ``text`` in order, as an array of ``a: array<int>, b: array<int>``; empty if it has none."""

    @F.arrow_udf("array<struct<a: array<int>, b: array<int>>>")
    def groups(texts: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(texts))]
        for g in _aligner(byte_level, pieces).groups(texts):
            sides = [(g.a[w:x].tolist(), g.b[y:z].tolist()) for w, x, y, z in zip(g.a_from, g.a_to, g.b_from, g.b_to, strict=True)]
            for row, x, y in zip(g.rows, g.first[:-1], g.first[1:], strict=True):
                out[row] = [{"a": a, "b": b} for a, b in sides[x:y]]
        return pa.array(out, pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])))

    return groups(text)


def align(docs: DataFrame, byte_level: bytes, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and the alignment of each row's text, with how common its links are in all rows.

    ``byte_level`` and ``pieces`` are the contents of the two tokenizer files. The count
    of an id pair is the number of rows that hold it linked; ``n_best`` counts the links
    whose pair has the highest count of its A id, ``count_sum`` adds up the counts of all
    links. Texts that are null or empty, or that a tokenizer does not spell out exactly,
    have zeros and an empty digest. Rows with equal or null ids are kept and counted apart.
    """

    @F.arrow_udf(f"struct<{RESULT.replace(' ', ': ').replace(',: ', ', ')}>")
    def summary(texts: pa.Array) -> pa.Array:
        return _aligner(byte_level, pieces).summaries(texts.cast(pa.string()) if not pa.types.is_string(texts.type) else texts)

    rows = docs.select(F.col(id_column).alias("id"), summary(F.col(text_column)).alias("s")).select("id", "s.*")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    size = len(_aligner(byte_level, pieces).b.decimal)
    of_a = Window.partitionBy(F.floor(F.col("pair") / F.lit(size)))
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    counts = stored(counts.select("pair", "count", (F.max("count").over(of_a) == F.col("count")).alias("best")), "pair-counts")
    few = counts.count() <= SENT_PAIRS
    sums = links.join(F.broadcast(counts) if few else counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    none = F.lit(0).cast("long")
    return rows.join(sums, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )
