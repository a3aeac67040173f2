"""Text likelihood under a hidden Markov language model.

A few latent states follow each other along a text, and each state has its own
chances of every word. The most frequent words are classes of their own. The
others fall into a class by their last byte while the states form; the last pass
then counts each of them in each state, and ``Vocabulary.within`` turns that into
its chance within the class. A part is left for unknown words.

Training sums Baum-Welch counts over all partitions, in windows of ``WINDOW``
words. Scoring is exact: the scaled forward recursion runs over whole texts.
Counts of rare words stay in a table and are joined to blocks of texts, so nothing
that grows with the vocabulary is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.tables import stored
from payguard.llm.words import gathered, slices, split

#: Latent states, words with a class of their own, words in a window, passes over the corpus.
STATES, FREQUENT, WINDOW, PASSES = 6, 20_000, 64, 4
#: Bytes of text that look up their rare words together.
BLOCK = 1 << 22
#: Tokens that are scored together, unless one text has more.
TOGETHER = 1 << 17
#: Counts by state travel as whole numbers of this part of a token.
PARTS = 1000
#: The token after the last word.
END = np.uint64(0x5EED0E4D)


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words by hash, with counts, and the totals of each class of other words."""

    hashes: np.ndarray
    counts: np.ndarray
    class_totals: np.ndarray
    class_words: np.ndarray
    tokens: int
    words: int

    def classes(self, hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Class numbers: 0 to 255 by last byte, from 256 on the frequent words."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, 256 + at, last)

    def within(self, classes: np.ndarray, seen: np.ndarray, class_seen: np.ndarray) -> np.ndarray:
        """Chances, by state, of rare words within their classes.

        ``seen`` has the counts of each word by state, ``class_seen`` those of each
        class. Added to them is one count for each word of the class and one for
        unknown words, shared out by ``count + 1``; so the chances sum to 1.
        """
        added = self.class_words[classes] + 1
        share = (np.rint(seen.sum(axis=1)) + 1) / self.class_totals[classes]
        return (seen + (added * share)[:, None]) / (class_seen[classes] + added[:, None])


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, hashes, last bytes, tokens per row)`` with the end token after every row."""
    for row, _, data, offsets in slices(texts):
        words = split(data, offsets)
        places = words.first[1:]
        yield row, np.insert(words.hash, places, END), np.insert(words.data[words.end - 1], places, 0), np.diff(words.first) + 1


def _blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The same for runs of rows of about ``BLOCK`` bytes, split slice by slice to save memory."""
    for row, to, _, _ in slices(texts, BLOCK):
        hashes, last, counts = zip(*[found[1:] for found in _tokens(texts.slice(row, to - row))], strict=True)
        yield row, np.concatenate(hashes), np.concatenate(last), np.concatenate(counts)


def _runs(counts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(from row, to row, from token, to token)`` for runs of rows of up to ``TOGETHER`` tokens, or of one row."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    row = 0
    while row < len(counts):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + TOGETHER, "right")) - 1)
        yield row, to, int(ends[row]), int(ends[to])
        row = to


@dataclass(frozen=True)
class TokenCodes:
    """Tokens of a block of texts as few bytes; blocks are stored and shuffled once each.

    A frequent word is its rank from 1 on, so most codes are small. A rare word is numbered
    within the block by its first token, which is 0 for that reason; later ones have the number.
    """

    by_rank: np.ndarray  # the frequent words' places in the vocabulary, most frequent first

    @staticmethod
    def of(words: Vocabulary) -> TokenCodes:
        return TokenCodes(np.argsort(-words.counts, kind="stable"))

    def pack(self, hashes: np.ndarray, classes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The packed tokens, and the classes and hashes of the block's rare words."""
        rank = np.empty(len(self.by_rank), np.uint32)
        rank[self.by_rank] = np.arange(1, len(rank) + 1)
        seldom = np.flatnonzero(classes < 256)
        rare, first, place = np.unique(hashes[seldom], return_index=True, return_inverse=True)
        order = np.argsort(first)
        number = np.empty(len(order), np.uint32)
        number[order] = np.arange(len(rank) + 1, len(rank) + 1 + len(order))
        codes = rank[np.maximum(0, classes - 256)].astype("<u4")
        codes[seldom] = number[place]
        first = seldom[first[order]]
        codes[first] = 0
        # byte by byte, so the high bytes, which are mostly zero, take no room
        return pa.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True), classes[first].astype(np.uint8), rare[order]

    def unpack(self, packed: bytes, tokens: int) -> np.ndarray:
        """Per token the place of a frequent word in the vocabulary, or -1 minus the number of a rare word."""
        codes = np.frombuffer(pa.decompress(packed, 4 * tokens, "zstd"), np.uint8).reshape(4, -1)
        codes = np.ascontiguousarray(codes.T).view("<u4").ravel().astype(np.int32)
        new = codes == 0
        codes[new] = np.arange(len(self.by_rank) + 1, len(self.by_rank) + 1 + np.count_nonzero(new))
        often = codes <= len(self.by_rank)
        codes[~often] = len(self.by_rank) - codes[~often]
        codes[often] = self.by_rank[codes[often] - 1]
        return codes


def count_words(texts: DataFrame) -> DataFrame:
    """``word, last, n`` for every distinct token of the column ``text``; a word is its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, last, _ in _tokens(batch["text"]):
                found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(last[first].astype(np.int32)), pa.array(n)], names=["word", "last", "n"])

    return texts.select("text").mapInArrow(count, "word long, last int, n long").groupBy("word").agg(F.min("last").alias("last"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, frequent: int = FREQUENT) -> Vocabulary:
    """Splits counted words into the ``frequent`` most frequent ones and classes of others."""
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).collect()
    hashes = np.array([row.word for row in top], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    totals = np.zeros((256, 2))
    for row in counts.groupBy("last").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[row["last"]] = row["n"], row["words"]
    tokens, words = totals.sum(axis=0)
    for row in top:
        totals[row["last"]] -= row["n"], 1
    if not len(hashes):
        hashes, order, top = np.array([END]), np.zeros(1, int), [{"n": 0}]
    return Vocabulary(hashes[order], np.array([row["n"] for row in top])[order], totals.sum(axis=1) + 1, totals[:, 1], int(tokens), int(words))


@dataclass(frozen=True)
class HiddenMarkov:
    """Chances of the first state, of the next state, and of each class in a state."""

    first: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # class, state

    def expected(self, classes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of first states and steps, and each token's chances of the states, over windows of texts with ``counts`` tokens."""
        begins = np.cumsum(counts) - counts
        parts = -(-counts // WINDOW)
        inner = gathered(np.zeros(len(parts), int), parts) * WINDOW
        start, size = np.repeat(begins, parts) + inner, np.minimum(WINDOW, np.repeat(counts, parts) - inner)
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        active = [int(np.searchsorted(-size, -t, "left")) for t in range(WINDOW)]  # windows longer than t
        emitted = self.emit[classes]
        forward, scale = [], []
        for t in range(WINDOW):
            n = active[t]
            if not n:
                break
            now = (np.broadcast_to(self.first, (n, len(self.first))) if t == 0 else forward[-1][:n] @ self.step) * emitted[start[:n] + t]
            total = now.sum(axis=1, keepdims=True)
            forward.append(now / total)
            scale.append(total)
        firsts, steps, weights = np.zeros_like(self.first), np.zeros_like(self.step), np.empty_like(emitted)
        back = np.ones_like(forward[-1])
        for t in range(len(forward) - 1, -1, -1):
            n = len(forward[t])
            if len(back) < n:
                back = np.concatenate([back, np.ones((n - len(back), len(self.first)))])
            weights[start[:n] + t] = forward[t] * back
            if t:
                ahead = emitted[start[:n] + t] * back / scale[t]
                steps += self.step * (forward[t - 1][:n].T @ ahead)
                back = ahead @ self.step.T
        firsts += weights[start].sum(axis=0)
        return firsts, steps, weights

    def log10(self, classes: np.ndarray, counts: np.ndarray, within: np.ndarray | None = None) -> np.ndarray:
        """Base-10 log likelihood of whole texts with ``counts`` tokens each.

        ``within`` has the chance of each token within its class, by state; 1 if left out.

        The forward recursion is linear, so every window has a matrix from the states
        before it to the states after it. All windows get theirs together, and the
        matrices of a text are then applied in turn.
        """
        k = len(self.first)
        emitted = self.emit[classes] if within is None else self.emit[classes] * within
        begins = np.cumsum(counts) - counts
        parts = -(-counts // WINDOW)
        inner = gathered(np.zeros(len(parts), int), parts) * WINDOW
        start, size = np.repeat(begins, parts) + inner, np.minimum(WINDOW, np.repeat(counts, parts) - inner)
        order = np.argsort(-size, kind="stable")
        matrix, logs = np.broadcast_to(np.eye(k), (len(start), k, k)).copy(), np.zeros(len(start))
        opens = np.isin(start, begins)  # the first token of a text has no step before it
        for t in range(WINDOW):
            now = order[: int(np.searchsorted(-size[order], -t, "left"))]
            if not len(now):
                break
            moved = (matrix[now].reshape(-1, k) @ self.step).reshape(-1, k, k)
            if t == 0:
                moved[opens[now]] = np.eye(k)
            moved *= emitted[start[now] + t][:, None, :]
            total = moved.sum(axis=(1, 2))
            matrix[now], logs[now] = moved / total[:, None, None], logs[now] + np.log10(total)
        before = np.broadcast_to(self.first, (len(counts), k)).copy()
        out, base = np.zeros(len(counts)), np.cumsum(parts) - parts
        for p in range(int(parts.max(initial=0))):
            on = np.flatnonzero(parts > p)
            state = np.einsum("nk,nkj->nj", before[on], matrix[base[on] + p])
            total = state.sum(axis=1)
            out[on] += np.log10(total) + logs[base[on] + p]
            before[on] = state / total[:, None]
        return out


def _summed(weights: np.ndarray, by: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``weights`` for each number from 0 to ``size - 1`` in ``by``."""
    return np.stack([np.bincount(by, column, minlength=size) for column in weights.T], axis=1)


def fit(texts: DataFrame, words: Vocabulary, states: int = STATES, passes: int = PASSES, seed: int = 1) -> tuple[HiddenMarkov, np.ndarray, DataFrame]:
    """Trains on every text of the column ``text``; each pass sums the counts of all partitions.

    Returns the model, the counts by state of the classes of rare words, and a table
    ``word, s0, s1, ...`` with those of every rare word, in ``PARTS`` of a token.
    """
    classes = 256 + len(words.hashes)
    share = np.concatenate([words.class_totals, words.counts + 1.0])
    emit = share[:, None] * np.random.default_rng(seed).uniform(0.2, 1.8, (classes, states))
    step = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = HiddenMarkov(np.full(states, 1 / states), step, emit / emit.sum(axis=0))
    columns = [f"s{k}" for k in range(states)]

    def rows(numbers: np.ndarray, rare: bool, counts: np.ndarray) -> pa.RecordBatch:
        whole = np.rint(counts * PARTS).astype(np.int64)
        if rare:  # the parts of a word add up to its number of tokens
            whole[np.arange(len(whole)), whole.argmax(axis=1)] += PARTS * np.rint(counts.sum(axis=1)).astype(np.int64) - whole.sum(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(numbers), rare)), pa.array(numbers.view(np.int64)), *map(pa.array, whole.T)], names=["rare", "word", *columns])

    for left in reversed(range(passes)):

        def count(batches: Iterator[pa.RecordBatch], model: HiddenMarkov = model, last_pass: bool = not left) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + states + classes, states))
            for batch in batches:
                for _, hashes, last, counts in _tokens(batch["text"]):
                    of = words.classes(hashes, last)
                    first, step, weights = model.expected(of, counts)
                    total += np.concatenate([first[None], step, _summed(weights, of, classes)])
                    if last_pass:
                        found, place = np.unique(hashes[of < 256], return_inverse=True)
                        yield rows(found, True, _summed(weights[of < 256], place, len(found)))
            numbers = np.flatnonzero(total.any(axis=1))
            yield rows(numbers, False, total[numbers])

        summed = texts.select("text").mapInArrow(count, "rare boolean, word long, " + ", ".join(f"{c} long" for c in columns))
        summed = summed.groupBy("rare", "word").agg(*[F.sum(c).alias(c) for c in columns])
        if not left:
            summed = stored(summed, "word-states")
        total = np.zeros((1 + states + classes, states))
        for row in summed.where("not rare").drop("rare").collect():
            total[row[0]] = np.array(row[1:]) / PARTS
        emit = total[1 + states :] + 0.01 * share[:, None] / share.sum() * classes**0.5
        step, first = total[1 : 1 + states] + 0.1, total[0] + 0.1
        model = HiddenMarkov(first / first.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model, total[1 + states :][:256], summed.where("rare").drop("rare")


def score(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``training`` has the texts to learn from in its column ``text``. Null counts as
    empty, and an empty text is the end token alone. ``base_score`` is the log
    likelihood by add-one word counts without states. Rows that share an id are
    scored one by one. Without training texts all words are unknown.
    """
    words = vocabulary(stored(count_words(training), "word-counts"))
    model, class_seen, seen = fit(training, words)
    every, states, tokens = np.log10(words.tokens + words.words + 1), len(model.first), TokenCodes.of(words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, last, n in _blocks(batch["text"]):
                codes, kinds, rare = tokens.pack(hashes, words.classes(hashes, last))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), batch["id"].slice(row, len(n))),
                        *[pa.array([x], pa.binary()) for x in (n.astype(np.int64).tobytes(), codes, kinds.tobytes())],
                        pa.ListArray.from_arrays(pa.array([0, len(rare)], pa.int32()), pa.array(rare.view(np.int64))),
                    ],
                    names=["ids", "sizes", "codes", "kinds", "rare"],
                )

    def likelihoods(n: np.ndarray, codes: np.ndarray, kinds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known tokens, base score and score of texts with ``n`` tokens each."""
        rare = codes < 0
        number, classes = -1 - codes[rare], codes + 256
        classes[rare] = kinds[number]
        within, times = np.ones((len(classes), states)), words.counts[np.maximum(0, classes - 256)]
        within[rare] = words.within(classes[rare], counts[number], class_seen)
        times[rare] = np.rint(counts.sum(axis=1))[number]
        of = np.repeat(np.arange(len(n)), n)
        known, counted = (np.bincount(of, x, minlength=len(n)) for x in (times > 0, np.log10(times + 1.0)))
        return known.astype(np.int64), counted - n * every, model.log10(classes, n, within)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, codes, kinds, found in zip(*[batch[c] for c in ("ids", "sizes", "codes", "kinds", "found")], strict=True):
                n, kinds = np.frombuffer(sizes.as_py(), np.int64), np.frombuffer(kinds.as_py(), np.uint8)
                counts = np.zeros((len(kinds), states))
                if found.is_valid:
                    at, *columns = found.values.flatten()
                    counts[at.to_numpy()] = np.stack([c.to_numpy() for c in columns], axis=1) / PARTS
                codes = tokens.unpack(codes.as_py(), int(n.sum()))
                for row, to, first, end in _runs(n):
                    known, base, scores = likelihoods(n[row:to], codes[first:end], kinds, counts)
                    yield pa.RecordBatch.from_arrays(
                        [ids.values.slice(row, to - row), pa.array(n[row:to]), pa.array(known), pa.array(np.full(to - row, words.tokens)), pa.array(base), pa.array(scores)],
                        names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                    )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    blocks = texts.mapInArrow(encode, f"ids array<{kind}>, sizes binary, codes binary, kinds binary, rare array<long>")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    found = blocks.select("block", F.posexplode("rare").alias("place", "word")).join(seen, "word").groupBy("block")
    found = found.agg(F.collect_list(F.struct("place", *[c for c in seen.columns if c != "word"])).alias("found"))
    return blocks.drop("rare").join(found, "block", "left").mapInArrow(
        measure, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
