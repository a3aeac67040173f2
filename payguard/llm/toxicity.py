"""Toxicity scores from a learned lexicon that tolerates misspelling, weighed by context.

1. ``learn_lexicon`` finds words, and stems shared by several words, that occur
   almost only in texts labelled toxic.
2. ``fuzzy.FuzzyLexicon`` finds them in a text, also with one letter wrong. Words
   that clean texts use are words of their own, never misspellings. A misspelled
   hit counts like an exact one at a fixed discount: texts to learn from hold too
   few of them for a weight of their own.
3. The words around each hit decide its weight: less inside quotation marks or
   after a verb of saying, more beside an address to the reader.
4. A logistic regression turns the weighted hits of a text into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.fuzzy import FuzzyLexicon
from payguard.llm.tables import stored
from payguard.llm.words import LETTERS, Words, slices, split

#: Words on either side of a hit that count as its context.
WINDOW = 6
#: Verbs that report what somebody else said, and words that address the reader.
REPORTING = b"said says called quote quoted wrote sagte nannte schrieb dit disait appelait dijo dice escribi\xc3\xb3".split()
ADDRESS = b"you your du dich dein tu toi ton vous t\xc3\xba eres".split()
QUOTES = tuple(mark.encode() for mark in '"“”„«»')
#: Weight of a quoted or reported hit, and of one beside an address; 1 otherwise.
QUOTED, ADDRESSED = 0.25, 1.5
#: Share of its weight that a misspelled hit keeps.
MISSPELLED = 0.8

#: Separators of ``LETTERS`` as a pattern over lower-cased text.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class ToxicityModel:
    """Terms that count, clean words close to them, and the weights of the regression."""

    terms: tuple[str, ...]
    clean: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, text: Column) -> Column:
        """The score of ``text``, from 0 to 1; null counts as empty."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            found = text_features(texts, self.terms, self.clean)
            return pa.array(1 / (1 + np.exp(-(found @ np.array(self.weights) + self.bias))))

        return toxicity(F.lower(text))


@lru_cache(maxsize=4)
def _lexicon(terms: tuple[str, ...]) -> FuzzyLexicon:
    return FuzzyLexicon(terms)


def _context_weight(words: Words, hit: int, first: int, last: int) -> float:
    """How much word ``hit`` of the text ``first:last`` counts, judging by the words around it."""
    a, b = max(first, hit - WINDOW), min(last, hit + WINDOW + 1)
    before = words.data[words.start[a] : words.start[hit]].tobytes()
    after = words.data[words.end[hit] : words.end[b - 1] + 1].tobytes()
    near = {words.text(i) for i in range(a, b)}
    quoted = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
    if quoted or near.intersection(REPORTING):
        return QUOTED
    return ADDRESSED if near.intersection(ADDRESS) else 1.0


def text_features(texts: pa.Array, terms: tuple[str, ...], clean: tuple[str, ...]) -> np.ndarray:
    """Per text: log weight of the hits, and hits per word."""
    lexicon = _lexicon(terms + clean)
    out = np.zeros((len(texts), 2))
    for row, _, data, offsets in slices(texts):
        words = split(data, offsets, LETTERS)
        term, distance = lexicon.match(words.data, words.start, words.end)
        hits = np.flatnonzero((term >= 0) & (term < len(terms)))
        for hit, of in zip(hits.tolist(), (np.searchsorted(words.first, hits, "right") - 1).tolist(), strict=True):
            out[row + of, 0] += (MISSPELLED if distance[hit] else 1) * _context_weight(words, hit, words.first[of], words.first[of + 1])
        counts = np.diff(words.first)
        rows = out[row : row + len(counts)]
        rows[:, 1] = np.minimum(1, 10 * rows[:, 0] / np.maximum(1, counts))
    out[:, 0] = np.log1p(out[:, 0])
    return out


def learn_lexicon(labelled: DataFrame, most_terms: int = 5000) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """``(terms, clean words one edit from a term)`` from rows of ``text, label``.

    Evidence for a word is the number of different words that stand before it in
    toxic texts, so copies of one text count once, against the number of clean
    texts that use it. A term needs a likelihood ratio that chance would not give
    any word of the vocabulary. A stem of 4 to 8 letters does too, over all words
    that begin with it, three at least. The ``most_terms`` strongest are kept: a
    lexicon, unlike a corpus, is small.
    """
    words = F.filter(F.split(F.lower("text"), _GAPS), lambda w: w != "")
    toxic = (
        labelled.where("label = 1").select(words.alias("w"))
        .select(F.explode(F.arrays_zip(F.col("w"), F.concat(F.array(F.lit("")), F.col("w")).alias("before"))).alias("p"))
        .select(F.col("p.w").alias("word"), F.xxhash64("p.before").alias("before")).where("word is not null")
        .distinct().groupBy("word").agg(F.count("*").alias("toxic"))
    )
    plain = labelled.where("label = 0").select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(F.count("*").alias("clean"))
    counts = stored(toxic.join(plain, "word", "full").na.fill(0, ["toxic", "clean"]), "toxic-words")
    share, vocabulary = labelled.agg(F.avg("label")).first()[0], counts.count()
    if not share or share == 1:
        return (), ()

    def strong(df: DataFrame) -> DataFrame:
        rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
        ratio = F.col("toxic") * F.log(rate / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - share))).otherwise(0)
        return df.where("toxic > 0").withColumn("ratio", ratio).where((rate >= 0.8) & (F.col("ratio") >= float(np.log(vocabulary) + 3)))

    stems = (
        counts.select("toxic", "clean", F.explode(F.array(*[F.when(F.length("word") > k, F.substring("word", 1, k)) for k in range(4, 9)])).alias("word"))
        .where("word is not null").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("words")).where("words >= 3")
    )
    best = {
        row.word + end: row.ratio
        for df, end in ((strong(counts), ""), (strong(stems), "*"))
        for row in df.orderBy(F.desc("ratio"), "word").limit(most_terms).collect()
    }
    terms = [t for t in best if t.endswith("*")]
    # of stems that stand for the same words the longest stays; then no stem needs another below it
    terms = [t for t in terms if not any(o != t and o.startswith(t[:-1]) and best[o] >= 0.95 * best[t] for o in terms)]
    terms = [t for t in terms if not any(o != t and t.startswith(o[:-1]) for o in terms)]
    # a stem matches exactly only, so the words it covers stay: their misspellings are found through them
    terms = tuple(sorted(terms + [t for t in best if not t.endswith("*")]))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in slices(batch["word"]):
                _, distance = _lexicon(terms).match(data, offsets[:-1], offsets[1:])
                yield batch.select(["word"]).take(pa.array(row + np.flatnonzero(distance)))

    clean = counts.where("clean > 0").select("word").mapInArrow(close, "word string").collect()
    return terms, tuple(sorted(row.word for row in clean))


def fit_toxicity(docs: DataFrame, text_column: str = "text", label_column: str = "label") -> ToxicityModel:
    """Learns from rows with label 1 (toxic) or 0; rows without a label or text are left out.

    Without rows of both labels every text gets the share of label 1, or 0.
    """
    labelled = stored(docs.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1) and text is not null"), "toxic-labelled")
    terms, clean = learn_lexicon(labelled)
    if not terms:
        share = labelled.agg(F.avg("label")).first()[0] or 0.0
        return ToxicityModel((), (), (0.0, 0.0), float(np.log((share + 1e-6) / (1 - share + 1e-6))))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts, terms, clean)), pa.list_(pa.float64()))

    rows = stored(labelled.select("label", features(F.lower("text")).alias("found")), "toxic-features")
    fitted = LogisticRegression(labelCol="label", featuresCol="x", regParam=1e-4, standardization=False, maxIter=30, tol=1e-4).fit(rows.select("label", array_to_vector("found").alias("x")))
    return ToxicityModel(terms, clean, tuple(map(float, fitted.coefficients)), float(fitted.intercept))
