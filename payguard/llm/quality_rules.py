"""Text quality from a sparse ensemble of rules over statistics of a text.

Shallow trees fitted to labelled texts propose conditions such as "symbols per
character above 0.1 and words below 40". Every path from a root is a rule. A
logistic regression with an L1 penalty keeps the few rules that are needed, and
those become one Spark column expression, so scoring runs without Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.tables import WORD, stored

#: One condition ``(statistic, "<=" or ">", threshold)``; a rule is several of them.
Condition = tuple[str, str, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; null counts as empty and every ratio of an empty text is 0."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    count = F.greatest(F.size(words), F.lit(1)).cast("double")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    n_lines = F.greatest(F.size(lines), F.lit(1)).cast("double")
    return {
        "words": F.size(words).cast("double"),
        "word_length": length / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "distinct_lines": F.size(F.array_distinct(lines)) / n_lines,
        "words_per_line": F.size(words) / n_lines,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / length,
        "digits": F.regexp_count(text, F.lit(r"\p{Nd}")) / length,
        "symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{Nd}\s.,;:!?'\"()-]")) / length,
        "lone_symbols": F.regexp_count(text, F.lit(r"(?<!\S)[^\p{L}\p{Nd}\s]+(?!\S)")) / count,
        "marks": F.regexp_count(text, F.lit(r"[.,;:!?]")) / count,
    }


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights."""

    rules: tuple[tuple[Condition, ...], ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, statistics: dict[str, Column]) -> Column:
        """The chance of label 1 as a column expression over statistics."""
        total = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            total += F.when(_holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[Condition, ...], statistics: dict[str, Column]) -> Column:
    holds = F.lit(True)
    for name, sign, threshold in rule:
        holds &= statistics[name] <= threshold if sign == "<=" else statistics[name] > threshold
    return holds


def _paths(node, names: list[str], above: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    """The conditions that lead to each node below ``node`` of a fitted tree."""
    if node.subtreeDepth() == 0:
        return set()
    name, threshold = names[node.split().featureIndex()], node.split().threshold()
    found = set()
    for child, sign in ((node.leftChild(), "<="), (node.rightChild(), ">")):
        path = (*above, (name, sign, threshold))
        found |= {tuple(sorted(set(path)))} | _paths(child, names, path)
    return found


def fit_rules(labelled: DataFrame, names: list[str], trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fits the ensemble to rows with the statistics ``names`` and ``label`` 0 or 1.

    Without rows of both labels every text gets the share of label 1, or 0.5.
    """
    rows = labelled.select(F.col("label").cast("double").alias("label"), *names)
    share = rows.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        share = 0.5 if share is None else share
        return RuleModel((), (), log((share + 1e-6) / (1 - share + 1e-6)))
    x = array_to_vector(F.array(*names)).alias("x")
    forest = RandomForestClassifier(labelCol="label", featuresCol="x", numTrees=trees, maxDepth=depth, maxBins=256, seed=7, featureSubsetStrategy="0.7").fit(rows.select("label", x))
    rules = sorted(set().union(*[_paths(tree._java_obj.rootNode(), names) for tree in forest.trees]))
    columns = {name: F.col(name) for name in names}
    holds = F.array(*[_holds(rule, columns).cast("double") for rule in rules])
    lasso = LogisticRegression(labelCol="label", featuresCol="x", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=30, tol=1e-4)
    fitted = lasso.fit(rows.select("label", array_to_vector(holds).alias("x")))
    kept = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients, strict=True) if w]
    return RuleModel(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(fitted.intercept))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score`` for every row of ``docs``, learned from ``labels`` with rows ``id, label``.

    Statistics are computed once. Ids with two different labels count as both.
    """
    statistics = text_statistics(F.col(text_column))
    rows = stored(docs.select(F.col(id_column).alias("id"), *[c.alias(n) for n, c in statistics.items()]), "text-statistics")
    model = fit_rules(stored(rows.join(labels.where("label in (0, 1)"), "id").coalesce(8), "quality-labelled"), list(statistics))
    return rows.select("id", model.score({n: F.col(n) for n in statistics}).alias("score"))
