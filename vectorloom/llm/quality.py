"""Quality classifier: a sparse ensemble of readable rules over statistics of a text.

Small trees grown on labelled documents propose rules: every path from a root to a node is a
conjunction of thresholds on statistics. A logistic regression with an L1 penalty weighs the rules
and drops most of them. What remains is one column expression, so scoring needs no model object.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.labelled import labelled_sample
from vectorloom.session import cut

# Labelled documents that the rules are learnt from, at most.
MOST_EXAMPLES = 10_000
TREES, DEPTH, PENALTY, SEED = 12, 3, 0.002, 7
SYMBOLS = "#$%&*|!<>{}[]=+^~_@"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÀÂÇÈÉÊËÎÏÔÙÛÁÍÑÓÚ"
DIGITS = "0123456789"
STATISTICS = ("characters", "words", "word_length", "distinct_words", "symbols", "capitals", "digits", "line_words")


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, threshold, whether the statistic is above it)."""
    terms: frozenset[tuple[str, float, bool]]

    def column(self, statistics: Column) -> Column:
        tests = [(statistics[name] > limit) if above else (statistics[name] <= limit)
                 for name, limit, above in sorted(self.terms)]
        return reduce(and_, tests).cast("double")


@dataclass(frozen=True)
class Model:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The chance of a good text, from 0 to 1, for rows that carry ``statistics``.

        The transform binds the statistics: a filter on the score is pushed below the column that
        holds them, and would otherwise compute them from the text again for every rule.
        """
        total = lambda statistics: reduce(add, (rule.column(statistics) * weight for rule, weight in self.weights.items()),
                                          F.lit(self.intercept))
        return F.transform(F.array("statistics"), lambda s: F.lit(1.0) / (F.lit(1.0) + F.exp(-total(s))))[0]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Adds ``statistics``, numbers that describe the whole text; an empty or null text has zeros."""
    text = F.coalesce("text", F.lit(""))
    size = F.length(text)
    counts = F.transform(F.array(F.split(F.translate(text, "\t\r\n", "   "), " ")),
                         lambda words: F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct")))
    statistics = F.transform(counts, lambda count: text_statistics(text, size, count["words"], count["distinct"]))[0]
    return docs.withColumn("statistics", statistics)


def text_statistics(text: Column, size: Column, n: Column, distinct: Column) -> Column:
    share = lambda letters: (size - F.length(F.translate(text, letters, ""))) / F.greatest(size, F.lit(1))
    return F.struct(
        size.cast("double").alias("characters"),
        F.when(size > 0, n).otherwise(0).cast("double").alias("words"),
        (size / n).alias("word_length"),
        F.when(size > 0, distinct / n).otherwise(0.0).alias("distinct_words"),
        share(SYMBOLS).alias("symbols"), share(CAPITALS).alias("capitals"), share(DIGITS).alias("digits"),
        F.when(size > 0, n / (size - F.length(F.translate(text, "\n", "")) + 1)).otherwise(0.0).alias("line_words"))


def tree_rules(node, above: tuple[tuple[str, float, bool], ...] = ()) -> list[Rule]:
    """The paths from the root to every other node of a fitted tree."""
    found = [Rule(frozenset(above))] if above else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, limit = STATISTICS[node.split().featureIndex()], float(f"{node.split().threshold():.4g}")
        for child, side in ((node.leftChild(), False), (node.rightChild(), True)):
            found += tree_rules(child, (*above, (name, limit, side)))
    return found


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_EXAMPLES) -> Model:
    """Fit the rules on at most ``most`` labelled documents.

    With labels of one kind only, or none, the model scores every text with the share of good
    labels (1 without any).
    """
    sample = cut(with_statistics(labelled_sample(docs, labels, label, most))
                 .select(F.col("label").cast("double").alias("label"), "weight", "statistics"), "examples")
    n, good = sample.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        share = (good + 1) / (n + 2) if n else 1 - 1e-3
        return Model(math.log(share / (1 - share)), {})
    features = array_to_vector(F.array(*[F.col(f"statistics.{name}") for name in STATISTICS]))
    forest = (RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, weightCol="weight")
              .fit(sample.select("label", "weight", features.alias("features"))))
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode"))))
    fired = sample.select("label", "weight", array_to_vector(F.array(*[rule.column(F.col("statistics")) for rule in rules])).alias("features"))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, weightCol="weight").fit(fired)
    weights = {rule: float(weight) for rule, weight in zip(rules, fit.coefficients.toArray(), strict=True) if weight}
    return Model(float(fit.intercept), weights)
