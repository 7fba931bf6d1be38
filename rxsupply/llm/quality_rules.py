"""A text-quality classifier made of short rules.

Small decision trees are fitted to labelled documents' statistics. Every path from a root to
a node is a rule, a conjunction of comparisons such as ``upper_share > 0.4 and top_word <=
0.1``. A logistic model with a lasso penalty weighs all rules and sets most weights to zero.
What is left compiles into one Spark column expression, so that scoring needs neither the
trees nor a model object.

The model learns from at most ``TRAINING_ROWS`` labelled rows, those with the smallest hash
of their id; statistics and scores cover every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsupply.llm.text_stats import STATISTICS

TRAINING_ROWS = 16_000
TREES, DEPTH, PENALTY = 16, 3, 0.0005


@dataclass(frozen=True)
class Rule:
    """Comparisons that must all hold: (statistic, "<=" or ">", threshold)."""

    terms: tuple[tuple[str, str, float], ...]

    def sql(self) -> str:
        return " and ".join(f"{name} {sign} {threshold!r}D" for name, sign, threshold in self.terms)

    def __str__(self) -> str:
        return " and ".join(f"{name} {sign} {threshold:.4g}" for name, sign, threshold in self.terms)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score()`` is the probability of label 1 as a column of the statistics."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        parts = [f"{self.intercept!r}D", *(f"if({rule.sql()}, {weight!r}D, 0D)" for rule, weight in self.rules)]
        return F.expr(f"1D / (1D + exp(-({' + '.join(parts)})))")


def _paths(node, terms: tuple = ()) -> list[Rule]:
    found = [Rule(terms)] if terms else []
    if node.subtreeDepth() == 0:
        return found
    name, threshold = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
    return found + _paths(node.leftChild(), (*terms, (name, "<=", threshold))) + _paths(node.rightChild(), (*terms, (name, ">", threshold)))


def fit(labelled: DataFrame, label_col: str, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleModel:
    """Fit rules to rows that hold the statistics, ``id`` and a 0/1 label.

    Rows without a label are left out. With no labelled row every score is 0.5; with one
    label only, it is that label.
    """
    sample = labelled.where(F.col(label_col).isin(0, 1)).select("id", F.col(label_col).cast("double").alias("label"), *STATISTICS)
    sample = sample.orderBy(F.xxhash64("id"), "id", *STATISTICS).limit(TRAINING_ROWS).checkpoint()
    share = sample.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return RuleModel(0.0 if share is None else 40.0 * share - 20.0, ())
    inputs = VectorAssembler(inputCols=list(STATISTICS), outputCol="inputs").transform(sample)
    forest = RandomForestClassifier(featuresCol="inputs", numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="onethird", seed=7).fit(inputs)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode())))
    matrix = sample.select("label", array_to_vector(F.expr(f"array({', '.join(f'if({rule.sql()}, 1D, 0D)' for rule in rules)})")).alias("held"))
    lasso = LogisticRegression(featuresCol="held", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(matrix)
    weights = lasso.coefficients.toArray().tolist()
    return RuleModel(float(lasso.intercept), tuple((rule, w) for rule, w in zip(rules, weights, strict=True) if w))
