"""A chain of linear classifiers over the categories that people have labelled.

The first model predicts the first category from a text's words. Each further model
also gets the probabilities of the categories before it, so that it can learn how
they go together. While it is trained, those come from models that have not seen the
text (out-of-fold predictions), as they will for unlabelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tillstar.llm.sql_words import broadcast_if_small
from tillstar.llm.texts import bound_batches
from tillstar.session import ensure_checkpoint_dir
from tillstar.sources.tables import read_table

#: At most about this many labelled texts train the models, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: So many words a category are inputs: those whose presence depends most on it.
INPUT_WORDS = 300
FOLDS = 3
#: Probability from which on a text is taken as toxic; low, as the penalty makes models cautious.
LEAST_TOXIC = 0.1
WORD = re.compile(r"[^\W_]+")


def words_in(text: str | None) -> set[str]:
    """Lower-case runs of letters and digits."""
    return set(WORD.findall((text or "").lower()))


@dataclass
class Chain:
    """Weights for each category: of the words, then of the categories before it."""

    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray] = field(default_factory=list)
    intercepts: list[float] = field(default_factory=list)

    def probabilities(self, text: str | None) -> list[float]:
        at = [i for i in map(self.words.get, words_in(text)) if i is not None]
        found: list[float] = []
        for weight, intercept in zip(self.weights, self.intercepts):
            score = intercept + weight[at].sum() + weight[len(self.words):] @ np.array(found)
            found.append(float(sigmoid(score)))
        return found

    def column(self, text: Column) -> Column:
        """Struct with the probability of each category; NULL counts as an empty text."""
        kind = StructType()
        for category in self.categories:
            kind = kind.add(category, DoubleType())

        @F.pandas_udf(kind)
        def predict(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.probabilities(x) for x in texts], columns=self.categories, dtype=float)

        return predict(text)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(inputs: np.ndarray, marks: np.ndarray, penalty: float = 3e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with an L1 penalty, by accelerated
    proximal gradient steps. Inputs that tell nothing get no weight at all, so that long
    texts are not judged by the sum of many small ones."""
    mean, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    x = (inputs - mean) / scale
    v = np.ones(x.shape[1], np.float32)
    for _ in range(10):  # the largest eigenvalue bounds the step
        v = x.T @ (x @ v) / len(x)
        top = float(np.linalg.norm(v)) or 1.0
        v /= top
    rate = 2 / (top + 1)
    share = min(max(float(marks.mean()), 1e-4), 1 - 1e-4)
    w, b = np.zeros(x.shape[1], np.float32), float(np.log(share / (1 - share)))
    ahead, ahead_b, t = w, b, 1.0
    for _ in range(steps):
        error = sigmoid(x @ ahead + ahead_b) - marks
        step = ahead - rate * (x.T @ error) / len(x)
        new = np.sign(step) * np.maximum(np.abs(step) - rate * penalty, 0)
        new_b = ahead_b - rate * float(error.mean())
        after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead, ahead_b = new + (t - 1) / after * (new - w), new_b + (t - 1) / after * (new_b - b)
        w, b, t = new, new_b, after
    return w / scale, b - float(w @ (mean / scale))


def fit_chain(texts: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAINING_ROWS) -> Chain:
    """Fit a chain to the texts that have labels.

    ``texts`` has doc_id and text, ``labels`` has doc_id and a 0/1 column for each of
    ``categories``; rows with a NULL there don't count, and of several labels of one
    doc_id the highest does. About ``rows`` texts are used. Without any labelled text
    every probability is 0.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    known = labels.select("doc_id", *(F.col(c).cast("int").alias(c) for c in categories)).dropna().groupBy(
        "doc_id").agg(*(F.max(c).alias(c) for c in categories))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = bound_batches(texts).select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").mapInArrow(
        _word_sets, "doc_id long, words array<string>, " + ", ".join(f"{c} int" for c in categories)).checkpoint()
    words = _telling_words(sample, categories)
    inputs = sample.select("doc_id", *categories, F.array_intersect(
        "words", F.array(*map(F.lit, words)).cast("array<string>")).alias("words")).orderBy("doc_id", "words").toPandas()
    chain = Chain(categories, {w: i for i, w in enumerate(words)})
    x = np.zeros((len(inputs), len(words)), np.float32)
    for i, own in enumerate(inputs.words):
        x[i, [chain.words[w] for w in own]] = 1
    fold = np.arange(len(x)) % FOLDS
    for category in categories:
        y = inputs[category].to_numpy(np.float32)
        if len(x) == 0:
            chain.weights.append(np.zeros(x.shape[1]))
            chain.intercepts.append(-30.0)
        else:
            weight, intercept = fit_linear(x, y)
            chain.weights.append(weight)
            chain.intercepts.append(intercept)
        unseen = np.zeros((len(x), 1), np.float32)
        for k in range(FOLDS if category != categories[-1] and len(x) >= FOLDS else 0):
            weight, intercept = fit_linear(x[fold != k], y[fold != k])
            unseen[fold == k, 0] = sigmoid(x[fold == k] @ weight + intercept)
        x = np.hstack([x, unseen])
    return chain


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([sorted(words_in(x.as_py())) for x in batch.column("text")], pa.list_(pa.string()))
        yield batch.set_column(batch.schema.get_field_index("text"), "words", sets)


def _telling_words(sample: DataFrame, categories: list[str]) -> list[str]:
    """The words whose presence in a text depends most on one of the categories."""
    total = sample.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    found = sample.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where("n >= 3")
    words: set[str] = set()
    for c in categories:
        expected = F.col("n") * ((total[c] or 0) / max(1, total.n))
        surprise = (F.col(c) - expected) ** 2 / (expected + 1)
        words.update(r.word for r in found.orderBy(surprise.desc(), "word").limit(INPUT_WORDS).collect())
    return sorted(words)


def judge_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``doc`` with ``probability`` (of low_quality and
    toxic) and ``toxic``, which is true from LEAST_TOXIC on.

    ``labelled`` has the texts that ``labels`` (doc_id, quality, toxic) speaks of.
    """
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = fit_chain(labelled, marks, ["low_quality", "toxic"])
    return bound_batches(docs).select(F.struct("*").alias("doc")).withColumn("probability", chain.column(F.col("doc.text"))).withColumn(
        "toxic", F.col("probability.toxic") >= LEAST_TOXIC)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of every document and whether it is toxic."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return judge_toxicity(docs.select("doc_id", "text"), docs, labels).select(
        "doc.doc_id", F.col("probability.low_quality").alias("low_quality_probability"),
        F.col("probability.toxic").alias("toxic_probability"), "toxic")
