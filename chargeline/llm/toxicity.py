"""Toxicity grading by cumulative-link ordinal regression on the words of a text.

One weight per word or word beginning is shared by all thresholds between neighbouring grades:
P(grade >= k) = sigmoid(mean weight of the text's weighted words - threshold k).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from chargeline.llm.tables import column, read

WORDS = re.compile(r"\w+")

#: Letters of a word's beginning.
STEM = 5

#: Graded documents that the model is fitted on, each whole.
SAMPLE_DOCUMENTS = 8_000

#: A word gets a weight when at least this many sample documents hold it, and they
#: reach some grade more or less often than average by this many standard errors.
LEAST_DOCUMENTS = 5
LEAST_DEVIATION = 6.0

PENALTY = 0.00001
STEPS = 300


def features(text: str) -> set[str]:
    """The distinct words of a text, and the first letters of the longer ones, which
    inflected and compound forms share."""
    words = set(WORDS.findall(text.lower()))
    return words | {word[:STEM] + "-" for word in words if len(word) > STEM}


@F.pandas_udf(StringType())
def distinct_words(texts: pd.Series) -> pd.Series:
    """Every word of a text once: all that a model learns from, in less space."""
    return texts.map(lambda text: " ".join(sorted(set(WORDS.findall(text.lower())))))


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]

    def grades(self, text: str | None) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... of a text."""
        known = [self.weights[w] for w in features(text) if w in self.weights] if text else []
        score = sum(known) / max(1, len(known))
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -50, 50)))


def telling_words(texts: list[str], grade: np.ndarray) -> list[str]:
    """Words whose documents reach some grade clearly more or less often than others."""
    seen, reached = Counter(), [Counter() for _ in range(grade.max())]
    for text, value in zip(texts, grade.tolist()):
        words = features(text)
        for counts in [seen, *reached[:value]]:
            counts.update(words)
    telling = set()
    for k, counts in enumerate(reached, 1):
        mean = (grade >= k).mean()
        telling |= {word for word, n in seen.items() if n >= LEAST_DOCUMENTS and
                    abs(counts[word] - n * mean) >= LEAST_DEVIATION * np.sqrt(n * mean * (1 - mean))}
    return sorted(telling)


def fit(texts: list[str], grades: list[int], penalty: float = PENALTY, steps: int = STEPS) -> SeverityModel:
    """Fit word weights and ordered thresholds by Adam on the penalised log-likelihood.

    Grades are 0, 1, 2, ...  With fewer than two different grades the model has no word
    weights and predicts the one grade it knows."""
    grade = np.array(grades, np.int64)
    top = int(grade.max(initial=0))
    if len(np.unique(grade)) < 2:
        return SeverityModel({}, [-50.0] * top or [50.0])
    names = telling_words(texts, grade)
    index = {w: i for i, w in enumerate(names)}
    columns = [sorted(index[w] for w in features(text) if w in index) for text in texts]
    column_of = np.array([i for own in columns for i in own], np.int64)
    sizes = np.array([len(own) for own in columns], np.int64)
    row_of, value_of = np.repeat(np.arange(len(texts)), sizes), np.repeat(1 / np.maximum(sizes, 1), sizes)

    above = np.array([(grade >= k).mean() for k in range(1, top + 1)]).clip(1e-4, 1 - 1e-4)
    start = -np.log(above / (1 - above))
    # The thresholds are a first one and positive gaps, so that they stay in order.
    parameters = np.concatenate([np.zeros(len(names)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    n, words_n = len(grade), len(names)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, gaps = parameters[:words_n], np.exp(parameters[words_n + 1:])
        thresholds = parameters[words_n] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row_of, weights[column_of] * value_of, n)
        tail = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))
        bounds = np.concatenate([np.ones((n, 1)), tail, np.zeros((n, 1))], 1)
        slopes = bounds * (1 - bounds)
        rows = np.arange(n)
        share = np.maximum(bounds[rows, grade] - bounds[rows, grade + 1], 1e-12)
        by_score = -(slopes[rows, grade] - slopes[rows, grade + 1]) / share / n
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grade, slopes[rows, grade] / share / n)
        np.add.at(by_threshold, grade + 1, -slopes[rows, grade + 1] / share / n)
        by_threshold = by_threshold[1:top + 1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column_of, by_score[row_of] * value_of, words_n) + penalty * weights,
                                   later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        parameters -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    thresholds = parameters[words_n] + np.concatenate([[0.0], np.cumsum(np.exp(parameters[words_n + 1:]))])
    return SeverityModel(dict(zip(names, parameters[:words_n].tolist())), thresholds.tolist())


def fit_on_sample(graded: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  grade_column: str = "grade") -> SeverityModel:
    """Fit on about ``SAMPLE_DOCUMENTS`` graded documents, drawn by a hash of their id,
    and never more than twice as many.  Rows without a text or a grade are left out."""
    rows = graded.select(column(text_column).alias("text"), column(grade_column).cast("int").alias("grade"),
                         F.xxhash64(column(id_column)).alias("draw")).filter("text is not null and grade >= 0")
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, rows.count()))
    drawn = (rows.filter(F.pmod("draw", F.lit(1_000_000)) < F.lit(share * 1_000_000))
             .select(distinct_words("text").alias("text"), "grade", "draw")
             .orderBy("draw", "text", "grade").limit(2 * SAMPLE_DOCUMENTS).drop("draw").toPandas())
    return fit(drawn["text"].tolist(), drawn["grade"].tolist())


def grade(documents: DataFrame, model: SeverityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``severity`` (expected grade), ``p_toxic`` (chance of any
    grade above 0) and ``toxic`` (whether that is at least one half).

    Null and empty texts count as texts without known words.  Repeated rows repeat in
    the result; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = [model.grades(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([float(t.sum()) for t in tails], pa.float64()),
                 pa.array([float(t[0]) for t in tails], pa.float64())], ["doc_id", "severity", "p_toxic"])

    rows = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"doc_id {kind}, severity double, p_toxic double")
            .withColumn("toxic", F.col("p_toxic") >= 0.5))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document of a corpus is.  Grades for fitting come from the labels:
    0 for clean texts, 1 for toxic ones, 2 for toxic ones of low quality."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").filter("toxic is not null").select(
        "doc_id", F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1).alias("grade"))
    return grade(documents, fit_on_sample(documents.join(labels, "doc_id")))
