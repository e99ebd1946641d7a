"""Detect the licences declared in documents.

A logistic regression over word n-grams classifies each paragraph as a licence family or ``unknown``. Positive
examples are notices generated from ``license_texts``; ``unknown`` examples are hard negatives and paragraphs
sampled from the corpus. Probabilities are calibrated on a holdout set. A prediction is confirmed if the
paragraph also contains most of one of that family's templates, which identifies the exact licence.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, left, lit, pmod, size, split, xxhash64

from medtally.llm.arrays import to_list_array
from medtally.llm.frames import map_text_batches, sanitized_text
from medtally.llm.license_texts import HARD_NEGATIVES, NOTICES, TEMPLATES, Template
from medtally.llm.paragraphs import SparseBinaryMatrix, Vocabulary, split_paragraphs

UNKNOWN = "unknown"

_FINDINGS_SCHEMA = (
    "array<struct<line: int, family: string, probability: double, license: string, similarity: double, "
    "confirmed: boolean>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "line": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "license": pa.string(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)
_EXAMPLES_PER_TEMPLATE = 36
_SAMPLED_PARAGRAPH_CHARS = 2000
_HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class LicenseModel:
    """A licence family classifier and the templates used to confirm its predictions. Class 0 is ``unknown``."""

    vocabulary: Vocabulary
    classes: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray
    templates: tuple[Template, ...]
    template_features: SparseBinaryMatrix

    def probabilities(self, features: SparseBinaryMatrix) -> np.ndarray:
        return _softmax(features.times(self.weights) + self.biases)

    def closest_template(self, features: np.ndarray, family: str) -> tuple[str, float]:
        """Return the licence of the family's best-matching template and the fraction of its n-grams in the paragraph.

        Templates are ranked by the number of matched n-grams minus twice the number of missing ones.
        """
        paragraph_ngrams = set(features.tolist())
        candidates = []
        for index, template in enumerate(self.templates):
            if template.family == family:
                template_ngrams = self.template_features.row(index).tolist()
                overlap = len(paragraph_ngrams.intersection(template_ngrams))
                candidates.append(
                    (
                        overlap - 2 * (len(template_ngrams) - overlap),
                        overlap / len(template_ngrams),
                        template.license,
                    )
                )
        _, similarity, license = max(candidates)
        return license, similarity


def train_license_model(
    docs: DataFrame,
    sample_paragraphs: int = 2000,
    templates: Sequence[Template] = TEMPLATES,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier, using at most ``sample_paragraphs`` paragraphs from ``docs`` as negative examples.

    Sampled paragraphs that contain a template are excluded, as they may be notices. The corpus may be empty.
    """
    wordings = [template.wording for template in templates]
    notices = [
        notice.format(template.wording)
        for template in templates
        if template.is_name
        for notice in NOTICES
    ]
    vocabulary = Vocabulary.of([*wordings, *notices, *HARD_NEGATIVES])
    template_features = vocabulary.features(pa.array(wordings))
    corpus_negatives = _drop_template_matches(
        _sample_lines(docs, sample_paragraphs), vocabulary, template_features
    )

    classes = (UNKNOWN, *dict.fromkeys(template.family for template in templates))
    rng = random.Random(seed)
    examples = [
        (text, classes.index(family))
        for text, family in _generate_training_examples(
            templates, corpus_negatives, rng
        )
    ]
    rng.shuffle(examples)
    holdout_size = len(examples) // _HOLDOUT_INTERVAL
    holdout_set, train_set = (
        (vocabulary.features(pa.array(texts)), np.array(labels))
        for texts, labels in (
            zip(*examples[:holdout_size]),
            zip(*examples[holdout_size:]),
        )
    )
    weights, biases = _calibrate(
        *_fit_logistic_regression(docs.sparkSession, *train_set, len(vocabulary)),
        *holdout_set,
    )
    return LicenseModel(
        vocabulary, classes, weights, biases, tuple(templates), template_features
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add ``license_findings``, one for each paragraph assigned a licence family with at least ``min_probability``.

    The full text is scanned. A finding holds the paragraph's first ``line``, its ``family`` and ``probability``,
    and the ``license`` and ``similarity`` of the closest template. It is ``confirmed`` if the similarity is at
    least ``min_similarity``. Findings are ordered by line. A null or empty text has no findings.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        paragraphs = split_paragraphs(texts)
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for start in range(0, len(paragraphs.contents), 1 << 14):
            features = model.vocabulary.features(
                paragraphs.contents.slice(start, 1 << 14)
            )
            probabilities = model.probabilities(features)
            predictions = probabilities.argmax(axis=1)
            for row in np.flatnonzero(
                (predictions > 0) & (probabilities.max(axis=1) >= min_probability)
            ):
                family = model.classes[predictions[row]]
                probability = probabilities[row].max()
                license, similarity = model.closest_template(features.row(row), family)
                finding = (
                    paragraphs.line[start + row],
                    family,
                    probability,
                    license,
                    similarity,
                )
                findings[paragraphs.text[start + row]].append(
                    (*finding, similarity >= min_similarity)
                )
        return pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))

    return docs.withColumn(
        "license_findings",
        map_text_batches(scan_batch, _FINDINGS_SCHEMA, sanitized_text()),
    )


def _sample_lines(docs: DataFrame, limit: int) -> list[str]:
    """Sample one line by hash from each of at most ``limit`` documents."""
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 53))
    sampled_docs = docs.filter(
        sample_key / (1 << 53) < 1.5 * limit / max(docs.count(), 1)
    )
    lines = split(sanitized_text(), "\n")
    line = left(
        get(lines, (sample_key % size(lines)).cast("int")),
        lit(_SAMPLED_PARAGRAPH_CHARS),
    )
    sampled_lines = (
        sampled_docs.select(sample_key.alias("draw"), line.alias("line"))
        .orderBy("draw", "line")
        .limit(limit)
    )
    return [row.line for row in sampled_lines.collect()]


def _drop_template_matches(
    paragraphs: list[str], vocabulary: Vocabulary, template_features: SparseBinaryMatrix
) -> list[str]:
    """Drop paragraphs that contain all the n-grams of any multi-word template."""
    features = vocabulary.features(pa.array(paragraphs, pa.string()))
    template_ngrams = [
        set(row.tolist())
        for row in np.split(template_features.columns, template_features.offsets[1:-1])
        if len(row) > 1
    ]
    paragraph_ngrams = (
        set(features.row(index).tolist()) for index in range(len(paragraphs))
    )
    return [
        paragraph
        for paragraph, ngrams in zip(paragraphs, paragraph_ngrams)
        if not any(map(ngrams.issuperset, template_ngrams))
    ]


def _generate_training_examples(
    templates: Sequence[Template], corpus_negatives: list[str], rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, family) pairs. About half the notices get an unrelated prefix; long ones get word dropout."""

    def maybe_add_prefix(sentence: str) -> str:
        return (
            f"{rng.choice(corpus_negatives or HARD_NEGATIVES)} {sentence}"
            if rng.random() < 0.5
            else sentence
        )

    for template in templates:
        words = template.wording.split()
        for i in range(_EXAMPLES_PER_TEMPLATE):
            if template.is_name:
                notice = NOTICES[i % len(NOTICES)].format(template.wording)
            else:
                notice = " ".join(
                    word for word in words if len(words) < 10 or rng.random() > 0.1
                )
            yield maybe_add_prefix(notice), template.family
    for hard_negative in HARD_NEGATIVES * (_EXAMPLES_PER_TEMPLATE // 3):
        yield maybe_add_prefix(hard_negative), UNKNOWN
    for paragraph in [
        *corpus_negatives,
        *HARD_NEGATIVES,
        *[notice.format("") for notice in NOTICES] * 4,
    ]:
        words = paragraph.split()
        start = rng.randrange(len(words) + 1)
        yield paragraph, UNKNOWN
        yield " ".join(words[start : start + rng.randrange(8)]), UNKNOWN


def _fit_logistic_regression(
    spark: SparkSession, features: SparseBinaryMatrix, labels: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression and return its weights, shaped (features, classes), and biases."""
    ngrams = to_list_array(
        pa.array(features.columns).cast(pa.string()), features.offsets
    )
    examples = spark.createDataFrame(
        pa.table({"grams": ngrams, "label": labels.astype(float)})
    ).coalesce(1)
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(width))), "grams", "features"
    )
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=50
    )
    model = regression.fit(vectorizer.transform(examples))
    return model.coefficientMatrix.toArray().T, model.interceptVector.toArray()


def _calibrate(
    weights: np.ndarray,
    biases: np.ndarray,
    features: SparseBinaryMatrix,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Adjust the weights and biases by the temperature and ``unknown`` logit shift that minimize holdout log loss.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified holdout set would cause overconfidence.
    """
    logits = features.times(weights) + biases
    unknown_one_hot = np.eye(len(biases))[0]
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = (1 - smoothing) * np.eye(len(biases))[labels] + smoothing / len(biases)

    def log_loss(params: tuple[float, float]) -> float:
        temperature, shift = params
        return -(
            targets
            * np.log(_softmax(logits / temperature + shift * unknown_one_hot) + 1e-300)
        ).sum()

    grid = [
        (temperature, shift)
        for temperature in np.geomspace(0.25, 4, 17)
        for shift in np.linspace(-3, 3, 13)
    ]
    temperature, shift = min(grid, key=log_loss)
    return weights / temperature, biases / temperature + shift * unknown_one_hot


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
