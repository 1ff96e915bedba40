"""Licence detection: classify each paragraph by licence family, then verify against templates.

The classifier is a multinomial logistic regression on sparse word unigrams and bigrams. It has a
catch-all class, ``unknown``, whose probability is calibrated on a holdout set. The model size is
bounded by the template vocabulary, so it is embedded in the query plan as literals, and scoring
needs neither a Python UDF nor a shuffle.
"""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.sql_text import to_aliased_columns, derive, strings
from tallyward.llm.corpus import sample_training_rows
from tallyward.llm.frames import let, literal_table, normalized_words
from tallyward.llm.licence_notices import HARD_NEGATIVES, CONTEXT_PHRASES, TEMPLATES

UNKNOWN = "unknown"

_BIGRAMS_SQL = (
    "zip_with(slice(words, 1, greatest(size(words) - 1, 0)), slice(words, 2, size(words)), "
    "(word, next) -> concat(word, ' ', next))"
)


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated n-gram weights, most frequent n-gram first, and template bigrams by family.

    Each weight vector is ordered like ``families``, which starts with ``unknown``.
    """

    families: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]


def _extract_ngrams(spark: SparkSession, texts: Sequence[str]) -> list[list[str]]:
    """Return the distinct n-grams of each training text, using the same expression as scoring."""
    ngrams_sql = let(
        "words",
        normalized_words("text"),
        f"array_distinct(concat(words, {_BIGRAMS_SQL}))",
    )
    texts_df = literal_table(spark, enumerate(texts), "number int, text string")
    return [
        ngrams
        for _, ngrams in sorted(texts_df.selectExpr("number", ngrams_sql).collect())
    ]


def _generate_examples(
    templates: Mapping[str, Sequence[str]],
    prose: Sequence[str],
    examples_per_family: int,
    seed: int,
) -> Iterator[tuple[str, str]]:
    """Yield ``(text, family)`` pairs: notices and hard negatives in context, then plain prose."""
    rng = random.Random(seed)

    def sample_context() -> str:
        return rng.choice(["", rng.choice(CONTEXT_PHRASES), rng.choice(prose or [""])])

    for family, variants in {UNKNOWN: HARD_NEGATIVES, **templates}.items():
        for i in range(examples_per_family * (4 if family == UNKNOWN else 1)):
            yield f"{sample_context()} {variants[i % len(variants)]} {sample_context()}", family
    # Nearly every real paragraph is plain prose, so oversample it when the sample is small.
    negatives = (*prose, *CONTEXT_PHRASES, "")
    for i in range(max(len(negatives), 10 * examples_per_family)):
        yield negatives[i % len(negatives)], UNKNOWN


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_weights(
    rows: Sequence[Sequence[int]], labels: np.ndarray, shape: tuple
) -> np.ndarray:
    """Minimize log loss with a small L2 penalty using AdaGrad. Each row lists feature indices."""
    weights = np.zeros(shape)
    squared_grad_sums = np.full(shape, 1e-2)
    for _ in range(6):
        for features, label in zip(map(np.array, rows), labels):
            error = _softmax(weights[features].sum(axis=0, keepdims=True))
            error[0, label] -= 1
            gradient = error + 1e-3 * weights[features]
            squared_grad_sums[features] += gradient**2
            weights[features] -= 0.5 * gradient / np.sqrt(squared_grad_sums[features])
    return weights


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and the ``unknown`` logit shift that minimize holdout loss.

    Targets are smoothed as in Platt scaling; otherwise separable data has no finite optimal scale.
    """
    n_classes = logits.shape[1]
    smoothing = 1 / (np.bincount(labels, minlength=n_classes)[labels, None] + 2)
    targets = (1 - smoothing) * np.eye(n_classes)[labels] + smoothing / n_classes

    def loss(params: tuple[float, float]) -> float:
        probabilities = _softmax(params[0] * logits + params[1] * np.eye(n_classes)[0])
        return -(targets * np.log(probabilities + 1e-300)).sum()

    return min(product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=loss)


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_sampled_docs: int = 1_000,
    examples_per_family: int = 120,
    seed: int = 0,
) -> LicenceModel:
    """Train the classifier on ``templates``, with plain prose from ``docs`` as negative examples.

    The prose is the first line of up to ``max_sampled_docs`` documents, truncated to 400
    characters; scoring reads full texts. A quarter of the examples is held out for calibration. An
    empty corpus is valid and contributes no prose.
    """
    first_lines = docs.selectExpr(
        "doc_id", r"left(substring_index(text, '\n', 1), 400) AS prose"
    )
    sample = sample_training_rows(first_lines, max_sampled_docs, seed).filter(
        "prose <> '' AND NOT prose RLIKE '(?i)licen[cs]|rights|permi[st]|domain|copy|software'"
    )
    prose = sorted({row.prose for row in sample.collect()})
    examples = list(_generate_examples(templates, prose, examples_per_family, seed))
    random.Random(seed).shuffle(examples)

    families = [UNKNOWN, *templates]
    reference_texts = [
        text for texts in (*templates.values(), HARD_NEGATIVES) for text in texts
    ]
    texts = list(dict.fromkeys([*reference_texts, *(text for text, _ in examples)]))
    ngrams = dict(zip(texts, _extract_ngrams(docs.sparkSession, texts)))
    known_ngrams = {gram for text in reference_texts for gram in ngrams[text]}
    prose_counts = Counter(gram for text in prose for gram in ngrams[text])
    vocabulary = sorted(known_ngrams, key=lambda gram: (-prose_counts[gram], gram))

    # Feature 0 is the bias term and is present in every row.
    feature_ids = {gram: i for i, gram in enumerate(vocabulary, 1)}
    rows = [
        [0, *(feature_ids[gram] for gram in ngrams[text] if gram in known_ngrams)]
        for text, _ in examples
    ]
    labels = np.array([families.index(family) for _, family in examples])
    n_holdout = len(rows) // 4
    weights = _fit_weights(
        rows[n_holdout:], labels[n_holdout:], (len(feature_ids) + 1, len(families))
    )
    logits = np.array([weights[row].sum(axis=0) for row in rows[:n_holdout]])
    scale, shift = _fit_calibration(logits, labels[:n_holdout])
    weights *= scale
    weights[0, 0] += shift
    bias, *ngram_weights = weights.round(4).tolist()
    template_bigrams = [
        [
            [gram for gram in ngrams[text] if " " in gram] or ngrams[text]
            for text in family_templates
        ]
        for family_templates in ((), *templates.values())
    ]
    return LicenceModel(
        families, bias, dict(zip(vocabulary, ngram_weights)), template_bigrams
    )


def _json_literal(value: object, schema: str) -> str:
    return f"from_json({strings(json.dumps(value))}, '{schema}')"


def classify_paragraphs(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.65,
    separator: str = "\n",
) -> DataFrame:
    """Classify each paragraph, returning one row per ``doc_id`` and ``paragraph`` number.

    ``predicted`` is the most likely class, with its ``probability``. ``similarity`` is the highest
    fraction of a template's bigrams found in the paragraph, across that family's templates. If both
    meet their thresholds, ``family`` is the prediction; otherwise it is ``unknown``. ``separator``
    is a regular expression. Null text is treated as one empty paragraph.
    """
    filter_to_vocab = (
        f"filter({{}}, gram -> gram IN ({strings(*model.weights)}))".format
    )
    weights = _json_literal(model.weights, "map<string, array<double>>")
    bias = _json_literal(model.bias, "array<double>")
    add_weights = f"(sums, gram) -> zip_with(sums, {weights}[gram], (a, b) -> a + b)"
    templates = _json_literal(model.templates, "array<array<array<string>>>")
    similarities = f"transform({templates}[best], own -> size(array_intersect(own, grams)) / size(own))"
    paragraphs = f"posexplode(split(nvl(text, ''), {strings(separator)}, -1)) AS (paragraph, text)"
    scored = (
        docs.selectExpr("doc_id", paragraphs)
        .selectExpr("doc_id", "paragraph", f"{normalized_words('text')} AS words")
        .selectExpr(
            "*",
            f"array_distinct(concat({filter_to_vocab('words')}, {filter_to_vocab(_BIGRAMS_SQL)})) AS grams",
        )
        .selectExpr("*", f"aggregate(grams, {bias}, {add_weights}) AS logits")
        .selectExpr("*", "int(array_position(logits, array_max(logits))) - 1 AS best")
        .selectExpr(
            "doc_id",
            "paragraph",
            f"array({strings(*model.families)})[best] AS predicted",
            "1 / aggregate(logits, 0D, (sum, x) -> sum + exp(x - logits[best])) AS probability",
            f"array_max({similarities}) AS similarity",
        )
    )
    meets_thresholds = (
        f"probability >= {min_probability} AND similarity >= {min_similarity}"
    )
    return derive(scored, family=f"if({meets_thresholds}, predicted, '{UNKNOWN}')")


def scan_licences(docs: DataFrame, model: LicenceModel, **options) -> DataFrame:
    """Return one row per ``doc_id`` with its ``licence``, detected ``families`` and ``notices``.

    ``notices`` lists the paragraphs assigned a licence family, in order. ``licence`` is the family
    of the notice with the highest template similarity (the first on a tie), or ``unknown`` if there
    are no notices.

    Null or empty text is ``unknown``. Rows that share an id, including null, are treated as one
    document. Empty input returns no rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    notice = f"if(family <> '{UNKNOWN}', struct(paragraph, family, probability, similarity), NULL)"
    best_match = "array_min(transform(notices, n -> struct(-n.similarity, n.paragraph, n.family)))"
    return (
        classify_paragraphs(docs, model, **options)
        .groupBy("doc_id")
        .agg(*to_aliased_columns(notices=f"sort_array(collect_set({notice}))"))
        .selectExpr(
            "doc_id",
            f"nvl({best_match}.family, '{UNKNOWN}') AS licence",
            "sort_array(array_distinct(notices.family)) AS families",
            "notices",
        )
    )
