"""License notice detection using a paragraph classifier, with predictions verified against templates.

The classifier is a multinomial logistic regression whose features indicate which unigrams and bigrams of the
known notices occur in a paragraph. It is trained on a bounded sample. Inference is a single Spark SQL
projection with the weights embedded as literals, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm.frames import (
    IntermediateTables,
    nested_literal,
    to_keyed_docs,
    restore_doc_columns,
)
from kerbwatt.llm.license_notices import HARD_NEGATIVES, NOTICES
from kerbwatt.operators.relational import add_columns

UNKNOWN = "unknown"
# Feature hashing: an n-gram's weights are indexed by its hash modulo this prime.
NUM_HASHED_FEATURES = 32_749
# Number of augmented training variants per notice, made by dropping words or adding background text.
VARIANTS = 32
# Minimum fraction of a notice's n-grams that a paragraph must contain to confirm a prediction.
MIN_NOTICE_SIMILARITY = 0.7


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier. ``families`` starts with the unknown class, and the other fields follow its order."""

    families: Sequence[str]
    templates: Sequence[Sequence[Sequence[int]]]
    intercepts: Sequence[float]
    weights: Mapping[int, Sequence[float]]


def train_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_background: int = 2000,
) -> LicenseModel:
    """Train the classifier on augmented notices and up to ``max_background`` paragraphs from the corpus.

    Sampled paragraphs that do not resemble a notice form the unknown class and also add context to half of the
    variants. A quarter of all examples is held out for probability calibration. The corpus may be empty.
    """
    families = [UNKNOWN, *sorted(notices)]
    texts_by_label = [HARD_NEGATIVES, *(notices[family] for family in families[1:])]
    seed_rows = [
        {"label": label, "text": text}
        for label, texts in enumerate(texts_by_label)
        for text in texts
    ]
    seed_array = nested_literal(seed_rows, "array<struct<label INT, text STRING>>")
    seeds = docs.sparkSession.range(0, 1, 1, 1).select(F.inline(seed_array))
    ngram_rows = seeds.selectExpr("label", f"{_ngrams('text')} AS grams").collect()
    templates = [
        [sorted(set(ngrams)) for label, ngrams in ngram_rows if label == i > 0]
        for i in range(len(families))
    ]
    feature_ids = sorted(
        {ngram % NUM_HASHED_FEATURES for ngram in _vocabulary(templates)}
    )

    with IntermediateTables(docs.sparkSession) as tables:
        examples = _build_examples(
            seeds, _sample_background(docs, templates, max_background)
        )
        features_sql = _slots(_known_ngrams("grams", templates))
        examples = examples.selectExpr(
            "label", "held_out", f"cast({features_sql} AS ARRAY<STRING>) AS slots"
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, feature_ids)), "slots", "features"
        )
        examples = vectorizer.transform(tables.keep(examples.coalesce(1), "examples"))
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        lr_model = estimator.fit(examples.filter("NOT held_out"))
        scored = (
            lr_model.transform(examples.filter("held_out"))
            .select("label", "rawPrediction")
            .collect()
        )

    scale, shift = _calibrate(
        np.array([row.rawPrediction.toArray() for row in scored]),
        [row.label for row in scored],
    )
    weights = (scale * lr_model.coefficientMatrix.toArray().T).round(4).tolist()
    intercepts = (scale * lr_model.interceptVector.toArray() + shift).tolist()
    return LicenseModel(
        families, templates, intercepts, dict(zip(feature_ids, weights))
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``findings`` and ``license`` columns to each document.

    Each line is classified, and becomes a finding if its predicted class is a license family with at least
    ``min_probability``. A finding contains the zero-based ``paragraph`` index, the ``family``, the
    ``probability``, the similarity to that family's closest notice (``resemblance``), and whether that
    similarity meets the threshold (``confirmed``). The license is the family of the most probable confirmed
    finding, with ties going to the earliest. It is ``unknown`` if no finding is confirmed, including for null
    or empty text. Duplicate rows get the same result.
    """
    ngrams_sql = _known_ngrams(_ngrams("line"), model.templates)
    df = add_columns(
        to_keyed_docs(docs),
        known=f"transform(split(coalesce(text, ''), '\\n'), line -> {ngrams_sql})",
    )
    predictions = _classify(
        F.expr(f"transform(known, grams -> {_slots('grams')})"), model
    )
    candidates = F.filter(
        predictions,
        lambda pred: (pred.label > 0) & (pred.probability >= min_probability),
    )
    ranked = "transform(filter(findings, f -> f.confirmed), f -> struct(-f.probability, f.paragraph, f.family AS name))"
    return restore_doc_columns(
        df.withColumn(
            "findings", _confirm_predictions(candidates, F.col("known"), model)
        ),
        docs,
        license=f"coalesce(array_min({ranked}).name, '{UNKNOWN}')",
        findings="findings",
    )


def _classify(features: Column, model: LicenseModel) -> Column:
    """Map each paragraph's feature ids to its index, predicted ``label`` and that label's ``probability``."""
    row_by_feature = {feature_id: row for row, feature_id in enumerate(model.weights)}
    row_lookup = nested_literal(
        [row_by_feature.get(i, 0) for i in range(NUM_HASHED_FEATURES)], "array<int>"
    )
    weights = nested_literal(list(model.weights.values()), "array<array<double>>")
    intercepts = nested_literal(model.intercepts, "array<double>")

    def add_weights(logits: Column, feature_id: Column) -> Column:
        return F.zip_with(
            logits,
            weights[row_lookup[feature_id]],
            lambda logit, weight: logit + weight,
        )

    def predict(logits: Column, paragraph_idx: Column) -> Column:
        exp_sum = F.aggregate(
            logits,
            F.lit(0.0),
            lambda acc, logit: acc + F.exp(logit - F.array_max(logits)),
        )
        label = F.array_position(logits, F.array_max(logits)) - 1
        # Skip the softmax for the unknown class: it covers nearly all paragraphs and its probability is never reported.
        probability = F.when(label > 0, 1 / exp_sum)
        return F.struct(
            paragraph_idx.alias("paragraph"),
            label.alias("label"),
            probability.alias("probability"),
        )

    return F.transform(
        F.transform(features, lambda ids: F.aggregate(ids, intercepts, add_weights)),
        predict,
    )


def _confirm_predictions(
    predictions: Column, known_ngrams: Column, model: LicenseModel
) -> Column:
    """Convert predictions to findings by comparing each paragraph's n-grams with the predicted family's notices."""
    families = nested_literal(model.families, "array<string>")
    templates = nested_literal(model.templates, "array<array<array<bigint>>>")

    def to_finding(prediction: Column) -> Column:
        def compute_containment(notice: Column) -> Column:
            return F.size(
                F.array_intersect(notice, known_ngrams[prediction.paragraph])
            ) / F.size(notice)

        similarity = F.array_max(
            F.transform(templates[prediction.label], compute_containment)
        )
        return F.struct(
            prediction.paragraph.alias("paragraph"),
            families[prediction.label].alias("family"),
            prediction.probability.alias("probability"),
            similarity.alias("resemblance"),
            (similarity >= MIN_NOTICE_SIMILARITY).alias("confirmed"),
        )

    return F.transform(predictions, to_finding)


def _ngrams(text_sql: str) -> str:
    """Build SQL that hashes a text's unigrams and bigrams, normalizing case and the spelling "licence"."""
    words = rf"regexp_extract_all(replace(lower({text_sql}), 'licence', 'license'), r'[\p{{L}}\p{{N}}]++', 0)"
    bigrams = (
        "transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word))"
    )
    # The single-element array binds the word hashes to a lambda variable so they are computed only once.
    return f"transform(array(transform({words}, word -> xxhash64(word))), words -> concat(words, {bigrams}))[0]"


def _vocabulary(templates: Sequence) -> list[int]:
    return sorted(
        {ngram for family in templates for notice in family for ngram in notice}
    )


def _known_ngrams(ngrams_sql: str, templates: Sequence) -> str:
    """Build SQL that selects the distinct n-grams occurring in at least one notice."""
    return f"array_distinct(filter({ngrams_sql}, gram -> gram IN ({', '.join(map(str, _vocabulary(templates)))})))"


def _slots(ngrams_sql: str) -> str:
    return f"array_distinct(transform({ngrams_sql}, gram -> pmod(gram, {NUM_HASHED_FEATURES})))"


def _sample_background(
    docs: DataFrame, templates: Sequence, limit: int
) -> list[list[int]]:
    """Hash-sample up to ``limit`` texts and return the known n-grams of one paragraph each, skipping likely notices."""
    rate = min(1.0, 2 * limit / max(1, docs.count()))
    texts = docs.selectExpr(
        "string(text) AS text", "pmod(xxhash64(text), 1000000000000) AS lot"
    )
    sampled = texts.filter(f"text IS NOT NULL AND lot < {rate} * 1e12").selectExpr(
        "lot", "split(text, '\\n') AS lines"
    )
    ngrams = _known_ngrams(_ngrams("lines[lot % size(lines)]"), templates)
    sampled_ngrams = (
        sampled.selectExpr("lot", f"{ngrams} AS grams")
        .distinct()
        .orderBy("lot")
        .limit(limit)
    )
    notices = [set(notice) for family in templates for notice in family]
    paragraphs = [row.grams for row in sampled_ngrams.collect()]
    return [
        ngrams
        for ngrams in paragraphs
        if all(len(n.intersection(ngrams)) < len(n) / 2 for n in notices)
    ] or [[]]


def _build_examples(seeds: DataFrame, background: list[list[int]]) -> DataFrame:
    """Build positive and negative examples with ``label``, ``grams`` and ``held_out`` columns."""
    paragraphs = nested_literal(background, "array<array<bigint>>")
    variants = add_columns(seeds, variant=f"explode(sequence(0, {VARIANTS - 1}))")
    words = "split(text, '[ -]')"
    bucket = "pmod(hash(text, variant, i), 10)"
    held_out = "variant % 8 >= 6 AS held_out"
    # Word dropout: drop about 10% of the words from all but the first four variants.
    noisy_text = (
        f"array_join(filter({words}, (word, i) -> variant < 4 OR {bucket} > 0), ' ')"
    )
    context = F.when(
        F.expr("variant % 2 = 1"),
        paragraphs[F.pmod(F.hash("text", "variant"), len(background))],
    )
    ngrams = F.concat(F.expr(_ngrams(noisy_text)), F.coalesce(context, F.array()))
    augmented = variants.select("label", ngrams.alias("grams"), F.expr(held_out))
    # A few words from a notice, separated by filler words, make a negative example.
    negative_text = (
        f"array_join(filter({words}, (word, i) -> {bucket} < 3), ' elsewhere ')"
    )
    negatives = variants.filter("variant % 2 = 0").selectExpr(
        "0", _ngrams(negative_text), held_out
    )
    background_df = seeds.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(paragraphs)
    )
    return augmented.union(negatives).union(
        background_df.selectExpr("0", "col", "pos % 4 = 3")
    )


def _calibrate(logits: np.ndarray, labels: Sequence[int]) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and unknown-class shift that minimize log loss on the held-out labels."""

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        adjusted = params[0] * logits + params[1]
        return (
            np.logaddexp.reduce(adjusted, axis=1)
            - adjusted[np.arange(len(labels)), labels]
        ).mean()

    unknown_one_hot = np.eye(logits.shape[1])[0]
    return min(
        product(
            np.geomspace(0.5, 2, 13), np.linspace(-3, 3, 13)[:, None] * unknown_one_hot
        ),
        key=log_loss,
    )
