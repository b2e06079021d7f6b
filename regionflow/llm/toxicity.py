"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation labels toxic texts but rarely clean ones. Given the class prior, the risk on clean text
can still be estimated as the risk on unlabelled text minus the toxic contribution. A flexible model
can overfit and drive that estimate below zero, so training keeps it non-negative (Kiryo et al.
2017, "Positive-unlabeled learning with non-negative risk estimator"). The classifier is a logistic
model over *terms* (words and word stems). Each term has two features: its density in the text and,
for highly predictive terms, a binary presence indicator.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.llm.arrays import (
    HashIndex,
    Ragged,
    Words,
    distinct_per_row,
    slice_batches,
)
from regionflow.llm.columns import id_and_text, text_or_empty
from regionflow.llm.shingles import SimilarityConfig
from regionflow.workspace import materialize, materialize_step, release

THRESHOLD = 0.3

_STEM_BYTES = (4, 6)
_MIN_EXAMPLES = 3
_MAX_TEXTS_PER_DUPLICATE_GROUP = 4
_COUNTED_BYTES = 2 * 2**20
# A term's density saturates at 1 when it occurs at least once per this many words.
_DENSE_WORDS = 50
# Selection thresholds per feature: the minimum posterior gain, as a fraction of the gap between the
# prior and 1, and the minimum log-likelihood ratio.
_FEATURES = {"density": (0.25, 2.5), "presence": (0.75, 15.0)}
# At initialisation, one selected feature raises odds of about 1 in 150 to even.
_INITIAL_WEIGHT = 5.0
_SEPARATORS = (string.whitespace + string.punctuation).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and optimiser settings for the classifier.

    Training uses a seeded sample of at most ``max_positives`` confirmed and ``max_unlabelled``
    unlabelled texts, with near-duplicates downsampled. The vocabulary holds every term strongly
    overrepresented in the confirmed texts, so the sample size also bounds the vocabulary size.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 50_000
    steps: int = 300
    learning_rate: float = 0.05
    pull_to_start: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with two weights for each of the hashed ``terms`` and a log-odds bias."""

    terms: HashIndex
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic, based only on its full content."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                features, values = _extract_features(batch["text"], self.terms)
                log_odds = (
                    features.sums(self.weights[features.values] * values) + self.bias
                )
                scores.append(_sigmoid(log_odds))
            return pa.array(np.concatenate(scores))

        return toxicity(F.make_valid_utf8(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) per row.

    A null or empty text scores the same as a text with no known terms. Texts may have any length,
    null ids and duplicate rows pass through, other columns are ignored, and an empty table gives an
    empty result. No shuffle is required.
    """
    scored = docs.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` predicts to be clean, with all their columns."""
    return docs.where(model.score(text_or_empty()) < threshold)


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a classifier on ``docs``, given the ``confirmed`` toxic ids and toxic class ``prior``.

    Rows with a null id are not sampled, and duplicate ids keep the lexicographically greatest text.
    With no confirmed texts or no predictive terms, the model gives every text the score ``prior``.
    """
    raw_sample = materialize_step(
        _sample_training_texts, id_and_text(docs), confirmed.select("doc_id"), training
    )
    sample = materialize(_downsample_near_duplicates(raw_sample))
    (n_raw_positive, n_raw_unlabelled), (n_positive, n_unlabelled) = _count_labels(
        raw_sample
    ), _count_labels(sample)
    release(raw_sample)
    if n_positive and n_unlabelled:
        # Downsampling ignores the label, so it changes the class prior by this known factor.
        prior *= (n_positive / n_raw_positive) / (n_unlabelled / n_raw_unlabelled)
    predictive_terms = _select_predictive_terms(sample, n_positive, n_unlabelled, prior)
    vocabulary = HashIndex.of(predictive_terms["term"].to_numpy())

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features, values = _extract_features(batch["text"], vocabulary)
            indexed = batch.drop_columns("text").append_column(
                "features", features.to_lists()
            )
            yield indexed.append_column(
                "values", Ragged(values, features.offsets).to_lists()
            )

    label_schema = "doc_id long, positive boolean, unlabelled boolean"
    featurized = sample.mapInArrow(
        featurize, f"{label_schema}, features array<int>, values array<float>"
    )
    examples = featurized.toArrow().sort_by("doc_id")
    release(sample)
    clipped_prior = min(max(prior, 1e-6), 1 - 1e-6)
    log_odds = math.log(clipped_prior / (1 - clipped_prior))
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.empty(0), log_odds)

    is_selected = np.column_stack(
        [predictive_terms[name].to_numpy() for name in _FEATURES]
    ).ravel()
    parameters = _minimise_risk(
        Ragged.of_lists(examples["features"].combine_chunks()),
        pc.list_flatten(examples["values"]).to_numpy(),
        toxic_mass=examples["positive"].to_numpy() * prior / n_positive,
        all_mass=examples["unlabelled"].to_numpy() / n_unlabelled,
        start=np.append(is_selected * _INITIAL_WEIGHT, log_odds),
        training=training,
    )
    return ToxicityModel(vocabulary, parameters[:-1], float(parameters[-1]))


def _extract_terms(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct hashes of lower-cased words and stems, and their densities."""
    words = Words.of(pc.utf8_lower(texts), _SEPARATORS_TO_SPACES)
    word_hashes = words.hashes()
    stem_hashes = [
        words.hashes(length).values + np.uint64(length) for length in _STEM_BYTES
    ]
    hashes = np.column_stack([word_hashes.values, *stem_hashes]).view(np.int64)
    terms, counts = distinct_per_row(
        Ragged(hashes.ravel(), hashes.shape[1] * word_hashes.offsets)
    )
    return terms, np.minimum(counts * _DENSE_WORDS / terms.spread(word_hashes.sizes), 1)


def _extract_features(
    texts: pa.Array, vocabulary: HashIndex
) -> tuple[Ragged, np.ndarray]:
    """Return feature indices and values per text: 2n is term n's density, 2n + 1 its presence."""
    terms, densities = _extract_terms(texts)
    term_indices = vocabulary.find(terms.values)
    is_known = term_indices >= 0
    features = 2 * term_indices[is_known, None] + np.arange(2, dtype=np.int32)
    values = np.column_stack([densities[is_known], np.ones(len(features))]).astype(
        np.float32
    )
    return Ragged.of_sizes(features.ravel(), 2 * terms.sums(is_known)), values.ravel()


def _sample_training_texts(
    texts: DataFrame, confirmed: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample training texts and flag each as ``positive``, ``unlabelled`` or both."""

    def sample_ids(ids: DataFrame, max_rows: int, role: str) -> DataFrame:
        id_hash = F.xxhash64(F.lit(training.seed), "doc_id")
        # Pre-filter to about twice the sample size to limit the input to the final top-N task.
        candidates = ids.where(
            F.pmod(id_hash, F.lit(ids.count() // (2 * max_rows + 100) or 1)) == 0
        )
        return (
            candidates.orderBy(id_hash, "doc_id")
            .limit(max_rows)
            .withColumn("role", F.lit(role))
        )

    ids = materialize(texts.select("doc_id").dropna().distinct())
    sampled = sample_ids(
        ids.join(confirmed, "doc_id", "left_semi"), training.max_positives, "positive"
    )
    sampled = sampled.union(sample_ids(ids, training.max_unlabelled, "unlabelled"))
    flags = [
        F.bool_or(F.col("role") == role).alias(role)
        for role in ("positive", "unlabelled")
    ]
    # Both samples are bounded, so broadcast their ids and shuffle only the sampled texts.
    return (
        texts.join(F.broadcast(sampled.groupBy("doc_id").agg(*flags)), "doc_id")
        .groupBy("doc_id", "positive", "unlabelled")
        .agg(F.make_valid_utf8(F.max("text")).alias("text"))
        .withColumn("family", F.arrow_udf(_min_shingle_hash, "long")("text"))
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash, shared by its exact duplicates and most near-duplicates."""
    min_hashes = []
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        shingle_sets = SimilarityConfig().sets_of(batch["text"])
        min_hashes += [shingle_sets[row][:1].sum() for row in range(len(shingle_sets))]
    return pa.array(min_hashes, pa.int64())


def _downsample_near_duplicates(sample: DataFrame) -> DataFrame:
    """Downsample each near-duplicate group to a few texts.

    Otherwise every word of a heavily duplicated toxic text would appear predictive.
    """
    large_groups = (
        sample.groupBy("family")
        .count()
        .where(F.col("count") > _MAX_TEXTS_PER_DUPLICATE_GROUP)
    )
    bucket = F.pmod(F.xxhash64("family", "doc_id"), "count")
    # Safe to broadcast: the sample size bounds the number of groups.
    with_counts = sample.join(F.broadcast(large_groups), "family", "left")
    return with_counts.where(
        F.zeroifnull(bucket) < _MAX_TEXTS_PER_DUPLICATE_GROUP
    ).drop("family", "count")


def _count_labels(sample: DataFrame) -> tuple[int, int]:
    return sample.agg(F.count_if("positive"), F.count_if("unlabelled")).first()


def _select_predictive_terms(
    sample: DataFrame, n_positive: int, n_unlabelled: int, prior: float
) -> pa.Table:
    """Return the sorted terms that strongly predict toxicity, with a selection flag per feature.

    By Bayes' rule, the posterior is ``prior`` times the ratio of a feature's mean in confirmed
    texts to its mean in unlabelled ones. A Poisson likelihood-ratio test filters out noise.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_COUNTED_BYTES):
            terms, densities = _extract_terms(batch["text"])
            for role in ("positive", "unlabelled"):
                role_mask = terms.spread(np.asarray(batch[role]))
                encoded = pa.array(terms.values[role_mask]).dictionary_encode()
                term_indices = encoded.indices.to_numpy()
                yield pa.record_batch(
                    {
                        "term": encoded.dictionary,
                        "positive": np.full(
                            len(encoded.dictionary), role == "positive"
                        ),
                        "density": np.bincount(
                            term_indices, densities[role_mask]
                        ).astype(float),
                        "presence": np.bincount(term_indices),
                    }
                )

    is_positive = F.col("positive")
    selection_flags = []
    for name, (min_gain, min_log_ratio) in _FEATURES.items():
        observed = F.round(total(name, is_positive), 6)
        expected = (
            (F.round(total(name, ~is_positive), 6) + 1)
            * n_positive
            / (n_unlabelled + 1)
        )
        lift = F.try_divide(observed, expected)
        log_likelihood_ratio = observed * F.log(lift) - (observed - expected)
        is_strong = prior * lift >= prior + (1 - prior) * min_gain
        selection_flags.append(
            (is_strong & (log_likelihood_ratio >= min_log_ratio)).alias(name)
        )
    return (
        sample.mapInArrow(
            count_terms, "term long, positive boolean, density double, presence long"
        )
        .groupBy("term")
        .agg(total("presence", is_positive).alias("n"), *selection_flags)
        .where(f"n >= {_MIN_EXAMPLES} AND (density OR presence)")
        .fillna(False)
        .toArrow()
        .sort_by("term")
    )


def _minimise_risk(
    features: Ragged,
    values: np.ndarray,
    toxic_mass: np.ndarray,
    all_mass: np.ndarray,
    start: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative sigmoid-loss risk with Adam. The last parameter is the bias.

    ``toxic_mass`` and ``all_mass`` are the sample weights for the toxic class and the whole
    population, so their difference weights the clean class. Weights initialised to zero stay zero.
    """
    clean_mass = all_mass - toxic_mass
    is_trainable = start[:-1] > 0
    parameters = start.copy()
    moment1 = np.zeros(len(start))
    moment2 = np.zeros(len(start))
    for step in range(1, training.steps + 1):
        weights = parameters[:-1]
        score = _sigmoid(
            features.sums(weights[features.values] * values) + parameters[-1]
        )
        # A negative clean-class risk indicates overfitting, so use gradient ascent on it instead.
        loss_weights = (
            clean_mass - toxic_mass if clean_mass @ score >= 0 else -clean_mass
        )
        logit_grad = loss_weights * score * (1 - score)
        weight_grad = np.bincount(
            features.values, features.spread(logit_grad) * values, len(weights)
        )
        gradient = np.append(weight_grad * is_trainable, logit_grad.sum())
        gradient += training.pull_to_start * (parameters - start)
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-5)
        )
        parameters -= training.learning_rate * (1 - step / training.steps) * direction
        # Keep weights non-negative so that adding one term to a text cannot mask the others.
        np.maximum(weights, 0, out=weights)
    return parameters


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
