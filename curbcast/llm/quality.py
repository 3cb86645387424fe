"""A document quality classifier trained on a small labelled set using co-training (Blum and Mitchell, 1998).

One classifier uses text content and the other uses page metadata. In each round, both score all unlabelled documents,
and a sample of each one's high-confidence predictions becomes pseudo-labelled training data for the other. The final
classifiers are calibrated and stacked on held-out labelled rows. Spark computes features and scores for all documents;
only bounded samples are collected to the driver for fitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from curbcast.llm.columns import named, set_aside, hash_to_unit_interval, sanitize_text
from curbcast.llm.logistic import LogisticModel, sigmoid, smooth_labels
from curbcast.llm.quality_features import content_features, metadata_features
from curbcast.llm.words import to_list_array
from curbcast.llm.workers import with_arrow_columns
from curbcast.runtime import materialize

VIEWS = ("content", "metadata")
METADATA_COLUMNS = ("source", "lang")
MIN_QUALITY = 0.5

_FEATURE_DIMS = [
    featurize(pa.array([""])).shape[1]
    for featurize in (content_features, metadata_features)
]


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled rows are used, and every ``calibration_stride``-th row per class is held out for
    calibration. In each of the ``exchanges`` rounds, a view pseudo-labels at most ``max_pseudo_labels`` documents with
    a predicted class probability of at least ``confidence``. Both samples are drawn by hash from all eligible rows.
    """

    max_labelled: int = 20_000
    max_pseudo_labels: int = 2_000
    exchanges: int = 3
    confidence: float = 0.95
    calibration_stride: int = 4
    penalty: float = 0.03


@dataclass(frozen=True)
class LabelledExamples:
    """In-memory labelled examples: keys, one feature matrix per view, and class labels."""

    keys: np.ndarray
    features: tuple[np.ndarray, ...]
    labels: np.ndarray

    def where(self, mask: np.ndarray) -> LabelledExamples:
        """Return the examples selected by ``mask``."""
        return LabelledExamples(
            self.keys[mask],
            tuple(view[mask] for view in self.features),
            self.labels[mask],
        )

    def __add__(self, other: LabelledExamples) -> LabelledExamples:
        features = tuple(
            map(np.vstack, zip(self.features, other.features, strict=True))
        )
        return LabelledExamples(
            np.append(self.keys, other.keys),
            features,
            np.append(self.labels, other.labels),
        )


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, their combiner, and the number of pseudo-labels each view received."""

    views: tuple[LogisticModel, ...]
    combiner: LogisticModel
    metadata_cols: tuple[str, ...]
    pseudo_labels: tuple[int, ...]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the probabilities ``content_quality``, ``metadata_quality`` and their combination, ``quality``.

        All rows are preserved, including duplicates, and existing columns with these names are replaced. Null
        metadata is treated as empty. A null or blank text has quality 0.
        """

        def predict_probabilities(
            texts: pa.Array, *fields: pa.Array
        ) -> list[np.ndarray]:
            log_odds = _log_odds(
                self.views, (content_features(texts), metadata_features(texts, *fields))
            )
            return [*sigmoid(log_odds.T), sigmoid(self.combiner.log_odds(log_odds))]

        schema = "content_quality double, metadata_quality double, quality double"
        scored = with_arrow_columns(
            docs,
            _input_columns(text_col, self.metadata_cols),
            schema,
            predict_probabilities,
        )
        return scored.withColumn(
            "quality", when(named(text_col).rlike(r"\S"), col("quality")).otherwise(0.0)
        )

    def keep_good(
        self, docs: DataFrame, text_col: str = "text", min_quality: float = MIN_QUALITY
    ) -> DataFrame:
        """Return the rows whose ``quality`` is at least ``min_quality``, with their columns unchanged."""
        inputs, original_row = set_aside(docs, text_col, *self.metadata_cols)
        return (
            self.score(inputs, text_col)
            .where(col("quality") >= min_quality)
            .select(original_row)
        )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata_cols: Sequence[str] = METADATA_COLUMNS,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Train a quality model on ``docs`` using ``labels``, which assigns class 1 (good) or 0 to a subset of ids.

    A document is unlabelled if its id or label is null or its labels conflict. Duplicate rows are sampled once.
    The model is independent of partitioning. If either class is missing, a constant model is returned: every
    non-blank text gets quality 0.5 and is kept.
    """
    features = _features(docs, labels, id_col, text_col, label_col, metadata_cols)
    labelled = _sample(
        features.where(col("label").isNotNull()), [col("label")], settings.max_labelled
    )[0]
    mean_combiner = LogisticModel((0.5, 0.5), 0.0)
    if len(np.unique(labelled.labels)) < 2:
        constant_models = tuple(
            LogisticModel((0.0,) * dim, 0.0) for dim in _FEATURE_DIMS
        )
        return QualityModel(
            constant_models, mean_combiner, tuple(metadata_cols), (0, 0)
        )

    rank_in_class = np.where(
        labelled.labels == 1, np.cumsum(labelled.labels), np.cumsum(1 - labelled.labels)
    )
    is_held_out = rank_in_class % settings.calibration_stride == 0
    seed_set = labelled.where(~is_held_out)
    held_out = labelled.where(is_held_out)
    can_calibrate = len(np.unique(held_out.labels)) == 2

    def fit_view(view: int, examples: LabelledExamples) -> LogisticModel:
        model = LogisticModel.fit(
            examples.features[view], examples.labels, settings.penalty
        )
        return (
            model.calibrated(held_out.features[view], held_out.labels)
            if can_calibrate
            else model
        )

    train_sets = (seed_set, seed_set)
    models = tuple(fit_view(*entry) for entry in enumerate(train_sets))
    for _ in range(settings.exchanges):
        pseudo_labelled = _select_pseudo_labels(
            features.where(col("label").isNull()), models, train_sets, settings
        )
        if not any(len(examples.keys) for examples in pseudo_labelled):
            break
        train_sets = tuple(
            existing + new
            for existing, new in zip(train_sets, pseudo_labelled, strict=True)
        )
        models = tuple(fit_view(*entry) for entry in enumerate(train_sets))

    stacked = LogisticModel.fit(
        _log_odds(models, held_out.features),
        smooth_labels(held_out.labels),
        penalty=1.0,
    )
    pseudo_label_counts = tuple(
        len(examples.keys) - len(seed_set.keys) for examples in train_sets
    )
    return QualityModel(
        models,
        stacked if can_calibrate else mean_combiner,
        tuple(metadata_cols),
        pseudo_label_counts,
    )


def _input_columns(text_col: str, metadata_cols: Sequence[str]) -> list[Column]:
    return [sanitize_text(name) for name in (text_col, *metadata_cols)]


def _log_odds(
    models: Sequence[LogisticModel], features: Sequence[np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        [model.log_odds(matrix) for model, matrix in zip(models, features, strict=True)]
    )


def _to_feature_matrices(views: Sequence[pa.Array]) -> tuple[np.ndarray, ...]:
    return tuple(
        view.flatten().to_numpy().reshape(-1, dim)
        for view, dim in zip(views, _FEATURE_DIMS, strict=True)
    )


def _features(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    metadata_cols: Sequence[str],
) -> DataFrame:
    """Materialize each document's sampling ``key``, feature vectors for both views, and ``label``."""

    def extract_features(texts: pa.Array, *fields: pa.Array) -> list[pa.Array]:
        matrices = content_features(texts), metadata_features(texts, *fields)
        return [
            to_list_array(matrix.ravel(), np.full(len(texts), matrix.shape[1]))
            for matrix in matrices
        ]

    inputs = {
        f"input{index}": column
        for index, column in enumerate(_input_columns(text_col, metadata_cols))
    }
    df = docs.select(named(id_col), *inputs.values()).toDF("id", *inputs)
    features = with_arrow_columns(
        df,
        list(map(col, inputs)),
        "content array<float>, metadata array<float>",
        extract_features,
    )

    label = named(label_col).try_cast("int")
    labels_by_id = labels.where(label.isin(0, 1)).groupBy(named(id_col).alias("id"))
    resolved_labels = materialize(
        labels_by_id.agg(
            when(F.min(label) == F.max(label), F.min(label)).alias("label")
        )
    )
    keyed = features.select("id", xxhash64("id", *inputs).alias("key"), *VIEWS)
    return materialize(keyed.join(resolved_labels, "id", "left").drop("id"))


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: Sequence[LogisticModel],
    train_sets: Sequence[LabelledExamples],
    settings: CoTrainingSettings,
) -> list[LabelledExamples]:
    """Sample new examples for each view from the other's confident predictions, excluding confident disagreements."""
    threshold = np.log(settings.confidence / (1 - settings.confidence))
    used_keys = [examples.keys for examples in train_sets]

    def predict_pseudo_labels(
        content: pa.Array, metadata: pa.Array, keys: pa.Array
    ) -> list[pa.Array]:
        log_odds = _log_odds(models, _to_feature_matrices([content, metadata]))
        votes = np.sign(log_odds) * (np.abs(log_odds) >= threshold)
        no_conflict = votes.prod(axis=1) >= 0
        return [
            pa.array(
                (vote > 0).astype(np.int32),
                mask=~(no_conflict & (vote != 0)) | np.isin(keys.to_numpy(), used),
            )
            for vote, used in zip(votes.T[::-1], used_keys, strict=True)
        ]

    predictions = with_arrow_columns(
        unlabelled,
        [*map(col, VIEWS), col("key")],
        "for_content int, for_metadata int",
        predict_pseudo_labels,
    )
    seed = sum(map(len, used_keys))
    return _sample(
        predictions,
        [col("for_content"), col("for_metadata")],
        settings.max_pseudo_labels,
        seed,
    )


def _sample(
    df: DataFrame, labels: Sequence[Column], limit: int, seed: int = 0
) -> list[LabelledExamples]:
    """For each label column, sample up to ``limit`` distinct labelled rows with the smallest hash values.

    Hashes are uniform, so the row count gives a cutoff that prefilters the candidates before the shuffle.
    """
    samples = []
    sample_hash = hash_to_unit_interval(xxhash64("key", lit(seed)))
    for label, count in zip(labels, df.agg(*map(F.count, labels)).head(), strict=True):
        candidates = (
            df.where(sample_hash * count <= 1.25 * limit)
            .select("key", *VIEWS, label.alias("label"))
            .dropna()
        )
        table = candidates.distinct().orderBy(sample_hash, "key").limit(limit).toArrow()
        features = _to_feature_matrices(
            [table[view].combine_chunks() for view in VIEWS]
        )
        samples.append(
            LabelledExamples(
                table["key"].to_numpy(), features, table["label"].to_numpy()
            )
        )
    return samples
