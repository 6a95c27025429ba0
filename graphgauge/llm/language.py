"""Language identification by sparse multinomial logistic regression on character n-grams.

Weights are trained with follow-the-regularized-leader (FTRL) and elastic-net penalties (McMahan et
al., 2013). In each epoch, tasks train on separate shards of a bounded sample, and their optimizer
states are averaged. Probabilities are then calibrated by temperature scaling on a held-out shard.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, xxhash64

from graphgauge.llm import arrays
from graphgauge.llm.char_ngrams import (
    N_FEATURES,
    NGRAM_PORTION_BYTES,
    compute_idf,
    vectorize,
)
from graphgauge.llm.documents import with_struct_fields
from graphgauge.llm.tasks import map_batches, iter_rows, make_text_udf
from graphgauge.plans.broadcast import broadcast_if_small
from graphgauge.plans.ranking import running_total_by_range
from graphgauge.plans.scratch import materialize, scratch_scope
from graphgauge.sources.files import Folder, new_output

UNDETERMINED = "und"
# The optimizer state has two values per feature and language, and must fit on the driver.
MAX_LANGUAGES = 128

_NUM_SHARDS = 4
_MODEL_FILE = "model.npz"
_TEMPERATURES = np.geomspace(0.02, 50, 160)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and FTRL hyperparameters.

    Training uses at most ``sample_rows`` distinct labeled texts, with an equal quota per language.
    A weight's learning rate is ``alpha / (beta + the L2 norm of its past gradients)``.
    """

    sample_rows: int = 20_000
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01
    seed: int = 42

    def weights(self, linear: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus the penalties."""
        thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Apply one example's FTRL step to ``state``, the linear and squared-gradient sums."""
        linear, squared_grads = state[:, features]
        weights = self.weights(linear, squared_grads)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_squared_grads = squared_grads + gradient * gradient
        linear += (
            gradient
            - (np.sqrt(new_squared_grads) - np.sqrt(squared_grads))
            / self.alpha
            * weights
        )
        state[:, features] = linear, new_squared_grads


@dataclass(frozen=True)
class LanguageModel:
    """A sparse linear language classifier.

    ``weights`` has a row of zeros followed by one row per active feature. ``rows`` maps each
    feature to its row in ``weights``.
    """

    languages: np.ndarray
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(
        self, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        logits = np.zeros((len(offsets) - 1, len(self.languages)))
        weight_rows = self.rows[features]
        for i, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
            logits[i] = values[start:end] @ self.weights.take(
                weight_rows[start:end], axis=0
            )
        return logits

    def predict(self, texts: pa.Array) -> pa.Array:
        features, values, offsets = vectorize(texts, self.idf)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if len(self.languages):
            has_features = np.diff(offsets) > 0
            logits = (
                self.logits(features, values, offsets)[has_features] / self.temperature
            )
            predictions[has_features] = self.languages[logits.argmax(axis=1)]
            scores[has_features] = np.exp(_log_softmax(logits).max(axis=1))
        return arrays.to_struct(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )

    def write(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        with new_output(spark, path) as output:
            output.write_bytes(_MODEL_FILE, buffer.getvalue())

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> LanguageModel:
        fields = dict(np.load(io.BytesIO(Folder(spark, path).read_bytes(_MODEL_FILE))))
        return cls(**fields | {"temperature": float(fields["temperature"])})


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the language that sorts first. Other columns pass through unless
    they are overwritten.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        NGRAM_PORTION_BYTES,
    )
    return with_struct_fields(docs, predict_udf("text"))


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, with document frequencies from all of ``docs``.

    Rows without a language or a letter are not sampled, and duplicate texts are sampled once. If no
    rows are usable, the model has no languages. The result does not depend on row order.
    """
    idf = compute_idf(docs)
    with scratch_scope():
        languages, sample = _sample_training_texts(docs, config)
        state = np.zeros((2, N_FEATURES, len(languages)), np.float32)
        if not languages:
            return _build_sparse_model(languages, idf, state[0])
        examples = _build_examples(sample, languages, idf)
        for epoch in range(config.epochs):
            state = _run_epoch(
                examples.filter(f"shard < {_NUM_SHARDS}"), state, epoch, config
            )
        model = _build_sparse_model(languages, idf, config.weights(*state))
        return replace(
            model,
            temperature=_fit_temperature(
                model, examples.filter(f"shard = {_NUM_SHARDS}")
            ),
        )


def _sample_training_texts(
    docs: DataFrame, config: TrainingConfig
) -> tuple[list[str], DataFrame]:
    """Return the languages and a stratified ``lang, text, rank`` sample by lowest seeded hash."""
    labeled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}")).select(
        "lang", "text", xxhash64(lit(config.seed), "lang", "text").alias("draw")
    )
    hashes = materialize(labeled.select("lang", "draw").distinct())
    languages = sorted(
        row.lang for row in hashes.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > min(MAX_LANGUAGES, config.sample_rows):
        raise ValueError(
            f"there are more languages than {MAX_LANGUAGES} or than sample rows"
        )
    sampled_keys = (
        running_total_by_range(hashes, "lang", ["draw"], lit(1))
        .filter(col("before") < config.sample_rows // max(len(languages), 1))
        .selectExpr("lang", "draw", "before AS rank")
    )
    sample = labeled.join(
        broadcast_if_small(sampled_keys, config.sample_rows), ["lang", "draw"]
    )
    return languages, sample.dropDuplicates(["lang", "rank"])


def _build_examples(
    sample: DataFrame, languages: list[str], idf: np.ndarray
) -> DataFrame:
    """Vectorize the sample and split it round-robin into training shards and a calibration shard."""

    def vectorize_batch(texts: pa.Array) -> pa.Array:
        features, values, offsets = vectorize(texts, idf)
        return arrays.to_struct(
            features=arrays.to_lists(features.astype(np.int32), offsets),
            values=arrays.to_lists(values, offsets),
        )

    schema = "features array<int>, values array<float>"
    vectorize_udf = make_text_udf(
        sample.sparkSession, vectorize_batch, schema, NGRAM_PORTION_BYTES
    )
    examples = sample.select(
        "draw",
        (col("rank") % (_NUM_SHARDS + 1)).alias("shard"),
        (array_position(lit(languages), col("lang")) - 1).alias("label"),
        vectorize_udf("text").alias("vector"),
    )
    return materialize(examples.select("draw", "shard", "label", "vector.*"))


def _run_epoch(
    examples: DataFrame, state: np.ndarray, epoch: int, config: TrainingConfig
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard):
        local_state = broadcast_state.value.copy()
        for row in sorted(iter_rows(shard.to_batches()), key=itemgetter("turn")):
            config.update(local_state, row["features"], row["values"], row["label"])
        active = np.flatnonzero(local_state[1].any(axis=1))
        return pa.table(
            {
                "features": [active.tobytes()],
                "state": [local_state[:, active].tobytes()],
            }
        )

    shards = examples.withColumn("turn", xxhash64("draw", lit(epoch))).groupBy("shard")
    shard_states = sorted(
        shards.applyInArrow(train_shard, "features binary, state binary").collect()
    )
    broadcast_state.destroy()
    total = np.zeros_like(state)
    for feature_bytes, state_bytes in shard_states:
        active = np.frombuffer(feature_bytes, np.int64)
        total[:, active] += np.frombuffer(state_bytes, np.float32).reshape(
            2, len(active), state.shape[2]
        )
    return total / len(shard_states)


def _build_sparse_model(
    languages: list[str], idf: np.ndarray, weights: np.ndarray
) -> LanguageModel:
    is_active = weights.any(axis=1)
    weight_rows = (np.cumsum(is_active) * is_active).astype(np.int32)
    compact_weights = np.concatenate([np.zeros_like(weights[:1]), weights[is_active]])
    return LanguageModel(np.array(languages, str), idf, weight_rows, compact_weights)


def _fit_temperature(model: LanguageModel, examples: DataFrame) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 if there are no examples.

    Labels are smoothed as in Platt (1999). Otherwise, perfect accuracy would drive it to zero.
    """

    def compute_logits(batches):
        for batch in batches:
            features, offsets = arrays.from_lists(batch["features"])
            logits = model.logits(
                features, arrays.from_lists(batch["values"])[0], offsets
            )
            yield pa.record_batch({"label": batch["label"], "logits": list(logits)})

    scored = map_batches(
        examples, compute_logits, "label long, logits array<double>"
    ).toArrow()
    if not len(scored):
        return 1.0
    logits = np.array(scored["logits"].to_pylist())
    targets = np.ones_like(logits)
    targets[np.arange(len(logits)), scored["label"].to_numpy()] += len(logits)
    return float(
        max(_TEMPERATURES, key=lambda t: (targets * _log_softmax(logits / t)).sum())
    )
