"""A feed-forward network with data-parallel training across partitions.

MLlib's multilayer perceptron lacks ReLU, dropout and sample weights, so tasks run the gradient
steps in NumPy. In each epoch, every partition starts from the same state and runs AdamW on its
own rows. Spark then averages the states, weighted by row count (McDonald, Hall and Mann,
NAACL 2010).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.learners.training_set import FEATURES, LABEL, Split
from riskloom.operators.folds import SEED
from riskloom.operators.merging import SOURCE, tree_aggregate
from riskloom.operators.packed import to_matrix
from riskloom.operators.ranking import LOG_LOSS
from riskloom.sources.workspace import create_small_df

# Lower bound on the per-partition batch size when a mini-batch is divided across partitions.
MIN_BATCH_SIZE = 128

# Average the state in chunks, so that no single task receives every partition's full state.
N_STATE_CHUNKS = 16


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters. Training stops after ``patience`` epochs without a lower validation loss."""

    hidden_sizes: Sequence[int] = (128, 64)
    learning_rate: float = 1e-3
    dropout: float = 0.2
    weight_decay: float = 1e-5
    batch_size: int = 512
    max_epochs: int = 50
    patience: int = 5
    seed: int = SEED


@dataclass(frozen=True)
class Network:
    """An MLP with ReLU hidden layers and one output logit, plus its per-epoch validation losses."""

    sizes: Sequence[int]
    parameters: np.ndarray
    losses: Sequence[float] = field(default_factory=list)

    @classmethod
    def untrained(cls, sizes: Sequence[int], seed: int) -> "Network":
        rng = np.random.default_rng(seed)
        layers = [
            rng.uniform(-1, 1, (n + 1) * m) / math.sqrt(n) for n, m in pairwise(sizes)
        ]
        return cls(sizes, np.concatenate(layers, dtype=np.float32))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Network":
        model_row = spark.read.parquet(path).first()
        return cls(
            model_row.sizes,
            np.array(model_row.parameters, np.float32),
            model_row.losses,
        )

    @property
    def best_epoch(self) -> int:
        """The first epoch with the lowest validation loss (1-based)."""
        return 1 + self.losses.index(min(self.losses))

    def save(self, spark: SparkSession, path: str) -> None:
        schema = "sizes array<int>, parameters array<float>, losses array<double>"
        model_df = create_small_df(
            spark, [(self.sizes, self.parameters, self.losses)], schema
        )
        model_df.write.parquet(path, mode="overwrite")

    def score(self, df: DataFrame) -> DataFrame:
        @F.arrow_udf("double")
        def predict_logit(features: pa.Array) -> pa.Array:
            return pa.array(
                self.activations(to_matrix(features))[-1][:, 0], pa.float64()
            )

        logits_df = df.withColumn(
            "score", predict_logit(vector_to_array(FEATURES, "float32"))
        )
        return logits_df.withColumn("score", F.expr("1 / (1 + exp(-score))"))

    def layers(self) -> list[np.ndarray]:
        """Return per-layer views of the parameters: one weight row per input, then a bias row."""
        shapes = [(n + 1, m) for n, m in pairwise(self.sizes)]
        flat_layers = np.split(
            self.parameters, np.cumsum([n * m for n, m in shapes])[:-1]
        )
        return [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]

    def activations(
        self, inputs: np.ndarray, masks: Sequence[np.ndarray] = ()
    ) -> list[np.ndarray]:
        """Run a forward pass and return the inputs, hidden activations after dropout, and logits."""
        *hidden_layers, output_layer = self.layers()
        outputs = [inputs]
        for layer, mask in zip(hidden_layers, masks or [1] * len(hidden_layers)):
            outputs.append(np.maximum(outputs[-1] @ layer[:-1] + layer[-1], 0) * mask)
        return [*outputs, outputs[-1] @ output_layer[:-1] + output_layer[-1]]

    def gradient(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        masks: list[np.ndarray],
    ) -> np.ndarray:
        """Backpropagate the weighted log loss and return its gradient, averaged over rows."""
        *outputs, logits = self.activations(inputs, masks)
        scores = (1 + np.tanh(logits[:, 0] / 2)) / 2
        error = ((scores - labels) * weights / len(labels)).astype(inputs.dtype)[
            :, None
        ]
        gradients = []
        for layer, layer_input, mask in reversed(
            list(zip(self.layers(), outputs, [None, *masks]))
        ):
            gradients = [(layer_input.T @ error).ravel(), error.sum(axis=0), *gradients]
            if mask is not None:
                error = (error @ layer[:-1].T) * (layer_input > 0) * mask
        return np.concatenate(gradients)


def fit_network(split: Split, settings: NetworkSettings) -> Network:
    """Train with early stopping and return the network from the best epoch.

    Every epoch rescans the data, so it should be cached and in random order.
    """
    if split.counts.n_rows == 0:
        raise ValueError("There are no rows to fit")
    train_df = split.train.select(
        vector_to_array(FEATURES, "float32").alias(FEATURES), LABEL
    )
    n_partitions = train_df.rdd.getNumPartitions()
    partition_batch_size = settings.batch_size // n_partitions
    trainer = _Trainer(
        [split.n_features, *settings.hidden_sizes, 1],
        settings,
        positive_weight=split.counts.loss_ratio,
        rows_per_step=min(
            settings.batch_size, max(partition_batch_size, MIN_BATCH_SIZE)
        ),
        n_partitions=n_partitions,
    )
    return trainer.fit(train_df, split.validation)


def average_states(states_df: DataFrame, n_partitions: int) -> DataFrame:
    """Average ``state`` across partitions for each chunk (``piece``), weighted by ``n_rows``."""
    mean = vector_to_array(
        Summarizer.mean(array_to_vector("state"), F.col("n_rows")), "float32"
    )
    agg_exprs = [mean.alias("state"), F.sum("n_rows").alias("n_rows")]
    return tree_aggregate(states_df, ["piece"], agg_exprs, n_partitions)


@dataclass(frozen=True)
class _Trainer:
    sizes: Sequence[int]
    settings: NetworkSettings
    positive_weight: float
    rows_per_step: int
    n_partitions: int

    def fit(self, train_df: DataFrame, validation_df: DataFrame) -> Network:
        best_network = Network.untrained(self.sizes, self.settings.seed)
        # State layout: parameters, AdamW first moment, AdamW second moment, step count.
        n_parameters = len(best_network.parameters)
        state = np.pad(best_network.parameters, (0, 2 * n_parameters + 1))
        losses: list[float] = []
        for epoch in range(self.settings.max_epochs):
            state = self._run_epoch(train_df, state, epoch)
            network = Network(self.sizes, state[:n_parameters])
            losses.append(self._mean_loss(network, validation_df))
            epochs_since_best = epoch - losses.index(min(losses))
            if epochs_since_best == 0:
                best_network = network
            elif epochs_since_best >= self.settings.patience:
                break
        return replace(best_network, losses=losses)

    def _mean_loss(self, network: Network, df: DataFrame) -> float:
        loss_expr = f"if({LABEL} = 1, {self.positive_weight!r}D, 1) * {LOG_LOSS}"
        return network.score(df).selectExpr(f"coalesce(avg({loss_expr}), 0)").first()[0]

    def _run_epoch(self, df: DataFrame, state: np.ndarray, epoch: int) -> np.ndarray:
        """Train for one epoch and return the state averaged across partitions."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_state, n_rows = state.copy(), 0
            partition_id = TaskContext.get().partitionId()
            rng = np.random.default_rng([self.settings.seed, epoch, partition_id])
            for batch in batches:
                inputs = to_matrix(batch[FEATURES])
                labels = batch[LABEL].to_numpy()
                n_steps = math.ceil(len(labels) / self.rows_per_step)
                for batch_indices in np.array_split(
                    rng.permutation(len(labels)), n_steps
                ):
                    self._step(
                        local_state, inputs[batch_indices], labels[batch_indices], rng
                    )
                n_rows += len(labels)
            if n_rows:
                chunks = {
                    "piece": range(N_STATE_CHUNKS),
                    "state": np.array_split(local_state, N_STATE_CHUNKS),
                }
                metadata = {
                    "n_rows": [float(n_rows)] * N_STATE_CHUNKS,
                    SOURCE: [partition_id] * N_STATE_CHUNKS,
                }
                yield pa.record_batch(chunks | metadata)

        schema = f"piece bigint, state array<float>, n_rows double, {SOURCE} bigint"
        averaged_df = average_states(
            df.mapInArrow(train_partition, schema), self.n_partitions
        )
        return np.concatenate(
            averaged_df.toArrow().sort_by("piece")["state"].to_numpy()
        )

    def _step(
        self,
        state: np.ndarray,
        inputs: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Apply one in-place AdamW step (Loshchilov and Hutter, ICLR 2019) with default constants."""
        parameters, first_moment, second_moment = np.split(state[:-1], 3)
        keep_prob = np.float32(1 - self.settings.dropout)
        uniform_samples = (
            rng.random((len(labels), size), np.float32) for size in self.sizes[1:-1]
        )
        masks = [(sample < keep_prob) / keep_prob for sample in uniform_samples]
        weights = np.where(labels == 1, self.positive_weight, 1.0)
        gradient = Network(self.sizes, parameters).gradient(
            inputs, labels, weights, masks
        )

        state[-1] += 1
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient * gradient - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.999 ** state[-1])) + 1e-8
        update = (
            first_moment / (1 - 0.9 ** state[-1]) / scale
            + self.settings.weight_decay * parameters
        )
        parameters -= self.settings.learning_rate * update
