"""Encoder checkpoints. Every scoring task needs the full model, so its size is checked before it is loaded."""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from millrace.functions.arrays import group_rows, to_lists, to_matrix
from millrace.functions.network import ACTIVATIONS, Network
from millrace.settings import MODEL_CELLS
from millrace.sources import storage
from millrace.sources.tables import SCHEMAS, read_table
from millrace.sources.task_files import TASKS

# Output size of each head. The masked language model head ``mlm`` has one output per vocabulary token.
HEAD_OUTPUTS = {"next_sentence": 2, "choice": 1, "tagger": 5, "span": 2} | {
    f"classifier.{name}": task.n_outputs for name, task in TASKS.items()
}

DEFAULT_ATTENTION_HEADS = 4

_MODEL_SCHEMA = f"model string, {SCHEMAS['encoder_weights']}"
_CELL_BYTES = 4

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Checkpoint:
    """An encoder's weights by name, and what no shape reveals: its number of attention heads and its activation."""

    weights: Mapping[str, np.ndarray]
    n_heads: int = DEFAULT_ATTENTION_HEADS
    activation: str = "gelu"

    @property
    def n_layers(self) -> int:
        """The number of layers inferred from the weight names, at least 1."""
        matches = filter(
            None, (re.match(r"layer\.([0-9]+)\.", name) for name in self.weights)
        )
        return 1 + max((int(match[1]) for match in matches), default=0)

    @property
    def n_params(self) -> int:
        """The total number of parameters across all weight matrices."""
        return sum(matrix.size for matrix in self.weights.values())

    @property
    def width(self) -> int:
        """The hidden size (token embedding dimension)."""
        return self._shape("embeddings.word")[1]

    @property
    def configuration(self) -> dict:
        """The model settings and weight shapes as a JSON-serializable dict."""
        settings = {
            key: getattr(self, key)
            for key in ("activation", "n_heads", "n_layers", "width", "n_params")
        }
        return settings | {
            "shapes": {key: list(matrix.shape) for key, matrix in self.weights.items()}
        }

    @classmethod
    def configured(
        cls, weights: Mapping[str, np.ndarray], config: Mapping, name: str
    ) -> "Checkpoint":
        """Build a checkpoint from a config. Log and drop unused weights; raise on missing ones or shape mismatches."""
        shapes = config["shapes"]
        if unused := sorted(weights.keys() - shapes.keys()):
            _LOG.warning("checkpoint %s does not use the matrices %s", name, unused)
        if missing := sorted(shapes.keys() - weights.keys()):
            raise ValueError(f"checkpoint {name} lacks the matrices {missing}")
        if mismatched := sorted(
            key for key, shape in shapes.items() if list(weights[key].shape) != shape
        ):
            raise ValueError(
                f"the matrices {mismatched} of checkpoint {name} do not have their configured shapes"
            )
        used_weights = {key: matrix for key, matrix in weights.items() if key in shapes}
        model = cls(
            used_weights, config["n_heads"], config.get("activation", cls.activation)
        ).validate()
        if bad_dims := [
            key for key in ("n_layers", "width") if getattr(model, key) != config[key]
        ]:
            raise ValueError(
                f"the matrices of checkpoint {name} do not have the configured {' and '.join(bad_dims)}"
            )
        return model

    def updated(self, weights: Mapping[str, np.ndarray]) -> "Checkpoint":
        """Return a new checkpoint with the given weights replaced or added. The others are shared, not copied."""
        return replace(self, weights={**self.weights, **weights})

    def validate(self, heads: Iterable[str] = ()) -> "Checkpoint":
        """Raise if weights for the encoder or the given heads are missing, or if shapes or settings are invalid."""
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"unknown activation {self.activation!r}; choose from {sorted(ACTIVATIONS)}"
            )
        vocab_size, width = self._shape("embeddings.word")
        if self.n_heads < 1 or width % self.n_heads:
            raise ValueError(
                f"a width of {width} cannot be shared among {self.n_heads} attention heads"
            )
        shapes = {
            name: (self._shape(name)[0], width)
            for name in ("embeddings.position", "embeddings.segment")
        }
        shapes |= self._norm_shapes("embeddings.norm") | self._dense_shapes(
            "pooler", width, width
        )
        for layer in range(self.n_layers):
            shapes |= self._layer_shapes(f"layer.{layer}")
        for head in heads:
            if head == "mlm":
                shapes |= self._dense_shapes(
                    "mlm.transform", width, width
                ) | self._norm_shapes("mlm.norm")
                shapes["mlm.bias"] = (1, vocab_size)
            else:
                shapes |= self._dense_shapes(head, HEAD_OUTPUTS[head], width)
        for name, shape in shapes.items():
            if self._shape(name) != shape:
                raise ValueError(
                    f"matrix {name} has shape {self._shape(name)}, but must have {shape}"
                )
        return self

    def _shape(self, name: str) -> tuple[int, int]:
        if name not in self.weights:
            raise ValueError(f"the checkpoint lacks the matrix {name}")
        return self.weights[name].shape

    def _norm_shapes(self, name: str) -> dict[str, tuple[int, int]]:
        return dict.fromkeys([f"{name}.weight", f"{name}.bias"], (1, self.width))

    def _dense_shapes(
        self, name: str, n_outputs: int, n_inputs: int
    ) -> dict[str, tuple[int, int]]:
        if f"{name}.mat1" in self.weights:
            rank = self._shape(f"{name}.mat1")[1]
            return {f"{name}.mat1": (n_outputs, rank), f"{name}.mat2": (rank, n_inputs)}
        return {f"{name}.weight": (n_outputs, n_inputs), f"{name}.bias": (1, n_outputs)}

    def _layer_shapes(self, layer: str) -> dict[str, tuple[int, int]]:
        width = self.width
        ffn_name = f"{layer}.intermediate"
        ffn_dim = self._shape(
            f"{ffn_name}.mat1"
            if f"{ffn_name}.mat1" in self.weights
            else f"{ffn_name}.weight"
        )[0]
        shapes = self._dense_shapes(ffn_name, ffn_dim, width) | self._dense_shapes(
            f"{layer}.output", width, ffn_dim
        )
        for projection in ("query", "key", "value", "attn_out"):
            shapes |= self._dense_shapes(f"{layer}.{projection}", width, width)
        return (
            shapes
            | self._norm_shapes(f"{layer}.attn_norm")
            | self._norm_shapes(f"{layer}.out_norm")
        )


class SharedModels:
    """Context manager that broadcasts named checkpoints to the executors and destroys the broadcast on exit."""

    def __init__(self, spark: SparkSession, models: Mapping[str, Checkpoint]):
        _check_size(spark, sum(model.n_params for model in models.values()))
        payload = {
            name: (dict(m.weights), m.n_layers, m.n_heads, m.activation)
            for name, m in models.items()
        }
        self._broadcast = spark.sparkContext.broadcast(payload)

    def network(self, name: str, dtype: type) -> Network:
        """Build a network from a private copy of the named model's weights. Call this inside a Spark task."""
        weights, *settings = self._broadcast.value[name]
        return Network(
            {key: matrix.astype(dtype) for key, matrix in weights.items()}, *settings
        )

    def __enter__(self) -> "SharedModels":
        return self

    def __exit__(self, *_) -> None:
        self._broadcast.destroy()


def classifier_heads(tasks: Iterable[str]) -> list[str]:
    """Return the classifier head name for each task."""
    return [f"classifier.{task}" for task in tasks]


def read_encoder(
    spark: SparkSession,
    data_dir: str,
    heads: Iterable[str] = (),
    n_heads: int = DEFAULT_ATTENTION_HEADS,
) -> Checkpoint:
    """Read a checkpoint of any depth from ``encoder_weights`` and validate it for ``n_heads`` and task ``heads``."""
    weights_df = read_table(spark, data_dir, "encoder_weights").withColumn(
        "model", lit("encoder")
    )
    return Checkpoint(collect_weights(weights_df).get("encoder", {}), n_heads).validate(
        heads
    )


def read_generator(
    spark: SparkSession, data_dir: str, generator_dir: str | None, n_heads: int
) -> Checkpoint:
    """Read the trained token generator from a job's output folder, or the stored encoder if no folder is given."""
    if generator_dir is None:
        return read_encoder(spark, data_dir, ["mlm"], n_heads)
    return load_checkpoints(spark, f"{generator_dir}/checkpoints", ["generator"])[
        "generator"
    ].validate(["mlm"])


def read_pretrained(spark: SparkSession, pretrained_dir: str) -> Checkpoint:
    """Read the checkpoint of the latest completed epoch from a pre-training job's output folder."""
    folder = f"{pretrained_dir}/checkpoints"
    epochs = [
        name.removeprefix("model=")
        for name in storage.list_names(spark, folder)
        if name.startswith("model=")
    ]
    finished = [
        epoch
        for epoch in epochs
        if storage.read_json_record(spark, f"{folder}/model={epoch}/_config.json")
    ]
    (model,) = load_checkpoints(
        spark, folder, [max(finished, key=int, default="0")]
    ).values()
    return model


def collect_weights(weights_df: DataFrame) -> dict[str, dict[str, np.ndarray]]:
    """Check the size limits, then collect the weight rows to the driver as matrices grouped by ``model``."""
    _check_size(
        weights_df.sparkSession, weights_df.agg(F.sum(size("cells"))).first()[0] or 0
    )
    table = (
        weights_df.select("model", "matrix", "row_no", "cells")
        .toArrow()
        .sort_by("row_no")
    )
    models = {}
    for (model, name), matrix_rows in group_rows(table, ["model", "matrix"]):
        models.setdefault(model, {})[name] = to_matrix(matrix_rows["cells"])
    return {model: dict(sorted(weights.items())) for model, weights in models.items()}


def group_models_by_size(
    spark: SparkSession, names: Sequence, model: Checkpoint
) -> list[Sequence]:
    """Split variants of one model into batches small enough to broadcast and to collect with headroom."""
    batch_size = max(
        1, min(MODEL_CELLS.of(spark), _collectable_cells(spark) // 2) // model.n_params
    )
    return [
        names[start : start + batch_size] for start in range(0, len(names), batch_size)
    ]


def save_checkpoints(
    spark: SparkSession, models: Mapping[str, Checkpoint], folder: str
) -> None:
    """Append each model to ``folder`` as a ``model=<name>`` partition with its weight rows and ``_config.json``."""
    if existing := {f"model={name}" for name in models} & set(
        storage.list_names(spark, folder)
    ):
        raise FileExistsError(f"{folder} already holds {sorted(existing)}")
    tables = [
        pa.table(
            {
                "model": pa.repeat(name, len(matrix)),
                "matrix": pa.repeat(matrix_name, len(matrix)),
                "row_no": np.arange(len(matrix)),
                "cells": to_lists(matrix.astype(np.float32)),
            }
        )
        for name, model in models.items()
        for matrix_name, matrix in model.weights.items()
    ]
    weights_df = spark.createDataFrame(pa.concat_tables(tables).combine_chunks())
    weights_df.write.mode("append").partitionBy("model").parquet(folder)
    for name, model in models.items():
        storage.write_json_record(
            spark, f"{folder}/model={name}/_config.json", model.configuration
        )


def load_checkpoints(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, Checkpoint]:
    """Read and validate models written by :func:`save_checkpoints`."""
    configs = {
        name: storage.read_json_record(spark, f"{folder}/model={name}/_config.json")
        for name in names
    }
    if missing := [name for name, config in configs.items() if config is None]:
        raise FileNotFoundError(f"{folder} has no checkpoint for {missing}")
    weights_df = (
        spark.read.schema(_MODEL_SCHEMA)
        .parquet(folder)
        .where(col("model").isin(list(names)))
    )
    weights = collect_weights(weights_df)
    return {
        name: Checkpoint.configured(weights.get(name, {}), config, name)
        for name, config in configs.items()
    }


def save_and_reload(
    spark: SparkSession, models: Mapping[str, Checkpoint], folder: str
) -> dict[str, Checkpoint]:
    """Save and reload the models so that evaluation uses the same weights a downstream job would read."""
    save_checkpoints(spark, models, folder)
    return load_checkpoints(spark, folder, list(models))


def _check_size(spark: SparkSession, n_params: int) -> None:
    if n_params > MODEL_CELLS.of(spark):
        raise ValueError(
            f"{n_params} model parameters are more than {MODEL_CELLS.key} allows"
        )
    if n_params > _collectable_cells(spark):
        raise ValueError(
            f"{n_params} model parameters are more than spark.driver.maxResultSize allows"
        )


def _collectable_cells(spark: SparkSession) -> int:
    """Return how many parameters one job can collect to the driver. Spark treats a limit of 0 as unlimited."""
    max_bytes = spark.sparkContext._jsc.getConf().getSizeAsBytes(
        "spark.driver.maxResultSize", "1g"
    )
    return (max_bytes or 2**63) // _CELL_BYTES
