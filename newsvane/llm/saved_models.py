"""Save and load fitted models, so that one run can train a model and later runs can apply it.

A model folder holds Parquet tables with a JSON manifest and the model's arrays. Nothing is pickled,
so loading executes no code from the folder. Spark handles all I/O, so any file system works, and
tables that grow with the corpus, such as a language model's counts, stay distributed.
"""

import io
import json
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from newsvane.llm.language_id import Coverage, LanguageIdentifier, OneVersusOne
from newsvane.llm.language_model import Head, LanguageModel
from newsvane.llm.log_bilinear import LogBilinear
from newsvane.llm.pii import PiiModel
from newsvane.llm.quality import QualityModel

# Bump this when features change: weights are only valid for the features they were fitted on.
FORMAT_VERSION = 2

Model = LanguageIdentifier | LanguageModel | PiiModel | QualityModel

_CLASSES = {
    cls.__name__: cls
    for cls in (*Model.__args__, Coverage, Head, LogBilinear, OneVersusOne)
}
_OUTLINE = "outline"


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Write ``model`` to ``folder``. An existing model is never overwritten."""
    parts = {}

    def serialize(value: object, name: str) -> list:
        match value:
            case int() | float():
                return ["number", value]
            case list():
                return [
                    "list",
                    [
                        serialize(item, f"{name}-{index}")
                        for index, item in enumerate(value)
                    ],
                ]
            case dict():
                return ["dict", list(value), serialize(list(value.values()), name)]
            case DataFrame():
                value.write.parquet(f"{folder}/{name}")
                return ["table", name]
            case pa.BinaryArray():
                return ["words", [word.decode("latin-1") for word in value.to_pylist()]]
            case np.ndarray() if value.dtype == object:
                return ["labels", value.tolist()]
            case np.ndarray():
                np.save(buffer := io.BytesIO(), value, allow_pickle=False)
                parts[name] = buffer.getvalue()
                return ["array", name]
            case LogBilinear():
                init_args = [
                    value.prior,
                    *value.context_vectors.shape,
                    value.parameters,
                ]
            case _:
                init_args = [getattr(value, field.name) for field in fields(value)]
        return ["object", type(value).__name__, serialize(init_args, name)]

    parts[_OUTLINE] = json.dumps(
        {"version": FORMAT_VERSION, "model": serialize(model, "model")}
    ).encode()
    # Write this table last so that a partially written model cannot be loaded.
    table = pa.table({"name": list(parts), "content": list(parts.values())})
    spark.createDataFrame(table).write.parquet(f"{folder}/parts")


def load_model(spark: SparkSession, folder: str) -> Model:
    """The model that :func:`save_model` wrote; ``ValueError`` if it is of another format version."""
    parts = dict(
        spark.read.schema("name string, content binary")
        .parquet(f"{folder}/parts")
        .collect()
    )
    manifest = json.loads(parts.get(_OUTLINE, "{}"))
    if manifest.get("version") != FORMAT_VERSION:
        raise ValueError(f"{folder} holds no model of format version {FORMAT_VERSION}.")

    def deserialize(node: list) -> object:
        match node:
            case ["number", value]:
                return value
            case ["list", items]:
                return [deserialize(item) for item in items]
            case ["dict", keys, values]:
                return dict(zip(keys, deserialize(values)))
            case ["table", name]:
                return spark.read.parquet(f"{folder}/{name}")
            case ["words", words]:
                return pa.array([word.encode("latin-1") for word in words], pa.binary())
            case ["labels", labels]:
                return np.array(labels, object)
            case ["array", name]:
                return np.load(io.BytesIO(parts[name]), allow_pickle=False)
            case ["object", name, init_args] if name in _CLASSES:
                return _CLASSES[name](*deserialize(init_args))
        raise ValueError(f"The model in {folder} has an unknown part.")

    return deserialize(manifest["model"])
