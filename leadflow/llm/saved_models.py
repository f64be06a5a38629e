"""Save and load trained models, so one job can train a model and later jobs can score with it.

A model is stored as a directory on any file system Spark can access. Its parameters are serialized
as one line of JSON, alongside the native files of any MLlib components. Nothing is pickled, and a
loaded model produces exactly the same scores as the original. Saving never overwrites: an existing
path raises an error.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import SparkSession

from leadflow.llm.forest import Forest, Node
from leadflow.llm.language import Encoder, LanguageModel
from leadflow.llm.secret_scan import SecretFilter
from leadflow.llm.toxicity import ToxicityModel
from leadflow.storage.files import HadoopFileSystem, join_path

Model = LanguageModel | SecretFilter | ToxicityModel

_FIELDS = "fields"
_MLLIB_PARTS = {"trees": GBTClassificationModel, "calibration": IsotonicRegressionModel}


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Save a model to a new directory. Fields are written last, so a partial save cannot be loaded."""
    if HadoopFileSystem(spark).matching(model_dir):
        raise FileExistsError(model_dir)
    match model:
        case LanguageModel():
            fields = {
                **asdict(model),
                "kind": "language",
                "prototypes": model.prototypes.tolist(),
            }
        case SecretFilter():
            fields = {**asdict(model), "kind": "secrets"}
        case ToxicityModel(base_rate, lexicon):
            component_names = [
                name for name in _MLLIB_PARTS if getattr(model, name) is not None
            ]
            for name in component_names:
                getattr(model, name).save(join_path(model_dir, name))
            fields = {
                "kind": "toxicity",
                "rate": base_rate,
                "lexicon": lexicon,
                "parts": component_names,
            }
        case _:
            raise TypeError(f"a {type(model).__name__} is not a corpus model")
    json_df = spark.createDataFrame([(json.dumps(fields),)], "value string")
    json_df.coalesce(1).write.text(join_path(model_dir, _FIELDS))


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load the model that `save_model` wrote to `model_dir`."""
    match json.loads(spark.read.text(join_path(model_dir, _FIELDS)).first().value):
        case {
            "kind": "language",
            "encoder": encoder_config,
            "languages": languages,
            "prototypes": prototypes,
        }:
            encoder = Encoder(**encoder_config)
            return LanguageModel(
                encoder,
                tuple(languages),
                np.reshape(prototypes, (-1, encoder.dimensions)),
            )
        case {"kind": "secrets", "forest": None, "dictionary": words}:
            return SecretFilter(None, tuple(words))
        case {
            "kind": "secrets",
            "forest": {"trees": trees, "depth": depth},
            "dictionary": words,
        }:
            nodes = tuple(tuple(Node(*node) for node in tree) for tree in trees)
            return SecretFilter(Forest(nodes, depth), tuple(words))
        case {
            "kind": "toxicity",
            "rate": base_rate,
            "lexicon": lexicon,
            "parts": component_names,
        }:
            components = {
                name: _MLLIB_PARTS[name].load(join_path(model_dir, name))
                for name in component_names
            }
            return ToxicityModel(base_rate, lexicon, **components)
    raise ValueError(f"{model_dir} holds no corpus model")
