"""Fitted models on shared storage. Each save adds a version, so readers are never affected."""

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from threshmill.files import Folder


class ModelStore:
    """Versioned storage for a single classifier under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether at least one model version has been committed."""
        return bool(self._versions())

    def save(self, model: LogisticRegressionModel) -> None:
        """Save `model` as the latest version."""
        model_dir = f"model-{uuid.uuid4().hex}"
        model.write().session(self._spark).save(f"{self._root.path}/{model_dir}")
        self._root.create_text(f"_version-{len(self._versions()) + 1:010d}", model_dir)

    def load(self) -> LogisticRegressionModel:
        """Load the latest version."""
        if not self.exists():
            raise FileNotFoundError(f"No model has been saved at {self._root.path}.")
        model_dir = self._root.read_text(self._versions()[-1])
        return (
            LogisticRegressionModel.read()
            .session(self._spark)
            .load(f"{self._root.path}/{model_dir}")
        )

    def _versions(self) -> list[str]:
        return self._root.find("_version-*")
