"""The published model: one that scoring jobs read, replaced as a whole or not at all."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.operators.model import NaiveBayesModel, load_model

_LOG = "number bigint, folder string"


class ModelRegistry:
    """A folder of published models.

    A new model is written to a folder of its own first.  One appended row in
    the log then makes it the published one, so readers see either the old
    model or the new one with its own feature schema.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _latest(self) -> tuple[int, str | None]:
        try:
            row = self.spark.read.schema(_LOG).parquet(f"{self.path}/log").agg(F.max(F.struct("number", "folder"))).first()[0]
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        return (row["number"], row["folder"]) if row else (0, None)

    def publish(self, model: NaiveBayesModel) -> None:
        """Makes ``model`` the published one."""
        folder = f"{self.path}/{uuid.uuid4().hex}"
        model.save(f"{folder}/model")
        model.feature_schema().write.parquet(f"{folder}/feature_schema")
        entry = self.spark.createDataFrame([(self._latest()[0] + 1, folder)], _LOG)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _folder(self) -> str:
        folder = self._latest()[1]
        if folder is None:
            raise FileNotFoundError(f"no published model in {self.path}")
        return folder

    def model(self) -> NaiveBayesModel:
        """The published model; ``FileNotFoundError`` when there is none."""
        return load_model(self.spark, f"{self._folder()}/model")

    def feature_schema(self) -> DataFrame:
        """The values a request to the published model may use: ``feature, values``."""
        return self.spark.read.parquet(f"{self._folder()}/feature_schema")
