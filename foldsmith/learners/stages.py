"""Spark ML pipeline stages that wrap the learners and support standard tuning, saving and loading."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from foldsmith.functions.numbers import all_finite_sql
from foldsmith.learners import get_probability_learner
from foldsmith.learners.store import SavedModel
from foldsmith.runtime import scratch_scope
from foldsmith.sources.datasets import Dataset
from foldsmith.sources.files import Location


class _OutputColumns(HasPredictionCol, HasProbabilityCol):
    """Params for a model's output column names."""


class TableClassifier(
    Estimator,
    HasInputCols,
    HasLabelCol,
    _OutputColumns,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Trains a built-in learner on ``inputCols``, which defaults to all columns not assigned another role.

    Rows with a missing feature or label are dropped.
    """

    learner = Param(
        Params._dummy(), "learner", "logistic, rf, xgb or svm", TypeConverters.toString
    )
    settings = Param(
        Params._dummy(),
        "settings",
        "the learner's parameters, as a mapping or a search's text",
    )
    scaling = Param(
        Params._dummy(),
        "scaling",
        "train to standardise features, or none",
        TypeConverters.toString,
    )
    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "a unique integer, in place of the row order",
        TypeConverters.toString,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            learner="logistic",
            settings=None,
            scaling="train",
            keyCol=None,
            inputCols=None,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> TableClassifierModel:
        params = {param.name: value for param, value in self.extractParamMap().items()}
        learner = get_probability_learner(params["learner"])
        with scratch_scope():
            column_options = {
                "key_col": params["keyCol"],
                "features": params["inputCols"],
            }
            training_data = Dataset.from_frame(
                dataset, "the training data", None, params["labelCol"], **column_options
            )
            saved_model = SavedModel.train(
                training_data,
                learner,
                learner.settle(params["settings"]),
                params["scaling"],
            )
        return TableClassifierModel(
            saved_model,
            **{name: params[name] for name in ("predictionCol", "probabilityCol")},
        )


class TableClassifierModel(Model, _OutputColumns, MLReadable, MLWritable):
    """Appends the predicted class and a probability vector (in class order) to a batch or streaming DataFrame.

    Features are selected by their saved names. All rows are preserved; those with a missing feature get null outputs.
    ``load`` also accepts any saved model directory, and a saved stage is itself a valid saved model directory.
    """

    def __init__(self, saved_model: SavedModel, **params):
        super().__init__()
        self.saved = saved_model
        self._set(**params)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_names = self.saved.feature_names
        wrapped_df = dataset.selectExpr("*", "struct(*) AS _row", "0 AS _key")
        rows = Dataset.from_frame(
            wrapped_df,
            "the data",
            None,
            key_col="_key",
            features=feature_names,
            extras=["_row"],
        ).rows()
        filled_df = rows.selectExpr(
            "*", f"{all_finite_sql('features')} IS TRUE AS usable"
        ).selectExpr(
            "_row",
            "usable",
            f"IF(usable, features, array_repeat(0D, {len(feature_names)})) AS features",
        )
        return self.saved.learner.score(filled_df, [self.saved.model]).select(
            "_row.*",
            when(col("usable"), array_to_vector(col("probs"))).alias(
                self.getProbabilityCol()
            ),
            when(col("usable"), col("pred_class").cast("double")).alias(
                self.getPredictionCol()
            ),
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.saved.save(Location(self.sparkSession, path))


class _ModelReader(MLReader):
    def load(self, path: str) -> TableClassifierModel:
        model_dir = Location(self.sparkSession, path)
        stage = TableClassifierModel(SavedModel.load(model_dir))
        if (model_dir / "metadata").exists():
            metadata = DefaultParamsReader.loadMetadata(
                model_dir.path, self.sparkSession
            )
            DefaultParamsReader.getAndSetParams(
                stage._resetUid(metadata["uid"]), metadata
            )
        return stage
