"""Model pipelines, fitting, scoring, saving and loading.

Each model is one Spark ML ``PipelineModel`` that holds all of its fitted state: the
bid-floor mean (an ``Imputer``), category indexes (a ``StringIndexer``, logistic model only),
the vector assembler and the classifier. Scoring a saved model is therefore a pure
projection: no shuffle and no Python, and a row scores the same alone as in any batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressionist import config
from impressionist.functions import encoders as enc
from impressionist.operators import evaluation
from impressionist.operators.partitioning import placed_by_content, spread
from impressionist.operators.features import category_indexer
from impressionist.sources import storage


def bid_floor_imputer() -> Imputer:
    """Fills missing (NULL or NaN) bid floors with the mean of the rows it was fitted on."""
    return Imputer(inputCols=["bidFloor"], outputCols=["bidFloor"], strategy="mean")


# Training setting that changes speed, not the fitted trees: cached node ids spare
# re-sending the growing trees to every task on each pass. The histogram budget stays at
# its default (256 MB per task), since it is reserved in every concurrently running task.
FOREST_TRAINING = dict(cacheNodeIds=True)


def forest_pipeline(
    label_col: str = "label_code",
    params: dict | None = None,
    weight_col: str | None = None,
    extra_inputs: Sequence[str] = (),
) -> Pipeline:
    """Imputer, 34-input assembler and random forest, with the original hyperparameters.

    ``extra_inputs`` are further numeric columns, placed after the 34.
    """
    rf_params = dict(config.FOREST_PARAMS, **FOREST_TRAINING, **(params or {}))
    rf = RandomForestClassifier(labelCol=label_col, featuresCol="features", **rf_params)
    if weight_col:
        rf.setWeightCol(weight_col)
    return Pipeline(
        stages=[
            bid_floor_imputer(),
            VectorAssembler(inputCols=[*config.FOREST_INPUTS, *extra_inputs], outputCol="features"),
            rf,
        ]
    )


def logistic_pipeline(
    label_col: str = "label_code", params: dict | None = None, weight_col: str | None = None
) -> Pipeline:
    """Imputer, frequency indexer (unseen codes kept), 6-input assembler and logistic regression."""
    lr_params = dict(config.LOGISTIC_PARAMS, **(params or {}))
    lr = LogisticRegression(labelCol=label_col, featuresCol="features", **lr_params)
    if weight_col:
        lr.setWeightCol(weight_col)
    return Pipeline(
        stages=[
            bid_floor_imputer(),
            category_indexer(config.INDEXED_CATEGORIES, handle_invalid="keep"),
            VectorAssembler(inputCols=list(config.LOGISTIC_INPUTS), outputCol="features"),
            lr,
        ]
    )


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit with the encoded training rows spread over the cluster and persisted for the fit's passes.

    A forest draws samples from each partition, so its rows are placed by their content; other
    models only add up over all rows.
    """
    sampled = isinstance(pipeline.getStages()[-1], RandomForestClassifier)
    cached = (placed_by_content if sampled else spread)(train).persist()
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def score(model: PipelineModel, inputs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply a model; returns ``keep`` columns, click_probability and prediction."""
    scored = model.transform(inputs)
    return scored.select(
        *keep,
        vector_to_array("probability")[0].alias("click_probability"),
        F.col("prediction"),
    )


def with_thresholds(model: PipelineModel, thresholds: Sequence[float]) -> PipelineModel:
    """A copy of ``model`` whose classifier predicts argmax(probability / threshold)."""
    *head, clf = model.stages
    return PipelineModel(stages=[*head, clf.copy({clf.thresholds: list(thresholds)})])


def save(model: PipelineModel, path: str) -> None:
    """Save, replacing any earlier model at ``path``."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def try_load(path: str) -> PipelineModel | None:
    """Load a saved model, or None when there is none; an unreadable model is an error."""
    if not storage.exists(SparkSession.active(), f"{path}/metadata"):
        return None
    return PipelineModel.load(path)


def holdout_report(scored: DataFrame, percent: bool = True) -> DataFrame:
    """n00..n11 and accuracy, recall and precision over scored hold-out rows (label_code, prediction)."""
    counts = evaluation.confusion_counts(scored, "label_code", "prediction")
    return evaluation.metrics_from_counts(counts, percent=percent)


def report_label(prediction: str = "prediction"):
    """The reported flag: true exactly when the predicted class is the click class."""
    return enc.predicted_click(prediction)
