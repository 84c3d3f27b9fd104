"""Weighted tree ensembles on the 29 features with Spark ML, and their persistence.

Every fit is a Spark ML ``Pipeline``: the features are assembled into a vector and the
trees are fitted with per-row class weights (``weightCol``) computed on the training rows
only. Scores are the predicted probability of class 1 from the ``probability`` vector.
The logistic model lives in :mod:`rareclass.operators.logistic`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import FEATURES, LABEL
from rareclass.operators.sampling import with_class_weights

def _assembler(features):
    return VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")


def forest_estimator(features=FEATURES, weight_col: str | None = "weight", trees: int = 50,
                    depth: int = 8, seed: int = 42) -> Pipeline:
    rf = RandomForestClassifier(featuresCol="_features", labelCol=LABEL, numTrees=trees,
                                maxDepth=depth, seed=seed, probabilityCol="_prob",
                                rawPredictionCol="_raw", predictionCol="_pred",
                                featureSubsetStrategy="sqrt", subsamplingRate=1.0)
    if weight_col:
        rf.setWeightCol(weight_col)
    return Pipeline(stages=[_assembler(features), rf])


def boosted_estimator(features=FEATURES, weight_col: str | None = "weight", rounds: int = 25,
                     depth: int = 4, step: float = 0.2, seed: int = 42) -> Pipeline:
    gbt = GBTClassifier(featuresCol="_features", labelCol=LABEL, maxIter=rounds,
                        maxDepth=depth, stepSize=step, seed=seed, predictionCol="_pred")
    gbt.setProbabilityCol("_prob").setRawPredictionCol("_raw")
    if weight_col:
        gbt.setWeightCol(weight_col)
    return Pipeline(stages=[_assembler(features), gbt])


def prepare_weights(train: DataFrame, weighted: bool = True) -> DataFrame:
    """Class weights computed on ``train`` itself, or unit weights."""
    if weighted:
        return with_class_weights(train, LABEL, "weight")
    return train.withColumn("weight", F.lit(1.0))


def fit(estimator: Pipeline, train: DataFrame) -> PipelineModel:
    return estimator.fit(train)


def score(model: PipelineModel, df: DataFrame, keep=("id", LABEL)) -> DataFrame:
    """``(keep..., score)`` with the probability of class 1."""
    out = model.transform(df)
    return out.select(*keep, vector_to_array("_prob")[1].alias("score"))


def save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load(path: str, session=None) -> PipelineModel:
    """Load a saved Spark ML model, optionally through another session's reader."""
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)


def importances(model: PipelineModel, features=FEATURES) -> list:
    """``[(feature, importance)]`` of a tree ensemble, normalised to sum to 1."""
    vec = model.stages[-1].featureImportances.toArray()
    total = float(vec.sum())
    return [(f, float(vec[i]) / total if total > 0 else 0.0) for i, f in enumerate(features)]
