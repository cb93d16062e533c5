"""Two learned views of the entries, trained and applied with Spark ML.

* :func:`medal_likelihood` - how likely an entry is to win a medal, learned
  from sport, committee, gender, height and weight of the published entries
  and applied to the later editions.
* :func:`impute_gender` - fills missing athlete genders from height, weight
  and the events the athlete entered (event names usually state the sex of
  the competition), with the model's confidence in each filled value.

Both are ordinary Spark ML pipelines: categorical indexers with one-hot
encoding, mean imputation of measurements, and a logistic regression fitted
by distributed gradient descent. Indexers learn one label list per category
(sports, committee codes), which stays small however many entries there are.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.relational import broadcast_if_bounded, in_even_parts
from podium.session import work_dir
from podium.sources.sinks import stage

COLOURS = ("G", "S", "B")

#: Probabilities are published to 6 decimals, so that reruns, whose distributed
#: sums may add in another order, give identical output.
PROBABILITY_DECIMALS = 6


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec",
                                    handleInvalid="keep"))
    return stages


def _measures(cols: list[str]) -> list:
    return [Imputer(inputCols=cols, outputCols=[f"{c}_filled" for c in cols], strategy="mean")]


@dataclass
class FittedModel:
    """A fitted pipeline with its held-out area under the ROC curve."""

    model: PipelineModel
    held_out_auc: float | None


def fit_in_parts(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a pipeline whose last stage, the regression, keeps the rows in memory in even parts."""
    *preparing, regression = pipeline.getStages()
    prepared = Pipeline(stages=preparing).fit(train)
    inputs = prepared.transform(in_even_parts(train, train.count()))
    return PipelineModel([*prepared.stages, regression.fit(inputs)])


def scoring_model(model: PipelineModel, rows: DataFrame) -> PipelineModel:
    """The fitted pipeline as saved and loaded again, to score ``rows``.

    A freshly fitted regression carries a summary of its training that refers to
    the session, which Spark cannot send to executors. The loaded one has none.
    """
    path = work_dir(rows.sparkSession, "models", uuid.uuid4().hex)
    model.write().save(path)
    return PipelineModel.load(path)


# Medal likelihood ----------------------------------------------------------

MEDAL_CATEGORIES = ["sport", "noc", "gender"]
MEDAL_MEASURES = ["height", "weight"]


def medal_features(entries: DataFrame) -> DataFrame:
    """Entries plus model inputs: prefixed category labels and measurements as doubles.

    Category values are prefixed (``noc=DEU``) because a recoded committee code
    may be the empty string, which cannot name a feature.
    """
    return entries.withColumns({
        **{f"{c}_cat": F.concat(F.lit(f"{c}="), F.col(c)) for c in MEDAL_CATEGORIES},
        **{f"{c}_num": F.col(c).cast("double") for c in MEDAL_MEASURES},
    })


def medal_training_rows(entries: DataFrame) -> DataFrame:
    """Model inputs with the label ``won`` (1.0 for a G, S or B medal, any case)."""
    return medal_features(entries).select(
        *[f"{c}_cat" for c in MEDAL_CATEGORIES], *[f"{c}_num" for c in MEDAL_MEASURES],
        F.coalesce(F.upper(F.col("medal")).isin(*COLOURS), F.lit(False))
        .cast("double").alias("won"))


def medal_pipeline(reg: float = 0.01) -> Pipeline:
    features = ([f"{c}_cat_vec" for c in MEDAL_CATEGORIES]
                + [f"{c}_num_filled" for c in MEDAL_MEASURES])
    return Pipeline(stages=[
        *_categorical([f"{c}_cat" for c in MEDAL_CATEGORIES]),
        *_measures([f"{c}_num" for c in MEDAL_MEASURES]),
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="won", regParam=reg, maxIter=200),
    ])


def fit_medal_model(entries: DataFrame, held_out: float = 0.2, seed: int = 11,
                    staging: str | None = None) -> FittedModel:
    """Fit on a random split of the entries and measure ROC AUC on the rest.

    With ``staging``, the narrow training rows are written there once, so the
    pipeline's several passes read them instead of recomputing the entries.
    """
    rows = medal_training_rows(entries)
    if staging:
        rows = stage(rows, staging)
    train, test = rows.randomSplit([1.0 - held_out, held_out], seed) if held_out > 0 else (rows, None)
    model = fit_in_parts(medal_pipeline(), train)
    auc = None
    if test is not None:
        evaluator = BinaryClassificationEvaluator(labelCol="won", rawPredictionCol="rawPrediction")
        auc = evaluator.evaluate(model.transform(test))
    return FittedModel(model, auc)


def medal_likelihood(model: PipelineModel, entries: DataFrame) -> DataFrame:
    """Entries with ``medal_probability``, the model's probability of a medal."""
    scored = scoring_model(model, entries).transform(medal_features(entries))
    return scored.select(
        *entries.columns,
        F.round(vector_to_array("probability")[1], PROBABILITY_DECIMALS).alias("medal_probability"))


def medal_likelihood_of_late_editions(published: DataFrame, late: DataFrame,
                                      seed: int = 11, staging: str | None = None) -> DataFrame:
    """Train on the published entries, score the later editions (new entries)."""
    fitted = fit_medal_model(published, held_out=0.0, seed=seed, staging=staging)
    return medal_likelihood(fitted.model, late).select(
        "name", "year", "sport", "event", "noc", "gender", "height", "weight", "medal",
        "medal_probability")


# Gender imputation ---------------------------------------------------------

def athlete_features(athletes: DataFrame, results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Per athlete id: height, weight and the share of entries in women's or men's events."""
    events = competitions.select(
        "event_id",
        F.coalesce(F.lower("event").contains("women"), F.lit(False)).alias("womens"),
        F.coalesce(F.lower("event").contains("men's") & ~F.lower("event").contains("women"),
                   F.lit(False)).alias("mens"))
    entered = (results.select(F.col("athlete_id").alias("id"), "event_id")
               .join(broadcast_if_bounded(events), "event_id")
               .groupBy("id")
               .agg(F.count(F.lit(1)).cast("double").alias("entries"),
                    F.avg(F.col("womens").cast("double")).alias("womens_share"),
                    F.avg(F.col("mens").cast("double")).alias("mens_share")))
    people = (athletes.groupBy("id")
              .agg(F.min("name").alias("name"), F.max("gender").alias("gender"),
                   F.avg("height").alias("height"), F.avg("weight").alias("weight")))
    return people.join(entered, "id", "left").fillna(0.0, subset=["entries", "womens_share",
                                                                  "mens_share"])


def gender_pipeline(reg: float = 0.01) -> Pipeline:
    measures = ["height", "weight"]
    features = [f"{c}_filled" for c in measures] + ["entries", "womens_share", "mens_share"]
    return Pipeline(stages=[
        *_measures(measures),
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="female", regParam=reg, maxIter=200),
    ])


def fit_gender_model(features: DataFrame, held_out: float = 0.2, seed: int = 11) -> FittedModel:
    """Fit on athletes whose gender is known; ROC AUC on a held-out share of them."""
    known = (features.where(F.col("gender").isin("M", "F"))
             .withColumn("female", (F.col("gender") == "F").cast("double")))
    train, test = (known.randomSplit([1.0 - held_out, held_out], seed) if held_out > 0
                   else (known, None))
    model = fit_in_parts(gender_pipeline(), train)
    auc = None
    if test is not None:
        evaluator = BinaryClassificationEvaluator(labelCol="female", rawPredictionCol="rawPrediction")
        auc = evaluator.evaluate(model.transform(test))
    return FittedModel(model, auc)


def impute_gender(athletes: DataFrame, results: DataFrame, competitions: DataFrame,
                  seed: int = 11, staging: str | None = None) -> DataFrame:
    """(id, name, gender, confidence) for every athlete whose gender is missing."""
    features = athlete_features(athletes, results, competitions)
    if staging:
        features = stage(features, staging)
    fitted = fit_gender_model(features, held_out=0.0, seed=seed)
    missing = features.where(~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False)))
    scored = scoring_model(fitted.model, missing).transform(missing)
    p_female = vector_to_array("probability")[1]
    return scored.select(
        "id", "name",
        F.when(p_female >= 0.5, F.lit("F")).otherwise(F.lit("M")).alias("gender"),
        F.round(F.greatest(p_female, 1 - p_female), PROBABILITY_DECIMALS).alias("confidence"))
