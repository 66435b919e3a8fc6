"""Model jobs: scaler state, feature matrix, hold-out split, least squares,
random forest and boosted trees, their comparison and feature importances.

Fitted models are kept for the session (keyed by input) so the comparison,
the importances and the forecasts do not refit the same model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.operators import describe, features, models
from wellcast.plans.panel_jobs import once_per_input, prepared_panel
from wellcast.storage import write_table


def bounds(spark: SparkSession, tables_dir: str) -> dict:
    """The fitted scaler: (min, max) of each feature over all panel rows."""
    return once_per_input(spark, tables_dir, "bounds",
                          lambda: features.collect_bounds(features.feature_bounds(prepared_panel(spark, tables_dir))))


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    matrix = features.feature_matrix(prepared_panel(spark, tables_dir), bounds(spark, tables_dir))
    return features.model_rows(matrix)


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows with ``is_test``, written once so every model sees the same split."""
    return once_per_input(spark, tables_dir, "split",
                          lambda: write_table(features.holdout_split(model_rows(spark, tables_dir)), "holdout_split"))


def linear_model(spark: SparkSession, tables_dir: str):
    return once_per_input(spark, tables_dir, "linear", lambda: models.fit_linear(model_rows(spark, tables_dir)))


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row with a label, as the forecast's trees are trained on."""
    return features.labelled_rows(features.feature_matrix(prepared_panel(spark, tables_dir), bounds(spark, tables_dir)))


def boosting_model(spark: SparkSession, tables_dir: str):
    """Boosted trees on all labelled rows (150 stages, the forecast model)."""
    return once_per_input(spark, tables_dir, "boosting",
                          lambda: models.fit_gradient_boosting(labelled_rows(spark, tables_dir), stages=150))


def step_predictor(model, scaler: dict):
    """The prediction of one forecast step by a tree model, from the step's raw inputs."""
    def predict(state: DataFrame, inputs: dict[str, Column]) -> DataFrame:
        scaled = features.scaled_features(scaler, inputs)
        known = features.mark_missing(state.select("*", *[v.alias(k) for k, v in scaled.items()]))
        return models.score(model, known).drop(*features.FEATURE_COLUMNS)

    return predict


# --- jobs -----------------------------------------------------------------

def feature_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_bounds(prepared_panel(spark, tables_dir))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_matrix(prepared_panel(spark, tables_dir), bounds(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir).select("station", "date", "is_test")


def linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of surface on the six scaled features."""
    terms = models.linear_terms(linear_model(spark, tables_dir))
    return spark.createDataFrame(terms, "term string, coefficient double")


def linear_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted value and residual of every model row under the least-squares model."""
    terms = models.linear_terms(linear_model(spark, tables_dir))
    rows = model_rows(spark, tables_dir)
    pred = models.linear_expression(terms, {c: F.col(c) for c in features.FEATURE_COLUMNS})
    return rows.select("station", "date", "label", pred.alias("prediction"),
                       (F.col("label") - pred).alias("residual"))


def random_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a 100-tree forest on the training rows and score the test rows."""
    split = split_rows(spark, tables_dir)
    model = models.fit_random_forest(split.where(~F.col("is_test")))
    return models.score(model, split.where(F.col("is_test"))).select("station", "date", "label", "prediction")


def boosting_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forecast's boosted trees on all labelled rows and score every one."""
    model = boosting_model(spark, tables_dir)
    return models.score(model, labelled_rows(spark, tables_dir)).select("station", "date", "label", "prediction")


def award_medals(scores: DataFrame, order: list[str], mode: str = "running") -> DataFrame:
    """Medals by R².

    ``running`` (evaluation order matters): gold when a model's R² is at
    least every earlier model's, otherwise bronze for the second model and
    silver for later ones.  ``rank``: gold, silver, bronze by R² descending.
    """
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    ranked = scores.withColumn("_pos", pos)
    if mode == "rank":
        place = F.rank().over(Window.orderBy(F.col("r2").desc()))
        medal = F.element_at(F.array(F.lit("gold"), F.lit("silver"), F.lit("bronze")), place.cast("int"))
        return ranked.withColumn("medal", medal).drop("_pos")
    best_before = F.max("r2").over(Window.orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1))
    medal = (F.when(best_before.isNull() | (F.col("r2") >= best_before), F.lit("gold"))
             .when(F.col("_pos") == 2, F.lit("bronze")).otherwise(F.lit("silver")))
    return ranked.withColumn("medal", medal).drop("_pos")


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear, random-forest and boosted-tree models on one hold-out split, with medals."""
    split = split_rows(spark, tables_dir)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    fitted = [("linear", models.fit_linear(train)),
              ("random_forest", models.fit_random_forest(train)),
              ("gradient_boosting", models.fit_gradient_boosting(train, stages=100))]
    scored = None
    for name, model in fitted:
        part = models.score(model, test).select(F.lit(name).alias("model"), "label", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    scores = describe.regression_scores(scored, "label", "prediction", ["model"]).drop("n")
    table = award_medals(scores, [m for m, _ in fitted]).select("model", "rmse", "r2", "medal")
    return write_table(table, "model_scores")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each feature in 100-stage boosted trees on all model rows."""
    model = models.fit_gradient_boosting(model_rows(spark, tables_dir), stages=100)
    return spark.createDataFrame(models.importances(model), "feature string, importance double")
