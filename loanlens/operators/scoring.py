"""Default-probability model trained on the feature mart with Spark MLlib.

Applications are split by a hash of ``user_id`` (about 70% for training), so
every copy of an application falls on one side. Features are the mart's
numeric and boolean columns, with missing values set to 0 next to a
missing-value indicator, and amounts put on a signed log scale so extreme
incomes do not dominate. The model is a logistic regression, fitted with
MLlib's distributed optimizer, with the thirteen rule flags and the rule
score among its inputs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.features import HISTORY_FEATURES
from loanlens.operators.risk import RISK_FLAGS, with_risk

NUMERIC_FEATURES = (
    "age_years", "num_children", "num_family_members", "annual_income", "credit_amount",
    "loan_annuity", "goods_price", "annuity_to_credit_ratio", "credit_to_income_ratio",
    "annuity_to_income_ratio", "region_rating", "region_live_mismatch", "region_work_mismatch",
    "city_live_mismatch", "city_work_mismatch", "years_employed", "ext_source_1",
    "ext_source_2", "ext_source_3", "ext_source_avg",
    *[out for out, _ in HISTORY_FEATURES],
    "income_burden_ratio", "active_credit_ratio", "credit_card_risk_indicator",
)
BOOLEAN_FEATURES = ("owns_car", "owns_realty")
TRAINING_SHARE_PERCENT = 70


def in_training(user_id: Column) -> Column:
    """Deterministic ~70/30 split by application id."""
    return F.pmod(F.xxhash64(user_id), F.lit(100)) < TRAINING_SHARE_PERCENT


def _signed_log(x: Column) -> Column:
    return F.signum(x) * F.log1p(F.abs(x))


def model_inputs(features: DataFrame) -> DataFrame:
    """Feature rows with a clean numeric input column per feature and the split flag.

    The thirteen rule flags and the rule score, all derived from feature
    columns, are inputs too, so the model starts from the lending rules and
    learns how much each one, and every raw feature, is worth.
    """
    features = with_risk(features)
    cols = {}
    for name in (*RISK_FLAGS, "total_risk_score"):
        cols[f"f_{name}"] = F.col(name).cast("double")
    for name in NUMERIC_FEATURES:
        x = F.col(name).cast("double")
        bad = x.isNull() | F.isnan(x)
        cols[f"f_{name}"] = F.when(bad, F.lit(0.0)).otherwise(_signed_log(x))
        cols[f"m_{name}"] = bad.cast("double")
    for name in BOOLEAN_FEATURES:
        cols[f"f_{name}"] = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return features.where(F.col("user_id").isNotNull()).withColumns(
        {**cols, "in_training": in_training(F.col("user_id")),
         "label": F.col("target").cast("double")})


def input_columns(inputs: DataFrame) -> list[str]:
    return [c for c in inputs.columns if c.startswith(("f_", "m_"))]


def fit_default_model(features: DataFrame, reg_param: float = 1.0,
                      max_iter: int = 100) -> PipelineModel:
    """Fit the model on training-split rows with a known outcome.

    The default-risk signal in these features is weak and the ~140 inputs
    (rule flags, raw features, missing-value indicators) are strongly
    collinear, so a strong ridge penalty (``reg_param`` 1.0 on standardized
    inputs) keeps the fit from chasing noise in the training rows.
    """
    inputs = model_inputs(features)
    train = inputs.where(F.col("in_training") & F.col("target").isin(0, 1))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=input_columns(inputs), outputCol="features"),
        # Features are standardized inside the optimizer (the default).
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter),
    ])
    return pipeline.fit(train)


def score_applications(model: PipelineModel, features: DataFrame,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Every application row with a non-NULL id: its split and default probability.

    ``keep`` names feature columns (such as ``target``) to carry alongside.
    """
    scored = model.transform(model_inputs(features))
    return scored.select("user_id", "in_training",
                         vector_to_array("probability")[1].alias("default_probability"), *keep)


def calibration_by_decile(scored: DataFrame, held_out_only: bool = True,
                          accuracy: int = 10000) -> DataFrame:
    """Observed default rate per decile of the predicted default probability.

    ``scored`` holds one row per application row with ``default_probability``,
    ``in_training`` and ``target``. Decile cut points come from
    ``percentile_approx`` (a partial aggregate, so no task sees all rows);
    rows are then bucketed against the nine cut points and grouped. Only rows
    with a known outcome (target 0 or 1) count, by default only held-out ones.
    """
    rows = scored.where(F.col("target").isin(0, 1))
    if held_out_only:
        rows = rows.where(~F.col("in_training"))
    cuts = rows.agg(F.percentile_approx("default_probability",
                                        [i / 10 for i in range(1, 10)], accuracy)).first()[0]
    if cuts is None:
        return rows.sparkSession.createDataFrame(
            [], "decile int, applications bigint, avg_probability double, default_rate double")
    decile = (F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]),
                              lambda c: c < F.col("default_probability"))) + 1)
    return rows.groupBy(decile.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.avg("default_probability").alias("avg_probability"),
        F.avg(F.col("target").cast("double")).alias("default_rate"))
