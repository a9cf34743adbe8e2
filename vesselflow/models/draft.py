"""Estimate draft, the feed's most frequently missing column, from a vessel's other attributes."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.functions import rules
from vesselflow.functions.numbers import finite_positive_or_null
from vesselflow.session import materialize

# A vessel is held out from training if the digit sum of its MMSI is a multiple of this.
HOLD_OUT_MODULUS = 5

# Enough regularization to avoid overfitting on rare vessel types and vessels with a missing dimension.
RIDGE_PENALTY = 0.01


def vessel_sizes(messages: DataFrame) -> DataFrame:
    """Return one row per vessel with its maximum reported dimensions and a holdout flag.

    When several vessels share an MMSI, the maximum draft corresponds to the maximum length and width.
    """
    digit_sum = sum(
        F.substring("mmsi", position, 1).cast("int") for position in range(1, 10)
    )
    return (
        messages.filter(rules.is_valid_mmsi())
        .groupBy("mmsi")
        .agg(
            F.max(finite_positive_or_null("draft_m")).alias("reported_draft"),
            F.log(F.max(finite_positive_or_null("length_m"))).alias("log_length"),
            F.log(F.max(finite_positive_or_null("width_m"))).alias("log_width"),
            F.max(
                F.when(F.col("vessel_type").between(1, 99), F.col("vessel_type"))
            ).alias("type_code"),
            F.bool_or(F.col("transceiver_class") == "B").alias("is_class_b"),
        )
        .withColumn("held_out", digit_sum % HOLD_OUT_MODULUS == 0)
    )


def predict_drafts(messages: DataFrame) -> DataFrame:
    """Predict every vessel's draft using ridge regression on its log-transformed dimensions."""
    vessels = materialize(vessel_sizes(messages))
    output_columns = ["mmsi", "reported_draft", "held_out"]
    is_training = F.col("reported_draft").isNotNull() & ~F.col("held_out")
    min_draft, max_draft, *feature_means = (
        vessels.filter(is_training)
        .agg(
            F.min("reported_draft"),
            F.max("reported_draft"),
            F.avg("log_length"),
            F.avg("log_width"),
        )
        .first()
    )
    if min_draft == max_draft:
        return vessels.select(
            *output_columns, F.lit(min_draft).cast("double").alias("predicted_draft")
        )
    examples = vessels.withColumns(
        {"features": _build_features(*feature_means), "label": F.log("reported_draft")}
    )
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(
        examples.filter(is_training)
    )
    # Round to centimetres to remove floating-point noise that depends on the order of partial sums.
    draft = F.round(F.exp("prediction"), 2)
    clamped = F.least(F.greatest(draft, F.lit(min_draft)), F.lit(max_draft))
    return model.transform(examples).select(
        *output_columns, clamped.alias("predicted_draft")
    )


def _build_features(
    mean_log_length: float | None, mean_log_width: float | None
) -> Column:
    """Build features: centred log dimensions, each again if the other is null, and class and type-group indicators."""
    length = F.col("log_length") - (mean_log_length or 0)
    width = F.col("log_width") - (mean_log_width or 0)
    features = [
        length,
        width,
        F.when(width.isNull(), length),
        F.when(length.isNull(), width),
        F.col("is_class_b"),
        *(F.floor(F.col("type_code") / 10) == type_group for type_group in range(10)),
    ]
    return array_to_vector(
        F.array(
            *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
        )
    )
