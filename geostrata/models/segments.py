"""Predict a user's segment from location, activity time and device features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    get,
    hour,
    lit,
    lower,
    trim,
    when,
)

from geostrata.functions.plane import CITY_BBOX, BoundingBox
from geostrata.functions.temporal import is_weekend
from geostrata.models.evaluation import EvaluationResult, evaluate
from geostrata.models.habits import habit_shares
from geostrata.plans.mobility import OFFICE_HOURS
from geostrata.session import materialize_with_metrics

# Customer segment labels, as spelled in the user registry.
SEGMENTS = ("Premium", "Estándar", "Básico")


def build_user_features(events: DataFrame, box: BoundingBox = CITY_BBOX) -> DataFrame:
    """Return ``user_id`` and a ``features`` vector computed only from that user's events."""
    scaled_lat = (col("latitude") - box.min_lat) / box.height - 0.5
    scaled_lon = (col("longitude") - box.min_lon) / box.width - 0.5
    is_off_hours = is_weekend("event_ts") | ~hour("event_ts").between(*OFFICE_HOURS)

    def estimate_home(coordinate: Column) -> Column:
        return coalesce(avg(when(is_off_hours, coordinate)), avg(coordinate))

    features = [
        *habit_shares().values(),
        avg((lower(trim("device_type")) == "ios").cast("int")),
        avg(scaled_lat),
        avg(scaled_lon),
        estimate_home(scaled_lat),
        estimate_home(scaled_lon),
        estimate_home(scaled_lat) ** 2,
        estimate_home(scaled_lon) ** 2,
    ]
    vector = array_to_vector(
        array(*(coalesce(feature, lit(0.0)) for feature in features))
    )
    return events.groupBy("user_id").agg(vector.alias("features"))


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Add the segment ``predicted`` by a saved model to :func:`build_user_features` output."""
    scored = LogisticRegressionModel.load(model_path).transform(features)
    predicted = get(lit(list(SEGMENTS)), col("prediction").cast("int"))
    return scored.select(*features.columns, predicted.alias("predicted"))


def predict_segments(
    events: DataFrame, users: DataFrame, model_path: str, train_before: str
) -> EvaluationResult:
    """Train on users who signed up before ``train_before``, save the model and score all users.

    Later sign-ups are the test set. Users without a known segment are marked ``unlabelled``; the
    prediction allows them to be targeted by segment.
    """
    segment = col("segmento")
    labels = users.where(segment.isin(*SEGMENTS)).select(
        "user_id", segment, "fecha_alta"
    )
    split = (
        when(segment.isNull(), "unlabelled")
        .when(col("fecha_alta") < lit(train_before).cast("date"), "train")
        .otherwise("test")
    )
    is_train = col("split") == "train"
    is_test = col("split") == "test"
    examples, class_counts = materialize_with_metrics(
        build_user_features(events)
        .join(labels, "user_id", "left")
        .select("user_id", split.alias("split"), segment, "features"),
        **{name: count_if(is_train & (segment == name)) for name in SEGMENTS},
    )

    if any(class_counts.values()):
        label = array_position(lit(list(SEGMENTS)), segment) - 1
        estimator = LogisticRegression(
            family="multinomial", regParam=0.02, maxIter=30, tol=1e-4
        )
        model = estimator.fit(examples.where(is_train).withColumn("label", label))
        model.save(model_path)
        scored = score(examples, model_path)
    else:
        scored = examples.withColumn("predicted", lit(None).cast("string"))

    majority_class = max(SEGMENTS, key=class_counts.__getitem__)
    return evaluate(
        scored.drop("features"),
        "segment accuracy",
        model=when(is_test, segment == col("predicted")),
        baseline=when(is_test, segment == majority_class),
    )
