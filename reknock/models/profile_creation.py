"""Prediction of whether a newly queued identifier will get a profile."""

from datetime import UTC, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.text import is_blank, lower_ascii
from reknock.functions.times import (
    timestamp_literal,
    local_date,
    month_start,
    parse_day,
    add_hours,
)
from reknock.operators.resolve import get_profile_times
from reknock.sources.scratch import materialize
from reknock.sources.workspace import Workspace

# Columns known at enqueue time. A request's status, counter and update time would leak the label.
_QUEUE_TIME_COLUMNS = (
    "iden_type",
    "iden_subtype",
    "event_name",
    "force_create",
    "first_name",
    "last_name",
    "birth_date",
)

# Feature hashing keeps the model size fixed regardless of how many distinct types the queue holds.
_N_FEATURES = 2**12

# Strength of the Gaussian prior (L2 penalty) on each coefficient. It regularizes rare features.
_PRIOR_STRENGTH = 2.0


def predict_profile_creation(
    spark: SparkSession,
    data_dir: str,
    months_back: int = 4,
    within_days: int = 60,
    **settings,
) -> DataFrame:
    """Score newly queued identifiers by their probability of getting a profile ``within_days``.

    Trains a logistic regression on identifiers first queued before the UTC month ``months_back``
    months ago. The model is saved, then reloaded to score later identifiers whose outcome is known
    as of the workspace clock's UTC date. Evaluation metrics for this holdout set are saved under
    ``reports/profile_creation``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    today = workspace.clock.astimezone(UTC).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    is_outcome_known = F.col("created_at") < timestamp_literal(
        today - timedelta(days=within_days)
    )
    requests = workspace.read("requests").filter(is_outcome_known)
    examples = materialize(
        label_first_requests(requests, workspace.read("profile_index"), within_days)
    )
    is_train = F.col("created_at") < timestamp_literal(
        month_start(workspace.clock, months_back)
    )

    model_folder = workspace.folder(f"models/profile_creation/{workspace.run_id}")
    if not model_folder.exists():
        model = fit_creation_model(examples.filter(is_train))
        with model_folder.parent.staging() as staging:
            model.save(staging.path)
            staging.move_to(model_folder)

    scores = score(
        examples.filter(~is_train), LogisticRegressionModel.load(model_folder.path)
    )
    metric_exprs = {"mean_score": F.avg("score"), "share_with_profile": F.avg(_label())}
    output = workspace.output("profile_creation_scores").write(
        scores, figures=metric_exprs
    )
    metrics = {name: output.summary[name] for name in ("n_rows", *metric_exprs)}
    workspace.report(
        "profile_creation", **metrics, area_under_roc=area_under_roc(output.read())
    )
    return output.read()


def label_first_requests(
    requests: DataFrame, profile_index: DataFrame, within_days: int
) -> DataFrame:
    """Return ``created_at``, ``traits`` and ``got_profile`` for each identifier's first request."""
    is_within_window = F.col("profile_at") <= add_hours(
        F.col("created_at"), 24 * within_days
    )
    return (
        requests.filter(F.col("iden_no").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("iden_no")
        .agg(F.min(F.struct("created_at", *_QUEUE_TIME_COLUMNS)).alias("first"))
        .select("iden_no", "first.*")
        .join(get_profile_times(profile_index), "iden_no", "left")
        .select(
            "iden_no",
            "created_at",
            _feature_tokens().alias("traits"),
            is_within_window.eqNullSafe(True).alias("got_profile"),
        )
    )


def fit_creation_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model, aggregating identical examples into weighted rows to keep iterations cheap."""
    weighted_examples = examples.groupBy("traits", _label().alias("label")).agg(
        F.count("*").alias("n")
    )
    # Laplace smoothing: one pseudo-count per class keeps scores conservative when data is scarce.
    pseudo_counts = examples.sparkSession.range(2, numPartitions=1).select(
        F.array(), "id", F.lit(1)
    )
    weighted_examples = materialize(weighted_examples.union(pseudo_counts))
    n_examples = weighted_examples.agg(F.sum("n")).first()[0]
    estimator = LogisticRegression(
        weightCol="n",
        family="binomial",
        regParam=_PRIOR_STRENGTH / n_examples,
        standardization=False,
        maxIter=25,
    )
    return estimator.fit(_with_features(weighted_examples))


def score(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return ``iden_no``, ``got_profile`` and ``score``, the predicted probability of a profile."""
    probability = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(_with_features(examples)).select(
        "iden_no", "got_profile", probability
    )


def area_under_roc(scores: DataFrame) -> float:
    """Return the ROC AUC of ``score`` against the ``got_profile`` label."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return evaluator.evaluate(scores.withColumn("label", _label()))


def _feature_tokens() -> Column:
    """Encode a request as an array of categorical feature tokens.

    Name and birth date features are crossed with ``force_create``, as they matter only when the
    request's message includes them.
    """
    identifier = F.col("iden_no")
    force_create = F.col("force_create")
    iden_type = lower_ascii(F.col("iden_type"))
    has_names = (
        ~is_blank(F.col("first_name")) & ~is_blank(F.col("last_name"))
    ).eqNullSafe(True)
    has_valid_birth_date = parse_day(F.col("birth_date")) <= local_date(
        F.col("created_at"), 0
    )
    features = {
        "type": [iden_type],
        "subtype": [iden_type, lower_ascii(F.col("iden_subtype"))],
        "event": [lower_ascii(F.col("event_name"))],
        "forced": [force_create],
        "names": [force_create, has_names],
        "birth_date": [force_create, has_valid_birth_date.eqNullSafe(True)],
        "clean_identifier": [identifier.rlike(r"\A[A-Za-z0-9+@._]+\z")],
        "lower_case": [identifier.contains("@"), identifier.rlike("[a-z]")],
        "length": [iden_type, F.when(~identifier.contains("@"), F.length(identifier))],
    }
    return F.array(
        *[
            F.concat_ws("|", F.lit(name), *[part.cast("string") for part in parts])
            for name, parts in features.items()
        ]
    )


def _with_features(examples: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_N_FEATURES
    )
    return hashing_tf.transform(examples)


def _label() -> Column:
    return F.col("got_profile").cast("double")
