"""Score new leads by how likely they are to convert soon, so that sellers can prioritise their calls.

Features come only from the first chat, to avoid target leakage. Statuses, bookings and sellers are filled in later,
partly because of the outcome, and would inflate the model's measured performance.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from funnelmart.functions.literals import quoted
from funnelmart.functions.numbers import ratio, sum_or_zero
from funnelmart.functions.text import is_filled, label_key
from funnelmart.operators.frames import aggregate, derive
from funnelmart.session import checkpoint, new_scratch_path

CONVERSION_WINDOW_DAYS = 30
_CATEGORICAL_COLUMNS = ("source", "chat_page", "message_type", "group_raw", "interest")
CHAT_COLUMNS = ("lead_date", "ad_id", *_CATEGORICAL_COLUMNS)
_FEATURES = {
    **{f"_{name}": label_key(name) for name in _CATEGORICAL_COLUMNS},
    "_from_ad": is_filled("ad_id"),
    "_weekend": "weekday(lead_date) >= 5",
}


def label_leads(
    first_touches: DataFrame,
    invoice_lines: DataFrame,
    days: int = CONVERSION_WINDOW_DAYS,
) -> DataFrame:
    """Add ``bought``: whether the phone has an invoice line within ``days`` days from its first chat."""
    invoice_dates = aggregate(
        invoice_lines.filter("phone IS NOT NULL"),
        ["phone"],
        _visits="collect_set(invoice_date)",
    )
    has_converted = f"coalesce(exists(_visits, visit -> datediff(visit, lead_date) BETWEEN 0 AND {days}), false)"
    return derive(
        first_touches.join(invoice_dates, "phone", "left"), bought=has_converted
    ).drop("_visits")


@dataclass(frozen=True)
class LeadScorer:
    """A logistic regression on hashed features, so categories unseen in training need no special handling.

    If the training data lacks either buyers or non-buyers, no model is fitted and every lead gets the ``base_rate``.
    """

    model: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def train(cls, labelled: DataFrame, l2_penalty: float = 5.0) -> "LeadScorer":
        """Fit a scorer on labelled leads. ``l2_penalty`` keeps scores for rare categories close to the base rate."""
        # Pre-aggregate identical leads into weighted rows, so each iteration scans only distinct combinations.
        train_df = checkpoint(
            aggregate(
                derive(labelled, **_FEATURES),
                [*_FEATURES, "double(bought) AS label"],
                leads="count(*)",
            )
        )
        leads, buyers = aggregate(
            train_df,
            leads=sum_or_zero("leads"),
            buyers=sum_or_zero("leads", "label = 1"),
        ).first()
        base_rate = (buyers + 1) / (leads + 2)
        if buyers in (0, leads):
            return cls(None, base_rate)
        estimator = LogisticRegression(
            weightCol="leads",
            regParam=l2_penalty / leads,
            standardization=False,
            tol=1e-4,
        )
        return cls(
            _strip_training_summary(
                estimator.fit(_hash_features(train_df)), train_df.sparkSession
            ),
            base_rate,
        )

    def score(self, leads: DataFrame) -> DataFrame:
        """Add ``score``, each lead's predicted conversion probability."""
        if self.model is None:
            return derive(leads, score=f"double({self.base_rate})")
        predictions = self.model.transform(_hash_features(derive(leads, **_FEATURES)))
        probabilities = predictions.withColumn(
            "_chances", vector_to_array(predictions["probability"])
        )
        return probabilities.selectExpr(
            *map(quoted, leads.columns), "round(_chances[1], 6) AS score"
        )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row of metrics: ``leads``, ``buyers``, the area under the ROC curve and the Brier score.

    Scores are binned to four decimals, which limits the unpartitioned window to 10,001 rows.
    """
    bins = aggregate(
        scored,
        ["round(score, 4) AS bin"],
        buyers="count_if(bought)",
        others="count_if(NOT bought)",
        squared_error="sum(pow(score - int(bought), 2))",
    )
    ranked = derive(bins, beaten="sum(others) OVER (ORDER BY bin) - others / 2")
    return aggregate(
        ranked,
        leads=sum_or_zero("buyers + others"),
        buyers=sum_or_zero("buyers"),
        auc=ratio("sum(buyers * beaten)", "(double(sum(buyers)) * sum(others))"),
        brier=ratio("sum(squared_error)", "sum(buyers + others)"),
    )


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which cannot be serialised for tasks once any job has observed metrics.
    """
    path = new_scratch_path(spark, "model")
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 14
    ).transform(df)
