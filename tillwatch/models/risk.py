"""Model of purchase failure probability, trained on historical purchases.

The log-odds of failure are the sum of two components:

* A logistic regression on the context features: region, city, category and amount bucket.
  It is fitted on counts per feature combination, so its iterations never rescan the purchases.
* Per-product and per-user offsets, estimated from the residuals of the context model. Their
  cardinality is unbounded, so they are stored in a table rather than as coefficients.

Both are regularised towards zero, which is also the default for unseen values. Status is never a feature.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.rules import is_failed, is_settled, is_valid
from tillwatch.functions.stats import amount_band, is_finite
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.readers import read_parquet
from tillwatch.sources.sinks import store
from tillwatch.workspace import materialize

CONTEXT_FEATURES = ("region", "place", "product_category", "amount_band")
ENTITY_COLUMNS = ("product_id", "user_id")
OFFSET_SCHEMA = "entity string, id bigint, offset double"

# The precision of the normal prior on every coefficient and offset.
SHRINKAGE = 5.0
NUM_HASHED_FEATURES = 2**16
MAX_ITERATIONS = 25

# Log-odds limits for an offset (its single Newton step can overshoot) and for a prediction.
MAX_OFFSET = 4.0
MAX_LOG_ODDS = 12.0


def _clamp(value: Column, limit: float) -> Column:
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), value))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-_clamp(log_odds, MAX_LOG_ODDS)))


def _with_context_features(purchases: DataFrame) -> DataFrame:
    """Filter to valid rows with a finite amount and add the derived features. Cities are qualified by region."""
    return purchases.filter(is_valid() & is_finite("purchase_amount")).withColumns(
        {
            "place": F.concat("region", F.lit("/"), "city"),
            "amount_band": amount_band().cast("string"),
        }
    )


def _with_log_odds(context_model: PipelineModel, df: DataFrame) -> DataFrame:
    return context_model.transform(df).select(
        *df.columns, vector_to_array("rawPrediction")[1].alias("log_odds")
    )


def _aggregate_training_examples(examples: DataFrame) -> DataFrame:
    # One featureless example per class keeps the fit finite when the training data lacks a class or is empty.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(1).alias("count")
    )
    return materialize(
        examples.groupBy(*CONTEXT_FEATURES, "label")
        .count()
        .unionByName(prior, allowMissingColumns=True)
    )


def _fit_context_model(example_counts: DataFrame) -> PipelineModel:
    (num_examples,) = example_counts.agg(F.sum("count")).first()
    hasher = FeatureHasher(
        inputCols=list(CONTEXT_FEATURES),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=SHRINKAGE / num_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    return Pipeline(stages=[hasher, regression]).fit(example_counts)


def _fit_offsets(scored_examples: DataFrame) -> DataFrame:
    """Fit product and user offsets with one penalised Newton step, using only sums to avoid hot-key skew."""
    expected = F.col("expected")
    entities = F.array(
        *(
            F.struct(F.lit(name).alias("entity"), F.col(name).alias("id"))
            for name in ENTITY_COLUMNS
        )
    )
    newton_step = F.sum(F.col("label") - expected) / (
        F.sum(expected * (1 - expected)) + SHRINKAGE
    )
    return (
        scored_examples.withColumn("expected", _sigmoid(F.col("log_odds")))
        .select(F.inline(entities), "label", "expected")
        .filter(F.col("id").isNotNull())
        .groupBy("entity", "id")
        .agg(_clamp(newton_step, MAX_OFFSET).alias("offset"))
    )


@dataclass(frozen=True)
class RiskModel:
    """A fitted failure risk model. Create one with :meth:`train` or :meth:`load`."""

    context_model: PipelineModel
    offsets: DataFrame

    @classmethod
    def train(cls, purchases: DataFrame, path: str) -> "RiskModel":
        """Train on the settled ``purchases`` in two passes and save the model to ``path``."""
        examples = (
            _with_context_features(purchases)
            .filter(is_settled())
            .withColumn("label", is_failed().cast("double"))
        )
        example_counts = _aggregate_training_examples(examples)
        _fit_context_model(example_counts).write().overwrite().save(f"{path}/context")
        # Reload to drop the training summary, which references the session and cannot be serialised to tasks.
        context_model = PipelineModel.load(f"{path}/context")
        contexts = materialize(
            _with_log_odds(
                context_model, example_counts.select(*CONTEXT_FEATURES).distinct()
            )
        )
        return cls(
            context_model,
            store(
                _fit_offsets(lookup_join(examples, contexts, CONTEXT_FEATURES)),
                f"{path}/offsets",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load the model saved at ``path``."""
        offsets = read_parquet(spark, f"{path}/offsets", OFFSET_SCHEMA)
        return cls(PipelineModel.load(f"{path}/context"), offsets)

    def score(self, purchases: DataFrame) -> DataFrame:
        """Return the valid rows with a finite amount, adding a ``failure_probability`` strictly between 0 and 1."""
        scored = _with_log_odds(self.context_model, _with_context_features(purchases))
        for entity in ENTITY_COLUMNS:
            offsets = self.offsets.filter(F.col("entity") == entity).select(
                F.col("id").alias(entity), "offset"
            )
            scored = (
                lookup_join(scored, offsets, [entity], "left")
                .withColumn(
                    "log_odds", F.col("log_odds") + F.coalesce("offset", F.lit(0.0))
                )
                .drop("offset")
            )
        return scored.select(
            *purchases.columns, _sigmoid(F.col("log_odds")).alias("failure_probability")
        )
