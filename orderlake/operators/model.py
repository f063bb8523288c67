"""The large-order classifier: label, folds, category index, features, fit, score, evaluate.

The model is an MLlib ``PipelineModel``: a SQL stage that casts the numeric
columns and fills a missing category with ``Unknown``, an ``Imputer`` that
fills null quantity, price and age with training-fold means, a
``StringIndexer`` numbering categories by falling training frequency (ties
alphabetical, unseen categories get the next index), a ``VectorAssembler``
and a ``LogisticRegression`` (intercept, no regularisation, 20 iterations).

The label is a function of quantity and price (total = quantity * price), so
a high AUC mostly says the model recovers that rule. Callers can leave features out
and choose what happens to rows with a missing number: ``fill`` puts in the mean,
``skip`` leaves the row out of fitting and scoring, ``error`` fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import fold_bucket, fold_name, large_order_label
from orderlake.functions.folds import DEFAULT_SEED

DEFAULT_THRESHOLD = 50.0
UNKNOWN_CATEGORY = "Unknown"
NUMERIC_FEATURES = ["quantity", "price", "age"]
FEATURES = NUMERIC_FEATURES + ["category_index"]
THRESHOLD_SETTING = "spark.orderlake.largeOrderThreshold"


def resolve_threshold(value: object = None) -> float:
    """The large-order threshold from a setting; unparsable or missing gives 50.0."""
    if value is None:
        return DEFAULT_THRESHOLD
    try:
        parsed = float(str(value).strip())
    except (TypeError, ValueError):
        return DEFAULT_THRESHOLD
    return parsed if parsed == parsed and abs(parsed) != float("inf") else DEFAULT_THRESHOLD


def with_folds(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``bucket`` and ``fold`` ('train' below bucket 7000, else 'test')."""
    return df.withColumn("bucket", fold_bucket("order_id", seed)) \
             .withColumn("fold", fold_name("bucket"))


def with_label(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``label``: 1 when total_amount reaches the threshold, else 0."""
    return df.withColumn("label", large_order_label("total_amount", threshold))


def labelled_rows(training_rows: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """The columns that training reads, with label and fold."""
    needed = training_rows.select("order_id", "customer_id", "product_id", "total_amount",
                                  "quantity", "price", "age", "category")
    return with_folds(with_label(needed, threshold), seed)


def category_index(training: DataFrame) -> DataFrame:
    """Category numbering over training rows: most frequent first, ties in binary order.

    One row per distinct category (null counted as 'Unknown'); the ranking
    window runs over the per-category counts, which the catalog bounds.
    """
    counts = (training.select(F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("training_rows")))
    w = Window.orderBy(F.col("training_rows").desc(), F.col("category").asc())
    return counts.withColumn("category_index", (F.row_number().over(w) - 1).cast("double"))


def _prepare_stage() -> SQLTransformer:
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}_value" for c in NUMERIC_FEATURES)
    return SQLTransformer(statement=(
        f"SELECT *, {casts}, coalesce(category, '{UNKNOWN_CATEGORY}') AS category_filled "
        "FROM __THIS__"))


def logistic_regression(max_iter: int = 20, penalty: float = 0.0) -> LogisticRegression:
    """Unfitted logistic regression with a penalty on squared coefficients."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                              regParam=penalty, elasticNetParam=0.0, fitIntercept=True,
                              standardization=True)


def candidates(categories: int) -> dict:
    """Unfitted classifiers to choose from; trees need a bin for each of the categories."""
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=10, maxDepth=5,
                          maxBins=max(32, categories + 2), seed=DEFAULT_SEED)
    return {"boosted_trees": trees, "logistic_0": logistic_regression(),
            "logistic_0.01": logistic_regression(penalty=0.01),
            "logistic_0.1": logistic_regression(penalty=0.1)}


def build_pipeline(max_iter: int = 20, features: Sequence[str] = FEATURES,
                   missing: str = "fill") -> Pipeline:
    """The unfitted model: prepare, impute, index, assemble, logistic regression."""
    if missing not in ("fill", "skip", "error"):
        raise ValueError(f"missing must be fill, skip or error, not {missing!r}")
    numbers = [c for c in features if c in NUMERIC_FEATURES]
    imputer = Imputer(strategy="mean",
                      inputCols=[f"{c}_value" for c in numbers],
                      outputCols=[f"{c}_filled" for c in numbers])
    indexer = StringIndexer(inputCol="category_filled", outputCol="category_index",
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(
        inputCols=[c if c not in numbers else f"{c}_filled" if missing == "fill" else f"{c}_value"
                   for c in features],
        outputCol="features", handleInvalid="skip" if missing == "skip" else "error")
    fill = [imputer] if missing == "fill" and numbers else []
    return Pipeline(stages=[_prepare_stage(), *fill, indexer, assembler,
                            logistic_regression(max_iter)])


def check_two_classes(train: DataFrame) -> None:
    """Reject a training fold that is empty or holds a single class."""
    row = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = int(row["n"] or 0), int(row["pos"] or 0)
    if n == 0 or pos == 0 or pos == n:
        raise ValueError(f"training fold needs both classes: {n} rows, {pos} positive")


def fit(train: DataFrame, max_iter: int = 20, features: Sequence[str] = FEATURES,
        missing: str = "fill") -> PipelineModel:
    """Fit the pipeline on training-fold rows (with ``label``)."""
    numbers = [c for c in features if c in NUMERIC_FEATURES]
    check_two_classes(train.dropna(subset=numbers) if missing == "skip" and numbers else train)
    return build_pipeline(max_iter, features, missing).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` as [p0, p1], ``probability_1`` and ``prediction``."""
    scored = model.transform(rows)
    prob = vector_to_array("probability")
    return scored.withColumn("probability", prob) \
                 .withColumn("probability_1", F.col("probability")[1])


def features_table(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """The assembled features of every row as an array of four doubles."""
    prepared = PipelineModel(stages=model.stages[:-1]).transform(rows)
    return prepared.withColumn("features", vector_to_array("features"))


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """(term, value) for each feature coefficient and the intercept."""
    lr = model.stages[-1]
    terms = list(zip(FEATURES, (float(x) for x in lr.coefficients)))
    return terms + [("intercept", float(lr.intercept))]


def exact_auc(scored: DataFrame, score_col: str = "probability_1", label_col: str = "label"):
    """Exact area under the ROC curve (tied scores count one half).

    Spark sorts the distinct scores in a distributed sort and integrates the
    curve partition by partition; null unless both classes occur.
    """
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(label_col).alias("pos")).first()
    n, pos = int(counts["n"] or 0), int(counts["pos"] or 0)
    if pos == 0 or pos == n:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0)
    data = scored.select(F.col(score_col).cast("double").alias(score_col),
                         F.col(label_col).cast("double").alias(label_col))
    return float(evaluator.evaluate(data))


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Rows, positives, accuracy, precision and recall of 0/1 predictions; one row."""
    label = F.col("label") == 1
    predicted = F.col("prediction") == 1.0
    agg = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.when(label, 1)).alias("positives"),
        F.count(F.when(label == predicted, 1)).alias("_correct"),
        F.count(F.when(predicted, 1)).alias("_predicted"),
        F.count(F.when(predicted & label, 1)).alias("_true_pos"))
    return agg.select(
        "test_rows", "positives",
        (F.col("_correct") / F.col("test_rows")).alias("accuracy"),
        F.when(F.col("_predicted") > 0, F.col("_true_pos") / F.col("_predicted")).alias("precision"),
        F.when(F.col("positives") > 0, F.col("_true_pos") / F.col("positives")).alias("recall"))
