"""Models of hiring: a ridge regression of time to fill, and a department
classifier for jobs whose department is missing or unmatched. Both train on
distributed rows; only aggregated statistics and model coefficients reach
the driver."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.config import RunParams
from hirelake.functions.dates import key_month
from hirelake.operators.lineage import staged
from hirelake.plans.warehouse import DEFAULT, star

RIDGE = "feature string, coefficient double, n_train long"


def ridge_training_rows(s) -> DataFrame:
    """Completed, non-negative durations with department, location and month."""
    fact = s.fact.where(
        (F.col("duration_days") >= 0)
        & F.col("dept_id").isNotNull()
        & F.col("loc_id").isNotNull()
        & F.col("open_date_id").isNotNull()
    )
    rows = s.with_names(fact, ("department", "location"))
    return rows.select("dept_name", "loc_name", key_month("open_date_id").alias("open_month"), "duration_days")


def fit_ridge(rows: DataFrame, reg: float = 1.0) -> DataFrame:
    """Fit duration on one-hot department, location and month opened (the
    first level of each left out, month 1 the base), minimising the squared
    error plus ``reg`` times the squared non-intercept coefficients.

    Rows are first reduced to one weighted row per (department, location,
    month), which changes no coefficient. The fit reads these rows where they
    are; only level names and coefficients reach the driver.
    """
    spark, months = rows.sparkSession, list(range(2, 13))
    cells = rows.groupBy("dept_name", "loc_name", "open_month").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("duration_days").alias("label")
    )
    cells = staged(cells, "ridge-cells")
    if cells.isEmpty():
        return spark.createDataFrame([(f, 0.0, 0) for f in ["intercept", *(f"month={m}" for m in months)]], RIDGE)
    label = Summarizer.metrics("std").summary(array_to_vector(F.array("label")), F.col("n"))
    n_train, spread = cells.select(F.sum("n"), label["std"]).first()
    # In descending order, the encoder's omitted last level is the lowest name.
    indexer = StringIndexer(inputCols=["dept_name", "loc_name"], outputCols=["dept", "loc"], stringOrderType="alphabetDesc").fit(cells)
    flags = [(F.col("open_month") == m).cast("double").alias(f"m{m}") for m in months]
    others = {factor: labels[:-1] for factor, labels in zip(("dept", "loc"), indexer.labelsArray) if len(labels) > 1}
    encoders = [OneHotEncoder(inputCol=factor, outputCol=f"{factor}_flags") for factor in others]
    inputs = [*(f"{factor}_flags" for factor in others), *(f"m{m}" for m in months)]
    encode = Pipeline(stages=[*encoders, VectorAssembler(inputCols=inputs, outputCol="features")])
    indexed = indexer.transform(cells).select("dept", "loc", "label", "n", *flags)
    features = encode.fit(indexed).transform(indexed).select("features", "label", "n")
    # The estimator divides the error by the row count and the penalty by the label's deviation.
    penalty = reg * spread[0] / n_train
    model = LinearRegression(
        solver="l-bfgs", standardization=False, weightCol="n", regParam=penalty, tol=1e-15, maxIter=1000
    ).fit(features)
    names = [*(f"{factor}={v}" for factor, labels in others.items() for v in labels), *(f"month={m}" for m in months)]
    found = zip(["intercept", *names], [model.intercept, *model.coefficients.toArray().tolist()])
    return spark.createDataFrame([(name, float(value), int(n_train)) for name, value in found], RIDGE)


def fill_time_regression(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Ridge coefficients of completed hiring duration on department,
    location and month opened, with the number of training rows."""
    return fit_ridge(ridge_training_rows(star(spark, data_dir, params, keys=("department", "location"))))


def department_classifier(known: DataFrame, smoothing: float = 1.0, num_features: int = 1 << 16):
    """Naive Bayes on TF-IDF of title words, trained to predict ``dept_name``.

    Returns the fitted feature-and-classifier pipeline and the department
    names in label order.
    """
    indexer = StringIndexer(inputCol="dept_name", outputCol="label", handleInvalid="skip").fit(known)
    model = Pipeline(
        stages=[
            RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    ).fit(indexer.transform(known))
    return model, list(indexer.labels)


def predict_departments(model, labels: list[str], rows: DataFrame) -> DataFrame:
    """Predicted department name and its probability for each row with a title."""
    scored = model.transform(rows)
    named = IndexToString(inputCol="prediction", outputCol="predicted_department", labels=labels).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array("probability")))


def department_imputation(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Predict a department for jobs whose department is missing or finds no
    dimension key, from the titles of jobs whose department is known.

    Jobs without a title get the most frequent department, with its share of
    the known jobs as confidence.
    """
    s = star(spark, data_dir, params, keys=("department",))
    rows = s.with_names(keys=("department",)).join(s.silver.select("job_id", "title", "department"), "job_id")
    known = rows.where(F.col("dept_name").isNotNull()).select("job_id", "title", "dept_name")
    unknown = rows.where(F.col("dept_name").isNull()).select("job_id", "title", "department")
    return impute_departments(known, unknown)


def impute_departments(known: DataFrame, unknown: DataFrame) -> DataFrame:
    """Add ``predicted_department`` and ``confidence`` to the jobs in ``unknown``."""
    model, labels = department_classifier(known.where(F.col("title").isNotNull()))
    titled = predict_departments(model, labels, unknown.where(F.col("title").isNotNull()))
    counts = known.groupBy("dept_name").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.agg(
        F.min_by("dept_name", F.struct(-F.col("n"), "dept_name")).alias("predicted_department"),
        (F.max("n") / F.sum("n")).alias("confidence"),
    ).first()
    untitled = unknown.where(F.col("title").isNull()).select(
        "*",
        F.lit(usual.predicted_department).cast("string").alias("predicted_department"),
        F.lit(usual.confidence).cast("double").alias("confidence"),
    )
    return titled.select(*unknown.columns, "predicted_department", "confidence").unionByName(untitled)
