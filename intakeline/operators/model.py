"""The dispute classifier as one persistable Spark ML pipeline.

Stages, all fitted on training rows:

1. ``SQLTransformer``: days from receipt to sending (strict ISO parse), the
   three categorical features with NULLs replaced by their training modes, and
   the issue text with NULL as ''.
2. ``Imputer`` (mean) for the days.
3. The fitted category index (most frequent first, an extra index for unseen
   values) as a ``SQLTransformer`` lookup, then ``OneHotEncoder`` with the
   unseen bucket dropped, so unseen values give all zeros.
4. ``RegexTokenizer`` on white space, term counts and ``IDF`` (ln((N + 1) / (df + 1))).
   The classifier hashes terms to ``ISSUE_SLOTS`` places, so that no list of terms is
   gathered anywhere and its size doesn't grow with the corpus; feature tables, which
   name their terms, count them over the whole training vocabulary.
5. ``VectorAssembler`` (three one-hot vectors, the days, the issue tf-idf),
   ``StandardScaler`` (sample deviation, no centring).
6. ``LogisticRegression`` on the scaled vector.

The saved pipeline scores complaints without the target column.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    HashingTF,
    Imputer,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeline.contract import CATEGORY_FEATURES, LABELS
from intakeline.functions.dates import TIMESTAMP_PATTERN
from intakeline.operators import features as fx

LABEL = "indexed_consumer_disputed"
FEATURES = "va_input_features"
SCALED = "scaled_input_features"
MAX_VOCABULARY = 2**31 - 1
#: Places of hashed issue terms.
ISSUE_SLOTS = 1 << 14


def _literal(value: str | None) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _instant_sql(c: str) -> str:
    normalised = f"CASE length({c}) WHEN 10 THEN concat({c}, 'T00:00:00Z') WHEN 19 THEN concat({c}, 'Z') ELSE {c} END"
    return f"CASE WHEN {c} RLIKE '{TIMESTAMP_PATTERN}' THEN try_to_timestamp({normalised}, \"yyyy-MM-dd'T'HH:mm:ssXXX\") END"


def preparation(modes: dict[str, str | None]) -> SQLTransformer:
    days = (
        f"CAST(unix_micros({_instant_sql('date_sent_to_company')}) - unix_micros({_instant_sql('date_received')}) AS DOUBLE)"
        f" / {fx.MICROS_PER_DAY}"
    )
    imputed = ", ".join(f"coalesce({c}, {_literal(modes[c])}) AS im_{c}" for c in modes)
    statement = f"SELECT *, {days} AS diff_in_days, {imputed}, coalesce(issue, '') AS issue_text FROM __THIS__"
    return SQLTransformer(statement=statement)


def category_labels(index: DataFrame, columns=CATEGORY_FEATURES) -> list[list[str]]:
    """Seen values of each column in index order (one row per distinct category)."""
    rows = index.where(F.col("value").isNotNull()).select("column_name", "value", "category_index").collect()
    by_column = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["category_index"])):
        by_column[r["column_name"]].append(r["value"])
    return [by_column[c] for c in columns]


def indexing(modes: dict[str, str | None], labels: list[list[str]]) -> SQLTransformer:
    """The fitted category index as a lookup: seen values get their index, others the extra index."""
    parts = []
    for c, values in zip(modes, labels):
        pairs = ", ".join(f"{_literal(v)}, {i}" for i, v in enumerate(values))
        lookup = f"try_element_at(map({pairs}), im_{c})" if values else "CAST(NULL AS INT)"
        parts.append(f"CAST(CASE WHEN im_{c} IS NULL THEN {len(values)} ELSE coalesce({lookup}, {len(values)}) END AS DOUBLE) AS si_{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def feature_stages(modes: dict[str, str | None], labels: list[list[str]], hashed: bool, days_known: bool = True) -> list:
    cats = list(modes)
    counts = (
        HashingTF(inputCol="issue_tokens", outputCol="issue_tf", numFeatures=ISSUE_SLOTS)
        if hashed
        else CountVectorizer(inputCol="issue_tokens", outputCol="issue_tf", vocabSize=MAX_VOCABULARY, minDF=1.0)
    )
    # Without a single known number of days there is no mean, and the feature is 0 everywhere.
    days = (
        Imputer(inputCols=["diff_in_days"], outputCols=["im_diff_in_days"], strategy="mean")
        if days_known
        else SQLTransformer(statement="SELECT *, 0.0D AS im_diff_in_days FROM __THIS__")
    )
    return [
        preparation(modes),
        days,
        indexing(modes, labels),
        # Training rows hold every seen index, so the encoder learns one slot per seen value;
        # the extra index of unseen values is invalid for it and becomes the all-zero vector.
        OneHotEncoder(
            inputCols=[f"si_{c}" for c in cats], outputCols=[f"tf_{c}" for c in cats], dropLast=True, handleInvalid="keep"
        ),
        RegexTokenizer(inputCol="issue_text", outputCol="issue_tokens", pattern=fx.TOKEN_SEPARATOR, gaps=True, toLowercase=True, minTokenLength=1),
        counts,
        IDF(inputCol="issue_tf", outputCol="tf_issue", minDocFreq=0),
        VectorAssembler(inputCols=[f"tf_{c}" for c in cats] + ["im_diff_in_days", "tf_issue"], outputCol=FEATURES),
        StandardScaler(inputCol=FEATURES, outputCol=SCALED, withMean=False, withStd=True),
    ]


# Input columns the stages read; training rows are narrowed to these before caching.
INPUT_COLUMNS = ["date_received", "date_sent_to_company", *CATEGORY_FEATURES, "issue"]


def _fit(labelled: DataFrame, classifier: list, hashed: bool) -> PipelineModel:
    """Fit the feature stages and ``classifier`` on rows that all train."""
    train = labelled.select(*INPUT_COLUMNS, fx.indexed_label().alias(LABEL))
    # Every stage fit reads the training rows again; keep the narrow projection
    # (spilling to disk when large) instead of rescanning and reparsing the store.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        modes = fx.fit_modes(train)
        labels = category_labels(fx.category_index(train, modes))
        stages = feature_stages(modes, labels, hashed, days_known=fx.fit_mean(train) is not None)
        return Pipeline(stages=stages + classifier).fit(train)
    finally:
        train.unpersist()


def fit_features(df: DataFrame) -> PipelineModel:
    """Fit the feature stages (no classifier) on the training rows of ``df``, over the whole vocabulary."""
    return _fit(fx.training_rows(df), [], hashed=False)


def fit_classifier(df: DataFrame, reg_param: float = 0.01, max_iter: int = 100, tol: float = 1e-6) -> PipelineModel:
    """Fit feature stages and logistic regression on the training rows of ``df``."""
    return fit_labelled(fx.training_rows(df), reg_param, max_iter, tol)


def fit_labelled(labelled: DataFrame, reg_param: float = 0.01, max_iter: int = 100, tol: float = 1e-6) -> PipelineModel:
    """Fit feature stages and logistic regression on all of the given labelled rows."""
    regression = LogisticRegression(featuresCol=SCALED, labelCol=LABEL, regParam=reg_param, maxIter=max_iter, tol=tol)
    return _fit(labelled, [regression], hashed=True)


def probability_yes(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the model's probability of 'Yes'."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability").getItem(1).alias("probability"))


def with_prediction(scored: DataFrame) -> DataFrame:
    prediction = F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    label = F.when(prediction == 1.0, F.lit(LABELS[1])).otherwise(F.lit(LABELS[0]))
    return scored.withColumn("prediction", prediction).withColumn("prediction_consumer_disputed", label)


def max_probability_gap(first: PipelineModel, second: PipelineModel, df: DataFrame) -> float:
    """Largest difference between two models' probabilities over the same rows (one pass)."""
    a = first.transform(df).select(*df.columns, vector_to_array("probability").getItem(1).alias("__p_first"))
    b = second.transform(a).select(F.abs(F.col("__p_first") - vector_to_array("probability").getItem(1)).alias("gap"))
    gap = b.agg(F.max("gap")).first()[0]
    return 0.0 if gap is None else float(gap)


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "probability") -> float:
    """Exact area under the ROC curve (tied scores count as half), computed by Spark."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored)
