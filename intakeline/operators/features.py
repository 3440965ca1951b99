"""Model features of complaints, in long form (one row per row and feature).

Every statistic is fitted on training rows only: labelled rows ('Yes' or 'No'
exactly) whose key is not held out by the keyed 80/20 rule.  Fitted values are
small (a mean, three modes, the category index, the issue vocabulary with its
document frequencies, one deviation per feature) and are applied to every row
with joins and column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakeline.contract import (
    CATEGORY_FEATURES,
    DATE_RECEIVED,
    DATE_SENT,
    KEY,
    LABELS,
    TARGET,
    TEXT_FEATURE,
    TableContract,
)
from intakeline.functions.columns import col
from intakeline.functions.dates import iso_instant
from intakeline.functions.keys import is_held_out

ROW_ID = [KEY, "source_file", "loaded_at"]
MICROS_PER_DAY = 86_400_000_000.0
# Runs of white space (space, tab, line breaks) separate issue tokens; the no-break space does not.
TOKEN_SEPARATOR = r"[ \t\n\r\f\u000B]+"


def apply_schema(df: DataFrame, contract: TableContract) -> DataFrame:
    """Declared columns first in position order, typed; the other columns after them unchanged.

    Timestamp columns are read as strict ISO timestamps (NULL when unreadable);
    a declared column missing from ``df`` appears as a typed NULL column.
    """
    declared = contract.declared
    names = {c.name for c in declared}
    out = []
    for c in declared:
        if c.name not in df.columns:
            out.append(F.lit(None).cast(contract.spark_type(c.name)).alias(c.name))
        elif c.declared_type == "timestamp":
            out.append(iso_instant(col(c.name)).alias(c.name))
        else:
            out.append(col(c.name).cast(contract.spark_type(c.name)).alias(c.name))
    rest = [col(n) for n in df.columns if n not in names]
    return df.select(*out, *rest)


def diff_in_days(received: Column | None = None, sent: Column | None = None) -> Column:
    """Signed, fractional days from receipt to sending; NULL when either date is unreadable."""
    received = iso_instant(DATE_RECEIVED) if received is None else received
    sent = iso_instant(DATE_SENT) if sent is None else sent
    return (F.unix_micros(sent) - F.unix_micros(received)).cast("double") / F.lit(MICROS_PER_DAY)


def is_labelled() -> Column:
    return F.coalesce(F.col(TARGET).isin(list(LABELS)), F.lit(False))


def split_label() -> Column:
    return F.when(is_held_out(KEY), F.lit("test")).otherwise(F.lit("train"))


def training_rows(df: DataFrame) -> DataFrame:
    return df.where(is_labelled() & ~is_held_out(KEY))


def indexed_label() -> Column:
    """0.0 for 'No' and 1.0 for 'Yes', whatever the class balance."""
    return F.when(F.col(TARGET) == LABELS[1], F.lit(1.0)).when(F.col(TARGET) == LABELS[0], F.lit(0.0))


def fit_mean(train: DataFrame) -> float | None:
    """Mean of non-NULL diff_in_days over training rows."""
    return train.agg(F.avg(diff_in_days()).alias("m")).first()["m"]


def fit_modes(train: DataFrame, columns=CATEGORY_FEATURES) -> dict[str, str | None]:
    """Most frequent non-NULL value of each column over training rows; ties to the least value."""
    row = train.agg(*[F.mode(col(c), deterministic=True).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def imputed_categories(df: DataFrame, modes: dict[str, str | None]) -> list[Column]:
    return [F.coalesce(col(c), F.lit(modes[c]).cast("string")).alias(f"im_{c}") for c in modes]


def category_index(train: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    """Index of each imputed training value per column, most frequent first (ties by value),
    plus one NULL row per column whose index is the bucket for unseen values."""
    columns = list(modes)
    pairs = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(col(c), F.lit(modes[c]).cast("string")).alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    # One row per distinct value: the window sorts a small, aggregated table.
    order = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("value").asc())
    seen = counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))
    unseen = seen.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("category_index")).select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n_rows"), "category_index"
    )
    present = train.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    missing = present.join(unseen.select("column_name"), "column_name", "left_anti").select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n_rows"), F.lit(0).alias("category_index")
    )
    return seen.unionByName(unseen).unionByName(missing)


def one_hot_long(df: DataFrame, modes: dict[str, str | None], index: DataFrame) -> DataFrame:
    """One row per row and categorical column: the one-hot slot (NULL when unseen) and vector size."""
    columns = list(modes)
    long = df.select(
        *ROW_ID,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(col(c), F.lit(modes[c]).cast("string")).alias("value")) for c in columns])
        ).alias("p"),
    ).select(*ROW_ID, "p.column_name", "p.value")
    seen = index.where(F.col("value").isNotNull()).select("column_name", "value", F.col("category_index").alias("slot"))
    sizes = index.where(F.col("value").isNull()).select("column_name", F.col("category_index").alias("vector_size"))
    return long.join(seen, ["column_name", "value"], "left").join(sizes, "column_name", "left").select(
        *ROW_ID, "column_name", "value", F.col("slot").cast("int").alias("slot"), F.col("vector_size").cast("int").alias("vector_size")
    )


def tokens(text: Column | None = None) -> Column:
    """Lower-cased tokens of the issue text split on white space; NULL text has none."""
    text = col(TEXT_FEATURE) if text is None else text
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_SEPARATOR)
    return F.filter(parts, lambda t: t != "")


def fit_idf(train: DataFrame) -> tuple[DataFrame, int]:
    """(term, df, idf) over training rows, idf = ln((N + 1) / (df + 1)), and N."""
    n = train.count()
    terms = train.select(F.explode(F.array_distinct(tokens())).alias("term"))
    df_counts = terms.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("df"))
    idf = F.log((F.lit(n) + 1).cast("double") / (F.col("df") + 1))
    return df_counts.withColumn("idf", idf), n


def term_counts(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per row and distinct token: tf = occurrences of the token in the row.

    The tokens are sorted and each run of equal tokens is one term, so a text of
    k tokens costs O(k log k) inside its row, whatever its length; copies of a
    row stay separate rows and no shuffle is needed.  The sorted tokens and the
    run starts are projected as columns first, so the per-element lambdas read
    them instead of re-tokenising the text for every element.
    """
    ordered = df.select(*keep, F.array_sort(tokens()).alias("_tokens"))
    toks = F.col("_tokens")
    n = F.size(toks)
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    with_starts = ordered.select(
        *keep,
        "_tokens",
        F.filter(positions, lambda i: (i == 1) | (F.element_at(toks, i) != F.element_at(toks, F.greatest(i - 1, F.lit(1))))).alias("_starts"),
    )
    starts = F.col("_starts")
    runs = F.transform(
        starts,
        lambda start, j: F.struct(
            F.element_at(toks, start).alias("term"),
            (F.coalesce(F.try_element_at(starts, j + 2), n + 1) - start).alias("tf"),
        ),
    )
    return with_starts.select(*keep, F.explode(runs).alias("t")).select(*keep, "t.term", F.col("t.tf").cast("double").alias("tf"))


def tfidf_long(df: DataFrame, idf: DataFrame) -> DataFrame:
    """Tf-idf weight of each vocabulary term of each row's issue text."""
    tf = term_counts(df, ROW_ID)
    return tf.join(idf.select("term", "idf"), "term").select(*ROW_ID, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def feature_values(df: DataFrame, modes: dict[str, str | None], index: DataFrame, mean: float | None, idf: DataFrame) -> DataFrame:
    """All named feature values of each row that are not zero: one-hot slots, imputed days, tf-idf weights."""
    one_hot = (
        one_hot_long(df, modes, index)
        .where(F.col("slot").isNotNull())
        .select(*ROW_ID, F.concat(F.col("column_name"), F.lit("="), F.col("value")).alias("feature"), F.lit(1.0).alias("value"))
    )
    days = df.select(*ROW_ID, F.lit("im_diff_in_days").alias("feature"), F.coalesce(diff_in_days(), F.lit(mean).cast("double")).alias("value"))
    text = tfidf_long(df, idf).select(*ROW_ID, F.concat(F.lit("issue:"), F.col("term")).alias("feature"), F.col("tfidf").alias("value"))
    return one_hot.unionByName(days).unionByName(text).where(F.col("value").isNotNull() & (F.col("value") != 0.0))


def feature_deviations(train_values: DataFrame, n_train: int) -> DataFrame:
    """Sample standard deviation of each feature over training rows, zeros included.

    Only non-zero entries are stored.  Their squared distances from their own mean,
    plus what the zeros add, give the deviation; a constant feature has exactly 0.
    """
    moments = train_values.groupBy("feature").agg(
        F.count("value").cast("double").alias("k"), F.avg("value").alias("mean"), F.var_pop("value").alias("spread")
    )
    n = F.lit(float(n_train))
    squares = F.col("spread") * F.col("k") + F.col("mean") * F.col("mean") * F.col("k") * (n - F.col("k")) / n
    return moments.select("feature", F.when(n > 1, F.sqrt(squares / (n - 1))).alias("std"))


def scaled_long(values: DataFrame, deviations: DataFrame) -> DataFrame:
    scaled = F.when(F.col("std") > 0, F.col("value") / F.col("std")).otherwise(F.lit(0.0))
    return values.join(deviations, "feature", "left").select(*ROW_ID, "feature", "value", scaled.alias("scaled"))
