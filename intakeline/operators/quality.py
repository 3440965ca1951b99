"""Data-quality checks on a complaint table: required columns, declared types,
unreadable dates, category and label frequencies, and verdict drift over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeline.contract import KEY, LABELS, TableContract
from intakeline.functions.columns import col
from intakeline.functions.dates import conforms_to_timestamp
from intakeline.operators.profiling import DEFAULT_THRESHOLD, grouped_missing_report, percentage, verdict


def require_columns(df: DataFrame, verdicts: DataFrame, contract: TableContract, mode: str = "train") -> DataFrame:
    """Status of each required column: 'absent', 'too_sparse' or 'present', and whether all pass.

    Names match exactly and case-sensitively.  ``verdicts`` is the output of
    ``column_verdicts`` for ``df``.
    """
    spark = df.sparkSession
    present = set(df.columns)
    required = spark.createDataFrame(
        [(name, name in present) for name in contract.required_columns(mode)], "column_name string, exists boolean"
    )
    status = (
        F.when(~F.col("exists"), F.lit("absent"))
        .when(F.col("verdict") == "too_sparse", F.lit("too_sparse"))
        .otherwise(F.lit("present"))
    )
    joined = required.join(verdicts.select("column_name", "verdict"), "column_name", "left").select(
        "column_name", status.alias("status")
    )
    # The required list is column-sized, so one window over it is cheap.
    return joined.withColumn("ok", F.min(F.col("status") == "present").over(Window.partitionBy()))


def _conforms(value, declared_type: str):
    if declared_type == "timestamp":
        return conforms_to_timestamp(value)
    if declared_type == "double":
        return F.when(value.isNotNull(), value.try_cast("double").isNotNull())
    return F.when(value.isNotNull(), F.lit(True))


def type_conformance(df: DataFrame, contract: TableContract) -> DataFrame:
    """For each contract-typed column of ``df``: present values, failing values, share and an example.

    One aggregation covers every typed column.
    """
    typed = [(c.name, c.declared_type) for c in contract.typed if c.name in df.columns]
    spark = df.sparkSession
    if not typed:
        return spark.createDataFrame(
            [], "column_name string, declared_type string, n_present bigint, n_failing bigint, failing_share double, example string"
        )
    aggs = []
    for i, (name, declared_type) in enumerate(typed):
        value = col(name).cast("string")
        failing = F.coalesce(~_conforms(value, declared_type), F.lit(False))
        aggs += [
            F.count(value).alias(f"p_{i}"),
            F.count(F.when(failing, F.lit(1))).alias(f"f_{i}"),
            F.min(F.when(failing, value)).alias(f"e_{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit(declared_type).alias("declared_type"),
                    F.col(f"p_{i}").cast("bigint").alias("n_present"),
                    F.col(f"f_{i}").cast("bigint").alias("n_failing"),
                    F.col(f"e_{i}").alias("example"),
                )
                for i, (name, declared_type) in enumerate(typed)
            ]
        )
    ).alias("r")
    out = wide.select(rows).select("r.*")
    share = F.when(F.col("n_present") > 0, F.col("n_failing").cast("double") / F.col("n_present"))
    return out.select("column_name", "declared_type", "n_present", "n_failing", share.alias("failing_share"), "example")


def unparseable_dates(df: DataFrame, received: str = "date_received", sent: str = "date_sent_to_company") -> DataFrame:
    """Rows whose received or sent date is present but not an ISO timestamp, once per stored row."""
    bad_received = F.coalesce(~conforms_to_timestamp(col(received)), F.lit(False))
    bad_sent = F.coalesce(~conforms_to_timestamp(col(sent)), F.lit(False))
    bad_field = (
        F.when(bad_received & bad_sent, F.lit("both"))
        .when(bad_received, F.lit(received))
        .when(bad_sent, F.lit(sent))
    )
    return (
        df.where(bad_received | bad_sent)
        .select(KEY, "source_file", "loaded_at", received, sent, bad_field.alias("bad_field"))
        .dropDuplicates([KEY, "source_file", "loaded_at"])
    )


def category_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per value of each column (NULL is a value) and its share of all rows."""
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), col(n).alias("value")) for n in columns])).alias("p")
    ).select("p.column_name", "p.value")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    # After aggregation there is one row per distinct value, so the per-column window is small.
    total = F.sum("n_rows").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("n_rows").cast("double") / total)


def label_balance(df: DataFrame, target: str = "consumer_disputed") -> DataFrame:
    """Rows per label value (NULL included), whether it can train, and its share."""
    counts = df.groupBy(col(target).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    usable = F.coalesce(F.col("value").isin(list(LABELS)), F.lit(False))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("value", "n_rows", usable.alias("usable"), (F.col("n_rows").cast("double") / total).alias("share"))


def verdict_drift(df: DataFrame, group, group_name: str, columns: list[str], contract: TableContract, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Columns whose verdict within a group differs from their verdict over all rows.

    One grouped aggregation gives both: the overall counts are sums of the
    per-group counts, so the table is scanned once.
    """
    per_group = grouped_missing_report(df, group, group_name, columns)
    overall = per_group.groupBy("column_name").agg(
        F.sum("total_row").alias("all_total"), F.sum("missing_row").alias("all_missing")
    )
    unwanted = contract.unwanted
    overall = overall.select(
        "column_name",
        verdict(F.col("column_name"), F.col("all_missing"), F.col("all_total"), unwanted, threshold).alias("overall_verdict"),
    )
    month = per_group.select(
        group_name,
        "column_name",
        verdict(F.col("column_name"), F.col("missing_row"), F.col("total_row"), unwanted, threshold).alias("month_verdict"),
        percentage(F.col("missing_row"), F.col("total_row")).alias("month_missing_percentage"),
    )
    return (
        month.join(overall, "column_name")
        .where(F.col("month_verdict") != F.col("overall_verdict"))
        .select(group_name, "column_name", "overall_verdict", "month_verdict", "month_missing_percentage")
    )


# Curly single quotes folded to the ASCII apostrophe when comparing category spellings.
APOSTROPHES = "‘’"


def normalised_text(value) -> object:
    """Case-folded text with runs of white space (no-break space included) as one space,
    trimmed, and curly apostrophes as ASCII ones: the key under which spellings collide."""
    spaced = F.regexp_replace(value, "[\\s\\u00A0]+", " ")
    return F.lower(F.translate(F.trim(spaced), APOSTROPHES, "''"))


def category_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values of each column that are distinct as written but equal once normalised.

    Counts are combined per (column, value) map-side first; the collision check
    then runs on the small table of distinct values.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns])).alias("p")
    ).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    keyed = counts.withColumn("normalised_value", normalised_text(F.col("value")))
    groups = keyed.groupBy("column_name", "normalised_value").agg(F.count(F.lit(1)).cast("bigint").alias("n_variants"))
    return (
        keyed.join(groups.where(F.col("n_variants") >= 2), ["column_name", "normalised_value"])
        .select("column_name", "normalised_value", "value", "n_rows", "n_variants")
    )


def cleaning_rules(stored: DataFrame, pending: DataFrame, columns: list[str]) -> DataFrame:
    """Each value that isn't its category's canonical spelling: column_name, value, canonical, n_rows.

    Values are spellings of one category when they differ only in case, white space or
    apostrophes.  The spelling that most stored rows hold is canonical; of a category that
    isn't stored, the one most pending rows hold; the least in code-point order of equals.
    """

    def values(df: DataFrame, is_stored: bool) -> DataFrame:
        held = [F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns if c in df.columns]
        return df.select(F.explode(F.array(*held)).alias("p")).select("p.*", F.lit(is_stored).alias("stored"))

    both = values(stored, True).union(values(pending, False)).where("value IS NOT NULL")
    counts = both.groupBy("column_name", "value").agg(F.count_if("stored").alias("n_stored"), F.count("*").alias("n_rows"))
    spaced = F.trim(F.regexp_replace("value", "[\\s\\u00A0]+", " "))
    keyed = counts.withColumn("category", F.lower(F.replace(spaced, F.lit("’"), F.lit("'"))))
    rank = F.struct(-F.col("n_stored"), F.when(F.col("n_stored") == 0, -F.col("n_rows")), "value")
    canonical = keyed.groupBy("column_name", "category").agg(F.min_by("value", rank).alias("canonical"))
    return keyed.join(canonical, ["column_name", "category"]).where("value <> canonical").select("column_name", "value", "canonical", "n_rows")


def apply_cleaning_rules(df: DataFrame, rules: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with stray spellings replaced.  Read ``rules`` from a written table: Spark then knows
    its size, and broadcasts it only if it is small."""
    cleaned = df
    for name in [c for c in columns if c in df.columns]:
        own = rules.where(F.col("column_name") == name).select(F.col("value").alias(name), F.col("canonical").alias("_canonical"))
        cleaned = cleaned.join(own, name, "left").withColumn(name, F.coalesce("_canonical", name)).drop("_canonical")
    return cleaned.select(*[col(c) for c in df.columns])


def dispute_rate_by(df: DataFrame, group: str) -> DataFrame:
    """Labelled rows, disputed rows and the dispute rate per value of ``group`` (NULL is one group)."""
    labelled = df.where(F.coalesce(F.col("consumer_disputed").isin(list(LABELS)), F.lit(False)))
    per_group = labelled.groupBy(col(group).alias(group)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_labelled"),
        F.count(F.when(F.col("consumer_disputed") == LABELS[1], F.lit(1))).cast("bigint").alias("n_disputed"),
    )
    total = F.sum("n_labelled").over(Window.partitionBy())
    return per_group.select(
        group, "n_labelled", "n_disputed",
        (F.col("n_disputed").cast("double") / F.col("n_labelled")).alias("dispute_rate"),
        (F.col("n_labelled").cast("double") / total).alias("share_of_labelled"),
    )
