"""Send failure audits: outage detection and error clustering."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reknock.functions.states import has_key
from reknock.functions.times import SECOND, floor_div, local_month
from reknock.operators.skew import lookup_join
from reknock.policy import REQUEST_KEY
from reknock.sources.scratch import materialize
from reknock.sources.workspace import Workspace

NO_ERROR_TEXT = "(no error text)"
_VALUE_PLACEHOLDER = "<value>"

# (pattern, replacement) pairs that mask the variable parts of an error message. Applied in order.
_MASKING_RULES = (
    (r"(?<=[^\r\n])\R[ \t]+\S.*", ""),
    (r"(?m)^Traceback \(most recent call last\):$", ""),
    (r"\b[a-z][a-z0-9+]*+://\S+", "<url>"),
    (r"\b\d{1,3}(\.\d{1,3}){3}(:\d+)?\b", "<host>"),
    (r"(?<![\w.-])[a-z][a-z0-9-]*+(\.[a-z0-9-]++)++(:\d+)?(?!\.?\w)", "<host>"),
    (r"(?<![\w.-])(?=[\w.-]*\d)[\w.-]*\w", _VALUE_PLACEHOLDER),
    (r"\s+", " "),
)

# Matches a hexadecimal ID that happens to contain no digits.
_LETTERS_ONLY_ID = r"\A[a-fA-F]{2,}\z"


def send_outages(
    spark: SparkSession,
    data_dir: str,
    slot_seconds: int = 30,
    above: float = 0.25,
    **settings
) -> DataFrame:
    """List topic outages and the number of requests that lost a retry to each.

    An outage is a series of consecutive time slots, each with a send failure rate greater than
    ``above``. It spans from its first failure to its last.
    """
    workspace = Workspace(spark, data_dir, **settings)
    is_failed = ~F.col("delivered")
    slot = floor_div(F.unix_micros("attempted_at"), slot_seconds * SECOND)
    sends = workspace.read("send_log").withColumn("slot", slot)
    # Gaps and islands: consecutive slots get the same group ID. The unpartitioned window only
    # processes one row per outage slot.
    outage_slots = materialize(
        sends.groupBy("slot")
        .agg((F.count_if(is_failed) > above * F.count("*")).alias("is_bad"))
        .filter("is_bad")
        .select(
            "slot",
            (F.col("slot") - F.row_number().over(Window.orderBy("slot"))).alias("no"),
        )
    )
    failed_at = F.when(is_failed, F.col("attempted_at"))
    return (
        lookup_join(sends, outage_slots, ["slot"], "inner")
        .groupBy("no")
        .agg(
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("ended_at"),
            F.count("*").alias("n_attempts"),
            F.count_if(is_failed).alias("n_failed"),
            F.count_distinct(
                F.when(is_failed & has_key(), F.struct(*REQUEST_KEY))
            ).alias("n_requests"),
        )
        .drop("no")
    )


def cluster_send_errors(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count failed sends by local month and cause, with a time range and example for each.

    The cause is the error message with its stack trace removed and hosts, numbers and IDs masked.
    """
    workspace = Workspace(spark, data_dir, **settings)
    error_text = F.col("error_text")
    month = local_month(F.col("attempted_at"), workspace.policy.utc_offset_hours)
    templates = materialize(
        workspace.read("send_log")
        .filter(~F.col("delivered"))
        .groupBy(month.alias("run_month"), error_template(error_text).alias("template"))
        .agg(
            F.count("*").alias("n_failures"),
            F.min("attempted_at").alias("first_at"),
            F.max("attempted_at").alias("last_at"),
            F.min(error_text).alias("example"),
        )
    )
    return (
        templates.join(_map_unmasked_id_templates(templates), "template", "left")
        .groupBy("run_month", F.coalesce("cause", "template").alias("cause"))
        .agg(
            F.sum("n_failures").alias("n_failures"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min("example").alias("example"),
        )
    )


def error_template(text: Column) -> Column:
    """Strip indented stack trace lines from an error message and mask its variable parts."""
    for pattern, replacement in _MASKING_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.regexp_replace(F.coalesce(F.trim(text), F.lit("")), r"\A\z", NO_ERROR_TEXT)


def _map_unmasked_id_templates(templates: DataFrame) -> DataFrame:
    """Map each ``template`` containing an unmasked, letters-only hex ID to its ``cause``.

    A regex cannot distinguish the ID "face" from the word, so a token is treated as an ID only
    if masking it produces another existing template.
    """
    distinct_templates = templates.select("template").distinct()
    words = F.split("template", " ")
    masked_words = F.transform(
        words,
        lambda word, i: F.when(i == F.col("place"), _VALUE_PLACEHOLDER).otherwise(word),
    )
    return (
        distinct_templates.select(
            "template", F.posexplode(words).alias("place", "word")
        )
        .filter(F.col("word").rlike(_LETTERS_ONLY_ID))
        .select("template", F.array_join(masked_words, " ").alias("cause"))
        .join(distinct_templates.toDF("cause"), "cause", "left_semi")
        .groupBy("template")
        .agg(F.min("cause").alias("cause"))
    )
