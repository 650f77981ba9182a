"""Strict parsing of untrusted JSON strings.

``from_json`` coerces numbers to strings, accepts single quotes and cannot distinguish a null
field from a missing one. The variant type preserves these distinctions, so each string is parsed
once into a variant and its fields are extracted from that.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``, null unless it is exactly one JSON object.

    For duplicate keys, the last value is kept. Spark only supports this through a session config,
    which is enabled here and left enabled because it is read at execution time.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text, parsed = F.col(input_col), F.col(output_col)

    # The parser ignores trailing content after the first value. To detect it, wrap the text in an
    # array followed by its hash, which is the second element only if the text is exactly one value.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    candidate = F.when(text.rlike(r"\A[ \t\r\n]*\{"), F.try_parse_json(wrapped))
    is_single_value = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel

    # The generator blocks predicate pushdown, so downstream filters don't re-parse the text.
    return df.withColumn(output_col, F.explode(F.array(candidate))).withColumn(
        output_col, F.when(is_single_value, F.variant_get(parsed, "$[0]", "variant"))
    )


def has_field(document: Column, path: str) -> Column:
    """Check whether the dotted ``path`` exists, even if its value is null."""
    return _get_field(document, path).isNotNull()


def is_null_field(document: Column, path: str) -> Column:
    """Check whether the dotted ``path`` exists and its value is a JSON null."""
    return F.is_variant_null(_get_field(document, path))


def is_object_field(document: Column, path: str) -> Column:
    """Check whether the value at the dotted ``path`` is a JSON object."""
    return F.schema_of_variant(_get_field(document, path)).startswith("OBJECT")


def get_string_field(document: Column, path: str) -> Column:
    """Return the decoded string at the dotted ``path``, or null if the value is not a string."""
    value = _get_field(document, path)
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _get_field(document: Column, path: str) -> Column:
    return F.variant_get(document, f"$.{path}", "variant")
