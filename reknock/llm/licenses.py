"""License detection by sentence matching, using only built-in Spark functions and no shuffle.

Follows German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files", 2010. Each text is converted to a sequence of sentence IDs, and ordered rules
are matched against that sequence.
"""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.llm.license_rules import (
    KEYWORDS,
    LEGAL_TERMS_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

# A sentence ends at a blank line or at terminal punctuation, except for the dot in "v. 2.0".
_SENTENCE_END = r"[.!?](?<!\s[vV]\.)\s|\n[ \t\r]*\n"


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Detect licenses in the full ``text``, returning one row per input row with its ``doc_id``.

    * ``licenses``: the distinct licenses detected, in rule order.
    * ``license`` and ``terms``: the most restrictive license and its category, or null. Ties go to
      the earlier rule.
    * ``sentence_ids``: the IDs of recognised sentences in order, with ``unknown`` for any other
      sentence that mentions licensing or copyright, and ``prose`` for each run of unrelated
      sentences between them.
    * ``needs_review``: true if ``sentence_ids`` is non-empty but no rule matched.

    Null and empty texts have no license. Null and duplicate IDs are passed through unchanged, other
    columns are ignored, and an empty DataFrame produces no rows.
    """
    # A lookahead on the first character is much faster than trying every keyword at every position.
    first_chars = "".join(sorted({keyword[0] for keyword in keywords}))
    keyword_pattern = f"(?i)(?=[{first_chars}])(?:{'|'.join(keywords)})"

    def classify_sentence(sentence: Column) -> Column:
        ids = F.when(
            sentence.rlike(keyword_pattern),
            _match_sentence_patterns(sentence, sentence_patterns),
        )
        return F.coalesce(ids, F.when(sentence.rlike(r"\p{L}"), "prose;"))

    sentence_ids = F.array_join(
        F.transform(F.split("text", _SENTENCE_END), classify_sentence), ""
    )
    sequence = F.when(F.col("text").rlike(keyword_pattern), sentence_ids).otherwise("")
    sequence = F.regexp_replace(sequence, "prose;(?=prose;|$)", "")
    scanned_df = documents.select(
        "doc_id", F.regexp_replace(sequence, "^prose;", "").alias("sequence")
    ).withColumn("found", _apply_rules(F.col("sequence"), rules))

    strictest_match = F.array_max("found")
    return scanned_df.select(
        "doc_id",
        strictest_match["license"].alias("license"),
        strictest_match["terms"].alias("terms"),
        F.array_distinct("found.license").alias("licenses"),
        F.array_remove(F.split("sequence", ";"), "").alias("sentence_ids"),
        ((F.col("sequence") != "") & strictest_match.isNull()).alias("needs_review"),
    )


def _match_sentence_patterns(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the IDs matched in a sentence. There can be several if a full stop is missing."""
    # The patterns are ASCII, and Spark's built-in lower() takes seconds to load its Unicode tables.
    normalised = F.translate(sentence, ascii_uppercase, ascii_lowercase)
    normalised = F.replace(normalised, F.lit("©"), F.lit(" copyright "))
    normalised = F.replace(normalised, F.lit("licenc"), F.lit("licens"))
    normalised = F.regexp_replace(normalised, r"[^\p{L}\p{N}]+", " ")
    phrases = F.regexp_extract_all(
        normalised, F.lit(rf"\b(?:{'|'.join(sentence_patterns.values())})\b"), 0
    )

    def get_sentence_id(phrase: Column) -> Column:
        patterns = sentence_patterns.items()
        return F.coalesce(
            *(F.when(phrase.rlike(f"^(?:{p})$"), f"{name};") for name, p in patterns)
        )

    matched_ids = F.aggregate(
        phrases,
        F.lit(None).cast("string"),
        lambda acc, phrase: F.concat_ws("", acc, get_sentence_id(phrase)),
    )
    return F.coalesce(
        matched_ids, F.when(normalised.rlike(LEGAL_TERMS_PATTERN), "unknown;")
    )


def _apply_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules as structs that sort by strictness and then by precedence."""
    rule_array = F.array(
        [
            F.struct(
                F.lit(LICENSE_CATEGORIES.index(rule.terms)).alias("strictness"),
                F.lit(-rule_idx).alias("precedence"),
                F.lit(rule.license).alias("license"),
                F.lit(rule.terms).alias("terms"),
                F.lit(f"(?<![^;])(?:{rule.pattern})").alias("pattern"),
            )
            for rule_idx, rule in enumerate(rules)
        ]
    )
    empty_array = F.slice(rule_array, 1, 0)

    def build_state(remaining: Column, matches: Column) -> Column:
        return F.struct(remaining.alias("rest"), matches.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(acc["rest"], rule["pattern"], F.lit("used;"))
        next_state = build_state(remaining, F.concat(acc["found"], F.array(rule)))
        return F.when(
            F.regexp_like(acc["rest"], rule["pattern"]), next_state
        ).otherwise(acc)

    matches = F.aggregate(rule_array, build_state(sequence, empty_array), apply_rule)[
        "found"
    ]
    return F.when(sequence != "", matches).otherwise(empty_array)
