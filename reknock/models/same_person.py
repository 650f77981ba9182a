"""Record linkage for people who already have a profile under another identifier.

Pairwise comparison within blocks would not scale for common names. Instead, each person emits a
few match keys. Two people share a key if and only if their first name, last name and birth date
agree under that key's *rule*: all three fields are equal, or two are equal and the third has a typo
(``slip``) or is missing (``gap``). Known people, those in the profile index, are aggregated per
key, so a lookup returns one row however common the key is.

Match confidence is estimated from how often matches among known people lead to the same profile.
It depends on the rule and on whether the match is ambiguous (``doubtful``): the key has several
candidates, or an identifier's requests mix the details of several people. All candidates for a key
therefore score the same, and any one of them can be returned.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reknock.functions.text import lower_ascii
from reknock.operators.rows import union_with_source
from reknock.operators.skew import distinct_keys, lookup_join, repartition_single_file
from reknock.operators.spelling import with_parsed_birth_date, with_deletion_hashes
from reknock.session import run_concurrently
from reknock.sources.scratch import materialize
from reknock.sources.workspace import Workspace

_NAMES = ("first_name", "last_name")
_DETAIL_COLUMNS = (*_NAMES, "birth_date")

# Match rules in priority order, strictest first.
_MATCH_RULES = [
    "same",
    *(
        f"{mismatch} in {name}"
        for mismatch in ("slip", "gap")
        for name in _DETAIL_COLUMNS
    ),
]

# An identifier is treated as a placeholder, not a person, if its most frequent details cover less
# than this fraction of its requests.
_MIN_MODE_SHARE = 0.2


def link_same_person(
    spark: SparkSession, data_dir: str, min_score: float = 0.8, **settings
) -> DataFrame:
    """Link identifiers without a profile to a known identifier of the same person.

    ``score`` is the estimated probability that the link is correct. The model is saved as
    ``models/same_person``. The index feed is used only to evaluate the links, never to create
    them. The evaluation metrics are logged and saved under ``reports/same_person``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    requests = workspace.read("requests")
    profile_index = workspace.read("profile_index")
    people, ground_truth = run_concurrently(
        spark,
        lambda: materialize(build_person_records(requests, profile_index)),
        lambda: materialize(
            resolve_final_profiles(
                requests, profile_index, workspace.read("index_feed")
            )
        ),
    )
    matches = materialize(find_matches(people))
    model = (
        workspace.table("models/same_person").replace(fit_match_scores(matches)).read()
    )
    links = (
        workspace.table("same_person_links")
        .replace(link(matches, model, min_score))
        .read()
    )
    workspace.report("same_person", **grade(links, ground_truth).first().asDict())
    return links


def build_person_records(requests: DataFrame, profile_index: DataFrame) -> DataFrame:
    """Return each non-placeholder identifier's most frequent details, ``known`` and ``profile_id``.

    ``profile_id`` is null unless the index maps the identifier to exactly one profile. ``mixed`` is
    true if its requests disagree on more than one field, which a single typo cannot explain.
    """
    n_non_null = sum(F.col(name).isNotNull().cast("int") for name in _DETAIL_COLUMNS)
    n_conflicting = sum(
        (F.min(name) < F.max(name)).eqNullSafe(True).cast("int")
        for name in _DETAIL_COLUMNS
    )
    profiles = profile_index.groupBy("iden_no").agg(
        _unique_profile_id(), F.lit(True).alias("known")
    )
    return (
        with_parsed_birth_date(
            repartition_single_file(requests).filter(F.col("iden_no").isNotNull()),
            "birth_date",
        )
        .withColumns({name: _normalize_name(F.col(name)) for name in _NAMES})
        .groupBy("iden_no", *_DETAIL_COLUMNS)
        .agg(F.count("*").alias("n"))
        .groupBy("iden_no")
        .agg(
            F.max(F.struct("n", n_non_null, *_DETAIL_COLUMNS)).alias("usual"),
            (n_conflicting > 1).alias("mixed"),
            (F.max("n") / F.sum("n")).alias("usual_share"),
        )
        .filter(F.col("usual_share") >= _MIN_MODE_SHARE)
        .join(profiles, "iden_no", "left")
        .select(
            F.xxhash64("iden_no").alias("person"),
            "iden_no",
            *[f"usual.{name}" for name in _DETAIL_COLUMNS],
            "mixed",
            F.col("known").isNotNull().alias("known"),
            "profile_id",
        )
    )


def find_matches(people: DataFrame) -> DataFrame:
    """Match each person to one other known person per shared key, keeping each pair's best rule."""
    match_keys = materialize(_build_match_keys(_find_blocking_candidates(people)))
    person = F.col("person")
    key_index = (
        match_keys.filter("holds")
        .groupBy("key")
        .agg(
            F.min(person).alias("one"),
            F.max(person).alias("another"),
            F.count("*").alias("n"),
        )
    )
    match = F.when(F.col("one") != person, F.col("one")).otherwise(F.col("another"))
    n_candidates = F.col("n") - F.col("holds").cast("int")
    pairs = (
        lookup_join(match_keys.filter("seeks"), key_index, ["key"], "inner")
        .filter(n_candidates > 0)
        .groupBy(person, match.alias("match"))
        .agg(
            F.min(F.struct("rule", (n_candidates > 1).alias("contested"))).alias(
                "closest"
            )
        )
    )
    known_people = people.filter("known").select(
        person.alias("match"),
        F.col("iden_no").alias("known_iden_no"),
        F.col("profile_id").alias("known_profile_id"),
        F.col("mixed").alias("known_mixed"),
    )
    return (
        lookup_join(materialize(pairs), known_people, ["match"], "inner")
        .join(people, "person")
        .select(
            "iden_no",
            "known",
            "profile_id",
            "known_iden_no",
            "known_profile_id",
            F.get(F.lit(_MATCH_RULES), "closest.rule").alias("rule"),
            (F.col("closest.contested") | F.col("mixed") | F.col("known_mixed")).alias(
                "doubtful"
            ),
        )
    )


def fit_match_scores(matches: DataFrame) -> DataFrame:
    """Estimate a ``score`` per ``(rule, doubtful)`` from the matches among known people.

    One person may have two profiles, so even true matches do not always share a profile. Agreement
    rates are therefore normalized by the rate of unambiguous exact matches (Elkan and Noto,
    "Learning classifiers from only positive and unlabeled data", KDD 2008).
    """
    is_same_profile = F.col("profile_id") == F.col("known_profile_id")
    agreement_rate = (F.col("n_agreeing") + 1) / (F.col("n_matches") + 2)
    is_baseline = (F.col("rule") == "same") & ~F.col("doubtful")
    baseline_rate = F.max(F.when(is_baseline, agreement_rate)).over(
        Window.partitionBy()
    )
    return (
        matches.filter(is_same_profile.isNotNull())
        .groupBy("rule", "doubtful")
        .agg(
            F.count("*").alias("n_matches"),
            F.count_if(is_same_profile).alias("n_agreeing"),
        )
        .withColumn(
            "score",
            F.least(agreement_rate / F.coalesce(baseline_rate, F.lit(1)), F.lit(1)),
        )
    )


def link(matches: DataFrame, model: DataFrame, min_score: float) -> DataFrame:
    """Return the best match for each unknown identifier, if it scores at least ``min_score``."""
    # Safe to broadcast: the model has at most two rows per rule.
    accepted_rules = F.broadcast(model.filter(F.col("score") >= min_score))
    return (
        matches.filter(~F.col("known"))
        .join(accepted_rules, ["rule", "doubtful"])
        .groupBy("iden_no")
        .agg(F.max(F.struct("score", "known_iden_no")).alias("best"))
        .select("iden_no", "best.known_iden_no", "best.score")
    )


def resolve_final_profiles(
    requests: DataFrame, profile_index: DataFrame, index_feed: DataFrame
) -> DataFrame:
    """Return the queued identifiers with exactly one ``profile_id`` across the index and the feed.

    ``known`` is true if the identifier is already in the index.
    """
    columns = ["iden_no", "profile_id"]
    return (
        union_with_source(
            index=profile_index.select(columns), feed=index_feed.select(columns)
        )
        .groupBy("iden_no")
        .agg(_unique_profile_id(), F.some(F.col("source") == "index").alias("known"))
        .filter(F.col("profile_id").isNotNull())
        .join(distinct_keys(requests, ["iden_no"]), "iden_no", "left_semi")
    )


def grade(links: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one row of metrics comparing ``links`` with the output of ``resolve_final_profiles``.

    ``right_share`` is the precision over links that have ground truth. ``found_share`` is the
    recall over linkable identifiers: unknown ones that ended up in a known identifier's profile.
    """
    linkable_counts = ground_truth.groupBy("profile_id").agg(
        F.when(F.some("known"), F.count_if(~F.col("known"))).alias("n_findable")
    )
    target_profiles = ground_truth.select("iden_no", "profile_id").toDF(
        "known_iden_no", "known_profile_id"
    )
    labelled_links = lookup_join(
        links, target_profiles, ["known_iden_no"], "inner"
    ).join(ground_truth, "iden_no")
    n_links = F.count("known_profile_id")
    n_correct = F.count_if(F.col("profile_id") == F.col("known_profile_id"))
    n_linkable = F.zeroifnull(F.sum("n_findable"))
    return union_with_source(links=labelled_links, profiles=linkable_counts).agg(
        n_links.alias("n_graded_links"),
        n_linkable.alias("n_findable"),
        F.try_divide(n_correct, n_links).alias("right_share"),
        F.try_divide(n_correct, n_linkable).alias("found_share"),
    )


def _find_blocking_candidates(people: DataFrame) -> DataFrame:
    """Return a row per person and ``detail`` field, with the other two hashed as the ``block`` key.

    Only blocks with several people, at least one of them known, are kept. Every rule requires two
    equal fields, so this prunes most people before any match keys are generated.
    """

    def build_block_entry(field: str) -> Column:
        first_key, second_key = (
            F.col(name) for name in _DETAIL_COLUMNS if name != field
        )
        block_key = F.when(
            first_key.isNotNull() & second_key.isNotNull(),
            F.xxhash64(F.lit(field), first_key, second_key),
        )
        value = F.col(field).cast("string")
        return F.struct(
            F.lit(field).alias("detail"), value.alias("value"), block_key.alias("block")
        )

    block_entries = people.select(
        "person", "known", F.inline(F.array(*map(build_block_entry, _DETAIL_COLUMNS)))
    )
    block_entries = block_entries.filter(F.col("block").isNotNull())
    blocks = block_entries.groupBy("block").agg(
        ((F.count("*") > 1) & F.some("known")).alias("shared")
    )
    return materialize(
        lookup_join(
            block_entries, materialize(blocks.filter("shared")), ["block"], "left_semi"
        )
    )


def _build_match_keys(candidates: DataFrame) -> DataFrame:
    """Return each person's match keys with their ``rule`` and ``holds`` and ``seeks`` flags.

    ``holds`` marks the keys a known person is indexed under, and ``seeks`` the keys a person probes.
    A ``gap`` rule matches if the field is null on either side. Every known person is therefore
    indexed under a wildcard key, which people with a null value probe. Known people with a null
    value are also indexed under a "no value" key, which people with a value probe.
    """
    value, always = F.col("value"), F.lit(True)
    has_value = value.isNotNull()
    typo_rule, missing_rule = (
        F.concat(F.lit(f"{mismatch} in "), "detail") for mismatch in ("slip", "gap")
    )

    def build_keys(
        df: DataFrame,
        rule: Column,
        variant: Column,
        is_indexed: Column,
        is_probe: Column,
    ):
        return df.filter(is_indexed | is_probe).select(
            "person",
            F.xxhash64("block", rule, variant).alias("key"),
            (F.array_position(F.lit(_MATCH_RULES), rule) - 1).cast("int").alias("rule"),
            (F.col("known") & is_indexed).alias("holds"),
            is_probe.alias("seeks"),
        )

    deletion_variants = with_deletion_hashes(candidates, "value", "form")
    return (
        build_keys(
            candidates, F.lit("same"), value, is_indexed=has_value, is_probe=has_value
        )
        .union(
            build_keys(
                deletion_variants,
                typo_rule,
                F.col("form"),
                is_indexed=has_value,
                is_probe=has_value,
            )
        )
        .union(
            build_keys(
                candidates,
                missing_rule,
                F.lit("whatever the value"),
                is_indexed=always,
                is_probe=~has_value,
            )
        )
        .union(
            build_keys(
                candidates,
                missing_rule,
                F.lit("no value"),
                is_indexed=~has_value,
                is_probe=has_value,
            )
        )
    )


def _unique_profile_id() -> Column:
    min_profile_id = F.min("profile_id")
    return F.when(min_profile_id == F.max("profile_id"), min_profile_id).alias(
        "profile_id"
    )


def _normalize_name(name: Column) -> Column:
    """Strip non-letters and nicknames (quoted or after a comma) and lowercase. Null if empty."""
    letters = lower_ascii(F.regexp_replace(name, r'(?s),.*|"[^"]*"|[^\p{L}\p{M}]', ""))
    return F.nullif(letters, F.lit(""))
