"""Match short name forms to their full forms: deletion typos and names missing their first or last word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.functions.aggregates import most_frequent_value
from newsweir.functions.spelling import remove_substring
from newsweir.operators.deletions import assign_text_ids, generate_deletion_keys
from newsweir.operators.joins import join_lookup
from newsweir.operators.sizes import Size

# A typo drops up to two adjacent characters from a name of at least MIN_TYPO_LENGTH characters. Unless the typo is
# very rare, its article count must be at most MAX_TYPO_SHARE of the full name's.
MIN_TYPO_LENGTH = 10
MAX_TYPO_SHARE = 0.2
# Below this article count, a typo has too few themes for a reliable similarity, so only MIN_OVERLAP is required.
RARE_FORM_THRESHOLD = 5
# Cosine similarity thresholds for theme profiles: a match from MIN_SIMILARITY up, unrelated below MIN_OVERLAP.
MIN_SIMILARITY = 0.2
MIN_OVERLAP = 0.05
# A short form with several matches maps to the most frequent only if that has at least this share of their articles.
MIN_DOMINANCE = 0.8

# Generational suffixes are often omitted, but two different suffixes indicate two different people.
_GENERATIONAL_SUFFIX_PATTERN = r"^person:.* (?:jr|sr)\z"


def find_candidates(forms: DataFrame, size: Size) -> DataFrame:
    """Find ``(short, full)`` candidate pairs by spelling and frequency, flagging strong matches as ``is_likely``.

    Each form is shortened and the result is used as a join key, which avoids pairwise name comparisons.
    """
    forms = forms.select("form", "n_form")
    matches = _find_typo_candidates(assign_text_ids(forms), size).unionByName(
        _find_truncation_candidates(forms, size)
    )
    is_typo = F.col("is_slip")
    n_short = F.col("n_short")
    n_full = F.col("n_full")
    is_rare_typo = (n_short < RARE_FORM_THRESHOLD) & (n_short < n_full)
    is_likely = F.when(is_typo, is_rare_typo).otherwise(F.col("lacks_generation"))
    is_less_frequent = n_short <= F.when(is_typo, MAX_TYPO_SHARE).otherwise(1) * n_full
    pairs = matches.filter(is_likely | is_less_frequent).groupBy(
        "short", "full", "n_short", "n_full"
    )
    return pairs.agg(F.bool_or(is_likely).alias("is_likely"))


def forms_to_compare(candidates: DataFrame) -> DataFrame:
    """Return a ``(form, n_form)`` row for each side of every candidate pair."""
    sides = [
        F.struct(F.col(side).alias("form"), F.col(f"n_{side}").alias("n_form"))
        for side in ("short", "full")
    ]
    return candidates.select(F.inline(F.array(sides)))


def confirm_candidates(
    candidates: DataFrame, profiles: DataFrame, size: Size
) -> DataFrame:
    """Map each short form (``node``) to a single full form (``parent``), dropping ambiguous matches.

    A likely pair is accepted unless both forms have themes and their similarity is below ``MIN_OVERLAP``.
    All other pairs must reach ``MIN_SIMILARITY``.
    """
    weights = profiles.filter(F.col("weight") > 0).select("form", "theme", "weight")
    short_weights, full_weights = (
        weights.toDF(side, "theme", f"{side}_weight") for side in ("short", "full")
    )
    theme_flags = weights.select(
        F.col("form").alias("full"), F.lit(True).alias("full_has_themes")
    ).distinct()
    joined = candidates
    for lookup, keys in (
        (theme_flags, ["full"]),
        (short_weights, ["short"]),
        (full_weights, ["full", "theme"]),
    ):
        joined = join_lookup(joined, lookup, keys, "left", max_bytes=size.n_bytes)

    product = F.when(
        F.col("full_has_themes"),
        F.col("short_weight") * F.coalesce("full_weight", F.lit(0.0)),
    )
    pairs = joined.groupBy("short", "full", "n_full", "is_likely").agg(
        F.sum(product).alias("similarity")
    )
    is_compatible = F.coalesce(F.col("similarity") >= MIN_OVERLAP, F.lit(True))
    accepted = pairs.filter(
        F.when(F.col("is_likely"), is_compatible).otherwise(
            F.col("similarity") >= MIN_SIMILARITY
        )
    )
    best_matches = accepted.groupBy(F.col("short").alias("node")).agg(
        most_frequent_value("full", "n_full").alias("parent"),
        (F.max("n_full") / F.sum("n_full")).alias("dominance"),
    )
    return best_matches.filter(F.col("dominance") >= MIN_DOMINANCE).drop("dominance")


def _find_typo_candidates(forms: DataFrame, size: Size) -> DataFrame:
    keys = generate_deletion_keys(forms, "form", n_lost=(1, 2))
    exact_keys = keys.filter(F.col("lost") == 0).select(
        "key", F.col("text_id").alias("short_id")
    )
    matches = join_lookup(
        keys.filter(F.col("lost") > 0), exact_keys, ["key"], max_bytes=size.n_bytes
    )
    pairs = (
        matches.groupBy(F.col("text_id").alias("full_id"), "short_id", "lost")
        .agg(F.max("cut").alias("cut"))
        .join(forms.toDF("full", "n_full", "full_id"), "full_id")
        .join(forms.toDF("short", "n_short", "short_id"), "short_id")
    )
    full = F.col("full")
    deletion_pos = F.col("cut")
    colon_pos = F.instr("full", ":")
    is_typo = (
        remove_substring(full, deletion_pos, F.col("lost")) == F.col("short")
    ) & (F.length(full) - colon_pos >= MIN_TYPO_LENGTH)
    # Names that differ in their first character or in a digit refer to different entities.
    is_allowed_deletion = (deletion_pos > colon_pos + 1) & ~F.substr(
        full, deletion_pos, F.col("lost")
    ).rlike("[0-9]")
    flags = F.lit(True).alias("is_slip"), F.lit(False).alias("lacks_generation")
    return pairs.filter(is_typo & is_allowed_deletion).select(
        "short", "full", "n_short", "n_full", *flags
    )


def _find_truncation_candidates(forms: DataFrame, size: Size) -> DataFrame:
    full = F.col("full")
    truncations = [
        (F.regexp_replace(full, r"^(\w+:)[^ ]+ ", "$1"), F.lit(False)),
        (
            F.regexp_replace(full, r" [^ ]+\z", ""),
            full.rlike(_GENERATIONAL_SUFFIX_PATTERN),
        ),
    ]
    variants = F.array(
        [
            F.struct(short.alias("short"), flag.alias("lacks_generation"))
            for short, flag in truncations
        ]
    )
    truncated = (
        forms.toDF("full", "n_full")
        .filter(full.contains(" "))
        .select("*", F.inline(variants))
    )
    matches = join_lookup(
        truncated, forms.toDF("short", "n_short"), ["short"], max_bytes=size.n_bytes
    )
    return matches.withColumn("is_slip", F.lit(False))
