"""Fuzzy matching of user-entered codes and names to organisations.

Organisations are pre-aggregated into an index by match key, and each distinct input is joined to it
on its own few keys. This avoids producing a row for every pair of input and similar code.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    length,
    lit,
    nullif,
    translate,
    when,
)

from care_trends.operators.dedup import first_per_key
from care_trends.operators.joins import lookup_join
from care_trends.storage import checkpoint

_SPACES = " \u00a0"

_REPLACE_EACH_CHAR_SQL = (
    "if({0} = '', array(), transform(sequence(1, length({0})), "
    "place -> overlay({0} PLACING '{1}' FROM place FOR 1)))"
)


def _wildcard_variants(column: str) -> str:
    """Build SQL for the variants of a string with one character replaced by a wildcard.

    The wildcard is a space, which never occurs in normalised text.
    """
    return _REPLACE_EACH_CHAR_SQL.format(column, " ")


def _deletion_variants(column: str) -> str:
    return f"array_distinct({_REPLACE_EACH_CHAR_SQL.format(column, '')})"


# Each strategy is (match kind, organisation keys, input keys). Kinds sort in priority order.
# The near_code strategies (substitution, deletion, insertion) are mutually exclusive, so a near
# match is only counted once.
_MATCH_STRATEGIES = (
    ("code", "array(code)", "array(typed)"),
    ("name", "array(name)", "array(typed)"),
    ("near_code", _wildcard_variants("code"), _wildcard_variants("code_like")),
    ("near_code", _deletion_variants("code"), "array(code_like)"),
    ("near_code", "array(code)", _deletion_variants("code_like")),
)


def suggest_codes(requests: DataFrame, organisation: DataFrame) -> DataFrame:
    """Add the best ``match_kind``, candidate count and lowest matching code for each ``org_code``.

    Matching ignores spaces and ASCII case. The priority is exact code, exact name, then a code at
    Levenshtein distance 1. Unmatched inputs get the kind ``none``.
    """
    normalised_orgs = organisation.select(
        "org_code",
        _normalise_text("org_code").alias("code"),
        _normalise_text("org_name").alias("name"),
    )
    inputs = checkpoint(
        requests.withColumn("typed", nullif(_normalise_text("org_code"), lit("")))
    )
    max_code_length = normalised_orgs.select(F.max(length("code"))).scalar()
    code_like = when(length("typed") <= max_code_length + 1, col("typed"))
    distinct_inputs = (
        inputs.select("typed").dropna().distinct().withColumn("code_like", code_like)
    )

    match_kinds, org_key_exprs, input_key_exprs = zip(*_MATCH_STRATEGIES)
    match_index = (
        _explode_match_keys(normalised_orgs, org_key_exprs)
        .groupBy("way", "key")
        .agg(count("*").alias("n"), F.min("org_code").alias("lowest"))
    )
    matches = (
        _explode_match_keys(distinct_inputs, input_key_exprs)
        .join(match_index, ["way", "key"])
        .groupBy("typed", get(lit(list(match_kinds)), "way").alias("match_kind"))
        .agg(F.sum("n").alias("n_candidates"), F.min("lowest").alias("suggested_code"))
    )
    best_matches = checkpoint(first_per_key(matches, ["typed"], ["match_kind"]))
    suggestions = lookup_join(inputs, best_matches, ["typed"], "left").drop("typed")
    return suggestions.fillna({"match_kind": "none", "n_candidates": 0})


def _normalise_text(column: str) -> Column:
    return translate(column, ascii_lowercase + _SPACES, ascii_uppercase)


def _explode_match_keys(df: DataFrame, key_exprs: tuple[str, ...]) -> DataFrame:
    per_strategy = df.selectExpr(
        "*", f"posexplode(array({', '.join(key_exprs)})) AS (way, keys)"
    )
    return per_strategy.withColumn("key", explode("keys")).drop("keys")
