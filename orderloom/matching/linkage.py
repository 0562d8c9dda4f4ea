"""Unsupervised probabilistic record linkage for customer records.

Implements the Fellegi-Sunter model ("A theory for record linkage", 1969), fitted by expectation
maximisation (EM). Each record pair has an agreement pattern: the set of fields on which it agrees.
The model needs only the pair count per pattern, which can be derived exactly from group sizes, so it
trains on all pairs without generating them. Patterns that imply a match are then used as join keys.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import UNKNOWN_BIRTHDAY
from orderloom.functions.rows import comma_separated, names_where, stack_expr
from orderloom.functions.text import normalize_text, strip_accents
from orderloom.operators.components import (
    find_connected_components,
    build_edges_by_key,
    with_component_totals,
)
from orderloom.operators.joins import Lookup, look_up, union_all
from orderloom.operators.numbering import add_global_row_number
from orderloom.operators.skew import materialize_if_large
from orderloom.schemas import CUSTOMER_DETAILS
from orderloom.storage.scratch import materialize

RECORD_COLUMNS = (
    "source",
    "customer_id",
    *(column.name for column in CUSTOMER_DETAILS),
)
# Field sets are bitmasks in this order. The name is split into two fields so that a typo affects only one.
FIELDS = ("given_name", "family_name", "email", "birthday", "address")
# Household members can share the other three fields, so a match requires at least one of these.
PERSONAL_FIELDS = ("given_name", "birthday")
MATCH_THRESHOLD = 0.9
EM_STEPS = 100

_FIELD_SETS = np.arange(2 ** len(FIELDS))
# Indicator matrix: entry (s, f) is 1 if field set s contains field f.
_FIELD_MEMBERSHIP = (_FIELD_SETS[:, None] >> np.arange(len(FIELDS))) & 1


def link_records(
    customers_by_source: Mapping[str, DataFrame], threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return one row per distinct customer record, with its `person_id` and best match.

    `person_id` is the smallest `record_id` in the record's connected component. `matched_record_id` is
    the match with the highest `log_odds`, with exact duplicates taking precedence, and `score` is the
    corresponding probability. These three columns are null for unmatched records.
    """
    source_records = union_all(
        [
            df.selectExpr(f"'{source}' AS source", *RECORD_COLUMNS[1:])
            for source, df in customers_by_source.items()
        ]
    )
    records = add_global_row_number(
        _with_profile(source_records.distinct()), RECORD_COLUMNS, "node"
    )
    matches = materialize(
        _score_links(records, estimate_match_log_odds(count_pairs(records)), threshold)
    )

    directions = [("node", "neighbour"), ("neighbour", "node")]
    best_matches = (
        matches.selectExpr(
            "is_twin",
            "log_odds",
            "agreeing_fields",
            stack_expr(directions, ["node", "partner"]),
        )
        .groupBy("node")
        .agg(
            F.expr(
                "min(struct(NOT is_twin, -log_odds AS negated, partner, agreeing_fields)) AS link"
            )
        )
    )
    persons = with_component_totals(
        find_connected_components(
            records.select("node"), matches.select("node", "neighbour")
        ),
        "min(node) AS person_id",
    )
    return (
        records.join(persons, "node")
        .join(best_matches, "node", "left")
        .selectExpr(
            "node AS record_id",
            *RECORD_COLUMNS,
            "person_id",
            "link.partner AS matched_record_id",
            "link.agreeing_fields",
            "1 / (1 + exp(link.negated)) AS score",
            "-link.negated AS log_odds",
        )
    )


def count_pairs(records: DataFrame) -> np.ndarray:
    """Count the record pairs with each exact agreement pattern.

    Profiles are deduplicated per source so that a heavily duplicated record cannot dominate the counts.
    """
    profiles = records.select("source", "profile").distinct()
    groups = (
        _hash_field_sets(profiles, _FIELD_SETS)
        .groupBy("field_set", "value")
        .agg(F.expr("count(*) AS size"))
    )
    totals = (
        groups.filter("size > 1")
        .groupBy("field_set")
        .agg(F.expr("sum(CAST(size AS decimal(19)) * (size - 1))"))
    )
    inclusive_counts = {
        field_set: int(ordered_pairs or 0) // 2
        for field_set, ordered_pairs in totals.collect()
    }
    # Apply inclusion-exclusion using Python integers, which cannot overflow.
    exact_counts = [
        sum(
            (-1) ** (superset ^ mask).bit_count() * count
            for superset, count in inclusive_counts.items()
            if superset & mask == mask
        )
        for mask in _FIELD_SETS.tolist()
    ]
    return np.array(exact_counts, dtype=float).clip(min=0)


def estimate_match_log_odds(pair_counts: np.ndarray) -> np.ndarray:
    """Estimate the log-odds of a match for each agreement pattern using EM."""

    def expected_pair_counts(
        class_weights: np.ndarray, prior_agreement: float
    ) -> np.ndarray:
        """Return a class's expected pair count per pattern, assuming conditionally independent fields."""
        weighted_counts = pair_counts * class_weights
        agreement = (weighted_counts @ _FIELD_MEMBERSHIP + prior_agreement) / (
            weighted_counts.sum() + 1
        )
        return (weighted_counts.sum() + 1) * np.where(
            _FIELD_MEMBERSHIP, agreement, 1 - agreement
        ).prod(axis=1)

    probabilities = (_FIELD_MEMBERSHIP.mean(axis=1) > 0.5).astype(float)
    for _ in range(EM_STEPS):
        matches = expected_pair_counts(probabilities, 0.9)
        non_matches = expected_pair_counts(1 - probabilities, 0.1)
        probabilities = matches / (matches + non_matches)
    return np.log(matches) - np.log(non_matches)


def derive_matching_rules(log_odds: np.ndarray, threshold: float) -> list[int]:
    """Return the sets of two or more fields whose agreement implies a match, regardless of the other fields."""
    personal_mask = sum(1 << FIELDS.index(name) for name in PERSONAL_FIELDS)
    probabilities = 1 / (1 + np.exp(-log_odds))
    return [
        mask
        for mask in _FIELD_SETS.tolist()
        if mask & personal_mask
        and mask.bit_count() > 1
        and probabilities[_FIELD_SETS & mask == mask].min() >= threshold
    ]


def _with_profile(records: DataFrame) -> DataFrame:
    """Add a `profile` struct of `FIELDS`, normalising case and whitespace and stripping accents from names."""
    tokenized = records.selectExpr(
        "*", f"split({strip_accents(normalize_text('customer_name'))}, ' ', 2) AS words"
    )
    field_exprs = (
        "get(words, 0)",
        "get(words, 1)",
        normalize_text("customer_email"),
        f"nullif(customer_birthday, {UNKNOWN_BIRTHDAY})",
        normalize_text("customer_address"),
    )
    profile_fields = comma_separated(
        f"{expr} AS {name}" for name, expr in zip(FIELDS, field_exprs)
    )
    return tokenized.selectExpr(*RECORD_COLUMNS, f"struct({profile_fields}) AS profile")


def _hash_field_sets(
    records: DataFrame, field_sets: list[int] | np.ndarray
) -> DataFrame:
    """Explode records by field set and hash each set's fields into `value`, skipping sets that contain a null."""
    in_set_exprs = {
        name: f"field_set & {1 << bit} > 0" for bit, name in enumerate(FIELDS)
    }
    hash_inputs = comma_separated(
        f"if({in_set}, profile.{name}, NULL)" for name, in_set in in_set_exprs.items()
    )
    return (
        records.selectExpr(
            "*",
            f"explode(CAST(array({comma_separated(map(str, field_sets))}) AS array<int>)) AS field_set",
        )
        .filter(
            " AND ".join(
                f"NOT ({in_set} AND profile.{name} IS NULL)"
                for name, in_set in in_set_exprs.items()
            )
        )
        .selectExpr("*", f"xxhash64({hash_inputs}) AS value")
    )


def _score_links(
    records: DataFrame, log_odds: np.ndarray, threshold: float
) -> DataFrame:
    """Link each record to its first exact duplicate and its first match under each rule, then score the links.

    The fields a record shares with its best match form a rule, so one of its links also agrees on those fields.
    """
    rules = derive_matching_rules(log_odds, threshold)
    details_hash = f"xxhash64(to_json(struct({comma_separated(RECORD_COLUMNS[2:])})))"
    profiles = records.selectExpr("node", "profile", f"{details_hash} AS details")
    duplicate_keys = profiles.selectExpr("node", "-1 AS field_set", "details AS value")
    blocking_keys = (
        _hash_field_sets(records, rules)
        .select(*duplicate_keys.columns)
        .union(duplicate_keys)
    )
    candidate_pairs = look_up(
        materialize_if_large(
            build_edges_by_key(blocking_keys, ["field_set", "value"]).distinct()
        ),
        Lookup(profiles, ["node"]),
        Lookup(profiles.toDF("neighbour", "other", "other_details"), ["neighbour"]),
        spread_by=["node"],
    )
    agreement_exprs = {name: f"profile.{name} = other.{name}" for name in FIELDS}
    field_set_expr = " + ".join(
        f"if({agreement_exprs[name]}, {1 << bit}, 0)" for bit, name in enumerate(FIELDS)
    )
    rule_log_odds = comma_separated(
        f"{odds!r}D" if mask in rules else "double(NULL)"
        for mask, odds in enumerate(log_odds.tolist())
    )
    return candidate_pairs.selectExpr(
        "node",
        "neighbour",
        "details = other_details AS is_twin",
        f"{names_where(agreement_exprs)} AS agreeing_fields",
        f"array({rule_log_odds})[{field_set_expr}] AS log_odds",
    ).filter("log_odds IS NOT NULL")
