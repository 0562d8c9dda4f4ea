"""Entity resolution tests. All names, addresses and emails are synthetic, and misspellings are intentional."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pyarrow as pa

from orderloom.matching import linkage, near_duplicates
from orderloom.matching.clusters import cluster_customers
from orderloom.matching.queries import customer_record_linkage
from orderloom.schemas import D_CUSTOMER, EXT_CUSTOMERS, F_ORDER
from orderloom.statements import statement
from tests.comparing import (
    assert_distinct_ids,
    assert_matches_sql,
    assert_rows,
    collect_rows,
)
from tests.marketplace import make_df


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def generate_customer_records(people: int) -> list[dict]:
    """Generate one record per person plus up to two noisy duplicates. `customer_id` is the ground truth."""
    rng = random.Random(1)

    def random_word() -> str:
        return "".join(
            rng.choice("bdfklmnprstv") + rng.choice("aeiouë") for _ in range(3)
        ).title()

    def drop_random_char(name: str) -> str:
        index = rng.randrange(len(name))
        return name[:index] + name[index + 1 :]

    given_names = [random_word() for _ in range(40)]
    family_names = [random_word() for _ in range(150)]
    records, household = [], {}
    for i in range(people):
        if not household or rng.random() > 0.1:
            family_name = rng.choice(family_names)
            household = {
                "customer_address": f"{i} {random_word()} Row",
                "customer_email": f"{random_word()}@example.test",
            }
        name = f"{rng.choice(given_names)} {family_name}"
        birthday = date(1950, 1, 1) + timedelta(rng.randrange(20_000))
        person = household | {
            "customer_id": i,
            "customer_name": name,
            "customer_birthday": birthday,
        }
        perturbations = [
            {"customer_name": drop_random_char(name)},
            {"customer_name": name.upper().replace("Ë", "E\u0308")},
            {"customer_email": f"{random_word()}@example.test"},
            {"customer_address": f"{i} {random_word()} Quay"},
            {"customer_birthday": rng.choice([None, date(1900, 1, 1)])},
        ]
        num_duplicates = rng.choice([0, 0, 1, 2])
        records += [
            person,
            *(
                person | rng.choice(perturbations) | rng.choice(perturbations)
                for _ in range(num_duplicates)
            ),
        ]
    return records


def get_pairs_within_groups(memberships) -> set[tuple[int, int]]:
    members_by_group = defaultdict(list)
    for group, member in sorted(memberships):
        members_by_group[group].append(member)
    return {
        pair
        for members in members_by_group.values()
        for pair in combinations(members, 2)
    }


def test_near_duplicate_pairs_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product("aя😀 ", repeat=length)
    ] + ["aя"] * 30
    customers = [
        {"customer_id": i, "customer_name": name} for i, name in enumerate(names)
    ]
    all_pairs = combinations(range(len(names)), 2)
    distances = (
        (left, right, edit_distance(names[left], names[right]))
        for left, right in all_pairs
    )
    pairs_df = near_duplicates.find_near_duplicate_pairs(
        make_df(spark, D_CUSTOMER, *customers)
    )
    assert_rows(
        pairs_df,
        "left_id right_id name_distance",
        *(pair for pair in distances if pair[2] <= 1),
    )


def test_clustering_is_transitive_and_ignores_blank_and_placeholder_values(spark):
    placeholder_birthday = date(1900, 1, 1)
    customers = [
        {"customer_name": "Ann", "customer_email": "a@example.test"},
        {"customer_name": "Ben", "customer_email": " A@Example.test"},
        {"customer_name": "Ben", "customer_email": " "},
        {
            "customer_name": "Cy",
            "customer_email": " ",
            "customer_birthday": placeholder_birthday,
        },
        {
            "customer_name": "Cy",
            "customer_email": None,
            "customer_birthday": placeholder_birthday,
        },
    ]
    customers_df = make_df(
        spark,
        D_CUSTOMER,
        *(row | {"customer_id": i} for i, row in enumerate(customers, 1)),
    )
    clusters_df = cluster_customers(
        customers_df, make_df(spark, F_ORDER, {"customer_id": 3})
    )
    expected = [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 4, 0), (5, 5, 0)]
    assert_rows(clusters_df, "customer_id cluster_id cluster_orders", *expected)


def test_pair_counts_match_brute_force(spark):
    rng = random.Random(1)
    profiles = {
        tuple(rng.choice(["a", "b", None]) for _ in linkage.FIELDS) for _ in range(60)
    }
    expected = np.zeros(2 ** len(linkage.FIELDS))
    for left, right in combinations(profiles, 2):
        expected[
            sum(
                1 << bit
                for bit, values in enumerate(zip(left, right))
                if values in [("a", "a"), ("b", "b")]
            )
        ] += 1
    records = [
        {"source": "src1", "profile": dict(zip(linkage.FIELDS, profile))}
        for profile in profiles
    ]
    assert (
        linkage.count_pairs(
            spark.createDataFrame(pa.Table.from_pylist(records))
        ).tolist()
        == expected.tolist()
    )


def test_linkage_meets_precision_and_recall_with_noisy_records_and_shared_households(
    spark,
):
    records = generate_customer_records(people=1500)
    sources = {
        name: make_df(spark, EXT_CUSTOMERS, *records[start::2])
        for start, name in enumerate(["src1", "ext"])
    }
    linked_rows = collect_rows(
        linkage.link_records(sources), "record_id", "customer_id", "person_id"
    )
    true_pairs = get_pairs_within_groups(
        (customer_id, record_id) for record_id, customer_id, _ in linked_rows
    )
    predicted_pairs = get_pairs_within_groups(
        (person_id, record_id) for record_id, _, person_id in linked_rows
    )
    assert len(true_pairs & predicted_pairs) >= 0.98 * len(predicted_pairs)
    assert len(true_pairs & predicted_pairs) >= 0.95 * len(true_pairs)


def test_best_match_prefers_exact_duplicate_then_highest_agreement(spark):
    person = {
        "customer_name": "Zed Last",
        "customer_email": "zed@example.test",
        "customer_address": "9 End Road",
    }
    other_email = {"customer_email": "z@example.test"}
    upper_name = {"customer_name": "ZED LAST"}
    variants = [
        person | row | {"customer_id": i}
        for i, row in enumerate([other_email, upper_name, {}, {}], -4)
    ]
    linked_df = linkage.link_records(
        {
            "ext": make_df(
                spark, EXT_CUSTOMERS, *generate_customer_records(people=300), *variants
            )
        }
    )
    matches = sorted(
        collect_rows(
            linked_df.filter("customer_id < 0"),
            "record_id",
            "matched_record_id",
            "log_odds",
        )
    )
    assert [match[:2] for match in matches] == [(1, 2), (2, 3), (3, 4), (4, 3)]
    assert matches[0][2] < matches[1][2] == matches[2][2]


def test_linkage_returns_unique_records_matched_within_same_person(spark, folder):
    linked_df = customer_record_linkage(spark, folder)
    ignored_columns = ["agreeing_fields", "score", "log_odds"]
    connection = assert_matches_sql(
        linked_df, statement("customer_records"), folder, ignored_columns
    )
    assert_distinct_ids(connection, "record_id")
    rows = collect_rows(
        linked_df, "record_id", "person_id", "matched_record_id", "score"
    )
    person_by_record = {record_id: person_id for record_id, person_id, *_ in rows}
    for record_id, person_id, matched_id, score in rows:
        if matched_id is None:
            assert (person_id, score) == (record_id, None)
        else:
            assert (
                matched_id != record_id
                and person_by_record[matched_id] == person_id <= record_id
            )
            assert linkage.MATCH_THRESHOLD <= score <= 1
