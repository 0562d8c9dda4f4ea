"""Find customer pairs with the same birthday and names within an edit distance of one.

Cost scales with the number of matching pairs, not the number of customers sharing a birthday. Rows
are grouped by birthday and name into distinct spellings, spellings are joined on wildcard masks that
imply a match, and matching spellings are expanded back into row pairs block by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions.dates import UNKNOWN_BIRTHDAY
from orderloom.functions.rows import exprs
from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.skew import materialize_if_large

# Rows with the same spelling are split into blocks of about this size, so pairing can run across tasks.
BLOCK_ROWS = 256


def find_near_duplicate_pairs(customers: DataFrame) -> DataFrame:
    """Return each near-duplicate pair once, with the name edit distance in code points and an email match flag."""
    valid_customers = customers.filter(
        f"customer_name <> '' AND customer_birthday <> {UNKNOWN_BIRTHDAY}"
    ).selectExpr(
        "customer_id AS id",
        "customer_name AS name",
        "customer_birthday AS birthday",
        "customer_email AS email",
    )
    spellings = materialize_if_large(
        valid_customers.groupBy("birthday", "name").agg(
            *exprs(
                "min(id) AS spelling",
                "count(*) AS holders",
                f"ceil(count(*) / {BLOCK_ROWS}) AS blocks",
            )
        )
    )
    customer_blocks = materialize_if_large(
        look_up(
            valid_customers, Lookup(spellings, ["birthday", "name"]), spread_by=["id"]
        ).selectExpr(
            "spelling",
            "pmod(xxhash64(id), blocks) AS block",
            "struct(id, name, birthday, email) AS person",
        )
    )

    exact_matches = spellings.filter("holders > 1").selectExpr(
        "spelling", "spelling AS partner", "blocks"
    )
    pair_blocks = exact_matches.union(_find_single_edit_pairs(spellings)).selectExpr(
        "spelling", "partner", "explode(sequence(0L, blocks - 1)) AS block"
    )
    left_df = look_up(
        customer_blocks.drop("block"),
        Lookup(pair_blocks, ["spelling"]),
        spread_by=["person.id"],
    )
    pairs = left_df.join(
        customer_blocks.selectExpr("spelling AS partner", "block", "person AS other"),
        ["partner", "block"],
    )
    # Masks are joined by hash, so verify the edit distance to rule out collisions.
    return (
        pairs.filter(
            "(spelling <> partner OR person.id < other.id) AND person.birthday = other.birthday"
        )
        .selectExpr(
            "least(person.id, other.id) AS left_id",
            "greatest(person.id, other.id) AS right_id",
            "levenshtein(person.name, other.name, 1) AS name_distance",
            "coalesce(person.email = other.email, false) AS same_email",
        )
        .filter("name_distance >= 0")
    )


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return pairs of spellings one edit apart, with the block count of `partner`.

    A mask is the prefix and suffix around one character or insertion point. Two distinct names share a
    mask if and only if they are one edit apart, so the alphabet size bounds the number of names per mask.
    """
    prefix = "left(name, cut DIV 2)"
    suffix = "substring(name, (cut + 1) DIV 2 + 1)"
    masks = spellings.selectExpr(
        "*", "explode(sequence(0, 2 * length(name))) AS cut"
    ).selectExpr(
        "spelling", "blocks", f"xxhash64(birthday, {prefix}, {suffix}) AS mask"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    right_masks = masks.selectExpr("spelling AS partner", "blocks", "mask").hint(
        "merge"
    )
    matches = (
        masks.drop("blocks").join(right_masks, "mask").filter("spelling < partner")
    )
    return matches.select("spelling", "partner", "blocks").distinct()
