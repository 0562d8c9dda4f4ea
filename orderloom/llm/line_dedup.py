"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is an exact set-similarity join (Xiao, Wang, Lin and Yu 2008) using built-in SQL functions:

1. Sort tokens rarest first, and deduplicate lines with identical token sets, keeping the earliest.
2. Generate candidate pairs from similarly sized sets that share a prefix token and pass the length, positional
   and bitmap filters (Sandes, Teodoro and Melo 2020). None of these filters causes false negatives.
3. Verify candidates against the actual words, and remove the later line of each match.

A large cluster of near duplicates would produce quadratically many candidates. To avoid this, lines in a hot
bucket are first compared only with its earliest line, and those removed are never paired with each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import all_of, any_of, exprs, comma_separated
from orderloom.llm.cluster import settle, materialize_with_cleanup
from orderloom.llm.documents import (
    DOCUMENT_KEY,
    with_columns_evaluated_once,
    prepare_documents,
)
from orderloom.operators.joins import Lookup, sparse_join, look_up, bitmap_filter
from orderloom.session import temporary_settings
from orderloom.storage.scratch import materialize, new_scratch_path, scratch_scope

# A ranked token packs its log frequency into the high bits and a short hash into the low bits. Colliding words
# still count separately within a line, so collisions can add candidates but never cause false negatives.
_HASH_BITS = 26
_LEVEL_BITS = 32 - _HASH_BITS
_LOWEST_LEVEL = -(2 ** (_LEVEL_BITS - 1))
_LEVELS_PER_DOUBLING = 2
_CELLS_PER_PAGE = 4096
_MAX_SET_SIZE = 2**31 - 1
# The bitmap filter is weak for long lines. Their prefix is extended by one for each run of this many tokens,
# and each extension requires a pair to share one more token.
_TOKENS_PER_PREFIX_EXTENSION = 96
# A line's sketch hashes a few adjacent token pairs at the end of its prefix, skipping the very rare words where
# near duplicates tend to differ. Each hash is a bucket, which is hot if it has at least _HOT_BUCKET_SIZE lines.
_SKETCH_SIZE = 5
_HOT_BUCKET_SIZE = 32
# Hashes compress poorly, and compressing them takes longer than writing them as is.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
# Each task aggregates far more distinct hashes than the 65,536 that Spark's fast hash map holds by default.
_HASH_MAP_CAPACITY_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"}


@dataclass(frozen=True)
class LineMatching:
    """Two lines match if the Jaccard similarity of their lowercased word sets is at least `threshold`.

    Lines with fewer than `min_tokens` distinct words never match; by default this excludes only blank lines.
    Word frequencies are counted in `rarity_cells` hashed counters, rounded up to a power of two. This bounds the
    table sent to executors, at one byte per cell, and only affects speed: any fixed token order finds all matches.
    """

    threshold: float = 0.8
    min_tokens: int = 1
    rarity_cells: int = 2**22

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.min_tokens < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and min_tokens must be positive."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def dedup_lines(docs: DataFrame, config: LineMatching = LineMatching()) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines`, `n_removed` and `removed_lines` for each input row.

    Lines are split on \\n and numbered from 0. A line is removed if it matches any earlier line, even one
    that is itself removed. Lines are ordered by `doc_id` (nulls last), then by line number; different
    texts with the same id are ordered by hash. Blank lines are kept, and null text stays null and has
    no lines. Duplicate rows get identical results, other columns are ignored, and empty input
    returns no rows.
    """
    return _remove_duplicate_lines(docs, config).selectExpr(
        "doc_id",
        "remaining AS text",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineMatching = LineMatching()
) -> DataFrame:
    """Replace each row's text with the `dedup_lines` result, dropping rows that lose all their words."""
    cleaned = _remove_duplicate_lines(docs, config).filter(
        r"size(removed_lines) = 0 OR remaining RLIKE r'[^\x20\x09-\x0D]'"
    )
    return cleaned.select(
        F.col("original").withField("text", F.col("remaining")).alias("row")
    ).select("row.*")


def _remove_duplicate_lines(docs: DataFrame, config: LineMatching) -> DataFrame:
    prepared = prepare_documents(docs)
    kept_lines = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _kept_lines(prepared.select(*DOCUMENT_KEY, "text"), config),
    )
    joined = sparse_join(
        prepared.select(*DOCUMENT_KEY, "doc_id", "original"), kept_lines, DOCUMENT_KEY
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(joined, lines=r"split(original.text, '\n')"),
        remaining=r"if(kept IS NULL, original.text, array_join(transform(kept, line_no -> lines[line_no]), '\n'))",
        n_lines="bigint(if(original.text <> '', size(lines), 0))",
        removed_lines="coalesce(array_except(sequence(0, size(lines) - 1), kept), array())",
    )


def _kept_lines(texts: DataFrame, config: LineMatching) -> DataFrame:
    """Return the line numbers to keep for each document that has at least one line removed."""
    sets, line_counts = _token_sets_and_line_counts(texts, config)
    hot_duplicates = settle(
        _verify_pairs(_hot_bucket_candidates(sets, config), texts, config)
    )
    remaining, removed = (
        sets.join(hot_duplicates, "set_id", how) for how in ("left_anti", "left_semi")
    )
    prefix_duplicates = _verify_pairs(
        _with_lines(_prefix_candidates(remaining, settle(removed), config), sets),
        texts,
        config,
    )
    unique_lines = sets.join(
        settle(prefix_duplicates.union(hot_duplicates)), "set_id", "left_anti"
    ).select("line.*")
    by_document = unique_lines.unionByName(
        line_counts, allowMissingColumns=True
    ).groupBy(*DOCUMENT_KEY)
    line_numbers = by_document.agg(
        *exprs("sort_array(collect_list(line_no)) AS kept", "max(n_lines) AS n_lines")
    )
    return line_numbers.filter("size(kept) < n_lines").drop("n_lines")


def _token_sets_and_line_counts(
    texts: DataFrame, config: LineMatching
) -> tuple[DataFrame, DataFrame]:
    """Return the `_token_sets` and each document's `n_lines`, tokenizing once and then freeing the intermediate data."""
    spark = texts.sparkSession
    sets_path = new_scratch_path(spark)
    line_counts_path = new_scratch_path(spark)
    with scratch_scope(spark):
        lines = materialize(_hash_lines(texts, config), **_PLAIN_PARQUET_OPTIONS)
        line_counts = (
            lines.select("line.*")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.expr("max(line_no) + 1 AS n_lines"))
        )
        return settle(
            _token_sets(lines, config), sets_path, **_PLAIN_PARQUET_OPTIONS
        ), settle(line_counts, line_counts_path)


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line, with its position in the corpus (`line`) and its raw text (`spelling`)."""
    lines = texts.selectExpr(
        *DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line_no, spelling)"
    )
    return lines.selectExpr(
        f"struct({comma_separated(DOCUMENT_KEY)}, line_no) AS line", "spelling"
    )


def _pieces(line: str) -> str:
    """Build SQL that splits a line into lowercased words. Cheaper than a regex, but repeated whitespace yields ''."""
    whitespace_chars = [f"chr({ord(char)})" for char in "\t\v\f\r"]
    normalized = line
    for char in whitespace_chars:
        normalized = f"replace({normalized}, {char}, ' ')"
    needs_normalizing = any_of(f"contains({line}, {char})" for char in whitespace_chars)
    return f"split(lower(if({needs_normalizing}, {normalized}, {line})), ' ')"


def _hash_lines(texts: DataFrame, config: LineMatching) -> DataFrame:
    """Return each `line` with short hashes of its distinct `words`, plus their `digest` and bitmap.

    Lines too short to match get a unique digest and no words. Spark evaluates higher-order functions and
    their inputs without codegen. Each array is therefore a separate, null-free column, which lets generated
    code sort it as primitives.
    """
    hashes = f"array_remove(array_distinct(transform({_pieces('spelling')}, word -> xxhash64(word))), xxhash64(''))"
    # A zero sentinel separates negative from positive hashes. Each group flips bits in its own half of the bitmap.
    sorted_hashes = _explode_lines(texts).selectExpr(
        "line", f"sort_array(concat({hashes}, array(0L))) AS hashes"
    )
    sentinel_pos = "int(array_position(hashes, 0L))"
    can_match = f"size(hashes) > {config.min_tokens}"
    split_hashes = sorted_hashes.selectExpr(
        "*", "transform(hashes, word -> hash(word)) AS short"
    ).selectExpr(
        "line",
        f"if({can_match}, xxhash64(hashes), xxhash64(line)) AS digest",
        f"slice(short, 1, if({can_match}, {sentinel_pos} - 1, 0)) AS below",
        f"slice(short, {sentinel_pos} + 1, if({can_match}, size(hashes), 0)) AS above",
    )
    return split_hashes.selectExpr(
        "line",
        "digest",
        "aggregate(below, 0L, (bits, word) -> bits ^ shiftleft(1L, word)) AS low",
        "aggregate(above, 0L, (bits, word) -> bits ^ shiftleft(1L, word)) AS high",
        "concat(below, above) AS words",
    )


def _build_frequency_table(lines: DataFrame, num_pages: int) -> Column:
    """Build a scalar subquery with one byte per cell: the log-scaled count of lines containing that cell's words."""
    cell = F.expr(f"word & {num_pages * _CELLS_PER_PAGE - 1} AS cell")
    counts = lines.selectExpr("explode(words) AS word").groupBy(cell).count()
    level = f"least({2**_LEVEL_BITS - 1}, {_LEVELS_PER_DOUBLING} * log2(count))"
    sparse_pages = counts.groupBy(F.expr(f"cell DIV {_CELLS_PER_PAGE} AS id")).agg(
        F.expr(
            f"sort_array(collect_list(shiftleft(cell % {_CELLS_PER_PAGE}, 8) | int({level}))) AS entries"
        )
    )
    # Empty cells are never looked up, so each entry can simply backfill the gap before it.
    gap = "shiftright(entry, 8) - coalesce(shiftright(get(entries, i - 1), 8), -1)"
    signed_level = f"tinyint((entry & 127) + {_LOWEST_LEVEL})"
    levels = f"flatten(transform(entries, (entry, i) -> array_repeat({signed_level}, {gap})))"
    all_pages = lines.sparkSession.range(num_pages).join(
        sparse_pages.selectExpr("id", f"{levels} AS levels"), "id", "left"
    )
    padded = f"slice(concat(coalesce(levels, array()), array_repeat(0Y, {_CELLS_PER_PAGE})), 1, {_CELLS_PER_PAGE})"
    with temporary_settings(lines.sparkSession, _HASH_MAP_CAPACITY_CONF):
        dense_pages = settle(all_pages.selectExpr("id", f"{padded} AS levels"))
    return dense_pages.selectExpr(
        "flatten(sort_array(collect_list(struct(id, levels))).levels)"
    ).scalar()


def _token_sets(lines: DataFrame, config: LineMatching) -> DataFrame:
    """Return the earliest `_hash_lines` row per token set, with the set's `size`, `prefix`, `sketch` and bitmap.

    Set ids are only stable once the result is materialized.
    """
    num_pages = 2 ** ((config.rarity_cells - 1) // _CELLS_PER_PAGE).bit_length()
    # The low bits of the word hash select its cell. Setting all other bits gives a negative index from the end.
    level = f"element_at(rarity, word | {-num_pages * _CELLS_PER_PAGE})"
    rank = f"shiftleft({level}, {_HASH_BITS}) | shiftrightunsigned(word, {_LEVEL_BITS})"
    # A lambda cannot contain a subquery, so pass it in through a temporary column.
    ranked = lines.withColumn(
        "rarity", _build_frequency_table(lines, num_pages)
    ).selectExpr(
        "* EXCEPT (rarity, words)",
        f"sort_array(transform(words, word -> coalesce({rank}, 0))) AS tokens",
    )
    signatures = ranked.selectExpr(
        "* EXCEPT (tokens)",
        "size(tokens) AS size",
        f"slice(tokens, 1, {_prefix_length('size(tokens)', config)}) AS prefix",
        f"{_sketch('tokens', config)} AS sketch",
    )
    first_line = F.expr("min(struct(line, prefix, sketch)) AS first")
    distinct_sets = signatures.groupBy("digest", "size", "low", "high").agg(first_line)
    return distinct_sets.selectExpr(
        "monotonically_increasing_id() AS set_id", "first.*", "size", "low", "high"
    )


def _sketch(tokens: str, config: LineMatching) -> str:
    """Build SQL that hashes adjacent token pairs from the rarer half. Selecting them by index avoids a lambda."""
    half = f"int(size({tokens}) DIV 2)"
    start = f"greatest(0, least({_prefix_length(f'size({tokens})', config)} - 1, {half} - {_SKETCH_SIZE}))"
    adjacent_pairs = pairwise(
        f"get({tokens}, {start} + {offset})" for offset in range(_SKETCH_SIZE + 1)
    )
    return f"slice(array({comma_separated(f'hash({left}, {right})' for left, right in adjacent_pairs)}), 1, {half})"


def _prefix_extension(size: str, config: LineMatching) -> str:
    numer, denom = config.ratio
    return f"({size} * {numer}L DIV {denom * _TOKENS_PER_PREFIX_EXTENSION})"


def _prefix_length(size: str, config: LineMatching) -> str:
    numer, denom = config.ratio
    return f"int({size} * {denom - numer}L DIV {denom} + 1 + {_prefix_extension(size, config)})"


def _candidate_filter(config: LineMatching) -> str:
    """Build a SQL predicate that applies the length and bitmap filters to the sets aliased `one` and `other`."""
    numer, denom = config.ratio
    hamming_distance = (
        "bit_count(one.low ^ other.low) + bit_count(one.high ^ other.high)"
    )
    return all_of(
        [
            f"{denom}L * least(one.size, other.size) >= {numer}L * greatest(one.size, other.size)",
            f"{denom + numer}L * ({hamming_distance}) <= {denom - numer}L * (one.size + other.size)",
        ]
    )


def _hot_bucket_candidates(sets: DataFrame, config: LineMatching) -> DataFrame:
    """Pair the earliest line in each hot bucket with every `later` member that passes the candidate filter."""
    members = sets.selectExpr(
        "line", "set_id", "size", "low", "high", "explode(sketch) AS crowd"
    )
    with temporary_settings(sets.sparkSession, _HASH_MAP_CAPACITY_CONF):
        hot_buckets = settle(
            members.groupBy("crowd").count().filter(f"count >= {_HOT_BUCKET_SIZE}")
        )
    members = settle(bitmap_filter(members, Lookup(hot_buckets, ["crowd"])))
    member_struct = "struct(line, set_id, size, low, high)"
    earliest = members.groupBy("crowd").agg(F.expr(f"min({member_struct}) AS other"))
    pairs = look_up(members, Lookup(earliest, ["crowd"]), spread_by=["set_id"])
    pairs = pairs.selectExpr(f"{member_struct} AS one", "other")
    candidates = pairs.filter(
        f"one.set_id <> other.set_id AND {_candidate_filter(config)}"
    )
    return candidates.selectExpr(
        "other.line AS earlier", "one.line AS later", "one.set_id"
    ).distinct()


def _build_postings(sets: DataFrame, config: LineMatching) -> DataFrame:
    """Build one posting per prefix token that can produce a match, with its maximum match size (`largest_partner`).

    The join `key` packs the token (high bits) with the lower bound of a size class (low bits), so sets of very
    different sizes never join. A set is indexed in its own class, and in the next if a match could be that large.
    """
    numer, denom = config.ratio
    class_bits = max(1, ((denom - 1) // numer).bit_length())
    size_class = (
        f"shiftleft(1L, int((length(bin(size)) - 1) DIV {class_bits}) * {class_bits})"
    )
    # Upper bound on the overlap, provided that at most `_prefix_extension` shared tokens precede this one.
    max_overlap = f"size - place + {_prefix_extension('size', config)}"
    positional_bound = f"{denom + numer}L * ({max_overlap}) DIV {numer} - size"
    length_bound = f"{denom}L * size DIV {numer}"
    # A set too small to match one with an extra token only matches identical sets, which are already deduplicated.
    sets_by_class = sets.filter(f"{denom}L * size >= {numer}L * (size + 1)").selectExpr(
        "*",
        f"explode(array({size_class}, shiftleft({size_class}, {class_bits}))) AS smallest",
    )
    postings = sets_by_class.selectExpr("*", "posexplode(prefix) AS (place, token)")
    postings = postings.selectExpr(
        "*",
        f"least({positional_bound}, {length_bound}, {_MAX_SET_SIZE}) AS largest_partner",
    )
    # A word at the lowest frequency level occurs only once, so no other line contains it.
    is_shared = f"shiftright(token, {_HASH_BITS}) > {_LOWEST_LEVEL}"
    filtered_postings = postings.filter(
        f"{is_shared} AND smallest <= greatest(size, largest_partner)"
    )
    join_key = "shiftleft(bigint(token), 32) | smallest AS key"
    return filtered_postings.selectExpr(
        join_key, "set_id", "line.id_key", "size", "largest_partner", "low", "high"
    )


def _prefix_candidates(
    remaining: DataFrame, removed: DataFrame, config: LineMatching
) -> DataFrame:
    """Return the set id pairs that pass the filters, except those with an already removed line in the later document."""
    extension = _prefix_extension("least(one.size, other.size)", config)
    sizes_compatible = (
        "one.size <= other.largest_partner AND other.size <= one.largest_partner"
    )
    in_class_of_larger = (
        f"greatest(one.size, other.size) >= (one.key & {_MAX_SET_SIZE})"
    )

    def join_postings(
        left: DataFrame, right: DataFrame, order_condition: str
    ) -> DataFrame:
        condition = all_of(
            [
                "one.key = other.key",
                order_condition,
                sizes_compatible,
                _candidate_filter(config),
                in_class_of_larger,
            ]
        )
        pairs = left.alias("one").join(right.alias("other"), F.expr(condition))
        return pairs.selectExpr(
            "one.set_id AS one_id", "other.set_id AS other_id", f"{extension} AS extra"
        )

    remaining = _build_postings(remaining, config)
    removed = _build_postings(removed, config)
    # The self-join reuses one shuffle for both sides. Few remaining sets share a token with a removed set.
    pairs = join_postings(remaining, remaining, "one.set_id < other.set_id")
    pairs = pairs.union(
        join_postings(
            removed,
            bitmap_filter(remaining, Lookup(removed, ["key"])),
            "one.id_key <= other.id_key",
        )
    )
    return (
        pairs.groupBy("one_id", "other_id", "extra")
        .count()
        .filter("count > extra")
        .select("one_id", "other_id")
    )


def _with_lines(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Resolve each candidate pair to its `earlier` and `later` line, along with the later line's `set_id`."""
    lookups = (
        Lookup(
            sets.selectExpr(f"set_id AS {side}_id", f"struct(line, set_id) AS {side}"),
            [f"{side}_id"],
        )
        for side in ("one", "other")
    )
    pairs = look_up(
        candidates, *lookups, spread_by=candidates.columns, compute_once=True
    )
    later = "inline(array(greatest(one, other))) AS (later, set_id)"
    return pairs.selectExpr("least(one, other).line AS earlier", later)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LineMatching
) -> DataFrame:
    """Return the `set_id` of each pair whose actual words meet the threshold. Only candidate lines are shuffled."""
    numer, denom = config.ratio
    pairs = settle(pairs)
    line_keys = pairs.selectExpr("explode(array(earlier, later)) AS line")
    candidate_docs = bitmap_filter(
        texts, Lookup(line_keys.select("line.id_key"), ["id_key"])
    )
    lines = bitmap_filter(
        _explode_lines(candidate_docs), Lookup(line_keys, ["line"])
    ).distinct()
    sized_lines = settle(
        lines.selectExpr("*", f"{_distinct_word_count('spelling')} AS size")
    )
    lookups = (
        Lookup(sized_lines.toDF(side, f"{side}_spelling", f"{side}_size"), [side])
        for side in ("earlier", "later")
    )
    pair_texts = with_columns_evaluated_once(
        look_up(pairs, *lookups, spread_by=["earlier", "later"]),
        both="concat(earlier_spelling, ' ', later_spelling)",
    )
    is_similar = f"{denom + numer}L * {_distinct_word_count('both')} <= {denom}L * (earlier_size + later_size)"
    return pair_texts.filter(is_similar).select("set_id").distinct()


def _distinct_word_count(line: str) -> str:
    """Build SQL that counts the distinct words in a line."""
    return f"size(array_except({_pieces(line)}, array('')))"
