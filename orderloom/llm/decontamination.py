"""Detect benchmark contamination in documents, including copies with substituted numbers, names and units.

Texts are normalised to templates in which those values are typed placeholders. Sliding windows over
the templates are hash-joined, and each candidate alignment is verified token by token: substitutions
must be consistent. Items without a usable window fall back to an exact match on the full token
sequence. Only built-in SQL functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import exprs, comma_separated
from orderloom.llm.cluster import settle, materialize_with_cleanup
from orderloom.llm.documents import (
    DOCUMENT_KEY,
    with_columns_evaluated_once,
    window_hashes,
    prepare_documents,
)
from orderloom.operators.joins import (
    INPUT_PARTITION_ID,
    Lookup,
    sparse_join,
    look_up,
    bitmap_filter,
)

# Matches words, numbers with their separators, and currency, percent or degree signs adjacent to a number.
_TOKEN = (
    r"[a-zA-Z\p{L}\p{M}]+|\p{N}++(?:[.,]\p{N}++)*+|\p{Sc}(?=\p{N})|(?<=\p{N})[%°\p{Sc}]"
)

# English numbers that are commonly spelt out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of length, mass, volume, time, speed, currency and proportion. Only treated as units after a number.
UNIT_WORDS = """
    mm cm m km millimeters centimeters meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mi mile miles
    mg g kg gram grams kilogram kilograms ton tons tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    mph kph knots cent cents dollar dollars euro euros yen rupees percent degree degrees
""".split()

# Broadcast threshold for the window index. Each window takes under 100 bytes in memory.
MAX_BROADCAST_WINDOWS = 2_000_000


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for matching a benchmark item against a document.

    An item matches if the consistent windows of one alignment cover at least `min_tokens` of its tokens.
    Windows with fewer than `min_literals` non-placeholder tokens, such as a row of figures, are ignored.
    If an item's usable windows cover fewer than `min_tokens` tokens, matching all of those is sufficient.
    """

    window: int = 8
    min_literals: int = 3
    min_tokens: int = 13


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per input row with `doc_id`, a `contaminated` flag and match details.

    `benchmark` must have `item_id` and `text`. `item_ids` lists the matched items in ascending order, and
    `matched_tokens` is the maximum token coverage of any alignment. `reparameterised` is true if some item
    matched only with substituted placeholder values. Any capitalised word is treated as a name; lowercase
    and uppercase copies are also detected. Punctuation and whitespace are ignored.

    An item that is shorter than a window, or has too few literal tokens in every window, matches wherever
    its full token sequence appears contiguously, ignoring case and with no minimum length.

    Null and empty texts are never flagged, and items without tokens match nothing. An item with a null id
    flags the document but is omitted from `item_ids`. Duplicate items count once, duplicate documents get
    identical results, and other columns are ignored. An empty benchmark flags no documents.
    """
    keyed_docs = prepare_documents(docs).select(*DOCUMENT_KEY, "doc_id")
    return keyed_docs.join(
        _find_contaminated_docs(docs, benchmark, rules), DOCUMENT_KEY, "left"
    ).selectExpr(
        "doc_id",
        "matched_tokens IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(matched_tokens, 0L) AS matched_tokens",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the input rows that `detect_contamination` does not flag, unchanged."""
    keyed_docs = prepare_documents(docs).select(*DOCUMENT_KEY, "original")
    docs_with_matches = sparse_join(
        keyed_docs, _find_contaminated_docs(docs, benchmark, rules), DOCUMENT_KEY
    )
    return docs_with_matches.filter("matched_tokens IS NULL").select("original.*")


def with_template(texts: DataFrame) -> DataFrame:
    """Split `text` into `tokens` and add a `template` mapping each to `<number>`, `<name>`, `<unit>` or the word."""
    numbers_sql, units_sql = (
        comma_separated(f"'{word}'" for word in words)
        for words in (NUMBER_WORDS, UNIT_WORDS)
    )

    def is_number_expr(token: str) -> str:
        return rf"({token} RLIKE r'^\p{{N}}' OR lower({token}) IN ({numbers_sql}))"

    # Fast path: the first branch handles nearly all tokens without a regular expression.
    template_token_expr = rf"""CASE
        WHEN token >= 'a' AND token < '{{' AND token NOT IN ({numbers_sql}, {units_sql}) THEN token
        WHEN token RLIKE r'^[\p{{Lu}}\p{{Lt}}](\p{{M}}*$|.*\p{{Ll}})' THEN '<name>'
        WHEN {is_number_expr("token")} THEN '<number>'
        WHEN lower(token) IN ({units_sql}) AND {is_number_expr("get(tokens, i - 1)")} THEN '<unit>'
        WHEN token RLIKE r'^[%°\p{{Sc}}]' THEN '<unit>'
        ELSE lower(token) END"""
    texts = with_columns_evaluated_once(
        texts, tokens=f"regexp_extract_all(text, r'{_TOKEN}', 0)"
    )
    return with_columns_evaluated_once(
        texts, template=f"transform(tokens, (token, i) -> {template_token_expr})"
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return one row of aggregated match details per contaminated document."""
    texts = prepare_documents(docs).select(*DOCUMENT_KEY, "text")

    def build_matches() -> DataFrame:
        variants = settle(_build_item_variants(benchmark, rules))
        matches = _verify_alignments(
            settle(_find_candidate_alignments(texts, variants, rules)),
            texts,
            variants.drop("usable"),
            rules,
        )
        windowless_variants = variants.filter("size(usable) = 0 AND size(tokens) > 0")
        if not windowless_variants.isEmpty():
            exact_matches = _find_exact_matches(texts, windowless_variants, rules)
            matches = matches.select(*exact_matches.columns).union(exact_matches)
        item_matches = (
            matches.selectExpr(
                *DOCUMENT_KEY,
                "covered",
                "exchanged",
                "explode_outer(item_ids) AS item_id",
            )
            .groupBy(*DOCUMENT_KEY, "item_id")
            .agg(*exprs("max(covered) AS covered", "every(exchanged) AS exchanged"))
        )
        return item_matches.groupBy(*DOCUMENT_KEY).agg(
            *exprs(
                "sort_array(collect_list(item_id)) AS item_ids",
                "bigint(max(covered)) AS matched_tokens",
                "some(exchanged) AS reparameterised",
            )
        )

    return materialize_with_cleanup(docs.sparkSession, build_matches)


def _build_item_variants(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build deduplicated case variants of each item: original, lowercase, uppercase, and first letter in either case.

    `form` is the variant's hash key. `usable` lists the start offsets of windows with enough literal tokens.
    """
    case_exprs = (
        f"{case_fn}(text), {case_fn}(left(text, 1)) || substr(text, 2)"
        for case_fn in ("lower", "upper")
    )
    variants_sql = comma_separated(["text", *case_exprs])
    items = benchmark.selectExpr("item_id", "string(text) AS text").filter("text <> ''")
    variants = items.selectExpr("item_id", f"explode(array({variants_sql})) AS text")
    distinct_variants = variants.groupBy("text").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    literal_count_expr = f"size(filter(slice(template, start + 1, {rules.window}), token -> NOT startswith(token, '<')))"
    is_usable = f"start + {rules.window} <= size(template) AND {literal_count_expr} >= {rules.min_literals}"
    usable_starts_expr = (
        f"filter(transform(template, (token, i) -> i), start -> {is_usable}) AS usable"
    )
    return with_template(distinct_variants).selectExpr(
        "xxhash64(text) AS form", "item_ids", "tokens", "template", usable_starts_expr
    )


def _join_windows_to_index(hashed_docs: DataFrame, index: DataFrame) -> DataFrame:
    """Explode `windows` into `start` and `hash`, then join to the index on `hash`, broadcasting it if small enough."""
    doc_windows = hashed_docs.selectExpr(
        *DOCUMENT_KEY, "posexplode_outer(windows) AS (start, hash)"
    )
    if index.count() <= MAX_BROADCAST_WINDOWS:
        return doc_windows.join(F.broadcast(index), "hash")
    return look_up(
        doc_windows,
        Lookup(index, ["hash"]),
        spread_by=[*DOCUMENT_KEY, "start", INPUT_PARTITION_ID],
    )


def _find_exact_matches(
    texts: DataFrame, variants: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Find documents that contain a variant's full token sequence, ignoring case.

    Candidates come from a hash join on the variant's prefix, which is at most one window long.
    """
    lowercase_expr = "transform({}, token -> lower(token))".format
    tokens_expr = lowercase_expr(f"regexp_extract_all(text, r'{_TOKEN}', 0)")
    variants = variants.selectExpr(
        "form",
        "item_ids",
        f"{lowercase_expr('tokens')} AS spelt",
        "size(tokens) AS covered",
    )
    prefix_width_expr = f"least(covered, {rules.window})"
    widths = sorted(
        width
        for (width,) in variants.selectExpr(prefix_width_expr).distinct().collect()
    )
    hashes_expr = (
        f"array({comma_separated(window_hashes('spelt', width) for width in widths)})"
    )
    prefix_hash_expr = f"{hashes_expr}[int(array_position(array({comma_separated(map(str, widths))}), {prefix_width_expr})) - 1][0]"
    index = settle(
        variants.selectExpr(f"{prefix_hash_expr} AS hash", "form", "covered")
    )

    hits = _join_windows_to_index(
        with_columns_evaluated_once(texts, spelt=tokens_expr).selectExpr(
            *DOCUMENT_KEY, f"explode({hashes_expr}) AS windows"
        ),
        index,
    )
    candidate_spans = settle(
        hits.groupBy(*DOCUMENT_KEY).agg(
            F.expr("collect_set(struct(form, start, covered)) AS places")
        )
    )
    candidate_docs = with_columns_evaluated_once(
        bitmap_filter(texts, Lookup(candidate_spans, DOCUMENT_KEY)).join(
            candidate_spans, DOCUMENT_KEY
        ),
        spelt=tokens_expr,
    )
    passage_expr = "struct(one.form, slice(spelt, one.start + 1, one.covered) AS found)"
    passages = candidate_docs.selectExpr(
        *DOCUMENT_KEY,
        f"inline(array_distinct(transform(places, one -> {passage_expr})))",
    )
    pairs = look_up(
        settle(passages),
        Lookup(variants, ["form"]),
        spread_by=[*DOCUMENT_KEY, INPUT_PARTITION_ID],
    )
    return pairs.filter("found = spelt").selectExpr(
        *DOCUMENT_KEY, "item_ids", "covered", "false AS exchanged"
    )


def _find_candidate_alignments(
    texts: DataFrame, variants: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Collect, per document, the (variant, shift) alignments whose window hash matches meet the coverage threshold."""
    hashes_expr = window_hashes("template", rules.window)
    variants = with_columns_evaluated_once(
        variants,
        needed=f"least(size({_covered_positions('usable', rules)}), {rules.min_tokens})",
    )
    windows = variants.selectExpr(
        "form", "usable", "needed", f"posexplode({hashes_expr}) AS (item_start, hash)"
    )
    index = settle(
        windows.filter("array_contains(usable, item_start)").select(
            "hash", "form", "item_start", "needed"
        )
    )

    hits = _join_windows_to_index(
        with_template(texts).selectExpr(*DOCUMENT_KEY, f"{hashes_expr} AS windows"),
        index,
    )
    alignments = hits.groupBy(
        *DOCUMENT_KEY, "form", "needed", F.expr("start - item_start AS shift")
    ).agg(F.expr("sort_array(collect_set(item_start)) AS starts"))
    candidates = alignments.filter(
        f"size({_covered_positions('starts', rules)}) >= needed"
    )
    alignments_agg = F.expr(
        "collect_list(struct(form, needed, shift, starts)) AS alignments"
    )
    return candidates.groupBy(*DOCUMENT_KEY).agg(alignments_agg)


def _covered_positions(starts: str, rules: ContaminationRules) -> str:
    return f"array_distinct(flatten(transform({starts}, start -> sequence(start, start + {rules.window - 1}))))"


def _verify_alignments(
    alignments: DataFrame,
    texts: DataFrame,
    variants: DataFrame,
    rules: ContaminationRules,
) -> DataFrame:
    """Return the candidate alignments that pass a token-level comparison.

    Substitutions are consistent if each value in the item always maps to the same replacement and no
    two names map to the same name. Windows with an inconsistent substitution are excluded from coverage.
    """
    slice_args_sql = f"one.shift + one.starts[0] + 1, array_max(one.starts) - one.starts[0] + {rules.window}"
    slices_sql = f"slice(tokens, {slice_args_sql}) AS found, slice(template, {slice_args_sql}) AS shape"
    passage_expr = f"struct(one.form, one.needed, one.starts, {slices_sql})"
    candidate_docs = bitmap_filter(texts, Lookup(alignments, DOCUMENT_KEY)).join(
        alignments, DOCUMENT_KEY
    )
    passages = with_template(candidate_docs).selectExpr(
        *DOCUMENT_KEY, f"inline(transform(alignments, one -> {passage_expr}))"
    )
    pairs = look_up(
        settle(passages),
        Lookup(variants, ["form"]),
        spread_by=[*DOCUMENT_KEY, INPUT_PARTITION_ID],
    )

    slot_expr = "struct(at, template[at] AS kind, lower(tokens[at]) AS was, lower(found[at - starts[0]]) AS now)"
    slot_positions_expr = f"filter({_covered_positions('starts', rules)}, at -> startswith(template[at], '<'))"
    pairs = with_columns_evaluated_once(
        pairs, slots=f"transform({slot_positions_expr}, at -> {slot_expr})"
    )
    has_conflict = "if(one.was = other.was, one.now <> other.now, one.kind = '<name>' AND one.now = other.now)"
    is_inconsistent = f"one.was <> one.now AND exists(slots, other -> one.kind = other.kind AND {has_conflict})"
    pairs = with_columns_evaluated_once(
        pairs, broken=f"filter(slots, one -> {is_inconsistent}).at"
    )
    templates_match = f"slice(template, start + 1, {rules.window}) = slice(shape, start - starts[0] + 1, {rules.window})"
    has_inconsistent_slot = (
        f"exists(broken, at -> at - start BETWEEN 0 AND {rules.window - 1})"
    )
    covered_expr = _covered_positions(
        f"filter(starts, start -> {templates_match} AND NOT {has_inconsistent_slot})",
        rules,
    )
    pairs = with_columns_evaluated_once(
        pairs,
        covered=f"size({covered_expr})",
        exchanged="exists(slots, one -> one.was <> one.now)",
    )
    return pairs.filter("covered >= needed")
