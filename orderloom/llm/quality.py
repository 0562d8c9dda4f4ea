"""Quality filtering by length, repetition, and distance from a language's character and word distributions.

Uses only built-in SQL functions. Metrics are computed in one pass per text, without shuffling the texts
unless there are too many languages to broadcast their references.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import any_of, exprs, comma_separated
from orderloom.llm.cluster import settle
from orderloom.llm.documents import (
    DOCUMENT_KEY,
    with_columns_evaluated_once,
    let,
    window_hashes,
    words_expr,
    prepare_documents,
)
from orderloom.operators.joins import INPUT_PARTITION_ID, Lookup, sparse_join, look_up
from orderloom.session import create_integer_df

# Caseless letters count as lowercase. Any character outside the other classes counts as a symbol.
CHARACTER_CLASSES = ("lower", "space", "upper", "digit", "punctuation", "symbol")
_LOWER = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Java regexes use a lookup table for explicit Latin-1 characters, several times faster than Unicode categories.
_LATIN_LOWER = "".join(letter for letter in map(chr, range(256)) if letter.islower())
_PUNCTUATION = r"\.,;:!?\x27\x22()\p{Pd}\p{Pi}\p{Pf}¡¿。、，"
_BREAKS_AND_TABS = r"\x09-\x0D"
_COUNTED_SYMBOLS = "#*$%&|<>"

# Minimum share of rows for a text to count as heavily duplicated, or a language as common. At most
# 1,000 of either can exist, which bounds the data collected to the driver and sent to the executors.
NOTABLE_SHARE = 0.001

_REFERENCE_SCHEMA = "struct<language:string,class_shares:array<double>,words:array<string>,shares:array<double>,rare:boolean>"


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.32
    max_word_distance: float = 0.28
    # Minimum character and word counts for the distance checks to apply. Smaller samples are unreliable.
    char_guard: int = 100
    word_guard: int = 30
    # Vocabulary size of a reference, and the minimum number of distinct texts needed to fit one.
    common_words: int = 20
    min_documents: int = 10


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of a language's `CHARACTER_CLASSES`, and of its top lowercased words among all words.

    A `rare` language's reference applies only to texts labelled with that language. Others apply to every text.
    """

    language: str | None
    class_shares: Sequence[float]
    word_shares: Mapping[str, float]
    rare: bool = False


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit a reference for each value of `lang`, including null, from all its documents.

    A language needs `min_documents` distinct texts, and is `rare` if its share of the corpus is below
    `NOTABLE_SHARE`. To limit the influence of low-quality text, character class shares are medians over
    documents, and a heavily duplicated text counts only once.
    """
    return _collect_references(_fit_reference_table(docs, rules)[0])


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return one row per input row with `doc_id`, quality metrics and the pass/fail flag `kept`.

    - `n_words`, `word_chars`: words delimited by ASCII whitespace, and their total length in code points.
    - `n_symbols`: characters among `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words inside any n-gram of `repeat_window` words that occurs more than once.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `language`: the nearest reference, so that a wrong or missing label does not cause a rejection.
    - `char_distance`, `word_distance`: Jensen-Shannon distances to that reference, from 0 to 1, corrected
      for sampling bias. Null if the text is shorter than `char_guard` or `word_guard` respectively, or
      if there is no reference.

    If `references` is omitted, they are fitted on `docs`, as in `fit_references`. A text whose `lang`
    has no reference is never rejected for its word distance. If `references` is provided, the `lang`
    column is optional. Without it, both distance checks apply to every text.

    Null text is treated as empty: its counts are zero and it fails. Ties between references resolve to
    the first. Duplicate rows get identical results, and an empty input produces no rows.
    """
    return _apply_quality_rules(docs, references, rules).drop(*DOCUMENT_KEY)


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the input rows that pass `assess_quality`, unchanged."""
    rejected_df = settle(
        _apply_quality_rules(docs, references, rules)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY, "kept")
        .distinct()
    )
    keyed_df = prepare_documents(docs).select(*DOCUMENT_KEY, "original")
    return (
        sparse_join(keyed_df, rejected_df, DOCUMENT_KEY)
        .filter("kept IS NULL")
        .select("original.*")
    )


def _with_language_key(docs: DataFrame, language: Column) -> DataFrame:
    """Prepare the documents and add `lang` and its non-null join key, `lang_key`."""
    texts_df = (
        prepare_documents(docs)
        .withColumn("lang", language.cast("string"))
        .drop("original")
    )
    return texts_df.withColumn("lang_key", F.xxhash64("lang"))


def _join_by_language(texts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return look_up(
        texts_df,
        Lookup(lookup_df, ["lang_key"], "left"),
        spread_by=[*DOCUMENT_KEY, INPUT_PARTITION_ID],
    )


def _fit_reference_table(
    docs: DataFrame, rules: QualityRules
) -> tuple[DataFrame, DataFrame]:
    """Return a table with one `reference` per language, and the `_compute_text_metrics` output used to fit it."""
    texts_df = _with_duplicate_weights(_with_language_key(docs, F.col("original.lang")))
    doc_counts_df = settle(
        texts_df.filter("weight = 1 AND text <> ''").groupBy("lang_key", "lang").count()
    )
    is_rare = (
        F.col("count") < doc_counts_df.selectExpr("sum(count)").scalar() * NOTABLE_SHARE
    )
    languages_df = doc_counts_df.filter(
        F.col("count") >= rules.min_documents
    ).withColumn("rare", is_rare)
    languages_df = languages_df.join(
        _top_words(texts_df, rules.common_words), "lang_key", "left"
    )
    languages_df = settle(
        languages_df.withColumns(
            {name: F.coalesce(name, F.array()) for name in ("words", "shares")}
        )
    )

    common_words = (
        word
        for (words,) in languages_df.filter("NOT rare").select("words").collect()
        for word in words
    )
    metrics_df = settle(
        _compute_text_metrics(texts_df, common_words, languages_df, rules)
    )
    shares = (
        f"round(classes[{index}] / n_chars, 3)"
        for index in range(len(CHARACTER_CLASSES))
    )
    medians = F.array(*exprs(*(f"percentile({share}, 0.5)" for share in shares))).alias(
        "medians"
    )
    medians_df = (
        metrics_df.filter("weight = 1 AND n_chars > 0").groupBy("lang_key").agg(medians)
    )
    total = "aggregate(medians, 0D, (so_far, more) -> so_far + more)"
    class_shares = (
        f"transform(medians, share -> coalesce(try_divide(share, {total}), 0D))"
    )
    reference_sql = f"CAST(struct(lang, {class_shares}, words, shares, rare) AS {_REFERENCE_SCHEMA}) AS reference"
    return (
        settle(
            languages_df.join(medians_df, "lang_key").selectExpr(
                "lang_key", "count", reference_sql
            )
        ),
        metrics_df,
    )


def _collect_references(references_df: DataFrame) -> list[LanguageReference]:
    """Collect the fitted references to the driver, ordered by descending document count."""
    rows = sorted(
        references_df.collect(),
        key=lambda row: (-row["count"], row.reference.language or "", row.lang_key),
    )
    return [
        LanguageReference(language, class_shares, dict(zip(words, shares)), is_rare)
        for language, class_shares, words, shares, is_rare in (
            row.reference for row in rows
        )
    ]


def _references_literal(references: Iterable[LanguageReference]) -> Column:
    records = [
        {
            "language": reference.language,
            "class_shares": list(map(float, reference.class_shares)),
            "words": list(reference.word_shares),
            "shares": list(map(float, reference.word_shares.values())),
            "rare": reference.rare,
        }
        for reference in references
    ]
    return F.from_json(F.lit(json.dumps(records)), f"array<{_REFERENCE_SCHEMA}>")


def _with_duplicate_weights(texts_df: DataFrame) -> DataFrame:
    """Add a `weight` column: 1 / number of copies for heavily duplicated texts, otherwise 1."""
    texts_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
    hash_counts_df = texts_df.groupBy("text_hash").count()
    min_copies = F.greatest(
        hash_counts_df.selectExpr("sum(count)").scalar() * NOTABLE_SHARE, F.lit(2)
    )
    heavy_hitters = hash_counts_df.filter(F.col("count") >= min_copies).collect()
    copy_counts_df = F.broadcast(
        create_integer_df(texts_df.sparkSession, ["text_hash", "copies"], heavy_hitters)
    )
    joined_df = texts_df.join(copy_counts_df, "text_hash", "left")
    return joined_df.selectExpr(
        "* EXCEPT (text_hash, copies)", "1 / coalesce(copies, 1) AS weight"
    )


def _top_words(texts_df: DataFrame, top_k: int) -> DataFrame:
    """Return each language's `top_k` most frequent `words` and their `shares` of its total word count."""
    words_df = texts_df.selectExpr(
        "lang_key", "weight", f"explode({words_expr('lower(text)')}) AS word"
    )
    word_counts_df = words_df.groupBy("lang_key", "word").agg(
        F.expr("round(sum(weight), 3) AS uses")
    )
    # Each task emits only its local top k, so no window partition receives a language's entire vocabulary.
    rank_sql = "row_number() OVER (PARTITION BY lang_key ORDER BY uses DESC, word)"
    top_words_df = word_counts_df.selectExpr("*", f"{rank_sql} AS rank").filter(
        f"rank <= {top_k}"
    )
    totals_df = word_counts_df.groupBy("lang_key").agg(
        *exprs("string(NULL) AS word", "sum(uses) AS uses", "0 AS rank")
    )
    aggregations = exprs(
        "sort_array(collect_list(struct(rank, word, uses)) FILTER (WHERE rank > 0)) AS ranked",
        "max(uses) FILTER (WHERE rank = 0) AS total",
    )
    ranked_df = (
        top_words_df.unionByName(totals_df).groupBy("lang_key").agg(*aggregations)
    )
    shares_sql = "transform(ranked, one -> try_divide(one.uses, total)) AS shares"
    return ranked_df.selectExpr("lang_key", "ranked.word AS words", shares_sql)


def _character_counts() -> str:
    """Build SQL for a struct of `n_chars`, the `CHARACTER_CLASSES` counts, `word_chars` and `n_symbols`.

    Lowercase letters and spaces are removed first, so the other classes are counted on a much shorter string.
    """

    def count_chars(char_class: str) -> str:
        return f"length(regexp_replace(unusual, r'[^{char_class}]+', ''))"

    lower_count = "n_chars - length(unusual) - blanks"
    symbol_count = "length(unusual) - others[0] - others[1] - others[2] - others[3]"
    fields = [
        "n_chars AS n_chars",
        f"array({lower_count}, blanks + others[0], others[1], others[2], others[3], {symbol_count}) AS classes",
        f"bigint(n_chars - blanks - {count_chars(_BREAKS_AND_TABS)}) AS word_chars",
        f"bigint({count_chars(_COUNTED_SYMBOLS)}) AS n_symbols",
    ]
    other_classes = (
        _BREAKS_AND_TABS + r"\p{Z}",
        r"\p{Lu}\p{Lt}",
        r"\p{N}",
        _PUNCTUATION,
    )
    return let(
        f"struct({comma_separated(fields)})",
        n_chars="length(text)",
        blanks="octet_length(text) - octet_length(replace(text, ' ', ''))",
        unusual=f"regexp_replace(regexp_replace(text, '[ {_LATIN_LOWER}]+', ''), r'[{_LOWER}]+', '')",
        others=f"array({comma_separated(map(count_chars, other_classes))})",
    )


def _repeated_words(ngram_size: int) -> str:
    """Build SQL counting the `words` inside repeated n-grams. Only n-grams with matching hashes are compared as text."""
    # Pack 32 bits of each n-gram's hash above its position, so a single numeric sort finds the candidates.
    packed_hashes = (
        "sort_array(transform(windows, (hash, i) -> shiftleft(hash, 32) | i))"
    )
    hash_matches = (
        f"shiftright(mark ^ get(marks, i {sign} 1), 32) = 0" for sign in "-+"
    )
    candidate_starts = f"transform(filter(marks, (mark, i) -> {any_of(hash_matches)}), mark -> int(mark & {2**31 - 1}))"
    # Inside a lambda, `slice` would copy the whole array for every n-gram.
    ngram_words = comma_separated(
        f"words[start + {offset}]" for offset in range(ngram_size)
    )
    candidates = f"transform({candidate_starts}, start -> struct(concat_ws(' ', {ngram_words}) AS run, start AS start))"
    duplicates = "filter(runs, (own, i) -> own.run = get(runs, i - 1).run OR own.run = get(runs, i + 1).run)"
    disjoint_lengths = f"transform(starts, (start, i) -> least({ngram_size}, get(starts, i + 1) - start))"
    total = f"aggregate({disjoint_lengths}, 0L, (total, more) -> total + more)"
    exact_count = let(
        total,
        marks=packed_hashes,
        runs=f"sort_array({candidates})",
        starts=f"sort_array({duplicates}.start)",
    )
    ngram_hashes = window_hashes("words", ngram_size)
    return let(
        f"if(size(array_distinct(windows)) < size(windows), {exact_count}, 0L)",
        windows=ngram_hashes,
    )


def _common_word_counts(common_words: Iterable[str]) -> str:
    """Build SQL for a map from lowercased word to count, for the `words` in `common_words` or `own_spellings`."""
    case_variants = sorted(
        {
            variant
            for word in common_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    literals = comma_separated(
        ["''", *(f"string(X'{variant.encode().hex()}')" for variant in case_variants)]
    )
    in_vocabulary = f"word IN ({literals}) OR array_contains(own_spellings, word)"
    return let(
        "map_from_entries(transform(ends, (last, i) -> (found[last], last - coalesce(get(ends, i - 1), -1))))",
        found=f"sort_array(transform(filter(words, word -> {in_vocabulary}), word -> lower(word)))",
        ends="filter(transform(found, (word, i) -> if(word <=> get(found, i + 1), -1, i)), last -> last >= 0)",
    )


def _jensen_shannon_distance(
    counts: Column, total: Column, expected_shares: Column, min_sample_size: int
) -> Column:
    """Compute the Jensen-Shannon distance between observed counts and expected shares, corrected for sampling bias."""

    def compute_term(count: Column, expected: Column) -> Column:
        observed = count / total
        mean = (observed + expected) / 2
        return (
            sum(
                F.when(p > 0, p * F.log2(p / mean)).otherwise(0.0)
                for p in (observed, expected)
            )
            / 2
        )

    terms = F.zip_with(counts, expected_shares, compute_term)
    divergence = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    sampling_bias = (F.size(expected_shares) - 1) / (8 * math.log(2)) / total
    return F.when(
        total >= max(min_sample_size, 1),
        F.sqrt(F.greatest(divergence - sampling_bias, F.lit(0.0))),
    )


def _reference_distances(reference: Column, rules: QualityRules) -> Column:
    counts = F.transform(
        reference.words,
        lambda word: F.coalesce(F.try_element_at("common_counts", word), F.lit(0)),
    )
    oov_count = F.col("n_words") - F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)
    oov_share = 1 - F.aggregate(reference.shares, F.lit(0.0), lambda acc, x: acc + x)
    word_shares = F.array_append(reference.shares, F.greatest(oov_share, F.lit(0.0)))
    return F.struct(
        reference.language.alias("language"),
        _jensen_shannon_distance(
            F.col("classes"), F.col("n_chars"), reference.class_shares, rules.char_guard
        ).alias("char_distance"),
        _jensen_shannon_distance(
            F.array_append(counts, oov_count),
            F.col("n_words"),
            word_shares,
            rules.word_guard,
        ).alias("word_distance"),
    )


def _compute_text_metrics(
    texts_df: DataFrame,
    common_words: Iterable[str],
    languages_df: DataFrame,
    rules: QualityRules,
) -> DataFrame:
    """Replace each text with its character, word and line metrics.

    `common_words` are counted in every text. Texts in a rare language also get counts for that language's top words.
    """
    case_variants = "flatten(transform(words, word -> array(word, initcap(word), upper(word)))) AS own_spellings"
    texts_df = _join_by_language(
        texts_df, languages_df.filter("rare").selectExpr("lang_key", case_variants)
    )
    word_metrics = [
        "bigint(size(words)) AS n_words",
        f"{_repeated_words(rules.repeat_window)} AS n_repeat_words",
        f"{_common_word_counts(common_words)} AS common_counts",
    ]
    non_blank_lines = (
        r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')"
    )
    return with_columns_evaluated_once(
        texts_df,
        by_character=_character_counts(),
        by_word=let(
            f"struct({comma_separated(word_metrics)})", words=words_expr("text")
        ),
        n_dup_lines=let(
            "bigint(size(lines) - size(array_distinct(lines)))", lines=non_blank_lines
        ),
    ).select(
        *texts_df.drop("text", "lang", "own_spellings").columns,
        "by_character.*",
        "by_word.*",
        "n_dup_lines",
    )


def _apply_quality_rules(
    docs: DataFrame, references: Sequence[LanguageReference] | None, rules: QualityRules
) -> DataFrame:
    has_lang_column = "lang" in map(str.lower, docs.columns)
    if references is None:
        references_df, texts_df = _fit_reference_table(docs, rules)
        common_references = _collect_references(
            references_df.filter("NOT reference.rare")
        )
    else:
        common_references = [
            reference for reference in references if not reference.rare
        ]
        # Deduplicate by language to avoid join fan-out. A rare reference takes precedence.
        by_language = {
            reference.language: reference
            for reference in sorted(references, key=lambda ref: ref.rare)
        }
        references_df = docs.sparkSession.range(1).select(
            F.explode(_references_literal(by_language.values())).alias("reference")
        )
        references_df = references_df.withColumn(
            "lang_key", F.xxhash64("reference.language")
        )
        texts_df = _with_language_key(
            docs, F.col("original.lang") if has_lang_column else F.lit(None)
        )
        common_words = (
            word for reference in common_references for word in reference.word_shares
        )
        texts_df = _compute_text_metrics(
            texts_df,
            common_words,
            references_df.select("lang_key", "reference.*"),
            rules,
        )
    candidates = F.concat(
        _references_literal(common_references),
        F.expr("filter(array(reference), own -> own.rare)"),
    )
    distances = F.transform(
        candidates, lambda reference: _reference_distances(reference, rules)
    )
    texts_df = with_columns_evaluated_once(
        _join_by_language(texts_df, references_df.select("lang_key", "reference")),
        fits=distances,
    )
    # Normalize both distances by their thresholds and take the larger ratio.
    max_ratio = f"greatest(fit.char_distance / {rules.max_char_distance}D, fit.word_distance / {rules.max_word_distance}D)"
    texts_df = with_columns_evaluated_once(
        texts_df, strains=f"transform(fits, fit -> {max_ratio})"
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent}L * n_words"
    texts_df = with_columns_evaluated_once(
        texts_df,
        base_failed=base_failed,
        nearest="get(fits, int(array_position(strains, array_min(strains))) - 1)",
    )
    char_ratio = f"array_min(fits.char_distance) / {rules.max_char_distance}D"
    effective_ratio = (
        f"if({has_lang_column} AND reference IS NULL, {char_ratio}, array_min(strains))"
    )
    return texts_df.selectExpr(
        *DOCUMENT_KEY,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        f"NOT base_failed AND coalesce({effective_ratio} <= 1, true) AS kept",
        "nearest.*",
    )
