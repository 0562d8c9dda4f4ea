"""Format chosen/rejected conversation pairs for preference training, using built-in SQL functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import exprs
from orderloom.llm.documents import with_columns_evaluated_once
from orderloom.operators.joins import union_all, union_labelled
from orderloom.operators.numbering import add_row_number_in_parts

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: `opening`, role, `after_role`, text, `closing`, `separator`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair chosen and rejected conversations by `conv_id` and render them with the chat template.

    Both inputs have the columns `conv_id`, `turn`, `role` and `text`. The output includes:

    - `prompt`: the longest common prefix of the two sides, `prefix_turns` turns long.
    - `chosen`, `rejected`: each side's completion, i.e. its remaining turns.
    - `chosen_mask`, `rejected_mask`: loss masks for the completions, as [start, end) spans in code
      points covering the trained role's text and closing marker. Spans are computed from lengths
      rather than by searching, so markers inside a text cannot shift them.
    - `status`: `ok`, `unpaired` if a side is missing, `identical`, or `nothing_to_train` if a side has
      no turn of the trained role after the prompt.

    Each pair produces one row with `part` 0. Pairs longer than `turns_per_row` turns are split into
    additional parts, so that no task holds an oversized conversation. Concatenating the parts gives
    the full text.

    Turns are ordered by `turn` (nulls first), then role and text. Duplicate rows become duplicate turns.
    Null text is treated as empty, and a null role defaults to `missing_role`. Rows with a null `conv_id`
    are dropped. Other columns are ignored, and empty inputs produce no rows.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role)).alias(
        "role"
    )
    columns = ["conv_id", "turn", role, F.expr("coalesce(string(text), '') AS text")]
    turns_df = union_labelled(
        "side", {"chosen": chosen.select(columns), "rejected": rejected.select(columns)}
    )
    turns_df = turns_df.filter("conv_id IS NOT NULL").withColumn(
        "trained", F.col("role") == template.trained_role
    )
    regular_df, *skewed_dfs = add_row_number_in_parts(
        turns_df, ["conv_id"], ["turn", "role", "text"], "position", apart=["side"]
    )
    # Regular conversations are already partitioned by ID, so their turns aren't shuffled again.
    chunks_df = _chunk_turns(regular_df, turns_per_row)
    pair_dfs = [chunks_df.join(_summarize_pairs(chunks_df), "conv_id")]
    for skewed_df in skewed_dfs:
        # Safe to broadcast: one summary row for each of the few conversations that fill half a shuffle partition.
        chunks_df = _chunk_turns(skewed_df, turns_per_row)
        pair_dfs.append(
            chunks_df.join(F.broadcast(_summarize_pairs(chunks_df)), "conv_id")
        )
    return _render_pairs(union_all(pair_dfs), template)


def _chunk_turns(numbered_df: DataFrame, turns_per_row: int) -> DataFrame:
    """Group both sides' turns into chunks of bounded length. `before` is the number of turns preceding each chunk."""
    turn_sql = "struct(position, role, text, trained)"
    chunks_df = numbered_df.groupBy(
        "conv_id", F.expr(f"(position - 1) DIV {turns_per_row} AS part")
    ).agg(
        *exprs(
            *(
                f"sort_array(collect_list({turn_sql}) FILTER (WHERE side = '{side}')) AS {side}"
                for side in SIDES
            )
        )
    )
    return chunks_df.selectExpr("*", f"part * {turns_per_row} AS before")


def _summarize_pairs(chunks_df: DataFrame) -> DataFrame:
    """Compute each pair's common prefix length, plus each side's turn count and last trained position."""
    first_mismatch = "nullif(array_position(zip_with(chosen, rejected, (one, other) -> one <=> other), false), 0)"
    return chunks_df.groupBy("conv_id").agg(
        F.expr(
            f"coalesce(min(before + {first_mismatch} - 1), sum(size(chosen))) AS prefix_turns"
        ),
        *(F.expr(f"sum(size({side})) AS {side}_turns") for side in SIDES),
        *(
            F.expr(
                f"max(array_max(filter({side}, turn -> turn.trained).position)) AS {side}_trained"
            )
            for side in SIDES
        ),
    )


def _render_pairs(pairs_df: DataFrame, template: ChatTemplate) -> DataFrame:
    pairs_df = with_columns_evaluated_once(
        pairs_df, shared="int(least(greatest(prefix_turns - before, 0), size(chosen)))"
    )
    completions = {
        side: F.expr(f"slice({side}, shared + 1, size({side}))") for side in SIDES
    }
    status_sql = """CASE
        WHEN least(chosen_turns, rejected_turns) = 0 THEN 'unpaired'
        WHEN prefix_turns = greatest(chosen_turns, rejected_turns) THEN 'identical'
        WHEN chosen_trained > prefix_turns AND rejected_trained > prefix_turns THEN 'ok'
        ELSE 'nothing_to_train' END"""
    return pairs_df.select(
        "conv_id",
        "part",
        F.expr(status_sql).alias("status"),
        "prefix_turns",
        _render_turns(F.expr("slice(chosen, 1, shared)"), template).alias("prompt"),
        *(
            _render_turns(completion, template).alias(side)
            for side, completion in completions.items()
        ),
        *(
            _mask(completion, template).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        suffix = F.lit(template.closing + template.separator)
        return F.concat(
            F.lit(template.opening),
            turn.role,
            F.lit(template.after_role),
            turn.text,
            suffix,
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc.length
            + len(template.opening + template.after_role)
            + F.length(turn.role)
        )
        end = start + F.length(turn.text) + len(template.closing)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.trained, extended_spans).otherwise(acc.spans)
        return F.struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    initial_state = F.expr(
        "struct(0 AS length, CAST(array() AS array<struct<start:int,end:int>>) AS spans)"
    )
    return F.aggregate(turns, initial_state, accumulate_spans, lambda acc: acc.spans)
