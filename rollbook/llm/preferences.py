"""Format conversation pairs for preference training using only native DataFrame operations."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rollbook.functions.expressions import column_map, literal, aliased_columns
from rollbook.sources.sizing import materialize_for_join


class ChatTemplate(NamedTuple):
    """The format of a turn: ``opening``, role, ``after_role``, text, ``closing``, ``between``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"


def build_preference_pairs(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each pair's common prefix as the prompt and the remaining turns as two completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``, and are matched on ``conv_id``.
    Turns are compared by role and text. Returns ``conv_id``, ``part``, ``prompt_turns``,
    ``prompt``, the ``chosen`` and ``rejected`` completions, and a loss mask for each completion:
    the code point spans of the trained role's texts, including their closing delimiters.
    ``is_usable`` is true when both masks are non-empty.

    A pair normally produces one row, with ``part`` 0. Turns numbered ``turns_per_part`` or higher
    go into additional rows, so that no row or task has to hold an entire long conversation.
    Concatenate the parts in order to get its full prompt and completions.

    Null text is treated as empty and a null role as ``unknown``. Null turn numbers sort first, and
    id matching is null-safe. Duplicate rows are dropped; distinct turns with the same number are
    sorted by role and text. Identical conversations have empty completions, and an unmatched
    conversation has an empty prompt. Texts are never truncated, other columns are ignored, and
    empty input gives empty output.
    """
    turns = _prepare_turns(chosen, True, turns_per_part).unionByName(
        _prepare_turns(rejected, False, turns_per_part)
    )
    parts = _align_turns(turns).join(
        materialize_for_join(_find_divergence_parts(turns)),
        expr("conv_id <=> forked_id"),
        "left",
    )
    split_parts = parts.withColumn(
        "prompt_turns", expr("IF(part > fork, 0, num_alike)")
    ).withColumns(
        column_map(
            prompt="slice(chosen, 1, prompt_turns)",
            chosen="slice(chosen, prompt_turns + 1, size(chosen))",
            rejected="slice(rejected, prompt_turns + 1, size(rejected))",
        )
    )
    rendered = split_parts.select(
        "conv_id",
        "part",
        "prompt_turns",
        *aliased_columns(
            **{
                name: _render_turns(name, template)
                for name in ("prompt", "chosen", "rejected")
            }
        ),
        *aliased_columns(
            **{
                f"{name}_mask": _build_loss_mask(name, template)
                for name in ("chosen", "rejected")
            }
        ),
    )
    return rendered.withColumn(
        "is_usable", expr("size(chosen_mask) * size(rejected_mask) > 0")
    )


def _prepare_turns(turns: DataFrame, is_chosen: bool, turns_per_part: int) -> DataFrame:
    return turns.select(
        "conv_id",
        *aliased_columns(
            part=f"greatest(bigint(turn), 0) DIV {turns_per_part}",
            is_chosen=str(is_chosen),
            message="struct(turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text)",
        ),
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Collect each part's sorted chosen and rejected turns and their common prefix length."""
    matches_expr = (
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    return (
        turns.groupBy("conv_id", "part")
        .agg(
            *aliased_columns(
                chosen="sort_array(collect_set(message) FILTER (WHERE is_chosen))",
                rejected="sort_array(collect_set(message) FILTER (WHERE NOT is_chosen))",
            )
        )
        .withColumn(
            "num_alike",
            expr(f"int(array_position({matches_expr} || array(false), false)) - 1"),
        )
    )


def _find_divergence_parts(turns: DataFrame) -> DataFrame:
    """Find the first part where chosen and rejected differ, for the few multi-part pairs."""
    multipart_ids = (
        turns.groupBy(col("conv_id").alias("forked_id"))
        .agg(*aliased_columns(is_long="min(part) < max(part)"))
        .filter("is_long")
    )
    return (
        _align_turns(
            turns.join(
                materialize_for_join(multipart_ids),
                expr("conv_id <=> forked_id"),
                "left_semi",
            )
        )
        .filter("num_alike < greatest(size(chosen), size(rejected))")
        .groupBy(col("conv_id").alias("forked_id"))
        .agg(*aliased_columns(fork="min(part)"))
    )


def _render_turns(turns_col: str, template: ChatTemplate) -> str:
    opening = literal(template.opening)
    after_role = literal(template.after_role)
    suffix = literal(template.closing + template.between)
    turn_expr = f"concat({opening}, t.role, {after_role}, t.text, {suffix})"
    return f"array_join(transform({turns_col}, t -> {turn_expr}), '')"


def _build_loss_mask(turns_col: str, template: ChatTemplate) -> str:
    start = (
        f"done.size + {len(template.opening + template.after_role)} + length(t.role)"
    )
    end = f"{start} + length(t.text) + {len(template.closing)}"
    return f"""aggregate(
        {turns_col},
        named_struct('size', 0L, 'spans', CAST(array() AS ARRAY<STRUCT<start: LONG, end: LONG>>)),
        (done, t) -> named_struct(
            'size', {end} + {len(template.between)},
            'spans', IF(t.role = {literal(template.trained_role)},
                        done.spans || array(named_struct('start', {start}, 'end', {end})),
                        done.spans)),
        done -> done.spans)"""
