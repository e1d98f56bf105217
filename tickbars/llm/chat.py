"""Deduplicate chat logs to their longest snapshots and render them as training text.

A service that logs the full history with each request stores a conversation once per request. A
rolling hash identifies every prefix of turns, so a single anti-join removes conversations that are
a prefix of a longer one. That step shuffles only hashes; the texts are shuffled once, for
rendering. Only built-in DataFrame functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.columns import fingerprint, let
from tickbars.workspace import materialize

_MAX_TURN = (1 << 63) - 1
_BLOCK_KEYS = ["conv_id", "block"]
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Render every conversation that is not a prefix of a longer one.

    Turns are compared by role and text, ignoring turn numbers. Duplicate conversations keep the
    smallest ``conv_id`` and are counted in ``n_copies``. The other output columns are ``part``,
    ``n_turns``, ``text`` and ``trained_spans``: the zero-based code point ranges covering the text
    and closing of each turn with a trained role. Each conversation is one row (part 0) unless it
    exceeds ``part_turns`` turns, in which case it is split into ordered parts of about that size.

    Rows with a null ``conv_id`` and duplicate rows are dropped. Null turn numbers sort last, and
    ties are broken by role and a hash of the text. A null role becomes ``unknown`` and a null text
    becomes empty. Texts are never truncated, and other input columns are ignored.
    """
    turns = _prepare_turns(conversations, part_turns)
    blocks = materialize(
        turns.groupBy(*_BLOCK_KEYS).agg(
            _collect_sorted_set("turn", "role", "digest").digest.alias("digests")
        )
    )
    block_offsets = materialize(
        _exclusive_scan_blocks(
            blocks.select(*_BLOCK_KEYS, F.size("digests").alias("before")), F.sum
        ).withColumn("part", F.floor(F.col("before") / part_turns))
    )
    maximal_convs = _find_maximal_conversations(
        materialize(_compute_prefix_hashes(blocks.join(block_offsets, _BLOCK_KEYS)))
    )
    maximal_parts = (
        block_offsets.select("conv_id", "part")
        .distinct()
        .join(maximal_convs, "conv_id")
    )

    overflow_blocks = materialize(
        block_offsets.filter(F.col("part") > 0).select(*_BLOCK_KEYS, "part")
    )
    parts = (
        turns.join(overflow_blocks, _BLOCK_KEYS, "left")
        .groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(_collect_sorted_set("turn", "role", "digest", "text").alias("turns"))
    )
    return parts.join(maximal_parts, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.inline(F.array(_render_turns(F.col("turns"), template))),
    )


def _prepare_turns(conversations: DataFrame, block_size: int) -> DataFrame:
    """Drop null IDs, fill other nulls, and add a content ``digest`` and a turn-range ``block``."""
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    digest = fingerprint(F.length("role"), "role", "text")
    return turns.withColumns(
        {"digest": digest, "block": F.expr(f"turn div {block_size:d}")}
    )


def _collect_sorted_set(*fields: str) -> Column:
    return F.sort_array(F.collect_set(F.struct(*fields)))


def _exclusive_scan_blocks(
    totals: DataFrame, agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Replace each block's totals with the aggregate of preceding blocks in its conversation."""
    window = Window.partitionBy("conv_id").orderBy("block")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    value_cols = [name for name in totals.columns if name not in _BLOCK_KEYS]
    return totals.withColumns(
        {c: F.coalesce(agg_fn(c).over(preceding), F.lit(0)) for c in value_cols}
    )


def _compute_prefix_hashes(blocks: DataFrame) -> DataFrame:
    """Compute the ``length`` and hash of the conversation prefix ending at each turn.

    The prefix hash is the XOR of the turns' position-dependent hashes. It is accumulated within
    each block and carried across blocks, so no task has to hold an entire long conversation.
    """
    turns = blocks.select(
        *_BLOCK_KEYS, "before", F.posexplode("digests").alias("place", "digest")
    )
    prefix_length = F.col("before") + F.col("place") + 1
    hash_cols = (
        F.xxhash64(prefix_length, f"digest.{h}").alias(h) for h in _HASH_COLUMNS
    )
    turn_hashes = turns.select(*_BLOCK_KEYS, prefix_length.alias("length"), *hash_cols)

    block_hashes = turn_hashes.groupBy(*_BLOCK_KEYS).agg(
        *(F.bit_xor(h).alias(f"carried_{h}") for h in _HASH_COLUMNS)
    )
    running_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("length")
    prefix_hash_cols = (
        F.bit_xor(h).over(running_window).bitwiseXOR(F.col(f"carried_{h}")).alias(h)
        for h in _HASH_COLUMNS
    )
    return turn_hashes.join(
        _exclusive_scan_blocks(block_hashes, F.bit_xor), _BLOCK_KEYS
    ).select("conv_id", "length", *prefix_hash_cols)


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for distinct conversations that no longer one extends.

    Both sides of the anti-join are deduplicated, so a common prefix is at most one row per side.
    """
    content_keys = ["length", *_HASH_COLUMNS]
    full_hashes = materialize(
        prefixes.groupBy("conv_id")
        .agg(F.max(F.struct(*content_keys)).alias("whole"))
        .select("conv_id", "whole.*")
    )
    proper_prefixes = (
        prefixes.join(full_hashes, ["conv_id", "length"], "left_anti")
        .select(*content_keys)
        .distinct()
    )
    deduplicated = full_hashes.groupBy(*content_keys).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return deduplicated.join(proper_prefixes, content_keys, "left_anti").select(
        "conv_id", "n_copies"
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    """Render an array of turns as a struct of ``text`` and ``trained_spans``."""

    def render_turn(turn: Column) -> Column:
        body = F.concat(turn.text, F.lit(template.closing))
        turn_text = F.concat(
            F.lit(template.opening), turn.role, F.lit(template.separator), body
        )
        trained_length = F.when(turn.role.isin(*template.trained_roles), F.length(body))
        return F.struct(turn_text.alias("text"), trained_length.alias("trained"))

    def accumulate_spans(acc: Column, rendered_turn: Column) -> Column:
        end = acc.end + F.length(rendered_turn.text)
        span = F.struct((end - rendered_turn.trained).alias("start"), end.alias("end"))
        extended_spans = F.array_append(acc.spans, span)
        spans = F.when(rendered_turn.trained.isNull(), acc.spans).otherwise(
            extended_spans
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    def concat_turns(rendered_turns: Column) -> Column:
        empty_spans = F.array().cast("array<struct<start:int,end:int>>")
        initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
        spans = F.aggregate(rendered_turns, initial, accumulate_spans).spans
        return F.struct(
            F.array_join(rendered_turns.text, "").alias("text"),
            spans.alias("trained_spans"),
        )

    return let(F.transform(turns, render_turn), concat_turns)
