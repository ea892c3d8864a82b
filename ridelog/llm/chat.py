"""Format conversations with any chat template and locate each turn's span in the output.

A template is an opaque function from a list of (role, text) pairs to a string. It is called on successively longer
prefixes of the conversation, and the suffix added by each call is that turn's span. The turn's text is located within
the span by substituting sentinels and diffing the outputs. If an output does not start with the previous one, the
template rewrites history (e.g. by stripping earlier reasoning), so its final output differs from what inference sees.

Long conversations are split into *parts* that are formatted in parallel. Each part is rendered with a few preceding
turns as context, which are then trimmed from the output. Concatenating the parts in order reproduces the full output
exactly, provided the template looks back no further than the context and does not rewrite history.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridelog.llm import chatml
from ridelog.llm.batches import sanitize_utf8
from ridelog.llm.prefix_sums import compute_prefix_sums
from ridelog.operators.skew import join_lookup
from ridelog.scratch import materialize_as_parquet

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_SPAN_SCHEMA = "role: string, start: bigint, end: bigint, text_start: bigint, text_end: bigint, loss: boolean"
_FORMATTED_SCHEMA = (
    f"text string, spans array<struct<{_SPAN_SCHEMA}>>, rewrites_history boolean"
)
# Unicode private-use characters, which templates should pass through unchanged.
_SENTINELS = "\ue000", "\ue001"


def format_chats(
    turns: DataFrame,
    template: Template = chatml.render,
    loss_roles: Collection[str] = ("assistant",),
    *,
    part_turns: int = 64,
    context_turns: int = 2,
) -> DataFrame:
    """Apply a chat template to rows with ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns one row per ``conv_id`` and ``part`` (zero-based, out of ``n_parts``), with up to ``part_turns`` turns each:

    - ``text``: the rendered output, and ``rewrites_history``: whether a turn changed the output of earlier turns.
    - ``spans``: each turn's ``role``, offsets (``start``, ``end``) and text offsets (``text_start``, ``text_end``) in
      code points, and whether its text is included in the ``loss`` mask. If history is rewritten, text offsets refer
      to the final output and ``start`` and ``end`` are null. Text omitted by the template has null offsets and is
      excluded from the loss.

    Null roles and texts are treated as empty strings. Rows are ordered by ``turn`` (nulls last), then by role and text.
    Duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation.
    """
    if not 0 < context_turns <= part_turns:
        raise ValueError("context_turns must be between 1 and part_turns")
    spark_type = StructType.fromDDL(_FORMATTED_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def format_parts(parts: pa.Array, context_sizes: pa.Array) -> pa.Array:
        conversations = (
            [(row["role"], row["text"]) for row in part.as_py()] for part in parts
        )
        results = map(
            partial(locate_turns, template, loss_roles),
            conversations,
            context_sizes.to_pylist(),
        )
        return pa.array(results, arrow_type, size=len(parts))

    messages_df = _split_into_parts(turns, part_turns, context_turns)
    parts_df = messages_df.groupBy("conversation", "part", "n_parts").agg(
        F.sort_array(F.collect_list("message")).alias("turns")
    )
    context_size = F.when(F.col("part") > 0, context_turns).otherwise(0)
    return parts_df.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        F.inline(F.array(format_parts("turns", context_size))),
    )


def locate_turns(
    template: Template,
    loss_roles: Collection[str],
    turns: Sequence[Turn],
    context: int = 0,
) -> dict:
    """Return the text and spans for one ``format_chats`` row, excluding the first ``context`` turns."""
    prefix = previous = template(turns[:context]) if context else ""
    turn_spans, text_spans, rewrites_history = [], [], False
    for turn_idx in range(context, len(turns)):
        current = template(turns[: turn_idx + 1])
        rewrites_history = rewrites_history or not current.startswith(previous)
        turn_spans.append((len(previous), len(current)))
        if not rewrites_history:
            text_spans.append(
                _locate_text(
                    template, turns[: turn_idx + 1], turn_idx, current, len(previous)
                )
            )
        previous = current

    prefix_len = (
        len(commonprefix([prefix, previous])) if rewrites_history else len(prefix)
    )
    if rewrites_history:
        turn_spans = [(None, None)] * len(turn_spans)
        text_spans = [
            _locate_text(template, turns, turn_idx, previous, prefix_len)
            for turn_idx in range(context, len(turns))
        ]
    spans = [
        (
            role,
            *(
                None if pos is None else pos - prefix_len
                for pos in turn_span + text_span
            ),
            role in loss_roles and None not in text_span,
        )
        for (role, _), turn_span, text_span in zip(
            turns[context:], turn_spans, text_spans
        )
    ]
    return {
        "text": previous[prefix_len:],
        "spans": spans,
        "rewrites_history": rewrites_history,
    }


def _locate_text(
    template: Template,
    turns: Sequence[Turn],
    turn_idx: int,
    rendered: str,
    search_start: int,
) -> tuple[int | None, int | None]:
    """Find the offsets of a turn's text in ``rendered`` by diffing two outputs that replace it with sentinels."""
    role = turns[turn_idx][0]
    outputs = [
        template([*turns[:turn_idx], (role, sentinel), *turns[turn_idx + 1 :]])[
            search_start:
        ]
        for sentinel in _SENTINELS
    ]
    if outputs[0] == outputs[1]:
        return None, None
    start = min(search_start + len(commonprefix(outputs)), len(rendered))
    return start, max(
        start, len(rendered) - len(commonprefix([output[::-1] for output in outputs]))
    )


def _split_into_parts(
    turns: DataFrame, part_turns: int, context_turns: int
) -> DataFrame:
    """Assign ``conversation``, ``part`` and ``n_parts`` to each ``message``, copying context turns to the next part."""
    role, text = (sanitize_utf8(F.col(name)).alias(name) for name in ("role", "text"))
    # The field order makes messages sort by turn. Wrapping conv_id in a struct makes the join key null-safe.
    message = F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias(
        "message"
    )
    messages_df = turns.select(F.struct("conv_id").alias("conversation"), message)
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    part_counts_df = messages_df.groupBy("conversation").agg(
        F.ceil(F.count("*") / part_turns).alias("n_parts")
    )
    multipart_lookup = materialize_as_parquet(part_counts_df.where("n_parts > 1"))
    if not multipart_lookup.count:
        return messages_df.withColumns(single_part_cols)

    joined_df = join_lookup(messages_df, multipart_lookup, ["conversation"], "left")
    ranked_df = compute_prefix_sums(
        joined_df.where("n_parts > 1"), ["conversation", "message"], rank=F.lit(1)
    ).rows
    first_ranks = materialize_as_parquet(
        ranked_df.groupBy("conversation").agg(F.min("rank").alias("first_rank"))
    )
    turn_idx = F.col("rank") - F.col("first_rank")
    last_part = F.least(
        F.floor((turn_idx + context_turns) / part_turns), F.col("n_parts") - 1
    )
    part = F.explode(F.sequence(F.floor(turn_idx / part_turns), last_part)).alias(
        "part"
    )
    multipart_df = join_lookup(ranked_df, first_ranks, ["conversation"]).select(
        "conversation", "message", part, "n_parts"
    )
    return (
        joined_df.where(F.isnull("n_parts"))
        .withColumns(single_part_cols)
        .unionByName(multipart_df)
    )
