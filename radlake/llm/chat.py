"""Convert reply trees into training conversations using only DataFrame functions.

Messages have a ``tree_id``, a ``message_id``, a ``parent_id``, a ``role``, a ``text`` and a ``score``.
Ancestors are resolved by pointer doubling, so a thread of depth d takes log2(d) self-joins.
A message stops iterating once it reaches its root, and ancestors with many descendants are salted.
Paths are ranked by their totals first, and only the selected ones are expanded into messages.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radlake.frames import join_null_safe, join_salted
from radlake.llm import corpus

_MESSAGE_KEY = ["tree_id", "message_id"]
_ANCESTOR_KEY = ["tree_id", "above"]
_PATH_COLUMNS = ["tree_id", "leaf_id", "branch_rank", "branch_score"]


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens used to format a conversation.

    A conversation is ``begin``, then for each turn ``role_open``, role, ``role_close``, text, ``turn_end``.
    Inside roles and texts, ``&`` and the first character of each control or ``reserved`` token are
    escaped as numeric character references, so message content cannot inject a turn.
    """

    begin: str = "<s>"
    role_open: str = "[ROLE]"
    role_close: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {token[:1] for token in self._controls}
        other_chars = "".join(token[1:] for token in self._controls)
        if (
            any(char in other_chars + "&#;0123456789" for char in first_chars)
            or "&" in other_chars
        ):
            raise ValueError(
                "Each control string must start with a mark that occurs nowhere else in them"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role_open,
            self.role_close,
            self.turn_end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape ``&`` and all control tokens in ``text``."""
        for token in ("&", *self._controls):
            text = F.replace(
                text, F.lit(token), F.lit(f"&#{ord(token[0])};{token[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        for char in (*sorted({token[0] for token in self._controls}), "&"):
            text = F.replace(text, F.lit(f"&#{ord(char)};"), F.lit(char))
        return text

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(
                F.substring_index(turn, self.turn_end, 1), re.escape(self.role_close)
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.filter(F.split(formatted, re.escape(self.role_open)), lambda _, i: i > 0),
            parse_turn,
        )

    def under_mask(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss mask ``spans``, concatenated and unescaped."""
        texts = F.transform(
            spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(texts, ""))


def select_best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the top ``per_tree`` root-to-leaf paths of each tree, with one row per path and message.

    A path's ``branch_score`` is the mean of its scores, ignoring null and NaN. Unscored paths rank
    last; ties go to the longer path, then to the smaller ``leaf_id``. ``turn`` counts from the root.

    A message whose parent is null or missing is a root. Messages with a null id or a cycle in their
    ancestry are dropped. Duplicate ids are deduplicated by keeping the row with the greatest score,
    then parent, role and text. A null ``tree_id`` is treated as a regular key. Null roles and texts
    become empty strings, and other columns are dropped.
    """
    content = F.struct(
        F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score"),
        "parent_id",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    deduped = (
        messages.filter(F.col("message_id").isNotNull())
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max(content).alias("content"))
    )
    nodes = corpus.store(deduped.select(*_MESSAGE_KEY, "content.*"), "messages")
    jump_tables, path_totals = _resolve_ancestors(nodes)

    parents = nodes.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = join_null_safe(path_totals, parents, _MESSAGE_KEY, "left_anti")
    leaves = leaves.withColumns(
        {
            "leaf_id": F.col("message_id"),
            "branch_score": F.try_divide("total", "scored"),
        }
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("branch_score"), F.desc("length"), "leaf_id"
    )
    top_leaves = leaves.withColumn(
        "branch_rank", F.row_number().over(rank_window)
    ).filter(F.col("branch_rank") <= per_tree)

    path_dfs = [
        corpus.store(
            top_leaves.select(
                *_PATH_COLUMNS, "message_id", (F.col("length") - 1).alias("turn")
            ),
            "paths",
        )
    ]
    for level, jump_table in enumerate(jump_tables):
        descendants = functools.reduce(DataFrame.union, path_dfs).filter(
            F.col("turn") >= 2**level
        )
        ancestors = join_null_safe(
            descendants, jump_table.select(*_MESSAGE_KEY, "above"), _MESSAGE_KEY
        )
        ancestors = ancestors.select(
            *_PATH_COLUMNS,
            F.col("above").alias("message_id"),
            (F.col("turn") - 2**level).alias("turn"),
        )
        path_dfs.append(corpus.store(ancestors, "paths"))
    return join_null_safe(
        functools.reduce(DataFrame.union, path_dfs),
        nodes.select(*_MESSAGE_KEY, "role", "text"),
        _MESSAGE_KEY,
    )


def format_trees(
    messages: DataFrame,
    per_tree: int = 1,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Format each path from ``select_best_paths`` as a conversation, with the same edge-case handling.

    Returns the path columns plus ``formatted`` and ``loss_spans``, the half-open code point ranges
    covering the texts of ``trained_role``. Each path becomes one row, so only a single path, never a
    whole tree, has to fit into a task.
    """
    header = F.concat(
        F.lit(template.role_open),
        template.escape(F.col("role")),
        F.lit(template.role_close),
    )
    turns = select_best_paths(messages, per_tree).withColumn(
        "text", template.escape(F.col("text"))
    )
    turns = turns.select(
        *_PATH_COLUMNS,
        "turn",
        F.concat(header, "text", F.lit(template.turn_end)).alias("piece"),
        F.when(F.col("role") == trained_role, F.length("text")).alias("trained_chars"),
    )
    running_window = (
        Window.partitionBy("tree_id", "leaf_id")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = (
        F.sum(F.length("piece")).over(running_window)
        + len(template.begin)
        - len(template.turn_end)
    ).cast("int")
    span = F.struct((F.col("end") - F.col("trained_chars")).alias("start"), "end")
    formatted_turns = F.sort_array(F.collect_list(F.struct("turn", "piece")))["piece"]
    return (
        turns.withColumn("end", end_offset)
        .groupBy(*_PATH_COLUMNS)
        .agg(
            F.concat(F.lit(template.begin), F.array_join(formatted_turns, "")).alias(
                "formatted"
            ),
            F.sort_array(
                F.collect_list(F.when(F.col("trained_chars").isNotNull(), span))
            ).alias("loss_spans"),
        )
    )


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear threads of unscored messages.

    Every row becomes a message, including duplicates. Null turns sort last; ties are broken by role, then text.
    """
    sort_columns = (F.asc_nulls_last(name) for name in ("turn", "role", "text"))
    row_number = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(*sort_columns)
    )
    return turns.select(
        F.col("conv_id").alias("tree_id"),
        row_number.alias("message_id"),
        F.nullif(row_number - 1, F.lit(0)).alias("parent_id"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )


def _resolve_ancestors(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the ancestor jump tables and the path totals of each message that reaches a root.

    Jump table k holds the messages with an ancestor 2 ** k levels up, whose id is in ``above``.
    """
    parent_lookup = nodes.select(
        "tree_id",
        F.col("message_id").alias("parent_id"),
        F.col("message_id").alias("above"),
    )
    initial_paths = join_salted(
        nodes, parent_lookup, ["tree_id", "parent_id"], ["message_id"], "left"
    ).selectExpr(
        *_MESSAGE_KEY,
        "above",
        "1L AS length",
        "coalesce(score, 0D) AS total",
        "bigint(score IS NOT NULL) AS scored",
    )
    pending, resolved = _split_pending_and_resolved(initial_paths)
    jump_tables = []
    sum_columns = ("length", "total", "scored")
    previous_count = None
    # Each iteration resolves at least one message as long as any pending message can reach a root.
    while (pending_count := pending.count()) not in (0, previous_count):
        jump_tables.append(pending)
        ancestors = pending.union(resolved).select(
            "tree_id",
            F.col("message_id").alias("above"),
            F.struct("above", *sum_columns).alias("upper"),
        )
        referenced = join_null_safe(
            ancestors,
            pending.select(*_ANCESTOR_KEY).distinct(),
            _ANCESTOR_KEY,
            "left_semi",
        )
        extended_paths = join_salted(
            pending, referenced, _ANCESTOR_KEY, ["message_id"]
        ).select(
            *_MESSAGE_KEY,
            "upper.above",
            *(
                (F.col(name) + F.col(f"upper.{name}")).alias(name)
                for name in sum_columns
            ),
        )
        pending, newly_resolved = _split_pending_and_resolved(extended_paths)
        resolved = resolved.union(newly_resolved)
        previous_count = pending_count
    return jump_tables, resolved


def _split_pending_and_resolved(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize ``paths`` and split them into those with an ancestor left and those that reached a root."""
    materialized = corpus.store(paths, "climb")
    return materialized.filter(F.col("above").isNotNull()), materialized.filter(
        F.col("above").isNull()
    )
