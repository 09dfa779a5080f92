"""Test reply tree processing against a pure-Python traversal. All messages are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from radlake.llm import chat
from radlake.llm.chat import ChatTemplate
from tests.support import assert_rows, executed_plan

MESSAGES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["tree_id", "message_id", "parent_id"], pa.int64()),
        **dict.fromkeys(["role", "text"], pa.string()),
        "score": pa.float64(),
    }
)
TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def frame(spark, rows, schema=MESSAGES_SCHEMA):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("extra") for name in ("leaf_id", "above", "length")}
    )


def test_best_paths_match_leaf_to_root_traversal(spark):
    rng, rows, expected = random.Random(0), [], []
    for tree_id, size, max_lookback in [
        (1, 60, 60),
        (2, 45, 2),
        (3, 1, 1),
        (None, 17, 1),
    ]:
        parents = [
            None,
            *(rng.randrange(max(0, n - max_lookback), n) for n in range(1, size)),
        ]
        scores = [rng.choice([None, 1.0, 2.0, 3.0]) for _ in parents]
        rows += [(tree_id, n, parents[n], "user", "", scores[n]) for n in range(size)]
        candidates = []
        for leaf in set(range(size)) - set(parents):
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            path_scores = [scores[n] for n in path if scores[n]]
            candidates.append(
                (
                    -sum(path_scores) / len(path_scores) if path_scores else 1,
                    -len(path),
                    leaf,
                    path,
                )
            )
        for rank, (*_, leaf, path) in enumerate(sorted(candidates)[:3], 1):
            expected += [(tree_id, leaf, rank, turn, n) for turn, n in enumerate(path)]
    paths_df = chat.select_best_paths(frame(spark, rows), per_tree=3)
    assert_rows(
        paths_df, expected, "tree_id", "leaf_id", "branch_rank", "turn", "message_id"
    )


def test_salting_skewed_parent_preserves_all_replies(spark):
    messages_df = spark.range(120_000).selectExpr(
        "1L AS tree_id",
        "id AS message_id",
        "nullif(least(id - 1, 2), -1) AS parent_id",
        "'user' AS role",
        "'' AS text",
        "if(id > 2, double(id), NULL) AS score",
    )
    leaves_df = chat.select_best_paths(messages_df, per_tree=120_000).where("turn = 3")
    is_ranked_by_score = F.bool_and(
        F.expr("branch_rank = 120000 - message_id AND branch_score = message_id")
    )
    assert tuple(leaves_df.agg(F.count("*"), is_ranked_by_score).first()) == (
        119_997,
        True,
    )


def test_formats_malformed_trees_without_python_udfs(spark):
    rows = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "Go away", 0.0),
        *[(1, 3, 1, "assistant", "Hello 🙂", 2.0)] * 2,
        (1, 3, 1, "assistant", "an older draft", 1.0),
        (1, 4, 1, "assistant", "not a number", float("nan")),
        (1, None, 3, "user", "no id", 9.0),
        (2, 5, 404, None, None, None),
        *[
            (3, 1, 2, "user", "cycle", 1.0),
            (3, 2, 1, "user", "cycle", 1.0),
            (3, 3, 2, "user", "below it", 1.0),
        ],
        (4, 1, 1, "user", "its own parent", 1.0),
    ]
    formatted_df = chat.format_trees(frame(spark, rows))
    greeting = "<s>[ROLE]user[/ROLE]Hi</s>[ROLE]assistant[/ROLE]Hello 🙂</s>"
    orphan_row = (2, 5, 1, None, "<s>[ROLE][/ROLE]</s>", [])
    assert_rows(
        formatted_df, [(1, 3, 1, 2.0, greeting, [{"start": 48, "end": 55}]), orphan_row]
    )
    assert not any(
        keyword in executed_plan(formatted_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|bos|>", "<|start|>", "<|sep|>", "<|end|>", ())],
)
def test_turns_with_injected_special_tokens_round_trip(spark, template):
    rng = random.Random(1)
    fragments = ["</s>", "<s>", "[ROLE]", "[/ROLE]", "[INST]", "<|end|>", "<|start|>"]
    fragments += ["&", "&#60;", "#38;", "<", "[", "/s>", "\n", "🙂"]
    texts = [
        "",
        "long " * 100_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    rows = [
        (n, turn, role, text)
        for n, text in enumerate(texts)
        for turn, role in enumerate([text[:20], "assistant"])
    ]
    formatted_df = chat.format_trees(
        chat.turns_to_messages(frame(spark, rows, TURNS_SCHEMA)), template=template
    )
    text = F.col("formatted")
    parsed_df = formatted_df.select(
        "tree_id", template.turns(text), template.under_mask(text, F.col("loss_spans"))
    )
    expected = [
        (n, [{"role": role, "text": t} for role in (t[:20], "assistant")], t)
        for n, t in enumerate(texts)
    ]
    assert_rows(parsed_df, expected)


def test_tied_duplicate_and_null_turns_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    expected = [(1, None, None), (2, 1, "a"), (3, 2, "a"), (4, 3, "b"), (5, 4, "last")]
    assert_rows(
        chat.turns_to_messages(frame(spark, rows, TURNS_SCHEMA)),
        expected,
        "message_id",
        "parent_id",
        "text",
    )


def test_empty_input_returns_no_rows(spark):
    assert chat.format_trees(frame(spark, [])).collect() == []


def test_rejects_template_that_cannot_round_trip():
    with pytest.raises(ValueError):
        ChatTemplate(role_open="<<SYS>>")
