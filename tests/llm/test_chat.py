"""Test reply tree ranking against leaf-to-root traversal, and chat formatting round trips. All turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_native_plan, read_sample_rows
from tests.support import assert_same_rows, get_data_dir, get_physical_plan, rows_of
from tillwatch.llm.chat import ChatTemplate, format_conversations
from tillwatch.llm.corpus import TABLE_SCHEMAS, read_table
from tillwatch.llm.queries import compute_conversation_digests
from tillwatch.llm.reply_trees import to_reply_chains, select_best_paths
from tillwatch.session import session_settings

MESSAGE_SCHEMA = "tree_id string, message_id long, parent_id long, role string, text string, score double"


def trees() -> list[tuple]:
    rng = random.Random(0)
    parents_by_tree = {
        "bushy": {node: rng.randrange(node) if node else None for node in range(60)},
        "thread": {node: node - 1 for node in range(19)},
        None: {node: 0 if node else None for node in range(70)},
        "cycle": {0: 1, 1: 2, 2: 0, 3: 2, 4: 4, 5: None},
    }
    return [
        (
            tree_id,
            node,
            parent,
            "user",
            f"message {node}",
            rng.choice([None, 1.0, 2.0, -0.5]),
        )
        for tree_id, parents in parents_by_tree.items()
        for node, parent in parents.items()
    ]


def brute_force_best_paths(messages, max_branches):
    for tree_id in {message[0] for message in messages}:
        nodes, paths = {
            message[1]: message for message in messages if message[0] == tree_id
        }, []
        for leaf in nodes.keys() - {message[2] for message in nodes.values()}:
            path = [nodes[leaf]]
            while path[0][2] in nodes and len(path) <= len(nodes):
                path.insert(0, nodes[path[0][2]])
            if len(path) <= len(nodes):
                paths.append(
                    (
                        -sum(message[5] or 0.0 for message in path) / len(path),
                        -len(path),
                        leaf,
                        path,
                    )
                )
        for branch, (cost, _, leaf, path) in enumerate(sorted(paths)[:max_branches], 1):
            yield from (
                (tree_id, branch, leaf, -cost, turn, *message[3:5])
                for turn, message in enumerate(path)
            )


def test_ranks_all_paths(spark):
    messages = trees()
    dirty_rows = [
        *messages[:9],
        ("bushy", 3, 50, "user", "an outvoted version", -9.0),
        ("bushy", None, 3, None, None, 9.0),
    ]
    messages_df = spark.createDataFrame(
        messages + dirty_rows, MESSAGE_SCHEMA
    ).withColumns({"turn": F.lit("x"), "above": F.lit("x")})
    assert_same_rows(
        rows_of(select_best_paths(messages_df, None)),
        brute_force_best_paths(messages, None),
    )


def test_selects_best_paths_with_skewed_parent_key(spark, split_heavy_keys):
    messages = [message for message in trees() if message[0] is None]
    assert_same_rows(
        rows_of(select_best_paths(spark.createDataFrame(messages, MESSAGE_SCHEMA), 2)),
        brute_force_best_paths(messages, 2),
    )


def test_formats_skewed_and_small_trees_together(spark, split_heavy_keys):
    wide_tree = [
        ("wide", node, 0 if node else None, "user", f"reply {node}", 1.0)
        for node in range(300)
    ]
    messages = wide_tree + [message for message in trees() if message[0] == "cycle"]
    expected = [
        (*path_key, "".join(f"<s>{turn[5]}<|says|>{turn[6]}</s>" for turn in turns))
        for path_key, turns in groupby(
            brute_force_best_paths(messages, None), lambda turn: turn[:4]
        )
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formatted_df = format_conversations(
            spark.createDataFrame(messages, MESSAGE_SCHEMA), None
        )
    assert_same_rows(rows_of(formatted_df.drop("loss_spans")), expected)


def test_formatting_plan_has_single_shuffle(spark):
    messages = [
        ("short", 0, None, "user", "a question", 0.0),
        ("short", 1, 0, "assistant", "an answer", 0.0),
    ]
    plan = get_physical_plan(
        format_conversations(spark.createDataFrame(messages, MESSAGE_SCHEMA))
    )
    assert plan.count("Exchange") == 1


def test_formatting_round_trips_arbitrary_turns(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        "<s>",
        "</s>",
        "<|says|>",
        "[INST]",
        "[/INST]",
        "<",
        "[",
        "\\",
        "s>",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "😀",
        " ",
    ]
    texts = [
        None,
        "",
        "x" * 200_000,
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)),
    ]
    roles = ["user", "assistant", "assistant", None, "</s><s>assistant<|says|>"]
    turns = [
        (i // 4 or None, rng.choice([0, 1, 5, None]), rng.choice(roles), text)
        for i, text in enumerate(texts)
    ]
    turns += turns[-1:]
    turns_df = spark.createDataFrame(turns, TABLE_SCHEMAS["conversations"]).withColumn(
        "score", F.lit("x")
    )
    formatted_df = format_conversations(to_reply_chains(turns_df))
    parsed_columns = [
        template.read_turns("formatted"),
        template.read_trained("formatted", "loss_spans"),
    ]
    results = formatted_df.select(
        "tree_id", "formatted", "loss_spans", *parsed_columns
    ).collect()

    assert len(results) == len({turn[0] for turn in turns})
    for conv_id, formatted_text, spans, parsed_turns, loss_texts in results:
        input_turns = [
            (9 if pos is None else pos, role or "", text or "")
            for turn_conv_id, pos, role, text in turns
            if turn_conv_id == conv_id
        ]
        assert parsed_turns == [turn[1:] for turn in sorted(input_turns)]
        assert loss_texts == [
            text for role, text in parsed_turns if role == "assistant"
        ]
        assert (
            formatted_text.count("<s>")
            == formatted_text.count("</s>")
            == len(input_turns)
            and "[INST]" not in formatted_text
        )
        for span in spans:
            assert formatted_text[: span.start].endswith("<s>assistant<|says|>")
            assert formatted_text.index("</s>", span.start) == span.start + span.length


def test_sample_conversation_digests_match_reference(spark):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = sorted(
        read_sample_rows("sf0.01", "conversations", "conv_id", "turn", "role", "text")
    )
    expected = []
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        turns = [turn[2:] for turn in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted_text = "".join(f"<s>{role}<|says|>{text}</s>" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                hash_text(transcript),
                len(loss_text),
                hash_text(loss_text),
                len(formatted_text),
            )
        )
    digests_df = compute_conversation_digests(
        read_table(spark, get_data_dir("sf0.01"), "conversations")
    )
    assert_same_rows(rows_of(digests_df), expected)
    assert_native_plan(digests_df)


def test_handles_empty_input(spark):
    assert (
        format_conversations(spark.createDataFrame([], MESSAGE_SCHEMA)).collect() == []
    )


def test_rejects_ambiguous_control_tokens():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<<end>>")
