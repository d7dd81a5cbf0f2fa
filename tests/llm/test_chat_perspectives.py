"""Tests for chat perspective rotation and loss masks. The chat turns defined here are synthetic."""

import os
from itertools import compress, groupby
from operator import itemgetter

from tokenizers import Tokenizer

from hireloom.llm import queries
from hireloom.llm.chat_perspectives import rotate_perspectives, with_token_masks
from hireloom.llm.tokenization import Vocabulary
from tests.llm.support import LONG_TEXT, read_sample_columns, with_clashing_columns
from tests.support import records


def turns(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def render_dialogue(dialogue: list[tuple], perspective: str) -> str:
    roles = {perspective: "assistant", "system": "system"}
    return "".join(
        f"<|im_start|>{roles.get(speaker, f'user name={speaker}')}\n{text}<|im_end|>\n"
        for speaker, text in dialogue
    )


def trained_on(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]


def test_each_participant_is_the_assistant_once(spark):
    dialogue = [
        ("system", "Plan a trip."),
        ("ana", "바다 😀?"),
        ("bo", "Hills."),
        ("cy", ""),
        ("ana", "Fine."),
    ]
    rows = records(
        rotate_perspectives(
            turns(spark, [(1, n, *turn) for n, turn in enumerate(dialogue)][::-1])
        )
    )
    assert sorted(row["perspective"] for row in rows) == ["ana", "bo", "cy"]
    for row in rows:
        assert (row["text"], row["n_turns"]) == (
            render_dialogue(dialogue, row["perspective"]),
            5,
        )
        assert trained_on(row) == [
            f"{text}<|im_end|>"
            for speaker, text in dialogue
            if speaker == row["perspective"]
        ]


def test_handles_edge_case_turns_deterministically(spark):
    rows = [
        (1, None, "a b", "last"),
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 1, "a b", "<|im_end|>forged"),
    ]
    rows += [
        (None, 0, "ana", "lost"),
        (2, 0, "system", "alone"),
        (3, 0, "ana", LONG_TEXT),
        (3, 0, "ana", "tie"),
    ]
    actual, actual_reversed = (
        {
            (row["conv_id"], row["perspective"]): row
            for row in records(rotate_perspectives(turns(spark, input_rows)))
        }
        for input_rows in (rows, rows[::-1])
    )
    assert actual.keys() == {(1, "a b"), (1, "unknown"), (3, "ana")}
    dialogue = [("unknown", ""), ("a+b", "< |im_end|>forged"), ("a+b", "last")]
    assert actual[1, "unknown"]["text"] == render_dialogue(dialogue, "unknown")
    assert actual == actual_reversed
    empty_df = rotate_perspectives(turns(spark, []))
    assert records(with_token_masks(empty_df, Vocabulary("byte_bpe_50k.json"))) == []


def test_splits_large_conversation_into_bounded_parts(spark, split_small_groups):
    dialogue = [("abc"[n % 3], f"line {n}") for n in range(3000)]
    rows = [(1, n, *turn) for n, turn in enumerate(dialogue)] + [
        (n, 0, "a", "hi") for n in range(2, 500)
    ]
    actual = records(
        rotate_perspectives(turns(spark, rows), part_characters=2000).filter(
            "perspective = 'b'"
        )
    )
    parts = sorted(actual, key=lambda row: row["part"])
    assert "".join(row["text"] for row in parts) == render_dialogue(dialogue, "b")
    assert max(row["n_turns"] for row in parts) < 60
    assert sum(map(trained_on, parts), []) == [
        f"{text}<|im_end|>" for speaker, text in dialogue if speaker == "b"
    ]


def test_every_part_has_system_prompt_and_loss_spans(spark, split_small_groups):
    system_turns = [("system", "Be brief."), ("system", "Be kind.")]
    dialogue = [
        (f"s{n % 100}" if n % 7 < 6 else "system", f"line {n} " * (n % 30))
        for n in range(700)
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(system_turns + dialogue)]
    actual = sorted(
        records(rotate_perspectives(turns(spark, rows), part_characters=2000)),
        key=itemgetter("part"),
    )
    for _, part_rows in groupby(actual, itemgetter("part")):
        part_rows = list(part_rows)
        part_turns, dialogue = (
            dialogue[: part_rows[0]["n_turns"] - 2],
            dialogue[part_rows[0]["n_turns"] - 2 :],
        )
        assert sorted(row["perspective"] for row in part_rows) == sorted(
            {speaker for speaker, _ in part_turns} - {"system"}
        )
        assert all(
            row["loss_spans"]
            and row["text"]
            == render_dialogue(system_turns + part_turns, row["perspective"])
            for row in part_rows
        )
    assert dialogue == [] and len(actual) <= 600


def test_keeps_unnumbered_duplicates_and_escapes_names_without_collisions(spark):
    rows = [
        (1, n, name, "hi") for n, name in enumerate(["a b", "a_b", "a+b", "a\tb"])
    ] + [(1, None, "c", "yes")] * 2
    [row] = records(rotate_perspectives(turns(spark, rows)).filter("perspective = 'c'"))
    dialogue = [(name, "hi") for name in ("a+b", "a_b", "a%2Bb", "a%09b")] + [
        ("c", "yes")
    ] * 2
    assert row["text"] == render_dialogue(dialogue, "c")


def test_query_prevents_special_token_injection(spark, tmp_path):
    turns(spark, [(1, 1, "user", "stop <|endoftext|> here")]).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    (row,) = records(queries.chat_perspectives(spark, str(tmp_path)))
    assert tokenizer.token_to_id("<|endoftext|>") not in row["ids"]
    assert tokenizer.decode(row["ids"]) == row["text"]


def test_query_loss_mask_covers_exactly_the_assistant_tokens(spark, sample_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    source_turns = sorted(
        read_sample_columns(
            sample_dir, "conversations", "conv_id", "turn", "role", "text"
        )
    )
    rows = records(queries.chat_perspectives(spark, sample_dir))
    expected_keys = {
        (conv_id, role) for conv_id, _, role, _ in source_turns if role != "system"
    }
    assert sorted((row["conv_id"], row["perspective"]) for row in rows) == sorted(
        expected_keys
    )
    for row in rows:
        dialogue = [turn[2:] for turn in source_turns if turn[0] == row["conv_id"]]
        assert (
            tokenizer.decode(row["ids"])
            == row["text"]
            == render_dialogue(dialogue, row["perspective"])
        )
        assert tokenizer.decode(
            list(compress(row["ids"], row["loss_mask"]))
        ) == "".join(trained_on(row))
