"""Tests for chat formatting and conversation prefix deduplication. All turns are synthetic."""

from random import Random

from tallyhouse.llm.chats import format_chats
from tallyhouse.llm.corpus import CORPUS_TABLES, read_corpus
from tallyhouse.llm.queries import rendered_chats
from tallyhouse.session import create_small_df
from tallyhouse.sql_specs import load_sql_spec
from tests.llm import texts
from tests.rows import collect_sorted, listed, records


def make_conversations_df(spark, rows):
    return create_small_df(spark, rows, CORPUS_TABLES["conversations"])


def make_turns(conv_id, messages, first_turn=0):
    return [
        (conv_id, first_turn + i, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(messages)
    ]


def test_drops_duplicate_and_prefix_conversations(spark):
    conversations = {
        1: "ab",
        2: "abcd",
        3: "abcd",
        4: "abx",
        5: "a",
        6: "cbad",
        7: "bc",
    }
    rows = [
        row
        for conv_id, messages in conversations.items()
        for row in make_turns(conv_id, messages, first_turn=conv_id)
    ]
    chats = records(format_chats(make_conversations_df(spark, rows)).orderBy("conv_id"))
    assert {chat["conv_id"]: chat["n_turns"] for chat in chats} == {
        2: 4,
        4: 3,
        6: 4,
        7: 2,
    }
    assert (
        chats[3]["text"]
        == "<|im_start|>user\nb<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    )
    replies = [
        chats[0]["text"][span["start"] : span["end"]]
        for span in chats[0]["assistant_spans"]
    ]
    assert replies == ["b<|im_end|>", "d<|im_end|>"]


def test_matches_sql_spec_on_edge_cases_and_sample_data(spark, sample_dir):
    rng = Random(0)
    rows = [
        row
        for n in range(200)
        for row in make_turns(n, rng.choices("ab", k=rng.randint(1, 7)))
    ]
    rows += rows[:50] + make_turns(None, "ab") + make_turns(None, "zz")
    rows += [
        (300, None, None, None),
        (300, 0, " User", ""),
        (300, 0, "assistant", "😀<|im_end|>"),
    ]
    rows += make_turns(301, ["x" * 500_000, "y"])
    rows += make_turns(302, map(str, range(2500))) + make_turns(
        303, map(str, range(2400))
    )
    source_df = make_conversations_df(spark, rows)
    sql = load_sql_spec("rendered_chats")
    chats = format_chats(
        texts.with_clashing_columns(source_df, "rendered", "place", "part")
    )
    texts.assert_equals_sql(chats, sql, "conversations", source_df)
    sample_df = read_corpus(spark, sample_dir, "conversations")
    texts.assert_equals_sql(
        rendered_chats(spark, sample_dir), sql, "conversations", sample_df
    )


def test_splits_long_conversation_into_parts(spark):
    chats = format_chats(
        make_conversations_df(spark, make_turns(1, "abcde")), turns_per_part=2
    )
    assert collect_sorted(chats, "part", "n_turns") == [(0, 2), (1, 2), (2, 1)]


def test_empty_input_returns_no_rows(spark):
    assert listed(format_chats(make_conversations_df(spark, []))) == []
