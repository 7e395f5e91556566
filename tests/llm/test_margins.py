"""Tests for removing duplicate passages at their exact boundaries. All texts are synthetic."""

from textwrap import fill

from tallyhouse.llm.paragraphs import ParagraphMinHash, remove_repeated_paragraphs
from tallyhouse.session import settings
from tests.llm.texts import NO_BROADCAST_SETTINGS, documents
from tests.rows import listed


def words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


def clean_texts(spark, texts, method=ParagraphMinHash()):
    result = remove_repeated_paragraphs(documents(spark, enumerate(texts)), method)
    return listed(result.orderBy("doc_id"), "text")


def test_fully_removes_duplicate_passages_within_lines(spark):
    texts, expected = [], []
    for length in (51, 52, 70, 200):
        passage = words(f"é{length}ж", length)
        for i, variant in enumerate([passage, passage.upper(), *[passage] * 30]):
            before, after = (words(f"{side}{length}-{i}-", length + i) for side in "ab")
            texts.append(f"{before} {variant} {after}")
            expected.append(f"{before}  {after}" if i else texts[-1])
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert clean_texts(spark, texts) == expected


def test_removes_copies_of_wrapped_text_and_duplicates_within_a_document(spark):
    passage = words("p", 90)
    other_passage = words("q", 60)
    texts = [
        fill(passage, 40),
        f"see {passage} here",
        passage,
        f"{other_passage} and {other_passage}",
    ]
    assert clean_texts(spark, texts) == [
        texts[0],
        "see  here",
        "",
        f"{other_passage} and ",
    ]


def test_preserves_coincidental_matches_adjacent_to_duplicate_line(spark):
    line = words("p", 40)
    texts = [f"one end\n{line}\nThe cat", f"other end\n{line}\nThe dog"]
    assert clean_texts(spark, texts) == [texts[0], "other end\n\nThe dog"]


def test_small_margin_does_not_split_words_or_multibyte_characters(spark):
    passage = words("жжж", 90)
    texts = [fill(passage, 40), f"a {passage} b"]
    _, cleaned_text = clean_texts(spark, texts, ParagraphMinHash(margin_bytes=12))
    assert {"a", "b"} <= set(cleaned_text.split()) < {"a", "b", *passage.split()}
