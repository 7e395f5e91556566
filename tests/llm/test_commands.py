"""End-to-end corpus CLI tests, chained via Parquet. All data and the secret key are synthetic."""

import pytest

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.surrogates import SECRET_CONFIG_KEY
from tallyhouse.session import settings, create_small_df
from tests.llm.texts import documents, generate_text
from tests.rows import collect_sorted, listed


@pytest.fixture
def run(spark, tmp_path):
    """Provide a command runner that expands `~` to `tmp_path` and returns the exit status."""
    return lambda command: main(["run", *command.replace("~", str(tmp_path)).split()])


def test_pipeline_converts_raw_documents_to_shards_and_sequences(spark, run, tmp_path):
    text = generate_text(60, 0)
    rows = [
        (1, f"{text} jo@example.com"),
        (2, "too short"),
        (3, f"{generate_text(50, 1)}\n{text}"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "raw"))
    assert run("filter-quality --docs ~/raw --output ~/good") == 0
    assert run("cut-repeats --docs ~/good --output ~/cut") == 0
    assert run("anonymize --docs ~/cut --output ~/safe") == 1
    with settings(spark, {SECRET_CONFIG_KEY: "made up"}):
        assert run("anonymize --docs ~/cut --output ~/safe") == 0
    assert run("shard --docs ~/safe --maps ~/maps --target ~/shards --shards 2") == 0
    assert run("pack --docs ~/shards --output ~/sequences") == 0

    sharded_df = spark.read.parquet(str(tmp_path / "shards"))
    (first_text, first_shard), (second_text, second_shard) = listed(
        sharded_df.orderBy("doc_id"), "text", "shard"
    )
    assert first_text.startswith(text) and "jo@example.com" not in first_text
    assert (second_text, {first_shard, second_shard}) == (
        generate_text(50, 1) + "\n",
        {0, 1},
    )
    assert listed(spark.read.parquet(str(tmp_path / "sequences")), "doc_ids") == [
        [1, 3]
    ]


def test_filter_urls_applies_blocklist_and_saved_model(spark, run, tmp_path):
    rows = [
        ("http://casino.test/a", True),
        ("http://news.test", False),
        ("http://b.test/c", False),
    ]
    create_small_df(spark, rows, "url string, is_blocked boolean").write.parquet(
        str(tmp_path / "urls")
    )
    assert run("train-urls --labelled ~/urls --model ~/model") == 0
    assert (
        run(
            "filter-urls --pages ~/urls --model ~/model --block news.test --output ~/kept"
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "kept")), "url") == [
        "http://b.test/c"
    ]
