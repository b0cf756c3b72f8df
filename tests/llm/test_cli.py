"""CLI tests. All addresses, hosts and keys are synthetic."""

import pytest

from stratalog.llm.cli import main
from stratalog.llm.tokens import default_tokenizer_path
from tests.support import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return tmp_path / name

    return write_table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a command and reads its output from a directory named after the command."""
    monkeypatch.setattr("stratalog.cli.build_session", lambda master: spark)

    def run_command(command, *args):
        main([command, *map(str, args), "--output", str(tmp_path / command)])
        return spark.read.parquet(str(tmp_path / command))

    return run_command


def test_commands_can_be_chained(table, run, tmp_path):
    texts = [
        "a b c",
        "a b c",
        "x y z w",
        "v x y z w",
        "A B C",
        "the question that has leaked",
        "ask jo@example.org",
    ]
    corpus_path = table("corpus", "doc_id long, text string", list(enumerate(texts)))
    (tmp_path / "key").write_text("test key\n")
    steps = [
        (
            "train_toxicity",
            table("labels", "doc_id long, toxic int", [(0, 0)]),
            tmp_path / "model.json",
        ),
        ("drop_toxic", tmp_path / "model.json"),
        ("drop_repeated_lines", "--min-lines", 1),
        ("remove_repeated_passages", "--window", 4),
        ("drop_near_duplicates",),
        (
            "drop_contaminated",
            table("benchmark", "item_id long, text string", [(1, texts[5])]),
        ),
        ("replace_personal_data", tmp_path / "key"),
    ]
    for command, *args in steps:
        cleaned_df, corpus_path = run(command, corpus_path, *args), tmp_path / command
    text_by_id = {row.doc_id: row.text.strip() for row in cleaned_df.collect()}
    assert "example" not in text_by_id.pop(6) and text_by_id == {
        0: "a b c",
        2: "x y z w",
        3: "v",
    }
    packed_rows = run(
        "pack", corpus_path, default_tokenizer_path(), "--capacity", 8
    ).collect()
    stored_rows = run(
        "write_tokens", corpus_path, default_tokenizer_path(), tmp_path / "tokens"
    ).collect()
    assert (
        sum(row.n_tokens for row in packed_rows)
        == sum(row.n_tokens for row in stored_rows)
        > 8
    )


def test_judge_urls_and_group_embeddings_commands(table, run):
    rows = [
        (1, "http://a.example/", '<a href="http://bad.example/">'),
        (2, "http://b.example/", None),
    ]
    pages_path = table("pages", "page_id long, url string, html string", rows)
    seeds_path = table(
        "seeds", "host string, verdict string", [("bad.example", "block")]
    )
    assert_rows_equal(
        run("judge_urls", pages_path, seeds_path).select("page_id", "verdict"),
        [(1, "block"), (2, "allow")],
    )
    vectors_path = table(
        "vectors",
        "vec_id long, embedding array<float>",
        [(1, [1.0, 0.0]), (2, [1.0, 0.1])],
    )
    assert_rows_equal(
        run("group_embeddings", vectors_path).select("vec_id", "kept"),
        [(1, True), (2, False)],
    )


def test_rejects_empty_key_file(run, tmp_path):
    (tmp_path / "key").write_text("\n")
    with pytest.raises(ValueError, match="holds no key"):
        run("replace_personal_data", tmp_path / "corpus", tmp_path / "key")
