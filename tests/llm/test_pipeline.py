import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import COLLIDING_COLUMNS, EDGE_CASE_ROWS, words


def write_tables(data_dir, docs, labels, items):
    def write_table(name, rows, *fields):
        pq.write_table(
            pa.Table.from_struct_array(pa.array(rows, pa.struct(fields))),
            data_dir / f"{name}.parquet",
        )

    extra_fields = [(name, pa.string()) for name in COLLIDING_COLUMNS]
    docs = [
        (doc_id, text, len(text or ""), *COLLIDING_COLUMNS) for doc_id, text in docs
    ]
    write_table(
        "documents",
        docs,
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("n_chars", pa.int64()),
        *extra_fields,
    )
    write_table("labels", labels, ("doc_id", pa.int64()), ("toxic", pa.int32()))
    write_table("benchmark", items, ("item_id", pa.int64()), ("text", pa.string()))
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean_docs = [(n, " ".join(words(rng, 120))) for n in range(80)]
    # "zorkish" is a made-up insult.
    toxic_docs = [
        (n, " ".join([*words(rng, 50), "zorkish", *words(rng, 50)]))
        for n in range(100, 130)
    ]
    item = " ".join(words(rng, 30))
    injected_docs = list(
        enumerate(
            [
                clean_docs[0][1],
                f"own line\n{clean_docs[1][1]}",
                f"{clean_docs[2][1]} more",
                f"see {item}",
            ],
            200,
        )
    )
    labels = [(n, int(n >= 100)) for n, _ in clean_docs + toxic_docs[:-5]]
    data_dir = write_tables(
        tmp_path,
        clean_docs + toxic_docs + injected_docs + EDGE_CASE_ROWS,
        labels,
        [(1, item)],
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    original_write_out = corpus_pipeline.write_out
    monkeypatch.setattr(
        corpus_pipeline,
        "write_out",
        lambda df: stage_dfs.append(original_write_out(df)) or stage_dfs[-1],
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    stage_rows = [df.collect() for df in stage_dfs[:-1]]
    stage_doc_ids = [{row.doc_id for row in rows} for rows in stage_rows]
    assert [
        before - after for before, after in zip(stage_doc_ids, stage_doc_ids[1:])
    ] == [set(dict(toxic_docs)), {200}, {202}, {203}]
    assert [(row.text, row.n_chars) for row in stage_rows[-1] if row.doc_id == 201] == [
        ("own line", 8)
    ]
    assert [row.doc_id for row in stage_rows[-1]].count(9005) == 1
    assert sum(piece.start == 0 for piece in pieces) == len(stage_rows[-1])


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).collect() == []
    )
