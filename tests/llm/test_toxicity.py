import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stratalog.llm import queries, recurrent, toxicity
from stratalog.llm.toxicity import (
    TrainingConfig,
    fit,
    load_model,
    save_model,
    score_toxicity,
    train,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    words,
)
from tests.support import read_table_rows

# Made-up words that stand in for insults.
INSULTS = ["zorkish", "zorkhead", "zorkface", "quuxwit"]


def generate_labelled_texts(rng, count):
    for i in range(count):
        tokens = words(rng, rng.randint(5, 120))
        if i % 4 == 0:
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        yield " ".join(tokens), i % 4 == 0


@pytest.fixture(scope="module")
def model():
    texts, labels = zip(*generate_labelled_texts(random.Random(1), 400))
    return fit(
        pa.array(texts), np.array(labels), 0.25, TrainingConfig(steps_per_pass=40)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, mask)[1], d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = recurrent.forward(weights, inputs, mask)[0] @ d_logits
            values[index] += 1e-6
            after = recurrent.forward(weights, inputs, mask)[0] @ d_logits
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx((after - before) / 1e-6, abs=1e-4)


def test_detects_single_insult_at_any_position(model):
    clean_words = words(random.Random(2), 5000)
    positions = [0, 35, 36, 47, 48, 2500, 4999, 5000]
    texts = [
        " ".join([*clean_words[:i], "Zorkish!", *clean_words[i:]]) for i in positions
    ]
    *toxic_scores, clean_score = model.scores(pa.array([*texts, " ".join(clean_words)]))
    assert min(toxic_scores) > 0.5 and clean_score < 0.1


def test_character_features_generalize_to_unseen_words(model):
    assert model.scores(pa.array(["bado ki zorkheads lu mena"]))[0] > 0.3


def test_scores_edge_case_rows(spark, model):
    scored = score_toxicity(
        corpus(spark, [*EDGE_CASE_ROWS, (1, "ba quuxwit do")]), model
    )
    assert [row.doc_id for row in scored.collect() if not 0 <= row.score < 0.3] == [1]
    assert_extra_columns_preserved(scored)


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    texts = pa.array(
        [text for text, _ in generate_labelled_texts(random.Random(4), 20)]
    )
    untrained_model = fit(texts[:0], np.zeros(0, bool), 0, TrainingConfig())
    for name, original in {"trained": model, "untaught": untrained_model}.items():
        save_model(spark, original, str(tmp_path / name))
        assert (
            load_model(spark, str(tmp_path / name)).scores(texts).tolist()
            == original.scores(texts).tolist()
        )
    with pytest.raises(FileExistsError):
        save_model(spark, untrained_model, str(tmp_path / "trained"))


def test_training_sample_is_bounded_and_handles_null_or_conflicting_labels(
    spark, monkeypatch
):
    rows = list(enumerate(generate_labelled_texts(random.Random(3), 200)))
    docs = corpus(
        spark,
        [(doc_id, text) for doc_id, (text, _) in rows]
        + [(500, "x " * 9000), (501, "unlabelled")],
    )
    labels = [(doc_id, int(toxic)) for doc_id, (_, toxic) in rows] + [
        (0, 0),
        (None, 1),
        (500, 1),
        (501, None),
    ]
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, toxic, *args: dict(zip(texts.to_pylist(), toxic))
    )
    sample = train(
        docs,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        TrainingConfig(max_rows=40, max_bytes=12_000),
    )
    assert 20 < len(sample) <= 40 and sum(map(len, sample)) <= 12_000
    assert sample.items() <= {example for _, example in rows}


def test_scores_are_zero_without_training_labels(spark):
    docs = corpus(spark, EDGE_CASE_ROWS)
    untrained_model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {row.score for row in score_toxicity(docs, untrained_model).collect()} == {0}


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    toxic, clean = (
        np.array([r.score for r in scored if r.held_out and labels.get(r.doc_id) == n])
        for n in (1, 0)
    )
    assert (toxic[:, None] > clean).mean() > 0.9
    assert (toxic >= 0.3).mean() > 0.8 and (clean >= 0.3).mean() < 0.05
