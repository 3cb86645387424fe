import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from curbcast.llm.logistic import LogisticModel, sigmoid
from curbcast.llm.quality import CoTrainingSettings, co_train
from curbcast.llm.queries import document_quality
from curbcast.runtime import create_local_dataframe
from tests.llm.texts import documents, normalize_row_order, make_edge_case_rows, prose

LABEL_SCHEMA = "doc_id long, quality int"


def with_metadata(docs):
    return docs.withColumns({"source": lit("crawl"), "lang": lit(None).cast("string")})


def test_fit_recovers_known_weights_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(5, 1, (20_000, 2))
    labels = (rng.random(20_000) < sigmoid(features @ [2, -1] - 4)).astype(int)
    for model in (
        LogisticModel.fit(features, labels, 0.01),
        LogisticModel((20.0, -10.0), 0.0).calibrated(features, labels),
    ):
        assert (*model.weights, model.intercept) == pytest.approx((2, -1, -4), rel=0.06)


def test_query_is_accurate_and_calibrated_on_held_out_labels(
    spark, sample_dir, sample_texts, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    pq.write_table(labels[:200], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scores = {row.doc_id: row for row in document_quality(spark, tmp_path).collect()}
    assert scores.keys() == sample_texts.keys()
    y_true = labels["quality"].to_numpy()[200:]
    content, metadata, combined, y_pred = np.array(
        [scores[key][1:] for key in labels["doc_id"].to_pylist()[200:]]
    ).T
    assert (
        np.mean(y_pred == y_true) >= 0.97
        and y_pred[y_true == 1].mean() >= 0.98
        and y_pred[y_true == 0].mean() <= 0.15
    )
    assert np.mean((combined - y_true) ** 2) < 0.025
    assert all(
        np.mean((view_scores - y_true) ** 2) < 0.8 * y_true.var()
        for view_scores in (content, metadata)
    )


def test_co_training_learns_unlabelled_spam_pattern_from_pseudo_labels(spark):
    # Synthetic pages: only uppercase spam is labelled, but the same source also produces half-lowercase spam.
    def make_page(doc_id):
        kind = doc_id % 4
        spam = prose(doc_id, vocabulary=8).replace(" ", "zz ")
        mixed_case = spam[: len(spam) // 2].upper() + spam[len(spam) // 2 :]
        return (
            (doc_id, [spam.upper(), mixed_case][kind], "farm")
            if kind < 2
            else (doc_id, prose(doc_id), "library")
        )

    docs = create_local_dataframe(
        spark, map(make_page, range(600)), "doc_id long, text string, source string"
    )
    labels = create_local_dataframe(
        spark,
        [(doc_id, int(doc_id % 4 > 1)) for doc_id in range(240) if doc_id % 4 != 1],
        LABEL_SCHEMA,
    )

    def train_and_count_accepted_spam(settings):
        model = co_train(docs, labels, metadata_cols=["source"], settings=settings)
        return (
            model,
            model.score(docs.where("doc_id % 4 = 1"))
            .where("content_quality >= 0.5")
            .count(),
        )

    baseline_model, accepted_before = train_and_count_accepted_spam(
        CoTrainingSettings(exchanges=0)
    )
    co_trained_model, accepted_after = train_and_count_accepted_spam(
        CoTrainingSettings(exchanges=2, max_pseudo_labels=100, confidence=0.9)
    )
    assert baseline_model.pseudo_labels == (
        0,
        0,
    ) and co_trained_model.pseudo_labels == (200, 200)
    assert accepted_before > 30 and accepted_after == 0


def test_model_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rows = make_edge_case_rows(
        prose(seed) if seed % 2 else prose(seed).upper().replace(" ", "!! ")
        for seed in range(60)
    )
    docs = with_metadata(documents(spark, rows)).withColumns(
        {"quality": lit("mine"), "label": lit(5)}
    )
    edge_case_labels = [(0, 0), (2, 1), (3, None), (None, 1), (999, 0), (5, 7)]
    labels = create_local_dataframe(
        spark, [*((key, key % 2) for key in range(40)), *edge_case_labels], LABEL_SCHEMA
    )
    settings = CoTrainingSettings(max_labelled=32, exchanges=1, confidence=0.7)
    model = co_train(docs, labels, settings=settings)
    assert model == co_train(docs.repartition(3), labels, settings=settings)

    scored = model.score(docs).collect()
    assert normalize_row_order(row[:2] for row in scored) == normalize_row_order(rows)
    assert all(row.quality == 0 for row in scored if not (row.text or "").strip())
    assert all(
        (row.quality >= 0.5) == row.doc_id % 2
        for row in scored
        if row.doc_id in range(40, 60)
    )
    expected = [(*row[:4], "mine", 5) for row in scored if row.quality >= 0.5]
    assert normalize_row_order(model.keep_good(docs).collect()) == normalize_row_order(
        expected
    )


def test_single_class_model_keeps_all_non_blank_texts(spark):
    docs = with_metadata(documents(spark, [(1, "a"), (2, "b"), (3, None)]))
    model = co_train(docs, create_local_dataframe(spark, [(1, 0)], LABEL_SCHEMA))
    assert sorted(row.doc_id for row in model.keep_good(docs).collect()) == [1, 2]
