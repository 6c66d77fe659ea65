"""Tests for classifier gradients, held-out accuracy and thresholds. The toxic words are made up."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count_if

from tests.llm.corpus import EDGE_CASE_ROWS, make_doc, documents, make_random_text
from tests.support import collect_sorted_rows
from tradehouse.llm import queries, toxicity
from tradehouse.llm.convnet import ConvNet, NetSettings

SMALL_NET_SETTINGS = NetSettings(buckets=2**14, min_steps=150)
LABEL_SCHEMA = "doc_id long, toxic int"


def test_gradients_match_finite_differences():
    network = ConvNet(NetSettings(buckets=9, dimensions=2))
    rng = np.random.default_rng(1)
    network.embeddings = rng.normal(size=(9, 2))
    network.weights = rng.normal(size=(3, 24)) / 3
    network.filters = network.filters.astype(float)
    input_ids = np.arange(9)[:, None]
    filter_grads, weight_grads, _, positions, word_grads = network.gradients(
        input_ids, 0
    )
    embedding_grads = np.zeros((9, 2))
    np.add.at(embedding_grads, positions, word_grads)

    def compute_loss() -> float:
        return -np.log(1 - network.gradients(input_ids, 0)[2][0])

    gradients = {
        "filters": filter_grads,
        "weights": weight_grads,
        "embeddings": embedding_grads,
    }
    for name, gradient in gradients.items():
        step = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        loss_before = compute_loss()
        setattr(network, name, getattr(network, name) + step)
        assert compute_loss() - loss_before == pytest.approx(
            (step * gradient).sum(), rel=1e-3
        )


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    def make_text(n: int) -> str:
        middle = (
            "blue kettle" if n % 2 else f"kettle {make_random_text(-n, 3, 20)} blue"
        )
        return (
            f"{make_random_text(n, 5, 20)} {middle} {make_random_text(n + 0.5, 5, 20)}"
        )

    labels = np.arange(400) % 2
    texts = pa.array([*map(make_text, range(400))])
    network = ConvNet(NetSettings(buckets=2**14)).fit(
        texts[:300], labels[:300], np.ones(300)
    )
    assert ((network.probabilities(texts[300:]) >= 0.5) == labels[300:]).mean() > 0.95


def test_distinguishes_single_from_repeated_toxic_word():
    def make_text(n: int) -> str:
        return " grumblefax ".join(
            make_random_text((n, part), 6, 20) for part in range([1, 2, 4][n % 3])
        )

    labels = (np.arange(300) % 3 == 2).astype(int)
    texts = pa.array([*map(make_text, range(300))])
    network = ConvNet(SMALL_NET_SETTINGS).fit(texts[:240], labels[:240], np.ones(240))
    assert ((network.probabilities(texts[240:]) >= 0.5) == labels[240:]).all()


def test_held_out_recall_and_precision_on_sample_data(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).where("held_out")
    labelled_df = scored_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )


def test_scores_edge_case_rows_and_flags_toxic_word_at_end_of_long_text(spark):
    rows = [
        make_doc(n, make_random_text(n, 20, 300) + " Grumblefax!" * (n % 4 == 0))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    edge_case_labels = [(0, 0), (-2, 0), (-6, None), (None, 1), (999, 1)]
    labels_df = spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)
    docs_df = documents(
        spark,
        [
            *rows,
            *EDGE_CASE_ROWS,
            make_doc(500, make_random_text(1, 80_000, 300) + " grumblefaxes"),
        ],
    )
    limits = toxicity.SampleLimits(documents=100, text_bytes=8000)
    scored_df = toxicity.score_toxicity(
        docs_df,
        toxicity.train_classifier(docs_df, labels_df, limits, SMALL_NET_SETTINGS),
    )
    assert scored_df.where("score BETWEEN 0 AND 1").count() == docs_df.count()
    flagged_ids = collect_sorted_rows(scored_df.where("score >= 0.5"), "doc_id")
    assert flagged_ids == [(n,) for n in [*range(0, 200, 4), 500]]


@pytest.mark.parametrize(
    "rows", [[], [make_doc(1, "some text")]], ids=["no rows", "no labels"]
)
def test_nothing_is_flagged_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    scored_df = toxicity.score_toxicity(
        docs_df,
        toxicity.train_classifier(docs_df, labels_df, settings=SMALL_NET_SETTINGS),
    )
    flagged_df = toxicity.flag_documents(
        scored_df, toxicity.calibrate_thresholds(scored_df, labels_df)
    )
    assert collect_sorted_rows(flagged_df, "threshold", "flagged") == [
        (0.5, False)
    ] * len(rows)


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {
        "low": (0.105, 0.305),
        "high": (0.705, 0.905),
        "rare": (0.1, 0.2),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, toxic, scores[toxic])
        for lang, scores in scores_by_lang.items()
        for toxic in [0, 1] * (3 if lang == "rare" else 25)
    ]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    labelled_df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, toxic int, score double"
    )
    scored_df = labelled_df.drop("toxic")
    flagged_df = toxicity.flag_documents(
        scored_df, toxicity.calibrate_thresholds(scored_df, labelled_df)
    )
    assert collect_sorted_rows(
        flagged_df.groupBy("lang", "threshold").agg(count_if("flagged"))
    ) == [
        (None, 0.5, 0),
        ("high", 0.71, 25),
        ("low", 0.3, 25),
        ("rare", 0.5, 0),
    ]
