import zlib

import numpy as np
import pytest

from stridebook.llm import quality
from stridebook.llm.queries import quality_scores
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    read_sample_rows,
    write_parquet,
)
from tests.support import collect_by_key, collect_sorted_rows

# Even IDs have clean text; odd IDs have synthetic low-quality text.
ROWS = [
    (
        doc_id,
        generate_text(doc_id, 50 + doc_id).replace(" ", "### " if doc_id % 2 else " "),
    )
    for doc_id in range(40)
]
LABELS = [(doc_id, 1 - doc_id % 2) for doc_id in range(30)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_sample_documents_meet_per_class_recall(spark, sample_data):
    folder = sample_data / "sf0.01"
    scored_by_id = collect_by_key(quality_scores(spark, str(folder)), "doc_id")
    assert len(scored_by_id) == 1000
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.5)
        for doc_id, row in scored_by_id.items()
    )
    labels = [
        row
        for row in read_sample_rows(folder, "labels", "doc_id", "quality")
        if is_held_out(row[0])
    ]
    for target_class, min_recall in ((1, 0.99), (0, 0.9)):
        assert (
            np.mean(
                [
                    scored_by_id[doc_id].predicted == label
                    for doc_id, label in labels
                    if label == target_class
                ]
            )
            >= min_recall
        )


def test_held_out_labels_and_sources_do_not_affect_scores(spark, tmp_path_factory):
    scores = []
    for perturbed in (False, True):
        folder = tmp_path_factory.mktemp("corpus")
        write_parquet(
            folder,
            "documents",
            [(*row, str(perturbed)) for row in ROWS],
            DOCUMENT_SCHEMA,
        )
        write_parquet(
            folder,
            "labels",
            [
                (doc_id, label ^ (perturbed and is_held_out(doc_id)))
                for doc_id, label in LABELS
            ],
            LABEL_SCHEMA,
        )
        scores.append(
            collect_by_key(quality_scores(spark, str(folder)), "doc_id", "score")
        )
    assert scores[0] == pytest.approx(scores[1], rel=1e-6, abs=0)


def test_posterior_matches_two_class_gaussian_reference():
    rng = np.random.default_rng(1)
    samples_by_class = [
        rng.standard_normal((count, 3)) @ rng.standard_normal((3, 3)) + count / 100
        for count in (99, 199)
    ]
    moments = np.array(
        [
            design.T @ design
            for design in (
                np.insert(samples, 0, 1, axis=1) for samples in samples_by_class
            )
        ]
    )
    points = rng.standard_normal((20, 3))

    covariances = [np.cov(samples.T, bias=True) for samples in samples_by_class]
    densities = []
    for samples, covariance in zip(samples_by_class, covariances):
        shrunk_cov = 0.8 * covariance + 0.2 * np.average(
            covariances, axis=0, weights=[99, 199]
        )
        shrunk_cov = 0.9 * shrunk_cov + 0.1 * np.diag(
            np.vstack(samples_by_class).var(axis=0)
        )
        deviations = points - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    model = quality.QualityModel.from_moments(moments, quality.Shrinkage(0.2, 0.1))
    assert model.posterior(points) == pytest.approx(
        densities[1] / sum(densities), rel=1e-3
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = ROWS + EDGE_CASE_ROWS + [(None, ROWS[0][1]), ROWS[1]]
    labels = LABELS + [(0, 1), (2, 0), (4, None), (None, 1), (6, 7), (12345, 0)]
    scored_rows = quality.score_documents(
        create_df(spark, rows), create_df(spark, labels, LABEL_SCHEMA)
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == pytest.approx(scores[0]) and scores[9000] == pytest.approx(
        scores[9001]
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    scored_df = quality.score_documents(
        create_df(spark, ROWS), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(ROWS)
    )


@pytest.mark.parametrize("many_labels", [False, True])
def test_filter_keeps_high_quality_rows_unchanged(spark, request, many_labels):
    if many_labels:
        request.getfixturevalue("as_on_a_cluster")
    docs_df = create_df(spark, [*ROWS, ROWS[0]])
    filtered_df = quality.filter_by_quality(
        docs_df, quality.train(docs_df, create_df(spark, LABELS, LABEL_SCHEMA))
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("doc_id % 2 = 0")
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.score_documents(
        create_df(spark, []), create_df(spark, LABELS, LABEL_SCHEMA)
    ).isEmpty()
