"""Compare the iterative and randomized jobs with brute-force reference implementations."""

from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force as brute
from tests.compare import assert_rows_equal
from tiedmix.jobs import (
    aggregates,
    clustering,
    many_models,
    reports,
    scoring,
    streams,
    training,
)
from tiedmix.operators.aggregates import m_step
from tiedmix.sources.models import load_model, explode_model_parameters


@pytest.fixture(scope="session")
def samples(data_dir):
    return brute.load_valid_rows(data_dir)[0]


@pytest.fixture(scope="session")
def x(samples):
    return np.array([row["points"] for row in samples])


@pytest.fixture(scope="session")
def models(data_dir):
    return brute.catalog(data_dir)


@pytest.fixture(scope="session")
def trained(x, models):
    return brute.train(x, models["start"])


def group_vectors(samples, column, key=lambda value: value) -> dict:
    groups = defaultdict(list)
    for row in samples:
        if row[column] is not None:
            groups[key(row[column])].append(row["points"])
    return {name: np.array(groups[name]) for name in sorted(groups)}


def read_model_cells(spark, path):
    return explode_model_parameters(spark.read.parquet(path))


def assert_seeds_are_distinct_points(seeds, x):
    assert len(np.unique(seeds, axis=0)) == len(seeds)
    assert all((x == seed).all(axis=1).any() for seed in seeds)


def test_training(spark, data_dir, out, trained):
    assert_rows_equal(
        training.trained_mixture(spark, data_dir, out), brute.model_to_cells(*trained)
    )
    assert_rows_equal(
        read_model_cells(spark, f"{out}/model"), brute.model_to_cells(*trained)
    )


def test_literal_training(spark, data_dir, x, models):
    expected = brute.train(x, models["start"], literal=True)
    assert_rows_equal(
        training.literal_mixture(spark, data_dir), brute.model_to_cells(*expected)
    )


def test_refresh_in_place(spark, data_dir, x, models):
    expected = brute.train(x, models["live"], cap=1)
    assert_rows_equal(
        training.refreshed_in_place(spark, data_dir), brute.model_to_cells(*expected)
    )


def test_resumed_training(spark, data_dir, out, trained):
    assert_rows_equal(
        training.resumed_mixture(spark, data_dir, out),
        brute.model_to_cells(*trained, 3),
    )
    assert spark.read.parquet(f"{out}/progress").count() == trained.iterations


def test_model_promotion(spark, data_dir, out, samples, x, models):
    cutoff = training.HOLDOUT_START.date()
    is_train = np.array([row["received_at"].date() < cutoff for row in samples])
    candidate = brute.train(x[is_train], models["live"]).model
    old_score, new_score = (
        brute.log_density(x[~is_train], model).mean()
        for model in (models["live"], candidate)
    )
    served_model = candidate if new_score > old_score else models["live"]
    expected = brute.model_to_cells(
        served_model,
        is_train.sum(),
        (~is_train).sum(),
        old_score,
        new_score,
        new_score > old_score,
    )
    assert_rows_equal(training.promoted_model(spark, data_dir, out), expected)


def test_simulated_samples(spark, data_dir, x, trained):
    simulated = sorted(training.simulated_samples(spark, data_dir).collect())
    ids, components, points = map(np.array, zip(*simulated))
    (weights, means, covariance), n = trained.model, len(x)
    assert ids.tolist() == list(range(n)) and len(np.unique(points, axis=0)) == n
    assert (
        np.abs(np.bincount(components) - n * weights) < 5 * np.sqrt(n * weights)
    ).all()
    residuals = points - means[components]
    scales = np.sqrt(covariance.diagonal())
    errors = (residuals.T @ residuals / n - covariance) / np.outer(scales, scales)
    assert np.abs(errors).max() < 7 / np.sqrt(n)


def test_projected_samples(spark, data_dir, samples, x, models):
    weights, means, covariance = models["live"]
    offsets = means - weights @ means
    eigenvalues, eigenvectors = np.linalg.eig(
        np.linalg.solve(covariance, (offsets.T * weights) @ offsets)
    )
    expected = []
    for axis, index in enumerate(np.argsort(-eigenvalues.real)[: len(weights) - 1]):
        v = eigenvectors[:, index].real
        v = v / np.sqrt(v @ covariance @ v) * np.sign(v[np.abs(v).argmax()])
        coordinates = (x - weights @ means) @ v
        expected += [
            (row["pid"], axis, eigenvalues[index].real, c)
            for row, c in zip(samples, coordinates)
        ]
    result_df = scoring.projected_samples(spark, data_dir)
    assert_rows_equal(result_df.dropna(subset="coordinate"), expected)
    assert result_df.count() == (len(weights) - 1) * len(
        brute.read(data_dir, "samples")
    )


def test_m_step_aggregates_in_sql_and_python(spark, data_dir):
    rows = brute.load_valid_rows(data_dir, "soft_labels", "data_point")[0]
    rows = [row for row in rows if brute.is_valid_vector(row["cluster_membership"], 5)]
    x, z = (
        np.array([row[name] for row in rows])
        for name in ("data_point", "cluster_membership")
    )
    weights = z.mean(axis=0)
    means = z.T @ x / z.sum(axis=0)[:, None]
    scatter = np.array(
        [
            ((x - mean).T * memberships) @ (x - mean)
            for mean, memberships in zip(means, z.T)
        ]
    )
    model = brute.Model(weights, means, scatter.sum(axis=0) / len(x))
    literal_covariance = (scatter / weights[:, None, None]).sum(axis=0) / (5 * len(x))
    metrics = len(x), (z * brute.log_joint(x, model)).sum()
    expected = brute.model_to_cells(model, *metrics)
    expected += [
        ("covariance_literal", *index, value, *metrics)
        for index, value in np.ndenumerate(literal_covariance)
    ]
    assert_rows_equal(aggregates.chained_m_step(spark, data_dir), expected)

    soft_labels_df = spark.read.parquet(f"{data_dir}/soft_labels.parquet")
    params, *actual_metrics = m_step(
        soft_labels_df, "data_point", "cluster_membership", 5, 13
    )
    assert_rows_equal(
        [(params.weights, params.means, *actual_metrics)], [(*model, *metrics)]
    )


def test_model_initialization_by_script(spark, data_dir, out, x, models):
    labels = brute.squared_euclidean(x, models["start"].means).argmin(axis=1)
    means = np.array([x[labels == label].mean(axis=0) for label in np.unique(labels)])
    initial_model = brute.Model(np.full(len(means), 1 / len(means)), means, np.eye(13))
    assert_rows_equal(
        clustering.start_by_script(spark, data_dir, out),
        brute.model_to_cells(initial_model, len(x)),
    )
    assert load_model(spark, f"{out}/initial_model").k == len(means)


def test_training_progress(spark, data_dir, x, models, trained):
    expected, model = [], models["start"]
    for iteration in range(1, trained.iterations + 1):
        z = brute.memberships(x, model)
        model = brute.run_m_step(x, z)
        log_joint = brute.log_joint(x, model)
        log_likelihood = brute.log_density(x, model).sum()
        n_reassigned = (log_joint.argmax(axis=1) != z.argmax(axis=1)).sum()
        expected.append(
            (
                iteration,
                log_likelihood,
                (z * log_joint).sum(),
                model.weights.min(),
                n_reassigned,
            )
        )
    assert_rows_equal(training.training_progress(spark, data_dir), expected)


def first_request_error(data_dir, request, models) -> str | None:
    vector_columns = {
        "samples": "points",
        "labelled_samples": "points",
        "wide_samples": "channels",
    }
    columns_by_table = {table: [name] for table, name in vector_columns.items()}
    columns_by_table["soft_labels"] = ["data_point", "cluster_membership"]
    model_names = [row["model_name"] for row in brute.read(data_dir, "mixture_models")]
    max_iterations, tolerance, k = (
        request[name] for name in ("max_num_iterations", "tolerance", "k")
    )
    initial_model = models.get(request["initial_model"])
    error_checks = {
        "bad_iterations": max_iterations is not None and max_iterations < 1,
        "bad_tolerance": tolerance is not None and not tolerance > 0,
        "bad_k": k is None or k < 1,
        "no_table": request["data_table"] not in columns_by_table,
        "no_model": request["initial_model"] not in model_names,
        "no_column": request["data_col_name"]
        not in columns_by_table.get(request["data_table"], ()),
        "bad_output": request["output_model_table"] in (None, "", "null"),
        "bad_model": initial_model is None or len(initial_model.weights) != k,
    }
    return next((name for name, failed in error_checks.items() if failed), None)


def test_training_request_outcomes(spark, data_dir, out, models):
    report_df = training.request_outcomes(spark, data_dir, out)
    outcomes = {row.request_id: row for row in report_df.collect()}
    requests = sorted(
        brute.read(data_dir, "train_requests"), key=lambda row: row["request_id"]
    )
    assert len(outcomes) == len(requests)
    outputs = {}
    for request in requests:
        outcome = outcomes[request["request_id"]]
        expected = (first_request_error(data_dir, request, models), None, None, None)
        if expected[0] is None:
            initial_model = models[request["initial_model"]]
            table = request["data_table"]
            column = request["data_col_name"]
            points = brute.load_valid_rows(
                data_dir, table, column, initial_model.means.shape[1]
            )[1]
            max_iterations = request["max_num_iterations"] or 20
            tolerance = request["tolerance"] or 0.01
            try:
                run = brute.train(points, initial_model, max_iterations, tolerance)
                outputs[request["output_model_table"]] = run
                expected = ("trained", len(points), run.iterations, run.log_likelihood)
            except brute.DegenerateFitError:
                expected = ("failed", None, None, None)
        assert_rows_equal([outcome[1:]], [expected])
    assert outputs and {path.name for path in Path(out).iterdir()} == set(outputs)
    for name, run in outputs.items():
        assert_rows_equal(
            read_model_cells(spark, f"{out}/{name}"), brute.model_to_cells(*run)
        )


def test_regularized_training(spark, data_dir, models):
    points = brute.load_valid_rows(data_dir, "wide_samples", "channels", 96)[1]
    expected = brute.summarize_run(brute.train(points, models["wide"], ridge=0.001))
    assert_rows_equal(training.regularized_mixture(spark, data_dir), expected)


def test_training_on_embeddings(spark, data_dir):
    rows, points = brute.load_valid_rows(data_dir, "embeddings", "embedding", 64)
    labels = np.array([row["label"] for row in rows])
    classes = sorted(set(labels) - {None})
    means = np.array([8 * points[labels == label].mean(axis=0) for label in classes])
    initial_model = brute.Model(
        np.full(len(classes), 1 / len(classes)), means, np.eye(64)
    )
    run = brute.train(8 * points, initial_model)
    assert_rows_equal(
        training.embedding_mixture(spark, data_dir), brute.summarize_run(run, classes)
    )


def test_training_on_line_items(spark, data_dir):
    columns = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    rows = brute.read(data_dir, "lineitem")
    points = np.array([[row[column] for column in columns] for row in rows], float)
    points = points[np.isfinite(points).all(axis=1)] * [0.1, 1 / 20000, 50, 50]
    initial_model = brute.Model(
        np.array([0.5, 0.3, 0.2]), np.outer([1, 2, 3], np.ones(4)), np.eye(4)
    )
    run = brute.train(points, initial_model)
    assert_rows_equal(
        training.line_item_mixture(spark, data_dir), brute.model_to_cells(*run)
    )


def test_training_from_soft_labels(spark, data_dir):
    rows, points = brute.load_valid_rows(data_dir, "soft_labels", "data_point")
    soft_labels = [row["cluster_membership"] for row in rows]
    valid_mask = [
        brute.is_valid_vector(z, 5) and min(z) >= 0 and sum(z) > 0 for z in soft_labels
    ]
    z = np.array([z for z, is_valid in zip(soft_labels, valid_mask) if is_valid])
    run = brute.train(
        points, brute.run_m_step(points[valid_mask], z / z.sum(axis=1, keepdims=True))
    )
    assert_rows_equal(
        training.mixture_from_grades(spark, data_dir), brute.model_to_cells(*run)
    )


def _load_full_length_rows(data_dir):
    rows = [
        row for row in brute.read(data_dir, "samples") if len(row["points"] or ()) == 13
    ]
    return rows, np.array([row["points"] for row in rows], float)


def test_training_with_missing_values(spark, data_dir, models):
    points = _load_full_length_rows(data_dir)[1]
    run = brute.train_with_missing(
        points[np.isfinite(points).any(axis=1)], models["start"]
    )
    assert_rows_equal(
        training.mixture_with_gaps(spark, data_dir), brute.model_to_cells(*run)
    )


def test_imputation(spark, data_dir, out, models):
    rows, points = _load_full_length_rows(data_dir)
    z, imputed_by_component, _, _ = brute.run_e_step_with_missing(
        points, models["live"]
    )
    imputed = np.where(
        np.isfinite(points), points, np.einsum("nk,kna->na", z, imputed_by_component)
    )
    expected = [
        (rows[i]["pid"], dim, imputed[i, dim])
        for i, dim in np.argwhere(~np.isfinite(points))
    ]
    assert_rows_equal(training.imputed_features(spark, data_dir, out), expected)
    stored_df = spark.read.parquet(f"{out}/completed").select("pid", "points")
    assert_rows_equal(
        stored_df, [(row["pid"], vector) for row, vector in zip(rows, imputed)]
    )


def test_sampled_training(spark, data_dir, x, trained):
    row = training.sampled_mixture(spark, data_dir).first()
    assert row.n_rows == len(x)
    assert row.n_sampled == pytest.approx(min(len(x), max(5000, len(x) / 10)), rel=0.05)
    assert row.mean_log_density == pytest.approx(
        brute.log_density(x, brute.row_to_model(row)).mean()
    )
    assert row.mean_log_density >= trained.log_likelihood / len(x) - 0.2


def test_training_without_initial_model(spark, data_dir, out):
    result_df = training.unsupervised_assignments(spark, data_dir, out)
    rows, points = brute.load_valid_rows(data_dir, "labelled_samples")
    z = brute.memberships(
        points, brute.row_to_model(spark.read.parquet(f"{out}/model").first())
    )
    expected = [
        (row["pid"], row["cluster_id"], probs.argmax(), probs.max())
        for row, probs in zip(rows, z)
    ]
    assert_rows_equal(result_df.dropna(subset="component"), expected)
    assert result_df.count() == len(brute.read(data_dir, "labelled_samples"))
    labels, components = zip(*(row[1:3] for row in expected if row[1] is not None))
    live_model_ari = reports.label_agreement(spark, data_dir).first().adjusted_rand
    assert brute.adjusted_rand(labels, components) >= 0.6 * live_model_ari


def _load_semi_supervised_data(data_dir):
    rows, points = brute.load_valid_rows(data_dir, "labelled_samples")
    labels = np.array([row["cluster_id"] for row in rows])
    classes = sorted(set(labels) - {None})
    one_hot = (labels[:, None] == np.array(classes)).astype(float)
    is_labelled = one_hot.any(axis=1)
    return points[is_labelled], one_hot[is_labelled], points[~is_labelled], classes


def test_classifier(spark, data_dir, out, samples, x):
    points, one_hot, _, classes = _load_semi_supervised_data(data_dir)
    z = brute.memberships(x, brute.run_m_step(points, one_hot))
    result_df = training.classified_samples(spark, data_dir, out)
    expected = [
        (row["pid"], classes[probs.argmax()], probs.max())
        for row, probs in zip(samples, z)
    ]
    assert_rows_equal(result_df.dropna(), expected)
    assert result_df.count() == len(brute.read(data_dir, "samples"))
    assert spark.read.parquet(f"{out}/model").first().labels == classes


def test_semi_supervised_training(spark, data_dir, x):
    labelled, one_hot, unlabelled, classes = _load_semi_supervised_data(data_dir)
    unlabelled = np.vstack([unlabelled, x])

    def run_em_step(model):
        z = np.vstack([one_hot, brute.memberships(unlabelled, model)])
        model = brute.run_m_step(np.vstack([labelled, unlabelled]), z)
        labelled_log_likelihood = (one_hot * brute.log_joint(labelled, model)).sum()
        return (
            model,
            labelled_log_likelihood + brute.log_density(unlabelled, model).sum(),
        )

    run = brute.iterate_until_converged(
        run_em_step, brute.run_m_step(labelled, one_hot)
    )
    assert_rows_equal(
        training.semi_supervised_mixture(spark, data_dir),
        brute.summarize_run(run, classes),
    )


def _weight_rows(key, points, run):
    return [
        (key, c, weight, len(points), *run[1:])
        for c, weight in enumerate(run.model.weights)
    ]


def test_mixture_per_source(spark, data_dir, samples, models):
    expected = []
    for source, points in group_vectors(samples, "source_id").items():
        if len(points) >= 100:
            expected += _weight_rows(
                source, points, brute.train(points, models["start"])
            )
    assert_rows_equal(many_models.mixture_per_source(spark, data_dir), expected)


def test_weights_per_batch(spark, data_dir, samples, models):
    expected = [
        (batch, component, len(points), weight if weight >= 1e-12 else 0.0)
        for batch, points in group_vectors(samples, "batch_id").items()
        for component, weight in enumerate(
            brute.fit_mixing_weights(points, models["live"])
        )
    ]
    assert_rows_equal(many_models.weights_per_batch(spark, data_dir), expected)


def test_mixture_per_week(spark, data_dir, samples, models):
    expected, model = [], models["start"]
    points_by_week = group_vectors(
        samples, "measured_at", lambda ts: ts.date() - timedelta(ts.weekday())
    )
    for week, points in points_by_week.items():
        if len(points) >= 100:
            run = brute.train(points, model)
            model = run.model
            expected = expected + _weight_rows(week, points, run)
    assert_rows_equal(many_models.mixture_per_week(spark, data_dir), expected)


def test_selects_component_count_by_bic(spark, data_dir, out, x):
    runs = {
        name: brute.train(x, m) for name, m in brute.catalog(data_dir, "sweep").items()
    }
    expected = []
    for name, (model, log_likelihood, iterations) in runs.items():
        k = len(model.weights)
        n_params = 14 * k + 90
        aic = 2 * n_params - 2 * log_likelihood
        bic = n_params * np.log(len(x)) - 2 * log_likelihood
        expected.append((name, k, iterations, log_likelihood, aic, bic))
    best_name = min(expected, key=lambda row: row[-1])[0]
    assert_rows_equal(
        many_models.best_size(spark, data_dir, out),
        [(*r, r[0] == best_name) for r in expected],
    )
    assert_rows_equal(
        read_model_cells(spark, f"{out}/model"), brute.model_to_cells(*runs[best_name])
    )


def test_selects_best_restart_by_log_likelihood(spark, data_dir, out, x):
    runs = {
        name: brute.train(x, m)
        for name, m in brute.catalog(data_dir, "restart").items()
    }
    max_log_likelihood = max(run.log_likelihood for run in runs.values())
    best_name = min(
        name
        for name, run in runs.items()
        if run.log_likelihood >= max_log_likelihood - 0.1
    )
    expected = [
        (
            name,
            run.iterations,
            run.log_likelihood,
            run.model.weights.min(),
            name == best_name,
        )
        for name, run in runs.items()
    ]
    assert_rows_equal(many_models.best_start(spark, data_dir, out), expected)
    assert_rows_equal(
        read_model_cells(spark, f"{out}/model"), brute.model_to_cells(*runs[best_name])
    )


def test_cross_validation(spark, data_dir, samples, x, models):
    folds = np.array([row["pid"] % 5 for row in samples])
    expected = []
    for fold in range(5):
        x_train, x_test = x[folds != fold], x[folds == fold]
        run = brute.train(x_train, models["start"])
        mean_log_densities = (
            brute.log_density(split, run.model).mean() for split in (x_train, x_test)
        )
        expected.append(
            (fold, len(x_train), len(x_test), run.iterations, *mean_log_densities)
        )
    assert_rows_equal(many_models.held_out_fit(spark, data_dir), expected)


def test_catalog_ranking(spark, data_dir, x, models):
    scores = {
        n: brute.log_density(x, m).sum()
        for n, m in models.items()
        if m.means.shape[1] == 13
    }
    expected = [
        (
            name,
            len(models[name].means),
            len(x),
            score,
            1 + sum(other > score for other in scores.values()),
        )
        for name, score in scores.items()
    ]
    assert_rows_equal(many_models.catalog_ranking(spark, data_dir), expected)


def test_restructuring_lowers_bic_at_each_step(spark, data_dir, out, x, trained):
    steps = sorted(many_models.restructured_mixture(spark, data_dir, out).collect())
    model = brute.row_to_model(spark.read.parquet(f"{out}/model").first())
    assert steps[-1].log_likelihood == pytest.approx(brute.log_density(x, model).sum())
    assert steps[-1].k == len(model.weights)
    assert len(steps) > 1 and (np.diff([step.bic for step in steps]) < 0).all()
    assert steps[-1].log_likelihood > trained.log_likelihood - 0.01 * len(x)


def test_outlier_thresholds(spark, data_dir, x, models):
    components = brute.log_joint(x, models["live"]).argmax(axis=1)
    log_densities = brute.log_density(x, models["live"])
    actual = sorted(reports.outlier_thresholds(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (c, p) for c in range(5) for p in (1, 10, 50, 500)
    ]
    for component, per_mille, n_rows, threshold in actual:
        sorted_log_densities = np.sort(log_densities[components == component])
        ranks = 1 + np.flatnonzero(
            np.isclose(sorted_log_densities, threshold, rtol=1e-10)
        )
        assert n_rows == len(sorted_log_densities)
        assert np.abs(ranks - n_rows * per_mille / 1000).min() <= 0.0005 * n_rows + 1


def test_seeded_clusters(spark, data_dir, x):
    actual = sorted(clustering.seeded_clusters(spark, data_dir).collect())
    seeds = [row.seed_point for row in actual]
    assert_seeds_are_distinct_points(seeds, x)
    centroids, iterations = brute.run_lloyd(x, seeds)
    clusters = zip(
        range(5), seeds, centroids, *brute.cluster_sizes_and_sse(x, centroids)
    )
    assert_rows_equal(actual, [(*cluster, iterations, len(x)) for cluster in clusters])


def test_refined_centroids(spark, data_dir, x, models):
    centroids, iterations = brute.run_lloyd(x, models["start"].means)
    sizes, sse = brute.cluster_sizes_and_sse(x, centroids)
    expected = [
        (c, dim, v, sizes[c], sse[c], iterations)
        for (c, dim), v in np.ndenumerate(centroids)
    ]
    assert_rows_equal(clustering.refined_centroids(spark, data_dir), expected)


def test_standardized_centroids(spark, data_dir, x, models):
    scale = x.std(axis=0)
    centroids, iterations = brute.run_lloyd(x / scale, models["start"].means / scale)
    sizes, _ = brute.cluster_sizes_and_sse(x / scale, centroids)
    cells = np.ndenumerate(centroids * scale)
    expected = [
        (c, dim, value, scale[dim], sizes[c], iterations) for (c, dim), value in cells
    ]
    assert_rows_equal(clustering.standardized_centroids(spark, data_dir), expected)


def test_elbow_curve(spark, data_dir, x):
    expected = []
    for name, model in brute.catalog(data_dir, "sweep").items():
        centroids, iterations = brute.run_lloyd(x, model.means)
        sizes, sse = brute.cluster_sizes_and_sse(x, centroids)
        expected.append((name, len(centroids), iterations, sse.sum(), sizes.min()))
    assert_rows_equal(clustering.elbow_curve(spark, data_dir), expected)


def test_silhouettes(spark, data_dir, x, models):
    assert_rows_equal(
        clustering.silhouettes(spark, data_dir),
        brute.silhouettes(x, models["live"].means),
    )


def test_large_codebook(spark, data_dir, x, models):
    actual = sorted(clustering.large_codebook(spark, data_dir).collect())
    centroids = np.array([row.centroid for row in actual])
    assert len(np.unique(centroids, axis=0)) == 256
    sizes, sse = brute.cluster_sizes_and_sse(x, centroids)
    assert_rows_equal(
        actual, [(*row, len(x)) for row in zip(range(256), centroids, sizes, sse)]
    )
    baseline_sse = brute.cluster_sizes_and_sse(
        x, brute.run_lloyd(x, models["codebook"].means)[0]
    )[1]
    assert sse.sum() <= 1.1 * baseline_sse.sum()


def test_model_initialization_from_samples(spark, data_dir, out, samples, x):
    row = clustering.start_from_samples(spark, data_dir, out).first()
    assert_seeds_are_distinct_points(row.seed_matrix, x)
    expected = brute.init_model_from_seeds(x, row.seed_matrix)
    assert_rows_equal(
        [row[:3], load_model(spark, f"{out}/initial_model").as_row()], [expected] * 2
    )
    labels = brute.squared_euclidean(x, brute.run_lloyd(x, row.seed_matrix)[0]).argmin(
        axis=1
    )
    labelled_df = spark.read.parquet(f"{out}/labelled")
    assert labelled_df.columns == [*samples[0], "cluster_id"]
    pids = [sample["pid"] for sample in samples]
    assert_rows_equal(
        labelled_df.select("pid", "cluster_id").dropna(), zip(pids, labels)
    )


def test_streaming_mixture_with_decay(spark, data_dir, samples, models):
    model = models["start"]
    points_by_day = group_vectors(samples, "received_at", lambda ts: ts.date())
    counts = 100 * model.weights
    first_moments = counts[:, None] * model.means
    second_moments = 100 * model.covariance + model.means.T @ first_moments
    for points in points_by_day.values():
        z = brute.memberships(points, model)
        counts = 0.8 * counts + z.sum(axis=0)
        first_moments = 0.8 * first_moments + z.T @ points
        second_moments = 0.8 * second_moments + points.T @ points
        means = first_moments / counts[:, None]
        model = brute.Model(
            counts / counts.sum(),
            means,
            (second_moments - means.T @ first_moments) / counts.sum(),
        )
    # The reference uses raw second moments, which lose about six digits of precision on these features.
    assert_rows_equal(
        streams.drifting_mixture(spark, data_dir),
        brute.model_to_cells(model, len(points_by_day)),
        1e-6,
    )


def test_running_centroids(spark, data_dir, samples, models):
    centroids = models["start"].means.copy()
    members = defaultdict(list)
    for points in group_vectors(samples, "received_at", lambda ts: ts.date()).values():
        for point, label in zip(
            points, brute.squared_euclidean(points, centroids).argmin(axis=1)
        ):
            members[label].append(point)
        for label, cluster_points in members.items():
            centroids[label] = np.mean(cluster_points, axis=0)
    expected = [
        (c, dim, value, len(members[c]))
        for (c, dim), value in np.ndenumerate(centroids)
    ]
    assert_rows_equal(streams.running_centroids(spark, data_dir), expected)
