"""Test the built-in split and training analyses on small raw tables against brute-force reference results."""

import json
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import EDGE_CASE_TEXTS, write_edge_case_tables
from tests.brute_force import (
    compute_reference_f1,
    compute_reference_margins,
    fit_reference_coefficients,
    build_feature_matrix,
    compute_hinge_margins,
    make_synthetic_texts,
)
from tests.helpers import make_arrow_table, run_sql, collect_sorted_tuples
from wryscope.columns import STYLE_MEASURES
from wryscope.models.experiments import MAIN_LEARNER, PROBE_LEARNER, StudySettings
from wryscope.models.training import Learner
from wryscope.queries import inputs, modeling, splits, streams
from wryscope.queries.corpora_sql import LABELLED_CORPUS
from wryscope.queries.sentiment_sql import WITH_SCORES
from wryscope.sources.store import Workspace
from wryscope.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write tables of learnable synthetic texts mixed with null, short, duplicate and unlabelled ones."""
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("learnable"))
    edge_cases = [
        (2**50 + i, text, (0, 1, None)[i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS[:-1] * 2)
    ]
    annotations = {0: "notsarc", 1: "sarc", None: "unsure"}
    rows = {
        "news_headlines": [
            (*row, None, None) for row in make_synthetic_texts("news", 400) + edge_cases
        ],
        "forum_comments": [
            (row_id, annotations[label], None, text, None)
            for row_id, text, label in make_synthetic_texts("gen", 150) + edge_cases
        ],
        "sentiment_lexicon": [("totally", 2.0, 0.5, None), ("report", 1.0, None, None)],
    }
    for name in rows:
        pq.write_table(
            make_arrow_table(rows[name], SCHEMAS[name]), f"{data_dir}/{name}.parquet"
        )
    return data_dir


@pytest.fixture(scope="module")
def rows(spark, tables):
    """Return the labelled corpus built by the reference SQL, with each row's train/test split."""
    corpus = run_sql(tables, LABELLED_CORPUS).df()
    split = corpus.merge(
        splits.stratified_holdout(spark, tables).toPandas(), validate="1:1"
    )
    assert len(split) == len(corpus) and (split["split"] == "test").sum() == -(
        -len(corpus) // 5
    )
    return split


@pytest.fixture(scope="module")
def news(spark, tables, rows):
    """Return the labelled headlines with their fold assignments."""
    return rows.query("source == 'news'").merge(
        splits.stratified_folds(spark, tables).toPandas(), validate="1:1"
    )


@pytest.fixture(scope="module")
def study(spark, tables, tmp_path_factory):
    """Run the study with default settings and yield its summary. Later analyses reuse its sweeps via a shared workspace."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("study")))
    with pytest.MonkeyPatch.context() as monkeypatch:
        for module in (modeling, inputs):
            monkeypatch.setattr(module, "new_workspace", lambda *_: workspace)
        yield modeling.run_modeling_study(spark, tables).toPandas().set_index("stage")


def compute_expected_margins(rows, train_mask, learner, feature_set="unigram_style"):
    x = build_feature_matrix(feature_set, rows[train_mask], rows)
    return compute_reference_margins(
        x, rows["is_sarcastic"].to_numpy(), train_mask.to_numpy(), learner
    )


def get_labels(rows):
    return rows["is_sarcastic"].to_numpy()


def get_vocabulary(rows):
    return sorted(
        {
            word
            for text in rows["cleaned_headline"]
            for word in text.split()
            if len(word) > 1
        }
    )


def fit_word_coefficients(rows):
    coefficients = fit_reference_coefficients(
        build_feature_matrix("unigram", rows, rows), get_labels(rows), PROBE_LEARNER
    )
    return dict(zip(get_vocabulary(rows), coefficients[:-1], strict=True))


def mean_fold_f1(x, rows, learner):
    folds = rows["fold"].to_numpy()
    return np.mean(
        [
            compute_reference_f1(
                x, get_labels(rows), folds != fold, folds == fold, learner
            )
            for fold in set(folds)
        ]
    )


def logistic(margin):
    return 1 / (1 + np.exp(-margin))


def test_logistic_predictions(spark, tables, rows):
    result = rows.merge(modeling.logistic_predictions(spark, tables).toPandas())
    expected = compute_expected_margins(rows, rows["split"] == "train", MAIN_LEARNER)
    assert list(result["probability"]) == pytest.approx(logistic(expected), abs=1e-4)
    assert list(result["predicted"]) == list(expected > 0)


def test_svm_predictions(spark, tables, rows):
    result = rows.merge(modeling.svm_predictions(spark, tables).toPandas())
    train_mask = (rows["split"] == "train").to_numpy()
    expected = compute_hinge_margins(
        build_feature_matrix("unigram_style", rows[train_mask], rows),
        get_labels(rows),
        train_mask,
        1.0,
    )
    # Spark ML's solver stalls where the hinge loss is non-differentiable, so labels match the optimum better than margins.
    assert (result["predicted"] == (expected > 0)).mean() > 0.98
    assert np.corrcoef(result["margin"], expected)[0, 1] > 0.99


def test_forest_predictions(spark, tables, rows):
    result = rows.merge(modeling.forest_predictions(spark, tables).toPandas())
    test_rows = result[result["split"] == "test"]
    assert len(result) == len(rows) and result["probability"].between(0, 1).all()
    assert result.groupby("headline")["probability"].nunique().max() == 1
    assert (test_rows["predicted"] == test_rows["is_sarcastic"]).mean() > 0.7


def test_holdout_roc_points(spark, tables, rows):
    test_mask = rows["split"] == "test"
    scores = logistic(compute_expected_margins(rows, ~test_mask, MAIN_LEARNER))[
        test_mask
    ]
    points = sorted(modeling.holdout_roc_points(spark, tables).collect())
    assert [point[0] for point in points] == pytest.approx(np.unique(scores), abs=1e-4)
    labels = rows["is_sarcastic"][test_mask]
    assert [point[1] for point in points] == [
        labels[scores >= threshold].sum() for threshold in np.unique(scores)
    ]


@pytest.mark.parametrize(
    "analysis", [modeling.classify_comments, streams.stream_classify_comments]
)
def test_classified_comments(spark, tables, rows, analysis):
    result = analysis(spark, tables).toPandas()
    is_news = rows["source"] == "news"
    expected = logistic(compute_expected_margins(rows, is_news, PROBE_LEARNER))[
        ~is_news
    ]
    assert list(rows[~is_news].merge(result)["probability"]) == pytest.approx(
        expected, abs=1e-4
    )
    assert (len(result), result["predicted"].isna().sum()) == (190, 10)


def test_transfer_class_report(spark, tables, rows):
    report = (
        modeling.transfer_class_report(spark, tables)
        .where("class_name = 'Sarcastic'")
        .collect()
    )
    is_news = (rows["source"] == "news").to_numpy()
    labels = rows["is_sarcastic"].to_numpy()
    assert len(report) == 5
    for row in report:
        x = build_feature_matrix(row.feature_set, rows[is_news], rows)
        assert row.f1 == pytest.approx(
            compute_reference_f1(x, labels, is_news, ~is_news, PROBE_LEARNER)
        )


@pytest.mark.parametrize("folder", ["tables", "small_tables", "medium_tables"])
def test_style_coefficients(spark, request, folder):
    folder = request.getfixturevalue(folder)
    news = run_sql(folder, LABELLED_CORPUS).df().query("source == 'news'")
    coefficients = fit_reference_coefficients(
        build_feature_matrix("style", news, news),
        news["is_sarcastic"].to_numpy(),
        PROBE_LEARNER,
    )
    expected = dict(zip([*STYLE_MEASURES, "intercept"], coefficients, strict=True))
    assert dict(modeling.style_coefficients(spark, folder).collect()) == pytest.approx(
        expected, rel=1e-3, abs=1e-5
    )


def test_nested_cross_validation_uses_published_folds(spark, tables, rows):
    assignments = splits.nested_folds(spark, tables).toPandas()
    labels = rows["is_sarcastic"].to_numpy()
    x = build_feature_matrix("unigram_style", rows[rows["split"] == "train"], rows)
    results = modeling.logistic_nested_cv(spark, tables).collect()
    assert sorted(result.outer_fold for result in results) == list(range(5))
    for result in results:
        roles = rows.merge(assignments[assignments["outer_fold"] == result.outer_fold])[
            "role"
        ].to_numpy()
        f1 = compute_reference_f1(
            x,
            labels,
            roles == "fit",
            roles == "validate",
            Learner("LR", result.best_c, balanced=True),
        )
        assert (result.n, result.f1) == ((roles == "validate").sum(), pytest.approx(f1))


def test_folds_and_downsampling_preserve_class_proportions(spark, tables, rows, news):
    sizes = news.groupby(["is_sarcastic", "fold"]).size().unstack()
    assert (
        list(sizes.columns) == list(range(5))
        and (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    )
    sampled = rows.merge(splits.balanced_downsample(spark, tables).toPandas()).query(
        "selected"
    )
    assert set(sampled["source"].value_counts()) == {(rows["source"] == "gen").sum()}
    news_labels = sampled.query("source == 'news'")["is_sarcastic"]
    assert abs(news_labels.sum() - len(news_labels) * news["is_sarcastic"].mean()) < 1


def test_explanations_decompose_reference_margin(spark, tables, rows):
    result = rows.merge(modeling.explain_predictions(spark, tables).toPandas())
    train_mask = rows["split"] == "train"
    x = build_feature_matrix("unigram_style", rows[train_mask], rows)
    coefficients = fit_reference_coefficients(
        x[train_mask], get_labels(rows[train_mask]), MAIN_LEARNER
    )
    word_contribs, style_contribs = np.split(x * coefficients[:-1], [-6], axis=1)
    parts = np.column_stack(
        [
            np.full(len(x), coefficients[-1]),
            word_contribs.sum(axis=1),
            style_contribs.sum(axis=1),
        ]
    )
    assert result[["intercept", "word_part", "style_part"]].to_numpy() == pytest.approx(
        parts, abs=1e-3
    )
    assert list(result["probability"]) == pytest.approx(
        logistic(parts.sum(axis=1)), abs=1e-4
    )

    top_indices = np.abs(word_contribs).argmax(axis=1)
    has_terms = word_contribs.any(axis=1)
    assert (
        list(result["top_term"].isna())
        == list(result["top_contribution"].isna())
        == list(~has_terms)
    )
    assert list(result["top_contribution"].fillna(0)) == pytest.approx(
        word_contribs[range(len(x)), top_indices], abs=1e-3
    )
    assert (
        result["top_term"] == np.array(get_vocabulary(rows[train_mask]))[top_indices]
    )[has_terms].mean() > 0.99


def test_false_praise_screening_matches_reference_model(spark, tables, rows):
    test_rows = rows.assign(
        withdrawn=compute_expected_margins(rows, rows["split"] == "train", MAIN_LEARNER)
        > 0
    ).query("split == 'test'")
    tones = test_rows.merge(
        run_sql(
            tables, f"{WITH_SCORES} SELECT source, row_id, scorer, tone FROM verdicts"
        ).df()
    )
    expected = []
    for key, group in tones.groupby(["source", "scorer"]):
        sarcastic, sincere = (
            group.query(f"tone == 'positive' and is_sarcastic == {label}")["withdrawn"]
            for label in (1, 0)
        )
        counts = (
            len(group),
            group["is_sarcastic"].sum(),
            len(sarcastic),
            sarcastic.sum(),
            len(sincere),
            sincere.sum(),
        )
        percentages = (
            pytest.approx(100 * n / counts[1])
            for n in (len(sarcastic), (~sarcastic).sum())
        )
        expected.append((*key, *counts, *percentages))
    assert collect_sorted_tuples(
        modeling.screen_false_praise(spark, tables)
    ) == expected and any(row[5] for row in expected)


def test_token_coefficients_and_leakage_tokens(spark, tables, rows, news):
    by_domain = (
        modeling.token_coefficients_by_domain(spark, tables)
        .toPandas()
        .set_index("token")
    )
    for source, source_rows in rows.groupby("source"):
        actual = by_domain[f"{source}_coefficient"].dropna().to_dict()
        assert actual == pytest.approx(fit_word_coefficients(source_rows), abs=1e-4)
    sorted_coefficients = sorted(fit_word_coefficients(news).values())
    top_coefficients = [
        row[2]
        for row in collect_sorted_tuples(
            modeling.leakage_tokens(spark, tables), "side", "rank", "coefficient"
        )
    ]
    assert top_coefficients == pytest.approx(
        sorted_coefficients[:20] + sorted_coefficients[::-1][:20], abs=1e-4
    )


def test_out_of_fold_predictions_and_vocabulary_fit_scope(spark, tables, news):
    result = news.merge(modeling.out_of_fold_predictions(spark, tables).toPandas())
    f1_scores = []
    for fold in range(5):
        held_out = news["fold"] == fold
        expected = compute_expected_margins(
            news, ~held_out, PROBE_LEARNER, "unigram_bigram"
        )[held_out]
        labels = get_labels(news[held_out])
        assert list(result["probability"][held_out]) == pytest.approx(
            logistic(expected), abs=1e-4
        )
        f1_scores.append(
            2 * labels[expected > 0].sum() / (labels.sum() + (expected > 0).sum())
        )
    shared_vocabulary_f1 = mean_fold_f1(
        build_feature_matrix("unigram_bigram", news, news), news, PROBE_LEARNER
    )
    f1_by_scope = dict(
        collect_sorted_tuples(
            modeling.vocabulary_fit_scope(spark, tables), "fitted_on", "f1"
        )
    )
    assert f1_by_scope == pytest.approx(
        {"all_rows": shared_vocabulary_f1, "training_part": np.mean(f1_scores)},
        abs=0.003,
    )


def test_grid_search_and_domain_results(spark, tables, rows):
    train_mask = (rows["split"] == "train").to_numpy()
    labels = get_labels(rows)
    x = build_feature_matrix("unigram_style", rows[train_mask], rows)
    grid = modeling.logistic_grid_search(spark, tables).toPandas()
    (best,) = grid.query("chosen").itertuples()
    assert (
        sorted(grid["c"]) == [0.01, 0.1, 1, 10, 100]
        and best.mean_f1 == grid["mean_f1"].max()
    )
    assert best.test_f1 == pytest.approx(
        compute_reference_f1(
            x, labels, train_mask, ~train_mask, Learner("LR", best.c, balanced=True)
        )
    )

    slices = {
        "all": ~train_mask,
        **{
            source: ~train_mask & (rows["source"] == source).to_numpy()
            for source in ("news", "gen")
        },
    }
    expected = {
        name: compute_reference_f1(x, labels, train_mask, test_mask, MAIN_LEARNER)
        for name, test_mask in slices.items()
    }
    assert dict(
        collect_sorted_tuples(
            modeling.holdout_domain_results(spark, tables), "slice", "f1"
        )
    ) == pytest.approx(expected)


def test_transfer_without_comments_warns_and_skips_training(
    spark, tables, tmp_path, caplog
):
    shutil.copy(f"{tables}/news_headlines.parquet", tmp_path)
    assert modeling.cross_domain_transfer(spark, str(tmp_path)).collect() == []
    assert "forum_comments" in caplog.text


def test_full_study_trains_on_raw_inputs(spark, tables, tmp_path):
    json_lines = [
        json.dumps({"headline": text, "is_sarcastic": label})
        for _, text, label in make_synthetic_texts("news", 200)
    ]
    csv_lines = [
        f"{'sarc' if label else 'notsarc'},{row_id},{text}"
        for row_id, text, label in make_synthetic_texts("gen", 100)
    ]
    data_dir = shutil.copytree(tables, tmp_path / "raw")
    for name, texts in (
        ("headline_lines", json_lines),
        ("comment_files", ["\n".join(["class,id,text", *csv_lines])]),
    ):
        rows = [(i, "delivery", text) for i, text in enumerate(texts)]
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    f1 = dict(
        collect_sorted_tuples(
            modeling.run_full_study(spark, str(data_dir)), "stage", "f1"
        )
    )
    assert (
        min(f1["news_baseline"], f1["combined_cv"], f1["combined_test"]) > 0.65
        and f1["transfer"] > 0.3
    )


def test_default_study_settings_use_full_grids_and_folds():
    settings = StudySettings()
    assert settings.grids == {
        "LR": (0.01, 0.1, 1, 10, 100),
        "SVM": (0.01, 0.1, 1, 10),
        "RF": (100, 200),
    }
    assert (settings.defaults, settings.folds, settings.inner_folds) == (
        {"LR": 1, "SVM": 1, "RF": 100},
        5,
        3,
    )


def test_baseline_sweep_and_cross_domain_transfer(spark, tables, rows, news, study):
    baseline = (
        modeling.news_baseline_sweep(spark, tables)
        .toPandas()
        .set_index(["feature_set", "model"])["f1"]
    )
    assert len(baseline) == 15 and baseline.max() == study.loc["news_baseline", "f1"]
    # Trees of depth 30 split on few of the bigrams, so an unweighted bigram-only forest has low recall.
    min_f1 = {
        "style": 0.45,
        "unigram": 0.7,
        "unigram_style": 0.7,
        "bigram": 0.25,
        "unigram_bigram": 0.7,
    }
    assert all(baseline[name, "RF"] > threshold for name, threshold in min_f1.items())
    in_domain_f1 = mean_fold_f1(
        build_feature_matrix("unigram", news, news), news, PROBE_LEARNER
    )
    is_news = (rows["source"] == "news").to_numpy()
    cross_domain_f1 = compute_reference_f1(
        build_feature_matrix("unigram", news, rows),
        get_labels(rows),
        is_news,
        ~is_news,
        PROBE_LEARNER,
    )
    unigram_row = (
        modeling.cross_domain_transfer(spark, tables)
        .where("feature_set = 'unigram'")
        .first()
    )
    assert (unigram_row.news_cv_f1, unigram_row.gen_f1) == pytest.approx(
        (in_domain_f1, cross_domain_f1), abs=0.003
    )
    assert (unigram_row.news_cv_f1, unigram_row.gen_f1) == (
        baseline["unigram", "LR"],
        study.loc["transfer", "f1"],
    )


def test_nested_sweep_and_best_model_report(spark, tables, rows, study):
    sweep = (
        modeling.combined_nested_sweep(spark, tables)
        .toPandas()
        .set_index(["feature_set", "model"])
    )
    assert len(sweep) == 15 and set(sweep["n"]) == {(rows["split"] == "train").sum()}
    assert (
        sweep.loc["unigram", "cv_f1"].min() > 0.7
        and sweep["cv_f1"].max() == study.loc["combined_cv", "f1"]
    )
    overall = (
        modeling.best_model_report(spark, tables)
        .where("class_name = 'Overall'")
        .first()
    )
    assert (
        sweep.loc[(overall.feature_set, overall.model), "cv_f1"] == sweep["cv_f1"].max()
    )
    assert overall.f1 == study.loc["combined_test", "f1"] > 0.7


def test_balanced_domain_experiment(spark, tables, rows, study):
    results = (
        modeling.balanced_domain_experiment(spark, tables)
        .toPandas()
        .set_index("dataset")
    )
    train_mask = (rows["split"] == "train").to_numpy()
    sizes = rows["source"].value_counts()
    assert results.loc[["imbalanced", "balanced"], "n_news"].tolist() == [
        sizes["news"],
        sizes["gen"],
    ]
    x = build_feature_matrix("unigram_style", rows[train_mask], rows)
    expected = compute_reference_f1(
        x, get_labels(rows), train_mask, ~train_mask, MAIN_LEARNER
    )
    assert results.loc["imbalanced", "test_f1"] == pytest.approx(expected)
