"""Test that workflows pass outputs downstream, report missing inputs, and resume after a failure."""

import csv
import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.brute_force import make_synthetic_texts
from tests.helpers import (
    assert_matches_sql,
    make_df,
    read_report,
    collect_sorted_tuples,
)
from wryscope import cli
from wryscope.models.experiments import StudySettings
from wryscope.operators import misreading
from wryscope.operators.preparation import union_with_tag, process_headlines
from wryscope.operators.tfidf import vocabulary_table
from wryscope.plans import corpora, reports, workflows
from wryscope.plans.archive import NewsArchive
from wryscope.queries.corpora_sql import STAGE_ROW_COUNTS
from wryscope.queries.streams_sql import DAILY_MISLEADING_RATES
from wryscope.sources.files import MissingInputError
from wryscope.sources.store import Workspace
from wryscope.sources.tables import read_table

FAST_SETTINGS = StudySettings(
    ("style", "unigram"),
    models=("LR",),
    grids={"LR": (0.1, 1.0)},
    folds=2,
    inner_folds=2,
)
RAW_HEADLINES_SCHEMA = "row_id bigint, headline string, is_sarcastic int"


def stop(*_):
    raise RuntimeError("stopped by the test")


def find_success_markers(workspace):
    return set(Path(workspace.root).rglob("_SUCCESS"))


def get_tables_written_since(workspace, markers_before):
    return {
        marker.parent.parent.name
        for marker in find_success_markers(workspace) - markers_before
    }


def test_stages_resume_after_failure_and_rerun_on_input_change(
    spark, small_tables, workspace, monkeypatch
):
    table_names = (
        "news_headlines",
        "forum_comments",
        "sentiment_lexicon",
        "stop_words",
    )
    inputs = [read_table(spark, small_tables, name) for name in table_names]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(misreading, "most_deceiving", stop)
        workflows.run_corpus_stages(*inputs, workspace)

    markers_before = find_success_markers(workspace)
    stage_counts_df = workflows.run_corpus_stages(*inputs, workspace)
    assert_matches_sql(stage_counts_df, small_tables, STAGE_ROW_COUNTS)
    written_tables = get_tables_written_since(workspace, markers_before)
    assert {"misleading_rates", "combined_corpus"} <= written_tables and not {
        "news_corpus",
        "forum_corpus",
    } & written_tables

    assert (
        read_report(workspace, "headline_class_balance")["pct"]
        .str.fullmatch(r"\d\d\.\d%")
        .all()
    )
    assert len(read_report(workspace, "headline_preview")) == 5
    assert len(read_report(workspace, "most_deceiving_gen")) == 10
    assert len(read_report(workspace, "news_score_histograms")) == 160
    _, _, rows_in, rows_out = collect_sorted_tuples(stage_counts_df)[1]
    assert (
        read_report(workspace, "headlines_dropped")["rows_dropped"].item()
        == rows_in - rows_out
    )

    markers_before = find_success_markers(workspace)
    workflows.run_corpus_stages(
        *inputs[:3], make_df(spark, [("the",)], "stop_words"), workspace
    )
    assert {
        name
        for name in get_tables_written_since(workspace, markers_before)
        if name in cli.get_analyses()
    } == {
        "explore_headlines",
        "word_count_histogram",
        "char_count_boxplot",
        "style_correlations",
        "top_bigrams_by_class",
    }


def test_missing_corpus_error_names_upstream_job(spark, workspace, caplog):
    with pytest.raises(MissingInputError, match="Run prepare_headlines first"):
        corpora.available_corpora(workspace)
    corpora.prepare_headlines(
        make_df(spark, [(1, "no link column here", 1)], RAW_HEADLINES_SCHEMA), workspace
    )
    with pytest.raises(MissingInputError, match="Run prepare_comments first"):
        corpora.both_corpora(workspace)
    with caplog.at_level(logging.WARNING):
        available = corpora.available_corpora(workspace)
    rates_df = reports.sentiment_report(
        available, make_df(spark, [], "sentiment_lexicon"), workspace
    )
    assert collect_sorted_tuples(rates_df) == [
        ("news", "compound", 1, 0, 0.0),
        ("news", "polarity", 1, 0, 0.0),
    ]
    assert "news alone" in caplog.text


def test_union_rejects_mismatched_schemas(spark):
    news_df = make_df(spark, [], RAW_HEADLINES_SCHEMA)
    with pytest.raises(ValueError, match="news has headline .* gen has .* text string"):
        union_with_tag(
            {"news": news_df, "gen": news_df.withColumnRenamed("headline", "text")}
        )


@pytest.fixture
def raw_files(spark, small_tables, tmp_path):
    """Write synthetic raw files and return CLI options pointing to them and the sample lexicon."""
    lines = [
        json.dumps({"headline": text, "is_sarcastic": label})
        for _, text, label in make_synthetic_texts("news", 150)
    ]
    (tmp_path / "headlines.json").write_text("\n".join(lines))
    with open(tmp_path / "comments.csv", "w", newline="") as file:
        records = [
            ("sarc" if label else "notsarc", row_id, text)
            for row_id, text, label in make_synthetic_texts("gen", 80)
        ]
        csv.writer(file).writerows([("class", "id", "text"), *records])
    return f"""--headlines {tmp_path}/*.json --comments {tmp_path}/comments.csv
        --lexicon {small_tables}/sentiment_lexicon.parquet"""


def run_command(command, workspace):
    cli.main([*command.split(), "--workspace", workspace.root])


def test_cli_runs_end_to_end_and_skips_completed_stages(
    raw_files, tmp_path, workspace, capsys
):
    (tmp_path / "broken.json").write_text("a made-up broken line")
    command = f"all {raw_files} --feature-sets style --models SVM"
    run_command(command, workspace)
    assert "combined_test" in capsys.readouterr().out
    assert workspace.table("combined_corpus").read().count() == 229
    assert workspace.table("quarantined_headline_lines").read().count() == 1

    markers_before = find_success_markers(workspace)
    run_command(command, workspace)
    assert find_success_markers(workspace) == markers_before


def test_cli_stages_export_deliver_and_label_commands(
    raw_files, small_tables, tmp_path, workspace
):
    run_command(
        f"stages {raw_files} --stop-words {small_tables}/stop_words.parquet", workspace
    )
    run_command(f"export --to {tmp_path}/copies", workspace)
    for name in ("news_corpus", "forum_corpus", "combined_corpus"):
        corpus_df = workspace.table(name).read()
        csv_export = Workspace(workspace.spark, f"{tmp_path}/copies").csv(name)
        assert collect_sorted_tuples(
            csv_export.read(corpus_df.schema)
        ) == collect_sorted_tuples(corpus_df)
    (tmp_path / "later.json").write_text(
        json.dumps({"headline": "a brand new headline", "is_sarcastic": 0})
    )
    run_command(f"deliver monday --headlines {tmp_path}/*.json", workspace)
    new_terms_df = NewsArchive(workspace).vocabulary.read().filter("is_new")
    assert collect_sorted_tuples(new_terms_df, "term") == [
        ("brand",),
        ("headline",),
        ("new",),
    ]
    run_command(f"label --comments {tmp_path}/comments.csv", workspace)
    predictions = [
        row[2]
        for row in collect_sorted_tuples(workspace.table("comment_predictions").read())
    ]
    assert (
        sum(
            prediction == record[2]
            for prediction, record in zip(
                predictions, make_synthetic_texts("gen", 80), strict=True
            )
        )
        > 50
    )


def test_cli_runs_streaming_job(spark, small_tables, workspace):
    run_command(f"stream misleading-rate --tables {small_tables}", workspace)
    assert_matches_sql(
        workspace.table("daily_misleading_rates").read(),
        small_tables,
        DAILY_MISLEADING_RATES,
    )


def test_cli_analyze_writes_result_or_reports_missing_input(
    spark, small_tables, workspace
):
    cli.main(
        [
            "analyze",
            "column_profile",
            "--tables",
            small_tables,
            "--workspace",
            workspace.root,
        ]
    )
    assert workspace.table("column_profile").read().count() == 10
    with pytest.raises(SystemExit, match="Cannot find the table news_headlines"):
        cli.main(["analyze", "column_profile", "--tables", workspace.root])


def test_archive_merge_and_vocabulary_refresh_are_idempotent(spark, workspace):
    archive = NewsArchive(workspace)
    archive.start(
        process_headlines(
            make_df(
                spark, [(1, "aa aa bb cc", 0), (2, "aa bb zz", 1)], RAW_HEADLINES_SCHEMA
            )
        )
    )
    assert collect_sorted_tuples(
        archive.refresh_vocabulary("stored", size=2), "term"
    ) == [("aa",), ("bb",)]
    batch_rows = [
        (1, "aa bb zz", 0),
        (3, "zz zz dd", 1),
        (2, "zz zz dd", 0),
        (4, "ee ee ee ee", None),
    ]
    batch_df = make_df(spark, batch_rows, RAW_HEADLINES_SCHEMA)
    for _ in range(2):
        merged_df = archive.merge(batch_df, "monday")
        vocabulary_df = archive.refresh_vocabulary("monday", size=2)
        assert collect_sorted_tuples(merged_df, "origin", "row_id", "is_sarcastic") == [
            ("monday", 2, 0),
            ("monday", 4, None),
            ("stored", 1, 0),
            ("stored", 2, 1),
        ]
        assert collect_sorted_tuples(
            vocabulary_df, "term", "occurrences", "is_new"
        ) == [("aa", 3, False), ("zz", 3, True)]
    recomputed_df = vocabulary_table(merged_df.dropna(), ["unigram"], size=2).drop(
        "vocabulary"
    )
    assert collect_sorted_tuples(vocabulary_df.drop("is_new")) == collect_sorted_tuples(
        recomputed_df
    )
    assert archive.merge(batch_df, "tuesday").count() == 4
