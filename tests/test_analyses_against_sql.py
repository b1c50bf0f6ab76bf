"""Check each deterministic analysis against its reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.helpers import assert_matches_sql
from wryscope.queries import (
    corpora,
    corpora_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    run_log,
    run_log_sql,
    sentiment,
    sentiment_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
)

REFERENCE_QUERIES = {
    corpora.ingest_headline_lines: corpora_sql.PARSED_HEADLINE_LINES,
    corpora.ingest_comment_files: corpora_sql.PARSED_COMMENT_FILES,
    corpora.inspect_headlines: corpora_sql.HEADLINE_INSPECTION,
    corpora.headline_preview: corpora_sql.HEADLINE_PREVIEW,
    corpora.column_profile: corpora_sql.COLUMN_PROFILE,
    corpora.expand_contractions: corpora_sql.EXPANDED_COMMENTS,
    corpora.normalize_text: corpora_sql.CLEANED_COMMENTS,
    corpora.style_features: corpora_sql.COMMENT_STYLE,
    corpora.comment_style_means: corpora_sql.COMMENT_STYLE_MEANS,
    corpora.dedup_headlines: corpora_sql.DEDUPLICATED_HEADLINES,
    corpora.prepare_headlines: corpora_sql.NEWS_CORPUS,
    corpora.prepare_comments: corpora_sql.FORUM_CORPUS,
    corpora.row_drop_accounting: corpora_sql.DROPPED_ROWS,
    corpora.combine_corpora: corpora_sql.COMBINED_CORPUS,
    corpora.corpus_distribution: corpora_sql.CORPUS_DISTRIBUTION,
    corpora.export_corpus_csv: corpora_sql.COMBINED_CORPUS,
    corpora.run_corpus_stages: corpora_sql.STAGE_ROW_COUNTS,
    corpora.merge_new_headlines: corpora_sql.MERGED_NEWS,
    exploration.explore_headlines: exploration_sql.HEADLINE_STYLE_MEANS,
    exploration.word_count_histogram: exploration_sql.WORD_COUNT_HISTOGRAM,
    exploration.char_count_boxplot: exploration_sql.CHAR_COUNT_BOX_PLOT,
    exploration.style_correlations: exploration_sql.STYLE_CORRELATIONS,
    exploration.style_shift: exploration_sql.STYLE_SHIFT,
    exploration.outlet_label_leakage: exploration_sql.OUTLET_LABEL_PURITY,
    exploration.ngram_counts: exploration_sql.NGRAM_COUNTS,
    exploration.top_bigrams_by_class: exploration_sql.TOP_BIGRAMS,
    sentiment.compound_scores: sentiment_sql.COMPOUND_SCORES,
    sentiment.polarity_scores: sentiment_sql.POLARITY_SCORES,
    sentiment.sentiment_report: sentiment_sql.MISLEADING_RATES,
    sentiment.sentiment_summary_by_class: sentiment_sql.SCORE_SUMMARIES,
    sentiment.sentiment_control_rates: sentiment_sql.POSITIVE_RATES,
    sentiment.sentiment_histogram: sentiment_sql.SCORE_HISTOGRAMS,
    sentiment.scorer_agreement: sentiment_sql.TONE_AGREEMENT,
    sentiment.misleading_rate_by_length: sentiment_sql.MISLEADING_RATES_BY_LENGTH,
    sentiment.positive_word_frequency: sentiment_sql.POSITIVE_WORD_USE,
    sentiment.most_deceiving_texts: sentiment_sql.MOST_MISLEADING_TEXTS,
    sentiment.misleading_words: sentiment_sql.MISREAD_WORDS,
    splits.contiguous_folds: splits_sql.CONTIGUOUS_FOLDS,
    splits.class_weights: splits_sql.CLASS_WEIGHTS,
    features.tfidf_vocabulary: features_sql.VOCABULARIES,
    features.refresh_vocabulary: features_sql.REFRESHED_VOCABULARY,
    features.tfidf_weights: features_sql.HEADLINE_WORD_WEIGHTS,
    features.tfidf_transfer: features_sql.COMMENT_TERM_WEIGHTS,
    features.vocabulary_coverage: features_sql.VOCABULARY_COVERAGE,
    features.scale_style_features: features_sql.SCALED_STYLE,
    features.assemble_feature_sets: features_sql.FEATURE_VECTORS,
    run_log.eval_metrics: run_log_sql.RUN_METRICS,
    run_log.eval_confusion_counts: run_log_sql.CONFUSION_MATRICES,
    run_log.eval_class_report: run_log_sql.CLASS_REPORTS,
    run_log.eval_by_domain: run_log_sql.METRICS_BY_DOMAIN,
    run_log.eval_fold_summary: run_log_sql.FOLD_SUMMARIES,
    run_log.eval_roc_points: run_log_sql.ROC_POINTS,
    run_log.eval_auc: run_log_sql.ROC_AUC,
    run_log.eval_model_comparison: run_log_sql.MODEL_COMPARISON,
    run_log.eval_best_experiment: run_log_sql.BEST_RUNS,
    run_log.eval_transfer_drop: run_log_sql.TRANSFER_F1_DROPS,
    run_log.feature_set_gains: run_log_sql.GAINS_OVER_UNIGRAMS,
    streams.stream_prepare_comments: corpora_sql.FORUM_CORPUS,
    streams.stream_prepare_headlines: corpora_sql.DELIVERED_NEWS,
    streams.stream_daily_class_balance: streams_sql.DAILY_CLASS_BALANCE,
    streams.stream_misleading_rate: streams_sql.DAILY_MISLEADING_RATES,
    streams.stream_eval_metrics: streams_sql.RUN_CONFUSION_COUNTS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_tables, tmp_path_factory):
    """Yield a future per selected test. Comparisons run concurrently because each leaves most cores idle."""
    table_dirs = {
        "sample": medium_tables,
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
    }

    def compare(analysis, tables):
        assert_matches_sql(
            analysis(spark, table_dirs[tables]),
            table_dirs[tables],
            REFERENCE_QUERIES[analysis],
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    "analysis", REFERENCE_QUERIES, ids=lambda analysis: analysis.__name__
)
def test_analysis_matches_reference_sql(request, comparisons, analysis, tables):
    comparisons[request.node].result()
