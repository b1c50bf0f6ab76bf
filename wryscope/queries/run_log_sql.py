"""DuckDB SQL equivalents of the queries in ``run_log``."""

_VALID_PREDICTIONS = "SELECT DISTINCT * FROM run_predictions WHERE is_sarcastic IN (0, 1) AND predicted IN (0, 1)"
_VALID_SCORES = "SELECT DISTINCT * FROM run_predictions WHERE is_sarcastic IN (0, 1) AND isfinite(score)"


def _metrics(
    group_columns: str, predictions_sql: str = _VALID_PREDICTIONS, positive: int = 1
) -> str:
    return f"""
    SELECT *, (tp + tn) / n AS accuracy, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM (
        SELECT {group_columns}, count(*) AS n,
               count(*) FILTER (is_sarcastic = {positive} AND predicted = {positive}) AS tp,
               count(*) FILTER (is_sarcastic <> {positive} AND predicted = {positive}) AS fp,
               count(*) FILTER (is_sarcastic = {positive} AND predicted <> {positive}) AS fn,
               count(*) FILTER (is_sarcastic <> {positive} AND predicted <> {positive}) AS tn
        FROM ({predictions_sql}) GROUP BY ALL
    )"""


POOLED_RUN_METRICS = _metrics("run_id")
_FOLDS = f"FROM ({_metrics('run_id, fold')}) WHERE fold IS NOT NULL"
_FOLD_MEANS = f"SELECT run_id, avg(f1) AS f1 FROM ({_FOLDS}) GROUP BY run_id"


def _earliest_runs_with_results(results_sql: str) -> str:
    return f"""
    FROM experiment_runs JOIN ({results_sql}) USING (run_id)
    QUALIFY run_id = min(run_id) OVER (PARTITION BY study_id, stage, feature_set, model)"""


RUN_METRICS = (
    f"SELECT run_id, n, accuracy, precision, recall, f1 FROM ({POOLED_RUN_METRICS})"
)

CONFUSION_MATRICES = f"""
    SELECT run_id, unnest([0, 1]) AS is_sarcastic, unnest([tn, fn]) AS predicted_normal,
           unnest([fp, tp]) AS predicted_sarcastic
    FROM ({POOLED_RUN_METRICS})"""

CLASS_REPORTS = f"""
    WITH classes AS (
        SELECT 'Normal' AS class_name, tp + fn AS support, * FROM ({_metrics("run_id", positive=0)})
        UNION ALL SELECT 'Sarcastic', tp + fn, * FROM ({POOLED_RUN_METRICS})
    )
    SELECT run_id, class_name, support, precision, recall, f1, accuracy FROM classes
    UNION ALL SELECT run_id, 'macro avg', n, avg(precision), avg(recall), avg(f1), accuracy FROM classes GROUP BY ALL
    UNION ALL SELECT run_id, 'weighted avg', n, weighted_avg(precision, support), weighted_avg(recall, support),
                     weighted_avg(f1, support), accuracy
              FROM classes GROUP BY run_id, n, accuracy"""

METRICS_BY_DOMAIN = f"""
    SELECT run_id, source AS slice, n, accuracy, f1 FROM ({_metrics("run_id, source")}) WHERE source IN ('news', 'gen')
    UNION ALL SELECT run_id, 'all', n, accuracy, f1 FROM ({POOLED_RUN_METRICS})"""

FOLD_SUMMARIES = f"""
    SELECT run_id, count(*) AS n_folds, round(avg(accuracy), 9) AS accuracy, round(avg(precision), 9) AS precision,
           round(avg(recall), 9) AS recall, round(avg(f1), 9) AS f1, round(stddev_pop(f1), 9) AS f1_std
    FROM ({_FOLDS}) GROUP BY run_id"""

ROC_POINTS = f"""
    WITH counts AS (
        SELECT DISTINCT run_id, score AS threshold, count(*) FILTER (is_sarcastic = 1) OVER from_the_top AS tp,
               count(*) FILTER (is_sarcastic = 0) OVER from_the_top AS fp
        FROM ({_VALID_SCORES}) WINDOW from_the_top AS (PARTITION BY run_id ORDER BY score DESC)
    )
    SELECT *, tp / nullif(max(tp) OVER run, 0) AS tpr, fp / nullif(max(fp) OVER run, 0) AS fpr
    FROM counts WINDOW run AS (PARTITION BY run_id)"""

ROC_AUC = f"""
    WITH ranked AS (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
        FROM ({_VALID_SCORES}) WINDOW rising AS (PARTITION BY run_id ORDER BY score)
    )
    SELECT run_id, count(*) FILTER (is_sarcastic = 1) AS n_positive, count(*) FILTER (is_sarcastic = 0) AS n_negative,
           (sum(mid_rank * is_sarcastic) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked GROUP BY run_id"""

MODEL_COMPARISON = f"""
    SELECT study_id, stage, feature_set,
           max(if(model = 'LR', f1, 0)) AS lr_f1, max(if(model = 'SVM', f1, 0)) AS svm_f1,
           max(if(model = 'RF', f1, 0)) AS rf_f1, max(if(model = 'LR', f1_std, 0)) AS lr_std,
           max(if(model = 'SVM', f1_std, 0)) AS svm_std, max(if(model = 'RF', f1_std, 0)) AS rf_std
    FROM ({_earliest_runs_with_results(FOLD_SUMMARIES)}) WHERE model IN ('LR', 'SVM', 'RF') GROUP BY ALL"""

BEST_RUNS = f"""
    SELECT study_id, stage, count(*) OVER (PARTITION BY study_id, stage) AS n_candidates,
           run_id, feature_set, model, f1, f1_std
    FROM experiment_runs JOIN ({FOLD_SUMMARIES}) USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY study_id, stage ORDER BY f1 DESC, run_id) = 1"""

TRANSFER_F1_DROPS = f"""
    SELECT study_id, feature_set, model, round(home.f1, 9) AS in_domain_f1, round(away.f1, 9) AS cross_domain_f1,
           round(home.f1 - away.f1, 9) AS f1_drop
    FROM ({_earliest_runs_with_results(_FOLD_MEANS)}) home
    JOIN ({_earliest_runs_with_results(POOLED_RUN_METRICS)}) away USING (study_id, feature_set, model)
    WHERE home.stage = 'news_cv' AND away.stage = 'transfer'"""

GAINS_OVER_UNIGRAMS = f"""
    WITH attempts AS ({_earliest_runs_with_results(_FOLD_MEANS)}), folds AS ({_FOLDS})
    SELECT study_id, stage, model, other.feature_set, round(other.f1, 9) AS f1, round(words.f1, 9) AS unigram_f1,
           round(other.f1 - words.f1, 9) AS gain, count(word_fold.f1) AS folds_compared,
           count(*) FILTER (other_fold.f1 > word_fold.f1) AS folds_won
    FROM attempts other JOIN attempts words USING (study_id, stage, model)
    JOIN folds other_fold ON other_fold.run_id = other.run_id
    LEFT JOIN folds word_fold ON word_fold.run_id = words.run_id AND word_fold.fold = other_fold.fold
    WHERE words.feature_set = 'unigram' AND other.feature_set <> 'unigram' GROUP BY ALL"""
