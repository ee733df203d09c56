"""DuckDB reference SQL for the metrics of past training runs and hyperparameter searches."""

from tabflow.queries.inputs_sql import (
    CATEGORY_PAIRS,
    CONFUSION_COUNTS,
    METRIC_EXPRESSIONS,
    VALID_SCORES_CTE,
    build_roc_auc_query,
)

_METRICS_CTE = f"""{VALID_SCORES_CTE},
metrics AS (
    SELECT *, {METRIC_EXPRESSIONS} FROM (SELECT run_id, split, count(*) AS row_count, {CONFUSION_COUNTS} FROM usable GROUP BY ALL))"""

_CANDIDATES_CTE = """
folds AS (
    SELECT run_id, scoring, candidate_no, fold, count(*) FILTER (NOT isnan(p1)) AS usable_rows,
        coalesce(avg(((p1 > 0.5)::INT = prod_taken)::INT)
            FILTER (NOT isnan(p1) AND (scoring = 'accuracy' OR prod_taken = 1)), 0) AS score
    FROM (SELECT DISTINCT * FROM fold_scores) JOIN training_runs USING (run_id)
    GROUP BY run_id, scoring, candidate_no, fold),
candidates AS (
    SELECT run_id, scoring, candidate_no, (count(*) FILTER (usable_rows > 0))::INT AS scored_folds,
        if(scored_folds = 5, avg(score), NULL) AS mean_score,
        if(scored_folds = 5, min(score), NULL) AS lowest_score,
        if(scored_folds = 5, max(score), NULL) AS highest_score
    FROM folds GROUP BY run_id, scoring, candidate_no),
placed AS (
    SELECT *, if(mean_score IS NULL, NULL, 1 + (
        SELECT count(*) FROM candidates AS other
        WHERE other.run_id = own.run_id AND other.mean_score > own.mean_score + 1e-12))::INT AS place
    FROM candidates AS own)"""

BINARY_METRICS = f"WITH {_METRICS_CTE} FROM metrics"

CLASSIFICATION_REPORT = f"""
WITH {VALID_SCORES_CTE},
classes AS (
    SELECT run_id, split, class::VARCHAR AS report_row,
        coalesce(avg((prod_taken = class)::INT) FILTER ((p1 > 0.5)::INT = class), 0) AS "precision",
        coalesce(avg(((p1 > 0.5)::INT = class)::INT) FILTER (prod_taken = class), 0) AS recall,
        if(recall = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
        count(*) FILTER (prod_taken = class) AS support
    FROM usable JOIN range(2) AS classes(class) ON class IN (prod_taken, (p1 > 0.5)::INT)
    GROUP BY run_id, split, class)
FROM classes
UNION ALL
SELECT run_id, split, 'accuracy', NULL, NULL, avg(((p1 > 0.5)::INT = prod_taken)::INT), count(*)
FROM usable GROUP BY run_id, split
UNION ALL
SELECT run_id, split, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id, split
UNION ALL
SELECT run_id, split, 'weighted avg', sum("precision" * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id, split"""

ROC_AUC = f"WITH {VALID_SCORES_CTE} {build_roc_auc_query('usable', 'run_id, split')}"

ROC_CURVE = f"""
WITH {VALID_SCORES_CTE},
points AS (
    SELECT DISTINCT run_id, p1 AS threshold,
        sum(prod_taken) OVER at_or_above::BIGINT AS tp, sum(1 - prod_taken) OVER at_or_above::BIGINT AS fp,
        sum(prod_taken) OVER run AS buyers, sum(1 - prod_taken) OVER run AS non_buyers
    FROM usable WHERE split = 'test'
    WINDOW run AS (PARTITION BY run_id), at_or_above AS (PARTITION BY run_id ORDER BY p1 DESC))
SELECT run_id, threshold, tp, fp, tp / nullif(buyers, 0) AS true_positive_rate,
    fp / nullif(non_buyers, 0) AS false_positive_rate, tp / (tp + fp) AS "precision"
FROM points"""

WEIGHTED_LOG_LOSS = f"""
WITH {VALID_SCORES_CTE},
losses AS (
    SELECT *, -ln(greatest(if(prod_taken = 1, p1, 1 - p1), 1e-15)) AS loss,
        if(prod_taken = 1, class_weight, 1) AS weight
    FROM usable LEFT JOIN training_runs USING (run_id))
SELECT run_id, split, count(*) AS row_count, avg(loss) AS log_loss,
    if(class_weight IS NULL, NULL, sum(weight * loss) / sum(weight)) AS weighted_log_loss
FROM losses GROUP BY run_id, split, class_weight"""

THRESHOLD_SWEEP = f"""
WITH {VALID_SCORES_CTE},
matrices AS (
    SELECT run_id, threshold_pct, count(*) AS row_count, {CONFUSION_COUNTS.replace("0.5", "threshold_pct / 100")}
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM usable WHERE split = 'test')
    GROUP BY run_id, threshold_pct)
SELECT *, {METRIC_EXPRESSIONS}, row_number() OVER (PARTITION BY run_id ORDER BY tn + tp DESC, threshold_pct) = 1 AS is_best
FROM matrices"""

SEGMENT_METRICS = f"""
WITH {VALID_SCORES_CTE},
segments AS (
    SELECT run_id, usable.prod_taken, p1, {CATEGORY_PAIRS}
    FROM usable JOIN prospects USING (customer_id) WHERE split = 'test')
SELECT run_id, feature, category, row_count, fn + tp AS buyers, {METRIC_EXPRESSIONS}
FROM (
    SELECT run_id, feature, category, count(*) AS row_count, {CONFUSION_COUNTS}
    FROM segments WHERE category IS NOT NULL GROUP BY ALL)"""

GAINS_BY_DECILE = f"""
WITH {VALID_SCORES_CTE},
ranked AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY run_id ORDER BY p1 DESC, customer_id) - 1)
        // count(*) OVER (PARTITION BY run_id) + 1 AS decile
    FROM usable WHERE split = 'test'),
deciles AS (
    SELECT run_id, decile::INT AS decile, count(*) AS row_count, sum(prod_taken)::BIGINT AS buyers,
        min(p1) AS lowest_p1
    FROM ranked GROUP BY ALL)
SELECT *, sum(buyers) OVER (run ORDER BY decile) / nullif(sum(buyers) OVER run, 0) AS cumulative_recall,
    buyers / row_count / nullif(sum(buyers) OVER run / sum(row_count) OVER run, 0) AS lift
FROM deciles WINDOW run AS (PARTITION BY run_id)"""

CONFIDENCE_CALIBRATION = f"""
WITH {VALID_SCORES_CTE}
SELECT run_id, least(floor(10 * p1), 9)::INT AS band, count(*) AS row_count, avg(p1) AS mean_p1,
    avg(prod_taken) AS buyer_rate
FROM usable WHERE split = 'test' GROUP BY ALL"""

RUN_LEADERBOARD = f"""
WITH {_METRICS_CTE},
runs AS (
    SELECT run_id, experiment, max(accuracy) FILTER (split = 'train') AS train_accuracy,
        max(accuracy) FILTER (split = 'test') AS test_accuracy, train_accuracy - test_accuracy AS overfit_gap,
        bool_and(10 * (tn + tp) >= 9 * row_count) FILTER (split = 'test') AS meets_target
    FROM training_runs LEFT JOIN metrics USING (run_id) GROUP BY run_id, experiment)
SELECT *, if(test_accuracy IS NULL, NULL,
    row_number() OVER (PARTITION BY experiment ORDER BY test_accuracy DESC NULLS LAST, run_id))::INT AS place
FROM runs"""

CANDIDATE_SCORES = f"WITH {_CANDIDATES_CTE} SELECT * EXCLUDE (scoring) FROM placed"

BEST_CANDIDATE = f"""
WITH {_CANDIDATES_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY place, candidate_no) = 1 AS wins
    FROM placed WHERE place IS NOT NULL)
SELECT run_id, scoring, max(candidate_no) FILTER (wins) AS candidate_no, max(mean_score) FILTER (wins) AS best_score,
    max(mean_score) FILTER (NOT wins) AS runner_up_score, count(*)::INT AS qualified_count
FROM ranked GROUP BY run_id, scoring"""

RUN_LOG = f"""
WITH {_METRICS_CTE},
entries AS (
    SELECT run_id, 'dataset_size_' || side AS entry_name, 'param' AS entry_kind,
        (SELECT count(DISTINCT customer_id) FROM run_scores WHERE run_id = runs.run_id AND split = side)::DOUBLE
            AS num_value,
        NULL::VARCHAR AS text_value
    FROM (SELECT run_id, unnest(['train', 'test']) AS side FROM training_runs) AS runs
    UNION ALL SELECT run_id, 'class_weight', 'param', round(class_weight, 4), NULL FROM training_runs
    UNION ALL SELECT run_id, 'search_method', 'param', NULL, search_name FROM training_runs
    UNION ALL SELECT run_id, 'scoring_metric', 'param', NULL, scoring FROM training_runs
    UNION ALL SELECT run_id, 'training_date', 'tag', NULL, strftime(started_at, '%Y-%m-%d') FROM training_runs
    UNION ALL
    SELECT run_id, split || '_' || unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']), 'metric',
        unnest([accuracy, "precision", recall, f1, roc_auc]), NULL
    FROM metrics JOIN ({build_roc_auc_query("usable", "run_id, split")}) USING (run_id, split))
SELECT run_id, entry_name, experiment, entry_kind, num_value, text_value
FROM entries JOIN training_runs USING (run_id) WHERE num_value IS NOT NULL OR text_value IS NOT NULL"""
