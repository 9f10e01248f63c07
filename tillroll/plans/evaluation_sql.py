"""DuckDB SQL equivalents of the classifier evaluation jobs."""

_CLASSES = """
scored AS (SELECT DISTINCT * FROM prediction_log WHERE actual IS NOT NULL AND predicted IS NOT NULL),
classes AS (SELECT DISTINCT run_no, model_name, unnest([actual, predicted]) AS class_no FROM scored)"""

_CLASS_SCORES = f"""{_CLASSES},
class_scores AS (
    SELECT run_no, model_name, class_no, count(*) FILTER (actual = class_no) AS support,
           count(*) FILTER (predicted = class_no) AS chosen,
           count(*) FILTER (actual = class_no AND predicted = class_no) AS correct,
           coalesce(correct / nullif(chosen, 0), 0) AS precision_score,
           coalesce(correct / nullif(support, 0), 0) AS recall_score, 2 * correct / (support + chosen) AS f1_score
    FROM classes JOIN scored USING (run_no, model_name) GROUP BY run_no, model_name, class_no
)"""

MODEL_CONFUSION_MATRIX = f"""
WITH {_CLASSES},
cells AS (
    SELECT run_no, model_name, a.class_no AS actual, p.class_no AS predicted
    FROM classes a JOIN classes p USING (run_no, model_name)
)
SELECT run_no, model_name, actual, predicted, count(customer_id) AS customers
FROM cells LEFT JOIN scored USING (run_no, model_name, actual, predicted) GROUP BY ALL"""

MODEL_CLASS_REPORT = f"""
WITH {_CLASS_SCORES}
SELECT run_no, model_name, class_no::VARCHAR AS class_name, precision_score, recall_score, f1_score, support
FROM class_scores
UNION ALL
SELECT run_no, model_name, 'accuracy', sum(correct) / sum(support), sum(correct) / sum(support),
       sum(correct) / sum(support), sum(support)::BIGINT
FROM class_scores GROUP BY run_no, model_name
UNION ALL
SELECT run_no, model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM class_scores GROUP BY run_no, model_name
UNION ALL
SELECT run_no, model_name, 'weighted avg', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM class_scores GROUP BY run_no, model_name"""

MODEL_LEADERBOARD = f"""
WITH {_CLASS_SCORES},
models AS (
    SELECT run_no, model_name, sum(support)::BIGINT AS test_rows, sum(correct) / sum(support) AS accuracy,
           sum(f1_score * support) / sum(support) AS weighted_f1
    FROM class_scores GROUP BY run_no, model_name
)
SELECT *, row_number() OVER (PARTITION BY run_no ORDER BY round(weighted_f1, 9) DESC, model_name)::INTEGER AS place,
       place = 1 AS is_best
FROM models"""
