"""DuckDB reference queries over the input tables. Tests compare their results with the output of the fraud jobs."""

from foresift.plans.sql_fragments import nan_to_null_sql
from foresift.sources.tables import COMPONENTS, PAYMENT_COLUMNS

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"{nan_to_null_sql(name)} AS {name}" for name in PAYMENT_COLUMNS
)
_HOUR_OF_DAY = "elapsed_s / 3600 - 24 * floor(elapsed_s / 86400)"
_PAYMENTS = f"payments AS (SELECT row_id, {_NAN_TO_NULL_COLUMNS}, is_fraud FROM card_transactions)"
_INCOMING = f"incoming AS (SELECT txn_id, sent_at, {_NAN_TO_NULL_COLUMNS} FROM incoming_transactions)"

_CELLS = f"""{_PAYMENTS},
cells AS (
    SELECT row_id, unnest({[*PAYMENT_COLUMNS, "is_fraud"]}) AS column_name,
           unnest([{", ".join(PAYMENT_COLUMNS)}, is_fraud]) AS x
    FROM payments)"""

FRAUD_EDA_REPORT_SQL = f"""
WITH {_CELLS}
SELECT count(*) AS row_count, {len(PAYMENT_COLUMNS) + 1} AS column_count,
       (SELECT count(*) FROM cells WHERE x IS NULL) AS missing_cells,
       count(*) FILTER (is_fraud = 0) AS legit_rows, count(*) FILTER (is_fraud = 1) AS fraud_rows,
       100.0 * fraud_rows / nullif(row_count, 0) AS fraud_pct, legit_rows // nullif(fraud_rows, 0) AS imbalance_ratio
FROM payments
"""

TRANSACTION_COLUMN_PROFILE_SQL = f"""
WITH {_CELLS}
SELECT column_name, count(x) AS present_count, count(row_id) - count(x) AS missing_count,
       count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value
FROM unnest({[*PAYMENT_COLUMNS, "is_fraud"]}) AS names(column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

AMOUNT_STATS_BY_CLASS_SQL = f"""
WITH {_PAYMENTS}
SELECT is_fraud, count(*) AS class_rows, 100.0 * count(*) / (SELECT count(*) FROM payments) AS class_pct,
       count(amount) AS amount_count, round(avg(amount), 2) AS mean_amount,
       round(stddev_samp(amount), 2) AS std_amount, round(min(amount), 2) AS min_amount,
       round(quantile_cont(amount, 0.25), 2) AS q1_amount, round(quantile_cont(amount, 0.5), 2) AS median_amount,
       round(quantile_cont(amount, 0.75), 2) AS q3_amount, round(max(amount), 2) AS max_amount
FROM payments WHERE is_fraud IS NOT NULL GROUP BY is_fraud
"""

FRAUD_HISTOGRAMS_SQL = f"""
WITH {_CELLS},
charted AS (
    SELECT replace(column_name, 'elapsed_s', 'hours') AS series, is_fraud, if(series = 'hours', x / 3600, x) AS value,
           CASE series WHEN 'amount' THEN 60 WHEN 'hours' THEN 48 ELSE 40 END AS bins
    FROM cells JOIN payments USING (row_id)
    WHERE x IS NOT NULL AND (column_name IN ('amount', 'elapsed_s') AND is_fraud IN (0, 1)
                             OR column_name IN ('v1', 'v2', 'v3', 'v4') AND is_fraud = 1)),
ranges AS (
    SELECT series, is_fraud, bins, count(*) AS total, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS range_lo, max(value) + margin AS range_hi
    FROM charted GROUP BY series, is_fraud, bins),
counts AS (
    SELECT series, is_fraud, least(floor(bins * (value - range_lo) / (range_hi - range_lo)), bins - 1) AS bin_no,
           count(*) AS n
    FROM charted JOIN ranges USING (series, is_fraud, bins) GROUP BY ALL)
SELECT series, is_fraud, bin_no::INT AS bin_no, range_lo, range_hi, coalesce(n, 0) AS row_count,
       row_count / (total * (range_hi - range_lo) / bins) AS density
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM ranges) LEFT JOIN counts USING (series, is_fraud, bin_no)
"""

AMOUNT_BOXPLOT_SQL = f"""
WITH {_PAYMENTS},
capped AS (SELECT is_fraud, least(amount, 2000) AS x FROM payments WHERE is_fraud IN (0, 1) AND amount IS NOT NULL),
boxes AS (
    SELECT is_fraud, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM capped GROUP BY is_fraud),
whiskers AS (
    SELECT is_fraud, q1, q2, q3, least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_lo,
           greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_hi
    FROM capped JOIN boxes USING (is_fraud) GROUP BY is_fraud, q1, q2, q3)
SELECT is_fraud, count(*) AS amount_count, q1, q2, q3, whisker_lo, whisker_hi,
       count(*) FILTER (x < whisker_lo OR x > whisker_hi) AS outlier_count
FROM capped JOIN whiskers USING (is_fraud) GROUP BY ALL
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH {_CELLS},
listed AS (
    SELECT * FROM unnest(['v1', 'v2', 'v3', 'v4', 'v10', 'v12', 'v14', 'v17', 'amount', 'is_fraud'])
    WITH ORDINALITY AS t(column_name, place)),
present AS (SELECT * FROM cells JOIN listed USING (column_name) WHERE x IS NOT NULL),
figures AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM present a JOIN present b ON a.row_id = b.row_id AND a.place > b.place GROUP BY ALL)
SELECT column_a, column_b, coalesce(n, 0) AS pair_rows, correlation
FROM (SELECT a.column_name AS column_a, b.column_name AS column_b FROM listed a JOIN listed b ON a.place > b.place)
LEFT JOIN figures USING (column_a, column_b)
"""

TAIL_RISK_LIFT_SQL = f"""
WITH {_PAYMENTS}, cut AS (SELECT quantile_cont(amount, 0.9) AS p90 FROM payments)
SELECT (SELECT p90 FROM cut) AS amount_p90, count(*) FILTER (amount > p90) AS tail_rows,
       100 * avg(is_fraud) FILTER (amount > p90) AS tail_fraud_pct, 100 * avg(is_fraud) AS overall_fraud_pct,
       tail_fraud_pct / nullif(overall_fraud_pct, 0) AS lift
FROM payments, cut WHERE is_fraud IN (0, 1)
"""

HOURLY_FRAUD_RATE_SQL = f"""
WITH {_PAYMENTS},
rates AS (
    SELECT ((trunc(elapsed_s / 3600)::BIGINT % 24 + 24) % 24)::INT AS hour_bin, count(*) AS txn_count,
           sum(is_fraud)::BIGINT AS fraud_count, 100.0 * fraud_count / txn_count AS fraud_pct
    FROM payments WHERE is_fraud IN (0, 1) AND elapsed_s IS NOT NULL GROUP BY hour_bin)
SELECT *, row_number() OVER (ORDER BY fraud_pct DESC, hour_bin) = 1 AS is_peak,
       [1, 2, 3][row_number() OVER (ORDER BY fraud_pct, hour_bin)] AS low_rank
FROM rates
"""

FRAUD_FEATURES_SQL = f"""
WITH {_PAYMENTS}, fitted AS (SELECT quantile_cont(amount, [0.25, 0.5, 0.75]) AS q FROM payments)
SELECT row_id, {_HOUR_OF_DAY} AS hour_of_day, CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
       (amount - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1) AS amount_scaled, is_fraud
FROM payments, fitted
"""

BALANCED_CLASS_WEIGHTS_SQL = """
SELECT row_id, is_fraud,
       count(*) OVER () / (count(DISTINCT is_fraud) OVER () * count(*) OVER (PARTITION BY is_fraud)) AS class_weight
FROM card_transactions WHERE is_fraud IN (0, 1)
"""


def _model_inputs_sql(source: str, key: str) -> str:
    """Build a query that unpivots the model inputs to one row per distinct key and feature."""
    return f"""
    SELECT id, feature, coalesce(x, 0) AS x FROM (
        SELECT {key} AS id, unnest({[*COMPONENTS, "amount_scaled", "hour_of_day"]}) AS feature,
               unnest([{", ".join(COMPONENTS)}, (amount - 50) / 100, {_HOUR_OF_DAY}]) AS x
        FROM (SELECT DISTINCT ON ({key}) * FROM {source}))"""


_WEIGHTS = """weights AS (
    SELECT model_name, unnest(features) AS feature, unnest(weights) AS weight
    FROM deployed_models WHERE model_name = 'logistic')"""

_NODES = "nodes AS (SELECT model_name, unnest(nodes, recursive := true) FROM deployed_models)"

_PROBABILITIES = f"""{_WEIGHTS}, {_NODES},
walk AS (
    SELECT id, nodes.* FROM (SELECT DISTINCT id FROM inputs), nodes WHERE node_no = 0
    UNION ALL
    SELECT id, n.* FROM walk w JOIN inputs USING (id, feature)
    JOIN nodes n ON n.model_name = w.model_name AND n.tree_no = w.tree_no
                AND n.node_no = if(x <= w.split_at, w.left_no, w.right_no)),
terms AS (
    SELECT id, model_name, node_value AS term FROM walk WHERE feature IS NULL
    UNION ALL
    SELECT id, model_name, weight * x FROM inputs JOIN weights USING (feature)),
probabilities AS (
    SELECT id, model_name, threshold,
           round(if(model_name IN ('tree', 'forest'), avg(term), 1 / (1 + exp(-intercept - sum(term)))), 9) AS p
    FROM terms JOIN deployed_models USING (model_name) GROUP BY id, model_name, threshold, intercept)"""

SCORED_INCOMING = f"""RECURSIVE {_INCOMING}, inputs AS ({_model_inputs_sql("incoming", "txn_id")}), {_PROBABILITIES},
scored AS (
    SELECT txn_id, sent_at, amount, (amount - 50) / 100 AS amount_scaled, {_HOUR_OF_DAY} AS hour_of_day,
           p AS fraud_probability, (p >= threshold)::INT AS prediction,
           CASE WHEN p > 0.7 THEN 'HIGH' WHEN p > 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_label
    FROM incoming JOIN probabilities ON id = txn_id AND model_name = 'forest')"""

FRAUD_BATCH_SCORE_SQL = f"WITH {SCORED_INCOMING} SELECT * EXCLUDE (sent_at) FROM scored"

RISK_BAND_SUMMARY_SQL = f"""
WITH {SCORED_INCOMING}
SELECT risk_label, count(*) AS txn_count, sum(prediction)::BIGINT AS flagged_count,
       100 * avg(prediction) AS flagged_pct, coalesce(sum(amount) FILTER (prediction = 1), 0) AS amount_at_risk
FROM scored GROUP BY risk_label
"""

FRAUD_REVIEW_QUEUE_SQL = f"""
WITH {SCORED_INCOMING}
SELECT row_number() OVER (ORDER BY fraud_probability DESC, txn_id) AS queue_rank,
       txn_id, amount, fraud_probability, prediction, risk_label
FROM scored
"""

_SCORED_LABELLED = f"""RECURSIVE {_PAYMENTS}, inputs AS ({_model_inputs_sql("payments", "row_id")}), {_PROBABILITIES},
scored AS (SELECT model_name, p, is_fraud FROM probabilities JOIN payments ON id = row_id WHERE is_fraud IN (0, 1))"""

_POINTS = f"""{_SCORED_LABELLED},
points AS (
    SELECT model_name, row_number() OVER falling AS point_no, p AS threshold, frauds,
           (sum(frauds) OVER falling)::BIGINT AS tp, (sum(others) OVER falling)::BIGINT AS fp,
           tp / nullif(sum(frauds) OVER whole, 0) AS tpr, fp / nullif(sum(others) OVER whole, 0) AS fpr
    FROM (SELECT model_name, p, sum(is_fraud) AS frauds, sum(1 - is_fraud) AS others FROM scored GROUP BY ALL)
    WINDOW whole AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY p DESC))"""

ROC_CURVE_POINTS_SQL = f"""
WITH {_POINTS}
SELECT model_name, point_no, threshold, tp, fp, tpr, fpr FROM points
UNION ALL SELECT model_name, 0, NULL, 0, 0, 0, 0 FROM deployed_models
"""

PR_CURVE_POINTS_SQL = f"""
WITH {_POINTS}
SELECT model_name, point_no, threshold, tp / (tp + fp) AS precision_score, tpr AS recall_score FROM points
UNION ALL SELECT model_name, 0, NULL, 1, 0 FROM deployed_models
"""

_CONFUSION = """
    count(*) FILTER (p >= cut AND is_fraud = 1) AS tp, count(*) FILTER (p >= cut AND is_fraud = 0) AS fp,
    count(*) FILTER (p < cut AND is_fraud = 0) AS tn, count(*) FILTER (p < cut AND is_fraud = 1) AS fn"""

_RATIOS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""

MODEL_LEADERBOARD_SQL = f"""
WITH {_POINTS},
ranked AS (
    SELECT *, 0.5 AS cut,
           rank() OVER (PARTITION BY model_name ORDER BY p) + (count(*) OVER (PARTITION BY model_name, p) - 1) / 2 AS r
    FROM scored),
counted AS (
    SELECT model_name, list_order, sum(r * is_fraud) AS fraud_ranks, {_CONFUSION}
    FROM deployed_models LEFT JOIN ranked USING (model_name) GROUP BY model_name, list_order),
precisions AS (
    SELECT model_name, sum(frauds * tp / (tp + fp)) / nullif(sum(frauds), 0) AS avg_precision FROM points GROUP BY ALL)
SELECT model_name, (fraud_ranks - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
       avg_precision, tp, fp, tn, fn, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0) AS accuracy, {_RATIOS},
       row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, list_order) = 1 AS is_best
FROM counted LEFT JOIN precisions USING (model_name)
"""

_SWEEP = f"""{_SCORED_LABELLED},
steps AS (
    SELECT model_name, step_no::INT AS step_no, round(0.05 + 0.9 * step_no / 99, 9) AS cut
    FROM deployed_models, range(100) AS t(step_no)),
sweep AS (
    SELECT model_name, step_no, cut AS threshold, {_CONFUSION}, {_RATIOS}
    FROM steps LEFT JOIN scored USING (model_name) GROUP BY model_name, step_no, cut),
tuned AS (
    SELECT * FROM sweep QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, step_no) = 1)"""

THRESHOLD_SWEEP_SQL = f"WITH {_SWEEP} SELECT * FROM sweep"

BEST_THRESHOLD_SQL = f"WITH {_SWEEP} SELECT * FROM tuned"

BUSINESS_VALUE_SQL = f"""
WITH {_SWEEP}
SELECT model_name, threshold, tp, fn, fp, avg_fraud_amount, tp * avg_fraud_amount AS savings,
       fn * avg_fraud_amount AS missed_losses
FROM tuned, (SELECT avg(amount) AS avg_fraud_amount FROM payments WHERE is_fraud = 1)
"""

TREE_IMPORTANCE_SQL = f"""
WITH {_NODES},
impure AS (
    SELECT *, cover * 2 * node_value * (1 - node_value) AS impurity FROM nodes WHERE model_name IN ('tree', 'forest')),
gains AS (
    SELECT n.model_name, n.tree_no, n.node_no, n.feature, any_value(n.impurity) - sum(c.impurity) AS gain
    FROM impure n JOIN impure c ON c.model_name = n.model_name AND c.tree_no = n.tree_no
                               AND c.node_no IN (n.left_no, n.right_no)
    GROUP BY ALL),
trees AS (
    SELECT model_name, tree_no, sum(gain) AS total, count(*) OVER (PARTITION BY model_name) AS n
    FROM gains GROUP BY model_name, tree_no HAVING total > 0),
shares AS (SELECT model_name, feature, sum(gain / total / n) AS share FROM gains NATURAL JOIN trees GROUP BY ALL),
listed AS (
    SELECT model_name, unnest(features) AS feature, generate_subscripts(features, 1) AS place
    FROM deployed_models SEMI JOIN trees USING (model_name))
SELECT model_name,
       (row_number() OVER (PARTITION BY model_name ORDER BY round(coalesce(share, 0), 9) DESC, place))::INT
           AS importance_rank,
       feature, coalesce(share, 0) AS importance
FROM listed LEFT JOIN shares USING (model_name, feature) QUALIFY importance_rank <= 10
"""

SHAP_LINEAR_SQL = f"""
WITH {_PAYMENTS}, {_INCOMING}, {_WEIGHTS},
history AS ({_model_inputs_sql("payments", "row_id")}), inputs AS ({_model_inputs_sql("incoming", "txn_id")}),
backgrounds AS (
    SELECT feature, weight, (avg(x) FILTER (is_fraud = 0) + avg(x) FILTER (is_fraud = 1)) / 2 AS background
    FROM history JOIN payments ON id = row_id JOIN weights USING (feature) GROUP BY ALL)
SELECT id AS txn_id, feature, x AS feature_value, weight * (x - background) AS attribution,
       (SELECT intercept FROM deployed_models WHERE model_name = 'logistic')
           + (SELECT sum(weight * background) FROM backgrounds) AS base_value
FROM inputs JOIN backgrounds USING (feature) WHERE background IS NOT NULL
"""
