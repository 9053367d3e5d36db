"""DuckDB reference queries over the input tables. Tests compare their results with the predictor jobs' output."""

from foresift.plans.sql_fragments import nan_to_null_sql

_SPLIT_NAME = "if(row_number() OVER (ORDER BY row_id) <= count(*) OVER () * 4 // 5, 'train', 'test') AS split_name"
_OVER_TRAIN_ROWS = "FILTER (split_name = 'train') OVER ()"


def _minmax_scale(x: str) -> str:
    return f"({x} - min({x}) {_OVER_TRAIN_ROWS}) / coalesce(nullif(max({x}) {_OVER_TRAIN_ROWS} - min({x}) {_OVER_TRAIN_ROWS}, 0), 1)"


def _standard_scale(x: str) -> str:
    return f"({x} - avg({x}) {_OVER_TRAIN_ROWS}) / coalesce(nullif(stddev_pop({x}) {_OVER_TRAIN_ROWS}, 0), 1)"


def _round_ratio_half_even(numerator: str, denominator: str, places: int) -> str:
    return f"round_even({10**places} * ({numerator}) / nullif({denominator}, 0), 0) / {10**places}"


def _rate(numerator: str, denominator: str) -> str:
    return f"coalesce({_round_ratio_half_even(numerator, denominator, 4)}, 0)"


HOUSE_MINMAX_SCALE_SQL = f"""
WITH split AS (
    SELECT *, {_SPLIT_NAME} FROM houses WHERE {nan_to_null_sql("size_sqft + bedrooms + age_years + price")} IS NOT NULL)
SELECT row_id, split_name, {_minmax_scale("size_sqft")} AS size_scaled, {_minmax_scale("bedrooms")} AS bedrooms_scaled,
       {_minmax_scale("age_years")} AS age_scaled
FROM split QUALIFY size_scaled IS NOT NULL
"""

_SUBSCRIBERS = f"""split AS (
    SELECT row_id, {_SPLIT_NAME} FROM subscribers
    WHERE churn IN (0, 1) AND {nan_to_null_sql("tenure + monthly_charges + support_calls + contract_len")} IS NOT NULL),
scaled AS MATERIALIZED (
    SELECT row_id, split_name, {_standard_scale("tenure")} AS tenure_z, {_standard_scale("monthly_charges")} AS charges_z,
           {_standard_scale("support_calls")} AS calls_z, {_standard_scale("contract_len")} AS contract_z, churn
    FROM subscribers LEFT JOIN split USING (row_id))"""

CHURN_STANDARD_SCALE_SQL = f"""
WITH {_SUBSCRIBERS} SELECT * EXCLUDE (churn) FROM scaled WHERE split_name IS NOT NULL AND tenure_z IS NOT NULL
"""

_PROBABILITY = "1 / (1 + exp(-(w0 + w1 * tenure_z + w2 * charges_z + w3 * calls_z + w4 * contract_z)))"

_GRADIENT_DESCENT = f"""RECURSIVE {_SUBSCRIBERS},
descent(epoch, w0, w1, w2, w3, w4) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT epoch + 1, w0 - 0.1 * avg(miss), w1 - 0.1 * avg(miss * tenure_z), w2 - 0.1 * avg(miss * charges_z),
           w3 - 0.1 * avg(miss * calls_z), w4 - 0.1 * avg(miss * contract_z)
    FROM (SELECT *, {_PROBABILITY} - churn AS miss FROM descent, scaled WHERE split_name = 'train' AND epoch < 500)
    GROUP BY epoch, w0, w1, w2, w3, w4),
scored AS (SELECT *, {nan_to_null_sql(_PROBABILITY)} AS p FROM scaled LEFT JOIN (SELECT * FROM descent WHERE epoch = 500) ON true),
grid AS (
    SELECT step_no::INT AS step_no, step_no / 49 AS threshold,
           {_rate("count(*) FILTER (churn = 0 AND p >= step_no / 49)", "count(*) FILTER (churn = 0)")} AS fpr,
           {_rate("count(*) FILTER (churn = 1 AND p >= step_no / 49)", "count(*) FILTER (churn = 1)")} AS tpr
    FROM scored, range(50) AS t(step_no) WHERE split_name = 'test' AND p IS NOT NULL GROUP BY step_no)"""

CHURN_GD_WEIGHTS_SQL = f"""
WITH {_GRADIENT_DESCENT}
SELECT unnest(['intercept', 'tenure', 'monthly_charges', 'support_calls', 'contract_len']) AS feature,
       unnest([w0, w1, w2, w3, w4]) AS weight
FROM descent WHERE epoch = 500
"""

CHURN_LOSS_HISTORY_SQL = f"""
WITH {_GRADIENT_DESCENT}
SELECT epoch, round(-avg(ln(if(churn = 1, {_PROBABILITY}, 1 - {_PROBABILITY}) + 1e-9)), 6) AS log_loss
FROM descent, scaled WHERE split_name = 'train' AND epoch % 10 = 0 AND epoch < 500 GROUP BY epoch
"""

CHURN_PREDICT_SQL = f"""
WITH {_GRADIENT_DESCENT}
SELECT row_id, round(p, 4) AS churn_probability,
       CASE WHEN p >= 0.5 THEN 'Churn' WHEN p < 0.5 THEN 'No Churn' END AS churn_label
FROM scored
"""

CHURN_ROC_GRID_SQL = f"WITH {_GRADIENT_DESCENT} SELECT * FROM grid"

CHURN_REPORT_SQL = f"""
WITH {_GRADIENT_DESCENT},
confusion AS (
    SELECT count(*) FILTER (churn = 1 AND p >= 0.5) AS tp, count(*) FILTER (churn = 0 AND p >= 0.5) AS fp,
           count(*) FILTER (churn = 0 AND p < 0.5) AS tn, count(*) FILTER (churn = 1 AND p < 0.5) AS fn
    FROM scored WHERE split_name = 'test' HAVING count(p) > 0),
strips AS (
    SELECT round(1e8 * (fpr - lead(fpr) OVER steps) * (tpr + lead(tpr) OVER steps)) AS doubled
    FROM grid WINDOW steps AS (ORDER BY step_no))
SELECT tp, fp, tn, fn, {_rate("tp + tn", "tp + fp + tn + fn")} AS accuracy,
       {_rate("tp", "tp + fp")} AS precision_score, {_rate("tp", "tp + fn")} AS recall_score,
       {_rate("2 * tp", "2 * tp + fp + fn")} AS f1_score,
       (SELECT {_rate("abs(sum(doubled))", "2e8")} FROM strips) AS grid_auc, churn_rows, no_churn_rows
FROM confusion, (SELECT count(*) FILTER (churn = 1) AS churn_rows, count(*) FILTER (churn = 0) AS no_churn_rows
                 FROM scored WHERE split_name IS NOT NULL)
"""

_CELLS = """cells AS (
    SELECT * FROM (
        SELECT viewer_id, (generate_subscripts(rating_list, 1) - 1)::INT AS movie_idx, unnest(rating_list) AS rating
        FROM rating_grid)
    WHERE rating > 0)"""

_NEIGHBOR_SCORES = """similarities AS (
    SELECT a.viewer_id, b.viewer_id AS other_viewer_id, count(*)::INT AS shared_movies,
           sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))) AS similarity
    FROM known a JOIN known b ON a.movie_idx = b.movie_idx AND a.viewer_id != b.viewer_id GROUP BY ALL),
neighbors AS (
    SELECT *, (row_number() OVER (PARTITION BY viewer_id ORDER BY similarity DESC, other_viewer_id DESC))::INT AS place
    FROM similarities QUALIFY place <= 4),
scores AS (
    SELECT *, (row_number() OVER (PARTITION BY viewer_id ORDER BY score DESC, movie_idx))::INT AS rec_rank
    FROM (SELECT n.viewer_id, movie_idx, count(*)::INT AS voters,
                 round(sum(similarity * rating) / sum(similarity), 3) AS score
          FROM neighbors n JOIN known k ON k.viewer_id = other_viewer_id GROUP BY ALL)
    ANTI JOIN known USING (viewer_id, movie_idx))"""

_FULL_GRID_SCORES = f"{_CELLS}, known AS (SELECT * FROM cells), {_NEIGHBOR_SCORES}"

GRID_TO_RATINGS_SQL = f"WITH {_CELLS} SELECT * FROM cells"

GRID_SPARSITY_SQL = f"""
WITH {_CELLS}
SELECT n_viewers, n_movies, rated_cells, n_viewers * n_movies - rated_cells AS unrated_cells,
       {_round_ratio_half_even("total", "rated_cells", 3)} AS avg_rating,
       {_round_ratio_half_even("unrated_cells", "n_viewers * n_movies", 4)} AS sparsity
FROM (SELECT count(*) AS n_viewers, coalesce(max(len(rating_list)), 0)::INT AS n_movies FROM rating_grid),
     (SELECT count(*) AS rated_cells, sum(rating) AS total FROM cells)
"""

GRID_USER_SIMILARITY_SQL = f"WITH {_FULL_GRID_SCORES} SELECT * FROM similarities WHERE viewer_id < other_viewer_id"

GRID_SIMILARITY_CLASSES_SQL = f"""
WITH {_FULL_GRID_SCORES}
SELECT viewer_id, min(viewer_id) OVER equal AS class_id, count(*) OVER equal AS class_size, coalesce(n, 0) AS n_links
FROM rating_grid LEFT JOIN (SELECT viewer_id, count(*) AS n FROM similarities GROUP BY viewer_id) USING (viewer_id)
WINDOW equal AS (PARTITION BY list_transform(rating_list, lambda cell: greatest(cell, 0)))
"""

GRID_USER_NEIGHBORS_SQL = f"""
WITH {_FULL_GRID_SCORES}
SELECT viewer_id, place AS neighbor_rank, other_viewer_id AS neighbor_viewer_id, similarity FROM neighbors
"""

GRID_CF_PREDICT_SQL = (
    f"WITH {_FULL_GRID_SCORES} SELECT * EXCLUDE (rec_rank) FROM scores"
)

GRID_CF_REPORT_SQL = f"""
WITH {_FULL_GRID_SCORES}
SELECT viewer_id, rec_rank, scores.movie_idx, title, genres, score
FROM scores LEFT JOIN (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS movie_idx FROM movies) USING (movie_idx)
WHERE rec_rank <= 5
"""

GRID_CF_EVALUATION_SQL = f"""
WITH {_CELLS},
marked AS (SELECT *, row_number() OVER (PARTITION BY viewer_id ORDER BY movie_idx) % 5 = 0 AS hidden FROM cells),
known AS (SELECT * FROM marked WHERE NOT hidden), {_NEIGHBOR_SCORES},
cutoffs(k) AS (VALUES (5), (10)),
viewers AS (
    SELECT k, viewer_id, count(*) AS liked, count(*) FILTER (rec_rank <= k) AS hits
    FROM cutoffs, (marked LEFT JOIN scores USING (viewer_id, movie_idx)) WHERE hidden AND rating >= 3.5 GROUP BY ALL)
SELECT k, count(viewer_id) AS viewer_count, coalesce(sum(hits), 0)::BIGINT AS hit_count,
       coalesce(avg(hits / k), 0) AS precision_at_k, coalesce(avg(hits / liked), 0) AS recall_at_k
FROM cutoffs LEFT JOIN viewers USING (k) GROUP BY k
"""
