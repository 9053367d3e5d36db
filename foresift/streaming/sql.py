"""DuckDB reference queries for each stream's final output. Tests compare the streaming results against these."""

from foresift.plans.fraud.sql import SCORED_INCOMING
from foresift.plans.movies.sql import CONTENT_RECOMMEND_SQL, MOVIE_RATING_STATS_SQL

FRAUD_STREAM_SCORE_SQL = f"""
WITH {SCORED_INCOMING} SELECT txn_id, sent_at, fraud_probability, prediction, risk_label FROM scored
"""

STREAM_SCORE_SUMMARY_SQL = f"""
WITH {SCORED_INCOMING}
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS txn_count,
       sum(prediction)::BIGINT AS flagged_count, 100 * avg(prediction) AS flagged_pct,
       coalesce(sum(amount) FILTER (prediction = 1), 0) AS amount_at_risk
FROM scored GROUP BY hour_start
"""

STREAM_MOVIE_RATING_STATS_SQL = MOVIE_RATING_STATS_SQL

STREAM_CONTENT_RECOMMEND_SQL = f"""
SELECT request_id, rec_rank, seed_movie_id, movie_id, similarity FROM ({CONTENT_RECOMMEND_SQL})
"""
