"""DuckDB reference queries over the input tables. The tests compare their results with the movie jobs' output."""

from foresift.operators.long_text import PART_BYTES
from foresift.plans.sql_fragments import nan_to_null_sql

_SPACE = r"[\t-\r\x{85}\pZ]"


def _lower(text: str) -> str:
    """Build SQL to lowercase ``text``. DuckDB's per-character mapping mishandles dotted capital I and final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def _strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


_CLEAN = f"""clean AS (
    SELECT * FROM (SELECT * FROM ratings QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY row_id) = 1)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {nan_to_null_sql("rating")} IS NOT NULL AND rated_at IS NOT NULL)"""

_STATS = f"""{_CLEAN},
stats AS (
    SELECT movie_id, count(*) AS rating_count, round_even(1000 * sum(rating) / count(*), 0) / 1000 AS avg_rating,
           round_even(round(1000 * stddev_samp(rating), 8), 0) / 1000 AS rating_std
    FROM clean GROUP BY movie_id)"""

_TITLE_WITHOUT_YEAR = rf"regexp_replace(title, '{_SPACE}*\([0-9]{{4}}\)', '', 'g')"

_CATALOG = rf"""parsed AS (
    SELECT *, try_cast(regexp_extract(title, '\(([0-9]{{4}})\)', 1) AS INT) AS release_year,
           {_strip(_TITLE_WITHOUT_YEAR)} AS title_clean,
           CASE WHEN genres != '(no genres listed)' THEN string_split(genres, '|') ELSE [] END AS genre_list
    FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_id) = 1)"""

_TAGS = f"""tag_texts AS (
    SELECT movie_id, coalesce(string_agg(tag, ' ' ORDER BY first_use), '') AS user_tags, count(tag) AS tag_count
    FROM (SELECT movie_id, {_strip(_lower("tag"))} AS tag, min(row_id) AS first_use FROM movie_tags GROUP BY 1, 2)
    WHERE movie_id IS NOT NULL GROUP BY movie_id)"""

_CONTENT_TEXT = _strip(
    _lower("replace(coalesce(genres, ''), '|', ' ') || ' ' || coalesce(user_tags, '')")
)

_MASTER = f"""{_STATS}, {_CATALOG}, {_TAGS},
master AS (
    SELECT movie_id, row_id, title, genres, release_year, title_clean, avg_rating, rating_count, rating_std,
           coalesce(user_tags, '') AS user_tags, {_CONTENT_TEXT} AS content_soup, genre_list
    FROM parsed JOIN stats USING (movie_id) LEFT JOIN tag_texts USING (movie_id) WHERE rating_count >= 50)"""

RATINGS_CLEAN_SQL = f"""
WITH {_CLEAN} SELECT user_id, movie_id, row_id, rating, make_timestamp(rated_at * 1000000) AS rated_time FROM clean
"""

RATINGS_CLEANING_REPORT_SQL = f"""
WITH {_CLEAN}
SELECT (SELECT count(*) FROM ratings) AS rows_in, (SELECT count(*) FROM ratings) - count(*) AS rows_removed,
       count(*) AS rows_out, min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       1 - rows_out / nullif(n_users * n_movies, 0) AS sparsity
FROM clean
"""

MOVIE_RATING_STATS_SQL = f"WITH {_STATS} SELECT * FROM stats"

RATING_MATRIX_INDEX_SQL = f"""
WITH {_CLEAN}
SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_idx,
       sum(rating) OVER (PARTITION BY user_id) / count(DISTINCT movie_id) OVER () AS user_mean,
       rating - user_mean AS centred_rating
FROM clean
"""

MOVIE_CATALOG_PARSE_SQL = f"""
WITH {_CATALOG}
SELECT movie_id, generate_subscripts(genre_list, 1)::INT AS genre_no, unnest(genre_list) AS genre,
       release_year, title_clean
FROM parsed
UNION ALL SELECT movie_id, 0, NULL, release_year, title_clean FROM parsed WHERE len(genre_list) = 0
"""

MOVIE_TAG_TEXT_SQL = f"WITH {_TAGS} SELECT * FROM tag_texts"

MOVIE_TAG_PARTS_SQL = f"""
WITH distinct_tags AS (
    SELECT movie_id, {_strip(_lower("tag"))} AS tag, min(row_id) AS first_use
    FROM movie_tags WHERE movie_id IS NOT NULL GROUP BY 1, 2),
placed AS (
    SELECT *, coalesce(sum(strlen(tag) + 1) OVER so_far - strlen(tag) - 1, 0) AS place
    FROM distinct_tags WINDOW so_far AS (PARTITION BY movie_id ORDER BY first_use))
SELECT movie_id, (place // {PART_BYTES})::BIGINT AS part_no, min(place)::BIGINT AS byte_offset,
       coalesce(string_agg(tag, ' ' ORDER BY first_use), '') AS text, count(tag) AS tag_count
FROM placed GROUP BY 1, 2
"""

MOVIE_DATA_PREP_SQL = f"WITH {_MASTER} SELECT * EXCLUDE (genre_list) FROM master"

GENRE_OPTIONS_SQL = f"""
WITH {_MASTER}
SELECT genre, (row_number() OVER (ORDER BY genre))::INT AS sort_no, count(DISTINCT movie_id) AS movie_count,
       (SELECT min(release_year) FROM master) AS first_year, (SELECT max(release_year) FROM master) AS last_year
FROM (SELECT movie_id, unnest(genre_list) AS genre FROM master) GROUP BY genre
"""

SEED_TITLE_OPTIONS_SQL = f"""
WITH {_MASTER}
SELECT (row_number() OVER (ORDER BY title_clean, row_id))::INT AS sort_no, movie_id, title_clean
FROM master WHERE title_clean IS NOT NULL
"""

MOVIE_EDA_REPORT_SQL = f"""
WITH {_CLEAN}, {_CATALOG},
bucketed(user_id, movie_id, rating, panel, bucket) AS (
    SELECT user_id, movie_id, rating, 'rating', printf('%.1f', round_even(10 * rating, 0) / 10) FROM clean
    UNION ALL SELECT user_id, movie_id, rating, 'year', year(make_timestamp(rated_at * 1000000))::VARCHAR FROM clean
    UNION ALL SELECT user_id, movie_id, rating, 'genre', unnest(list_distinct(genre_list))
              FROM clean JOIN parsed USING (movie_id)
    UNION ALL SELECT user_id, movie_id, rating, 'user_activity', (count(*) OVER (PARTITION BY user_id))::VARCHAR
              FROM clean
    UNION ALL SELECT user_id, movie_id, rating, 'movie_popularity', (count(*) OVER (PARTITION BY movie_id))::VARCHAR
              FROM clean
    UNION ALL SELECT user_id, movie_id, NULL, 'tag', {_strip(_lower("tag"))} FROM movie_tags WHERE tag IS NOT NULL)
SELECT panel, bucket, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT movie_id) AS movie_count, avg(rating) AS avg_rating
FROM bucketed GROUP BY panel, bucket
"""

_EXACT_MATCHES = f"""matches AS (
    SELECT request_id, arg_min(movie_id, row_id) AS movie_id, arg_min(title_clean, row_id) AS title_clean,
           count(*) AS match_count
    FROM rec_requests JOIN master ON {_lower("title_clean")} = {_lower("title_query")} GROUP BY request_id)"""

_PARTIAL_MATCHES = f"""matches AS (
    SELECT request_id, arg_min(movie_id, row_id) AS movie_id, arg_min(title_clean, row_id) AS title_clean
    FROM (SELECT request_id, {_strip(_lower("title_query"))} AS fragment FROM rec_requests)
    JOIN (SELECT *, {_lower("title_clean")} AS lowered FROM master) ON contains(lowered, fragment)
    GROUP BY request_id)"""

TITLE_LOOKUP_SQL = f"WITH {_MASTER}, {_EXACT_MATCHES} SELECT * FROM matches"

TITLE_SEARCH_SQL = f"WITH {_MASTER}, {_PARTIAL_MATCHES} SELECT * FROM matches"

UNANSWERED_REQUESTS_SQL = f"""
WITH {_MASTER}, {_PARTIAL_MATCHES}
SELECT request_id, title_query,
       CASE WHEN abs(coalesce({nan_to_null_sql("content_weight")}, 0.5)
                     + coalesce({nan_to_null_sql("collab_weight")}, 0.5) - 1) >= 1e-6 THEN 'weights_do_not_sum_to_1'
            WHEN movie_id IS NULL THEN 'title_not_found'
            WHEN n_recs < 1 THEN 'no_movies_asked_for' END AS reason
FROM rec_requests LEFT JOIN matches USING (request_id) WHERE reason IS NOT NULL
"""

_CONTENT = rf"""{_MASTER},
words AS (
    SELECT * FROM (
        SELECT movie_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
        FROM (SELECT movie_id, regexp_extract_all(content_soup, '[\pL\pN_]{{2,}}') AS tokens FROM master))
    ANTI JOIN stop_words USING (word)),
counts AS (
    SELECT movie_id, term, count(*) AS term_count FROM (
        SELECT movie_id, word AS term FROM words
        UNION ALL SELECT movie_id, word || ' ' || lead(word) OVER (PARTITION BY movie_id ORDER BY place) FROM words)
    WHERE term IS NOT NULL GROUP BY ALL),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_no, doc_count, total_count,
           ln((1 + (SELECT count(*) FROM master)) / (1 + doc_count)) + 1 AS idf
    FROM (SELECT term, count(*) AS doc_count, sum(term_count)::BIGINT AS total_count FROM counts
          GROUP BY term HAVING doc_count >= 3 ORDER BY total_count DESC, term LIMIT 10000)),
weights AS (
    SELECT movie_id, term, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY movie_id)) AS weight
    FROM counts JOIN vocabulary USING (term)),
cosines AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*)::INT AS shared_terms,
           sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b ON a.term = b.term AND a.movie_id != b.movie_id GROUP BY ALL),
neighbors AS (
    SELECT a.movie_id,
           (row_number() OVER (PARTITION BY a.movie_id ORDER BY round(coalesce(similarity, 0), 9) DESC, b.row_id))::INT
               AS neighbor_rank,
           b.movie_id AS neighbor_movie_id, coalesce(similarity, 0) AS similarity
    FROM master a JOIN master b ON a.movie_id != b.movie_id
    LEFT JOIN cosines c ON c.movie_id = a.movie_id AND c.other_movie_id = b.movie_id)"""

TERM_COUNTS_SQL = f"WITH {_CONTENT} SELECT * FROM counts"

TFIDF_VOCABULARY_SQL = f"WITH {_CONTENT} SELECT * FROM vocabulary"

TFIDF_WEIGHTS_SQL = f"WITH {_CONTENT} SELECT * FROM weights"

CONTENT_MODEL_BUILD_SQL = (
    f"WITH {_CONTENT} SELECT * FROM cosines WHERE movie_id < other_movie_id"
)

CONTENT_SIMILARITY_CLASSES_SQL = f"""
WITH {_CONTENT},
profiles AS (
    SELECT movie_id, list(term ORDER BY term) AS terms, list(term_count ORDER BY term) AS uses
    FROM counts SEMI JOIN vocabulary USING (term) GROUP BY movie_id),
reduced AS (
    SELECT movie_id, terms, list_transform(uses, lambda n: n // divisor) AS uses
    FROM (SELECT *, list_reduce(uses, lambda a, b: gcd(a, b)) AS divisor FROM profiles)),
classes AS (
    SELECT movie_id, min(movie_id) OVER equal AS class_id, count(*) OVER equal AS class_size
    FROM master LEFT JOIN reduced USING (movie_id)
    WINDOW equal AS (PARTITION BY terms, uses, CASE WHEN terms IS NULL THEN movie_id END))
SELECT own.movie_id, own.class_id, own.class_size, count(other.movie_id) AS n_links,
       count(DISTINCT nullif(other.class_id, own.class_id)) AS n_class_links
FROM classes own
LEFT JOIN cosines ON cosines.movie_id = own.movie_id AND round(similarity, 9) >= 0.5
LEFT JOIN classes other ON other.movie_id = other_movie_id
GROUP BY 1, 2, 3
"""

CONTENT_NEIGHBORS_SQL = (
    f"WITH {_CONTENT} SELECT * FROM neighbors WHERE neighbor_rank <= 10"
)

CATALOG_COVERAGE_SQL = f"""
WITH {_CONTENT}
SELECT n_movies, n_recommended, n_recommended / nullif(n_movies, 0) AS coverage
FROM (SELECT count(*) AS n_movies FROM master),
     (SELECT count(DISTINCT neighbor_movie_id) AS n_recommended FROM neighbors WHERE neighbor_rank <= 10)
"""

INTRA_LIST_DIVERSITY_SQL = f"""
WITH {_CONTENT}, lists AS (SELECT * FROM neighbors WHERE neighbor_rank <= 10),
alike AS (
    SELECT a.movie_id, sum(c.similarity) AS total
    FROM lists a JOIN lists b USING (movie_id)
    JOIN cosines c ON c.movie_id = a.neighbor_movie_id AND c.other_movie_id = b.neighbor_movie_id GROUP BY ALL)
SELECT movie_id, count(neighbor_rank)::INT AS list_size, round(1 - coalesce(any_value(total), 0) / 90, 4) AS diversity
FROM master LEFT JOIN lists USING (movie_id) LEFT JOIN alike USING (movie_id) GROUP BY movie_id
"""

_POOLS = """pools AS (
    SELECT rec_requests.*, neighbor_rank, matches.movie_id AS seed_movie_id, m.*, similarity
    FROM rec_requests JOIN matches USING (request_id) JOIN neighbors USING (movie_id)
    JOIN master m ON m.movie_id = neighbor_movie_id
    WHERE neighbor_rank < 5 * coalesce(n_recs, 10)::BIGINT)"""

# Candidate movies for each request. The hybrid jobs rerank them with the factor model.
CANDIDATE_POOLS = f"WITH {_CONTENT}, {_PARTIAL_MATCHES}, {_POOLS} SELECT * FROM pools"

FILTERED_CANDIDATE_POOLS = f"""
WITH {_CONTENT}, {_EXACT_MATCHES}, {_POOLS}
SELECT * FROM pools
WHERE (coalesce(genre, 'All') = 'All' OR list_contains(genre_list, genre))
  AND release_year >= coalesce(year_from, 1990) AND (year_to IS NULL OR release_year <= year_to)
"""

CONTENT_RECOMMEND_SQL = f"""
SELECT request_id, neighbor_rank AS rec_rank, seed_movie_id, movie_id, title_clean, release_year, genres, avg_rating,
       rating_count, round(similarity, 4) AS similarity
FROM ({CANDIDATE_POOLS}) WHERE neighbor_rank <= coalesce(n_recs, 10)
"""

_FILTERED = f"""filtered AS (
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY neighbor_rank))::INT AS rec_rank,
           seed_movie_id, movie_id, title_clean, release_year, genres, avg_rating, similarity AS score,
           (count(*) OVER (PARTITION BY request_id))::INT AS candidate_count, genre_list
    FROM ({FILTERED_CANDIDATE_POOLS}) QUALIFY rec_rank <= coalesce(n_recs, 10))"""

FILTERED_CONTENT_RECOMMEND_SQL = (
    f"WITH {_FILTERED} SELECT * EXCLUDE (candidate_count, genre_list) FROM filtered"
)

REC_LIST_SUMMARY_SQL = f"""
WITH {_FILTERED},
top_genres AS (
    SELECT request_id, genre AS top_genre FROM (SELECT request_id, unnest(genre_list) AS genre FROM filtered)
    GROUP BY request_id, genre QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, genre) = 1)
SELECT request_id, candidate_count, count(*)::INT AS list_size, top_genre, avg(avg_rating) AS mean_rating
FROM filtered LEFT JOIN top_genres USING (request_id) GROUP BY ALL
"""

_USER_NEIGHBORS = f"""{_CLEAN}, positive AS (SELECT * FROM clean WHERE rating > 0),
similarities AS (
    SELECT a.user_id, b.user_id AS neighbor_user_id, count(*) AS shared_movies,
           round(sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))), 9)
               AS similarity
    FROM positive a JOIN positive b ON a.movie_id = b.movie_id AND a.user_id != b.user_id GROUP BY ALL),
neighbors AS (
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbor_user_id DESC))::INT
               AS neighbor_rank,
           neighbor_user_id, shared_movies, similarity
    FROM similarities QUALIFY neighbor_rank <= 4)"""

USER_NEIGHBORS_SQL = f"WITH {_USER_NEIGHBORS} SELECT * FROM neighbors"

USER_CF_RECOMMEND_SQL = f"""
WITH {_USER_NEIGHBORS}, {_CATALOG},
scores AS (
    SELECT n.user_id, movie_id, round(sum(similarity * rating) / sum(similarity), 3) AS score
    FROM neighbors n JOIN positive p ON p.user_id = neighbor_user_id GROUP BY ALL)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT AS rec_rank,
       movie_id, title, genres, score
FROM scores ANTI JOIN positive USING (user_id, movie_id) LEFT JOIN parsed USING (movie_id) QUALIFY rec_rank <= 5
"""
