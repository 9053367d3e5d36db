"""Movie recommendation: data preparation, content-based and collaborative filtering models, serving and evaluation."""

from foresift.plans.movies.content import (
    content_model_build,
    content_neighbors,
    content_neighbors_approx,
    content_similarity_classes,
    term_counts,
    tfidf_vocabulary,
    tfidf_weights,
)
from foresift.plans.movies.exploration import movie_eda_report
from foresift.plans.movies.ingest import raw_movie_records
from foresift.plans.movies.neighborhood import (
    user_cf_recommend,
    user_neighbors,
    user_neighbors_approx,
)
from foresift.plans.movies.preparation import (
    genre_options,
    movie_catalog_parse,
    movie_data_prep,
    movie_tag_parts,
    movie_tag_text,
)
from foresift.plans.movies.ratings import (
    movie_rating_stats,
    rating_matrix_index,
    ratings_clean,
    ratings_cleaning_report,
    sample_ratings,
    sample_users,
)
from foresift.plans.movies.tuning import hybrid_weight_tuning

__all__ = [
    "content_model_build",
    "content_neighbors",
    "content_neighbors_approx",
    "content_similarity_classes",
    "genre_options",
    "hybrid_weight_tuning",
    "movie_catalog_parse",
    "movie_data_prep",
    "movie_eda_report",
    "movie_rating_stats",
    "movie_tag_parts",
    "movie_tag_text",
    "rating_matrix_index",
    "ratings_clean",
    "ratings_cleaning_report",
    "raw_movie_records",
    "sample_ratings",
    "sample_users",
    "term_counts",
    "tfidf_vocabulary",
    "tfidf_weights",
    "user_cf_recommend",
    "user_neighbors",
    "user_neighbors_approx",
]
