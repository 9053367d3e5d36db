"""Content-based model that compares movies by the cosine similarity of their genre and tag TF-IDF vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foresift.operators import tfidf
from foresift.operators.factorised import classes_of_equal
from foresift.operators.joins import join_lookup
from foresift.operators.measures import SparseCosine
from foresift.operators.neighbors import (
    approximate_nearest_neighbors,
    heavy_term_key,
    nearest,
    similarity_matrix,
)
from foresift.operators.threshold_join import count_cosine_links
from foresift.plans.movies.preparation import (
    MASTER,
    PREPARED,
    TAG_PARTS,
    build_movie_passages,
    prepare_movie_data,
    read_master_movies,
    build_tag_parts,
)
from foresift.session import run_concurrently
from foresift.sources.storage import materialize
from foresift.sources.tables import read_stop_words, read_table
from foresift.sources.workspace import Workspace

INDEX = "movies_index"
VOCABULARY = "vocabulary"
VECTORS = "content_vectors"
NEIGHBORS = "content_neighbors"
CONTENT_MODEL = "content_model"
SIMILARITIES = "content_similarities"
INDEX_COLUMNS = (
    "movie_id",
    "row_id",
    "title_clean",
    "release_year",
    "genres",
    "avg_rating",
    "rating_count",
)

LIST_LENGTH = 10
CLOSE_MATCH_THRESHOLD = 0.5
# Covers the candidate pool for a top-20 list. Longer lists are computed from the vectors on demand.
SAVED_NEIGHBORS = 99
_APPROXIMATE_BLOCK_ROWS = 256


@dataclass(frozen=True)
class Corpus:
    """Materialized master movies and their term counts."""

    movies: DataFrame
    counts: DataFrame

    @classmethod
    def of(
        cls, movies: DataFrame, passages: DataFrame, stop_words: DataFrame
    ) -> Corpus:
        return cls(
            movies, materialize(tfidf.term_counts(passages, "movie_id", stop_words))
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        cleaned_ratings: DataFrame | None = None,
    ) -> Corpus:
        movies, tag_parts = run_concurrently(
            spark,
            lambda: read_master_movies(spark, data_dir, cleaned_ratings),
            lambda: build_tag_parts(read_table(spark, data_dir, "movie_tags")),
        )
        return cls.of(
            movies,
            build_movie_passages(movies, tag_parts),
            read_stop_words(spark, data_dir),
        )

    def vocabulary(self) -> DataFrame:
        return tfidf.vocabulary(self.counts, self.movies.count())

    def weights(self, vocabulary: DataFrame | None = None) -> DataFrame:
        terms = materialize(self.vocabulary()) if vocabulary is None else vocabulary
        return tfidf.tfidf_weights(self.counts, terms, "movie_id")

    def vectors(self, vocabulary: DataFrame | None = None) -> DataFrame:
        """Build a vector per movie, with catalogue order as the tie-breaker. Movies without terms get empty vectors."""
        sparse_vectors = tfidf.build_sparse_vectors(
            self.weights(vocabulary), "movie_id"
        )
        return self.movies.join(sparse_vectors, "movie_id", "left").selectExpr(
            "movie_id AS id",
            "row_id AS tie",
            "coalesce(terms, array()) AS terms",
            "coalesce(weights, array()) AS weights",
        )


def _as_movie_neighbors(neighbors: DataFrame) -> DataFrame:
    return neighbors.selectExpr(
        "id AS movie_id",
        "neighbor_rank",
        "neighbor_id AS neighbor_movie_id",
        "score AS similarity",
    )


def find_similar_movies(
    vectors: DataFrame, n: int, queries: DataFrame | None = None
) -> DataFrame:
    """Find the ``n`` most similar other movies, padding short lists with zero-similarity movies in catalogue order."""
    return _as_movie_neighbors(nearest(vectors, SparseCosine, n, queries))


@dataclass(frozen=True)
class ContentModel:
    index: DataFrame
    vectors: DataFrame
    neighbors: DataFrame

    @classmethod
    def build(cls, workspace: Workspace, corpus: Corpus) -> ContentModel:
        """Build the movie index, vocabulary, vectors and nearest neighbours, and commit them in one snapshot."""

        def save_vectors_and_neighbors() -> tuple[DataFrame, DataFrame]:
            vectors = snapshot.save(
                VECTORS, corpus.vectors(snapshot.save(VOCABULARY, corpus.vocabulary()))
            )
            return vectors, snapshot.save(
                NEIGHBORS, find_similar_movies(vectors, SAVED_NEIGHBORS)
            )

        with workspace.snapshot(CONTENT_MODEL) as snapshot:
            index, vectors_and_neighbors = run_concurrently(
                workspace.spark,
                lambda: snapshot.save(INDEX, corpus.movies.select(*INDEX_COLUMNS)),
                save_vectors_and_neighbors,
            )
        return cls(index, *vectors_and_neighbors)

    @classmethod
    def load(cls, workspace: Workspace) -> ContentModel:
        return cls(*workspace.load_snapshot(CONTENT_MODEL, INDEX, VECTORS, NEIGHBORS))

    def neighbors_for(self, requests: DataFrame) -> DataFrame:
        """Return materialized neighbour lists covering at least the ``depth`` of each ``movie_id`` in ``requests``."""
        max_depth = requests.agg(F.max("depth")).collect()[0][0] or 0
        if max_depth <= SAVED_NEIGHBORS:
            return self.neighbors.filter(col("neighbor_rank") <= max_depth)
        deep_requests = requests.filter(col("depth") > SAVED_NEIGHBORS).groupBy(
            col("movie_id").alias("id")
        )
        query_vectors = materialize(
            self.vectors.join(deep_requests.agg(F.max("depth").alias("depth")), "id")
        )
        deep_neighbors = find_similar_movies(self.vectors, max_depth, query_vectors)
        return self.neighbors.unionByName(
            materialize(deep_neighbors.filter(col("neighbor_rank") > SAVED_NEIGHBORS))
        )


def build_from_saved_master(workspace: Workspace, data_dir: str) -> ContentModel:
    movies, tag_parts = workspace.load_snapshot(PREPARED, MASTER, TAG_PARTS)
    stop_words = read_stop_words(workspace.spark, data_dir)
    return ContentModel.build(
        workspace,
        Corpus.of(movies, build_movie_passages(movies, tag_parts), stop_words),
    )


def load_or_build_content_model(
    spark: SparkSession,
    data_dir: str,
    models: str | None,
    cleaned_ratings: DataFrame | None = None,
) -> ContentModel:
    """Load the model from the ``models`` directory if given, otherwise build and save a new one."""
    workspace = Workspace.at(spark, models)
    if models:
        return ContentModel.load(workspace)
    return ContentModel.build(workspace, Corpus.read(spark, data_dir, cleaned_ratings))


def content_model_build(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Build the content model from the master table saved in ``models``, and export its full similarity matrix.

    Without ``models``, the data is prepared first. The matrix has a row for every pair of movies that share a term.
    No other job reads it: they use the saved neighbours and vectors, which scale linearly with the catalogue.
    """
    workspace = Workspace.at(spark, models)
    if not models:
        prepare_movie_data(workspace, data_dir)
    matrix = similarity_matrix(
        build_from_saved_master(workspace, data_dir).vectors, SparseCosine
    )
    return workspace.save(
        SIMILARITIES,
        matrix.toDF("movie_id", "other_movie_id", "shared_terms", "similarity"),
    )


def similarity_classes(corpus: Corpus, threshold: float, **options) -> DataFrame:
    """Group movies with identical vectors into classes, and count the movies and other classes linked to each movie.

    A link is a cosine similarity of at least ``threshold``. The similarity join uses one representative per class.
    A movie without terms forms a singleton class with no links.
    """
    vectors = materialize(
        tfidf.build_sparse_vectors(corpus.weights(), "movie_id").withColumnRenamed(
            "movie_id", "id"
        )
    )
    members = classes_of_equal(vectors, "terms", "shares")
    representatives = vectors.join(
        members.filter("id = class_id"), "id"
    ).withColumnRenamed("class_size", "copies")
    links = count_cosine_links(
        materialize(representatives), threshold, **options
    ).withColumnRenamed("id", "class_id")
    member_links = join_lookup(
        members, materialize(links), "class_id", "left"
    ).withColumnRenamed("id", "movie_id")
    return corpus.movies.join(member_links, "movie_id", "left").selectExpr(
        "movie_id",
        "coalesce(class_id, movie_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(class_size - 1, 0) + coalesce(linked_copies, 0) AS n_links",
        "coalesce(linked_rows, 0) AS n_class_links",
    )


def content_similarity_classes(
    spark: SparkSession, data_dir: str, similarity: float = CLOSE_MATCH_THRESHOLD
) -> DataFrame:
    """Group movies with identical TF-IDF vectors, and compute each movie's exact number of close matches."""
    return similarity_classes(Corpus.read(spark, data_dir), similarity)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each master movie's genres and tags, excluding stop words."""
    return Corpus.read(spark, data_dir).counts


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent terms that occur in at least three movies, with their IDF."""
    return Corpus.read(spark, data_dir).vocabulary()


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each master movie."""
    return Corpus.read(spark, data_dir).weights().select("movie_id", "term", "weight")


def content_neighbors(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Find the exact nearest neighbours of each master movie."""
    return find_similar_movies(materialize(Corpus.read(spark, data_dir).vectors()), n)


def content_neighbors_approx(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Find approximate nearest neighbours, with exact cosine scores, in a catalogue too large to compare all pairs."""
    vectors = materialize(Corpus.read(spark, data_dir).vectors())
    return _as_movie_neighbors(
        approximate_nearest_neighbors(
            vectors, SparseCosine, n, heavy_term_key, _APPROXIMATE_BLOCK_ROWS
        )
    )
