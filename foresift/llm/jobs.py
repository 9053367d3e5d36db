"""Jobs that run the corpus operators on a data directory with our production settings."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    regexp_extract,
    struct,
    when,
)

from foresift.llm.common.staging import Staging, write_table
from foresift.llm.common.tokenization import DocumentTokenizer
from foresift.llm.exact_dedup import exact_duplicates
from foresift.llm.jaccard_join import jaccard_classes
from foresift.llm.language_model import train_and_score
from foresift.llm.manifest import Manifest, proof_digest, write_manifest
from foresift.llm.mixing import Level, mix_sources
from foresift.llm.packing import pack_documents
from foresift.llm.simhash import simhash_components
from foresift.llm.spelling import count_words, group_variants, word_occurrences
from foresift.llm.substring_dedup import remove_repeats
from foresift.llm.token_files import read_token_files, write_token_files
from foresift.llm.toxicity import ToxicityModel, fit_toxicity
from foresift.llm.url_filter import ALLOW, BLOCK, filter_urls, mine_url_rules, url_path
from foresift.llm.vector_search import build_impact_index, integer_vectors, search_top_k
from foresift.sources.storage import materialize, new_checkpoint_path

# Training mix. Unlisted sources default to the web domain, and sources within a language are weighted equally.
DOMAIN_SOURCES = {
    "encyclopedia": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6", "src7"),
    "news": ("src8", "src9", "src10", "src11"),
}
DOMAIN_WEIGHTS = {"web": 0.4, "encyclopedia": 0.25, "books": 0.2, "news": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02

# Manually curated URL rules: (host, path prefix, verdict).
LISTED_URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag the fold of documents that is held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % num_folds == 1).alias("held_out")


def fit_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``labels`` table, excluding the held-out fold."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels.filter(~held_out(TOXICITY_FOLDS)))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity based on the abusive clauses it contains."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = fit_toxicity_model(documents, data_dir).score(documents)
    return scores.select(
        "doc_id",
        held_out(TOXICITY_FOLDS),
        "score",
        "predicted",
        "n_clauses",
        "evidence",
    )


def lm_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on all but the held-out fold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    scores = train_and_score(
        documents, ~is_held_out, output or new_checkpoint_path(spark, "language-model")
    )
    return scores.select("doc_id", is_held_out, *scores.columns[1:])


def mixture_levels() -> list[Level]:
    """Return the mixture hierarchy: domain, language and source."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return [
        Level(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    ]


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix the size of the corpus, using each document at most twice."""
    sampled = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), mixture_levels(), max_epochs=2
    )
    level_columns = (
        col("leaf")[depth].alias(name)
        for depth, name in enumerate(("domain", "lang", "source"))
    )
    return sampled.select(
        "doc_id",
        "epoch",
        *level_columns,
        "order_key",
        "n_tokens",
        "tokens_taken",
        "leaf_budget",
    )


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and return their offsets and checksums."""
    output_dir = output or new_checkpoint_path(spark, "token-files")
    tokenizer = DocumentTokenizer(spark, "byte_bpe_50k.json", end_id=0)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 100 bytes or more that occur earlier, and return a summary per document."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=100
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text after collapsing whitespace."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_classes(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its component (Hamming distance <= 3)."""
    components = simhash_components(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each longer word that occurs at least twice to a much more frequent word that differs by one letter."""
    return group_variants(
        count_words(word_occurrences(read_corpus_table(spark, data_dir, "documents")))
    )


def merkle_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of all documents and return its root and per-language subroots."""
    manifest = write_manifest(
        read_corpus_table(spark, data_dir, "documents"),
        output or new_checkpoint_path(spark, "manifest"),
    )
    language_roots = manifest.subroots().withColumnRenamed("group", "lang")
    return language_roots.withColumn("root", lit(manifest.root).cast("string"))


def manifest_audit(spark: SparkSession, data_dir: str, manifest: str) -> DataFrame:
    """Verify each document against a saved manifest."""
    return build_audit_report(
        Manifest.load(spark, manifest), read_corpus_table(spark, data_dir, "documents")
    )


def build_audit_report(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Return the result of ``Manifest.verify`` with each proof replaced by its digest."""
    proof_sha256 = proof_digest(col("proof")).alias("proof_sha256")
    return manifest.verify(documents).select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL.

    Rules are mined from labelled pages. A page is joined to its label by the document id at the end of its URL path,
    and should be blocked if that document is toxic or low quality.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    url_doc_id = regexp_extract(
        url_path(col("url")), r"/(\d+)(?:/|\.\w+)?$", 1
    ).try_cast("bigint")
    block_labels = labels.selectExpr(
        "doc_id", "int(toxic) = 1 OR int(quality) = 0 AS blocked"
    )
    mined_rules = mine_url_rules(
        pages.select("url", url_doc_id.alias("doc_id")).join(block_labels, "doc_id")
    )
    manual_rules = array(*(struct(*map(lit, rule)) for rule in LISTED_URL_RULES))
    return filter_urls(
        pages,
        spark.range(1).select(inline(manual_rules).alias("host", "path", "verdict")),
        mined_rules,
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for each vector whose id is divisible by 50."""
    vectors = materialize(
        integer_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    )
    return search_top_k(
        build_impact_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def packing(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the document chunks.

    If ``output`` is set, the chunks are written there with their token ids. No other copy of the tokens is retained.
    """
    with Staging(spark) as staging:
        chunks = pack_with_checksums(
            read_corpus_table(spark, data_dir, "documents"), staging
        )
        return (
            write_table(chunks, output).drop("ids")
            if output
            else materialize(chunks.drop("ids"))
        )


def pack_with_checksums(
    documents: DataFrame, staging: Staging | None = None
) -> DataFrame:
    """Run ``pack_documents`` and add a CRC32 of each chunk's token ids, encoded as 32-bit integers."""
    tokenizer = DocumentTokenizer(documents.sparkSession, "word_bpe_49k.json", end_id=2)
    checksum = _crc32_as_32_bit(col("ids"), tokenizer.dtype).alias("ids_crc32")
    chunks = pack_documents(documents, tokenizer, staging=staging)
    return chunks.select(*chunks.columns[:3], checksum, *chunks.columns[3:])


def _crc32_as_32_bit(token_ids: Column, dtype: np.dtype) -> Column:
    def compute_checksums(chunks: pa.Array) -> pa.Array:
        uint32_chunks = (
            np.frombuffer(chunk.as_buffer(), dtype).astype("<u4") for chunk in chunks
        )
        return pa.array(map(zlib.crc32, uint32_chunks), pa.int64())

    return arrow_udf(compute_checksums, "bigint")(token_ids)
