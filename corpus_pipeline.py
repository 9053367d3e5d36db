"""Build training sequences from raw documents: toxicity filtering, exact and fuzzy deduplication, mixing and packing.

Each stage consumes the full output of the previous one and is written to Parquet, so results can be inspected and
executor loss never recomputes an earlier stage. All stages except packing only filter rows and preserve any extra
columns. Null text is treated as empty, rows with a null ``doc_id`` are dropped, and empty input yields empty output.
No stage truncates text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foresift.llm.common.documents import keep_documents
from foresift.llm.common.staging import Staging, write_table
from foresift.llm.exact_dedup import drop_exact_duplicates
from foresift.llm.jaccard_join import drop_near_duplicates
from foresift.llm.jobs import (
    mixture_levels,
    pack_with_checksums,
    read_corpus_table,
    fit_toxicity_model,
)
from foresift.llm.mixing import mix_sources
from foresift.sources.storage import new_checkpoint_path

# Upsampling would reintroduce duplicates, so mixing reaches its target weights by downsampling the largest sources.
MIX_TOKEN_FRACTION = 0.8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted to ``labels`` in ``sf_dir``. Keep empty texts and duplicate rows."""
    return fit_toxicity_model(docs, sf_dir).keep_clean(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, including empty ones, ignoring whitespace. Keep one row with the lowest ``doc_id``."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per near-duplicate cluster. Texts with no words are retained."""
    return drop_near_duplicates(docs)


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, share: float = MIX_TOKEN_FRACTION
) -> DataFrame:
    """Sample whole documents without replacement to the target weights. A null source or language is its own group."""
    return keep_documents(
        docs, mix_sources(docs, mixture_levels(), share=share, max_epochs=1)
    )


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, staging: Staging | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences of 16-bit IDs. An empty document contributes only its end token."""
    return pack_with_checksums(docs, staging)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    mixed_share: float = MIX_TOKEN_FRACTION,
) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, writing one table per stage to the new directory ``output``.

    ``mixed_share`` is the fraction of its input tokens that the mixing stage samples.
    """
    output_dir = output or new_checkpoint_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Staging(spark) as staging:
        stage_kwargs = {mix: {"share": mixed_share}, pack: {"staging": staging}}
        for name, stage in STAGES:
            docs = write_table(
                stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {})),
                f"{output_dir}/{name}",
            )
    return docs
