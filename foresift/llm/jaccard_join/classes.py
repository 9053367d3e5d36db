"""Self-join a corpus on the Jaccard similarity of word shingles and report the results per document."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number

from foresift.llm.common.arrays import (
    binary_column,
    rebatch_by_bytes,
    segment_sums,
    list_column,
    mix64,
)
from foresift.llm.common.components import connected_components
from foresift.llm.common.documents import keep_documents, text_hash, select_texts
from foresift.llm.common.shingles import min_hashes, shingle_sets
from foresift.llm.common.staging import Staging
from foresift.llm.jaccard_join.chosen_path import SKETCH_SIZE, ChosenPaths
from foresift.llm.jaccard_join.verification import count_links
from foresift.operators.joins import salted_join
from foresift.sources.storage import materialize

_SKETCH_SCHEMA = "doc_id bigint, text_hash bigint, fingerprint binary, shingles bigint, sketch array<int>, low_bytes binary"


def jaccard_classes(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
    bucket_sets: int = 512,
    task_sets: int = 2**15,
    block_shingles: int = 2**20,
    seed: int = 42,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Documents with identical sets are deduplicated first. Chosen Path then generates candidates, and every link is
    verified on the full texts, so there are no false positives. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. Buckets of up to ``bucket_sets`` sets are
    compared by brute force. No task receives more than ``task_sets`` sketches from one bucket, or holds more than two
    blocks of about ``block_shingles`` shingles.

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest id in its connected component), ``n_links``
    (the number of other documents linked to it, including duplicates), ``set_id`` (the smallest id with the same set),
    ``n_set_links`` (the number of other sets linked to it), ``n_shingles`` and ``text_hash``.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. A null, empty or blank text
    has no shingles and no links. Rows that share a ``doc_id`` count as one document, using the text with the lowest
    hash. Rows with a null id and extra columns are ignored. Empty input returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words >= 1):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1), and a shingle needs a word"
        )
    texts = select_texts(documents, text_hash())
    with Staging(documents.sparkSession) as staging:
        sketches = texts.mapInArrow(
            partial(_compute_sketches, shingle_words, seed), _SKETCH_SCHEMA
        )
        version = row_number().over(Window.partitionBy("doc_id").orderBy("text_hash"))
        unique_docs = staging.store(
            sketches.withColumn("version", version)
            .filter("version = 1")
            .drop("version")
        )
        by_fingerprint = unique_docs.filter("shingles > 0").groupBy("fingerprint")
        canonical_ids = by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        ).drop("fingerprint")
        sets = staging.store(
            unique_docs.join(canonical_ids, "doc_id").withColumnRenamed(
                "doc_id", "set_id"
            )
        )

        search = ChosenPaths(threshold, recall, bucket_sets, task_sets, seed)
        groups = search.candidate_groups(
            sets.select("set_id", "sketch", "low_bytes"), staging
        )
        links = count_links(
            groups, sets, texts, staging, shingle_words, threshold, block_shingles
        )
        link_counts = links.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in ("linked_sets", "linked_rows"))
        )
        components = link_counts.join(
            connected_components(links, staging), "node", "left"
        ).withColumnRenamed("node", "set_id")
        set_results = sets.select("set_id", "fingerprint", "copies").join(
            components, "set_id", "left"
        )
        return materialize(
            salted_join(
                unique_docs.drop("sketch", "low_bytes"),
                set_results,
                ["fingerprint"],
                "left",
            ).selectExpr(
                "doc_id",
                "coalesce(root, set_id, doc_id) AS class_id",
                "coalesce(linked_rows, 0) + coalesce(copies - 1, 0) AS n_links",
                "coalesce(set_id, doc_id) AS set_id",
                "coalesce(linked_sets, 0) AS n_set_links",
                "shingles AS n_shingles",
                "text_hash",
            )
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``jaccard_classes`` cluster, unchanged."""
    return keep_documents(
        documents, jaccard_classes(documents, **options).filter("doc_id = class_id")
    )


def _compute_sketches(
    shingle_words: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        hashes, offsets = shingle_sets(batch["text"], shingle_words)
        hash_sums = np.column_stack(
            [segment_sums(hashes, offsets), segment_sums(mix64(hashes), offsets)]
        )
        row_offsets = np.arange(len(batch) + 1)
        sketches = min_hashes(hashes, offsets, SKETCH_SIZE, seed).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "fingerprint": binary_column(hash_sums.ravel(), 2 * row_offsets),
                "shingles": np.diff(offsets),
                "sketch": list_column(sketches, SKETCH_SIZE * row_offsets),
                "low_bytes": binary_column(
                    sketches.astype(np.uint8), SKETCH_SIZE * row_offsets
                ),
            }
        )
