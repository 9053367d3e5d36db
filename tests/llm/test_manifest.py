from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from foresift.llm import jobs
from foresift.llm.manifest import Manifest, fold_proof, write_manifest
from foresift.llm.manifest.dataset import DOCUMENT_FIELDS
from foresift.sources.storage import create_small_dataframe
from tests.llm.corpora import huge_text, make_edge_case_rows, add_conflicting_columns
from tests.support import collect_sorted_rows, stored

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_merkle_tree(nodes, fan_out):
    """Build a Merkle tree in memory and return its root and each leaf's proof (left and right siblings per level)."""
    proofs = [[] for _ in nodes]
    positions = list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            siblings, offset = sibling_groups[position // fan_out], position % fan_out
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def expected_proofs(rows, fan_out=8):
    """Return the expected (doc_id, leaf, subroot, root, proof) for each row."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row[2] is not None,
            row[2],
            row[0] is not None,
            row[0],
            leaf_of(row),
        ),
    ):
        rows_by_lang[row[2]].append(row)
    subtrees = [
        build_reference_merkle_tree(list(map(leaf_of, lang_rows)), fan_out)
        for lang_rows in rows_by_lang.values()
    ]
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row[0], leaf_of(row), subroot, root, proof + subroot_proof)
        for lang_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_lang.values(), subtrees, subroot_proofs
        )
        for row, proof in zip(lang_rows, proofs)
    ]


def table(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA).repartition(3)
    ).withColumn("group", lit(1))


def make_document_rows(counts_by_lang):
    languages = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (7 * index % 1009, "web", lang, 6, f"Text {index}")
        for index, lang in enumerate(languages)
    ]


def assert_proofs(proofs_df, expected):
    actual = [(*row[:4], list(map(tuple, row.proof))) for row in proofs_df.collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(("fan_out", "stride"), [(8, 3), (8, 1), (2, 3)])
def test_proofs_match_reference_merkle_tree(spark, tmp_path, fan_out, stride):
    rows = make_document_rows(
        {
            "en": 513,
            "de": 65,
            "é": 64,
            "Z": 9,
            "z": 8,
            "": 2,
            None: 1,
            "-": 1,
            "😀": 1,
            "￿": 3,
        }
    )
    manifest = write_manifest(
        table(spark, rows), str(tmp_path / "manifest"), fan_out=fan_out, stride=stride
    )
    assert_proofs(manifest.prove(), expected_proofs(rows, fan_out))


def test_manifest_stores_every_third_level_and_proves_selected_rows_after_reload(
    spark, tmp_path
):
    rows = make_document_rows({"en": 1000, "de": 5})
    manifest_dir = str(tmp_path / "manifest")
    written = write_manifest(table(spark, rows), manifest_dir)
    manifest = Manifest.load(spark, manifest_dir)
    assert [level.count() for level in manifest.levels] == [1005, 3, 2]
    assert (manifest.root, manifest.rows) == (written.root, 1005)
    proofs_df = manifest.prove(
        create_small_dataframe(
            spark, [(0,), (0,), (700,), (5000,), (None,)], "doc_id bigint"
        )
    )
    assert_proofs(
        proofs_df, [row for row in expected_proofs(rows) if row[0] in (0, 700)]
    )
    assert (
        collect_sorted_rows(proofs_df.select(fold_proof(col("leaf"), col("proof"))))
        == [(manifest.root,)] * 2
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_manifest_includes_edge_case_rows_and_detects_tampering(spark, tmp_path):
    rows = [
        (doc_id, None, "en", None, text)
        for doc_id, text in [*make_edge_case_rows(), (3, huge_text())]
    ]
    rows += [
        (None,) * 5,
        (1, "a", None, 1, "one"),
        (1, "a", "de", 1, "other"),
        *[(2, "a", "de", 0, "copy")] * 12,
    ]
    manifest = write_manifest(table(spark, rows), str(tmp_path / "manifest"))
    assert_proofs(manifest.prove(), expected_proofs(rows))

    # Deliberately corrupted versions of the rows above, plus one row that is not in the manifest.
    tampered_rows = [
        (-7, None, "en", None, None),
        (-2, "", "en", None, "one"),
        (3, None, "en", None, huge_text() + " "),
    ]
    tampered_rows += [
        (2, "a", "en", 0, "copy"),
        (2, "a", "de", 1, "copy"),
        (99, "a", "de", 0, "copy"),
    ]
    results = (
        manifest.verify(table(spark, rows + tampered_rows)).drop("proof").collect()
    )
    assert sorted(row.leaf for row in results if row.verified) == sorted(
        map(leaf_of, rows)
    )
    failures = sorted(
        (row.doc_id, row.folded_root is None)
        for row in results
        if row.verified is False
    )
    assert failures == sorted((row[0], row[0] == 99) for row in tampered_rows)


def test_single_leaf_is_root_and_empty_table_has_no_root(spark, tmp_path):
    rows = make_document_rows({"en": 1})
    single_row_manifest = write_manifest(table(spark, rows), str(tmp_path / "lone"))
    assert collect_sorted_rows(single_row_manifest.verify(table(spark, rows))) == [
        (0, *[leaf_of(rows[0])] * 3, [], single_row_manifest.root, True)
    ]
    write_manifest(table(spark, []), str(tmp_path / "empty"))
    empty_manifest = Manifest.load(spark, str(tmp_path / "empty"))
    assert empty_manifest.root is None and empty_manifest.prove().isEmpty()
    assert collect_sorted_rows(empty_manifest.verify(table(spark, rows))) == [
        (0, *[None] * 5, False)
    ]


def test_jobs_write_manifest_and_audit_documents(spark, small, tmp_path):
    rows = [
        tuple(row.values())
        for row in stored(small, "documents").select(DOCUMENT_FIELDS).to_pylist()
    ]
    expected = expected_proofs(rows)
    manifest_dir = str(tmp_path / "manifest")
    manifest_df = jobs.merkle_manifest(spark, small, manifest_dir)
    assert set(collect_sorted_rows(manifest_df.select("subroot", "root"))) == {
        row[2:4] for row in expected
    }
    expected_audit = [
        (*row, digest(*map("".join, proof)), row[3], True) for *row, proof in expected
    ]
    assert collect_sorted_rows(
        jobs.manifest_audit(spark, small, manifest_dir)
    ) == sorted(expected_audit)
