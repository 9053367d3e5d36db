import csv
import io
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest

from foresift.plans.movies import raw_movie_records
from foresift.sources import csv_records
from foresift.sources.csv_files import read_csv, write_csv
from foresift.sources.csv_sink import NamedCsvFiles, NamedCsvWriter, write_csv_files
from foresift.sources.storage import get_checkpoint_dir, create_small_dataframe
from foresift.sources.tables import COMPONENTS, SCHEMAS, read_stop_words, read_table
from foresift.sources.workspace import Workspace
from tests.support import collect_sorted_rows

# Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
EDGE_CASE_STRINGS = [
    " padded\t",
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#x",
    "NA",
    "é😀",
    '"',
]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    rows = [
        (row_id, 1, 2, tag, 3)
        for row_id, tag in enumerate([*EDGE_CASE_STRINGS, None, ""])
    ]
    write_csv(
        create_small_dataframe(spark, rows, SCHEMAS["movie_tags"]),
        str(tmp_path / "movie_tags.csv"),
    )
    assert [
        row[3]
        for row in collect_sorted_rows(read_table(spark, str(tmp_path), "movie_tags"))
    ] == [*EDGE_CASE_STRINGS, None, None]


def test_raw_csv_columns_are_mapped_by_source_header_names(spark, tmp_path):
    (tmp_path / "movies.csv").write_bytes(
        b'genres,movieId,title\r\nA|B,7,"Sea, The (1999)"\r\n'
    )
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n1,7,NaN,5\n2,7,4.5,\n"
    )
    (tmp_path / "tags.csv").write_text(
        "userId,movieId,tag,timestamp,extra\n1,7,fine,6,x\n"
    )
    assert collect_sorted_rows(raw_movie_records(spark, str(tmp_path))) == [
        ("movie_tags", 0, 7, 1, None, None, "fine", None, 6),
        ("movies", 0, 7, None, "Sea, The (1999)", "A|B", None, None, None),
        ("ratings", 0, 7, 1, None, None, None, None, 5),
        ("ratings", 1, 7, 2, None, None, None, 4.5, None),
    ]


def test_row_ids_follow_file_order_across_splits(spark, tmp_path):
    header = ",".join(["Time", *map(str.upper, COMPONENTS), "Amount", "Class"])
    table_dir = tmp_path / "card_transactions.csv"
    table_dir.mkdir()
    for name, times in (("a.csv", range(40)), ("b.csv", range(40, 300))):
        (table_dir / name).write_text(
            "\n".join([header, *(f'{time}{",0.5" * 29},"0"' for time in times)])
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        payments_df = read_table(spark, str(tmp_path), "card_transactions")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted_rows(
        payments_df.select("row_id", "elapsed_s", "is_fraud")
    ) == [(n, float(n), 0) for n in range(300)]


def test_single_text_file_is_spread_across_partitions(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        "\n".join(["movieId,title,genres", *(f"{n},A,B" for n in range(100))])
    )
    assert (
        read_table(spark, str(tmp_path), "movies")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 4
    )


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 512)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def make_edge_case_csv(seed, num_records, line_ending):
    """Generate a tags CSV with unescaped quotes, embedded record-like lines and a tag that spans several splits."""
    rng = Random(seed)
    lines = ["", '"userId",movieId,tag,timestamp']
    for i in range(num_records):
        tag = "".join(
            rng.choices(
                [*EDGE_CASE_STRINGS, "\n", "\n\n", "\n1,2,x,3\n", ","],
                k=rng.randrange(4),
            )
        )
        tag = "long\n" * 400 if i == 7 else tag
        field = '5" nail' if i % 9 == 0 else '"' + tag.replace('"', '""') + '"'
        lines += [f"{seed},{i},{field},3", *[""] * (i % 50 == 0)]
    return line_ending.join(lines)


@pytest.mark.usefixtures("tiny_splits")
def test_single_multiline_file_is_parsed_in_parallel(spark, tmp_path):
    path = tmp_path / "tags.csv"
    path.write_bytes(make_edge_case_csv(1, 400, "\n").lstrip().encode())
    quote_states_df = csv_records._scan_quote_states(
        spark.read.text(str(path), lineSep="\n")
    )
    assert quote_states_df.select("start").distinct().count() > 15
    reference_rows = spark.read.csv(
        str(path), header=True, multiLine=True, escape='"'
    ).collect()
    expected = [
        (row_id, 1, int(row.movieId), row.tag, 3)
        for row_id, row in enumerate(reference_rows)
    ]
    assert (
        collect_sorted_rows(read_table(spark, str(tmp_path), "movie_tags")) == expected
        and len(expected) == 400
    )


@pytest.mark.usefixtures("tiny_splits")
def test_multiline_files_match_python_csv_reader_with_sequential_row_ids(
    spark, tmp_path
):
    texts = [
        make_edge_case_csv(1, 150, "\r\n"),
        make_edge_case_csv(2, 0, "\n"),
        "",
        make_edge_case_csv(3, 90, "\n") + "\n",
    ]
    (tmp_path / "tags.csv").mkdir()
    for i, text in enumerate(texts):
        (tmp_path / "tags.csv" / f"{i}.csv").write_bytes(
            text.encode("utf-8" if i else "utf-8-sig")
        )
    records = [
        row
        for text in texts
        for row in [*filter(None, csv.reader(io.StringIO(text, newline="")))][1:]
    ]
    expected = [
        (i, int(user), int(movie), tag or None, 3)
        for i, (user, movie, tag, _) in enumerate(records)
    ]
    assert (
        collect_sorted_rows(read_table(spark, str(tmp_path), "movie_tags")) == expected
    )


def test_unclosed_quote_and_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "one.csv").write_text('a,b,c\n1,2.5,"x\ny"\n3000000000,,z\n')
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
    ]
    (tmp_path / "two.csv").write_text("b,a,c\n1,2,3\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path))
    (tmp_path / "two.csv").write_text('a,b,c\n1,2,"cut\n')
    with pytest.raises(ValueError, match="two.csv ends inside"):
        read_csv(spark, str(tmp_path))


def test_writes_one_file_per_key_with_its_own_header(spark, tmp_path):
    lines = [
        ("../a", 1, "1"),
        ("../a", 0, "x"),
        *(("b", i, f"é,{i}") for i in range(25_000)),
    ]
    df = create_small_dataframe(
        spark, lines, "name string, record_no int, line string"
    ).repartition(3)
    output_dir = tmp_path / "with blank"
    write_csv_files(df, "name", str(output_dir))
    assert {entry.name: entry.read_text() for entry in output_dir.iterdir()} == {
        "name=..%2Fa.csv": "x\n1\n",
        "name=b.csv": "".join(f"é,{i}\n" for i in range(25_000)),
        "_SUCCESS": '{"files": 2, "lines": 25002}',
    }
    with pytest.raises(FileExistsError):
        write_csv_files(df, "name", str(output_dir))


def test_sink_works_as_dataframe_writer_format(spark, tmp_path):
    spark.dataSource.register(NamedCsvFiles)
    lines_df = spark.range(0, 4, 1, 2).selectExpr(
        "string(id DIV 2) AS file", "string(id) AS line"
    )
    lines_df.write.format("named_csv_files").mode("append").save(tmp_path.as_uri())
    contents = [entry.read_text() for entry in sorted(tmp_path.iterdir())]
    assert contents == ["0\n1\n", "2\n3\n", '{"files": 2, "lines": 4}']


def test_failed_task_leaves_no_partial_file_and_can_be_retried(tmp_path):
    writer = NamedCsvWriter(tmp_path.as_uri())
    batch = pa.record_batch({"file": ["a", "b"], "line": ["1", "2"]})

    def yield_then_fail():
        yield batch
        raise InterruptedError

    with pytest.raises(InterruptedError):
        writer.write(yield_then_fail())
    assert [entry.name for entry in tmp_path.glob("*.csv")] == ["a.csv"]
    writer.write(iter([batch, batch[1:]]))
    assert {entry.name: entry.read_text() for entry in tmp_path.glob("*.csv")} == {
        "a.csv": "1\n",
        "b.csv": "2\n2\n",
    }


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a,b,c\n1,2.5,x\n")
    assert read_csv(spark, str(tmp_path / "any.csv")).dtypes == [
        ("a", "int"),
        ("b", "double"),
        ("c", "string"),
    ]


def test_errors_name_the_missing_column_or_table(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("movieId,title\n1,A\n")
    spark.range(1).write.parquet(str(tmp_path / "stop_words.parquet"))
    with pytest.raises(ValueError, match="genres"):
        read_table(spark, str(tmp_path), "movies")
    with pytest.raises(ValueError, match="word"):
        read_table(spark, str(tmp_path), "stop_words")
    with pytest.raises(FileNotFoundError, match="ratings"):
        read_table(spark, str(tmp_path), "ratings")
    with pytest.raises(FileNotFoundError, match="movies_master"):
        Workspace(spark, str(tmp_path)).load("movies_master")


def test_stop_words_default_to_english(spark, tmp_path):
    assert ("the",) in collect_sorted_rows(read_stop_words(spark, str(tmp_path)))


def test_save_replaces_table_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    workspace = Workspace(spark, str(tmp_path))
    workspace.save("table", spark.range(5))
    assert workspace.save("table", spark.range(2)).count() == 2
    assert workspace.load("table").count() == 2
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_save_and_refresh_preserve_preexisting_files(spark, tmp_path):
    Workspace(spark, str(tmp_path)).refresh("table", spark.range(1))
    (tmp_path / "table" / "notes.txt").write_text("mine")
    existing_paths = set(tmp_path.rglob("*"))
    workspace = Workspace(spark, str(tmp_path))
    workspace.save("table", spark.range(2))
    for num_rows in range(3, 7):
        workspace.refresh("table", spark.range(num_rows))
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert {entry.name for entry in (tmp_path / "table").iterdir()} == {
        "1",
        "2",
        "5",
        "6",
        "notes.txt",
    }
    assert workspace.load("table").count() == 6


def test_failed_save_keeps_last_committed_version(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    failing_df = spark.range(1).selectExpr("bigint(raise_error('cut')) AS id")
    workspace.save("table", spark.range(3))
    with pytest.raises(Exception, match="cut"):
        workspace.save("table", failing_df)
    workspace.save("table", workspace.load("table").filter("id > 0"))
    assert collect_sorted_rows(workspace.load("table")) == [(1,), (2,)]


def save_table_pair(workspace, num_rows):
    with workspace.snapshot("model") as snapshot:
        for name in ("left", "right"):
            snapshot.save(name, workspace.spark.range(num_rows))


def count_table_pair_rows(workspace):
    """Return both tables' row counts, first loaded as a snapshot and then loaded individually."""
    snapshot_tables = workspace.load_snapshot("model", "left", "right")
    return [
        table.count()
        for table in (*snapshot_tables, workspace.load("left"), workspace.load("right"))
    ]


def test_snapshot_commits_tables_atomically(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="left"):
        workspace.load_snapshot("model", "left", "right")
    save_table_pair(workspace, 1)
    with pytest.raises(InterruptedError), workspace.snapshot("model") as snapshot:
        snapshot.save("left", spark.range(2))
        assert (
            snapshot.load("left").count() == 2
            and count_table_pair_rows(workspace) == [1] * 4
        )
        raise InterruptedError
    assert count_table_pair_rows(workspace) == [1] * 4
    save_table_pair(workspace, 3)
    assert count_table_pair_rows(workspace) == [3] * 4


def test_partial_manifest_is_ignored_and_earlier_snapshot_can_be_restored(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    for num_rows in (1, 2):
        save_table_pair(workspace, num_rows)
    (tmp_path / "model" / "3").mkdir()
    (tmp_path / "model" / "3" / "manifest.json").write_text('{"left": "le')
    assert count_table_pair_rows(workspace) == [2] * 4
    with pytest.raises(FileNotFoundError):
        workspace.restore("model", 3)
    workspace.restore("model", 1)
    assert count_table_pair_rows(workspace) == [1] * 4


def test_batch_replay_is_idempotent_and_uncommitted_batch_is_ignored(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    schema = spark.range(0).schema
    assert workspace.load_batches("log", schema).isEmpty()
    for batch_id in (0, 1, 1):
        workspace.save_batch("log", batch_id, spark.range(batch_id, batch_id + 1))
    spark.range(2, 3).write.parquet(workspace.path("log/2/1"))
    assert collect_sorted_rows(workspace.load_batches("log", schema)) == [(0,), (1,)]


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
