"""Test reading and writing text files. The malformed lines are synthetic test data."""

import gzip
from itertools import product

import pytest

from tasteweave.operators.lines import mark_headers
from tasteweave.plans import uploads
from tasteweave.sources import exports, folders
from tasteweave.sources.stored import StoredTable
from tasteweave.sources.tables import SCHEMAS
from tasteweave.sources.text import (
    InvalidLinesError,
    read_ratings,
    read_records,
    read_uploads,
)
from tasteweave.streaming import jobs
from tests.support import (
    HEADER,
    PREDICTIONS_SCHEMA,
    assert_rows_equal,
    read_exported_lines,
    make_df,
    write_lines,
)

VALID_LINES = {
    "u1,i1,5": ("u1", "i1", 5.0),
    "u2,i1,4,,": ("u2", "i1", 4.0),
    ",i1,3": ("", "i1", 3.0),
    "u7, i1, 4 ": ("u7", " i1", 4.0),
    '"u8","i1",-.5e1': ('"u8"', '"i1"', -5.0),
    "my_user_id,i1,+2.": ("my_user_id", "i1", 2.0),
}
INVALID_LINES = {
    "": "too_few_fields",
    "u3,i1,": "too_few_fields",
    "u6,i1,2,extra": "too_many_fields",
    '"u,5",i1,2': "too_many_fields",
    **{
        f"u4,i1,{rating}": "bad_rating"
        for rating in ("x", "NaN", "Infinity", "1e999", "4f", "4 4", ".", "٤")
    },
}
SCORES = [("u2", "i1", 7.0), ("u10", " i", 0.25), ("u2", "i1", 1.5), ("", "", -1.0)]
UNEXPORTABLE_ROWS = [
    ("a,b", "i", 1.0),
    ("u", "two\rlines", 1.0),
    (None, "i", 1.0),
    ("u", "i", float("nan")),
]


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def test_parses_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    result = read_ratings(
        spark,
        write_lines(tmp_path / "r.csv", HEADER, *VALID_LINES, HEADER, *INVALID_LINES),
    )
    assert_rows_equal(result.ratings, VALID_LINES.values())
    assert_rows_equal(result.invalid, INVALID_LINES.items())
    assert result.n_invalid == len(INVALID_LINES)


def test_strict_mode_fails_on_a_single_invalid_line(spark, tmp_path):
    assert (
        read_ratings(
            spark, write_lines(tmp_path / "good.csv", HEADER, *VALID_LINES), strict=True
        ).n_invalid
        == 0
    )
    with pytest.raises(InvalidLinesError, match="1 invalid lines, such as 'u3,i1,'"):
        read_ratings(
            spark,
            write_lines(tmp_path / "bad.csv", HEADER, *VALID_LINES, "u3,i1,"),
            strict=True,
        )


def test_legacy_header_drops_first_record_and_lines_containing_header_token(
    spark, tmp_path
):
    path = write_lines(tmp_path / "r.csv", HEADER, *VALID_LINES, "u1,i1,5")
    assert_rows_equal(
        read_ratings(spark, path, legacy_header=True).ratings,
        list(VALID_LINES.values())[1:-1],
    )


def test_directory_header_comes_from_first_non_empty_part_file(small_splits, tmp_path):
    write_lines(tmp_path / "part-0")
    write_lines(tmp_path / "part-1", "a,a,1")
    write_lines(tmp_path / "part-2", *["b,b,2", "a,a,1"] * 200)
    assert_rows_equal(
        read_ratings(small_splits, str(tmp_path)).ratings, [("b", "b", 2.0)] * 200
    )


def test_multi_split_file_uses_first_line_as_header(small_splits, tmp_path):
    path = write_lines(tmp_path / "r.csv", "a,a,1", *["b,b,2"] * 400)
    assert_rows_equal(read_ratings(small_splits, path).ratings, [("b", "b", 2.0)] * 400)


def test_reads_gzip_file_with_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "r.csv.gz"
    path.write_bytes(gzip.compress(f"{HEADER}\r\nu,i,4\r\né,i,2".encode()))
    assert_rows_equal(
        read_ratings(spark, str(path), strict=True).ratings,
        [("u", "i", 4.0), ("é", "i", 2.0)],
    )


@pytest.mark.parametrize("encoding", ["latin-1", "utf-8-sig"])
def test_header_in_another_encoding_is_dropped(spark, tmp_path, encoding):
    path = tmp_path / "r.csv"
    path.write_bytes("client,café,étoiles\nu,i,4\n".encode(encoding))
    assert_rows_equal(
        read_ratings(spark, str(path), strict=True).ratings, [("u", "i", 4.0)]
    )


@pytest.mark.parametrize(
    "first, again", [("\ufeff", "\ufeff"), ("\ufeff", ""), ("", "\ufeff")]
)
def test_all_readers_treat_bom_as_part_of_header(spark, tmp_path, first, again):
    lines = [first + HEADER, "u,i,4", again + HEADER]
    path = write_lines(tmp_path / "in box" / "r.csv", *lines)
    input_dir = str(tmp_path / "in box")
    expected_invalid = [] if first == again else [(again + HEADER,)]
    assert_rows_equal(read_records(spark, path), [("u,i,4",), *expected_invalid])
    assert_rows_equal(
        read_ratings(spark, path).invalid.select("line"), expected_invalid
    )
    assert uploads.load_strict(
        spark, input_dir, str(tmp_path / "table")
    ).first().n_invalid == len(expected_invalid)

    archived_df = make_df(
        spark, [("r.csv", *line) for line in enumerate(lines)], SCHEMAS["upload_lines"]
    )
    assert_rows_equal(
        uploads.split_uploads(mark_headers(archived_df))[1].select("line"),
        expected_invalid,
    )
    jobs.ingest_uploads(spark, input_dir, str(tmp_path / "job")).result()
    assert_rows_equal(
        StoredTable(spark, f"{tmp_path}/job/quarantine").read().select("line"),
        expected_invalid,
    )


def test_detects_boms_without_opening_files_on_driver(
    small_splits, tmp_path, monkeypatch
):
    monkeypatch.delattr(folders, "first_bytes")
    body = [HEADER, *["u,\ufeff\ufeff\ufeffi,4"] * 150, "\ufeff" + HEADER]
    expected = []
    for n_boms, (suffix, encode) in product(
        range(3), [("csv", bytes), ("csv.gz", gzip.compress)]
    ):
        lines, name = ["\ufeff" * n_boms + HEADER, *body], f"é {n_boms}+%.{suffix}"
        (tmp_path / name).write_bytes(encode("\r\n".join(lines).encode()))
        expected += [
            (name, line_number, line, line == lines[0])
            for line_number, line in enumerate(lines, 1)
        ]
    assert_rows_equal(read_uploads(small_splits, str(tmp_path)), expected)


def test_part_file_header_is_dropped_only_when_bom_matches(spark, tmp_path):
    for i, bom in enumerate(["\ufeff", "", "\ufeff"]):
        write_lines(tmp_path / f"part-{i}", bom + HEADER, f"u,i,{i}")
    assert_rows_equal(
        read_records(spark, str(tmp_path)),
        [("u,i,0",), (HEADER,), ("u,i,1",), ("u,i,2",)],
    )


def test_reading_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_ratings(spark, str(tmp_path / "missing.csv"))


def test_lines_are_numbered_per_file_across_splits_and_parts(small_splits, tmp_path):
    input_dir = tmp_path / "in box"
    lines = [f"line {line_number}" for line_number in range(1, 301)]
    write_lines(input_dir / "a b+%.csv", *lines)
    write_lines(input_dir / "sub" / "a b+%.csv", *lines[:2])
    write_lines(input_dir / "file_name=big" / "part-0", *lines[:100])
    write_lines(input_dir / "file_name=big" / "part-1", *lines[100:])
    line_counts = {"a b+%.csv": 300, "sub/a b+%.csv": 2, "big": 300}
    expected = [
        (name, n, f"line {n}", n == 1)
        for name, n_lines in line_counts.items()
        for n in range(1, n_lines + 1)
    ]
    assert_rows_equal(read_uploads(small_splits, str(input_dir)), expected)


def test_text_export_keeps_duplicates_and_rejects_existing_directory(spark, tmp_path):
    scores = make_df(spark, SCORES + UNEXPORTABLE_ROWS, PREDICTIONS_SCHEMA)
    output_dir = tmp_path / "out"
    assert exports.write_predictions_text(scores, str(output_dir)) == len(
        UNEXPORTABLE_ROWS
    )
    with pytest.raises(FileExistsError):
        exports.write_predictions_text(scores.limit(1), str(output_dir))
    assert read_exported_lines(output_dir) == [
        ", , -1.0",
        "u10,  i, 0.25",
        "u2, i1, 1.5",
        "u2, i1, 7.0",
    ]


def test_csv_export_clamps_max_prediction_per_pair_and_overwrites_previous_export(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    exports.write_predictions_csv(
        make_df(spark, [("old", "old", 1.0)], PREDICTIONS_SCHEMA), str(output_dir)
    )
    (output_dir / "_temporary").mkdir()
    assert exports.write_predictions_csv(
        make_df(spark, SCORES + UNEXPORTABLE_ROWS, PREDICTIONS_SCHEMA), str(output_dir)
    ) == len(UNEXPORTABLE_ROWS)
    assert read_exported_lines(output_dir) == [",,0.0", "u10, i,0.25", "u2,i1,5.0"]


@pytest.mark.parametrize("name", ["notes.txt", "part-00000.parquet"])
def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    write_lines(tmp_path / name, "keep me")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            exports.write_predictions_csv(
                make_df(spark, SCORES, PREDICTIONS_SCHEMA), str(target)
            )
    assert (tmp_path / name).read_text() == "keep me\n"


@pytest.mark.parametrize(
    "write, comma",
    [(exports.write_predictions_text, ", "), (exports.write_predictions_csv, ",")],
)
def test_single_file_export_matches_multi_file_export(cramped, tmp_path, write, comma):
    scores = cramped.range(999, 99, -1).selectExpr(
        "string(id) AS user_id", "'i' AS item_id", "1D AS prediction"
    )
    write(scores, str(tmp_path / "many"))
    write(scores, str(tmp_path / "one"), single_file=True)
    assert [
        len(list((tmp_path / name).glob("part-*"))) for name in ("many", "one")
    ] == [3, 1]
    expected = [comma.join([str(user), "i", "1.0"]) for user in range(100, 1000)]
    assert (
        read_exported_lines(tmp_path / "many")
        == read_exported_lines(tmp_path / "one")
        == expected
    )


def test_duplicate_rows_are_spread_across_part_files(cramped, tmp_path):
    exports.write_predictions_text(
        make_df(cramped, [("u", "i", 1.0)] * 900, PREDICTIONS_SCHEMA),
        str(tmp_path / "out"),
    )
    assert all(
        len(part.read_text().splitlines()) < 450
        for part in (tmp_path / "out").glob("part-*")
    )
