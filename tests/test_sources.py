"""Tests for raw file ingestion and CSV export. All records, including malformed ones, are synthetic."""

import csv
import io
import json
import random

import pytest

from tests.helpers import make_df, settings, collect_sorted_tuples
from wryscope.plans import corpora, ingest
from wryscope.sources import delimited
from wryscope.sources.delimited import parse_comment_files, read_comment_files
from wryscope.sources.files import MissingInputError
from wryscope.sources.json_lines import (
    parse_headline_lines,
    read_headline_json,
    read_headline_lines,
)
from wryscope.sources.tables import read_table

VALID_LINES = {
    "{}": (None, None, None),
    ' \t{"headline": "", "is_sarcastic": null} \r': ("", None, None),
    '{"article_link": "x", "is_sarcastic": -2147483648}': (None, -(2**31), "x"),
    '{"headline": " \\u00e9\\n\\ud83d\\ude42"}': (" é\n🙂", None, None),
    '{"Headline": "upper", "fetch": {"headline": "nested", "is_sarcastic": "no"}}': (
        None,
        None,
        None,
    ),
    '{"headline": "h", "error": "own field", "values": 1}': ("h", None, None),
}

NON_INTEGERS = [
    '"1"',
    '""',
    "1.0",
    "1e0",
    "true",
    "[1]",
    "{}",
    "2147483648",
    "01",
    "NaN",
]

MALFORMED_LINES = [
    *(f'{{"headline": "h", "is_sarcastic": {label}}}' for label in NON_INTEGERS),
    '{"headline": "cut',
    '{"headline": "h"',
    '{"headline": "h",}',
    "{'headline': 'h'}",
    '{"headline": "h"} trailing',
    '{"headline": "h"}{"headline": "i"}',
    '{"headline": "h"}, {"headline": "i"}',
    '{"headline": "h"}]}',
    '[{"headline": "h"}]',
    '{"headline": "raw\ttab"}',
    "null",
    "7",
    '"text"',
    "\xa0",
]


def make_edge_case_fields(count):
    rng = random.Random(3)
    fragments = [
        *' \t,"\\#é🙂a',
        '""',
        '\\"',
        "\n",
        "\r\n",
        "\r",
        "NA",
        "null",
        "\x00",
        "\x85",
        "\ufeff",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(count)]


def to_csv_text(records, line_ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(
        [("class", "id", "text"), *records]
    )
    return buffer.getvalue()


def test_accepts_only_single_json_objects_with_integer_labels(spark):
    lines = [None, "", " \t\r\n", *VALID_LINES, *MALFORMED_LINES]
    parsed_df = parse_headline_lines(
        make_df(
            spark, [(n, "f", line) for n, line in enumerate(lines)], "headline_lines"
        )
    )
    results_by_line = {line: result for _, _, line, *result in parsed_df.collect()}
    assert results_by_line == {
        **{line: ["ok", *fields] for line, fields in VALID_LINES.items()},
        **{line: ["malformed", None, None, None] for line in MALFORMED_LINES},
    }


def test_headline_ingestion_quarantines_malformed_lines(spark, tmp_path, workspace):
    (tmp_path / "b.json").write_text('oops\n{"headline": "third"}')
    (tmp_path / "a.json").write_bytes(
        b'{"headline": "first", "is_sarcastic": 1}\r\n\n{"headline": "second"}\n'
    )
    ingest.ingest_headline_lines(
        read_headline_lines(spark, f"{tmp_path}/*.json"), workspace
    )
    ingested_df = workspace.table(ingest.RAW_HEADLINES).read()
    assert collect_sorted_tuples(ingested_df) == [
        (1, "first", 1, None),
        (3, "second", None, None),
        (5, "third", None, None),
    ]
    assert collect_sorted_tuples(workspace.table(ingest.QUARANTINED_LINES).read()) == [
        (4, "b.json", "oops")
    ]


@pytest.mark.parametrize("split_size", ["1k", "128m"])
def test_row_ids_follow_file_order_regardless_of_split_size(
    spark, tmp_path, split_size
):
    for name, row_ids in (("a.json", range(1, 60)), ("b.json", range(60, 400))):
        (tmp_path / name).write_text(
            "".join(json.dumps({"headline": str(row_id)}) + "\n" for row_id in row_ids)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        headlines_df = read_headline_json(spark, str(tmp_path))
    assert collect_sorted_tuples(headlines_df, "row_id", "headline") == [
        (row_id, str(row_id)) for row_id in range(1, 400)
    ]


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_csv_records_round_trip(spark, line_ending):
    fields = make_edge_case_fields(900)
    records = [
        *zip(fields[::3], fields[1::3], fields[2::3], strict=True),
        ("sarc", "1", 'long "quoted", ' * 20_000),
    ]
    parsed_df = parse_comment_files(
        make_df(spark, [(1, "f", to_csv_text(records, line_ending))], "comment_files")
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(parsed_df, "record_no", "class", "id", "text")
    ] == records


def test_comment_ingestion_quarantines_malformed_records(spark, tmp_path, workspace):
    (tmp_path / "a.csv").write_bytes(
        b'class,id,text\r\nsarc,1,"two\r\nlines"\r\nsarc,2,too,many\r\nnotsarc,3'
    )
    (tmp_path / "b.csv").write_text("tone,body\nsarc,x\n")
    (tmp_path / "c.csv").write_text("class,id,text\nnotsarc,,NA\n")
    ingested_df = ingest.ingest_comment_files(
        read_comment_files(spark, f"{tmp_path}/*.csv"), workspace
    )
    assert [row[2:] for row in collect_sorted_tuples(ingested_df)] == [
        ("sarc", "1", "two\r\nlines"),
        ("notsarc", "3", None),
        ("notsarc", None, "NA"),
    ]
    assert collect_sorted_tuples(
        workspace.table(ingest.QUARANTINED_COMMENTS).read(),
        "file_name",
        "status",
        "raw_text",
    ) == [
        ("a.csv", "too_many_fields", "sarc,2,too,many"),
        ("b.csv", "bad_header", "tone,body\nsarc,x\n"),
    ]


def test_handles_mixed_line_endings_across_files_and_records(
    spark, tmp_path, workspace
):
    files = {
        "a.csv": b"class,id,text\r\nsarc,1,one\nnotsarc,2,two\n",
        "b.csv": b'\r\n\nclass,id,text\nsarc,3,a 5" nail\r\nsarc,4,"kept\r"\r\n',
        "c.csv": b"class,id,text\r\nsarc,5,one two three, and the rest\r\nsarc,6,six\r\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    ingested_df = ingest.ingest_comment_files(
        read_comment_files(spark, f"{tmp_path}/*.csv", lines_per_part=1), workspace
    )
    assert [row[-1] for row in collect_sorted_tuples(ingested_df)] == [
        "one",
        "two",
        'a 5" nail',
        "kept\r",
        "six",
    ]
    quarantined_df = workspace.table(ingest.QUARANTINED_COMMENTS).read()
    assert collect_sorted_tuples(quarantined_df, "file_name", "raw_text") == [
        ("c.csv", "sarc,5,one two three, and the rest")
    ]


def test_large_csv_is_split_at_record_boundaries(
    spark, tmp_path, workspace, monkeypatch
):
    monkeypatch.setattr(delimited, "_LINES_PER_BUCKET", 37)
    fields = make_edge_case_fields(3_000)
    records = [
        ("sarc", "0", 'many ""lines""\n' * 300),
        *zip(fields[::3], fields[1::3], fields[2::3], strict=True),
    ]
    (tmp_path / "a.csv").write_bytes(to_csv_text(records, "\r\n").encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        parts_df = read_comment_files(spark, f"{tmp_path}/a.csv", lines_per_part=20)
    assert parts_df.count() > 50
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            ingest.ingest_comment_files(parts_df, workspace)
        )
    ] == records


def test_csv_export_is_lossless_and_replaces_previous_export(spark, workspace):
    rows = [
        (row_id, text, row_id / 7, row_id % 2 or None)
        for row_id, text in enumerate(make_edge_case_fields(2_000))
    ]
    corpus_df = make_df(
        spark,
        rows,
        "row_id bigint, headline string, avg_word_length double, is_sarcastic int",
    )
    corpora.export_csv(corpus_df.limit(5), workspace)
    assert collect_sorted_tuples(corpora.export_csv(corpus_df, workspace)) == rows
    assert (
        collect_sorted_tuples(
            workspace.csv(corpora.COMBINED_CORPUS).read(corpus_df.schema)
        )
        == rows
    )


@pytest.mark.parametrize(
    "read", [read_headline_lines, read_headline_json, read_comment_files]
)
def test_missing_files_error_includes_path(spark, tmp_path, read):
    with pytest.raises(
        MissingInputError, match="raw (headline|comment) files at .*absent"
    ):
        read(spark, f"{tmp_path}/absent")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="the table news_headlines"):
        read_table(spark, str(tmp_path), "news_headlines")
