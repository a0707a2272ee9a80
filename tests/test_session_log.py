"""Tests for split-based quoted CSV parsing and session log loading. All records, valid or malformed, are synthetic."""

import csv
import gzip
import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from tests.comparing import sorted_rows
from voltfare.cli import main
from voltfare.errors import InputError
from voltfare.plans import session_log
from voltfare.plans.session_log import LOG_HEADERS, load_session_log, read_loaded_log
from voltfare.sources.quoted_csv import read_quoted_csv

COLUMNS = {"a": "a", "b": "b", "c": "c"}
CSV_FRAGMENTS = [
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\\",
    " ",
    "x",
    "é😀",
    "a,b,c",
    '\n1,"2",3\n',
    "#",
]
START = "Sat, 09 Mar 2024 08:00:00 GMT"
END = "2024-03-09T11:30:00+02:00"


def csv_text(records, line_end="\n"):
    def format_field(value):
        is_unquoted = value is None or (value and not set(value) & set(',"\r\n'))
        return value or "" if is_unquoted else '"' + value.replace('"', '""') + '"'

    return "".join(",".join(map(format_field, record)) + line_end for record in records)


def random_records(seed, count, fragments=CSV_FRAGMENTS):
    rng = Random(seed)
    fields = (
        rng.choice([None, *["".join(rng.choices(fragments, k=rng.randrange(5)))] * 5])
        for _ in range(3 * count)
    )
    return list(zip(fields, fields, fields))


def test_parallel_read_of_large_file_matches_sequential_reader(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.files.maxPartitionBytes", "40000")
    expected = [
        *random_records(1, 10_000),
        ("long", 'a "line", or so\n' * 9_000, "cell"),
        *random_records(2, 10_000),
    ]
    (tmp_path / "log.csv").write_text(csv_text([COLUMNS, *expected]))
    records_df = read_quoted_csv(spark, str(tmp_path / "log.csv"), COLUMNS).records
    rows = records_df.withColumn("task", spark_partition_id()).collect()
    assert [row[2:5] for row in sorted(rows, key=lambda row: row.line_no)] == expected
    assert len({row.task for row in rows}) >= 8

    sequential_df = spark.read.csv(
        str(tmp_path / "log.csv"), header=True, multiLine=True, escape='"'
    )
    # Spark's CSV reader does not distinguish empty strings from nulls.
    assert sorted_rows(records_df.fillna(""), *COLUMNS) == sorted_rows(
        sequential_df.fillna("")
    )


def test_reads_files_with_mixed_columns_line_endings_and_compression(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.files.maxPartitionBytes", "3000")
    set_conf("spark.voltfare.maxBroadcastRows", "0")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    crlf_rows, reordered_rows, gzip_rows = (
        random_records(seed, 300, [*CSV_FRAGMENTS, "\r", "\r\n", "\0", " "])
        for seed in range(3)
    )
    (tmp_path / "deeper down").mkdir()
    (tmp_path / "one.csv").write_bytes(
        csv_text([COLUMNS, *crlf_rows], "\r\n").encode("utf-8-sig")
    )
    reordered_csv = csv_text(
        [
            ("c", "x,y", "a", "b", "a"),
            *((c, "extra", a, b, "second a") for a, b, c in reordered_rows),
        ],
        "\n\n",
    )
    (tmp_path / "deeper down" / "one.csv").write_bytes(
        f"\n{reordered_csv}short".encode()
    )
    (tmp_path / "three.csv.gz").write_bytes(
        gzip.compress(csv_text([COLUMNS, *gzip_rows]).encode())
    )
    (tmp_path / "only a header.csv").write_text("a,b,c")
    result = read_quoted_csv(spark, str(tmp_path), COLUMNS)
    assert Counter(sorted_rows(result.records, *COLUMNS)) == Counter(
        [*crlf_rows, *reordered_rows, *gzip_rows, (None, None, "short")]
    )
    assert result.files.count() == 4


def test_quote_inside_unquoted_field_is_literal(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", "3000")
    fields = [
        '5" cable',
        'say ""hi""',
        '"two\nlines"',
        '"\n"',
        '"""\n,"""',
        "plain",
        'end"',
    ]
    rng = Random(1)
    text = "a,b,c\n" + "".join(
        ",".join(rng.choices(fields, k=3)) + "\n" for _ in range(600)
    )
    (tmp_path / "log.csv").write_text(text)
    rows = sorted_rows(
        read_quoted_csv(spark, str(tmp_path), COLUMNS).records, "line_no", *COLUMNS
    )
    assert [list(row[1:]) for row in rows] == list(csv.reader(io.StringIO(text)))[1:]


def test_truncated_quoted_field_corrupts_only_next_record(spark, tmp_path):
    valid_rows = [
        (str(n), "x, y", "two\nlines" if n % 10 == 5 else "z") for n in range(60)
    ]
    chunks = (csv_text(valid_rows[start : start + 20]) for start in (0, 20, 40))
    (tmp_path / "log.csv").write_text("a,b,c\n" + 'cut,"of\n'.join(chunks))
    rows = sorted_rows(read_quoted_csv(spark, str(tmp_path), COLUMNS).records, *COLUMNS)
    assert set(valid_rows) - set(rows) == {valid_rows[20], valid_rows[40]} and len(
        rows
    ) == len(valid_rows)


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [(150, 10_000), (5_000, 7)])
def test_record_boundaries_match_sequential_reader_with_stray_quotes(
    spark, set_conf, tmp_path, split_bytes, batch_rows
):
    set_conf("spark.sql.files.maxPartitionBytes", str(split_bytes))
    set_conf("spark.sql.files.maxPartitionNum", "4")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    expected = []
    for seed in range(3):
        noise = "".join(
            Random(seed).choices(
                ['"', ",", "\n", "x", "y" * 400], [200, 200, 200, 100, 1], k=3_000
            )
        )
        text = "\n" * 200 * seed + f'a,b,c\n{noise}x"x\n'
        (tmp_path / f"{seed}.csv").write_text(text)
        reader = csv.reader(io.StringIO(text))
        first_line = 1
        for record in reader:
            if record and record != list(COLUMNS):
                expected.append((f"{seed}.csv", first_line))
            first_line = reader.line_num + 1
    records_df = read_quoted_csv(spark, str(tmp_path), COLUMNS).records
    assert (
        sorted_rows(records_df.select(substring_index("file", "/", -1), "line_no"))
        == expected
    )


def test_shuffles_only_multiline_records_above_broadcast_limit(
    spark, set_conf, tmp_path
):
    set_conf("spark.voltfare.maxBroadcastRows", "100")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    (tmp_path / "log.csv").write_text(
        csv_text([COLUMNS, *[("1", "two\nlines", "3"), ("1", "2", "3")] * 500])
    )
    records_df = read_quoted_csv(spark, str(tmp_path), COLUMNS).records
    with redirect_stdout(io.StringIO()) as plan:
        records_df.explain()
    assert (
        plan.getvalue().count("Exchange hashpartitioning") == 1
        and "SortMergeJoin" not in plan.getvalue()
    )
    assert dict(records_df.groupBy("b").count().collect()) == {
        "two\nlines": 500,
        "2": 500,
    }


def test_unclosed_quote_error_reports_start_line_across_splits(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.files.maxPartitionBytes", "200")
    (tmp_path / "log.csv").write_text(
        "a,b,c\n" + "1,2,3\n" * 50 + '1,"2\n' + "1,2,3\n" * 150
    )
    with pytest.raises(InputError, match="record at line 52 is never closed"):
        read_quoted_csv(spark, str(tmp_path), COLUMNS)


@pytest.mark.parametrize(
    ("texts", "complaint"),
    [
        (None, "nothing at"),
        ([""], "no text at"),
        (
            [
                csv_text([LOG_HEADERS]),
                "sessionID,stationID,connectionTime,disconnectTime,note\n",
            ],
            "1.csv lacks doneCh",
        ),
        (
            [csv_text([LOG_HEADERS]) + 's1\ns2,"cut\noff'],
            "record at line 3 is never closed",
        ),
    ],
)
def test_unreadable_log_raises_without_writing_output(
    spark, tmp_path, texts, complaint
):
    for index, text in enumerate(texts or []):
        (tmp_path / "log").mkdir(exist_ok=True)
        (tmp_path / "log" / f"{index}.csv").write_text(text)
    with pytest.raises(InputError, match=complaint):
        load_session_log(spark, str(tmp_path / "log"), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_every_record_is_loaded_or_quarantined_with_raw_values(spark, tmp_path):
    valid_row = (" S1", "", START, END, "soon", "7.5", "two\r\nlines")
    records = [
        valid_row,
        valid_row,
        ("s2", "A", "31 Feb", END, None, "7,5", ""),
        ("s3", "A", START, None, None, "1", None),
    ]
    (tmp_path / "log.csv").write_bytes(
        csv_text([LOG_HEADERS, *records, (None,) * 7]).encode()
    )
    loaded_log = load_session_log(
        spark, str(tmp_path / "log.csv"), str(tmp_path / "tables")
    )

    typed_row = (
        " S1",
        "",
        datetime(2024, 3, 9, 8),
        datetime(2024, 3, 9, 9, 30),
        None,
        7.5,
        "two\r\nlines",
    )
    assert sorted_rows(loaded_log.sessions, "line_no", *LOG_HEADERS.values()) == [
        (2, *typed_row),
        (4, *typed_row),
    ]
    assert sorted_rows(loaded_log.quarantine.drop("file")) == [
        (6, "bad_connection", *records[2]),
        (7, "bad_disconnect", *records[3]),
        (8, "bad_connection", *(None,) * 7),
    ]
    assert sorted_rows(loaded_log.manifest.drop("file", "log")) == [(5, 2, 2, 1)]
    assert (
        "bad_connection",
        "s2",
        "A",
        None,
        typed_row[3],
        None,
        0,
        "",
    ) in sorted_rows(loaded_log.records())


def test_reloading_log_replaces_only_its_own_rows(spark, tmp_path, monkeypatch, capsys):
    def write_log(name, *sessions):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(
            csv_text(
                [
                    LOG_HEADERS,
                    *((session_id, "A", START, end) for session_id, end in sessions),
                ]
            )
        )

    def load_log(name):
        main(
            [
                "load-sessions",
                "--sessions",
                str(tmp_path / name),
                "--output",
                str(tmp_path / "tables"),
            ]
        )

    write_log("in march/1.csv", ("m1", END), ("m2", None))
    write_log("in march too.csv", ("a1", END))
    load_log("in march/1.csv")
    load_log("in march too.csv")
    assert "bad_disconnect" in capsys.readouterr().out

    (tmp_path / "in march" / "1.csv").write_text("")
    write_log("in march/2.csv", ("m2", END), ("m3", None))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            session_log,
            "run_together",
            lambda _, jobs: [jobs[0](), Mock(side_effect=InterruptedError)()],
        )
        load_log("in march")
    assert sorted_rows(
        read_loaded_log(spark, str(tmp_path / "tables")).sessions, "session_id"
    ) == [("a1",), ("m1",)]

    load_log("in march")
    loaded_log = read_loaded_log(spark, str(tmp_path / "tables"))
    assert sorted_rows(loaded_log.records(), "session_id", "status") == [
        ("a1", "ok"),
        ("m2", "ok"),
        ("m3", "bad_disconnect"),
    ]
