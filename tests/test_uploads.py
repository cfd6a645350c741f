"""Tests for reading workbooks and CSV files. The malformed files are synthetic test data."""

import csv
import io
import random
from collections import Counter
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse import FEEDS, ORDERS, InputError
from tallyhouse.operators import scans
from tallyhouse.session import temporary_settings
from tallyhouse.sources import inputs, queries
from tallyhouse.sources.delimited import assemble_records, split_records
from tallyhouse.sources.resends import find_duplicate_files
from tallyhouse.sources.uploads import KNOWN_TEXT_COLUMNS, NULL_MARKERS, ParsedUploads
from tallyhouse.storage.typed_text import read_json
from tests.spreadsheets import read_sample_workbook, build_sheet_xml, workbook
from tests.support import assert_same_rows, collect_rows

HEADER = ["order_id", "order_datetime", "order_amount", "remark"]


def make_order_uploads(spark, files):
    content_type = (
        "BINARY" if isinstance(next(iter(files.values())), bytes) else "STRING"
    )
    rows = [(path, "orders", content) for path, content in files.items()]
    return spark.createDataFrame(
        rows, f"file_path STRING, kind STRING, content {content_type}"
    )


def collect_parsed_rows(parsed_uploads):
    rows_df = parsed_uploads.rows().orderBy("file_path", "row_no")
    return rows_df.select(
        "row_no", "order_id", "event_time", "amount", "remark"
    ).collect()


def verdicts(parsed_uploads):
    return {row.file_path: row[3:] for row in parsed_uploads.verdicts().collect()}


def parse_values_in_python(time, amount):
    values = {
        "event_time": time if isinstance(time, datetime) else None,
        "amount": None,
    }
    with suppress(TypeError, ValueError):
        values["event_time"] = datetime.strptime(time, "%d-%m-%Y %H:%M")
    with suppress(TypeError, ArithmeticError):
        if abs(Decimal(amount)) < 10**14:
            values["amount"] = Decimal(amount).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )
    return values


def parse_csv_in_python(content):
    return [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), ""))
        if row
    ]


def test_reads_all_cell_types(spark):
    shared_strings = (
        "<si><t> 007 </t></si><si><t>N/A</t></si>"
        "<si><r><t>rich </t></r><r><t>text_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = build_sheet_xml([[*HEADER, "order_id", "unknown"]]) + (
        '<row r="2"><c><v>2.005E+10</v></c><c s="1"><v>45810.375196759259</v></c>'
        '<c s="3"><f>8.1*1</f><v>8.0999999999999996</v></c><c t="s"><v>2</v></c>'
        "<c><v>1</v></c></row>"
        '<row r="5"><c r="A5" t="s"><v>0</v></c><c r="B5" s="3"><v>45810.5</v></c>'
        '<c r="D5" t="str"><f>A1</f><v>from a formula</v></c></row>'
        '<row><c><v>7.0</v></c><c t="d"><v>2025-06-02T10:00:00Z</v></c><c t="e"><v>#DIV/0!</v></c>'
        '<c t="b"><v>1</v></c></row>'
        '<row r="7"><c t="s"><v>1</v></c><c s="2"/><c t="e"><v>#REF!</v></c></row>'
    )
    rows_xml += build_sheet_xml(
        [["x", "2-6-2025 9:05", "1e2"], ["y", "2025-06-02 09:05:00"]], first=8
    )
    rows_xml += build_sheet_xml([[None] * 5 + ["only an unknown column"]], first=10)
    assert collect_parsed_rows(
        ParsedUploads.of_workbooks(
            make_order_uploads(spark, {"a": workbook(rows_xml, shared_strings)})
        )
    ) == [
        (
            2,
            "20050000000",
            datetime(2025, 6, 2, 9, 0, 17),
            Decimal("8.1"),
            "rich text\r",
        ),
        (5, " 007 ", None, None, "from a formula"),
        (6, "7", datetime(2025, 6, 2, 10), None, "TRUE"),
        (8, "x", datetime(2025, 6, 2, 9, 5), 100, None),
        (9, "y", None, None, None),
        (10, None, None, None, None),
    ]


def test_date_cells_use_workbook_date_system(spark):
    serials = (59, 61, 1e300)
    date_rows = (
        f'<row><c><v>1</v></c><c s="2"><v>{serial}</v></c></row>' for serial in serials
    )
    rows_xml = build_sheet_xml([HEADER]) + "".join(date_rows)
    files = {"1900": workbook(rows_xml), "1904": workbook(rows_xml, from_1904=True)}
    assert [
        row[2]
        for row in collect_parsed_rows(
            ParsedUploads.of_workbooks(make_order_uploads(spark, files))
        )
    ] == [
        *(datetime(1900, 2, 28), datetime(1900, 3, 1), None),
        *(datetime(1904, 2, 29), datetime(1904, 3, 2), None),
    ]


def test_invalid_workbook_does_not_affect_other_files(spark):
    valid_xml = build_sheet_xml([HEADER, ["1"], ["2"]])
    files = {
        "good": workbook(valid_xml),
        "header only": workbook(build_sheet_xml([HEADER])),
        "no rows": workbook(""),
        "misspelled": workbook(
            build_sheet_xml([["Order_Id", None, *HEADER[1:]], ["1"]])
        ),
        "empty": b"",
        "message": b"Not ready yet",
        "cut short": workbook(valid_xml)[:-30],
        "broken near the end": workbook(valid_xml + "<row><c>"),
    }
    assert verdicts(ParsedUploads.of_workbooks(make_order_uploads(spark, files))) == {
        "good": ("accepted", None, 2, 0),
        "header only": ("accepted", None, 0, 0),
        "no rows": (
            "missing_columns",
            "order_amount,order_datetime,order_id",
            None,
            None,
        ),
        "misspelled": ("missing_columns", "order_id", None, None),
        **dict.fromkeys(list(files)[4:], ("unreadable", None, None, None)),
    }


def test_invalid_csv_file_or_record_does_not_affect_others(spark):
    header = ",".join(HEADER)
    files = {
        "good": f'\ufeff\r\n{header}\r\n1,,,"a\r\n\r\nb"\r\n\r\n2,,\r\n3,,,,\r\n \r\n,"NULL",,',
        "header only": header,
        "semicolons": header.replace(",", ";") + "\n1;;;\n",
        "empty": "",
    }
    parsed_uploads = ParsedUploads.of_csv_files(make_order_uploads(spark, files))
    all_columns_missing = (
        "missing_columns",
        "order_amount,order_datetime,order_id",
        None,
        None,
    )
    assert verdicts(parsed_uploads) == {
        "good": ("accepted", None, 2, 3),
        "header only": ("accepted", None, 0, 0),
        "semicolons": all_columns_missing,
        "empty": all_columns_missing,
    }
    assert collect_parsed_rows(parsed_uploads) == [
        (2, "1", None, None, "a\r\n\r\nb"),
        (6, None, None, None, None),
    ]
    malformed_records = parsed_uploads.malformed_records().orderBy("row_no").collect()
    assert [row.cells for row in malformed_records] == [
        ["2", "", ""],
        ["3", "", "", "", ""],
        [" "],
    ]


def test_csv_text_round_trips_across_quoting_styles(spark):
    rng = random.Random(11)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "é",
        "🧾",
        "\u2028",
        "\ufeff",
    ]
    files, expected = {}, {}
    for file_index in range(40):
        rows = [
            ["".join(rng.choices(tokens, k=size % 5)) for _ in "abc"]
            for size in range(9)
        ]
        rows.append(["long", '",' * 50_000, "x" * 100_000])
        buffer = io.StringIO()
        quoting, line_end = rng.choice(
            [(csv.QUOTE_ALL, "\n"), (csv.QUOTE_MINIMAL, "\r\n")]
        )
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
            [list("abc"), *rows]
        )
        files[str(file_index)] = rng.choice(["", "\ufeff"]) + buffer.getvalue()
        expected |= {
            (str(file_index), row_no): row for row_no, row in enumerate(rows, 2)
        }
    records = (
        split_records(make_order_uploads(spark, files))
        .dropna(subset="row_no")
        .collect()
    )
    assert {(row.file_path, row.row_no): row.cells for row in records} == expected
    assert all(row.header == list("abc") for row in records)


def test_sample_csv_files_match_stdlib_parser(spark, medium_shop, tmp_path):
    feeds = {feed.kind: feed for feed in FEEDS}
    text_columns = (
        "file_path",
        "order_id",
        "customer_id",
        "payment_status",
        "gateway",
        "remark",
    )
    expected = []
    rejected_paths = set()
    malformed_counts = Counter()
    for upload in pq.read_table(f"{medium_shop}/csv_uploads.parquet").to_pylist():
        path, (header, *records) = upload["file_path"], parse_csv_in_python(
            upload["content"]
        ) or [[]]
        feed = feeds[upload["kind"]]
        if not set(feed.required) <= set(header):
            rejected_paths.add(path)
            continue
        for record in records:
            if len(record) == len(header):
                values = (None if text in NULL_MARKERS else text for text in record)
                cells = dict(zip(header, values), file_path=path)
                parsed_values = parse_values_in_python(
                    cells[feed.time_column], cells[feed.amount_column]
                )
                expected.append(
                    {name: cells.get(name) for name in text_columns} | parsed_values
                )
            else:
                malformed_counts[path] += 1

    actual_df = queries.scan_csv_files(spark, medium_shop, str(tmp_path))
    assert_same_rows(collect_rows(actual_df.drop("kind", "record_id")), expected)
    rejected_files = read_json(spark, f"{tmp_path}/rejected_files.json").collect()
    assert (
        rejected_paths
        and {row.file_path for row in rejected_files if row.reason} == rejected_paths
    )
    malformed_records = read_json(spark, f"{tmp_path}/malformed_records.json").collect()
    assert (
        malformed_counts
        and Counter(row.file_path for row in malformed_records) == malformed_counts
    )


def test_sample_workbooks_match_reference_reader(spark, medium_shop):
    feeds = {feed.kind: feed for feed in FEEDS}
    expected = []
    for upload in pq.read_table(f"{medium_shop}/workbook_uploads.parquet").to_pylist():
        feed = feeds[upload["kind"]]
        header, rows = read_sample_workbook(upload["content"])
        for row_no, cells in rows.items():
            row = {
                header[col]: cell
                for col, cell in cells.items()
                if cell not in NULL_MARKERS
            }
            if row and set(feed.required) <= set(header.values()):
                expected.append(
                    {name: row.get(name) for name in ("order_id", *KNOWN_TEXT_COLUMNS)}
                    | {
                        "file_path": upload["file_path"],
                        "row_no": row_no,
                        "kind": feed.kind,
                    }
                    | {"record_id": row.get("payment_id", row.get("refund_id"))}
                    | parse_values_in_python(
                        row.get(feed.time_column), row.get(feed.amount_column)
                    )
                )
    assert_same_rows(collect_rows(queries.scan_workbooks(spark, medium_shop)), expected)


def test_validation_row_counts_match_scans(spark, medium_shop):
    files = (
        queries.validate_uploads(spark, medium_shop)
        .filter(F.col("data_rows") > 0)
        .collect()
    )
    scan_dfs = (
        queries.scan_workbooks(spark, medium_shop),
        queries.scan_csv_files(spark, medium_shop),
    )
    row_counts = Counter(row.file_path for df in scan_dfs for row in df.collect())
    assert row_counts == {row.file_path: row.data_rows for row in files}


def test_duplicate_file_references_first_upload_with_same_rows(spark, as_on_a_cluster):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 2, 1)
    header = "order_id,order_datetime,order_amount\n"
    uploads_df = spark.createDataFrame(
        [
            ("original", early, header + "1,,5\n2,,6"),
            ("same minute", early, header + "1,,5\n2,,6"),
            (
                "saved again",
                late,
                'order_amount,order_id,order_datetime\r\n6.0,"2",\r\n5,1,N/A',
            ),
            ("other amount", late, header + "1,,5\n2,,7"),
            ("a row thrice", late, header + "1,,5\n2,,6\n2,,6\n2,,6"),
            ("no rows", early, header),
            ("no rows again", late, header),
        ],
        "file_path STRING, uploaded_at TIMESTAMP_NTZ, content STRING",
    ).withColumn("kind", F.lit("orders"))
    assert sorted(
        find_duplicate_files(
            uploads_df, ParsedUploads.of_csv_files(uploads_df)
        ).collect()
    ) == [
        ("same minute", "orders", 2, early, "original", early),
        ("saved again", "orders", 2, late, "original", early),
    ]


def test_files_on_disk_keep_extra_columns(spark, tmp_path):
    shipped_row_xml = '<row><c><v>2</v></c><c r="E2" s="1"><v>45810</v></c></row>'
    vat_sheet_xml = build_sheet_xml([[*HEADER[:3], "v.a.t."], ["1", "", "", "20"]])
    (tmp_path / "a.xlsx").write_bytes(workbook(vat_sheet_xml))
    (tmp_path / "b.xlsx").write_bytes(
        workbook(build_sheet_xml([[*HEADER, "shipped"]]) + shipped_row_xml)
    )
    raw_df = inputs.read_feed(spark, ORDERS, f"{tmp_path}/*.xlsx").rows
    assert raw_df.columns == [*HEADER, "v.a.t.", "shipped"]
    assert sorted(
        (row.order_id, row["v.a.t."], row.shipped) for row in raw_df.collect()
    ) == [
        ("1", "20", None),
        ("2", None, "2025-06-02 00:00:00"),
    ]


@pytest.mark.parametrize("split_size", ["40", "128m"])
def test_csv_parsing_is_independent_of_split_size(spark, tmp_path, split_size):
    header = "\ufeff" + ",".join(HEADER)
    lines = [
        header,
        '007,,N/A," say ""hi"",\n\nC:\\"',
        "",
        "too,short",
        '8,2-6-2025 9:05,1, 5" x ',
    ]
    (tmp_path / "large one.csv").write_text(
        "\r\n".join(lines), encoding="utf-8", newline=""
    )
    (tmp_path / "reordered.csv").write_text(
        "\norder_amount,order_datetime,order_id\n5,,9"
    )
    (tmp_path / "lacking.csv").write_text("order_id,order_amount\n" + "1,2\n" * 30)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        feed_input = inputs.read_feed(spark, ORDERS, str(tmp_path), "csv")
    assert sorted(feed_input.rows.collect()) == [
        ("007", None, None, ' say "hi",\n\nC:\\'),
        ("8", datetime(2025, 6, 2, 9, 5), "1", ' 5" x '),
        ("9", None, "5", None),
    ]
    ((rejected_path, _, reason),) = feed_input.intake.rejected_files().collect()
    assert (
        rejected_path.endswith("lacking.csv")
        and reason == "missing_columns: order_datetime"
    )
    (malformed_record,) = feed_input.intake.malformed_records().collect()
    assert malformed_record.file_path.endswith("one.csv")
    assert (malformed_record.row_no, malformed_record.cells) == (6, ["too", "short"])


def test_reads_multiline_csv_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scans, "LARGE_GROUP_ROWS", 200)
    rng = random.Random(1)
    tokens = ["a", ",", '"', '""', "\n", "\r\n", "é"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "abc"]
        for _ in range(600)
    ]
    with (tmp_path / "export.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([["a", "b\nb", "c"], *records])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = spark.read.text(str(tmp_path), lineSep="\n")
        assert lines_df.rdd.getNumPartitions() > 10
        actual = (
            assemble_records(lines_df, "orders")
            .dropna(subset="row_no")
            .orderBy("row_no")
            .collect()
        )
    assert [row.cells for row in actual] == records
    assert actual[0].header == ["a", "b\nb", "c"]


def test_reports_files_skipped_by_spark(spark, tmp_path):
    content = "order_id,order_datetime,order_amount\n1,,5\n"
    (tmp_path / "july").mkdir()
    files = {
        "a.csv": content,
        "july/b.csv": content,
        "_june.csv": content,
        "empty.csv": "",
        "_SUCCESS": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    feed_input = inputs.read_feed(spark, ORDERS, f"{tmp_path}/*", "csv")
    rejected_files = feed_input.intake.rejected_files().collect()
    assert feed_input.rows.count() == 2
    assert {row.file_path.rpartition("/")[2]: row.reason for row in rejected_files} == {
        "_june.csv": "hidden_name",
        "empty.csv": "empty",
    }


def test_ignores_many_unknown_columns(spark):
    def build_csv(file_index):
        unknown_columns = [
            f"extra_{file_index}_{column_index}" for column_index in range(100)
        ]
        return (
            ",".join([*HEADER[:3], *unknown_columns]) + f"\n{file_index},,5" + "," * 100
        )

    parsed_uploads = ParsedUploads.of_csv_files(
        make_order_uploads(
            spark, {str(file_index): build_csv(file_index) for file_index in range(170)}
        )
    )
    assert parsed_uploads.raw_feed(ORDERS).count() == 170


def test_unparseable_cell_does_not_affect_other_cells(spark):
    row_xml = '<row><c><v>1</v></c><c t="d"><v>10:30:00</v></c><c><v>five</v></c><c><v>7</v></c></row>'
    parsed_uploads = ParsedUploads.of_workbooks(
        make_order_uploads(
            spark, {"odd": workbook(build_sheet_xml([HEADER]) + row_xml)}
        )
    )
    rows = (
        parsed_uploads.rows()
        .select("order_id", "event_time", "amount", "remark")
        .collect()
    )
    assert rows == [("1", None, None, "7")]


def test_input_without_usable_files_raises_error_with_path(spark, tmp_path):
    (tmp_path / "export.xlsx").write_text("Not ready yet")
    with pytest.raises(InputError, match="export.xlsx is rejected as unreadable"):
        inputs.read_feed(spark, ORDERS, f"{tmp_path}/export.xlsx")
    with pytest.raises(InputError, match="Cannot open the orders input.*absent.csv"):
        inputs.read_feed(spark, ORDERS, f"{tmp_path}/absent.csv")
    with pytest.raises(InputError, match="Cannot tell the format"):
        inputs.read_feed(spark, ORDERS, str(tmp_path))
