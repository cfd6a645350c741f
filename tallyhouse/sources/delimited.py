"""Parse CSV files with RFC 4180 quoting.

Spark's CSV reader applies one column order to all files, pads or truncates records of the wrong
length, and cannot split a file with multiline fields. This module instead parses files with
built-in string functions, using each file's own header.

Both readers return one row per record with its file's ``header``, plus one file-level row with a
null ``row_no``. Empty lines and a leading byte order mark are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scans import latest, running_sum, scan_groups
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import stage

# Possessive quantifiers keep matching linear and non-recursive, regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD = rf"(?!{_BYTE_ORDER_MARK}|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'
_CLOSED_LINE = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_RECORDS_PER_CHUNK = 1000


def split_records(files_df: DataFrame) -> DataFrame:
    """Split ``(file_path, kind, content)`` into records, numbered by ``row_no`` (header is 1)."""
    content = F.col("content").cast("string")
    header = F.coalesce(
        _split_fields(F.regexp_substr(content, F.lit(_RECORD))), F.array()
    )
    records = F.regexp_extract_all(content, F.lit(_RECORD), 0)
    is_data = F.col("pos") > 0
    # Finding records is cheap but splitting fields is not, so repartition large files in chunks.
    chunk_id = F.floor(F.col("pos") / _RECORDS_PER_CHUNK)
    return (
        files_df.withColumn("header", header)
        .select(
            "file_path",
            "kind",
            "header",
            F.posexplode_outer(records).alias("pos", "text"),
        )
        .repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_path", chunk_id
        )
        .select(
            "file_path",
            "kind",
            "header",
            F.when(is_data, F.col("pos") + 1).alias("row_no"),
            F.when(is_data, _split_fields(F.col("text"))).alias("cells"),
        )
    )


def assemble_records(text_df: DataFrame, kind: str) -> DataFrame:
    """Build records from text split on ``\\n``. ``row_no`` is a record's first line number.

    Spark can split a file of any size across tasks. Only the lines of multiline records are
    regrouped.
    """
    lines_df = _add_line_numbers(text_df)
    tagged_lines_df = lookup_join(
        lines_df, _find_multiline_record_lines(lines_df), ["file_path", "line"], "left"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "text")))
    multiline_df = (
        tagged_lines_df.filter(F.col("row_no").isNotNull())
        .groupBy("file_path", "row_no")
        .agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
    )
    records_df = (
        multiline_df.union(
            tagged_lines_df.filter(F.col("row_no").isNull()).select(
                "file_path", "line", "text"
            )
        )
        .withColumn("text", F.regexp_replace("text", r"\r\z", ""))
        .withColumn("row_no", F.when(F.col("text") != "", F.col("row_no")))
    )
    first_record = F.min(
        F.when(F.col("row_no").isNotNull(), F.struct("row_no", "text"))
    )
    header = F.coalesce(_split_fields(first_record["text"]), F.array()).alias("header")
    headers_df = stage(
        records_df.groupBy("file_path").agg(
            header, first_record["row_no"].alias("top")
        ),
        "headers",
    )
    data_rows_df = lookup_join(records_df, headers_df, "file_path").filter(
        F.col("row_no") > F.col("top")
    )
    return headers_df.unionByName(data_rows_df, allowMissingColumns=True).select(
        "file_path",
        F.lit(kind).alias("kind"),
        "header",
        "row_no",
        _split_fields(F.col("text")).alias("cells"),
    )


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Return ``file_path``, a 1-based ``line`` and ``text``. Staging keeps line order stable."""
    lines_df = stage(
        text_df.select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("read_as"),
            "value",
        ),
        "lines",
    )
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets_df = lines_df.groupBy("file_path", "block").agg(
        (cumulative_count - F.max("read_as")).alias("shift")
    )
    line_no = F.col("read_as") + F.col("shift")
    text = F.col("value")
    text_without_bom = F.regexp_replace(text, _BYTE_ORDER_MARK, "")
    return lookup_join(
        lines_df, stage(offsets_df, "blocks"), ["file_path", "block"]
    ).select(
        "file_path",
        line_no.alias("line"),
        F.when(line_no == 1, text_without_bom).otherwise(text).alias("text"),
    )


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a multiline record, with the record's first line as ``row_no``.

    The quote state tracks whether a line ends inside a quoted field. A line containing quotes
    either sets this state regardless of earlier lines, preserves it, or toggles it. The current
    state is therefore the last one set, adjusted by the number of toggles since.
    """
    text, line_no = F.col("text"), F.col("line")
    opens_quote, stays_open = (
        ~candidate.rlike(_CLOSED_LINE)
        for candidate in (text, F.concat(F.lit('"'), text))
    )
    transitions_df = lines_df.filter(text.contains('"')).select(
        "file_path",
        "line",
        F.when(opens_quote == stays_open, opens_quote.cast("int")).alias("decides"),
        (opens_quote & ~stays_open).cast("int").alias("flips"),
    )
    in_quotes = (F.coalesce("decided", F.lit(0)) + F.col("flipped")) % 2 != 0
    states_df = scan_groups(
        transitions_df,
        ["file_path"],
        ["line"],
        {"flipped": running_sum(F.col("flips"))},
        {"decided": latest(F.col("decides") - F.col("flipped"))},
        {"record": latest(F.when(~in_quotes, line_no)).before()},
    )
    line_ranges_df = (
        states_df.groupBy("file_path", "record")
        .agg(
            F.min(line_no).alias("row_no"),
            F.max(F.when(~in_quotes, line_no)).alias("last"),
        )
        .filter(F.col("row_no") < F.col("last"))
    )
    exploded_lines = F.explode(F.sequence("row_no", "last")).alias("line")
    return stage(
        line_ranges_df.select("file_path", exploded_lines, "row_no"), "broken-records"
    )


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
