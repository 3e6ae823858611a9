"""Landed flight CSV files: parsing by header name, auditing and file checks.

Landed files arrive as rows ``(file_name, line_no, line)``, line 1 being the
file's header.  Parsing binds fields to the flight columns by header name,
per file, so files with reordered, padded or missing columns parse alike.

At scale the header table has one row per file.  It is materialised once,
and broadcast when its row count is within the bound; the planner's size
estimate alone is not trusted here, because the header projection looks
wider to it than the data lines and it would broadcast the wrong side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.functions import null_token_to_null, trim_field, parse_double, parse_whole_int
from airlake.operators.joins import is_bounded
from airlake.session import materialize
from airlake.sources.tables import spread
from airlake.schemas import FLIGHT_FIELDS, FLIGHT_KEY_COLUMNS

HEADER_LINE = 1


def header_positions(lines: DataFrame) -> DataFrame:
    """One row per file: the 1-based field position of every flight column (0 if absent)."""
    headers = lines.where(F.col("line_no") == HEADER_LINE).select(
        "file_name",
        F.transform(F.split("line", ",", -1), lambda n: F.lower(trim_field(n))).alias("_names"))
    return headers.select(
        "file_name",
        *[F.array_position("_names", name).cast("int").alias(f"_pos_{name}")
          for name, _ in FLIGHT_FIELDS])


def _field(fields: Column, name: str) -> Column:
    pos = F.col(f"_pos_{name}")
    return F.when(pos > 0, F.get(fields, pos - 1))


def _typed(field: Column, dtype: T.DataType) -> Column:
    """Type an already trimmed, token-cleaned field."""
    if isinstance(dtype, T.IntegerType):
        return parse_whole_int(field, trimmed=True)
    if isinstance(dtype, T.DoubleType):
        return parse_double(field, trimmed=True)
    return field


def headers_for_join(positions: DataFrame) -> DataFrame:
    """The per-file header table, materialised once and broadcast when its size allows.

    It has one row per landed file.  It is written once (so the lines are
    scanned for headers once), counted from the written copy, and broadcast
    when within the bound; otherwise the join shuffles on ``file_name`` and
    adaptive execution splits a file holding a large share of the lines.
    """
    positions = materialize(positions, "file-headers")
    return F.broadcast(positions) if is_bounded(positions) else positions


def _with_headers(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines joined to their file's header positions."""
    positions = headers_for_join(header_positions(lines)) if headers is None else headers
    data = spread(lines.where(F.col("line_no") > HEADER_LINE))
    return data.join(positions, on="file_name", how="inner")


def parse_flight_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Typed flight rows, one per data line: file_name, line_no and the 31 columns.

    Fields are trimmed; missing-value tokens and unparseable numbers become
    NULL; integers accept only whole values (3.0 is 3, 1.5 is NULL); text
    keeps its case and scheduled times stay text.  ``headers`` may pass a
    prepared header table (:func:`header_positions`) shared by several calls.
    """
    joined = _with_headers(lines, headers).withColumn("_fields", F.split("line", ",", -1))
    # Two projections: clean text first, then types, so each stays small enough
    # for whole-stage code generation.
    cleaned = joined.select("file_name", "line_no", *[
        null_token_to_null(_field(F.col("_fields"), name)).alias(name)
        for name, _ in FLIGHT_FIELDS])
    return cleaned.select("file_name", "line_no", *[
        _typed(F.col(name), dtype).alias(name) for name, dtype in FLIGHT_FIELDS])


def landing_manifest(lines: DataFrame) -> DataFrame:
    """One row per landed file: lines, data lines, UTF-8 bytes (newlines included), has_data."""
    per = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + F.lit(1)).cast("bigint").alias("bytes"))
    return per.select("file_name", "lines", (F.col("lines") - 1).alias("data_lines"), "bytes",
                      (F.col("lines") > 1).alias("has_data"))


def landing_layouts(lines: DataFrame) -> DataFrame:
    """One row per column layout of the landed files, with what it lacks, adds and repeats.

    A layout is a header's names in order, trimmed and in lower case.  ``data_lines`` counts the lines
    after the headers, ``first_file`` is the first of its files by name.  Files without a header line
    are left out.
    """
    names = F.transform(F.split("line", ",", -1), lambda n: F.lower(trim_field(n)))
    files = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == HEADER_LINE, names)).alias("names"),
        F.count_if(F.col("line_no") > HEADER_LINE).alias("data_lines"))
    layouts = files.where("names IS NOT NULL").groupBy("names").agg(
        F.count("*").alias("files"), F.sum("data_lines").alias("data_lines"),
        F.min("file_name").alias("first_file"))
    wanted = F.array(*[F.lit(name) for name, _ in FLIGHT_FIELDS])
    repeated = F.filter(F.array_distinct("names"),
                        lambda n: F.size(F.filter("names", lambda other: other == n)) > 1)
    return layouts.select(
        F.array_join("names", ",").alias("layout"), "files", "data_lines",
        F.array_join(F.array_except(wanted, "names"), ",").alias("missing_columns"),
        F.array_join(F.array_except("names", wanted), ",").alias("unknown_columns"),
        F.array_join(repeated, ",").alias("repeated_columns"), "first_file")


def file_checks(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Per landed file: status 'loaded' or 'rejected', data lines, and the first failing reason.

    Reasons, in order: 'no_data' (nothing after the header); 'missing_column'
    (the header lacks a key column); 'null_key' (a key field is empty or a
    missing-value token); 'not_numeric' (a year, month or day field is not a
    number).  One grouped aggregate per file, combined map-side.  ``headers``
    may pass a written header table (:func:`header_positions`) shared with the
    parse of the same lines.
    """
    positions = header_positions(lines) if headers is None else headers
    has_keys = None
    for name in FLIGHT_KEY_COLUMNS:
        present = F.col(f"_pos_{name}") > 0
        has_keys = present if has_keys is None else has_keys & present
    key_positions = positions.select(
        "file_name", has_keys.alias("_has_keys"), *[f"_pos_{n}" for n in FLIGHT_KEY_COLUMNS])
    if headers is None:
        key_positions = headers_for_join(key_positions)
    elif is_bounded(key_positions):
        key_positions = F.broadcast(key_positions)
    data = spread(lines.where(F.col("line_no") > HEADER_LINE)).join(key_positions, "file_name",
                                                                      "inner")
    fields = F.split("line", ",", -1)
    null_key = None
    for name in FLIGHT_KEY_COLUMNS:
        missing = null_token_to_null(_field(fields, name)).isNull()
        null_key = missing if null_key is None else null_key | missing
    not_numeric = None
    for name in ("year", "month", "day"):
        value = null_token_to_null(_field(fields, name))
        bad = value.isNotNull() & parse_double(value).isNull()
        not_numeric = bad if not_numeric is None else not_numeric | bad
    per_file = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(null_key).alias("_null_key"),
        F.count_if(not_numeric).alias("_not_numeric"))
    files = lines.select("file_name").distinct()
    joined = (files.join(key_positions.select("file_name", "_has_keys"), "file_name", "left")
              .join(per_file, "file_name", "left"))
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    reason = (F.when(data_lines == 0, F.lit("no_data"))
              .when(~F.coalesce(F.col("_has_keys"), F.lit(False)), F.lit("missing_column"))
              .when(F.col("_null_key") > 0, F.lit("null_key"))
              .when(F.col("_not_numeric") > 0, F.lit("not_numeric")))
    return joined.select(
        "file_name",
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        data_lines.alias("data_lines"), reason.alias("reason"))


def _text_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.col("value").alias("line"))


def text_lines_stream(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV text files as a stream of raw lines, tagged with file and split."""
    return _text_columns(spark.readStream.text(path))


def lines_from_text_batch(raw: DataFrame) -> DataFrame:
    """Number the raw lines of whole text files: ``(file_name, line_no, line)``.

    A large file is read as several splits.  Lines are counted per split,
    splits get running offsets within their file (a table with one row per
    split), and each line's number is its split offset plus its position in
    the split -- no file is ever gathered into one task.
    """
    seq = raw.withColumn("_seq", F.monotonically_increasing_id())
    per_block = seq.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_block.select("file_name", "_block",
                               F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    in_block = Window.partitionBy("file_name", "_block").orderBy("_seq")
    return seq.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_off") + F.row_number().over(in_block)).cast("bigint").alias("line_no"),
        "line")


def lines_from_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV text files as ``(file_name, line_no, line)`` rows."""
    return lines_from_text_batch(_text_columns(spark.read.text(path)))


def file_manifest(spark: SparkSession, folder: str,
                  expected: list[str] | None = None) -> DataFrame:
    """Audit landed files on storage: one row per file name with bytes, exists and non_empty.

    The folder is listed through the cluster's Hadoop file system (paths and
    lengths only; no file is opened), which also sees zero-byte files -- the
    file data sources skip those.  With ``expected`` names, each expected name
    gets a row, missing ones with ``exists`` false.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listing = fs.listFiles(root, True)
    rows = []
    while listing.hasNext():
        status = listing.next()
        rows.append((status.getPath().getName(), status.getPath().toString(), status.getLen()))
    found = spark.createDataFrame(rows, "file_name string, path string, bytes bigint")
    if expected is not None:
        names = spark.createDataFrame([(n,) for n in expected], "file_name string")
        found = names.join(found, "file_name", "left")
    return found.select("file_name", "path", "bytes",
                        F.col("path").isNotNull().alias("exists"),
                        F.coalesce(F.col("bytes") > 0, F.lit(False)).alias("non_empty"))


def _sql_field(name: str) -> str:
    return (f"CASE WHEN trim(f[p.pos_{name}], ' \t\r\n') IN "
            f"('', 'NA', 'NaN', 'N/A', 'n/a', 'null', 'NULL') THEN NULL "
            f"ELSE trim(f[p.pos_{name}], ' \t\r\n') END")


def _sql_typed(name: str, dtype: T.DataType) -> str:
    v = f"c.{name}"
    number = (f"CASE WHEN regexp_full_match({v}, "
              f"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
              f"THEN TRY_CAST({v} AS DOUBLE) END")
    if isinstance(dtype, T.IntegerType):
        return (f"CASE WHEN {number} BETWEEN -2147483648 AND 2147483647 "
                f"AND {number} = floor({number}) THEN CAST({number} AS INTEGER) END AS {name}")
    if isinstance(dtype, T.DoubleType):
        return f"{number} AS {name}"
    return f"{v} AS {name}"


_HEADERS_SQL = (
    "WITH h AS (SELECT file_name, list_transform(string_split(line, ','), "
    "lambda x: lower(trim(x))) AS names FROM landing_lines WHERE line_no = 1), "
    "p AS (SELECT file_name, "
    + ", ".join(f"list_position(names, '{n}') AS pos_{n}" for n, _ in FLIGHT_FIELDS)
    + " FROM h)")

# DuckDB statement of the parse, as a check of parse_flight_lines.
FLIGHTS_CSV_PARSE_SQL = (
    _HEADERS_SQL
    + ", d AS (SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f, p.* EXCLUDE (file_name)"
    " FROM landing_lines l JOIN p ON l.file_name = p.file_name WHERE l.line_no > 1), "
    "c AS (SELECT file_name, line_no, "
    + ", ".join(f"{_sql_field(n)} AS {n}" for n, _ in FLIGHT_FIELDS).replace("p.pos_", "pos_")
    + " FROM d AS p)"
    " SELECT c.file_name, c.line_no, "
    + ", ".join(_sql_typed(n, t) for n, t in FLIGHT_FIELDS)
    + " FROM c")

LANDING_MANIFEST_SQL = """
SELECT file_name, count(*) AS lines, count(*) - 1 AS data_lines,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes, count(*) > 1 AS has_data
FROM landing_lines GROUP BY file_name
"""


def _sql_clean(expr: str) -> str:
    return (f"CASE WHEN trim({expr}, ' \t\r\n') IN ('', 'NA', 'NaN', 'N/A', 'n/a', 'null', "
            f"'NULL') THEN NULL ELSE trim({expr}, ' \t\r\n') END")


_NUMBER_SQL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"

FILE_CHECKS_SQL = (
    _HEADERS_SQL
    + ", d AS (SELECT l.file_name, string_split(l.line, ',') AS f, p.* EXCLUDE (file_name)"
    " FROM landing_lines l JOIN p ON l.file_name = p.file_name WHERE l.line_no > 1),"
    " per AS (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE "
    + " OR ".join(f"{_sql_clean(f'f[pos_{c}]')} IS NULL" for c in FLIGHT_KEY_COLUMNS)
    + ") AS null_key, count(*) FILTER (WHERE "
    + " OR ".join(f"({_sql_clean(f'f[pos_{c}]')} IS NOT NULL AND NOT regexp_full_match("
                  f"{_sql_clean(f'f[pos_{c}]')}, {_NUMBER_SQL}))" for c in ("year", "month", "day"))
    + ") AS not_numeric FROM d GROUP BY file_name),"
    " k AS (SELECT file_name, "
    + " AND ".join(f"pos_{c} IS NOT NULL" for c in FLIGHT_KEY_COLUMNS)
    + " AS has_keys FROM p),"
    " files AS (SELECT DISTINCT file_name FROM landing_lines),"
    " r AS (SELECT files.file_name, CAST(coalesce(per.data_lines, 0) AS BIGINT) AS data_lines,"
    " CASE WHEN coalesce(per.data_lines, 0) = 0 THEN 'no_data'"
    " WHEN NOT coalesce(k.has_keys, false) THEN 'missing_column'"
    " WHEN per.null_key > 0 THEN 'null_key' WHEN per.not_numeric > 0 THEN 'not_numeric' END"
    " AS reason FROM files LEFT JOIN k ON files.file_name = k.file_name"
    " LEFT JOIN per ON files.file_name = per.file_name)"
    " SELECT file_name, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status,"
    " data_lines, reason FROM r")

# Bronze rows: the parse of every file that passes the checks.
BRONZE_ROWS_SQL = (
    "SELECT * FROM (" + FLIGHTS_CSV_PARSE_SQL + ") b WHERE b.file_name IN "
    "(SELECT file_name FROM (" + FILE_CHECKS_SQL + ") s WHERE s.status = 'loaded')")

# DuckDB statement of the layouts: header names as rows, numbered by their place.
LANDING_LAYOUTS_SQL = f"""
WITH wanted AS (
    SELECT unnest({[name for name, _ in FLIGHT_FIELDS]}) AS name,
           unnest(range({len(FLIGHT_FIELDS)})) AS place),
headers AS (
    SELECT file_name, list_transform(string_split(line, ','), lambda n: lower(trim(n, E' \\t\\r\\n'))) AS names
    FROM landing_lines WHERE line_no = 1),
layouts AS (
    SELECT array_to_string(names, ',') AS layout, any_value(names) AS names,
           count(DISTINCT file_name) AS files, count(*) FILTER (line_no > 1) AS data_lines,
           min(file_name) AS first_file
    FROM headers JOIN landing_lines USING (file_name) GROUP BY layout),
cells AS (
    SELECT layout, name, min(place) AS place, count(*) AS n
    FROM (SELECT layout, unnest(names) AS name, unnest(range(len(names))) AS place FROM layouts)
    GROUP BY layout, name)
SELECT layout, files, data_lines,
       coalesce((SELECT string_agg(name, ',' ORDER BY place) FROM wanted
                 WHERE NOT list_contains(l.names, wanted.name)), '') AS missing_columns,
       coalesce((SELECT string_agg(name, ',' ORDER BY place) FROM cells
                 WHERE cells.layout = l.layout AND name NOT IN (SELECT name FROM wanted)), '') AS unknown_columns,
       coalesce((SELECT string_agg(name, ',' ORDER BY place) FROM cells
                 WHERE cells.layout = l.layout AND n > 1), '') AS repeated_columns, first_file
FROM layouts l
"""
