"""Raw export CSV files read with Spark's CSV reader.

The bodies of ``export_files`` are landed as one text file per export under
``<folder>/export_id=<id>/`` and read back as CSV (multi-line records, doubled
quotes, byte-order mark and CRLF handled by the reader, blank lines skipped,
short rows padded). Files may differ in header spelling and column order, so
each file is read without a header into positional cells; the first record of
each file is its header, and every data record is matched to the header of its
own file.

Rows keep the order of their file: a multi-line CSV file is never split, so
``monotonically_increasing_id`` numbers a file's records consecutively and the
header is the record with the smallest id of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import null_tokens
from ..operators.columns import normalize_name_expr

CSV_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    # Left to find line ends itself, the reader changes those inside quoted fields.
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The text of every record whose fields aren't as many as the cells.
    "columnNameOfCorruptRecord": "_raw",
    "columnPruning": "false",
}

# Below this many files the per-file header table is broadcast to the data rows.
BROADCAST_FILES = 200_000


def land_export_bodies(export_files: DataFrame, folder: str) -> str:
    """Write each body as one file under ``<folder>/export_id=<id>/``. Landing an export
    again replaces its file, and those of other exports stay."""
    (export_files.select("export_id", "body").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("export_id").text(folder))
    return folder


def cell_schema(columns: int, key: str | None = "export_id") -> T.StructType:
    fields = [T.StructField(name, T.StringType()) for name in (*(f"_c{i}" for i in range(columns)), "_raw")]
    if key:
        fields.append(T.StructField(key, T.LongType()))
    return T.StructType(fields)


def field_count(columns: int):
    """Fields of a record read into ``columns`` cells: commas outside quoted fields, and one."""
    unquoted = F.regexp_replace("_raw", r'(^\uFEFF?|,)"(?:[^"]++|"")*+"', "$1")
    return F.coalesce(F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1, F.lit(columns))


def widest_record(spark: SparkSession, path: str | list[str]) -> int:
    """The most fields that a record of the files has."""
    narrow = spark.read.schema(cell_schema(1, key=None)).options(**CSV_OPTIONS).csv(path)
    # Spark reads a record's text only beside one of its cells.
    n = F.greatest(field_count(1), F.when(F.col("_c0").isNotNull(), 1))
    return narrow.agg(F.max(n)).first()[0] or 1


def read_cells(spark: SparkSession, files: str | list[str], folder: str | None = None) -> DataFrame:
    """Cells of every record of the landed files, as many as it has fields: export_id, _rid, cells.

    ``files`` are the folder they were landed in, or some of its files with that ``folder`` beside them."""
    columns = widest_record(spark, files)
    reader = spark.read.schema(cell_schema(columns)).options(**CSV_OPTIONS)
    return with_cells((reader.option("basePath", folder) if folder else reader).csv(files))


def with_cells(raw: DataFrame) -> DataFrame:
    columns = sum(name.startswith("_c") for name in raw.columns)
    # A column of its own, so that a record's fields are counted once and not again for each of its cells.
    raw, n = raw.withColumn("_fields", field_count(columns)), F.col("_fields")
    # The reader gives null for an empty field, and leaves the first half of a CRLF line end to the last one.
    last = lambda c, i: F.when((i == n - 1) & F.endswith(c, F.lit("\r")), F.left(c, F.length(c) - 1)).otherwise(c)
    cells = F.when(n <= columns, F.transform(
        F.slice(F.array(*[F.coalesce(f"_c{i}", F.lit("")) for i in range(columns)]), F.lit(1), n), last)).otherwise(
        F.raise_error(F.concat(F.lit(f"a CSV record has more than {columns} fields in "), F.col("export_id").cast("string"))))
    blank = F.col("_c0").eqNullSafe("\r") & (n == 1)
    return raw.where(~blank).select("export_id", F.monotonically_increasing_id().alias("_rid"), cells.alias("cells"))


def header_table(cells: DataFrame) -> DataFrame:
    """One row per file: export_id, _hrid (id of its header record), header (raw names).

    The table is stored once (one small row per file), so the files are parsed
    once for their headers and once for their data, however often it is used."""
    return cells.groupBy("export_id").agg(
        F.min("_rid").alias("_hrid"), F.min_by("cells", "_rid").alias("header")).checkpoint()


def named_header(header):
    """Column names of a raw header: normalised, and _c<position-1> for an empty one."""
    return F.transform(header, lambda x, i: F.when(x != "", normalize_name_expr(x)).otherwise(F.concat(F.lit("_c"), i.cast("string"))))


def data_records(cells: DataFrame, heads: DataFrame, n_files: int | None = None) -> DataFrame:
    """Data records joined to their file's header: export_id, line_no, header, cells.

    Short records are padded with nulls; one with more fields than its header is an error."""
    line_no, width = F.col("_rid") - F.col("_hrid"), F.size("header")
    padded = F.when(F.size("cells") <= width, F.transform("header", lambda _, i: F.get("cells", i))).otherwise(
        F.raise_error(F.concat(F.lit("a CSV record has more fields than its header: line "), line_no.cast("string"),
                               F.lit(" of "), F.col("export_id").cast("string"))))
    small = F.broadcast(heads) if n_files is not None and n_files <= BROADCAST_FILES else heads
    return (cells.join(small, "export_id")
            .where(F.col("_rid") > F.col("_hrid"))
            .select("export_id", line_no.alias("line_no"), "header", padded.alias("cells")))


def long_form(records: DataFrame) -> DataFrame:
    """One row per record and header position: export_id, line_no, column_name, value."""
    pairs = F.arrays_zip(F.col("header").alias("name"), F.col("cells").alias("value"))
    return (records.select("export_id", "line_no", F.inline(pairs))
            .select("export_id", "line_no", F.col("name").alias("column_name"),
                    null_tokens(F.col("value")).alias("value")))


def named_columns(records: DataFrame, names, null_missing: bool = True) -> DataFrame:
    """Wide records with one column per normalised name; a name absent from a file is null."""
    normalised = named_header(F.col("header"))
    out = [F.col("export_id")]
    for name in names:
        pos = F.array_position(normalised, F.lit(name)).cast("int")
        v = F.when(pos > 0, F.element_at("cells", pos))
        out.append((null_tokens(v) if null_missing else v).alias(name))
    return records.select(*out)


def header_names(heads: DataFrame) -> DataFrame:
    """One row per file and header position: export_id, position, raw_name, normalized_name."""
    return heads.select("export_id", F.posexplode("header")).select(
        "export_id", (F.col("pos") + 1).alias("position"), F.col("col").alias("raw_name"),
        normalize_name_expr(F.col("col")).alias("normalized_name"))


def column_union(heads: DataFrame) -> list[str]:
    """Union of normalised header names, in order of first appearance (by export_id,
    then position). Raises when names collide within one file."""
    names = heads.select("export_id", F.posexplode(named_header(F.col("header"))).alias("position", "normalized_name"))
    clashes = (names.groupBy("export_id", "normalized_name").count().where("count > 1")
               .orderBy("export_id", "normalized_name").limit(20).collect())
    if clashes:
        detail = ", ".join(f"{r.export_id}: {r.normalized_name}" for r in clashes)
        raise ValueError(f"header names collide after normalising (export: name): {detail}")
    firsts = (names.groupBy("normalized_name")
              .agg(F.min(F.struct("export_id", "position")).alias("first"))
              .orderBy("first").collect())
    return [r.normalized_name for r in firsts]


def read_headed_csv(spark: SparkSession, path: str, null_missing: bool = True) -> DataFrame:
    """Every headed CSV file under ``path`` (a file, folder or glob) as text rows
    with one column per normalised header name, plus ``source_file``.

    Files combine by name: a column absent from a file is null there. With
    ``null_missing`` the missing-value tokens become null.
    """
    raw = (spark.read.schema(cell_schema(widest_record(spark, path), key=None)).options(**CSV_OPTIONS).csv(path)
           .withColumn("export_id", F.col("_metadata.file_path")))
    cells = with_cells(raw)
    heads = header_table(cells)
    names = column_union(heads)
    return (named_columns(data_records(cells, heads), names, null_missing)
            .withColumnRenamed("export_id", "source_file"))
