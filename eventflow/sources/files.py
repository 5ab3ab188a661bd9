"""File sources and sinks: text folders with line numbers, delimited tables, text lines.

Every reader works on a table (``spark.read``) and on a stream (``spark.readStream``) of
the same folder; every writer appends, so earlier files are kept.
"""

from __future__ import annotations

import re
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.functions.text import strict_int


# Spark's file streams pass over files much older than the newest one; feeds deliver such files late.
ANY_FILE_AGE = "36500d"


def _path_part(root: str) -> str:
    """The path of a folder URI without its scheme, for matching file paths under it."""
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")


def relative_path(file_path: Column, root: str) -> Column:
    """A file's path below ``root``, starting with '/'."""
    return F.regexp_replace(file_path, "^.*?" + "\\Q" + _path_part(root) + "\\E", "")


def _in_blocks(lines: DataFrame, root: str) -> DataFrame:
    """Lines with their file and the offset of the part of the file that their task reads."""
    return lines.select(relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
                        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` from lines in blocks (``file_path, block, line``), as the readers here give them.

    A task reads a block from top to bottom, so a line's number is its place in the block plus the lines of the file's
    earlier blocks. Only one row per block is needed to count those, and a large file is read by many tasks.
    """
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file_path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file_path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(blocks, ["file_path", "block"]).select(
        "file_path", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line")


def read_text_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root`` with its file and 1-based line number, in no fixed order.

    Lines end at '\\n' only and are kept exactly, but for a byte order mark at the start of a file. A final line break
    ends the last line rather than starting an empty one; an empty file has no lines.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root, lineSep="\n").select("value", "_metadata")
    return numbered_lines(_in_blocks(lines, root))


def stream_text_folder(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files below ``root``, each read once, as lines in blocks; ``numbered_lines`` numbers each micro-batch."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _in_blocks(reader.text(root, lineSep="\n").select("value", "_metadata"), root)


# --- delimited text ---------------------------------------------------------------------

# One field of a comma-separated line: a quoted field (quotes doubled inside) or an
# unquoted field without quotes or commas.
# The possessive parts match long fields without recursion.
_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'


def split_csv_fields(line: Column) -> Column:
    """The fields of a well-formed comma-separated line, unquoted; null if malformed."""
    led = F.concat(F.lit(","), line)  # so that every field, an empty first one too, follows a comma
    raw = F.regexp_extract_all(led, F.lit(f",({_FIELD})"), 1)
    unquoted = F.transform(raw, lambda f: F.when(
        f.startswith('"'),
        F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    ).otherwise(f))
    return F.when(F.concat(F.lit(","), F.array_join(raw, ",")) == led, unquoted)


def parse_delimited(lines: DataFrame, schema: str | StructType, line_col: str = "line",
                    header: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse comma-separated lines into ``schema`` and quarantine the malformed ones.

    Header lines (equal to ``header``) and empty lines are skipped. A line is valid when
    it is well-formed, has exactly as many fields as the schema, and its integer fields
    are an optional minus and digits within INT range with no blanks. Empty text fields
    become null. Returns ``(valid, quarantined)``; both keep the other input columns.
    """
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    line = F.col(line_col)
    keep = [c for c in lines.columns if c != line_col]
    skip = (line == "") | (line == F.lit(header)) if header is not None else (line == "")
    body = lines.where(~skip)
    fields = split_csv_fields(line)
    parsed = body.withColumn("_fields", fields)
    values = []
    ok = F.col("_fields").isNotNull() & (F.size("_fields") == len(target.fields))
    for i, f in enumerate(target.fields):
        raw = F.get(F.col("_fields"), i)
        if f.dataType.simpleString() == "int":
            v = strict_int(raw)
            ok = ok & v.isNotNull()
        else:
            v = F.when(raw != "", raw).cast(f.dataType)
        values.append(v.alias(f.name))
    parsed = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    valid = parsed.where("_ok").select(*keep, *values)
    bad = parsed.where(~F.col("_ok")).select(*keep, line_col)
    return valid, bad


def load_csv_table(spark: SparkSession, root: str, schema: str, view: str,
                   header: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Register comma-separated files below ``root`` as view ``view`` with a declared schema.

    Returns ``(valid, quarantined)``; the quarantine keeps ``file_path, line_no, line``.
    """
    valid, bad = parse_delimited(read_text_folder(spark, root), schema, header=header)
    valid.createOrReplaceTempView(view)
    return valid, bad


def append_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Append rows to a folder table of delimited text.

    Fields holding the separator, quotes or line breaks are quoted, quotes are doubled,
    blanks are kept as they are, and null is an empty unquoted field.
    """
    (df.write.mode("append")
     .option("sep", sep).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""').option("nullValue", "")
     .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "|") -> DataFrame:
    """Read a folder table written by ``append_delimited`` under its schema."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("nullValue", "").option("emptyValue", "")
            .csv(path))


# --- text and custom sinks --------------------------------------------------------------

def format_line(*fields: Column, sep: str = "|") -> Column:
    """One text line from fields; a null field is empty."""
    return F.concat_ws(sep, *[F.coalesce(f.cast("string"), F.lit("")) for f in fields])


def append_text(df: DataFrame, path: str, line: Column) -> None:
    """Append one text line per row to a folder of text files."""
    df.select(line.alias("value")).write.mode("append").text(path)


class PartitionFileWriter:
    """A user writer holding one open file per task: ``open``, ``process``, ``close``.

    The file is named after the partition (and, on a stream, the epoch), written under a
    temporary name and renamed when complete, so a retried task or micro-batch replaces
    its own file instead of writing a row twice. ``path`` must be a folder every
    executor can reach.
    """

    def __init__(self, path: str):
        self.path = path
        self._fh = None
        self._tmp = None
        self._final = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        import os
        import uuid
        os.makedirs(self.path, exist_ok=True)
        self._final = os.path.join(self.path, f"part-{epoch_id:06d}-{partition_id:05d}.jsonl")
        self._tmp = os.path.join(self.path, f".tmp-{uuid.uuid4().hex}")
        self._fh = open(self._tmp, "w", encoding="utf-8")
        return True

    def process(self, row) -> None:
        import json
        self._fh.write(json.dumps(row.asDict(), ensure_ascii=False) + "\n")

    def close(self, error) -> None:
        import os
        self._fh.close()
        if error is None:
            os.replace(self._tmp, self._final)
        else:
            os.remove(self._tmp)


def write_per_task(df: DataFrame, path: str) -> None:
    """Write a table through ``PartitionFileWriter``: one resource per task.

    Values are rendered as text by Spark first (timestamps in the session zone), so the
    Python side only moves strings.
    """
    rendered = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])

    def run(rows):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        writer = PartitionFileWriter(path)
        writer.open(ctx.partitionId(), 0)
        error = None
        try:
            for r in rows:
                writer.process(r)
        except BaseException as exc:
            error = exc
            raise
        finally:
            writer.close(error)

    rendered.foreachPartition(run)
