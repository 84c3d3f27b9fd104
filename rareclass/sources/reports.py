"""Report documents: writing a long-form report as one JSON or text file, and reading
JSON report documents from the landing area.

A report is a small DataFrame (bounded by columns times metrics). Writing it as one
document gathers its rows into a single JSON value, writes that with one task into a
folder next to the target, and renames the part file onto the target path through the
Hadoop file system of the path, so it works on any storage Spark can write to.
"""

from __future__ import annotations

import json
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def _write_single_text(df_one_col: DataFrame, path: str) -> str:
    spark = df_one_col.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    df_one_col.coalesce(1).write.mode("overwrite").text(staging)
    fs, target, jvm = _hadoop_fs(spark, path)
    stage_path = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [st.getPath() for st in fs.listStatus(stage_path)
             if st.getPath().getName().startswith("part-")]
    # The target is opened for overwrite and filled from the single part file; only the
    # staging folder written above is removed afterwards.
    out = fs.create(target, True)
    try:
        if parts:
            src = fs.open(parts[0])
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(src, out, 1 << 16, False)
            finally:
                src.close()
    finally:
        out.close()
    fs.delete(stage_path, True)
    return path


def write_json_document(report: DataFrame, path: str, name: str) -> str:
    """Write ``report`` as one JSON document ``{"report": name, "rows": [...]}``, overwriting."""
    doc = report.agg(F.collect_list(F.struct(*report.columns)).alias("rows")).select(
        F.to_json(F.struct(F.lit(name).alias("report"), F.col("rows"))).alias("value"))
    return _write_single_text(doc, path)


def render_text(report: DataFrame, title: str, keys) -> DataFrame:
    """Lines of a readable rendering: a title, then one aligned line per report row,
    ordered by ``keys``. Returns ``(line_no, line)``."""
    keys = list(keys)
    cols = report.columns
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in cols]
    body = report.select(*[F.col(k) for k in keys],
                         F.concat_ws("  |  ", *cells).alias("line"))
    header = report.sparkSession.createDataFrame(
        [(0, title), (1, "  |  ".join(cols)), (2, "-" * 72)], "line_no int, line string")
    from pyspark.sql import Window
    # The rendered report has one line per report row; the report is small.
    numbered = body.select((F.row_number().over(Window.orderBy(*keys)) + 2).cast("int")
                           .alias("line_no"), "line")
    return header.unionByName(numbered)


def write_text_document(lines: DataFrame, path: str) -> str:
    """Write ``(line_no, line)`` rows as one text file in line order, overwriting."""
    doc = lines.agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]),
        "\n").alias("value"))
    return _write_single_text(doc, path)


def read_json_document(spark: SparkSession, path: str, row_schema: str | None = None) -> DataFrame:
    """Read a document written by :func:`write_json_document` back into its rows.

    With ``row_schema`` (a DDL string of the row struct) the rows keep its column order
    and types; otherwise they are inferred. Malformed documents fail the read.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if row_schema:
        reader = reader.schema(f"report string, rows array<struct<{row_schema}>>")
    return reader.json(path).select(F.inline("rows"))


class MalformedDocument(ValueError):
    """A report document that does not parse as a JSON object."""


def _compact(text: str) -> str:
    """Drop white space outside strings, keeping everything else as written."""
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch == '"':
            j = i + 1
            while j < n and text[j] != '"':
                j += 2 if text[j] == "\\" else 1
            out.append(text[i:j + 1])
            i = j + 1
        elif ch in " \t\r\n":
            i += 1
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def top_level_members(path: str, data: bytes) -> list:
    """``[(name, compact value text)]`` of a JSON object document, in document order."""
    try:
        text = data.decode("utf-8")
        if text.startswith("\ufeff"):
            text = text[1:]
        parsed = json.loads(text, object_pairs_hook=lambda kv: kv)
    except (UnicodeDecodeError, ValueError) as exc:
        raise MalformedDocument(f"report document {path!r} is not valid JSON: {exc}") from exc
    if not isinstance(parsed, list) or text.strip()[:1] != "{":
        raise MalformedDocument(f"report document {path!r} is not a JSON object")
    compact = _compact(text)
    decoder = json.JSONDecoder()
    members, i = [], 1
    while compact[i] != "}":
        name, i = decoder.raw_decode(compact, i)
        i += 1  # the colon
        _, end = decoder.raw_decode(compact, i)
        members.append((name, compact[i:end]))
        i = end
        if compact[i] == ",":
            i += 1
    return members


def _explode_documents(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for name, value in top_level_members(path, bytes(content)):
                out.append((path, name, value))
        yield pd.DataFrame(out, columns=["path", "name", "value"])


def read_report_documents(deliveries: DataFrame) -> DataFrame:
    """One row per top-level member of every ``.json`` delivery: ``(path, name, value)``.

    ``value`` is the member's JSON text without white space outside strings, as written
    otherwise. Any document that does not parse, or is not an object, fails the job with
    an error naming it.
    """
    docs = deliveries.filter(F.lower(F.col("path")).endswith(".json")).select("path", "content")
    return docs.mapInPandas(_explode_documents, "path string, name string, value string")
