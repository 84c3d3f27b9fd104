"""ZIP delivery archives: expanding members for parsing, and extracting them to a folder.

ZIP is not splittable, so each archive is opened by one task (``mapInPandas`` with the
standard ``zipfile`` module) while archives spread over tasks. Member bytes then flow
back into the same built-in CSV parsing as plain deliveries.

A listing without ``content`` names archives that are opened where they lie. Each member is
then copied by a task of its own, a piece at a time, to a plain file on the shared storage, and
lands like any other CSV file, so neither an archive nor a member has to fit into memory.
"""

from __future__ import annotations

import io
import posixpath
import shutil
import uuid
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.operators.contract import Contract
from rareclass.sources.deliveries import parse_csv_files, parse_stored_csv_files, with_extension

COPY_BYTES = 4 << 20
FAULTS = (zipfile.BadZipFile, zlib.error, NotImplementedError, RuntimeError, OSError, ValueError, EOFError)


class UnreadableArchive(ValueError):
    """An archive that cannot be opened as ZIP."""


def unsafe_member(name: str) -> bool:
    """True when a member name is absolute or has a '..' segment."""
    if name.startswith("/") or name.startswith("\\") or (len(name) > 1 and name[1] == ":"):
        return True
    parts = name.replace("\\", "/").split("/")
    return any(p == ".." for p in parts)


def _members(batches, only_csv: bool, strict: bool):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                infos = zf.infolist()
            except (zipfile.BadZipFile, OSError, ValueError) as exc:
                if strict:
                    raise UnreadableArchive(f"archive {path!r} is not a readable ZIP: {exc}") from exc
                out.append((path, None, None, None, f"unreadable archive: {exc}"))
                continue
            for info in infos:
                if only_csv and (info.is_dir() or not info.filename.lower().endswith(".csv")):
                    continue
                try:
                    data = None if info.is_dir() else zf.read(info)
                    out.append((path, info.filename, data, int(info.file_size), None))
                except (zipfile.BadZipFile, OSError, ValueError, EOFError) as exc:
                    if strict:
                        raise UnreadableArchive(
                            f"archive {path!r} member {info.filename!r} cannot be read: {exc}"
                        ) from exc
                    out.append((path, info.filename, None, int(info.file_size), str(exc)))
        yield pd.DataFrame(out, columns=["archive", "member", "content", "bytes", "error"])


MEMBER_SCHEMA = "archive string, member string, content binary, bytes bigint, error string"


def archive_members(archives: DataFrame, only_csv: bool = False, strict: bool = True) -> DataFrame:
    """One row per archive member with its bytes; ``strict`` fails on an unreadable archive."""
    return archives.select("path", "content").mapInPandas(
        lambda it: _members(it, only_csv, strict), MEMBER_SCHEMA)


def land_zip_deliveries(deliveries: DataFrame, contract: Contract, folder: str | None = None):
    """Typed rows of the CSV members of every ``.zip`` delivery.

    Rows carry ``source_file`` (the archive), ``member`` and ``line_no`` in the member. Any
    unreadable archive fails the job, naming it. Returns ``(landed, bad_lines, bad_files)``.
    Without a ``content`` column the archives are opened at their ``path``, which needs a
    ``folder``, a new shared folder for the members and their lines.
    """
    if "content" not in deliveries.columns:
        return _land_stored(with_extension(deliveries, ".zip"), contract, folder)
    members = archive_members(with_extension(deliveries, ".zip"), only_csv=True, strict=True)
    files = members.select(F.col("archive").alias("source_file"), "member", "content")
    good, bad_lines, bad_files = parse_csv_files(files, contract,
                                                 keep=("source_file", "member"), folder=folder)
    landed = good.select(*contract.names, "source_file", "member", "line_no")
    return landed, bad_lines, bad_files


def _file_at(path: str):
    """File system and place of a file or folder given as a path or, unescaped, as a URI."""
    import pyarrow.fs as pafs
    scheme, found, rest = path.partition(":/")
    if not found or scheme == "file" or "/" in scheme:
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/") if scheme == "file" else path
    host, _, place = rest.lstrip("/").partition("/")
    fs, root = pafs.FileSystem.from_uri(f"{scheme}://{host}/")
    return fs, posixpath.join(root, place)


def _opened(path: str, content) -> zipfile.ZipFile:
    """An archive from its bytes or, without them, from where it lies."""
    if content is not None:
        return zipfile.ZipFile(io.BytesIO(bytes(content)))
    fs, at = _file_at(path)
    return zipfile.ZipFile(fs.open_input_file(at))


def _copy(archive: zipfile.ZipFile, member, fs, target: str) -> None:
    """Copy a member piece by piece under a temporary name, then move it into place."""
    fs.create_dir(posixpath.dirname(target), recursive=True)
    part = f"{target}.part-{uuid.uuid4().hex[:8]}"
    with archive.open(member) as source, fs.open_output_stream(part) as copy:
        shutil.copyfileobj(source, copy, COPY_BYTES)
    fs.move(part, target)


def _csv_members(batches):
    for pdf in batches:
        found = []
        for path in pdf["path"]:
            try:
                with _opened(path, None) as archive:
                    found += [(path, number, info.filename) for number, info in enumerate(archive.infolist())
                              if not info.is_dir() and info.filename.lower().endswith(".csv")]
            except FAULTS as exc:
                raise UnreadableArchive(f"archive {path!r} is not a readable ZIP: {exc}") from exc
        yield pd.DataFrame(found, columns=["archive", "number", "member"])


def _copied_members(batches, dest: str):
    fs, root = _file_at(dest)
    for pdf in batches:
        for path, number, member in pdf.itertuples(index=False):
            # Named by a key, so no name in an archive decides where a file is written.
            name = f"{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}-{number}.csv"
            try:
                with _opened(path, None) as archive:
                    _copy(archive, archive.infolist()[number], fs, posixpath.join(root, name))
            except FAULTS as exc:
                raise UnreadableArchive(f"archive {path!r} member {member!r} cannot be read: {exc}") from exc
            yield pd.DataFrame([(path, member, name)], columns=["archive", "member", "name"])


def _land_stored(archives: DataFrame, contract: Contract, folder: str):
    spark = archives.sparkSession
    members = archives.select("path").mapInPandas(_csv_members, "archive string, number bigint, member string")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    # One task per member, as members differ in size.
    members.repartition(max(1, min(members.count(), 10_000)), "archive", "number").mapInPandas(
        lambda it: _copied_members(it, f"{folder}/csv"), "archive string, member string, name string"
    ).write.parquet(f"{folder}/copies")
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/csv")
    place = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    files = spark.read.parquet(f"{folder}/copies").withColumn("source_file", F.concat(F.lit(place + "/"), "name"))
    named = files.select("source_file", "archive", "member")

    def by_archive(rows: DataFrame) -> DataFrame:
        return rows.join(named, "source_file").drop("source_file").withColumnRenamed("archive", "source_file")

    good, bad_lines, bad_files = map(by_archive, parse_stored_csv_files(files, contract, folder))
    return (good.select(*contract.names, "source_file", "member", "line_no"),
            bad_lines.select("source_file", "member", "line_no", "line", "reason"),
            bad_files.select("source_file", "member", "missing"))


def _extract(batches, dest: str):
    fs, root = _file_at(dest)
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"] if "content" in pdf else [None] * len(pdf)):
            try:
                archive = _opened(path, content)
            except FAULTS as exc:
                out.append((path, None, None, False, f"unreadable archive: {exc}"))
                continue
            place = path.split(":", 1)[-1].replace("\\", "/").lstrip("/")
            base = posixpath.join(root, place)
            for info in archive.infolist():
                name, error = info.filename, None
                target = posixpath.normpath(posixpath.join(base, name))
                if unsafe_member(name) or unsafe_member(place):
                    error = "member path escapes the destination"
                else:
                    try:
                        if info.is_dir():
                            fs.create_dir(target, recursive=True)
                        else:
                            _copy(archive, info, fs, target)
                    except FAULTS as exc:
                        error = str(exc) or type(exc).__name__
                out.append((path, name, int(info.file_size), error is None, error))
            archive.close()
        yield pd.DataFrame(out, columns=["archive", "member", "bytes", "ok", "error"])


def extract_archive_members(deliveries: DataFrame, dest: str) -> DataFrame:
    """Extract every member of every ``.zip`` delivery under ``dest/<archive path>/``.

    Returns one row per member ``(archive, member, bytes, ok, error)``. Nothing is written for
    a member whose name, or whose archive's path, is absolute or holds '..', and an unreadable
    archive gives one row with ``member`` null. Writing happens when the result is computed;
    each member is copied piece by piece under a temporary name and then moved into place.
    Archives listed without their ``content`` are opened where they lie.
    """
    archives = with_extension(deliveries, ".zip")
    return archives.select("path", *[c for c in archives.columns if c == "content"]).mapInPandas(
        lambda it: _extract(it, dest), "archive string, member string, bytes bigint, ok boolean, error string")
