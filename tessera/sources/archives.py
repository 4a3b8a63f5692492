"""Zip archives of text files: every UTF-8 line of every member, members being read in parallel."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tessera.sources.storage import open_input

ZIP_LINES_SCHEMA = "archive string, member string, line_no long, line string"
LINES_AT_ONCE = 50_000


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive in batch["path"]:
            with open_input(archive) as file, zipfile.ZipFile(file) as content:
                yield pd.DataFrame([(archive, m.filename) for m in content.infolist() if not m.is_dir()], columns=["archive", "member"])


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive, member in zip(batch["archive"], batch["member"]):
            with open_input(archive) as file, zipfile.ZipFile(file) as content, content.open(member) as data:
                lines = enumerate(io.TextIOWrapper(data, encoding="utf-8", newline="\n"))
                while part := [(archive, member, i, line.removesuffix("\n")) for i, line in islice(lines, LINES_AT_ONCE)]:
                    yield pd.DataFrame(part, columns=["archive", "member", "line_no", "line"])


def read_zip_lines(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """One row per line of each archive member: archive, member, line_no (from 0), line.

    The members of all archives are dealt out over the tasks, and each is unpacked as it is
    read, so neither an archive nor a member has to fit in memory.
    """
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
                .load(path).select("path"))
    members = archives.mapInPandas(_members, "archive string, member string")
    return members.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInPandas(_lines, ZIP_LINES_SCHEMA)
