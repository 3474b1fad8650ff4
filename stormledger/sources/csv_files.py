"""CSV readers that handle schema drift between files by resolving columns by header name.

Each record is first parsed into an array of values. Each file's header maps fields to array positions, and
Spark expressions extract them, so one scan handles any number of different headers. Files are the unit of
parallelism, because gzip and multiline CSV files are not splittable.
"""

import csv
import gzip
import io
import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
)
from pyspark.sql.types import ArrayType

from stormledger.functions.text import sql_in_list, sql_text
from stormledger.operators.columns import with_column_evaluated_once
from stormledger.schemas import BIGINT, STRING, struct, string_fields
from stormledger.sources.files import escape_glob, list_matching_files, read_head
from stormledger.sources.literals import literal_table

HeaderNames = Mapping[str, Sequence[str]]

BLOCK_CHARACTERS = 1 << 20
RECORD_NUMBER_BITS = 33

# An opening quote is recognized only at the start of a value. Text after the closing quote is part of the value.
_QUOTED = r'(?:[^"]++|"")*+'
_VALUE = rf'(?:"{_QUOTED}"?+)?+[^,\r\n]*+'
_RECORD = re.compile(rf"(?=[^\r\n]){_VALUE}(?:,{_VALUE})*+")
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def header_names(
    fields: Sequence[str], older_names: Mapping[str, str] | None = None
) -> HeaderNames:
    """Map each field to its header aliases by priority: uppercase, lowercase, then the same for a legacy name."""
    aliases = {field: [field] for field in fields}
    for field, legacy_name in (older_names or {}).items():
        aliases[field].append(legacy_name)
    return {
        field: [
            case(name) for name in aliases[field] for case in (str.upper, str.lower)
        ]
        for field in fields
    }


class CsvFiles(ABC):
    """A collection of plain or gzipped CSV files. A higher ``file_id`` means a later arrival."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the ``file_id`` and ``file_name`` of each file."""

    @abstractmethod
    def without(self, file_keys: DataFrame) -> "CsvFiles":
        """Exclude the files whose id, cast to string, appears in the ``file_key`` column."""

    @abstractmethod
    def _values(self, aliases: HeaderNames) -> DataFrame:
        """Return ``file_id``, ``record_number``, the record's ``values``, and each field's ``positions`` in them."""

    def records(self, aliases: HeaderNames) -> DataFrame:
        """Return ``file_id``, a ``record_number`` that increases within the file, and one string column per field.

        Each field takes the first non-empty value among its header aliases, or null. Records with too few or too
        many values are tolerated, and invalid UTF-8 is replaced. A file that can't be decompressed fails the job.
        """
        field_exprs = (
            f"aggregate(positions[{index}], string(NULL), (v, p) -> coalesce(v, nullif(get(values, p), ''))) AS {field}"
            for index, field in enumerate(aliases)
        )
        return self._values(aliases).selectExpr(
            "file_id", "record_number", *field_exprs
        )


class StoredFiles(CsvFiles):
    """Files stored in a table as ``file_id``, ``file_name`` and ``file_bytes``. Records end in LF, CRLF or CR.

    Spark can't decompress a binary column, so Python workers do it and split the text into records block by block.
    """

    def __init__(self, files: DataFrame):
        self._files = files

    def listing(self) -> DataFrame:
        return self._files.select("file_id", "file_name")

    def without(self, file_keys: DataFrame) -> "StoredFiles":
        return StoredFiles(
            self._files.join(
                file_keys.select("file_key"), expr("string(file_id) = file_key"), "anti"
            )
        )

    def headers(self, *columns: str) -> DataFrame:
        """Return ``columns`` and the parsed ``header`` of each file, decompressing only the start of the file."""
        return self._blocks(F.struct(*columns), headers_only=True).select(
            "file_id.*", "header"
        )

    def _values(self, aliases: HeaderNames) -> DataFrame:
        blocks = with_column_evaluated_once(
            self._blocks(col("file_id")), "positions", _header_positions(aliases)
        )
        records = blocks.selectExpr(
            "file_id",
            "positions",
            "first_number",
            "posexplode(records) AS (offset, record)",
        )
        numbered = records.withColumn("record_number", expr("first_number + offset"))
        return with_column_evaluated_once(numbered, "values", _split_record("record"))

    def _blocks(self, file_id: Column, headers_only: bool = False) -> DataFrame:
        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, (name, content) in enumerate(
                    zip(batch["file_name"], batch["file_bytes"], strict=True)
                ):
                    for block in _file_blocks(name.as_py(), content.as_buffer()):
                        yield block.add_column(
                            0, "file_id", batch["file_id"].take([row_index])
                        )
                        if headers_only:
                            break

        files = self._files.select(file_id.alias("file_id"), "file_name", "file_bytes")
        columns = {
            "header": STRING,
            "first_number": BIGINT,
            "records": ArrayType(STRING),
        }
        blocks = files.mapInArrow(
            read_blocks, struct(file_id=files.schema["file_id"].dataType, **columns)
        )
        return blocks.withColumn("header", coalesce(_split_record("header"), array()))


class FolderFiles(CsvFiles):
    """Files on a file system, streamed by Spark's CSV source, so they can be any size. The file name is the id.

    Only the headers are read up front. Each file's records must use the same line ending as its header.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self._spark = spark
        self._paths = {path.rpartition("/")[2]: path for path in paths}

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "FolderFiles":
        """Create a reader for a single file, or for the ``.csv`` and ``.csv.gz`` files in a directory."""
        return cls(spark, list_matching_files(spark, path, (".csv", ".csv.gz")))

    def listing(self) -> DataFrame:
        return literal_table(
            self._spark,
            zip(self._paths, self._paths),
            struct(**string_fields("file_id", "file_name")),
        )

    def without(self, file_keys: DataFrame) -> "FolderFiles":
        remaining = self.listing().join(
            file_keys.select("file_key"), expr("file_id = file_key"), "anti"
        )
        return FolderFiles(
            self._spark, [self._paths[file.file_id] for file in remaining.collect()]
        )

    @cached_property
    def _headers(self) -> dict[str, tuple[list[str], str]]:
        with ThreadPoolExecutor() as pool:
            return dict(
                zip(
                    self._paths,
                    pool.map(self._header, self._paths.values()),
                    strict=True,
                )
            )

    def _header(self, path: str, max_bytes: int = 4096) -> tuple[list[str], str]:
        """Read a file's header names and detect its line separator."""
        head = read_head(self._spark, path, max_bytes)
        text = head.decode(errors="replace")
        header_match = _RECORD.search(text)
        if len(head) == max_bytes and (
            not header_match or header_match.end() + 2 > len(text)
        ):
            return self._header(path, 4 * max_bytes)
        if not header_match:
            return [], "\n"
        line_sep = next(
            (sep for sep in ("\r\n", "\r") if text.startswith(sep, header_match.end())),
            "\n",
        )
        return next(csv.reader([header_match[0]])), line_sep

    def _values(self, aliases: HeaderNames) -> DataFrame:
        headers = [(name, header) for name, (header, _) in self._headers.items()]
        columns = [
            f"value{position}"
            for position in range(max([1, *(len(header) for _, header in headers)]))
        ]
        paths_by_line_sep = {"\n": []}
        for name, (_, line_sep) in self._headers.items():
            paths_by_line_sep.setdefault(line_sep, []).append(
                escape_glob(self._paths[name])
            )
        scans = (
            self._spark.read.csv(
                paths,
                struct(**string_fields(*columns)),
                lineSep=line_sep,
                **_CSV_OPTIONS,
            ).select(
                expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_id"),
                (monotonically_increasing_id() % (1 << RECORD_NUMBER_BITS)).alias(
                    "record_number"
                ),
                array(*columns).alias("values"),
            )
            for line_sep, paths in paths_by_line_sep.items()
        )
        headers_df = literal_table(
            self._spark, headers, struct(file_id=STRING, header=ArrayType(STRING))
        )
        return reduce(DataFrame.union, scans).join(
            headers_df.withColumn("positions", _header_positions(aliases)), "file_id"
        )


def _header_positions(aliases: HeaderNames) -> Column:
    """Return each field's candidate positions in ``header``, in priority order."""
    indices_sql = "transform(header, (name, p) -> p)"
    lookup_sql = f"spelling -> filter({indices_sql}, p -> header[p] = spelling)"
    return array(
        *(
            expr(f"flatten(transform(array{sql_in_list(names)}, {lookup_sql}))")
            for names in aliases.values()
        )
    )


def _split_record(column: str) -> Column:
    """Split the CSV record in ``column`` into an array of unquoted values."""
    quoted, suffix = (
        f"regexp_extract(v, {sql_text(f'(?s)"({_QUOTED})"?(.*)')}, {group})"
        for group in (1, 2)
    )
    raw_values = f"regexp_extract_all(',' || {column}, {sql_text(f',({_VALUE})')}, 1)"
    return expr(
        f"""transform({raw_values}, v -> IF(startswith(v, '"'), replace({quoted}, '""', '"') || {suffix}, v))"""
    )


def _file_blocks(file_name: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    """Yield one or more single-row batches: the ``header``, a block of ``records``, and its first record number."""
    blocks = filter(None, _record_blocks(file_name, content))
    (header, *records), first_number = next(blocks, [None]), 1
    while records is not None:
        header_array = pa.array([header], pa.string())
        records_array = pa.array([records], pa.list_(pa.string()))
        yield pa.record_batch(
            {
                "header": header_array,
                "first_number": [first_number],
                "records": records_array,
            }
        )
        first_number = first_number + len(records)
        records = next(blocks, None)


def _record_blocks(file_name: str, content: pa.Buffer) -> Iterator[list[str]]:
    stream = pa.BufferReader(content)
    decompressed = (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if file_name.endswith(".gz")
        else stream
    )
    reader = io.TextIOWrapper(decompressed, "utf-8", errors="replace", newline="")
    partial_record = ""
    try:
        while block := reader.read(max(BLOCK_CHARACTERS, len(partial_record))):
            # Append a sentinel character so that the last match is exactly the block's trailing partial record.
            *records, last = _RECORD.findall(f"{partial_record}{block}.")
            partial_record = last[:-1]
            yield records
    except (OSError, EOFError, zlib.error) as error:
        raise ValueError(f"{file_name} can't be unpacked: {error}") from error
    yield _RECORD.findall(partial_record)
