"""Cross-document line deduplication, backed by an index that supports incremental inserts and deletes.

The index stores exact reference counts: the documents containing each line, their count, and the line's owner,
the document with the largest id. Sharded cuckoo filters store the lines whose count has reached the threshold. A
line is added to its filter when an insert takes it to the threshold, and removed when a delete takes it below.
Deduplication probes the filters first, and looks up only the matching lines in the exact counts.
"""

import json
import struct
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from functools import partial
from hashlib import blake2b
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnull,
    lit,
    pmod,
)

from stormledger.llm.buckets import (
    find_group_starts,
    get_shuffle_partitions,
    salt_buckets,
)
from stormledger.llm.cuckoo import CuckooFilter, FilterFullError
from stormledger.llm.texts import (
    as_bytes,
    iter_text_chunks,
    apply_text_udf,
    lengths_to_offsets,
    sanitize_text,
)
from stormledger.sources.files import Folder
from stormledger.sources.scratch import materialize

# A line is identified by the two halves of its 128-bit digest: "high" selects the shard, "low" goes in its filter.
_KEY_COLUMNS = ["high", "low"]
_TABLE_SCHEMAS = {
    "holders": "high long, low long, doc_id long",
    "counts": "high long, low long, n_docs long, owner long",
    "filters": "shard int, slots binary",
}


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds and sharding for line deduplication.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line is a duplicate if it
    has at least ``min_length`` code points and occurs in at least ``min_docs`` documents. Each shard's filter is
    built by a single task, so choose ``n_shards`` to give each at most a few million duplicate lines.
    """

    min_length: int = 40
    min_docs: int = 5
    n_shards: int = 1024


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index.

    Updates return a new snapshot and leave this one valid. Neither depends on executor-local state.
    """

    rule: LineDedupRule
    holders: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, rule: LineDedupRule = LineDedupRule()
    ) -> "LineIndex":
        return cls(
            rule,
            *(
                spark.createDataFrame([], schema).limit(0)
                for schema in _TABLE_SCHEMAS.values()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        rule = LineDedupRule(**json.loads(Folder(spark, path).read_text("rule.json")))
        return cls(
            rule,
            *(
                spark.read.schema(schema).parquet(f"{path}/{name}")
                for name, schema in _TABLE_SCHEMAS.items()
            ),
        )

    def save(self, path: str) -> None:
        """Write this snapshot to a new folder. The rule is written last, so a partial write cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        Folder(self.counts.sparkSession, path).write_text(
            "rule.json", json.dumps(asdict(self.rule))
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a snapshot with the lines of ``docs`` added.

        Rows with the same id count as one document, so inserts are idempotent. Rows with a null id are ignored.
        To update a document's text, delete it first.
        """
        new_holders = materialize(
            _explode_line_keys(docs, self.rule)
            .distinct()
            .join(self.holders, self.holders.columns, "anti")
        )
        deltas = new_holders.groupBy(*_KEY_COLUMNS).agg(
            count("*").alias("change"), F.max("doc_id").alias("newest")
        )
        changed_counts = deltas.join(self.counts, _KEY_COLUMNS, "left").selectExpr(
            *_KEY_COLUMNS,
            "nvl(n_docs, 0) + change AS n_docs",
            "greatest(owner, newest) AS owner",
            "change",
        )
        return self._after(self.holders.union(new_holders), changed_counts)

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Return a snapshot as if the documents in ``doc_id`` had never been inserted. Unknown ids are ignored."""
        deleted_ids = materialize(doc_ids.select("doc_id").distinct())
        remaining_holders = materialize(
            self.holders.join(deleted_ids, "doc_id", "anti").select(
                *self.holders.columns
            )
        )
        deleted_holders = self.holders.join(deleted_ids, "doc_id", "semi")
        deltas = materialize(
            deleted_holders.groupBy(*_KEY_COLUMNS).agg((-count("*")).alias("change"))
        )
        affected_holders = materialize(
            remaining_holders.join(deltas, _KEY_COLUMNS, "semi")
        )
        new_counts = affected_holders.groupBy(*_KEY_COLUMNS).agg(
            count("*").alias("n_docs"), F.max("doc_id").alias("owner")
        )
        return self._after(
            remaining_holders,
            deltas.join(new_counts, _KEY_COLUMNS, "left").fillna({"n_docs": 0}),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from ``text``, except in the documents that own them.

        Adds or replaces ``n_lines`` (the original line count) and ``n_dropped``; other columns pass through.
        Text of any length is split on line feeds, and null or empty text counts as one empty line. An owner keeps
        every occurrence of its line. Documents need not be in the index, but rows with a null id keep all their
        lines. Duplicate rows are preserved, and empty input produces empty output.
        """
        duplicates = self.counts.filter(col("n_docs") >= self.rule.min_docs)
        candidates = self._probe(materialize(_explode_line_keys(docs, self.rule)))
        non_owner_lines = candidates.join(duplicates, _KEY_COLUMNS).filter(
            "doc_id != owner"
        )
        keys_to_drop = materialize(
            non_owner_lines.groupBy("doc_id").agg(
                collect_set(F.struct(*_KEY_COLUMNS)).alias("doomed")
            )
        )
        # Never broadcast: these lists grow with the corpus, and compress so well that their files understate their size.
        joined = docs.select("doc_id", F.struct("*").alias("row")).join(
            keys_to_drop.hint("merge"), "doc_id", "left"
        )
        drop_lines_udf = arrow_udf(
            _drop_lines, "text string, n_lines long, n_dropped long"
        )
        cleaned = joined.select(
            "row", drop_lines_udf(sanitize_text("row.text"), "doomed").alias("cleaned")
        )
        row = col("row")
        for name in ("text", "n_lines", "n_dropped"):
            row = row.withField(name, col("cleaned")[name])
        return cleaned.select(row.alias("row")).select("row.*")

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", pmod("high", lit(self.rule.n_shards)).cast("int"))

    def _after(self, holders: DataFrame, changed_counts: DataFrame) -> "LineIndex":
        """Return a snapshot with the counts and owners in ``changed_counts`` applied and the filters updated."""
        changed_counts = materialize(
            changed_counts.select(*self.counts.columns, "change")
        )
        counts = materialize(
            self.counts.join(changed_counts, _KEY_COLUMNS, "anti").union(
                changed_counts.filter("n_docs > 0").drop("change")
            )
        )
        is_duplicate, was_duplicate = (
            expr(f"{count_expr} >= {self.rule.min_docs}")
            for count_expr in ("n_docs", "n_docs - change")
        )
        filter_changes = self._sharded(
            changed_counts.filter(is_duplicate != was_duplicate)
        ).select("shard", "low", "change")
        by_shard = self.filters.groupBy("shard").cogroup(
            filter_changes.groupBy("shard")
        )
        updated_filters = materialize(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        rebuild_keys = self._sharded(counts.filter(is_duplicate)).join(
            updated_filters.filter("slots IS NULL"), "shard", "semi"
        )
        rebuilt_filters = (
            rebuild_keys.select("shard", "low")
            .groupBy("shard")
            .applyInArrow(_build_filter, _TABLE_SCHEMAS["filters"])
        )
        filters = materialize(
            updated_filters.filter("slots IS NOT NULL").union(rebuilt_filters)
        )
        return replace(self, holders=holders, counts=counts, filters=filters)

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return the lines that may be in their shard's filter. Shards larger than an average partition are salted."""
        rows_per_partition = lines.count() // get_shuffle_partitions(lines) + 1
        salted = salt_buckets(
            self._sharded(lines), ["shard"], "doc_id", rows_per_partition
        ).drop("parts")
        filters = self.filters.join(salted.select("shard", "part").distinct(), "shard")
        combined = salted.unionByName(filters, allowMissingColumns=True).repartition(
            "shard", "part"
        )
        return combined.sortWithinPartitions("shard", isnull("slots")).mapInArrow(
            _probe_filters, lines.schema
        )


def _hash_line(line: bytes) -> bytes:
    return blake2b(line.strip().lower(), digest_size=16).digest()


def _compute_line_keys(texts: pa.Array, min_length: int) -> pa.Array:
    """Return each text's distinct line digests, skipping lines shorter than ``min_length`` after trimming."""
    digests_per_text = [
        sorted(
            {
                _hash_line(line)
                for line in text.split(b"\n")
                if len(line.strip().decode()) >= min_length
            }
        )
        for text in as_bytes(texts)
    ]
    halves = np.frombuffer(b"".join(map(b"".join, digests_per_text)), "<i8")
    keys = pa.StructArray.from_arrays(
        [pa.array(halves[0::2]), pa.array(halves[1::2])], _KEY_COLUMNS
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(digests) for digests in digests_per_text]), keys
    )


def _explode_line_keys(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    keys = apply_text_udf(
        partial(_compute_line_keys, min_length=rule.min_length),
        "array<struct<high: long, low: long>>",
    )
    doc_keys = docs.filter("doc_id IS NOT NULL").select(
        keys.alias("keys"), col("doc_id").cast("long")
    )
    return doc_keys.select(inline("keys"), "doc_id")


def _update_filter(shard: tuple, stored: pa.Table, crossing: pa.Table) -> pa.Table:
    """Update the shard's filter with the keys that crossed the duplicate threshold in either direction.

    Returns null ``slots`` if the shard has no filter yet or the filter overflows.
    """
    keys = crossing["low"].to_numpy()
    is_insert = crossing["change"].to_numpy() > 0
    slots = None
    if len(stored):
        cuckoo_filter = CuckooFilter(stored["slots"][0].as_py())
        cuckoo_filter.delete(keys[~is_insert])
        with suppress(FilterFullError):
            cuckoo_filter.insert(keys[is_insert])
            slots = bytes(cuckoo_filter)
    return pa.table({"shard": shard, "slots": pa.array([slots], pa.binary())})


def _build_filter(shard: tuple, repeats: pa.Table) -> pa.Table:
    return pa.table(
        {"shard": shard, "slots": [bytes(CuckooFilter.of(repeats["low"].to_numpy()))]}
    )


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match their shard's filter. Input must be sorted by shard, each filter before its lines."""
    shard, cuckoo_filter = None, None
    for batch in batches:
        for start, end in pairwise([*find_group_starts(batch, ["shard"]), len(batch)]):
            rows = batch[start:end]
            if rows["slots"][0].is_valid:
                shard = rows["shard"][0].as_py()
                cuckoo_filter = CuckooFilter(rows["slots"][0].as_py())
            if rows["shard"][0].as_py() == shard:
                lines = rows.select([*_KEY_COLUMNS, "doc_id"]).drop_null()
                yield lines.filter(cuckoo_filter.contains(lines["low"].to_numpy()))


def _drop_lines(texts: pa.Array, doomed: pa.Array) -> pa.Array:
    cleaned = []
    for text, keys in zip(
        chain.from_iterable(map(as_bytes, iter_text_chunks(texts))),
        doomed.to_pylist(),
        strict=True,
    ):
        lines = retained_lines = text.split(b"\n")
        if keys:
            digests = {struct.pack("<qq", key["high"], key["low"]) for key in keys}
            retained_lines = [line for line in lines if _hash_line(line) not in digests]
        cleaned.append(
            (b"\n".join(retained_lines), len(lines), len(lines) - len(retained_lines))
        )
    return pa.array(
        cleaned,
        pa.struct(
            {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
        ),
    )
