"""Main-text extraction for web pages, detecting boilerplate from content shared across a host's pages.

Each page is tokenized into a stream of tags and words. A host's streams are concatenated, a suffix array finds
long token runs shared by distinct pages, and blocks covered by those runs are removed while unique ones are kept.

Hosts are sharded so that no task has to load a whole host. A run that occurs on a given fraction of a host's pages
reaches that fraction in at least one shard (the SON algorithm; Savasere, Omiecinski and Navathe, 1995). Each shard
therefore emits its frequent runs as candidates, every shard counts all candidates, and pages are filtered using
the host-level totals.

Repetition alone misses boilerplate that differs on every page, such as reader comments, or that is on a
single-page host, and it would remove an article that a host serves twice. Markup is therefore used as well:
elements marked up as boilerplate are dropped, and within a declared article only text repeated across most of
the host counts as boilerplate.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    greatest,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    xxhash64,
)

from stormledger.llm.buckets import get_shuffle_partitions, salt_buckets
from stormledger.llm.markup import ContentRole, extract_text_blocks
from stormledger.llm.suffixes import TOKEN_SEPARATOR, RunIndex
from stormledger.llm.texts import apply_text_udf, sanitize_text

# A section template must occur on at least this many times as many pages as the page's own content does.
COPY_COUNT_MULTIPLIER = 1.5

_HOST_PATTERN = r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
# A page's token stream, the token span of each candidate block, and whether the markup declares them as content.
_PAGE_SCHEMA = "stream string, spans array<array<int>>, declared boolean"
_PAGE_ARROW_TYPE = pa.struct(
    {
        "stream": pa.string(),
        "spans": pa.list_(pa.list_(pa.int32())),
        "declared": pa.bool_(),
    }
)
_RUNS_SCHEMA = "host string, parts int, run string"


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying shared text as boilerplate.

    A block is shared if runs of at least ``min_tokens`` tokens cover most of it. Text on at least ``site_share``
    of the pages is part of the site template. Within a declared article, it must also occur on at least
    ``article_pages`` pages and make up no more than half of the article. Elsewhere, text on at least
    ``section_share`` of the pages is part of a section template, provided that its page count is well above the
    number of near-duplicates of the page.
    """

    min_tokens: int = 6
    site_share: float = 0.6
    section_share: float = 0.05
    article_pages: int = 8

    @property
    def least_share(self) -> float:
        """Minimum support: runs on a smaller fraction of pages cannot affect the result, whatever their count."""
        return min(self.site_share, self.section_share / COPY_COUNT_MULTIPLIER)


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_pages: int = 256,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url`` and ``text`` for every input row.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. Whitespace within a block is collapsed to
    one space, and blocks are separated by a blank line. Null or textless HTML produces an empty string and is not
    counted as a page. Duplicate rows are preserved but count as one page, and copies with different ids keep
    their text. Pages without a host are processed independently. HTML is never truncated, and empty input
    produces empty output.

    Pages are parsed once and shuffled once. Shards are limited to roughly ``shard_pages`` pages and
    ``shard_bytes`` of HTML. Neither limit affects the result as long as shards have more than
    ``1 / rule.least_share`` pages; with smaller shards, a run is found only if it is on two pages of one shard.
    """
    shards = _parse_and_shard_pages(pages, shard_pages, shard_bytes)
    candidates = (
        _group_by_shard(shards)
        .applyInArrow(lambda shard: _find_candidate_runs(shard, rule), _RUNS_SCHEMA)
        .distinct()
    )
    with_candidates = _group_by_shard(shards).cogroup(_replicate_to_shards(candidates))
    shard_counts = with_candidates.applyInArrow(
        lambda shard, runs: _count_pages_per_run(shard, runs, rule),
        f"{_RUNS_SCHEMA}, n_pages long",
    )
    totals = shard_counts.groupBy("host", "parts", "run").agg(
        F.sum("n_pages").alias("n_pages")
    )
    with_totals = _group_by_shard(shards).cogroup(_replicate_to_shards(totals))
    schema = pages.select("page_id", "url", lit("").alias("text")).schema
    return with_totals.applyInArrow(
        lambda shard, runs: _extract_shard_text(shard, runs, rule), schema
    )


def _parse_and_shard_pages(
    pages: DataFrame, shard_pages: int, shard_bytes: int
) -> DataFrame:
    """Parse the pages and salt each host into ``parts`` shards. All three passes reuse this shuffle."""
    host = nullif(
        lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)), lit("")
    )
    keyed = pages.select(
        "page_id", "url", sanitize_text("html").alias("text")
    ).withColumns(
        {
            "host": coalesce(host, concat(lit("/"), md5("text"))),
            "lot": xxhash64("page_id", "url"),
        }
    )
    weight = greatest(octet_length("text"), lit(shard_bytes // shard_pages))
    salted = salt_buckets(keyed, ["host"], "lot", shard_bytes, weight)
    page_column = apply_text_udf(
        lambda htmls: pa.array(
            list(map(_parse_page, htmls.to_pylist())), _PAGE_ARROW_TYPE
        ),
        _PAGE_SCHEMA,
    )
    parsed = salted.withColumn("page", page_column).select(
        "host", "parts", "part", "page_id", "url", "page.*"
    )
    return parsed.repartition("host", "part")


def _group_by_shard(df: DataFrame) -> GroupedData:
    """Group by shard, re-aliasing the columns so the shards can be cogrouped with DataFrames derived from them."""
    return df.toDF(*df.columns).groupBy("host", "part")


def _replicate_to_shards(runs: DataFrame) -> GroupedData:
    """Replicate each run to every shard of its host and group by shard.

    A large host's few runs explode into many rows, so they are first repartitioned across more tasks than their
    input size would get.
    """
    repartitioned = runs.repartition(
        get_shuffle_partitions(runs), "host", "parts", "run"
    )
    return _group_by_shard(
        repartitioned.withColumn("part", expr("explode(sequence(0, parts - 1))"))
    )


def _parse_page(html: str) -> tuple[str, list[list[int]], bool]:
    """Return a page's token stream, its candidate block spans, and whether the markup declares them as content.

    Candidates are the blocks with the page's highest content role. Link-heavy blocks qualify only in an article.
    """
    blocks = extract_text_blocks(html)
    tokens = []
    spans = []
    best_role = max([ContentRole.UNMARKED, *(block.role for block in blocks)])
    for block in blocks:
        tokens += block.tags + block.words
        if block.role == best_role and (
            best_role == ContentRole.ARTICLE or 2 * block.n_linked <= len(block.words)
        ):
            spans.append([len(tokens) - len(block.words), len(tokens)])
    return (
        TOKEN_SEPARATOR.join(tokens) if spans else "",
        spans,
        best_role > ContentRole.UNMARKED,
    )


def _distinct_streams(shard: pa.Table) -> pa.Array:
    streams = shard.group_by(["page_id", "url", "stream"], use_threads=False).aggregate(
        []
    )["stream"]
    return streams.filter(pc.not_equal(streams, "")).combine_chunks()


def _build_host_rows(shard: pa.Table, runs: pa.Array) -> pa.Table:
    return (
        shard.select(["host", "parts"])
        .take(np.zeros(len(runs), np.int32))
        .append_column("run", runs)
    )


def _find_candidate_runs(shard: pa.Table, rule: BoilerplateRule) -> pa.Table:
    streams = _distinct_streams(shard)
    return _build_host_rows(
        shard,
        RunIndex(streams, rule.min_tokens).repeated(rule.least_share * len(streams)),
    )


def _count_pages_per_run(
    shard: pa.Table, candidates: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Count the shard's pages containing each candidate run. The row with a null run holds the total page count."""
    streams = _distinct_streams(shard)
    runs = candidates["run"].combine_chunks()
    n_pages = np.r_[RunIndex(streams, rule.min_tokens, runs).holders(), len(streams)]
    matched_runs = pa.concat_arrays([runs, pa.nulls(1, runs.type)]).filter(n_pages > 0)
    return _build_host_rows(shard, matched_runs).append_column(
        "n_pages", pa.array(n_pages[n_pages > 0])
    )


def _extract_shard_text(
    shard: pa.Table, totals: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    n_pages = pc.max(totals["n_pages"]).as_py()
    shared_runs = totals.drop_null()
    texts = []
    index = RunIndex(
        shard["stream"].combine_chunks(),
        rule.min_tokens,
        shared_runs["run"].combine_chunks(),
    )
    pages = shard.select(_PAGE_ARROW_TYPE.names).to_pylist()
    for page, page_counts in zip(
        pages, index.cover(shared_runs["n_pages"].to_numpy()), strict=True
    ):
        tokens, spans = page["stream"].split(TOKEN_SEPARATOR), [
            slice(*span) for span in page["spans"]
        ]
        is_content = (
            _select_content_blocks(
                [page_counts[span] for span in spans], page["declared"], n_pages, rule
            )
            if spans
            else []
        )
        texts.append(
            "\n\n".join(" ".join(tokens[span]) for span in compress(spans, is_content))
        )
    return shard.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def _select_content_blocks(
    blocks: list[np.ndarray], is_declared: bool, n_pages: int, rule: BoilerplateRule
) -> np.ndarray:
    """Return a mask of the blocks to keep, given the number of pages that share each of their tokens.

    A page that would lose most of its declared article, or all of its blocks, is treated as a duplicate of other
    pages. It keeps the whole article or, if it declares none, its least frequent blocks.
    """
    frequencies = np.array(
        [np.sort(page_counts)[len(page_counts) // 4] for page_counts in blocks]
    )
    sizes = np.array([len(page_counts) for page_counts in blocks])
    is_content = frequencies < max(
        rule.site_share * n_pages, rule.article_pages if is_declared else 2
    )
    if is_declared:
        return is_content | (2 * sizes[is_content].sum() < sizes.sum())
    if not is_content.any():
        return frequencies == frequencies.min()
    n_copies = np.quantile(
        frequencies[is_content], 0.5, weights=sizes[is_content], method="inverted_cdf"
    )
    return is_content & (
        frequencies
        < max(rule.section_share * n_pages, COPY_COUNT_MULTIPLIER * n_copies, 3)
    )
