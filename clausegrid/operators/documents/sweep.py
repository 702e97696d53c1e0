"""Search documents for all watch list phrases at once with an Aho-Corasick automaton.

Spark reads and normalizes the pages. Each page is scanned once, regardless of the number of phrases, with no
shuffle. A list too large for one automaton is split into shards, which run sequentially over the materialized pages.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clausegrid.functions.text import searchable, trim
from clausegrid.operators.common.keyed import union_all
from clausegrid.operators.documents.stored import StoredFiles
from clausegrid.operators.documents.texts import get_current_texts
from clausegrid.sources.scratch import materialize, materialize_concurrently

# Approximate total phrase length per broadcast automaton. Each character takes about 40 bytes.
MAX_AUTOMATON_CHARS = 4_000_000

_ROWS_PER_BATCH = 50_000
_MATCH_SCHEMA = pa.schema(
    {
        "document_id": pa.string(),
        "phrase": pa.string(),
        "project_id": pa.string(),
        "match_count": pa.int64(),
        "pages_hit": pa.int32(),
        "first_page": pa.int32(),
    }
)


def count_phrase_occurrences(
    documents: DataFrame, files: StoredFiles, phrases: DataFrame
) -> DataFrame:
    """Return the match count, number of matching pages and first matching page per document and `phrase`.

    A phrase matches within a page, regardless of case and spacing. Its matches do not overlap each other, but may
    overlap those of other phrases. Null and blank phrases match nothing, and duplicate phrases count once.
    """
    patterns = phrases.select(
        "phrase", searchable(trim("phrase")).alias("sought")
    ).where("sought <> ''")
    normalized_pages = F.transform("pages", searchable).alias("pages")
    texts = get_current_texts(documents, files, "project_id").select(
        "document_id", "project_id", normalized_pages
    )
    num_shards = -(
        -(patterns.agg(F.sum(F.length("phrase"))).first()[0] or 0)
        // MAX_AUTOMATON_CHARS
    )
    if num_shards <= 1:
        return _scan_texts(texts, _broadcast_automaton(patterns))

    (texts, patterns), shard_results = (
        materialize_concurrently(texts, patterns.distinct()),
        [],
    )
    for shard in range(num_shards):
        automaton = _broadcast_automaton(
            patterns.where(F.pmod(F.xxhash64("phrase"), F.lit(num_shards)) == shard)
        )
        shard_results.append(materialize(_scan_texts(texts, automaton)))
        automaton.destroy()
    return union_all(shard_results)


def tally_matches(
    automaton: ahocorasick.Automaton, pages: Iterable[str]
) -> dict[tuple[str, ...], list[int]]:
    """Return [match_count, pages_hit, first_page] for each matched pattern, keyed by its original phrase variants."""
    match_stats = {}
    for page_number, page in enumerate(pages, 1):
        last_ends = {}
        for end, (length, variants) in automaton.iter(page):
            if (last_end := last_ends.get(variants, -1)) <= end - length:
                last_ends[variants], stats = end, match_stats.setdefault(
                    variants, [0, 0, page_number]
                )
                stats[0] += 1
                stats[1] += last_end < 0
    return match_stats


def _broadcast_automaton(patterns: DataFrame) -> Broadcast:
    variants_by_pattern = defaultdict(set)
    automaton = ahocorasick.Automaton()
    for phrase, pattern in patterns.collect():
        variants_by_pattern[pattern].add(phrase)
    for pattern, variants in variants_by_pattern.items():
        automaton.add_word(pattern, (len(pattern), tuple(variants)))
    automaton.make_automaton()
    return patterns.sparkSession.sparkContext.broadcast(automaton)


def _scan_texts(texts: DataFrame, automaton: Broadcast) -> DataFrame:
    return texts.mapInArrow(
        partial(_scan_batches, automaton), from_arrow_schema(_MATCH_SCHEMA)
    )


def _scan_batches(
    automaton: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matches = (
        (document_id, phrase, project_id, *stats)
        for batch in batches
        if len(automaton.value)
        for document_id, project_id, pages in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
        )
        for variants, stats in tally_matches(automaton.value, pages.as_py()).items()
        for phrase in variants
    )
    while rows := list(islice(matches, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), _MATCH_SCHEMA)
