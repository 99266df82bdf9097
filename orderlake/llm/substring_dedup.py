"""Substring deduplication: remove passages that exactly or nearly match an earlier document.

1. For each of several hash functions, compute the compact windows of every text's word shingles.
2. Match each window to the first document with the same min-hash. A passage that occurs in a
   million documents therefore produces a million matches rather than all pairs.
3. Overlay a document's windows across the hash functions. Ranges where enough of them agree become
   candidates.
4. In a large corpus most phrases have occurred before, so matches often point to different sources.
   When two overlapping windows do, match the pair to the first document that contains both.
5. Fetch the word blocks that cover the candidates and verify the passages.
6. A passage whose min-hashes all occur earlier, but in documents that don't contain it, may still
   be shared with a third document. Group those passages by fingerprint so that no exact duplicate
   is missed.
7. When a min-hash occurs in several earlier documents, a later source may be similar enough even
   though the first is not. Count the shingles of those regions, after deduplicating exact copies.
   Compare each passage that has remaining words and enough previously seen shingles with their
   additional sources: first a few, then all of them. The number of matches is quadratic in the size
   of a near-duplicate cluster, so sources are processed in rounds, and only one round's matches and
   blocks exist at a time. Matches are shuffled as lists and show where a source differs from the
   passage. Words are fetched only for the few sources that may still be similar.
8. A self-repeat, such as one word repeated many times, has many sources and makes much of a text
   look previously seen. A self-repeating text is therefore first compared with the union of its
   earlier sources. If even that removes no more words, the per-source comparisons are skipped.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from orderlake.llm.batches import Columns, map_batches, map_rows, map_cogrouped_rows
from orderlake.llm.compact_windows import CartesianForest
from orderlake.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from orderlake.llm.hashing import (
    GOLDEN_RATIO_64,
    expand_ranges,
    mix64,
    hash_shingles,
    hash_text_shingles,
)
from orderlake.llm.passage_matching import (
    BLOCK_WORDS,
    TEXT_STRIDE,
    Excerpt,
    PassageMatchConfig,
    SourcePrefilter,
    find_ambiguous_ranges,
    has_remaining_self_repeat,
    join_intervals,
    find_additional_passages,
    may_remove_more_words,
    merge_candidates,
    merge_ranges,
    find_mixed_source_pairs,
    build_pending_probes,
    verify_candidates,
)
from orderlake.operators.skew import BROADCAST_ROWS, join_lookup, repartition_for_fanout
from orderlake.session import preferring
from orderlake.sources.workspace import discard, materialize, materialize_and_discard

# Maximum sources per shingle in each pass: first a few, which resolves most passages, then all.
_QUOTAS = (16, 2**63 - 1)
# A round's matches may use as much space as the shared-shingle rows, with this as the minimum limit.
_MATCHES_PER_ROUND = 10_000_000
_MATCHES_PER_ROW = 4
# A region's sources are hashed into buckets ("lots") of about this many matches. A task holds one
# bucket at a time.
_TIES_PER_LOT = 1 << 20
# Use a shuffled hash join, which avoids sorting, when every partition of one side is this small.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m"}

# Large array columns of a pending region that only the prefilter reads.
_PREFILTER_COLUMNS = ("known", "probes")
_RANGE_COUNT_EXPR = "size(candidates) + size(familiar) + size(contested)"
_WINDOW_SCHEMA = (
    "signature long, doc_id long, anchor int, reach int, starts int, again boolean"
)
_CANDIDATE_SCHEMA = (
    "doc_id long, candidates array<struct<source_id long, shift int, first int, last int>>,"
    " familiar array<struct<first int, last int>>, contested array<struct<first int, last int>>,"
    " pairs array<struct<signature long, anchor int, again boolean>>"
)
_VERIFICATION_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, passages array<struct<source_id long, start_word int, end_word int>>,"
    " unsettled array<struct<high long, low long, starts array<int>>>,"
    " regions array<struct<origin int, shingles array<long>, words binary>>"
)
_PASSAGE_SCHEMA = f"{DOC_KEY_SCHEMA}, source_id long, start_word int, end_word int"
_PENDING_REGION_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, origin int, words binary,"
    " known array<struct<at int, uses long, chained boolean>>,"
    " cut array<struct<start_word int, end_word int>>,"
    " probes array<struct<shingle long, at int, size int, first int, last int, needed int>>,"
    " lots int, passed array<long>"
)
_SELF_REPEAT_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, text binary, cut array<struct<start_word int, end_word int>>,"
    " shingles array<long>"
)
_ADDITIONAL_CANDIDATE_SCHEMA = "doc_id long, candidates array<struct<source_id long, shift int, first int, last int>>"
_CLEANED_SCHEMA = (
    "doc_id long, text string, removed_words long,"
    " spans array<struct<start_word int, end_word int>>, source_ids array<long>"
)


def find_repeated_passages(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Find passages that exactly or nearly match a document with a smaller id.

    Returns the document key, ``source_id``, ``start_word`` and an exclusive ``end_word``; passages
    may overlap. Words are split on ASCII whitespace, and A to Z are lowercased. Every run of
    ``rules.min_words`` words that occurs in an earlier document is covered. Near duplicates are
    detected probabilistically by min-hashing, regardless of which earlier document contains them.

    Repeats within one document, or between rows with the same id, are ignored. Rows with a null id
    cannot be ordered and are excluded. Null, empty and short texts produce no passages.
    """
    with preferring(docs.sparkSession, _HASH_JOIN_CONF):
        return _materialize_passages(
            select_keyed_texts(docs).dropna(subset="doc_id"), rules
        )


def _materialize_passages(texts: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    candidates = _candidates(texts, rules)
    with_blocks = _with_blocks(candidates, texts, rules)
    verification_results = materialize_and_discard(
        map_rows(
            with_blocks, partial(_verify_document, rules=rules), _VERIFICATION_SCHEMA
        ),
        candidates,
    )
    verified = verification_results.select(*DOC_KEY, F.inline("passages"))
    found = materialize(
        verified.unionByName(_find_remaining_exact_matches(verification_results, rules))
    )
    regions = materialize_and_discard(
        _deduplicate_regions(verification_results), verification_results
    )
    parts = [found, *_find_remaining_near_matches(regions, found, texts, rules)]
    return (
        materialize_and_discard(reduce(DataFrame.unionByName, parts), *parts)
        if parts[1:]
        else found
    )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove each passage found by :func:`find_repeated_passages` and its trailing whitespace.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed_words``, the
    removed word ``spans`` and the ``source_ids`` that contain them. Duplicate rows get the same
    result. A null text becomes empty, and a full copy may too. No other column is read.
    """
    passage = F.struct("source_id", "start_word", "end_word")
    found = (
        find_repeated_passages(docs, rules)
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(passage).alias("found"))
    )
    texts = select_keyed_texts(docs).withColumn("key", F.struct(*DOC_KEY))
    joined = texts.join(
        found.select(F.struct(*DOC_KEY).alias("key"), "found"), "key", "left"
    )
    return map_rows(
        joined.select("doc_id", "text", "found"), _clean_document, _CLEANED_SCHEMA
    )


def _candidates(texts: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    compute_windows = partial(_compute_windows, rules=rules)
    windows = materialize(
        map_batches(texts.drop("text_hash"), compute_windows, _WINDOW_SCHEMA)
    )
    first_occurrences = _find_first_occurrences(windows)
    first = F.col("anchor") - F.col("reach")
    match = F.array(
        "signature",
        F.expr("int(source_id < doc_id OR again)"),
        F.expr("int(crowded IS TRUE)"),
        first,
        first + F.col("starts") - 1,
        "anchor",
        F.coalesce("source_id", "doc_id"),
        F.coalesce("source_anchor", "anchor"),
    )
    # A document has fewer matches than words, no matter how many other documents share them.
    # collect_set drops the matches from duplicate rows.
    matches = (
        windows.join(first_occurrences, "signature", "left")
        .filter("source_id IS NOT NULL OR again")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_set(match)).alias("matches"))
    )
    overlaid = map_batches(
        matches, partial(_overlay_windows, rules=rules), _CANDIDATE_SCHEMA
    )
    overlaid = overlaid.filter(f"{_RANGE_COUNT_EXPR} + size(pairs) > 0")
    return _add_paired_candidates(
        materialize_and_discard(overlaid, windows, first_occurrences), rules
    )


def _find_first_occurrences(windows: DataFrame) -> DataFrame:
    """Materialize the first document and its anchor for each signature shared across documents."""
    return materialize(
        windows.filter("NOT again")
        .groupBy("signature")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.max("doc_id").alias("last_id"),
            F.min_by("anchor", "doc_id").alias("source_anchor"),
            (F.count("*") > 2).alias("crowded"),
        )
        .filter("source_id < last_id")
        .drop("last_id")
    )


def _add_paired_candidates(overlaid: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    """Add previously seen window pairs as candidates, replacing the materialized input table."""
    pairs = overlaid.select("doc_id", F.inline("pairs"))
    anchor = F.col("anchor")
    first_occurrences = _find_first_occurrences(pairs)
    candidate = F.struct(
        "source_id",
        (F.col("source_anchor") - anchor).alias("shift"),
        (anchor - rules.width + 1).alias("first"),
        anchor.alias("last"),
    )
    paired = (
        pairs.join(first_occurrences, "signature")
        .filter("source_id < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set(candidate).alias("paired"))
    )
    combined = F.coalesce(F.concat("candidates", "paired"), "candidates").alias(
        "candidates"
    )
    joined = overlaid.join(paired, "doc_id", "left").select(
        "doc_id", combined, "familiar", "contested"
    )
    return materialize_and_discard(
        joined.filter(f"{_RANGE_COUNT_EXPR} > 0"), overlaid, first_occurrences
    )


def _with_blocks(
    candidates: DataFrame, texts: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Add the word blocks covering each document's candidates, to avoid shuffling whole sources."""
    first = F.col("first")
    last = F.col("last")
    shift = F.col("shift")
    range_cols = [
        name
        for name in ("candidates", "familiar", "contested")
        if name in candidates.columns
    ]
    bounds = (
        F.concat(*[f"{name}.{bound}" for name in range_cols]).alias(bound)
        for bound in ("first", "last")
    )
    doc_ranges = candidates.select(
        "doc_id", F.col("doc_id").alias("owner"), F.inline(F.arrays_zip(*bounds))
    )
    source_ranges = candidates.select("doc_id", F.inline("candidates"))
    ranges = doc_ranges.union(
        source_ranges.select("doc_id", "source_id", first + shift, last + shift)
    )
    word_bounds = (F.greatest(first, F.lit(0)), last + rules.min_words - 1)
    block_ids = F.sequence(
        *[F.floor(bound / BLOCK_WORDS).cast("int") for bound in word_bounds]
    )
    requests = ranges.select(
        "doc_id", "owner", F.explode(block_ids).alias("block")
    ).distinct()
    blocks = map_batches(
        texts, _blocks, "owner long, text_hash long, block int, words binary"
    )
    # Duplicate rows produce the same block many times; collect_set deduplicates before the shuffle.
    block = F.struct("owner", "text_hash", "block", F.col("words").cast("string"))
    fetched = requests.join(blocks, ["owner", "block"]).groupBy("doc_id")
    fetched = fetched.agg(F.collect_set(block).alias("blocks"))
    binary_blocks = F.col("blocks").cast(f"array<{blocks.schema.simpleString()}>")
    return candidates.join(fetched.withColumn("blocks", binary_blocks), "doc_id")


def _find_remaining_exact_matches(
    verification_results: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    unresolved = verification_results.select(*DOC_KEY, F.inline("unsettled"))
    shared_fingerprints = (
        unresolved.groupBy("high", "low")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .filter("source_id < last_id")
    )
    return (
        join_lookup(unresolved, shared_fingerprints, ["high", "low"], "inner")
        .filter("source_id < doc_id")
        .select(*DOC_KEY, "source_id", F.explode("starts").alias("start_word"))
        .withColumn("end_word", F.col("start_word") + rules.min_words)
    )


def _deduplicate_regions(verification_results: DataFrame) -> DataFrame:
    """Return the ambiguous regions, dropping exact duplicates of an earlier document's regions."""
    fingerprint_cols = {"high": F.xxhash64("shingles"), "low": F.hash("shingles")}
    regions = verification_results.select(*DOC_KEY, F.inline("regions")).withColumns(
        fingerprint_cols
    )
    first_ids = regions.groupBy(*fingerprint_cols).agg(
        F.min("doc_id").alias("first_id")
    )
    regions = join_lookup(regions, first_ids, list(fingerprint_cols), "inner").filter(
        "doc_id <= first_id"
    )
    return regions.select(*DOC_KEY, "origin", "shingles", "words")


def _find_remaining_near_matches(
    regions: DataFrame, found: DataFrame, texts: DataFrame, rules: PassageMatchConfig
) -> Iterator[DataFrame]:
    """Materialize and yield, for each pass, the passages that additional sources add to ``found``.

    A shingle is dropped from ``known`` once all its sources have been checked. A passage is thus
    resolved once it is removed or has too few shingles left, and a common phrase cannot keep it
    pending.
    """
    region_key = [*DOC_KEY, "origin"]
    next_shingles = F.slice("shingles", 2, F.size("shingles")).alias("next")
    shingle_pairs = F.arrays_zip(F.col("shingles").alias("shingle"), next_shingles)
    postings = repartition_for_fanout(regions, region_key).select(
        *region_key, F.posexplode(shingle_pairs).alias("at", "step")
    )
    postings = postings.select(*region_key, "at", "step.*").fillna(0, "next")
    shingle_stats = materialize(
        postings.groupBy("shingle")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.count("*").alias("uses"),
            (F.min("next") == F.max("next")).alias("chained"),
        )
        .filter("first_id < last_id")
        .drop("last_id")
    )
    postings = materialize_and_discard(
        postings.drop("next").join(shingle_stats, "shingle"), shingle_stats
    )
    known = postings.filter("first_id < doc_id").groupBy(*region_key)
    known = known.agg(F.collect_list(F.struct("at", "uses", "chained")).alias("known"))
    pending = regions.join(known, region_key).withColumn("cut", F.array())
    materialized, self_repeats = regions, []
    for quota in _QUOTAS:
        spans = F.collect_set(F.struct("start_word", "end_word")).alias("spans")
        pending = pending.join(
            found.groupBy(*DOC_KEY).agg(spans), list(DOC_KEY), "left"
        )
        removed_spans = F.coalesce(F.concat("cut", "spans"), "cut").alias("cut")
        pending = pending.select(*region_key, "words", "known", removed_spans).filter(
            _has_unresolved_span(rules)
        )
        emit_pending = partial(_emit_pending_region, quota=quota, rules=rules)
        pending = materialized = materialize_and_discard(
            map_rows(pending, emit_pending, _PENDING_REGION_SCHEMA), materialized
        )
        if pending.isEmpty():
            break
        self_repeats = self_repeats or [
            _materialize_self_repeats(pending, postings, texts, rules)
        ]
        if not self_repeats[0].isEmpty():
            pending = materialized = materialize_and_discard(
                _drop_resolved_regions(pending, self_repeats[0], rules), materialized
            )
            if pending.isEmpty():
                break
        found = _run_additional_source_pass(pending, postings, texts, quota, rules)
        yield found
    discard(materialized, postings, *self_repeats)


def _has_unresolved_span(rules: PassageMatchConfig) -> Column:
    """Check that a region's known shingles span a full passage not covered by one removed span."""
    start = F.col("origin") + F.array_min("known.at")
    end = F.col("origin") + F.array_max("known.at") + rules.shingle_words
    is_removed = F.exists(
        "cut", lambda span: (span["start_word"] <= start) & (end <= span["end_word"])
    )
    return (end - start >= rules.min_words) & ~F.coalesce(is_removed, F.lit(False))


def _materialize_self_repeats(
    pending: DataFrame, postings: DataFrame, texts: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Materialize self-repeating texts, keeping only shingles found anywhere in an earlier source.

    The texts come from :func:`_find_self_repeating_texts`. Only the first source of each shingle is
    needed, so no text pairs are generated.
    """
    self_repeats = materialize(_find_self_repeating_texts(pending, texts, rules))
    if self_repeats.isEmpty():
        return self_repeats
    query_shingles = self_repeats.select(
        *DOC_KEY, F.explode("shingles").alias("shingle")
    )
    source_ids = materialize(
        _filter_by_keys(postings, query_shingles, "shingle").select("doc_id").distinct()
    )
    source_shingles = _filter_by_keys(
        _explode_shingles(_filter_by_keys(texts, source_ids, "doc_id"), rules),
        query_shingles,
        "shingle",
    )
    first_ids = source_shingles.groupBy("shingle").agg(F.min("id").alias("first_id"))
    seen_shingles = (
        join_lookup(query_shingles, first_ids, ["shingle"], "inner")
        .filter("first_id < doc_id")
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("shingle").alias("shingles"))
    )
    return materialize_and_discard(
        self_repeats.drop("shingles").join(seen_shingles, list(DOC_KEY)),
        self_repeats,
        source_ids,
    )


def _drop_resolved_regions(
    pending: DataFrame, self_repeats: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Drop the regions of texts from :func:`_materialize_self_repeats` with no more to remove."""
    self_repeats = _join_removed_spans(self_repeats.drop("cut"), pending)
    resolved = map_rows(
        self_repeats, partial(_emit_if_resolved, rules=rules), DOC_KEY_SCHEMA
    )
    return pending.join(resolved, list(DOC_KEY), "anti")


def _find_self_repeating_texts(
    pending: DataFrame, texts: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Return the full texts of pending documents with a self-repeat that is not fully removed."""
    pending_texts = _join_removed_spans(
        _filter_by_keys(texts, pending, "doc_id"), pending
    )
    return map_rows(
        pending_texts,
        partial(_emit_if_self_repeating, rules=rules),
        _SELF_REPEAT_SCHEMA,
    )


def _join_removed_spans(texts: DataFrame, pending: DataFrame) -> DataFrame:
    removed_spans = pending.groupBy(*DOC_KEY).agg(F.first("cut").alias("cut"))
    return repartition_for_fanout(texts.join(removed_spans, list(DOC_KEY)), DOC_KEY)


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df``, broadcasting a small key set to avoid a shuffle."""
    keys = keys_df.select(key).distinct()
    key_count = keys_df.agg(F.approx_count_distinct(key)).first()[0]
    return rows.join(
        F.broadcast(keys) if key_count <= BROADCAST_ROWS else keys, key, "semi"
    )


def _explode_shingles(texts: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    """Return one row per ``shingle`` of each text, with the text's ``id``."""
    shingled = map_batches(
        texts, partial(_shingle_batch, rules=rules), "id long, shingles array<long>"
    )
    return shingled.select("id", F.explode("shingles").alias("shingle"))


def _run_additional_source_pass(
    pending: DataFrame,
    postings: DataFrame,
    texts: DataFrame,
    quota: int,
    rules: PassageMatchConfig,
) -> DataFrame:
    """Materialize the passages added by one pass.

    A text is compared with its sources in ascending id order, and each round sees the spans removed
    by earlier rounds. The result is therefore independent of the number of rounds.
    """
    probes = materialize(_merge_probes(pending))
    shingle_sources = materialize(
        _select_shingle_sources(_filter_by_keys(postings, probes, "shingle"), quota)
    )
    relevant_ids = shingle_sources.select("source.doc_id").union(
        pending.select("doc_id")
    )
    texts = materialize(_filter_by_keys(texts, relevant_ids, "doc_id"))
    initial_spans, found = pending.select(*DOC_KEY, F.inline("cut")), []
    # Matches only show which shingles a source lacks when the pass includes all sources.
    use_prefilter = quota == _QUOTAS[-1]
    self_repeats = (
        materialize(_find_self_repeating_texts(pending, texts, rules))
        if use_prefilter
        else None
    )
    select_candidates = partial(
        _select_region_candidates, screens=use_prefilter, rules=rules
    )
    for round_filter in _turns(
        probes,
        shingle_sources,
        max(_MATCHES_PER_ROW * postings.count(), _MATCHES_PER_ROUND),
    ):
        removed_spans = reduce(
            DataFrame.unionByName,
            [part.drop("source_id") for part in found],
            initial_spans,
        )
        round_sources = shingle_sources.filter(round_filter)
        if use_prefilter:
            regions = _add_self_repeat_sources(
                pending, self_repeats, probes, round_sources, texts, rules
            )
        else:
            regions = pending.withColumns(
                {name: F.slice(name, 1, 0) for name in _PREFILTER_COLUMNS}
            )
        cogrouped = _further_candidates(probes, round_sources, regions)
        selected = map_cogrouped_rows(
            pending.sparkSession,
            cogrouped,
            select_candidates,
            _ADDITIONAL_CANDIDATE_SCHEMA,
        )
        candidates = materialize_and_discard(
            _group_candidates_with_spans(selected, removed_spans),
            *([regions] if use_prefilter else []),
        )
        owner_ids = F.explode(F.array_append("candidates.source_id", F.col("doc_id")))
        owner_ids = candidates.select(owner_ids.alias("doc_id"))
        with_blocks = _with_blocks(
            candidates, _filter_by_keys(texts, owner_ids, "doc_id"), rules
        )
        new_passages = map_rows(
            with_blocks,
            partial(_emit_additional_passages, rules=rules),
            _PASSAGE_SCHEMA,
        )
        found = [
            materialize_and_discard(
                reduce(DataFrame.unionByName, found, new_passages), candidates, *found
            )
        ]
    discard(probes, shingle_sources, texts, *([self_repeats] if use_prefilter else []))
    return found[0]


def _add_self_repeat_sources(
    pending: DataFrame,
    self_repeats: DataFrame,
    probes: DataFrame,
    offers: DataFrame,
    texts: DataFrame,
    rules: PassageMatchConfig,
) -> DataFrame:
    """Materialize the regions, adding the sources that pass the prefilter for self-repeating texts.

    A self-repeat, such as one word repeated many times, can match a few words anywhere in a source.
    Those words may lie outside the regions of either text, where no shingle match reveals them, so
    the prefilter runs on the full texts.
    """
    sources = offers.join(
        probes.join(self_repeats, "doc_id", "semi"), "shingle", "semi"
    )
    sources = _filter_by_keys(texts, sources.select("source.doc_id"), "doc_id")
    query_shingles = self_repeats.select(
        *DOC_KEY, F.explode("shingles").alias("shingle")
    )
    source_shingles = _filter_by_keys(
        _explode_shingles(sources, rules), query_shingles, "shingle"
    )
    posting_lists = source_shingles.groupBy("shingle").agg(
        F.collect_set("id").alias("source_ids")
    )
    cogrouped = _cogroup_by_keys(
        self_repeats.drop("shingles"),
        query_shingles.join(posting_lists, "shingle"),
        DOC_KEY,
    )
    prefilter = partial(_filter_self_repeat_sources, rules=rules)
    schema = f"{DOC_KEY_SCHEMA}, passed array<long>"
    passed = map_cogrouped_rows(pending.sparkSession, cogrouped, prefilter, schema)
    return materialize(pending.drop("passed").join(passed, list(DOC_KEY), "left"))


def _cogroup_by_keys(
    rows: DataFrame, other_rows: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    # Both sides may derive from the same table, so re-alias one to avoid ambiguous columns.
    rows = repartition_for_fanout(rows.toDF(*rows.columns), keys)
    return rows.groupBy(*keys).cogroup(
        repartition_for_fanout(other_rows, keys).groupBy(*keys)
    )


def _turns(probes: DataFrame, offers: DataFrame, ties_per_turn: int) -> list[Column]:
    """Return one filter per round, splitting all source ids into ascending ranges.

    Each range produces at most roughly ``ties_per_turn`` matches.
    """
    source_id = F.col("source.doc_id")
    probe_counts = offers.join(probes.groupBy("shingle").count(), "shingle")
    match_counts = probe_counts.groupBy(source_id.alias("source_id")).agg(
        F.sum("count").alias("ties")
    )
    total_matches, avg_matches = match_counts.agg(F.sum("ties"), F.avg("ties")).first()
    num_rounds = -(-(total_matches or 0) // ties_per_turn)
    if num_rounds <= 1:
        return [F.lit(True)]
    weight = F.ceil(F.col("ties") / avg_matches).cast("int")
    weighted = match_counts.select(
        F.explode(F.array_repeat("source_id", weight)).alias("source_id")
    )
    quantiles = [i / num_rounds for i in range(1, num_rounds)]
    boundaries = sorted(
        set(weighted.agg(F.percentile_approx("source_id", quantiles)).first()[0])
    )
    inner_ranges = [
        (source_id > low) & (source_id <= high) for low, high in pairwise(boundaries)
    ]
    return [source_id <= boundaries[0], *inner_ranges, source_id > boundaries[-1]]


def _select_shingle_sources(postings: DataFrame, quota: int) -> DataFrame:
    """Return each shingle's sources, sampling up to ``quota`` early ones if it exceeds that."""
    span = F.max("at") - F.min("at")
    shingle_sources = (
        postings.withColumn("at", F.col("origin") + F.col("at"))
        .groupBy("shingle", "uses", "doc_id")
        .agg(F.min("at").alias("at"), span.alias("span"))
    )
    # Sources share hash buckets only when the shingle exceeds the quota. Each document has one row
    # per shingle, so min_by takes the position and the span from the same row.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(quota))
    bucket = F.when(F.col("uses") > quota, hash_bucket).otherwise(F.col("doc_id"))
    earliest = (
        F.min_by(name, "doc_id").alias(name) for name in ("doc_id", "at", "span")
    )
    sampled = shingle_sources.groupBy("shingle", "uses", bucket).agg(
        F.struct(*earliest).alias("source")
    )
    return sampled.select("shingle", "uses", "source")


def _merge_probes(pending: DataFrame) -> DataFrame:
    """Merge the probes of a repeated shingle into one whose range spans all its occurrences."""
    region_key = ["doc_id", "origin", "lots"]
    probes = repartition_for_fanout(pending, ["doc_id"]).select(
        *region_key, F.inline("probes")
    )
    return probes.groupBy(*region_key, "shingle").agg(
        F.min("at").alias("at"),
        F.sum("size").alias("size"),
        (F.min("first") - (F.max("at") - F.min("at"))).alias("first"),
        F.max("last").alias("last"),
        F.min("needed").alias("needed"),
    )


def _further_candidates(
    probes: DataFrame, offers: DataFrame, pending: DataFrame
) -> PandasCogroupedOps:
    """Cogroup each pending region with its probes and their posting lists, one group per bucket."""
    bucket = F.pmod(F.hash("source.doc_id"), F.col("lots")).alias("lot")
    posting_lists = (
        offers.join(probes.select("shingle", "lots").distinct(), "shingle")
        .groupBy("shingle", "lots", bucket)
        .agg(
            F.collect_list("source").alias("all"),
            F.min("source.doc_id").alias("first_id"),
        )
        .withColumns({"source_ids": F.col("all.doc_id"), "places": F.col("all.at")})
        .withColumn("spans", F.col("all.span"))
        .drop("all")
    )
    keys = ["doc_id", "origin", "lots", "lot"]
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("lots") - 1))
    regions = pending.withColumn("lot", all_buckets)
    regions = regions.select(*keys, "words", "known", "cut", "probes", "passed")
    # Skip regions whose prefilter rejected every source, and posting lists with no earlier source.
    regions = regions.filter("passed IS NULL OR size(passed) > 0")
    probes = probes.join(
        regions.select("doc_id", "origin"), ["doc_id", "origin"], "semi"
    )
    matches = probes.join(posting_lists, ["shingle", "lots"]).filter(
        "first_id < doc_id"
    )
    return _cogroup_by_keys(regions, matches, keys)


def _group_candidates_with_spans(
    candidates: DataFrame, removed_spans: DataFrame
) -> DataFrame:
    """Return one row per document with all its candidates and the spans already removed."""
    span = F.struct("text_hash", "start_word", "end_word")
    return (
        candidates.groupBy("doc_id")
        .agg(F.flatten(F.collect_list("candidates")).alias("candidates"))
        .join(
            removed_spans.groupBy("doc_id").agg(F.collect_set(span).alias("cut")),
            "doc_id",
            "left",
        )
    )


def _compute_windows(batch: pa.RecordBatch, rules: PassageMatchConfig) -> Columns:
    """Compute windows for all hashes. ``again`` flags repeats of a signature within a document."""
    shingles, offsets = hash_text_shingles(batch["text"], rules.shingle_words)
    forest = CartesianForest(offsets)

    all_windows = []
    seeds = np.arange(1, rules.hashes + 1, dtype=np.uint64)
    for multiplier in mix64(seeds * GOLDEN_RATIO_64) | np.uint64(1):
        hashes = shingles * multiplier
        windows = forest.windows(hashes, rules.width)
        all_windows.append(
            [hashes[offsets[windows.text] + windows.anchor].view(np.int64), *windows]
        )
    all_windows = np.concatenate(all_windows, axis=1)

    signature, text_idx, anchor, first, last = all_windows[
        :, np.lexsort(all_windows[:2])
    ]
    is_repeat = np.zeros(len(signature), bool)
    is_repeat[1:] = (signature[1:] == signature[:-1]) & (text_idx[1:] == text_idx[:-1])
    return (
        signature,
        batch["doc_id"].take(text_idx),
        anchor,
        anchor - first,
        last - first + 1,
        is_repeat,
    )


def _overlay_windows(batch: pa.RecordBatch, rules: PassageMatchConfig) -> Columns:
    table = batch["matches"].flatten().to_numpy().reshape(-1, 8).T.copy()
    text_idx = np.repeat(
        np.arange(batch.num_rows), batch["matches"].value_lengths().to_numpy() // 8
    )
    signature, (was_seen, has_many_sources), matches = (
        table[0],
        table[1:3] == 1,
        table[3:],
    )
    matches[[0, 1, 2, 4]] += text_idx * TEXT_STRIDE
    is_self_match = matches[3] == batch["doc_id"].to_numpy()[text_idx]
    candidates, seen_ranges = join_intervals(
        matches[:, was_seen], is_self_match[was_seen], rules
    )
    group_by_text = partial(_group_structs_by_text, batch.num_rows)
    return (
        batch["doc_id"],
        group_by_text(["source_id", "shift", "first", "last"], candidates),
        group_by_text(["first", "last"], seen_ranges),
        group_by_text(
            ["first", "last"], find_ambiguous_ranges(matches, has_many_sources, rules)
        ),
        group_by_text(
            ["signature", "anchor", "again"],
            find_mixed_source_pairs(signature, matches, rules),
        ),
    )


def _group_structs_by_text(
    texts: int, names: list[str], columns: Sequence[np.ndarray]
) -> pa.Array:
    """Build a list of structs per text, converting positions back to offsets within that text."""
    fields = dict(zip(names, columns))
    position_fields = [name for name in ("first", "last", "anchor") if name in fields]
    text_idx = fields[position_fields[-1]] // TEXT_STRIDE
    fields |= {name: fields[name] - text_idx * TEXT_STRIDE for name in position_fields}
    order = np.argsort(text_idx, kind="stable")
    structs = pa.StructArray.from_arrays(
        [field[order] for field in fields.values()], names
    )
    return pa.ListArray.from_arrays(
        text_idx[order].searchsorted(np.arange(texts + 1)), structs
    )


def _blocks(batch: pa.RecordBatch) -> Columns:
    """Lowercase texts and split them into blocks of ``BLOCK_WORDS`` words, preserving whitespace."""
    padded = pc.binary_join_element_wise(batch["text"].cast(pa.binary()), b"", b" ")
    _, offsets, data = pc.ascii_lower(padded.view(pa.string())).buffers()
    offsets = np.frombuffer(offsets, np.int32, batch.num_rows + 1)
    word_starts = _find_word_starts(np.frombuffer(data, np.uint8, offsets[-1]))
    first_word_idx = word_starts.searchsorted(offsets)
    block_counts = -(-np.diff(first_word_idx) // BLOCK_WORDS)
    text_idx, block_idx = expand_ranges(np.zeros_like(block_counts), block_counts)
    boundaries = np.append(
        word_starts[first_word_idx[text_idx] + block_idx * BLOCK_WORDS], offsets[-1]
    ).astype(np.int32)
    boundaries[0] = 0
    words = pa.Array.from_buffers(
        pa.binary(), len(text_idx), [None, pa.py_buffer(boundaries), data]
    )
    return (
        batch["doc_id"].take(text_idx),
        batch["text_hash"].take(text_idx),
        block_idx,
        words,
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    is_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    return np.flatnonzero(is_word > np.append(False, is_word[:-1]))


def _build_excerpts(
    blocks: list[tuple], rules: PassageMatchConfig
) -> dict[tuple, Excerpt]:
    blocks_by_text = defaultdict(dict)
    for owner_id, text_hash, block_idx, words in blocks:
        blocks_by_text[owner_id, text_hash][block_idx] = words
    return {key: Excerpt(blocks_by_text[key], rules) for key in sorted(blocks_by_text)}


def _verify_document(
    doc_id: int,
    candidates: list,
    familiar: list,
    contested: list,
    blocks: list[tuple],
    rules,
) -> Iterator[tuple]:
    excerpts = _build_excerpts(blocks, rules)
    sources = [(key[0], excerpts[key]) for key in sorted(excerpts) if key[0] != doc_id]
    candidates = sorted(merge_candidates(candidates))
    for (owner_id, text_hash), excerpt in excerpts.items():
        if owner_id == doc_id:
            regions = []
            for first, last in contested:
                origin, shingles = excerpt.between(first, last)
                if len(shingles) >= rules.width:
                    words = excerpt.text(origin, last + rules.min_words)
                    regions.append((origin, shingles.view(np.int64), words))
            yield doc_id, text_hash, *verify_candidates(
                excerpt, sources, candidates, familiar, rules
            ), regions


def _emit_additional_passages(
    doc_id: int, candidates: list[tuple], cut: list[tuple], blocks: list[tuple], rules
) -> Iterator[tuple]:
    excerpts = _build_excerpts(blocks, rules)
    excerpts_by_doc = defaultdict(list)
    for (owner_id, _), excerpt in excerpts.items():
        excerpts_by_doc[owner_id].append(excerpt)
    for (owner_id, text_hash), excerpt in excerpts.items():
        if owner_id == doc_id:
            spans = [span[1:] for span in cut if span[0] == text_hash]
            for passage in find_additional_passages(
                excerpt, excerpts_by_doc, sorted(candidates), spans, rules
            ):
                yield doc_id, text_hash, *passage


def _emit_pending_region(
    doc_id: int,
    text_hash: int,
    origin: int,
    text: bytes,
    known: list,
    cut: list,
    quota,
    rules,
) -> Iterator[tuple]:
    """Yield the region if it has probes, with the known shingles left to check after this pass."""
    words = text.split()
    cut = merge_ranges(cut, gap=0)
    is_removed = _removed_word_mask(len(words), origin, cut)
    if known and not is_removed.all():
        probes, remaining_known = build_pending_probes(
            words, known, is_removed, quota, rules
        )
        if probes:
            counts_by_position = {position: count for position, count, _ in known}
            num_matches = sum(
                {
                    probe[0]: min(counts_by_position[probe[1]], quota)
                    for probe in probes
                }.values()
            )
            num_buckets = 1 << (num_matches // _TIES_PER_LOT).bit_length()
            yield doc_id, text_hash, origin, text, remaining_known, cut, probes, num_buckets, None


def _removed_word_mask(num_words: int, origin: int, cut: list[tuple]) -> np.ndarray:
    is_removed = np.zeros(num_words, bool)
    for start, end in cut:
        is_removed[max(start - origin, 0) : max(end - origin, 0)] = True
    return is_removed


def _emit_if_self_repeating(
    doc_id: int, text_hash: int, text: bytes, cut: list, rules
) -> Iterator[tuple]:
    words = text.lower().split()
    shingles = hash_shingles(words, rules.shingle_words).view(np.int64)
    if has_remaining_self_repeat(
        shingles, _removed_word_mask(len(words), 0, cut), rules
    ):
        yield doc_id, text_hash, text, cut, np.unique(shingles)


def _emit_if_resolved(
    doc_id: int, text_hash: int, text: bytes, earlier: list[int], cut: list, rules
) -> Iterator[tuple]:
    words = text.lower().split()
    shingles = hash_shingles(words, rules.shingle_words).view(np.int64)
    is_known = np.isin(shingles, earlier)
    is_removed = _removed_word_mask(len(words), 0, cut)
    if not may_remove_more_words(shingles, is_known, is_removed, rules):
        yield doc_id, text_hash


def _shingle_batch(batch: pa.RecordBatch, rules: PassageMatchConfig) -> Columns:
    shingles, offsets = hash_text_shingles(batch["text"], rules.shingle_words)
    return batch["doc_id"], pa.ListArray.from_arrays(offsets, shingles.view(np.int64))


def _filter_self_repeat_sources(
    doc_id: int, text_hash: int, text: bytes, cut: list, offered: pa.Table, rules
) -> Iterator[tuple]:
    words = text.lower().split()
    _, row_idx, source_ids, starts, ends = _group_earlier_matches(doc_id, offered)
    prefilter = SourcePrefilter(words, _removed_word_mask(len(words), 0, cut), rules)
    passes = prefilter.passes(offered["shingle"].to_numpy()[row_idx], starts, ends)
    yield doc_id, text_hash, source_ids[starts[passes]]


def _group_earlier_matches(doc_id: int, offered: pa.Table) -> tuple[np.ndarray, ...]:
    """Group the matches with earlier documents by source id.

    Returns each match's index, row and source id, then each group's start and end offsets.
    """
    posting_lists = offered["source_ids"].combine_chunks()
    source_ids = posting_lists.flatten().to_numpy()
    match_idx = np.flatnonzero(source_ids < doc_id)
    match_idx = match_idx[np.argsort(source_ids[match_idx])]
    source_ids = source_ids[match_idx]
    is_boundary = np.ones(len(match_idx) + 1, bool)
    is_boundary[1:-1] = source_ids[1:] != source_ids[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return (
        match_idx,
        posting_lists.value_parent_indices().to_numpy()[match_idx],
        source_ids,
        boundaries[:-1],
        boundaries[1:],
    )


def _select_region_candidates(
    doc_id: int,
    origin: int,
    _lots: int,
    _lot: int,
    text: bytes,
    known: list[tuple],
    cut: list[tuple],
    probes: list[tuple],
    passed: list[int] | None,
    offered: pa.Table,
    screens: bool,
    rules: PassageMatchConfig,
) -> Iterator[tuple]:
    """Yield a region's candidates from earlier sources sharing enough shingles at suitable positions.

    If the prefilter already ran on the full text, ``passed`` lists the sources that may remove more
    words.
    """
    match_idx, probe_idx, source_ids, starts, ends = _group_earlier_matches(
        doc_id, offered
    )
    shingle, size, position, first, last = (
        offered[name].to_numpy() for name in ("shingle", "size", "at", "first", "last")
    )
    min_overlap = np.fmin.reduceat(offered["needed"].to_numpy()[probe_idx], starts)
    selected = np.flatnonzero(np.add.reduceat(size[probe_idx], starts) >= min_overlap)
    if passed is not None:
        selected = selected[np.isin(source_ids[starts[selected]], passed)]
    elif screens and len(selected):
        words = text.split()
        prefilter = SourcePrefilter(
            words, _removed_word_mask(len(words), origin, cut), rules, probes, known
        )
        selected = selected[
            prefilter.passes(shingle[probe_idx], starts[selected], ends[selected])
        ]
    if len(selected):
        _, keep_idx = expand_ranges(starts[selected], ends[selected])
        match_idx = match_idx[keep_idx]
        probe_idx = probe_idx[keep_idx]
        source_position, span = (
            offered[name].combine_chunks().flatten().to_numpy()
            for name in ("places", "spans")
        )
        shift = source_position[match_idx] - origin - position[probe_idx]
        last = origin + last[probe_idx] + span[match_idx]
        yield doc_id, _merge_by_source_and_shift(
            source_ids[keep_idx], shift, origin + first[probe_idx], last
        )


def _merge_by_source_and_shift(
    source_ids: np.ndarray, shift: np.ndarray, first: np.ndarray, last: np.ndarray
) -> list:
    """Return one candidate per source and shift, spanning all of that group's start ranges."""
    order = np.lexsort((shift, source_ids))
    source_ids, shift = source_ids[order], shift[order]
    group_starts = np.flatnonzero(
        np.append(True, (source_ids[1:] != source_ids[:-1]) | (shift[1:] != shift[:-1]))
    )
    first, last = np.minimum.reduceat(first[order], group_starts), np.maximum.reduceat(
        last[order], group_starts
    )
    return list(
        zip(
            *(
                column.tolist()
                for column in (
                    source_ids[group_starts],
                    shift[group_starts],
                    first,
                    last,
                )
            )
        )
    )


def _clean_document(
    doc_id: int | None, text: bytes, found: list[tuple]
) -> Iterator[tuple]:
    spans = merge_ranges(((start, end) for _, start, end in found), gap=0)
    if spans:
        word_starts = np.append(
            _find_word_starts(np.frombuffer(text, np.uint8)), len(text)
        )
        boundaries = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
        text = b"".join(
            text[start:end] for start, end in list(pairwise(boundaries))[::2]
        )
    removed_words = sum(end - start for start, end in spans)
    source_ids = sorted({source_id for source_id, _, _ in found})
    yield doc_id, text.decode(errors="replace"), removed_words, spans, source_ids
