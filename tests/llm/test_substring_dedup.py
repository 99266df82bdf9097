import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import hashing, passage_matching, substring_dedup
from orderlake.llm.compact_windows import CartesianForest
from orderlake.llm.hashing import mix64, hash_shingles
from orderlake.llm.passage_matching import (
    Excerpt,
    PassageMatchConfig,
    SourcePrefilter,
    find_additional_passages,
    build_pending_probes,
    verify_candidates,
)
from orderlake.llm.queries import texts_without_repeated_passages
from orderlake.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.checks import row_counts
from tests.llm.corpora import documents, edge_case_rows, random_text, random_words


def find_exact_duplicate_words(
    texts: dict[int, str], length: int
) -> set[tuple[int, int]]:
    """Return (doc_id, word index) for each word in an n-gram that also occurs in an earlier document."""
    first_seen, repeated = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        for start in range(len(words) - length + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + length]), doc_id)
                < doc_id
            ):
                repeated.update((doc_id, i) for i in range(start, start + length))
    return repeated


def find_near_duplicate_words(target: list[str], source: list[str]) -> set[int]:
    """Return word indices of target passages similar to a source passage with the same first and last shingle."""
    target_shingles, source_shingles = (
        [tuple(t[i : i + 5]) for i in range(len(t) - 4)] for t in (target, source)
    )
    shared = [
        (i, source_shingles.index(shingle))
        for i, shingle in enumerate(target_shingles)
        if shingle in source_shingles
    ]
    repeated = set()
    for (first, source_first), (last, source_last) in combinations(shared, 2):
        if last + 5 - first >= 50:
            target_set = set(target_shingles[first : last + 1])
            source_set = set(source_shingles[source_first : source_last + 1])
            if len(target_set & source_set) / len(target_set | source_set) >= 0.8:
                repeated.update(range(first, last + 5))
    return repeated


def get_removed_words(spark, texts: dict[int, list[str]]) -> dict[int, set[int]]:
    docs = documents(
        spark, ((doc_id, " ".join(text)) for doc_id, text in texts.items())
    )
    removed = defaultdict(set)
    for row in find_repeated_passages(docs).collect():
        removed[row.doc_id].update(range(row.start_word, row.end_word))
    return removed


@pytest.mark.parametrize("distinct", [1, 3, 10_000])
@pytest.mark.parametrize("width", [1, 7, 46])
def test_each_passage_belongs_to_one_window_anchored_at_its_min_hash(distinct, width):
    offsets = np.cumsum([0, 0, 5, 46, 700, 45, 2000, 0])
    hashes = mix64(
        np.random.default_rng(1).integers(1, 1 + distinct, offsets[-1], np.uint64)
    )
    windows = CartesianForest(offsets).windows(hashes, width)
    covered = Counter()
    for text_idx, anchor, first, last in zip(*(column.tolist() for column in windows)):
        text_hashes = hashes[offsets[text_idx] : offsets[text_idx + 1]]
        for start in range(first, last + 1):
            assert (
                start <= anchor < start + width
                and text_hashes[anchor] == text_hashes[start:][:width].min()
            )
            covered[text_idx, start] += 1
    lengths = enumerate(np.diff(offsets).tolist())
    assert covered == Counter(
        (text_idx, i) for text_idx, n in lengths for i in range(n - width + 1)
    )
    assert len(windows.text) < 2.5 * offsets[-1] / width


@pytest.mark.parametrize("vocabulary", [2, 3, 40])
def test_finds_all_exact_repeats_despite_frequent_min_hashes(spark, vocabulary):
    rng = random.Random(vocabulary)
    phrases = [
        random_text(rng.randrange(3, 12), seed, vocabulary) for seed in range(25)
    ]
    texts = {
        doc_id: " ".join(
            (
                rng.choice(phrases)
                if rng.random() < 0.5
                else random_text(4, rng.random(), vocabulary)
            )
            for _ in range(rng.randrange(30))
        )
        for doc_id in range(60)
    }
    config = PassageMatchConfig(min_words=14, shingle_words=3, min_similarity=1.0)
    passages = find_repeated_passages(documents(spark, texts.items()), config).collect()
    covered = {
        (row.doc_id, i) for row in passages for i in range(row.start_word, row.end_word)
    }
    expected = find_exact_duplicate_words(texts, 14)
    assert expected and expected <= covered
    assert all(row.source_id < row.doc_id for row in passages)
    if vocabulary > 10:
        assert covered == expected


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage = random_words(200, seed=1)
    edited = [*passage[:60], "changed", *passage[61:130], "added", *passage[130:]]
    texts = {
        1: f"{random_text(100, 2)} {' '.join(passage)} {random_text(100, 3)}",
        2: f"Before\n{' '.join(passage[20:70]).upper()}\n\nafter  it",
        3: f"{random_text(30, 4)} {' '.join(edited)} {random_text(30, 5)}",
        4: f"{random_text(30, 6)} {' '.join(passage[:49])} {random_text(30, 7)}",
        5: f"{random_text(80, 8)} " * 3,
        6: " ".join(word if i % 10 else "other" for i, word in enumerate(passage)),
    }
    cleaned_df = remove_repeated_passages(documents(spark, texts.items()))
    rows_by_id = {row.doc_id: row for row in cleaned_df.collect()}
    assert rows_by_id[2][1:] == ("Before\nafter  it", 50, [(1, 51)], [1])
    assert rows_by_id[3].removed_words >= 200 and "changed" not in rows_by_id[3].text
    assert rows_by_id[3].text.startswith(random_text(30, 4)) and rows_by_id[
        3
    ].text.endswith(random_text(30, 5))
    for doc_id in (1, 4, 5, 6):
        assert rows_by_id[doc_id][1:] == (texts[doc_id], 0, [], [])


def test_high_recall_for_passages_with_one_changed_word(spark):
    texts = {}
    for pair in range(100):
        passage = random_words(60, seed=pair)
        texts[pair] = " ".join([*random_words(20, pair + 0.1), *passage])
        passage[30] = "changed"
        texts[100 + pair] = " ".join([*passage, *random_words(20, pair + 0.2)])
    matches = row_counts(
        find_repeated_passages(documents(spark, texts.items())), "doc_id", "source_id"
    )
    assert len(matches) >= 97 and all(
        doc_id == 100 + source_id for doc_id, source_id in matches
    )


@pytest.mark.parametrize("phrase_books", [1, 50])
def test_finds_near_duplicate_when_source_shingles_first_occur_elsewhere(
    spark, phrase_books
):
    texts = defaultdict(str)
    for pair in range(100):
        passage = random_words(60, seed=pair)
        for i in range(56):
            texts[i % phrase_books] += " ".join([*passage[i : i + 5], f"{pair}.{i} "])
        texts[100 + pair] = " ".join([*random_words(20, pair + 0.1), *passage])
        passage[30] = "changed"
        texts[200 + pair] = " ".join([*passage, *random_words(20, pair + 0.2)])
    matches = row_counts(
        find_repeated_passages(documents(spark, texts.items())), "doc_id", "source_id"
    )
    assert len(matches) >= 97 and all(
        doc_id == 100 + source_id >= 200 for doc_id, source_id in matches
    )


def test_similarity_covers_whole_passage_when_edits_are_close_together(spark):
    # Synthetic texts and edits.
    edits = [
        lambda text: [*text[:49], text[50], text[49], *text[51:100]],
        lambda text: [*text[:45], "three", "more", "words", *text[45:90]],
        lambda text: [*text[:45], *text[49:94]],
        lambda text: [
            *text[:40],
            text[41],
            text[40],
            *text[42:80],
            "a",
            "b",
            *text[81:125],
        ],
        lambda text: [*text[:25], "a", "b", *text[27:50], "c", "d", *text[52:75]],
    ]
    texts = {}
    for pair, edit in enumerate(edits * 4):
        passage = random_words(130, seed=pair)
        texts[pair] = [*random_words(20, pair + 0.1), *passage]
        texts[100 + pair] = [
            *random_words(70, pair + 0.2),
            *edit(passage),
            *random_words(9, pair + 0.3),
        ]
    expected = {
        100 + pair: find_near_duplicate_words(texts[100 + pair], texts[pair])
        for pair in range(20)
    }
    assert [len(expected[100 + pair]) for pair in range(5)] == [100, 93, 90, 126, 0]
    assert get_removed_words(spark, texts) == {
        doc_id: removed for doc_id, removed in expected.items() if removed
    }


@pytest.mark.parametrize("rivals", [0, 40])
def test_finds_copy_of_edited_copy_despite_earlier_candidate_sources(spark, rivals):
    # Synthetic texts and edits.
    texts, num_chains = {}, 20 if rivals else 100
    for chain in range(num_chains):
        passage = random_words(60, seed=chain)
        for variant in range(rivals + 1):
            texts[100 * chain + variant] = [
                *passage[:22],
                f"version{variant}",
                *passage[23:],
            ]
        passage[22] = "changed"
        texts[100 * chain + 97] = texts[100 * chain + 98] = passage
        texts[100 * chain + 99] = [*passage[:37], "again", *passage[38:]]
    removed = get_removed_words(spark, texts)
    assert [len(removed[100 * chain + 99]) for chain in range(num_chains)] == [
        60
    ] * num_chains


def test_removes_all_brute_force_matches_among_edited_copies(spark):
    # Synthetic texts and edits.
    rng = random.Random(1)
    texts = {0: random_words(70, seed=1)}
    for doc_id in range(1, 40):
        texts[doc_id] = list(texts[rng.randrange(doc_id)])
        for edit in range(rng.randint(1, 2)):
            texts[doc_id][rng.randrange(70)] = f"edit{doc_id}.{edit}"
    removed = get_removed_words(spark, texts)
    for source_id, doc_id in combinations(texts, 2):
        assert (
            find_near_duplicate_words(texts[doc_id], texts[source_id])
            <= removed[doc_id]
        )


def test_frequent_passage_is_attributed_to_first_document(spark):
    texts = [
        f"{random_text(20, doc_id)} {random_text(60, -1.5)} {doc_id}"
        for doc_id in range(400)
    ]
    matches = row_counts(
        find_repeated_passages(documents(spark, enumerate(texts))),
        "doc_id",
        "source_id",
    )
    assert {doc_id for doc_id, source_id in matches if source_id == 0} == set(
        range(1, 400)
    )
    assert len(matches) < 2 * len(texts)


def test_removes_repeated_passages_and_keeps_unique_text_in_corpus(
    spark, corpus_dir, corpus
):
    rows = texts_without_repeated_passages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(corpus)
    removed = defaultdict(set)
    for row in rows:
        words = corpus[row.doc_id].encode().split()
        removed[row.doc_id] = {i for span in row.spans for i in range(*span)}
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed[row.doc_id]
        ]
        assert row.text.encode().split() == remaining_words
        source_words = {
            word
            for source_id in row.source_ids
            for word in corpus[source_id].lower().split()
        }
        shared_count = sum(
            words[i].decode().lower() in source_words for i in removed[row.doc_id]
        )
        assert shared_count >= 0.9 * row.removed_words
    expected = find_exact_duplicate_words(corpus, 50)
    assert expected and all(i in removed[doc_id] for doc_id, i in expected)


def test_edge_case_rows(spark, odd_docs):
    tail = " ".join(edge_case_rows()[-1][1].split()[-60:])
    extra_rows = [
        (7, f"{tail} end"),
        (7, f"{tail} end"),
        (7, f"x y {tail}"),
        (7, "z"),
        (None, tail),
    ]
    docs = odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    unchanged_rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert row_counts(remove_repeated_passages(docs), "doc_id", "text") == Counter(
        [*unchanged_rows, (7, "end"), (7, "end"), (7, "x y "), (7, "z"), (None, tail)]
    )


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()


@pytest.mark.parametrize("vocabulary", [4, 30])
def test_verification_matches_set_jaccard_similarity(vocabulary):
    config = PassageMatchConfig(min_words=12, shingle_words=1)
    rng = random.Random(vocabulary)
    for seed in range(200):
        source = [word.encode() for word in random_words(12, seed, vocabulary)]
        target = [rng.choice([word] * 7 + [b"other", source[0]]) for word in source]
        target[0], target[-1] = source[0], source[-1]
        target_excerpt, source_excerpt = (
            Excerpt({0: b" ".join(text)}, config) for text in (target, [b"x", *source])
        )
        passages, _ = verify_candidates(
            target_excerpt, [(7, source_excerpt)], [(7, 1, -11, 0)], [], config
        )
        is_similar = (
            len(set(target) & set(source)) / len(set(target) | set(source)) >= 0.8
        )
        assert passages == [(7, 0, 12)] * is_similar


def test_batching_candidate_sources_does_not_change_results(spark, monkeypatch):
    rng = random.Random(3)
    variants = [[f"w{i}" for i in range(70)]]
    for copy_idx in range(60):
        variants.append(list(rng.choice(variants)))
        variants[-1][rng.randrange(70)] = f"edit{copy_idx}"
    docs = documents(spark, enumerate(map(" ".join, variants)))
    original_turns = substring_dedup._turns
    original_candidates = substring_dedup._further_candidates
    join_counts = []

    def count_joined_rows(probes, postings, removed_spans):
        join_counts.append(probes.join(postings, "shingle").count())
        return original_candidates(probes, postings, removed_spans)

    monkeypatch.setattr(substring_dedup, "_QUOTAS", substring_dedup._QUOTAS[-1:])
    monkeypatch.setattr(substring_dedup, "_further_candidates", count_joined_rows)
    expected = row_counts(find_repeated_passages(docs))
    total = join_counts.pop()
    monkeypatch.setattr(
        substring_dedup,
        "_turns",
        lambda *args: original_turns(*args[:2], total // 3 + 1),
    )
    assert row_counts(find_repeated_passages(docs)) == expected
    assert (
        len(join_counts) == 3
        and sum(join_counts) == total
        and max(join_counts) < total / 2
    )


def test_prunes_non_matching_sources_before_fetching_blocks(spark, monkeypatch):
    # Synthetic texts made of repeated-word runs. Each shares two runs with all the others.
    texts = {
        doc_id: [word for word in ("the", f"own{doc_id}", "of") for _ in range(60)]
        for doc_id in range(1, 61)
    }
    # Five words of the last text's middle run also occur in document 0, far from any shared run.
    texts[0] = [
        *["the"] * 70,
        *["of"] * 60,
        *random_words(70, 1),
        *["own60"] * 5,
        *random_words(120, 2),
    ]
    original_with_blocks = substring_dedup._with_blocks
    fetched_pairs = []

    def record_fetched_pairs(candidates, *args):
        rows = candidates.select("doc_id", "candidates.source_id").collect()
        fetched_pairs.append(
            {
                (doc_id, source_id)
                for doc_id, source_ids in rows
                for source_id in source_ids
            }
        )
        return original_with_blocks(candidates, *args)

    monkeypatch.setattr(substring_dedup, "_QUOTAS", substring_dedup._QUOTAS[-1:])
    monkeypatch.setattr(substring_dedup, "_with_blocks", record_fetched_pairs)
    removed = get_removed_words(spark, texts)
    assert all(
        removed[doc_id] == {*range(60), *range(120, 180)} for doc_id in range(2, 60)
    )
    assert removed[60] == set(range(180))
    assert fetched_pairs[1:] == [{(60, 0)}]


def test_bucketing_candidate_sources_does_not_change_results(spark, monkeypatch):
    # Synthetic texts and edits.
    passage = random_words(60, seed=1)
    variants = [[*passage[:22], f"version{i}", *passage[23:]] for i in range(30)]
    variants += [
        [*text[:37], f"again{i}", *text[38:]] for i, text in enumerate(variants)
    ]
    docs = documents(spark, enumerate(map(" ".join, variants)))
    monkeypatch.setattr(substring_dedup, "_QUOTAS", substring_dedup._QUOTAS[-1:])
    expected = row_counts(find_repeated_passages(docs))
    monkeypatch.setattr(substring_dedup, "_TIES_PER_LOT", 50)
    assert row_counts(find_repeated_passages(docs)) == expected


@pytest.mark.parametrize("vocabulary", [3, 12, 1000])
def test_source_prefilter_has_no_false_negatives(vocabulary):
    # Synthetic texts and edits.
    config = PassageMatchConfig(min_words=14, shingle_words=3)
    rng = random.Random(vocabulary)
    confusion = Counter()
    for seed in range(300):
        target = [word.encode() for word in random_words(48, seed, vocabulary)]
        rotation = rng.choice([0, rng.randrange(48)])
        is_removed = np.arange(48) < rng.randrange(48)
        source = target[rotation:] + target[:rotation]
        for edit in range(rng.randrange(12)):
            pos = rng.randrange(len(source))
            source[pos : pos + rng.randrange(3)] = [b"edit%d" % edit] * rng.randrange(2)
        target_excerpt, source_excerpt = (
            Excerpt({0: b" ".join(text)}, config) for text in (target, source)
        )
        spans = [(0, is_removed.sum())]
        has_new_match = any(
            find_additional_passages(
                target_excerpt, {7: [source_excerpt]}, [(7, 0, 0, 63)], spans, config
            )
        )

        probes, known = build_pending_probes(
            target, [(i, 2, False) for i in range(46)], is_removed, 2, config
        )
        shared_shingles = np.intersect1d(
            [p[0] for p in probes], hash_shingles(source, 3).view(np.int64)
        )
        prefilter = SourcePrefilter(target, is_removed, config, probes, known)
        confusion[
            has_new_match,
            prefilter.passes(
                shared_shingles, np.array([0]), np.array([len(shared_shingles)])
            ).item(),
        ] += 1
    assert not confusion[True, False] and confusion[True, True]
    assert vocabulary < 1000 or confusion[False, False] > confusion[False, True]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_batched_shingling_matches_per_text_shingling(size):
    # Synthetic texts, including invalid UTF-8.
    edge_cases = [
        b"",
        b" \t\n",
        b" A b\x0bC\x0cd\re  F\n",
        b"\xff a\x1cb \x85 \xa0 \0 c",
        b"x",
    ]
    texts = [
        b"sliced away",
        *edge_cases,
        "É é\u2003e a b c".encode(),
        random_text(80, 1).encode(),
        b"",
    ]
    for length in range(1, len(texts)):
        shingles, offsets = hashing.hash_text_shingles(
            pa.array(texts).slice(1, length), size
        )
        expected = [
            hash_shingles(text.lower().split(), size).tolist()
            for text in texts[1:][:length]
        ]
        assert [
            hashes.tolist() for hashes in np.split(shingles, offsets[1:-1])
        ] == expected


def test_hashes_each_distinct_word_once_per_batch(monkeypatch):
    hash_calls = Counter()
    original_digest = hashing.xxh3_64_intdigest

    def count_hash_calls(word):
        hash_calls[word] += 1
        return original_digest(word)

    monkeypatch.setattr(hashing, "xxh3_64_intdigest", count_hash_calls)
    texts = [random_text(100, seed, 30).encode() for seed in range(20)]
    substring_dedup._compute_windows(
        pa.record_batch({"doc_id": range(20), "text": texts}), PassageMatchConfig()
    )
    assert hash_calls == Counter(set(b" ".join(texts).lower().split()))


def test_batched_window_overlay_matches_per_document_overlay():
    rng = random.Random(1)
    config = PassageMatchConfig(hashes=3)
    rows = []
    for _ in range(60):
        rows.append([])
        for signature in rng.sample(range(40), rng.randrange(1, 30)):
            first = rng.randrange(200)
            flags = rng.choices([0, 1], [1, 3], k=2)
            last = first + rng.randrange(40)
            source = rng.randrange(3), last + rng.randrange(2)
            rows[-1] += [signature, *flags, first, last, last, *source]
    batch = pa.record_batch({"doc_id": range(60), "matches": rows})

    def run_overlay(record_batch):
        return list(
            zip(
                *(
                    column.to_pylist()
                    for column in substring_dedup._overlay_windows(record_batch, config)
                )
            )
        )

    batched = run_overlay(batch)
    assert batched == [run_overlay(batch.slice(row, 1))[0] for row in range(60)]
    assert all(map(any, zip(*batched)))


def test_skips_further_candidates_for_repetitive_texts_with_no_removable_words(
    spark, monkeypatch
):
    # Synthetic texts made of repeated-word runs. Only the last text's middle run occurs earlier.
    texts = {
        doc_id: [word for word in ("the", f"own{doc_id}", "of") for _ in range(60)]
        for doc_id in range(1, 41)
    }
    texts[0] = [
        *["the"] * 70,
        *["of"] * 60,
        *random_words(70, 1),
        *["own40"] * 5,
        *random_words(120, 2),
    ]
    original_candidates = substring_dedup._further_candidates
    probe_doc_ids = set()

    def record_probe_doc_ids(probes, *args):
        probe_doc_ids.update(row.doc_id for row in probes.collect())
        return original_candidates(probes, *args)

    monkeypatch.setattr(substring_dedup, "_further_candidates", record_probe_doc_ids)
    expected = {doc_id: {*range(60), *range(120, 180)} for doc_id in range(1, 40)}
    assert get_removed_words(spark, texts) == expected | {40: set(range(180))}
    assert probe_doc_ids == {40}


@pytest.mark.parametrize("distinct", [4, 12, 60])
def test_may_remove_more_words_requires_enough_distinct_known_shingles(distinct):
    config = PassageMatchConfig(min_words=10, shingle_words=3)
    rng = np.random.default_rng(distinct)
    outcomes = set()
    for _ in range(300):
        shingles = np.repeat(
            rng.integers(distinct, size=20), rng.integers(1, 4, size=20)
        )
        is_known = (rng.random(distinct) < 0.6)[shingles]
        is_removed = np.roll(
            np.arange(len(shingles) + 2) < rng.integers(45), rng.integers(45)
        )
        expected = any(
            not is_removed[first : last + 3].all()
            and 5 * len(set(shingles[span][is_known[span]]))
            >= 4 * len(set(shingles[span]))
            for first, last in combinations(np.flatnonzero(is_known), 2)
            if len(shingles[span := slice(first, last + 1)]) >= config.width
        )
        assert (
            passage_matching.may_remove_more_words(
                shingles, is_known, is_removed, config
            )
            == expected
        )
        outcomes.add(expected)
    assert outcomes == {False, True}


def test_batched_block_splitting_matches_per_text_splitting():
    # Synthetic texts, including invalid UTF-8.
    edge_cases = [
        b"",
        b" \t\n",
        b" A b\x0bC\x0cd\re  F\n",
        b"\xff a\x1cb \x85 \xa0 \0 c",
        b"x",
    ]
    texts = [
        b"sliced away",
        *edge_cases,
        *(random_text(size, 1).encode() for size in (64, 65, 200)),
        b"",
    ]
    ids = range(len(texts))
    batch = pa.record_batch({"doc_id": ids, "text_hash": ids, "text": texts})
    for length in range(1, len(texts)):
        columns = (
            column.tolist()
            for column in substring_dedup._blocks(batch.slice(1, length))
        )
        assert [
            (doc_id, block, text.split()) for doc_id, _, block, text in zip(*columns)
        ] == [
            (doc_id, start // 64, texts[doc_id].lower().split()[start : start + 64])
            for doc_id in ids[1:][:length]
            for start in range(0, len(texts[doc_id].split()), 64)
        ]


@pytest.mark.parametrize("few", [2, 100])
def test_filter_keys_are_broadcast_only_below_row_threshold(
    spark, settings, monkeypatch, few
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(substring_dedup, "BROADCAST_ROWS", few)
    filtered_df = substring_dedup._filter_by_keys(
        spark.range(50), spark.range(500).selectExpr("id % 5 AS id"), "id"
    )
    assert sorted(row.id for row in filtered_df.collect()) == list(range(5))
    assert (
        "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == (few > 5)
