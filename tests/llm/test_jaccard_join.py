"""Tests for the grouped prefix join against a brute-force pairwise comparison of shingle sets."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from marketlens.llm import jaccard_join, jobs
from marketlens.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ConnectedComponents,
    run_reference_sql,
    documents,
    random_text,
)
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_rows,
    assert_same_table,
    settings,
    collect_tuples,
)


def reference_shingle_sets(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        width = similarity.shingle_words
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    return [(doc_id, build_shingles(text)) for doc_id, text, _ in rows]


def reference_similar_pairs(
    shingle_sets: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    eligible_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    return [
        (*sorted([left_id, right_id]), overlap / len(left | right))
        for (left_id, left), (right_id, right) in combinations(eligible_docs, 2)
        if (overlap := len(left & right))
        and Fraction(overlap, len(left) + len(right) - overlap)
        >= Fraction(str(similarity.threshold))
    ]


def reference_result(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = reference_shingle_sets(rows, similarity)
    components = ConnectedComponents(
        link[:2] for link in reference_similar_pairs(shingle_sets, similarity)
    )
    return [
        (doc_id, len(shingles), components.of(doc_id))
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate rows with many near-duplicate pairs by repeatedly copying texts with small edits."""
    rng = Random(seed)
    texts = [
        random_text(n_words, seed + n_words).split()
        for n_words in (3, 8, 20, 45, 90, 200)
    ]
    texts += [
        rng.choices(["a", "b", "C", "c"], k=rng.randint(1, 25)) for _ in range(60)
    ]
    for _ in range(300):
        words = list(rng.choice(texts[:6] + texts[66:]))
        for _ in range(rng.randint(0, 1 + len(words) // 25)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 2)] = random_text(
                rng.randint(0, 2), pos
            ).split()
        texts.append(words)
    ids = rng.sample(range(800), len(texts))
    return [(doc_id, " ".join(words), "a") for doc_id, words in zip(ids, texts)]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "similar_documents")
    assert_same_table(jobs.similar_documents(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "similarity, session",
    [(SimilarityConfig(4, 0.85), {}), (SimilarityConfig(2, 0.9), LARGE_INPUT_SETTINGS)],
)
def test_components_match_brute_force_on_near_duplicates_and_edge_cases(
    spark, similarity, session
):
    rows = make_near_duplicates(similarity.shingle_words) + EDGE_CASE_ROWS
    rows += [(1_000 + n, text, "a") for n, (_, text, _) in enumerate(EDGE_CASE_ROWS)]
    with settings(spark, session):
        components_df = find_similar_components(documents(spark, rows), similarity)
        assert_rows(components_df, reference_result(rows, similarity))


def test_prefix_join_finds_all_components_without_anchor_pairs(spark, monkeypatch):
    original_anchor_pairs = jaccard_join._anchor_pairs
    monkeypatch.setattr(
        jaccard_join,
        "_anchor_pairs",
        lambda *args: original_anchor_pairs(*args).limit(0),
    )
    rows = make_near_duplicates(seed=7)
    assert_rows(
        find_similar_components(documents(spark, rows)),
        reference_result(rows, SimilarityConfig()),
    )


def test_large_cluster_is_connected_without_verifying_all_pairs(spark, monkeypatch):
    original_plausible = jaccard_join._plausible
    candidate_counts = []

    def plausible_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.distinct().count())
        return original_plausible(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_plausible", plausible_spy)
    rows = [(n, f"{random_text(200, 1)} copy{n}", "a") for n in range(1_000)]
    assert_rows(
        find_similar_components(documents(spark, rows)),
        [(n, 197, 0) for n in range(1_000)],
    )
    assert sum(candidate_counts) < 5 * len(rows)


def test_pairs_and_link_counts_match_brute_force(spark):
    rows = make_near_duplicates(seed=3) + [
        (n, f"{random_text(40, 1)} copy{n}", "a") for n in range(1_000, 1_020)
    ]
    links = reference_similar_pairs(
        reference_shingle_sets(rows, SimilarityConfig()), SimilarityConfig()
    )
    exact_groups = ConnectedComponents(
        (left_id, right_id) for left_id, right_id, jaccard in links if jaccard == 1
    )
    canonical_links = [
        link
        for link in links
        if link[:2] == (exact_groups.of(link[0]), exact_groups.of(link[1]))
    ]
    link_counts = Counter(doc_id for link in links for doc_id in link[:2])
    assert 100 < len(canonical_links) < len(links)
    with settings(spark, LARGE_INPUT_SETTINGS):
        result = find_similar_pairs(documents(spark, rows))
        assert_rows(result.links, canonical_links)
        assert_rows(
            result.membership,
            [(n, exact_groups.of(n), link_counts[n]) for n, _, _ in rows],
        )


def test_find_similar_pairs_handles_edge_case_rows(spark):
    result = find_similar_pairs(
        documents(spark, [*EDGE_CASE_ROWS, (1, f"{random_text(70, 903)} more", "a")])
    )
    assert_rows(result.links, [(1, 903, 66 / 67)])
    link_counts = Counter({1: 2, 903: 2, 904: 1})
    ids = [1, *(doc_id for doc_id, _, _ in EDGE_CASE_ROWS)]
    assert_rows(
        result.membership, [(doc_id, doc_id, link_counts[doc_id]) for doc_id in ids]
    )


def test_deduplication_keeps_lowest_id_row_per_group_unchanged(spark):
    words = random_text(14, 1).split()
    retained_rows = [
        (1, " ".join(words), None),
        (7, " ".join(words[3:]), "a"),
        (8, None, "a"),
    ]
    retained_rows += [(9, "", "a"), (None, "same", "a"), (None, "same", "a")]
    # Sharing 8 of the first text's 10 shingles meets the threshold exactly; sharing 7 is below it.
    duplicate_rows = [retained_rows[0], (5, " ".join(words[:12]), "b")]
    deduped_df = drop_near_duplicates(documents(spark, duplicate_rows + retained_rows))
    assert_rows(deduped_df, collect_tuples(documents(spark, retained_rows)))


def test_empty_input_returns_no_components(spark):
    assert find_similar_components(documents(spark, [])).collect() == []


def test_empty_input_returns_no_pairs(spark):
    assert [df.collect() for df in find_similar_pairs(documents(spark, []))] == [[], []]
