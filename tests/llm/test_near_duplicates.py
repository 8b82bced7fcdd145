import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from gaugeline.llm import near_duplicates, queries
from gaugeline.llm.chosen_paths import ChosenPaths, Subtree
from gaugeline.llm.components import connected_components
from gaugeline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from gaugeline.llm.tables import load_corpus_table
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_shuffled_df


def expected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups.update(dict.fromkeys(merged := groups[src] | groups[dst], merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_near_duplicates(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    def are_similar(smaller, larger):
        return (
            smaller
            and 5 * len(smaller) >= 4 * len(larger)
            and 100 * len(smaller & larger) >= 80 * len(smaller | larger)
        )

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    pairs = combinations(sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2)
    components = expected_components(
        shingles, [(a, b) for a, b in pairs if are_similar(shingles[a], shingles[b])]
    )
    return [
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    ]


def generate_variants(text, count, max_edits, seed):
    rng = random.Random(seed)
    for i in range(count):
        words = text.split()
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


TEXTS = [
    *EDGE_CASE_TEXTS,
    *(text and text.upper() for text in EDGE_CASE_TEXTS),
    numbered_words(0, 104),
    numbered_words(0, 84),
    numbered_words(1000, 1104),
    numbered_words(1000, 1083),
    *(numbered_words(2000 + 9 * step, 2100 + 9 * step) for step in range(12)),
    *generate_variants(generate_text(100, 1), 70, 4, seed=1),
    *generate_variants(generate_text(260, 2), 30, 12, seed=2),
    *generate_variants(generate_text(50_000, 3), 2, 99, seed=3),
    *(generate_text(20, 4) + " " + generate_text(12, seed) for seed in range(5, 45)),
]


@pytest.mark.parametrize(
    "paths",
    [ChosenPaths(leaf_size=2), ChosenPaths(leaf_size=3, task_size=12, depth=2)],
    ids=["in_tasks", "crowded"],
)
def test_groups_match_brute_force(spark, paths):
    assert_same_rows(
        near_duplicate_groups(documents(spark, TEXTS), paths),
        brute_force_near_duplicates(enumerate(TEXTS), 5),
    )


def test_finds_matches_masked_by_false_positive_candidates(
    spark, monkeypatch, spread_out
):
    monkeypatch.setattr(near_duplicates, "_MAX_BITMAP_BITS", 8)
    texts = list(generate_variants(generate_text(100, 1), 40, 6, seed=4))
    groups = near_duplicate_groups(
        documents(spark, texts), ChosenPaths(depth=1, task_size=20)
    )
    assert_same_rows(groups, brute_force_near_duplicates(enumerate(texts), 5))


def test_trees_reach_target_recall_at_similarity_threshold(spark):
    texts = [
        numbered_words(1000 * pair, 1000 * pair + length)
        for pair in range(400)
        for length in (54, 44)
    ]
    paths = ChosenPaths(miss_rate=0.1)
    n_duplicates = (
        near_duplicate_groups(documents(spark, texts), paths).filter("NOT kept").count()
    )
    assert paths.n_trees == 1 and 0.9 * 400 <= n_duplicates < 400


def test_groups_near_duplicates_but_not_texts_that_only_share_a_passage(spark):
    texts = [
        f"{numbered_words(0, 25)} {numbered_words(100 * i, 100 * i + 45)}"
        for i in range(1, 400)
    ]
    texts += [f"{text} and a few more words" for text in texts[::9]]
    docs = documents(spark, texts)
    paths = ChosenPaths(depth=2, leaf_size=8, task_size=100)
    assert_same_rows(
        near_duplicate_groups(docs, paths),
        brute_force_near_duplicates(enumerate(texts), 5),
    )


def test_comparisons_scale_near_linearly_for_texts_sharing_a_passage(
    spark, monkeypatch
):
    paths = ChosenPaths(leaf_size=16)
    original_least_difference = Subtree._least_difference
    comparison_counts = []

    def count_comparisons(node, member, larger_members):
        comparison_counts[-1] += len(larger_members)
        return original_least_difference(node, member, larger_members)

    texts = [
        f"{numbered_words(0, 25)} {numbered_words(100 * i, 100 * i + 35)}"
        for i in range(1, 4001)
    ]
    signatures = near_duplicates._compute_signatures(documents(spark, texts), paths)
    members = signatures.selectExpr(
        "n_shingles", "doc_id", "doc_id AS component", "tokens", "bitmap"
    ).toArrow()
    monkeypatch.setattr(Subtree, "_least_difference", count_comparisons)
    for size in (500, 4000):
        comparison_counts.append(0)
        node = Subtree(
            members.slice(0, size).to_struct_array().combine_chunks(),
            paths,
            spanning=True,
        )
        assert not [pair for root in range(paths.n_roots) for pair in node.pairs(root)]
    assert 0 < comparison_counts[1] < 12 * comparison_counts[0]


def test_deep_trees_maintain_recall_despite_token_reuse():
    paths = ChosenPaths()
    token_matches = (
        np.random.default_rng(0).random((paths.n_roots + paths.n_tokens, 20_000)) < 0.8
    )

    def survives(branch, levels):
        same_bucket = token_matches[
            branch if branch < paths.n_roots else paths.n_roots + paths.token_of(branch)
        ]
        child = paths.first_child(branch)
        return (
            same_bucket
            & (survives(child, levels - 1) | survives(child + 1, levels - 1))
            if levels
            else same_bucket
        )

    missed = np.array(
        [
            ~(survives(root, 11) | survives(root + 1, 11))
            for root in range(0, paths.n_roots, 2)
        ]
    )
    assert (
        missed.mean() == pytest.approx(1 / 16, abs=0.002)
        and not missed.all(axis=0).any()
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(60, 1)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (5, None),
        (6, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        make_shuffled_df(spark, rows, "doc_id BIGINT, text STRING"),
        "id",
        "kept",
        "count",
    ).repartition(3)
    deduplicated = drop_near_duplicates(
        docs.select("text", "id", "doc_id", "kept", "count")
    )
    assert_same_rows(
        deduplicated, [(text, "own", doc_id, "own", "own") for doc_id, text in rows[2:]]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (2**62, 2**62 + 1),
        (4000, 4000),
    ]
    expected = expected_components({node for edge in edges for node in edge}, edges)
    components = connected_components(
        make_shuffled_df(spark, edges, "a BIGINT, b BIGINT"), edges_per_task=80
    )
    assert_same_rows(
        components,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )


def test_stored_document_groups_match_brute_force(spark, stored_tables):
    rows = to_tuples(
        load_corpus_table(spark, stored_tables, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicates(spark, stored_tables),
        brute_force_near_duplicates(rows, 4),
    )
