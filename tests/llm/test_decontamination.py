import random

import numpy as np
import pytest

from gaugeline.llm import decontamination, queries
from gaugeline.llm.decontamination import (
    MatchRules,
    PassageIndex,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from gaugeline.llm.tables import load_corpus_table
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_shuffled_df

BENCHMARK_ITEM = "Which of the seven quiet lighthouses, built before the flood, still burns whale oil on Thursdays?"
LONG_BENCHMARK_ITEM = " ".join(f"clause{i} holds" for i in range(40))


def benchmark(spark, *texts):
    return make_shuffled_df(spark, enumerate(texts), "item_id BIGINT, text STRING")


def substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "d", "d" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("seed", range(4))
def test_search_has_no_false_negatives_or_false_positives(monkeypatch, seed):
    monkeypatch.setattr(decontamination, "_STRETCH_CHARS", 300)
    monkeypatch.setattr(decontamination, "_MAX_HITS", 200)
    rng = random.Random(seed)
    rules = MatchRules(q=4, error_rate=0.15, passage_chars=40, min_chars=8)

    def random_letters(n):
        return "".join(rng.choices("abc", k=n))

    passages = [random_letters(n) for n in (8, 13, 27, 40, 40)]
    texts = [
        random_letters(rng.choice([0, 1, 30]))
        + apply_random_edits(rng.choice(passages), n % 8, rng)
        + random_letters(n % 3 * 9)
        for n in range(60)
    ]
    distances = {
        (t, p): substring_edit_distance(passages[p], texts[t])
        for t, p in np.ndindex(len(texts), len(passages))
    }
    expected = {
        (*pair, n)
        for pair, n in distances.items()
        if n <= rules.edit_budget(len(passages[pair[1]]))
    }
    matches = PassageIndex(passages, rules).search(texts)
    assert {tuple(row) for row in matches[:, :3].tolist()} == expected and len(
        expected
    ) > 20
    assert (np.diff(matches[:, 2]) >= 0).all()


@pytest.mark.parametrize("seed", range(4))
def test_search_matches_brute_force_at_all_passage_offsets(monkeypatch, seed):
    monkeypatch.setattr(decontamination, "_STRETCH_CHARS", 150)
    monkeypatch.setattr(decontamination, "_MAX_HITS", 100)
    monkeypatch.setattr(decontamination, "_ALIGNED_AT_ONCE", 50)
    rng = random.Random(seed)
    rules = MatchRules(
        q=4, error_rate=0.15, passage_chars=24, min_chars=8, passage_words=5
    )

    def random_words(n):
        return " ".join(
            "".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(n)
        )

    def brute_force_leak(item, text):
        word_starts = [
            pos for pos in range(len(item)) if pos == 0 or item[pos - 1] == " "
        ]
        ngrams = [
            (start, " ".join(item[start:].split()[:5])) for start in word_starts[:-4]
        ]
        passages = [
            (start, item[start : start + 24]) for start in range(max(len(item) - 23, 1))
        ]
        passages += [(start, ngram) for start, ngram in ngrams if len(ngram) < 24]
        distances = [
            (start, start + len(passage), substring_edit_distance(passage, text))
            for start, passage in sorted(passages)
        ]
        hits = [
            (start, stop, n)
            for start, stop, n in distances
            if n <= rules.edit_budget(stop - start)
        ]
        n_disjoint = sum(
            all(stop <= start for _, stop, _ in hits[:i])
            for i, (start, _, _) in enumerate(hits)
        )
        return hits and (min(n for _, _, n in hits), n_disjoint)

    items = [random_words(n) for n in (4, 7, 16)]
    excerpts = [
        item[start : start + rng.randint(18, 30)]
        for item in items
        for start in range(len(item) - 10)
    ]
    texts = [
        random_words(n % 3)
        + apply_random_edits(excerpt, n % 5, rng)
        + random_words(n % 2)
        for n, excerpt in enumerate(excerpts)
    ]
    texts = [
        " ".join(text.split())
        for text in [*texts, *items, f"{items[2][-24:]} dddd {items[2][:24]}"]
    ]
    expected = {
        (t, i, *leak)
        for t, i in np.ndindex(len(texts), len(items))
        if (leak := brute_force_leak(items[i], texts[t]))
    }
    matches = PassageIndex(items, rules).search(texts)
    assert (
        sorted(map(tuple, matches[:, [0, 1, 2, 4]].tolist())) == sorted(expected)
        and len(expected) > 20
    )


def test_finds_verbatim_excerpt_at_any_offset(spark):
    item = generate_text(70, 6).lower().replace(".", "")
    words = item.split()
    excerpts = [item[start : start + 100] for start in range(len(item) - 99)]
    excerpts += [
        " ".join(words[start : start + 13]) for start in range(len(words) - 12)
    ]
    too_short = [" ".join(words[start : start + 8]) for start in range(len(words) - 7)]
    docs = documents(
        spark,
        [f"First this: {excerpt}, which is all." for excerpt in excerpts + too_short],
    )
    leaks = find_leaks(docs, benchmark(spark, item)).select(
        "doc_id", "n_passages", "edits"
    )
    assert_same_rows(leaks, [(doc_id, 1, 0) for doc_id in range(len(excerpts))])


def test_detects_contamination_despite_case_whitespace_typos_and_truncation(spark):
    contaminated = [
        BENCHMARK_ITEM,
        generate_text(200_000, 1) + BENCHMARK_ITEM.upper().replace(" ", " \n "),
        BENCHMARK_ITEM.replace("seven", "7").replace("flood", "fl00d")
        + generate_text(50, 2),
        generate_text(30, 3) + LONG_BENCHMARK_ITEM[200:370] + generate_text(30, 4),
    ]
    clean = [
        BENCHMARK_ITEM[:50],
        BENCHMARK_ITEM[50:],
        "yes",
        generate_text(500, 5),
        *EDGE_CASE_TEXTS,
    ]
    items = benchmark(spark, BENCHMARK_ITEM, LONG_BENCHMARK_ITEM, "yes", "", None)
    report = contamination_report(
        documents(spark, contaminated + clean), items.union(items)
    )
    expected = [
        (n, n < len(contaminated), int(n < len(contaminated)))
        for n in range(len(contaminated + clean))
    ]
    assert_same_rows(report.drop("n_passages"), expected)


def test_leaks_are_independent_of_benchmark_block_size(spark):
    docs = documents(
        spark, [f"é😀 {BENCHMARK_ITEM}", LONG_BENCHMARK_ITEM + BENCHMARK_ITEM]
    )
    items = benchmark(spark, BENCHMARK_ITEM, LONG_BENCHMARK_ITEM)
    leaks = find_leaks(docs, items)
    assert to_tuples(leaks.filter("doc_id = 0").select("item_id", "edits", "end")) == [
        (0, 0, len(BENCHMARK_ITEM) + 2)
    ]
    assert_same_rows(find_leaks(docs, items, block_passages=4), leaks)


def test_checks_each_row_independently_and_preserves_columns(spark):
    rows = [
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, None),
        (2, "twice"),
        (2, "twice"),
    ]
    docs = with_conflicting_columns(
        make_shuffled_df(spark, rows, "doc_id BIGINT, text STRING"),
        "text_hash",
        "item_id",
        "n_items",
    )
    expected = [(*row, "own", "own", "own") for row in rows if row[1] != BENCHMARK_ITEM]
    assert_same_rows(
        drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEM)), expected
    )
    report = contamination_report(docs, benchmark(spark, BENCHMARK_ITEM)).select(
        "doc_id", "n_passages"
    )
    assert_same_rows(
        report, [(doc_id, int(text == BENCHMARK_ITEM)) for doc_id, text in rows]
    )


def test_empty_tables(spark):
    assert contamination_report(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEM)
    ).isEmpty()
    assert (
        drop_contaminated(documents(spark, [BENCHMARK_ITEM]), benchmark(spark)).count()
        == 1
    )


def test_flags_all_verbatim_matches_in_stored_documents(spark, stored_tables):
    items = [
        text.lower()
        for _, text in to_tuples(load_corpus_table(spark, stored_tables, "benchmark"))
    ]
    rows = to_tuples(
        load_corpus_table(spark, stored_tables, "documents").select("doc_id", "text")
    )
    verbatim = {
        (doc_id,)
        for doc_id, text in rows
        if any(item in text.lower() for item in items)
    }
    flagged = set(
        to_tuples(
            queries.benchmark_contamination(spark, stored_tables)
            .filter("contaminated")
            .select("doc_id")
        )
    )
    assert verbatim <= flagged and 0 < len(flagged) <= 1.2 * len(verbatim)
