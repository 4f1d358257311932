"""Test spaced-seed overlap detection against a brute-force comparison of all alignments."""

import re
from random import Random

import pytest

from tests.llm.support import to_multiset, documents, create_test_df
from tillroll.llm import queries
from tillroll.llm.decontamination import (
    MAX_CONTEXTS,
    OverlapRule,
    find_candidate_pairs,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tillroll.llm.words import Alphabet

PASSAGE = " ".join(f"wört{number}" for number in range(20))


def create_benchmark_df(spark, rows):
    return create_test_df(spark, "item_id bigint, text string", rows)


def has_overlap(document, item):
    for shift in range(-len(item), len(document)):
        matches = [
            0 <= shift + pos < len(document) and document[shift + pos] == word
            for pos, word in enumerate(item)
        ]
        if len(item) >= 8 and any(
            sum(matches[pos : pos + 13]) >= min(len(item), 11)
            for pos in range(len(item))
        ):
            return True
    return False


def test_spaced_seed_overlaps_match_brute_force(spark):
    rng = Random(3)

    def generate_words(count):
        return [f"w{rng.randrange(40)}" for _ in range(count)]

    items = [generate_words(length) for length in (5, 8, 10, 11, 12, 13, 14, 30)]
    texts = []
    for _ in range(300):
        excerpt = rng.choice(items)[rng.choice([0, 0, 1, 3]) :]
        mutated = [word if rng.random() > 0.12 else "other" for word in excerpt]
        texts.append(
            generate_words(rng.randrange(4))
            + mutated
            + generate_words(rng.randrange(4))
        )
    expected = [
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if has_overlap(text, item)
    ]
    assert 50 < len(expected) < 250
    docs = documents(spark, enumerate(map(" ".join, texts)))
    overlaps_df = find_overlaps(
        docs, create_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    assert to_multiset(overlaps_df.select("key.doc_id", "item_id")) == to_multiset(
        expected
    )


def find_overlap_positions(document, item):
    """Return the positions of document words that match the benchmark item in any qualifying overlap."""
    positions = set()
    for shift in range(-len(item), len(document)):
        matches = [
            pos
            for pos, word in enumerate(item, shift)
            if 0 <= pos < len(document) and document[pos] == word
        ]
        for start in matches if len(item) >= 8 else ():
            window = [pos for pos in matches if start <= pos < start + 13]
            positions.update(window if len(window) >= min(len(item), 11) else ())
    return positions


@pytest.mark.parametrize("max_contexts", [0, 3, 1000])
def test_extended_seeds_match_brute_force_item_and_positions(spark, max_contexts):
    rng = Random(4)

    def generate_words(count):
        return [f"w{rng.randrange(6)}" for _ in range(count)]

    prefixes = [generate_words(length) for length in (7, 9, 15)]
    items = [
        generate_words(rng.randrange(2))
        + rng.choice(prefixes)
        + generate_words(rng.randrange(7))
        for _ in range(40)
    ]
    mutated_items = [
        [word if rng.random() > 0.15 else "other" for word in rng.choice(items)]
        for _ in range(200)
    ]
    texts = [
        generate_words(rng.randrange(4)) + mutated + generate_words(rng.randrange(4))
        for mutated in mutated_items
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        overlaps = [find_overlap_positions(text, item) for item in items]
        expected += [
            (doc_id, item_id, min(positions), max(positions))
            for item_id, positions in enumerate(overlaps)
            if positions
        ][:1]
    assert 50 < len(expected) < 180
    input_dfs = documents(spark, enumerate(map(" ".join, texts))), create_benchmark_df(
        spark, enumerate(map(" ".join, items))
    )
    overlaps_df = find_overlaps(*input_dfs, max_contexts=max_contexts)
    assert to_multiset(
        overlaps_df.select("key.doc_id", "item_id", "first_word", "last_word")
    ) == to_multiset(expected)


def test_common_phrase_does_not_cause_candidate_pair_explosion(spark):
    prefix = "which of the following is not a kind of"
    docs = documents(
        spark,
        [
            (doc_id, f"text {doc_id} {PASSAGE if doc_id % 2 else prefix} and so on")
            for doc_id in range(10)
        ],
    )

    def collect_candidate_pairs(items_per_phrase):
        texts = [
            f"{phrase} a{item} b{item} c{item} d{item}"
            for item in range(items_per_phrase)
            for phrase in (prefix, PASSAGE)
        ]
        return to_multiset(
            find_candidate_pairs(
                docs, create_benchmark_df(spark, enumerate(texts))
            ).select("key.doc_id", "item_id")
        )

    baseline_pairs = collect_candidate_pairs(MAX_CONTEXTS + 1)
    assert set(baseline_pairs) == {(doc_id, 1) for doc_id in range(1, 10, 2)}
    assert collect_candidate_pairs(10 * MAX_CONTEXTS) == baseline_pairs


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111111", "111010111"))


def test_word_hashes_ignore_case_and_punctuation_and_split_ideographs():
    hash_words = Alphabet(r"\p{L}\p{M}\p{N}").word_hashes
    assert (
        hash_words("«École», 42—ÉCOLE").tolist()
        == hash_words("école 42 école").tolist()
    )
    assert hash_words("ab中文c").tolist() == hash_words("ab 中 文 c").tolist()
    assert len(set(hash_words("ab ba a b"))) == 4
    assert len(hash_words("... 😀")) == 0


def test_handles_edge_case_rows(spark):
    long_text = "filler " * 100_000 + PASSAGE.upper().replace(" ", ",\n")
    rows = [
        (1, long_text),
        (2, PASSAGE),
        (2, PASSAGE),
        (2, "clean"),
        (None, PASSAGE),
        (None, "clean"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, rows)
    benchmark_df = create_benchmark_df(
        spark, [(7, PASSAGE), (7, PASSAGE), (6, PASSAGE), (8, None), (None, "")]
    )
    contaminated = (True, "item 6 at words 0-19")
    clean = (False, None)
    assert to_multiset(flag_contamination(docs, benchmark_df)) == to_multiset(
        [
            (1, True, "item 6 at words 100000-100019"),
            (2, *contaminated),
            (2, *contaminated),
            (None, *contaminated),
        ]
        + [(doc_id, *clean) for doc_id in (2, None, 3, 4)]
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [(2, "clean"), (None, "clean"), (3, None), (4, "")]
    )


def test_handles_empty_input(spark):
    assert (
        flag_contamination(
            documents(spark, []), create_benchmark_df(spark, [(1, PASSAGE)])
        ).collect()
        == []
    )
    assert (
        not flag_contamination(
            documents(spark, [(1, PASSAGE)]), create_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise(row.text)
        for row in queries.read(spark, sample_dir, "benchmark").collect()
    ]
    normalised_texts = {
        doc_id: normalise(text) for doc_id, text in sample_texts.items()
    }
    expected = {
        doc_id
        for doc_id, text in normalised_texts.items()
        if any(item in text for item in items)
    }
    flagged_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert expected and {row.doc_id for row in flagged_df.collect()} == expected
