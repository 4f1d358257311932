"""Test SimHash grouping against reference fingerprints and brute-force Hamming distances."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.llm.support import to_multiset, documents, create_test_df
from tests.llm.test_components import reference_components
from tests.support import get_executed_plan
from tillroll.llm import queries, simhash

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[pos : pos + shingle_size]
            for pos in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference(length):
    long_text = " ".join(f"w{Random(seed).random()}" for seed in range(9000))
    long_gap_text = "a" + " " * 200_000 + "b"
    for text in [
        "",
        " \t",
        "One",
        "a b",
        "a b c d",
        "ÄÖ Ab\xa0c\x1cd\x0be",
        "x " * 50,
        long_text,
        long_gap_text,
    ]:
        assert simhash.compute_simhash(
            text, length
        ) & ALL_BITS == reference_fingerprint(text, length)


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_edges_yield_same_components_as_brute_force(spark, distance):
    rng, fingerprints = Random(distance), set()
    for base in [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(4):
            fingerprints.add(base - (base >> 63 << 64))
            base ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    df = create_test_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    ).select("fingerprint")
    edges = simhash.find_near_duplicate_edges(df, distance).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_groups_match_brute_force_on_sample_with_edited_copies(
    spark, sample_texts, tmp_path
):
    texts = sample_texts | {
        -doc_id - 1: f"{text} and two"
        for doc_id, text in sample_texts.items()
        if doc_id % 5 == 0
    }
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert {(fingerprints[a] ^ fingerprints[b]).bit_count() for a, b in edges} == {
        0,
        1,
        2,
        3,
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    ]
    assert to_multiset(queries.near_duplicates(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(spark, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicates = [(5, "a b c"), (5, "a b c"), (9, "A  b C"), (None, "a b c")]
    rows = [*duplicates, (3, None), (2, ""), (None, "x y"), (None, "p q")]
    docs = documents(spark, [*rows, (9, "the same id with another text")])
    groups_df = simhash.group_near_duplicates(docs).select("doc_id", "component_id")
    assert to_multiset(groups_df) == to_multiset(
        [
            (5, 5),
            (5, 5),
            (9, 5),
            (None, 5),
            (3, 2),
            (2, 2),
            (None, None),
            (None, None),
            (9, 9),
        ]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert "Exchange" not in get_executed_plan(deduplicated_df).partition("Join")[0]
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(5,), (2,), (None,), (None,), (9,)]
    )


def test_handles_empty_input(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []
