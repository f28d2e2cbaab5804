"""Tests for SimHash grouping against all-pairs comparison, and for Golay blocking guarantees."""

import re
from itertools import combinations

import numpy as np
import pytest

from shoptrail.graph.components import connected_components
from shoptrail.llm import golay, simhash
from shoptrail.operators import skew
from tests.comparing import assert_rows, get_query_plan
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
)
from tests.made_up import table


def signed(fingerprint: int) -> int:
    return (fingerprint + 2**63) % 2**64 - 2**63


def test_fingerprints_within_hamming_distance_three_share_blocking_key(chance):
    bit_positions = (
        bits for count in range(4) for bits in combinations(range(64), count)
    )
    masks = np.array([signed(sum(1 << bit for bit in bits)) for bits in bit_positions])
    for fingerprint in [0, -1, *(signed(chance.getrandbits(64)) for _ in range(6))]:
        keys = golay.compute_blocking_keys(fingerprint ^ masks)
        is_shared = np.isin(keys.flatten().to_numpy(), keys[0].as_py())
        assert len(np.unique(keys.value_parent_indices().to_numpy()[is_shared])) == len(
            masks
        )


def test_random_fingerprints_have_low_key_collision_rate():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 50_000)
    keys = golay.compute_blocking_keys(fingerprints).flatten().to_numpy()
    _, bucket_sizes = np.unique(keys, return_counts=True)
    assert len(keys) < 34 * len(fingerprints)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() < 1e-7 * len(fingerprints) ** 2


@pytest.mark.parametrize(("distance", "block_size"), [(3, 1024), (3, 4), (1, 1024)])
def test_connected_components_match_all_pairs_reference(
    spark, chance, distance, block_size
):
    samples = [chance.getrandbits(64) for _ in range(30)]
    for _ in range(600):
        bits = chance.sample(range(64), chance.randint(1, 5))
        samples.append(
            chance.choice(samples + samples[:1] * 200) ^ sum(1 << bit for bit in bits)
        )
    fingerprints = set(map(signed, samples))
    fingerprints_df = table(spark, "fingerprint BIGINT", [(fp,) for fp in fingerprints])
    edges_df = simhash.fingerprint_links(fingerprints_df, distance, block_size)
    components_df = connected_components(fingerprints_df.toDF("node"), edges_df).select(
        "node", "component"
    )
    assert_rows(components_df, list(plain.components(fingerprints, distance).items()))


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster_df = spark.range(4096).toDF("fingerprint")
    assert simhash.fingerprint_links(cluster_df).count() < 20 * 4096


def test_near_duplicate_groups_match_reference(spark, chance, monkeypatch):
    monkeypatch.setattr(skew, "MOST_ORDINARY_ROWS", 2)
    originals = [generate_text(chance, 400) for _ in range(6)]
    texts = [
        make_near_duplicate(chance, text, edits)
        for text in originals
        for edits in (0, 0, 1, 1, 2, 40)
    ]
    texts += [*EDGE_CASE_TEXTS, "a\tB", "a b c d"]
    fingerprints = [plain.simhash(text) for text in texts]
    groups = [plain.components(fingerprints)[fp] for fp in fingerprints]
    expected = [
        (doc_id, signed(fingerprints[doc_id]), groups.index(group))
        for doc_id, group in enumerate(groups)
    ]
    result_df = simhash.group_near_duplicates(documents(spark, texts))
    assert_rows(result_df.select("doc_id", "fingerprint", "component_id"), expected)
    assert len(set(groups)) < len(set(fingerprints))


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (5, "a b c"),
        (3, "A  b c"),
        (3, "A  b c"),
        (None, "a b c"),
        (3, "other text"),
    ]
    rows += [(None, "no id at all"), (None, "no id at all"), (8, None), (7, " ")]
    deduplicated_df = simhash.drop_near_duplicates(
        table(spark, "doc_id BIGINT, text STRING", rows)
    )
    assert_rows(
        deduplicated_df,
        [(3, "A  b c"), (3, "other text"), (None, "no id at all"), (7, " ")],
    )


def test_drop_near_duplicates_shuffles_text_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(simhash.drop_near_duplicates(documents(session, ["a", "b"])))
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput \[\d+\]: \[row_key#\d+, (first|doc_id)", plan
            )
        )
        == 1
    )
    assert not re.search(r"\) Exchange\nInput .*text#", plan)


def test_rejects_max_distance_above_three(spark):
    with pytest.raises(ValueError, match="up to 3 bits"):
        simhash.fingerprint_links(spark.range(1).toDF("fingerprint"), max_distance=4)
