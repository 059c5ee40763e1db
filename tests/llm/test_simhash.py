import random
import re

import pytest
import xxhash

from barlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_fingerprints,
    near_duplicate_classes,
)
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_numbered_documents,
    generate_prose,
    add_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(fingerprints: list[int], max_distance: int) -> list[int]:
    labels = list(range(len(fingerprints)))
    for i in range(len(fingerprints)):
        for j in range(i):
            pair = labels[i], labels[j]
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance and pair[
                0
            ] != pair[1]:
                labels = [
                    min(pair) if label == max(pair) else label for label in labels
                ]
    return labels


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_fingerprints_and_clusters_match_reference(spark):
    words = generate_words(2000)
    base = generate_prose(words, 1500, 0)
    variants = [f"{base} {generate_prose(words, 3 * n, n)}" for n in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        base.upper(),
        "a b c d",
        generate_prose(words, 20_000, 5),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    docs = add_conflicting_columns(
        make_numbered_documents(spark, texts), "fingerprint", "node", "component_id"
    )
    expected = list(
        zip(
            range(len(texts)),
            map(signed, fingerprints),
            reference_clusters(fingerprints, 3),
        )
    )
    assert values(near_duplicate_classes(docs)) == expected


def test_shingles_span_very_long_words_and_whitespace(spark):
    words = ["One", "two", "é" * 70_000, "four", "five", "six"]
    separators = [" " * 65_531, "\n" * 32_000, "\t" * 140_000]
    texts = [
        sep.join(words[:count]) + sep
        for sep in separators
        for count in range(len(words) + 1)
    ]
    docs = make_numbered_documents(spark, texts)
    actual = values(docs.select("doc_id", fingerprint(docs.text).alias("fingerprint")))
    assert actual == [
        (n, signed(plain_fingerprint(text))) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("distance, block_size", [(0, 512), (3, 8), (6, 512)])
def test_clusters_match_reference_with_hot_buckets_and_long_chains(
    spark, distance, block_size
):
    rng = random.Random(distance)

    def flip_bits(bits: int, num_flips: int, positions: range = range(64)) -> int:
        return bits ^ sum(
            1 << position for position in rng.sample(positions, num_flips)
        )

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(60):
        chain.append(flip_bits(chain[-1], distance + (step % 20 == 19)))
    variants = [flip_bits(centre, rng.randint(0, 5), range(40)) for _ in range(300)]
    originals = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = [
        *chain,
        *variants,
        *originals,
        *(flip_bits(bits, rng.randint(0, 8)) for bits in originals),
    ]
    rng.shuffle(fingerprints)
    df = spark.createDataFrame(
        enumerate(map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    clusters = cluster_fingerprints(df, distance, block_size)
    expected = reference_clusters(fingerprints, distance)
    assert values(clusters, "doc_id", "component_id") == list(enumerate(expected))


def test_handles_duplicate_and_null_ids(spark):
    first, second = (generate_prose(generate_words(500), 200, seed) for seed in (1, 2))
    rows = [(3, first), (3, first), (4, first), (4, second), (5, second), (None, first)]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (8, None), (9, " ")]), "rows", "row"
    )
    assert values(near_duplicate_classes(docs), "doc_id", "component_id") == [
        (None, None),
        *[(doc_id, 3) for doc_id in (3, 3, 4, 4, 5)],
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, first),
        (3, first),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_numbered_documents(spark, [])).collect() == []
