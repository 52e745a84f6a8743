"""Suggestions for misspelled pharmacy ids against a comparison of all pairs."""

import random

from rxrecon.operators.audits import pharmacy_id_suggestions, similar_ids


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_ids_within_two_errors_are_found(spark):
    rng = random.Random(2)
    # Made-up ids: short ones, long ones, and some with letters outside ASCII.
    ids = {"".join(rng.choices("01é𝟙", k=rng.choice([0, 1, 2, 3, 5, 6, 9, 10]))) for _ in range(260)}
    ids |= {"1002504925", "1002504925.0", "1002509425", "9" * 3000, "9" * 2998, "8" + "9" * 3000}
    ids = sorted(ids)
    rng.shuffle(ids)
    listed, unknown = ids[::2], ids[1::2]
    claims = spark.createDataFrame([(u,) for i, u in enumerate(unknown) for _ in range(1 + i % 3)], "npi string")
    found = pharmacy_id_suggestions(claims, spark.createDataFrame([(n, c) for n in listed for c in "AB"], "npi string, chain string"))
    expected = set()
    for i, u in enumerate(unknown):
        near = {n: distance(u, n) for n in listed if abs(len(u) - len(n)) <= 2}
        least = min(near.values(), default=9)
        expected |= {(u, n, d, 1 + i % 3) for n, d in near.items() if d == least <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_few_other_ids_are_compared_and_ids_around_the_longest_short_one_are_found(spark):
    rng = random.Random(4)
    # Made-up ids of ten digits, and longer ones with up to two errors.
    listed = ["".join(rng.choices("0123456789", k=10)) for _ in range(4000)] + ["".join(rng.choices("0123456789", k=n)) for n in range(17, 26)]
    unknown = [i[:4] + i[5:] for i in listed[:1000]] + [i[:3] + "xy" + i[3:] for i in listed[4000:]] + [i[:5] + i[7:] for i in listed[4000:]]
    ids = [spark.createDataFrame([(i,) for i in side], "npi string") for side in (unknown, listed)]
    assert similar_ids(*ids).distinct().count() < 2 * len(unknown)
    found = {(r.npi, r.suggested_npi) for r in pharmacy_id_suggestions(*ids).collect()}
    assert found >= set(zip(unknown, listed[:1000] + 2 * listed[4000:]))
