"""Vector search against brute force; preference pairs against a plain loop."""

import numpy as np

from tidemark.llm import nearest_vectors
from tidemark.llm.preferences import preference_examples


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK", 200)
    random = np.random.default_rng(5)
    centres = random.normal(size=(8, 16)) * 4
    points = centres[random.integers(0, 8, 2000)] + random.normal(size=(2000, 16))
    points[500:520] = points[0]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] + [1.0] * 15), (5004, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in sorted(nearest_vectors.nearest(table, table.where("vec_id % 50 = 0")).collect()):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 2000, 50):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len(set(np.lexsort((np.arange(2000), distance))[:10]) & set(got[q]))
    assert set(got) == set(range(0, 2000, 50)) and hits >= 0.95 * 10 * len(got)
    assert got[0] == list(range(500, 510))
    assert nearest_vectors.nearest(table.limit(0), table).count() == 0
    longer = spark.createDataFrame([(6000 + i, [float(i + 1)] * 20) for i in range(3)], table.schema)
    few = table.where("vec_id < 3").unionByName(longer)
    assert nearest_vectors.nearest(few, few).count() == 12
    assert {tuple(r) for r in nearest_vectors.nearest(few, few).where("query_id = 6000").select("rank", "vec_id").collect()} == {
        (1, 6001), (2, 6002)}


# Made-up chat turns.
TURNS = [
    (1, "chosen", 0, "user", "hi"), (1, "rejected", 0, "user", "hi"),
    (1, "chosen", 1, "assistant", "hello"), (1, "rejected", 1, "assistant", "no"), (1, "rejected", 2, "user", None),
    (2, "chosen", 0, "user", "a"), (2, "rejected", 0, "user", "a"),
    (3, "chosen", 0, None, ""), (4, "other", 0, "user", "x"),
    (5, "chosen", 0, "user", "b"), (5, "chosen", 0, "user", "b"), (5, "rejected", 0, "user", "b"),
]


def test_common_turns_become_the_prompt(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, side string, turn int, role string, text string")
    got = {r["conv_id"]: r for r in preference_examples(table.selectExpr("*", "1 AS prompt")).collect()}
    first = got[1]
    assert first["prompt"] == "<|im_start|>user\nhi<|im_end|>\n"
    assert first["chosen"] == "<|im_start|>assistant\nhello<|im_end|>\n"
    assert [first["chosen"][m.start:m.end] for m in first["chosen_mask"]] == ["hello<|im_end|>"]
    assert [first["rejected"][m.start:m.end] for m in first["rejected_mask"]] == ["no<|im_end|>"]
    assert (got[2]["chosen"], got[2]["rejected"], got[2]["chosen_mask"]) == ("", "", [])
    assert got[3]["prompt"] == "" and got[3]["chosen"] == "<|im_start|>\n<|im_end|>\n" and got[3]["rejected"] == ""
    assert got[5]["chosen"] == "<|im_start|>user\nb<|im_end|>\n" and got[5]["rejected"] == "" and set(got) == {1, 2, 3, 5}
    assert preference_examples(table.limit(0)).count() == 0
