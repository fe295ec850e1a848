import math

import numpy as np
from pyspark.sql import functions as F

from farelens.llm import vector_search
from farelens.llm.vector_search import nearest_vectors, top_k, whole_components


def by_all_pairs(vectors, queries, k):
    out = set()
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), c) for c, v in vectors.items() if c != q]
        out |= {(q, rank, c, -s) for rank, (s, c) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(12)
    monkeypatch.setattr(vector_search, "BLOCK", 300)
    monkeypatch.setattr(vector_search, "INDEXED", 100)
    monkeypatch.setattr(vector_search, "PART", 20)
    monkeypatch.setattr(vector_search, "FEW", 10)
    centres = rng.normal(0, 40, (30, 16))
    vectors = {k: np.rint(centres[k % 30] + rng.normal(0, 9, 16)).astype(int).tolist() for k in range(1000)}
    vectors |= {k: [5] * 16 for k in range(1000, 1400)}  # a common vector: ties go to the smaller id
    vectors |= {1401: [], 1402: [3, -400], 1450: [0] * 16}
    df = spark.createDataFrame(list(vectors.items()), "vec_id bigint, vector array<bigint>").withColumn("score", F.lit("x"))
    found = {tuple(r) for r in top_k(df, F.col("vec_id") % 25 == 0, 4).collect()}
    assert found == by_all_pairs(vectors, [k for k in vectors if k % 25 == 0], 4)


def test_vectors_that_take_no_part(spark):
    rows = [(0, [0.5, -0.001]), (0, [0.5, -0.001]), (1, [1.0, 1.0]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (None, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    vectors = df.select("vec_id", whole_components("embedding").alias("vector"))
    assert {tuple(r) for r in top_k(vectors, F.col("vec_id") >= 0).collect()} == {(0, 1, 1, 128 * 256 - 256), (1, 1, 0, 128 * 256 - 256)}
    assert top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_stored_vectors(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()
    vectors = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in stored}
    assert {tuple(r) for r in nearest_vectors(spark, f"{data_dir}/sf0.001").collect()} == by_all_pairs(vectors, [k for k in vectors if k % 50 == 0], 5)
