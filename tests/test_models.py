"""Model persistence round trip and the laws of the evaluation reports."""

import math
import random
import tempfile

import pytest
from assaylake.plans import modelling as MD


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up training vectors: 8 bits, label driven by two of them plus noise.
    rnd = random.Random(3)
    data = []
    for i in range(120):
        bits = [rnd.randint(0, 1) for _ in range(8)]
        label = 5.0 + 1.5 * bits[0] - 1.0 * bits[3] + rnd.gauss(0, 0.2)
        data.append((i, bits, label))
    return spark.createDataFrame(data, "activity_id long, features array<int>, label double").cache()


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_parts_of_a_split_carry_no_plan_of_their_own_making(rows):
    assert not any("InMemoryRelation" in _plan(part) for part in MD.split_rows(rows))


def test_vectors_carry_no_plan_of_their_own_making(spark):
    # Made-up structures.
    made = spark.createDataFrame([(i, "C" * i + "NO" * (i % 3), float(i)) for i in range(3, 12)], "id long, smiles string, score double")
    vectors, names = MD.structure_vectors(made, "smiles", "score", "id")
    assert "InMemoryRelation" not in _plan(vectors) and vectors.count() == 9 and names
