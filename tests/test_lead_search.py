"""Structure edits, scoring inside tasks, the optimiser loop and the whole chain from a term to leads."""

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from assaylake.plans import discovery, modelling
from assaylake.sources.tables import Tables

from conftest import data_root

SMALL = {"forest_params": {"numTrees": 3, "maxDepth": 4}, "boosted_params": {"maxIter": 3, "maxDepth": 2}}


class First:
    """Draws the first choice."""

    def choice(self, options):
        return options[0]


@pytest.fixture(scope="module")
def structures(spark):
    # Made-up potencies that follow from the number of rings and nitrogens.
    draw = random.Random(1)
    texts = ["".join(draw.choice(["C", "N", "O", "CC", "c1ccccc1", "C(F)", "C(=O)"]) for _ in range(6)) for _ in range(90)]
    rows = [(i, t, 5 + t.count("c1") / 2 - t.count("N") / 3 + draw.random() / 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "ord long, smiles string, pic50 double").cache()


def test_discovery_resumes_after_its_last_finished_step(spark, monkeypatch):
    tables, folder = Tables(spark, os.path.join(data_root(), "sf0.001")), tempfile.mkdtemp()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(modelling, "optimise_leads", stop)
        with pytest.raises(InterruptedError):
            discovery.discover_leads(spark, tables, "a", folder, 3, 15, SMALL)
    monkeypatch.setattr(modelling, "fit", stop)
    row = discovery.discover_leads(spark, tables, "a", folder, 3, 15, SMALL).first()
    assert row == discovery.discover_leads(spark, tables, "a", folder, 3, 15, SMALL).first()
    assert row["n_records"] >= row["n_training"] > 0 and row["n_scored"] > 0
    assert row["n_leads"] == 0 or row["best_pic50"] >= row["start_pic50"] + 1
    with pytest.raises(ValueError):
        discovery.discover_leads(spark, tables, "no such target", tempfile.mkdtemp())
