"""Scoring structures with stored tree models, without fitting anything.

A stored model is a weighted sum of members; a member is a base score plus the
values of all tree leaves that apply to a structure. The registry of models
does not grow with the structures, so it travels to the tasks as matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StoredModel:
    """Leaves of all members over the model's features; ``values`` carry the members' weights."""

    name: str
    kind: str
    constant: float
    bits: np.ndarray  # fingerprint bit of each feature position
    on: np.ndarray  # features x leaves: 1 where a leaf needs the bit on
    off: np.ndarray
    values: np.ndarray

    def score(self, on_bits: pd.Series) -> np.ndarray:
        """Prediction for each list of on bits; NaN for a missing list."""
        here = np.zeros((len(on_bits), int(self.bits.max()) + 1), np.float32)
        for row, bits in zip(here, on_bits):
            if bits is not None:
                known = np.asarray(bits, np.int64)
                row[known[known < len(row)]] = 1
        here = here[:, self.bits]
        missed = (1 - here) @ self.on + here @ self.off
        scores = self.constant + (missed == 0) @ self.values
        return np.where([bits is None for bits in on_bits], np.nan, scores)


def load_models(models: DataFrame, members: DataFrame, leaves: DataFrame, features: DataFrame) -> list[StoredModel]:
    """All models of the registry; one without members, leaves or features is an error.

    Repeated rows count once.
    """
    def by_model(df: DataFrame, *key: str) -> dict[str, pd.DataFrame]:
        rows = df.dropDuplicates(["model_name", *key]).toPandas()
        return {name: part for name, part in rows.groupby("model_name")}

    parts = {"members": by_model(members, "member"), "leaves": by_model(leaves, "member", "tree", "leaf"),
             "features": by_model(features, "pos")}
    loaded = []
    for row in models.dropDuplicates(["model_name"]).orderBy("model_name").collect():
        name = row["model_name"]
        lacking = [part for part, found in parts.items() if name not in found]
        if not lacking and set(parts["members"][name]["member"]) - set(parts["leaves"][name]["member"]):
            lacking = ["leaves"]
        if lacking:
            raise ValueError(f"stored model {name!r} has no {' and no '.join(lacking)}")
        own = parts["members"][name].set_index("member")
        tree_leaves = parts["leaves"][name]
        tree_leaves = tree_leaves[tree_leaves["member"].isin(own.index)]
        listed = parts["features"][name].sort_values("pos")
        place = {pos: i for i, pos in enumerate(listed["pos"])}
        needs = np.zeros((2, len(listed), len(tree_leaves)), np.float32)
        for side, column in enumerate(("on_pos", "off_pos")):
            for leaf, wanted in enumerate(tree_leaves[column]):
                for pos in wanted if wanted is not None else ():
                    needs[side, place[pos], leaf] = 1
        loaded.append(StoredModel(
            name, row["kind"], row["intercept"] + float((own["weight"] * own["base_score"]).sum()),
            listed["feature"].str.extract(r"(\d+)$")[0].astype(int).to_numpy(), *needs,
            tree_leaves["value"].to_numpy() * own["weight"].loc[tree_leaves["member"]].to_numpy()))
    if not loaded:
        raise ValueError("no model is stored")
    return loaded


def _prediction(model: StoredModel) -> Column:
    @F.pandas_udf("double")
    def predict(on_bits: pd.Series) -> pd.Series:
        return pd.Series(model.score(on_bits))

    return F.nanvl(predict(F.col(model.kind)), F.lit(None).cast("double"))


def score_lines(parsed: DataFrame, fingerprints: DataFrame, models: list[StoredModel]) -> DataFrame:
    """A prediction for every parsed molecule line and model.

    Each distinct structure is scored once. Without a fingerprint of the
    model's kind the prediction is null.
    """
    kinds = sorted({m.kind for m in models})
    bits = fingerprints.groupBy("smiles").agg(
        *[F.first(F.when(F.col("kind") == k, F.col("on_bits")), ignorenulls=True).alias(k) for k in kinds])
    scored = bits.select("smiles", *[_prediction(m).alias(f"score_{i}") for i, m in enumerate(models)])
    each = F.array(*[F.struct(F.lit(m.name).alias("model_name"), F.col(f"score_{i}").alias("pic50"))
                     for i, m in enumerate(models)])
    return (parsed.join(scored, "smiles", "left")
            .select("file_id", "line_no", "molecule_id", "smiles", F.explode(each).alias("s"))
            .select("file_id", "line_no", "s.model_name", "molecule_id", "smiles", "s.pic50"))


# Reference SQL (DuckDB) over parsed lines (PARSED).
def stored_scores_sql(parsed_sql: str) -> str:
    """Predictions of all stored models for the lines of ``parsed_sql``."""
    return f"""
WITH parsed AS ({parsed_sql}),
bits AS (SELECT smiles, kind, any_value(on_bits) AS on_bits FROM structure_fingerprints
         WHERE smiles IN (SELECT smiles FROM parsed) GROUP BY ALL),
models AS (SELECT DISTINCT ON (model_name) * FROM stored_models),
positions AS (SELECT b.smiles, m.model_name,
                     coalesce(list(DISTINCT f.pos) FILTER (list_contains(b.on_bits, regexp_extract(f.feature, '[0-9]+$')::INT)), []) AS pos
              FROM bits b JOIN models m USING (kind) JOIN model_features f USING (model_name) GROUP BY ALL),
leaves AS (SELECT DISTINCT ON (model_name, member, tree, leaf) * FROM model_leaves),
sums AS (SELECT p.smiles, p.model_name, l.member,
                sum(CASE WHEN list_has_all(p.pos, l.on_pos) AND NOT list_has_any(p.pos, l.off_pos) THEN l.value ELSE 0 END) AS s
         FROM positions p JOIN leaves l USING (model_name) GROUP BY ALL),
scores AS (SELECT s.smiles, s.model_name, any_value(m.intercept) + sum(w.weight * (w.base_score + s.s)) AS pic50
           FROM sums s JOIN models m USING (model_name)
           JOIN (SELECT DISTINCT ON (model_name, member) * FROM model_members) w USING (model_name, member) GROUP BY ALL)
SELECT l.file_id, l.line_no, m.model_name, l.molecule_id, l.smiles, s.pic50
FROM parsed l CROSS JOIN models m LEFT JOIN scores s ON s.smiles = l.smiles AND s.model_name = m.model_name
"""
