"""Structure similarity: shingle sets, node pairs and set-similarity joins.

``node_pairs`` scores every pair of a bounded node sample (the sample size is
a parameter, so the pair count is known in advance). For whole tables,
``set_similarity_join`` finds all pairs above a Tanimoto threshold: sets are
dealt into cells around pivots, and cells too far from a set are passed over
(see ``nearest``). ``approx_set_similarity_join`` takes its candidates from
banded MinHash signatures and checks them exactly, so it may miss pairs but
never returns a wrong one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions import structures as S
from assaylake.operators import families, nearest, ranking
from assaylake.sinks.tables import materialise

def shingle_features(molecules: DataFrame, width: int = S.SHINGLE_WIDTH) -> DataFrame:
    """Sorted distinct shingles of every registered structure and their count."""
    sh = S.shingles(F.col("canonical_smiles"), width)
    return molecules.select("molecule_id", sh.alias("shingles")).withColumn(
        "n_shingles", F.size("shingles").cast("int"))


def hashed_features(molecules: DataFrame, width: int = 2048) -> DataFrame:
    """Fixed-width bucket list of every registered structure's shingles."""
    return molecules.select("molecule_id", S.hashed_buckets(S.shingles(F.col("canonical_smiles")), width)
                            .alias("buckets"))


def node_pairs(sample: DataFrame, width: int = S.SHINGLE_WIDTH) -> DataFrame:
    """Every unordered pair of a node sample with shingle Tanimoto similarity.

    ``sample`` holds node_id, ord and must be bounded (a top-k or quota
    sample); shingle sets are computed once per node before the pair join.
    """
    nodes = sample.select("node_id", "ord", S.shingles(F.col("node_id"), width).alias("sh"))
    a, b = nodes.alias("a"), nodes.alias("b")
    pairs = a.join(b, F.col("a.ord") < F.col("b.ord"))
    return pairs.select(
        F.col("a.node_id").alias("src"), F.col("b.node_id").alias("dst"),
        F.col("a.ord").alias("src_ord"), F.col("b.ord").alias("dst_ord"),
        S.tanimoto(F.col("a.sh"), F.col("b.sh")).alias("similarity"))


def bag_tanimoto(pairs: DataFrame, width: int = S.SHINGLE_WIDTH) -> DataFrame:
    """Count-based similarity of pairs: shared occurrences over total occurrences.

    common = sum over shared shingles of the smaller count; the result is
    common / (n1 + n2 - common), null when that is 0.
    """
    m1 = S.shingle_counts(F.col("src"), width)
    m2 = S.shingle_counts(F.col("dst"), width)
    scored = pairs.select("src", "dst", m1.alias("_m1"), m2.alias("_m2"))
    common = S.bag_overlap(F.col("_m1"), F.col("_m2"))
    denom = S.map_total(F.col("_m1")) + S.map_total(F.col("_m2")) - common
    return scored.select("src", "dst", F.when(denom > 0, common / denom).alias("bag_similarity"))


# Sets over a universe of at most this many distinct elements are packed into
# 64-bit words and compared with bit counts; larger universes compare arrays.
MAX_PACKED_ELEMENTS = 64 * 64
# The element dictionary is broadcast only below this many entries.
MAX_BROADCAST_DICTIONARY = 1_000_000


@dataclass
class EncodedSets:
    """Sets re-coded as dense element ranks (rarest element = 0).

    ``rows``: id, n (set size), ids (sorted ranks), words (packed bitmap when
    the universe is small, else null). ``universe``: number of distinct elements.
    """

    rows: DataFrame
    universe: int
    n_words: int


def encode_sets(items: DataFrame, id_col: str, set_col: str) -> EncodedSets:
    """Rank elements by ascending frequency and re-code every set.

    Ranks come from a global row number that is computed without ordering
    the dictionary in one task; the dictionary is joined back by broadcast
    only when its counted size is below ``MAX_BROADCAST_DICTIONARY``.
    """
    sets = items.select(F.col(id_col).alias("id"), F.col(set_col).alias("s"))
    elems = sets.select("id", F.explode("s").alias("e"))
    freq = elems.groupBy("e").agg(F.count(F.lit(1)).alias("f"))
    ranked = ranking.global_row_number(freq, [], "f", ["e"], name="r").select(
        "e", (F.col("r") - 1).cast("int").alias("r")).cache()
    universe = ranked.count()
    dictionary = F.broadcast(ranked) if universe <= MAX_BROADCAST_DICTIONARY else ranked
    coded = (elems.join(dictionary, "e")
             .groupBy("id").agg(F.array_sort(F.collect_list("r")).alias("ids")))
    n_words = (universe + 63) // 64 if universe <= MAX_PACKED_ELEMENTS else 0
    if n_words:
        words = F.array(*[_packed_word("ids", w) for w in range(n_words)])
    else:
        words = F.lit(None).cast("array<long>")
    rows = coded.select("id", F.size("ids").alias("n"), "ids", words.alias("words"))
    return EncodedSets(rows, universe, n_words)


def _packed_word(ids_col: str, w: int) -> F.Column:
    """Bits 64w..64w+63 of a set of ranks as one long."""
    return F.expr(f"aggregate(filter({ids_col}, x -> x div 64 = {w}), 0L, "
                  f"(acc, x) -> acc | shiftleft(1L, x % 64))")


def _overlap(enc: EncodedSets, a: str, b: str) -> F.Column:
    """|A and B| of two encoded sets, by bit counts of packed words or by array intersection."""
    if enc.n_words:
        total = None
        for w in range(enc.n_words):
            part = F.bit_count(F.col(f"{a}.words")[w].bitwiseAND(F.col(f"{b}.words")[w]))
            total = part if total is None else total + part
        return total
    return F.size(F.array_intersect(F.col(f"{a}.ids"), F.col(f"{b}.ids")))


def _checked_pairs(enc: EncodedSets, cand: DataFrame, t: float) -> DataFrame:
    """Exact Tanimoto of candidate rows (a.*, b.*) in the stage that forms them;
    only pairs reaching t are de-duplicated."""
    common = _overlap(enc, "a", "b")
    sim = common / (F.col("a.n") + F.col("b.n") - common)
    hits = cand.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), sim.alias("similarity"))
    return hits.where(F.col("similarity") >= F.lit(t)).dropDuplicates(["a", "b"])


def numbered_sets(items: DataFrame, id_col: str, set_col: str) -> DataFrame:
    """``id`` and ``elements`` of each set; elements that are text are replaced by their hashes."""
    text = items.schema[set_col].dataType.elementType.typeName() == "string"
    elements = F.transform(set_col, lambda x: F.xxhash64(x)) if text else F.col(set_col).cast("array<bigint>")
    return items.select(F.col(id_col).alias("id"), elements.alias("elements"))


def set_similarity_join(items: DataFrame, id_col: str, set_col: str, t: float) -> DataFrame:
    """Exact join of all sets whose Tanimoto similarity reaches t.

    ``items`` has one row per id (text) with a non-empty set of distinct
    elements. Output: a < b (ids), similarity.
    """
    if not 0 < t <= 1:
        raise ValueError("threshold must be in (0, 1]")
    return nearest.similar_sets(numbered_sets(items, id_col, set_col), t)


def minhash_bands(t: float, recall: float = 0.99) -> tuple[int, int]:
    """Rows per band r and band count b so that a pair at similarity t collides
    in at least one band with probability >= recall.

    Bands get as many rows as leave a pair at t one chance in five per band;
    how many bands that takes follows from t alone.
    """
    if t >= 1:
        return 8, 1
    rows = next((r for r in range(8, 1, -1) if t ** r >= 0.2), 1)
    return rows, math.ceil(math.log(1 - recall) / math.log1p(-t ** rows))


def approx_set_similarity_join(items: DataFrame, id_col: str, set_col: str, t: float,
                               recall: float = 0.99, seed: int = 7) -> DataFrame:
    """Banded MinHash candidates, checked exactly; may miss pairs, never adds wrong ones."""
    if not 0 < t <= 1:
        raise ValueError("threshold must be in (0, 1]")
    rows, bands = minhash_bands(t, recall)
    enc = encode_sets(items, id_col, set_col)
    carried = ["words"] if enc.n_words else ["ids"]
    sig = F.transform(F.sequence(F.lit(seed), F.lit(seed + rows * bands - 1)),
                      lambda k: F.array_min(F.transform(F.col("ids"), lambda e: F.xxhash64(e, k))))
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda j: F.xxhash64(F.slice(F.col("_sig"), j * rows + 1, rows)))
    banded = (enc.rows.withColumn("_sig", sig)
              .select("id", "n", *carried, F.posexplode(keys).alias("band", "key")))
    a, b = banded.alias("a"), banded.alias("b")
    cand = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.id") < F.col("b.id")))
    return _checked_pairs(enc, cand, t)


def structure_items(molecules: DataFrame, width: int = S.SHINGLE_WIDTH) -> DataFrame:
    """Distinct registered structures with a non-empty shingle set."""
    distinct = molecules.select("canonical_smiles").distinct()
    return (distinct.select(F.col("canonical_smiles").alias("smiles"),
                            S.shingles(F.col("canonical_smiles"), width).alias("sh"))
            .where(F.size("sh") > 0))


def similarity_join(molecules: DataFrame, t: float = 0.8) -> DataFrame:
    """All pairs of distinct structures with shingle Tanimoto >= t (exact)."""
    return set_similarity_join(structure_items(molecules), "smiles", "sh", t)


def similarity_join_approx(molecules: DataFrame, t: float = 0.8) -> DataFrame:
    """Approximate structure similarity join (banded MinHash, exact check)."""
    return approx_set_similarity_join(structure_items(molecules), "smiles", "sh", t)


def _printed(latest_fps: DataFrame, kind: str) -> DataFrame:
    return latest_fps.where((F.col("kind") == F.lit(kind)) & (F.size("on_bits") > 0))


def fingerprint_similarity_join(latest_fps: DataFrame, kind: str = "PubChem", t: float = 0.8) -> DataFrame:
    """Pairs of molecules whose current fingerprints of one kind reach Tanimoto t."""
    return set_similarity_join(_printed(latest_fps, kind), "molecule_id", "on_bits", t)


def fingerprint_families(latest_fps: DataFrame, kind: str = "PubChem", t: float = 0.8) -> DataFrame:
    """``molecule_id`` and ``family`` of every molecule with a non-empty fingerprint of the kind.

    Molecules belong together that are linked by a chain of pairs whose
    similarity reaches ``t``; the family is named by its first molecule.
    Molecules with equal fingerprints are compared as one.
    """
    printed = materialise(_printed(latest_fps, kind).select("molecule_id", "on_bits"), "family-fingerprints")
    sets = materialise(printed.groupBy("on_bits").agg(F.min("molecule_id").alias("first")), "distinct-fingerprints")
    linked = families.connected_families(nearest.similar_sets(numbered_sets(sets, "first", "on_bits"), t, forest=True))
    named = sets.join(linked, sets["first"] == linked["member"], "left").select(
        "on_bits", F.coalesce("family", "first").alias("family"))
    return printed.join(named, "on_bits").select("molecule_id", "family")


# Reference SQL (DuckDB); {model_name}, {target_size}, {t}, {kind} are parameters.
def _duck_shingles(x: str) -> str:
    return (f"CASE WHEN length({x}) >= 3 THEN list_sort(list_distinct("
            f"list_transform(range(1, length({x}) - 1), lambda i: substring({x}, i, 3)))) "
            f"ELSE []::VARCHAR[] END")


def _duck_tanimoto(a: str, b: str) -> str:
    return (f"CASE WHEN length(list_distinct(list_concat({a}, {b}))) > 0 THEN "
            f"length(list_intersect({a}, {b}))::DOUBLE / length(list_distinct(list_concat({a}, {b}))) END")


SHINGLE_SETS_SQL = f"""
SELECT molecule_id, {_duck_shingles('canonical_smiles')} AS shingles,
       length({_duck_shingles('canonical_smiles')})::INTEGER AS n_shingles
FROM molecules
"""

STRUCTURE_SIMILARITY_PAIRS_SQL = f"""
WITH items AS (
  SELECT smiles, sh FROM (SELECT DISTINCT canonical_smiles AS smiles,
                                 {_duck_shingles('canonical_smiles')} AS sh FROM molecules)
  WHERE length(sh) > 0)
SELECT * FROM (
  SELECT a.smiles AS a, b.smiles AS b, {_duck_tanimoto('a.sh', 'b.sh')} AS similarity
  FROM items a JOIN items b ON a.smiles < b.smiles)
WHERE similarity >= {{t}}
"""

FINGERPRINT_SIMILARITY_PAIRS_SQL = f"""
WITH latest AS (
  SELECT molecule_id, on_bits FROM fingerprints WHERE kind = '{{kind}}'
  QUALIFY row_number() OVER (PARTITION BY molecule_id ORDER BY computed_at DESC) = 1),
items AS (SELECT * FROM latest WHERE length(on_bits) > 0)
SELECT * FROM (
  SELECT a.molecule_id AS a, b.molecule_id AS b, {_duck_tanimoto('a.on_bits', 'b.on_bits')} AS similarity
  FROM items a JOIN items b ON a.molecule_id < b.molecule_id)
WHERE similarity >= {{t}}
"""
