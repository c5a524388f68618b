"""Secret scan with corpus-wide ownership.

Candidates are assigned passwords and tokens, access keys and long hexadecimal
strings. A pattern cannot tell a live credential from an example that everyone
copies, but its spread can: a value that turns up with several owners is a
copied example, one that stays with its owner looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.spans import located, matches
from assaylake.llm.tables import materialise, read_table

#: Kind, pattern, group that holds the value, least length of the value.
#: Access keys and hex strings carry their least length in the pattern, which
#: finds the same strings; a short assignment still ends the search before it.
KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: From so many owners on, a value counts as a copied example.
COPIED_OWNERS = 3
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def find_candidates(docs: DataFrame) -> DataFrame:
    """Add ``spans``: start, kind (place in ``KINDS``), end and value of all candidates, by start and kind."""
    found = docs
    for name, pattern, group, _ in KINDS:
        found = found.withColumn(f"_{name}", matches(F.col("text"), pattern))
    parts = []
    for i, (name, pattern, group, least) in enumerate(KINDS):
        whole = F.col(f"_{name}")
        values = matches(F.col("text"), pattern, group) if group else whole
        spans = F.filter(located(F.col("text"), pattern, whole, values), lambda s: F.char_length(s["value"]) >= least)
        spans = F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(i).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
        parts.append(F.when(F.size(whole) > 0, spans).otherwise(F.array().cast(_SPANS)))
    return found.withColumn("spans", F.array_sort(F.concat(*parts))).drop(*[f"_{k[0]}" for k in KINDS])


def copied_values(found: DataFrame, repository: str, owner: str, owners: int = COPIED_OWNERS) -> DataFrame:
    """Hashes of the values that occur in several repositories of at least ``owners`` owners.

    Repeats within a repository and an owner are merged before anything is
    counted, so a value that is everywhere is spread over many tasks.
    """
    seen = found.select(F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                        F.explode(_hashes(F.col("spans"))).alias("hash"))
    by_owner = seen.select("hash", "owner").distinct().groupBy("hash").agg(F.count("*").alias("owners"))
    by_repository = seen.select("hash", "repository").distinct().groupBy("hash").agg(F.count("*").alias("repositories"))
    return (by_owner.where(F.col("owners") >= owners)
            .join(by_repository.where(F.col("repositories") >= owners), "hash"))


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 owners: int = COPIED_OWNERS) -> DataFrame:
    """All candidates of every document, told apart by their spread over owners.

    Needs ``doc_id`` and ``text`` besides the repository and owner columns.
    Returns ``doc_id``, ``spans`` and ``copied`` (hashes of the document's
    values that are copied examples). Null texts count as empty; a null owner
    is an owner of its own; repeated rows are one repository.
    """
    keys = {"doc_id": F.col("doc_id"), "_repository": F.col(repository), "_owner": F.col(owner)}
    found = find_candidates(docs.select(*[c.alias(n) for n, c in keys.items()],
                                        F.coalesce("text", F.lit("")).alias("text"))).drop("text")
    found = materialise(found, "secret-candidates")
    copied = materialise(copied_values(found, "_repository", "_owner", owners), "secret-copied")
    uses = found.select("doc_id", F.explode(_hashes(F.col("spans"))).alias("hash"))
    marked = materialise(uses.join(copied.select("hash"), "hash").groupBy("doc_id")
                         .agg(F.collect_set("hash").alias("copied")), "secret-marked")
    return found.drop("_repository", "_owner").join(marked, "doc_id", "left").withColumn(
        "copied", F.coalesce("copied", F.array().cast("array<bigint>")))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets of every document of the corpus.

    ``n_live`` counts candidates that stay with their owner, ``n_copied`` those
    that are copied examples.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    scanned = scan_secrets(docs)
    spans = F.col("spans")
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    listed = F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform(spans, lambda s: s["kind"])
    of_kind = [F.size(F.filter(kinds, _equals(i))).cast("long").alias(f"n_{k[0]}") for i, k in enumerate(KINDS)]
    n_copied = F.size(F.filter(spans, lambda s: F.array_contains(F.col("copied"), F.xxhash64(s["value"])))).cast("long")
    return scanned.withColumn("_listed", listed).select(
        "doc_id", *of_kind, F.sha2("_listed", 256).alias("base_sha256"), F.col("_listed").alias("spans"),
        (F.size(spans) - n_copied).alias("n_live"), n_copied.alias("n_copied"))


def _equals(value: int):
    return lambda x: x == value


def _hashes(spans: Column) -> Column:
    return F.array_distinct(F.transform(spans, lambda s: F.xxhash64(s["value"])))
