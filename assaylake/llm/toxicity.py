"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained on labelled text, one on toxic and one
on ordinary documents. A text is cut into short overlapping windows, and each
window is compressed with both dictionaries: where the toxic one saves bytes,
the window holds wording of toxic documents. A logistic curve, fitted on
documents that the dictionaries had not seen, turns the savings of all windows
into a score.

The toxic dictionary holds the wording that singles out toxic documents of any
language, however few they are, followed by the ordinary dictionary. Common wording then compresses
alike with both, and only the difference between the classes is left.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.tables import read_table

#: Labelled documents that the model is fitted on at most, and the most characters of each.
FIT_ROWS = 12_000
FIT_CHARS = 20_000
WINDOW_BYTES = 64
OVERLAP_BYTES = 10
#: Characters of the shortest opening of a word that can count as toxic, and those kept of each word.
OPENING = 4
WORD_CHARS = 6
#: What is left of a toxic document's weight with every toxic opening found in it.
COVERED = 0.6
ORDINARY_BYTES = 4096
#: Ordinary documents that the ordinary dictionary is trained on at most, spread evenly over the sample.
ORDINARY_ROWS = 1500
#: Savings above this many bytes count as this many.
TOP_SAVING = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the coefficients of the score."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def scorer(self):
        """A function from a text to its score between 0 and 1."""
        savings = window_savings(self.toxic, self.ordinary)
        weights = np.array(self.weights)

        def score(text: str | None) -> float:
            return float(_curve(features(savings(text or "")) @ weights))

        return score


def window_savings(toxic: bytes, ordinary: bytes):
    """A function from a text to the bytes that the toxic dictionary saves in each window."""
    reach = max(13, (len(toxic) + len(ordinary)).bit_length())  # every place of the dictionaries can be found
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=5, window_log=reach + 2, hash_log=reach, chain_log=reach, search_log=4,
        write_checksum=False, write_content_size=False, write_dict_id=False)

    def compressor(content: bytes):
        trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=trained, compression_params=settings).compress

    with_toxic, with_ordinary = compressor(toxic + ordinary), compressor(ordinary)

    def savings(text: str) -> np.ndarray:
        data = text.lower().encode()
        windows = (data[max(0, at - OVERLAP_BYTES):at + WINDOW_BYTES] for at in range(0, len(data), WINDOW_BYTES))
        return np.array([len(with_ordinary(w)) - len(with_toxic(w)) for w in windows], np.int64)

    return savings


def features(savings: np.ndarray) -> np.ndarray:
    """What the score looks at: how large a share of the windows saves at least 1, 2, ... bytes, and the best window."""
    if not len(savings):
        savings = np.zeros(1, np.int64)
    counts = np.bincount(np.clip(savings, 0, TOP_SAVING), minlength=TOP_SAVING + 1)
    reached = counts[::-1].cumsum()[::-1][1:]
    share = reached / len(savings)
    return np.concatenate(([1.0], np.sqrt(share), np.log1p(reached[[2, 4]]), [min(savings.max(), 2 * TOP_SAVING) / 8]))


def distinct_words(texts: list[str]) -> dict[str, tuple[str, ...]]:
    """The distinct words of each text. Texts share their words, which keeps them small."""
    known: dict[str, str] = {}
    return {text: tuple({known.setdefault(word, word) for word in text.split()}) for text in set(texts)}


def fit_dictionaries(toxic: list[str], ordinary: list[str], words_of: dict[str, tuple[str, ...]]) -> tuple[bytes, bytes]:
    """Content of the toxic and the ordinary dictionary, from texts and their distinct words.

    The words that begin with toxic openings make up the toxic dictionary, the
    most telling last, where matches cost least. Only the first characters of
    a word are kept, since ordinary words end alike.
    """
    words = [words_of[text] for text in sorted(set(toxic))]
    telling = []
    for opening in reversed(toxic_openings(words, [words_of[text] for text in sorted(set(ordinary))])):
        kept = max(WORD_CHARS, len(opening))
        found = Counter(o for held in words for o in {w[:kept] for w in held if w.startswith(opening)})
        telling += sorted(found, key=lambda o: (found[o], o))
    return f" {' '.join(telling)} ".encode(), _train(ordinary[::-(-len(ordinary) // ORDINARY_ROWS) or 1])


def toxic_openings(toxic: list[tuple[str, ...]], ordinary: list[tuple[str, ...]]) -> list[str]:
    """Openings of words that single out toxic documents, the most telling first.

    Each document is given by its distinct words. An opening is taken if more toxic
    documents hold it than chance explains among as many openings. Every
    opening taken lowers the weight of the documents that hold it, so the next
    one is sought where wording is still missing: in smaller languages, and
    not among the other words of documents that are covered already.
    """
    share = len(toxic) / max(1, len(toxic) + len(ordinary))

    def evidence(ours: float, theirs: int) -> float:
        """Likelihood ratio (G) of an opening's documents against the share of toxic ones."""
        both = ours + theirs
        if ours < 2 or ours <= 2 * share * both:
            return 0.0
        return 2 * (ours * log(ours / (both * share)) + (theirs * log(theirs / (both * (1 - share))) if theirs else 0))

    def shortest(documents: list[tuple[str, ...]]) -> Counter:
        return Counter(o for words in documents for o in {w[:OPENING] for w in words if len(w) >= OPENING})

    ours, theirs = shortest(toxic), shortest(ordinary)
    least = 2 * log(max(2, len(ours.keys() | theirs.keys())))
    promising = {o for o, n in ours.items() if evidence(n, theirs[o]) >= least}

    def openings(words: tuple[str, ...]) -> set[str]:
        return {w[:end] for w in words if w[:OPENING] in promising for end in range(OPENING, len(w) + 1)}

    holders = defaultdict(list)
    for i, words in enumerate(toxic):
        for opening in openings(words):
            holders[opening].append(i)
    theirs = Counter(o for words in ordinary for o in openings(words) if o in holders)
    weight, taken, left = [1.0] * len(toxic), [], set(holders)
    while True:
        found = {o: evidence(sum(weight[i] for i in holders[o]), theirs[o]) for o in left}
        left = {o for o in left if found[o] >= least}
        if not left:
            return taken
        best = max(left, key=lambda o: (round(found[o], 6), len(o), o))
        taken.append(best)
        for i in holders[best]:
            weight[i] *= COVERED
        left = {o for o in left if not o.startswith(best) and not best.startswith(o)}


def _train(samples: list[str]) -> bytes:
    data = [s.encode() for s in samples]
    if sum(map(len, data)) > 10 * ORDINARY_BYTES and len(data) > 10:
        return zstandard.train_dictionary(ORDINARY_BYTES, data, k=32, d=6).as_bytes()[-ORDINARY_BYTES:]
    return b" ".join(data)[-ORDINARY_BYTES:] + b"        "  # too little text to choose from: all of it


def fit(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Fit the model on texts of both classes.

    Each half of the texts is scored with dictionaries of the other half, and
    the curve is fitted on those scores, so that it allows for wording that no
    dictionary knows. With a class missing, every text scores 0.
    """
    toxic, ordinary = [t.lower() for t in toxic], [t.lower() for t in ordinary]
    words_of = distinct_words(toxic + ordinary)
    final = fit_dictionaries(toxic, ordinary, words_of)
    if len(toxic) < 2 or len(ordinary) < 2:
        return ToxicityModel(*final, weights=(-20.0, *[0.0] * (len(features(np.zeros(1, np.int64))) - 1)))
    rows, labels = [], []
    for half in (0, 1):
        savings = window_savings(*fit_dictionaries(toxic[half::2], ordinary[half::2], words_of))
        for label, texts in ((1, toxic), (0, ordinary)):
            for text in texts[1 - half::2]:
                rows.append(features(savings(text)))
                labels.append(label)
    return ToxicityModel(*final, weights=tuple(_logistic(np.array(rows), np.array(labels, float))))


def _curve(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[0, 0] = 1e-6
    for _ in range(steps):
        p = _curve(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on a bounded random sample of the labelled documents.

    At most ``FIT_ROWS`` labels, chosen by a hash of the id, and ``FIT_CHARS``
    characters of each text are brought to the driver: about 50 MB of text.
    Labels that are null or have no document are passed over.
    """
    sample = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64(F.lit(3), "doc_id"), "doc_id", "toxic").limit(FIT_ROWS))
    length = F.char_length("text")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(length - FIT_CHARS, F.lit(0)) + 1) + 1
    texts = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
             .select("doc_id", "toxic", F.substring("text", start.cast("int"), F.lit(FIT_CHARS)).alias("text")))
    rows = sorted(texts.collect(), key=lambda r: (r.doc_id, r.text))
    toxic, ordinary = [r.text for r in rows if r.toxic], [r.text for r in rows if not r.toxic]
    del rows
    return fit(toxic, ordinary)


def score_column(text: Column, model: ToxicityModel) -> Column:
    """Toxicity score of a text column."""

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for batch in texts:
            yield pd.Series([score(t) for t in batch], dtype=float)

    return scores(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to the documents.

    Whole texts are scored; null and empty texts get the score of a text
    without toxic wording. Only ``text`` is looked at. Columns that carry one
    of the new names are replaced.
    """
    return (docs.withColumn("score", score_column(F.col("text"), model))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the model does not take for toxic, with all their columns."""
    scored = docs.withColumn("_toxicity", score_column(F.col("text"), model))
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the fit: the checksum of its id is divisible by five."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted without the held-out ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_on_labels(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
