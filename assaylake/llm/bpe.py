"""Byte-pair encoding and decoding with a published vocabulary.

The encoder does not replay merges. The longest vocabulary token at every
place of a word comes from an Aho-Corasick automaton over the vocabulary, asked
only where a token is to begin; tokens are laid down from the left, and a new token is accepted only when merging
would leave it and its left neighbour as they are. When no token fits, the
last one is taken back and the next shorter one tried. Each position is
settled once, so the time grows linearly with the word.

Decoding copies slices of one byte string by a table of offsets.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assaylake.llm.tables import read_table

#: Words whose tokens, and pairs of tokens whose verdict, a task remembers before it starts afresh.
REMEMBERED = 200_000
WORD_END = "</w>"
#: Documents whose tokens are handed over at a time; bounds the memory of a task.
SLICE_ROWS = 256
#: Shift that sets the last character of a word apart from the same one inside it.
_LAST = 0x10000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordEncoder:
    """Exact encoder of a word-end BPE vocabulary, from the text of its tokenizer file.

    Text is brought to NFC, lower-cased and cut into words by the file's own
    pattern; special tokens in a text become their ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        pieces = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.blob = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(pattern).findall
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.byte_map = {b: c for b, c in enumerate(byte_characters())}
        self._learn(model["merges"])
        self.words = _Remembered(self.encode_word)
        self.pieces = _Remembered(self._encode_piece)

    def _learn(self, merges: list) -> None:
        """Ranks, halves and merge results of all tokens, and the automaton of all tokens."""
        self.halves: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.ids[left], self.ids[right]
            token = self.ids[left + right]
            self.merged[pair] = rank
            if token not in self.rank:
                self.rank[token], self.halves[token] = rank, pair
        self.automaton = ahocorasick.Automaton()
        self.length: dict[int, int] = {}
        by_key = {}
        for name, token in self.ids.items():
            if token in self.rank or len(name.removesuffix(WORD_END) or name) == 1:
                key = self._key(name)
                by_key[key] = token
                self.length[token] = len(key)
                self.automaton.add_word(key, token)
        self.automaton.make_automaton()
        self.token_of, self.longest = by_key, max(map(len, by_key))
        self.shorter = {}
        for key, token in by_key.items():
            self.shorter[token] = next((by_key[key[:n]] for n in range(len(key) - 1, 0, -1) if key[:n] in by_key), None)
        self.compatible = _Remembered(lambda pair: self.stay_apart(*pair))

    @staticmethod
    def _key(name: str) -> str:
        if name.endswith(WORD_END) and name != WORD_END:
            name = name.removesuffix(WORD_END)
            return name[:-1] + chr(ord(name[-1]) + _LAST)
        return name

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens gives just these two tokens.

        Both tokens are taken apart again, latest merge first. They stay apart
        unless, at some moment, the two parts that touch have a merge of their
        own that comes before the next merge inside either token.
        """
        a, b = left, right
        # The merge that ends part a or part b: until it happens the parts touch.
        a_until = b_until = len(self.merged) + len(self.ids)
        while True:
            rank = self.merged.get((a, b))
            # On equal ranks the leftmost merge comes first: one inside the left token wins, one in the right loses.
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            rank_a, rank_b = self.rank.get(a, -1), self.rank.get(b, -1)
            if rank_a < 0 and rank_b < 0:
                return True
            if rank_a > rank_b:
                a_until, a = rank_a, self.halves[a][1]
            else:
                b_until, b = rank_b, self.halves[b][0]

    def _longest_at(self, text: str, at: int) -> int | None:
        """Longest token that begins at a place."""
        ahead = text[at:at + self.longest]
        # How far the automaton gets without a failure link; the token ends there or a little before.
        for size in range(self.automaton.longest_prefix(ahead), 0, -1):
            token = self.token_of.get(ahead[:size])
            if token is not None:
                return token
        return None

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Tokens of one word."""
        text = word.encode().decode("latin-1").translate(self.byte_map)
        text = text[:-1] + chr(ord(text[-1]) + _LAST)
        size = len(text)
        compatible, tokens = self.compatible, []
        dead = bytearray(size + 1)
        at, token = 0, self._longest_at(text, 0)
        while at < size:
            while token is not None:
                end = at + self.length[token]
                if not dead[end] and (not tokens or compatible[tokens[-1], token]):
                    break
                token = self.shorter[token]
            if token is None:
                dead[at] = 1
                last = tokens.pop()
                at -= self.length[last]
                token = self.shorter[last]
            else:
                tokens.append(token)
                at = end
                token = self._longest_at(text, at) if at < size else None
        return tuple(tokens)

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        """Tokens of what stands between two blanks; no word reaches over a blank."""
        return tuple(token for word in self.find_words(piece) for token in self.words[word])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        ids: list[int] = []
        pieces, extend = self.pieces, ids.extend
        for part in self.cut_special(text) if "<|" in text else (text,):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece in normalise(part).split(" "):
                    extend(pieces[piece])
        return np.array(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids: the vocabulary's strings with a blank between them."""
        if not len(ids):
            return ""
        starts = self.offsets[ids]
        sizes = self.offsets[np.asarray(ids) + 1] - starts
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)
        return self.blob[places[:-1]].tobytes().decode()


class _Remembered(dict):
    """Results of a function seen so far; forgets all of them when it is full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = result = self.compute(key)
        return result


def normalise(text: str) -> str:
    """NFC and lower case, one character at a time (so that a final sigma is no special case)."""
    text = unicodedata.normalize("NFC", text)
    return text.replace("Σ", "σ").lower()


def _broadcast_encoder(spark: SparkSession, definition: str):
    """A function that gives each Python worker its own encoder, built once."""
    shared = spark.sparkContext.broadcast(definition)

    def encoder() -> WordEncoder:
        global _ENCODER
        key = hash(shared.value)
        if _ENCODER is None or _ENCODER[0] != key:
            _ENCODER = key, WordEncoder(shared.value)
        return _ENCODER[1]

    return encoder


_ENCODER: tuple[int, WordEncoder] | None = None


def decode_column(spark: SparkSession, ids: Column, definition: str) -> Column:
    """Text of a column of token ids."""
    encoder = _broadcast_encoder(spark, definition)

    @F.pandas_udf("string")
    def decode(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in lists:
            yield pd.Series([encoder().decode(ids) for ids in batch], dtype=object)

    return decode(ids)


def read_definition(path: str) -> str:
    """The tokenizer file, read once where the job starts; its size is that of a vocabulary."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenise(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids`` (token ids of ``text``) and ``decoded`` (their text) to the documents.

    Null and empty texts have no ids and an empty decoded text. All columns
    stay; ``ids`` and ``decoded`` are replaced where they exist.
    """
    docs = docs.drop("ids", "decoded")
    encoder = _broadcast_encoder(docs.sparkSession, read_definition(tokenizer_path))
    place = docs.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                ids = [encoder().encode(text or "") for text in part.column(place).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array(map(encoder().decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, lists, decoded], [*part.schema.names, "ids", "decoded"])

    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text of every document."""
    tokens = tokenise(docs.select("doc_id", "text"), tokenizer_path)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_tokenizer() -> str:
    """The word-end vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenised_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token digests of every document of the corpus."""
    return token_digests(read_table(spark, folder, "documents"), tokenizer_path or default_tokenizer())
