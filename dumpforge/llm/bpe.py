"""Byte-level BPE by dynamic programming over the prefixes of a piece of text.

The encoding of every prefix has one last token, and a token can follow another
only if BPE leaves the two side by side when it encodes their joined bytes.  So
one token per prefix is enough to store: it is the only one that fits the end of
the prefix and can follow the last token of what comes before.  Appended bytes
extend the table, and an edit recomputes it from the edited place on.
"""

from __future__ import annotations

import base64
import hashlib
import os
from itertools import chain

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.llm.common import decoded, ids_and_texts, measure_texts

#: The pieces that are encoded separately: contractions, words, numbers, signs and white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Pieces and token pairs that a Python worker remembers before it starts anew.
REMEMBERED = 400_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to ids, from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class PrefixTable:
    """The last token of each prefix of some bytes, which is all that is needed to read off the encoding."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the bytes; earlier entries stay as they are."""
        self.data += more
        self._fill(len(self.last))

    def edit(self, start: int, end: int, replacement: bytes) -> None:
        """Replace the bytes from start to end.

        Entries before the edit stay.  After it, an entry depends only on those
        within the longest token before it, so the old ones are right again as
        soon as that many in a row agree.
        """
        rest, old = len(self.data) - end, self.last[end + 1:]
        self.data = self.data[:start] + replacement + self.data[end:]
        del self.last[start + 1:]
        self._fill(start + 1, len(self.data) - rest + 1)
        agreed = 0
        for i, token in enumerate(old):
            self._fill(len(self.last), len(self.last) + 1)
            agreed = agreed + 1 if self.last[-1] == token else 0
            if agreed > self.vocabulary.longest:
                self.last += old[i + 1:]
                return

    def _fill(self, start: int, stop: int | None = None) -> None:
        vocabulary, data, last = self.vocabulary, self.data, self.last
        rank, known, longest = vocabulary.ranks.get, vocabulary.known_pairs.get, vocabulary.longest
        guess = max(0, start - 1)
        for end in range(start, len(data) + 1 if stop is None else stop):
            # Only one token fits, so the order is free: mostly it starts where the one before it did, or later.
            for begin in chain(range(guess, end), range(guess - 1, max(-1, end - longest - 1), -1)):
                token = rank(data[begin:end])
                if token is not None:
                    fits = known((last[begin], token))
                    if vocabulary.follows(last[begin], token) if fits is None else fits:
                        last.append(token)
                        guess = begin
                        break
            else:
                raise ValueError("the vocabulary lacks a byte")

    def tokens(self) -> list[int]:
        """The encoding, read off from the end."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.token_bytes[found[-1]])
        return found[::-1]


class Vocabulary:
    """Ranks with the checks and memories that encoding needs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.decimals = {rank: str(rank) for rank in self.token_bytes}
        self.longest = max(map(len, ranks))
        self.split = regex.compile(SPLIT)
        self.known_pairs: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}

    def follows(self, first: int, second: int) -> bool:
        """Whether BPE leaves two tokens side by side when it encodes their joined bytes; first -1: the start.

        It does unless a part at the end of the first and one at the start of the
        second merge before either is taken into a larger part of its own token.
        """
        found = self.known_pairs.get((first, second))
        if found is None:
            if len(self.known_pairs) >= REMEMBERED:
                self.known_pairs.clear()
            rank = self.ranks.get
            if first < 0:
                found = self._merged(self.token_bytes[second]) == [second]
            else:
                found = self.follows(-1, second) and not any(
                    (joined := rank(a + b)) is not None and joined < until_a and joined <= until_b
                    for a, until_a in self._edge(first, True) for b, until_b in self._edge(second, False))
            self.known_pairs[first, second] = found
        return found

    def _edge(self, token: int, at_end: bool) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token while it is built, each with the rank of the merge that ends it."""
        found = self._edges.get((token, at_end))
        if found is None:
            data, until, found = self.token_bytes[token], 1 << 60, []
            while data:
                found.append((data, until))
                until = self.ranks[data]
                halves = self._parts(data, until)
                data = halves[-1 if at_end else 0] if len(halves) > 1 else b""
            self._edges[token, at_end] = found
        return found

    def _parts(self, data: bytes, below: int = 1 << 60) -> list[bytes]:
        """The merges of rank under ``below`` one by one, lowest first; only for the few bytes of a token."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _merged(self, data: bytes) -> list[int]:
        return [self.ranks[p] for p in self._parts(data)]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.ranks.get(data)
        tokens = (whole,) if whole is not None else tuple(PrefixTable(self, data).tokens())
        if len(self._pieces) >= REMEMBERED:
            self._pieces.clear()
        if len(data) < 100:
            self._pieces[piece] = tokens
        return tokens

    def encode(self, text: str) -> list[int]:
        """The ids of a text. Every piece of the split pattern is encoded by itself; there are no special tokens."""
        known = self._pieces.get
        return list(chain.from_iterable(known(p) or self.encode_piece(p) for p in self.split.findall(text)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


_LOADED: dict[str, Vocabulary] = {}


def _vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary of a rank file, built once per Python worker."""
    key = hashlib.sha256(content).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = Vocabulary(read_ranks(content))
    return _LOADED[key]


def vocabulary_file(spark: SparkSession, path: str) -> Broadcast:
    """The content of a vocabulary file (a few MB, whatever the data), for executors that can't open the path."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row doc_id and ids, the tokens of its whole text; a null text is empty, and bytes that are no UTF-8 count as U+FFFD."""

    @F.arrow_udf("ids array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks.value)
        ids = pa.array((vocabulary.encode(decoded(x.as_py())) for x in texts), pa.list_(pa.int32()), size=len(texts))
        return pa.StructArray.from_arrays([ids], ["ids"])

    return measure_texts(ids_and_texts(docs, id_col, text_col), encode, "doc_id")


def encoding_digests(docs: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row doc_id, n_tokens, and SHA-256 of the ids of ``encoded`` (decimal, joined by commas) and of the bytes decoded from them."""

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pa.Array) -> pa.Array:
        vocabulary, rows = _vocabulary(ranks.value), []
        for text in texts:
            ids = vocabulary.encode(decoded(text.as_py()))
            rows.append((len(ids), hashlib.sha256(",".join(map(vocabulary.decimals.__getitem__, ids)).encode()).hexdigest(),
                         hashlib.sha256(vocabulary.decode(ids)).hexdigest()))
        counts, of_ids, of_bytes = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return measure_texts(ids_and_texts(docs, id_col, text_col), digest, "doc_id")


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its token count and the digests of its token ids and of the bytes that they decode to."""
    ranks = vocabulary_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
