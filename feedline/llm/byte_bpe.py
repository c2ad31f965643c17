"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

Merging the best-ranked pair again and again gives a segmentation that can also
be found from left to right: two neighbouring tokens can stand next to each other
exactly if merging their joined bytes gives those two tokens again, and each prefix
of a word has one last token that fits the prefix before it. A state of the
transducer therefore needs only the last token written and the bytes after it. States
and moves are made when a text first needs them (lazy determinisation), and a token is
written as soon as every way to go on shares it, which is after a few bytes.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.text import Remembered, WordResults, kept_for_a_stage, read_documents, small_batches, tokenizer_file

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary splits a text before merging; published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def merge(ranks: dict[bytes, int], word: bytes) -> list[bytes]:
    """Byte-pair merging by its definition: join the leftmost best-ranked pair until none is left."""
    none = len(ranks)
    bounds = list(range(len(word) + 1))
    pairs = [ranks.get(word[i : i + 2], none) for i in range(len(word) - 1)]
    while pairs and (best := min(pairs)) != none:
        at = pairs.index(best)
        del pairs[at], bounds[at + 1]
        if at:
            pairs[at - 1] = ranks.get(word[bounds[at - 1] : bounds[at + 1]], none)
        if at < len(pairs):
            pairs[at] = ranks.get(word[bounds[at] : bounds[at + 2]], none)
    return [word[a:b] for a, b in zip(bounds, bounds[1:])]


class _State:
    """``tail``: the bytes after the last token written.

    ``open``: the positions of ``tail`` where the next token can begin, each with its
    token boundaries so far (as bits) and the token that ends there.
    """

    __slots__ = ("key", "number", "open", "rest", "tail")

    def __init__(self, key: tuple[bytes | None, bytes], number: int, open_: tuple[tuple[int, int, bytes | None], ...]):
        self.key, self.number, self.tail, self.open = key, number, key[1], open_
        self.rest: tuple[int, ...] | None = None


class MergeTransducer:
    """Turns the bytes of a word into token ids in one pass.

    At most ``move_limit`` moves are held. When half of them are new, the older half goes,
    but for what was used since.
    """

    def __init__(self, ranks: dict[bytes, int], move_limit: int = 500_000):
        self.ranks, self.half = ranks, move_limit // 2
        self.stems = {token[:i] for token in ranks for i in range(1, len(token))}
        self.adjacent = Remembered(self._adjacent, 80_000)
        self.numbers = count()
        # By a state's number and the next byte: the tokens written and the next state.
        self.moves: dict[int, tuple[tuple[int, ...], _State]] = {}
        self.states: dict[tuple[bytes | None, bytes], _State] = {}
        self.older_moves, self.older_states = self.moves, self.states
        self.start = _State((None, b""), next(self.numbers), ((0, 1, None),))

    def _adjacent(self, pair: tuple[bytes | None, bytes]) -> bool:
        before, token = pair
        return merge(self.ranks, (before or b"") + token) == ([token] if before is None else [before, token])

    def _ids(self, tail: bytes, bounds: int) -> tuple[int, ...]:
        """The tokens between the boundaries set in ``bounds``."""
        ids, start, end = [], 0, 1
        while bounds >> end:
            if bounds >> end & 1:
                ids.append(self.ranks[tail[start:end]])
                start = end
            end += 1
        return tuple(ids)

    def _move(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        at = state.number << 8 | byte
        move = self.older_moves.get(at) or self._new_move(state, byte)
        if len(self.moves) >= self.half:
            self.older_moves, self.older_states, self.moves, self.states = self.moves, self.states, {}, {}
        self.moves[at], self.states[move[1].key] = move, move[1]
        return move

    def _new_move(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        tail, ranks, stems = state.tail + bytes((byte,)), self.ranks, self.stems
        end, token, going_on = len(tail), None, []
        for place in state.open:
            piece = tail[place[0] :]
            if token is None and piece in ranks and self.adjacent[place[2], piece]:
                token, bounds = piece, place[1] | 1 << end
            if piece in stems:
                going_on.append(place)
        if token is None:
            raise ValueError(f"the vocabulary has no token for byte {byte}")
        going_on.append((end, bounds, token))
        shared = bounds
        for place in going_on:
            shared &= place[1]
        # Every way to go on passes this boundary: what stands before it is final.
        settled = shared.bit_length() - 1
        written = self._ids(tail, shared)
        open_ = tuple((at - settled, seen >> settled, last) for at, seen, last in going_on)
        # The last token only matters while the next one can still begin right after it.
        key = open_[0][2] if open_[0][0] == 0 else None, tail[settled:]
        following = self.states.get(key) or self.older_states.get(key) or _State(key, next(self.numbers), open_)
        return written, following

    def encode(self, word: bytes) -> list[int]:
        if (whole := self.ranks.get(word)) is not None:
            return [whole]
        state, ids = self.start, []
        for byte in word:
            written, state = self.moves.get(state.number << 8 | byte) or self._move(state, byte)
            if written:
                ids += written
        if state.rest is None:
            state.rest = self._ids(state.tail, state.open[-1][1])
        ids += state.rest
        return ids


class Encoder:
    """Encodes whole texts: each match of the split pattern on its own, without special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer, self.pattern = MergeTransducer(ranks), regex.compile(pattern)
        self.matches = Remembered(self._match, 60_000)
        self.words = WordResults(self._packed, 300_000, joined=True)

    def _match(self, match: str) -> bytes:
        ids = self.transducer.encode(match.encode())
        return struct.pack(f"<{len(ids)}i", *ids)

    def _packed(self, words: str) -> bytes:
        if words[1:].isalpha() and words[0] == " ":
            return self._match(words)  # a space and letters are one match
        return b"".join(map(self.matches.__getitem__, self.pattern.findall(words)))

    def packed(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        return b"".join(self.words(text))


class StreamingDecoder:
    """Gives text as soon as its bytes are whole: a character cut by a token's end waits for the next ids."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


@kept_for_a_stage
def _encoder(file: bytes) -> Encoder:
    return Encoder(parse_ranks(file))


@kept_for_a_stage
def _tokens(file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(file).items()}


def _decoded(table: dict[int, bytes], ids: np.ndarray, step: int = 65_536) -> str:
    stream = StreamingDecoder(table)
    parts = [stream.feed(ids[i : i + step].tolist()) for i in range(0, len(ids), step)]
    return "".join(parts) + stream.feed((), last=True)


def encode(docs: DataFrame, ranks_file: bytes, round_trip: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row's whole ``text``; a null text counts as empty.

    With ``round_trip``, a column ``text`` holds what the ids decode to, for comparison.

    Rows are encoded where they are read, without a shuffle: repeated rows give
    repeated results, an empty table gives an empty one, other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_file)
        for batch in small_batches(batches):
            packed = [encoder.packed(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype="i4")
            columns = [batch.column(0), pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), "<i4"))]
            if round_trip:
                table = _tokens(ranks_file)
                columns.append(pa.array([_decoded(table, np.frombuffer(x, "<i4")) for x in packed], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    if round_trip:
        schema = schema.add("text", T.StringType())
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def decode(tokens: DataFrame, ranks_file: bytes) -> DataFrame:
    """Add ``text``, decoded from ``ids``; null ids give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _tokens(ranks_file)
        for batch in small_batches(batches):
            lists = (ids.values.to_numpy() if ids.is_valid else np.empty(0, "i4") for ids in batch.column(1))
            texts = [_decoded(table, ids) for ids in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    schema = T.StructType([tokens.schema["doc_id"], tokens.schema["ids"], T.StructField("text", T.StringType())])
    return tokens.select("doc_id", "ids").mapInArrow(decoded, schema)


def document_tokens(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of each document, ready for training."""
    tokens = encode(docs, tokenizer_file(RANKS_FILE, tokenizer_dir))
    return tokens.withColumn("n_tokens", F.size("ids").cast("long"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both for comparison."""
    ranks_file = tokenizer_file(RANKS_FILE)
    return encode(read_documents(spark, folder), ranks_file, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
