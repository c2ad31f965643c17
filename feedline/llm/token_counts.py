"""Greedy word-piece counts in linear time, without building the pieces.

The vocabulary is a trie. Where no longer piece fits, a node's failure link leads to
the place that the unmatched rest of the word reaches from the root, and a number
beside it says how many pieces were completed on the way. Counting the pieces of a
word is then one walk over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedline.llm.byte_bpe import RANKS_FILE, SPLIT_PATTERN, parse_ranks
from feedline.llm.text import WordResults, kept_for_a_stage, read_documents, small_batches, tokenizer_file


class PieceCounter:
    """``vocabulary``: the pieces; single bytes that it lacks count as one piece each."""

    def __init__(self, vocabulary: Iterable[bytes]):
        pieces = {piece for piece in vocabulary if piece} | {bytes((byte,)) for byte in range(256)}
        self.next: dict[int, int] = {}  # node * 256 + byte: node
        whole, parents = [False], [(0, 0)]
        for piece in sorted(pieces, key=lambda piece: (len(piece), piece)):
            node = 0
            for byte in piece:
                if (edge := node << 8 | byte) not in self.next:
                    self.next[edge] = len(parents)
                    parents.append((node, byte))
                    whole.append(False)
                node = self.next[edge]
            whole[node] = True
        self.link, self.popped = [0] * len(parents), [0] * len(parents)
        levels, depth = [[] for _ in range(max(map(len, pieces)) + 1)], [0] * len(parents)
        for node, (parent, _) in enumerate(parents[1:], 1):
            depth[node] = depth[parent] + 1  # a parent is always numbered before its children
            levels[depth[node]].append(node)
        for node in (node for level in levels for node in level):
            if whole[node]:
                self.popped[node] = 1  # the node's own piece; the rest starts at the root
                continue
            parent, byte = parents[node]
            at, count = self.link[parent], self.popped[parent]
            while (edge := at << 8 | byte) not in self.next:
                count += self.popped[at]
                at = self.link[at]
            self.link[node], self.popped[node] = self.next[edge], count

    def count(self, word: bytes) -> int:
        following, link, popped = self.next, self.link, self.popped
        node = count = 0
        for byte in word:
            while (edge := node << 8 | byte) not in following:
                count += popped[node]
                node = link[node]
            node = following[edge]
        while node:
            count += popped[node]
            node = link[node]
        return count


@kept_for_a_stage
def _counter(ranks_file: bytes) -> WordResults:
    counter, words = PieceCounter(parse_ranks(ranks_file)), regex.compile(SPLIT_PATTERN)

    def counts(text: str) -> tuple[int, int]:
        found = words.findall(text)
        return len(found), sum(counter.count(word.encode()) for word in found)

    return WordResults(counts)


def count_pieces(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of every whole text, words split as the vocabulary's pattern does.

    Null and empty texts have none; repeated rows give repeated results; other columns are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks_file)
        for batch in small_batches(batches):
            sums = [tuple(map(sum, zip(*counter(text)))) if text else (0, 0) for text in batch.column(1).to_pylist()]
            columns = [pa.array([n[i] for n in sums], pa.int64()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_pieces"])

    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("n_pieces", T.LongType())
    ])
    return docs.select("doc_id", "text").mapInArrow(counted, schema)


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and word-piece counts of every document, to plan token budgets before encoding."""
    return count_pieces(read_documents(spark, folder), tokenizer_file(RANKS_FILE))
