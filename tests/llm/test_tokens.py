import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from feedline.llm import byte_bpe, text, token_counts, token_files
from feedline.llm.text import tokenizer_file


def test_transducer_encodes_as_merging_does_and_decodes_back(docs, no_docs, texts):
    file = tokenizer_file(byte_bpe.RANKS_FILE)
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(file), special_tokens={}
    )
    rows = byte_bpe.decode(byte_bpe.encode(docs, file), file).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in texts.items()}
    assert byte_bpe.encode(no_docs, file, round_trip=True).count() == 0


def test_few_states_give_the_same_tokens(texts):
    ranks = byte_bpe.parse_ranks(tokenizer_file(byte_bpe.RANKS_FILE))
    small, large = byte_bpe.MergeTransducer(ranks, move_limit=20), byte_bpe.MergeTransducer(ranks)
    for word in (texts[10] + texts[11]).split():
        assert small.encode(word.encode()) == large.encode(word.encode())


def test_decoder_waits_for_whole_characters():
    decoder = byte_bpe.StreamingDecoder({0: b"a\xf0\x9f", 1: b"\x99\x82b", 2: b"\xc3"})
    assert [decoder.feed([0]), decoder.feed([1]), decoder.feed([2]), decoder.feed([], last=True)] == ["a", "🙂b", "", "\ufffd"]


def test_blocks_keep_outliers_and_extremes():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 900, 5_000), np.array([7]), np.array([0, 2**32 - 1] * 600), np.full(1024, 3)):
        ids[::97] = 2**32 - 1
        blocks, starts = token_files.pack(ids.astype("u4"))
        assert (token_files.unpack(blocks, starts, len(ids)) == ids).all()
        assert (token_files.unpack(blocks, starts, len(ids), first=1) == ids[token_files.BLOCK :]).all()


def test_token_files_give_back_every_document_in_order(spark, docs, no_docs, texts, tmp_path):
    vocabulary = tokenizer_file(token_files.VOCABULARY_FILE)
    library = Tokenizer.from_buffer(vocabulary)
    library.encode_special_tokens = True
    token_files.write_token_files(docs, str(tmp_path / "files"), vocabulary)
    start = 0
    found = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[i].start, zlib.crc32(found[i].ids)) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(no_docs, str(tmp_path / "none"), vocabulary)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_piece_counts_equal_greedy_matching(docs, texts):
    import regex

    file = tokenizer_file(byte_bpe.RANKS_FILE)
    pieces = set(byte_bpe.parse_ranks(file))

    def greedy(word: bytes) -> int:
        count = 0
        while word:
            word = word[next(n for n in range(len(word), 0, -1) if word[:n] in pieces) :]
            count += 1
        return count

    for row in token_counts.count_pieces(docs.where("length(text) < 5000 or text is null"), file).collect():
        words = regex.findall(byte_bpe.SPLIT_PATTERN, texts[row.doc_id] or "")
        assert (row.n_words, row.n_pieces) == (len(words), sum(greedy(w.encode()) for w in words))


def test_bytes_missing_from_a_vocabulary_count_as_pieces():
    counter = token_counts.PieceCounter([b"abcd", b"bc", b"ab"])
    assert [counter.count(w) for w in (b"abcd", b"abcx", b"abc", b"bcd", b"")] == [1, 3, 2, 2, 0]


def test_long_words_are_not_remembered():
    """Texts without spaces are single words; holding them would fill a worker's memory."""
    encoder = byte_bpe.Encoder(byte_bpe.parse_ranks(tokenizer_file(byte_bpe.RANKS_FILE)))
    for start in range(40):
        encoder.packed("".join(chr(0x4E00 + (start * 97 + i * 31) % 5_000) for i in range(3_000)))
    assert max(map(len, [*encoder.words.first, *encoder.words.later, *encoder.matches, "x"])) <= 64


def test_workers_forget_what_another_stage_remembered(spark):
    """Made-up keepers: each stage finds only its own results."""
    def count(batches):
        for batch in batches:
            text.kept_for_a_stage(dict)(())
            yield pa.RecordBatch.from_pydict({"kept": [len(text._KEPT)]})

    for _ in range(3):
        rows = spark.range(8).repartition(4).mapInArrow(count, "kept long").collect()
        assert {row.kept for row in rows} == {1}
