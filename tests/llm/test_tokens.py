"""Token counts, the BPE codec and packing against the libraries that define the ids."""

import zlib
from collections import defaultdict

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import byte_bpe, byte_pairs, packing, token_counts

JSON, RANKS = "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"


def _reference(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{JSON}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_do_not_depend_on_chunks(odd_documents, tokenizer_dir):
    encode, path = _reference(tokenizer_dir), byte_bpe.vocabulary_path(JSON)
    rows = odd_documents.select(
        "text", *(token_counts.token_count(F.col("text"), path, *size).alias(str(size)) for size in ((300, 8), (32_768, 128)))
    ).collect()
    assert len(rows) == 10
    for text, small, large in rows:
        assert small == large == len(encode(text))


def test_encoding_equals_tiktoken_and_decodes_to_the_text(odd_documents, tokenizer_dir):
    path = byte_bpe.vocabulary_path(RANKS)
    reference = tiktoken.Encoding(
        "reference", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={}
    )
    ids = byte_pairs.encode_text(F.col("text"), path)
    rows = odd_documents.select("text", ids.alias("packed")).withColumn("bytes", byte_pairs.decode_ids(F.col("packed"), path))
    for text, packed, decoded in rows.collect():
        assert np.frombuffer(packed, "<u4").tolist() == reference.encode_ordinary(text or "")
        assert bytes(decoded).decode() == (text or "")


def test_a_full_word_table_starts_anew(tokenizer_dir):
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path(RANKS))
    small, large = byte_pairs.WordTable(ranks, limit=4), byte_pairs.WordTable(ranks)
    for text in ("one two three two one three", "four five six", "one " + "long" * 50):
        assert list(small.encode([text])) == list(large.encode([text]))
        assert len(small) <= 4


def test_words_merged_side_by_side_equal_words_merged_alone(tokenizer_dir):
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path(RANKS))
    words = [w.encode() for w in ("a", " unbelievable", "aaaaaaa", "zzxqj", " straße", "漢字漢字", "!!!???", "abababab")]
    ids = byte_pairs.merge_side_by_side(
        b"".join(words), np.array(list(map(len, words))), byte_pairs.PairRanks(ranks)
    )
    assert ids[ids >= 0].tolist() == [i for word in words for i in byte_pairs.merge_ranks(word, ranks)]


def test_packing_places_every_id_once_within_the_limits(odd_documents, tokenizer_dir):
    encode = _reference(tokenizer_dir)
    limits = packing.Limits(tokens=128, segments=3, loss_tokens=100, gap=4)
    rows = packing.pack_documents(odd_documents, byte_bpe.vocabulary_path(JSON), 1, limits).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append(row)
        documents[row.doc_id, row.doc_tokens].append(row)
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert sum(p.length for p in pieces) <= 128 and len(pieces) <= 3
        assert sum(p.length - (p.start == 0) for p in pieces) <= 100
    expected = sorted(
        zlib.crc32(np.array([*encode(text), 1], "<u4").tobytes())
        for text in {(r.doc_id, r.text) for r in odd_documents.collect()}
        for text in [text[1]]
    )
    whole = []
    for pieces in documents.values():
        starts = sorted({(p.start, bytes(p.ids)) for p in pieces})
        whole.append(zlib.crc32(b"".join(ids for _, ids in starts)))
    assert sorted(whole) == expected


def test_packing_leaves_little_padding(spark, tokenizer_dir):
    docs = spark.range(4_000, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.expr("repeat('a word or two ', cast(pmod(hash(id), 300) as int))").alias("text")
    )
    pieces = packing.pack_documents(docs, byte_bpe.vocabulary_path(JSON), 1)
    used, sequences = pieces.agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert used / (2048 * sequences) > 0.99
    assert packing.pack_documents(docs.limit(0), byte_bpe.vocabulary_path(JSON), 1).isEmpty()
