import math
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.support import assert_rows_equal, read_table_rows
from tillworks.llm.packing import (
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_sequences,
    tokenize,
)
from tillworks.llm.queries import packed_sequences

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed_df.collect():
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in sequences.values():
        total_length = 0
        for offset, length in sorted(pieces):
            assert offset == total_length
            total_length += length
        assert total_length <= capacity
    return len(sequences)


def test_documents_are_split_and_packed_near_optimally(
    spark, tmp_path, medium_dir, ids_of
):
    sample_texts = [row["text"] for row in read_table_rows(medium_dir, "documents")]
    boundary_texts = [
        " a" * 2047,
        " a" * 2048,
        " a" * 4095,
        corpus.random_text(40_000, 1),
        "before <|endoftext|> after",
    ]
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, *sample_texts, *boundary_texts]),
        (None, "no id"),
        (4, "one"),
        (4, "other"),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = ids_of(text)
        for piece_index, end in enumerate(range(len(token_ids), 0, -2048)[::-1]):
            piece = token_ids[max(end - 2048, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    end - len(piece),
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                )
            )
    packed_df = packed_sequences(
        spark,
        corpus.write_parquet_tables(tmp_path, documents=corpus.documents_table(rows)),
    )
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert validate_and_count_sequences(packed_df, 2048) <= 1.01 * math.ceil(
        sum(row[3] for row in expected) / 2048
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit([6, 7, 3, 4, 10], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


def test_tree_merge_combines_partial_bins_across_groups(spark):
    pieces_df = spark.range(200).selectExpr("id", "1 AS length")
    assert (
        validate_and_count_sequences(
            pack_sequences(pieces_df, 200, group_items=8, fan_in=4), 200
        )
        == 1
    )


@pytest.mark.parametrize(
    "lengths", [range(101), [51], [None, 0, 100, 33]], ids=["mixed", "over_half", "odd"]
)
def test_deep_merge_tree_packs_each_row_exactly_once(spark, cluster_like, lengths):
    rows = [(length,) for length in random.Random(1).choices(lengths, k=600)]
    packed_df = pack_sequences(
        spark.createDataFrame(rows, "length int"), 100, group_items=40, fan_in=4
    )
    assert_rows_equal(packed_df.select("length"), rows)
    baseline_bin_count = len(
        set(best_fit(sorted((length or 0 for (length,) in rows), reverse=True), 100)[0])
    )
    assert validate_and_count_sequences(packed_df, 100) <= 1.1 * baseline_bin_count


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="outside 0..10"):
        pack_sequences(spark.range(1).selectExpr("11 AS length"), 10)


def test_assembled_sequences_contain_document_tokens(spark, ids_of):
    texts = [corpus.random_text(num_words, num_words) for num_words in range(1, 12)]
    tokenized_df = tokenize(
        corpus.documents(spark, enumerate(texts)),
        corpus.get_tokenizer_path(TOKENIZER_FILE),
        end_id=0,
    )
    sequences = assemble_sequences(
        pack_sequences(split_into_pieces(tokenized_df, 64), 64)
    ).collect()
    assert sorted(doc_id for sequence in sequences for doc_id in sequence.doc_ids) == [
        *range(len(texts))
    ]
    for sequence in sequences:
        token_ids = [
            token for doc_id in sequence.doc_ids for token in ids_of(texts[doc_id])
        ]
        assert sequence.ids == struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(
            corpus.documents(spark, []),
            corpus.get_tokenizer_path("word_bpe_49k.json"),
            end_id=0,
        )
