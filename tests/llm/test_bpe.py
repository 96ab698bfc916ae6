import base64
import hashlib
import random
import struct
from functools import partial
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import assert_rows_equal, physical_plan, read_table_rows
from tillworks.llm import bpe
from tillworks.llm.fragments import SPLIT_PATTERN, encode_by_fragment
from tillworks.llm.queries import bpe_round_trip

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_CHARACTERS = (
    "   \n\t\r'stlld1éЖ字😀.\x00\x1c\x7f\x85\xa0\u1680\u2003\u2019\u3000\u3042"
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_with_merge_replay(
    texts: list[str], vocabulary: bpe.Vocabulary, block_bytes: int
) -> list[list[int]]:
    encode = partial(bpe.encode_strings, vocabulary=vocabulary)
    return encode_by_fragment(
        pa.array(texts, pa.string()), encode, block_bytes
    ).to_pylist()


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_rank_file(corpus.get_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(corpus.get_tokenizer_path(RANK_FILE)).read_bytes().splitlines()
    return build_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_round_trip_digests_match_tiktoken_and_source_text(
    spark, tmp_path, small_dir, expected_ids
):
    sample_texts = [row["text"] for row in read_table_rows(small_dir, "documents")]
    stress_texts = [
        corpus.random_text(150_000, 1),
        "a" * 50_001,
        " " * 5000 + "x",
        "ab" * 9000,
        "<|endoftext|>",
    ]
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, *sample_texts, *stress_texts]),
        (None, "no id"),
        (4, "one"),
        (4, "other"),
    ]

    def build_expected_row(doc_id: int | None, text: str) -> tuple:
        token_ids = expected_ids(text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result_df = bpe_round_trip(
        spark,
        corpus.write_parquet_tables(tmp_path, documents=corpus.documents_table(rows)),
    )
    assert_rows_equal(
        result_df, [build_expected_row(doc_id, text or "") for doc_id, text in rows]
    )
    assert "Exchange" not in physical_plan(result_df)
    assert (
        physical_plan(result_df).count("replay_merges(")
        == physical_plan(result_df).count("ArrowEvalPython")
        == 1
    )


def test_encode_decode_round_trip(spark, vocabulary, expected_ids):
    decoded_df = bpe.decode(
        bpe.encode(
            corpus.documents(spark, enumerate(corpus.EDGE_CASE_TEXTS)), vocabulary
        ),
        vocabulary,
    )
    assert_rows_equal(
        decoded_df.select("ids", "decoded"),
        [
            (expected_ids(text or ""), (text or "").encode())
            for text in corpus.EDGE_CASE_TEXTS
        ],
    )


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=30), max_size=6))
def test_encoding_matches_tiktoken_for_mixed_whitespace_and_scripts(
    vocabulary, expected_ids, texts
):
    assert encode_with_merge_replay(texts, vocabulary, 40) == [
        *map(expected_ids, texts)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = rng.sample(
        [
            bytes(letters)
            for length in range(2, 6)
            for letters in product(b"ab", repeat=length)
        ],
        25,
    )
    ranks = BYTE_RANKS | {token: 256 + index for index, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aaabb ", k=rng.randrange(40))) for _ in range(200)]
    assert encode_with_merge_replay(
        texts, bpe.Vocabulary.from_ranks(ranks), 2**20
    ) == [*map(build_tiktoken_encoder(ranks), texts)]


def test_null_and_unknown_ids_decode_to_replacement_character(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([104, None, 999, -1, 105],)], "ids array<int>"
    )
    decoded_df = bpe.decode(ids_df, bpe.Vocabulary.from_ranks(BYTE_RANKS)).select(
        "decoded"
    )
    assert_rows_equal(decoded_df, [(b"",), (b"",), ("h\ufffd\ufffd\ufffdi".encode(),)])


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})
