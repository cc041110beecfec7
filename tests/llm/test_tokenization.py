import hashlib
import os
import random
import struct

import pytest
import tiktoken

from orebook.llm import queries
from orebook.llm.prefix_table import Merges, PrefixTable
from orebook.llm.tokenization import decode_ids, encode_texts
from orebook.llm.vocabulary import SPLIT_PATTERN, read_ranks
from tests.llm.corpus import column_by_id, documents, random_text, read_table_rows
from tests.support.compare import assert_rows_equal

TEXT_FRAGMENTS = [
    *"aab e'sl\n\t\r0.=-é世😀\x00\x1c\x85\xa0\u0301",
    "the",
    "  ",
    "ing",
    "<|endoftext|>",
]


def build_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def merges():
    return Merges(read_ranks())


def test_token_digests_match_tiktoken(spark, data_dir):
    encoder = build_tiktoken_encoding(read_ranks())
    expected = []
    for doc in read_table_rows(data_dir, "documents"):
        ids = encoder.encode_ordinary(text := doc["text"] or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (hashlib.sha256(data).hexdigest() for data in (packed, text.encode()))
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows_equal(queries.token_digests(spark, data_dir), expected)


@pytest.mark.parametrize(
    "file_name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, file_name):
    rng = random.Random(6)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    code_point_text = "".join(f"a{chr(code)}1{chr(code)}  " for code in range(0x800))
    texts = [
        None,
        "",
        "a" * 30_001,
        " " * 999 + "x",
        code_point_text,
        random_text(rng, 500_000),
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(3000)]
    result = (
        decode_ids(encode_texts(documents(spark, texts), path), path)
        .toArrow()
        .to_pylist()
    )
    encoder = build_tiktoken_encoding(read_ranks(path))
    assert len(result) == len(texts)
    for row in result:
        assert row["token_ids"] == encoder.encode_ordinary(row["text"] or "")
        assert row["decoded"].decode() == (row["text"] or "")


def test_unknown_ids_decode_to_null(spark):
    rows = list(enumerate([[64, 65], [], None, [64, None], [-1], [10**6]]))
    single_batch_df = spark.createDataFrame(
        rows, "doc_id int, token_ids array<int>"
    ).coalesce(1)
    decoded_df = decode_ids(single_batch_df)
    assert column_by_id(decoded_df, "decoded") == [b"ab", b"", None, None, None, None]


def test_incremental_appends_and_edits_match_full_encoding(merges):
    rng = random.Random(7)
    table = PrefixTable(merges)
    encoder = build_tiktoken_encoding(merges.ranks, "(?s).+")
    for _ in range(400):
        new_text = "".join(
            rng.choices(["a", "aa", "the", " ", "=", "in", "0"], k=rng.randint(0, 9))
        )
        if rng.random() < 0.4:
            table.append(new_text.encode())
        else:
            start = rng.randint(0, len(table.data))
            table.replace(
                start,
                min(start + rng.randint(0, 4), len(table.data)),
                new_text.encode(),
            )
        assert table.ids() == encoder.encode_ordinary(table.data.decode())


def test_replace_reencodes_only_nearby_bytes(merges):
    table = PrefixTable(merges)
    table.append(random_text(random.Random(8), 5000).encode())
    assert table.replace(100, 103, b"changed") <= 3 * merges.longest
    assert table.ids() == build_tiktoken_encoding(
        merges.ranks, "(?s).+"
    ).encode_ordinary(table.data.decode())


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="no merge"):
        Merges({b"a": 0, b"b": 1, b"aab": 2})
