import os
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, edge_case_texts, generate_text
from tests.support.compare import collect_multiset, collect_records, collect_tuples
from tillbook.llm import queries
from tillbook.llm.storage import open_file
from tillbook.llm.token_shards import (
    ShardLayout,
    TokenShard,
    planes_to_ids,
    read_token_shards,
    ids_to_planes,
    write_token_shards,
)
from tillbook.llm.tokenizing import ID_TYPE, Encoder

EDGE_CASE_FRAGMENTS = [
    *"astÉé×'.,1 \n\t\x1c\x85\xa0\u0301\u180e\u2003字न😀",
    "  ",
    "'re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(max_examples=1_000, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text()
    )
)
def test_chunked_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == [
        *map(plain_ids, texts)
    ]


def test_cache_eviction_does_not_change_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr("tillbook.llm.tokenizing._MAX_REMEMBERED_PIECES", 50)
    for text in (generate_text(seed % 7, 60) for seed in range(30)):
        [ids] = encoder.encode([text.encode()])
        assert np.frombuffer(ids, ID_TYPE).tolist() == plain_ids(text)


def test_tokenizer_with_normaliser_encodes_full_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "It's  A test."
    [ids] = Encoder(Path(path).read_text(encoding="utf-8")).encode([text.encode()])
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, ID_TYPE).tolist() == expected


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_planes_round_trip(ids, plane_bits):
    planes = ids_to_planes(np.array(ids, ID_TYPE).tobytes(), plane_bits)
    assert len(planes) == 32 // plane_bits
    assert planes_to_ids(list(planes), plane_bits, len(ids)).tolist() == ids


@pytest.mark.parametrize(
    "layout", [ShardLayout(), ShardLayout(101, plane_bits=1, shard_ids=300)]
)
def test_edge_case_rows_round_trip_in_order(
    spark, output_dir, tokenizer_file, plain_ids, layout
):
    rows = edge_case_texts() + [(n * 37 % 60, generate_text(n, n)) for n in range(60)]
    write_token_shards(
        documents(spark, rows), output_dir, tokenizer_file, 70_000, layout
    )
    actual = sorted(
        collect_records(read_token_shards(spark, output_dir)),
        key=lambda row: row["start"],
    )
    assert collect_multiset(
        (row["doc_id"], *np.frombuffer(row["ids"], ID_TYPE)) for row in actual
    ) == collect_multiset((doc_id, *plain_ids(text), 70_000) for doc_id, text in rows)
    doc_ids = [row["doc_id"] for row in actual]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row["start"] for row in actual] == [
        0,
        *np.cumsum([r["n_tokens"] for r in actual[:-1]]),
    ]

    all_token_ids = np.frombuffer(b"".join(row["ids"] for row in actual), ID_TYPE)
    for manifest_entry in collect_records(spark.read.parquet(f"{output_dir}/manifest")):
        with open_file(f"{output_dir}/{manifest_entry['file']}") as file:
            shard, start = TokenShard(file), manifest_entry["start"]
            low, high = len(shard) // 3, len(shard) // 2
            assert np.array_equal(
                shard.ids(low, high), all_token_ids[start + low : start + high]
            )


def test_ignores_orphan_shards_and_detects_truncation(
    spark, output_dir, tokenizer_file
):
    docs = documents(spark, [(1, generate_text(1, 20_000))])
    write_token_shards(docs, output_dir, tokenizer_file, 2)
    [shard_path] = Path(output_dir, "shards").iterdir()
    # Simulate the partial file left by a task whose executor was lost mid-write.
    orphan_path = shard_path.with_name("stray.planes")
    orphan_path.write_bytes(shard_path.read_bytes()[:-9])
    [(n_tokens,)] = collect_tuples(read_token_shards(spark, output_dir), "n_tokens")
    assert shard_path.stat().st_size < 2 * n_tokens
    with open_file(str(orphan_path)) as file, pytest.raises(
        ValueError, match="cut off"
    ):
        TokenShard(file)
    with pytest.raises(FileExistsError):
        write_token_shards(docs, output_dir, tokenizer_file, 2)


def test_empty_input(spark):
    assert queries.export_tokens(documents(spark, [])).count() == 0


def test_query_matches_reference_tokenizer(spark, small_dir, plain_ids):
    expected, start = [], 0
    docs = queries.read_table(spark, small_dir, "documents")
    for doc_id, text in sorted(collect_tuples(docs, "doc_id", "text")):
        ids = np.array([*plain_ids(text), 2], ID_TYPE)
        expected.append((doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert collect_multiset(queries.token_output(spark, small_dir)) == collect_multiset(
        expected
    )
