"""Tests that token files match the reference tokenizer when read as raw bytes and through the index."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from corate.llm import tokens
from corate.llm.perfect_hash import DIGEST, PerfectHash
from corate.llm.token_files import TokenFiles, write_token_files
from corate.llm.tokens import Encoder, read_tokenizer, worker_encoder
from tests.llm.samples import create_docs_df, sort_rows, make_edge_case_docs, prose
from tests.samples import create_df, collect_sorted

FRAGMENTS = [
    *" \n\t\r.,'!<1aZéΣİ漢🙂 ́ 　\u0085\x1c",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return read_tokenizer("byte_bpe_50k.json")


def reference_token_ids(
    reference: Tokenizer, text: str | None, end_id: int
) -> list[int]:
    return [*reference.encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segmented_encoding_matches_whole_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_PARTS", 50)
    encoder = Encoder(read_tokenizer(name))
    reference = Tokenizer.from_str(read_tokenizer(name))

    @trials(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            reference_token_ids(reference, t, 7) for t in texts
        ]

    assert_matches_reference()


def test_unsupported_pre_tokenizer_falls_back_to_whole_text_encoding(tokenizer):
    reference = Tokenizer.from_str(tokenizer)
    text = "one, two.\nthree"
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert Encoder(reference.to_str()).encode(pa.array([text]), 0)[
        0
    ].tolist() == reference_token_ids(reference, text, 0)


def test_worker_encoder_is_cached_until_idle_timeout(monkeypatch, tokenizer):
    with worker_encoder(tokenizer) as first:
        pass
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0)
    with worker_encoder(tokenizer) as second:
        assert second is first
    tokens._WORKER._expiry.join()
    with worker_encoder(tokenizer) as third:
        assert third is not first


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    digests = np.frombuffer(np.random.default_rng(n_keys).bytes(16 * n_keys), DIGEST)
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(n_keys))
    assert perfect_hash.blocks.nbytes <= n_keys + 100


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros(2, DIGEST))


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_round_trip(spark, tmp_path, settings, tokenizer, end_id, id_type):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = (
        make_edge_case_docs()
        + [(100 - n, prose(n, 20)) for n in range(30)]
        + [(50, "one of many copies")] * 40
    )
    written = write_token_files(
        create_docs_df(spark, docs), f"{tmp_path}/out", tokenizer, end_id
    )
    files = TokenFiles.open(f"{tmp_path}/out")
    reference = Tokenizer.from_str(tokenizer)

    rows = collect_sorted(
        written.read(written.keys(spark)), "doc_id", "copy", "start", "n_tokens", "ids"
    )
    stored = [(row[0], np.frombuffer(row[4], "<u4").tolist()) for row in rows]
    assert sort_rows(stored) == sort_rows(
        (i, reference_token_ids(reference, text, end_id)) for i, text in docs
    )
    assert [row[2] for row in rows] == np.cumsum(
        [0, *(row[3] for row in rows[:-1])]
    ).tolist()

    shards = [
        np.fromfile(path, id_type) for path in sorted(tmp_path.glob("out/tokens-*.bin"))
    ]
    assert len(shards) == 3 and np.concatenate(shards).tolist() == [
        i for _, ids in stored for i in ids
    ]
    assert all(
        files.get(*row[:2]).tolist() == ids for row, (_, ids) in zip(rows, stored)
    )

    assert all(files.get(missing_id) is None for missing_id in range(1000, 1200))
    lookup_keys = create_df(
        spark, [(2,), (2,), *((i,) for i in range(100, 400))], "doc_id bigint"
    )
    assert collect_sorted(files.read(lookup_keys), "doc_id") == [(2,), (2,), (100,)]


def test_rejects_existing_output_directory(spark, tmp_path, tokenizer):
    with pytest.raises(FileExistsError):
        write_token_files(create_docs_df(spark, []), str(tmp_path), tokenizer, 0)
