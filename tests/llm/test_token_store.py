"""Tests for token files: encoding, the Elias-Fano index and write/read round trips."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from erario.llm import queries, token_store
from erario.llm.kernels import token_encoder
from erario.llm.kernels.elias_fano import EliasFano
from erario.llm.token_store import TokenStore
from tests.compare import assert_same_rows, collect_rows
from tests.faults import fail_first_attempt
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" " * 4,
    *"\n\t\x1c\x85\xa0 　 \x00\x7fabéßà東🙂'1.,",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return token_encoder.get_encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def test_query_matches_brute_force(spark, corpus_dir, tokenizer):
    expected = brute_force.compute_token_digests(
        stored(corpus_dir, "documents", "doc_id", "text"), tokenizer
    )
    assert_same_rows(queries.token_files(spark, corpus_dir), expected)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_piece_encoding_matches_full_text_tokenization(
    encoder, tokenizer, texts
):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode([text.encode() for text in texts])
    assert isinstance(encoder, token_encoder.PieceEncoder)
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_encoder_handles_full_cache_and_invalid_utf8(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(token_encoder, "_MEMORY_BYTES", 100)
    for seed in range(3):
        # The invalid UTF-8 is synthetic test data.
        text = generate_text(50, seed).encode() + b" a\xffb \xe2\x82 \xf0\x9f\x99c end"
        assert (
            encoder.encode([text])[0].tolist()
            == tokenizer.encode(text.decode(errors="replace")).ids
        )


@pytest.mark.parametrize(
    ("count", "bound"),
    [(0, 1), (1, 1), (1, 2**64), (256, 10), (700, 2**64), (5_000, 5_000_000)],
)
def test_elias_fano_selects_arbitrary_ranges(count, bound):
    rng = np.random.default_rng(1)
    numbers = np.sort(rng.integers(bound, size=count, dtype=np.uint64))
    serialized = bytes(EliasFano.of(numbers))
    sequence, trailing_bytes = EliasFano.read(memoryview(serialized + b"rest"))
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(count + 1, size=(50, 2))).tolist(),
    ]:
        assert sequence.select(start, stop).tolist() == numbers[start:stop].tolist()
    assert trailing_bytes == b"rest"
    assert (
        8 * len(serialized)
        <= count * (2.2 + np.log2(max(bound / max(count, 1), 1))) + 128
    )


@pytest.mark.usefixtures("everything_is_large")
def test_edge_case_rows_round_trip_with_task_retries(
    spark, tmp_path, tokenizer, tokenizer_file, monkeypatch
):
    monkeypatch.setattr(
        token_store, "_write_shard", fail_first_attempt(token_store._write_shard)
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(400_000, 1)]),
        *((n, generate_text(9, n)) for n in range(10, 9_000)),
    ]
    rows += [
        (-(2**63), "first"),
        (2**63 - 1, "last"),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
    ]
    store = TokenStore.write(
        with_conflicting_columns(documents(spark, rows)),
        str(tmp_path),
        tokenizer_file,
        end_id=2,
    )

    doc_ids, starts, n_tokens, buffers = zip(
        *collect_rows(store.read().orderBy("start"))
    )
    ids = [np.frombuffer(buffer, "<u4").tolist() for buffer in buffers]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    assert list(
        zip(doc_ids, (tokenizer.decode(token_ids[:-1]) for token_ids in ids))
    ) == [(n, text or "") for n, text in sorted_rows]
    assert {token_ids[-1] for token_ids in ids} == {2} and list(starts) == [
        0,
        *np.cumsum(n_tokens)[:-1],
    ]
    assert_same_rows(
        store.read(doc_id=9).select("start"),
        [(starts[doc_ids.index(9) + n],) for n in (0, 1)],
    )
    assert store.read(doc_id=9_001).isEmpty()

    shard_names = [row.name for row in store.manifest.orderBy("start").collect()]
    assert len(shard_names) > 1
    assert np.array_equal(
        np.hstack(
            [np.fromfile(tmp_path / f"{name}.bin", "<u2") for name in shard_names]
        ),
        np.hstack(ids),
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(
            documents(spark, rows[:1]), str(tmp_path), tokenizer_file, end_id=2
        )


def test_supports_other_tokenizers_and_token_ids_over_16_bits(
    spark, tmp_path, tokenizer_file
):
    other_tokenizer_file = str(Path(tokenizer_file).with_name("word_bpe_49k.json"))
    docs = {1: "Two  Words", 2: None}
    store = TokenStore.write(
        documents(spark, docs), str(tmp_path), other_tokenizer_file, end_id=70_000
    )
    digests = store.read().selectExpr("doc_id", "start", "n_tokens", "crc32(ids)")
    assert_same_rows(
        digests,
        brute_force.compute_token_digests(
            docs, Tokenizer.from_file(other_tokenizer_file), 70_000
        ),
    )
