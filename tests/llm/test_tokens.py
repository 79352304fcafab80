import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from shiftgauge.llm import queries, tokens, words
from shiftgauge.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from shiftgauge.llm.token_files import (
    BLOCK_IDS,
    TokenFile,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_token_files,
)
from shiftgauge.llm.tokens import Encoder, WordTokenCache, token_pieces, tokenizer_file
from tests.llm.corpus import (
    make_documents_df,
    unpack_token_ids,
    edge_case_texts,
    reference_token_ids,
    generate_words,
)
from tests.support.comparison import collect_sorted_rows

WORD_BPE = queries.TOKENIZER
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_CHARS = " \n\x0b'sSJI.,^Σ\u030c\u0307"


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def encoders():
    return {
        name: Encoder(Path(tokenizer_file(name)).read_text())
        for name in (WORD_BPE, BYTE_BPE)
    }


@pytest.fixture(scope="module")
def sample_texts(spark, sample_dir):
    return collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(EDGE_CASE_CHARS)),
        min_size=1,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    for name, encoder in encoders.items():
        assert encoder._reads_by_word == (name == WORD_BPE)
        encoded = encoder.encode(pa.array(texts), end_id=2).each()
        assert [ids.tolist() for ids in encoded] == [
            reference_token_ids(text, 2, name) for text in texts
        ]


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 50)
    encoder = Encoder(Path(tokenizer_file(WORD_BPE)).read_text())
    for seed in range(20):
        text = " ".join(generate_words(Random(seed), 40))
        assert encoder.encode(
            pa.array([text]), 2
        ).values.tolist() == reference_token_ids(text, 2)
        assert 0 < len(encoder._remembered) <= 50


def test_word_cache_avoids_collisions_on_shared_prefixes():
    short_words = ["a", "a\x00", "a" * 19, "a" * 18 + "\x00", "é" * 9]
    long_words = ["a" * 19 + "\x00", "a" * 20, "a" * 21, "a" + "é" * 10]
    cache = WordTokenCache(capacity=50)
    cache.add(
        pa.array(long_words + short_words),
        pa.array(long_words + short_words, pa.large_binary()),
    )
    assert cache.get(pa.array(short_words)).to_pylist() == [
        word.encode() for word in short_words
    ]
    assert set(cache.get(pa.array([*long_words, "aa", "\U0010ffff"])).to_pylist()) == {
        None
    }


@given(st.integers(1, 32), st.data())
def test_bit_packing_is_contiguous_and_round_trips(width, data):
    ids = data.draw(st.lists(st.integers(0, 2**width - 1)))
    packed = pack_bits(np.array(ids, np.uint32), width)
    assert len(packed) == -(-len(ids) // 8) * width
    assert int.from_bytes(packed, "little") == sum(
        token_id << (width * i) for i, token_id in enumerate(ids)
    )
    assert unpack_bits(packed, width)[: len(ids)].tolist() == ids


def test_token_files_round_trip_in_order_ignoring_failed_task_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(words, "CHUNK_BYTES", 200)
    output_dir = tmp_path / "token files"
    rows = [
        *enumerate(edge_case_texts() * 3, start=-5),
        (None, "no id"),
        (40, "twice"),
        (40, "twice"),
    ]
    write_token_files(
        make_documents_df(spark, rows), str(output_dir), tokenizer_file(WORD_BPE), 2, 1
    )
    assert len(list(output_dir.glob("*.tok"))) > 3
    (output_dir / "00000000-000000-abandoned.tok").write_bytes(b"half a file")

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [reference_token_ids(text, 2) for _, text in rows]
    expected = list(
        zip(accumulate(map(len, ids), initial=0), (row[0] for row in rows), ids)
    )
    stored_rows = collect_sorted_rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "ids"
    )
    assert [
        (start, doc_id, unpack_token_ids(ids)) for start, doc_id, ids in stored_rows
    ] == expected


@pytest.mark.parametrize(("end_id", "width"), [(2, 16), (70_000, 17)])
def test_token_file_supports_range_reads(spark, tmp_path, end_id, width):
    text = " ".join(generate_words(Random(1), 70_000))
    docs_df = make_documents_df(spark, [(7, text)])
    write_token_files(docs_df, str(tmp_path), tokenizer_file(BYTE_BPE), end_id)
    (path,), ids = tmp_path.glob("*.tok"), reference_token_ids(text, end_id, BYTE_BPE)
    token_file = TokenFile(pa.OSFile(str(path)))
    assert (token_file.width, token_file.doc_ids.to_pylist()) == (width, [7])
    assert path.stat().st_size < len(ids) * width / 8 + 120
    for start, stop in (
        (0, 1),
        (BLOCK_IDS - 3, BLOCK_IDS + 5),
        (BLOCK_IDS, len(ids)),
        (9, 9),
    ):
        assert token_file.tokens(start, stop).tolist() == ids[start:stop]
    with pytest.raises(ValueError, match="cut off"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))


def test_empty_input_yields_no_tokens_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    empty_df = make_documents_df(spark, [])
    tokenizer_path = tokenizer_file(WORD_BPE)
    assert pack_documents(empty_df, tokenizer_path, 1, 16).collect() == []
    write_token_files(empty_df, str(tmp_path), tokenizer_path, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(empty_df, str(tmp_path), tokenizer_path, 2)


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def placement_cost(gaps, sequence_id, length):
        updated_gaps = [gap - length * (i == sequence_id) for i, gap in enumerate(gaps)]
        return sum(
            count**2 for gap, count in Counter(updated_gaps).items() if 0 < gap < 12
        )

    sequences = OpenSequences(12)
    gaps = [12] * len(lengths)
    for length in lengths:
        sequence_id, offset = sequences.place(length)
        assert offset == 12 - gaps[sequence_id] <= 12 - length
        candidates = [i for i, gap in enumerate(gaps) if length <= gap < 12] or [
            sequence_id
        ]
        assert sequence_id in candidates
        assert placement_cost(gaps, sequence_id, length) == min(
            placement_cost(gaps, i, length) for i in candidates
        )
        gaps[sequence_id] -= length


def test_sequences_contain_every_token_once_without_gaps(spark):
    rng = Random(2)
    texts = edge_case_texts() + [
        " ".join(generate_words(rng, rng.randint(1, 40))) for _ in range(300)
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "one"),
        (999, "a " * 63),
        (998, "a " * 64),
    ]
    pieces_df = token_pieces(
        make_documents_df(spark, rows), tokenizer_file(WORD_BPE), 1, 64
    )
    actual = Counter()
    for sequence in assemble_sequences(pack_pieces(pieces_df, 64, pools=3)).collect():
        ids, boundaries = unpack_token_ids(sequence.ids), [*sequence.offsets, None]
        assert boundaries[0] == 0 and len(ids) <= 64
        actual.update(
            (doc_id, *ids[start:stop])
            for doc_id, start, stop in zip(sequence.doc_ids, boundaries, boundaries[1:])
        )
    tokenized_docs = [(doc_id, reference_token_ids(text, 1)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, *ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


def test_token_files_contain_all_sample_documents(spark, sample_dir, sample_texts):
    expected, start = [], 0
    for doc_id, text in sample_texts:
        ids = reference_token_ids(text, 2)
        expected.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.bit_packed_tokens(spark, sample_dir)) == expected


def test_sample_packing_is_near_optimal(spark, sample_dir, sample_texts):
    packed_rows = queries.packed_sequences(spark, sample_dir).collect()
    expected = []
    for doc_id, text in sample_texts:
        ids = reference_token_ids(text, 1)
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), crc(piece_tokens))
            )
    assert sorted(row[:5] for row in packed_rows) == expected

    placements = sorted(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    sequence_lengths = []
    for _, sequence in groupby(placements, key=lambda placement: placement[0]):
        _, offsets, lengths = zip(*sequence)
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        sequence_lengths.append(sum(lengths))
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) < sum(sequence_lengths) / 4096 + 2
    )
