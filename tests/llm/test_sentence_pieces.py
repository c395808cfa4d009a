import os
from itertools import chain, cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fieldmarts.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    PieceModel,
    decode_documents,
    encode_documents,
)
from fieldmarts.llm.viterbi import stream_pieces, unigram_step
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_rows,
    generate_random_text,
    read_stored_rows,
    with_conflicting_columns,
    collect_without_conflicts,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


def segment(characters, scores):
    prefixes = {piece[:end] for piece in scores for end in range(1, len(piece))}
    return stream_pieces(characters, scores, prefixes, unigram_step(scores))


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if end == 1 or text[:end] in pieces:
            yield from (
                [text[:end], *rest]
                for rest in enumerate_segmentations(text[end:], pieces)
            )


@settings(deadline=None)
@given(
    st.text("abc", max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
)
def test_viterbi_finds_optimal_segmentation(text, scores):
    def score_segmentation(pieces):
        return sum(unigram_step(scores)("", piece) for piece in pieces)

    actual = list(segment(text, scores))
    candidates = list(enumerate_segmentations(text, scores))
    assert actual in candidates and score_segmentation(actual) == max(
        map(score_segmentation, candidates)
    )


def test_emits_pieces_incrementally_from_unbounded_stream():
    scores = {"a": -3, "b": -3, "c": -3, "ab": -2, "bc": -1, "ca": -9}
    characters = enumerate(cycle("abc"))
    pieces = segment((character for _, character in characters), scores)
    assert list(islice(pieces, 200)) == ["a", "bc"] * 100
    assert next(characters)[0] < 310


def test_defers_output_while_later_input_can_change_segmentation():
    scores = {"a": -5, "aa": -1, "ab": -1, "b": -9, "xa": -1, "x": -1}
    assert list(segment("x" + "a" * 2001, scores))[0] == "xa"
    assert list(segment("x" + "a" * 2001 + "b", scores))[0] == "x"


@settings(deadline=None)
@given(
    st.lists(
        st.text("  aeinthT.=\n\r09é梦\U0001f6e2")
        | st.text(st.characters(codec="utf-8")),
        max_size=4,
    )
)
def test_encoding_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert codec.decode(ids).to_pylist() == texts
    assert all(
        text_ids == library.encode(text)
        for text_ids, text in zip(ids.to_pylist(), texts)
        if "▁" not in text
    )


def test_whitespace_markers_control_strings_and_long_words_round_trip(codec, library):
    texts = ["▁a ▁", "<s>x</s><unk><0x41>", " " * 1000, "ab" * 3000]
    ids = codec.encode(pa.array(texts))
    assert codec.decode(ids).to_pylist() == library.decode(ids.to_pylist()) == texts
    assert ids.to_pylist()[1:] == library.encode(texts[1:])
    assert not {0, 1, 2}.intersection(chain(*ids.to_pylist()))


def test_decode_handles_null_special_and_invalid_ids(codec, model, library):
    ids = [
        None,
        [],
        [1, *library.encode("hi"), None, -4, 10**6, 2],
        [model.byte_ids[0xFF]],
    ]
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [
        None,
        "",
        "hi",
        "�",
    ]


def test_documents_round_trip_through_spark(spark, tiny, model, library):
    rows = [*read_stored_rows(tiny), *make_edge_case_rows()]
    encoded_df = encode_documents(
        with_conflicting_columns(make_dataframe(spark, rows), "ids"), model
    )
    decoded_rows = collect_without_conflicts(
        decode_documents(encoded_df.drop("text"), model)
    )
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in decoded_rows],
        [(row["doc_id"], row["text"] or "") for row in rows],
    )
    for row in decoded_rows:
        assert (
            row["ids"] == library.encode(row["text"])
            and row["n_tokens"] == len(row["ids"])
            and row["round_trip"]
        )


def test_encoding_is_unaffected_by_cache_hits_and_evictions(monkeypatch):
    model = PieceModel.load()
    texts = [
        (
            f"{generate_random_text(n % 5, 6)} {'x' * 40} {generate_random_text(n % 3, 4)}"
            if n % 7
            else ""
        )
        for n in range(30)
    ]
    expected = PieceCodec(model).encode(pa.array(texts)).to_pylist()
    monkeypatch.setattr("fieldmarts.llm.sentence_pieces.CACHED_SEGMENTS", 70)
    codec = PieceCodec(model)
    assert [codec.encode(pa.array([text]))[0].as_py() for text in texts] == expected
