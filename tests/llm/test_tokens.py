import glob
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortwatch.llm import queries, simple8b, tokenizing
from cohortwatch.llm.token_counts import count_tokens, build_token_length_cache
from cohortwatch.llm.token_shards import Shard, read_token_shards, write_token_shards
from cohortwatch.llm.tokenizing import Encoder, Vocabulary, decode_keys
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t'.stdm1é日\u00a0\u2003\x00", "  ", "re", "ll", "<|endoftext|>", "x" * 22]
)
TEXTS = st.lists(
    st.none()
    | st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=14).map(
        "".join
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(*vocabulary)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS)
def test_pre_token_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encode_to_lists(encoder, texts) == [library_ids(text) for text in texts]


def test_full_cache_does_not_change_token_ids(monkeypatch, vocabulary, library_ids):
    monkeypatch.setattr(tokenizing, "CACHE_BITS", 4)
    monkeypatch.setattr(tokenizing, "CACHED_IDS", 50)
    small_cache_encoder = Encoder(*vocabulary)
    for text in [*EDGE_CASE_TEXTS, generate_text(1, 300), generate_text(1, 300)]:
        assert encode_to_lists(small_cache_encoder, [text]) == [library_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    piece_vocab = Vocabulary.read("piece_bpe_32k.model")
    word_vocab = Vocabulary.read("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    processor = sentencepiece.SentencePieceProcessor(model_proto=piece_vocab.content)
    assert encode_to_lists(Encoder(*piece_vocab), EDGE_CASE_TEXTS) == processor.encode(
        texts
    )
    expected = Tokenizer.from_buffer(word_vocab.content).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_to_lists(Encoder(*word_vocab), EDGE_CASE_TEXTS) == [
        encoding.ids for encoding in expected
    ]


def test_counts_tokens_in_edge_case_and_long_texts(spark, vocabulary, library_ids):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 120_000)]
    actual = collect_by_id(
        count_tokens(documents(spark, texts), vocabulary), "n_bytes", "n_tokens"
    )
    assert actual == {
        n: (len((text or "").encode()), len(library_ids(text)))
        for n, text in enumerate(texts)
    }


def test_broadcast_cache_stores_frequent_pre_tokens_and_takes_precedence(
    spark, vocabulary, library_ids
):
    docs_df = documents(
        spark,
        [f"rare{letter} zxqvzxqv zxqvzxqv" for letter in "abcdefghijkl"],
        partitions=12,
    )
    cache = build_token_length_cache(docs_df, vocabulary, bits=8)
    entries = cache[cache[:, -1] > 0]
    assert decode_keys(entries[:, :-1].T).to_pylist() == [b" zxqvzxqv"]
    assert entries[0, -1] == len(library_ids(" zxqvzxqv"))
    cache[cache[:, -1] > 0, -1] = 1000
    assert collect_by_id(count_tokens(docs_df, vocabulary, cache), "n_tokens")[0] == (
        2000 + len(library_ids("rarea")),
    )


def test_token_counts_query(spark, small_data, given_texts, library_ids):
    lengths = {doc_id: len(library_ids(text)) for doc_id, text in given_texts.items()}
    actual = collect_by_id(
        queries.token_counts(spark, small_data), "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (length, length > 512) for doc_id, length in lengths.items()
    }


@settings(max_examples=150, deadline=None, database=None)
@given(
    runs=st.lists(
        st.tuples(st.integers(0, 32), st.integers(1, 400)), min_size=1, max_size=8
    ),
    data=st.data(),
)
def test_simple8b_round_trips_arbitrary_slices(runs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [rng.integers(0, 1 << bit_width, count) for bit_width, count in runs]
    )
    packed = simple8b.pack(ids)
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert simple8b.unpack(packed, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.unpack(packed, start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_selectors_and_escapes_match_known_values():
    assert simple8b.pack(np.zeros(240, int)).words.tolist() == [0]
    packed = simple8b.pack(np.array([100, 101, 102, 50_000, 104, 105, 106, 107]))
    slots = [100, 101, 102, 127, 104, 105, 106, 107]
    assert packed.words.tolist() == [
        8 << 60 | sum(value << 7 * index for index, value in enumerate(slots))
    ]
    assert packed.escapes.tolist() == [50_000]
    assert packed.offsets.tolist() == [[0, 0], [1, 1]]


def test_shards_round_trip_in_doc_id_order(
    spark, tmp_path, as_if_large, vocabulary, library_ids
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 100_000) for seed in range(3))]
    rows = [*enumerate(texts, start=-3), (50, "twice"), (50, "twice"), (None, "no id")]
    path = str(tmp_path / "with space")
    write_token_shards(
        documents(spark, rows[::-1]), path, vocabulary, end_id=7, shard_ids=1000
    )
    actual = read_token_shards(spark, path).orderBy("start").collect()
    expected = [[*library_ids(text), 7] for _, text in rows]
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, ids) for (doc_id, _), ids in zip(rows, expected)
    ]
    assert [row.start for row in actual] == list(
        accumulate(map(len, expected), initial=0)
    )[:-1]


def test_ignores_orphaned_files_and_rejects_truncated_shards(
    spark, tmp_path, vocabulary
):
    write_token_shards(documents(spark, ["a b", "c"]), str(tmp_path), vocabulary)
    shard_path = glob.glob(f"{tmp_path}/*/shards/*.s8b")[0]
    with open(shard_path, "rb") as shard_file, open(
        shard_path.replace(".s8b", "0.s8b"), "wb"
    ) as orphan_file:
        content = shard_file.read()
        orphan_file.write(content[:-1])
    assert read_token_shards(spark, str(tmp_path)).count() == 2
    with pytest.raises(ValueError, match="not a whole shard"):
        Shard.from_bytes(content[:-1])


def test_token_shards_query(spark, small_data, given_texts, library_ids):
    ids = [np.array([*library_ids(text), 0], "<u4") for text in given_texts.values()]
    expected = zip(
        accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    actual = collect_by_id(
        queries.token_shards(spark, small_data), "start", "n_tokens", "ids_crc32"
    )
    assert actual == dict(zip(given_texts, expected))
