"""Test tokenisation, vector bin packing and binary shards with round trips and brute force."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from rolesieve.llm import queries, tokens
from rolesieve.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins_by_dot_product,
    pack_examples,
)
from rolesieve.llm.token_files import (
    best_fit_decreasing,
    read_token_shards,
    write_token_shards,
)
from rolesieve.llm.tokens import Encoder, tokenizer_path
from rolesieve.llm.words import LETTERS, Spelling
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import get_query_plan, rows, table

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="Set TOKENIZER_DIR"
)

EOS_TOKEN_ID = queries.PRETRAINING_END_ID
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, "same 🚀"),
    (3, "same 🚀"),
    (None, " a\r\n"),
    (4, generate_text(4, 3_000)),
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(queries.PRETRAINING_VOCABULARY)


@pytest.mark.parametrize("plain_specials", [False, True])
@pytest.mark.parametrize(
    "name", [queries.PACKING_VOCABULARY, queries.PRETRAINING_VOCABULARY]
)
def test_per_word_encoding_matches_full_text_encoding(
    name, plain_specials, monkeypatch
):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 50_000)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = plain_specials
    fragments = [*"   \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000\u0301aZ1'.Σİé語🚀\0"]
    fragments += ["'s", "b,", "c!?", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    encoder = Encoder(tokenizer_path(name), 1, plain_specials)
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoded] == expected


def assert_exact_on_all_letters(path: str) -> Encoder:
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(path)
    separators = [
        "",
        " ",
        "  ",
        ", ",
        ".\n",
        "\n",
        "\n\n",
        " \n",
        "×!",
        "÷.",
        "\u0301.",
        "'s",
        "theFoo",
    ]
    words = [
        letter + "".join(rng.choices(LETTERS, k=rng.randrange(4)))
        for letter in LETTERS * 4
    ]
    texts = [
        rng.choice(separators).join(["", word, rng.choice(words), word])
        for word in words
    ]
    encoder = Encoder(path, 1, plain_specials=False)
    actual = [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    return encoder


@pytest.mark.parametrize(
    "name", [queries.PACKING_VOCABULARY, queries.PRETRAINING_VOCABULARY]
)
def test_plain_word_fast_path_matches_tokenizer(name):
    assert assert_exact_on_all_letters(tokenizer_path(name))._by_word
    spelling = Spelling.of(Tokenizer.from_file(tokenizer_path(name)))
    plain = [" Café", "straße", " Мир"]
    non_plain = ["", " ", "a b", "a\n", "it's", "a1", "e\u0301"]
    assert spelling.is_plain(pa.array(plain)).all()
    assert not spelling.is_plain(pa.array(non_plain)).any()


@pytest.mark.parametrize(
    "habit", ["added word", "prefix space", "case splits", "decomposes"]
)
def test_encoder_matches_custom_tokenizer_configs(habit, path, tmp_path):
    tokenizer = Tokenizer.from_file(path)
    if habit == "added word":
        tokenizer.add_tokens(["he"])
    elif habit == "prefix space":
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    elif habit == "case splits":
        case_split = pre_tokenizers.Split(Regex(r" ?\p{Lu}"), "merged_with_next")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [case_split, tokenizer.pre_tokenizer]
        )
    else:
        tokenizer.normalizer = normalizers.NFD()
    tokenizer.save(modified_path := str(tmp_path / "changed.json"))
    assert_exact_on_all_letters(modified_path)


def test_duplicate_rows_do_not_skew_pools(spark, path):
    docs = spark.range(100_000).selectExpr("7 AS doc_id", "'the same' AS text")
    segments = tokens.tokenize_into_pools(
        docs, Encoder(path, EOS_TOKEN_ID), 2048, 2048, pool_size=4_000
    )
    pool_sizes = [n for _, n in rows(segments.groupBy("pool").count())]
    assert sum(pool_sizes) == 100_000 and max(pool_sizes) < 5_000


def test_bin_packing_selects_feasible_item_with_max_dot_product():
    rng = np.random.default_rng(1)
    capacity = np.array([100, 4, 40])
    demands = np.stack(
        [rng.integers(1, 70, 200), np.ones(200, int), rng.integers(0, 30, 200)]
    )
    weights, pending = demands.sum(axis=1) / capacity**3, set(range(200))
    for items in pack_bins_by_dot_product(demands, capacity):
        residual = capacity
        for item in [*items, None]:
            feasible = [i for i in pending if (demands[:, i] <= residual).all()]
            scores = {i: (weights * demands[:, i] * residual).sum() for i in feasible}
            assert scores.get(item) == pytest.approx(max(scores.values(), default=None))
            if item is not None:
                residual, pending = residual - demands[:, item], pending - {item}
    assert not pending


def test_instruction_packing_respects_limits_and_preserves_tokens(spark, path):
    rng = random.Random(2)
    limits = SequenceLimits(96, 5, 40)
    tokenizer = Tokenizer.from_file(path)
    records = [
        (
            i,
            generate_text(i, rng.choice([0, 1, 8, 40])),
            generate_text(-i, rng.choice([0, 1, 3, 20])),
        )
        for i in range(150)
    ]
    examples = table(spark, "doc_id bigint, question string, text string", records)
    segments = pack_examples(
        examples, Encoder(path, EOS_TOKEN_ID), limits, "question", pool_size=200
    ).cache()
    loss_tokens, masked_tokens = Counter(), Counter()
    sequences = assemble_sequences(segments, limits.tokens, pad_id=-1).collect()
    for row in sequences:
        assert len(row.input_ids) == len(row.loss_mask) == limits.tokens
        assert sum(row.segment_lengths) == sum(token != -1 for token in row.input_ids)
        for token, has_loss in zip(row.input_ids, row.loss_mask, strict=True):
            (loss_tokens if has_loss else masked_tokens)[token] += 1
    assert max(len(row.doc_ids) for row in sequences) == limits.segments
    assert max(sum(row.loss_mask) for row in sequences) == limits.loss_tokens
    del masked_tokens[-1]
    assert masked_tokens == Counter(
        token for _, q, _ in records for token in tokenizer.encode(q).ids
    )
    assert loss_tokens == Counter(
        token for *_, a in records for token in [*tokenizer.encode(a).ids, EOS_TOKEN_ID]
    )
    repacked = pack_examples(
        examples.repartition(5), Encoder(path, EOS_TOKEN_ID), limits, "question", 200
    )
    assert rows(repacked) == rows(segments.unpersist())


def test_packs_edge_case_documents(spark, path):
    tokenizer = Tokenizer.from_file(path)
    segments = pack_examples(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), Encoder(path, EOS_TOKEN_ID)
    )
    expected = Counter()
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        expected[doc_id] += len(tokenizer.encode(text or "").ids) + 1
    assert dict(rows(segments.groupBy("doc_id").sum("length"))) == expected
    assert "ENSURE_REQUIREMENTS" not in get_query_plan(segments)
    assert pack_examples(
        make_documents_df(spark, []), Encoder(path, EOS_TOKEN_ID)
    ).isEmpty()


def test_packing_query_covers_each_token_once_with_little_padding(spark, data_dirs):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_VOCABULARY))
    texts = rows(queries.read_documents(spark, data_dirs["tiny"]), "doc_id", "text")
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts
    }
    segments = queries.pack_documents(spark, data_dirs["tiny"]).collect()
    doc_offsets, seq_lengths = Counter(), Counter()
    for segment in sorted(segments):
        ids = np.array(
            token_ids[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert (segment.start, segment.ids_crc32) == (
            doc_offsets[segment.doc_id],
            zlib.crc32(ids),
        )
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        doc_offsets[segment.doc_id] += segment.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == seq_lengths[segment.sequence_id]
        seq_lengths[segment.sequence_id] += segment.length
    assert max(
        seq_lengths.values()
    ) == 2048 and seq_lengths.total() > 0.98 * 2048 * len(seq_lengths)


@pytest.mark.parametrize("capacity", [1, 64, 100])
def test_segment_tree_residual_capacity_matches_linear_search(capacity):
    rng, residuals = random.Random(capacity), []
    sizes = [rng.randint(1, capacity) for _ in range(500)]
    for size in sorted(sizes, reverse=True):
        residuals.append(capacity)
        residuals[
            residuals.index(min(free for free in residuals if free >= size))
        ] -= size
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(item for items in bins for item in items) == list(range(500))
    actual_residuals = [capacity - sum(sizes[item] for item in items) for items in bins]
    assert sorted(actual_residuals) == sorted(
        free for free in residuals if free < capacity
    )


def decode_documents(sequences, tokenizer: Tokenizer) -> dict:
    segments_by_doc = defaultdict(dict)
    for row in sequences:
        for doc_id, start, lo, hi in zip(
            row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]
        ):
            assert row.position_ids[lo:hi] == list(range(hi - lo))
            segments_by_doc[doc_id][start] = row.input_ids[lo:hi]
        assert set(row.input_ids[row.cu_seqlens[-1] :]) <= {EOS_TOKEN_ID}
    token_ids = {
        doc_id: [token for offset in sorted(segments) for token in segments[offset]]
        for doc_id, segments in segments_by_doc.items()
    }
    assert all(ids.index(EOS_TOKEN_ID) == len(ids) - 1 for ids in token_ids.values())
    return {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()}


def test_token_shards_round_trip(spark, path, tmp_path):
    records = [
        *EDGE_CASE_DOCUMENTS,
        (5, "a <|endoftext|> b"),
        *((i, generate_text(i, i)) for i in range(6, 60)),
    ]
    output_dir = str(tmp_path / "shards [1]")
    encoder = Encoder(path, EOS_TOKEN_ID)
    manifest = write_token_shards(
        make_documents_df(spark, records), encoder, output_dir, 128, 100
    ).collect()
    sequences = read_token_shards(spark, output_dir).collect()
    assert decode_documents(sequences, Tokenizer.from_file(path)) == {
        k: text or "" for k, text in records
    }
    assert len(manifest) > 1 and sum(row.doc_ids.count(3) for row in sequences) == 2
    for shard in manifest:
        matrix = np.load(f"{output_dir}/{shard.shard}.ids.npy", mmap_mode="r")
        assert (matrix.shape, matrix.dtype) == ((shard.n_sequences, 128), np.uint16)
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents_df(spark, []), encoder, output_dir)
    assert write_token_shards(
        make_documents_df(spark, []), encoder, f"{tmp_path}/none"
    ).isEmpty()
    assert read_token_shards(spark, f"{tmp_path}/none").isEmpty()


def test_export_query_round_trips_all_documents(spark, data_dirs, path):
    sequences = queries.export_token_matrices(spark, data_dirs["tiny"]).collect()
    texts = dict(
        rows(queries.read_documents(spark, data_dirs["tiny"]), "doc_id", "text")
    )
    assert decode_documents(sequences, Tokenizer.from_file(path)) == texts
