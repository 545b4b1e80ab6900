from __future__ import annotations

import os
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from curbside.llm.encoding import Encoder
from curbside.llm.token_store import (
    compute_stored_token_checksums,
    load_word_encoder,
    write_tokens,
)
from curbside.session import clone_session
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    rows,
    stored,
    add_conflicting_columns,
)

PIECES = [
    "a",
    "Z",
    "Σ",
    "\u0301",
    "'s",
    "'",
    "!",
    ".",
    "7",
    " ",
    "\u2003",
    "\n",
    "<|endoftext|>",
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return load_word_encoder()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(PIECES)).map("".join) | st.text(), max_size=4
    )
)
@example(texts=EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    decoded = [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded]
    assert decoded == [*map(ids_of, texts)]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark, tmp_path):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="independently"):
        Encoder(tokenizer_path, 0, by_words=True)
    store = write_tokens(
        make_documents(spark, EDGE_CASE_TEXTS),
        Encoder(tokenizer_path, 70_000),
        str(tmp_path),
    )
    for doc_id, ids in collect_sorted_rows(store.read(), "doc_id", "ids"):
        assert Tokenizer.from_file(tokenizer_path).decode(ids[:-1]) == (
            EDGE_CASE_TEXTS[doc_id] or ""
        )
        assert ids[-1] == 70_000


def test_edge_case_documents_round_trip_in_order(spark, tmp_path, encoder, ids_of):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        *(generate_text(rng, 40) for _ in range(300)),
    ]
    sorted_rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    no_coalesce_spark = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    docs = add_conflicting_columns(
        rows(no_coalesce_spark, rng.sample(sorted_rows, len(sorted_rows))),
        "part",
        "start",
    )
    store_dir = tmp_path / "token store 100%"
    store = write_tokens(docs, encoder, str(store_dir))

    offset, expected = 0, []
    for doc_id, text in sorted_rows:
        expected.append((doc_id, offset, len(ids := ids_of(text)), ids))
        offset += len(ids)
    assert (
        collect_sorted_rows(store.read()) == expected
        and len([*store_dir.glob("frames/*.bin")]) > 1
    )
    index_subset = store.index().filter("doc_id IN (20, 21, 200)")
    assert collect_sorted_rows(store.read(index_subset)) == [
        row for row in expected if row[0] in (20, 21, 200)
    ]


def test_dictionary_compressed_frame_is_smaller_and_decodes_independently(
    spark, tmp_path, encoder, ids_of
):
    rng = Random(2)
    texts = [generate_text(rng, 30) for _ in range(1_000)]
    store = write_tokens(
        make_documents(spark, texts), encoder, str(tmp_path), dictionary_bytes=16_000
    )
    entry = store.index().filter("doc_id = 700").first()
    compressed = (tmp_path / "frames" / entry.file).read_bytes()[entry.offset :][
        : entry.length
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    )
    token_bytes = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
    assert np.frombuffer(token_bytes, "<u2").tolist() == ids_of(texts[700])
    assert len(compressed) < len(zstandard.compress(token_bytes))


def test_read_rejects_mismatched_dictionary(spark, tmp_path, encoder):
    store = write_tokens(make_documents(spark, ["a"]), encoder, str(tmp_path))
    (tmp_path / "dictionary.zstd").write_bytes(
        b"deliberately wrong, made up for the test"
    )
    (tmp_path / ".dictionary.zstd.crc").unlink()
    with pytest.raises(ValueError, match="dictionary"):
        store.read()


def test_ignores_files_from_failed_task_attempts(
    spark, tmp_path, monkeypatch, encoder, ids_of
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned failure")

    monkeypatch.setattr("curbside.llm.token_store.slices", fail_first_attempt)
    store = write_tokens(make_documents(spark, ["a b"]), encoder, str(tmp_path))
    assert len([*tmp_path.glob("frames/*.bin")]) == 2
    assert collect_sorted_rows(store.read()) == [(0, 0, 3, ids_of("a b"))]


def test_empty_input_produces_empty_store(spark, tmp_path, encoder):
    assert (
        write_tokens(make_documents(spark, []), encoder, str(tmp_path))
        .checksums()
        .isEmpty()
    )


def test_sample_corpus_checksums_match_reference(spark, small_dir, ids_of):
    offset, expected = 0, []
    for doc_id, text in sorted(stored(small_dir).items()):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert (
        collect_sorted_rows(compute_stored_token_checksums(spark, small_dir))
        == expected
    )
