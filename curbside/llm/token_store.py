"""Compressed binary storage for token ids, with random access to individual documents.

A store is a directory containing:

``dictionary.zstd``  a zstandard dictionary, trained on id arrays so short documents compress well
``frames/*.bin``     one zstandard frame per document, concatenated in ascending ``doc_id`` order
``index/``           Parquet: doc_id, start (global token offset), n_tokens, file, offset and length
``manifest.json``    the dictionary's SHA-256 and the dtype of the ids; written last

Each task attempt writes a uniquely named file, and only files listed in the index are read, so
failed and retried tasks are safe. Tasks access the files through Arrow's file systems.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from zstandard import (
    ZstdCompressionDict,
    ZstdCompressor,
    ZstdDecompressor,
    ZstdError,
    train_dictionary,
)

from curbside.files import HadoopFileSystem
from curbside.llm.corpus import bounded_sample, read_texts
from curbside.llm.encoding import Encoder
from curbside.llm.tasks import Batches, Columns, map_tasks, runs, slices
from curbside.session import interim, create_scratch_dir

_IDS_PER_READ = 1 << 20
# Longer texts gain little from a dictionary, so they are excluded from its training set.
_SHORT_TEXT_BYTES = 4096


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store in ``folder``."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return one index row per document. Filter and pass it to ``read`` to load a subset."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for ``entries`` (default: all)."""
        return self._decoded(
            entries, "ids array<int>", lambda ids: ids.astype(np.int32)
        )

    def checksums(self) -> DataFrame:
        """Like ``read``, but return the CRC-32 of the ids as little-endian 32-bit integers."""
        return self._decoded(
            None, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4"))
        )

    def _decoded(
        self,
        entries: DataFrame | None,
        column_ddl: str,
        convert: Callable[[np.ndarray], object],
    ) -> DataFrame:
        fs = HadoopFileSystem(self.spark, self.folder)
        manifest = json.loads(fs.read_text(f"{self.folder}/manifest.json"))
        dictionary = fs.read_bytes(f"{self.folder}/dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {self.folder} is not the one its frames need"
            )
        frames_uri = fs.absolute(f"{self.folder}/frames")

        def decode(batches: Batches) -> Iterator[Columns]:
            decompress = ZstdDecompressor(ZstdCompressionDict(dictionary)).decompress
            for batch in batches:
                for start, end in runs(batch["n_tokens"].to_numpy(), _IDS_PER_READ):
                    chunk = batch.slice(start, end - start)
                    frames = _read_frames(frames_uri, chunk)
                    arrays = [
                        np.frombuffer(decompress(frame), manifest["id_type"])
                        for frame in frames
                    ]
                    token_columns = [*map(len, arrays)], [*map(convert, arrays)]
                    yield [chunk["doc_id"], chunk["start"], *token_columns]

        entries = self.index() if entries is None else entries
        # The index is far smaller than the frames, so repartition it to get enough parallelism.
        n_partitions = max(manifest["files"], 1)
        ordered = entries.repartition(n_partitions, "file").sortWithinPartitions(
            "file", "offset"
        )
        return map_tasks(
            ordered, decode, f"doc_id long, start long, n_tokens long, {column_ddl}"
        )


def write_tokens(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    sample_size: int = 2000,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
) -> TokenStore:
    """Tokenize the ``text`` column of ``docs`` and write a new store in ``folder``.

    The dictionary is trained on the short texts in a sample of at most ``sample_size`` documents,
    and is empty if there are too few. Null texts are stored as empty texts. Every row is stored,
    including those with duplicate ids (ordered by text hash) or null ids (sorted first). Other
    columns are ignored. One frame file is written per shuffle partition.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(docs.sparkSession, folder)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = _train_zstd_dictionary(docs, encoder, sample_size, dictionary_bytes)
    fs.write_bytes(f"{folder}/dictionary.zstd", dictionary)
    fs.make_folder(f"{folder}/frames")
    frames_uri = fs.absolute(f"{folder}/frames")
    encoder_bc = spark.sparkContext.broadcast(encoder)

    with interim(spark) as materialize:
        entries = materialize(
            _write_frames(docs, encoder_bc, dictionary, level, frames_uri)
        )
        file_totals = entries.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
        preceding_tokens = F.sum("ids").over(Window.orderBy("file")) - F.col("ids")
        offsets = materialize(
            file_totals.select("file", preceding_tokens.alias("shift"))
        )
        index = entries.join(offsets, "file").withColumn(
            "start", F.col("start") + F.col("shift")
        )
        index.select(*entries.columns).write.parquet(f"{folder}/index")
        manifest = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "id_type": encoder.id_type,
            "files": offsets.count(),
        }
    encoder_bc.destroy()
    fs.write_text(f"{folder}/manifest.json", json.dumps(manifest))
    return TokenStore(spark, folder)


def _write_frames(
    docs: DataFrame,
    encoder: Broadcast[Encoder],
    dictionary: bytes,
    level: int,
    frames_uri: str,
) -> DataFrame:
    """Write frame files and return index entries with a file-relative ``start``.

    File names sort in ``doc_id`` order.
    """

    def write_partition(batches: Batches) -> Iterator[Columns]:
        chunks = slices(batches)
        if (first := next(chunks, None)) is None:
            return
        compressor = ZstdCompressor(
            level, ZstdCompressionDict(dictionary), write_checksum=True
        )
        fs, path = _resolve_file_system(frames_uri)
        filename = f"{first['part'][0].as_py():08d}-{uuid.uuid4().hex}.bin"
        tokens_written = 0
        with fs.open_output_stream(f"{path}/{filename}") as file:
            for chunk in itertools.chain([first], chunks):
                arrays = encoder.value.encode(chunk["text"])
                frames = [compressor.compress(ids) for ids in arrays]
                counts = (
                    np.array([*map(len, arrays)])
                    // np.dtype(encoder.value.id_type).itemsize
                )
                lengths = np.array([*map(len, frames)])
                starts = tokens_written + np.cumsum(counts) - counts
                offsets = file.tell() + np.cumsum(lengths) - lengths
                file.write(b"".join(frames))
                tokens_written += counts.sum()
                yield [
                    chunk["doc_id"],
                    starts,
                    counts,
                    [filename] * len(frames),
                    offsets,
                    lengths,
                ]

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = (
        "doc_id long, start long, n_tokens long, file string, offset long, length long"
    )
    return map_tasks(
        sorted_docs.withColumn("part", F.spark_partition_id()), write_partition, schema
    )


def _train_zstd_dictionary(
    docs: DataFrame, encoder: Encoder, n_docs: int, dict_size: int
) -> bytes:
    short_docs = bounded_sample(docs, n_docs).filter(
        F.octet_length("text") <= _SHORT_TEXT_BYTES
    )
    arrays = encoder.encode(short_docs.toArrow()["text"].combine_chunks())
    try:
        return train_dictionary(dict_size, arrays).as_bytes() if arrays else b""
    except ZstdError:
        return b""


def _read_frames(frames_uri: str, entries: pa.RecordBatch) -> Iterator[memoryview]:
    """Yield the frames for index ``entries``, coalescing contiguous frames into a single read."""
    fs, path = _resolve_file_system(frames_uri)
    filenames = entries["file"].to_numpy(zero_copy_only=False)
    starts = entries["offset"].to_numpy()
    ends = starts + entries["length"].to_numpy()
    split_points = (
        np.flatnonzero((filenames[1:] != filenames[:-1]) | (starts[1:] != ends[:-1]))
        + 1
    )
    for rows in np.split(np.arange(len(filenames)), split_points):
        base_offset = starts[rows[0]]
        with fs.open_input_file(f"{path}/{filenames[rows[0]]}") as file:
            buffer = memoryview(file.read_at(ends[rows[-1]] - base_offset, base_offset))
        yield from (
            buffer[starts[row] - base_offset : ends[row] - base_offset] for row in rows
        )


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, escaping it as Arrow expects."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), "/:@")
    )


def load_word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the word-level BPE tokenizer (end id 2) from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoder(os.path.join(folder, "word_bpe_49k.json"), end_id=2, by_words=True)


def compute_stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a scratch store, then read them back and return their checksums."""
    folder = create_scratch_dir(spark, "tokens")
    return write_tokens(
        read_texts(spark, data_dir), load_word_encoder(), folder
    ).checksums()
