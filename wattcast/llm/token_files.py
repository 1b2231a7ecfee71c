"""Token ids in binary files from which single documents can be read.

A file holds the documents of one range of ids. Each document is an array of
little-endian unsigned integers, compressed on its own with a Zstandard
dictionary that all files of a corpus share, so that short documents compress
well and one can be read without its neighbours.

Layout: ``IDS1``, the SHA-256 of the dictionary, the documents one after the
other, then the index (document ids, end positions of the documents, id
counts; 8 bytes each), and last the number of documents and the bytes per id
(8 bytes each). The dictionary lies beside the files.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattcast.llm.files import create, open_file
from wattcast.llm.segments import NONE_KNOWN, Known, KnownParts, before_words_and_signs, encoded
from wattcast.llm.tables import in_small_batches, lowest_hashes, one_task_each, written
from wattcast.llm.words import joined, pieces
from wattcast.session import new_run_dir

MAGIC = b"IDS1"
HEADER = len(MAGIC) + 32
END_ID = 2
DICTIONARY_BYTES = 64 << 10
# Text encoded at once; bounds the arrays of a Python worker.
ENCODED_BYTES = 4 << 20
# The dictionary is fitted on this many documents (those with the lowest
# hashes), of at most this many characters each. The ids of their words are
# known to every task from the start.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 2000, 20_000


class Encoder:
    """Token ids of texts, as arrays of the narrowest unsigned type that fits.

    ``first`` may hold what an encoder of the same definition has learnt.
    """

    def __init__(self, definition: str, end_id: int, first: Known = NONE_KNOWN):
        self.own, self.end_id = Tokenizer.from_str(definition), end_id
        n_ids = self.own.get_vocab_size()
        added = self.own.get_added_tokens_decoder()
        # In the vocabulary each character stands for one byte.
        spelled = [len(added[k].content.encode()) if k in added else len(self.own.id_to_token(k) or "") for k in range(n_ids)]
        self.known = KnownParts(self.encode, np.array(spelled), first)
        self.cuts = before_words_and_signs("".join(x.content for x in added.values()).encode())
        self.kind = "<u2" if max(n_ids, end_id + 1) <= 1 << 16 else "<u4"

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self.own.encode_batch_fast(texts, add_special_tokens=False)]

    def arrays(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text (null: empty), followed by the end id."""
        for ids in encoded(column, self.known, self.cuts):
            yield np.append(ids, self.end_id).astype(self.kind)


def learnt(documents: DataFrame, definition: str, end_id: int) -> tuple[bytes, Known]:
    """From a sample: a Zstandard dictionary for id arrays (empty if there are too few to train on), and the ids of words."""
    short = documents.where(F.length("text") <= SAMPLE_CHARS)
    rows = lowest_hashes(short, SAMPLE_DOCUMENTS, "doc_id").select("text").toArrow()
    encoder = Encoder(definition, end_id)
    samples = [x.tobytes() for x in encoder.arrays(rows["text"].combine_chunks())]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        dictionary = b""
    return dictionary, encoder.known.earliest()


def write_ids(documents: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Tokenise all documents into files below ``folder``; returns the table of files.

    ``documents`` has ``doc_id`` and ``text``. Files follow each other in
    ascending order of ``doc_id``, and so do the documents within them; rows
    without an id come first and are stored as id -2**63. A missing or empty
    text has only the end id. Repeated rows are stored as often as they occur.
    The table has ``path``, ``first_id``, ``n_documents`` and ``n_ids``; a file
    it doesn't name comes from a task that was run again, and is not read.
    """
    documents = in_small_batches(documents).select("doc_id", "text")
    dictionary, words = learnt(documents, definition, end_id)
    uri, out = create(folder, ".dictionary")
    with out:
        out.write(dictionary)
    digest = hashlib.sha256(dictionary).digest()
    # The tokenizer would otherwise use, and keep memory for, all cores of the machine in each task.
    threads = documents.sparkSession.conf.get("spark.task.cpus", "1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["RAYON_NUM_THREADS"] = threads
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        encoder = Encoder(definition, end_id, words)
        path, file, doc_ids, ends, counts, end, size = "", None, [], [], [], HEADER, 2
        for batch in pieces(joined(batches, ENCODED_BYTES), size=ENCODED_BYTES):
            if file is None:
                path, file = create(folder, ".ids")
                file.write(MAGIC + digest)
            doc_ids.append(pc.fill_null(batch["doc_id"], -(2**63)).to_numpy(zero_copy_only=False))
            for ids in encoder.arrays(batch["text"]):
                frame = packer.compress(ids.tobytes())
                file.write(frame)
                end, size = end + len(frame), ids.itemsize
                ends.append(end)
                counts.append(len(ids))
        if file is not None:
            keys = np.concatenate(doc_ids).astype("<i8")
            with file:
                for part in (keys, np.array(ends, "<i8"), np.array(counts, "<i8"), np.array([len(keys), size], "<i8")):
                    file.write(part.tobytes())
            row = {"path": [path], "dictionary": [uri], "first_id": [int(keys[0])], "n_documents": [len(keys)], "n_ids": [sum(counts)]}
            yield pa.RecordBatch.from_pydict(row)

    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "path string, dictionary string, first_id long, n_documents long, n_ids long"
    return written(ordered.mapInArrow(write, schema), "id-files")


class IdFile:
    """One file of token ids; reads the index at once and each document when asked."""

    def __init__(self, path: str, dictionary: str):
        with open_file(dictionary) as f:
            shared = f.read()
        self.file = open_file(path)
        if self.file.read(HEADER) != MAGIC + hashlib.sha256(shared).digest():
            raise ValueError(f"{path} was written with another dictionary than {dictionary}")
        size = self.file.size()
        n, self.width = np.frombuffer(self.file.read_at(16, size - 16), "<i8").tolist()
        self.doc_ids, ends, self.counts = np.frombuffer(self.file.read_at(24 * n, size - 16 - 24 * n), "<i8").reshape(3, n)
        self.bounds = np.append(HEADER, ends)
        self.unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)

    def document(self, at: int) -> np.ndarray:
        """The ids of the document at this place in the file."""
        start, end = self.bounds[at : at + 2].tolist()
        return np.frombuffer(self.unpacker.decompress(self.file.read_at(end - start, start)), f"<u{self.width}")

    def find(self, doc_id: int) -> np.ndarray:
        """The ids of the document with this id; KeyError if the file has none."""
        at = int(np.searchsorted(self.doc_ids, doc_id))
        if at == len(self.doc_ids) or self.doc_ids[at] != doc_id:
            raise KeyError(doc_id)
        return self.document(at)


def read_ids(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the corpus. The
    checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    before = F.sum("n_ids").over(Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("before", F.coalesce(before, F.lit(0)))  # one row for each file, not for each document

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            own = IdFile(row["path"], row["dictionary"])
            checks = [zlib.crc32(own.document(k).astype("<u4").tobytes()) for k in range(len(own.counts))]
            starts = row["before"] + np.cumsum(own.counts) - own.counts
            keys = pa.array(own.doc_ids, mask=own.doc_ids == -(2**63))
            yield pa.RecordBatch.from_arrays([keys, pa.array(starts), pa.array(own.counts), pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return one_task_each(placed).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the corpus as token-id files and return what the files hold for each document."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return read_ids(write_ids(documents, definition, new_run_dir(spark, "token-ids")))
