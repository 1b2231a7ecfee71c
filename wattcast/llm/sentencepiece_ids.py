"""Encode and decode texts with a SentencePiece model through the tokenizers library.

The model file is a protobuf. From it come the normaliser, the marker that
stands for a space, the pieces with their scores, and the bytes that spell out
characters the model lacks. Every distinct part of a text is checked: its ids
against those of the SentencePiece library, and its decoded form against the
part itself.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, decoders, models, normalizers

from wattcast.llm.segments import STRUNG, before_spaces, distinct_ids, segments, spread
from wattcast.llm.tables import in_small_batches
from wattcast.llm.words import slices

SPACE = "▁"
UNIGRAM, BPE = 1, 2
# Text encoded at once: the more, the fewer words are met for the first time.
ENCODED_BYTES = 4 << 20
NORMAL, UNKNOWN, USER, BYTE = 1, 2, 4, 6


def backend(model: bytes) -> tuple[Tokenizer, bool]:
    """A tokenizer for text in which a leading space stands for the model's dummy prefix.

    Also tells whether the prefix is to be added. Models that squeeze white
    space or have pieces across words can't be encoded in parts and are
    refused with ValueError.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec, kind = proto.normalizer_spec, proto.trainer_spec.model_type
    pieces = [(p.piece, p.score, p.type) for p in proto.pieces]
    spelled = {piece: k for k, (piece, _, kind_of) in enumerate(pieces) if kind_of in (NORMAL, USER)}
    if spec.remove_extra_whitespaces or not spec.escape_whitespaces or any(SPACE in p.lstrip(SPACE) for p in spelled):
        raise ValueError("only models that keep white space, and whose pieces lie within words, are supported")
    unknown = next(k for k, p in enumerate(pieces) if p[2] == UNKNOWN)
    fallback = any(p[2] == BYTE for p in pieces)
    if kind == UNIGRAM:
        core = models.Unigram([p[:2] for p in pieces], unknown, fallback)
    elif kind == BPE:
        # A piece arises from any two pieces that spell it; higher scores merge first.
        joins = [(-pieces[k][1], k, spelled[p[:i]], spelled[p[i:]]) for p, k in spelled.items() for i in range(1, len(p)) if p[:i] in spelled and p[i:] in spelled]
        merges = [(pieces[a][0], pieces[b][0]) for _, _, a, b in sorted(joins)]
        core = models.BPE({p[0]: k for k, p in enumerate(pieces)}, merges, unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError(f"model type {kind} is not supported")
    own = Tokenizer(core)
    mapped = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    own.normalizer = normalizers.Sequence([*mapped, normalizers.Replace(" ", SPACE)])
    own.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
    return own, spec.add_dummy_prefix


def equal_parts(ids: np.ndarray, counts: np.ndarray, wanted: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each part whether its ``counts`` ids equal the ``lengths`` wanted ones; parts follow each other in both arrays."""
    same = counts == lengths
    both = np.flatnonzero(same)
    owner = np.repeat(both, counts[both])
    same[owner[ids[np.repeat(same, counts)] != wanted[np.repeat(same, lengths)]]] = False
    return same


IDS_TYPE = "struct<ids:array<int>,same_ids:boolean,same_text:boolean>"


def sentencepiece_ids(model: bytes, threads: int = 1):
    """A column function: text to its ids, and whether both checks held.

    A missing or empty text has no ids and passes both checks. ``same_text``
    is false where the model's normaliser changes the text. ``threads`` should
    be the number of cores of a Spark task.
    """

    @F.arrow_udf(IDS_TYPE)
    def ids_of(column: pa.Array) -> pa.Array:
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        own, prefix = backend(model)
        reference = sentencepiece.SentencePieceProcessor(model_proto=model)
        mark = reference.piece_to_id(SPACE)
        spelled = map(reference.id_to_piece, range(reference.get_piece_size()))
        sizes = np.array([1 if reference.is_byte(k) else len(piece.replace(SPACE, " ").encode()) for k, piece in enumerate(spelled)])

        def parts_of(texts: pa.Array) -> pa.Array:
            parts, first = segments(texts, before_spaces)
            distinct = parts.dictionary_encode()
            words = distinct.dictionary.to_pylist()
            encode = lambda many: [np.array(x.ids, np.int32) for x in own.encode_batch_fast(many, add_special_tokens=False)]
            ids, bounds = distinct_ids(distinct.dictionary, encode, sizes)
            # The library puts a marker before any text: a word with its own space is given without it.
            expected = reference.encode([w[1:] if prefix and w.startswith(" ") else w for w in words], num_threads=threads)
            lengths = np.array([len(x) or 1 for x in expected], np.int64)
            wanted = np.fromiter(chain.from_iterable(x or [mark] for x in expected), np.int32, lengths.sum())
            same = equal_parts(ids, np.diff(bounds), wanted, lengths)
            strung = np.append(np.arange(0, len(words), STRUNG), len(words))
            decoded = own.decode_batch([ids[bounds[a] : bounds[b]].tolist() for a, b in zip(strung[:-1], strung[1:], strict=True)], skip_special_tokens=False)
            back = np.repeat([x == "".join(words[a:b]) for x, a, b in zip(decoded, strung[:-1], strung[1:], strict=True)], np.diff(strung)).astype(bool)
            for k in np.flatnonzero(~back):
                back[k] = own.decode(ids[bounds[k] : bounds[k + 1]].tolist(), skip_special_tokens=False) == words[k]
            index = distinct.indices.to_numpy()
            counts = np.diff(bounds)[index]
            ends = np.append(0, np.cumsum(counts))
            lists = pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(ids[spread(bounds[index], counts)], pa.int32()))
            held = lambda ok: pa.array(np.diff(np.append(0, np.cumsum(~ok[index]))[first]) == 0)
            return pa.StructArray.from_arrays([lists, held(same), held(back)], ["ids", "same_ids", "same_text"])

        texts = column.cast(pa.large_string()).fill_null("")
        if prefix:
            spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
            texts = pc.if_else(pc.equal(texts, ""), texts, spaced)
        found = [parts_of(texts.slice(*run)) for run in slices(texts, ENCODED_BYTES)]
        return pa.concat_arrays(found) if found else pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("same_ids", pa.bool_()), ("same_text", pa.bool_())]))

    return ids_of


def decoded_texts(model: bytes):
    """A column function: ids back to the text; null for null."""

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        own, prefix = backend(model)
        lists = [[] if ids is None else ids for ids in column.to_pylist()]
        texts = [x[1:] if prefix else x for x in own.decode_batch(lists, skip_special_tokens=False)]
        return pa.array(texts, mask=column.is_null().to_numpy(zero_copy_only=False))

    return text_of


def with_ids(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and the two checks of each document."""
    threads = int(documents.sparkSession.conf.get("spark.task.cpus", "1"))
    found = in_small_batches(documents).select("doc_id", sentencepiece_ids(model, threads)("text").alias("_found"))
    return found.select("doc_id", F.size("_found.ids").cast("long").alias("n_tokens"), "_found.ids", "_found.same_ids", "_found.same_text")


def read_model(model_file: str | None = None) -> bytes:
    """The model file's bytes; by default the 32,000-piece model in ``TOKENIZER_DIR``."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, each checked against the original library and decoded back."""
    return with_ids(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_model(model_file))
