"""Subword encoding that keeps the source bytes of every piece, and decoding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from .common import read_documents

SPACE = "▁"  # stands for a space in pieces


@cache
def piece_model(path: str) -> tuple[SentencePieceProcessor, np.ndarray, bool]:
    """(processor, normalised byte length of each id, whether normalisation maps characters)."""
    processor = SentencePieceProcessor(model_file=path)
    spec = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        spec.ParseFromString(file.read())
    lengths = [1 if processor.is_byte(i) else 0 if processor.is_control(i) else len(processor.id_to_piece(i).encode())
               for i in range(processor.get_piece_size())]
    mapped = bool(spec.normalizer_spec.precompiled_charsmap) or spec.normalizer_spec.remove_extra_whitespaces
    return processor, np.array(lengths), mapped


def alignment(text: str, processor: SentencePieceProcessor, mapped: bool) -> np.ndarray:
    """Source byte offset of every byte of the normalised text, and of its end.

    With a compiled character map, the longest mapped prefix is replaced step by step, and
    each output character points at the source character where its prefix began.  Without
    one, only spaces change, and a space mark is put in front.
    """
    source = np.frombuffer(text.encode(), np.uint8)
    if mapped:
        normal, chars = processor.normalize(text, with_offsets=True)
        starts = np.append(np.flatnonzero((source & 0xC0) != 0x80), len(source))
        widths = [len(c.encode()) for c in normal]
        return np.append(np.repeat(starts[chars[:len(widths)]], widths), len(source))
    body = np.repeat(np.arange(len(source)), np.where(source == 32, len(SPACE.encode()), 1))
    return np.concatenate([np.zeros(len(SPACE.encode()), int), body, [len(source)]])


def encode_text(text: str, ids: list[int], model: tuple) -> np.ndarray:
    """Source byte offsets where the pieces of a text begin, followed by the end."""
    processor, lengths, mapped = model
    at = np.concatenate([[0], np.cumsum(lengths[ids])])
    align = alignment(text, processor, mapped) if text else np.zeros(1, int)
    return align[np.minimum(at, len(align) - 1)]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, bounds): piece ids with an end id, and their source bytes.

    Piece i covers the UTF-8 bytes bounds[i] to bounds[i + 1] of the text.  The space mark
    put before a text and the end id cover no bytes.  A NULL text is empty and gives the end
    id alone; repeated rows and NULL ids are passed through.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for whole in parts:
            for first in range(0, whole.num_rows, 128):
                part = whole.slice(first, 128)
                texts = [t or "" for t in part.column("text").to_pylist()]
                coded = model[0].encode(texts, add_eos=True, num_threads=1)
                bounds = [encode_text(t, ids, model).astype(np.int32) for t, ids in zip(texts, coded)]
                yield pa.record_batch([part.column("doc_id"), pa.array(coded, pa.list_(pa.int32())),
                                       pa.array(bounds, pa.list_(pa.int32()))], ["doc_id", "ids", "bounds"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, bounds array<int>")


def decode(ids: Column | str, model_file: str) -> Column:
    """The text of an array of piece ids."""

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        processor = piece_model(model_file)[0]
        return pd.Series([processor.decode(x.tolist()) for x in ids], dtype=object)

    return text(ids)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_piece_round_trip(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of the piece ids and of the decoded text of every document."""
    model_file = model_file or default_model()
    coded = encode(read_documents(spark, tables_dir), model_file)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(decode("ids", model_file), 256).alias("decoded_sha256"),
                        F.element_at("bounds", -1).cast("bigint").alias("n_bytes"))
