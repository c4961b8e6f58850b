"""Token counts of documents, by batches that return lengths only."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.pieces import piece_encoder
from streamlens.llm.texts import map_texts
from streamlens.tables import read_table


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of tokens of every text, as ``(doc_id, n_bytes, n_tokens)``.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can
    open. Texts are handled in slices of about equal bytes and cut where no
    token can span, so a long text costs no more memory than many short ones;
    no ids leave the worker.

    A null or empty text has 0 bytes and 0 tokens. Rows are counted one by one:
    repeated rows and null ids come out as they went in. Other columns of
    ``docs`` are ignored, whatever their names.
    """
    def kernel():
        encode = piece_encoder(tokenizer, "lengths")

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            texts = part.column("text")
            lengths, codes, first = encode(texts)
            upto = np.concatenate([[0], np.cumsum(lengths.to_numpy()[codes])]).astype(np.int64)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            return pa.RecordBatch.from_arrays(
                [part.column("id"), n_bytes, pa.array(np.diff(upto[first]))], ["id", "n_bytes", "n_tokens"])
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, "text", kernel, f"id {kind}, n_bytes long, n_tokens long",
                     {"id": id_col, "text": text_col}).withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Token counts of the table ``documents``, marking those over ``limit``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
