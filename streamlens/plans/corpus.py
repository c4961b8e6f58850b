"""Word statistics and line transforms over lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import NON_WORD_RUN, WHITESPACE, java_split
from streamlens.operators.ranking import top_n
from streamlens.session import scratch_path
from streamlens.tables import read_table

#: Suffix appended to the upper-cased line by the case-conversion job.
TAG_SUFFIX = "--##bigdata##"
#: Words kept by the batch word count must occur more often than this.
MIN_COUNT = 5


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def whitespace_tokens(line) -> F.Column:
    """Tokens at single ASCII whitespace characters, Java ``split`` rules."""
    return java_split(line, WHITESPACE)


def word_tokens(line) -> F.Column:
    """Tokens between runs of non-word characters, Java ``split`` rules."""
    return java_split(line, NON_WORD_RUN)


def count_words(lines: DataFrame, tokens) -> DataFrame:
    """``word, count`` over the tokens of every line (map-side combined)."""
    return (lines.select(F.explode(tokens).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace-token frequencies above :data:`MIN_COUNT`."""
    counts = count_words(read_lines(spark, folder), whitespace_tokens(F.col("line")))
    return counts.filter(F.col("count") > MIN_COUNT)


def word_count_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of lower-cased tokens split at runs of non-word characters."""
    return count_words(read_lines(spark, folder), word_tokens(F.lower(F.col("line"))))


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lower-cased words (ties by word), ranked."""
    counts = word_count_lower(spark, folder).filter(F.col("word") != "")
    top = top_n(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return top.select("rank", "word", "count")


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per whitespace token with its 0-based position."""
    return read_lines(spark, folder).select(
        "line_id", F.posexplode(whitespace_tokens(F.col("line"))).alias("pos", "token"))


def corpus_line_case(spark: SparkSession, folder: str) -> DataFrame:
    """Upper and lower case, code-point length and a tagged upper-case line."""
    return (read_lines(spark, folder)
            .select("line_id", F.upper("line").alias("upper"), F.lower("line").alias("lower"),
                    F.char_length("line").alias("length"))
            .withColumn("tagged", F.concat(F.col("upper"), F.lit(TAG_SUFFIX))))


def corpus_second_word(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, second token and smallest/largest token of every line."""
    t = read_lines(spark, folder).select("line_id", word_tokens(F.col("line")).alias("t"))
    return t.select("line_id", F.size("t").alias("n_tokens"),
                    F.try_element_at("t", F.lit(2)).alias("second"),
                    F.array_min("t").alias("first_sorted"),
                    F.array_max("t").alias("last_sorted"))


def corpus_window_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each file per one-minute arrival window, joined in arrival
    order with single spaces (an incremental window reduce)."""
    w = F.window("ingest_ts", "1 minute")
    grouped = (read_lines(spark, folder).groupBy("file_name", w.alias("w"))
               .agg(F.sort_array(F.collect_list(F.struct("ingest_ts", "line_id", "line"))).alias("_l")))
    return grouped.select("file_name", F.col("w.start").alias("window_start"),
                          F.size("_l").cast("long").alias("lines"),
                          F.array_join(F.transform("_l", lambda e: e["line"]), " ").alias("text"))


def sample_first_lines(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` lines by line id (a global top-k, not a full sort)."""
    return read_lines(spark, folder).select("line_id", "line").orderBy("line_id").limit(n)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write one string column as UTF-8 text files, one line per row."""
    lines.write.mode("errorifexists").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files as one ``line`` per text line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus lines without line breaks as text files under the
    session's checkpoint folder and read them back as lines."""
    path = scratch_path(spark, "text_roundtrip")
    lines = read_lines(spark, folder).filter(~F.col("line").rlike("[\\n\\r]")).select("line")
    write_text_lines(lines, path)
    return read_text_lines(spark, path)


def word_count_to_csv(counts: DataFrame, path: str) -> None:
    """Write ``word,count`` rows as comma-separated text."""
    counts.write.mode("errorifexists").option("quote", '"').option("escape", '"').csv(path)


def map_partitions(lines: DataFrame, setup, per_batch, schema: str) -> DataFrame:
    """Run ``per_batch(state, pandas_batch)`` over every partition, with
    ``state = setup()`` created once per partition (Arrow batches in, pandas
    frames out)."""
    def run(batches):
        state = setup()
        for pdf in batches:
            yield per_batch(state, pdf)
    return lines.mapInPandas(run, schema)


def _compile_tokenizer():
    import re
    return re.compile(r"[\t\n\x0b\x0c\r ]+")


def _count_tokens(pattern, pdf):
    import pandas as pd
    counts = pdf["line"].map(lambda s: len([t for t in pattern.split(s) if t]))
    return pd.DataFrame({"line_id": pdf["line_id"], "file_name": pdf["file_name"],
                         "words": counts.astype("int64")})


def corpus_map_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Words per line computed partition by partition; the tokenizer is
    compiled once per partition, not per row."""
    lines = read_lines(spark, folder).select("line_id", "file_name", "line")
    return map_partitions(lines, _compile_tokenizer, _count_tokens,
                          "line_id long, file_name string, words long")


def literal_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small table from caller-supplied literal rows."""
    return spark.createDataFrame(rows, schema)


def lines_per_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Line and character counts for the files named in ``files``."""
    stats = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"),
                                           F.sum(F.char_length("line")).alias("chars"))
    return files.join(stats, "file_name", "left").select(
        "file_name", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("chars", F.lit(0)).alias("chars"))
