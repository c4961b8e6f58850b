"""Merchant matching over a card-transaction export and keyword rules.

Rules are a small dimension (merchant name, comma list of keywords, comma
list of rejection terms). Transactions are tagged with a merchant when a
keyword occurs in the raw description as a whole space-delimited phrase;
descriptions are also masked (digits, punctuation and card masks removed)
for grouping and tokenizing.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import comma_items, mask_description, trim_spaces
from streamlens.operators.joins import phrase_matches, substring_matches
from streamlens.session import scratch_path
from streamlens.tables import read_table

#: Name of the SQL function that masks descriptions.
MASK_FUNCTION = "mask_description"
#: Table function for SQL: positioned tokens of a masked description.
TOKENS_FUNCTION = "masked_tokens"

#: Body of the SQL mask function; the same steps as
#: :func:`streamlens.functions.text.mask_description`.
MASK_FUNCTION_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION mask_description(s STRING) RETURNS STRING
RETURN regexp_replace(
  regexp_replace(
    regexp_replace(
      regexp_replace(s, r'[0-9.,/#!$%^&*;:=_`~()\-]', ' '),
      r'x{4,}', ''),
    r'^[\x00-\x20]+|[\x00-\x20]+$', ''),
  r' {2,}', ' ')
"""

RULE_COLUMNS = ("merchant_name", "keywords", "rejection_list")


def register_mask_function(spark: SparkSession) -> None:
    """Register ``mask_description(s)`` for SQL; it is an inlined SQL
    expression, not a Python UDF."""
    spark.sql(MASK_FUNCTION_SQL)


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_transactions")


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "merchant_rules")


def keywords_of(rules: DataFrame) -> DataFrame:
    """Distinct (merchant, keyword): names and items trimmed, empty items
    dropped, case kept; two rule rows of one merchant are united."""
    return (rules.select(trim_spaces(F.col("merchant_name")).alias("merchant"),
                         F.explode(comma_items(F.col("keywords"))).alias("keyword"))
            .distinct())


def rejections_of(rules: DataFrame) -> DataFrame:
    """Distinct (merchant, rejection) from the rejection lists."""
    return (rules.filter(F.col("rejection_list").isNotNull())
            .select(trim_spaces(F.col("merchant_name")).alias("merchant"),
                    F.explode(comma_items(F.col("rejection_list"))).alias("rejection"))
            .distinct())


def distinct_transactions(tx: DataFrame) -> DataFrame:
    """One row per transaction id (re-exported rows are identical copies)."""
    return tx.dropDuplicates(["unique_transaction_id"])


# ---------------------------------------------------------------- the jobs

def masked_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct descriptions with their masked form, through the SQL function."""
    register_mask_function(spark)
    d = (read_transactions(spark, folder).filter(F.col("description_unmasked").isNotNull())
         .select("description_unmasked").distinct())
    return d.select("description_unmasked",
                    F.call_function(MASK_FUNCTION, F.col("description_unmasked")).alias("masked"))


#: Columns of the pipe-delimited transaction export, all strings.
EXPORT_SCHEMA = ("unique_transaction_id string, description_unmasked string, merchant_name_v2 string, "
                 "city string, state string, merchant_name_agg string, merchant_name_v1 string, "
                 "merchant_name_v4 string, last_run string")


def merchant_description_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (v4 name, v2 name, raw description) with the masked text."""
    return description_counts(read_transactions(spark, folder))


def description_counts_from_export(spark: SparkSession, export_path: str, out_path: str) -> DataFrame:
    """The same counts from the pipe-delimited export (header line, declared
    string columns), written as pipe-delimited text; returns the counts."""
    counts = description_counts(read_pipe_csv(spark, export_path, EXPORT_SCHEMA))
    write_pipe_csv(counts, out_path, single_file=False)
    return counts


def description_counts(tx: DataFrame) -> DataFrame:
    counts = (tx.groupBy("merchant_name_v4", "merchant_name_v2", "description_unmasked")
              .agg(F.count(F.lit(1)).alias("count")))
    return counts.select("merchant_name_v4", "merchant_name_v2", "description_unmasked",
                         mask_description(F.col("description_unmasked")).alias("masked"), "count")


def merchant_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (merchant, keyword)."""
    return keywords_of(read_rules(spark, folder))


def merchant_keyword_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyword paired with each rejection term of its merchant (NULL when
    the merchant has none). Terms are expanded, never applied."""
    rules = read_rules(spark, folder)
    return (keywords_of(rules).join(rejections_of(rules), "merchant", "left")
            .select("merchant", "keyword", "rejection").distinct())


def merchant_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Every (transaction, merchant, keyword) whose keyword is a whole
    space-delimited phrase of the raw description; unmatched transactions
    get one row with NULL merchant and keyword."""
    tx = distinct_transactions(read_transactions(spark, folder)).select(
        "unique_transaction_id", "description_unmasked", "merchant_name_v4", "merchant_name_v2")
    kw = keywords_of(read_rules(spark, folder))
    texts = tx.filter(F.col("description_unmasked").isNotNull()).select(
        "unique_transaction_id", "description_unmasked")
    hits = (phrase_matches(texts, kw, text_id="unique_transaction_id",
                           text="description_unmasked", phrase="keyword")
            .select("unique_transaction_id", "merchant", "keyword").distinct())
    return (tx.join(hits, "unique_transaction_id", "left")
            .select("unique_transaction_id", "description_unmasked", "merchant_name_v4",
                    "merchant_name_v2", "merchant", "keyword"))


def merchant_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """One merchant for each transaction: of those with a keyword in the
    description and no rejection term there, the one with the longest keyword."""
    tx = distinct_transactions(read_transactions(spark, folder)).select("unique_transaction_id", "description_unmasked")
    rules, texts = read_rules(spark, folder), tx.filter(F.col("description_unmasked").isNotNull())
    found = {"text_id": "unique_transaction_id", "text": "description_unmasked"}
    matched = (phrase_matches(texts, keywords_of(rules), phrase="keyword", **found)
               .groupBy("unique_transaction_id", "merchant").agg(F.max(F.char_length("keyword")).alias("size")))
    refused = (phrase_matches(texts, rejections_of(rules), phrase="rejection", **found)
               .select("unique_transaction_id", "merchant", F.lit(True).alias("refused")).distinct())
    judged = matched.join(refused, ["unique_transaction_id", "merchant"], "left")
    size = F.when(F.col("refused").isNull(), F.col("size"))
    per_size = judged.groupBy("unique_transaction_id", size.alias("size")).agg(
        F.count("*").alias("n"), F.min("merchant").alias("merchant"))
    best = per_size.groupBy("unique_transaction_id").agg(  # null, for refused merchants, is the smallest size
        F.max(F.struct("size", "n", "merchant")).alias("best"))
    status = (F.when(F.col("best").isNull(), "unmatched").when(F.col("best.size").isNull(), "rejected")
              .when(F.col("best.n") > 1, "ambiguous").otherwise("assigned"))
    return (tx.join(best, "unique_transaction_id", "left").withColumn("status", status)
            .select("unique_transaction_id", F.when(F.col("status") == "assigned", F.col("best.merchant")).alias("merchant"),
                    "status"))


#: Columns of the export with the name that each matcher proposes.
MATCHERS = ("merchant_name_v1", "merchant_name_v2", "merchant_name_v4", "merchant_name_agg")


def matcher_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """How often each matcher names the merchant that the keywords assign. Edge
    spaces and the case of A-Z don't matter."""
    def plain(name):
        return F.translate(trim_spaces(name), string.ascii_uppercase, string.ascii_lowercase)

    assigned = merchant_assignment(spark, folder).where("status = 'assigned'").select("unique_transaction_id", "merchant")
    names = distinct_transactions(read_transactions(spark, folder)).select("unique_transaction_id", *MATCHERS)
    counts = []
    for name in MATCHERS:
        agrees = plain(F.col(name)) == plain(F.col("merchant"))  # null without a name
        counts.append(F.struct(F.lit(name).alias("matcher"), F.count_if(agrees).alias("agreed"),
                               F.count_if(~agrees).alias("disagreed"), F.count_if(agrees.isNull()).alias("missing")))
    return assigned.join(names, "unique_transaction_id").agg(F.array(*counts).alias("rows")).select(F.inline("rows"))


def merchant_keyword_suggestions(spark: SparkSession, folder: str, at_least: int = 5) -> DataFrame:
    """Words for the rule file: those in ``at_least`` transactions that no keyword
    reaches, if every transaction with the word names the same merchant (v2)."""
    name = trim_spaces(F.col("merchant_name_v2"))
    word = F.explode(F.array_distinct(F.split("description_unmasked", " ")))
    unmatched = F.col("status") == "unmatched"
    words = (distinct_transactions(read_transactions(spark, folder))
             .join(merchant_assignment(spark, folder).select("unique_transaction_id", "status"), "unique_transaction_id")
             .select(word.alias("keyword"), F.when(name != "", name).alias("name"), unmatched.alias("unmatched"))
             .where("keyword <> '' and keyword not like '%,%' and keyword not like '%|%'"))
    found = words.groupBy("keyword").agg(
        F.min("name").alias("merchant"), F.max("name").alias("other"), F.count_if("unmatched").alias("transactions"),
        F.count_if(F.col("unmatched") & F.col("name").isNotNull()).alias("named"))
    return (found.where((F.col("named") >= at_least) & (F.col("merchant") == F.col("other")))
            .select("keyword", "merchant", "transactions"))


def merchant_substring_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every (transaction, merchant, keyword) whose keyword occurs anywhere in
    the description, case-sensitive, with no word-boundary test."""
    tx = (distinct_transactions(read_transactions(spark, folder))
          .filter(F.col("description_unmasked").isNotNull())
          .select("unique_transaction_id", "description_unmasked"))
    kw = keywords_of(read_rules(spark, folder))
    return (substring_matches(tx, kw, text_id="unique_transaction_id",
                              text="description_unmasked", needle="keyword")
            .select("unique_transaction_id", "merchant", "keyword").distinct())


def register_tokens_function(spark: SparkSession) -> None:
    """Register a table function for SQL: the tokens of a description once it is
    masked, with their positions from 0."""
    register_mask_function(spark)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {TOKENS_FUNCTION}(description STRING)
        RETURNS TABLE(pos INT, token STRING)
        RETURN SELECT t.pos, t.token FROM (SELECT {MASK_FUNCTION}(description) AS masked) m
               LATERAL VIEW posexplode(split(m.masked, ' ')) t AS pos, token
               WHERE m.masked <> ''
    """)


def description_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Positioned tokens of each masked description, through the table function
    :data:`TOKENS_FUNCTION`."""
    register_tokens_function(spark)
    view = "streamlens_transactions_for_tokens"
    (distinct_transactions(read_transactions(spark, folder))
     .filter(F.col("description_unmasked").isNotNull())
     .select("unique_transaction_id", "description_unmasked")
     .createOrReplaceTempView(view))
    return spark.sql(f"""
        SELECT t.unique_transaction_id, tok.pos, tok.token
        FROM {view} t, LATERAL {TOKENS_FUNCTION}(t.description_unmasked) tok
    """)


def sql_transactions_view(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a known state, selected through SQL over a named view."""
    read_transactions(spark, folder).createOrReplaceTempView("card_transactions")
    return spark.sql("""
        SELECT unique_transaction_id, description_unmasked, city, state
        FROM card_transactions WHERE state IS NOT NULL
    """)


def _rules_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return read_rules(spark, folder).select(
        trim_spaces(F.col("merchant_name")).alias("_rule_name"), "keywords")


def txn_rule_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions joined to rules on the v4 merchant name (rules broadcast)."""
    tx = read_transactions(spark, folder).select("unique_transaction_id", "merchant_name_v4")
    rules = _rules_by_name(spark, folder)
    return (tx.join(rules, tx.merchant_name_v4 == rules._rule_name, "inner")
            .select("unique_transaction_id", "merchant_name_v4", "keywords"))


def txn_rule_left(spark: SparkSession, folder: str) -> DataFrame:
    """As the inner join, keeping transactions without a rule (NULL keywords)."""
    tx = read_transactions(spark, folder).select("unique_transaction_id", "merchant_name_v4")
    rules = _rules_by_name(spark, folder)
    return (tx.join(rules, tx.merchant_name_v4 == rules._rule_name, "left")
            .select("unique_transaction_id", "merchant_name_v4", "keywords"))


def rule_txn_right(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions right-joined to rules, keeping rules no transaction uses.

    An inner join can broadcast the rules, which a right join can't, so a hot
    merchant's transactions stay where they are. Unused rules are added to it.
    """
    tx = read_transactions(spark, folder).select("unique_transaction_id", "merchant_name_v4")
    rules = _rules_by_name(spark, folder)
    used = tx.select("merchant_name_v4").distinct()
    unused = rules.join(used, F.col("_rule_name") == F.col("merchant_name_v4"), "left_anti")
    return (tx.join(rules, F.col("merchant_name_v4") == F.col("_rule_name"))
            .select("unique_transaction_id", F.col("_rule_name").alias("merchant"), "keywords")
            .unionByName(unused.select(F.lit(None).cast("string").alias("unique_transaction_id"),
                                       F.col("_rule_name").alias("merchant"), "keywords")))


def merchant_coverage_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer comparison of rule merchants with transaction merchants;
    both sides are aggregated to one row per merchant before the join."""
    a = (read_rules(spark, folder).groupBy(trim_spaces(F.col("merchant_name")).alias("merchant"))
         .agg(F.count(F.lit(1)).alias("n_rules")))
    b = (read_transactions(spark, folder).filter(F.col("merchant_name_v4").isNotNull())
         .groupBy(F.col("merchant_name_v4").alias("merchant"))
         .agg(F.count(F.lit(1)).alias("n_transactions")))
    return a.join(b, "merchant", "full").select("merchant", "n_rules", "n_transactions")


def merchant_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant, its sorted keywords and sorted transaction ids side by side.

    A tagged union of both sides grouped once by merchant: each side is
    de-duplicated (map-side) before the group.
    """
    kw = keywords_of(read_rules(spark, folder)).select(
        "merchant", F.col("keyword").alias("_kw"), F.lit(None).cast("string").alias("_tx"))
    tx = (read_transactions(spark, folder).filter(F.col("merchant_name_v4").isNotNull())
          .select(F.col("merchant_name_v4").alias("merchant"),
                  F.lit(None).cast("string").alias("_kw"),
                  F.col("unique_transaction_id").alias("_tx")).distinct())
    names = read_rules(spark, folder).select(
        trim_spaces(F.col("merchant_name")).alias("merchant"),
        F.lit(None).cast("string").alias("_kw"), F.lit(None).cast("string").alias("_tx"))
    both = kw.unionByName(tx).unionByName(names)
    return both.groupBy("merchant").agg(
        F.sort_array(F.collect_set("_kw")).alias("keywords"),
        F.sort_array(F.collect_set("_tx")).alias("transactions"))


# ------------------------------------------------------------ pipe files

def write_pipe_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as pipe-delimited text with a header. Values keep their
    spaces; NULL and empty strings are both written as empty fields."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("sep", "|").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "").option("escape", '"').csv(path))


def read_pipe_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read pipe-delimited text with a header and a declared schema; rows that
    do not fit the schema fail the read. Values may hold line breaks, so each
    file is read by one task: meant for small tables."""
    return (spark.read.schema(schema).option("sep", "|").option("header", True)
            .option("mode", "FAILFAST").option("multiLine", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def pipe_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant rules written as one pipe-delimited file and read back."""
    path = scratch_path(spark, "merchant_rules_pipe")
    write_pipe_csv(read_rules(spark, folder).select(*RULE_COLUMNS), path)
    return read_pipe_csv(spark, path,
                         "merchant_name string, keywords string, rejection_list string")


def side_file_map(spark: SparkSession, folder: str) -> DataFrame:
    """Ship the merchant rules to every task as a side file and use it inside
    a per-partition map over the transactions.

    The rules (a small dimension) are written once as a pipe file and added
    with ``SparkContext.addFile``, which takes no local folders on a cluster;
    each partition loads them once and marks which transactions name a merchant
    that has a rule and how many keywords it has.
    """
    import pandas as pd
    from pyspark import SparkFiles

    path = scratch_path(spark, "side_rules")
    write_pipe_csv(keywords_of(read_rules(spark, folder)), path)
    (file,) = spark.read.text(path).inputFiles()
    spark.sparkContext.addFile(file)
    name = os.path.basename(file)

    def tag(batches):
        rules = pd.read_csv(SparkFiles.get(name), sep="|", dtype=str, keep_default_na=False)
        n_keywords = rules.groupby("merchant")["keyword"].nunique()
        for pdf in batches:
            counts = pdf["merchant_name_v4"].map(n_keywords)
            yield pd.DataFrame({"unique_transaction_id": pdf["unique_transaction_id"],
                                "merchant_name_v4": pdf["merchant_name_v4"],
                                "has_rule": counts.notna(),
                                "n_keywords": counts.fillna(0).astype("int64")})

    tx = read_transactions(spark, folder).select("unique_transaction_id", "merchant_name_v4")
    return tx.mapInPandas(tag, "unique_transaction_id string, merchant_name_v4 string, "
                               "has_rule boolean, n_keywords long")
