"""Quality rules per document, and a verdict on each host from its documents' failures.

A document fails by its own words (the base rules), its symbols or its repeated lines. Hosts
differ in how many of their documents fail; a host with few documents says little, so its
rate is shrunk towards the corpus by a beta prior fitted to all hosts. Documents of a host
whose shrunk rate lies far above that prior are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.llm.columns import SPACE, bind, plain_words, shingle_hashes
from logstrand.llm.tables import stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Symbols for each 100 words, and repeated lines among 100 lines that hold a word.
MAX_SYMBOL_PERCENT = 20
MAX_REPEATED_LINE_PERCENT = 50
#: A host is rejected with all its documents if its shrunk failure rate lies more than so many
#: standard deviations of the prior above its mean, and its odds of failure are this many times the mean's.
HOST_DEVIATIONS = 3.0
HOST_ODDS = 2.0

#: Into so many parts the documents of a host are dealt where they meet its verdict.
HOST_PARTS = 64


def repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more among ``words``.

    Window hashes and positions share one long each, so a plain sort brings equal windows
    together: a text of n words keeps 64 - log2(n) bits of the hash.
    """

    def covered(keys: Column) -> Column:
        bits = F.length(F.bin(F.size(keys)))
        packed = F.sort_array(F.transform(keys, lambda h, i: F.call_function("shiftleft", h, bits) + i))

        def positions(s: Column, b: Column) -> Column:
            tops = F.transform(s, lambda k: F.call_function("shiftright", k, b))
            second = bind(tops, lambda t: F.filter(F.sequence(F.lit(1), F.size(t) - 1), lambda i: t[i] == t[i - 1]))
            low = F.call_function("shiftleft", F.lit(1).cast("long"), b) - 1
            both = F.flatten(F.transform(second, lambda i: F.array(s[i - 1].bitwiseAND(low), s[i].bitwiseAND(low))))
            return F.sort_array(F.array_distinct(both))

        found = bind(bits, lambda b: bind(packed, lambda s: positions(s, b)))
        start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            found,
            start,
            lambda a, p: F.struct((p + 3).alias("end"), (a["n"] + p + 3 - F.greatest(a["end"], p)).alias("n")),
            lambda a: a["n"],
        )

    return bind(
        shingle_hashes(words, 3),
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")),
    )


def repeated_lines(text: Column) -> Column:
    """How many lines of a text hold a word and equal an earlier line (``n``), and whether they are too many."""

    def repeats(lines: Column) -> Column:
        full = F.filter(lines, lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
        return bind(full, lambda x: counted(F.size(x) - F.size(F.array_distinct(x)), F.size(x)))

    def counted(n: Column, lines: Column) -> Column:
        return F.struct(n.cast("long").alias("n"), (100 * n > MAX_REPEATED_LINE_PERCENT * lines).alias("too_many"))

    some = lambda x: F.size(F.array_distinct(x)) < F.size(x)
    return bind(F.split(text, "\n"), lambda x: F.when(some(x), repeats(x)).otherwise(counted(F.lit(0), F.lit(0))))


def document_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The counts of every text, whether it fails a base rule, and whether it fails any. A null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col),
        F.col(host_col).alias("host"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("_lines"),
        bind(
            plain_words(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("_words"),
    )
    n, repeated = F.col("_words.n_words"), F.col("_words.n_repeat_words")
    base_failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)
    return counted.select(
        id_col,
        "host",
        n.alias("n_words"),
        F.col("_words.word_chars"),
        "n_symbols",
        F.col("_lines.n").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (base_failed | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * n) | F.col("_lines.too_many")).alias("failed"),
    )


def host_failure_rates(rules: DataFrame) -> DataFrame:
    """Each host's documents, failures and failure rate, shrunk by a beta prior over all hosts, and the limit.

    The prior is fitted by moments: its mean is the corpus's failure rate, its strength
    follows from how far the hosts' rates scatter beyond what chance gives their sizes.
    """
    hosts = rules.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failed"))
    corpus = hosts.agg(
        F.sum("docs").alias("n"),
        F.sum("failed").alias("k"),
        F.count("*").alias("hosts"),
        F.sum(F.col("failed") * F.col("failed") / F.col("docs")).alias("kk"),
        F.sum(F.col("docs") * F.col("docs")).alias("nn"),
    )
    mean = F.col("k") / F.col("n")
    between = (F.col("kk") - F.col("n") * mean * mean) - (F.col("hosts") - 1) * mean * (1 - mean)
    size = F.col("n") - F.col("nn") / F.col("n")
    variance = F.when(size > 0, F.greatest(between / size, F.lit(0.0))).otherwise(F.lit(0.0))
    strength = F.when(variance > 0, F.greatest(mean * (1 - mean) / variance - 1, F.lit(1.0))).otherwise(F.lit(1e6))
    prior = corpus.select(mean.alias("mean"), F.least(strength, F.lit(1e6)).alias("strength"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    odds_limit = HOST_ODDS * F.col("mean") / (1 + (HOST_ODDS - 1) * F.col("mean"))
    return hosts.join(F.broadcast(prior)).select(
        "host",
        "docs",
        "failed",
        ((F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("docs") + F.col("strength"))).alias("rate"),
        F.greatest(F.col("mean") + HOST_DEVIATIONS * deviation, odds_limit).alias("limit"),
    )


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Counts of every document with its host's failure rate and the final verdict.

    Documents without a host are judged by their own text alone. Repeated rows are judged
    and counted one by one.
    """
    rules = stored(document_rules(docs, id_col, text_col, host_col), "document-rules")
    rates = host_failure_rates(rules.where(F.col("host").isNotNull())).select(
        "host", F.col("rate").alias("host_rate"), (F.col("rate") > F.col("limit")).alias("host_failed")
    )
    parts = F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))
    split_rules = rules.withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(HOST_PARTS)).cast("int"))
    split_rates = rates.withColumn("part", F.explode(parts))
    return split_rules.join(split_rates, ["host", "part"], "left").select(
        id_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
        "host_rate",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents, taking each one's source as its host."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
