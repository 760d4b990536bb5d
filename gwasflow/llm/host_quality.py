"""Quality rules on documents and on the sources that they come from.

Each document is measured and checked by fixed rules.  Failures are then
counted per source.  A source's failure rate is shrunk towards the rate that is
usual among sources, by a beta prior fitted to all of them, so that few
documents can't condemn a source.  Sources whose shrunk rate is too high are
rejected with all their documents.

Everything is expressed in built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasflow.sources.tables import load, store

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REJECTED_FROM = 0.5


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found at least twice.

    The runs' hashes are sorted with their positions; equal neighbours are
    repeats.  Overlapping runs share words, which count once."""
    last = F.size(words) - 3
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(ordered: Column) -> Column:
        repeats = F.filter(ordered, lambda run, i: (F.get(ordered, i - 1)["hash"] == run["hash"]) | (F.get(ordered, i + 1)["hash"] == run["hash"]))
        starts = F.array_sort(F.transform(repeats, lambda run: run["at"]))
        return F.aggregate(starts, F.struct(F.lit(0).alias("count"), F.lit(-3).alias("end")), lambda done, at: F.struct(
            (done["count"] + F.least(F.lit(3), at + 3 - done["end"])).alias("count"), (at + 3).alias("end"),
        ), lambda done: done["count"])

    def of(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("at"))))
        found = F.element_at(F.transform(F.array(ordered), covered), 1)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(F.lit(0))

    # One-element arrays bind a value once, where a plain column would be computed at every use.
    return F.when(last >= 0, F.element_at(F.transform(F.array(runs), of), 1)).otherwise(F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of each whole text and ``base_failed``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (see ``repeated_words``).  Null texts count as empty and
    fail, having too few words.  Columns of these names are replaced."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _length_without(line, BLANKS) > 0)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    measured = docs.withColumns({
        "_words": words,
        "word_chars": _length_without(text, BLANKS).cast("long"),
        "n_symbols": (F.length(text) - _length_without(text, SYMBOLS)).cast("long"),
        "n_dup_lines": F.element_at(F.transform(F.array(lines), lambda found: F.size(found) - F.size(F.array_distinct(found))), 1).cast("long"),
    })
    measured = measured.withColumns({"n_words": F.size("_words").cast("long"), "n_repeat_words": repeated_words(F.col("_words")).cast("long")}).drop("_words")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """``host, n_documents, failure_rate, host_rejected`` for every host.

    The rate is the mean of the host's beta posterior.  The prior's mean is the
    average rate of all hosts and its weight follows from how much rates vary
    beyond chance (the method of moments): the more alike hosts are, the more a
    host's own rate is shrunk.  A null host is a host of its own."""
    counts = measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    rates = counts.withColumn("rate", F.col("failed") / F.col("n"))
    prior = rates.agg(F.avg("rate").alias("mean"), F.coalesce(F.var_samp("rate"), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("n")).alias("chance"))
    scatter = F.col("mean") * (1 - F.col("mean"))
    # Var(rate) = scatter * (1/n + (1 - 1/n) / (weight + 1)), solved for the weight; at least 1 document's worth.
    excess = F.try_divide(F.col("spread") / scatter - F.col("chance"), 1 - F.col("chance"))
    weight = F.when((scatter > 0) & (excess > 1e-6), F.greatest(1 / excess - 1, F.lit(1.0))).when(scatter > 0, F.lit(1e6)).otherwise(F.lit(1.0))
    prior = prior.select("mean", weight.alias("weight"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return rates.join(F.broadcast(prior)).select(  # one row
        "host", F.col("n").alias("n_documents"), shrunk.alias("failure_rate"), (shrunk > REJECTED_FROM).alias("host_rejected")
    )


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """Add ``failure_rate`` of the document's host, ``host_rejected`` and ``kept``.

    Takes the result of ``measure``, which is read twice: store it first if
    that costs less than measuring again.  A document is kept if it passes the
    rules itself and its host isn't rejected."""
    verdicts = host_verdicts(measured, host).withColumnRenamed("host", "_host").drop("n_documents")
    joined = measured.drop("failure_rate", "host_rejected").join(verdicts, F.col(host).eqNullSafe(F.col("_host")))
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected")).drop("_host")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    measured = store(measure(load(spark, data_dir, "documents").select("doc_id", "text", "source")).drop("text"), "document-measures")
    return judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_rate"
    )
