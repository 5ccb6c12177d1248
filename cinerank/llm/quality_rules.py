"""Quality rules: documents whose text statistics are outliers in their language and source.

Each document becomes a vector of four transformed statistics. For every language and source
the minimum covariance determinant (MCD) gives a mean and covariance that outliers cannot
pull: starting from medians, the three quarters of the documents nearest to the estimate
define the next one. Documents far from their group by Mahalanobis distance are rejected.
All of it is sums and quantiles that Spark pre-aggregates per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.common import WORD, checkpointed, table, text_of

WINDOW = 8
#: The vector's parts, with the spread that each is granted at least (in transformed units).
SPREAD = {"length": 0.12, "symbols": 0.12, "lines": 0.2, "repeats": 0.2}
#: Share of a group that defines its estimate, and the factor that makes its covariance
#: consistent for normal data in four dimensions.
CORE, CONSISTENT = 0.75, 1.49
STEPS = 3
#: Documents of the whole language that each group's estimate is mixed with, so that small
#: groups have one too.
PRIOR = 30
#: Squared distance beyond which a document is an outlier: 1 in 100,000 of a normal group.
CUTOFF = 28.5


def _with_repeated_words(counted: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words in windows of eight found twice or more, from the column `windows`.

    Each step is a column of its own, so that none is evaluated twice. Texts without a repeated
    window skip them all.
    """
    following = lambda c: F.slice(c, F.lit(2), F.size(c))
    numbered = F.zip_with("windows", F.sequence(F.lit(0), F.col("n_words") - WINDOW), lambda w, k: F.struct(w.alias("hash"), k.alias("at")))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    as_next = F.zip_with("ordered", following("ordered"), lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False)))
    sides = F.zip_with("as_next", F.concat(F.array(F.lit(False)), "as_next"), lambda a, b: a | b)
    marked = F.zip_with("ordered", sides, lambda w, twice: F.when(twice, w["at"]))
    covered = F.zip_with("at", following("at"), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return (
        counted.withColumn("ordered", F.when(repeated, F.sort_array(numbered)))
        .withColumn("as_next", as_next)
        .withColumn("at", F.sort_array(F.filter(marked, lambda k: k.isNotNull())))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda total, k: total + k), F.lit(0)).cast("long"))
        .drop("ordered", "as_next", "at", "windows")
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    Statistics cover the whole text; a null text has no words. Columns `text`, `words` and the
    like must be the caller's to give: other columns pass through.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    text = docs.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).withColumn("lines", lines)
    following = lambda x, k: F.slice(x, F.lit(k + 1), F.size(x))
    both = lambda a, b: F.xxhash64(a, b)
    counted = text.select(
        *[c for c in docs.columns if c != "text"],
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("windows"),
    )
    for width in (1, 2, 4):  # hashes of 2, 4 and at last 8 words
        counted = counted.withColumn("windows", F.zip_with("windows", following(F.col("windows"), width), both))
    counted = counted.withColumn("windows", F.slice("windows", F.lit(1), F.greatest(F.lit(0), F.col("n_words") - WINDOW + 1)))
    counted = _with_repeated_words(counted).withColumn("n_words", F.col("n_words").cast("long"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def with_vector(statistics: DataFrame) -> DataFrame:
    """The transformed statistics that distances are taken of, and the group's keys."""
    words, lines = F.greatest(F.lit(1), "n_words"), F.greatest(F.lit(1), "n_lines")
    return statistics.withColumns(
        {
            "length": F.log(F.greatest(F.lit(1), "word_chars") / words),
            "symbols": F.sqrt(F.col("n_symbols") / words),
            "lines": F.sqrt(F.col("n_dup_lines") / lines),
            "repeats": F.sqrt(F.col("n_repeat_words") / words),
            "group_lang": F.coalesce(F.col("lang").cast("string"), F.lit("")),
            "group_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
        }
    )


PARTS = list(SPREAD)
PAIRS = [(a, b) for i, a in enumerate(PARTS) for b in PARTS[: i + 1]]


def _triangular(estimates: DataFrame) -> DataFrame:
    """Estimates with the Cholesky factor of their covariance: columns root_A_B."""
    for a, b in PAIRS:
        common = PARTS[: PARTS.index(b)]
        rest = F.col(f"cov_{a}_{b}") - sum((F.col(f"root_{a}_{c}") * F.col(f"root_{b}_{c}") for c in common), F.lit(0.0))
        estimates = estimates.withColumn(f"root_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"root_{b}_{b}"))
    return estimates.drop(*[f"cov_{a}_{b}" for a, b in PAIRS])


def with_distance(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """`vectors` with their squared Mahalanobis distance from their group."""
    found = vectors.join(estimates, ["group_lang", "group_source"], "left")
    for a in PARTS:
        known = sum((F.col(f"root_{a}_{c}") * F.col(f"score_{c}") for c in PARTS[: PARTS.index(a)]), F.lit(0.0))
        found = found.withColumn(f"score_{a}", (F.col(a) - F.col(f"mean_{a}") - known) / F.col(f"root_{a}_{a}"))
    found = found.withColumn("distance", sum((F.col(f"score_{a}") ** 2 for a in PARTS), F.lit(0.0)))
    return found.select(*vectors.columns, "distance")


def group_estimates(vectors: DataFrame) -> DataFrame:
    """Robust mean and covariance (as its triangular root) of every language and source."""
    keys = ["group_lang", "group_source"]
    usable = vectors.where("not base_failed").select(*keys, *PARTS)
    quartiles = usable.groupBy("group_lang").agg(*[F.percentile_approx(a, [0.25, 0.5, 0.75]).alias(a) for a in PARTS])
    first = quartiles.select(
        "group_lang", *[F.col(a)[1].alias(f"mean_{a}") for a in PARTS],
        *[(((F.col(a)[2] - F.col(a)[0]) / 1.349) ** 2 + SPREAD[a] ** 2 if a == b else F.lit(0.0)).alias(f"cov_{a}_{b}") for a, b in PAIRS],
    )
    estimates = _triangular(usable.select(*keys).distinct().join(first, "group_lang"))
    for _ in range(STEPS):
        estimates = checkpointed(estimates)
        measured = with_distance(usable, estimates)
        core = measured.groupBy(*keys).agg(F.percentile_approx("distance", CORE).alias("radius"))
        sums = measured.join(core, keys).where("distance <= radius").groupBy(*keys).agg(
            F.count("*").alias("n"), *[F.sum(a).alias(f"sum_{a}") for a in PARTS], *[F.sum(F.col(a) * F.col(b)).alias(f"sum_{a}_{b}") for a, b in PAIRS]
        )
        lang = Window.partitionBy("group_lang")
        total = lambda c: (F.col(c) + PRIOR * F.sum(c).over(lang) / F.sum("n").over(lang)) / (F.col("n") + PRIOR)
        means = sums.select(*keys, *[total(f"sum_{a}").alias(f"mean_{a}") for a in PARTS], *[total(f"sum_{a}_{b}").alias(f"square_{a}_{b}") for a, b in PAIRS])
        cov = lambda a, b: CONSISTENT * (F.col(f"square_{a}_{b}") - F.col(f"mean_{a}") * F.col(f"mean_{b}")) + (SPREAD[a] ** 2 if a == b else 0)
        estimates = _triangular(means.select(*keys, *[f"mean_{a}" for a in PARTS], *[cov(a, b).alias(f"cov_{a}_{b}") for a, b in PAIRS]))
    return checkpointed(estimates)


def _judged(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    near = F.coalesce(F.col("distance") <= CUTOFF, F.lit(False))
    return with_distance(vectors, estimates).withColumn("kept", ~F.col("base_failed") & near)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of each document.

    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under 20
    words, or over 30 % of them repeated), kept and distance (squared, from its group). Null
    language or source counts as an empty one; repeated rows get equal verdicts; documents
    without words fail. Extra columns are not read.
    """
    texts = docs.select("doc_id", "lang", "source", text_of(docs).alias("text"))
    vectors = checkpointed(with_vector(with_statistics(texts)))
    return _judged(vectors, group_estimates(vectors)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass, with all their columns."""
    texts = docs.select("lang", "source", text_of(docs).alias("text"))
    estimates = group_estimates(checkpointed(with_vector(with_statistics(texts))))
    rows = with_vector(with_statistics(docs.select(F.struct(*docs.columns).alias("row"), "lang", "source", text_of(docs).alias("text"))))
    # Filters do not pass a generator: without it, the one below would repeat every step that counts words.
    counted = rows.select(F.inline(F.array(F.struct(*rows.columns))))
    return _judged(counted, estimates).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on `documents`."""
    return judge_documents(table(spark, data_dir, "documents"))
