"""Text statistics, and documents that are outliers among those of their language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.common import SPACES, stored, table

WINDOW = 8              # words of a repeated passage at least
SYMBOLS = "#*$%&|<>"
CORE = 0.5              # share of a group that the estimates rest on
SPREAD = 1.354          # covariance of the nearest three quarters of normal data over that of the nearest half; CUT is in its scale
STEPS = 4               # of concentrating the estimates
CUT = 40.0              # squared distance from which a document is rejected
BLEND = 25              # documents that the wider estimates weigh as much as
# Transformed statistics, and the least spread that each is given: smaller deviations are no fault.
FEATURES = {"f_length": 0.10, "f_capitals": 0.06, "f_marks": 0.05, "f_symbols": 0.05, "f_repeats": 0.10}
_NAMES = list(FEATURES)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated(words: Column) -> Column:
    """Words covered by windows of WINDOW words that occur twice or more."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = lambda s, x, j: x["h"] == F.get(s, j)["h"]
        twice = _let(ordered, lambda s: F.filter(s, lambda x, i: F.coalesce(same(s, x, i - 1), F.lit(False))
                                                 | F.coalesce(same(s, x, i + 1), F.lit(False))))
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                           lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
                           lambda a: a["n"])

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and counts of words, their characters, symbols, repeated lines
    and repeated words, with the transformed shares that documents are compared by.
    Words are separated by white space; a null text has none, and all counts are 0."""
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.translate("text", chars, "")
    size = lambda c: F.char_length(c).cast("long")
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(F.translate(x, SPACES, " " * 6)) != "")
    share = lambda part: F.sqrt(part / F.greatest("word_chars", F.lit(1)))
    return (docs.select("doc_id", "lang", "source", text.alias("text"))
            .withColumns({"words": F.array_remove(F.split("text", r"[ \t-\r]+"), ""), "lines": lines})
            .select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
                    size(without(SPACES)).alias("word_chars"),
                    (size("text") - size(without(SYMBOLS))).alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    _let(F.col("words"), _repeated).cast("long").alias("n_repeat_words"),
                    (size("text") - size(F.regexp_replace("text", r"\p{Lu}+", ""))).alias("capitals"),
                    (size("text") - size(F.regexp_replace("text", r"[^\p{L}\s]+", ""))).alias("marks"))
            .withColumns({"f_length": F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))),
                          "f_capitals": share(F.col("capitals")), "f_marks": share(F.col("marks")),
                          "f_symbols": share(F.col("n_symbols")),
                          "f_repeats": F.sqrt(F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)))})
            .drop("capitals", "marks"))


def _pairs() -> list[tuple[str, str]]:
    """Every statistic with itself and those before it: the cells of a covariance matrix."""
    return [(a, b) for i, a in enumerate(_NAMES) for b in _NAMES[:i + 1]]


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Size, means and covariances of every group."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), *[F.avg(a).alias(f"m_{a}") for a in _NAMES],
                                   *[F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in _pairs()])


def _factored(moments: DataFrame) -> DataFrame:
    """``moments`` with the Cholesky factor (l_) of the covariances, widened by the least spreads, in their place."""
    out = moments
    for a, b in _pairs():
        value = F.col(f"c_{a}_{b}") * SPREAD
        for k in _NAMES[:_NAMES.index(b)]:
            value = value - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
        if a == b:
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + FEATURES[a] ** 2)
        else:
            value = value / F.col(f"l_{b}_{b}")
        out = out.withColumn(f"l_{a}_{b}", value)
    return out.drop(*[f"c_{a}_{b}" for a, b in _pairs()])


def _distance(rows: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from their group's estimates; null where it has none."""
    out = rows.join(estimates, [rows[k].eqNullSafe(estimates[k]) for k in keys], "left").drop(*[estimates[k] for k in keys])
    for i, a in enumerate(_NAMES):
        value = F.col(a) - F.col(f"m_{a}")
        for k in _NAMES[:i]:
            value = value - F.col(f"l_{a}_{k}") * F.col(f"y_{k}")
        out = out.withColumn(f"y_{a}", value / F.col(f"l_{a}_{a}"))
    return out.select(*rows.columns, sum((F.col(f"y_{a}") ** 2 for a in _NAMES), F.lit(0.0)).alias("distance"))


def _robust(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Moments of minimum covariance determinant: from the documents nearest to the medians
    on, each step keeps the CORE share nearest to the last estimates and estimates anew,
    which never makes the determinant larger. Documents with equal statistics count once, so
    that copies of one document cannot become the bulk of a group."""
    rows = stored(rows.select(*keys, *_NAMES).distinct(), "distinct-statistics")
    estimates = rows.groupBy(*keys).agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in _NAMES])
    for a, b in _pairs():
        estimates = estimates.withColumn(f"l_{a}_{b}", F.lit(0.0 if a != b else FEATURES[a]))
    for _ in range(STEPS):
        near = _distance(rows, estimates, keys)
        limit = near.groupBy(*keys).agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        core = near.join(limit, [near[k].eqNullSafe(limit[k]) for k in keys]).drop(*[limit[k] for k in keys])
        moments = stored(_moments(core.where("distance <= limit"), keys), "estimates")
        estimates = _factored(moments)
    return moments


def _blended(own: DataFrame, wider: dict[str, Column]) -> DataFrame:
    """``own`` moments mixed with ``wider`` ones, which weigh as much as BLEND documents: the
    moments of both sets of documents put together."""
    share = F.col("n") / (F.col("n") + BLEND)
    apart = {a: F.col(f"m_{a}") - wider[f"m_{a}"] for a in _NAMES}
    return own.withColumns(
        {f"m_{a}": wider[f"m_{a}"] + share * apart[a] for a in _NAMES}
        | {f"c_{a}_{b}": share * F.col(f"c_{a}_{b}") + (1 - share) * wider[f"c_{a}_{b}"] + share * (1 - share) * apart[a] * apart[b]
           for a, b in _pairs()})


def _together(moments: DataFrame) -> dict[str, float]:
    """The moments of all groups put together; zeros where there are none."""
    n = F.sum("n")
    mean = {a: F.sum(F.col("n") * F.col(f"m_{a}")) / n for a in _NAMES}
    row = moments.agg(n.alias("n"), *[mean[a].alias(f"m_{a}") for a in _NAMES], *[
        (F.sum(F.col("n") * (F.col(f"c_{a}_{b}") + F.col(f"m_{a}") * F.col(f"m_{b}"))) / n - mean[a] * mean[b]).alias(f"c_{a}_{b}")
        for a, b in _pairs()]).first()
    return {k: v or 0.0 for k, v in row.asDict().items()}


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """text_statistics with base_failed, distance and kept.

    base_failed: under 20 words, or over 30% of the words in repeated passages. The others are
    compared with the bulk of their language and source. The fewer documents such a group has, the more
    its language counts in its estimates, and the whole table in those of a small language; in a small table all
    distances shrink. Null is a language and a source like others. Rows stay one to one."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = stored(text_statistics(docs).withColumn("base_failed", failed), "statistics")
    sound = rows.where("not base_failed")
    groups, languages = _robust(sound, ["lang", "source"]), _robust(sound, ["lang"])
    everything = _together(languages)
    languages = _blended(languages, {k: F.lit(v) for k, v in everything.items()})
    wider = languages.select(*[F.col(c).alias(f"of_{c}") for c in languages.columns])
    blended = _blended(groups.join(wider, F.col("lang").eqNullSafe(F.col("of_lang"))), {c: F.col(f"of_{c}") for c in languages.columns})
    estimates = stored(_factored(blended.select(*groups.columns)).drop("n"), "blended")
    known = everything["n"] / (everything["n"] + BLEND)
    return (_distance(rows, estimates, ["lang", "source"]).withColumn("distance", F.col("distance") * known)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) < CUT)))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on the documents table."""
    return quality_verdicts(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
