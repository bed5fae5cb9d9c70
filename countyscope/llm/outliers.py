"""Quality rules: text statistics and robust multivariate outliers.

Built-in functions only; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.llm.scratch import Scratch

WINDOW = 5
#: Transformed statistics, each with the smallest standard deviation that counts
#: as spread: most are zero in nearly all good texts, which would leave none.
FEATURES = {"f_words": 0.5, "f_length": 0.15, "f_symbols": 0.2, "f_lines": 0.5, "f_repeats": 0.5}
#: Share of a group's documents that its estimate is made from.
CORE = 0.75
#: Makes the covariance of the closest 75% of normal vectors of five that of all.
CONSISTENCY = 1.41
#: A search goes on while it lowers the logarithm of some determinant by more than this.
LEAST_FALL = 1e-3
#: A group's estimate leans on that of all documents as if by so many of them.
PRIOR_ROWS = 50.0
#: Squared distance that one normal vector of five in 100 exceeds.
CUTOFF = 15.1

_SPACE = " \t\n\x0b\f\r"
_REST = 1 << 30


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, with ``doc_id``, ``lang`` and ``source``.

    ``n_words`` (runs between ASCII white space), ``word_chars`` (characters
    in them), ``n_symbols`` (of ``#*$%&|<>``), ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those that equal an earlier one) and
    ``n_repeat_words`` (words inside 5-word windows that occur at least
    twice).  All are 0 for a null text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    counted = docs.select(
        "doc_id",
        "lang",
        "source",
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        F.transform(words, lambda word: F.xxhash64(word)).alias("words"),
    )
    windows = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
        lambda word, k: F.xxhash64(word, *[F.get("words", k + step) for step in range(1, WINDOW)]),
    )
    counted = counted.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    repeated = counted.withColumn("places", _repeated_windows("windows"))
    return repeated.withColumn("n_repeat_words", _covered_words("places")).drop("windows", "places")


def _repeated_windows(windows: str) -> Column:
    """Places of the windows that occur twice or more, in text order.

    Only texts with a repeated window sort theirs, which puts equal ones side
    by side.
    """
    placed = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    pairs = F.zip_with(
        placed, F.slice(placed, 2, _REST), lambda a, b: F.when(a["h"] == b["h"], F.array(a["k"], b["k"]))
    )
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))))
    return F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), F.array().cast("array<int>")
    ).otherwise(places)


def _covered_words(places: str) -> Column:
    """Each window adds its words up to the next one's start, the last all five."""
    added = F.zip_with(places, F.slice(places, 2, _REST), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return F.aggregate(added, F.lit(0).cast("bigint"), lambda total, n: total + n)


def _with_features(stats: DataFrame) -> DataFrame:
    """The statistics on scales where good texts lie close to a normal distribution."""
    def share(count: str, of: str) -> Column:
        return F.log1p(10 * F.coalesce(F.try_divide(count, of), F.lit(0.0)))

    return stats.withColumns(
        {
            "f_words": F.log1p("n_words"),
            "f_length": F.log(F.greatest(F.coalesce(F.try_divide("word_chars", "n_words"), F.lit(1.0)), F.lit(1.0))),
            "f_symbols": share("n_symbols", "word_chars"),
            "f_lines": share("n_dup_lines", "n_lines"),
            "f_repeats": share("n_repeat_words", "n_words"),
        }
    )


def _estimate(core: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of the core rows of each group and start.

    ``log_det`` is the logarithm of the covariance's determinant; no variance
    that a feature adds to those before it counts as less than its floor.

    One pass sums values and products per group, combined before the shuffle.
    The sums of all groups are added to each with the weight of
    ``PRIOR_ROWS``, so small groups have an estimate too.
    """
    names = list(FEATURES)
    pairs = [(a, b) for k, a in enumerate(names) for b in names[: k + 1]]
    sums = core.groupBy("grp", "start").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(a).alias(f"s_{a}") for a in names],
        *[F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for a, b in pairs],
    )
    every = Window.partitionBy("start")
    prior = F.lit(PRIOR_ROWS) / F.sum("n").over(every)
    moment = {
        c: ((F.col(c) + prior * F.sum(c).over(every)) / (F.col("n") + PRIOR_ROWS)).alias(c)
        for c in sums.columns
        if c.startswith("s_")
    }
    out = sums.select("grp", "start", *moment.values())
    for k, a in enumerate(names):
        for m, b in enumerate(names[: k + 1]):
            value = CONSISTENCY * (F.col(f"s_{a}_{b}") - F.col(f"s_{a}") * F.col(f"s_{b}"))
            for c in names[:m]:
                value = value - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            floor = FEATURES[a] ** 2
            value = F.sqrt(F.greatest(value, F.lit(floor))) if a == b else value / F.col(f"l_{b}_{b}")
            out = out.withColumn(f"l_{a}_{b}", value)
    log_det = sum((2 * F.log(f"l_{a}_{a}") for a in names), F.lit(0.0))
    return out.drop(*[f"s_{a}_{b}" for a, b in pairs]).withColumn("log_det", log_det)


def _with_distance(rows: DataFrame, estimate: DataFrame, on: list[str]) -> DataFrame:
    """Squared Mahalanobis distance of each row from its group's estimate."""
    names = list(FEATURES)
    placed = rows.join(estimate, on, "left")
    for k, a in enumerate(names):
        value = F.col(a) - F.col(f"s_{a}")
        for b in names[:k]:
            value = value - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        placed = placed.withColumn(f"z_{a}", value / F.col(f"l_{a}_{a}"))
    distance = sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in names[1:]), F.col(f"z_{names[0]}") * F.col(f"z_{names[0]}"))
    return placed.withColumn("distance", distance).select(*rows.columns, "distance")


def _core(measured: DataFrame, scratch: Scratch) -> DataFrame:
    """The closest rows of each group and start."""
    reach = measured.groupBy("grp", "start").agg(F.percentile_approx("distance", CORE).alias("reach"))
    return measured.join(scratch.save(reach), ["grp", "start"]).where("distance <= reach")


def robust_estimate(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group's features.

    Three searches start from the rows around the group's medians, on fixed
    scales and on the group's own, and from all rows.  Each repeatedly takes
    the mean and covariance of its closest 75% until no determinant falls any
    more; the smallest one of a group wins.
    """
    quartiles = rows.groupBy("grp").agg(*[F.percentile_approx(a, [0.25, 0.5, 0.75]).alias(f"m_{a}") for a in FEATURES])
    fixed, own = F.lit(0.0), F.lit(0.0)
    for a, floor in FEATURES.items():
        off, spread = F.col(a) - F.get(f"m_{a}", F.lit(1)), F.get(f"m_{a}", F.lit(2)) - F.get(f"m_{a}", F.lit(0))
        fixed += F.pow(off / floor, F.lit(2))
        own += F.pow(off / F.greatest(spread / 1.35, F.lit(floor)), F.lit(2))
    placed = rows.join(scratch.save(quartiles), "grp")
    measured = placed.select("grp", *FEATURES, F.posexplode(F.array(fixed, own, F.lit(0.0))).alias("start", "distance"))
    started = rows.withColumn("start", F.explode(F.array(*map(F.lit, range(3)))))
    best, falls = None, True
    while falls:
        found = _estimate(_core(measured, scratch))
        if best is None:
            estimate = best = scratch.save(found.withColumn("least", F.col("log_det")))
        else:
            before = estimate.select("grp", "start", F.col("least").alias("before"))
            found = found.join(before, ["grp", "start"]).withColumn("least", F.least("log_det", "before"))
            estimate = scratch.save(found.withColumn("falls", F.col("log_det") < F.col("before") - LEAST_FALL).drop("before"))
            falls = not estimate.where("falls").isEmpty()
            estimate = estimate.drop("falls")
            best = best.unionByName(estimate)
        measured = _with_distance(started, estimate, ["grp", "start"])
    values = [c for c in best.columns if c not in ("grp", "start", "least")]
    smallest = best.groupBy("grp").agg(F.min(F.struct("log_det", *[c for c in values if c != "log_det"])).alias("e"))
    return scratch.save(smallest.select("grp", "e.*"))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Reject documents whose statistics are extreme for their language and source.

    Base rules first: fewer than 10 words, or more than 20% of the words in
    repeated windows, fail.  Over the rest, every group of language and source
    (null being a value of its own) has a minimum-covariance-determinant
    estimate.  Documents beyond ``CUTOFF`` are rejected.  Returns the statistics, ``base_failed``, ``distance`` (squared;
    null where the base rules failed) and ``kept``, per row of ``docs``.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    group = F.concat(*[F.coalesce(F.concat(F.lit("="), c), F.lit("-")) for c in ("lang", "source")], F.lit(""))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = text_statistics(docs).withColumn("base_failed", failed)
    stats = scratch.save(_with_features(stats).withColumn("grp", group).drop("lang", "source"))
    rows = stats.where("not base_failed").select("grp", *FEATURES)

    judged = _with_distance(stats, robust_estimate(rows, scratch), ["grp"])
    inlier = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        inlier.alias("kept"),
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
    )
