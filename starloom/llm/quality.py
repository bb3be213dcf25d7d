"""Quality rules whose cutoffs carry a statistical guarantee.

Each rule rejects documents in which a share (of symbols, repeated lines, capitals
and so on) exceeds a cutoff.  In every stratum (here a language) all rules together reject
at most ``risk`` of the good documents, except with probability ``error`` over all strata.
Cutoffs come from labelled documents, split at random into two halves.

1. The first half proposes.  For a rising allowance of false rejections, every rule takes
   the loosest cutoff that rejects the most bad documents within it.  This gives a series of
   proposals, each at least as strict as the one before.
2. The second half tests.  For each proposal the good documents that any rule rejects are
   counted, and the exact binomial tail must say that their true rate is below ``risk``, at
   an error level divided by the number of strata (Bonferroni).  Proposals are tested in
   order up to the first that fails, which needs no further correction, and the last
   to pass is taken.

Strata with too few good labels to prove anything alone are pooled, and the bound then
holds for the pool.  If even the pool is too small, all strata together take its place.

Counting, joining and testing use built-in functions only.  All counts of a text are
taken inside its row, in time n log n, so nothing but narrow counts is ever shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import WHITE_SPACE, WORD, packed, text_or_empty
from starloom.operators.numbering import freeze

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDED = (*COUNTS, "base_failed", "kept")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Cutoffs on a share, from the loosest to the tightest.
LADDER = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)
#: False rejections that a proposal allows each rule, as parts of the risk.
ALLOWANCES = (0.0, 0.05, 0.1, 0.2, 0.4, 0.8)
RISK = 0.01
ERROR = 0.05


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, also where ``use`` looks at it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _word_counts(words: Column) -> Column:
    """``(n_words, n_repeat_words)``: all words, and those in a three-word window found at least twice.

    Windows are sorted by hash, so equal ones are neighbours; the places of those
    with an equal neighbour are spread to the three words each covers.
    """
    window = lambda w, i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))
    windows = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda _, i: window(w, i))
    same = lambda s, k, w: F.coalesce(F.get(s, k)["h"] == w["h"], F.lit(False))
    repeated = lambda s: F.filter(s, lambda w, k: same(s, k - 1, w) | same(s, k + 1, w))
    covered = lambda s: F.size(F.array_distinct(F.flatten(F.transform(s, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))
    return _with(
        words,
        lambda w: F.struct(F.size(w).alias("n_words"), _with(F.sort_array(windows(w)), lambda s: covered(repeated(s))).alias("n_repeat_words")),
    )


def counted(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts every rule is made of; the text is read as it stands.

    Words are runs free of white space.  ``word_chars`` are their code points,
    ``n_symbols`` the characters of ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in three-word
    windows found at least twice.  A null or empty text counts zero throughout.
    """
    body = text_or_empty(text)
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    added = {
        "words": _word_counts(F.regexp_extract_all(body, F.lit(f"({WORD})"), F.lit(1))),
        "word_chars": F.length(F.translate(body, WHITE_SPACE, "")),
        "n_symbols": _count_of(body, SYMBOLS),
        "n_capitals": _count_of(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_exclaims": _count_of(body, "!"),
        "lines": _with(lines, lambda a: F.struct(F.size(a).alias("n_lines"), (F.size(a) - F.size(F.array_distinct(a))).alias("n_dup_lines"))),
    }
    out = docs.withColumns(added).select("*", "words.*", "lines.*").drop("words", "lines")
    return out.withColumns({c: F.col(c).cast("bigint") for c in COUNTS})


def base_failure() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def shares() -> dict[str, Column]:
    """The share each rule looks at, by rule; zero for a text without words."""
    of = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return {
        "symbols": of("n_symbols", "word_chars"),
        "capitals": of("n_capitals", "word_chars"),
        "exclaims": of("n_exclaims", "word_chars"),
        "dup_lines": of("n_dup_lines", "n_lines"),
        "repeats": of("n_repeat_words", "n_words"),
    }


def allowed_rejections(n: Column, level: Column, risk: float) -> Column:
    """The largest k with P(Binomial(n, risk) <= k) <= level; -1 if there is none.

    If at most that many of n good documents are rejected, the true rate of false
    rejections is below ``risk`` at the given error level.  Terms are summed from
    k = 0 in logarithms, so a large n cannot underflow; k stays below ``n * risk``.
    """
    n = n.cast("double")
    odds = math.log(risk / (1 - risk))
    state = lambda term, total, k: F.struct(term.alias("term"), total.alias("total"), k.alias("k"))
    first = n * math.log(1 - risk)

    def step(s: Column, j: Column) -> Column:
        term = s["term"] + F.log((n - j + 1) / j) + odds
        high = F.greatest(term, s["total"])
        total = high + F.log(F.exp(term - high) + F.exp(s["total"] - high))
        return state(term, total, F.when(total <= F.log(level), j.cast("int")).otherwise(s["k"]))

    start = state(first, first, F.when(first <= F.log(level), F.lit(0)).otherwise(F.lit(-1)))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.ceil(n * risk), F.lit(1)).cast("int")), start, step, lambda s: s["k"])


def _proposal(steps: dict[str, Column], allowed: Column) -> Column:
    """Per rule the loosest cutoff that rejects the most bad documents and at most ``allowed`` good ones."""
    useful = lambda rule: F.filter(steps[rule], lambda s: (s["bad"] > 0) & (s["good"] <= allowed))
    best = lambda rule: F.array_max(F.transform(useful(rule), lambda s: F.struct(s["bad"], s["cutoff"])))
    return F.struct(*[best(rule)["cutoff"].alias(rule) for rule in steps])


def over_any(limits: Column) -> Column:
    """Whether a document's share exceeds the cutoff of any rule; a null cutoff rejects nothing."""
    over = F.lit(False)
    for rule in shares():
        over = over | F.coalesce(F.col(rule) > limits[rule], F.lit(False))
    return over


def controlled_cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``(pooled, s, limit)``: a struct of cutoffs by rule; null where no proposal passed.

    ``labelled`` has ``stratum``, ``good`` and ``tests`` (booleans; the latter says which half
    a row belongs to) and the rule shares.  Its size never matters to a task: rejections are
    counted in aggregations with partial sums, one row per stratum.  The pooled cutoffs, whose
    stratum is null, are for all strata without cutoffs of their own.
    """
    rules = list(shares())
    # One row per stratum.
    strata = freeze(labelled.groupBy("stratum").agg(F.count_if(F.col("good") & F.col("tests")).alias("n_good")), "quality-strata")
    # The pool is tested as well.
    level = F.lit(error) / F.col("groups")
    provable = lambda n: allowed_rejections(F.col(n), level, risk) >= 0
    strata = strata.crossJoin(F.broadcast(strata.agg((F.count(F.lit(1)) + 1).alias("groups")))).withColumn("alone", provable("n_good"))
    rest = strata.agg(F.coalesce(F.sum(F.when(~F.col("alone"), F.col("n_good"))), F.lit(0)).alias("n_rest"))
    group = lambda pooled, name: F.struct(F.lit(pooled).alias("pooled"), name.alias("s"))
    own = F.when(F.col("alone"), group(False, F.col("stratum")))
    pool = F.when(~F.col("alone") | ~provable("n_rest"), group(True, F.lit(None).cast(labelled.schema["stratum"].dataType)))
    groups = strata.crossJoin(F.broadcast(rest)).select(
        F.col("stratum").alias("of"), "groups", F.explode(F.filter(F.array(own, pool), lambda g: g.isNotNull())).alias("g")
    ).select("of", "groups", "g.*")
    rows = labelled.join(groups, F.col("stratum").eqNullSafe(F.col("of")))

    over = lambda rule, cutoff, good: F.count_if((F.col(rule) > cutoff) & (F.col("good") == good))
    ladder = lambda rule: F.array(*[F.struct(F.lit(c).alias("cutoff"), over(rule, c, True).alias("good"), over(rule, c, False).alias("bad")) for c in LADDER])
    tried = rows.where(~F.col("tests")).groupBy("pooled", "s").agg(F.count_if("good").alias("n"), *[ladder(rule).alias(f"by_{rule}") for rule in rules])
    steps = {rule: F.col(f"by_{rule}") for rule in rules}
    proposals = freeze(tried.select(F.col("pooled").alias("p"), F.col("s").alias("t"), F.array(*[_proposal(steps, F.col("n") * risk * a) for a in ALLOWANCES]).alias("proposals")), "quality-proposals")

    same = (F.col("pooled") == F.col("p")) & F.col("s").eqNullSafe(F.col("t"))
    judged = rows.where(F.col("tests") & F.col("good")).join(proposals, same)
    rejected = [F.count_if(over_any(F.get("proposals", F.lit(i)))).alias(f"rejected_{i}") for i in range(len(ALLOWANCES))]
    tested = judged.groupBy("pooled", "s", "groups").agg(F.count(F.lit(1)).alias("n"), F.first("proposals").alias("proposals"), *rejected)
    fails = F.array(*[F.col(f"rejected_{i}") > F.col("most") for i in range(len(ALLOWANCES))])
    first_failure = F.coalesce(F.nullif(F.array_position(fails, True), F.lit(0)), F.lit(len(ALLOWANCES) + 1)).cast("int")
    chosen = F.get("proposals", first_failure - 2)
    return tested.withColumn("most", allowed_rejections(F.col("n"), level, risk)).select("pooled", "s", chosen.alias("limit"))


def judge_quality(
    docs: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR,
    text: str = "text", key: str = "doc_id", stratum: str = "lang", keep_text: bool = True,
) -> DataFrame:
    """The documents with their counts, ``base_failed`` and ``kept``; without their text if ``keep_text`` is false.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows lacking either are
    left out, and a document labelled both ways counts as good.  Strata with too few good
    labels to prove anything alone, or none, share the pooled cutoffs; with too few labels
    in all, only the base rule applies.  Null is a stratum of its own.  A null or empty text fails the base rule.
    Input columns named like an added one are replaced.
    """
    handed_on = docs if keep_text else docs.drop(text)
    rows = docs.select(F.col(key).alias("key"), F.col(stratum).alias("stratum"), F.col(text).alias("body"), packed(handed_on, ADDED))
    # Counting is the costly part; its result is stored and serves both the test and the verdict.
    narrow = freeze(counted(rows, "body").drop("body"), "quality-counts")
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").alias("key")).agg((F.max("quality") == 1).alias("good"))
    half = F.crc32(F.col("key").cast("string")) % 2 == 0
    labelled = narrow.where(~base_failure()).select("key", "stratum", half.alias("tests"), *[share.alias(rule) for rule, share in shares().items()]).join(known, "key")
    # One row per stratum, stored, so the planner knows its size and broadcasts it only if small.
    limits = freeze(controlled_cutoffs(labelled, risk, error), "quality-limits")
    own = limits.where("NOT pooled").select("s", F.col("limit").alias("own"), F.lit(True).alias("alone"))
    pool = limits.where("pooled").select(F.col("limit").alias("pool"))
    judged = narrow.join(own, F.col("stratum").eqNullSafe(F.col("s")), "left").join(F.broadcast(pool), F.lit(True), "left")
    judged = judged.select("row", *COUNTS, base_failure().alias("base_failed"), F.when(F.col("alone"), F.col("own")).otherwise(F.col("pool")).alias("limit"), *[share.alias(rule) for rule, share in shares().items()])
    return judged.select("row.*", *COUNTS, "base_failed", (~F.col("base_failed") & ~over_any(F.col("limit"))).alias("kept"))
