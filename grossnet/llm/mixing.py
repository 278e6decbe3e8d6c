"""Rates at which to repeat documents so that domains get target shares of the tokens.

A classifier learned from labelled texts says how far each document belongs to
each domain.  The rates are a least-squares fit: the expected tokens of each
domain, summed over all documents, should equal its target.  The fit runs by
projected gradient steps, each of which is one aggregate over the documents.
Everything is DataFrame work.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.llm.components import staged

WORDS_OF_EVIDENCE = 10  # a longer text counts as so many known words, so that mixed texts stay mixed
STEPS_BETWEEN_STAGES = 10


def mix_domains(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    domain_col: str = "domain",
    min_rate: float = 1.0,
    max_rate: float | None = None,
    labelled_docs: int = 20_000,
    words: int = 2_000,
    steps: int = 60,
    tolerance: float = 0.002,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per id: doc_id, tokens, membership, rate, copies.

    ``targets`` gives the share of tokens that each domain should have.
    ``labelled`` has texts with a domain; about ``labelled_docs`` of them,
    picked by a hash of the text, teach the classifier, which keeps the
    ``words`` most frequent words.  ``rate`` (``min_rate`` at least) says how
    often to read a document, and ``copies`` is that rate rounded up
    or down by a hash of the id, so that sums keep their expectation.

    The total grows as far as ``min_rate`` demands: with 1, no document is
    dropped and scarce domains are repeated, as often as their targets ask
    for.  A ``max_rate`` that keeps a domain from its target is a ValueError;
    texts too alike to be told apart may also do so, which gives a warning.
    Domains without a labelled or
    expected token drop out and the others share their part.  Rows of one id
    are one document; a null or empty text has no tokens and rate 1 (or the
    limit nearest to it).
    """
    model, domains = _word_model(labelled.select(F.col(domain_col).alias("domain"), F.col(text_col).alias("text")), sorted(targets), labelled_docs, words)
    limits = min_rate, math.inf if max_rate is None else max_rate
    start = min(max(1.0, min_rate), limits[1])
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if not domains:
        shares = _tokens(texts, "doc_id").groupBy("doc_id").agg(F.count("word").alias("tokens"))
        return _with_copies(shares.withColumns({"membership": F.lit(None).cast("map<string,double>"), "rate": F.lit(start)}))
    members = staged(_memberships(texts, model, domains))
    now = members.agg(*[F.sum(F.col("tokens") * F.col(f"m{k}")).alias(f"t{k}") for k in range(len(domains))]).first()
    current = [float(t or 0) for t in now]
    wanted = {k: targets[d] for k, d in enumerate(domains) if current[k] > 0 and targets[d] > 0}
    rated = members.withColumn("rate", F.lit(start))
    if wanted:
        share = {k: w / sum(wanted.values()) for k, w in wanted.items()}
        total = max(sum(current), min_rate * max(current[k] / s for k, s in share.items()))
        rated = _fit_rates(rated, {k: s * total for k, s in share.items()}, current, limits, steps, tolerance)
    membership = F.map_from_arrays(F.array(*map(F.lit, domains)), F.array(*[F.col(f"m{k}") for k in range(len(domains))]))
    return _with_copies(rated.select("doc_id", "tokens", membership.alias("membership"), "rate"))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every row repeated as often as ``copies`` in ``mixed`` says."""
    copies = mixed.select(F.col("doc_id").alias("mixed_id"), F.col("copies").alias("mixed_copies")).where("mixed_copies > 0")
    joined = docs.join(copies, docs[id_col].eqNullSafe(F.col("mixed_id")))
    return joined.withColumn("mixed_copies", F.explode(F.sequence(F.lit(1), "mixed_copies"))).drop("mixed_id", "mixed_copies")


def _with_copies(rated: DataFrame) -> DataFrame:
    even = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return rated.select("doc_id", "tokens", "membership", "rate", F.floor(F.col("rate") + even).cast("int").alias("copies"))


def _tokens(texts: DataFrame, *keep: str) -> DataFrame:
    """Space-separated words, each with the ``keep`` columns; a text without any gives a null."""
    found = F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")
    return texts.select(*keep, F.explode_outer(found).alias("word")).withColumn("word", F.expr("nullif(word, '')"))


def _word_model(labelled: DataFrame, domains: list[str], docs: int, words: int) -> tuple[DataFrame | None, list[str]]:
    """Log-probability of frequent words in each domain: (word, p0, p1, ...), and the domains."""
    known = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    count = known.count()
    if not count:
        return None, []
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < math.ceil(min(1.0, docs / count) * 1_000_000))
    counts = _tokens(sample, "domain").where("word IS NOT NULL").groupBy("word").pivot("domain", domains).count().na.fill(0)
    counts = staged(counts.select("word", *[F.col(f"`{d}`").alias(f"n{k}") for k, d in enumerate(domains)]))
    totals = counts.agg(*[F.sum(f"n{k}") for k in range(len(domains))]).first()
    seen = [k for k, total in enumerate(totals) if total]
    if not seen:
        return None, []
    shares = [(F.col(f"n{k}") + 0.5) / F.lit(float(totals[k] + 1)) for k in seen]
    top = counts.select("word", *[F.ln(share).alias(f"p{i}") for i, share in enumerate(shares)], sum(shares[1:], shares[0]).alias("all"))
    return top.orderBy(F.desc("all"), "word").limit(words).drop("all"), [domains[k] for k in seen]


def _memberships(texts: DataFrame, model: DataFrame, domains: list[str]) -> DataFrame:
    """(doc_id, tokens, m0, m1, ...): the m's add up to 1."""
    n = range(len(domains))
    sums = (
        _tokens(texts, "doc_id")
        .join(F.broadcast(model), "word", "left")  # at most ``words`` rows
        .groupBy("doc_id")
        .agg(F.count("word").alias("tokens"), F.count("p0").alias("known"), *[F.coalesce(F.sum(f"p{k}"), F.lit(0.0)).alias(f"s{k}") for k in n])
    )
    weight = F.least(F.lit(1.0), F.lit(float(WORDS_OF_EVIDENCE)) / F.greatest("known", F.lit(1)))
    best = F.greatest(*[F.col(f"s{k}") for k in n]) if len(domains) > 1 else F.col("s0")
    powers = sums.select("doc_id", "tokens", *[F.exp((F.col(f"s{k}") - best) * weight).alias(f"e{k}") for k in n])
    whole = sum([F.col(f"e{k}") for k in n[1:]], F.col("e0"))
    return powers.select("doc_id", "tokens", *[(F.col(f"e{k}") / whole).alias(f"m{k}") for k in n])


def _fit_rates(rated: DataFrame, goal: dict[int, float], current: list[float], limits: tuple[float, float], steps: int, tolerance: float) -> DataFrame:
    """Projected gradient descent on the squared misses, each over the domain's current tokens.

    With that weighting, and the gradient taken per token, a step of 1 never
    overshoots.  Where the lower limit keeps a domain above its goal, all goals
    grow with it, so that the shares can still be met.
    """
    rate: Column = F.col("rate")
    for step in range(1, steps + 2):
        sums = rated.agg(*[F.sum(F.col("tokens") * F.col(f"m{k}") * rate) for k in goal]).first()
        reached = dict(zip(goal, map(float, sums), strict=True))
        misses = {k: reached[k] - goal[k] for k in goal}
        if all(abs(miss) <= tolerance * goal[k] for k, miss in misses.items()):
            break
        if step > steps:
            _report_miss(reached, goal, limits[1])
            break
        slope = sum([F.col(f"m{k}") * (miss / current[k]) for k, miss in misses.items()], F.lit(0.0))
        rate = F.greatest(F.lit(limits[0]), F.least(F.lit(limits[1]), rate - slope))
        if step % STEPS_BETWEEN_STAGES == 0:
            rated, rate = staged(rated.withColumn("rate", rate)), F.col("rate")
            growth = max(1.0, *[reached[k] / goal[k] for k in goal])
            goal = {k: tokens * growth for k, tokens in goal.items()}
    return rated.withColumn("rate", F.when(F.col("tokens") > 0, rate).otherwise(F.col("rate")))


def _report_miss(reached: dict[int, float], goal: dict[int, float], max_rate: float) -> None:
    shares = [f"{reached[k] / sum(reached.values()):.3f} instead of {goal[k] / sum(goal.values()):.3f}" for k in goal]
    message = f"The mix misses its targets; shares of the tokens, by name of the domain: {', '.join(shares)}"
    if max_rate < math.inf:
        raise ValueError(f"{message}. Raise max_rate ({max_rate}) or leave it out.")
    warnings.warn(message, stacklevel=4)
