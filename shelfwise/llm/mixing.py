"""A training mix: documents repeated or thinned so that sources reach target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import BROADCAST_IDS, set_aside

#: Weights of the sources in code-point order (no source last), starting over after the last.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this on average.
MOST_REPEATS = 3
#: Seeds tried for each source.
DRAWS = 60

_WORD = r"[^\x20\x09-\x0D]+"


def text_words() -> Column:
    """Number of words in ``text``; none if null."""
    return F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source: the total shared by weight, no source above ``most`` times its size.

    What a source cannot supply is shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), list(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        over = [s for s in free if unit * weight[s] > most * sizes[s]]
        for s in over or free:
            targets[s] = float(most * sizes[s]) if over else unit * weight[s]
        left -= sum(targets[s] for s in over)
        free = [s for s in free if s not in targets]
    return targets


def with_copies(docs: DataFrame, weights=WEIGHTS, most: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document (doc_id, text, source).

    Returns the rows of ``docs`` with ``size`` (words), ``source_size``,
    ``target`` (words the mix should take from the source) and ``copies``:
    the source's repetition rate rounded down, plus one for a share of the
    documents equal to the rest, chosen by a hash of ``doc_id`` and a seed, so
    that reruns agree. Of ``DRAWS`` seeds from ``seed`` on, each source uses the one that
    comes nearest to its target, as a few long documents can make a draw miss it.
    Columns of these names are replaced. Documents without source form a source of
    their own; those without id are drawn by their text; those without words are
    copied like the others and add nothing. An empty table gives an empty mix.

    Per-source totals (one row a source) pass through the driver.
    """
    added = ("size", "source_size", "target", "copies")
    aside, back = set_aside([c for c in docs.columns if c not in added])
    drawn_by = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    sized = docs.select(*aside, "source", drawn_by.alias("drawn_by"), text_words().alias("size"))
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(totals, weights, most)

    def with_rates(columns: str, rows: list[tuple]) -> DataFrame:
        rates = docs.sparkSession.createDataFrame(rows, f"of_source string, {columns}")
        if len(targets) <= BROADCAST_IDS:  # so that a source with most of the rows isn't gathered
            rates = F.broadcast(rates)
        return sized.join(rates, F.col("source").eqNullSafe(F.col("of_source")))

    rate = {s: t / totals[s] if totals[s] else min(1.0, most) for s, t in targets.items()}
    lucky = lambda draw: F.pmod(F.xxhash64("drawn_by", draw), F.lit(1 << 40)) / float(1 << 40) < F.col("rate") % 1
    # Words that each draw adds to the whole copies.
    draws = [F.sum(F.when(lucky(F.lit(seed + i)), F.col("size")).otherwise(0)).alias(f"draw_{i}") for i in range(DRAWS)]
    found = with_rates("rate double", list(rate.items())).groupBy("source").agg(*draws).collect()
    best = {}
    for source, *words in found:
        missing = targets[source] - int(rate[source]) * totals[source]
        best[source] = seed + min(range(DRAWS), key=lambda i: abs(words[i] - missing))
    rows = [(s, totals[s], t, rate[s], best[s]) for s, t in targets.items()]
    mix = with_rates("source_size long, target double, rate double, draw int", rows)
    copies = (F.floor("rate") + lucky(F.col("draw")).cast("int")).cast("int").alias("copies")
    return mix.select(*back, "size", "source_size", "target", copies)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``with_copies`` says, columns unchanged."""
    aside, back = set_aside(docs.columns)
    copies = with_copies(docs.select(*aside, "doc_id", "text", "source"), **options)
    return copies.select("*", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*back)
