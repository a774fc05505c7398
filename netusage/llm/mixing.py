"""Mix a corpus to target shares of its sources, languages and topics.

Method: iterative proportional fitting.  The tokens of each combination of
source, language and topic start with their actual weight.  Weights are scaled to
the target shares of the sources, then of the languages, then of the topics, and
again, until all hold at once.  Documents are then drawn at the rate of their
combination's weight to its tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netusage.session import shared_dir
from netusage.sources.tables import read_table

DIMENSIONS = ("source", "lang", "topic")
#: Target shares are the actual ones raised to this power, which lifts what is rare.
SMOOTHING = 0.7
#: Tokens to draw, as a share of all tokens.
BUDGET = 0.5
#: Largest gap between a share and its target.
TOLERANCE = 1e-6
#: Tables of combinations up to this many rows are sent to all tasks.
MOST_BROADCAST = 200_000

#: Words that tell a topic; the topic with the most of them wins, on a tie the first.
TOPICS = {
    "law": ["license", "licensed", "copyright", "contract", "court", "lawyer", "gesetz", "ley", "loi"],
    "technology": ["software", "computer", "code", "server", "internet", "rechner", "ordinateur", "programa"],
    "health": ["doctor", "patient", "medicine", "hospital", "disease", "arzt", "santé", "salud"],
    "economy": ["market", "bank", "price", "company", "invest", "markt", "marché", "mercado"],
    "sport": ["team", "match", "league", "player", "football", "spieler", "équipe", "equipo"],
}
OTHER_TOPIC = "general"


def _words() -> Column:
    return F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\s\p{Punct}]+")


def topic_of(words: Column, topics: dict[str, list[str]] = TOPICS) -> Column:
    """The topic of which most different words occur, or ``general``."""
    every = F.array(*[F.lit(w) for some in topics.values() for w in some])
    hits = F.array_intersect(words, every)
    count = lambda some: F.size(F.array_intersect(hits, F.array(*[F.lit(w) for w in some])))
    best = F.array_max(F.array(*[F.struct(count(some).alias("n"), F.lit(-i).alias("at")) for i, some in enumerate(topics.values())]))
    names = F.array(*[F.lit(name) for name in topics])
    return F.when(F.size(hits) == 0, F.lit(OTHER_TOPIC)).otherwise(F.element_at(names, 1 - best["at"]))


def smoothed_targets(cells: DataFrame, power: float = SMOOTHING) -> dict[str, DataFrame]:
    """For each dimension its values and their target shares, which add up to one."""
    targets = {}
    for name in DIMENSIONS:
        raised = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
        every = raised.agg(F.sum("share")).first()[0] or 1.0
        targets[name] = raised.select(name, (F.col("share") / every).alias("target"))
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with a ``weight`` for each, so that all dimensions have their target shares.

    ``cells`` has a column for each dimension and ``tokens`` over zero.  Fitting ends
    when every share is within ``TOLERANCE`` of its target, or comes no closer,
    as happens when no weights can meet all targets at once.  Values without a
    target get no weight.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name in DIMENSIONS:
        cells = cells.join(targets[name].withColumnRenamed("target", f"target_{name}"), name)
    cells, before = cells.checkpoint(), float("inf")
    while True:
        gaps = []
        for name in DIMENSIONS:
            cells = cells.withColumn("share", F.sum("weight").over(Window.partitionBy(name)))
            gap = F.abs(F.col("share") - F.col(f"target_{name}")) if name != DIMENSIONS[-1] else F.lit(0.0)
            cells = cells.withColumns({"weight": F.col("weight") * F.col(f"target_{name}") / F.col("share"), f"gap_{name}": gap}).drop("share")
            gaps.append(f"gap_{name}")
        cells = cells.checkpoint()
        gap = cells.agg(F.max(F.greatest(*gaps))).first()[0] or 0.0
        if gap <= TOLERANCE or gap > 0.99 * before:
            return cells.select(*DIMENSIONS, "tokens", "weight")
        before = gap


def sample_to_targets(docs: DataFrame, targets: dict[str, DataFrame] | None = None, budget: float = BUDGET, seed: int = 0) -> DataFrame:
    """The drawn rows of ``docs`` with ``topic``, ``n_tokens``, ``rate`` and ``copies``; all columns stay.

    ``rate`` is how often a document is to be used on average.  Its whole part is
    certain and the rest is the probability of one more ``copies``; rows with none
    are left out.  The draw depends on the seed, the document's id and text
    only, so reruns agree and repeated rows are drawn together.

    Missing sources and languages count as ``unknown``.  Texts that are null or
    without words have no tokens and are never drawn.  Existing columns of the
    added names are replaced.
    """
    shared_dir(docs.sparkSession)
    named = docs.withColumn("_words", F.array_remove(_words(), "")).withColumns(
        {
            "_source": F.coalesce("source", F.lit("unknown")),
            "_lang": F.coalesce("lang", F.lit("unknown")),
            "topic": topic_of(F.col("_words")),
            "n_tokens": F.size("_words").cast("long"),
        }
    )
    named = named.drop("_words")
    keys = {"source": "_source", "lang": "_lang", "topic": "topic"}
    cells = named.groupBy(*[F.col(column).alias(name) for name, column in keys.items()]).agg(F.sum("n_tokens").alias("tokens"))
    cells = cells.where("tokens > 0").checkpoint()
    rates = rake(cells, targets or smoothed_targets(cells))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    rates = rates.select(*[F.col(name).alias(f"_at_{name}") for name in keys], (F.lit(budget * total) * F.col("weight") / F.col("tokens")).alias("rate"))
    if rates.count() <= MOST_BROADCAST:
        rates = F.broadcast(rates)
    same = [F.col(column) == F.col(f"_at_{name}") for name, column in keys.items()]
    lot = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    drawn = named.drop("rate").where("n_tokens > 0").join(rates, same)
    drawn = drawn.withColumn("copies", F.floor(F.col("rate") + lot)).where("copies > 0")
    return drawn.drop("_source", "_lang", *[f"_at_{name}" for name in keys])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for a mix with smoothed shares of sources, languages and topics."""
    docs = read_table(spark, data_dir, "documents")
    return sample_to_targets(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "rate", "copies")
