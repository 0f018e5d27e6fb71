"""Mix document sources to target weights by Poisson replication.

Every source gets a repetition rate that brings its share of the text to its
target weight. A document's number of copies is a Poisson draw with that rate,
inverted from a number in [0, 1) that is hashed from the document and a seed:
the same input and seed give the same mixture, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.session import cut_lineage

# A rate above this is drawn as a sum of several Poisson numbers of equal rate.
PIECE_RATE = 8.0
# Terms of the distribution table; with a rate of 8 the rest has a chance below 1e-40.
TERMS = 80
# Source tables up to this many rows are sent to every task; larger ones are shuffled.
BROADCAST_SOURCES = 20_000
# Mean number of copies that a document gets at most, however small its source is.
MOST_COPIES = 10_000.0


def source_rates(
    documents: DataFrame,
    weights: dict[str | None, float] | None = None,
    epochs: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """The mean number of copies per document that brings each source to its weight.

    The mixture has ``epochs`` times the text of the input. Weights are
    relative; a source without one is left out of the mixture. Without
    ``weights`` all sources weigh the same. No rate exceeds ``most_copies``: a
    source too small for its weight gets that many, and the others share what it
    leaves. Columns: source, weight, rate.
    """
    totals = documents.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).alias("bytes")
    )
    totals = cut_lineage(totals, "source-bytes")
    if weights is None:
        weighted = totals.withColumn("weight", F.lit(1.0))
    else:
        table = documents.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "name STRING, weight DOUBLE")
        weighted = totals.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name").where("weight > 0")
    all_weights = weighted.agg(F.sum("weight")).first()[0] or 1.0
    all_bytes = totals.agg(F.sum("bytes")).first()[0] or 0
    share = F.col("weight") / all_weights
    size = free = float(epochs) * all_bytes
    while True:
        # ``free`` is what the mixture would have if no source were at the limit; it grows until the size is right.
        rate = share * free / F.col("bytes")
        sums = weighted.agg(
            F.sum(F.when(rate > most_copies, F.col("bytes") * most_copies)).alias("limited"),
            F.sum(F.when(rate <= most_copies, share)).alias("share"),
        ).first()
        wanted = (size - (sums["limited"] or 0)) / (sums["share"] or 1)
        if not sums["limited"] or not sums["share"] or wanted <= free * (1 + 1e-9):
            return weighted.select("source", share.alias("weight"), F.least(rate, F.lit(float(most_copies))).alias("rate"))
        free = wanted


def copies(key: Column, pieces: Column, cumulative: Column) -> Column:
    """A Poisson number: the sum over ``pieces`` draws inverted from ``cumulative`` chances."""

    def draw(total: Column, piece: Column) -> Column:
        # 53 bits of the hash as a number in [0, 1).
        uniform = F.shiftrightunsigned(F.xxhash64(key, piece), 11) / F.lit(float(2**53))
        return total + F.size(F.filter(cumulative, lambda chance: chance <= uniform))

    return F.aggregate(F.sequence(F.lit(1), pieces), F.lit(0), draw)


def mix_sources(
    documents: DataFrame,
    weights: dict[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """Documents repeated to the target weights, in a global random order.

    Returns the columns of ``documents`` plus copy (1, 2, ...) and shuffle_key;
    rows are dealt to partitions by the key and sorted by it inside them.

    - A null source is a source of its own, under the key None in ``weights``.
    - A null or empty text counts as one byte, so a source of empty texts has a finite rate.
    - Documents have at most ``most_copies`` copies on average (see ``source_rates``).
    - Repeated rows draw the same number; rows that differ in id or text draw independently.
    - Columns named copy or shuffle_key are replaced. An empty table gives no rows.
    """
    piece = F.col("rate") / F.col("pieces")
    terms = F.sequence(F.lit(1), F.lit(TERMS))
    # State of the running sum: (chance of k, list of chances of at most k).
    chances = F.aggregate(
        terms,
        F.struct(F.exp(-piece).alias("p"), F.array(F.exp(-piece)).alias("all")),
        lambda s, k: F.struct(
            (s["p"] * piece / k).alias("p"),
            F.concat(s["all"], F.array(F.element_at(s["all"], -1) + s["p"] * piece / k)).alias("all"),
        ),
        lambda s: s["all"],
    )
    rates = (
        source_rates(documents, weights, epochs, source_col, text_col, most_copies)
        .withColumn("pieces", F.greatest(F.lit(1), F.ceil(F.col("rate") / PIECE_RATE)).cast("int"))
        .select(F.col("source").alias("mix_source"), "pieces", chances.alias("cumulative"))
    )
    rates = cut_lineage(rates, "mixing-rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    columns = [c for c in documents.columns if c not in ("copy", "shuffle_key")]
    repeated = (
        documents.select(*columns, key.alias("draw_key"))
        .join(rates, F.col(source_col).eqNullSafe(F.col("mix_source")))
        .withColumn("copies", copies(F.col("draw_key"), F.col("pieces"), F.col("cumulative")))
        .where("copies > 0")
        .select(*columns, "draw_key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("shuffle_key", F.xxhash64("draw_key", "copy", F.lit("order")))
        .select(*columns, "copy", "shuffle_key")
    )
    return repeated.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
