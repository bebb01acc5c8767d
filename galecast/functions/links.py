"""Groups of linked values, for link lists of any length and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.session import ensure_checkpoint_dir


def smallest_linked(links: DataFrame) -> DataFrame:
    """(``node``, ``root``): for every linked value the smallest one it reaches over links (``a``, ``b``).

    Every value hands its smallest neighbour to its other neighbours, in turn
    to the larger and to the smaller ones. That keeps all groups, and even a
    long chain shrinks to a star around its smallest value in few rounds. Each
    round is checkpointed, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def pairs(df: DataFrame, *ends: tuple[str, str], names=("a", "b")) -> DataFrame:
        both = F.explode(F.array(*[F.struct(*[F.col(e).alias(n) for e, n in zip(end, names)]) for end in ends]))
        return df.select(both.alias("_pair")).select("_pair.*")

    def hand_on(down: DataFrame, to_larger: bool) -> DataFrame:
        # ``down`` runs from each value to smaller ones.
        seen = pairs(down, ("a", "b"), ("b", "a")) if to_larger else down
        least = seen.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("_m", "a").alias("_m"))
        passed = seen.join(least, "a")
        passed = pairs(passed.where("b > a"), ("b", "_m")) if to_larger else pairs(passed, ("b", "_m"), ("a", "_m"))
        return passed.where("a > b").distinct()

    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    while True:
        moved = hand_on(hand_on(down, True), False).checkpoint()
        settled = moved.count() == down.count() and moved.join(down, ["a", "b"], "left_anti").isEmpty()
        down = moved
        if settled:
            break
    return pairs(down, ("a", "b"), ("b", "b"), names=("node", "root")).distinct()
