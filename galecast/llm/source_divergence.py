"""How far the word use of the sources of a language lies apart.

A divergence between two sources is a sum over all terms, but it depends on a
term only through how often each source uses it. So terms are counted by those
two levels: a one-hot matrix with a column for each (source, level) is
multiplied by its transpose, block by block, which gives the joint table of
every pair of sources at once. Each cell of it is then priced once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.llm.storage import Scratch
from galecast.llm.tokens import utf8_slices
from galecast.session import ship_library

# Distinct terms a task holds before it passes their counts on.
HELD_TERMS = 400_000
# Rows of term counts multiplied in one task, terms in one product, and columns on each side of it.
PRODUCT_ROWS = 500_000
BLOCK_TERMS = 128
BLOCK_COLUMNS = 2048

# Terms are runs of ASCII letters, taken as lower case, and of bytes of other characters.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs), in parts to be added up: occurrences and documents with the term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (count, docs) in groups.items():
                n = len(count)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * n, pa.string()), "source": pa.array([source] * n, pa.string()),
                    "term": pa.array(list(count), pa.binary()).cast(pa.string()),
                    "count": pa.array(list(count.values()), pa.int64()),
                    "docs": pa.array([docs[t] for t in count], pa.int64())})
            groups.clear()

        for batch in batches:
            names, at = list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist())), 0
            for texts in utf8_slices(batch["text"]):
                for text, name in zip(texts, names[at:]):
                    terms = (text or b"").translate(_TERM_BYTES).split()
                    count, docs = groups[name]
                    count.update(terms)
                    docs.update(set(terms))
                at += len(texts)
                if sum(len(count) for count, _ in groups.values()) > HELD_TERMS:
                    yield from rows()
        yield from rows()

    return documents.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, count long, docs long")


def kept_terms(documents: DataFrame, least_docs: int) -> DataFrame:
    """(lang, source, term, count, lang_count, one) for terms in at least ``least_docs`` documents of a language.

    ``one`` is 1 on one row of each term and 0 on its others.
    """
    # Tasks have added up their own documents, so one shuffle by term serves all three steps.
    counts = term_counts(documents).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    # No more rows than the language has sources.
    term = Window.partitionBy("lang", "term")
    counts = counts.withColumns({
        "lang_count": F.sum("count").over(term), "lang_docs": F.sum("docs").over(term),
        "one": (F.row_number().over(term.orderBy("source")) == 1).cast("long")})
    return counts.where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs")


def level_products(sources: np.ndarray, levels: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """(source, level, other source, other level, number of terms) for all source pairs with source < other.

    The arguments give one use of a term each: source number, how often, and term number.
    """
    columns, column = np.unique(np.stack([sources, levels]), axis=1, return_inverse=True)
    column = column.reshape(-1)
    width = columns.shape[1]
    # Terms of like frequency share levels, so their blocks have few columns.
    total = np.bincount(terms, weights=levels)
    place = np.empty(len(total), dtype=np.int64)
    place[np.argsort(-total, kind="stable")] = np.arange(len(total))
    rows = place[terms]
    order = np.argsort(rows, kind="stable")
    rows, column = rows[order], column[order]
    cells, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    bounds = np.searchsorted(rows, np.arange(0, len(total) + BLOCK_TERMS, BLOCK_TERMS))
    for a, b in zip(bounds, bounds[1:]):
        used, at = np.unique(column[a:b], return_inverse=True)
        one_hot = np.zeros((BLOCK_TERMS, len(used)), dtype=np.float32)
        one_hot[rows[a:b] % BLOCK_TERMS, at.reshape(-1)] = 1
        for i in range(0, len(used), BLOCK_COLUMNS):
            for j in range(i, len(used), BLOCK_COLUMNS):
                product = one_hot[:, i:i + BLOCK_COLUMNS].T @ one_hot[:, j:j + BLOCK_COLUMNS]
                left, right = np.nonzero(product)
                first, second = used[left + i], used[right + j]
                pair = columns[0, first] < columns[0, second]
                cells.append((first * width + second)[pair])
                numbers.append(product[left, right].astype(np.int64)[pair])
    cell, inverse = np.unique(np.concatenate(cells), return_inverse=True)
    number = np.zeros(len(cell), dtype=np.int64)
    np.add.at(number, inverse.reshape(-1), np.concatenate(numbers))
    return *columns[:, cell // width], *columns[:, cell % width], number


def joint_tables(kept: DataFrame, parts: int) -> DataFrame:
    """(lang, source, level, other, other_level, terms) for levels above 0 and source < other."""
    def run(table: pa.Table) -> pa.Table:
        names = table["source"].combine_chunks().dictionary_encode()
        terms = table["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        # Numbers in order of name, so that every task puts a pair the same way round.
        by_name = sorted(range(len(names.dictionary)), key=lambda i: names.dictionary[i].as_py().encode())
        number = np.argsort(by_name)
        source, level, other, other_level, n = level_products(
            number[names.indices.to_numpy()], table["count"].to_numpy(), terms)
        ordered = names.dictionary.take(pa.array(by_name, pa.int64()))
        return pa.table({
            "lang": pa.repeat(table["lang"][0], len(n)), "source": ordered.take(pa.array(source)), "level": level,
            "other": ordered.take(pa.array(other)), "other_level": other_level, "terms": n})

    return (kept.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts))).select(
        "lang", "part", "source", "term", "count").groupBy("lang", "part")
        .applyInArrow(run, "lang string, source string, level long, other string, other_level long, terms long")
        .groupBy("lang", "source", "level", "other", "other_level").agg(F.sum("terms").alias("terms")))


def _share(count, occurrences, terms):
    """Smoothed share of a term in parts of a thousand million, at least 1."""
    return F.expr(f"1 + (CAST(1000000000 AS DECIMAL(12,0)) * CAST({count} + 1 AS DECIMAL(20,0))) "
                  f"div ({occurrences} + {terms})")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def source_divergence(documents: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Takes ``lang``, ``source`` and ``text``; nulls count as empty. With p and q
    as smoothed shares of a term, its distance is floor((p - q)^2 / q). Part
    ``pair`` sums it over all kept terms for each other source of the language;
    part ``term`` lists the ``top_terms`` terms that a source uses more than
    its language does. Values are whole numbers and exact. Ranks go by value,
    then by name. An empty table gives no rows; repeated rows count each time.
    """
    ship_library(documents.sparkSession)
    scratch = Scratch(documents.sparkSession, "source-divergence")
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                               for c in ("lang", "source", "text")])
    kept = scratch.store(kept_terms(named, least_docs), "terms")
    langs = kept.groupBy("lang").agg(F.sum("one").alias("v"), F.sum("count").alias("lang_n"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = (named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["n", "v", "lang_n"]))
    # Shares of a term that a group doesn't use; a group without any kept term has none to compare.
    groups = scratch.store(groups.withColumn("unused", F.when(F.col("v") > 0, _share("0", "n", "v"))), "groups")

    others = groups.select("lang", F.col("source").alias("item"), F.col("n").alias("item_n"),
                           F.col("unused").alias("item_unused"))
    pairs = groups.join(others, "lang").where("source <> item")
    nothing = _distance("unused", "item_unused")
    plain = pairs.select("lang", "source", "item", F.expr(f"v * CAST({nothing} AS DECIMAL(38,0))").alias("value"))

    # Terms used by one group of a pair are first taken as unused by the other; the joint cells then correct that.
    levels = scratch.store(kept.groupBy("lang", "source", "count").agg(F.count(F.lit(1)).alias("terms")), "levels")
    one_sided = pairs.join(levels, ["lang", "source"]).withColumn("p", _share("count", "n", "v"))
    there = f"{_distance('p', 'item_unused')} - {nothing}"
    back = f"{_distance('item_unused', 'p')} - {_distance('item_unused', 'unused')}"
    priced = F.array(*[F.struct(F.col(a).alias("source"), F.col(b).alias("item"), F.expr(
        f"terms * CAST({value} AS DECIMAL(38,0))").alias("value"))
        for a, b, value in (("source", "item", there), ("item", "source", back))])
    one_sided = one_sided.select("lang", F.inline(priced))

    cells = joint_tables(kept, max(1, kept.count() // PRODUCT_ROWS)).withColumnRenamed("other", "item")
    cells = cells.join(pairs, ["lang", "source", "item"]).withColumns({
        "p": _share("level", "n", "v"), "q": _share("other_level", "item_n", "v")})

    def correction(p: str, q: str, p0: str, q0: str) -> str:
        return f"{_distance(p, q)} - {_distance(p, q0)} - {_distance(p0, q)} + {_distance(p0, q0)}"

    both = F.array(*[F.struct(F.col(a).alias("source"), F.col(b).alias("item"), F.expr(
        f"terms * CAST({value} AS DECIMAL(38,0))").alias("value")) for a, b, value in (
            ("source", "item", correction("p", "q", "unused", "item_unused")),
            ("item", "source", correction("q", "p", "item_unused", "unused")))])
    two_sided = cells.select("lang", F.inline(both))

    by_pair = plain.unionByName(one_sided).unionByName(two_sided).groupBy("lang", "source", "item").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value")).withColumn("part", F.lit("pair"))
    by_term = kept.join(groups, ["lang", "source"]).withColumns({
        "p": _share("count", "n", "v"), "q": _share("lang_count", "lang_n", "v")}).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"),
        F.lit("term").alias("part"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [by_pair.withColumn("rank", F.row_number().over(best)),
              by_term.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)]
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked[0].select(columns).union(ranked[1].select(columns))


def corpus_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of a folder's documents."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
