"""County vectors: validation, the searchable table, and similarity searches.

Exact searches run on the blocked NumPy engine in
``galecast.functions.blocks``: candidates come out of each block pair as a
local top k, and a ``row_number`` window per query (planned as a bounded
``WindowGroupLimit``) picks the final ranks with exact tie-breaking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.config import EMBEDDING_DIM, KEY
from galecast.functions.blocks import cosine_top_k, similarity_links
from galecast.functions.cells import SAMPLE_VECTORS, VectorCells
from galecast.session import ensure_checkpoint_dir

Q_KEY = ["q_fips", "q_name", "q_state"]
B_KEY = ["b_fips", "b_name", "b_state"]


def embedding_status(vec="embedding", dim: int = EMBEDDING_DIM):
    v = F.col(vec)
    return (F.when(v.isNull(), "FAILED").when(F.size(v) != dim, "INVALID_DIMENSION")
            .otherwise("SUCCESS"))


def context_embedding_status(vectors: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Stored context vectors flagged as missing, of the wrong width, or fine."""
    c = vectors.where(F.col("kind") == "context")
    return c.select("vector_id", *KEY, "created_at",
                    F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("int").alias("dims"),
                    embedding_status("embedding", dim).alias("embedding_status"))


def vector_norm(vec="embedding"):
    return F.sqrt(F.aggregate(F.col(vec), F.lit(0.0), lambda acc, x: acc + x * x))


def vector_quality_summary(vectors: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Per vector kind: missing, wrong-width, all-zero, off-unit and superseded vectors."""
    v = F.col("embedding")
    right = v.isNotNull() & (F.size(v) == dim)
    zero = right & F.forall(v, lambda x: x == 0)
    norm = vector_norm()
    flags = {
        "null_vectors": v.isNull(),
        "wrong_width": v.isNotNull() & (F.size(v) != dim),
        "zero_vectors": zero,
        "off_unit": right & ~zero & ((norm < 0.99) | (norm > 1.01)),
    }
    # Vectors become flags before any shuffle; then calls are counted, counties and kinds summed.
    flagged = vectors.select("kind", *KEY, "created_at", "vector_id", *[f.alias(name) for name, f in flags.items()])
    calls = flagged.groupBy("kind", *KEY, "created_at", "vector_id").agg(
        F.count(F.lit(1)).alias("vectors"), *[F.count_if(name).alias(name) for name in flags])
    counties = calls.groupBy("kind", *KEY).agg(
        F.sum("vectors").alias("vectors"), *[F.sum(name).alias(name) for name in flags],
        F.max(F.struct("created_at", "vector_id", "vectors"))["vectors"].alias("_latest"))
    return counties.groupBy("kind").agg(
        F.sum("vectors").alias("vectors"), *[F.sum(name).alias(name) for name in flags],
        F.sum(F.col("vectors") - F.col("_latest")).alias("superseded"), F.count(F.lit(1)).alias("counties"))


def complete_embeddings(vectors: DataFrame, prep: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One searchable row per county with a risk vector: latest vectors and profile fields."""
    # The latest calls are found by id, so only their own wide vectors are shuffled.
    latest = vectors.where(F.col("kind").isin("risk", "context")).groupBy(*KEY, "kind").agg(
        F.max(F.struct("created_at", "vector_id"))["vector_id"].alias("vector_id")).select("vector_id")
    current = vectors.join(latest, "vector_id", "left_semi")

    def vector(kind):
        return F.first(F.when(F.col("kind") == kind, F.col("embedding")), ignorenulls=True)

    agg = current.groupBy(*KEY).agg(
        vector("risk").alias("risk_embedding_vector"), vector("context").alias("context_embedding_vector"),
        F.max(F.col("kind") == "risk").alias("_risk")).where("_risk").drop("_risk")
    r, c = F.col("risk_embedding_vector"), F.col("context_embedding_vector")
    valid = (r.isNotNull() & (F.size(r) == dim) & c.isNotNull() & (F.size(c) == dim)
             & F.exists(r, lambda x: x != 0))
    agg = agg.withColumn("has_valid_embeddings", F.coalesce(valid, F.lit(False)))
    p = prep.select(*KEY, "risk_summary", "preliminary_risk_classification", "total_historical_damage")
    return agg.join(p, KEY, "left").select(
        *KEY, "risk_embedding_vector", "context_embedding_vector", "has_valid_embeddings",
        "risk_summary", "preliminary_risk_classification", "total_historical_damage")


def _stored(df: DataFrame) -> DataFrame:
    """Materialise a county-sized table once in the shared checkpoint folder.

    The search reads its base three times (queries, candidates, returned
    fields); storing it keeps the upstream profile from being rebuilt each time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _ranked_search(requests: DataFrame, base: DataFrame, vec: str, k: int = 10) -> DataFrame:
    """Per request: first ``k`` base counties by rounded cosine distance then triple; self dropped after."""
    base = _stored(base.select(*KEY, vec, "preliminary_risk_classification", "risk_summary"))
    b = base.select(*[F.col(a).alias(b) for a, b in zip(KEY, B_KEY)], F.col(vec).alias("_bv"),
                    F.size(vec).alias("_dim"))
    qv = base.select(*[F.col(a).alias(b) for a, b in zip(KEY, Q_KEY)], F.col(vec).alias("_qv"),
                     F.size(vec).alias("_dim"))
    # Searches are done once per distinct target county, then fanned out to the requests.
    targets = requests.select(*[F.col(a).alias(b) for a, b in zip(KEY, Q_KEY)]).distinct()
    targets = targets.join(qv, Q_KEY)
    cand = cosine_top_k(targets, b, Q_KEY, B_KEY, "_qv", "_bv", k, pkey=["_dim"])
    w = Window.partitionBy(*Q_KEY).orderBy("distance", *B_KEY)
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = top.where(~((F.col("q_fips") == F.col("b_fips")) & (F.col("q_name") == F.col("b_name"))
                      & (F.col("q_state") == F.col("b_state"))))
    req = requests.select("request_id", *[F.col(a).alias(b) for a, b in zip(KEY, Q_KEY)])
    info = base.select(*[F.col(a).alias(b) for a, b in zip(KEY, B_KEY)],
                       "preliminary_risk_classification", "risk_summary")
    out = req.join(top, Q_KEY).join(info, B_KEY, "left")
    return out.select(
        "request_id", F.col("rank").cast("int"),
        F.col("q_name").alias("query_county_name"), F.col("q_state").alias("query_state"),
        F.col("b_fips").alias("similar_county_fips"), F.col("b_name").alias("similar_county_name"),
        F.col("b_state").alias("similar_county_state"),
        F.col("similarity").alias("similarity_score"),
        F.col("preliminary_risk_classification").alias("similar_risk_class"),
        F.col("risk_summary").alias("similar_risk_summary"),
    )


def valid_base(complete: DataFrame) -> DataFrame:
    return complete.where(F.col("has_valid_embeddings"))


def similar_counties(requests: DataFrame, complete: DataFrame, k: int = 10) -> DataFrame:
    """Nearest counties by risk-vector cosine distance for each search request."""
    return _ranked_search(requests, valid_base(complete), "risk_embedding_vector", k)


def _pairs_output(cand: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy(*Q_KEY).orderBy("distance", *B_KEY)
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(
        F.col("q_fips").alias("county_fips"), F.col("q_name").alias("county_name"),
        F.col("q_state").alias("state"), F.col("rank").cast("int"),
        F.col("b_fips").alias("neighbour_fips"), F.col("b_name").alias("neighbour_name"),
        F.col("b_state").alias("neighbour_state"), "similarity")


def _sides(base: DataFrame, vec: str):
    q = base.select(*[F.col(a).alias(b) for a, b in zip(KEY, Q_KEY)], F.col(vec).alias("_qv"),
                    F.size(vec).alias("_dim"))
    b = base.select(*[F.col(a).alias(b) for a, b in zip(KEY, B_KEY)], F.col(vec).alias("_bv"),
                    F.size(vec).alias("_dim"))
    return q, b


def all_pairs_similar_counties(complete: DataFrame, k: int = 10) -> DataFrame:
    """Exact ten nearest other counties for every valid county."""
    q, b = _sides(_stored(valid_base(complete).select(*KEY, "risk_embedding_vector")), "risk_embedding_vector")
    cand = cosine_top_k(q, b, Q_KEY, B_KEY, "_qv", "_bv", k, pkey=["_dim"],
                        exclude=list(zip(Q_KEY, B_KEY)))
    return _pairs_output(cand, k)


def approx_similar_counties(complete: DataFrame, k: int = 10, recall: float = 0.995) -> DataFrame:
    """Approximate ten nearest counties for every valid county.

    Vectors are kept in cells around centres, and each county is compared only
    with those of the cells nearest to it. A bounded sample decides where the
    centres lie and how many cells must be read for ``recall`` of its own
    nearest neighbours to be found. Returned similarities are exact.
    """
    base = _stored(valid_base(complete).select(*KEY, "risk_embedding_vector"))
    n = base.count()
    share = F.shiftrightunsigned(F.xxhash64(*KEY), 11) / F.lit(float(1 << 53))
    sample = base.where(share < SAMPLE_VECTORS / max(n, 1)).limit(2 * SAMPLE_VECTORS).collect()
    q, b = _sides(base, "risk_embedding_vector")
    if sample:
        cells = VectorCells.fit([r["risk_embedding_vector"] for r in sorted(sample, key=lambda r: tuple(r[:3]))],
                                n, k, recall)
        q = q.withColumn("_cell", F.explode(cells.nearest("_qv", cells.read)))
        b = b.withColumn("_cell", F.explode(cells.nearest("_bv", 1)))
    else:
        q, b = q.withColumn("_cell", F.lit(0)), b.withColumn("_cell", F.lit(0))
    cand = cosine_top_k(q, b, Q_KEY, B_KEY, "_qv", "_bv", k, pkey=["_dim", "_cell"],
                        exclude=list(zip(Q_KEY, B_KEY)))
    return _pairs_output(cand, k)


def connected_components(edges: DataFrame, nodes: DataFrame, label_cols: list[str],
                         checkpoint_every: int = 4) -> DataFrame:
    """Smallest label per connected component by iterative min-label propagation.

    ``nodes`` has a ``node`` column and the label columns; ``edges`` has
    ``src`` and ``dst`` node values. Each round moves every node's label to
    the smallest label among itself and its neighbours; the loop ends when a
    round changes nothing. Lineage is cut with ``checkpoint()`` in the shared
    checkpoint folder every few rounds.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    # Edges are computed once and stored; every round re-reads them.
    und = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).checkpoint()
    labels = nodes.select("node", F.struct(*label_cols).alias("label")).checkpoint()
    rnd = 0
    previous = None
    while True:
        rnd += 1
        incoming = und.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label", F.lit(False).alias("own"))
        mine = labels.select("node", "label", F.lit(True).alias("own"))
        new = mine.unionByName(incoming).groupBy("node").agg(
            F.min("label").alias("label"), F.max(F.when(F.col("own"), F.col("label"))).alias("_old"))
        new = new.withColumn("_changed", F.col("label") != F.col("_old")).drop("_old")
        new = new.checkpoint() if rnd % checkpoint_every == 0 else new.cache()
        changed = new.where("_changed").limit(1).count()
        if previous is not None:
            previous.unpersist()
        labels = previous = new.drop("_changed")
        if changed == 0:
            return labels


def similarity_groups(complete: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Families of counties linked by chains of risk-vector cosine >= ``threshold``."""
    base = _stored(valid_base(complete).select(*KEY, F.col("risk_embedding_vector").alias("v"),
                                               F.size("risk_embedding_vector").alias("_dim")))
    links = similarity_links(base, KEY, "v", threshold, pkey=["_dim"])
    edges = links.select(F.struct(*[F.col(f"src_{c}").alias(c) for c in KEY]).alias("src"),
                         F.struct(*[F.col(f"dst_{c}").alias(c) for c in KEY]).alias("dst"))
    nodes = base.select(F.struct(*KEY).alias("node"), "state", "county_name", "county_fips")
    labels = connected_components(edges, nodes, ["state", "county_name", "county_fips"])
    sized = labels.withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy("label")))
    return sized.select(
        F.col("node.county_fips").alias("county_fips"), F.col("node.county_name").alias("county_name"),
        F.col("node.state").alias("state"),
        F.col("label.county_fips").alias("group_fips"), F.col("label.county_name").alias("group_name"),
        F.col("label.state").alias("group_state"), F.col("group_size").cast("long"))


def vector_neighbours(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Exact top-``k`` cosine neighbours of every stored vector among all the others."""
    v = vectors.select(
        F.monotonically_increasing_id().alias("_row"), "vec_id", "label", F.col("embedding").alias("v"))
    v = v.where(F.col("v").isNotNull() & (F.size("v") > 0) & F.exists("v", lambda x: x != 0))
    # Both sides of the search must see the same row numbers, so the rows are stored once.
    v = _stored(v.withColumn("_dim", F.size("v")))
    q = v.select("_dim", F.col("_row").alias("q_row"), F.col("vec_id").alias("q_id"),
                 F.col("label").alias("q_label"), F.col("v").alias("_qv"))
    b = v.select("_dim", F.col("_row").alias("b_row"), F.col("vec_id").alias("b_id"),
                 F.col("label").alias("b_label"), F.col("v").alias("_bv"))
    cand = cosine_top_k(q, b, ["q_row", "q_id", "q_label"], ["b_row", "b_id", "b_label"],
                        "_qv", "_bv", k, pkey=["_dim"], exclude=[("q_row", "b_row")], ties=["b_id", "b_row"])
    w = Window.partitionBy("q_row").orderBy("distance", "b_id", "b_row")
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(F.col("q_id").alias("vec_id"), F.col("rank").cast("int"),
                      F.col("b_id").alias("neighbour_id"), "similarity",
                      (F.col("q_label") == F.col("b_label")).alias("same_label"))


def _hashed_vectors(prep: DataFrame, dim: int) -> DataFrame:
    texts = prep.select(*KEY, F.lit("risk").alias("kind"), F.col("risk_summary").alias("text")).unionByName(
        prep.select(*KEY, F.lit("context").alias("kind"), F.col("risk_context").alias("text")))
    texts = texts.where(F.col("text").isNotNull() & (F.length("text") > 0))
    tokens = F.filter(F.split(F.lower("text"), "[^\\p{L}\\p{N}]+"), lambda t: t != "")
    t = texts.select(*KEY, "kind", tokens.alias("toks")).withColumn("tokens", F.size("toks").cast("int"))
    ex = t.select(*KEY, "kind", "tokens", F.explode_outer("toks").alias("tok"))
    h = F.md5(F.col("tok"))
    ex = ex.withColumns({
        "bucket": F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("long"), F.lit(dim)).cast("int"),
        "sign": F.when(F.conv(F.substring(h, 9, 1), 16, 10).cast("int") % 2 == 0, 1.0).otherwise(-1.0),
    })
    per_bucket = ex.groupBy(*KEY, "kind", "tokens", "bucket").agg(
        F.sum(F.when(F.col("tok").isNotNull(), F.col("sign")).otherwise(0.0)).alias("val"))
    # The norm comes from the sparse entries in the same aggregate, so the dense
    # vector is built once per text and divided by a plain column.
    per_text = per_bucket.groupBy(*KEY, "kind", "tokens").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("bucket").isNotNull(),
                                                 F.struct("bucket", "val")))).alias("m"),
        F.sqrt(F.sum(F.col("val") * F.col("val"))).alias("norm"))
    scale = F.when(F.col("norm") > 0, F.col("norm")).otherwise(F.lit(1.0))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                        lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)) / scale)
    return per_text.select(*KEY, "kind", "tokens", dense.alias("embedding"), "norm")


def hashed_text_embeddings(prep: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Signed feature-hashing vectors of risk summaries and context paragraphs.

    Tokens are lower-cased runs of Unicode letters and digits. Each token's
    MD5 picks a bucket (first 8 hex digits mod ``dim``) and a sign (parity of
    the ninth hex digit); vectors are scaled to unit length. This measures
    word overlap, not meaning. All steps are built-in expressions.
    """
    return _hashed_vectors(prep, dim).drop("norm")


def hashed_similar_counties(requests: DataFrame, prep: DataFrame, k: int = 10,
                            dim: int = EMBEDDING_DIM) -> DataFrame:
    """The similar-county search on hashed risk-summary vectors."""
    prep = _stored(prep)
    h = _hashed_vectors(prep, dim).where((F.col("kind") == "risk") & (F.col("norm") > 0)).drop("norm")
    base = h.join(prep.select(*KEY, "preliminary_risk_classification", "risk_summary"), KEY)
    return _ranked_search(requests, base.withColumnRenamed("embedding", "risk_embedding_vector"),
                          "risk_embedding_vector", k)
