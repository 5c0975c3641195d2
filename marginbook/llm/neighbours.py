"""Approximate nearest-neighbour search by cosine similarity, over any number of vectors.

All vectors share one Gaussian projection and one kd-tree. The top levels of the tree are fitted on
a sample and partition the vectors into regions; the lower levels are built in the task that
searches a region (see :mod:`marginbook.llm.projection_index`). An oversized region, such as one
skewed by many duplicates of a vector, is salted by id into several shards.

A query first searches one shard of its own region to get an initial stopping radius. It then
searches only the regions whose bounding boxes lie within that radius. A shard is replicated only if
it receives too many queries for one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    row_number,
    size,
    xxhash64,
)

from marginbook.llm.projection_index import (
    ProjectionIndex,
    KdTreePartitioner,
    chi_square_quantile,
    project,
    stopping_radius,
)
from marginbook.llm.tasks import broadcast_by_value
from marginbook.operators.relational import (
    join_lookup,
    get_latest_records,
    union_by_name,
)
from marginbook.sources.files import materialize

# Maximum depth of the kd-tree partitioner, and the number of vectors sampled per region to fit it.
MAX_LEVELS = 14
SAMPLE_PER_REGION = 32

_SHARD_KEY = ["dimension", "region", "salt"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    values = pa.chunked_array(lists).combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(lists), width)


def _project_vectors(vectors: DataFrame, n_projections: int, seed: int) -> DataFrame:
    """Drop invalid vectors, deduplicate by id, and add ``dimension`` and projected ``point``."""

    def project_batch(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        points = np.empty((len(lengths), n_projections))
        for indices in (
            np.flatnonzero(lengths == length) for length in np.unique(lengths)
        ):
            points[indices] = project(
                _to_matrix(embeddings.take(indices)), n_projections, seed
            )
        return pa.array(list(points), pa.list_(pa.float64()))

    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    df = get_latest_records(df, ["vec_id"], ["embedding"]).withColumn(
        "dimension", size("embedding")
    )
    return materialize(
        df.withColumn("point", arrow_udf(project_batch, "array<double>")("embedding"))
    )


def _with_region(df: DataFrame, partitioner: KdTreePartitioner) -> DataFrame:
    def assign_regions(points: pa.Array) -> pa.Array:
        return pa.array(partitioner.regions(_to_matrix(points)))

    return df.withColumn("region", arrow_udf(assign_regions, "long")("point"))


def _compute_bounding_boxes(
    vectors: DataFrame, n_projections: int, shard_rows: int
) -> DataFrame:
    """Compute each region's ``n_shards`` and its bounding box corners, ``low`` and ``high``."""
    axes = [col("point")[axis] for axis in range(n_projections)]
    corners = array(*map(F.min, axes)).alias("low"), array(*map(F.max, axes)).alias(
        "high"
    )
    n_shards = ceil(count("*") / shard_rows).alias("n_shards")
    return materialize(vectors.groupBy("region").agg(n_shards, *corners))


def _candidate_regions(
    boxes: DataFrame, n_projections: int, chi2_quantile: float
) -> Column:
    """Return the regions within a query's stopping radius, given its k-th best score ``floor``."""
    table = boxes.toArrow()
    corners = (_to_matrix(table[name], n_projections) for name in ("low", "high"))
    boxes_bc = broadcast_by_value(
        boxes.sparkSession, (table["region"].to_numpy(), *corners)
    )

    def find_regions(points: pa.Array, min_scores: pa.Array) -> pa.Array:
        (regions, lows, highs), radii = boxes_bc.value, stopping_radius(
            min_scores.to_numpy(), chi2_quantile
        )
        sq_dists = (
            ((np.clip(point, lows, highs) - point) ** 2).sum(1)
            for point in _to_matrix(points)
        )
        candidates = [
            regions[sq_dist <= radius] for sq_dist, radius in zip(sq_dists, radii)
        ]
        return pa.array(candidates, pa.list_(pa.int64()))

    return arrow_udf(find_regions, "array<long>")("point", "floor")


def _search_shard(settings: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
    if not (len(shard) and len(block)):
        return _RESULT_SCHEMA.empty_table()
    k, chi2_quantile, n_projections, seed = settings
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"])
    index = ProjectionIndex(shard["vec_id"].to_numpy(), vectors, n_projections, seed)
    queries = zip(query_ids, _to_matrix(block["embedding"]), block["floor"].to_numpy())
    ids, scores = zip(
        *(
            index.search(*query, k, chi2_quantile, min_score)
            for *query, min_score in queries
        )
    )
    repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.table(
        [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )


def _visit(
    shards: DataFrame, visits: DataFrame, block_rows: int, settings: tuple
) -> DataFrame:
    """Search each shard for the queries routed to it, up to about ``block_rows`` per task."""
    block_counts = visits.groupBy(*_SHARD_KEY).agg(
        ceil(count("*") / block_rows).alias("n_blocks")
    )
    block_counts = materialize(block_counts)
    columns = [*_SHARD_KEY, "vec_id", "embedding"]
    all_blocks = "explode(sequence(1, n_blocks)) block"
    hashed_block = "pmod(xxhash64(vec_id), n_blocks) + 1 block"
    replicas = join_lookup(shards, block_counts, _SHARD_KEY).selectExpr(
        *columns, all_blocks
    )
    query_blocks = join_lookup(visits, block_counts, _SHARD_KEY).selectExpr(
        *columns, "floor", hashed_block
    )

    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_shard(settings, shard, queries)

    cogrouped = replicas.groupBy(*_SHARD_KEY, "block").cogroup(
        query_blocks.groupBy(*_SHARD_KEY, "block")
    )
    return cogrouped.applyInArrow(search, "query_id long, vec_id long, score double")


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    confidence: float = 0.98,
    n_projections: int = 12,
    shard_rows: int = 20_000,
    block_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` vectors nearest to each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each true neighbour is
    found with a probability of at least ``confidence``. Scores are exact cosine similarities in
    double precision, and ties go to the smaller id. A query never matches itself, and gets fewer
    than ``k`` rows only if there are fewer candidates.

    Rows with a null id, or whose vector is null, empty, zero or has a null or non-finite component,
    are dropped. Rows are deduplicated by id, keeping the vector that sorts last. Only vectors of
    the same dimension are compared. If either input is empty, the result is empty.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and confidence between 0 and 1")
    chi2_quantile = chi_square_quantile(confidence, n_projections)
    vectors, queries = (
        _project_vectors(df, n_projections, seed) for df in (vectors, queries)
    )
    # Region sizes are uneven, so target at most half a shard per region.
    n_levels = min((2 * vectors.count() // shard_rows).bit_length(), MAX_LEVELS)
    sample = vectors.select("vec_id", "point").orderBy(xxhash64("vec_id"))
    sample = sample.limit(SAMPLE_PER_REGION << n_levels).toArrow()
    partitioner = KdTreePartitioner(
        _to_matrix(sample["point"], n_projections), n_levels
    )
    vectors, queries = (_with_region(df, partitioner) for df in (vectors, queries))
    boxes = _compute_bounding_boxes(vectors, n_projections, shard_rows)
    shard_counts = broadcast(boxes.select("region", "n_shards"))
    settings = k, chi2_quantile, n_projections, seed

    salt = expr("pmod(hash(vec_id), coalesce(n_shards, 1))")
    shards = vectors.join(shard_counts, "region").withColumn("salt", salt)
    queries = (
        queries.join(shard_counts, "region", "left")
        .withColumn("salt", salt)
        .drop("n_shards")
    )
    initial_probes = queries.withColumn("floor", lit(-np.inf))
    initial_matches = materialize(
        _select_top_k(_visit(shards, initial_probes, block_rows, settings), k)
    )

    min_scores = initial_matches.filter(f"rank = {k}").selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded = queries.join(min_scores, "vec_id", "left").fillna(-np.inf, "floor")
    bounded = bounded.withColumn("home", array("region", "salt"))
    routed = bounded.withColumn(
        "reach", _candidate_regions(boxes, n_projections, chi2_quantile)
    )
    probes = routed.withColumn("region", explode_outer("reach")).join(
        shard_counts, "region"
    )
    probes = probes.withColumn("salt", explode(expr("sequence(0, n_shards - 1)")))
    other_matches = _visit(
        shards, probes.filter("array(region, salt) != home"), block_rows, settings
    )
    return _select_top_k(union_by_name(initial_matches, other_matches), k)
