"""Nearest neighbours of vectors by Euclidean distance, from an index of cells.

Items are dealt to cells around some of them, chosen at random, and a query
searches the cells nearest to it.  How many it needs is measured, not guessed: a
few queries are first compared with all items, which shows in which cells their
true neighbours lie.  Cells are searched in blocks of bounded size on both sides,
so a cell with a large part of the items, such as copies of one image, is spread
over tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scalelab.session import fresh_path
from scalelab.sources.files import read_parquet, write_parquet

#: Items chosen as centres at most: they are sent to every task.
MAX_CELLS = 1024
#: Queries compared with all items to find how many cells to search.
TRIAL_QUERIES = 100
#: Rows of either side compared at once.
BLOCK_ROWS = 4_000
#: Vectors whose distances to all of a block or to all centres a task holds at a time.
STEP_ROWS = 250

FOUND = "query_id bigint, neighbour_id bigint, cell int, squared bigint"


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def in_steps(vectors: pd.Series) -> Iterator[np.ndarray]:
    """The vectors as matrices of few rows."""
    for at in range(0, len(vectors), STEP_ROWS):
        yield matrix(vectors.iloc[at : at + STEP_ROWS])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of both; exact for whole numbers."""
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


def nearest_in_block(queries: pd.DataFrame, items: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest items of each query, smaller ids first among equally near ones."""
    items = items.sort_values("id")
    vectors, k = matrix(items["vector"]), min(k, len(items))
    best = []
    for some in in_steps(queries["vector"]):
        squared = squared_distances(some, vectors).round().astype(np.int64)
        # Distance and place in one number, which leaves no ties.
        best.append(np.partition(squared * len(items) + np.arange(len(items)), k - 1, axis=1)[:, :k].ravel())
    squared, place = np.divmod(np.concatenate(best), len(items))
    return pd.DataFrame({
        "query_id": np.repeat(queries["id"].to_numpy(), k), "neighbour_id": items["id"].to_numpy()[place],
        "cell": items["cell"].to_numpy()[place], "squared": squared,
    })


def cells_by_distance(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.argsort(squared_distances(vectors, centres), axis=1, kind="stable")


def nearest_of_all(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the items found per query, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy("squared", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def cells_to_search(queries: DataFrame, items: DataFrame, centres: np.ndarray, k: int, recall: float) -> int:
    """Cells in which a share ``recall`` of the true neighbours lies, from some queries compared with all items."""
    trial = queries.orderBy(F.xxhash64("id"), "id").limit(TRIAL_QUERIES).toPandas()
    if trial.empty:
        return 1

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield nearest_in_block(trial, batch, k)

    true = nearest_of_all(items.mapInPandas(search, FOUND), k).toPandas()  # k rows per trial query
    order = dict(zip(trial["id"], cells_by_distance(centres, matrix(trial["vector"])).argsort(axis=1)))
    places = sorted(order[q][c] for q, c in zip(true["query_id"], true["cell"]))
    return int(places[int(np.ceil(recall * len(places))) - 1]) + 1


def nearest_neighbours(queries: DataFrame, items: DataFrame, k: int = 10, recall: float = 0.97, seed: int = 1) -> DataFrame:
    """(query_id, rank, neighbour_id, distance): the ``k`` nearest items of every query.

    Both tables are (id, vector) with different ids and vectors of whole numbers,
    all of one length.  Distances are exact; about ``recall`` of the nearest items
    are found.  Every query gets ``k`` rows, or one per item if there are fewer.
    """
    spark = items.sparkSession
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    total = items.count()
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, neighbour_id bigint, distance double")
    cells = max(1, min(MAX_CELLS, int(total**0.5)))
    chosen = items.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(cells).select("vector").toPandas()
    centres = np.unique(matrix(chosen["vector"]), axis=0)

    @F.pandas_udf("int")
    def nearest_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series([cell for some in in_steps(vectors) for cell in cells_by_distance(centres, some)[:, 0]])

    path = fresh_path(spark, "neighbour_index")
    write_parquet(items.select("id", "vector", nearest_cell("vector").alias("cell")), path)
    index = read_parquet(spark, path)
    sizes = np.zeros(len(centres), dtype=np.int64)
    for cell, n in index.groupBy("cell").count().collect():  # one row per cell
        sizes[cell] = n
    searched = cells_to_search(queries, index, centres, k, recall)

    @F.pandas_udf("array<int>")
    def near_cells(vectors: pd.Series) -> pd.Series:
        found = []
        for some in in_steps(vectors):
            order = cells_by_distance(centres, some)
            # More cells where the nearest ones hold fewer than k items.
            enough = (sizes[order].cumsum(axis=1) < k).sum(axis=1) + 1
            found += [cells[: max(searched, n)].copy() for cells, n in zip(order, enough)]
        return pd.Series(found)

    path = fresh_path(spark, "neighbour_queries")
    write_parquet(queries.select("id", "vector", F.explode(near_cells("vector")).alias("cell")), path)
    asked = read_parquet(spark, path)
    n_asked = np.zeros(len(centres), dtype=np.int64)
    for cell, n in asked.groupBy("cell").count().collect():
        n_asked[cell] = n

    def blocks(rows: np.ndarray) -> Column:
        """Number of blocks of the row's cell."""
        return F.lit([int(n) for n in np.maximum(1, -(-rows // BLOCK_ROWS))])[F.col("cell")]

    def deal(rows: DataFrame, own: str, own_rows: np.ndarray, other: str, other_rows: np.ndarray) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other."""
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), blocks(own_rows)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), blocks(other_rows) - 1))
        )

    keys = ["cell", "item_block", "query_block"]
    left = deal(asked, "query_block", n_asked, "item_block", sizes).groupBy(*keys)
    right = deal(index, "item_block", sizes, "query_block", n_asked).groupBy(*keys)

    def compare(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or items.empty:
            return pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")}, dtype="int64")
        return nearest_in_block(queries, items, k)

    found = nearest_of_all(left.cogroup(right).applyInPandas(compare, FOUND), k)
    return found.select("query_id", "rank", "neighbour_id", F.sqrt("squared").alias("distance"))
