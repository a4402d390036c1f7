"""A block-partitioned sparse matrix for iterative fits that alternate between movies and users.

Users and movies are each hash-partitioned into blocks of bounded size (Zhou et al. 2008). Matrix
entries are stored with their user block. A movie's vector is sent once to each user block that
has rated it, and each of those blocks returns one partial sum. A join would instead shuffle a
vector or a sum for nearly every rating.

Messages are rows of ``block, peer, data``: a serialized array addressed to a block on one side
from a peer block on the other. Both blocks know which movies they share, so messages omit the ids.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, pmod, when, xxhash64

from starsift.functions.vectors import array_of
from starsift.operators.batches import from_matrix, to_matrix
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import materialize, release

register_pickle_by_value(__name__)

# Matrix entries held in memory per task, at 8 bytes each plus 8 bytes per value column.
MAX_BLOCK_ENTRIES = 4_000_000
_MIN_BLOCK_ENTRIES = 250_000
_MOVIES_PER_BLOCK = 250_000
_ROWS_PER_STEP = 16_384
# Sentinel peer id for the row that lists a block's own user or movie ids.
_SELF_PEER_ID = -1
_MESSAGE_SCHEMA = "block int, peer int, data binary"

BatchIterator = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Terms:
    """Each matrix entry's contribution to the `width` sums of its user or movie.

    ``of(entries, neighbor)`` returns one array per sum. `entries` maps value column names to
    arrays, and ``neighbor(i)`` is element i of the vector on the opposite side of each entry: the
    movie's vector when summing by user, and vice versa.
    """

    width: int
    of: Callable[
        [dict[str, np.ndarray], Callable[[int], np.ndarray]], Iterable[np.ndarray]
    ]

    @classmethod
    def product(cls, width: int) -> "Terms":
        """Return terms that multiply the neighbor's vector by the entry's ``value``."""
        return cls(
            width,
            lambda entries, neighbor: (
                entries["value"] * neighbor(i) for i in range(width)
            ),
        )


class BlockMatrix:
    """A sparse matrix built from one row per ``user_id, movie_id`` pair, plus value columns.

    Use it as a context manager. The blocks are cached on top of a scratch table and both are
    released on exit, so `materialize` any result that is needed afterwards. A heavy user, one with
    enough entries to fill a block, is split across all blocks. Input vector DataFrames must hold
    ``movie_id, vector`` for exactly the movies in the matrix.
    """

    def __init__(self, entries: DataFrame, block_cells: int = MAX_BLOCK_ENTRIES):
        spark = entries.sparkSession
        self.cells = materialize(entries, compact=True)
        n_entries, n_movies = self.cells.selectExpr(
            "count(*)", "approx_count_distinct(movie_id)"
        ).first()
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_entries / _MIN_BLOCK_ENTRIES
        )
        n_blocks = math.ceil(
            max(1, parallelism, n_entries / block_cells, n_movies / _MOVIES_PER_BLOCK)
        )
        self._labels = find_partition_labels(spark, n_blocks)
        self._busy = []
        if n_movies > block_cells:
            heavy_users = (
                self.cells.groupBy("user_id").count().filter(col("count") > block_cells)
            )
            self._busy = [row.user_id for row in heavy_users.collect()]

        is_heavy_user = col("user_id").isin(self._busy)
        movie_block = self._block_of("movie_id")
        block = when(is_heavy_user, movie_block).otherwise(self._block_of("user_id"))
        with_blocks = self.cells.withColumns({"block": block, "peer": movie_block})
        serialized = (
            self._dealt(with_blocks)
            .groupBy("block")
            .applyInArrow(_serialize_user_block, f"{_MESSAGE_SCHEMA}, ids binary")
        )
        self._packed = materialize(serialized)
        shared_movie_ids = self._packed.selectExpr(
            "peer AS block", "block AS peer", "ids"
        ).dropna()
        self._users = self._dealt(
            self._packed.selectExpr("block", "peer", "data AS own")
        )
        routes = (
            self._dealt(shared_movie_ids)
            .groupBy("block")
            .applyInArrow(_build_routing_table, _MESSAGE_SCHEMA)
        )
        self._movies = self._dealt(routes.withColumnRenamed("data", "own"))

    def __enter__(self) -> "BlockMatrix":
        for blocks in (self._users, self._movies):
            # Spark knows a cached table's partitioning only after the cache is populated.
            blocks.persist().count()
        return self

    def __exit__(self, *_) -> None:
        for blocks in (self._users, self._movies):
            blocks.unpersist()
        release(self.cells, self._packed)

    def to_users(self, movie_vectors: DataFrame, terms: Terms) -> DataFrame:
        """Sum `terms` per user given `movie_vectors`, returning ``user_id, vector``."""

        def sum_by_user(batches: BatchIterator) -> Iterator[pa.RecordBatch]:
            local_data = {}
            sums = _compute_user_sums(batches, local_data, terms)
            yield from _to_vector_batches("user_id", _ids(local_data), sums)

        sums = self._deliver(
            self._send(movie_vectors),
            self._users,
            sum_by_user,
            _build_vector_schema("user_id"),
        )
        if not self._busy:
            return sums
        is_heavy_user = col("user_id").isin(self._busy)
        total = array_of(f"sum(vector[{i}])" for i in range(terms.width)).alias(
            "vector"
        )
        return sums.filter(~is_heavy_user).unionByName(
            sums.filter(is_heavy_user).groupBy("user_id").agg(total)
        )

    def round_trip(
        self,
        movie_vectors: DataFrame,
        user_terms: Terms,
        update_users: Callable[[np.ndarray], np.ndarray],
        movie_terms: Terms,
    ) -> DataFrame:
        """Compute user vectors, then sum `movie_terms` per movie, returning ``movie_id, vector``.

        `update_users` maps a matrix of `user_terms` sums for a chunk of users to their vectors.
        """
        heavy_user_sums = []
        if self._busy:
            heavy_user_sums = (
                self.to_users(movie_vectors, user_terms)
                .filter(col("user_id").isin(self._busy))
                .collect()
            )

        def compute_partial_sums(batches: BatchIterator) -> Iterator[pa.RecordBatch]:
            local_data = {}
            sums = _compute_user_sums(batches, local_data, user_terms)
            for user_id, total in heavy_user_sums:
                sums[:, _ids(local_data) == user_id] = np.array(total)[:, None]
            user_vectors = np.hstack(
                [update_users(chunk.T).T.copy() for chunk in _steps(sums)]
            )
            del sums
            for peer, (block, data) in local_data.items():
                if peer != _SELF_PEER_ID:
                    entries = _deserialize_tile(data)
                    movie_sums = np.zeros(
                        (movie_terms.width, entries["movie"].max() + 1)
                    )
                    _accumulate_terms(
                        movie_sums, entries, "movie", user_vectors, "user", movie_terms
                    )
                    yield _build_message(peer, block, movie_sums)

        partial_sums = self._deliver(
            self._send(movie_vectors),
            self._users,
            compute_partial_sums,
            _MESSAGE_SCHEMA,
        )
        return self._deliver(
            partial_sums,
            self._movies,
            _compute_movie_sums,
            _build_vector_schema("movie_id"),
        )

    def _send(self, movie_vectors: DataFrame) -> DataFrame:
        with_blocks = movie_vectors.select(
            self._block_of("movie_id").alias("block"), "movie_id", "vector"
        )
        return self._deliver(
            with_blocks, self._movies, _send_movie_vectors, _MESSAGE_SCHEMA
        )

    def _deliver(
        self, df: DataFrame, cached_blocks: DataFrame, block_fn: Callable, schema: str
    ) -> DataFrame:
        """Co-partition `df` with `cached_blocks` and apply `block_fn`, shuffling only `df`."""

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from block_fn(batches)

        combined = cached_blocks.unionByName(self._dealt(df), allowMissingColumns=True)
        return combined.groupBy("block").applyInArrow(process_block, schema)

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(len(self._labels), "block")

    def _block_of(self, key: str) -> Column:
        block_index = pmod(xxhash64(key), len(self._labels)).cast("int")
        return get(array_of(map(str, self._labels)), block_index)


def find_partition_labels(spark: SparkSession, n_partitions: int) -> list[int]:
    """Find integers that hash to distinct partitions; consecutive ones leave a third empty."""
    candidates = spark.range(32 * n_partitions).selectExpr("int(id) AS label")
    labels = candidates.groupBy(pmod(F.hash("label"), n_partitions)).agg(
        F.min("label").alias("label")
    )
    return sorted(row.label for row in labels.collect())


def _build_vector_schema(key: str) -> str:
    return f"{key} bigint, vector array<double>"


def _build_message(block: int, peer: int, data: np.ndarray | bytes) -> pa.RecordBatch:
    payload = data.tobytes() if isinstance(data, np.ndarray) else data
    columns = [
        pa.array([block], pa.int32()),
        pa.array([peer], pa.int32()),
        pa.array([payload]),
    ]
    return pa.record_batch(columns, names=["block", "peer", "data"])


def _serialize_user_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a user block's user ids, then its entries and movie ``ids`` for each movie block."""
    table = pa.Table.from_batches(batches).combine_chunks()
    block = table["block"][0].as_py()
    peers = table["peer"].to_numpy()
    user_ids, user_indices = np.unique(table["user_id"].to_numpy(), return_inverse=True)
    yield _build_message(block, _SELF_PEER_ID, user_ids).append_column(
        "ids", pa.nulls(1, pa.binary())
    )
    table = table.drop_columns(["block", "peer", "user_id"])
    peer_order = np.argsort(peers, kind="stable")
    for row_indices in np.split(
        peer_order, np.flatnonzero(np.diff(peers[peer_order])) + 1
    ):
        row_indices = row_indices[np.argsort(user_indices[row_indices])]
        tile = table.take(row_indices)
        movie_ids, movie_indices = np.unique(
            tile["movie_id"].to_numpy(), return_inverse=True
        )
        tile = tile.drop_columns("movie_id").append_column(
            "user", pa.array(user_indices[row_indices], pa.int32())
        )
        tile = tile.append_column("movie", pa.array(movie_indices, pa.int32()))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, tile.schema) as writer:
            writer.write_table(tile)
        message = _build_message(
            block, peers[row_indices[0]], sink.getvalue().to_pybytes()
        )
        yield message.append_column("ids", pa.array([movie_ids.tobytes()]))


def _deserialize_tile(data: bytes) -> dict[str, np.ndarray]:
    tile = pa.ipc.open_stream(data).read_all()
    return {name: tile[name].to_numpy() for name in tile.column_names}


def _build_routing_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a movie block's movie ids, then the indices of those rated by each user block."""
    columns = pa.Table.from_batches(batches).to_pydict()
    ids_per_peer = [np.frombuffer(ids, np.int64) for ids in columns["ids"]]
    block = columns["block"][0]
    movie_ids = np.unique(np.concatenate(ids_per_peer))
    yield _build_message(block, _SELF_PEER_ID, movie_ids)
    for peer, ids in zip(columns["peer"], ids_per_peer):
        yield _build_message(
            block, peer, np.searchsorted(movie_ids, ids).astype(np.int32)
        )


def _send_movie_vectors(batches: BatchIterator) -> BatchIterator:
    table = pa.Table.from_batches(batches)
    movies = table.filter(table["own"].is_null()).sort_by("movie_id")
    vectors = to_matrix(movies["vector"], len(movies["vector"][0])).T.copy()
    for route in table.filter(table["own"].is_valid()).to_pylist():
        if route["peer"] != _SELF_PEER_ID:
            peer_vectors = vectors.take(np.frombuffer(route["own"], np.int32), axis=1)
            yield _build_message(route["peer"], route["block"], peer_vectors)
        elif not np.array_equal(
            np.frombuffer(route["own"], np.int64), movies["movie_id"]
        ):
            raise ValueError("there must be one vector for each movie of the matrix")


def _iter_received_messages(
    batches: BatchIterator, local_data: dict
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield the block's local data for each message's sender, paired with the message payload.

    Populates `local_data` in place. Messages that arrive before their local data are buffered.
    """
    pending = []
    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch.slice(i, 1).to_pylist()
            if row["own"] is not None:
                local_data[row["peer"]] = row["block"], row["own"]
            elif row["peer"] in local_data and _SELF_PEER_ID in local_data:
                yield local_data[row["peer"]][1], np.frombuffer(row["data"])
            else:
                pending.append(row)
    yield from (
        (local_data[row["peer"]][1], np.frombuffer(row["data"])) for row in pending
    )


def _ids(local_data: dict) -> np.ndarray:
    return np.frombuffer(local_data[_SELF_PEER_ID][1], np.int64)


def _accumulate_terms(
    sums: np.ndarray,
    entries: dict,
    dst_key: str,
    src_vectors: np.ndarray,
    src_key: str,
    terms: Terms,
) -> None:
    """Add `terms` to `sums` in place. `sums` and `src_vectors` have a column per user or movie."""
    dst_indices = entries[dst_key].astype(np.intp)
    src_indices = entries[src_key].astype(np.intp)
    for total, term in zip(
        sums, terms.of(entries, lambda i: src_vectors[i][src_indices]), strict=True
    ):
        np.add.at(total, dst_indices, term.astype(float, copy=False))


def _compute_user_sums(
    batches: BatchIterator, local_data: dict, terms: Terms
) -> np.ndarray:
    sums = None
    for data, payload in _iter_received_messages(batches, local_data):
        entries = _deserialize_tile(data)
        sums = np.zeros((terms.width, len(_ids(local_data)))) if sums is None else sums
        movie_vectors = payload.reshape(-1, entries["movie"].max() + 1)
        _accumulate_terms(sums, entries, "user", movie_vectors, "movie", terms)
    return sums


def _compute_movie_sums(batches: BatchIterator) -> BatchIterator:
    local_data, sums = {}, None
    for route, partial_sums in _iter_received_messages(batches, local_data):
        movie_indices = np.frombuffer(route, np.int32).astype(np.intp)
        partial_sums = partial_sums.reshape(-1, len(movie_indices))
        sums = (
            np.zeros((len(partial_sums), len(_ids(local_data))))
            if sums is None
            else sums
        )
        for total, partial_sum in zip(sums, partial_sums):
            total[movie_indices] += partial_sum
    yield from _to_vector_batches("movie_id", _ids(local_data), sums)


def _steps(array: np.ndarray) -> list[np.ndarray]:
    return np.split(
        array, range(_ROWS_PER_STEP, array.shape[-1], _ROWS_PER_STEP), axis=-1
    )


def _to_vector_batches(key: str, ids: np.ndarray, sums: np.ndarray) -> BatchIterator:
    for ids_chunk, sums_chunk in zip(_steps(ids), _steps(sums)):
        yield pa.record_batch({key: ids_chunk, "vector": from_matrix(sums_chunk.T)})
