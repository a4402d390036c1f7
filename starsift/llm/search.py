"""Ranked lexical search: exact BM25 top-k retrieval using hashed max-sketches.

A term is a run of ASCII letters, digits or non-ASCII characters, with A-Z lowercased, and is
identified by a 64-bit hash. Scores are BM25 with k1 = 0.8 and b = 0.75 in integer arithmetic, so
they don't depend on summation order. For N non-empty documents containing L terms in total:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    norm   = 25 + (75 * document length in terms * N) div L
    impact = (10 ** 9 * tf) div (1000 * tf + 8 * norm)
    score  = the sum of weight * impact over the query's terms, including duplicates
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, lit, ln, pmod, size, xxhash64

from starsift.llm.arrays import (
    to_binary_array,
    run_offsets,
    rebatch_by_text_size,
    to_bytes,
)
from starsift.llm.corpus import select_texts_with_id, write_scratch_table
from starsift.llm.max_sketch import MAX_IMPACT, SparseRows, TopKAccumulator, fold
from starsift.llm.words import Words, sort_and_flag_distinct, hash_words
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import top_k_per_group, add_cumulative_position
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import release, scratch_folder
from starsift.storage.versions import Version

register_pickle_by_value(__name__)

# Distinct (query, term) pairs per block, at 16 bytes each. A block's queries share one index scan.
BLOCK_TERMS = 1 << 18

_K1_TENTHS, _B_PERCENT = 8, 75
_MAX_LOOKUPS_PER_BATCH = 1 << 23
_COUNT_BATCH_BYTES = 32 << 20
# Per-task top-k results are merged in this many buckets per query before the final merge.
_MERGE_PARTITIONS = 64
_DOCUMENT_SCHEMA = "doc_id bigint, terms binary, impacts binary, sketch binary"
_HIT_SCHEMA = "query_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class SearchIndex:
    """BM25 index of `documents` (``doc_id, terms, impacts, sketch``) and `vocabulary` (``term, df, weight``)."""

    documents: DataFrame
    vocabulary: DataFrame

    def search(
        self, queries: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS
    ) -> DataFrame:
        """Return the top `k` documents per ``query_id, text`` as ``query_id, rank, doc_id, score``.

        Only positive scores are returned, and ties go to the smaller id. Queries are broadcast in
        blocks of `block_terms` terms, exceeded by at most one query; the index is never shuffled.

        Queries with a null id or no indexed terms return no rows. Rows that share an id are
        combined into one query containing all of their terms.
        """
        if min(k, block_terms) < 1:
            raise ValueError("lists and blocks must have room for at least one entry")
        spark = queries.sparkSession
        vectors = self._query_vectors(queries, block_terms)
        hits_dir = scratch_folder(spark)
        for block in range(vectors.agg(F.max("block") + 1).first()[0] or 0):
            block_queries = vectors.filter(col("block") == block).toArrow()
            if len(block_queries):
                broadcast_queries = spark.sparkContext.broadcast(
                    _to_sparse_queries(block_queries)
                )
                _top_k_per_partition(self.documents, broadcast_queries, k).write.mode(
                    "append"
                ).parquet(hits_dir)
                broadcast_queries.destroy()
        release(vectors)
        hits = spark.read.schema(_HIT_SCHEMA).parquet(hits_dir)
        order_by = [desc("score"), "doc_id"]
        salted_hits = hits.withColumn(
            "part", pmod(xxhash64("doc_id"), lit(_MERGE_PARTITIONS))
        )
        partial_top_k = top_k_per_group(salted_hits, ["query_id", "part"], order_by, k)
        ranked = top_k_per_group(partial_top_k, ["query_id"], order_by, k)
        return ranked.select("query_id", "rank", "doc_id", "score")

    def save(self, version: Version) -> None:
        """Write the index as the tables ``documents`` and ``vocabulary``."""
        version.write_all({"documents": self.documents, "vocabulary": self.vocabulary})

    @classmethod
    def load(cls, version: Version) -> "SearchIndex":
        """Load an index written by `save`."""
        return cls(version.read("documents"), version.read("vocabulary"))

    def _query_vectors(self, queries: DataFrame, block_terms: int) -> DataFrame:
        """Build a scratch table of ``query_id``, ``entries`` (term, weight pairs) and ``block``."""

        def count_query_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for counts in map(term_counts, rebatch_by_text_size(batches)):
                query_ids = counts.ids.repeat(np.diff(counts.offsets))
                yield pa.record_batch(
                    {"query_id": query_ids, "term": counts.terms, "n": counts.values}
                )

        texts = select_texts_with_id(
            queries.select(col("query_id").alias("doc_id"), "text")
        )
        query_terms = write_scratch_table(
            texts.mapInArrow(
                count_query_terms, "query_id bigint, term bigint, n bigint"
            )
        )
        distinct_terms = write_scratch_table(query_terms.select("term").distinct())
        term_weights = write_scratch_table(
            lookup_join(
                self.vocabulary.filter("weight > 0"),
                distinct_terms,
                "term",
                "left_semi",
            )
        )
        vectors = (
            lookup_join(query_terms, term_weights, "term", "inner")
            .groupBy("query_id", "term")
            .agg(expr("sum(n * weight) AS weight"))
            .groupBy("query_id")
            .agg(expr("sort_array(collect_list(struct(term, weight))) AS entries"))
            .withColumn("size", size("entries"))
        )
        with_offsets = add_cumulative_position(vectors, [], ["query_id"], weight="size")
        blocks = write_scratch_table(
            with_offsets.selectExpr(
                "query_id", "entries", f"before DIV {block_terms} block"
            )
        )
        release(query_terms, distinct_terms, term_weights)
        return blocks


def build_index(docs: DataFrame) -> SearchIndex:
    """Index all document terms into scratch tables, using corpus-wide statistics.

    Rows with a null id or no terms (such as null texts) are skipped. Duplicate rows are indexed
    and ranked as separate documents. Each text is loaded fully into memory, at about 20 bytes
    per term.
    """
    texts = select_texts_with_id(docs)
    batch_totals = texts.select("text").mapInArrow(
        _count_terms, "documents bigint, terms bigint"
    )
    n_documents, n_terms = (
        total or 0 for total in batch_totals.groupBy().sum().first()
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in map(term_counts, rebatch_by_text_size(batches)):
            impacts = compute_impacts(counts, n_documents, n_terms)
            yield pa.record_batch(
                {
                    "doc_id": impacts.ids,
                    "terms": to_binary_array(
                        impacts.terms.astype("<i8", copy=False), impacts.offsets
                    ),
                    "impacts": to_binary_array(
                        impacts.values.astype("<i4"), impacts.offsets
                    ),
                    "sketch": to_binary_array(*fold(impacts)),
                }
            )

    documents = write_scratch_table(texts.mapInArrow(index_batches, _DOCUMENT_SCHEMA))
    idf_weight = floor(1000 * ln(lit(2.0 * n_documents + 2) / (2 * col("df") + 1)))
    vocabulary = (
        documents.select("terms")
        .mapInArrow(_count_document_frequencies, "term bigint, df bigint")
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
        .withColumn("weight", idf_weight)
    )
    return SearchIndex(documents, write_scratch_table(vocabulary))


def term_counts(texts: pa.RecordBatch) -> SparseRows:
    """Count term frequencies in ``text`` for each ``doc_id``, skipping documents with no terms."""
    hashes, offsets = hash_words(texts["text"], _is_term_byte)
    terms = hashes.view(np.int64)
    has_terms = np.diff(offsets) > 0
    run_starts = np.flatnonzero(sort_and_flag_distinct(terms, offsets))
    return SparseRows(
        texts["doc_id"].to_numpy()[has_terms],
        terms[run_starts],
        np.diff(run_starts, append=len(terms)),
        run_starts.searchsorted(np.unique(offsets)),
    )


def compute_impacts(counts: SparseRows, n_documents: int, n_terms: int) -> SparseRows:
    """Convert `term_counts` output to BM25 impacts, given the corpus document and term totals."""
    doc_lengths = np.add.reduceat(counts.values, counts.offsets[:-1]).tolist()
    norms = [
        100 - _B_PERCENT + _B_PERCENT * n * n_documents // n_terms for n in doc_lengths
    ]
    saturation = _K1_TENTHS * np.array(norms, np.int64).repeat(np.diff(counts.offsets))
    scaled_tf = 1000 * counts.values
    return replace(counts, values=MAX_IMPACT * scaled_tf // (scaled_tf + saturation))


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    return (
        (data >= 0x80)
        | (data - np.uint8(48) < 10)
        | ((data | 0x20) - np.uint8(97) < 26)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        offsets = sum(
            words.offsets for words in Words.in_chunks(batch["text"], _is_term_byte)
        )
        n_documents = np.count_nonzero(np.diff(offsets))
        yield pa.record_batch({"documents": [n_documents], "terms": offsets[-1:]})


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for roughly every `_COUNT_BATCH_BYTES` of ``terms``."""

    def count_frequencies(chunks: list[np.ndarray]) -> pa.RecordBatch:
        terms = np.concatenate(chunks).view("<i8")
        terms.sort()
        boundaries = run_offsets(terms)
        return pa.record_batch(
            {"term": terms[boundaries[:-1]], "df": np.diff(boundaries)}
        )

    buffered = []
    for batch in batches:
        buffered.append(to_bytes(batch["terms"])[0])
        if sum(map(len, buffered)) >= _COUNT_BATCH_BYTES:
            yield count_frequencies(buffered)
            buffered = []
    if buffered:
        yield count_frequencies(buffered)


def _to_sparse_queries(vectors: pa.Table) -> SparseRows:
    entries = vectors["entries"].combine_chunks()
    terms, weights = (field.to_numpy() for field in entries.values.flatten())
    return SparseRows(
        vectors["query_id"].to_numpy(), terms, weights, entries.offsets.to_numpy()
    )


def _top_k_per_partition(documents: DataFrame, broadcast_queries, k: int) -> DataFrame:
    """Find each partition's top-k hits for a query block. Pruning thresholds rise during the scan."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_queries.value
        top_k = TopKAccumulator(queries, k)
        chunk_size = max(1, _MAX_LOOKUPS_PER_BATCH // len(queries.terms))
        for chunk in (
            b.slice(start, chunk_size)
            for b in batches
            for start in range(0, len(b), chunk_size)
        ):
            (terms, offsets), (impacts, _) = to_bytes(chunk["terms"]), to_bytes(
                chunk["impacts"]
            )
            doc_ids = chunk["doc_id"].to_numpy()
            doc_vectors = SparseRows(
                doc_ids, terms.view("<i8"), impacts.view("<i4"), offsets // 8
            )
            top_k.offer(doc_vectors, *to_bytes(chunk["sketch"]))
        columns = [queries.ids[top_k.query], top_k.doc_id, top_k.score]
        yield pa.record_batch(columns, names=["query_id", "doc_id", "score"])

    return documents.mapInArrow(search_partition, _HIT_SCHEMA)
