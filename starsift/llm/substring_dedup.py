"""Remove duplicate substrings from documents using MinHash LSH banding on their paragraphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starsift.llm.arrays import rebatch_by_text_size
from starsift.llm.corpus import (
    SMALL_BATCH_CONF,
    select_texts_with_id,
    has_duplicate_ids,
    write_scratch_table,
)
from starsift.llm.linking import TilingConfig
from starsift.llm.minhash import (
    SIGNATURE_SCHEMA,
    Banding,
    cluster_candidates,
    deduplicate_shingle_sets,
    find_group_representatives,
    verified_components,
    drop_signatures,
)
from starsift.llm.passages import find_duplicate_passages
from starsift.llm.spans import SPAN_SCHEMA, excerpts, merge_spans, remove_spans
from starsift.llm.units import UnitConfig
from starsift.llm.words import Words
from starsift.operators.joins import lookup_join
from starsift.session import register_pickle_by_value, temporary_defaults
from starsift.storage.scratch import release

register_pickle_by_value(__name__)

# Shorter duplicates, such as greetings and licence lines, are normal in ordinary text.
MIN_WORDS = 50
# 19 bands of four MinHash values.
PARAGRAPH_BANDING = Banding().tuned(recall=0.999)
# Two bands suffice: identical units always collide, and matching any one unit finds its passage.
UNIT_BANDING = Banding().tuned(recall=0.5)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    banding: Banding = PARAGRAPH_BANDING,
    unit_banding: Banding = UNIT_BANDING,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Remove duplicate text, returning ``doc_id, text, removed_words, removed_spans`` per document.

    Paragraphs are delimited by line feeds. Those with at least `min_words` words are linked if
    their shingle sets are similar enough, and each connected component keeps only its first
    paragraph, ordered by document id and then position. Next, passages of at least `min_words`
    words are removed if they duplicate retained text in a document with a smaller id or earlier in
    the same paragraph. A passage is only removed if the words it matches are retained, so one copy
    always remains. It cannot overlap those words, so periodic text keeps the repetitions covering
    its first `min_words` words and may keep part of its last repetition.

    Word comparison ignores ASCII case and differences in whitespace. Spans are UTF-8 byte offsets,
    and the whitespace around them is preserved. Null texts are returned as empty strings. Rows with
    a null id are dropped, and rows that share an id are deduplicated by taking the maximum text.
    Each text is loaded fully into memory regardless of length, at about 24 bytes per word.
    """
    if min_words < 1:
        raise ValueError(f"a repeat needs at least one word, not {min_words}")
    texts = select_texts_with_id(docs)
    if has_duplicate_ids(texts):
        texts = write_scratch_table(
            texts.groupBy("doc_id").agg(F.max("text").alias("text"))
        )
    with temporary_defaults(docs.sparkSession, SMALL_BATCH_CONF):
        paragraph_spans = _find_duplicate_paragraphs(texts, min_words, banding, tiling)
        passage_spans = find_duplicate_passages(
            texts, paragraph_spans, UnitConfig(min_words, unit_banding)
        )
        deduplicated = remove_spans(
            texts, merge_spans(paragraph_spans.union(passage_spans))
        )
    release(paragraph_spans, passage_spans)
    return deduplicated


def _find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, banding: Banding, tiling: TilingConfig
) -> DataFrame:
    """Return a scratch table of merged spans covering all but the first paragraph in each group."""
    position = struct("doc_id", "start", "end")
    paragraphs = write_scratch_table(
        _compute_paragraph_signatures(texts, min_words, banding)
    )
    shingle_sets = deduplicate_shingle_sets(paragraphs, first=position)
    paragraphs = drop_signatures(paragraphs)
    clusters = cluster_candidates(shingle_sets, banding, tiling)
    shingle_sets = drop_signatures(shingle_sets)
    candidates = shingle_sets.join(clusters, "node").select(
        "first.*", "node", "component"
    )
    components = verified_components(excerpts(texts, candidates), banding, tiling)
    representatives = find_group_representatives(shingle_sets, components)
    duplicates = lookup_join(
        paragraphs, representatives, "fingerprint", "inner"
    ).filter(position != col("first"))
    spans = write_scratch_table(
        merge_spans(duplicates.select("doc_id", "start", "end"))
    )
    release(paragraphs, shingle_sets, clusters, components)
    return spans


def _compute_paragraph_signatures(
    texts: DataFrame, min_words: int, banding: Banding
) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, doc_offsets, paragraph_offsets = _split_paragraphs(
                Words.of(batch["text"])
            )
            has_min_words = np.diff(paragraph_offsets) >= min_words
            batch_starts = paragraph_offsets[:-1][has_min_words]
            lengths = np.diff(paragraph_offsets)[has_min_words]
            doc_indices = doc_offsets.searchsorted(batch_starts, "right") - 1
            starts = batch_starts - doc_offsets[doc_indices]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "end": starts + lengths,
                }
                | banding.sign(hashes, batch_starts, lengths)
            )

    return texts.mapInArrow(compute_signatures, f"{SPAN_SCHEMA}, {SIGNATURE_SCHEMA}")


def _split_paragraphs(words: Words) -> tuple[np.ndarray, ...]:
    """Return the word hashes and the word offsets of the document and paragraph boundaries."""
    newline_positions = np.flatnonzero(words.data == ord("\n")).astype(
        words.starts.dtype
    )
    paragraph_offsets = np.union1d(
        words.offsets, words.starts.searchsorted(newline_positions)
    )
    return words.hashes(), words.offsets, paragraph_offsets
