from starsift.llm.corpus import select_texts_with_id
from starsift.llm.spans import SPAN_SCHEMA, merge_spans, remove_spans
from tests.llm.support import documents
from tests.support import assert_same_rows, get_physical_plan, table

TEXTS = [(1, "a b c d é f"), (2, "left alone"), (3, None), (4, "all gone")]


def test_overlapping_and_adjacent_spans_are_merged(spark):
    spans = table(
        spark, [(1, 1, 3), (1, 2, 4), (1, 4, 5), (4, 0, 2), (4, 0, 2)], SPAN_SCHEMA
    )
    result = remove_spans(
        select_texts_with_id(documents(spark, TEXTS)), merge_spans(spans)
    )
    span_exprs = (
        "get(removed_spans.start, 0)",
        "get(removed_spans.end, 0)",
        "size(removed_spans)",
    )
    assert_same_rows(
        result.selectExpr("doc_id", "text", "removed_words", *span_exprs),
        [
            (1, "a  f", 4, 2, 10, 1),
            (2, "left alone", 0, None, None, 0),
            (3, "", 0, None, None, 0),
            (4, "", 2, 0, 8, 1),
        ],
    )


def test_remove_spans_plan_has_no_map_in_arrow(spark):
    texts = select_texts_with_id(documents(spark, TEXTS))
    assert "MapInArrow" not in get_physical_plan(
        remove_spans(texts, table(spark, [(1, 0, 1)], SPAN_SCHEMA))
    )
