"""Identify malformed market feed responses that need to be refetched."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from fillhouse.ingest.documents import parse_documents


def refetch_worklist(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per listing page or lookup response with a missing or malformed JSON body. Requires no shuffle.

    `problem` is 'missing' for a null body or JSON null, 'empty' for a blank body, 'broken' if it starts like an object
    or array, and 'not_json' otherwise. Listing pages include the `crawl_id` and `request_cursor` of their request.
    """
    page_bodies = pages.selectExpr(
        "'clob' source",
        "page_id body_id",
        "fetched_at",
        "crawl_id",
        "request_cursor",
        "body",
    )
    lookup_bodies = responses.selectExpr(
        "'gamma' source", "response_id body_id", "fetched_at", "body"
    )
    body = col("body")
    first_char = regexp_extract(body, r"[^ \t\r\n]", 0)
    problem = (
        when(body.isNull() | body.rlike(r"^[ \t\r\n]*+null[ \t\r\n]*+\z"), "missing")
        .when(first_char == "", "empty")
        .when(first_char.isin("{", "["), "broken")
        .otherwise("not_json")
    )
    parsed = parse_documents(
        page_bodies.unionByName(lookup_bodies, allowMissingColumns=True), document=body
    )
    return parsed.filter("document is null").select(
        *page_bodies.drop("body").columns, problem.alias("problem")
    )
