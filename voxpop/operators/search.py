"""Search documents for the comment and entity tables, with ids that stay the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.schemas import COMMENT_TABLE_COLUMNS, ENTITY_TABLE_COLUMNS

COMMENT_INDEX, ENTITY_INDEX = "comments", "entities"

#: Field types of both indexes; the index derives the others from the first documents.
FIELD_TYPES = {"id": "keyword", "type": "keyword", "published_at": "date", "author": "keyword", "text": "text",
               "like_count": "integer", "timestamp": "date"}

_JSON = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def with_document_ids(comments: DataFrame, entities: DataFrame) -> dict[str, DataFrame]:
    """Both tables by index name, each with its documents' ids in ``doc_id``."""
    entity_id = F.sha2(F.concat_ws("\u0000", "id", "entity_name", "entity_type").cast("binary"), 256)
    return {COMMENT_INDEX: comments.select(F.col("id").alias("doc_id"), *COMMENT_TABLE_COLUMNS),
            ENTITY_INDEX: entities.select(entity_id.alias("doc_id"), *ENTITY_TABLE_COLUMNS)}


def as_documents(rows: DataFrame) -> DataFrame:
    """(doc_id, document) of each row, its other columns as JSON."""
    return rows.select("doc_id", F.to_json(F.struct(*(c for c in rows.columns if c != "doc_id")), _JSON).alias("document"))


def search_documents(comments: DataFrame, entities: DataFrame) -> DataFrame:
    """(index, doc_id, document): one JSON document per row of either table."""
    comment_rows, entity_rows = (as_documents(rows).select(F.lit(index).alias("index"), "doc_id", "document")
                                 for index, rows in with_document_ids(comments, entities).items())
    return comment_rows.unionByName(entity_rows)


def write_search_index(comments: DataFrame, entities: DataFrame, *, nodes: str | None = None, folder: str | None = None) -> None:
    """Send both tables to their indexes under the documents' ids, so that sending them again overwrites.

    ``nodes`` names the search service (its Spark connector must be on the
    classpath, and the indexes made with ``FIELD_TYPES``); offline, the JSON
    documents are written to ``folder``.
    """
    if nodes:
        for index, rows in with_document_ids(comments, entities).items():
            (rows.write.format("es").mode("append").option("es.nodes", nodes).option("es.mapping.id", "doc_id")
             .option("es.mapping.exclude", "doc_id").save(index))
    elif folder:
        # A folder for each index: one write into both would sort every task's documents by their index.
        for index, rows in with_document_ids(comments, entities).items():
            as_documents(rows).write.parquet(f"{folder.rstrip('/')}/index={index}")
    else:
        raise ValueError("give either nodes or folder")
