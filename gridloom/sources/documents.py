"""JSON Lines sink. Each line holds one document under ``doc``, along with its identifying fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.sources.folders import replace_parts
from gridloom.storage import to_absolute_uri


def write_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Overwrite the folder with the rows, embedding the ``doc`` string as raw JSON, and return them as read back."""
    fields_json = F.to_json(
        F.struct(*documents.drop("doc").columns), {"ignoreNullFields": "false"}
    )
    json_line = F.concat(
        F.lit('{"doc":'), "doc", F.lit(","), F.substr(fields_json, F.lit(2))
    )
    replace_parts(
        documents.sparkSession, folder, documents.select(json_line).write.text
    )
    return documents.sparkSession.read.schema(documents.schema).json(
        to_absolute_uri(folder)
    )
