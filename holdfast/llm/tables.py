"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's declared columns and cast them to the types in its schema."""
    raw_df = spark.read.parquet(table_path(data_dir, table_name))
    return raw_df.select(
        *(
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[table_name])
        )
    )
