"""Vehicle files: XML with one ``<automobile>`` element per vehicle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_xml, inline

from citeflow.schemas import AUTOMOBILE_SCHEMA, to_string_schema
from citeflow.sources.raw_files import AUTOMOBILE_FILES
from citeflow.sources.xml_records import XmlRecords

AUTOMOBILE_RECORDS = XmlRecords(AUTOMOBILE_FILES, "automobile")
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "excludeAttribute": "true"}


def read_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vehicle files as ``file_name`` and ``content`` chunks, splitting large files across tasks."""
    return AUTOMOBILE_RECORDS.read_pieces(spark, data_dir)


def parse_raw_automobiles(files: DataFrame) -> DataFrame:
    """Parse each complete element into a row of ``file_name`` and string fields, null where missing."""
    automobile = from_xml("element", to_string_schema(AUTOMOBILE_SCHEMA), XML_OPTIONS)
    elements = files.select(
        "file_name", explode(AUTOMOBILE_RECORDS.within(col("content"))).alias("element")
    )
    return elements.select("file_name", inline(array(automobile)))


def parse_automobiles(files: DataFrame) -> DataFrame:
    """Parse files or file chunks into typed vehicle rows, each with its ``file_name``."""
    return parse_raw_automobiles(files).withColumn("year", col("year").try_cast("long"))


def read_automobiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all vehicle files in a data directory into vehicle rows, each with its ``file_name``."""
    return parse_automobiles(read_pieces(spark, data_dir))
