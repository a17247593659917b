"""Flattening as a function for SQL statements."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import SparkSession

from clinlake.functions.fhir import RESOURCE_SCHEMA
from clinlake.functions.json_text import NUMBER


def register_flatten_observation(spark: SparkSession) -> None:
    """Define ``flatten_observation(text)`` for the session: an array with the
    flat columns of an Observation, empty for any other text.  Use it as
    ``SELECT inline(flat) FROM (SELECT flatten_observation(text) AS flat FROM t)``."""
    statement = files("clinlake.functions").joinpath("flatten_observation.sql").read_text()
    spark.sql(statement.replace("@NUMBER", NUMBER).replace("@RESOURCE", RESOURCE_SCHEMA.simpleString()))
