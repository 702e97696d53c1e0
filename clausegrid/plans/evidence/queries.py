"""Audit queries for stored quotes."""

from pyspark.sql import DataFrame, SparkSession
from clausegrid.sources.tables import Tables
