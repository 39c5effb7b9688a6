"""The landed input tables of one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class Landed:
    """Readers for the landed tables stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def field_yields(self) -> DataFrame:
        return self.table("field_yields")

    @property
    def field_attributes(self) -> DataFrame:
        return self.table("field_attributes")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def climate_payloads(self) -> DataFrame:
        return self.table("climate_payloads")

    @property
    def score_requests(self) -> DataFrame:
        return self.table("score_requests")

    @property
    def prediction_log(self) -> DataFrame:
        return self.table("prediction_log")

    @property
    def audit_lines(self) -> DataFrame:
        return self.table("audit_lines")

    @property
    def loan_outcomes(self) -> DataFrame:
        return self.table("loan_outcomes")
