"""A star schema for analysts: one fact table of detections with place, day and satellite beside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.cleaning import replace_sentinel
from brasa.operators.keys import consecutive_key
from brasa.plans.medallion import Medallion
from brasa.plans.reports import detections
from brasa.schema import DETECTION_COLUMNS, MEASURE_COLUMNS
from brasa.sources import tables

#: Each dimension's columns; `dia` is the calendar date of a detection.
DIMENSIONS = {"place": ["id_municipio", "sigla_uf", "bioma"], "day": ["dia", "ano", "mes"], "satellite": ["satelite"]}
FACTS = ["data_hora", "latitude", "longitude", *MEASURE_COLUMNS]


def _same_member(columns: list[str]) -> list[Column]:
    """Equal in every column of the other side, which is named `of_<column>`; null equals null."""
    return [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in columns]


class StarSchema:
    """The dimension and fact tables of one lake, in its gold layer."""

    def __init__(self, lake: tables.Lakehouse):
        self.lake = lake
        self.facts = lake.table("gold", "fact_detections")
        self.dimensions = {name: lake.table("gold", f"dim_{name}") for name in DIMENSIONS}

    def _extend(self, name: str, rows: DataFrame) -> DataFrame:
        """Add the members of `rows` that a dimension lacks, with the keys that follow; known ones keep theirs."""
        key, columns, table = f"{name}_key", DIMENSIONS[name], self.dimensions[name]
        members, taken, stored = rows.select(*columns).distinct(), 0, None
        if tables.table_exists(self.lake.spark, table):
            stored = self.lake.spark.table(table)
            taken = stored.agg(F.coalesce(F.max(key) + 1, F.lit(0))).first()[0]
            members = members.join(stored.select(*[F.col(c).alias(f"of_{c}") for c in columns]), _same_member(columns), "left_anti")
        new = consecutive_key(members, key).select((F.col(key) + taken).alias(key), *columns)
        if stored is not None and new.isEmpty():
            return stored
        return tables.create_or_replace_table(new if stored is None else stored.unionByName(new), table)

    def load(self, rows: DataFrame) -> DataFrame:
        """Replace the facts with the detections `rows`; dimensions only grow. Returns the fact table.

        Dimensions are written first, so a run that fails leaves at most members without facts.
        """
        facts = rows.withColumn("dia", F.to_date("data_hora"))
        members = {name: self._extend(name, facts) for name in DIMENSIONS}
        for name, columns in DIMENSIONS.items():
            dimension = members[name].select(f"{name}_key", *[F.col(c).alias(f"of_{c}") for c in columns])
            facts = facts.join(dimension, _same_member(columns)).drop(*[f"of_{c}" for c in columns])
        return tables.create_or_replace_table(facts.select(*[f"{name}_key" for name in DIMENSIONS], *FACTS), self.facts)

    def detections(self) -> DataFrame:
        """Every fact with its keys and the columns of its dimensions."""
        rows = self.lake.spark.table(self.facts)
        for name, table in self.dimensions.items():
            rows = rows.join(self.lake.spark.table(table), f"{name}_key")
        return rows.select(*[f"{name}_key" for name in DIMENSIONS], *DETECTION_COLUMNS)


def warehouse_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored detections, cleaned, as a star schema; returns the facts joined to their dimensions."""
    star = StarSchema(Medallion.fresh(spark, "warehouse_star_schema").lake)
    star.load(replace_sentinel(detections(spark, data_dir), ["dias_sem_chuva"]))
    return star.detections()
