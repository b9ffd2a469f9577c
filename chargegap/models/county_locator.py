"""Predict counties from coordinates for stations that the ZIP crosswalk can't resolve."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from chargegap.functions.geo import CELL_COLUMNS, BoundingBox, grid_cell
from chargegap.models import holdout
from chargegap.models.base import Model
from chargegap.operators import geography, maps
from chargegap.schemas import DOUBLE, LONG, TEXT, table
from chargegap.sources import tables

# Finest first; at 0 cells per degree the whole map is one cell.
RESOLUTIONS = (32.0, 16.0, 8.0, 4.0, 2.0, 1.0, 0.5, 0.0)
VOTES_SCHEMA = table(cells_per_degree=DOUBLE, cell_y=LONG, cell_x=LONG, county=TEXT)


def build_labelled_points(
    stations: DataFrame,
    crosswalk: DataFrame,
    counties: DataFrame,
    box: BoundingBox = BoundingBox(),
) -> DataFrame:
    """Return each distinct point in the box, with ``known_county`` if its ZIPs map to one county."""
    with_counties = geography.assign_counties_by_zip(
        maps.filter_to_bounding_box(stations, box), crosswalk, counties
    )
    unique_county = when(F.min("county") == F.max("county"), F.min("county"))
    held_out = col("known_county").isNotNull() & holdout.is_held_out(
        "latitude", "longitude"
    )
    return (
        with_counties.groupBy("latitude", "longitude")
        .agg(unique_county.alias("known_county"))
        .withColumn("held_out", held_out)
    )


@dataclass(frozen=True)
class CountyLocator(Model):
    """A multi-resolution lookup of the most frequent county in each grid cell.

    A point is assigned the county of the finest enclosing cell that contains training data. This
    approximates nearest-neighbour classification, but trains in one aggregation, and the model
    size is bounded by the grid rather than by the number of stations.
    """

    votes: DataFrame

    label = "known_county"
    prediction = "predicted_county"

    @classmethod
    def train(cls, training: DataFrame, location: str) -> None:
        most_frequent_county = F.min(struct(-col("count"), cls.label))[cls.label]
        votes = (
            training.withColumn("cells_per_degree", explode(lit(list(RESOLUTIONS))))
            .withColumns(grid_cell(col("cells_per_degree")))
            .groupBy("cells_per_degree", *CELL_COLUMNS, cls.label)
            .count()
            .groupBy("cells_per_degree", *CELL_COLUMNS)
            .agg(most_frequent_county.alias("county"))
        )
        tables.write_table(votes, location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> CountyLocator:
        return cls(tables.read_stored(spark, location, VOTES_SCHEMA))

    def predict(self, examples: DataFrame) -> DataFrame:
        *grid_resolutions, global_resolution = RESOLUTIONS
        fallback_county = (
            self.votes.filter(col("cells_per_degree") == global_resolution)
            .first()
            .county
        )
        county_columns = [f"_answer{level}" for level in range(len(grid_resolutions))]
        joined = examples
        for county_column, cells_per_degree in zip(county_columns, grid_resolutions):
            cells = self.votes.filter(col("cells_per_degree") == cells_per_degree)
            joined = joined.withColumns(grid_cell(cells_per_degree)).join(
                cells.select(*CELL_COLUMNS, col("county").alias(county_column)),
                list(CELL_COLUMNS),
                "left",
            )
        predicted_county = coalesce(*county_columns, lit(fallback_county))
        return joined.select(*examples.columns, predicted_county.alias(self.prediction))
