"""Build small source tables for tests: rows given as dicts, other columns NULL."""

import os
from datetime import datetime

from podium.sources.schemas import SOURCE_DDL, column_names, source_schema


def write_sources(spark, folder, tables):
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema."""
    for name in SOURCE_DDL:
        schema = source_schema(name)
        rows = tables.get(name, [])
        cols = column_names(SOURCE_DDL[name])
        data = [tuple(row.get(c) for c in cols) for row in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


LOADED = datetime(2024, 1, 1, 12, 0, 0)


def result(result_id, race, driver, constructor, grid, position_order, loaded_at=LOADED, **extra):
    row = dict(
        resultId=result_id, raceId=race, driverId=driver, constructorId=constructor,
        grid=grid, positionOrder=position_order, points=0.0, laps=50, statusId=1,
        loaded_at=loaded_at,
    )
    row.update(extra)
    return row
