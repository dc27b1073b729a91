"""Reading the sources: Parquet catalog, CSV exports, type inference and schema checks."""

from orderlake.sources.catalog import (
    FILE_ORDER,
    SOURCES,
    MissingSourceError,
    catalog_load,
    catalog_shape,
    data_columns,
    drop_index,
    load_catalog,
    read_source,
)

__all__ = [
    "FILE_ORDER",
    "SOURCES",
    "MissingSourceError",
    "catalog_load",
    "catalog_shape",
    "data_columns",
    "drop_index",
    "load_catalog",
    "read_source",
]
