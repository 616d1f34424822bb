"""Selecting and paging datasets of the catalogue.

The catalogue holds one row per dataset, a size set by the number of
publishers' datasets rather than by the timetable volume, so paging by a global
``orderBy('id')`` is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _contains_ci(col, text: str):
    return F.coalesce(F.lower(col).contains(text.lower()), F.lit(False))


def select_datasets(
    catalogue: DataFrame,
    status: str | None = "published",
    nocs: list[str] | None = None,
    atco_codes: list[str] | None = None,
    search: str | None = None,
) -> DataFrame:
    """Datasets matching every given filter; an absent filter keeps everything.

    ``nocs`` and ``atco_codes`` keep datasets sharing any listed value;
    ``search`` is a case-insensitive substring of the name, description,
    operator name or any admin-area name.
    """
    df = catalogue
    if status is not None:
        df = df.where(F.col("status") == F.lit(status))
    if nocs is not None:
        df = df.where(F.coalesce(F.arrays_overlap("nocs", F.array(*[F.lit(n) for n in nocs])), F.lit(False)))
    if atco_codes is not None:
        df = df.where(
            F.coalesce(F.arrays_overlap("admin_area_codes", F.array(*[F.lit(a) for a in atco_codes])), F.lit(False))
        )
    if search is not None:
        hit = (
            _contains_ci(F.col("name"), search)
            | _contains_ci(F.col("description"), search)
            | _contains_ci(F.col("operator_name"), search)
            | F.coalesce(F.exists("admin_area_names", lambda n: _contains_ci(n, search)), F.lit(False))
        )
        df = df.where(hit)
    return df


def page(df: DataFrame, limit: int | None, offset: int = 0) -> DataFrame:
    """Rows in id order after skipping ``offset``; ``limit`` None keeps all, 0 none."""
    ordered = df.orderBy("id")
    if offset:
        ordered = ordered.offset(offset)
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered


def filter_catalogue(
    catalogue: DataFrame,
    status: str | None = "published",
    nocs: list[str] | None = None,
    atco_codes: list[str] | None = None,
    search: str | None = None,
    limit: int | None = None,
    offset: int = 0,
    compliant_only: bool = True,
) -> DataFrame:
    """Filter, then page by id, then (only after paging) keep compliant datasets."""
    out = page(select_datasets(catalogue, status, nocs, atco_codes, search), limit, offset)
    if compliant_only:
        out = out.where(F.col("standard_compliance") == F.lit(True))
    return out


def page_catalogue(catalogue: DataFrame, limit: int, offset: int) -> DataFrame:
    """One page of the catalogue in id order, with the 1-based position in the page."""
    rows = page(catalogue.select("id"), limit, offset)
    return rows.withColumn("page_position", F.row_number().over(Window.orderBy("id")).cast("int"))


def catalogue_area_codes(catalogue: DataFrame) -> DataFrame:
    return (
        catalogue.select(F.explode("admin_area_codes").alias("atco_code"))
        .where(F.col("atco_code").isNotNull())
        .distinct()
    )
