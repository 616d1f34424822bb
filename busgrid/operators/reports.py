"""Data-quality and publishing reports over the catalogue and the extract.

Every report returns a DataFrame, even for a single figure. Counts that repeat
on every row are computed as a one-row aggregate and read as scalar subqueries:
Spark runs the aggregate once (merging sibling subqueries into one job) and
substitutes the values, so no join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.functions.codes import is_valid_service_code
from busgrid.sources.catalogue import selected_catalogue

_ROW_KEYS = ["dataset_id", "doc_id", "service_code", "line_name", "la_code"]


def _with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    return rows.select("*", *[totals.select(name).scalar().alias(name) for name in totals.columns])


def red_quality_datasets(catalogue: DataFrame) -> DataFrame:
    red = selected_catalogue(catalogue).where(F.col("dq_rag") == "red")
    totals = red.agg(
        F.count(F.lit(1)).alias("red_datasets"), F.count_distinct("operator_name").alias("red_operators")
    )
    return _with_totals(red.select("id", "operator_name", "dq_score"), totals)


def low_quality_datasets(catalogue: DataFrame, score: float) -> DataFrame:
    low = selected_catalogue(catalogue).where(F.col("dq_score") < F.lit(float(score)))
    totals = low.agg(
        F.count(F.lit(1)).alias("low_datasets"), F.count_distinct("operator_name").alias("low_operators")
    )
    return _with_totals(low.select("id", "operator_name", "dq_score"), totals)


def missing_licences(extract: DataFrame) -> DataFrame:
    rows = extract.where(F.col("licence_number").isNull() | (F.col("licence_number") == ""))
    totals = rows.agg(
        F.count(F.lit(1)).alias("missing_rows"), F.count_distinct("dataset_id").alias("missing_datasets")
    )
    return _with_totals(rows.select(*_ROW_KEYS), totals)


def operator_count(catalogue: DataFrame) -> DataFrame:
    return selected_catalogue(catalogue).agg(F.count_distinct("operator_name").alias("operators"))


def service_code_count(extract: DataFrame) -> DataFrame:
    return extract.agg(F.count_distinct("service_code").alias("service_codes"))


def valid_service_rows(extract: DataFrame) -> DataFrame:
    rows = extract.where(is_valid_service_code(F.col("service_code")))
    totals = rows.agg(F.count_distinct("service_code").alias("valid_codes"))
    return _with_totals(rows.select(*_ROW_KEYS), totals)


def invalid_service_rows(extract: DataFrame) -> DataFrame:
    rows = extract.where(~is_valid_service_code(F.col("service_code")))
    totals = rows.agg(F.count_distinct("service_code").alias("invalid_codes"))
    return _with_totals(rows.select(*_ROW_KEYS), totals)


def service_schema_share(extract: DataFrame, version: str = "2.4") -> DataFrame:
    """100 × rows written in ``version`` ÷ all rows; services weigh by their rows."""
    matching = F.count_if(F.col("schema_version") == F.lit(version))
    total = F.count(F.lit(1))
    return extract.agg(
        F.try_divide(100.0 * matching, total).alias("share"),
        matching.cast("bigint").alias("matching_rows"),
        (total - matching).cast("bigint").alias("other_rows"),
    )


def dataset_schema_share(extract: DataFrame, version: str = "2.4") -> DataFrame:
    """100 × datasets whose lowest readable version equals ``version`` ÷ all datasets."""
    lowest = extract.groupBy("dataset_id").agg(F.min(F.col("schema_version").try_cast("double")).alias("lowest"))
    matching = F.count_if(F.col("lowest") == F.lit(version).try_cast("double"))
    total = F.count(F.lit(1))
    return lowest.agg(
        F.try_divide(100.0 * matching, total).alias("share"),
        matching.cast("bigint").alias("datasets_matching"),
        total.cast("bigint").alias("datasets_total"),
    )


def publishing_summary(catalogue: DataFrame, extract: DataFrame, version: str = "2.4") -> DataFrame:
    """Headline figures in one row, each from its own one-row aggregate."""
    valid = extract.where(is_valid_service_code(F.col("service_code"))).agg(
        F.count_distinct("service_code").alias("valid_codes")
    )
    return operator_count(catalogue).select(
        "operators",
        service_code_count(extract).scalar().alias("service_codes"),
        valid.scalar().alias("valid_codes"),
        service_schema_share(extract, version).select("share").scalar().alias("service_share"),
        dataset_schema_share(extract, version).select("share").scalar().alias("dataset_share"),
    )


def cross_area_services(extract: DataFrame) -> DataFrame:
    areas = (
        extract.where(F.col("service_code").isNotNull() & F.col("la_code").isNotNull())
        .select("service_code", "la_code")
        .distinct()
        .groupBy("service_code")
        .agg(F.array_sort(F.collect_list("la_code")).alias("la_codes"))
    )
    return areas.select("service_code", F.size("la_codes").cast("bigint").alias("area_count"), "la_codes").where(
        F.col("area_count") >= 2
    )


def area_service_rollup(extract: DataFrame) -> DataFrame:
    """Distinct service codes by (area, NOC), per area and overall, via ROLLUP."""
    r = extract.rollup("la_code", "noc").agg(
        F.count_distinct("service_code").alias("service_codes"),
        F.grouping_id("la_code", "noc").alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return r.select("la_code", "noc", level.cast("int").alias("level"), "service_codes")


def approx_distinct_codes_by_area(extract: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct service codes per area."""
    return (
        extract.where(F.col("la_code").isNotNull())
        .groupBy("la_code")
        .agg(F.approx_count_distinct("service_code", rsd).cast("double").alias("approx_services"))
    )


def expiring_services(service_lines: DataFrame, as_of, days: int) -> DataFrame:
    end = F.col("operating_period_end_date")
    start = F.lit(as_of).cast("date")
    return (
        service_lines.where(end.isNotNull() & (end > start) & (end <= F.date_add(start, days)))
        .select("dataset_id", "service_code", "line_name", "operating_period_end_date")
        .distinct()
        .withColumn("days_left", F.datediff(end, start).cast("int"))
    )
