"""Reconciling published services with the service register.

Matching is exact on service codes (``LICENCE:number``). The area report joins
both sides to the authority-to-area lookup, which is a small dimension table
and is broadcast; the register and the extract are joined by shuffling on the
service code, so neither has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busgrid.functions.codes import licence_of
from busgrid.functions.text import nullif_blank


def _round2_half_even(x):
    """Round to two decimals, halves to even, on the binary value (as NumPy does).

    ``rint(x * 100) / 100`` agrees with NumPy's rounding for the ratios k/n
    reported here; ``bround`` works on the decimal text and rounds 0.575 up.
    """
    return F.rint(x * 100) / 100


def register_licences(register: DataFrame) -> DataFrame:
    return register.select("service_code", licence_of(F.col("service_code")).alias("licence"))


def licence_publication_counts(register: DataFrame, service_lines: DataFrame) -> DataFrame:
    """Per registered licence, the number of published service-line rows under it."""
    licences = register_licences(register).where(F.col("licence").isNotNull()).select("licence").distinct()
    published = (
        service_lines.where(F.col("service_code").isNotNull())
        .groupBy(licence_of(F.col("service_code")).alias("licence"))
        .agg(F.count(F.lit(1)).alias("published_services"))
    )
    return licences.join(published, "licence", "left").select(
        "licence", F.coalesce("published_services", F.lit(0)).cast("bigint").alias("published_services")
    )


def published_licences(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("published_services") > 0)


def unpublished_licences(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("published_services") == 0)


def published_licence_share(counts: DataFrame) -> DataFrame:
    share = F.try_divide(100.0 * F.count_if(F.col("published_services") > 0), F.count(F.lit(1)))
    return counts.agg(_round2_half_even(share).alias("share"))


def registered_not_published(register: DataFrame, service_lines: DataFrame) -> DataFrame:
    published = service_lines.select("service_code").where(F.col("service_code").isNotNull())
    return (
        register.select("service_code", "op_name", "lic_no", "auth_description")
        .join(published, "service_code", "left_anti")
        .distinct()
    )


PUBLISHED_IDENTITY = [
    "dataset_id",
    "operator_name",
    "standard_compliance",
    "noc",
    "trading_name",
    "licence_number",
    "operator_short_name",
    "operator_code",
    "service_code",
]


def published_not_registered(service_lines: DataFrame, register: DataFrame) -> DataFrame:
    codes = register.select("service_code").where(F.col("service_code").isNotNull()).distinct()
    return service_lines.select(*PUBLISHED_IDENTITY).join(codes, "service_code", "left_anti").select(*PUBLISHED_IDENTITY).distinct()


def area_coverage(register: DataFrame, extract: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per service and admin area: registered, published or both, with line names.

    Register rows take their areas from their authority; published rows from
    their stops' area codes, kept only where the lookup knows the code (others
    become a null area). The two sides meet in a full outer join on service
    code and area, with null equal to null.
    """
    lk = lookup.select("auth_description", "area_name", "atco_area_code")
    reg_side = (
        register.select("service_code", "service_number", "op_name", "auth_description")
        .distinct()
        .join(lk, "auth_description", "left")
        .select(
            "service_code",
            F.col("service_number").alias("line_name_register"),
            F.col("op_name").alias("op_name_register"),
            F.col("auth_description").alias("auth_description_register"),
            F.col("atco_area_code").alias("area_r"),
            F.col("area_name").alias("area_name_r"),
        )
        .distinct()
        .withColumn("in_register", F.lit(1))
    )
    pub_side = (
        extract.select("service_code", "line_name", "la_code", "operator_name")
        .distinct()
        .join(lk.select("area_name", "atco_area_code"), F.col("la_code") == F.col("atco_area_code"), "left")
        .select(
            F.col("service_code").alias("service_code_p"),
            F.col("line_name").alias("line_name_p"),
            F.col("operator_name").alias("operator_name_published"),
            F.col("atco_area_code").alias("area_p"),
            F.col("area_name").alias("area_name_p"),
        )
        .distinct()
        .withColumn("in_published", F.lit(1))
    )
    joined = reg_side.join(
        pub_side,
        F.col("service_code").eqNullSafe(F.col("service_code_p")) & F.col("area_r").eqNullSafe(F.col("area_p")),
        "full",
    )
    flat = joined.select(
        F.coalesce("service_code", "service_code_p").alias("service_code"),
        "line_name_register",
        "line_name_p",
        "op_name_register",
        "operator_name_published",
        F.coalesce("area_r", "area_p").alias("atco_code"),
        F.coalesce("in_register", F.lit(0)).cast("int").alias("in_register"),
        F.coalesce("in_published", F.lit(0)).cast("int").alias("in_published"),
        "auth_description_register",
        F.coalesce("area_name_r", "area_name_p").alias("area_name"),
    ).distinct()
    keys = [
        "service_code",
        "line_name_register",
        "op_name_register",
        "operator_name_published",
        "atco_code",
        "in_register",
        "in_published",
        "auth_description_register",
        "area_name",
    ]
    grouped = flat.groupBy(*keys).agg(
        F.array_sort(F.collect_set("line_name_p")).alias("names")
    )
    return grouped.select(
        "service_code",
        "line_name_register",
        F.when(F.size("names") > 0, F.array_join("names", ",")).alias("line_name_published"),
        "op_name_register",
        "operator_name_published",
        "atco_code",
        "in_register",
        "in_published",
        "auth_description_register",
        "area_name",
    )


def area_coverage_summary(coverage: DataFrame) -> DataFrame:
    return (
        coverage.where(F.col("atco_code").isNotNull())
        .groupBy("atco_code")
        .agg(
            F.min("area_name").alias("area_name"),
            F.count("service_code").alias("count_services"),
            _round2_half_even(F.avg("in_register")).alias("in_register"),
            _round2_half_even(F.avg("in_published")).alias("in_published"),
        )
        .select("atco_code", "area_name", "count_services", "in_register", "in_published")
    )


def registered_area_coverage(coverage: DataFrame) -> DataFrame:
    return coverage.where(F.col("in_register") == 1)


def registered_area_summary(coverage: DataFrame) -> DataFrame:
    return area_coverage_summary(registered_area_coverage(coverage))


def operator_publishing_scorecard(register: DataFrame, service_lines: DataFrame) -> DataFrame:
    """Per licence: registered and published codes, matches and expired lines.

    Both sides are reduced to distinct (licence, code) pairs before the one
    full outer join, so the join sees one row per code.
    """
    reg_codes = register.where(F.col("service_code").isNotNull()).select(
        licence_of(F.col("service_code")).alias("licence"), "service_code"
    ).distinct().withColumn("r", F.lit(1))
    pub = service_lines.where(F.col("service_code").isNotNull())
    pub_codes = pub.groupBy(licence_of(F.col("service_code")).alias("licence"), "service_code").agg(
        F.count_if(F.col("expired") == F.lit(True)).alias("expired_rows")
    ).withColumn("p", F.lit(1))
    both = reg_codes.join(pub_codes, ["licence", "service_code"], "full")
    return both.groupBy("licence").agg(
        F.count("r").alias("registered_codes"),
        F.count("p").alias("published_codes"),
        F.count_if(F.col("r").isNotNull() & F.col("p").isNotNull()).alias("matched_codes"),
        F.coalesce(F.sum("expired_rows"), F.lit(0)).cast("bigint").alias("expired_lines"),
    ).select(
        "licence",
        F.col("registered_codes").cast("bigint"),
        F.col("published_codes").cast("bigint"),
        F.col("matched_codes").cast("bigint"),
        "expired_lines",
    )


def suggest_registrations(register: DataFrame, service_lines: DataFrame) -> DataFrame:
    """For each published service missing from the register, the unpublished registrations most like it.

    Only registrations of the same licence that share a line name are compared, found
    by joining on both. ``likeness`` is the share of line names that both have among those
    that either has; ties all appear. A service without any such registration gets
    one row with a null ``registered_code`` and likeness 0.
    """

    def comparable(text: Column) -> Column:
        return F.lower(nullif_blank(text))

    pair = ["licence_number", "service_code"]
    unknown = published_not_registered(service_lines, register).select(*pair).dropna().distinct()
    published = (
        service_lines.join(unknown, pair, "left_semi")
        .groupBy(*pair)
        .agg(F.collect_set(comparable(F.col("line_name"))).alias("names"))
        .select(*pair, "names", comparable(F.col("licence_number")).alias("licence"), F.explode("names").alias("name"))
    )
    free = registered_not_published(register, service_lines).select("service_code").distinct()
    registered = (
        register.join(free, "service_code", "left_semi")
        .select("service_code", F.explode(F.split("service_number", r"\|")).alias("name"))
        .groupBy(F.col("service_code").alias("registered_code"))
        .agg(F.collect_set(comparable(F.col("name"))).alias("registered_names"))
        .select(
            "registered_code",
            "registered_names",
            comparable(licence_of(F.col("registered_code"))).alias("licence"),
            F.explode("registered_names").alias("name"),
        )
    )
    likeness = F.size(F.array_intersect("names", "registered_names")) / F.size(F.array_union("names", "registered_names"))
    found = published.join(registered, ["licence", "name"]).select(*pair, "registered_code", likeness.alias("likeness")).distinct()
    best = found.withColumn("place", F.rank().over(Window.partitionBy(*pair).orderBy(F.desc("likeness")))).where("place = 1")
    return unknown.join(best, pair, "left").select(*pair, "registered_code", F.coalesce("likeness", F.lit(0.0)).alias("likeness"))


def register_changes_followed(history: DataFrame, periods: DataFrame) -> DataFrame:
    """When a timetable was first published for each registered change, and how many days late.

    ``history`` comes from :func:`busgrid.sources.register.variation_history` and
    ``periods`` from :func:`busgrid.operators.validity.service_periods`. A change is a higher variation with an
    effective date; a document follows it if the service starts in it on that date or later.
    ``days_late`` is negative for timetables published ahead, and null with ``published_at`` if none was.
    Documents are reduced to the first landing per service and start date before the join.
    """
    before = F.lag("variation_number").over(Window.partitionBy("reg_no").orderBy("valid_from"))
    change = ["reg_no", "valid_from", "variation_number", "effective_date"]
    changes = history.withColumn("before", before).where("effective_date IS NOT NULL AND variation_number > before").select(*change)
    starts = periods.groupBy("service_code", "start_date").agg(F.min("landed_at").alias("landed_at"))
    follows = (nullif_blank(F.translate("reg_no", "/", ":")) == F.col("service_code")) & (F.col("start_date") >= F.col("effective_date"))
    published = changes.join(starts, follows, "left").groupBy(*change).agg(F.min("landed_at").alias("published_at"))
    # The date in UTC, whatever the session's zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("published_at") / F.lit(86_400_000_000)).cast("int"))
    return published.select(*change, "published_at", F.date_diff(day, "effective_date").alias("days_late"))
