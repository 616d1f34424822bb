"""DuckDB SQL stating what some jobs return, used as independent checks.

Each entry is a query over the input tables registered as views under their
table names. Only jobs whose result plain SQL can state have one; jobs that
parse XML or zip archives are checked by tests on hand-built documents.
"""

from __future__ import annotations

from busgrid.sources import catalogue, landing, register

ORACLE_SQL: dict[str, str] = {
    "ingest_catalogue": catalogue.CATALOGUE_SQL,
    "catalogue_area_codes": catalogue.CATALOGUE_AREA_CODES_SQL,
    "filter_catalogue": catalogue.FILTER_CATALOGUE_SQL,
    "operator_count": catalogue.PUBLISHED_OPERATOR_COUNT_SQL,
    "red_quality_datasets": catalogue.RED_QUALITY_SQL,
    "low_quality_datasets": catalogue.LOW_QUALITY_SQL,
    "page_catalogue": catalogue.PAGE_SQL,
    "catalogue_history": catalogue.CATALOGUE_HISTORY_SQL,
    "ingest_register": register.REGISTER_SQL,
    "register_variation_history": register.VARIATION_HISTORY_SQL,
    "register_licences": register.REGISTER_LICENCES_SQL,
    "read_area_lookup": register.AREA_LOOKUP_SQL,
    "read_stop_gazetteer": register.STOP_GAZETTEER_SQL,
    "classify_payloads": landing.CLASSIFY_PAYLOADS_SQL,
    "duplicate_file_deliveries": landing.DUPLICATE_DELIVERIES_SQL,
}
