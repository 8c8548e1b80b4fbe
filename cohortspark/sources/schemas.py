"""Declared schemas of the catalog tables.

Reading with a declared schema keeps types stable whatever the files say and
lets Parquet prune columns and push filters into the scan.
"""

ENTITY_TAIL = "notes STRING, tags ARRAY<STRING>, custom_fields STRING, created TIMESTAMP, modified TIMESTAMP"

SCHEMAS = {
    "projects": (
        "pk BIGINT, title STRING, description STRING, analyst STRING, coordinator STRING, owner STRING, "
        "principal_investigator STRING, storage_url STRING, "
        "sharing STRUCT<can_share: ARRAY<STRING>, can_read: ARRAY<STRING>, is_public: BOOLEAN>, " + ENTITY_TAIL
    ),
    "applications": (
        "pk BIGINT, name STRING, version STRING, assembly STRUCT<name: STRING, species: STRING>, "
        "description STRING, protect_results BOOLEAN, unique_per_individual BOOLEAN, project_merge BOOLEAN, "
        "individual_merge BOOLEAN, rules ARRAY<STRING>, methods ARRAY<STRING>, "
        "inputs ARRAY<STRUCT<name: STRING, required: BOOLEAN, default_value: STRING>>, "
        "dependencies ARRAY<STRUCT<input_name: STRING, result_key: STRING, app_pk: BIGINT, app_name: STRING, "
        "app_version: STRING, app_assembly: STRING, statuses: ARRAY<STRING>, linked: BOOLEAN>>, "
        "results ARRAY<STRUCT<level: STRING, result_key: STRING, description: STRING, verbose_name: STRING, "
        "frontend_type: STRING, pattern: STRING, exclude: STRING, optional: BOOLEAN, store_as_bam: BOOLEAN>>, "
        "created TIMESTAMP"
    ),
    "resources": (
        "pk BIGINT, model STRING, owner STRING, data_id STRING, url STRING, description STRING, registered TIMESTAMP"
    ),
    "interval_lines": "resource_pk BIGINT, line_no INT, line STRING",
    "manifests": (
        "pk BIGINT, path STRING, filter_field STRING, filter_value STRING, submitted_by STRING, "
        "submitted TIMESTAMP, text STRING"
    ),
    "file_annotations": (
        "pk BIGINT, file_name STRING, annotations STRING, submitted_by STRING, submitted TIMESTAMP"
    ),
    "individuals": (
        "pk BIGINT, system_id STRING, identifier STRING, species STRING, gender STRING, birth_year INT, "
        "center STRING, " + ENTITY_TAIL
    ),
    "samples": (
        "pk BIGINT, system_id STRING, identifier STRING, individual_pk BIGINT, category STRING, disease STRING, "
        "source STRING, pdx_id STRING, " + ENTITY_TAIL
    ),
    "experiments": (
        "pk BIGINT, system_id STRING, identifier STRING, aliquot_id STRING, sample_pk BIGINT, "
        "technique STRUCT<pk: BIGINT, name: STRING, slug: STRING, method: STRING, category: STRING>, "
        "platform STRUCT<pk: BIGINT, slug: STRING, manufacturer: STRING, system: STRING, version: STRING>, "
        "center STRING, project_pks ARRAY<BIGINT>, storage_url STRING, storage_usage BIGINT, "
        "raw_data ARRAY<STRUCT<file_url: STRING, file_type: STRING, hash_value: BIGINT, file_data: STRING>>, "
        "bam_files ARRAY<STRUCT<assembly: STRING, url: STRING, analysis_pk: BIGINT>>, " + ENTITY_TAIL
    ),
    "analyses": (
        "pk BIGINT, application_pk BIGINT, status STRING, ran_by STRING, targets ARRAY<BIGINT>, "
        "references ARRAY<BIGINT>, upstream ARRAY<BIGINT>, project_pk BIGINT, individual_pk BIGINT, "
        "storage_url STRING, storage_usage BIGINT, results STRING, " + ENTITY_TAIL
    ),
    "file_inventory": (
        "path STRING, size BIGINT, modified TIMESTAMP, kind STRING, owner STRING, readable BOOLEAN, "
        "link_target STRING"
    ),
    "record_events": (
        "seq BIGINT, ts TIMESTAMP, endpoint STRING, record_pk BIGINT, field STRING, value STRING, user STRING, "
        "ingested TIMESTAMP"
    ),
    "hook_attempts": (
        "seq BIGINT, ts TIMESTAMP, target_endpoint STRING, target_id BIGINT, handler STRING, outcome STRING, "
        "error STRING, user STRING"
    ),
    "pair_sheets": (
        "sheet_id BIGINT, application_pk BIGINT, submitted_by STRING, submitted_at TIMESTAMP, line_no INT, "
        "line STRING"
    ),
}

# Entity tables exported as pages: a pk may appear in several versions, and a
# version may be repeated. The current row is the one with the greatest modified.
VERSIONED = ("individuals", "samples", "experiments", "analyses")
