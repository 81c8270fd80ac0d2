"""DuckDB SQL that states what some queries return, over the stage tables as views.

DuckDB evaluates the routing and listing rules with its own regular
expression engine and string functions, so agreement with the Spark
queries checks the Spark expressions independently.
"""

# Which feed loads each staged object (stage root removed, whole-path match).
STAGE_FILE_ROUTING = """
SELECT path,
       CASE WHEN starts_with(path, 's3://ridgeway-landing-01/stage/')
            THEN substr(path, length('s3://ridgeway-landing-01/stage/') + 1) ELSE path END AS rel_path,
       regexp_full_match(rel_path, '.*orders.*[.]json') AS to_orders,
       regexp_full_match(rel_path, '.*accounts.*[.]json') AS to_accounts
FROM stage_files
"""

# Objects under the default prefix 'orders/', exact and case-sensitive.
STAGE_LISTING = """
SELECT path, size_bytes, last_modified
FROM stage_files
WHERE starts_with(path, 's3://ridgeway-landing-01/stage/orders/')
"""

QUERIES: dict[str, str] = {
    "stage_file_routing": STAGE_FILE_ROUTING,
    "stage_listing": STAGE_LISTING,
}
