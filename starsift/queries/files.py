"""Queries that ingest review and metadata files and export reviews to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, json_array_length, transform

from starsift.operators import cleaning, ranking, summaries
from starsift.operators.columns import conform_to_schema
from starsift.operators.derive import with_image_count
from starsift.plans.analysis import open_analysis_input
from starsift.plans.cleaning import ingest_json_lines, quarantine_lines
from starsift.plans.loading import load_extracts, load_metadata_drops
from starsift.queries.cleaning import FLAT_CLEAN_COLUMN_LIST, FLAT_CLEAN_COLUMNS
from starsift.queries.common import (
    CLEAN_CTE,
    REVIEW_COLUMN_LIST,
    new_output_layout,
    sql_cleaned,
    sql_mean,
)
from starsift.schema import REVIEW_COLUMNS, REVIEW_KEY
from starsift.sinks import landing
from starsift.sinks.exports import export_csv, export_json_lines
from starsift.sources import json_lines
from starsift.sources.csv_files import read_csv
from starsift.sources.discovery import undeclared_values
from starsift.sources.stored_reviews import read_clean_table, read_exported_json_lines
from starsift.sources.tables import read_clean, read_raw_reviews, read_table
from starsift.storage import filesystem
from starsift.storage.scratch import materialize

_SCALAR_COLUMNS = tuple(name for name in REVIEW_COLUMNS if name != "images")

_JSON_OBJECT_EXPR = "CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line::JSON, NULL) END"

_CLASSIFIED_LINES_CTE = rf"""objects AS (
    SELECT *, {_JSON_OBJECT_EXPR} AS doc FROM review_lines
), judged AS (
    SELECT file_name, doc, CASE
        WHEN lower(file_name) NOT LIKE '%.jsonl' THEN 'ignored'
        WHEN line SIMILAR TO '[ \t]*' THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN list_bool_or([kind NOT IN ('NULL', 'VARCHAR') FOR kind IN json_type(
                 doc, ['$.asin', '$.parent_asin', '$.user_id', '$.title', '$.text'])
                 || json_type(doc, '$.images[*].url') || json_type(doc, '$.images[*].kind')])
          OR list_bool_or([kind NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                 FOR kind IN json_type(doc, ['$.timestamp', '$.helpful_vote'])])
          OR list_bool_or([kind NOT IN ('NULL', 'OBJECT')
                           FOR kind IN json_type(doc, '$.images[*]')])
          OR json_type(doc, '$.rating') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
          OR json_type(doc, '$.images') NOT IN ('NULL', 'ARRAY')
          OR json_type(doc, '$.verified_purchase') NOT IN ('NULL', 'BOOLEAN') THEN 'mistyped'
        WHEN (doc ->> 'asin') IS NULL OR (doc ->> 'parent_asin') IS NULL
          OR (doc ->> 'timestamp') IS NULL THEN 'incomplete'
        ELSE 'good' END AS status,
        unnest(json_transform(doc, '{{
            "asin": "VARCHAR", "parent_asin": "VARCHAR", "user_id": "VARCHAR", "rating": "DOUBLE",
            "title": "VARCHAR", "text": "VARCHAR",
            "images": [{{"url": "VARCHAR", "kind": "VARCHAR"}}],
            "timestamp": "BIGINT", "helpful_vote": "BIGINT", "verified_purchase": "BOOLEAN"
        }}'))
    FROM objects
)"""

_VALID_LINES_SUBQUERY = (
    f"(SELECT DISTINCT {REVIEW_COLUMN_LIST} FROM judged WHERE status = 'good')"
)

LANDED_CLEAN_CTE = (
    f"{_CLASSIFIED_LINES_CTE}, clean AS ({sql_cleaned(_VALID_LINES_SUBQUERY)})"
)


def _sql_parse_csv_fields(text: str) -> str:
    """Build SQL to split a CSV record into unquoted fields; empty fields or invalid CSV give null."""
    field_pattern = r'("(?:[^"]|"")*"|[^",\r\n]*),'
    return f"""CASE WHEN ({text} || ',') SIMILAR TO '(?:{field_pattern})+' THEN [
        nullif(if(cell ^@ '"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all({text} || ',', '{field_pattern}', 1)] END"""


def _sql_parse_decimal(text: str) -> str:
    return rf"CASE WHEN {text} SIMILAR TO '-?\d+(\.\d+)?' THEN try_cast({text} AS DOUBLE) END"


_HEADER_NAMES_EXPR = "[lower(trim(ltrim(cell, chr(65279)), ' ')) FOR cell IN cells]"

_VALID_CSV_RECORDS_CTE = f"""split AS (
    SELECT *, {_sql_parse_csv_fields("record_text")} AS cells FROM review_csv_records
), headers AS (
    SELECT file_name, {_HEADER_NAMES_EXPR} AS header FROM split WHERE record_no = 0
), records AS (
    SELECT file_name, header, map(header, list_resize(cells, len(header))) AS cell,
           if('rating' IN header, cell['rating'], cell['overall']) AS stars
    FROM split JOIN headers USING (file_name) WHERE record_no > 0 AND len(cells) = len(header)
)"""


def _ingest(spark: SparkSession, data_dir: str, keep_undeclared: bool) -> DataFrame:
    layout = new_output_layout(spark, "ingest")
    landing_dir = filesystem.join(layout.root, "landing")
    landing.land_json_lines(read_table(spark, data_dir, "review_lines"), landing_dir)
    ingest_json_lines(spark, landing_dir, layout, keep_undeclared=keep_undeclared)
    return read_clean_table(spark, layout.clean_reviews)


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived JSON Lines files, run stage 1 on them, and return the clean table."""
    reviews = _ingest(spark, data_dir, keep_undeclared=False)
    return with_image_count(reviews).select(*FLAT_CLEAN_COLUMNS)


INGEST_REVIEW_FILES_SQL = (
    f"WITH {LANDED_CLEAN_CTE} SELECT {FLAT_CLEAN_COLUMN_LIST} FROM clean"
)


def ingest_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1, keeping fields not declared in the schema, and list them for each review."""
    reviews = _ingest(spark, data_dir, keep_undeclared=True)
    extras = array_join(undeclared_values(reviews.schema), "|").alias("extras")
    return reviews.select(*REVIEW_KEY, "rating", "helpful_vote", extras)


INGEST_UNDECLARED_FIELDS_SQL = rf"""
WITH {_CLASSIFIED_LINES_CTE},
good AS (SELECT DISTINCT * EXCLUDE file_name FROM judged WHERE status = 'good'),
scalars AS (
    SELECT doc, replace(regexp_replace(fullkey[3:], '\[(\d+)\]', '.\1', 'g'), '"', '') AS member,
           atom ->> '$' AS spelled
    FROM good, json_tree(doc) WHERE type NOT IN ('OBJECT', 'ARRAY', 'NULL')
), listed AS (
    SELECT doc, array_to_string(list_sort(list(member || '=' || spelled)), '|') AS extras
    FROM scalars WHERE member NOT IN {REVIEW_COLUMNS} AND member !~ 'images\.\d+\.(url|kind)'
    GROUP BY doc
), reviews AS (SELECT DISTINCT {REVIEW_COLUMN_LIST}, extras FROM good LEFT JOIN listed USING (doc))
SELECT asin, user_id, "timestamp", rating, helpful_vote, coalesce(extras, '') AS extras
FROM ({sql_cleaned("reviews")})
"""


def review_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each input file by parse status, and quarantine invalid lines."""
    parsed_lines = json_lines.parse_review_lines(
        read_table(spark, data_dir, "review_lines")
    )
    classified_lines = materialize(
        json_lines.forget_good_lines(parsed_lines).drop(*REVIEW_COLUMNS)
    )
    quarantine_lines(classified_lines, new_output_layout(spark, "file_audit"))
    return json_lines.file_audit(classified_lines)


_LINE_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (status = '{status}') AS {status}_lines"
    for status in json_lines.LINE_STATUSES
)

REVIEW_FILE_AUDIT_SQL = f"""
WITH {_CLASSIFIED_LINES_CTE}
SELECT file_name, count(*) AS line_count, {_LINE_COUNT_EXPRS} FROM judged GROUP BY file_name
"""


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in the input files, flagging undeclared fields."""
    return json_lines.field_inventory(read_table(spark, data_dir, "review_lines"))


JSON_FIELD_INVENTORY_SQL = f"""
WITH objects AS (
    SELECT file_name, {_JSON_OBJECT_EXPR} AS doc FROM review_lines WHERE lower(file_name) LIKE '%.jsonl'
)
SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       member.key IN {REVIEW_COLUMNS} AS declared
FROM objects, json_each(doc) AS member GROUP BY ALL
"""


def read_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived CSV extracts and load one typed table, quarantining malformed records."""
    layout = new_output_layout(spark, "extracts")
    landing_dir = filesystem.join(layout.root, "landing")
    rejected = landing.land_csv_records(
        read_table(spark, data_dir, "review_csv_records"), landing_dir
    )
    reviews, _ = load_extracts(spark, landing_dir, layout, rejected)
    return conform_to_schema(
        reviews,
        "file_name string, product_column string, product_id string, rating double, "
        "helpful_vote double, title string, text string",
    )


READ_REVIEW_CSV_SQL = f"""
WITH {_VALID_CSV_RECORDS_CTE}
SELECT file_name,
       [alias FOR alias IN ['asin', 'product_id', 'product', 'parent_asin'] IF alias IN header][1]
           AS product_column,
       cell[product_column] AS product_id, {_sql_parse_decimal("stars")} AS rating,
       {_sql_parse_decimal("cell['helpful_vote']")} AS helpful_vote,
       cell['title'] AS title, cell['text'] AS text
FROM records
"""


def analysis_from_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trends by customer type from the CSV extracts when the clean table is missing."""
    layout = new_output_layout(spark, "fallback")
    records = read_table(spark, data_dir, "review_csv_records")
    rejected = landing.land_csv_records(records, layout.processed_summary)
    reviews = conform_to_schema(
        open_analysis_input(spark, layout, rejected, derive_time=False),
        "review_year int, review_month int, verified_purchase boolean, rating double, "
        "helpful_vote double, review_length double",
    )
    trends = summaries.customer_type_trends(reviews).withColumnsRenamed(
        {"review_year": "year", "review_month": "month"}
    )
    output_dir = filesystem.join(layout.review_analysis, "customer_type_trends")
    return read_csv(spark, output_dir, export_csv(trends, output_dir))


ANALYSIS_FROM_CSV_FALLBACK_SQL = rf"""
WITH {_VALID_CSV_RECORDS_CTE}, typed AS (
    SELECT CASE WHEN cell['year'] SIMILAR TO '-?\d+'
                THEN try_cast(cell['year'] AS INT) END AS "year",
           CASE WHEN cell['month'] SIMILAR TO '-?\d+'
                THEN try_cast(cell['month'] AS INT) END AS "month",
           if(lower(cell['verified_purchase']) = 'true',
              'Verified Purchase', 'Non-Verified Purchase')
               AS customer_type,
           {_sql_parse_decimal("stars")} AS rating, {_sql_parse_decimal("cell['helpful_vote']")} AS votes,
           CASE WHEN 'review_length' IN header THEN {_sql_parse_decimal("cell['review_length']")}
                WHEN 'text' IN header THEN coalesce(length(cell['text']), 0) END AS characters
    FROM records
)
SELECT "year", "month", customer_type, count(*) AS review_count,
       {sql_mean("rating")} AS average_rating, {sql_mean("votes")} AS average_helpful_votes,
       {sql_mean("characters")} AS average_review_length
FROM typed GROUP BY ALL
"""


def load_product_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived catalog drops and load the highest-priority metadata file from each."""
    layout = new_output_layout(spark, "metadata")
    landing_dir = filesystem.join(layout.root, "landing")
    landing.land_metadata_drops(
        read_table(spark, data_dir, "metadata_lines"), landing_dir
    )
    return load_metadata_drops(spark, landing_dir, layout)


LOAD_PRODUCT_METADATA_SQL = f"""
WITH chosen AS (
    SELECT *, list_position(
        ['product_metadata.jsonl', 'product_metadata.json', 'product_metadata.csv'], file_name
    ) AS preference
    FROM metadata_lines QUALIFY preference = min(preference) OVER (PARTITION BY folder)
), objects AS (
    SELECT *, {_JSON_OBJECT_EXPR} AS doc FROM chosen WHERE preference < 3
), split AS (
    SELECT *, {_sql_parse_csv_fields("line")} AS cells FROM chosen WHERE preference = 3
), headers AS (
    SELECT folder, {_HEADER_NAMES_EXPR} AS header FROM split WHERE line_no = 1
), records AS (
    SELECT folder, file_name, map(header, list_resize(cells, len(header))) AS cell
    FROM split JOIN headers USING (folder) WHERE line_no > 1 AND len(cells) = len(header)
)
SELECT folder, file_name, doc ->> 'asin' AS asin, doc ->> 'title' AS title,
       doc ->> 'brand' AS brand,
       doc ->> 'category' AS category,
       CASE WHEN json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> 'price' AS DOUBLE) END AS price
FROM objects WHERE doc IS NOT NULL
UNION ALL
SELECT folder, file_name, cell['asin'], cell['title'], cell['brand'], cell['category'],
       {_sql_parse_decimal("cell['price']")}
FROM records
"""


def export_clean_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean reviews as JSON Lines and read them back."""
    output_dir = new_output_layout(spark, "json_export").clean_reviews
    export_json_lines(
        cleaning.clean_reviews(read_raw_reviews(spark, data_dir)), output_dir
    )
    images = transform(
        "images", lambda image: array_join(array(image["url"], image["kind"]), " ", "")
    )
    return read_exported_json_lines(spark, output_dir).select(
        *_SCALAR_COLUMNS, "review_date", array_join(images, "|").alias("image_list")
    )


EXPORT_CLEAN_JSON_LINES_SQL = f"""
WITH {CLEAN_CTE}
SELECT asin, parent_asin, user_id, rating, title, text, "timestamp", helpful_vote,
       verified_purchase,
       review_date,
       if(image_count = 0, '', array_to_string(
           [concat(image.url, ' ', image.kind) FOR image IN images], '|')) AS image_list
FROM clean
"""


def export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean reviews as CSV, with images serialized as JSON, and read them back."""
    output_dir = new_output_layout(spark, "csv_export").clean_reviews
    schema = export_csv(
        cleaning.clean_reviews(read_raw_reviews(spark, data_dir)), output_dir
    )
    return read_csv(spark, output_dir, schema).select(
        *_SCALAR_COLUMNS, json_array_length("images").alias("image_count")
    )


EXPORT_REVIEWS_CSV_SQL = f"""
WITH {CLEAN_CTE}
SELECT nullif(asin, '') AS asin, nullif(parent_asin, '') AS parent_asin,
       nullif(user_id, '') AS user_id, rating, nullif(title, '') AS title, text, "timestamp",
       helpful_vote, verified_purchase, image_count
FROM clean
"""


def export_summary_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deterministic sample of up to 10,000 reviews as one CSV file and read it back."""
    source_columns = [name for name in ranking.SUMMARY_COLUMNS if name != "sentiment"]
    sample = ranking.sample_summary(
        read_clean(spark, data_dir, *source_columns, "timestamp")
    )
    output_dir = new_output_layout(spark, "summary").processed_summary
    return read_csv(
        spark, output_dir, export_csv(sample, output_dir, single_file_order=[])
    )
