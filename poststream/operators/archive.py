"""Exploring and maintaining the JSON-lines archive.

The archive is a set of stored lines, each normally one post written as
compact JSON, with its location ``(batch_time, part_file, line_no)``; that
location is also the archive order. The operators take the lines as a
DataFrame with the columns of :data:`poststream.schemas.ARCHIVE_LINE`, so the
same code serves a Parquet copy of the archive and a folder of JSON-lines
files read with :func:`poststream.sources.archive.read_archive_folder`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poststream.functions import jsonx

ARCHIVE_ORDER = ["batch_time", "part_file", "line_no"]

#: Record fields taken from a post object: output column and JSON path.
RECORD_FIELDS = [
    ("record_id", "$.id", "string"),
    ("created_at_text", "$.createdAt", "string"),
    ("text", "$.text", "string"),
    ("lang", "$.lang", "string"),
    ("user_id", "$.user.id", "bigint"),
    ("user_name", "$.user.name", "string"),
    ("user_screen_name", "$.user.screenName", "string"),
    ("user_lang", "$.user.lang", "string"),
]

#: The same fields under the names that the feed collector writes.
FEED_FIELDS = [(name, {"$.id": "$.post_id", "$.createdAt": "$.created_at",
                       "$.user.screenName": "$.user.screen_name"}.get(path, path), kind)
               for name, path, kind in RECORD_FIELDS]


def text_scan(lines: DataFrame) -> DataFrame:
    """Every stored line unchanged, as ``value``, with its location."""
    return lines.select(*ARCHIVE_ORDER, F.col("line").alias("value"))


def _with_parse(lines: DataFrame) -> DataFrame:
    w = jsonx.wrapped_variant("line")
    return (lines.withColumn("_w", w)
            .withColumn("_object", jsonx.is_json_object(F.col("line"), F.col("_w"))))


def parse_records(lines: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """Parse archive lines into post records (one per non-blank line).

    A line that is one JSON object gives its fields; a missing key or JSON
    null gives null, ``\\u`` escapes are decoded and unknown fields are
    ignored. The record id is the id as decimal text whether it was written
    as a number or a string. Objects that are not posts give null fields. A
    line that is not one JSON object gives null fields and keeps its text in
    ``corrupt``.
    """
    parsed = _with_parse(lines.filter(~jsonx.is_blank("line")))
    value = F.when(F.col("_object"), jsonx.json_value("_w"))
    found = [F.try_variant_get(value, path, kind).alias(name) for name, path, kind in fields]
    return parsed.select(*ARCHIVE_ORDER, *found,
                         F.when(~F.col("_object"), F.col("line")).alias("corrupt"))


def head_sample(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` stored lines in archive order, blank lines included."""
    first = lines.orderBy(*ARCHIVE_ORDER).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*ARCHIVE_ORDER)).alias("seq"),
        "batch_time", "line")


def first_records(lines: DataFrame, n: int, fields=RECORD_FIELDS) -> DataFrame:
    """The first ``n`` records in archive order (top-n before parsing, so
    only ``n`` lines are parsed)."""
    first = lines.filter(~jsonx.is_blank("line")).orderBy(*ARCHIVE_ORDER).limit(n)
    return parse_records(first, fields)


def post_fields(lines: DataFrame, n: int = 1000, fields=RECORD_FIELDS) -> DataFrame:
    """Author language, author name and text of the first ``n`` records."""
    records = first_records(lines, n, fields)
    return records.select(
        F.row_number().over(Window.orderBy(*ARCHIVE_ORDER)).alias("seq"),
        F.col("user_lang").alias("lang"), F.col("user_name").alias("name"), "text")


def language_counts(records: DataFrame) -> DataFrame:
    """Records per author language as written; null is its own group."""
    return (records.groupBy(F.col("user_lang").alias("lang"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def top_languages(counts: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` most frequent languages: count descending, then language by
    code point with null last; ranks are distinct."""
    order = [F.col("cnt").desc(), F.col("lang").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "lang", "cnt")


def quarantine_reasons(lines: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """Each line with the reason it is not a post record, or null if it is.

    Reasons: ``empty`` (no characters or only white space), ``not_json``
    (not exactly one JSON value), ``not_object`` (JSON but not an object),
    ``no_id`` (an object without an id or with a null id). ``post_id`` is the
    id as decimal text if it is a number or a string.
    """
    parsed = lines.withColumn("_w", jsonx.wrapped_variant("line"))
    valid = jsonx.is_json_value(F.col("_w"))
    is_object = valid & (jsonx.first_char("line") == "{")
    id_path = next(path for name, path, _ in fields if name == "record_id")
    id_path = id_path.replace("$", "$[0]")
    reason = (F.when(jsonx.is_blank("line"), "empty")
              .when(~valid, "not_json")
              .when(~is_object, "not_object")
              .when(F.try_variant_get("_w", id_path, "string").isNull(), "no_id"))
    return parsed.select("*", reason.alias("reason"),
                         jsonx.id_text("_w", id_path).alias("post_id")).drop("_w")


def archive_quarantine(lines: DataFrame) -> DataFrame:
    """The lines that are not post records, unchanged, with the reason."""
    return (quarantine_reasons(lines).filter(F.col("reason").isNotNull())
            .select(*ARCHIVE_ORDER, "line", "reason"))


def compact_archive(lines: DataFrame, fields=RECORD_FIELDS) -> tuple[DataFrame, DataFrame]:
    """One line per post id, the one stored last in archive order.

    Returns ``(compacted, quarantined)``. The latest copy is chosen with a
    max aggregate over ``(batch_time, part_file, line_no, line)``, which is
    combined map-side, so a post saved many times costs one row per map
    partition in the shuffle. An id must be a number or a string; lines with
    another one are set aside too (``unusable_id``).
    """
    classified = quarantine_reasons(lines, fields).withColumn(
        "reason", F.coalesce("reason", F.when(F.col("post_id").isNull(), "unusable_id")))
    posts = classified.filter(F.col("reason").isNull())
    latest = posts.groupBy("post_id").agg(
        F.max(F.struct(*ARCHIVE_ORDER, "line")).alias("_last"))
    compacted = latest.select("post_id", *[F.col(f"_last.{c}").alias(c)
                                           for c in ARCHIVE_ORDER + ["line"]])
    quarantined = (classified.filter(F.col("reason").isNotNull())
                   .select(*ARCHIVE_ORDER, "line", "reason"))
    return compacted, quarantined


def typed_posts(posts: DataFrame) -> DataFrame:
    """Archived posts (``post_id, line``) with typed columns, as in the live feed.

    ``createdAt`` is read as English text in UTC, such as
    ``Mar 14, 2026 1:02:03 AM``; other forms give null. Missing fields and JSON
    nulls give null, as does the reply id -1, which means no reply.
    """
    def field(path: str, kind: str = "string"):
        return F.try_variant_get(jsonx.wrapped_variant("line"), f"$[0].{path}", kind)

    created = F.try_to_timestamp(F.concat(field("createdAt"), F.lit(" +0000")),
                                 F.lit("MMM d, yyyy h:mm:ss a Z"))
    user = F.struct(field("user.id", "bigint").alias("id"),
                    field("user.screenName").alias("screen_name"),
                    field("user.name").alias("name"), field("user.lang").alias("lang"),
                    field("user.followersCount", "bigint").alias("followers_count"),
                    field("user.isVerified", "boolean").alias("verified"))
    has_user = F.schema_of_variant(field("user", "variant")).startswith("OBJECT")
    return posts.select(
        "post_id", created.alias("created_at"), field("text").alias("text"),
        field("lang").alias("lang"), F.when(has_user, user).alias("user"),
        field("source").alias("source"),
        F.nullif(field("inReplyToStatusId", "bigint"), F.lit(-1)).alias("reply_to_post_id"))


def json_reformat(lines: DataFrame) -> DataFrame:
    """Each line re-emitted as indented JSON, with a validity flag.

    Invalid lines get ``valid = false`` and a null ``pretty``; their raw text
    stays in the input and is set aside by :func:`json_quarantine`.
    """
    parsed = lines.withColumn("_valid", jsonx.is_json_value(jsonx.wrapped_variant("line")))
    return parsed.select(*ARCHIVE_ORDER, F.col("_valid").alias("valid"),
                         F.when(F.col("_valid"), jsonx.indent_json("line")).alias("pretty"))


def replay_messages(lines: DataFrame, n: int, topic: str) -> DataFrame:
    """The first ``n`` non-blank lines in archive order as messages: valid JSON
    indented, other lines unchanged, all without a key."""
    first = lines.filter(~jsonx.is_blank("line")).orderBy(*ARCHIVE_ORDER).limit(n)
    valid = jsonx.is_json_value(jsonx.wrapped_variant("line"))
    return first.select(
        F.row_number().over(Window.orderBy(*ARCHIVE_ORDER)).cast("int").alias("seq"),
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), valid.alias("valid"),
        F.when(valid, jsonx.decode_escapes(jsonx.indent_json("line"))).otherwise(F.col("line"))
        .alias("value")).orderBy("seq")


def json_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON value, with their raw text."""
    return lines.filter(~jsonx.is_json_value(jsonx.wrapped_variant("line")))


# ---------------------------------------------------------------- schema --

#: A field name (quoted, or followed by a colon), a decimal or another type.
_SCHEMA_TOKEN = re.compile(r"`(?:[^`]|``)*`|[^\s<>,:`]+(?=:)"
                           r"|DECIMAL\(\d+,\s*(?P<scale>\d+)\)|(?P<type>[A-Z]+)\b")
_DDL_TYPES = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING", "FLOAT": "DOUBLE"}


def _variant_schema_to_ddl(schema: str) -> str:
    """Turn a variant schema string into a Spark DDL type string.

    Objects become structs; whole decimals become BIGINT and other decimals
    DOUBLE; a conflict (VARIANT) and an only-null value (VOID) become STRING.
    """
    def mapped(found: re.Match) -> str:
        if found["scale"]:
            return "BIGINT" if found["scale"] == "0" else "DOUBLE"
        return _DDL_TYPES.get(found["type"], found[0])

    return _SCHEMA_TOKEN.sub(mapped, schema)


def type_name(dt: T.DataType) -> str:
    """SQL DDL spelling of a type; struct fields sorted by name."""
    if isinstance(dt, T.StructType):
        fields = sorted(dt.fields, key=lambda f: f.name)
        return "STRUCT<" + ", ".join(f"{f.name}: {type_name(f.dataType)}" for f in fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{type_name(dt.elementType)}>"
    return {T.LongType: "BIGINT", T.IntegerType: "BIGINT", T.ShortType: "BIGINT",
            T.ByteType: "BIGINT", T.DoubleType: "DOUBLE", T.FloatType: "DOUBLE",
            T.BooleanType: "BOOLEAN", T.StringType: "STRING",
            T.DecimalType: "DOUBLE"}.get(type(dt), "STRING")


def _field_paths(dt: T.StructType, prefix: str = ""):
    for f in dt.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            yield from _field_paths(f.dataType, path + ".")
        else:
            yield path, type_name(f.dataType)


def schema_report(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Every field path and its type across the whole archive.

    The types of all object lines are merged by one distributed aggregate
    (``schema_of_variant_agg``); numbers that are whole in every line are
    BIGINT, other numbers DOUBLE, and a path whose values disagree in type
    becomes STRING. Nested objects are listed as dotted paths, arrays as one
    path with their element type. If any non-blank line is not a JSON
    object, ``_corrupt_record STRING`` is added.
    """
    parsed = _with_parse(lines.filter(~jsonx.is_blank("line")))
    row = parsed.agg(
        F.expr("schema_of_variant_agg(CASE WHEN _object THEN try_variant_get(_w, '$[0]') END)")
        .alias("schema"),
        F.max(F.when(~F.col("_object"), 1).otherwise(0)).alias("corrupt"),
    ).first()
    rows: list[tuple[str, str]] = []
    if row is not None and row["schema"] and row["schema"].startswith("OBJECT<"):
        ddl = _variant_schema_to_ddl(row["schema"])
        struct = (spark.range(1)
                  .select(F.from_json(F.lit(None).cast("string"), ddl).alias("s"))
                  .schema["s"].dataType)
        rows = list(_field_paths(struct))
    if row is not None and row["corrupt"] == 1:
        rows.append(("_corrupt_record", "STRING"))
    return spark.createDataFrame(rows, "path string, type string")


# ------------------------------------------------------------------- SQL --

#: The view name under which :func:`post_sql` exposes the archived posts.
POSTS_VIEW = "archived_posts"


def nested_posts(records: DataFrame) -> DataFrame:
    """Records with the author fields nested under ``user`` as the archive
    writes them, so SQL can address ``user.lang`` and ``user.name``."""
    return records.select(
        *ARCHIVE_ORDER, F.col("record_id").alias("id"), "created_at_text", "text", "lang",
        F.struct(F.col("user_id").alias("id"), F.col("user_name").alias("name"),
                 F.col("user_screen_name").alias("screenName"),
                 F.col("user_lang").alias("lang")).alias("user"),
        F.col("corrupt").alias("_corrupt_record"))


def post_sql(spark: SparkSession, records: DataFrame, queries: list[str]) -> list[DataFrame]:
    """Cache the posts, expose them as the view ``archived_posts`` and run the
    caller's SQL statements over it. The cache is kept for the caller's
    follow-up queries; release it with ``spark.catalog.uncacheTable``."""
    posts = nested_posts(records)
    posts.createOrReplaceTempView(POSTS_VIEW)
    spark.catalog.cacheTable(POSTS_VIEW)
    return [spark.sql(q) for q in queries]


# Reference SQL (DuckDB, tables registered as views under their names).

_IS_OBJECT = "(coalesce(json_valid(line), false) AND json_type(line) = 'OBJECT')"
_BLANK = "regexp_matches(line, '^\\s*$')"

#: Every stored line unchanged.
TEXT_SCAN_SQL = "SELECT batch_time, part_file, line_no, line AS value FROM archive_lines"

#: The first five lines in archive order.
HEAD_SAMPLE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY batch_time, part_file, line_no) AS INTEGER) AS seq,
         batch_time, line FROM archive_lines)
WHERE seq <= 5
"""

#: Records parsed from the non-blank lines.
ARCHIVE_RECORDS_SQL = f"""
SELECT batch_time, part_file, line_no,
  json_extract_string(j, '$.id') AS record_id,
  json_extract_string(j, '$.createdAt') AS created_at_text,
  json_extract_string(j, '$.text') AS text,
  json_extract_string(j, '$.lang') AS lang,
  TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) AS user_id,
  json_extract_string(j, '$.user.name') AS user_name,
  json_extract_string(j, '$.user.screenName') AS user_screen_name,
  json_extract_string(j, '$.user.lang') AS user_lang,
  CASE WHEN j IS NULL THEN line END AS corrupt
FROM (SELECT *, CASE WHEN {_IS_OBJECT} THEN line END AS j FROM archive_lines WHERE NOT {_BLANK})
"""

#: Records per author language.
LANGUAGE_COUNTS_SQL = f"""
SELECT user_lang AS lang, count(*) AS cnt FROM ({ARCHIVE_RECORDS_SQL}) GROUP BY user_lang
"""

#: Author languages ranked by records.
TOP_LANGUAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, lang ASC NULLS LAST) AS INTEGER) AS rank,
       lang, cnt
FROM ({LANGUAGE_COUNTS_SQL})
"""

#: Author fields of the first 1,000 records.
POST_FIELDS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY batch_time, part_file, line_no) AS INTEGER) AS seq,
         user_lang AS lang, user_name AS name, text
  FROM ({ARCHIVE_RECORDS_SQL}))
WHERE seq <= 1000
"""

_REASON = f"""CASE WHEN {_BLANK} THEN 'empty'
  WHEN NOT coalesce(json_valid(line), false) THEN 'not_json'
  WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
  WHEN json_extract_string(line, '$.id') IS NULL THEN 'no_id' END"""

#: Lines that are not post records, with the reason.
ARCHIVE_QUARANTINE_SQL = f"""
SELECT batch_time, part_file, line_no, line, reason FROM (
  SELECT *, {_REASON} AS reason FROM archive_lines)
WHERE reason IS NOT NULL
"""

#: The last stored line of every post id.
COMPACT_ARCHIVE_SQL = f"""
SELECT json_extract_string(line, '$.id') AS post_id, batch_time, part_file, line_no, line
FROM archive_lines WHERE ({_REASON}) IS NULL
QUALIFY row_number() OVER (PARTITION BY json_extract_string(line, '$.id')
                           ORDER BY batch_time DESC, part_file DESC, line_no DESC) = 1
"""
