"""Repository lists and metadata: cohort repo spans, code-host facts and landed API responses.

The metadata and code-host clients of a notebook workflow fetch one repo at a
time; here the responses are already landed as tables, so each step is a join
or a parse over all repos at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

GITHUB_PREFIX = "github.com/"

# Fields kept from a repository-metadata response, with their declared types.
METADATA_FIELDS: list[tuple[str, str]] = [
    ("full_name", "string"), ("size", "bigint"), ("stargazers_count", "bigint"),
    ("forks_count", "bigint"), ("open_issues_count", "bigint"), ("subscribers_count", "bigint"),
    ("contributions_count", "bigint"), ("rank", "bigint"), ("github_contributions_count", "bigint"),
    ("fork", "boolean"), ("has_issues", "boolean"), ("has_wiki", "boolean"),
    ("has_pages", "boolean"), ("description", "string"), ("created_at", "string"),
    ("updated_at", "string"), ("pushed_at", "string"), ("language", "string"),
    ("default_branch", "string"), ("license", "string"), ("has_readme", "string"),
    ("has_changelog", "string"), ("has_contributing", "string"), ("has_license", "string"),
    ("has_coc", "string"), ("has_threat_model", "string"), ("has_audit", "string"),
    ("status", "string"), ("github_id", "string"),
]

_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "boolean": T.BooleanType()}
_VARIANT_TYPE_NAMES = {"string": "STRING", "bigint": "BIGINT", "boolean": "BOOLEAN"}

METADATA_SCHEMA = T.StructType(
    [T.StructField("github_repo", T.StringType())]
    + [T.StructField(name, _SPARK_TYPES[kind]) for name, kind in METADATA_FIELDS])


def package_repo_pairs(history: DataFrame) -> DataFrame:
    """Distinct (package, repo) of the history: the spine of the final table."""
    return history.select("package_name", "github_repo").distinct()


def package_repo_spans(history: DataFrame) -> DataFrame:
    """First and last snapshot per package and repo, repo prefixed with ``github.com/``."""
    spans = history.groupBy("package_name", "github_repo").agg(
        F.min("SnapshotAt").alias("min_snapshot_date"), F.max("SnapshotAt").alias("max_snapshot_date"))
    return spans.select("package_name", F.concat(F.lit(GITHUB_PREFIX), F.col("github_repo"))
                        .alias("github_repo"), "min_snapshot_date", "max_snapshot_date")


def latest_repo_stats(repo_stats: DataFrame) -> DataFrame:
    """One code-host row per repo: the one pushed last (null push times last)."""
    order = F.struct(
        F.col("pushed_at").isNull().alias("no_push"),
        F.coalesce(-F.unix_micros(F.col("pushed_at").cast("timestamp")), F.lit(0)).alias("p"),
        F.coalesce(-F.col("repo_id"), F.lit(0)).alias("r"),
        F.coalesce(-F.unix_micros(F.col("created_at").cast("timestamp")), F.lit(0)).alias("c"),
        F.coalesce(-F.col("size"), F.lit(0)).alias("s"),
        F.coalesce(-F.array_size("contributors"), F.lit(1)).alias("n"))
    payload = F.struct("created_at", "pushed_at", "size", "contributors")
    return repo_stats.groupBy("github_repo").agg(F.min_by(payload, order).alias("b")).select(
        "github_repo", "b.*")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored (negative when ``end`` is earlier)."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def repo_age_staleness(pairs: DataFrame, repo_stats: DataFrame,
                       as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Repo age in years (whole days / 365.2425, 2 decimals) and whole days since the last push."""
    now = F.lit(as_of).cast("timestamp_ntz")
    stats = latest_repo_stats(repo_stats)
    joined = pairs.join(stats, "github_repo", "left")
    return joined.select(
        "package_name", "github_repo",
        F.round(whole_days_between(F.col("created_at"), now) / F.lit(365.2425), 2)
        .alias("repo_age_years"),
        whole_days_between(F.col("pushed_at"), now).alias("commit_staleness_days"))


def repo_contributors_size(pairs: DataFrame, repo_stats: DataFrame) -> DataFrame:
    """Number of listed contributors (repeats counted) and size in KB per package and repo."""
    stats = latest_repo_stats(repo_stats)
    joined = pairs.join(stats, "github_repo", "left")
    return joined.select("package_name", "github_repo",
                         F.array_size("contributors").cast("bigint").alias("contributions_count"),
                         F.col("size").cast("bigint").alias("size_in_kb"))


def parse_repo_slugs(repos: DataFrame, column: str = "github_repo") -> DataFrame:
    """Owner and name of each repo key, and whether the key is valid.

    One leading ``github.com/`` is removed and the rest split at the first
    slash; a key without a slash or with an empty owner or name is invalid.
    """
    rest = F.when(F.col(column).startswith(GITHUB_PREFIX),
                  F.substring(F.col(column), len(GITHUB_PREFIX) + 1, 1 << 30)).otherwise(F.col(column))
    parts = F.split(rest, "/", 2)
    owner = F.get(parts, 0)
    name = F.get(parts, 1)
    valid = (F.size(parts) == 2) & (F.length(owner) > 0) & (F.length(name) > 0)
    return repos.select(column, owner.alias("owner"), name.alias("name"),
                        F.coalesce(valid, F.lit(False)).alias("valid"))


def distinct_repos(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null repo names of one column."""
    return df.select(column).dropna().distinct()


def _typed_field(body: Column, name: str, kind: str) -> Column:
    """Field ``name`` of a parsed body when it has the declared JSON type, else null."""
    raw = F.try_variant_get(body, f"$.{name}", "variant")
    is_type = F.schema_of_variant(raw) == F.lit(_VARIANT_TYPE_NAMES[kind])
    return F.when(is_type, F.try_variant_get(body, f"$.{name}", kind)).alias(name)


def project_repo_payloads(payloads: DataFrame) -> DataFrame:
    """Successful responses whose body is a JSON object, projected to the declared fields."""
    body = F.try_parse_json(F.col("body"))
    ok = payloads.filter(F.col("http_status") == 200).withColumn("v", body).filter(
        F.schema_of_variant(F.col("v")).startswith("OBJECT"))
    return ok.select("github_repo", "fetched_at", "body",
                     *[_typed_field(F.col("v"), n, k) for n, k in METADATA_FIELDS])


def pending_metadata(payloads: DataFrame, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to append, rejected keys) for landed responses not yet in the metadata table.

    A repo is skipped when the table already holds its ``owner/name``
    (compared ignoring case). Of several successful responses the latest
    fetch wins, ties going to the smallest body text.
    """
    keys = parse_repo_slugs(payloads.select("github_repo").distinct())
    rejected = keys.filter(~F.col("valid")).select("github_repo")
    fetched = existing.select(F.lower(F.col("full_name")).alias("k")).dropna().distinct()
    valid = keys.filter(F.col("valid")).select(
        "github_repo", F.lower(F.concat_ws("/", "owner", "name")).alias("k"))
    todo = valid.join(fetched, "k", "left_anti").select("github_repo")
    parsed = project_repo_payloads(payloads.join(todo, "github_repo", "left_semi"))
    order = F.struct(-F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("t"),
                     F.col("body"))
    fields = [n for n, _ in METADATA_FIELDS]
    best = parsed.groupBy("github_repo").agg(F.min_by(F.struct(*fields), order).alias("b"))
    rows = best.select("github_repo", *[F.col(f"b.{n}") for n in fields])
    return rows, rejected


def repo_metadata_features(metadata: DataFrame) -> DataFrame:
    """Repo name, contributor count and size from the metadata table, rows unchanged."""
    return metadata.select("full_name", F.col("contributions_count").alias("contributions_cnt"),
                           "size")


def _with_history(sql: str) -> str:
    from depsight.operators.cohort import DEPENDENCY_HISTORY_SQL
    return sql.replace("{history}", DEPENDENCY_HISTORY_SQL)


REPO_LIST_SQL = _with_history("""
WITH h AS ({history})
SELECT package_name, 'github.com/' || github_repo AS github_repo,
       min(SnapshotAt) AS min_snapshot_date, max(SnapshotAt) AS max_snapshot_date
FROM h GROUP BY package_name, h.github_repo
""")

_LATEST_STATS = """
s AS (SELECT github_repo, created_at, pushed_at, size, contributors FROM (
        SELECT *, row_number() OVER (PARTITION BY github_repo
               ORDER BY pushed_at DESC NULLS LAST, repo_id DESC NULLS LAST,
                        created_at DESC NULLS LAST, size DESC NULLS LAST,
                        len(contributors) DESC NULLS LAST) AS rn
        FROM repo_stats) WHERE rn = 1)
"""

REPO_AGE_SQL = _with_history("""
WITH h AS ({history}), p AS (SELECT DISTINCT package_name, github_repo FROM h), """ + _LATEST_STATS + """
SELECT p.package_name, p.github_repo,
  round(floor(epoch_us(TIMESTAMP '2024-01-01' - s.created_at) / 86400000000.0) / 365.2425, 2)
    AS repo_age_years,
  floor(epoch_us(TIMESTAMP '2024-01-01' - s.pushed_at) / 86400000000.0)::BIGINT
    AS commit_staleness_days
FROM p LEFT JOIN s ON s.github_repo = p.github_repo
""")

REPO_CONTRIBUTORS_SQL = _with_history("""
WITH h AS ({history}), p AS (SELECT DISTINCT package_name, github_repo FROM h), """ + _LATEST_STATS + """
SELECT p.package_name, p.github_repo, len(s.contributors)::BIGINT AS contributions_count,
       s.size::BIGINT AS size_in_kb
FROM p LEFT JOIN s ON s.github_repo = p.github_repo
""")
