"""Jobs that read landed records of one kind and reshape, filter or summarise them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonx
from ..functions.timex import iso_ts, rfc3339, ts_lit
from ..operators import graph, shape
from ..operators.config import rows
from ..sources.records import latest_by, object_records, raw_records
from ..sources.tables import read_table


def _text(path: str):
    return jsonx.value_text(jsonx.get("raw", path))


def team_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Each team with its root, depth and root-to-team path, following parent links."""
    teams = object_records(spark, folder, "team").withColumn("_id", _text("$.id"))
    teams = latest_by(teams.filter(jsonx.nonempty("_id")), "_id")
    nodes = teams.select(F.col("_id").alias("node_id"), _text("$.parent.id").alias("parent_id"))
    out = graph.walk_to_root(nodes)
    return out.select(
        F.col("node_id").alias("team_id"), "parent_id", "root_id", F.col("depth").cast("int"), "path"
    )


def _services(spark: SparkSession, folder: str) -> DataFrame:
    svc = object_records(spark, folder, "service").select(_text("$.id").alias("service_id"))
    return svc.filter(F.col("service_id").isNotNull()).distinct()


def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    inc = object_records(spark, folder, "incident").withColumn("_id", _text("$.id"))
    return latest_by(inc, "_id").select(
        F.col("_id").alias("incident_id"),
        _text("$.service.id").alias("service_id"),
        _text("$.status").alias("status"),
        iso_ts(_text("$.created_at")).alias("created_at"),
    )


def related_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Open and total incidents per service; services without incidents count 0."""
    counts = _incidents(spark, folder).groupBy("service_id").agg(
        F.count("*").alias("total_incidents"),
        F.count_if(F.coalesce(F.lower("status") != "resolved", F.lit(True))).alias("open_incidents"),
    )
    return _services(spark, folder).join(counts, "service_id", "left").select(
        "service_id",
        F.coalesce("open_incidents", F.lit(0)).cast("bigint").alias("open_incidents"),
        F.coalesce("total_incidents", F.lit(0)).cast("bigint").alias("total_incidents"),
    )


HISTORY_START, HISTORY_END, HISTORY_DAYS = "2026-01-01T00:00:00Z", "2026-06-30T00:00:00Z", 7


def window_history(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per service and 7-day window; every service gets every window, empty ones count 0.

    Windows are generated per service row (no cross join) and incidents are
    bucketed by arithmetic on their time, then joined on (service, window).
    """
    start, end = ts_lit(HISTORY_START), ts_lit(HISTORY_END)
    grid = _services(spark, folder).select(
        "service_id", F.explode(shape.fixed_windows(start, end, HISTORY_DAYS)).alias("w")
    ).select("service_id", "w.window_start", "w.window_end")
    inc = _incidents(spark, folder).filter((F.col("created_at") >= start) & (F.col("created_at") < end))
    idx = shape.window_index(F.col("created_at"), start, HISTORY_DAYS)
    counts = inc.groupBy(
        "service_id", (start + F.make_dt_interval(days=idx * HISTORY_DAYS)).alias("window_start")
    ).agg(F.count_distinct("incident_id").alias("incidents"))
    return grid.join(counts, ["service_id", "window_start"], "left").select(
        "service_id", "window_start", "window_end", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents")
    )


def group_refs_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each service's references split into team and escalation-policy id lists."""
    svc = object_records(spark, folder, "service").withColumn("_id", _text("$.id"))
    svc = latest_by(svc, "_id")
    refs = F.concat(
        F.coalesce(jsonx.as_array(jsonx.get("raw", "$.teams")), F.array().cast("array<variant>")),
        F.array(jsonx.get("raw", "$.escalation_policy")),
    )

    def ids(kind: str):
        picked = F.filter(refs, lambda r: jsonx.value_text(jsonx.get(r, "$.type")) == kind)
        return F.coalesce(shape.ordered_distinct(F.transform(picked, lambda r: jsonx.value_text(jsonx.get(r, "$.id")))),
                          F.array().cast("array<string>"))

    return svc.select(
        F.col("_id").alias("service_id"),
        ids("team_reference").alias("team_ids"),
        ids("escalation_policy_reference").alias("policy_ids"),
    )


def _update_time():
    issue = F.col("kind") == "issue"
    return iso_ts(F.when(issue, _text("$.fields.updated")).otherwise(_text("$.updated_at")))


def incremental_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records updated at or after their mapping's cursor; no time or no cursor keeps the record.

    Cursors are a small configuration table; they become a literal lookup in
    the plan, so the records are never shuffled to meet them.
    """
    cursors = rows(read_table(spark, folder, "sync_cursors").filter(F.col("resource_index") == 0))
    cursor = None
    for r in cursors:
        if r["cursor"] is None:
            continue
        cond = (F.col("integration") == r["integration"]) & (F.col("kind") == r["kind"])
        value = ts_lit(r["cursor"])
        cursor = F.when(cond, value) if cursor is None else cursor.when(cond, value)
    recs = raw_records(spark, folder).withColumn("updated_at", _update_time())
    if cursor is None:
        kept = recs
    else:
        recs = recs.withColumn("_cursor", cursor)
        kept = recs.filter(F.col("_cursor").isNull() | F.col("updated_at").isNull() | (F.col("updated_at") >= F.col("_cursor")))
    return kept.select("record_seq", "kind", "updated_at")


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue key, the record with the greatest version text (fields.updated), then the latest landing."""
    issues = object_records(spark, folder, "issue").select(
        "record_seq", _text("$.key").alias("key"), _text("$.fields.updated").alias("version")
    ).filter(F.col("key").isNotNull())
    order = F.struct(F.col("version").isNotNull(), F.col("version"), F.col("record_seq"))
    return issues.groupBy("key").agg(F.max_by(F.struct("record_seq", "version"), order).alias("w")).select(
        "key", "w.record_seq", "w.version"
    )


def _pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    return object_records(spark, folder, "pull_request")


RECENT_CUTOFF, RECENT_K = "2026-06-01T00:00:00Z", 5


def recent_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five most recently created pull requests per repository since a cutoff.

    ``row_number() <= k`` plans as a per-task group limit before the shuffle,
    so a repository with a third of all pull requests ships only k rows per task.
    """
    prs = latest_by(_pull_requests(spark, folder).withColumn("_id", _text("$.id")), "_id").select(
        _text("$.repository.full_name").alias("repository"),
        jsonx.get("raw", "$.id", "bigint").alias("pr_id"),
        iso_ts(_text("$.created_at")).alias("created_at"),
    )
    prs = prs.filter(F.col("created_at") >= ts_lit(RECENT_CUTOFF))
    w = Window.partitionBy("repository").orderBy(F.col("created_at").desc(), F.col("pr_id").desc())
    return prs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= RECENT_K).select(
        "repository", F.col("rank").cast("int"), "pr_id", "created_at"
    )


LOOKBACK_AS_OF, LOOKBACK_DAYS = "2026-06-30T00:00:00Z", 30


def lookback_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Pull requests created in the 30 days before an as-of time; rows without a time are dropped."""
    prs = _pull_requests(spark, folder).select("record_seq", iso_ts(_text("$.created_at")).alias("created_at"))
    since = ts_lit(LOOKBACK_AS_OF) - F.make_dt_interval(days=F.lit(LOOKBACK_DAYS))
    return prs.filter(F.col("created_at") >= since)


# Pull request scope: allowed states, repositories named outright and whole organisations.
SCOPE_STATES = ["open", "merged"]
SCOPE_REPOSITORIES = ["org-a/platform-core"]
SCOPE_ORGS = ["org-b"]
BOT_SUFFIX = "[bot]"


def scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Pull requests in scope: allowed state, repository or organisation, and not written by a bot."""
    prs = _pull_requests(spark, folder).select(
        "record_seq",
        _text("$.repository.full_name").alias("repository"),
        _text("$.state").alias("state"),
        _text("$.user.login").alias("author"),
        jsonx.get("raw", "$.is_bot", "boolean").alias("_is_bot"),
    )
    cond = F.lit(True)
    if SCOPE_STATES:
        cond = cond & F.lower("state").isin([s.lower() for s in SCOPE_STATES])
    in_repo = F.col("repository").isin(SCOPE_REPOSITORIES)
    for org in SCOPE_ORGS:
        in_repo = in_repo | F.col("repository").startswith(org + "/")
    looks_bot = F.coalesce(F.lower("author").endswith(BOT_SUFFIX), F.lit(False))
    bot = F.coalesce(F.col("_is_bot"), looks_bot)
    return prs.filter(cond & F.coalesce(in_repo, F.lit(False)) & ~bot).drop("_is_bot")


def unnest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per status entry of each deployment, in order, with the deployment id."""
    deps = object_records(spark, folder, "deployment").select(
        "record_seq",
        _text("$.id").alias("deployment_id"),
        F.posexplode(jsonx.as_array(jsonx.get("raw", "$.statuses"))).alias("pos", "s"),
    )
    return deps.select(
        "record_seq",
        "deployment_id",
        F.col("pos").cast("int"),
        jsonx.value_text(jsonx.get("s", "$.state")).alias("state"),
        iso_ts(jsonx.value_text(jsonx.get("s", "$.created_at"))).alias("created_at"),
    )


def normalize_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Pull requests with node wrappers as lists, count wrappers as numbers, lower-case state and a draft flag."""

    def nodes(path: str, field: str):
        arr = jsonx.as_array(jsonx.get("raw", path))
        return F.transform(arr, lambda n: jsonx.value_text(jsonx.get(n, f"$.{field}")))

    return _pull_requests(spark, folder).select(
        "record_seq",
        F.lower(_text("$.state")).alias("state"),
        nodes("$.reviewRequests.nodes", "login").alias("reviewers"),
        nodes("$.labels.nodes", "name").alias("labels"),
        jsonx.get("raw", "$.comments.totalCount", "bigint").alias("comment_count"),
        jsonx.get("raw", "$.draft", "boolean").alias("is_draft"),
    )


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Issue date-times as UTC timestamps, and the update time as RFC 3339 text."""
    issues = object_records(spark, folder, "issue").select(
        "record_seq",
        iso_ts(_text("$.fields.created")).alias("created"),
        iso_ts(_text("$.fields.updated")).alias("updated"),
        iso_ts(_text("$.fields.resolutiondate")).alias("resolved"),
    )
    return issues.withColumn("updated_text", rfc3339("updated"))


def _cloud(spark: SparkSession, folder: str) -> DataFrame:
    return object_records(spark, folder, "cloud_resource")


def _tag_list():
    return jsonx.get("raw", "$.Properties.Tags", "array<struct<Key:string,Value:string>>")


def tags_to_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each cloud resource's tag list as a map; a repeated key keeps its last value."""
    return _cloud(spark, folder).select(
        "record_seq",
        _text("$.Identifier").alias("identifier"),
        shape.pairs_to_map(F.coalesce(_tag_list(), F.array().cast("array<struct<Key:string,Value:string>>"))).alias(
            "tags"
        ),
    )


# Tags that take a cloud resource out of the catalog, as (key, value) pairs.
EXCLUDED_TAGS = [("env", "test"), ("app", "legacy")]


def exclude_by_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Cloud resources without an excluded tag; resources with unknown tags stay."""
    tags = _tag_list()
    hit = F.exists(
        tags,
        lambda t: F.lit(False) if not EXCLUDED_TAGS else
        _any([(t["Key"] == k) & (t["Value"] == v) for k, v in EXCLUDED_TAGS]),
    )
    return _cloud(spark, folder).filter(~F.coalesce(hit, F.lit(False))).select(
        "record_seq", _text("$.Identifier").alias("identifier")
    )


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def merge_facets(spark: SparkSession, folder: str) -> DataFrame:
    """One merged property object per cloud resource; later facets overwrite earlier ones key by key."""
    cloud = _cloud(spark, folder).select(
        "record_seq", _text("$.Identifier").alias("identifier"), jsonx.get("raw", "$.Properties").alias("props")
    ).filter(F.col("identifier").isNotNull())
    merged = shape.merge_objects(cloud, "identifier", "record_seq", "props")
    counts = cloud.groupBy("identifier").agg(F.count("*").alias("facets"))
    return counts.join(merged, "identifier", "left").select(
        "identifier",
        F.coalesce(jsonx.canonical("merged"), F.lit("{}")).alias("properties"),
        "facets",
    )


# Child request path per repository; the first placeholder takes the parent's field.
CHILD_PATH_TEMPLATE = "/repos/{full_name}/pulls"
CHILD_FIELD = "full_name"


def fan_out_params(spark: SparkSession, folder: str) -> DataFrame:
    """One child request path per repository record that has a name and is not archived."""
    repos = object_records(spark, folder, "repository").select(
        "record_seq",
        _text(f"$.{CHILD_FIELD}").alias("full_name"),
        jsonx.get("raw", "$.archived").alias("archived"),
    )
    head, sep, tail = CHILD_PATH_TEMPLATE.partition("{" + CHILD_FIELD + "}")
    path = F.concat(F.lit(head), F.col("full_name"), F.lit(tail)) if sep else F.lit(CHILD_PATH_TEMPLATE)
    not_archived = F.coalesce(F.to_json(F.col("archived")) != "true", F.lit(True))
    return repos.filter(F.col("full_name").isNotNull() & (F.length("full_name") > 0) & not_archived).select("record_seq", "full_name", path.alias("path"))


def discover_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """The users whom pull requests ask for a review, each once, with the pull request that named them first."""
    nodes = jsonx.get("raw", "$.reviewRequests.nodes")
    listed = F.when(jsonx.json_kind(nodes) == "array", jsonx.as_array(nodes)).otherwise(F.array(nodes))
    found = object_records(spark, folder, "pull_request").select(
        "record_seq", _text("$.repository.full_name").alias("full_name"), _text("$.number").alias("number"), F.posexplode(listed).alias("pos", "user")
    )
    found = found.withColumn("login", jsonx.value_text(jsonx.get("user", "$.login")))
    found = found.filter((jsonx.json_kind("user") == "object") & jsonx.nonempty("login"))
    stamps = ["__full_name", "__number"]
    own = F.map_filter(jsonx.as_map("user"), lambda k, _: ~k.isin(stamps))
    stamp = F.create_map(F.lit(stamps[0]), F.col("full_name").cast("variant"), F.lit(stamps[1]), F.col("number").cast("variant"))
    first = found.groupBy("login").agg(F.min_by(F.struct("record_seq", "pos", "user", "full_name", "number"), F.struct("record_seq", "pos")).alias("first"))
    return first.select("login", "first.*").select("login", "record_seq", "pos", jsonx.canonical(F.to_variant_object(F.map_concat(own, stamp))).alias("record"))
