"""Allow or block pages by rules on their host and path.

Hosts are written backwards (``org.example``), followed by the path, so a rule is a
prefix and the keys it fits form an interval. Rules and pages are sorted together
once. Sweeping over them keeps the stack of nested rules that the last rule
opened; the deepest one that still fits a key is its longest rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetmend.runtime import checkpoint_root

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: str = "url") -> list:
    """Columns ``host`` (A to Z in lower case) and ``path`` of a URL column; both are empty
    without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return [F.translate(part(1), _CAPITALS, _CAPITALS.lower()).alias("host"), part(2).alias("path")]


def _backwards(labels):
    return F.array_join(F.reverse(labels), ".")


def _nested(rules: DataFrame) -> DataFrame:
    """Each rule's ``key`` with its ``stack``: the rules that enclose it and itself, outermost first."""
    # of two verdicts on one key, block wins
    ruled = (rules.where("host is not null and path is not null")
             .select(F.concat(_backwards(F.split("host", r"\.")), "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict")
             .groupBy("key", "rule").agg(F.max("verdict").alias("verdict")))
    prefixes = ruled.select("key", F.explode(F.expr("transform(sequence(0, length(key)), n -> substring(key, 1, n))")).alias("outer"))
    outer = ruled.select(F.col("key").alias("outer"), F.struct(F.length("key").alias("size"), F.col("key").alias("prefix"), "rule", "verdict").alias("open"))
    return prefixes.join(outer, "outer").groupBy("key").agg(F.array_sort(F.collect_list("open")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Apply to every page the longest rule that fits its URL.

    ``pages`` has ``page_id`` (any type) and ``url``; ``rules`` has ``host, path`` and
    ``verdict`` (allow or block); other columns are ignored. A rule fits its host and all
    subdomains, if the URL's path starts with the rule's. Returns ``page_id, host, path,
    rule`` (host and path, or null) and ``verdict`` (the rule's, or ``default``), one row
    per input row.

    A null URL, or one without ``://``, has an empty host and path. Rules with a null host
    or path are ignored; where rules contradict each other, the page is blocked. Without
    rules every page gets the default; an empty table gives an empty result.

    Pages are dealt out by ranges of keys and row, so a host with a third of all pages
    fills many partitions. Only one stack for each partition is carried on to the next.
    """
    checkpoint_root(pages.sparkSession)
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # rows are numbered once and for all, since they are joined by number later
    rows = pages.select("page_id", *split_url()).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    nested = _nested(rules).checkpoint()
    depth = nested.agg(F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\.")))).first()[0] or 0
    if not depth:
        return rows.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    # a page is looked up under each domain that encloses its host and could have a rule
    labels = F.reverse(F.split("host", r"\."))
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))), lambda k: F.array_join(F.slice(labels, 1, k), "."))
    keys = rows.select(F.explode(domains).alias("domain"), "path", "row").select(
        F.concat("domain", "path").alias("key"), "row", F.lit(None).cast(nested.schema["stack"].dataType).alias("stack"))
    swept = (nested.select("key", F.lit(-1).cast("long").alias("row"), "stack").unionByName(keys)
             .repartitionByRange(n, "key", "row").withColumn("range", F.spark_partition_id()).checkpoint())
    last = F.last("stack", ignorenulls=True)
    carried = (swept.groupBy("range").agg(F.max(F.when(F.col("stack").isNotNull(), F.struct("key", "stack"))).alias("end"))
               .select("range", F.last("end", ignorenulls=True).over(
                   Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))["stack"].alias("before")))
    running = last.over(Window.partitionBy("range").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0))
    fitting = F.filter(F.coalesce("running", "before"), lambda rule: F.expr("key").startswith(rule["prefix"]))
    best = (swept.withColumn("running", running).where("row >= 0").join(F.broadcast(carried), "range")
            .select("row", fitting.alias("fitting")).where("size(fitting) > 0")
            .select("row", F.element_at("fitting", -1).alias("rule"))
            .groupBy("row").agg(F.max(F.struct(F.length("rule.rule").alias("size"), "rule.rule", "rule.verdict")).alias("best")))
    return rows.join(best, "row", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
