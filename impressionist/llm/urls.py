"""URL filter: allow and block rules, and a path-template tree for the URLs they don't cover.

Each host's paths form a tree. Segments with digits, and segments below a node with very many
children, become wildcards. URLs that a rule decides serve as labels. A host's branches whose
share of allowed URLs doesn't differ significantly are judged together, and a template is
rejected if its smoothed purity, the share of allowed URLs, is below one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressionist.sources.storage import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    part = lambda k: F.coalesce(
        F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")
    )
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.com/en/``, that covers the URL; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = (host == name) | host.endswith("." + name)
        found = F.when(fits & path.startswith(slash + start), rule).otherwise(found)
    return found


def _shape(path: Column) -> Column:
    """The path with every segment that holds a digit as a wildcard, without a closing slash."""
    return F.regexp_replace(F.regexp_replace(path, r"[^/]*[0-9][^/]*", "*"), "/+$", "")


def _templates(shapes: DataFrame, most_children: int) -> DataFrame:
    """Host, shape and template: segments below a node with many children become wildcards.

    Nodes that wildcards make equal count their children together, which may make more wildcards
    below. Each round settles at least one more level from the root; the last changes nothing.
    """
    found = shapes.select("host", "shape", F.col("shape").alias("template"))
    node = ["host", "depth", "parent"]
    part = F.when(F.col("wide"), "*").otherwise(F.col("part"))
    while True:
        nodes = found.select("*", F.posexplode(F.split("shape", "/")).alias("depth", "part"))
        nodes = nodes.withColumn("parent", F.expr("substring_index(template, '/', depth)"))
        wide = (
            nodes.groupBy(*node).agg(F.approx_count_distinct("part").alias("children"))
            .where(F.col("children") > most_children).select(*node, F.lit(True).alias("wide"))
        )
        found = cut_lineage(
            nodes.join(wide, node, "left").groupBy("host", "shape", F.col("template").alias("before"))
            .agg(F.array_sort(F.collect_list(F.struct("depth", part.alias("part")))).alias("parts"))
            .select("host", "shape", "before", F.array_join("parts.part", "/").alias("template"))
        )
        if found.where("template <> before").isEmpty():
            return found.drop("before")
        found = found.drop("before")


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    most_children: int = 50,
    prior: float = 10.0,
    least_z: float = 1.96,
) -> DataFrame:
    """The verdict on every URL: its rule's, else that of its path template.

    ``rules`` maps a host with a path start to ``allow`` or ``block``. Purity is smoothed with
    ``prior`` URLs towards the same template on all hosts, and that towards all URLs. Without
    any label every URL is allowed. A null URL has an empty host and path. Returns page_id, host,
    path, rule, verdict, template and purity.
    """
    host, path = url_parts(pages[url_col])
    rows = pages.select(pages[id_col].alias("page_id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("shape", _shape(F.col("path")))
    allowed = [r for r, verdict in rules.items() if verdict == "allow"]
    shapes = rows.groupBy("host", "shape").agg(
        F.count("rule").alias("n"), F.count(F.when(F.col("rule").isin(allowed), 1)).alias("good")
    )
    templates = _templates(shapes, most_children)
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    branches = cut_lineage(
        shapes.join(templates, ["host", "shape"]).groupBy("host", "template").agg(*sums)
    )
    total = branches.agg(*sums).first()
    overall = ((total.good or 0) + 1) / ((total.n or 0) + 1)
    everywhere = branches.groupBy("template").agg(*sums).select(
        "template", ((F.col("good") + prior * overall) / (F.col("n") + prior)).alias("usual")
    )
    hosts = branches.groupBy("host").agg(F.try_divide(F.sum("good"), F.sum("n")).alias("rate"))
    error = F.sqrt(F.try_divide(F.col("rate") * (1 - F.col("rate")), F.col("n")))
    distance = F.abs(F.try_divide("good", "n") - F.col("rate"))
    branches = branches.join(hosts, "host").withColumn(
        "alike", F.coalesce(distance <= least_z * error, F.lit(False))
    )
    merged = branches.groupBy("host", "alike").agg(
        F.sum("n").alias("all_n"), F.sum("good").alias("all_good")
    )
    own = lambda name: F.when(F.col("alike"), F.col("all_" + name)).otherwise(F.col(name))
    purity = (own("good") + prior * F.col("usual")) / (own("n") + prior)
    judged = branches.join(merged, ["host", "alike"]).join(everywhere, "template").select(
        "host", "template", purity.alias("purity")
    )
    verdicts = templates.join(judged, ["host", "template"]).select("host", "shape", "template", "purity")
    return rows.join(verdicts, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isin(allowed), "allow")
        .when(F.col("rule").isNotNull() | (F.col("purity") < 0.5), "block")
        .otherwise("allow").alias("verdict"),
        "template",
        "purity",
    )
