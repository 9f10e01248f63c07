"""Learn a tree of path templates per host from labelled URLs, using only built-in Spark functions.

The tree is stored as two tables and built for all hosts at once, one level at a time. URLs are first aggregated by
route, their list of normalised path segments. Every later step is a sum or a join that Spark can distribute, so hosts
of any size are supported.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.expressions import let
from tillroll.llm.urls import extract_host, extract_path
from tillroll.operators.joins import join_lookup
from tillroll.workspace import stage

WILDCARD = "*"

_UUID_PATTERN = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_HASH_PATTERN = "(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{12,}"
_NODE_KEYS = ["host", "template"]
_BRANCH_KEYS = ["host", "template", "segment"]
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for fitting a template tree.

    A segment seen in fewer than ``least_urls`` URLs is treated as a variable. A branch is merged with its siblings
    unless its bad-label rate differs from theirs by more than ``deviations`` standard errors. Branches that do differ
    are merged with each other if their rates fall in the same one of ``bands`` equal-width bins.

    The first ``levels`` levels are always built. Beyond that, a template keeps splitting, to any depth, while at least
    ``least_urls`` of its URLs have more segments and it has both label classes and more than one route.

    A template's rate is smoothed with ``smoothing`` pseudo-counts towards the rate in the rest of its parent, and a
    host's towards the global rate. Excluding a template's own labels from its prior prevents a single bad page from
    being counted again at every level.
    """

    least_urls: int = 5
    deviations: float = 2.58
    bands: int = 4
    smoothing: float = 4.0
    levels: int = 6


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree: ``nodes`` holds each template's smoothed bad-label rate; ``branches`` link it to each ``child``."""

    nodes: DataFrame
    branches: tuple[DataFrame, ...]
    overall: float
    levels: int

    @classmethod
    def fit(
        cls, examples: DataFrame, config: TreeConfig | None = None
    ) -> "TemplateTree":
        """Fit a tree on all rows of ``url`` and boolean ``bad``. Rows with a null label only contribute their paths."""
        config = config or TreeConfig()
        url = F.col("url").cast("string")
        is_bad = F.col("bad").cast("boolean")
        routes = stage(
            examples.select(
                extract_host(url).alias("host"),
                path_to_route(extract_path(url)),
                is_bad.alias("bad"),
            )
            .filter(F.col("host") != "")
            .groupBy("host", "route")
            .agg(
                F.count("*").alias("urls"),
                F.count("bad").alias("labelled"),
                F.count_if("bad").alias("bad"),
            )
        ).withColumn("template", F.lit(""))
        max_depth, global_rate = routes.agg(
            F.max(F.size("route")), F.try_divide(F.sum("bad"), F.sum("labelled"))
        ).first()
        global_rate = global_rate or 0.0

        roots = routes.groupBy(*_NODE_KEYS).agg(*_sum_counts())
        nodes = [
            stage(
                roots.select(
                    *_NODE_KEYS, *_compute_smoothed_purity(F.lit(global_rate), config)
                )
            )
        ]
        branches = []
        for level in range(max_depth or 0):
            if branches:
                routes = (
                    routes.join(branches[-1], _BRANCH_KEYS)
                    .withColumn("template", F.col("child"))
                    .drop("child")
                )
            if level >= config.levels:
                routes = _filter_splittable_routes(routes, level, config)
            routes = stage(
                routes.filter(F.size("route") > level).withColumn(
                    "segment", F.col("route")[level]
                )
            )
            if level >= config.levels and routes.isEmpty():
                break
            level_branches, level_nodes = _grow_level(routes, nodes[-1], config)
            branches.append(level_branches)
            nodes.append(level_nodes)
        return cls(
            reduce(DataFrame.unionByName, nodes).drop("evidence"),
            tuple(branches),
            global_rate,
            config.levels,
        )

    def classify(self, pages: DataFrame) -> DataFrame:
        """Add ``template`` and its ``purity`` (smoothed bad-label rate) to rows with a ``host`` and a ``path``.

        An unseen segment matches the wildcard. A path that only partly matches the tree gets the purity of its deepest
        matching template, and an unseen host gets null. A trailing wildcard also covers all segments deeper than the
        tree.
        """
        max_depth = max(len(self.branches), self.levels)
        route = F.slice(path_to_route(F.col("path")), 1, max_depth + 1)
        keyed_pages = pages.select(
            F.struct("*").alias("page"), "host", route.alias("route")
        )
        routes = (
            keyed_pages.select("host", "route")
            .distinct()
            .withColumn("template", F.lit(""))
        )
        routes = routes.join(self.nodes, _NODE_KEYS, "left")
        for level, branches in enumerate(self.branches):
            if level >= self.levels:
                routes = stage(
                    routes
                )  # Truncate lineage so the query plan does not grow with tree depth.
            fallback = F.when(
                F.col("segment").isNotNull(),
                F.concat("template", F.lit(f"/{WILDCARD}")),
            )
            routes = (
                routes.withColumn("segment", F.get("route", level))
                .join(branches, _BRANCH_KEYS, "left")
                .select(
                    "host",
                    "route",
                    F.coalesce("child", fallback, "template").alias("template"),
                    "purity",
                )
                .join(
                    self.nodes.withColumnRenamed("purity", "deeper"), _NODE_KEYS, "left"
                )
                .select(
                    "host",
                    "route",
                    "template",
                    F.coalesce("deeper", "purity").alias("purity"),
                )
            )
        depth = F.size("route")
        wildcard = F.lit(f"/{WILDCARD}")
        padded = F.concat(
            "template",
            F.repeat(wildcard, F.least(depth, F.lit(max_depth)) - len(self.branches)),
        )
        suffix = F.when(
            (depth > max_depth) & ~padded.endswith(wildcard), wildcard
        ).otherwise("")
        template = F.when(depth == 0, "/").otherwise(F.concat(padded, suffix))
        classified = join_lookup(
            keyed_pages, routes.withColumn("template", template), ["host", "route"]
        )
        page = (
            F.col("page")
            .withField("template", F.col("template"))
            .withField("purity", F.col("purity"))
        )
        return classified.select(page.alias("page")).select("page.*")


def path_to_route(path: Column) -> Column:
    """Split a path into segments, replacing hashes and UUIDs with ``{id}`` and other numbers with ``{n}``."""
    escaped = F.replace(
        F.replace(path, F.lit("{"), F.lit("{{")),
        F.lit(WILDCARD),
        F.lit(f"{{{WILDCARD}}}"),
    )
    masked = F.regexp_replace(
        F.regexp_replace(
            escaped, rf"(?i)\b(?:{_UUID_PATTERN}|{_HASH_PATTERN})\b", "{id}"
        ),
        "[0-9]+",
        "{n}",
    )
    normalised = F.btrim(F.regexp_replace(masked, "/+", "/"), F.lit("/"))
    return let(normalised, lambda text: F.array_remove(F.split(text, "/"), "")).alias(
        "route"
    )


def _filter_splittable_routes(
    routes: DataFrame, level: int, config: TreeConfig
) -> DataFrame:
    """Keep the routes of templates where another split could still separate good URLs from bad ones."""
    deeper_url_count = F.sum(F.when(F.size("route") > level, F.col("urls")))
    templates = routes.groupBy(*_NODE_KEYS).agg(
        deeper_url_count.alias("further"), F.count("*").alias("routes"), *_sum_counts()
    )
    is_mixed = (
        (F.col("routes") > 1) & (F.col("bad") > 0) & (F.col("bad") < F.col("labelled"))
    )
    return join_lookup(
        routes,
        templates.filter(is_mixed & (F.col("further") >= config.least_urls)).select(
            *_NODE_KEYS
        ),
        _NODE_KEYS,
    )


def _grow_level(
    routes: DataFrame, parents: DataFrame, config: TreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Build one tree level, returning the (template, segment) to child mapping and the child nodes with their purity."""
    parent_stats = (
        routes.groupBy(*_NODE_KEYS)
        .agg(*_sum_counts("family_"))
        .join(parents, _NODE_KEYS)
    )
    branch_stats = join_lookup(
        routes.groupBy(*_BRANCH_KEYS).agg(*_sum_counts()), parent_stats, _NODE_KEYS
    )
    grouped = stage(
        branch_stats.select(
            *_BRANCH_KEYS,
            *_COUNT_COLUMNS,
            "purity",
            "evidence",
            _assign_branch_group(config).alias("group"),
        )
    )

    first = F.col("first")
    last = F.col("last")
    group_size = F.col("members")
    child_name = (
        F.when((group_size == 1) & (F.col("urls") >= config.least_urls), first)
        .when(F.col("group") < 0, WILDCARD)
        .otherwise(
            F.concat(
                F.lit("{"),
                first,
                F.when(group_size > 2, "|..|").otherwise("|"),
                last,
                F.lit("}"),
            )
        )
    )
    prior = F.try_divide(
        F.expr("greatest(purity * evidence - bad, 0)"), F.expr("evidence - labelled")
    )
    children = stage(
        grouped.groupBy(*_NODE_KEYS, "group", "purity", "evidence")
        .agg(
            F.min("segment").alias("first"),
            F.max("segment").alias("last"),
            F.count("*").alias("members"),
            *_sum_counts(),
        )
        .select(
            *_NODE_KEYS,
            "group",
            F.concat_ws("/", "template", child_name).alias("child"),
            *_compute_smoothed_purity(prior, config),
        )
    )
    branches = stage(
        grouped.drop("purity")
        .join(children, [*_NODE_KEYS, "group"])
        .select(*_BRANCH_KEYS, "child")
    )
    return branches, children.select(
        "host", F.col("child").alias("template"), "purity", "evidence"
    )


def _assign_branch_group(config: TreeConfig) -> Column:
    """Return a branch's bad-rate bin, or -1 if it merges into the wildcard, based on a two-proportion z-test."""
    label_count = F.col("labelled")
    sibling_label_count = F.col("family_labelled") - F.col("labelled")
    bad_rate = F.try_divide("bad", label_count)
    pooled_rate = F.try_divide("family_bad", "family_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (
            F.try_divide(F.lit(1), label_count)
            + F.try_divide(F.lit(1), sibling_label_count)
        )
    )
    rate_diff = F.abs(
        bad_rate - F.try_divide(F.col("family_bad") - F.col("bad"), sibling_label_count)
    )
    is_significant = (F.col("urls") >= config.least_urls) & (
        rate_diff > config.deviations * F.sqrt(variance)
    )
    return F.when(
        is_significant,
        F.least(F.floor(bad_rate * config.bands), F.lit(config.bands - 1)),
    ).otherwise(-1)


def _compute_smoothed_purity(prior: Column, config: TreeConfig) -> list[Column]:
    """Return the smoothed ``purity`` and its denominator, ``evidence``: the label count plus the pseudo-counts."""
    evidence = F.col("labelled") + config.smoothing
    purity = F.try_divide(
        F.col("bad") + config.smoothing * F.coalesce(prior, F.lit(0.0)), evidence
    )
    return [purity.alias("purity"), evidence.alias("evidence")]


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]
