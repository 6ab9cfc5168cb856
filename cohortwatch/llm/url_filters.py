"""URL allow and block rules, propagated to page aliases through redirects and canonical links."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm.components import connected_components
from cohortwatch.operators.lookup import WEIGHT_COLUMN, Lookup
from cohortwatch.operators.rows import compute_once
from cohortwatch.session import create_small_dataframe
from cohortwatch.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Query parameters used only for traffic attribution.
TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid|msclkid)=[^&]*&?"

# Comments and scripts match with an empty capture group so that tags inside them are skipped.
ALIAS_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
META_REFRESH_PATTERN = r"""(?is)^meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, 1),
        ASCII_UPPERCASE,
        ASCII_UPPERCASE.lower(),
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, 2)


def normalise_url(url: Column) -> Column:
    """Strip the scheme, fragment and tracking parameters to get an alias graph node. Null if there is no host."""
    query = F.regexp_replace(
        F.regexp_replace(
            F.regexp_extract(url, URL_PARTS_PATTERN, 3), TRACKING_PARAM_PATTERN, ""
        ),
        r"[?&]\z",
        "",
    )
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    return F.concat(F.nullif(url_host(url), F.lit("")), path, query)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A few rules, given as (action, rule) such as ``("block", "example.com/de/")``, as a table."""
    return create_small_dataframe(spark, rules, "action string, rule string")


def _resolve_url(link: Column, base_url: Column) -> Column:
    """Convert a link to an absolute URL, resolving leading ``./`` and ``../`` against the directory of ``base_url``."""
    dot_segments = F.regexp_extract(link, r"^(?:\.\.?/)*+", 0)
    base_segments = F.split(url_path(base_url), "/")
    depth = F.greatest(
        F.size(base_segments) - 1 - F.regexp_count(dot_segments, F.lit(r"\.\./")),
        F.lit(1),
    )
    resolved_path = F.concat_ws(
        "/",
        F.slice(base_segments, 1, depth),
        F.substr(link, F.length(dot_segments) + 1),
    )
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("#"), base_url)
        .when(
            link.startswith("?"),
            F.concat(F.lit("http://"), url_host(base_url), url_path(base_url), link),
        )
        .otherwise(
            F.concat(
                F.lit("http://"),
                url_host(base_url),
                F.when(link.startswith("/"), link).otherwise(resolved_path),
            )
        )
    )


def _extract_alias_targets(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the unresolved ``targets`` of canonical links and meta refresh redirects."""
    tags_df = compute_once(
        pages_df.select("page_id", "url", "html"),
        {"tags": f'regexp_extract_all(html, r"{ALIAS_TAG_PATTERN}")'},
    )
    targets = F.transform(
        "tags",
        lambda tag: F.concat(
            *(
                F.regexp_extract(tag, pattern, 1)
                for pattern in (CANONICAL_LINK_PATTERN, META_REFRESH_PATTERN)
            )
        ),
    )
    return tags_df.select(
        "page_id", "url", F.array_remove(targets, "").alias("targets")
    )


class _HostRuleLookup:
    """A lookup table of rules keyed by host, broadcast only if its measured size is small enough."""

    def __init__(self, rules: DataFrame):
        rule_url = F.concat(F.lit("://"), "rule")
        action = F.when(F.col("action").isin(ALLOW, BLOCK), F.col("action"))
        parsed_df = rules.filter(
            F.col("rule").isNotNull() & F.col("action").isNotNull()
        ).select(
            url_host(rule_url).alias("suffix"),
            url_path(rule_url).alias("prefix"),
            F.coalesce(
                action, F.raise_error("The action of a rule must be allow or block.")
            ).alias("choice"),
            F.lit(1).alias(WEIGHT_COLUMN),
        )
        self._lookup = Lookup.build(
            parsed_df.distinct(),
            ["suffix"],
            labels=F.collect_set(F.size(F.split("suffix", r"\."))),
        )

    def decide(self, urls_df: DataFrame) -> DataFrame:
        """Return the highest-priority ``rule`` and ``action`` for each distinct ``host`` and ``path`` with a match."""
        suffixes = [
            F.substring_index("host", ".", -n_labels)
            for n_labels in self._lookup.figures["labels"] or [1]
        ]
        probe_df = urls_df.select(
            "host",
            "path",
            F.explode(F.array_distinct(F.array(*suffixes))).alias("suffix"),
        )
        matches_df = self._lookup.join(probe_df, "path").filter(
            F.col("path").startswith(F.col("prefix"))
        )
        rule = F.concat("suffix", "prefix")
        priority = F.struct(
            F.length(rule),
            F.col("choice") == ALLOW,
            rule.alias("rule"),
            F.col("choice").alias("action"),
        )
        best_matches_df = matches_df.groupBy("host", "path").agg(
            F.max(priority).alias("best")
        )
        return materialize(
            best_matches_df.select("host", "path", "best.rule", "best.action")
        )


def _with_url_parts(urls_df: DataFrame) -> DataFrame:
    url = F.col("url")
    return urls_df.withColumns(
        {"host": url_host(url), "path": url_path(url), "node": normalise_url(url)}
    )


def apply_url_rules(
    pages_df: DataFrame, rules: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``basis`` and ``alias_group`` for each page.

    ``rules`` has ``action`` and ``rule`` columns. A rule matches URLs on its host or any subdomain by path prefix.
    The longest matching rule determines the verdict (basis ``rule``), with allow rules taking precedence on ties.

    A page with no matching rule inherits its verdict from its aliases (basis ``alias``): all URLs, crawled or not,
    connected to it by canonical links and meta refresh redirects in ``html``, or by the crawler's ``redirects_df``
    (``url``, ``target``). It is blocked if a rule blocks at least one alias and no rule allows any. All remaining
    pages are allowed (basis ``default``).

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Null ``html`` yields no links, and
    rules and redirects containing nulls are ignored. Duplicate rows get the same verdict.
    """
    parsed_pages_df = materialize(_with_url_parts(_extract_alias_targets(pages_df)))
    links_df = parsed_pages_df.select("url", F.explode("targets").alias("target"))
    links_df = links_df.withColumn(
        "target", F.replace("target", F.lit("&amp;"), F.lit("&"))
    )
    if redirects_df is not None:
        links_df = links_df.union(redirects_df.select("url", "target"))
    links_df = materialize(
        links_df.withColumn("target", _resolve_url(F.col("target"), F.col("url")))
    )
    components_df = connected_components(
        links_df.select(
            *(normalise_url(F.col(column)).alias(column) for column in links_df.columns)
        )
    )

    def add_alias_group(df: DataFrame) -> DataFrame:
        return df.join(components_df, "node", "left").withColumn(
            "alias_group", F.coalesce("component", "node")
        )

    linked_urls_df = _with_url_parts(
        links_df.select(F.explode(F.array("url", "target")).alias("url"))
    )
    all_urls_df = parsed_pages_df.select(*linked_urls_df.columns).union(linked_urls_df)
    matched_rules_df = _HostRuleLookup(rules).decide(all_urls_df)
    matches_by_group = add_alias_group(
        all_urls_df.join(matched_rules_df, ["host", "path"])
    ).groupBy("alias_group")
    inherited_action = (
        F.when(F.bool_or(F.col("action") == ALLOW), ALLOW)
        .otherwise(BLOCK)
        .alias("inherited")
    )
    page_actions_df = add_alias_group(
        parsed_pages_df.join(matched_rules_df, ["host", "path"], "left")
    )
    page_actions_df = page_actions_df.join(
        materialize(matches_by_group.agg(inherited_action)), "alias_group", "left"
    )
    basis = (
        F.when(F.col("rule").isNotNull(), "rule")
        .when(F.col("inherited").isNotNull(), "alias")
        .otherwise("default")
    )
    verdict = F.coalesce("action", "inherited", F.lit(ALLOW))
    return page_actions_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        basis.alias("basis"),
        "alias_group",
    )
