"""Allow and block rules for URLs, with blocks propagated to a page's aliases.

Redirects and canonical links indicate that two URLs refer to the same page. The connected
components of those links form alias classes. Blocking any member blocks the whole class, so a
blocked site cannot evade the filter through a mirror or link shortener. Explicit rules take
precedence: a URL allowed by a rule stays allowed regardless of its aliases, but allow verdicts do
not propagate.

URL variants that servers conventionally redirect to one another are normalized to a single node,
which avoids adding an edge for nearly every page.
"""

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.operators.components import connected_components
from adweave.operators.joins import lookup_join
from adweave.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Comments and scripts are matched only to skip the tags inside them.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:link|meta)\s[^<>]*+>)"
)
_ALIAS_TAG_PATTERN = r"(?is)^<(?:link\s.*canonical|meta\s.*refresh)"
_REFRESH_TARGET_PATTERN = re.compile(
    r"""[\s\d.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)
# Query parameters that only track where a visitor came from.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|gclid|fbclid|msclkid)=|^$"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _UPPER.lower())


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def normalize_url(url: Column) -> Column:
    """Strip scheme, ``www.``/``m.``, default port, trailing slash, tracking params and fragment."""
    host = F.regexp_replace(
        extract_host(url), r"^(?:www|m)\.(?=.*\.)|\.?(?::80|:443)?\z", ""
    )
    params = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(
        F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)), "&"
    )
    normalized = F.concat(
        host, F.regexp_replace(extract_path(url), r"/\z", ""), F.lit("?"), query
    )
    return F.when(extract_host(url) == "", url).otherwise(normalized)


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` per page.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``rules`` has ``verdict``, ``host`` and
    ``path``, and may be of any size. ``redirects`` adds crawler-observed ``src`` and ``dst`` pairs
    to the links declared in the HTML; their endpoints need not appear in ``pages``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest matching rule wins, with ties resolved in favor of allow. A page with no matching rule
    is blocked if a rule blocks any of its aliases, and is otherwise allowed. ``blocked_alias`` is
    the lexicographically smallest such alias.

    A URL that is null or has no ``://`` has an empty host and path. Null HTML yields no links, and
    long HTML is not truncated. Every input row produces an output row, including duplicates and
    rows with a null id. Rules and redirects containing nulls are ignored, as are other columns.
    Empty input produces an empty result.
    """
    url = F.coalesce("url", F.lit(""))
    tags = F.regexp_extract_all("html", F.lit(_HEAD_TAG_PATTERN), 0)
    pages = materialize(
        pages.select(
            "page_id",
            url.alias("url"),
            normalize_url(url).alias("address"),
            F.filter(tags, lambda tag: tag.rlike(_ALIAS_TAG_PATTERN)).alias("tags"),
        )
    )
    pages_with_tags = pages.filter(F.size("tags") > 0).select("url", "tags")
    links = pages_with_tags.mapInArrow(_extract_alias_links, "src string, dst string")
    if redirects is not None:
        links = links.union(redirects.select("src", "dst"))
    links = materialize(links.filter("src != '' AND dst != ''"))
    edges = links.select(
        *(normalize_url(F.col(name)).alias(name) for name in ("src", "dst"))
    )
    alias_classes = connected_components(edges.filter("src != dst")).toDF(
        "address", "alias_class"
    )

    def with_alias_class(urls: DataFrame) -> DataFrame:
        joined = lookup_join(urls, alias_classes, ["address"], stored=True)
        return joined.withColumn("alias_class", F.coalesce("alias_class", "address"))

    endpoints = links.select(F.explode(F.array("src", "dst")).alias("url"))
    matches = materialize(
        _match_best_rules(pages.select("url").union(endpoints), rules)
    )
    blocked = matches.filter(F.col("verdict") == BLOCK).withColumn(
        "address", normalize_url(F.col("url"))
    )
    blocked_classes = materialize(
        with_alias_class(blocked)
        .groupBy("alias_class")
        .agg(F.min("url").alias("blocked_alias"))
    )
    annotated = lookup_join(
        with_alias_class(pages.drop("tags")), blocked_classes, ["alias_class"]
    )
    inherited_verdict = F.when(F.col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK)
    return lookup_join(
        annotated.select("page_id", "url", "blocked_alias"), matches, ["url"]
    ).select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", inherited_verdict).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("blocked_alias")).alias("blocked_alias"),
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each materialized ``url`` with a match."""
    rules = materialize(
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            "verdict",
            F.translate("host", _UPPER, _UPPER.lower()).alias("domain"),
            "path",
        )
        .filter("domain != '' AND path IS NOT NULL")
    )
    (max_labels,) = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()
    host_suffixes = [
        F.substring_index("host", ".", -n) for n in range(1, (max_labels or 1) + 1)
    ]
    domains = urls.select("url", extract_host(F.col("url")).alias("host")).select(
        "url", F.explode(F.array_distinct(F.array(*host_suffixes))).alias("domain")
    )
    rule = F.concat("domain", "path")
    precedence = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    return (
        lookup_join(domains, rules, ["domain"], "inner", stored=True)
        .filter(F.startswith(extract_path(F.col("url")), "path"))
        .groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _extract_alias_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            {"src": page["url"], "dst": target}
            for page in batch.to_pylist()
            for tag in page["tags"]
            if (target := _AliasTagParser(page["url"], tag).target)
        ]
        yield pa.RecordBatch.from_pylist(
            links, pa.schema({"src": "string", "dst": "string"})
        )


class _AliasTagParser(HTMLParser):
    """Parse a canonical link or meta refresh into an absolute ``target`` URL (None if invalid)."""

    def __init__(self, url: str, tag: str):
        super().__init__()
        self.target = None
        self.feed(tag)
        try:
            self.target = self.target and urljoin(url, self.target.strip())
        except ValueError:
            self.target = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.target = attributes.get("href")
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            match = _REFRESH_TARGET_PATTERN.match(attributes.get("content", ""))
            self.target = match and match[1]
