"""Apply URL allow and block rules, propagating decisions to page aliases through redirects and canonical links."""

import contextlib
import html
import re
import string
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.llm.batches import map_slices
from leadsieve.llm.components import connected_components, map_to_components
from leadsieve.llm.tables import working_tables
from leadsieve.operators.joins import lookup
from leadsieve.sources.scratch import stored

# Captures the host, path and query after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched only so that tags inside them are skipped.
_HEAD_TAG = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*+)>)"
_ALIAS_TAG = r"(?i)canonical|refresh|^base"
_ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each row's `page_id`, `url`, `host`, `path`, direct `rule`, `verdict`, `alias_group` and `inherited_rule`.

    `rules` has columns `action` (`allow` or `block`), `host` and `path`. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest matching rule wins, and `allow` wins ties.

    URLs are aliases if they are connected, in either direction and over any number of hops, by canonical links,
    refresh tags or the (`url`, `target`) rows of a crawler's `redirects`, or if they differ only in scheme, fragment
    or host case. A direct match always takes precedence. A page without one inherits a rule from its aliases, which
    need not be in `pages`: an explicit `allow` if any alias has one, otherwise a `block`. All other pages are allowed.

    A null URL, or one without `://`, has an empty host and path, no rule and no aliases. A null `html` has no links,
    and long HTML is searched in full. Null ids and duplicate rows are preserved.
    """
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        _is_allow_rule(),
    )
    tags = F.filter(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(_HEAD_TAG)),
        lambda t: t.rlike(_ALIAS_TAG),
    )

    with working_tables(pages.sparkSession) as materialize:
        page_tags = materialize(
            pages.select("page_id", F.col("url").cast("string"), tags.alias("tags"))
        )
        links = map_slices(
            page_tags.filter("size(tags) > 0"),
            _declared_links,
            "url string, target string",
        )
        links = materialize(
            links
            if redirects is None
            else links.union(redirects.select("url", "target"))
        )
        components = connected_components(
            links.select(
                _resource_key("url").alias("a"), _resource_key("target").alias("b")
            ),
            materialize,
        )

        urls = page_tags.select("url").union(
            links.select(F.explode(F.array("url", "target")))
        )
        url_rules = materialize(_find_best_rules(urls, rules))
        alias_rules = map_to_components(
            url_rules.withColumn("alias_group", _resource_key("url")),
            "alias_group",
            components,
        )
        group_rules = materialize(
            alias_rules.groupBy("alias_group").agg(F.max("own").alias("inherited"))
        )

        page_rules = lookup(page_tags.drop("tags"), url_rules, ["url"]).withColumn(
            "alias_group", _resource_key("url")
        )
        grouped_pages = materialize(
            map_to_components(
                page_rules,
                "alias_group",
                components,
                row_keys=page_tags.withColumn("alias_group", _resource_key("url")),
            )
        )
        return stored(
            lookup(grouped_pages, group_rules, ["alias_group"]).select(
                "page_id",
                "url",
                _extract_host("url").alias("host"),
                _extract_url_part("url", 2).alias("path"),
                "own.rule",
                F.when(~F.coalesce("own.allows", "inherited.allows"), "block")
                .otherwise("allow")
                .alias("verdict"),
                "alias_group",
                F.when(F.isnull("own"), F.col("inherited.rule")).alias(
                    "inherited_rule"
                ),
            )
        )


def _is_allow_rule() -> Column:
    action = F.col("action")
    invalid_action_error = F.raise_error(
        F.concat_ws(" ", F.lit("A rule must allow or block, not"), action)
    )
    return (
        F.when(action.isin("allow", "block"), action == "allow")
        .otherwise(invalid_action_error)
        .alias("allows")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url_col: str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PARTS, group_index)


def _extract_host(url_col: str) -> Column:
    return _ascii_lower(_extract_url_part(url_col, 1))


def _resource_key(url_col: str) -> Column:
    """Build the key that identifies a resource from its host, path and query. Null if the URL has no host."""
    path = F.coalesce(F.nullif(_extract_url_part(url_col, 2), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(_extract_host(url_col), F.lit("")), path, _extract_url_part(url_col, 3)
    )


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched `url` with its best rule as `own`, joining only on the URL's host and parent domains."""
    # Never generate a domain longer than the longest rule domain, however long the host is.
    max_domain_length = rules.agg(F.max(F.length("domain"))).first()[0] or 0
    host_suffix = F.right(
        F.concat(F.lit("."), _extract_host("url")), F.lit(max_domain_length + 1)
    )
    domains = F.regexp_extract_all(host_suffix, F.lit(r"(?s)\.(?=(.+))"))
    candidates = urls.select(
        "url",
        _extract_url_part("url", 2).alias("path"),
        F.explode(domains).alias("domain"),
    )
    matches = lookup(candidates, rules, ["domain"], "inner").filter(
        F.startswith("path", "prefix")
    )
    rule = F.concat("domain", "prefix")
    best_rule = F.max_by(
        F.struct("allows", rule.alias("rule")), F.struct(F.length(rule), "allows", rule)
    )
    return matches.groupBy("url").agg(best_rule.alias("own"))


def _declared_links(pages: pa.RecordBatch) -> dict:
    """Extract the absolute target URLs of canonical links and refresh tags, skipping malformed ones."""
    links = {"url": [], "target": []}
    for url, tags in zip(pages["url"].to_pylist(), pages["tags"].to_pylist()):
        base_url, targets = "", []
        for tag in tags:
            tag_name = tag[:4].lower()
            attrs = {
                key.lower(): html.unescape("".join(value)).strip()
                for key, *value in _ATTRIBUTE.findall(tag)
            }
            if tag_name == "base":
                base_url = base_url or attrs.get("href", "")
            elif (
                tag_name == "link"
                and "canonical" in attrs.get("rel", "").lower().split()
            ):
                targets.append(attrs.get("href"))
            elif (
                tag_name == "meta" and attrs.get("http-equiv", "").lower() == "refresh"
            ):
                refresh_match = _REFRESH_TARGET.match(attrs.get("content", ""))
                targets.append(refresh_match and refresh_match[1])
        for target in filter(None, targets):
            with contextlib.suppress(ValueError):
                links["target"].append(urljoin(urljoin(url or "", base_url), target))
                links["url"].append(url)
    return links
