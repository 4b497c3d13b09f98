"""Allow or block pages by URL, using only built-in DataFrame functions.

The filter list holds two kinds of canonical URLs: rules, which match a host and its subdomains by
path prefix, and individual blocked pages. Each page's URL is exploded into the few join keys that
could match an entry. A blocked Bloom filter discards nearly all non-matching keys, and an exact
hash join removes the remaining false positives. If the list is too large to broadcast, only the
candidate matches need to be shuffled.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.bloom import MAX_BLOCKS, BloomFilter
from starloom.llm.execution import store

VERDICTS = ("allow", "block")
# Captures the host, path and query string.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Matches credentials, a leading www, a trailing dot and the default ports.
_HOST_STRIP_PATTERN = r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z"
# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|fbclid|gclid)="
# Estimated hash table overhead per list entry, excluding its strings.
_ENTRY_BYTES = 96


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercase host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty if there is no host."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, credentials, ``www.``, default port, trailing slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = F.nullif(F.regexp_replace(url_host(url), _HOST_STRIP_PATTERN, ""), F.lit(""))
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.concat(host, F.concat_ws("?", F.rtrim(url_path(url), F.lit("/")), query))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    broadcast_bytes: int = 32 << 20,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each row of ``pages``.

    ``pages`` has ``page_id`` and ``url``, ``rules`` has ``host``, ``path`` and ``verdict``, and
    ``blocklist`` has ``url``; other columns are ignored. The longest matching rule takes
    precedence, with ties resolved to block. If no rule matches, a page is blocked if it is
    ``listed`` in the blocklist and allowed otherwise. Filter lists of up to ``broadcast_bytes``
    are broadcast; larger ones use a shuffle hash join.

    Every input row is returned, including duplicates and rows with null ids. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Entries without a host are ignored,
    a null rule path matches all paths, and a verdict other than allow or block raises an error.
    """
    entries = store(_entries(rules, blocklist).distinct())
    stats = entries.agg(
        F.count("*").alias("entries"),
        F.sum(F.octet_length(F.concat_ws("", "form", "rule")) + _ENTRY_BYTES).alias(
            "bytes"
        ),
        F.max("labels").alias("labels"),
        F.max("folders").alias("folders"),
    ).first()

    url = pages["url"].cast("string")
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    join_keys = _rule_join_keys(stats.labels or 1, stats.folders or 0)
    if blocklist is not None:
        join_keys = F.array_append(join_keys, _page_join_key(F.col("url")))
    probes = parsed.where("host != ''").withColumn("form", F.explode(join_keys))

    bloom = BloomFilter.of(entries, "form", stats.entries, max_blocks=max_blocks)
    join_strategy = (
        "broadcast" if (stats.bytes or 0) <= broadcast_bytes else "shuffle_hash"
    )
    matches = bloom.possible_hits(probes, "form").join(
        entries.hint(join_strategy), "form"
    )
    return _with_verdicts(parsed, store(_resolve_matches(matches)))


def _page_join_key(url: Column) -> Column:
    """Append ``#`` to the canonical URL to distinguish it from rule keys; no host or path has one."""
    return F.concat(canonical_url(url), F.lit("#"))


def _entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build the filter list, keying each rule by its host and its path up to the last slash."""
    host = _ascii_lower(rules["host"])
    path = F.coalesce(rules["path"], F.lit(""))
    verdict = F.when(rules["verdict"].isin(*VERDICTS), rules["verdict"]).otherwise(
        F.raise_error(F.concat(F.lit("neither allow nor block: rule "), host, path))
    )
    rule_entries = rules.where(host != "").select(
        F.concat(host, F.regexp_extract(path, r"(?s)^.*/", 0)).alias("form"),
        F.concat(host, path).alias("rule"),
        path.alias("rule_path"),
        verdict.alias("verdict"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.regexp_count(path, F.lit("/")).alias("folders"),
    )
    if blocklist is None:
        return rule_entries
    page_entries = blocklist.select(
        _page_join_key(blocklist["url"].cast("string")).alias("form")
    ).dropna()
    return rule_entries.unionByName(page_entries, allowMissingColumns=True)


def _rule_join_keys(max_host_labels: int, max_path_depth: int) -> Column:
    """Build a join key for each host suffix and directory prefix, up to the maximum rule depth."""
    host_suffixes = [
        F.substring_index("host", ".", -depth)
        for depth in range(1, max_host_labels + 1)
    ]
    path_prefixes = [
        F.regexp_extract("path", f"^(?:[^/]*+/){{{depth}}}", 0)
        for depth in range(max_path_depth + 1)
    ]
    return F.array_distinct(
        F.array(
            [F.concat(host, path) for host in host_suffixes for path in path_prefixes]
        )
    )


def _resolve_matches(matches: DataFrame) -> DataFrame:
    is_path_match = F.col("path").startswith(F.col("rule_path"))
    precedence = F.struct(F.length("rule").alias("length"), "verdict", "rule")
    return matches.groupBy("page_id", "url").agg(
        F.max(F.when(is_path_match, precedence)).alias("best"),
        F.bool_or(F.isnull("rule")).alias("listed"),
    )


def _with_verdicts(parsed: DataFrame, decisions: DataFrame) -> DataFrame:
    join_condition = [
        parsed[name].eqNullSafe(decisions[name]) for name in ("page_id", "url")
    ]
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return parsed.join(decisions, join_condition, "left").select(
        parsed["page_id"],
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", blocklist_verdict).alias("verdict"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )
