"""Filter URLs against any number of allow and block rules, using a sort-merge range join.

A rule's key is its host with the labels reversed, followed by its path: ``net.example//en/``. The
keys with that prefix form an interval, and any two such intervals are nested or disjoint. A URL has
a probe key for its own host and for each parent domain at a depth used by some rule. Rule and probe
keys are range-partitioned and sorted together, and a sweep keeps the open intervals on a stack.
A rule is replicated to every partition its interval overlaps, so a skewed host can span many tasks.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    xxhash64,
)

from hazecast.llm.tables import lower_ascii, get_shuffle_partitions, stored

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# A match's fields are in order of precedence; "block" sorts after "allow".
_MATCH_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"
_PAGE_SCHEMA = "struct<page_id: long, host: string, path: string, serial: long>"
_SAMPLES_PER_RANGE = 32
_MAX_RANGES = 2**14
_SPLITTER_BYTES = 200


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best ``rule`` and ``verdict`` for every ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased,
    and the path from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has
    no ``://``. ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches
    its host and all subdomains if its path is a prefix of the URL's. The longest ``host + path``
    takes precedence, then the longer host, then block. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Rules without a host or with any other verdict are ignored; a null path
    is treated as empty.

    Every input row produces one output row, including duplicates and rows with a null id. Empty
    ``pages`` produce no rows, and empty ``rules`` produce no matches.
    """
    if default not in ("allow", "block"):
        raise ValueError("the default verdict must be allow or block")
    intervals = stored(_build_rule_intervals(rules).distinct(), "url-rules")
    depths = [row.depth for row in intervals.select("depth").distinct().collect()]
    probes = _build_probes(pages, depths or [1])
    boundaries = _sample_range_boundaries(probes, intervals)

    @arrow_udf("int")
    def get_range_id(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        sort_keys = zip(keys.to_pylist(), tiebreakers.to_pylist())
        return pa.array(
            [bisect_left(boundaries, sort_key) for sort_key in sort_keys], pa.int32()
        )

    # Byte FF never occurs in UTF-8, so this is an upper bound for all keys with the rule's prefix.
    end_key = concat("key", lit(b"\xff"))
    range_ids = sequence(
        get_range_id(_truncate_key(intervals.key), lit(-(2**63))),
        get_range_id(_truncate_key(end_key), lit(2**63 - 1)),
    )
    rule_rows = intervals.select("key", "match", explode(range_ids).alias("range"))
    probe_rows = probes.select(
        "key",
        "page",
        get_range_id(_truncate_key(probes.key), probes.tie).alias("range"),
    )
    merged = rule_rows.unionByName(probe_rows, allowMissingColumns=True)
    merged = merged.repartitionById(len(boundaries) + 1, "range")
    merged = merged.sortWithinPartitions("key", col("match").isNull())

    matches = merged.mapInArrow(
        _match_innermost_intervals, f"page {_PAGE_SCHEMA}, match {_MATCH_SCHEMA}"
    )
    best_matches = matches.groupBy("page").agg(F.max("match").alias("match"))
    verdict = coalesce("match.verdict", lit(default))
    return best_matches.select("page.*", "match.rule", verdict.alias("verdict")).drop(
        "serial"
    )


def _reversed_host_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    """Build the binary join key. Hosts contain no slash, so the first one always ends the host."""
    return concat(array_join(labels, "."), lit("/"), path).cast("binary")


def _truncate_key(key: Column) -> Column:
    """Truncate a key to the prefix used for range partitioning."""
    return substring(key, 1, _SPLITTER_BYTES)


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    host = lower_ascii(rules.host)
    path = coalesce(rules.path, lit(""))
    rule_name = concat(host, path)
    is_valid = (host != "") & ~host.contains("/") & rules.verdict.isin("allow", "block")
    return rules.where(is_valid).select(
        _key(_reversed_host_labels(host), path).alias("key"),
        size(_reversed_host_labels(host)).alias("depth"),
        struct(length(rule_name), length(host), "verdict", rule_name)
        .cast(_MATCH_SCHEMA)
        .alias("match"),
    )


def _build_probes(pages: DataFrame, depths: list[int]) -> DataFrame:
    url = coalesce(pages.url.cast("string"), lit(""))
    parsed = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        monotonically_increasing_id().alias("serial"),
    )
    # Materialise the generated ids before using them, so a task retry cannot renumber its rows.
    parsed = stored(parsed, "urls")
    keys = [
        _key(F.slice(_reversed_host_labels(parsed.host), 1, depth), parsed.path)
        for depth in depths
    ]
    probes = parsed.select(
        struct("*").cast(_PAGE_SCHEMA).alias("page"),
        explode(array_distinct(array(*keys))).alias("key"),
    )
    return probes.withColumn("tie", xxhash64("page"))


def _sample_range_boundaries(
    probes: DataFrame, intervals: DataFrame
) -> list[tuple[bytes, int]]:
    """Return evenly spaced keys from a bounded sample, with tiebreakers to split equal keys."""
    n_ranges = min(get_shuffle_partitions(probes), _MAX_RANGES)
    keys = probes.select("key", "tie").union(intervals.select("key", xxhash64("match")))
    keys = keys.select(_truncate_key(keys.key).alias("key"), "tie")
    sample_size = n_ranges * _SAMPLES_PER_RANGE
    fraction = min(sample_size / (keys.count() or 1), 1.0)
    sampled = keys.sample(fraction=fraction, seed=0).limit(2 * sample_size).collect()
    sorted_keys = sorted((bytes(key), tiebreaker) for key, tiebreaker in sampled)
    return sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _match_innermost_intervals(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each probe to the innermost open interval, i.e. its host's longest matching path."""
    stack: list[tuple[bytes, dict]] = []
    for batch in batches:
        matches = []
        for key, match in zip(batch["key"].to_pylist(), batch["match"].to_pylist()):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if match is None:
                matches.append(stack[-1][1] if stack else None)
            elif not stack or stack[-1][0] != key:
                stack.append((key, match))
            elif match["verdict"] == "block":
                stack[-1] = (key, match)
        pages = batch["page"].filter(batch["match"].is_null())
        yield pa.record_batch(
            {"page": pages, "match": pa.array(matches, batch["match"].type)}
        )
